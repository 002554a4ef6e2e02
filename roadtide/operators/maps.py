"""Batch map rendering. Spark aggregates marks by pixel, and one task renders each image."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    floor,
    format_string,
    row_number,
    trunc,
)

from roadtide.functions import lines, png, ragged
from roadtide.functions.geometry import Segment
from roadtide.operators import regions
from roadtide.operators.clusters import PALETTE
from roadtide.operators.demand import sum_columns
from roadtide.runtime import materialize, repartition_for_fanout

LONG_SIDE_PX = 960
MARGIN_PX = 12

BACKGROUND_COLOUR = (255, 255, 255)
TEXT_COLOUR = (60, 60, 60)
OUTLINE_GREY = (150, 150, 150)
FACILITY_GREEN = (0, 131, 0)
ROAD_PURPLE = (106, 27, 154)

MAX_MARKER_PX = 7

DAYS_PER_SECOND = 4

# Bitmap font for date captions: five rows of three dots per character.
GLYPHS = {
    "0": "### #.# #.# #.# ###",
    "1": ".#. ##. .#. .#. ###",
    "2": "### ..# ### #.. ###",
    "3": "### ..# ### ..# ###",
    "4": "#.# #.# ### ..# ..#",
    "5": "### #.. ### ..# ###",
    "6": "### #.. ### #.# ###",
    "7": "### ..# ..# ..# ..#",
    "8": "### #.# ### #.# ###",
    "9": "### #.# ### ..# ###",
    "-": "... ... ### ... ...",
}
GLYPH_DOT_PX = 3

_SEGMENT_COLUMNS = list(Segment._fields)


@dataclass(frozen=True)
class Sheet:
    """The viewport of a map image, with the country's outline in pixel coordinates."""

    west: float
    north: float
    pixel_m: float
    width: int
    height: int
    outline: np.ndarray | None = None

    @classmethod
    def around(cls, boundary: DataFrame) -> "Sheet":
        extent = boundary.selectExpr("min(x)", "max(x)", "min(y)", "max(y)").first()
        west, east, south, north = (value or 0.0 for value in extent)
        pixel_m = max(east - west, north - south, 1.0) / (LONG_SIDE_PX - 2 * MARGIN_PX)
        # Video encoders require even dimensions.
        width, height = (
            2 * (math.floor(span / pixel_m / 2 + 0.5) + MARGIN_PX)
            for span in (east - west, north - south)
        )
        viewport = (
            west - MARGIN_PX * pixel_m,
            north + MARGIN_PX * pixel_m,
            pixel_m,
            width,
            height,
        )
        # Safe to collect: even a detailed outline has few distinct edges at pixel resolution.
        segments = (
            regions.ring_edges(boundary)
            .select(cls(*viewport).stroke())
            .distinct()
            .collect()
        )
        return cls(*viewport, np.array(segments, np.int64).reshape(-1, 4))

    def pixel(self, x: str, y: str) -> list[Column]:
        return [
            floor((col(x) - self.west) / self.pixel_m).alias(x),
            floor((self.north - col(y)) / self.pixel_m).alias(y),
        ]

    def stroke(self) -> list[Column]:
        return self.pixel("x1", "y1") + self.pixel("x2", "y2")


class _Canvas:
    """An RGB pixel buffer, initialised with the background and the outline."""

    def __init__(self, sheet: Sheet):
        self.sheet = sheet
        self.pixels = np.tile(
            np.array(BACKGROUND_COLOUR, np.uint8), (sheet.width * sheet.height, 1)
        )
        pixel_idx, _ = self.along(sheet.outline)
        self.pixels[pixel_idx] = OUTLINE_GREY

    def _visible(
        self, x: np.ndarray, y: np.ndarray, shape_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        in_bounds = (
            (x >= 0) & (x < self.sheet.width) & (y >= 0) & (y < self.sheet.height)
        )
        return (y * self.sheet.width + x)[in_bounds], shape_idx[in_bounds]

    def along(self, segments: np.ndarray) -> tuple[np.ndarray, ...]:
        """Rasterise line segments, returning pixel indices and the segment index of each."""
        start = segments[:, :2]
        delta = segments[:, 2:] - segments[:, :2]
        steps = np.abs(delta).max(axis=1, initial=0)
        segment_idx = np.arange(len(segments)).repeat(steps + 1)
        fraction = (
            ragged.concat_ranges(np.zeros_like(steps), steps + 1)
            / np.maximum(steps, 1)[segment_idx]
        )
        x, y = (
            start[segment_idx, i]
            + np.rint(fraction * delta[segment_idx, i]).astype(int)
            for i in (0, 1)
        )
        return self._visible(x, y, segment_idx)

    def discs(self, centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, ...]:
        """Rasterise discs, returning pixel indices and the disc index of each."""
        max_radius = math.ceil(radii.max(initial=0))
        dy, dx = np.indices((2 * max_radius + 1,) * 2).reshape(2, -1) - max_radius
        disc_idx, offset = np.nonzero(np.hypot(dx, dy) <= radii[:, None])
        return self._visible(
            centres[disc_idx, 0] + dx[offset],
            centres[disc_idx, 1] + dy[offset],
            disc_idx,
        )

    def blend(self, pixel_idx: np.ndarray, colour: tuple, opacity: np.ndarray) -> None:
        background = self.pixels[pixel_idx].astype(float)
        self.pixels[pixel_idx] = (
            background + (np.array(colour) - background) * opacity[:, None]
        )

    def caption(self, text: str) -> None:
        """Draw digits and hyphens in the top left corner."""
        rows = zip(*(GLYPHS[character].split() for character in text))
        bitmap = np.array([list(".".join(row)) for row in rows]) == "#"
        y, x = np.nonzero(
            bitmap.repeat(GLYPH_DOT_PX, axis=0).repeat(GLYPH_DOT_PX, axis=1)
        )
        pixel_idx, _ = self._visible(x + MARGIN_PX, y + MARGIN_PX, x)
        self.pixels[pixel_idx] = TEXT_COLOUR

    def png(self) -> bytes:
        return png.encode(self.pixels.reshape(self.sheet.height, self.sheet.width, 3))


def _render_day(sheet: Sheet, marks: pd.DataFrame, scale_max: int) -> dict:
    def log_scale(people: np.ndarray) -> np.ndarray:
        return np.minimum(np.log1p(people) / math.log1p(scale_max), 1.0)

    canvas = _Canvas(sheet)
    roads, facilities = (
        marks[marks["phase"] == phase] for phase in ("transit", "destination")
    )

    pixel_idx, segment_idx = canvas.along(roads[_SEGMENT_COLUMNS].to_numpy(np.int64))
    traffic = np.bincount(pixel_idx, roads["people"].to_numpy(float)[segment_idx])
    road_pixels = np.flatnonzero(traffic)
    canvas.blend(
        road_pixels, ROAD_PURPLE, 0.25 + 0.75 * log_scale(traffic[road_pixels])
    )

    radii = (
        1 + (MAX_MARKER_PX - 1) * log_scale(facilities["people"].to_numpy(float)) ** 2
    )
    pixel_idx, _ = canvas.discs(facilities[["x1", "y1"]].to_numpy(np.int64), radii)
    canvas.pixels[pixel_idx] = FACILITY_GREEN
    canvas.caption(marks["flow_date"].iloc[0].isoformat())
    return {
        "road_pixels": len(road_pixels),
        "facility_pixels": len(np.unique(pixel_idx)),
        "png": canvas.png(),
    }


def daily_maps(marks: DataFrame, frames: DataFrame, sheet: Sheet) -> DataFrame:
    """Render one image per frame: purple lines for people in transit, green dots at destinations.

    Each day's marks are aggregated by pixel, so task input is bounded by the image size and the
    routes rather than the reservation count. Colours and sizes use one logarithmic scale for all
    days, capped at the largest total of people for any day and phase.
    """
    segments = marks.where("phase = 'transit'").select("*", lines.explode_segments())
    facilities = marks.where("phase = 'destination'").selectExpr(
        "*", "xs[0]", "ys[0]", "xs[0]", "ys[0]"
    )
    by_pixel = segments.union(facilities).groupBy("flow_date", "phase", *sheet.stroke())
    visible_marks = materialize(
        by_pixel.agg(*sum_columns("people")).where("people > 0")
    )
    phase_totals = visible_marks.groupBy("flow_date", "phase").agg(
        *sum_columns("people")
    )
    scale_max = phase_totals.agg(F.max("people")).first()[0] or 1
    daily_marks = visible_marks.unionByName(
        frames.select("flow_date", "frame_no"), allowMissingColumns=True
    )

    def render(day_pdf: pd.DataFrame) -> pd.DataFrame:
        frame = {
            "flow_date": day_pdf["flow_date"].iloc[0],
            "frame_no": int(day_pdf["frame_no"].max()),
        }
        return pd.DataFrame([frame | _render_day(sheet, day_pdf, scale_max)])

    schema = (
        "flow_date date, frame_no int, road_pixels int, facility_pixels int, png binary"
    )
    images = (
        repartition_for_fanout(daily_marks, "flow_date")
        .groupBy("flow_date")
        .applyInPandas(render, schema)
    )
    return images.withColumn("file_name", format_string("frame_%05d.png", "frame_no"))


def monthly_animations(images: DataFrame) -> DataFrame:
    """Combine `daily_maps` into one animation per month, limiting each group to 31 images."""
    days = repartition_for_fanout(
        images.withColumn("month", trunc("flow_date", "month")), "month"
    )
    frame_idx = row_number().over(Window.partitionBy("month").orderBy("flow_date")) - 1
    frames = days.withColumn("place", frame_idx).withColumn(
        "frame", png.frame(col("png"), col("place"), DAYS_PER_SECOND)
    )
    ordered_frames = expr("listagg(frame) WITHIN GROUP (ORDER BY place)")
    animation = png.encode_animation(first("png"), count("*"), ordered_frames)
    months = frames.groupBy("month").agg(
        count("*").alias("frames"), animation.alias("png")
    )
    return months.withColumn("file_name", expr("concat(left(month, 7), '.png')"))


def cluster_maps(sweep: DataFrame, sheet: Sheet) -> DataFrame:
    """Render one image per kind and cluster count, with places coloured by cluster."""
    colours = np.array(
        [list(value.to_bytes(3, "big")) for value in PALETTE.values()], np.uint8
    )
    pixels = sweep.groupBy("kind", "k", *sheet.pixel("x", "y")).agg(
        F.min("k_clusters").alias("label"), count("*").alias("places")
    )

    def render(key: tuple, markers: pd.DataFrame) -> pd.DataFrame:
        canvas = _Canvas(sheet)
        markers = markers.sort_values(["y", "x"])
        pixel_idx, marker_idx = canvas.discs(
            markers[["x", "y"]].to_numpy(), np.full(len(markers), 1.5)
        )
        canvas.pixels[pixel_idx] = colours[
            (markers["label"].to_numpy()[marker_idx] - 1) % len(colours)
        ]
        return pd.DataFrame([(*key, markers["places"].sum(), canvas.png())])

    by_clustering = repartition_for_fanout(pixels, "kind", "k").groupBy("kind", "k")
    images = by_clustering.applyInPandas(
        render, "kind string, k int, places bigint, png binary"
    )
    return images.withColumn("file_name", format_string("%s_%d.png", "kind", "k"))
