"""Jobs that render maps as PNG images and export GIS layers."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from roadtide.operators import clusters, flows, maps
from roadtide.plans.study import Study
from roadtide.runtime import run_concurrently
from roadtide.sources import layers, sinks


def _write_images(
    study: Study, name: str, images_df: DataFrame, canvas: maps.Sheet
) -> DataFrame:
    """Write images to a table and as files in its `_images` directory; return their metadata."""
    saved_df = study.warehouse.save(name, images_df)
    sinks.write_images(saved_df, study.warehouse.path(f"{name}/_images"))
    size_cols = {
        "width": lit(canvas.width),
        "height": lit(canvas.height),
        "bytes": length("png"),
    }
    return saved_df.withColumns(size_cols).drop("png")


def _render_daily_images(
    study: Study, home_state: str | None
) -> tuple[DataFrame, maps.Sheet]:
    travel = study.travel
    canvas = maps.Sheet.around(study.inputs.read("boundary"))
    markers_df = (
        travel.map_marks
        if home_state is None
        else travel.marks_of_residents(home_state)
    )
    return maps.daily_maps(markers_df, flows.frame_index(markers_df), canvas), canvas


def render_daily_maps(
    spark: SparkSession, input_dir: str, home_state: str | None = None, **options
) -> DataFrame:
    """Render one numbered frame per day: people at facilities in green, on the road in purple.

    If `home_state` is set, only residents of that state are shown.
    """
    study = Study(spark, input_dir, **options)
    return _write_images(study, "daily_maps", *_render_daily_images(study, home_state))


def render_monthly_animations(
    spark: SparkSession, input_dir: str, home_state: str | None = None, **options
) -> DataFrame:
    """Combine each month's daily maps into an animated PNG that web browsers can display."""
    study = Study(spark, input_dir, **options)
    images_df, canvas = _render_daily_images(study, home_state)
    return _write_images(
        study, "monthly_animations", maps.monthly_animations(images_df), canvas
    )


def render_cluster_maps(
    spark: SparkSession,
    input_dir: str,
    zip_sweep: Sequence[int] = clusters.ZIP_SWEEP,
    facility_sweep: Sequence[int] = clusters.FACILITY_SWEEP,
    **options,
) -> DataFrame:
    """Render locations coloured by cluster, one image per cluster count, for visual comparison."""
    study = Study(spark, input_dir, **options)
    canvas = maps.Sheet.around(study.inputs.read("boundary"))
    images_df = maps.cluster_maps(
        study.clusters.sweep(zip_sweep, facility_sweep), canvas
    )
    return _write_images(study, "cluster_maps", images_df, canvas)


def export_gis_layers(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Export roads, routes and centroids as ordered GIS layers.

    Each layer is a directory of CSV files under `layers`, with WKT geometry and `.prj` files.
    """
    study = Study(spark, input_dir, **options)
    routes_df = study.travel.route_lines.withColumnsRenamed({"agg_cost": "cost_hours"})
    centroids_df = study.clusters.centroids.selectExpr(
        "kind",
        "k_clusters",
        "double(NULL) AS cost_hours",
        "array(x) AS xs",
        "array(y) AS ys",
    )
    layer_dfs = {
        "road": study.network.roads.selectExpr(
            "id", "travel_cost AS cost_hours", "osm_id", "name", "highway", "xs", "ys"
        ),
        "route": routes_df.select("trip_id", "cost_hours", "xs", "ys"),
        "simple_route": routes_df.selectExpr(
            "trip_id", "cost_hours", "simple.x xs", "simple.y ys"
        ),
        "zip_centroid": centroids_df.filter("kind = 'zip'").drop("kind"),
        "facility_centroid": centroids_df.filter("kind = 'facility'").drop("kind"),
    }

    def export_layer(name: str, df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed(df.columns[0], "feature_id")
        saved_df = layers.publish(
            df, study.warehouse.path(f"layers/{name}"), "centroid" in name
        )
        return saved_df.selectExpr(
            f"'{name}' AS layer",
            "string(feature_id)",
            "feature_no",
            "cost_hours",
            "geom",
            "n_points",
            "length_m",
            "min_x",
            "min_y",
            "max_x",
            "max_y",
        )

    exported_dfs = run_concurrently(
        spark, *(partial(export_layer, *layer) for layer in layer_dfs.items())
    )
    return reduce(DataFrame.union, exported_dfs)
