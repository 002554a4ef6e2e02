"""Compute exact fastest paths from many roots over a road network of any size.

The graph is undirected, so one search from a destination (its root) serves all trips to it. The
network is always partitioned into small tiles. Each tile is contracted once into shortcuts between
its core vertices: its borders and major intersections (Geisberger et al., Contraction Hierarchies).
Together the cores form the overlay graph (Delling et al., Customizable Route Planning).
A search runs from its root to the borders of that tile, traverses the overlay, and expands only
into tiles that contain targets, stopping at the farthest one.

Travel time queries skip that last step. Both endpoints are searched up to their gates (access nodes),
the few vertices where shortest paths enter their tile's core, and the trip is resolved on the overlay.
This avoids materializing a label for every root and border, which would be quadratic in the input.

The overlay is also partitioned, into much larger tiles that exchange the labels of shared vertices
until convergence. Per-task memory is therefore independent of network size.
"""

import logging
import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from roadtide.operators import tile_search
from roadtide.operators.tile_search import Arcs, SearchConfig, Search, Tile
from roadtide.runtime import (
    run_concurrently,
    broadcast_if_small,
    materialize,
    materialize_counted,
    materialize_observed,
    parallelism,
    release,
    short_lived_shuffles,
    repartition_for_fanout,
)

log = logging.getLogger(__name__)

LINKS_PER_TILE = 20_000
MIN_TILES = 4
# An overlay tile holds as many links as this many road tiles. Each link uses 48 bytes during a search.
OVERLAY_TILE_FACTOR = 100

# Work limit per task (roots * links), above which its roots are split into shards.
WORK_PER_SHARD = 200_000_000
# Row limit per task: its trips plus its roots' gates, or the border labels that it returns.
MARKS_PER_SHARD = 500_000

# Roots are batched if they would produce more labels than this at overlay tile borders.
LABELS_PER_TURN = 10_000_000

# Limits on roots * borders per task and per batch. Only the frontier labels are emitted.
FRONTIER_PER_SHARD = 12_000_000
FRINGE_PER_TURN = 300_000_000

_LINK_COLUMNS = ["a", "b", "id", "travel_cost", "hops", "curve"]
_SHORTCUT_SCHEMA = (
    "a bigint, b bigint, id bigint, travel_cost double, hops bigint, curve bigint"
)
_LABEL_SCHEMA = "root bigint, vertex bigint, hours double, tie bigint"
_HOURS_SCHEMA = "root bigint, vertex bigint, hours double"
_DEPTH_SCHEMA = "vertex bigint, piece bigint, piece_borders bigint, depth double"
_FRONTIER_SCHEMA = (
    "root bigint, goal int, gates array<bigint>, gate_hours array<double>"
)
_CHUNK_SCHEMA = "field string, dtype string, first bigint, size bigint, parcel binary"
_LEG_SCHEMA = f"{_LABEL_SCHEMA}, roads array<bigint>, nodes array<bigint>"
_LEG_ENDS_SCHEMA = "root bigint, vertex bigint, first_road bigint, exit bigint"
_PATH_STEP_SCHEMA = (
    "root bigint, origin bigint, position bigint, vertex bigint, tile int"
)


class _SearchSpec(NamedTuple):
    """A search configuration and its approximate root count."""

    rules: SearchConfig
    roots: int


class Tiling:
    """Links range-partitioned into tiles along a space-filling curve.

    Tiles are balanced by link count regardless of spatial skew, and the links of a high-degree
    vertex may span several tiles. A vertex in more than one tile is a border vertex.
    """

    def __init__(self, links: DataFrame, link_count: int, tile_count: int):
        self.tile_count = tile_count
        self.tile_links = link_count / tile_count
        tiles = links.repartitionByRange(tile_count, "curve", "id")
        self.links = materialize(
            tiles.selectExpr(*_LINK_COLUMNS, "spark_partition_id() AS tile")
        )
        endpoints = self.links.selectExpr("explode(array(a, b)) AS vertex", "tile")
        vertex_tiles = endpoints.groupBy("vertex").agg(
            collect_set("tile").alias("tiles")
        )
        (self.members, self.border_count), self.parcels = run_concurrently(
            links.sparkSession,
            lambda: materialize_counted(vertex_tiles, size("tiles") > 1),
            lambda: materialize(
                self._each_tile(self.links, _serialize_tile, _CHUNK_SCHEMA)
            ),
        )
        self.shared = self.members.filter("size(tiles) > 1")
        self.borders = self.shared.selectExpr("vertex", "explode(tiles) AS tile")

    def in_tiles(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every `tile` that contains its `vertex`."""
        joined = rows.join(broadcast_if_small(self.members), "vertex")
        return joined.selectExpr(*rows.columns, "explode(tiles) AS tile")

    def in_one_tile(self, rows: DataFrame) -> DataFrame:
        """Assign each row to the lowest-numbered `tile` that contains its `vertex`."""
        joined = rows.join(broadcast_if_small(self.members), "vertex")
        return joined.selectExpr(*rows.columns, "array_min(tiles) AS tile")

    def shortcuts(self) -> DataFrame:
        """Build shortcuts that preserve minimum travel time and hop count within each tile's core."""

        def contract_tile(content: pa.Table) -> pa.Table:
            return tile_search.shortcuts(*_split_links_and_metadata(content)).select(
                _LINK_COLUMNS
            )

        return self._each_tile(
            _union_by_name(self.links, self.borders), contract_tile, _SHORTCUT_SCHEMA
        )

    def depths(self) -> DataFrame:
        """Return the border vertices of each `goal` tile, with how far the tile extends from each."""

        def compute_depths(content: pa.Table) -> pa.Table:
            return tile_search.border_depths(*_split_links_and_metadata(content))

        depths = self._each_tile(
            _union_by_name(self.links, self.borders), compute_depths, _DEPTH_SCHEMA
        )
        return depths.withColumnRenamed("tile", "goal")

    def _each_tile(
        self, rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        def apply_to_tile(content: pa.Table) -> pa.Table:
            return _with_tile(func(content), content)

        tiles = rows.repartitionById(self.tile_count, "tile")
        return tiles.groupBy("tile").applyInArrow(apply_to_tile, f"{schema}, tile int")

    def search(
        self,
        spec: _SearchSpec,
        reader: Callable[[Search, pa.Table], dict],
        schema: str,
        inputs: DataFrame,
        metadata: DataFrame | None = None,
        min_shards: float | None = None,
    ) -> DataFrame:
        """Search each tile using the seeds and targets in `inputs`, and extract results with `reader`.

        Roots are sharded only if there are too few tiles for the cluster or too much work per tile.
        Each shard gets a copy of its tile and the tile's metadata.
        """
        config = spec.rules
        chunk_columns = self.parcels.columns
        if min_shards is None:
            min_shards = spec.roots * self.tile_links / WORK_PER_SHARD
        parallel_shards = min(
            parallelism(inputs.sparkSession) // self.tile_count, spec.roots
        )
        shard_count = max(parallel_shards, math.ceil(min_shards), 1)

        def search_tile(content: pa.Table, task_inputs: pa.Table) -> pa.Table:
            if not len(task_inputs):
                return pa.table({})
            pa.default_memory_pool().release_unused()
            fields = content["field"]
            tile_metadata = content.drop_columns([*chunk_columns, "task"])
            if tile_metadata.num_columns:
                tile_metadata = tile_metadata.filter(fields.is_null()).combine_chunks()
            tile = Tile(
                Arcs.of_parcels(content.filter(fields.is_valid())),
                config,
                tile_metadata,
            )
            searches = tile_search.search_in_batches(tile, task_inputs)
            # Unlike a loop, `map` frees each batch's labels before the next batch is allocated.
            results = map(
                lambda search: pa.table(reader(search, tile_metadata)), searches
            )
            return _with_tile(pa.concat_tables(results), content)

        content = (
            self.parcels if metadata is None else _union_by_name(self.parcels, metadata)
        )
        first_task_id = col("tile") * shard_count
        task_ids = explode(sequence(first_task_id, first_task_id + shard_count - 1))
        sides = (
            content.withColumn("task", task_ids),
            inputs.withColumn(
                "task", first_task_id + pmod(F.hash("root"), lit(shard_count))
            ),
        )
        task_count = self.tile_count * shard_count
        left, right = (
            df.repartitionById(task_count, "task").groupBy("task") for df in sides
        )
        return left.cogroup(right).applyInArrow(search_tile, f"{schema}, tile int")

    def cross_borders(self, spec: _SearchSpec, seeds: DataFrame) -> DataFrame:
        """Search tiles with updated labels and propagate improvements across borders until convergence."""
        seeds = seeds.withColumn("is_news", lit(True))
        update_count = self.border_count
        while update_count:
            active_keys = seeds.filter("is_news").select("tile", "root").distinct()
            inputs = seeds.join(active_keys, ["tile", "root"], "semi")
            reader = tile_search.read_improved_borders
            improved = self.search(spec, reader, _LABEL_SCHEMA, inputs, self.borders)
            propagated = self.in_tiles(improved.withColumnRenamed("tile", "finder"))
            propagated = propagated.withColumn("is_news", expr("tile != finder")).drop(
                "finder"
            )
            candidates = seeds.withColumn("is_news", lit(False)).unionByName(propagated)
            best_label = F.min(struct("hours", "tie", "is_news")).alias("best")
            merged = candidates.groupBy("root", "vertex", "tile").agg(best_label)
            previous_seeds = seeds
            seeds, update_count = materialize_counted(
                merged.select("root", "vertex", "tile", "best.*"), col("is_news")
            )
            release(previous_seeds)
            log.debug("%d border labels improved", update_count)
        return seeds


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _serialize_tile(links: pa.Table) -> pa.Table:
    return Arcs.of_links(links).parcels()


def _with_tile(result: pa.Table, content: pa.Table) -> pa.Table:
    return result.append_column("tile", pa.repeat(content["tile"][0], len(result)))


def _split_links_and_metadata(content: pa.Table) -> tuple[pa.Table, pa.Table]:
    metadata = content.filter(content["id"].is_null()).drop_columns(
        [*_LINK_COLUMNS, "tile"]
    )
    return content.filter(content["id"].is_valid()), metadata


class TiledNetwork:
    """Tiles and an overlay graph built from links `a, b, id, travel_cost, curve`, shared by all searches.

    All vertices passed to the methods must occur in the links.
    """

    def __init__(
        self, links: DataFrame, link_count: int, links_per_tile: int = LINKS_PER_TILE
    ):
        tile_count = max(math.ceil(link_count / links_per_tile), MIN_TILES)
        self.tiles = Tiling(links.selectExpr("*", "1L AS hops"), link_count, tile_count)
        shortcuts, shortcut_count = materialize_counted(self.tiles.shortcuts())
        overlay_tile_count = math.ceil(
            shortcut_count / (OVERLAY_TILE_FACTOR * links_per_tile)
        )
        self.overlay = Tiling(shortcuts, shortcut_count, max(overlay_tile_count, 1))
        self.cores = shortcuts.selectExpr(
            "explode(array(a, b)) AS vertex", "tile"
        ).distinct()
        log.info(
            "%d links in %d tiles, %d in the overlay",
            link_count,
            tile_count,
            shortcut_count,
        )

    def travel_hours(self, trips: DataFrame) -> DataFrame:
        """Return `origin, destination, agg_cost` for each distinct connected pair in `trips`.

        Searches start from the origins or the destinations, whichever has lower cardinality.
        """
        endpoint_cols = ["destination", "origin"]
        counts = array(*map(approx_count_distinct, endpoint_cols), count("*"))
        pairs = trips.select(endpoint_cols).dropna().distinct()
        materialized_pairs, (*cardinalities, pair_count) = materialize_observed(
            pairs, counts
        )
        (roots, root_col), (_, target_col) = sorted(zip(cardinalities, endpoint_cols))
        pairs = materialized_pairs.selectExpr(
            f"{root_col} AS root", f"{target_col} AS vertex"
        )
        endpoints = pairs.selectExpr("explode(array(root, vertex)) AS root")
        local_seeds = materialize(self.tiles.in_one_tile(_root_seeds(endpoints)))
        (gates, gate_count), local_hours = run_concurrently(
            trips.sparkSession,
            lambda: materialize_counted(self._gates(local_seeds, sum(cardinalities))),
            lambda: materialize(self._hours_inside_tiles(pairs, local_seeds, roots)),
        )
        rows_per_root = pair_count / max(roots, 1) + gate_count / max(
            sum(cardinalities), 1
        )

        def search_overlay(batch: DataFrame, batch_size: int) -> DataFrame:
            min_shards = batch_size * rows_per_root / MARKS_PER_SHARD
            return self._hours_through_gates(
                batch, gates, _SearchSpec(SearchConfig(), batch_size), min_shards
            )

        # Each shard gets a copy of the overlay, so cap shards per batch at the cluster's parallelism.
        min_batches = (
            roots * rows_per_root / MARKS_PER_SHARD / parallelism(trips.sparkSession)
        )
        candidates = _union_by_name(
            local_hours, self._in_turns(pairs, roots, search_overlay, min_batches)
        )
        release(materialized_pairs, local_seeds, gates)
        min_hours = candidates.groupBy("root", "vertex").agg(F.min("hours"))
        return min_hours.toDF(root_col, target_col, "agg_cost").select(
            "origin", "destination", "agg_cost"
        )

    def _gates(
        self, seeds: DataFrame, roots: int, limit_hours: float = math.inf
    ) -> DataFrame:
        """Return each root's labels at its gates. For a root in the core, the only gate is itself."""
        spec = _SearchSpec(
            SearchConfig(limit_hours=limit_hours, counts_borders=True), roots
        )
        gates = self.tiles.search(
            spec, tile_search.read_gates, _LABEL_SCHEMA, seeds, self.cores
        )
        return gates.drop("tile")

    def _hours_inside_tiles(
        self, pairs: DataFrame, seeds: DataFrame, roots: int
    ) -> DataFrame:
        """Return the minimum intra-tile travel time for pairs assigned to the same tile."""
        for endpoint_col, join_keys in (
            ("root", ["root"]),
            ("vertex", ["vertex", "tile"]),
        ):
            pairs = pairs.join(
                broadcast_if_small(seeds.select(endpoint_col, "tile")), join_keys
            )
        inputs = _union_by_name(
            seeds.join(pairs.select("root").distinct(), "root", "semi"), pairs
        )
        return self.tiles.search(
            _SearchSpec(SearchConfig(), roots),
            tile_search.read_labels,
            _LABEL_SCHEMA,
            inputs,
        )

    def _hours_through_gates(
        self, pairs: DataFrame, gates: DataFrame, spec: _SearchSpec, min_shards: float
    ) -> DataFrame:
        """Materialize travel times via gates, with one row per pair and overlay tile that finds a path."""
        overlay = self.overlay
        trips = pairs.withColumnRenamed("vertex", "place")
        root_gates = gates.join(trips.select("root").distinct(), "root", "semi")
        settled = overlay.cross_borders(spec, overlay.in_tiles(root_gates))
        target_gates = gates.withColumnRenamed("root", "place")
        target_gates = target_gates.join(
            trips.select("place").distinct(), "place", "semi"
        )
        gate_list = collect_list(struct("vertex", "hours")).alias("ways")
        targets = (
            overlay.in_one_tile(target_gates).groupBy("place", "tile").agg(gate_list)
        )
        targets = materialize(
            targets.selectExpr(
                "place", "tile", "ways.vertex AS gates", "ways.hours AS gate_hours"
            )
        )
        inputs = _union_by_name(
            settled,
            trips.join(broadcast_if_small(targets.select("place", "tile")), "place"),
        )
        reader = tile_search.read_arrivals
        hours = materialize(
            overlay.search(spec, reader, _HOURS_SCHEMA, inputs, targets, min_shards)
        )
        release(settled, targets)
        return hours

    def _in_turns(
        self,
        rows: DataFrame,
        roots: int,
        process_batch: Callable[[DataFrame, int], DataFrame],
        min_batches: float = 1,
    ) -> DataFrame:
        """Process rows in batches by `root` to bound disk usage, and union the materialized results.

        `process_batch` receives a batch's rows and its approximate root count.
        """
        batch_count = math.ceil(
            max(roots * self.overlay.border_count / LABELS_PER_TURN, min_batches, 1)
        )
        batch_id = pmod(xxhash64("root"), lit(batch_count))
        batch_size = math.ceil(roots / batch_count)
        with short_lived_shuffles(rows.sparkSession):
            return _union_by_name(
                *(
                    process_batch(rows.filter(batch_id == i), batch_size)
                    for i in range(batch_count)
                )
            )

    def fastest_paths(self, trips: DataFrame) -> DataFrame:
        """Return `origin, destination, agg_cost, roads, nodes` for connected pairs of distinct vertices.

        Ties are broken by fewest roads, then by lowest road ids in order from the origin. `nodes`
        holds the exit vertex of each road in `roads`. Legs are chained from border to border, and
        only those used by a path are expanded into roads.
        """
        nontrivial_trips = trips.filter("origin != destination")
        keys = ["root", "vertex"]
        origins, roots = _route_queries(nontrivial_trips)
        overlay_result = _OverlaySearchResult(
            self, _root_seeds(origins), SearchConfig(tie_per_road=1), roots
        )
        leg_starts = self.tiles.in_tiles(origins).union(
            overlay_result.seeds.select(*keys, "tile")
        )
        inputs = overlay_result.seeds.unionByName(leg_starts, allowMissingColumns=True)
        borders = self.tiles.borders
        leg_ends = self.tiles.search(
            overlay_result.front,
            tile_search.read_leg_ends,
            _LEG_ENDS_SCHEMA,
            inputs,
            borders,
        )
        by_root = repartition_for_fanout(
            leg_ends.unionByName(origins, allowMissingColumns=True), "root"
        )
        steps = materialize(
            by_root.groupBy("root").applyInArrow(
                tile_search.chain_legs, _PATH_STEP_SCHEMA
            )
        )

        used_legs = steps.select(*keys, "tile").distinct()
        legs = materialize(
            overlay_result.read(tile_search.read_legs, _LEG_SCHEMA, used_legs, borders)
        )
        release(overlay_result.seeds, origins)
        ordered_legs = sort_array(
            collect_list(struct("position", "hours", "roads", "nodes"))
        )
        paths = (
            repartition_for_fanout(steps, "root", "origin")
            .join(broadcast_if_small(legs), keys)
            .groupBy("root", "origin")
        )
        return paths.agg(ordered_legs.alias("legs")).selectExpr(
            "origin",
            "root AS destination",
            "legs[0].hours AS agg_cost",
            "flatten(legs.roads) AS roads",
            "flatten(legs.nodes) AS nodes",
        )

    def nearest_source(self, sources: DataFrame, targets: DataFrame) -> DataFrame:
        """Return `vertex, agg_cost, rank`, giving each target's nearest source by travel time.

        Runs one multi-source search from `sources` (`vertex, rank`). Ties are broken by lowest rank.
        """
        seeds = sources.groupBy("vertex").agg(F.min("rank").cast("bigint").alias("tie"))
        seeds = seeds.selectExpr("0L AS root", "vertex", "0D AS hours", "tie")
        overlay_result = _OverlaySearchResult(self, seeds, SearchConfig(), roots=1)
        queries = targets.selectExpr("0L AS root", "vertex").distinct()
        labels = overlay_result.read(
            tile_search.read_labels, _LABEL_SCHEMA, self.tiles.in_one_tile(queries)
        )
        return labels.selectExpr("vertex", "hours AS agg_cost", "tie AS rank")

    def totals_within(
        self, sources: DataFrame, weights: DataFrame, hours: float
    ) -> DataFrame:
        """For each source `vertex`, sum the weights of all vertices reachable in less than `hours`.

        `weights` has a `vertex` and any number of bigint columns. These are pre-aggregated within
        tiles to avoid materializing source-vertex pairs. Each source searches only the tiles on
        its frontier, and each of those receives the source's labels as a single row.
        """
        tiles, overlay = self.tiles, self.overlay
        weight_columns = [name for name in weights.columns if name != "vertex"]
        schema = ", ".join(f"{name} bigint" for name in ["root", *weight_columns])
        seeds = _root_seeds(sources.selectExpr("vertex AS root"))
        local_seeds, roots = materialize_counted(tiles.in_one_tile(seeds))
        gates, depths, weights = run_concurrently(
            sources.sparkSession,
            lambda: materialize(self._gates(local_seeds, roots, hours)),
            lambda: materialize(overlay.in_one_tile(tiles.depths())),
            lambda: materialize(tiles.in_one_tile(weights)),
        )

        def sum_weights(batch: DataFrame, batch_size: int) -> DataFrame:
            spec = _SearchSpec(SearchConfig(limit_hours=hours), batch_size)
            root_gates = overlay.in_tiles(
                gates.join(broadcast_if_small(batch.select("root")), "root", "semi")
            )
            settled = overlay.cross_borders(spec, root_gates)
            min_shards = (
                batch_size
                * tiles.border_count
                / overlay.tile_count
                / FRONTIER_PER_SHARD
            )
            frontier = overlay.search(
                spec,
                tile_search.read_fringe,
                _FRONTIER_SCHEMA,
                settled,
                depths,
                min_shards,
            )
            inputs = frontier.selectExpr("root", "goal AS tile", "gates", "gate_hours")
            inputs = inputs.union(
                batch.selectExpr("root", "tile", "array(vertex)", "array(hours)")
            )
            sums = materialize(
                tiles.search(spec, tile_search.read_totals, schema, inputs, weights)
            )
            release(settled)
            return sums

        totals = self._in_turns(
            local_seeds,
            roots,
            sum_weights,
            roots * tiles.border_count / FRINGE_PER_TURN,
        )
        release(local_seeds, gates, depths, weights)
        by_source = totals.groupBy(col("root").alias("vertex"))
        return by_source.agg(*(F.sum(name).alias(name) for name in weight_columns))


def _route_queries(trips: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct destination-origin pairs as `root, vertex`, and the approximate root count."""
    pairs = (
        trips.selectExpr("destination AS root", "origin AS vertex").dropna().distinct()
    )
    return materialize_observed(pairs, approx_count_distinct("root"))


def _root_seeds(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "root", "root AS vertex", "0D AS hours", "0L AS tie"
    ).distinct()


class _OverlaySearchResult:
    """The result of propagating a search across the overlay.

    `seeds` holds all the labels needed to search each tile independently.
    """

    def __init__(
        self, network: TiledNetwork, seeds: DataFrame, config: SearchConfig, roots: int
    ):
        self.tiles = network.tiles
        self.front = _SearchSpec(config, roots)
        tiles, overlay = network.tiles, network.overlay
        local_seeds = tiles.in_tiles(seeds)
        exit_labels = tiles.search(
            self.front,
            tile_search.read_borders,
            _LABEL_SCHEMA,
            local_seeds,
            tiles.borders,
        )
        exit_labels = materialize(exit_labels.drop("tile"))
        settled = overlay.cross_borders(self.front, overlay.in_tiles(exit_labels))
        targets = overlay.in_one_tile(tiles.shared.select("vertex"))
        labels_per_tile = tiles.border_count / overlay.tile_count
        min_shards = roots * max(
            labels_per_tile / MARKS_PER_SHARD, overlay.tile_links / WORK_PER_SHARD
        )
        labels = overlay.search(
            self.front,
            tile_search.read_borders,
            _LABEL_SCHEMA,
            settled,
            targets,
            min_shards,
        )
        self.seeds = materialize(
            local_seeds.union(tiles.in_tiles(exit_labels.union(labels.drop("tile"))))
        )
        release(exit_labels, settled)

    def read(
        self,
        reader: Callable[[Search, pa.Table], dict],
        schema: str,
        queries: DataFrame,
        metadata: DataFrame | None = None,
    ) -> DataFrame:
        """For each root, search only the tiles that contain its queries.

        `queries` has columns `root, vertex, tile`. `metadata` holds per-vertex rows for each tile
        that apply to every root.
        """
        query_keys = queries.select("tile", "root").distinct()
        inputs = _union_by_name(
            self.seeds.join(query_keys, ["tile", "root"], "semi"), queries
        )
        return self.tiles.search(self.front, reader, schema, inputs, metadata)
