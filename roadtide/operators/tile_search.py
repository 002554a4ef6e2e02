"""Task-local shortest-path search on one tile of the road network, vectorized over many roots.

A label is the cost of reaching a vertex from a root. It is encoded as the complex number
`hours + tie * 1j`, because NumPy compares complex numbers lexicographically (real part, then
imaginary part), which matches the label ordering. The labels for a batch of roots are stored in
one flat array, and a slot is an index into it: `root_row * num_vertices + vertex`.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from roadtide.functions import ragged

# Travel times are quantized to multiples of this so that sums are exact and equal-cost paths tie
# regardless of summation order.
TICK_HOURS = 2.0**-40

# Per-task memory budget in labels (16 bytes each), and the number of arcs budgeted as one label.
LABELS_PER_BATCH = 4_000_000
ARCS_PER_LABEL = 8

# Number of arcs relaxed per batch, regardless of frontier size.
ARCS_PER_BATCH = 50_000

# Delta-stepping bucket width, in median link costs, for tiles with a typical vertex degree.
STRIDE_LINKS = 2
ARCS_PER_INTERSECTION = 4

# Number of steps between updates of each root's upper bound on the cost to its targets.
STEPS_PER_CHECK = 8

# A vertex is contracted only if that adds at most this many links (net) to its tile.
LINKS_PER_CONTRACTION = 4
# Maximum degree of a contracted vertex, since candidate shortcuts grow quadratically with degree.
MAX_CONTRACTED_LINKS = 24

# Number of values per compressed chunk when a tile is serialized for its tasks.
VALUES_PER_CHUNK = 100_000

# Number of trips whose gates are evaluated per batch.
TRIPS_PER_BATCH = 2_000

# Sentinel for a gate's hours: its entire connected component within the tile is reachable.
COVERED = -1.0


class SearchConfig(NamedTuple):
    """Search settings: the tie-breaker increment per road and the travel time cutoff.

    With `counts_borders`, the tie-breaker counts the border vertices crossed instead, and a
    root's search stops once all of its paths have crossed one.
    """

    tie_per_road: int = 0
    limit_hours: float = np.inf
    counts_borders: bool = False


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class Arcs(NamedTuple):
    """A tile's adjacency arrays: one arc per link direction, sorted by tail vertex and then road.

    Vertices are numbered in the links' `curve` order for memory locality. An arc's shift is the
    offset from its tail vertex index to its head vertex index.
    """

    vertices: np.ndarray
    degrees: np.ndarray
    shifts: np.ndarray
    roads: np.ndarray
    hours: np.ndarray
    hops: np.ndarray

    @classmethod
    def of_links(cls, links: pa.Table) -> "Arcs":
        def take_column(name: str, rows: np.ndarray) -> np.ndarray:
            return links[name].to_numpy()[rows]

        order = np.argsort(links["curve"].to_numpy(), kind="stable").astype(np.int32)
        tails, vertices = pd.factorize(
            np.column_stack([take_column(v, order) for v in "ab"]).ravel()
        )
        tails = tails.astype(np.int32)
        # Link i produces arcs 2i and 2i + 1, each the reverse of the other.
        arcs = np.lexsort((take_column("id", order).repeat(2), tails)).astype(np.int32)
        rows = order[arcs // 2]
        return cls(
            vertices=vertices,
            degrees=np.bincount(tails),
            shifts=tails[arcs ^ 1] - tails[arcs],
            hours=(np.rint(links["travel_cost"].to_numpy() / TICK_HOURS) * TICK_HOURS)[
                rows
            ],
            hops=links["hops"].to_numpy().astype(np.int32)[rows],
            roads=take_column("id", rows),
        )

    def parcels(self) -> pa.Table:
        """Serialize to compressed `field, dtype, first, size, parcel` rows for cheap replication."""
        return pa.Table.from_pylist(
            [
                {
                    "field": field,
                    "dtype": chunk.dtype.str,
                    "first": offset,
                    "size": len(chunk),
                }
                | {"parcel": pa.compress(chunk.tobytes(), "zstd", asbytes=True)}
                for field, values in self._asdict().items()
                for offset in range(0, len(values), VALUES_PER_CHUNK)
                for chunk in [values[offset : offset + VALUES_PER_CHUNK]]
            ]
        )

    @classmethod
    def of_parcels(cls, chunks: pa.Table) -> "Arcs":
        headers = chunks.select(["field", "dtype", "first", "size"]).to_pylist()
        fields = {}
        for field, dtype in {
            header["field"]: header["dtype"] for header in headers
        }.items():
            size = sum(header["size"] for header in headers if header["field"] == field)
            fields[field] = np.empty(size, dtype)
        for header, payload in zip(headers, chunks["parcel"]):
            chunk = fields[header["field"]][header["first"] :][: header["size"]]
            decompressed = pa.decompress(payload.as_buffer(), chunk.nbytes, "zstd")
            chunk[:] = np.frombuffer(decompressed, chunk.dtype)
        return cls(**fields)


class Tile:
    """A tile's searchable graph, built from links or precomputed arcs and a search config."""

    def __init__(
        self,
        links: pa.Table | Arcs,
        config: SearchConfig,
        borders: pa.Table | None = None,
    ):
        arcs = links if isinstance(links, Arcs) else Arcs.of_links(links)
        self.vertices, self._degrees, self._shifts, self.roads, self._hours, hops = arcs
        self.size = len(self.vertices)
        self.unreached = complex(config.limit_hours, -1)
        self._index = pd.Index(self.vertices)
        self._first_arcs = ragged.starts(self._degrees)
        # Narrow the buckets in high-degree graphs, where wide ones cause more re-expansions.
        degree_ratio = max(self._degrees.mean() / ARCS_PER_INTERSECTION, 1)
        self._stride = STRIDE_LINKS * np.median(self._hours) / degree_ratio
        self._counts_borders = config.counts_borders
        if config.counts_borders:
            self._ties = np.isin(self.vertices, borders["vertex"].to_numpy()).repeat(
                self._degrees
            )
        else:
            self._ties = config.tie_per_road * hops

    def positions(self, rows: pa.Table) -> np.ndarray:
        return self._index.get_indexer(rows["vertex"].to_numpy())

    @cached_property
    def pieces(self) -> np.ndarray:
        """Each vertex's connected component within the tile, identified by its lowest vertex index."""
        parents = np.arange(self.size)
        tails, _, heads = self._fan_out(parents)
        while len(tails):
            np.minimum.at(parents, parents[tails], parents[heads])
            while (parents != parents[parents]).any():
                parents = parents[parents]
            unmerged = parents[tails] != parents[heads]
            tails, heads = tails[unmerged], heads[unmerged]
        return parents

    def _steps(self, arcs: np.ndarray) -> np.ndarray:
        costs = np.empty(len(arcs), complex)
        costs.real, costs.imag = self._hours.take(arcs), self._ties.take(arcs)
        return costs

    def _fan_out(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each outgoing arc's tail (as an index into `slots`), arc index and head slot."""
        vertices = slots % self.size
        degrees = self._degrees.take(vertices)
        tail_idx = np.arange(len(slots)).repeat(degrees)
        arcs = (self._first_arcs.take(vertices) - ragged.starts(degrees)).take(tail_idx)
        arcs += np.arange(len(arcs))
        return tail_idx, arcs, slots.take(tail_idx) + self._shifts.take(arcs)

    def relax(self, labels: np.ndarray, seeds: np.ndarray, targets: np.ndarray) -> None:
        """Propagate labels in place from the seed slots until convergence (delta-stepping).

        Each step expands all slots within one bucket width of the minimum cost. That is close
        enough to Dijkstra's order to expand nearly every slot once, and wide enough to vectorize
        well. `targets` must be sorted. A root with target slots stops at the farthest one, and
        only its labels up to that travel time are final.
        """
        target_rows, target_offsets = np.unique(targets // self.size, return_index=True)
        upper_bounds = np.full(len(labels) // self.size, np.inf)
        step = 0
        seeds = seeds[np.argsort(labels.real[seeds])]
        seed_hours = labels.real[seeds]
        frontier = seeds[:0]
        hours = seed_hours[:0]
        seed_offset = 0
        while len(frontier) or seed_offset < len(seeds):
            next_seed_hours = (
                seed_hours[seed_offset] if seed_offset < len(seeds) else np.inf
            )
            bucket_end = hours.min(initial=next_seed_hours) + self._stride
            new_seeds = seeds[
                seed_offset : seed_hours.searchsorted(bucket_end, "right")
            ]
            seed_offset += len(new_seeds)
            bucket = np.flatnonzero(hours <= bucket_end)
            deferred = np.flatnonzero(hours > bucket_end)
            slots = frontier.take(bucket)
            is_current = labels.take(slots).real == hours.take(bucket)
            slots = _distinct(np.concatenate([slots[is_current], new_seeds]))
            if len(targets):
                if step % STEPS_PER_CHECK == 0:
                    upper_bounds[target_rows] = np.maximum.reduceat(
                        labels.take(targets).real, target_offsets
                    )
                slots = slots[
                    labels.take(slots).real <= upper_bounds.take(slots // self.size)
                ]
                step += 1
            if self._counts_borders:
                open_slots = np.concatenate([slots, frontier.take(deferred)])
                active_rows = open_slots[labels.imag[open_slots] == 0] // self.size
                slots = slots[np.isin(slots // self.size, active_rows)]

            next_frontier = [(frontier.take(deferred), hours.take(deferred))]
            for batch in ragged.batch_slices(
                self._degrees.take(slots % self.size), ARCS_PER_BATCH
            ):
                next_frontier.append(self._expand(labels, slots[batch]))
            frontier, hours = map(np.concatenate, zip(*next_frontier))

    def _expand(
        self, labels: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Relax the outgoing arcs of `slots` and return the improved slots and their hours."""
        tail_labels = labels.take(slots)
        vertices = slots % self.size
        degrees = self._degrees.take(vertices)
        arcs = ragged.concat_ranges(self._first_arcs.take(vertices), degrees)
        heads = slots.repeat(degrees)
        hours = tail_labels.real.repeat(degrees)
        heads += self._shifts.take(arcs)
        hours += self._hours.take(arcs)
        # Prefilter on hours, which rejects most candidates and is cheaper than comparing full labels.
        viable = np.flatnonzero(hours <= labels.real[heads])
        heads = heads.take(viable)
        candidates = hours.take(viable).astype(complex)
        candidates.imag = tail_labels.imag.repeat(degrees).take(
            viable
        ) + self._ties.take(arcs.take(viable))
        improved = np.flatnonzero(candidates < labels.take(heads))
        heads = heads.take(improved)
        candidates = candidates.take(improved)
        np.minimum.at(labels, heads, candidates)
        return heads, candidates.real

    def step_back(
        self, labels: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find each slot's shortest-path predecessor, breaking ties by lowest road ID.

        For slots with a predecessor in this tile, returns the index into `slots`, the arc and
        the predecessor slot.
        """
        tail_idx, arcs, heads = self._fan_out(slots)
        on_path = np.flatnonzero(
            labels[heads] + self._steps(arcs) == labels[slots][tail_idx]
        )
        selected = on_path[np.diff(tail_idx[on_path], prepend=-1) > 0]
        return tail_idx[selected], arcs[selected], heads[selected]


class Search:
    """The computed labels of one tile for a batch of roots.

    `queries` has columns `root, vertex, hours, tie`. Rows with non-null hours are seeds, and the
    rest are targets. A root with targets stops searching once they are all settled.
    Rows with a null vertex are passed through in `remarks` for the `read_*` functions.
    """

    def __init__(self, tile: Tile, queries: pa.Table):
        self.tile = tile
        self.roots = np.unique(queries["root"].to_numpy())
        self.remarks = queries.filter(queries["vertex"].is_null())
        queries = queries.filter(queries["vertex"].is_valid())
        slots = self.rows(queries) * tile.size + tile.positions(queries)
        is_seed = queries["hours"].is_valid().to_numpy()
        seeds = queries.filter(is_seed)
        self.seeds = slots[is_seed]
        self.asked = _distinct(slots[~is_seed])
        self.seed_labels = seeds["hours"].to_numpy() + seeds["tie"].to_numpy() * 1j
        self.labels = np.full(len(self.roots) * tile.size, tile.unreached)
        np.minimum.at(self.labels, self.seeds, self.seed_labels)
        # Offset each root's hours by its earliest seed so that all roots advance in the same steps.
        hours = self.labels.real.reshape(-1, tile.size)
        hour_offsets = np.nan_to_num(hours.min(axis=1, keepdims=True), posinf=0.0)
        hours -= hour_offsets
        tile.relax(self.labels, self.seeds, self.asked)
        hours += hour_offsets

    def rows(self, queries: pa.Table) -> np.ndarray:
        return self.roots.searchsorted(queries["root"].to_numpy())

    def reached(self, slots: np.ndarray) -> np.ndarray:
        return slots[self.labels[slots] != self.tile.unreached]

    def vertices(self, slots: np.ndarray) -> np.ndarray:
        return self.tile.vertices[slots % self.tile.size]

    def describe(self, slots: np.ndarray) -> dict:
        return {
            "root": self.roots[slots // self.tile.size],
            "vertex": self.vertices(slots),
            "hours": self.labels.real[slots],
            "tie": self.labels.imag[slots].astype(np.int64),
        }


def _explode_gates(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Explode `gates, gate_hours` into `vertex, hours` rows, and also return the list lengths."""
    (vertices, sizes), (hours, _) = (
        ragged.from_arrow(rows[name].combine_chunks())
        for name in ("gates", "gate_hours")
    )
    return pa.table({"vertex": vertices, "hours": hours}), sizes


def _explode_frontier(queries: pa.Table) -> pa.Table:
    """Explode gate lists into seed rows, or into `root, place` rows for covered components."""
    gates, sizes = _explode_gates(queries)
    gates = gates.append_column("root", [queries["root"].to_numpy().repeat(sizes)])
    covered = gates["hours"].to_numpy() == COVERED
    seeds = gates.append_column("tie", [np.zeros(len(gates))]).filter(~covered)
    covered_gates = (
        gates.filter(covered)
        .select(["root", "vertex"])
        .rename_columns(["root", "place"])
    )
    return pa.concat_tables([seeds, covered_gates], promote_options="default")


def search_in_batches(tile: Tile, queries: pa.Table) -> Iterator[Search]:
    queries = queries.sort_by("root")
    _, root_offsets = np.unique(queries["root"].to_numpy(), return_index=True)
    # In high-degree graphs, a vertex's pending frontier entries use more memory than its label.
    size_per_root = max(tile.size, len(tile.roads) // ARCS_PER_LABEL)
    bounds = [*root_offsets[:: max(LABELS_PER_BATCH // size_per_root, 1)], len(queries)]
    for start, stop in zip(bounds, bounds[1:]):
        batch = queries[start:stop]
        yield Search(
            tile, _explode_frontier(batch) if "gates" in batch.column_names else batch
        )


def read_labels(search: Search, _notes: pa.Table) -> dict:
    """Return the labels of all reached targets."""
    return search.describe(search.reached(search.asked))


def _border_slots(search: Search, borders: pa.Table) -> np.ndarray:
    row_offsets = np.arange(len(search.roots))[:, None] * search.tile.size
    return row_offsets + search.tile.positions(borders)


def read_borders(search: Search, borders: pa.Table) -> dict:
    """Return the labels of all reached border vertices."""
    return search.describe(search.reached(_border_slots(search, borders).ravel()))


def read_gates(search: Search, borders: pa.Table) -> dict:
    """Return the labels of gates: border vertices whose shortest path crosses no other border.

    Requires a search run with `counts_borders`.
    """
    slots = _border_slots(search, borders).ravel()
    return search.describe(slots[search.labels.imag[slots] == 0])


def read_arrivals(search: Search, places: pa.Table) -> dict:
    """Return the hours for each `root, place` trip in `search.remarks` via the place's best gate."""
    trips, tile = search.remarks, search.tile
    place_idx = pd.Index(places["place"].to_numpy()).get_indexer(
        trips["place"].to_numpy()
    )
    rows = search.rows(trips)
    hours = np.empty(len(trips))
    for start in range(0, len(trips), TRIPS_PER_BATCH):
        batch = slice(start, start + TRIPS_PER_BATCH)
        gates, sizes = _explode_gates(places.take(place_idx[batch]))
        slots = rows[batch].repeat(sizes) * tile.size + tile.positions(gates)
        candidate_hours = search.labels.real[slots] + gates["hours"].to_numpy()
        hours[batch] = np.minimum.reduceat(candidate_hours, ragged.starts(sizes))
    reachable = np.isfinite(hours)
    trips = trips.filter(reachable)
    return {"root": trips["root"], "vertex": trips["place"], "hours": hours[reachable]}


def read_improved_borders(search: Search, borders: pa.Table) -> dict:
    """Return the labels of border vertices that are newly reached or improve on their seed label."""
    slots = search.reached(_border_slots(search, borders).ravel())
    unchanged = search.seeds[search.labels[search.seeds] == search.seed_labels]
    return search.describe(np.setdiff1d(slots, unchanged))


def read_fringe(search: Search, borders: pa.Table) -> dict:
    """Return the `gates, gate_hours` that seed the search for each root and reachable `goal` tile.

    `borders` holds the `border_depths` of the goal tiles. A component is covered if arrival time
    plus depth is below the limit at all of its borders. Covered components need no search and are
    represented by a single gate.
    """
    borders = borders.sort_by([("goal", "ascending"), ("piece", "ascending")])
    vertices, goals, components, depths, border_counts = (
        borders[name].to_numpy()
        for name in ("vertex", "goal", "piece", "depth", "piece_borders")
    )
    groups = np.cumsum(
        (np.diff(goals, prepend=-1) != 0) | (np.diff(components, prepend=-1) != 0)
    )
    positions = search.tile.positions(borders)
    limit = search.tile.unreached.real
    results = []
    for root, labels in zip(search.roots, search.labels.reshape(-1, search.tile.size)):
        border_idx = np.flatnonzero(labels.real[positions] < limit)
        hours = labels.real[positions[border_idx]]
        group = groups[border_idx]
        covered = (
            np.bincount(group, hours + depths[border_idx] < limit)[group]
            == border_counts[border_idx]
        )
        keep = ~covered | (np.diff(group, prepend=-1) != 0)
        border_idx = border_idx[keep]
        hours = np.where(covered, COVERED, hours)[keep]
        reached_goals, sizes = np.unique(goals[border_idx], return_counts=True)
        results.append(
            (
                np.full(len(sizes), root),
                reached_goals,
                sizes,
                vertices[border_idx],
                hours,
            )
        )
    roots, reached_goals, sizes, gates, hours = map(np.concatenate, zip(*results))
    gate_columns = {
        "gates": ragged.to_arrow(gates, sizes),
        "gate_hours": ragged.to_arrow(hours, sizes),
    }
    return {"root": roots, "goal": reached_goals} | gate_columns


def read_totals(search: Search, weights: pa.Table) -> dict:
    """Sum each weight column per root over its reached vertices and covered components."""
    tile, covered_gates = search.tile, search.remarks
    gate_vertices = covered_gates.select(["place"]).rename_columns(["vertex"])
    covered = np.zeros((len(search.roots), tile.size), bool)
    covered[search.rows(covered_gates), tile.pieces[tile.positions(gate_vertices)]] = (
        True
    )
    vertex_idx = tile.positions(weights)
    reached = (
        (search.labels != tile.unreached)
        .reshape(-1, tile.size)
        .take(vertex_idx, axis=1)
    )
    reached |= covered.take(tile.pieces[vertex_idx], axis=1)
    columns = [name for name in weights.column_names if name != "vertex"]
    return {"root": search.roots} | {
        name: reached @ weights[name].to_numpy() for name in columns
    }


def _trace_legs(
    search: Search, borders: pa.Table, entry_slots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the active legs, their roads and their next vertices at each backtracking step."""
    tile = search.tile
    is_interior = np.ones(tile.size, bool)
    is_interior[tile.positions(borders)] = False
    legs = np.arange(len(entry_slots))
    slots = entry_slots
    while len(legs):
        active_idx, arcs, slots = tile.step_back(search.labels, slots)
        yield legs[active_idx], tile.roads[arcs], search.vertices(slots)
        unfinished = is_interior[slots % tile.size]
        legs = legs[active_idx][unfinished]
        slots = slots[unfinished]


def read_legs(search: Search, borders: pa.Table) -> dict:
    """Return the path from each target vertex towards its root, up to the first border vertex.

    `roads` is in driving order, and `nodes` holds the exit vertex of each road.
    """
    entry_slots = search.reached(search.asked)
    steps = map(np.stack, _trace_legs(search, borders, entry_slots))
    all_steps = np.concatenate([np.empty((3, 0), np.int64), *steps], axis=1)
    legs, roads, nodes = all_steps[:, np.argsort(all_steps[0], kind="stable")]
    entry_idx, sizes = np.unique(legs, return_counts=True)
    path_columns = {
        "roads": ragged.to_arrow(roads, sizes),
        "nodes": ragged.to_arrow(nodes, sizes),
    }
    return search.describe(entry_slots[entry_idx]) | path_columns


def read_leg_ends(search: Search, borders: pa.Table) -> dict:
    """Return each leg's first road and exit vertex without keeping the full path in memory."""
    entry_slots = search.reached(search.asked)
    first_roads, exits = np.zeros((2, len(entry_slots)), np.int64)
    has_leg = np.zeros(len(entry_slots), bool)
    for step, (legs, roads, nodes) in enumerate(
        _trace_legs(search, borders, entry_slots)
    ):
        if not step:
            has_leg[legs], first_roads[legs] = True, roads
        exits[legs] = nodes
    starts = search.describe(entry_slots[has_leg])
    ends = {"first_road": first_roads[has_leg], "exit": exits[has_leg]}
    return {"root": starts["root"], "vertex": starts["vertex"]} | ends


def chain_legs(rows: pa.Table) -> pa.Table:
    """Chain one root's legs into a path from each origin (a row with a null `exit`).

    Legs from different tiles that start at the same vertex are deduplicated by lowest `first_road`.
    """
    legs = rows.drop_null().sort_by("first_road")
    legs = legs.take(np.unique(legs["vertex"].to_numpy(), return_index=True)[1])
    starts = pd.Index(legs["vertex"].to_numpy())
    next_leg_idx = starts.get_indexer(legs["exit"].to_numpy())
    origins = rows.filter(rows["exit"].is_null())["vertex"].to_numpy()
    leg_idx, steps = starts.get_indexer(origins), []
    while len(leg_idx):
        origins = origins[leg_idx >= 0]
        leg_idx = leg_idx[leg_idx >= 0]
        steps.append(np.stack([origins, np.full(len(leg_idx), len(steps)), leg_idx]))
        leg_idx = next_leg_idx[leg_idx]
    origins, positions, leg_idx = np.concatenate(steps, axis=1)
    path_legs = legs.take(leg_idx).select(["root", "vertex", "tile"])
    return path_legs.append_column("origin", [origins]).append_column(
        "position", [positions]
    )


def border_depths(links: pa.Table, borders: pa.Table) -> pa.Table:
    """Return each border `vertex` with its component (`piece`), component border count and `depth`.

    Depth is the maximum travel time from a border to any vertex that has it as its nearest border.
    """
    tile = Tile(links, SearchConfig())
    ids = borders["vertex"].to_numpy()
    zeros = np.zeros(len(ids))
    depths = np.zeros(len(ids))
    seeds = pa.table(
        {"root": zeros, "vertex": ids, "hours": zeros, "tie": np.arange(len(ids))}
    )
    labels = Search(tile, seeds).labels
    labels = labels[labels != tile.unreached]
    np.maximum.at(depths, labels.imag.astype(np.int64), labels.real)
    components = tile.pieces[tile.positions(borders)]
    border_counts = np.bincount(components)[components]
    return pa.table(
        {
            "vertex": ids,
            "piece": components,
            "piece_borders": border_counts,
            "depth": depths,
        }
    )


class _Ways(NamedTuple):
    """Paths between tile vertex indices `a < b`: direct links, or two-link paths through `via`."""

    a: np.ndarray
    b: np.ndarray
    via: np.ndarray
    labels: np.ndarray

    @classmethod
    def direct(cls, a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> "_Ways":
        return cls(
            np.minimum(a, b), np.maximum(a, b), np.full(len(a), -1, np.int32), labels
        )

    def take(self, rows: np.ndarray) -> "_Ways":
        return _Ways(*(values[rows] for values in self))

    def best(self) -> "_Ways":
        """Return the lowest-cost path for each vertex pair, keeping the last one on ties."""
        pair_ids, unique_pairs = pd.factorize(self.a.astype(np.int64) << 32 | self.b)
        rows = np.arange(len(pair_ids))
        for sort_key in (self.labels.real, self.labels.imag, -rows.astype(float)):
            minima = np.full(len(unique_pairs), np.inf)
            np.minimum.at(minima, pair_ids[rows], sort_key[rows])
            rows = rows[sort_key[rows] == minima[pair_ids[rows]]]
        return self.take(rows)

    def with_turns(self, degrees: np.ndarray) -> "_Ways":
        """Return these links followed by all two-link paths through low-degree vertices."""
        tails = np.r_[self.a, self.b]
        heads = np.r_[self.b, self.a]
        arcs = np.argsort(tails.astype(np.int64) << 32 | heads)
        tails = tails[arcs]
        heads = heads[arcs]
        labels = self.labels[arcs % len(self.a)]
        arcs = np.arange(len(arcs))
        pair_counts = (np.cumsum(degrees)[tails] - arcs - 1) * (
            degrees[tails] <= MAX_CONTRACTED_LINKS
        )
        first = arcs.repeat(pair_counts)
        second = ragged.concat_ranges(arcs + 1, pair_counts)
        two_link_paths = (
            heads[first],
            heads[second],
            tails[first],
            labels[first] + labels[second],
        )
        return _Ways(*map(np.concatenate, zip(self, two_link_paths)))


def _contract_vertices(links: _Ways, is_interior: np.ndarray) -> _Ways:
    """Replace interior vertices with shortcuts until none is within the contraction limits.

    Each pass contracts an independent set of vertices, preferring the lowest edge difference. It
    also drops links made redundant by a two-link path. Shortest-path labels between the remaining
    vertices are preserved.
    """
    size = len(is_interior)
    tie_breakers = np.random.default_rng(0).permutation(size)
    while len(links.a):
        degrees = np.bincount(np.r_[links.a, links.b], minlength=size)
        paths = links.with_turns(degrees).best()
        edge_diff = np.bincount(paths.via[paths.via >= 0], minlength=size) - degrees
        selected = (
            is_interior
            & (degrees > 0)
            & (degrees <= MAX_CONTRACTED_LINKS)
            & (edge_diff <= LINKS_PER_CONTRACTION)
        )
        ranks = edge_diff * size + tie_breakers
        conflicts = links.take(selected[links.a] & selected[links.b])
        selected[
            np.where(ranks[conflicts.a] > ranks[conflicts.b], conflicts.a, conflicts.b)
        ] = False
        remaining = paths.take(
            ~selected[paths.a]
            & ~selected[paths.b]
            & ((paths.via < 0) | selected[paths.via])
        )
        links = _Ways.direct(remaining.a, remaining.b, remaining.labels)
        if not selected.any():
            break
    return links


def shortcuts(links: pa.Table, borders: pa.Table) -> pa.Table:
    """Contract a tile to a core graph of its borders and the vertices shared by many shortest paths.

    The minimum travel time and hop-count tie-breaker between core vertices are preserved. A clique
    over the borders alone would need a quadratic number of links. Isolated borders get a self-loop
    so that every border appears in the overlay graph.
    """
    if not len(borders):
        return links[:0]
    links = links.sort_by([("curve", "ascending"), ("id", "ascending")])
    endpoints, ids = pd.factorize(
        np.column_stack([links[side].to_numpy() for side in "ab"]).ravel()
    )
    a, b = endpoints.astype(np.int32).reshape(-1, 2).T
    hours = np.rint(links["travel_cost"].to_numpy() / TICK_HOURS) * TICK_HOURS
    direct_links = (
        _Ways.direct(a, b, hours + links["hops"].to_numpy() * 1j).take(a != b).best()
    )
    is_border = np.isin(ids, borders["vertex"].to_numpy())
    core = _contract_vertices(direct_links, ~is_border)
    isolated = np.setdiff1d(np.flatnonzero(is_border), np.r_[core.a, core.b])
    labels = np.r_[core.labels, np.zeros(len(isolated))]
    return pa.table(
        {
            "a": ids[np.r_[core.a, isolated]],
            "b": ids[np.r_[core.b, isolated]],
            "id": np.arange(len(labels)),
            "travel_cost": labels.real.copy(),
            "hops": labels.imag.astype(np.int64),
            "curve": np.full(len(labels), links["curve"].to_numpy().min()),
        }
    )
