"""Link similar members within groups of any size, without materializing all pairs.

Each group is split into blocks of bounded weight, and its most typical member, the hub, is
replicated to every block. A task compares the members of a block, skips pairs that are already
connected, and emits at most one edge per member. This resolves small groups, and large ones whose
members all connect to the hub, in linear time. In a second pass, members not connected to the hub
(flagged `stray`) probe the other blocks, so no link is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from roadtide.functions import ragged
from roadtide.llm import arrays
from roadtide.llm.memory import with_memory_release
from roadtide.operators.graphs import connected_components
from roadtide.runtime import (
    compact,
    broadcast_if_small,
    materialize,
    materialize_counted,
    release,
)

# Identifies one block of a group, alone or with one bucket (`party`) of probe rows (`guest`).
_COMPARISON_KEY = ["group", "block", "party"]
_MEMBER_COLUMNS = [*_COMPARISON_KEY, "node", "weight", "blocks"]
_RESULT_SCHEMA = (
    ", ".join(f"{name} long" for name in [*_MEMBER_COLUMNS, "leader"])
    + ", stray boolean"
)
_MAX_BATCH_WEIGHT = 1024


class MemberSets:
    """Members' value lists, indexed for overlap lookups within each comparison key."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray, key_ids: np.ndarray):
        self.sizes = sizes
        self._firsts = ragged.starts(sizes)
        salted = values.astype(np.uint64) + arrays.splitmix64(
            key_ids.view(np.uint64)
        ).repeat(sizes)
        self._codes, uniques = pd.factorize(salted)
        self._places = np.zeros(len(uniques), np.int32)

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the 1-based position in member `a` of each value of member `b`, or 0 if absent.

        All pairs with the same comparison key must have the same member `a`.
        """
        pivots = np.unique(a)
        pivot_codes = self._codes[
            ragged.concat_ranges(self._firsts[pivots], self.sizes[pivots])
        ]
        self._places[pivot_codes] = ragged.concat_ranges(
            np.ones_like(pivots), self.sizes[pivots]
        )
        positions = self._places[
            self._codes[ragged.concat_ranges(self._firsts[b], self.sizes[b])]
        ]
        self._places[pivot_codes] = 0
        return positions


PayloadReader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
Test = Callable[[MemberSets, np.ndarray, np.ndarray], np.ndarray]


def find_components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    read: PayloadReader,
    test: Test,
    block_weight: int,
) -> DataFrame:
    """Return `node, component`, linking pairs within the same group that satisfy `test`.

    `members` has `group, node, weight, typicality`; a node may be in many groups. `payloads` is a
    materialized table of `node, payload`, which `read` converts to flat value lists and their
    sizes. Nodes with no edges are omitted.
    """

    def compare_blocks(assignments: DataFrame, visiting: bool) -> DataFrame:
        joined = assignments.select(*_MEMBER_COLUMNS, "guest").join(
            broadcast_if_small(payloads), "node"
        )
        ordered = joined.repartition(*_COMPARISON_KEY).sortWithinPartitions(
            *_COMPARISON_KEY, desc("guest")
        )
        compare_fn = partial(_compare_batches, read=read, test=test, visiting=visiting)
        return compact(
            ordered.mapInArrow(with_memory_release(compare_fn), _RESULT_SCHEMA)
        )

    num_buckets = ceil(F.sum("weight") / block_weight)
    groups = members.groupBy("group").agg(
        count("*").alias("size"),
        num_buckets.alias("blocks"),
        max_by("node", "typicality").alias("hub"),
    )
    groups = materialize(compact(groups.where("size > 1")))
    assignments = members.join(broadcast_if_small(groups), "group").withColumn(
        "guest", col("node") == col("hub")
    )
    assignments = assignments.withColumn(
        "block", _assign_or_replicate("blocks", everywhere=col("guest"))
    )
    first_pass, unresolved_count = materialize_counted(
        compare_blocks(
            assignments.withColumn("party", lit(0).cast("long")), visiting=False
        ),
        col("stray"),
    )
    results = first_pass
    to_release = [groups, first_pass]
    if unresolved_count:
        bucket_counts = (
            first_pass.where("stray").groupBy("group").agg(num_buckets.alias("parties"))
        )
        bucket_counts = materialize(compact(bucket_counts))
        probe_flags = when(col("stray"), lit([False, True])).otherwise(lit([False]))
        assignments = first_pass.withColumnRenamed("block", "home").join(
            broadcast_if_small(bucket_counts), "group"
        )
        assignments = assignments.withColumn("guest", explode(probe_flags))
        assignments = assignments.withColumn(
            "party", _assign_or_replicate("parties", everywhere=~col("guest"))
        )
        other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), col("home"))
        target_blocks = when(col("guest"), other_blocks).otherwise(array("home"))
        results = first_pass.union(
            compare_blocks(
                assignments.withColumn("block", explode(target_blocks)), visiting=True
            )
        )
        to_release.append(bucket_counts)
    edges = results.where("node != leader").selectExpr("node AS a", "leader AS b")
    components = connected_components(edges)
    release(*to_release)
    return components


def _assign_or_replicate(count_col: str, everywhere: Column) -> Column:
    """Hash each node to one of `count_col` buckets, or replicate it to all if `everywhere`."""
    bucket = array(pmod(xxhash64(lit(count_col), "node"), col(count_col)))
    return explode(
        when(everywhere, sequence(lit(0), col(count_col) - 1)).otherwise(bucket)
    )


def _rebatch_by_comparison_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of bounded weight, never splitting a comparison key."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        starts, sizes = arrays.find_runs(
            *(batch[name].to_numpy() for name in _COMPARISON_KEY)
        )
        weights = arrays.segment_sums(batch["weight"].to_numpy(), sizes)
        for key_slice in arrays.slice_by_weight(weights[:-1], _MAX_BATCH_WEIGHT):
            yield batch[starts[key_slice.start] : starts[key_slice.stop]]
        remainder = [batch[start:] for start in starts[-1:]]
    yield from remainder


def _compare_batches(
    batches: Iterator[pa.RecordBatch], read: PayloadReader, test: Test, visiting: bool
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_comparison_key(batches):
        starts, sizes = arrays.find_runs(
            *(batch[name].to_numpy() for name in _COMPARISON_KEY)
        )
        sets = MemberSets(*read(batch["payload"]), arrays.parent_indices(sizes))
        probe_counts = arrays.segment_sums(
            batch["guest"].to_numpy(zero_copy_only=False), sizes
        )
        pivot_counts = probe_counts if visiting else sizes - 1
        roots = _find_representatives(
            starts,
            pivot_counts,
            starts + probe_counts,
            starts + sizes,
            partial(test, sets),
        )
        is_multi_block = batch["blocks"].to_numpy() > 1
        result = batch.select(_MEMBER_COLUMNS).append_column(
            "leader", batch["node"].take(roots)
        )
        is_unresolved = is_multi_block & (roots != roots[starts].repeat(sizes))
        keep_mask = (roots != np.arange(len(roots))) | (is_multi_block & (not visiting))
        yield result.append_column("stray", pa.array(is_unresolved)).filter(keep_mask)


def _find_representatives(
    starts: np.ndarray,
    pivot_counts: np.ndarray,
    block_starts: np.ndarray,
    ends: np.ndarray,
    predicate: Callable,
) -> np.ndarray:
    """Return the index of each row's component representative.

    For each comparison key, the first `pivot_counts` rows are compared one at a time with the
    later non-probe rows, which begin at `block_starts`. Each step is vectorized across all keys.
    """
    roots = np.arange(ends[-1])
    for step in range(pivot_counts.max()):
        active_keys = np.flatnonzero(pivot_counts > step)
        pivots = starts[active_keys] + step
        candidate_starts = np.maximum(pivots + 1, block_starts[active_keys])
        counts = ends[active_keys] - candidate_starts
        a = pivots.repeat(counts)
        b = ragged.concat_ranges(candidate_starts, counts)
        is_disconnected = roots[a] != roots[b]
        if is_disconnected.any():
            a, b = a[is_disconnected], b[is_disconnected]
            is_match = predicate(a, b)
            root_mapping = np.arange(len(roots))
            root_mapping[roots[b[is_match]]] = roots[a[is_match]]
            roots = root_mapping[roots]
    return roots
