"""Near-duplicate detection with bottom-k MinHash sketches, verified by exact Jaccard similarity.

1. Hash the shingles with a single hash function and keep each document's k smallest as its sketch.
   Documents with identical shingle sets collapse into one node, however many there are.
2. Find overlapping sketches through an inverted index with prefix filtering: each sketch is
   indexed only under its rarest values, enough that a similar sketch must share at least one.
3. Within each posting list, estimate similarity from the k smallest values of the union of two
   sketches. Nodes that may be similar form candidate groups.
4. Within each candidate group, compare the full shingle sets. The connected components of the
   verified pairs are the duplicate groups.

Shingles are compared by their 64-bit hashes. Posting lists and candidate groups are not capped.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from roadtide.functions import ragged
from roadtide.llm import arrays, linking, texts
from roadtide.llm.bloom import BloomFilter
from roadtide.llm.frames import short_lived_shuffles, nest_columns, unnest_columns
from roadtide.runtime import (
    compact,
    broadcast_if_small,
    materialize,
    materialize_counted,
    release,
)

_SKETCH_SCHEMA = "n_shingles long, digest binary, sketch array<long>"
_SHINGLES_PER_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    `miss_chance` bounds the sketches' false negative rate for a pair exactly at the threshold; the
    rate drops steeply above it. A task compares blocks of about `sketches_per_block` sketches or
    `texts_per_block` texts, where a long text counts once per thousand shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-6
    sketches_per_block: int = 256
    texts_per_block: int = 64

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not self.least_overlap
        ):
            raise ValueError(
                "shingles need a word, and the sketch must suit the threshold"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def least_overlap(self) -> int:
        """Lower bound on shared values in a similar pair's union sketch, given `miss_chance`."""
        k, p = self.sketch_size, self.threshold
        pmf = (math.comb(k, x) * p**x * (1 - p) ** (k - x) for x in range(k))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def shingle_sets(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, flattened, and the count per text."""
        words = texts.words(*texts.terminated_bytes(pc.ascii_lower(block)))
        hashes = words.hashes()
        word_counts = words.per_text
        counts = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        starts = ragged.concat_ranges(ragged.starts(word_counts), counts)
        text_lengths = word_counts.repeat(counts)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = arrays.splitmix64(
                shingles
                + hashes.take(starts + offset, mode="clip") * (offset < text_lengths)
            )
        for text_shingles in np.split(shingles, counts.cumsum()):
            text_shingles.sort()
        text_idx = arrays.parent_indices(counts)
        distinct_idx, _ = arrays.find_runs(text_idx, shingles)
        return shingles[distinct_idx], np.bincount(
            text_idx[distinct_idx], minlength=len(block)
        )

    def describe(self, block: pa.Array) -> pa.Array:
        shingles, sizes = self.shingle_sets(block)
        digests = map(xxhash.xxh3_128_digest, np.split(shingles, sizes.cumsum()[:-1]))
        sketch_sizes = np.minimum(sizes, self.sketch_size)
        bottom_k = shingles[ragged.concat_ranges(ragged.starts(sizes), sketch_sizes)]
        return arrays.to_struct_array(
            n_shingles=sizes,
            digest=pa.array(digests, pa.binary()),
            sketch=ragged.to_arrow(bottom_k.view(np.int64), sketch_sizes),
        )

    def plausible(
        self, sketches: linking.MemberSets, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Check whether two sketches share enough of the bottom-k values of their union."""
        pos_in_a = sketches.places(a, b)
        sizes = sketches.sizes[b]
        is_shared = pos_in_a > 0
        overlap = arrays.segment_sums(is_shared, sizes)
        pos_in_b = np.flatnonzero(is_shared) - ragged.starts(sizes).repeat(overlap)
        pos_in_union = (
            pos_in_a[is_shared]
            + pos_in_b
            - ragged.concat_ranges(np.zeros_like(overlap), overlap)
        )
        bottom_k_overlap = arrays.segment_sums(
            pos_in_union <= self.sketch_size, overlap
        )
        union_size = np.minimum(sketches.sizes[a] + sizes - overlap, self.sketch_size)
        return bottom_k_overlap * self.sketch_size >= self.least_overlap * union_size

    def similar(
        self, sets: linking.MemberSets, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        overlap = arrays.segment_sums(sets.places(a, b) > 0, sets.sizes[b])
        union_size = sets.sizes[a] + sets.sizes[b] - overlap
        return overlap * self.ratio.denominator >= self.ratio.numerator * union_size


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for every row, dropping other columns.

    ASCII letters are lower-cased, and a text shorter than one shingle is treated as a single
    shingle. Null texts and texts with no words have no shingles and never match.
    `component_id` is the smallest id in the connected component, and `kept` marks rows with that
    id. Rows with a null id still connect other rows, but have a null `component_id` unless their
    component contains a non-null id. Rows that share an id are each matched on their own text.
    The similarity threshold is inclusive.
    """
    with short_lived_shuffles(docs.sparkSession), _with_representatives(
        docs, similarity
    ) as resolved:
        result_exprs = (
            "keeper.doc_id AS component_id",
            "keeper.doc_id <=> key.doc_id AS kept",
        )
        return materialize(
            resolved.selectExpr("key.doc_id", "n_shingles", *result_exprs)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `find_duplicate_groups` group, choosing the smallest id."""
    with short_lived_shuffles(docs.sparkSession), _with_representatives(
        docs, similarity
    ) as resolved:
        duplicates = resolved.filter("place != kept_place").selectExpr(
            "key", "key = keeper AS twin"
        )
        duplicates, repeated_key_count = materialize_counted(
            compact(duplicates.distinct()), col("twin")
        )
    keyed_docs = _with_doc_key(docs)
    deduplicated = keyed_docs.join(broadcast_if_small(duplicates), "key", "left_anti")
    if repeated_key_count:
        repeated_docs = keyed_docs.join(
            broadcast_if_small(duplicates.filter("twin")), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(repeated_docs.dropDuplicates(["key"]))
    return unnest_columns(deduplicated)


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Nest each row and add a `key` that sorts by id, nulls last, then by text hash."""
    key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("variant")
    )
    return nest_columns(docs, key=key, text="text")


@contextmanager
def _with_representatives(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield a DataFrame that maps each row to its duplicate group's representative.

    It has `key`, a unique row id (`place`), `n_shingles`, and the representative's key (`keeper`)
    and row id (`kept_place`). The underlying sketches are released when the context exits.
    """
    keyed_docs = _with_doc_key(docs).drop("row")
    sketch_col = texts.per_text(similarity.describe, _SKETCH_SCHEMA, "text")
    sketches = keyed_docs.select("key", sketch_col.alias("description"))
    row_id = monotonically_increasing_id().alias("place")
    sketches = materialize(sketches.select("key", row_id, "description.*"))
    first_row = F.min(struct("key", col("place").alias("node"), "n_shingles", "sketch"))
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row.alias("first"))
    )
    nodes = materialize(distinct_sets.select("digest", "first.*"))

    candidates = _find_candidate_groups(nodes, similarity)
    components = _verify_candidates(candidates, nodes, keyed_docs, similarity)

    grouped = nodes.join(broadcast_if_small(components), "node", "left")
    node_ref = struct(col("key").alias("keeper"), col("node").alias("kept_place"))
    representatives = (
        grouped.dropna(subset="component")
        .groupBy("component")
        .agg(F.min(node_ref).alias("best"))
    )
    representatives = materialize(compact(representatives))
    grouped = grouped.withColumn("component", coalesce("component", "node"))
    digest_lookup = grouped.join(
        broadcast_if_small(representatives), "component", "left"
    )
    digest_lookup = digest_lookup.select(
        "digest", coalesce("best", node_ref).alias("best")
    )
    yield sketches.join(digest_lookup, "digest", "left").selectExpr(
        "key",
        "place",
        "n_shingles",
        "coalesce(best.keeper, key) AS keeper",
        "coalesce(best.kept_place, place) AS kept_place",
    )
    release(sketches, nodes, candidates, components, representatives)


def _find_candidate_groups(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `group, node, weight, typicality` for nodes whose sketch is similar to another's."""
    postings = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    value_counts = materialize(
        compact(postings.groupBy("value").count().filter("count > 1"))
    )

    size = col("n_shingles")
    ratio = similarity.ratio
    threshold_overlap = ceil(size * ratio.numerator / ratio.denominator)
    # Any set similar to one this small fits entirely in a sketch, so the overlap bound is exact.
    is_small = size * ratio.denominator <= similarity.sketch_size * ratio.numerator
    min_overlap = least(threshold_overlap, when(~is_small, similarity.least_overlap))
    # Prefix filter: two sketches with `min_overlap` common values must share one outside their
    # `min_overlap - 1` most frequent.
    by_frequency = sort_array(collect_list(struct("count", "value")))["value"]
    prefix = F.slice(by_frequency, 1, greatest(count("*") - min_overlap + 1, lit(0)))
    postings_by_node = (
        postings.join(broadcast_if_small(value_counts), "value")
        .repartition("node")
        .groupBy("node", size)
    )
    prefixes = postings_by_node.agg(
        prefix.alias("lists"), F.sum(log("count")).alias("typicality")
    )
    prefixes = materialize(compact(prefixes.filter(F.size("lists") > 0)))

    # The upper 32 bits preserve the order of the hashes and are precise enough for an estimate.
    truncated_sketch = transform(
        "sketch", lambda value: shiftright(value, 32).cast("int")
    )
    components = linking.find_components_within_groups(
        prefixes.selectExpr(
            "explode(lists) AS group", "node", "1L AS weight", "typicality"
        ),
        nodes.select("node", truncated_sketch.alias("payload")),
        ragged.from_arrow,
        similarity.plausible,
        similarity.sketches_per_block,
    )
    weight = ceil(size / _SHINGLES_PER_WEIGHT).alias("weight")
    grouped = prefixes.join(
        broadcast_if_small(components.toDF("node", "group")), "node"
    )
    candidates = materialize(grouped.select("group", "node", weight, "typicality"))
    release(value_counts, prefixes, components)
    return candidates


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    keyed_docs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return `node, component` using exact full-text similarity within each candidate group.

    A Bloom filter drops non-candidate texts, which are the majority, before any shuffle.
    """
    candidate_keys = nodes.select("node", "key").join(
        broadcast_if_small(candidates), "node", "left_semi"
    )
    candidate_keys, key_count = materialize_counted(candidate_keys)
    prefiltered = (
        BloomFilter(candidate_keys, "key", key_count)
        .probe(keyed_docs)
        .filter("possible_hit")
    )
    candidate_texts = prefiltered.join(
        broadcast_if_small(candidate_keys), "key"
    ).select("node", make_valid_utf8("text"))
    payloads = materialize(
        candidate_texts.toDF("node", "payload").dropDuplicates(["node"])
    )
    components = linking.find_components_within_groups(
        candidates,
        payloads,
        similarity.shingle_sets,
        similarity.similar,
        similarity.texts_per_block,
    )
    release(candidate_keys, payloads)
    return components
