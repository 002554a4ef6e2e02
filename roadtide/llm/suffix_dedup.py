"""Exact substring deduplication across documents, using a distributed suffix array.

Suffixes are range-partitioned by prefix, using splitters drawn from a sample. Each bucket is
sorted in one task by multikey quicksort, and matches that cross a bucket boundary are found with
a join. A splitter can divide a run of equal suffixes, which avoids skew: a passage shared by a
third of all documents is spread over many buckets. Matching compares bytes, never hashes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from roadtide.functions import ragged
from roadtide.llm import arrays, suffix_buckets, texts
from roadtide.llm.frames import short_lived_shuffles, nest_columns, unnest_columns
from roadtide.llm.memory import release_unused_memory, with_memory_release
from roadtide.runtime import (
    broadcast_if_small,
    materialize,
    materialize_counted,
    parallelism,
    release,
)

# Splitters are broadcast at 24 bytes each, so cap their number and let buckets grow instead.
MAX_BUCKETS = 2**22

_BLOCK_BYTES = 5 * 2**20
_EXCERPTS_PER_BUCKET = 256
_WINDOWS_PER_EXCERPT = 64
_KEYS_PER_BUCKET = 4 * _EXCERPTS_PER_BUCKET
_RESULT_SCHEMA = """n_bytes long, n_removed long, removed_spans array<struct<start: int, end: int>>,
    kept_bytes binary, kept_text string"""


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 3 * 2**20
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs under a smaller `doc_id`.

    Substrings are matched on the original input and never span documents. Adds `n_bytes`,
    `n_removed`, `removed_spans` (zero-based, half-open byte ranges), the exact `kept_bytes`, and
    `kept_text`, which also drops the remaining bytes of any partially removed character.

    Repeats within one text, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching. Nothing is removed from null or short texts. `bucket_bytes` is the
    amount of text whose suffixes one task sorts, which takes about 40 times as much memory.
    """
    if not suffix_buckets.PREFIX_BYTES <= length <= 10_000:
        raise ValueError(f"length must be from {suffix_buckets.PREFIX_BYTES} to 10,000")
    keyed_docs = _with_text_variant(docs)
    with short_lived_shuffles(docs.sparkSession):
        spans = _find_duplicate_spans(
            keyed_docs.filter("doc_id IS NOT NULL").drop("row"), length, bucket_bytes
        )
    with_spans = keyed_docs.join(
        broadcast_if_small(spans), ["doc_id", "variant"], "left"
    )
    deduped = texts.nondeterministic_udf(_remove_spans_from_batches, _RESULT_SCHEMA)(
        "text", "starts", "ends"
    )
    result = with_spans.select("row", deduped.alias("remains")).select(
        "row", "remains.*"
    )
    return unnest_columns(result, *result.columns[1:])


def _with_text_variant(docs: DataFrame) -> DataFrame:
    """Nest each row, adding a binary `text` and a `variant` that distinguishes an id's texts."""
    text = coalesce("text", lit("")).cast("binary")
    nested = nest_columns(docs, doc_id=col("doc_id").cast("long"), text=text)
    duplicate_ids = materialize(nested.groupBy("doc_id").count().filter("count > 1"))
    variant = when(col("count").isNull(), 0).otherwise(xxhash64("text"))
    with_counts = nested.join(broadcast_if_small(duplicate_ids), "doc_id", "left")
    return with_counts.withColumn("variant", variant).drop("count")


def _sample_splitters(docs: DataFrame, length: int, bucket_bytes: int) -> np.ndarray:
    """Return evenly spaced keys from the sorted suffixes of excerpts sampled across all texts."""
    stride = max(1, bucket_bytes // _EXCERPTS_PER_BUCKET)
    seed = xxhash64("doc_id", F.length("text"))
    first = pmod(seed, lit(stride)).cast("int")
    last = F.length("text") - length
    starts = when(first <= last, sequence(first, last, lit(stride)))
    size = lit(length + _WINDOWS_PER_EXCERPT - 1)
    excerpts = explode(transform(starts, lambda start: substr("text", start + 1, size)))

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts.flat_bytes(batch["excerpt"])
            text_idx, positions, _, _ = suffix_buckets.select_suffixes(
                data, offsets, length
            )
            keys = suffix_buckets.sort_keys(
                data, positions, batch["seed"].to_numpy()[text_idx]
            )
            keys = texts.from_bytes(
                keys.view(np.uint8), keys.itemsize * np.arange(len(keys) + 1)
            )
            yield pa.record_batch({"key": keys.cast(pa.binary())})

    sample = docs.select(seed.alias("seed"), excerpts.alias("excerpt"))
    sample, n_keys = materialize_counted(sample.mapInArrow(extract_keys, "key binary"))
    n_buckets = min(
        max(n_keys / _KEYS_PER_BUCKET, 2 * parallelism(docs.sparkSession)), MAX_BUCKETS
    )
    sorted_keys = sample.orderBy("key").withColumn(
        "place", monotonically_increasing_id()
    )
    splitters = sorted_keys.filter(
        col("place") % max(math.ceil(n_keys / n_buckets), 1) == 0
    ).toArrow()
    release(sample)
    data, _ = texts.flat_bytes(splitters["key"].combine_chunks())
    return np.sort(data.view(suffix_buckets.SORT_KEY_DTYPE))


def _find_duplicate_spans(docs: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Return `doc_id, variant, starts, ends` for documents with duplicates. Spans may overlap."""
    spark = docs.sparkSession
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(docs, length, bucket_bytes)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_weight(
                _byte_lengths(batch["text"]), _BLOCK_BYTES
            ):
                yield from suffix_buckets.pack_suffixes(
                    batch[row_slice], splitters.value, length
                )

    def find_matches(packed: pa.Table) -> pa.Table:
        matches = suffix_buckets.search_bucket(packed, splitters.value, length)
        release_unused_memory()
        return matches

    buckets = docs.mapInArrow(
        with_memory_release(pack_batches), suffix_buckets.PACKED_SUFFIX_SCHEMA
    ).groupBy("bucket")
    bucket_results = materialize(
        buckets.applyInArrow(find_matches, suffix_buckets.MATCH_SCHEMA)
    )

    boundary_windows = bucket_results.filter("content IS NOT NULL")
    id_ranges = boundary_windows.groupBy("content").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    duplicates = materialize(id_ranges.filter("earliest < latest"))
    boundary_matches = boundary_windows.join(
        broadcast_if_small(duplicates), "content"
    ).filter("doc_id > earliest")
    matches = bucket_results.filter("content IS NULL").union(
        boundary_matches.select(bucket_results.columns)
    )
    spans = materialize(
        matches.groupBy("doc_id", "variant").agg(
            collect_list("start").alias("starts"), collect_list("end").alias("ends")
        )
    )
    release(bucket_results, duplicates)
    return spans


def _byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).to_numpy().astype(np.int64)


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for text, starts, ends in batches:
        for row_slice in arrays.slice_by_weight(
            _byte_lengths(text), 4 * texts.BLOCK_BYTES
        ):
            yield _remove_spans_from_block(
                text[row_slice], starts[row_slice], ends[row_slice]
            )


def _remove_spans_from_block(
    block: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    data, offsets = texts.flat_bytes(block)
    (starts, counts), (ends, _) = ragged.from_arrow(starts), ragged.from_arrow(ends)
    # Leave a gap after each text so that spans from different texts are never merged.
    padded_offsets = offsets[:-1] + np.arange(len(block))
    starts, ends = arrays.merge_spans(
        starts + padded_offsets.repeat(counts), ends + padded_offsets.repeat(counts)
    )
    text_idx = padded_offsets.searchsorted(starts, "right") - 1
    counts = np.bincount(text_idx, minlength=len(block))
    spans = arrays.to_struct_array(
        start=(starts - padded_offsets[text_idx]).astype(np.int32),
        end=(ends - padded_offsets[text_idx]).astype(np.int32),
    )
    starts, ends, n_removed = (
        starts - text_idx,
        ends - text_idx,
        arrays.segment_sums(ends - starts, counts),
    )
    kept_bytes = _drop_byte_ranges(data, offsets, starts, ends)

    is_continuation = np.append(~texts.is_utf8_char_start(data), False)
    is_continuation[offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return arrays.to_struct_array(
        n_bytes=np.diff(offsets),
        n_removed=n_removed,
        removed_spans=ragged.to_arrow(spans, counts),
        kept_bytes=kept_bytes,
        kept_text=_drop_byte_ranges(data, offsets, starts, ends).view(pa.string()),
    )


def _drop_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    keep_mask = ~arrays.span_mask(*arrays.merge_spans(starts, ends), len(data))
    new_offsets = np.append(
        0, arrays.segment_sums(keep_mask, np.diff(offsets)).cumsum()
    )
    return texts.from_bytes(data[keep_mask], new_offsets).cast(pa.binary())
