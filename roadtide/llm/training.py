"""Bounded, deterministic sampling of labelled documents for classifier training."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from roadtide.llm import texts
from roadtide.llm.bloom import BloomFilter
from roadtide.llm.frames import nest_columns, unnest_columns
from roadtide.llm.memory import with_memory_release
from roadtide.runtime import materialize, release

MAX_CLASSES = 1000

# Takes blocks of texts and their labels, and returns the model parameters.
Trainer = Callable[[list[pa.Array], np.ndarray], dict]


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping null, non-binary and conflicting labels."""
    label = col("label").cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to labelled documents with a Bloom filter, allowing a few false positives.

    No text is shuffled, so this is a cheap step before expensive work on labelled rows.
    """
    key = col("doc_id").cast("string")
    bloom_filter = BloomFilter(labels.select(key.alias("key")), "key", labels.count())
    return unnest_columns(
        bloom_filter.probe(nest_columns(docs, key=key)).filter("possible_hit")
    )


def _hash_to_unit_interval(key_col: str) -> Column:
    """Hash the key column to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(key_col), 11) / 2.0**53


def _downsample_by_label(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Downsample each `label` by key hash to a roughly equal share of `max_rows`."""
    class_counts = df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    if not class_counts:
        return df
    rates = [
        lit(item)
        for label, n in class_counts
        for item in (label, max_rows / len(class_counts) / n)
    ]
    return df.filter(_hash_to_unit_interval(key_col) < create_map(*rates)[col("label")])


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a class-balanced sample of up to `max_rows` binary labels for documents in `docs`."""
    matched_labels = materialize(
        binary_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    downsampled = _downsample_by_label(matched_labels, "doc_id", max_rows)
    sample = materialize(
        downsampled.orderBy(F.hash("doc_id"), "doc_id").limit(max_rows)
    )
    release(matched_labels)
    return sample


def fit_on_sample(
    examples: DataFrame, max_rows: int, max_bytes: int, train: Trainer
) -> dict:
    """Train on distinct `text, label` pairs, limited to `max_rows` and `max_bytes`.

    Texts are passed untruncated and in a deterministic order. Training runs in a single task,
    and only the parameters returned by `train` are collected from it.
    """
    examples = examples.selectExpr(
        "make_valid_utf8(coalesce(text, '')) AS text", "label"
    )
    deduplicated = materialize(
        examples.distinct().withColumn("key", xxhash64("label", "text"))
    )
    sizes = (
        deduplicated.select("key", octet_length("text"))
        .orderBy("key")
        .limit(max_rows)
        .collect()
    )
    keys, remaining_bytes = [], max_bytes
    for key, size in sizes:
        if size <= remaining_bytes:
            keys.append(key)
            remaining_bytes -= size
    sampled_keys = deduplicated.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample = (
        deduplicated.join(broadcast(sampled_keys), "key")
        .repartition(1)
        .sortWithinPartitions("key")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            text_blocks = [
                block for chunk in table["text"].chunks for block in texts.blocks(chunk)
            ]
            model_params = train(text_blocks, table["label"].to_numpy())
            yield pa.record_batch({"model": [pickle.dumps(model_params)]})

    model_rows = sample.mapInArrow(
        with_memory_release(fit_partition), "model binary"
    ).collect()
    release(deduplicated)
    return pickle.loads(model_rows[0].model) if model_rows else train([], np.empty(0))


def fit_on_balanced_sample(
    examples: DataFrame, max_rows: int, max_bytes: int, train: Trainer
) -> dict:
    """Downsample a table of any size to balance its classes, then call `fit_on_sample`."""
    labelled = examples.filter(col("label").isNotNull())
    return fit_on_sample(
        _downsample_by_label(labelled, "text", max_rows), max_rows, max_bytes, train
    )
