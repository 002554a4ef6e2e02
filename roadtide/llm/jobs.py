"""Report jobs that each apply one corpus operator to a full table with production settings.

Each job takes a SparkSession and a directory containing `documents.parquet` and, if it trains on
labels, `labels.parquet`. It returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    crc32,
    sha2,
    size,
)

from roadtide.llm import (
    languages,
    mixing,
    near_dedup,
    pieces,
    quality,
    repetition,
    suffix_dedup,
    toxicity,
)
from roadtide.runtime import materialize

# Source weights at the start, middle and end of training, assigned round-robin: one schedule
# decreases, one increases and one peaks midway. Their averages over training are 3, 1 and 2.
CURRICULUM = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.0, 3.0, 1.0))
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def held_out(folds: int = 3, fold: int = 1) -> Column:
    """Flag rows in the held-out fold, assigned by the CRC-32 of `doc_id`."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Return `doc_id, label` using the given label column, excluding the held-out fold."""
    labels_df = read_table(spark, folder, "labels")
    return labels_df.filter(~held_out()).select("doc_id", col(label_col).alias("label"))


def curriculum_plan(sizes_df: DataFrame) -> DataFrame:
    """Plan the production data mix for rows with `doc_id`, `source` and `size`."""
    schedules = mixing.assign_schedules_round_robin(sizes_df, CURRICULUM)
    return mixing.plan_mix(sizes_df, schedules, MIX_BUDGET, MAX_REPEATS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag rejections using per-language thresholds."""
    docs_df = read_table(spark, folder, "documents")
    labels_df = training_labels(spark, folder, "toxic")
    scored_df = toxicity.add_scores(docs_df, toxicity.fit(docs_df, labels_df))
    scored_df = materialize(scored_df.select("doc_id", "lang", "score"))
    flagged_df = toxicity.add_verdicts(
        scored_df, toxicity.calibrate_thresholds(scored_df, labels_df)
    )
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return flagged_df.select(
        "doc_id", held_out(), "score", predicted, "threshold", "rejected"
    )


def tokenizer_round_trip_report(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document; report its token count and the SHA-256 of both outputs."""
    model = pieces.load_model(model_path)
    encoded_df = pieces.encode(
        read_table(spark, folder, "documents").select("doc_id", "text"), model
    )
    return pieces.decode(encoded_df.drop("text"), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all of them."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = held_out(folds=4, fold=2)
    predictions_df = languages.add_languages(
        docs_df, languages.fit(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out, "lang_pred", "score", "runner_up", "ambiguous"
    )


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the repetition filter."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return repetition.add_verdicts(docs_df).drop("text", "repeat_spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed by deduplicating 50-byte substrings against earlier documents."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.remove_duplicate_substrings(docs_df, length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    config = near_dedup.SimilarityConfig(shingle_words=2, threshold=0.8)
    return near_dedup.find_duplicate_groups(
        read_table(spark, folder, "documents"), config
    )


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled per document, ordered by first position in the mix."""
    docs_df = read_table(spark, folder, "documents")
    sizes_df = materialize(
        docs_df.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    report_df = curriculum_plan(sizes_df).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )
    return report_df.orderBy(asc_nulls_last("first_position"), "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank documents by quality and apply the quantile threshold that best fits the labels."""
    docs_df = read_table(spark, folder, "documents")
    labels_df = training_labels(spark, folder, "quality")
    ranker = quality.fit(docs_df, quality.preferences_from_labels(docs_df, labels_df))
    scored_df = materialize(
        quality.add_strengths(docs_df, ranker).select("doc_id", "strength")
    )
    flagged_df = quality.add_verdicts(
        scored_df, quality.best_quantile(scored_df, labels_df)
    )
    predicted = col("kept").cast("int").alias("predicted")
    return flagged_df.select("doc_id", held_out(), "score", predicted, "strength")
