"""Pipeline stages that turn raw documents into a training sequence.

Each stage takes a Spark session, the previous stage's output and the folder of input tables.
All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from roadtide.llm import (
    jobs,
    mixing,
    near_dedup,
    pieces,
    suffix_dedup,
    toxicity,
    training,
)
from roadtide.llm.frames import nest_columns, unnest_columns, with_stored_order


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in `folder`.

    Unknown languages use the global threshold. Nothing is dropped if there are no labels.
    """
    corpus = jobs.read_table(spark, folder, "documents")
    labels = jobs.training_labels(spark, folder, "toxic")
    model = toxicity.fit(corpus, labels)
    labelled = training.prefilter_labelled(corpus, labels)
    thresholds = toxicity.calibrate_thresholds(
        toxicity.add_scores(labelled, model), labels
    )
    scored = toxicity.add_scores(
        nest_columns(docs, text="text", lang="lang"), model
    ).drop("text")
    return unnest_columns(
        toxicity.add_verdicts(scored, thresholds).filter("NOT rejected")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles. Blank ones are kept."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove passages that also occur under a smaller id, and update `n_chars` of changed rows.

    No rows are dropped, even if their text becomes empty. Null texts stay null.
    """
    deduped = suffix_dedup.remove_duplicate_substrings(
        nest_columns(docs, doc_id="doc_id", text="text")
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = when(col("n_removed") > 0, updated_row).otherwise(col("row"))
    return unnest_columns(deduped.select(row.alias("row")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per use of a document in the curriculum, in training order.

    Documents without words are excluded, and null is treated as a separate source.
    """
    with_sizes = nest_columns(
        docs, doc_id="doc_id", source="source", size=mixing.word_count("text")
    )
    return unnest_columns(mixing.training_order(jobs.curriculum_plan(with_sizes)))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace `text` with its SentencePiece `ids` and `n_tokens`. A null text yields no ids.

    Sort by the added `training_order` column to recover the stored order of the mix.
    """
    encoded = pieces.encode(
        with_stored_order(docs, "training_order"), pieces.load_model()
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long")).drop("text")
