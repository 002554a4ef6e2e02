"""Toxicity filtering with a convolutional text classifier and per-language thresholds.

network = fit(docs, labels)
scored = add_scores(docs, network)
classified = add_verdicts(scored, calibrate_thresholds(scored, labels))
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from roadtide.llm import convnet, texts, training
from roadtide.llm.frames import nest_columns, unnest_columns
from roadtide.runtime import broadcast_if_small, materialize, release

DEFAULT_THRESHOLD = 0.7


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_bytes: int = 48 * 2**20,
    config: convnet.NetworkConfig = convnet.NetworkConfig(),
) -> convnet.Network:
    """Train on up to `max_rows` labelled, untruncated texts totalling at most `max_bytes`.

    `labels` has `doc_id` and `label` (1 for toxic). Null and conflicting labels are dropped and
    texts are deduplicated. If either class is missing, the model scores every text 0.5.
    """
    sampled_labels = training.sample_labels(docs, labels, max_rows)
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    model_params = training.fit_on_sample(
        examples,
        max_rows,
        max_bytes,
        lambda *sample: vars(convnet.train(*sample, config)),
    )
    release(sampled_labels)
    return convnet.Network(**model_params)


def add_scores(docs: DataFrame, network: convnet.Network) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 that depends only on the document's full text.

    Null and empty texts get the same score as a text with only out-of-vocabulary words.
    """
    # Broadcast the parameters as a plain dict, since executors may not have this package.
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(network))

    def score_block(block: pa.Array) -> pa.Array:
        return pa.array(
            convnet.Network(**broadcast_params.value).probabilities(block).round(6)
        )

    return docs.withColumn("score", texts.per_text(score_block, "double", "text"))


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    penalty: float = 10.0,
) -> DataFrame:
    """Return `lang, threshold`, minimizing misclassifications over each language's labelled rows.

    Thresholds are searched in steps of 0.01. Moving 0.1 away from the default must avoid
    `penalty / 10` errors, which breaks ties and keeps languages with few labels near the default.
    Null is treated as a separate language.
    """
    labelled = scored.select("doc_id", "lang", "score").join(
        training.binary_labels(labels), "doc_id"
    )
    histogram = labelled.groupBy(
        "lang", "label", floor(col("score") * 100).alias("step")
    ).count()
    candidates = histogram.withColumn("cut", explode(sequence(lit(1), lit(99))))
    is_misclassified = (col("step") >= col("cut")) != (col("label") == 1)
    error_counts = candidates.groupBy(
        "lang", (col("cut") / 100).alias("threshold")
    ).agg(F.sum(when(is_misclassified, col("count")).otherwise(0)).alias("mistakes"))
    cost = col("mistakes") + penalty * F.abs(col("threshold") - default)
    best_threshold = min_by("threshold", struct(cost, "threshold"))
    return materialize(
        error_counts.groupBy("lang").agg(best_threshold.alias("threshold"))
    )


def add_verdicts(
    scored: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the per-language `threshold`, falling back to the default, and a `rejected` flag.

    Rows that score at or above the threshold are rejected.
    """
    df = nest_columns(scored, language="lang", score="score")
    df = df.join(
        broadcast_if_small(thresholds), col("language").eqNullSafe(col("lang")), "left"
    )
    df = df.withColumn("threshold", coalesce("threshold", lit(default)))
    df = df.withColumn("rejected", col("score") >= col("threshold"))
    return unnest_columns(df, "threshold", "rejected")
