"""Bradley-Terry quality ranking trained on pairwise document preferences.

A text's strength is linear in its features, and the probability that one text is preferred to
another is the logistic function of the difference of their strengths. Strengths are only
relative, so the quality threshold is set at a quantile of the corpus.

    ranker = fit(docs, preferences_from_labels(docs, labels))
    ranked = add_strengths(docs, ranker)
    classified = add_verdicts(ranked, best_quantile(ranked, labels))
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, exp, explode, floor, when

from roadtide.functions import ragged
from roadtide.llm import arrays, texts, training
from roadtide.operators.numbering import number_rows
from roadtide.runtime import materialize, release

# Byte classes whose frequencies are features: uppercase letters, digits, punctuation, other
# symbols, newlines and spaces.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
    " \t",
)
_L2_PENALTY = 1e-3
# Strengths are clipped to [-128, 128] and binned at a width of 1/64 to bound the histogram size.
_BINS_PER_UNIT = 64
_MAX_STRENGTH = 128


@dataclass(frozen=True)
class Ranker:
    """Linear model over features clipped to the training range and centred on the training mean."""

    lowest: np.ndarray | float = 0.0
    highest: np.ndarray | float = 0.0
    mean: np.ndarray | float = 0.0
    weights: np.ndarray | float = 0.0

    def strengths(self, block: pa.Array) -> np.ndarray:
        features = _extract_features(block).clip(self.lowest, self.highest) - self.mean
        return (features * self.weights).sum(axis=1).clip(-_MAX_STRENGTH, _MAX_STRENGTH)


def preferences_from_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, pairs_per_doc: int = 5
) -> DataFrame:
    """Build `winner, loser` pairs of opposite labels from up to `max_rows` labelled documents.

    `labels` has `doc_id` and `label`, and label 1 is preferred. Null and conflicting labels are
    dropped. The result is empty unless both labels occur.
    """
    sample = training.sample_labels(docs, labels, max_rows)
    label_counts = dict(sample.groupBy("label").count().collect())
    hashed = sample.withColumn("lot", F.hash("doc_id"))
    indexed = number_rows(hashed, "seat", ["lot", "doc_id"], within=["label"])
    indexed = indexed.selectExpr("doc_id", "label", "seat - 1 AS seat")
    release(sample)
    n_opposite = when(col("label") == 1, label_counts.get(0, 1)).otherwise(
        label_counts.get(1, 1)
    )
    pair_indices = array(
        *((col("seat") * pairs_per_doc + i) % n_opposite for i in range(pairs_per_doc))
    )
    candidates = indexed.select(
        col("doc_id").alias("visitor"),
        (1 - col("label")).alias("label"),
        explode(pair_indices).alias("seat"),
    )
    pairs = candidates.join(broadcast(indexed), ["label", "seat"])
    return pairs.selectExpr(
        "if(label = 1, doc_id, visitor) AS winner",
        "if(label = 1, visitor, doc_id) AS loser",
    )


def fit(docs: DataFrame, preferences: DataFrame, max_pairs: int = 100_000) -> Ranker:
    """Minimise the logistic loss on the feature differences of at most `max_pairs` pairs.

    `preferences` has the id columns `winner` and `loser`; duplicate pairs each count. Pairs with a
    null or unknown id are dropped, and only one text is used for an id that has several. If no
    pairs remain, every text has strength 0.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = materialize(
        pairs.orderBy(F.hash(*pairs.columns), *pairs.columns).limit(max_pairs)
    )
    paired_ids = pairs.select(
        explode(array("winner", "loser")).alias("doc_id")
    ).distinct()
    paired_docs = docs.select("doc_id", "text").join(
        broadcast(paired_ids), "doc_id", "left_semi"
    )
    featurized = paired_docs.withColumn(
        "own", texts.per_text(_extract_feature_lists, "array<double>", "text")
    )
    table = featurized.groupBy("doc_id").agg(F.min("own").alias("features")).toArrow()
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(sorted(table["doc_id"].to_pylist()))
    }
    row_pairs = sorted(
        (row_by_id[a], row_by_id[b])
        for a, b in pairs.collect()
        if {a, b} <= row_by_id.keys()
    )
    release(pairs)
    if not row_pairs:
        return Ranker()
    features = np.stack(table.sort_by("doc_id")["features"].to_numpy())
    scale = features.std(axis=0) + 0.01
    winners, losers = np.array(row_pairs).T
    weights = _fit_newton((features[winners] - features[losers]) / scale) / scale
    return Ranker(
        features.min(axis=0), features.max(axis=0), features.mean(axis=0), weights
    )


def _fit_newton(differences: np.ndarray) -> np.ndarray:
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(25):
        error_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        gradient = _L2_PENALTY * weights - error_prob @ differences / n_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        weights -= np.linalg.solve(hessian + _L2_PENALTY * np.eye(n_features), gradient)
    return weights


def add_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add `strength`, computed from the full text only. Null and empty texts are scored too."""

    def compute_strengths(block: pa.Array) -> pa.Array:
        return pa.array(ranker.strengths(block).round(6))

    return docs.withColumn(
        "strength", texts.per_text(compute_strengths, "double", "text")
    )


def _strength_bin() -> Column:
    return floor(col("strength") * _BINS_PER_UNIT).alias("step")


def _histogram(ranked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty strength bins and their cumulative row fractions, with a leading 0."""
    rows = sorted(ranked.groupBy(_strength_bin()).count().dropna().collect())
    bins, counts = np.array(rows, np.int64).reshape(-1, 2).T
    return bins, np.append(0, counts.cumsum()) / max(counts.sum(), 1)


def best_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all rows to reject that misclassifies the fewest labelled rows.

    Ties go to the threshold nearest the midpoint of the tied range. Returns 0 without labels.
    """
    labelled = ranked.select("doc_id", _strength_bin()).join(
        training.binary_labels(labels), "doc_id"
    )
    net_positives = dict(
        labelled.groupBy("step").agg(F.sum(2 * col("label") - 1)).collect()
    )
    if not net_positives:
        return 0.0
    bins, cdf = _histogram(ranked)
    errors = np.cumsum([0, *(net_positives.get(bin_id, 0) for bin_id in bins)])
    best = np.flatnonzero(errors == errors.min())
    thresholds = _candidate_thresholds(bins)[best]
    return float(
        cdf[best[np.abs(thresholds - (thresholds[0] + thresholds[-1]) / 2).argmin()]]
    )


def _candidate_thresholds(bins: np.ndarray) -> np.ndarray:
    """Return the strength thresholds below, midway between and above the non-empty bins."""
    if not len(bins):
        return np.zeros(1)
    return (
        (np.append(bins[0], bins + 1) + np.append(bins, bins[-1] + 1))
        / 2
        / _BINS_PER_UNIT
    )


def add_verdicts(ranked: DataFrame, quantile: float) -> DataFrame:
    """Add `score`, the probability of outranking a text at `quantile`, and `kept` (score >= 0.5).

    The quantile is computed over all rows, so materialize `ranked` first. Rows of equal strength
    get the same result, and the threshold is set where the rejected fraction is nearest `quantile`.
    """
    bins, cdf = _histogram(ranked)
    threshold = float(_candidate_thresholds(bins)[np.abs(cdf - quantile).argmin()])
    score = 1 / (1 + exp(threshold - col("strength")))
    return ranked.withColumns({"score": score, "kept": score >= 0.5})


def _extract_feature_lists(block: pa.Array) -> pa.Array:
    features = _extract_features(block)
    return ragged.to_arrow(features.ravel(), np.full(len(block), features.shape[1]))


def _extract_features(block: pa.Array) -> np.ndarray:
    """Compute language-agnostic features: lengths and fractions of byte, word and line classes."""
    data, offsets = texts.terminated_bytes(block)
    words = texts.words(data, offsets)
    lines = texts.line_spans(data, offsets)
    sizes, codes = np.diff(offsets), words.codes()
    per_word = 1 / np.maximum(words.per_text, 1)
    per_line = 1 / np.maximum(lines.per_text, 1)

    byte_counts = np.bincount(
        arrays.parent_indices(sizes) << 8 | data, minlength=256 * len(block)
    )
    byte_counts = byte_counts.reshape(-1, 256)
    byte_fractions = [
        byte_counts[:, list(chars.encode())].sum(axis=1) / sizes
        for chars in _BYTE_CLASSES
    ]

    letters = words.total(texts.LETTER.take(data))
    prev_codes = np.append(-1, codes)[:-1]
    word_masks = [
        letters == 0,
        words.sizes - letters > 1,
        letters <= 3,
        letters > 12,
        codes == prev_codes,
    ]
    word_fractions = [
        arrays.segment_sums(mask, words.per_text) * per_word for mask in word_masks
    ]

    hashes = words.hashes()
    bigrams = (arrays.splitmix64(hashes[:-1]) + hashes[1:] >> 32).view(
        np.int64
    ) | codes[1:] >> 32 << 32
    duplicate_fractions = [
        texts.count_duplicates(codes, len(block)) * per_word,
        texts.count_duplicates(bigrams[codes[1:] >> 32 == codes[:-1] >> 32], len(block))
        * per_word,
        texts.count_duplicates(lines.codes(), len(block)) * per_line,
    ]
    fractions = np.array([*byte_fractions, *word_fractions, *duplicate_fractions])
    log_lengths = np.log1p(
        [words.per_text, sizes * per_word, words.per_text * per_line]
    )
    return np.ascontiguousarray(
        np.concatenate([fractions, np.sqrt(fractions), log_lengths]).T
    )
