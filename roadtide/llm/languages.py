"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and one binary classifier over hashed n-grams predicts each bit.
The predicted language is the one whose codeword has the lowest loss, with each bit weighted by
its reliability for that language (loss-weighted decoding: Escalera, Pujol and Radeva, 2008).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadtide.llm import arrays, texts, training
from roadtide.llm.frames import with_struct_fields

UNDETERMINED = "und"

_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 16
_TRAINING_STEPS = 20_000
_LEARNING_RATE = 4.0
_ANY_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model: `code` and `reliability` have a row per language, `weights` per n-gram bucket."""

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins to language probabilities for each text."""
        losses = sum(
            np.logaddexp(0, -bit * margins) @ (self.reliability * (self.code == bit)).T
            for bit in (-1, 1)
        )
        scores = np.exp(
            self.code.shape[1] * (losses.min(axis=1, keepdims=True) - losses)
        )
        return scores / scores.sum(axis=1, keepdims=True)


def generate_codewords(num_classes: int, seed: int = 0) -> np.ndarray:
    """Generate one well-separated codeword of -1 and 1 values per class.

    Uses an exhaustive code for up to five classes, and the best of 50 random codes otherwise.
    """
    if num_classes <= 5:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return 2 * (splits >> np.arange(num_classes)[:, None] & 1) - 1.0
    rng = np.random.default_rng(seed)
    candidates = rng.choice(
        [-1.0, 1.0], (50, num_classes, math.ceil(10 * math.log2(num_classes)))
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def fit(
    docs: DataFrame, max_rows: int = 6000, max_bytes: int = 24 * 2**20, seed: int = 0
) -> LanguageModel:
    """Train on `text` and `lang`, sampling whole texts up to `max_rows` and `max_bytes`.

    Rows with no language or no letters are ignored, and duplicates count once. A fifth of the
    sample is held out to estimate bit reliability, then included in the final training pass.
    """
    examples = docs.select("text", col("lang").alias("label"))
    examples = examples.filter(col("text").rlike(_ANY_LETTER))
    train_fn = partial(_train, seed=seed)
    return LanguageModel(
        **training.fit_on_balanced_sample(examples, max_rows, max_bytes, train_fn)
    )


def _train(blocks: list[pa.Array], labels: np.ndarray, seed: int) -> dict:
    languages, class_ids = np.unique(labels, return_inverse=True)
    features = [vector for block in blocks for vector in _extract_ngram_features(block)]
    code = generate_codewords(len(languages), seed)
    weights = np.zeros((2**_BUCKET_BITS, code.shape[1]), np.float32)
    rng = np.random.default_rng(seed)

    def run_sgd(rows: np.ndarray) -> None:
        for row in rng.permutation(
            np.resize(rows, min(_TRAINING_STEPS // 2, 20 * len(rows)))
        ):
            (buckets, values), bits = features[row], code[class_ids[row]]
            active_weights = weights.take(buckets, axis=0)
            update = _LEARNING_RATE * (bits - np.tanh(values @ active_weights / 2)) / 2
            weights[buckets] = active_weights + values[:, None] * update.astype(
                np.float32
            )

    rows = np.arange(len(features))
    run_sgd(rows[rows % 5 != 4])
    correct = np.ones(code.shape)
    for row in rows[4::5]:
        correct[class_ids[row]] += (
            _compute_margins(features[row], weights) * code[class_ids[row]] > 0
        )
    run_sgd(rows)
    reliability = correct / correct.sum(axis=1, keepdims=True)
    return vars(LanguageModel(list(languages), code, reliability, weights))


def add_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Add the `lang_pred`, `score` (0 to 1), `runner_up` and `ambiguous` columns.

    Prediction uses the full text and no other column. A row is ambiguous if its score exceeds the
    runner-up's by less than `min_lead`; ties are broken alphabetically. Null texts and texts with
    no letters are labelled `und`, ambiguous, with score 0, as are all rows if the model is empty.
    """
    # Broadcast the fields as a plain dict, because executors may not have this package installed.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(block: pa.Array) -> pa.Array:
        return _predict_languages(
            block, LanguageModel(**broadcast_model.value), min_lead
        )

    return with_struct_fields(docs, texts.per_text(predict, _PREDICTION_SCHEMA, "text"))


def _predict_languages(
    block: pa.Array, model: LanguageModel, min_lead: float
) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED, None], pa.string())
    scores = np.zeros((len(block), len(labels)))
    if model.languages:
        margins = np.array(
            [
                _compute_margins(vector, model.weights)
                for vector in _extract_ngram_features(block)
            ],
            np.float64,
        )
        scores[:, :-2] = model.decode(margins)
    has_letter = pc.match_substring_regex(block, _ANY_LETTER).to_numpy(
        zero_copy_only=False
    )
    scores[~has_letter, :-2] = -1
    top_two = np.argsort(-scores, kind="stable")[:, :2]
    best_score, runner_up_score = np.take_along_axis(scores, top_two, axis=1).T
    runner_up_idx = np.where(
        top_two[:, 1] < len(model.languages), top_two[:, 1], len(labels) - 1
    )
    return arrays.to_struct_array(
        lang_pred=labels.take(top_two[:, 0]),
        score=best_score.round(6),
        runner_up=labels.take(runner_up_idx),
        ambiguous=best_score - runner_up_score < min_lead,
    )


def _compute_margins(
    features: tuple[np.ndarray, np.ndarray], weights: np.ndarray
) -> np.ndarray:
    buckets, values = features
    return values @ weights.take(buckets, axis=0)


def _extract_ngram_features(block: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's byte n-gram buckets and the square roots of their relative frequencies.

    The text is lower-cased, and each run of non-letters is collapsed to a single space.
    """
    data, offsets = texts.terminated_bytes(pc.utf8_lower(block))
    is_letter = texts.LETTER.take(data)
    normalized = np.where(is_letter, data, np.uint8(ord(" ")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    shifts = np.array([64 - 8 * size for size in _NGRAM_SIZES], np.uint64)[:, None]
    for start, end in pairwise(offsets):
        text = np.append(
            np.uint8(ord(" ")), normalized[start:end][keep_mask[start:end]]
        )
        ngrams = arrays.uint64_windows(text)[: len(text) - 1] << shifts >> shifts
        hashes = ngrams * np.uint64(0x9E3779B97F4A7C15) >> 64 - _BUCKET_BITS
        buckets = np.sort(hashes.astype(np.uint16), axis=None)
        run_starts, counts = arrays.find_runs(buckets)
        yield buckets[run_starts], np.sqrt(counts / max(len(buckets), 1)).astype(
            np.float32
        )
