"""Repetition-based quality filters, computed from a word-level suffix array of each text.

Suffixes that share a prefix are adjacent in the suffix array and form an interval of the
longest-common-prefix (LCP) values. The deepest interval containing a suffix gives the longest
repeat that starts there. Repeats that cannot be extended to the left are maximal, and the union
of their spans is the repeated part of the text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadtide.functions import ragged
from roadtide.llm import arrays, texts
from roadtide.llm.frames import with_struct_fields

# Characters typical of markup and spam.
_SYMBOL = texts.byte_class(b"#*$%&|<>")
_WINDOW_WORDS = 3
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, longest_repeat long, covered_fraction double,
    repeat_spans array<struct<start: int, end: int>>"""


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a text must meet to be kept. The first two define the base rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat_words: int = 10
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def add_verdicts(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Add repetition metrics and filter flags for each full text, without a shuffle.

    - `n_words`, `word_chars` (code points in words), `n_symbols`, and `n_dup_lines` (non-blank
      lines that duplicate an earlier line).
    - `n_repeat_words`: words in any three-word window that occurs at least twice.
    - `longest_repeat`, in words. Occurrences may overlap.
    - `repeat_spans`: the merged maximal repeats of at least `min_repeat_words`, as zero-based,
      half-open word ranges, and `covered_fraction`, the fraction of `word_chars` they cover.
    - `base_failed`: too few words, or too many of them in repeated windows.
    - `kept`: no base rule failed and no threshold is exceeded. Thresholds are inclusive.

    A null or blank text gets 0 for every metric and fails the minimum word count.
    """
    compute_metrics = partial(
        _compute_metrics, min_repeat_words=max(thresholds.min_repeat_words, 1)
    )
    with_metrics = with_struct_fields(
        docs, texts.per_text(compute_metrics, _METRICS_SCHEMA, "text")
    )
    base_failed = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * col("n_words")
    )
    within_limits = (col("covered_fraction") <= thresholds.max_covered_fraction) & (
        col("longest_repeat") <= thresholds.max_longest_repeat
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_metrics(block: pa.Array, min_repeat_words: int) -> pa.Array:
    data, offsets = texts.terminated_bytes(block)
    words = texts.words(data, offsets)
    # End each text with a unique sentinel token so that repeats cannot cross text boundaries.
    ends = np.cumsum(words.per_text)
    sizes = words.per_text + 1
    tokens = np.insert(words.codes(), ends, -1 - np.arange(len(block)))
    char_counts = np.insert(words.total(texts.is_utf8_char_start(data)), ends, 0)
    starts, lengths = find_maximal_repeats(tokens)
    text_idx = arrays.parent_indices(sizes)
    text_starts = ragged.starts(sizes)

    def merge_repeats(min_length: int) -> tuple[np.ndarray, np.ndarray]:
        return arrays.merge_spans(
            starts[lengths >= min_length], (starts + lengths)[lengths >= min_length]
        )

    longest = np.zeros(len(block), np.int64)
    np.maximum.at(longest, text_idx[starts], lengths)
    start, end = merge_repeats(min_repeat_words)
    word_chars = arrays.segment_sums(char_counts, sizes)
    covered_chars = arrays.segment_sums(
        char_counts * arrays.span_mask(start, end, len(tokens)), sizes
    )
    base = text_starts[text_idx[start]]
    spans = arrays.to_struct_array(
        start=(start - base).astype(np.int32), end=(end - base).astype(np.int32)
    )
    return arrays.to_struct_array(
        n_words=words.per_text,
        word_chars=word_chars,
        n_symbols=arrays.segment_sums(_SYMBOL.take(data), np.diff(offsets)),
        n_dup_lines=texts.count_duplicates(
            texts.line_spans(data, offsets).codes(), len(block)
        ),
        n_repeat_words=arrays.segment_sums(
            arrays.span_mask(*merge_repeats(_WINDOW_WORDS), len(tokens)), sizes
        ),
        longest_repeat=longest,
        covered_fraction=covered_chars / np.maximum(word_chars, 1),
        repeat_spans=ragged.to_arrow(
            spans, np.bincount(text_idx[start], minlength=len(block))
        ),
    )


def find_maximal_repeats(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every repeat occurrence not contained in a longer one."""
    suffix_array, lcp = build_suffix_array(tokens)
    depth = np.empty(len(tokens), np.int64)
    depth[suffix_array] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    starts = np.flatnonzero((depth > 0) & (depth >= np.append(0, depth[:-1])))
    return starts, depth[starts]


def build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the next. The last token must be unique.

    Uses prefix doubling: each pass doubles the compared length and sorts only the suffixes that
    are still tied. The LCP values are then derived bit by bit from the ranks of all passes.
    """
    order = np.arange(len(tokens))
    rank = np.empty(len(tokens), np.int32)
    tied, keys, ranks = order.copy(), tokens, []
    while len(tied):
        key_order = keys.argsort()
        order[tied] = order[tied][key_order]
        run_starts, run_lengths = arrays.find_runs(keys[key_order])
        rank[order[tied]] = tied[run_starts].repeat(run_lengths)
        tied = tied[(run_lengths > 1).repeat(run_lengths)]
        keys = (
            rank[order[tied]].astype(np.int64) << 32
            | rank[order[tied] + 2 ** len(ranks)]
        )
        ranks.append(rank.copy())

    lcp = np.zeros(len(tokens) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        lcp += (rank[order[:-1] + lcp] == rank[order[1:] + lcp]) * 2**level
    return order, lcp
