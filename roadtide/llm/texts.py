"""Executor-side text utilities: size-bounded blocks, flat byte buffers and word spans."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from roadtide.llm import arrays
from roadtide.llm.memory import with_memory_release

BLOCK_BYTES = 256 * 1024
# Added to each row's text size so that blocks of short texts are also bounded.
_ROW_OVERHEAD_BYTES = 128

# Words are delimited by spaces and the ASCII control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def byte_class(members: bytes) -> np.ndarray:
    """Return a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
# Every byte of a non-ASCII character counts as part of a letter.
LETTER = np.array([value > 127 or chr(value).isalpha() for value in range(256)])
DIGIT = byte_class(b"0123456789")


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split an array into consecutive blocks of whole texts, replacing nulls with empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    weights = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    return (
        texts[row_slice] for row_slice in arrays.slice_by_weight(weights, block_bytes)
    )


def per_text(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply `function`, which maps a block of texts to one result per text, as an Arrow UDF.

    A task's working memory scales with the block size or the longest text, whichever is larger.
    Invalid UTF-8 is converted to the Unicode replacement character first.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, blocks(batch))

    return nondeterministic_udf(apply, result_type)(make_valid_utf8(text))


def nondeterministic_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so the optimizer does not rerun it in filters."""
    return arrow_udf(with_memory_release(function), result_type).asNondeterministic()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flat_bytes`, but append a newline to each text so no word or line spans two texts."""
    data, offsets = flat_bytes(texts)
    return np.insert(data, offsets[1:], ord("\n")), offsets + np.arange(len(offsets))


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class Spans(NamedTuple):
    """Byte ranges of the words or lines in a block of texts."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        return arrays.hash_spans(self.data, self.starts, self.sizes)

    def codes(self) -> np.ndarray:
        """Dictionary-encode spans by text index and content. Codes increase with the text index."""
        boundaries = np.stack([self.starts, self.starts + self.sizes], axis=1).ravel()
        with_gaps = from_bytes(self.data, np.append(boundaries, len(self.data)))
        content_ids = (
            with_gaps.take(np.arange(0, len(boundaries), 2)).dictionary_encode().indices
        )
        return arrays.parent_indices(self.per_text) << 32 | content_ids.to_numpy()

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each span for which `mask` is true."""
        boundaries = np.stack([self.starts, self.starts + self.sizes], axis=1).ravel()
        return np.add.reduceat(mask, boundaries, dtype=np.int64)[::2]


def words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray = NOT_SPACE
) -> Spans:
    """Return the maximal runs of word bytes in newline-terminated texts."""
    boundaries = np.diff(is_word_byte.take(data), prepend=False).nonzero()[0]
    starts = boundaries[::2].copy()
    return Spans(
        data, starts, boundaries[1::2] - starts, np.diff(starts.searchsorted(offsets))
    )


def line_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the non-blank lines in newline-terminated texts."""
    lines = words(data, offsets, np.arange(256) != ord("\n"))
    non_blank = lines.total(NOT_SPACE.take(data)) > 0
    line_counts = arrays.segment_sums(non_blank, lines.per_text)
    return Spans(data, lines.starts[non_blank], lines.sizes[non_blank], line_counts)


def count_duplicates(codes: np.ndarray, n_texts: int) -> np.ndarray:
    """Count, for each text, the `Spans.codes` that duplicate an earlier one."""
    sorted_codes = np.sort(codes)
    return np.bincount(
        sorted_codes[1:][sorted_codes[1:] == sorted_codes[:-1]] >> 32, minlength=n_texts
    )
