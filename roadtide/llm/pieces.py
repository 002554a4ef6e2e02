"""SentencePiece encoding and decoding, with a cache of tokenized chunks.

SentencePiece prepends a word boundary marker to a text and replaces every space with one. If no
piece contains a marker after another character, a text splits into chunks (a run of markers plus
the following word) that can be tokenized independently. Each distinct chunk is therefore
tokenized once, and its token ids are joined back to every occurrence.

Spark counts and tokenizes chunks that recur across the corpus, building a size-bounded cache that
is broadcast to every task. Each task tokenizes its block's cache misses locally. The texts are
never shuffled, so frequent words do not become hot keys.
"""

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from roadtide.functions import ragged
from roadtide.llm import arrays, texts
from roadtide.llm.frames import most_frequent
from roadtide.llm.memory import with_memory_release
from roadtide.runtime import materialize, release

DEFAULT_MODEL = "piece_bpe_32k.model"

_WORD_BOUNDARY_MARKER = "▁"
_BLOCK_BYTES = 2 * 2**20
_IDS_PER_BATCH = 200_000
_MAX_SHARED_CHUNK_BYTES = 32
_TOKEN_IDS_TYPE = "array<int>"


def load_model(path: str | None = None) -> bytes:
    """Read a model file, defaulting to the 32k model in the `TOKENIZER_DIR` directory.

    Raises `ValueError` if the model cannot tokenize chunks independently.
    """
    model = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if any(
        re.search(f"[^{_WORD_BOUNDARY_MARKER}]{_WORD_BOUNDARY_MARKER}", piece)
        for piece in pieces
    ):
        raise ValueError("the model has pieces that cross a whitespace marker")
    probe = " ﬁ  Ａ\t b\n "
    if processor.normalize(probe) != f" {probe}".replace(" ", _WORD_BOUNDARY_MARKER):
        raise ValueError(
            "the model must mark the start and each space, and change nothing else"
        )
    return model


def encode(
    docs: DataFrame, model: bytes, max_cached_chunks: int = 250_000
) -> DataFrame:
    """Add `ids`, identical to SentencePiece's encoding of the full text, without BOS or EOS.

    Null and empty texts have no ids. `max_cached_chunks` limits the size of the broadcast cache,
    at under 200 bytes per chunk, and does not affect the result.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast(model)
    broadcast_cache = sc.broadcast(
        _build_chunk_cache(docs, broadcast_model, max_cached_chunks)
    )

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        for batch in batches:
            for block in texts.blocks(batch, _BLOCK_BYTES):
                yield _encode_block(block, broadcast_cache.value, processor)

    return docs.withColumn(
        "ids",
        texts.nondeterministic_udf(encode_texts, _TOKEN_IDS_TYPE)(
            make_valid_utf8("text")
        ),
    )


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode `ids` into a `decoded` text column. Null or empty `ids` give an empty string."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        for batch in batches:
            ids, sizes = ragged.from_arrow(batch)
            sequences = np.split(ids, np.cumsum(sizes)[:-1])
            for row_slice in arrays.slice_by_weight(sizes, _IDS_PER_BATCH):
                yield pa.array(
                    [processor.decode(seq.tolist()) for seq in sequences[row_slice]],
                    pa.string(),
                )

    return df.withColumn(
        "decoded", texts.nondeterministic_udf(decode_ids, "string")("ids")
    )


def _build_chunk_cache(docs: DataFrame, model: Broadcast, limit: int) -> pa.Table:
    """Return `chunk, ids` for up to `limit` short chunks that occur in the most blocks."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_chunks = [
                _split_chunks(block)[0].unique()
                for block in texts.blocks(batch[0], _BLOCK_BYTES)
            ]
            chunks, counts = (
                pa.chunked_array(block_chunks, pa.large_binary())
                .value_counts()
                .flatten()
            )
            chunk_counts = pa.record_batch(
                {"chunk": chunks.cast(pa.binary()), "count": counts}
            )
            yield chunk_counts.filter(
                pc.less_equal(pc.binary_length(chunks), _MAX_SHARED_CHUNK_BYTES)
            )

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        return (_tokenize_chunks(chunks, processor) for chunks in batches)

    partial_counts = docs.select(make_valid_utf8("text").alias("text")).mapInArrow(
        with_memory_release(count_chunks), "chunk binary, count long"
    )
    counts = partial_counts.groupBy("chunk").agg(F.sum("count").alias("count"))
    recurring_chunks = materialize(counts.filter("count > 1"))
    ids = texts.nondeterministic_udf(tokenize, _TOKEN_IDS_TYPE)("chunk").alias("ids")
    cache = most_frequent(recurring_chunks, limit).select("chunk", ids).toArrow()
    release(recurring_chunks)
    return cache.cast(
        pa.schema({"chunk": pa.large_binary(), "ids": pa.list_(pa.int32())})
    )


def _split_chunks(block: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a block's chunks in order, with markers as spaces, and the chunk count per text."""
    data, offsets = texts.flat_bytes(
        pc.replace_substring(block, _WORD_BOUNDARY_MARKER, " ")
    )
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + np.append(0, np.cumsum(is_nonempty))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return texts.from_bytes(data, boundaries), np.diff(boundaries.searchsorted(offsets))


def _tokenize_chunks(chunks: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    """Return each chunk's token ids. SentencePiece adds the first marker, except to empty input."""
    marker_only_ids = [processor.piece_to_id(_WORD_BOUNDARY_MARKER)]
    encoded = processor.encode(
        [chunk[1:] for chunk in chunks.to_pylist()], num_threads=1
    )
    encoded = [ids or marker_only_ids for ids in encoded]
    sizes = np.fromiter(map(len, encoded), np.int64)
    return ragged.to_arrow(np.fromiter(chain.from_iterable(encoded), np.int32), sizes)


def _encode_block(
    block: pa.Array, cache: pa.Table, processor: SentencePieceProcessor
) -> pa.Array:
    chunks, chunks_per_text = _split_chunks(block)
    dict_encoded = chunks.dictionary_encode()
    distinct_chunks = dict_encoded.dictionary
    dict_idx = pc.index_in(cache["chunk"], distinct_chunks).fill_null(-1).to_numpy()
    lookup_idx = np.full(len(distinct_chunks), -1)
    lookup_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
    cache_misses = np.flatnonzero(lookup_idx < 0)
    lookup_idx[cache_misses] = len(cache) + np.arange(len(cache_misses))
    lookup = pa.concat_arrays(
        [
            *cache["ids"].chunks,
            _tokenize_chunks(distinct_chunks.take(cache_misses), processor),
        ]
    )
    ids, ids_per_chunk = ragged.from_arrow(
        lookup.take(lookup_idx[dict_encoded.indices.to_numpy()])
    )
    return ragged.to_arrow(ids, arrays.segment_sums(ids_per_chunk, chunks_per_text))
