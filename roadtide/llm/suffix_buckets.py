"""Executor-side steps of the suffix-array dedup: select suffixes, pack them, and sort a bucket.

The suffix array is sparse. Each window of the match length selects its minimizer, the suffix
inside it with the lowest prefix hash, and about twenty consecutive windows select the same one.
Selection depends only on content, so equal windows select equal prefixes at equal offsets. A suffix
is shuffled with only the context bytes that its windows span, so every window is compared exactly.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from roadtide.functions import ragged
from roadtide.llm import arrays, texts

PREFIX_BYTES = 16
PACKED_SUFFIX_SCHEMA = "bucket int, heads binary, bodies binary"
MATCH_SCHEMA = "doc_id long, variant long, start int, end int, content binary"

# A suffix's start position, and how many bytes its windows span before and after that position.
_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("variant", "i8"),
        ("position", "i4"),
        ("before", "i2"),
        ("after", "i2"),
    ]
)
# The prefix plus a random salt, which lets a splitter divide a run of equal prefixes.
SORT_KEY_DTYPE = np.dtype(f"S{PREFIX_BYTES + 8}")
_WINDOWS_PER_BATCH = 2**16
_SUFFIXES_PER_BATCH = 2**14


def select_suffixes(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return each minimizer's text index, position in `data`, and byte counts before and after."""
    uint64s = arrays.uint64_windows(data)
    selections = [np.empty((3, 0), np.int64)]
    for low in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        high = min(low + _WINDOWS_PER_BATCH + length - 1, len(data)) - PREFIX_BYTES + 1
        keys = uint64s[low:high] * np.uint64(0x9E3779B97F4A7C15)
        keys += uint64s[low + 8 : high + 8] * np.uint64(0xBF58476D1CE4E5B9)
        # Prefer suffixes that start with a space. They are well separated, so fewer are selected.
        keys = keys >> 33 << 32 | (data[low:high] != ord(" ")).astype(np.uint64) << 63
        keys |= np.arange(low, high, dtype=np.uint64)
        minimizers = _sliding_minimum(keys, length - PREFIX_BYTES + 1)
        run_starts, run_lengths = arrays.find_runs(minimizers)
        selections.append(
            np.stack(
                [
                    minimizers[run_starts].astype(np.uint32),
                    low + run_starts,
                    run_lengths,
                ]
            )
        )
    positions, first_window, n_windows = np.concatenate(selections, axis=1)
    text_idx = offsets.searchsorted(positions, "right") - 1
    start = np.maximum(first_window, offsets[text_idx])
    end = np.minimum(first_window + n_windows - 1 + length, offsets[text_idx + 1])
    valid = end - start >= length
    return (
        text_idx[valid],
        positions[valid],
        (positions - start)[valid],
        (end - positions)[valid],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def sort_keys(data: np.ndarray, positions: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the salted range-partitioning keys for the suffixes at `positions`."""
    uint64s = arrays.uint64_windows(data)
    salts = arrays.splitmix64(
        arrays.splitmix64(seeds.view(np.uint64)) + positions.view(np.uint64)
    )
    return (
        np.stack([uint64s[positions], uint64s[positions + 8], salts], axis=1)
        .view(SORT_KEY_DTYPE)
        .ravel()
    )


def _context_mask(headers: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of each suffix's context bytes, with rows aligned on the suffix start."""
    columns = np.arange(PREFIX_BYTES - length, length, dtype=np.int16)
    return (columns >= -headers["before"][:, None]) & (
        columns < headers["after"][:, None]
    )


def pack_suffixes(
    block: pa.RecordBatch, splitters: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Pack the suffixes of a block of documents into one compressed row per bucket."""
    data, offsets = texts.flat_bytes(block["text"])
    text_idx, positions, before, after = select_suffixes(data, offsets, length)
    ids, variants = (block[name].to_numpy()[text_idx] for name in ("doc_id", "variant"))
    headers = np.rec.fromarrays(
        [ids, variants, positions - offsets[text_idx], before, after], _HEADER_DTYPE
    )
    buckets = splitters.searchsorted(sort_keys(data, positions, ids), "right").astype(
        np.int32
    )
    order = buckets.argsort(kind="stable")
    bucket_starts, bucket_sizes = arrays.find_runs(buckets[order])
    max_before = length - PREFIX_BYTES
    contexts = sliding_window_view(
        np.pad(data, (max_before, length)), max_before + length
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    for bucket_slice in arrays.slice_by_weight(bucket_sizes, _SUFFIXES_PER_BATCH):
        row_offsets = np.append(0, bucket_sizes[bucket_slice].cumsum())
        rows = order[bucket_starts[bucket_slice.start] :][: row_offsets[-1]]
        batch_headers = np.asarray(headers).take(rows)
        bodies = contexts[positions[rows]][_context_mask(batch_headers, length)]
        body_offsets = np.append(
            0, np.cumsum(batch_headers["before"] + batch_headers["after"])
        )[row_offsets]
        # Transpose the headers into byte planes, which compress much better.
        planes = batch_headers.view(np.uint8).reshape(len(batch_headers), -1).T
        yield pa.record_batch(
            {
                "bucket": buckets[rows[row_offsets[:-1]]],
                "heads": [
                    compress(planes[:, a:b].tobytes()) for a, b in pairwise(row_offsets)
                ],
                "bodies": [compress(bodies[a:b]) for a, b in pairwise(body_offsets)],
            }
        )


def _unpack_suffixes(packed: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(compressed), np.uint8).reshape(
            _HEADER_DTYPE.itemsize, -1
        )
        for compressed in packed["heads"].to_pylist()
    ]
    headers = (
        np.ascontiguousarray(np.concatenate(planes, axis=1).T)
        .view(_HEADER_DTYPE)
        .ravel()
    )
    mask = _context_mask(headers, length)
    contexts = np.zeros(mask.shape, np.uint8)
    contexts[mask] = np.frombuffer(
        b"".join(map(decompress, packed["bodies"].to_pylist())), np.uint8
    )
    return headers, contexts


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Rank each row of bytes by the number of smaller rows (Bentley and Sedgewick, 1997).

    Each partition is split three ways on a random pivot's next eight bytes, and only the equal
    partition advances to the following bytes. Each pass splits all unresolved partitions.
    """
    permutation = np.random.default_rng(0).permutation(len(rows))
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows.take(permutation, axis=0)
    words = padded.view(">u8").T.astype(np.uint64, order="C").ravel()
    rank = np.zeros(len(rows), np.int64)
    active = np.arange(len(rows))
    partition = np.zeros(len(rows), np.int64)
    starts = depth = np.zeros(1, np.int64)
    while len(active):
        key = words[depth[partition] + active]
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition] = key
        pivot = pivots[partition]
        partition = 3 * partition + (key >= pivot) + (key > pivot)
        sizes = np.bincount(partition, minlength=3 * len(starts))
        offsets = ragged.starts(sizes)
        starts = (starts - offsets[::3]).repeat(3) + offsets
        depth = depth.repeat(3)
        depth[1::3] += len(rows)
        unresolved = (sizes > 1) & (depth < len(words))
        still_active = unresolved[partition]
        if not still_active.all():
            done = np.flatnonzero(~still_active)
            rank[permutation[active[done]]] = starts[partition[done]]
            active = active[still_active]
            partition = partition[still_active]
        partition = (unresolved.cumsum() - 1)[partition]
        starts = starts[unresolved]
        depth = depth[unresolved]
    return rank


def _min_id_by_rank(rank: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum id among rows with the same rank."""
    min_ids = np.full(len(rank), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, rank, ids)
    return min_ids[rank]


def search_bucket(packed: pa.Table, splitters: np.ndarray, length: int) -> pa.Table:
    """Sort one bucket and return the spans that also occur in it under a smaller id.

    Suffixes that share a prefix with one of the bucket's splitters may have matches in other
    buckets. Their windows are also returned, with their `content`, for cross-bucket comparison.
    """
    headers, contexts = _unpack_suffixes(packed, length)
    max_before = length - PREFIX_BYTES
    extents = np.stack([headers["after"], headers["before"]], axis=1).view(np.uint8)
    rank = multikey_quicksort(
        np.hstack([contexts[:, max_before:], extents, contexts[:, :max_before]])
    )
    min_ids = _min_id_by_rank(rank, headers["doc_id"].copy())

    # Keep one representative of each run of identical suffixes, in sorted order.
    row_by_rank = np.full(len(rank), -1)
    row_by_rank[rank] = np.arange(len(rank))
    distinct = row_by_rank[row_by_rank >= 0]
    before, after = np.zeros((2, len(rank)), np.int32)
    before[rank[distinct]], after[rank[distinct]] = _match_windows(
        headers.take(distinct),
        contexts.take(distinct, axis=0),
        min_ids[distinct],
        length,
    )
    is_duplicate = headers["doc_id"] > min_ids
    start = headers["position"] - np.where(
        is_duplicate, headers["before"], before[rank]
    )
    end = headers["position"] + np.where(is_duplicate, headers["after"], after[rank])
    matched = np.flatnonzero(start < end)
    local_matches = _build_match_table(
        headers.take(matched), start[matched], end[matched], pa.nulls(len(matched))
    )

    bucket = packed["bucket"][0].as_py()
    prefixes = (
        contexts[:, max_before : max_before + PREFIX_BYTES]
        .copy()
        .view(f"S{PREFIX_BYTES}")
        .ravel()
    )
    bounds = splitters[max(bucket - 1, 0) : bucket + 1].astype(prefixes.dtype)
    boundary = np.flatnonzero(np.isin(prefixes, bounds) & ~is_duplicate)
    return pa.concat_tables(
        [
            local_matches,
            _emit_all_windows(headers.take(boundary), contexts[boundary], length),
        ]
    )


def _match_windows(
    headers: np.ndarray, contexts: np.ndarray, ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far before and after each sorted suffix its windows also occur under a smaller id.

    A window can only be a duplicate if the suffix shares its part of the window with an adjacent
    suffix in sort order. These few candidate windows are then sorted, one offset at a time.
    """
    max_before = length - PREFIX_BYTES
    mismatches = np.ones((len(headers) - 1, length + 1), bool)
    mismatches[:, :length] = contexts[1:, max_before:] != contexts[:-1, max_before:]
    lcp = mismatches.argmax(axis=1)
    max_lcp = np.minimum(
        np.maximum(np.append(0, lcp), np.append(lcp, 0)), headers["after"]
    )
    candidates = np.flatnonzero(length - max_lcp <= headers["before"])
    min_offset = length - max_lcp[candidates]
    max_offset = headers["before"][candidates]
    before, after = np.zeros((2, len(headers)), np.int32)
    for offset in range(max_before + 1):
        rows = candidates[(min_offset <= offset) & (offset <= max_offset)]
        rank = multikey_quicksort(
            contexts[rows, max_before - offset : max_before - offset + length]
        )
        duplicates = rows[ids[rows] > _min_id_by_rank(rank, ids[rows])]
        before[duplicates], after[duplicates] = offset, np.maximum(
            after[duplicates], length - offset
        )
    return before, after


def _emit_all_windows(
    headers: np.ndarray, contexts: np.ndarray, length: int
) -> pa.Table:
    before = headers["before"].astype(np.int64)
    counts = before + headers["after"] - length + 1
    rows = arrays.parent_indices(counts)
    shift = ragged.concat_ranges(-before, counts)
    windows = sliding_window_view(contexts, length, axis=1)[
        rows, length - PREFIX_BYTES + shift
    ]
    content = texts.from_bytes(windows.ravel(), length * np.arange(len(rows) + 1))
    start = headers["position"][rows] + shift
    return _build_match_table(headers.take(rows), start, start + length, content)


def _build_match_table(
    headers: np.ndarray, start: np.ndarray, end: np.ndarray, content: pa.Array
) -> pa.Table:
    return pa.table(
        {
            "doc_id": headers["doc_id"].copy(),
            "variant": headers["variant"].copy(),
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "content": content.cast(pa.binary()),
        }
    )
