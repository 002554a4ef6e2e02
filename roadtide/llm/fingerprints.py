"""Order MinHash: signatures whose similarity decreases with the edit distance between two texts.

Each k-mer is tagged with its occurrence number so that repeats count. For each hash function,
the few smallest k-mers are selected, sorted by text position and hashed as a tuple. Two texts
match in a slot only if they select the same k-mers in the same order (Marçais, DeBlasio,
Pandey and Kingsford, 2019).
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lower,
    lpad,
    size,
    transform,
    zip_with,
)

from roadtide.functions import ragged
from roadtide.llm import arrays, texts

# Number of k-mers ranked under all hash functions at once.
_KMERS_PER_BATCH = 4096
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def signature(
    text: Column | str, k: int = 8, picks: int = 2, slots: int = 64
) -> Column:
    """Compute a signature of `slots` integers from the whole text's k-mers of `k` UTF-8 bytes.

    Identical texts have identical signatures, and null is treated as empty. Trailing k-mers are
    padded, so every text has at least one; with fewer than `picks`, a selected k-mer is repeated.
    """
    if not 1 <= k <= 8 or picks < 1 or slots < 1:
        raise ValueError("k must be from 1 to 8, and picks and slots at least 1")
    orders = (
        arrays.splitmix64(np.arange(1, slots + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    signature_fn = partial(
        _compute_signatures, k=k, picks=picks, orders=orders[:, None]
    )
    return texts.per_text(signature_fn, "array<int>", text)


def add_signatures(docs_df: DataFrame, **options: int) -> DataFrame:
    """Add a `signature` column computed from `text`. Needs no shuffle and reads no other column."""
    return docs_df.withColumn("signature", signature("text", **options))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots in which two signatures match, from 0 to 1."""
    matches = zip_with(left, right, lambda a, b: a == b)
    return size(array_remove(matches, False)) / size(left)


def signature_to_hex(slots: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per slot."""
    hex_slots = transform(
        slots, lambda slot: lpad(F.hex(slot.cast("long") + 2**31), 8, "0")
    )
    return lower(array_join(hex_slots, ""))


def _compute_signatures(
    block: pa.Array, k: int, picks: int, orders: np.ndarray
) -> pa.Array:
    data, offsets = texts.flat_bytes(block)
    kmers = np.stack(
        [_select_min_kmers(data[a:b], k, picks, orders) for a, b in pairwise(offsets)]
    )
    ordered_hashes = (
        np.take_along_axis(kmers, kmers.astype(np.uint32).argsort(), axis=2) >> 32
    )
    signatures = np.zeros(kmers.shape[:2], np.uint64)
    for i in range(picks):
        signatures = arrays.splitmix64(signatures + ordered_hashes[:, :, i])
    return ragged.to_arrow(
        signatures.astype(np.int32).ravel(), np.full(len(block), len(orders))
    )


def _select_min_kmers(
    text: np.ndarray, k: int, picks: int, orders: np.ndarray
) -> np.ndarray:
    """Return the smallest tagged k-mers per hash function, packed as `hash << 32 | position`."""
    hashes = arrays.splitmix64(
        arrays.uint64_windows(text)[: max(len(text), 1)] << 64 - 8 * k
    )
    positions = np.arange(len(hashes))
    kmers = np.sort(hashes & _HIGH_32_BITS_MASK | positions.view(np.uint64))
    hashes = kmers & _HIGH_32_BITS_MASK
    occurrence = positions - np.repeat(*arrays.find_runs(hashes))
    kmer_keys = arrays.splitmix64(hashes | occurrence.view(np.uint64)).astype(np.uint32)

    slots, candidates = np.arange(len(orders)), []
    for batch_start in range(0, len(kmer_keys), _KMERS_PER_BATCH):
        ranks = orders * kmer_keys[batch_start : batch_start + _KMERS_PER_BATCH]
        for _ in range(min(picks, ranks.shape[1]) if batch_start else picks):
            min_idx = ranks.argmin(axis=1)
            ranks[slots, min_idx] = 0xFFFFFFFF
            candidates.append(batch_start + min_idx)
    selected = np.array(candidates).T
    if len(candidates) > picks:
        selected = np.take_along_axis(
            selected, (orders * kmer_keys[selected]).argsort()[:, :picks], 1
        )
    return kmers[selected]
