import random

import numpy as np
import pytest

from roadtide.llm import suffix_buckets, suffix_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    frame,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)


def assert_equals_brute_force(
    spark, docs: list[tuple], min_length: int, **options
) -> list:
    min_id_by_substring = {}
    for doc_id, text in sorted(doc for doc in docs if None not in doc):
        data = text.encode()
        for pos in range(len(data) - min_length + 1):
            min_id_by_substring.setdefault(data[pos : pos + min_length], doc_id)
    docs_df = with_colliding_columns(frame(spark, docs))
    rows = suffix_dedup.remove_duplicate_substrings(
        docs_df, min_length, **options
    ).collect()
    assert len(rows) == len(docs) and preserves_colliding_columns(rows)
    for row in rows:
        data = (row.text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - min_length + 1 if row.doc_id is not None else 0):
            if min_id_by_substring[data[pos : pos + min_length]] < row.doc_id:
                removed_mask[pos : pos + min_length] = True
        span_offsets = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        )
        assert [offset for span in row.removed_spans for offset in span] == list(
            span_offsets
        )
        assert (row.n_bytes, row.n_removed) == (len(data), removed_mask.sum())
        assert row.kept_bytes == np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        bounds = [0, *span_offsets, len(data)]
        kept_segments = (
            data[start:end].decode(errors="ignore")
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        assert row.kept_text == "".join(kept_segments)
    return rows


def test_multikey_quicksort_matches_brute_force_ranks():
    rng = np.random.default_rng(1)
    for count, width in [(0, 5), (1, 1), (300, 3), (300, 21)]:
        rows = rng.choice(np.array([0, 255], np.uint8), (count, width), p=[0.9, 0.1])
        keys = [row.tobytes() for row in rows]
        expected_ranks = [sum(other < key for other in keys) for key in keys]
        assert list(suffix_buckets.multikey_quicksort(rows)) == expected_ranks


@pytest.mark.parametrize("bucket_bytes", [2048, 2**22])
def test_handles_duplicates_shared_passages_and_edge_cases(spark, bucket_bytes):
    rng = random.Random(2)
    passage = generate_text(rng, 30, "cc")
    base = generate_text(rng, 120, "cc")
    long_text = generate_text(rng, 25_000)
    texts = [
        f"{generate_text(rng, rng.randrange(9))} {passage}{generate_text(rng, 3)}"
        for _ in range(150)
    ]
    texts += (
        [mutate_text(rng, base, n) for n in (0, 0, 1, 3, 10, 30)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
    )
    texts += [
        long_text,
        long_text[60_000:70_000],
        long_text[-50:],
        long_text[-49:],
        long_text[:25],
        long_text[25:50],
    ]
    docs = list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
    duplicate_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    docs += [
        (7, duplicate_text),
        (7, duplicate_text),
        (7, base),
        (-99, base[:200]),
        (None, null_id_text),
        (8, null_id_text),
    ]
    assert_equals_brute_force(
        spark, [*docs, (None, base)], 50, bucket_bytes=bucket_bytes
    )


@pytest.mark.parametrize("length", [16, 23])
def test_handles_random_repeats_in_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = (
        "".join(rng.choices("é\0 è", [9, 3, 1, 1], k=rng.randrange(90)))
        for _ in range(150)
    )
    rows = assert_equals_brute_force(
        spark, list(enumerate(texts)), length, bucket_bytes=256
    )
    assert any(row.kept_text.encode() != row.kept_bytes for row in rows)


def test_splitters_spread_skewed_passage_across_buckets(spark):
    docs_df = frame(
        spark, [(n, b"z" * 60) for n in range(500)], "doc_id long, text binary"
    )
    splitters = suffix_dedup._sample_splitters(docs_df, 50, bucket_bytes=256)
    assert len(set(splitters)) > 3 and set(splitters.astype("S16")) == {b"z" * 16}


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_empty_table_and_texts_below_min_length(spark, docs):
    assert_equals_brute_force(spark, docs, 50)
