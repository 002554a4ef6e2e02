import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from roadtide.llm import arrays, fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    frame,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)


def estimate_similarities(spark, pairs, **options) -> list[float]:
    signatures = (fingerprints.signature(name, slots=512, **options) for name in "ab")
    signatures_df = (
        frame(spark, pairs, "a string, b string").select(*signatures).toDF("a", "b")
    )
    return [
        row[0]
        for row in signatures_df.select(
            fingerprints.signature_similarity("a", "b")
        ).collect()
    ]


@pytest.mark.parametrize("size", [2, 40, 4097, 9000])
def test_selects_kmers_with_smallest_occurrence_hashes(size):
    text = bytes(random.Random(size).choices(b"abc", k=size))
    multipliers = np.array([[3], [0x9E3779B1], [0x85EBCA6B]], np.uint32)

    def hash64(value: int) -> int:
        return int(arrays.splitmix64(np.array([value], np.uint64))[0])

    kmer_counts, hashes = Counter(), []
    for pos in range(size):
        kmer = (
            hash64(
                int.from_bytes(text[pos : pos + 4].ljust(4, b"\xff"), "little") << 32
            )
            >> 32
        )
        hashes.append(hash64(kmer << 32 | kmer_counts[kmer]))
        kmer_counts[kmer] += 1
    selected = fingerprints._select_min_kmers(
        np.frombuffer(text, np.uint8), 4, 2, multipliers
    ).astype(np.uint32)
    for (multiplier,), positions in zip(multipliers.tolist(), selected.tolist()):
        assert (
            positions
            == sorted(range(size), key=lambda pos: hashes[pos] * multiplier % 2**32)[:2]
        )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(1)
    text = generate_text(rng, 400)
    similarities = estimate_similarities(
        spark, [(text, mutate_text(rng, text, n)) for n in (0, 5, 40, 150, 400)]
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[-1] < 0.02


def test_similarity_is_sensitive_to_kmer_order_and_frequency(spark):
    rng = random.Random(2)
    parts = [generate_text(rng, 150) + " " for _ in range(8)]
    pairs = [("".join(parts), "".join(reversed(parts))), (parts[0], parts[0] * 4)]
    assert estimate_similarities(spark, pairs[:1], picks=1)[0] > 0.95
    assert max(estimate_similarities(spark, pairs)) < 0.25


def test_signature_does_not_truncate_long_texts(spark):
    rng = random.Random(3)
    prefix = generate_text(rng, 60_000)
    pair = prefix + generate_text(rng, 20_000, "bb"), prefix + generate_text(
        rng, 20_000, "cc"
    )
    [similarity] = estimate_similarities(spark, [pair])
    assert 0.1 < similarity < 0.5


def test_add_signatures_handles_edge_cases(spark):
    docs_df = frame(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (4, "x")])
    signatures_df = fingerprints.add_signatures(
        with_colliding_columns(docs_df).withColumn("signature", lit(0))
    )
    rows = signatures_df.withColumn(
        "hex", fingerprints.signature_to_hex("signature")
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and preserves_colliding_columns(rows)
    assert {len(row.hex) for row in rows} == {512}
    distinct_pairs = {(row.text or "", row.hex) for row in rows}
    assert (
        len(distinct_pairs)
        == len({row.hex for row in rows})
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert fingerprints.add_signatures(frame(spark, [])).collect() == []
