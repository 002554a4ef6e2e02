import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from roadtide.llm import linking, near_dedup
from roadtide.llm.near_dedup import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    frame,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
    split_words,
)


def brute_force(docs: list[tuple], shingle_size: int) -> Counter:
    shingle_sets = []
    for _, text in docs:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({tuple(words[pos : pos + shingle_size]) for pos in starts})
    labels = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    row_counts = Counter()
    for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(docs, labels)
            if other_label == label
        ]
        min_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        row_counts[doc_id, len(shingles), min_id, doc_id == min_id] += 1
    return row_counts


def mixed_corpus() -> list[tuple]:
    rng = random.Random(1)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 60, "cc")
    long_text = generate_text(rng, 30_000, "cc")
    texts = [mutate_text(rng, base, rng.randrange(16)) for _ in range(120)]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(4, 25))}" for _ in range(60)
    ]
    texts.append(generate_text(rng, 120))
    for _ in range(25):
        texts.append(mutate_text(rng, texts[-1], 2))
    texts += [
        long_text,
        mutate_text(rng, long_text, 50),
        long_text[: len(long_text) // 2],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["a b c d e", "A B\tC d e f", "É", "é", "p q", "q p"]
    docs = list(zip(rng.sample(range(-9, 10**12), len(texts)), texts))
    return docs + [
        docs[0],
        (docs[1][0], "another text"),
        (None, base),
        (None, "all on its own"),
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, sketches_per_block=9, texts_per_block=7)],
)
def test_duplicate_groups_match_brute_force(spark, setting, similarity):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    docs = mixed_corpus()
    rows = near_dedup.find_duplicate_groups(
        with_colliding_columns(frame(spark, docs)), similarity
    ).collect()
    assert Counter(map(tuple, rows)) == brute_force(docs, similarity.shingle_words)


def test_jaccard_estimate_uses_bottom_k_of_union():
    rng = random.Random(2)
    config = SimilarityConfig(sketch_size=32)
    sketches = [
        sorted(rng.sample(range(70), rng.randint(1, 60)))[:32] for _ in range(400)
    ]
    member_sets = linking.MemberSets(
        np.concatenate(sketches),
        np.array([len(sketch) for sketch in sketches]),
        np.arange(400) // 2,
    )
    expected = []
    for a, b in zip(sketches[::2], sketches[1::2]):
        union = sorted({*a, *b})[:32]
        expected.append(
            len({*union} & {*a} & {*b}) / len(union) >= config.least_overlap / 32
        )
    assert (
        list(config.plausible(member_sets, np.arange(0, 400, 2), np.arange(1, 400, 2)))
        == expected
    )
    assert 10 < sum(expected) < 190


def test_keeps_one_row_per_duplicate_group(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    docs = [(5, text), (2, mutate_text(rng, text, 1)), (None, text), (5, "same id")]
    docs += [(8, None), (9, None)] + [(3, other_text)] * 3 + [(4, other_text)]
    rows = near_dedup.drop_near_duplicates(
        with_colliding_columns(frame(spark, docs))
    ).collect()
    assert sorted(row[:2] for row in rows) == [docs[1], (3, other_text), *docs[3:6]]
    assert preserves_colliding_columns(rows)


def test_empty_table(spark):
    assert near_dedup.find_duplicate_groups(frame(spark, [])).collect() == []
