import random
from collections import Counter

import numpy as np

from roadtide.llm import repetition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
    split_words,
)


def repeated_ngram_positions(words: list[str], size: int) -> set[int]:
    ngrams = [tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    return {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def test_suffix_array_and_lcp_match_naive_sort():
    rng = random.Random(1)
    for _ in range(200):
        tokens = [
            rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(60))
        ] + [-1]
        suffix_array, lcp = repetition.build_suffix_array(np.array(tokens))
        assert list(suffix_array) == sorted(
            range(len(tokens)), key=lambda pos: tokens[pos:]
        )
        for a, b, prefix_len in zip(suffix_array, suffix_array[1:], lcp):
            assert tokens[a : a + prefix_len] == tokens[b : b + prefix_len]
            assert tokens[a + prefix_len] != tokens[b + prefix_len]


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "é# ", "a\n", "\n", " \n", "a\r\n", "<c>\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(80)
    ]
    docs_df = with_colliding_columns(
        frame(spark, [*enumerate(texts), (None, texts[-1]), (0, None)])
    )
    rows = repetition.add_verdicts(
        docs_df, repetition.RepetitionThresholds(min_repeat_words=5)
    ).collect()
    assert len(rows) == len(texts) + 2 and preserves_colliding_columns(rows)
    for row in rows:
        text, words = row.text or "", split_words(row.text)
        lines = [line for line in text.split("\n") if split_words(line)]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == sum(map(text.count, "#*$%&|<>"))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated_ngram_positions(words, 3))
        covered = repeated_ngram_positions(words, 5)
        assert [pos for span in row.repeat_spans for pos in range(*span)] == sorted(
            covered
        )
        assert row.covered_fraction == sum(len(words[pos]) for pos in covered) / (
            row.word_chars or 1
        )
        assert not repeated_ngram_positions(words, row.longest_repeat + 1)
        assert row.longest_repeat == 0 or repeated_ngram_positions(
            words, row.longest_repeat
        )
        assert row.base_failed == (
            len(words) < 50 or 2 * row.n_repeat_words > len(words)
        )


def test_rejects_texts_exceeding_repetition_thresholds(spark):
    rng = random.Random(3)

    def make_text_with_repeat(repeat_words: int, filler_words: int) -> str:
        passage = generate_text(rng, repeat_words, "bb")
        return f"{passage} {generate_text(rng, filler_words)} {passage}"

    texts = [
        make_text_with_repeat(*sizes)
        for sizes in [(12, 200), (30, 150), (200, 9000), (201, 9000)]
    ]
    rows = repetition.add_verdicts(
        frame(spark, enumerate([*texts, "la " * 300_000]))
    ).collect()
    assert [row.base_failed for row in rows] == [False, False, False, False, True]
    assert [row.kept for row in rows] == [True, False, True, False, False]
    assert [row.longest_repeat for row in rows] == [12, 30, 200, 201, 299_999]


def test_handles_null_text_and_empty_table(spark):
    [row] = repetition.add_verdicts(frame(spark, [(1, None)])).collect()
    assert (row.n_words, row.covered_fraction, row.kept) == (0, 0, False)
    assert repetition.add_verdicts(frame(spark, [])).collect() == []
