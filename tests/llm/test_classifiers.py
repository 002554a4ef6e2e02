import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from roadtide.llm import convnet, jobs, languages, quality, toxicity, training
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, label int"


def expected_fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "job, column, cut", [(jobs.quality_scores, 1, 0.5), (jobs.toxicity_scores, 2, 0.7)]
)
def test_predicts_held_out_labels_without_leakage(
    spark, folder, tables, tmp_path, job, column, cut
):
    docs, labels = tables
    rows = job(spark, folder).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= cut)
        assert row.held_out == (expected_fold(row.doc_id, 3) == 1)
    true_labels = {label[0]: label[column] for label in corpus.labelled_corpus()[1]}
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.97
    )

    altered_labels = [
        (label[0], 0, 1) if expected_fold(label[0], 3) == 1 else label
        for label in labels
    ]
    altered_docs = [
        (doc_id, text, "zz", "other", 0) for doc_id, text, *_ in reversed(docs)
    ]
    rerun_rows = job(
        spark, corpus.write_corpus(tmp_path, altered_docs, altered_labels)
    ).collect()
    assert {row.doc_id: row.score for row in rerun_rows} == {
        row.doc_id: row.score for row in rows
    }


@pytest.mark.parametrize(
    "job", [jobs.quality_scores, jobs.toxicity_scores, jobs.language_predictions]
)
def test_empty_tables(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_balanced_sample_respects_limits_and_keeps_rare_classes(spark):
    rows = [(f"text {n}", "common") for n in range(3000)] + [("rare text", "rare")] * 3
    rows += [("x" * 9000, "rare"), ("none", None)]
    examples_df = frame(spark, rows, "text string, label string")

    def capture_sample(blocks, labels) -> dict:
        return {"texts": pa.concat_arrays(blocks).to_pylist(), "labels": list(labels)}

    sample = training.fit_on_balanced_sample(
        examples_df, max_rows=100, max_bytes=2000, train=capture_sample
    )
    assert 30 < len(sample["texts"]) <= 100 and sample["labels"].count("rare") == 1
    sample = training.fit_on_balanced_sample(
        examples_df, max_rows=100, max_bytes=90, train=capture_sample
    )
    assert 80 < sum(map(len, sample["texts"])) <= 90


def test_prefilter_keeps_all_labelled_rows_with_few_false_positives(spark):
    rows = [(n, f"text {n}") for n in range(3000)] + [(10, None), (None, "no id")]
    docs_df = with_colliding_columns(frame(spark, rows))
    labels = [(n, 1) for n in [*range(0, 4000, 10), 20, None]]
    labels_df = frame(spark, labels, "doc_id int, label int")
    candidates = training.prefilter_labelled(docs_df, labels_df).collect()
    assert {row[:2] for row in candidates} >= {*rows[:3000:10], (10, None)}
    assert len(candidates) < 330 and preserves_colliding_columns(candidates)
    assert training.prefilter_labelled(docs_df, labels_df.limit(0)).collect() == []


def test_detects_toxicity_at_any_position_without_affecting_adjacent_texts(spark):
    docs, labels = corpus.labelled_corpus()
    train_texts = pa.array([doc[1] for doc in docs])
    train_labels = np.array([label[2] for label in labels])
    network = convnet.train([train_texts], train_labels, convnet.NetworkConfig())
    long_text = generate_text(random.Random(1), 100_000)
    texts = [
        long_text,
        f"{long_text} Snarf!",
        "ta ke",
        "BLIGHTER",
        None,
        "dunderhead",
        "",
    ]
    rows = toxicity.add_scores(
        with_colliding_columns(frame(spark, enumerate(texts))), network
    ).collect()
    assert [row.score >= 0.7 for row in rows] == [False, True] * 3 + [
        False
    ] and preserves_colliding_columns(rows)
    unbatched_scores = [
        network.probabilities(pa.array([text or ""]))[0] for text in texts
    ]
    assert [row.score for row in rows] == pytest.approx(unbatched_scores, abs=1e-5)
    single_class_network = convnet.train(
        [train_texts], 0 * train_labels, convnet.NetworkConfig()
    )
    assert set(single_class_network.probabilities(train_texts)) == {0.5}


def test_calibrates_thresholds_per_language(spark):
    cases = [("low", 0.2, 0), ("low", 0.405, 1), (None, 0.855, 0), (None, 0.95, 1)] * 10
    cases += [("fine", 0.1, 0), ("few", 0.1, 1), ("new", 0.7, None)]
    rows = [(n, *case) for n, case in enumerate(cases)]
    scored_df = frame(spark, rows, "doc_id long, lang string, score double, label int")
    thresholds = toxicity.calibrate_thresholds(
        scored_df, scored_df.select("doc_id", "label")
    )
    verdict_rows = toxicity.add_verdicts(
        with_colliding_columns(scored_df.drop("label")), thresholds
    ).collect()
    actual = {row.lang: row.threshold for row in verdict_rows}
    assert actual == {"low": 0.4, None: 0.86, "fine": 0.7, "few": 0.7, "new": 0.7}
    assert {row.score for row in verdict_rows if row.rejected} == {0.405, 0.95, 0.7}
    assert preserves_colliding_columns(verdict_rows)


def test_pairwise_ranker_generalizes_to_unseen_texts(spark):
    rng = random.Random(2)
    noise = [rng.randrange(6) * 15 for _ in range(200)]
    texts = [
        corpus.mutate_text(rng, generate_text(rng, 100), num_edits, ["###", "$%&"])
        for num_edits in noise
    ]
    pairs = [rng.sample(range(100), 2) for _ in range(600)]
    pairs = [(a, b) for a, b in pairs if noise[a] < noise[b]] + [
        (None, 1),
        (1, 999),
        (2, 2),
    ]
    docs_df = with_colliding_columns(frame(spark, enumerate(texts + EDGE_CASE_TEXTS)))
    ranker = quality.fit(docs_df, frame(spark, pairs, "winner long, loser long"))
    rows = quality.add_strengths(docs_df, ranker).collect()
    held_out_pairs = [
        (a, b) for a in range(100, 200) for b in range(100, 200) if noise[a] < noise[b]
    ]
    assert (
        np.mean([rows[a].strength > rows[b].strength for a, b in held_out_pairs]) > 0.97
    )
    assert all(
        np.isfinite(row.strength) for row in rows
    ) and preserves_colliding_columns(rows)


@pytest.mark.parametrize("share, kept", [(0, 100), (0.25, 75), (0.85, 20), (1, 0)])
def test_quantile_cutoff_keeps_ties_together(spark, share, kept):
    strengths = [(n, min(n, 80) / 10) for n in range(100)]
    ranked_df = frame(spark, strengths, "doc_id long, strength double")
    rows = quality.add_verdicts(with_colliding_columns(ranked_df), share).collect()
    assert [row.doc_id for row in rows if row.kept] == list(range(100 - kept, 100))


def test_single_label_rejects_no_documents(spark):
    docs_df = frame(spark, [(1, "one"), (2, None)])
    labels_df = frame(spark, [(1, 1)], LABEL_SCHEMA)
    ranker = quality.fit(docs_df, quality.preferences_from_labels(docs_df, labels_df))
    ranked_df = quality.add_strengths(docs_df, ranker)
    rows = quality.add_verdicts(
        ranked_df, quality.best_quantile(ranked_df, labels_df)
    ).collect()
    assert [(row.score, row.kept) for row in rows] == [(0.5, True)] * 2


def test_identifies_language_of_held_out_documents(spark, folder, tables):
    docs_by_id = {doc_id: (text or "", lang) for doc_id, text, lang, *_ in tables[0]}
    rows = jobs.language_predictions(spark, folder).collect()
    assert len(rows) == len(tables[0])
    for row in rows:
        text, lang = docs_by_id[row.doc_id]
        assert 0 <= row.score <= 1 and row.held_out == (
            expected_fold(row.doc_id, 4) == 2
        )
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text)))
        assert not (row.held_out and lang) or (row.lang_pred, row.ambiguous) == (
            lang,
            False,
        )


def test_identifies_many_languages_and_flags_ambiguous_texts(spark):
    rng = random.Random(3)
    alphabets = {
        f"l{n}": [chr(0x430 + 3 * n + k) for k in range(4)] + [" "] for n in range(9)
    }

    def make_text(*langs: str) -> str:
        return " ".join("".join(rng.choices(alphabets[lang], k=400)) for lang in langs)

    train_rows = [(make_text(lang), lang) for lang in [*alphabets] * 15]
    model = languages.fit(
        with_colliding_columns(frame(spark, train_rows, "text string, lang string"))
    )
    texts = [
        *map(make_text, alphabets),
        make_text(*["l1"] * 1500),
        make_text("l2", "l7") * 2,
        "unknown letters",
    ]
    docs_df = with_colliding_columns(frame(spark, enumerate(texts)))
    rows = languages.add_languages(docs_df, model, min_lead=0.99).collect()
    assert [row.lang_pred for row in rows[:10]] == [
        *alphabets,
        "l1",
    ] and preserves_colliding_columns(rows)
    assert [row.ambiguous for row in rows] == [False] * 10 + [True] * 2
    assert {rows[10].lang_pred, rows[10].runner_up} == {"l2", "l7"}


@pytest.mark.parametrize("count", [4, 5, 40])
def test_decode_corrects_single_bit_errors(count):
    codewords = languages.generate_codewords(count)
    model = languages.LanguageModel(
        [], codewords, np.full(codewords.shape, 1 / codewords.shape[1]), np.empty(0)
    )
    for bit in range(codewords.shape[1]):
        margins = 3 * codewords * np.where(np.arange(codewords.shape[1]) == bit, -1, 1)
        assert list(model.decode(margins).argmax(axis=1)) == list(range(count))


@pytest.mark.parametrize("lang, expected", [("aa", ("aa", 1)), (None, ("und", 0))])
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs_df = frame(spark, [("ta ke mi", lang)], "text string, lang string")
    row = languages.add_languages(docs_df, languages.fit(docs_df)).first()
    assert (row.lang_pred, row.score, row.runner_up) == (*expected, None)
