import random
from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from roadtide.llm import jobs, mixing, pieces, stages
from roadtide.runtime import materialize
from tests.llm import corpus


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tables, tmp_path):
    rng = random.Random(1)
    docs, labels = tables
    original_text = docs[2][1]
    unique_text = corpus.generate_text(rng, 300, "bb")
    injected_texts = [
        original_text,
        f"{original_text} more",
        f"{unique_text}|{original_text}",
        f"{unique_text} snarf",
    ]
    docs = docs + [
        (n, text, "aa", "s1", len(text)) for n, text in enumerate(injected_texts, 2001)
    ]
    folder = corpus.write_corpus(tmp_path, docs, labels)

    df = input_df = corpus.with_colliding_columns(
        jobs.read_table(spark, folder, "documents")
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, folder))
        results.append(df.collect())
        assert corpus.preserves_colliding_columns(results[-1])
    non_toxic, deduplicated, trimmed, mixed, encoded = results

    def count_ids(rows) -> Counter:
        return Counter(row[0] for row in rows)

    assert set(count_ids(docs) - count_ids(non_toxic)) == {*range(0, 420, 5), 2004}
    assert count_ids(non_toxic) - count_ids(deduplicated) == {1: 2, 2001: 1, 2002: 1}
    assert count_ids(trimmed) == count_ids(deduplicated)
    [changed] = set(trimmed) - set(deduplicated)
    assert (changed.doc_id, changed.text, changed.n_chars) == (
        2003,
        f"{unique_text}|",
        len(unique_text) + 1,
    )
    assert set(mixed) <= set(trimmed) and max(count_ids(mixed).values()) == 2
    words_before, words_after = (
        sum(len(corpus.split_words(row.text)) for row in rows)
        for rows in (trimmed, mixed)
    )
    assert abs(words_after / words_before - 1.5) < 0.02
    processor = SentencePieceProcessor(model_proto=pieces.load_model())
    expected = Counter((row.doc_id, *processor.encode(row.text)) for row in mixed)
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected


def test_tokenize_preserves_curriculum_order(spark, setting, folder):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.files.maxRecordsPerFile", "40")
    docs_df = jobs.read_table(spark, folder, "documents")
    plan_df = jobs.curriculum_plan(
        docs_df.withColumn("size", mixing.word_count("text"))
    )
    expected = [row.doc_id for row in mixing.training_order(plan_df).collect()]

    mixed_df = materialize(
        stages.mix_sources(spark, docs_df.selectExpr("*", "1 AS _metadata"), folder)
    )
    assert [row.doc_id for row in mixed_df.collect()] != expected
    tokens_df = materialize(stages.tokenize(spark, mixed_df, folder))
    assert [
        row.doc_id for row in tokens_df.orderBy("training_order").collect()
    ] == expected


def test_tokenize_preserves_order_of_in_memory_rows(spark, folder):
    docs = list(enumerate(corpus.EDGE_CASE_TEXTS))[::-1]
    rows = stages.tokenize(spark, corpus.frame(spark, docs), folder).collect()
    ids_by_sort_key = {tuple(row.training_order): row.doc_id for row in rows}
    assert [ids_by_sort_key[key] for key in sorted(ids_by_sort_key)] == [
        doc_id for doc_id, _ in docs
    ]


def test_pipeline_handles_empty_corpus(spark, empty_folder):
    result_df = corpus_pipeline.run(spark, empty_folder)
    assert (
        result_df.columns
        == "doc_id lang source n_chars training_order ids n_tokens".split()
    )
    assert result_df.collect() == []
