import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from roadtide.llm import jobs, mixing
from tests.llm.corpus import (
    frame,
    preserves_colliding_columns,
    with_colliding_columns,
    split_words,
)

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def test_targets_are_capped_redistributed_and_met(spark):
    rng = random.Random(1)
    counts = {"": 5, "Z": 900, "a": 40, "é": 200, "\uffff": 100, "🙂": 300, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [(n, source, rng.randrange(100)) for n, source in enumerate(sources)]
    docs += [docs[50]] * 3 + [(None, "a", 9), (-1, "a", None)]
    sizes = {
        s: sum(size or 0 for _, source, size in docs if source == s) for s in counts
    }
    targets = redistribute_budget(
        sizes, dict(zip(counts, [3, 1, 2] * 3)), 1.5 * sum(sizes.values())
    )

    rows = jobs.curriculum_plan(
        with_colliding_columns(frame(spark, docs, DOC_SIZE_SCHEMA))
    ).collect()
    assert len(rows) == len(docs) and preserves_colliding_columns(rows)
    sampled_sizes = Counter()
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.taken == (row.size or 0) * len(row.positions)
            and len(row.positions) <= 2
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 50 for source, target in targets.items()
    )

    rerun_rows = jobs.curriculum_plan(
        frame(spark, docs[::-1], DOC_SIZE_SCHEMA).repartition(5)
    ).collect()
    first, second = (
        Counter((row.doc_id, *row.positions) for row in run)
        for run in (rows, rerun_rows)
    )
    assert first == second


def test_computes_targets_for_many_sources(spark):
    rng = random.Random(2)
    sizes = {f"host{n:05}": rng.randrange(1, 500) for n in range(30_000)}
    targets = redistribute_budget(
        sizes, dict(zip(sizes, cycle([3, 1, 2]))), 1.5 * sum(sizes.values())
    )
    docs_df = frame(
        spark, [(n, *source) for n, source in enumerate(sizes.items())], DOC_SIZE_SCHEMA
    )
    rows = jobs.curriculum_plan(docs_df).select("source", "target").collect()
    assert dict(rows) == pytest.approx(targets)


def test_cumulative_usage_matches_schedule_integral(spark):
    schedules = {
        "fades": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "pauses": [3.0, 0.0, 0.0, 3.0],
    }
    docs = [
        (n, source, 10)
        for source in [*schedules, "unlisted", "muted"]
        for n in range(400)
    ]
    schedules_df = frame(
        spark,
        [*schedules.items(), ("muted", [0.0, 0.0]), ("unlisted", None)],
        SCHEDULE_SCHEMA,
    )
    ordered_df = mixing.training_order(
        mixing.plan_mix(frame(spark, docs, DOC_SIZE_SCHEMA), schedules_df, budget=0.9)
    )
    rows = ordered_df.collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert Counter(row.source for row in rows) == dict.fromkeys(schedules, 600)
    for source, weights in schedules.items():
        for time in np.linspace(0, 1, 11):
            times = np.linspace(0, time, 2001)
            integral = np.trapezoid(
                np.interp(times, np.linspace(0, 1, len(weights)), weights), times
            )
            cumulative_count = sum(
                row.source == source and row.position <= time for row in rows
            )
            assert cumulative_count == pytest.approx(600 * integral, abs=0.51)


def test_budget_exceeding_all_caps_samples_documents_twice(spark):
    docs_df = frame(spark, [(1, "a", 5), (2, "b", 7), (3, "c", 0)], DOC_SIZE_SCHEMA)
    plan_df = mixing.plan_mix(
        docs_df, mixing.assign_schedules_round_robin(docs_df, [(1, 1)]), budget=9
    )
    assert sorted((row.target, row.taken) for row in plan_df.collect()) == [
        (0, 0),
        (10, 10),
        (14, 14),
    ]


def test_report_counts_words_without_python_udfs(spark, folder, tables, empty_folder):
    report_df = jobs.curriculum_mix(spark, folder)
    expected = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in tables[0]
    )
    assert Counter((row.doc_id, row.size) for row in report_df.collect()) == expected
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
    assert jobs.curriculum_mix(spark, empty_folder).collect() == []
