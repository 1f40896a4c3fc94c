"""Tests for per-source mixing targets and curriculum ordering."""

from collections import Counter

import pytest

from riskweave.llm.mixing import (
    schedules_by_source,
    round_robin_schedules,
    expand_in_training_order,
    plan_mix,
)
from riskweave.session import override_sql_settings
from tests.llm.corpora import table

SCHEMA = "doc_id long, source string, text string, queue string, size string"


def test_redistributes_quota_from_exhausted_sources(spark, strained):
    source_sizes = {"B": 10, "a": 600, "é": 190, None: 200}
    sources = [
        source for source, size in source_sizes.items() for _ in range(size // 5)
    ]
    rows = [
        (doc_id, source, "one\ttwo\nthree  four\xa0words five")
        for doc_id, source in enumerate(sources)
    ]
    rows[3], rows[5] = rows[2], (None, *rows[5][1:])
    rows += [(-1, "a", None), (-2, "a", " ")]
    docs_df = table(spark, SCHEMA, [(*row, "own", "own") for row in rows])
    plan = plan_mix(
        docs_df, round_robin_schedules([(4, 2), (1, 1), (1, 3)]), volume=1.5
    ).collect()

    assert len(plan) == len(rows) and all(row.queue == "own" for row in plan)
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"B": 20, "a": 700, "é": 380, None: 400}
    )
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source] += row.size * len(row.positions)
        assert len(row.positions) in ((1, 2) if row.size else (0,))
    assert sampled_sizes == {"B": 20, "a": 700, "é": 380, None: 400}


def test_training_order_follows_schedule_integrals(spark):
    rows = [
        (i, ("fading", "late", "unused")[i % 3], "word " * (1 + i % 4))
        for i in range(3000)
    ]
    docs_df = table(spark, SCHEMA, rows)
    schedules = schedules_by_source({"fading": (2, 0), "late": (0, 0, 4)})
    ordered_rows = expand_in_training_order(plan_mix(docs_df, schedules)).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert {(row.source, row.epoch) for row in ordered_rows} == {
        ("fading", 0),
        ("fading", 1),
        ("late", 0),
        ("late", 1),
    }
    for progress in (0.1, 0.5, 0.6, 0.9, 1.0):
        cumulative_sizes = Counter()
        for row in ordered_rows:
            cumulative_sizes[row.source] += row.size * (row.position <= progress)
        assert cumulative_sizes["fading"] == pytest.approx(
            3750 * (2 * progress - progress**2), abs=2.01
        )
        assert cumulative_sizes["late"] == pytest.approx(
            3750 * 4 * max(0, progress - 0.5) ** 2, abs=2.01
        )

    with override_sql_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            expand_in_training_order(
                plan_mix(docs_df.repartition(5), schedules)
            ).collect()
            == ordered_rows
        )


@pytest.mark.parametrize("rows", [[], [(1, "a", "")]])
def test_empty_corpus_produces_empty_mix(spark, rows):
    assert (
        expand_in_training_order(
            plan_mix(table(spark, SCHEMA, rows), round_robin_schedules([(1, 1)]))
        ).collect()
        == []
    )
