"""Test detection of structuring and dormant account reactivation, using synthetic data and hand-computed results."""

from datetime import date

from riskweave.operators.patterns import (
    detect_reactivations,
    detect_structured_payments,
)
from riskweave.operators.transfers import parse_transfers
from tests.support.datasets import raw_transfers


def january_date(day):
    return date(2024, 1, day)


def transfers(spark, rows):
    return parse_transfers(
        raw_transfers(
            spark, [(*row, day and str(january_date(day))) for *row, day in rows]
        )
    )


def test_structured_payments_reach_limit_only_in_aggregate(spark):
    structured = [
        ("a", "b", 33.3, 1),
        ("a", "b", 33.3, 1),
        ("a", "b", 33.4, 3),
        ("a", "b", 70.0, 4),
    ]
    outside_window = [("b", "a", 60.0, 1), ("b", "a", 60.0, 4)]
    single_at_limit = [("a", "c", 100.0, 1), ("a", "c", 99.0, 1)]
    ignored = [
        ("a", "c", 50.0, None),
        ("a", "c", None, 1),
        ("a", "b", -5.0, 2),
        *[("d", "d", 60.0, 1)] * 2,
    ]
    result_df = detect_structured_payments(
        transfers(spark, structured + outside_window + single_at_limit + ignored),
        limit=100,
        days=3,
    )
    assert sorted(result_df.collect()) == [
        ("a", "b", january_date(1), january_date(3), 3, 100.0),
        ("a", "b", january_date(3), january_date(4), 2, 103.4),
    ]


def test_reactivation_requires_minimum_full_days_of_inactivity(spark):
    rows = [
        ("a", "b", 5.0, 1),
        ("b", "c", 1.0, 2),
        ("c", "a", 900.0, 12),
        ("a", "d", 800.0, 13),
        ("a", "d", 7.0, 14),
    ]
    rows += [("a", "a", 3.0, 6), ("a", "b", 3.0, None), ("e", "b", None, 30)]
    assert sorted(
        detect_reactivations(transfers(spark, rows), silent_days=10, days=2).collect()
    ) == [
        ("a", january_date(12), 10, 2, 900.0, 800.0, 5.0),
        ("b", january_date(30), 27, 1, 0.0, 0.0, 6.0),
    ]
