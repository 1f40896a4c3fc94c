"""Test month-over-month ring tracking on synthetic transfers."""

from datetime import date

import pytest

from riskweave.operators.ring_history import build_ring_history
from riskweave.plans import scoring

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)
APRIL = date(2024, 4, 30)


def make_ring_history(spark, cycles_by_date, months):
    """Build sorted ring history rows from space-separated transfer cycles, keyed by date.

    Each character in a cycle is an account ID. Every account except "!" is a suspect.
    """
    rows = [
        (sender, receiver, transfer_date)
        for transfer_date, cycles in cycles_by_date.items()
        for cycle in cycles.split()
        for sender, receiver in zip(cycle, cycle[1:] + cycle[0])
    ]
    transfers_df = spark.createDataFrame(
        rows, "from_acct string, to_acct string, transfer_date date"
    )
    suspects_df = (
        transfers_df.selectExpr("from_acct AS acct").filter("acct != '!'").distinct()
    )
    return sorted(
        map(tuple, build_ring_history(transfers_df, suspects_df, months).collect())
    )


def test_detects_all_event_types(spark, strained):
    cycles_by_date = {
        date(2024, 1, 1): "ab cd ef ghij kl mno pq rs",
        date(2024, 2, 29): "ab ab cdef gh ij Kkl no pQ tu v w!",
        None: "xy",
    }
    rows = make_ring_history(spark, cycles_by_date, months=1)
    sizes = {"a": 2, "c": 2, "e": 2, "g": 4, "k": 2, "m": 3, "p": 2, "r": 2}
    assert rows == [
        *(
            (JANUARY, ring, size, size, None, 0, "formed")
            for ring, size in sizes.items()
        ),
        (FEBRUARY, "K", 3, 1, "k", 1, "grew"),
        (FEBRUARY, "Q", 2, 1, "p", 1, "changed"),
        (FEBRUARY, "a", 2, 0, "a", 1, "unchanged"),
        (FEBRUARY, "c", 4, 0, "c", 2, "merged"),
        (FEBRUARY, "g", 2, 0, "g", 1, "split"),
        (FEBRUARY, "i", 2, 0, "g", 1, "split"),
        (FEBRUARY, "n", 2, 0, "m", 1, "shrank"),
        (FEBRUARY, "r", 0, 0, "r", 1, "dissolved"),
        (FEBRUARY, "t", 2, 2, None, 0, "formed"),
    ]


def test_links_expire_after_lookback_window(spark):
    rows = make_ring_history(
        spark, {date(2024, 1, 9): "ab", date(2024, 4, 2): "ab"}, months=2
    )
    assert rows == [
        (JANUARY, "a", 2, 2, None, 0, "formed"),
        (FEBRUARY, "a", 2, 0, "a", 1, "unchanged"),
        (MARCH, "a", 0, 0, "a", 1, "dissolved"),
        (APRIL, "a", 2, 2, None, 0, "formed"),
    ]


def test_history_is_empty_without_transfers(spark, idle):
    assert scoring.ring_history(spark, idle.folder).count() == 0


def test_rejects_window_shorter_than_one_month(spark):
    with pytest.raises(ValueError, match="at least 1"):
        make_ring_history(spark, {JANUARY: "ab"}, months=0)
