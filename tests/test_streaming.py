"""Tests that streaming and merge results are independent of batching, restarts and replays."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from riskweave.operators.registrations import flag_registered
from riskweave.operators.transfers import Period, parse_transfers
from riskweave.plans.features_sql import PROFILES
from riskweave.sources.tables import Tables
from riskweave.streaming.aggregates import (
    AccountTotals,
    DailySenderActivity,
    EdgeWeights,
)
from riskweave.streaming.ingest import TransferIngest
from riskweave.streaming.job import read_transfer_stream
from riskweave.streaming.screening import (
    UnregisteredTransfers,
    WatchlistTransfers,
    build_watchlist,
)
from riskweave.streaming.sender_store import SenderStore
from riskweave.streaming.zscores import AmountZScores, compute_running_zscores
from tests.support.compare import assert_rows, collect_as_dict
from tests.support.datasets import HUB, make_arrow_table, make_dataframe


@pytest.fixture
def tables(spark, awkward):
    return Tables(spark, awkward.folder)


@pytest.fixture
def halves(awkward):
    rows = sorted(tuple(row.values()) for row in awkward.rows("transfers"))
    return rows[:250], rows[250:]


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes input batches and runs a job on all available data after each one."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batches(job, *batches):
        for rows in batches:
            pq.write_table(
                make_arrow_table("transfers", rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
            for query in job.start(read_transfer_stream(spark, str(input_dir))):
                query.awaitTermination()
        return job.result()

    return run_batches


@pytest.mark.parametrize("kind", [AccountTotals, DailySenderActivity, EdgeWeights])
def test_streaming_aggregate_matches_batch_result(
    spark, tables, halves, feed, tmp_path, kind
):
    job = kind(spark, tmp_path / "job")
    assert_rows(feed(job, *reversed(halves)), job.plan(tables.transfers).toArrow())
    assert any((tmp_path / "job" / "checkpoint" / "state").rglob("*.changelog"))


@pytest.mark.parametrize("after_commit", [False, True])
def test_crash_before_or_after_commit_does_not_double_count(
    spark, tables, halves, feed, tmp_path, after_commit
):
    class CrashingJob(AccountTotals):
        def write(self, batch, commit):
            super().write(batch, commit)
            if not after_commit:
                raise InterruptedError

        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        feed(CrashingJob(spark, tmp_path / "job"), halves[0])
    job = AccountTotals(spark, tmp_path / "job")
    assert job.store.exists() == after_commit
    assert_rows(feed(job, halves[1]), job.plan(tables.transfers).toArrow())


def test_ingest_partitions_transfers_by_date(spark, feed, tmp_path):
    first = [
        (1, "a", "b", 2000.0, "2024-01-02", "1:00:00"),
        (2, "a", None, 1.0, "2024-01-02"),
    ]
    late = [(3, "a", "b", None, "2024-01-01"), (4, "a", "b", None, "never")]
    job = TransferIngest(spark, tmp_path / "job")
    assert collect_as_dict(feed(job, first, late), "txn_id", "status") == {
        1: "ok",
        2: "no_account",
        3: "ok",
        4: "ok",
    }
    assert collect_as_dict(job.read("transfers"), "txn_id", "is_late_night") == {
        1: 1,
        3: 0,
        4: 0,
    }
    assert pq.read_table(tmp_path / "job/transfers/transfer_date=2024-01-01")[
        "txn_id"
    ].to_pylist() == [3]


def test_unregistered_findings_match_batch_flags(
    spark, strained, tables, halves, feed, tmp_path
):
    job = UnregisteredTransfers(
        spark, tmp_path / "job", tables.registrations, Period.of(tables.transfers)
    )
    findings = feed(job, *halves)
    unregistered = flag_registered(tables.transfers, tables.registrations).filter(
        "is_registered_txn = 0"
    )
    assert_rows(findings.select("txn_id"), unregistered.select("txn_id").toArrow())
    assert {row.reason for row in findings.collect()} == {
        "no_registration",
        "no_date",
        "outside_window",
    }


def test_watchlist_matches_sender_or_receiver(spark, feed, tmp_path):
    scores = spark.createDataFrame(
        [("a", 0.9), ("s", 0.6), ("c", 0.5)], ["acct", "probability"]
    )
    watchlist = build_watchlist(
        make_dataframe(spark, "alerts", [("a",), ("a",), (None,)]), scores
    )
    job = WatchlistTransfers(spark, tmp_path / "job", watchlist)
    findings = feed(
        job, [(1, "a", "s"), (2, "c", "x")], [(3, "c", "s"), (4, "a", None)]
    )
    assert sorted(findings.collect()) == [
        (1, "a", "s", "alerted", "suspected"),
        (3, "c", "s", "clear", "suspected"),
    ]


def test_zscores_use_only_prior_transfers(spark, halves, feed, tmp_path):
    history, expected = {}, []
    for txn_id, sender, receiver, amount, *_ in halves[0] + halves[1]:
        if None not in (sender, receiver, amount) and np.isfinite(amount):
            prior = history.setdefault(sender, [])
            score = (
                (amount - np.mean(prior)) / (np.std(prior, ddof=1) + 1e-9)
                if len(set(prior)) > 1
                else None
            )
            expected.append(
                {
                    "txn_id": txn_id,
                    "from_acct": sender,
                    "prior_txns": len(prior),
                    "txn_zscore": score,
                }
            )
            prior.append(amount)
    assert_rows(feed(AmountZScores(spark, tmp_path / "job"), *halves), expected)


def test_zscores_reject_out_of_order_transfers(spark):
    _, history = compute_running_zscores(
        parse_transfers(make_dataframe(spark, "transfers", [(5, HUB, "b", 1.0)]))
    )
    scores, _ = compute_running_zscores(
        parse_transfers(make_dataframe(spark, "transfers", [(4, HUB, "b", 2.0)])),
        history,
    )
    with pytest.raises(PySparkException, match="out of txn_id order"):
        scores.collect()


def test_sender_merge_is_order_independent_and_idempotent(
    spark, awkward, halves, tmp_path
):
    store = SenderStore(spark, tmp_path)
    applied = [
        store.merge(
            parse_transfers(make_dataframe(spark, "transfers", halves[i])), f"d{i}"
        )
        for i in (1, 0, 1)
    ]
    merged = store.features()
    assert applied == [True, True, False]
    assert_rows(
        merged,
        awkward.sql(f"WITH {PROFILES} SELECT {', '.join(merged.columns)} FROM senders"),
    )
