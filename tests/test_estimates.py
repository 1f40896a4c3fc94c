"""Test that approximate queries stay within their error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from riskweave.operators.lookalikes import SearchSettings, nearest_accounts
from riskweave.operators.sketches import QUANTILES, estimate_counterparties
from riskweave.plans import graph, monitoring
from tests.support.brute_force import compute_hop_distances, load_stored_graph
from tests.support.datasets import make_dataframe


def test_approx_counterparty_counts(spark, data):
    pairs = set(data.pairs())
    payee_counts = Counter(src for src, _ in pairs)
    payer_counts = Counter(dst for _, dst in pairs)
    rows = monitoring.approx_counterparty_counts(spark, data.folder).collect()
    assert sorted(row.acct for row in rows) == sorted(payee_counts | payer_counts)
    for row in rows:
        assert row[1:] == pytest.approx(
            (payee_counts[row.acct], payer_counts[row.acct]), rel=0.05
        )


def test_hub_estimate_ignores_duplicates_and_row_order(spark):
    unique_df = spark.range(50_000, numPartitions=1).selectExpr(
        "'hub' AS from_acct", "string(id) AS to_acct"
    )
    baseline, with_duplicates = (
        estimate_counterparties(transfers_df).filter("acct = 'hub'").first()
        for transfers_df in (unique_df, unique_df.union(unique_df).repartition(7))
    )
    assert baseline == with_duplicates
    assert baseline[1:] == (pytest.approx(50_000, rel=0.05), 0)


def test_approx_amount_quantiles(spark, data):
    amounts = defaultdict(list)
    for row in data.rows("transfers"):
        if None not in (
            row["from_acct"],
            row["to_acct"],
            row["txn_amt"],
        ) and np.isfinite(row["txn_amt"]):
            amounts[row["channel_type"]].append(row["txn_amt"])
    rows = monitoring.approx_amount_quantiles(spark, data.folder).collect()
    assert {row.channel_type: row.txns for row in rows} == {
        name: len(values) for name, values in amounts.items()
    }
    for row in rows:
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(np.sort(amounts[row.channel_type]) == row[name]) + 1
            assert np.abs(ranks - quantile * row.txns).min() <= 0.001 * row.txns + 1


def test_approx_hub_accounts(spark, data):
    pairs = data.pairs()
    counts = Counter(key for pair in pairs for key in zip(("sender", "receiver"), pair))
    hubs = {
        (row.side, row.acct): row
        for row in monitoring.approx_hub_accounts(spark, data.folder).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.005 * len(pairs)} <= set(
        hubs
    )
    for key, row in hubs.items():
        assert row.total_txns == len(pairs) and counts[key] >= 0.004 * len(pairs)
        assert abs(row.approx_txns - counts[key]) <= 0.001 * len(pairs)


def test_approx_three_hop_reach(spark, data):
    dense = load_stored_graph(data)
    rows = graph.approx_three_hop_reach(spark, data.folder).collect()
    assert sorted(row.acct for row in rows) == sorted(dense.accounts)
    estimates = np.array([row[1:] for row in rows])
    hop_distances = [
        list(compute_hop_distances([row.acct], dense.neighbors, 3).values())
        for row in rows
    ]
    exact = np.array(
        [
            np.bincount(distances, minlength=4).cumsum()[1:]
            for distances in hop_distances
        ]
    )
    assert (
        np.array_equal(estimates[:, 0], exact[:, 0]) and (np.diff(estimates) >= 0).all()
    )
    assert (estimates[exact[:, 0] == 1] == 1).all()
    assert (np.abs(estimates - exact) <= np.maximum(0.15 * exact, 1)).mean(
        axis=0
    ).min() >= 0.95


def test_approx_alert_lookalikes(spark, given):
    data = given("sf0.1")
    dense = load_stored_graph(data)
    matches = defaultdict(list)
    for row in sorted(monitoring.approx_alert_lookalikes(spark, data.folder).collect()):
        matches[row.alerted_acct].append(row)
    assert set(matches) == data.alerted() & set(dense.accounts)

    candidates = dense.features[dense.labels == 0]
    within_tolerance = []
    for acct, rows in matches.items():
        vector = dense.features[dense.position[acct]]
        match_indices = [dense.position[row.similar_acct] for row in rows]
        assert [row.match_rank for row in rows] == [1, 2, 3, 4, 5] and len(
            set(match_indices)
        ) == 5
        assert not dense.labels[match_indices].any()
        distances = np.linalg.norm(dense.features[match_indices] - vector, axis=1)
        assert [row.distance for row in rows] == pytest.approx(sorted(distances))
        within_tolerance.extend(
            distances <= 1.2 * np.sort(np.linalg.norm(candidates - vector, axis=1))[:5]
        )
    assert np.mean(within_tolerance) >= 0.97


def test_lookalikes_with_duplicate_vectors_across_shards(spark):
    duplicates = [(f"copy-{i:03d}", [0.0, 1.0]) for i in range(300)]
    candidates_df = make_dataframe(
        spark,
        "saved_features",
        [*duplicates, ("near", [0.0, 0.5]), ("far", [9.0, 9.0])],
    )
    queries_df = make_dataframe(
        spark, "saved_features", [(f"query-{i}", [0.0, 0.0]) for i in range(9)]
    )
    matches = nearest_accounts(
        queries_df, candidates_df, 3, SearchSettings(shard_size=2)
    ).collect()
    assert Counter(row[1:3] for row in matches) == {
        (1, "near"): 9,
        (2, "copy-000"): 9,
        (3, "copy-001"): 9,
    }


@pytest.mark.parametrize("available", [0, 2])
def test_lookalikes_with_too_few_candidates(spark, available):
    candidates_df = make_dataframe(
        spark, "saved_features", [(str(i), [i]) for i in range(available)]
    )
    assert (
        nearest_accounts(
            make_dataframe(spark, "saved_features", [("q", [0.0])]), candidates_df
        ).count()
        == available
    )


@pytest.mark.parametrize(
    "name",
    ["approx_counterparty_counts", "approx_amount_quantiles", "approx_hub_accounts"],
)
def test_estimates_are_empty_without_transfers(spark, idle, name):
    assert getattr(monitoring, name)(spark, idle.folder).collect() == []
