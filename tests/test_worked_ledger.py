"""Tests for reports on a seven-transfer ledger, with hand-calculated expected rows."""

import math
from datetime import date

import pytest

from riskweave.operators.quality import compute_list_coverage
from riskweave.plans import features, graph, monitoring, transfers
from riskweave.sources.store import Store
from riskweave.sources.tables import Tables
from tests.support.compare import assert_rows, collect_as_dict
from tests.support.datasets import write_tables

FIRST, LAST = date(2024, 1, 1), date(2024, 1, 15)
OUT = "total_out_amount"
ATM = "channel_atm_sum"
TELEX = "channel_telex_sum"
LEDGER = {
    "transfers": [
        (7, "A", "b", None, None, "3:15", None),
        (6, None, "z", 5.0, "2023-01-01", None, "fax"),
        (5, "a", "a", math.nan, "2024-02-30", "24:00:00", None),
        (4, "a", "c", 10.0, "2024-01-15", "0:0:0", "atm"),
        (3, "a", "c", 10.0, "2024-01-15", "0:0:0", "atm"),
        (2, "a", "b", 30.0, "2024-01-01", "6:00:00", "ATM"),
        (1, "b", "a", 1000.0, "2024-01-01", "5:59:59", "atm"),
    ],
    "registrations": [
        ("a", "c", "10", "15"),
        ("a", "c", "10", "15"),
        ("a", "c", "14", "open"),
        ("b", "a", "3.9", "2"),
        ("c", "z", None, "1e0"),
        (None, "a", "1", "2"),
    ],
    "alerts": [("b",), ("b",), (None,), ("ghost",)],
    "targets": [(1, "a"), (2, "a"), (3, None), (4, "z"), (5, "b")],
    "saved_features": [
        ("a", [1, 5, 2]),
        ("b", [2, 5, 0]),
        ("c", [2, 5, 1]),
        ("z", [0, 5, -3]),
    ],
    "saved_scaler": [(OUT, 0, 50.0, 10.0), (ATM, 1, 0.0, 1.0), (TELEX, 2, 3.0, 1.0)],
}
NODE_IDS = {"b": 0, "a": 1, "A": 2, "c": 3}
EDGES = [("a", "a"), ("a", "b"), ("a", "c"), ("b", "a"), ("c", "a")]

EXPECTED = {
    transfers.input_quality_report: [
        ("transfers", "null_account", 1, 7),
        ("transfers", "repeated_row", 1, 7),
        ("transfers", "missing_amount", 2, 7),
        ("transfers", "bad_date", 2, 7),
        ("transfers", "bad_time", 3, 7),
        ("transfers", "null_channel", 2, 7),
        ("registrations", "null_account", 1, 6),
        ("registrations", "repeated_row", 1, 6),
        ("registrations", "open_start", 1, 6),
        ("registrations", "open_end", 1, 6),
        ("registrations", "reversed_window", 1, 6),
        ("alerts", "null_account", 1, 4),
        ("alerts", "repeated_row", 1, 4),
        ("targets", "null_account", 1, 5),
        ("targets", "repeated_row", 1, 5),
    ],
    transfers.channel_vocabulary_check: [
        ("atm", 1, 3, "known"),
        ("ATM", None, 1, "new"),
        ("telex", 2, 0, "unused"),
    ],
    transfers.observation_bounds: [(FIRST, LAST, 15, 4, 2)],
    transfers.channel_one_hot: [
        (1, [0, 1]),
        (2, [1, 0]),
        (3, [0, 1]),
        (4, [0, 1]),
        (5, [0, 0]),
        (7, [0, 0]),
    ],
    transfers.transfer_amount_zscores: [
        (1, "b", 0.0),
        (2, "a", 2 / math.sqrt(3)),
        (3, "a", -1 / math.sqrt(3)),
        (4, "a", -1 / math.sqrt(3)),
        (5, "a", None),
        (7, "A", None),
    ],
    features.channel_mix: [
        ("A", "channel_ATM_sum", 0),
        ("A", ATM, 0),
        ("a", "channel_ATM_sum", 1),
        ("a", ATM, 2),
        ("b", "channel_ATM_sum", 0),
        ("b", ATM, 1),
    ],
    features.feature_drift: [
        (OUT, 21.25, math.sqrt(1817.1875), 3),
        (ATM, 0.75, math.sqrt(0.6875), 0),
        (TELEX, -3.0, 0.0, 0),
    ],
    graph.account_index: list(NODE_IDS.items()),
    graph.encoded_edges: [
        (1, 0, 1),
        (2, 1, 0),
        (3, 1, 3),
        (4, 1, 3),
        (5, 1, 1),
        (7, 2, 0),
    ],
    graph.transition_edges: [
        ("A", "b", 1, 1.0),
        ("a", "a", 1, 0.25),
        ("a", "b", 1, 0.25),
        ("a", "c", 2, 0.5),
        ("b", "a", 1, 1.0),
    ],
    graph.undirected_edges: EDGES,
    monitoring.feature_auc_screening: [
        (OUT, 5 / 6, 2.0, 1.0),
        (ATM, 0.5, 5.0, 5.0),
        (TELEX, 1 / 3, 0.0, 0.0),
    ],
    monitoring.feature_correlations: [
        (OUT, ATM, None),
        (OUT, TELEX, 4 / math.sqrt(38.5)),
        (ATM, TELEX, None),
    ],
    monitoring.account_risk_summary: [
        ("A", 0.0, 0.0, 0.0, 1.0, 0.0),
        ("a", 1000.0, 50.0, 0.5, 0.5, 30.0),
        ("b", 30.0, 1000.0, 1.0, 1.0, 1000.0),
        ("c", 20.0, 0.0, 0.0, 1.0, 0.0),
    ],
    monitoring.daily_channel_summary: [
        (FIRST, "ATM", 1, 1, 30.0, 0, 0, 0),
        (FIRST, "atm", 1, 1, 1000.0, 1, 1, 0),
        (LAST, "atm", 2, 1, 20.0, 2, 0, 2),
        (None, None, 2, 2, 0.0, 0, 0, 0),
    ],
    monitoring.flag_rule_metrics: [
        ("late_night", 1, 0, 0, 3, 1.0, 1.0, 1.0),
        ("round_amount", 1, 0, 0, 3, 1.0, 1.0, 1.0),
        ("unregistered", 1, 1, 0, 2, 0.5, 1.0, 2 / 3),
    ],
    monitoring.weekly_feature_snapshots: [
        ("a", 1, 1, 30.0, 1, 1, 0, 0.0),
        ("a", 2, 1, 30.0, 1, 1, 0, 0.0),
        ("a", 3, 3, 50.0, 2, 2, 14, 2 / 3),
        *(("b", week, 1, 1000.0, 1, 1, 0, 1.0) for week in (1, 2, 3)),
    ],
    monitoring.pass_through_accounts: [("a", 1, 30.0, 0.03), ("b", 1, 30.0, 1.0)],
    monitoring.registration_usage: [
        ("a", "c", 3, 6, 2, 0),
        ("b", "a", 1, 0, 0, 1),
        ("c", "z", 1, 1, 0, 0),
    ],
    monitoring.alerted_counterparty_exposure: [
        ("A", False, 1, 1, 0.0, 0.0),
        ("a", False, 2, 1, 30.0, 1000.0),
        ("b", True, 2, 0, 0.0, 0.0),
        ("c", False, 1, 0, 0.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("ledger"), LEDGER).folder


def assert_tuples(df, expected_rows, **kwargs):
    assert_rows(
        df, [dict(zip(df.columns, row, strict=True)) for row in expected_rows], **kwargs
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, ledger, query):
    assert_tuples(query(spark, ledger), EXPECTED[query])


def test_seeded_pagerank_approximates_analytical_solution(spark, ledger):
    expected = [
        ("A", False, 0.0),
        ("a", False, 0.21009),
        ("b", True, 0.19464),
        ("c", False, 0.08929),
    ]
    assert_tuples(graph.alert_seeded_pagerank(spark, ledger), expected, tolerance=2e-4)


def test_alert_and_target_list_coverage(spark, ledger):
    tables = Tables(spark, ledger)
    expected = [("a", 0, 2, True, True), ("b", 2, 1, True, True)]
    expected += [("ghost", 1, 0, False, False), ("z", 0, 1, False, True)]
    assert_tuples(
        compute_list_coverage(
            tables.alerts, tables.targets, tables.transfers, tables.saved_features
        ),
        expected,
    )


def test_node_id_mapping_is_stored_with_encoded_edges(spark, ledger, tmp_path):
    graph.encoded_edges(spark, ledger, tmp_path)
    assert (
        collect_as_dict(Store(spark, tmp_path).read("accounts"), "acct", "node_id")
        == NODE_IDS
    )
