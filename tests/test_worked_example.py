"""Tests on small synthetic datasets with hand-calculated expected results."""

import pytest
from pyspark.sql import functions as F

from riskweave.network.inference import neighbor_means
from riskweave.operators.features import (
    assemble_features,
    feature_names,
    build_feature_table,
    standardized_features,
    with_daily_rates,
)
from riskweave.operators.graph import links
from riskweave.operators.pagerank import PageRankSettings, pagerank
from riskweave.operators.profiles import aggregate_pairs, compute_sender_statistics
from riskweave.operators.registrations import flag_registered, with_validity_windows
from riskweave.operators.scaling import Scaler, fit_scaler
from riskweave.operators.transfers import Period, parse_transfers, with_velocity
from tests.support.compare import collect_as_dict
from tests.support.datasets import make_dataframe, raw_transfers

TRANSFERS = [
    ("A", "B", 1000.0, "2024-01-01", "00:00:00", "web"),
    ("A", "B", 2000.0, "2024-01-02", "05:59:59", "web"),
    ("A", "C", 4500.0, "2024-01-04", "06:00:00", "atm"),
    ("B", "C", 500.0, "2024-01-02", "bad", None),
    ("D", "D", 0.0, "2024-01-03", "23:10:00", "atm"),
    ("D", "A", 300.0, "2024-01-03", "12:00:00", "web"),
]
REGISTRATIONS = [
    ("A", "B", "2", "3"),
    ("A", "B", "2", None),
    ("A", "C", "x", "3.7"),
    ("B", "C", "0", "50"),
    ("Z", "A", "1", "4"),
]
EXPECTED_ACCOUNT_FEATURES = {
    "total_out_amount": [7500, 500, 0, 300],
    "total_in_amount": [300, 3000, 5000, 0],
    "net_flow": [-7200, 2500, 5000, -300],
    "std_out_amount": [1802.775638, 0, 0, 212.132034],
    "account_lifespan_days": [3, 0, 0, 0],
    "amt_trend": [1178.571429, 0, 0, 0],
    "activity_density": [0.75, 1, 0, 1],
    "amt_volatility": [0.721110, 0, 0, 1.414214],
    "max_txn_zscore": [1.109400, 0, 0, 0.707107],
    "hub_score": [2, 1, 0, 2],
    "num_registered_beneficiaries": [2, 1, 0, 0],
    "num_registered_sources": [1, 1, 2, 0],
    "unregistered_ratio": [0.666667, 0, 1, 1],
    "avg_daily_out_txns": [1, 1e9, 0, 2e9],
    "pagerank": [0.06523249, 0.07447665, 0.11931663, 0.06523249],
}


@pytest.fixture
def transfers(spark):
    return parse_transfers(raw_transfers(spark, TRANSFERS))


@pytest.fixture
def registrations(spark):
    return make_dataframe(spark, "registrations", REGISTRATIONS)


def test_transfer_flags(transfers, registrations):
    flagged = (
        flag_registered(transfers, registrations)
        .orderBy("txn_id")
        .toArrow()
        .to_pydict()
    )
    assert flagged["day_idx"] == [1, 2, 4, 2, 3, 3]
    assert flagged["is_late_night"] == [1, 1, 0, 0, 0, 0]
    assert flagged["is_round_number_txn"] == [1, 1, 0, 0, 1, 0]
    assert flagged["is_registered_txn"] == [0, 1, 0, 1, 0, 0]


def test_registration_validity_windows(transfers, registrations):
    windows = sorted(
        with_validity_windows(registrations, Period.of(transfers)).collect()
    )
    assert [row[2:] for row in windows] == [
        (2, 3),
        (2, 999),
        (-1, 3),
        (-1, 999),
        (1, 4),
    ]


def test_feature_table(transfers, registrations):
    table = build_feature_table(transfers, registrations)
    values = table.orderBy("acct").toArrow().to_pydict()
    assert values["acct"] == ["A", "B", "C", "D"]
    assert values["channel_counts"] == [[1, 2], [0, 0], [0, 0], [1, 1]]
    for name, expected in EXPECTED_ACCOUNT_FEATURES.items():
        assert values[name] == pytest.approx(expected, rel=1e-6), name
    assert len(feature_names(table)) == 39 and feature_names(table)[12:14] == [
        "channel_atm_sum",
        "channel_web_sum",
    ]


def test_features_handle_long_history_with_many_channels(spark):
    rows = [
        ("A", "B", 1.0, f"{1950 + i % 70}-01-01", None, f"c{i % 60:02d}")
        for i in range(90)
    ]
    table = build_feature_table(
        parse_transfers(raw_transfers(spark, rows)),
        make_dataframe(spark, "registrations", [("A", "B", "1")]),
    )
    names = [
        "unique_out_txn_days",
        "registered_out_txn_count",
        "channel_c00_sum",
        "channel_c59_sum",
    ]
    assert collect_as_dict(assemble_features(table, names), "acct", "features") == {
        "A": [70, 90, 2, 1],
        "B": [0, 0, 0, 0],
    }


def test_daily_rates_support_inclusive_date_span(transfers):
    senders = compute_sender_statistics(transfers).withColumn("total_in_txns", F.lit(0))
    rates = collect_as_dict(
        with_daily_rates(senders, inclusive_span=True), "acct", "avg_daily_out_txns"
    )
    assert rates == {"A": 0.75, "B": 1, "D": 2}


def test_unknown_saved_feature_is_rejected(transfers, registrations):
    with pytest.raises(ValueError, match="cannot be computed: shoe_size"):
        standardized_features(
            transfers,
            registrations,
            Scaler.identity(["net_flow", "channel_x_sum", "shoe_size"]),
        )


@pytest.mark.parametrize(
    ("settings", "iterate", "rank_sum"),
    [
        (PageRankSettings(), 11, 0.324258),
        (PageRankSettings(tolerance=1.0), 0, 1.0),
        (PageRankSettings(max_iterations=1), 1, 0.15 + 0.85 * 0.75),
    ],
)
def test_pagerank_returns_previous_iterate_on_convergence(
    transfers, settings, iterate, rank_sum
):
    ranks = pagerank(aggregate_pairs(transfers), settings).collect()
    assert {row.rounds for row in ranks} == {iterate}
    assert sum(row.pagerank for row in ranks) == pytest.approx(rank_sum, abs=1e-6)


def test_neighbor_mean_counts_self_loop_once(spark, transfers):
    nodes = make_dataframe(
        spark,
        "saved_features",
        [(acct, [value]) for value, acct in enumerate("ABCD", start=1)],
    )
    means = collect_as_dict(
        neighbor_means(nodes, links(transfers)), "acct", "mean_features"
    )
    assert means == {"A": [3], "B": [2], "C": [1.5], "D": [2.5]}


def test_trend_skips_nulls_and_stddev_is_stable_for_large_amounts(spark):
    amounts = [1e12 + 10, None, 1e12 + 30]
    rows = [
        ("A", "B", amount, f"2024-01-0{day}")
        for day, amount in enumerate(amounts, start=1)
    ]
    sender = compute_sender_statistics(
        parse_transfers(raw_transfers(spark, rows))
    ).first()
    assert (sender.total_out_txns, sender.points) == (2, 2)
    assert (sender.amt_trend, sender.std_out_amount) == pytest.approx((10, 200**0.5))


def test_velocity_window_excludes_start_and_keeps_precision_after_large_amounts(spark):
    rows = [
        ("A", "B", 1e30, "2024-01-01", "10:00:00"),
        ("A", "B", 1.0, "2024-01-01", "10:00:01"),
        ("A", "B", 2.0, "2024-01-02", "10:00:00"),
        ("A", "B", None, "2024-01-02", "10:0:0"),
        ("A", "B", None, "2024-01-04", "00:00:00"),
    ]
    result = (
        with_velocity(parse_transfers(raw_transfers(spark, rows)))
        .orderBy("txn_id")
        .collect()
    )
    assert [(row.txns_24h, row.amount_24h) for row in result] == [
        (1, 1e30),
        (2, 1e30),
        (3, 3),
        (3, 3),
        (1, 0),
    ]


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    vectors = spark.range(1, 4).select(
        "id", F.array(F.col("id").cast("double"), F.lit(0.1)).alias("features")
    )
    scaler = Scaler.from_table(fit_scaler(vectors, ["varied", "constant"]))
    scaled = collect_as_dict(scaler.standardize(vectors), "id", "features")
    assert scaled == {
        1: [pytest.approx(-1.224745), 0],
        2: [0, 0],
        3: [pytest.approx(1.224745), 0],
    }
