"""Queries for account feature groups, the full feature table and feature scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.channels import channel_vocabulary, named_channel_counts
from riskweave.operators.features import (
    assemble_features,
    feature_names,
    build_feature_table,
    standardized_features,
    with_daily_rates,
    with_flow_balance,
    with_risk_weights,
    with_unregistered_exposure,
    zero_fill,
)
from riskweave.operators.graph import accounts
from riskweave.operators.pagerank import pagerank
from riskweave.operators.profiles import (
    compute_account_flows,
    compute_account_totals,
    compute_out_degree,
    outgoing,
    aggregate_pairs,
    compute_receiver_statistics,
    compute_sender_statistics,
    compute_sender_activity,
)
from riskweave.operators.registrations import count_registrations, flag_registered
from riskweave.operators.scaling import compute_drift, fit_scaler
from riskweave.sources.feature_store import FeatureStore
from riskweave.sources.scratch import materialize, new_scratch_path
from riskweave.sources.tables import Tables


def registration_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Count the payees each account has registered and the payers that have registered it."""
    return count_registrations(Tables(spark, folder).registrations)


def outgoing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outgoing amount statistics and the distinct payee count per sender."""
    transfers = Tables(spark, folder).transfers
    amount_stats = compute_sender_statistics(transfers).select(
        "acct",
        "total_out_amount",
        "avg_out_amount",
        "std_out_amount",
        "max_out_amount",
        "total_out_txns",
    )
    return amount_stats.join(compute_out_degree(aggregate_pairs(transfers)), "acct")


def incoming_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute incoming amount statistics and the distinct sender count per receiver."""
    return compute_receiver_statistics(aggregate_pairs(Tables(spark, folder).transfers))


def sender_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sender's active day count, lifespan and activity density."""
    return compute_sender_activity(Tables(spark, folder).transfers)


def sender_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-sender counts and ratios of late-night, round-amount and registered transfers."""
    return _compute_sender_flag_statistics(Tables(spark, folder)).select(
        "acct",
        "out_rows",
        "late_night_out_txn_count",
        "late_night_out_txn_ratio",
        "round_number_out_txn_ratio",
        "registered_out_txn_count",
        "registered_out_txn_ratio",
    )


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count transfers per sender and channel, including zero counts for unused channels."""
    transfers = Tables(spark, folder).transfers
    return named_channel_counts(transfers, channel_vocabulary(transfers))


def amount_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the least-squares slope of amount against day for each sender."""
    return compute_sender_statistics(Tables(spark, folder).transfers).select(
        "acct", "points", "amt_trend"
    )


def amount_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sender's amount volatility and maximum z-score."""
    return compute_sender_statistics(Tables(spark, folder).transfers).select(
        "acct", "amt_volatility", "max_txn_zscore"
    )


def flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's net flow, inflow-to-outflow ratio and hub score."""
    flows = compute_account_flows(aggregate_pairs(Tables(spark, folder).transfers))
    return with_flow_balance(flows).select(
        "acct", "net_flow", "in_out_amount_ratio", "hub_score"
    )


def risk_weighted_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's volume features weighted by late-night ratio, volatility, PageRank and maximum z-score."""
    transfers = Tables(spark, folder).transfers
    pairs = materialize(aggregate_pairs(transfers))
    base_features = (
        with_flow_balance(compute_account_flows(pairs))
        .select("acct", "net_flow")
        .join(compute_sender_statistics(transfers), "acct", "left")
        .join(pagerank(pairs), "acct", "left")
    )
    weighted_cols = (
        "risk_weighted_volume",
        "volatility_weighted_volume",
        "pagerank_weighted_flow",
        "anomaly_magnitude",
    )
    return zero_fill(
        with_risk_weights(zero_fill(base_features)).select("acct", *weighted_cols)
    )


def daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's average daily transfer counts and outgoing amount over its lifespan as a sender."""
    outgoing_date = outgoing("transfer_date")
    lifespan = F.datediff(F.max(outgoing_date), F.min(outgoing_date)).alias(
        "account_lifespan_days"
    )
    totals = compute_account_totals(Tables(spark, folder).transfers, lifespan).fillna(
        0, "account_lifespan_days"
    )
    return with_daily_rates(totals).select(
        "acct", "avg_daily_out_txns", "avg_daily_out_amount", "avg_daily_in_txns"
    )


def unregistered_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's count, ratio and volatility-weighted ratio of transfers to unregistered payees."""
    tables = Tables(spark, folder)
    base_features = zero_fill(
        accounts(tables.transfers).join(
            _compute_sender_flag_statistics(tables), "acct", "left"
        )
    )
    return with_unregistered_exposure(base_features).select(
        "acct",
        "unregistered_out_count",
        "unregistered_ratio",
        "risk_unregistered_volatility",
    )


def account_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full unscaled feature table, with one row per account."""
    tables = Tables(spark, folder)
    return build_feature_table(tables.transfers, tables.registrations)


def fit_feature_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the mean and scale of each feature so that new data can be standardised consistently."""
    features = account_features(spark, folder)
    names = feature_names(features)
    return fit_scaler(assemble_features(features, names), names)


def apply_saved_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise current features with the saved scaler and return vectors in the saved feature order."""
    tables = Tables(spark, folder)
    return standardized_features(tables.transfers, tables.registrations, tables.scaler)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's drift since the scaler was saved, to indicate when to retrain."""
    return compute_drift(
        apply_saved_scaler(spark, folder), Tables(spark, folder).saved_scaler
    )


def refresh_feature_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert current vectors into the store at ``output``, initialising it from the saved features if missing."""
    tables = Tables(spark, folder)
    store = FeatureStore(spark, output or new_scratch_path(spark, "features"))
    if not store.exists():
        store.save(tables.saved_features, tables.scaler)
    return store.merge(
        standardized_features(tables.transfers, tables.registrations, tables.scaler),
        tables.scaler,
    )


def _compute_sender_flag_statistics(tables: Tables) -> DataFrame:
    return compute_sender_statistics(
        flag_registered(tables.transfers, tables.registrations),
        F.sum("is_registered_txn").alias("registered_out_txn_count"),
        F.avg("is_registered_txn").alias("registered_out_txn_ratio"),
    )
