"""Monitoring reports on accounts, daily activity and stored features. None requires a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.labels import with_alerted, with_label
from riskweave.operators.lookalikes import nearest_accounts
from riskweave.operators.metrics import screen_features
from riskweave.operators.monitoring import (
    alert_exposure,
    daily_channel_totals,
    find_pass_through_accounts,
    risk_summary,
    rule_metrics,
    weekly_snapshots,
)
from riskweave.operators.patterns import (
    detect_reactivations,
    detect_structured_payments,
)
from riskweave.operators.registrations import flag_registered, compute_window_usage
from riskweave.operators.sketches import (
    estimate_amount_quantiles,
    estimate_counterparties,
    estimate_hubs,
)
from riskweave.operators.summaries import compute_correlations
from riskweave.sources.tables import Tables


def account_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each account's inflow, outflow, and ratios of late-night and unregistered outgoing transfers."""
    tables = Tables(spark, folder)
    return risk_summary(flag_registered(tables.transfers, tables.registrations))


def daily_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transfer volume and the three risk flags by day and channel."""
    tables = Tables(spark, folder)
    return daily_channel_totals(flag_registered(tables.transfers, tables.registrations))


def flag_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for the three flag-based rules, as a baseline for models."""
    tables = Tables(spark, folder)
    return rule_metrics(
        flag_registered(tables.transfers, tables.registrations), tables.alerts
    )


def weekly_feature_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time sender features at the end of each week, with no leakage from later transfers."""
    return weekly_snapshots(Tables(spark, folder).transfers)


def pass_through_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that receive and send funds on the same day."""
    return find_pass_through_accounts(Tables(spark, folder).transfers)


def structured_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs whose transfers below 10,000 sum to at least 10,000 within three days."""
    return detect_structured_payments(Tables(spark, folder).transfers)


def dormant_reactivations(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts reactivated after 60 or more inactive days, with their transfer volume in the first week."""
    return detect_reactivations(Tables(spark, folder).transfers)


def registration_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days covered by each pair's registration windows and the transfers inside and outside them."""
    tables = Tables(spark, folder)
    return compute_window_usage(tables.transfers, tables.registrations)


def alerted_counterparty_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count each account's alerted counterparties and sum the amounts sent to and received from them."""
    tables = Tables(spark, folder)
    return alert_exposure(tables.transfers, tables.alerts)


def feature_auc_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the univariate AUC of each stored feature against the alert label."""
    tables = Tables(spark, folder)
    return screen_features(
        with_label(tables.saved_features, tables.alerts), tables.saved_scaler
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between stored features to identify redundant ones."""
    tables = Tables(spark, folder)
    return compute_correlations(tables.saved_features, tables.scaler.names)


def approx_counterparty_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each account's distinct payee and payer counts."""
    return estimate_counterparties(Tables(spark, folder).transfers)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate transfer amount quantiles per channel."""
    return estimate_amount_quantiles(Tables(spark, folder).transfers)


def approx_hub_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which accounts send or receive at least 0.5% of all transfers."""
    return estimate_hubs(Tables(spark, folder).transfers)


def approx_alert_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each alerted account's five approximate nearest non-alerted neighbours in feature space."""
    tables = Tables(spark, folder)
    nodes = with_alerted(tables.saved_features, tables.alerts)
    matches = nearest_accounts(nodes.filter("alerted"), nodes.filter("NOT alerted"))
    return matches.withColumnRenamed("acct", "alerted_acct")
