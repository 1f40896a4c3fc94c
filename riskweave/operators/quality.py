"""Data quality checks for the raw inputs, to run before any downstream processing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import finite_or_null, total
from riskweave.functions.parsing import parse_iso_date, parse_hour_of_day, parse_long
from riskweave.operators.graph import accounts
from riskweave.operators.transfers import TRANSFER_COLUMNS, has_both_accounts


def build_quality_report(
    raw_transfers: DataFrame,
    registrations: DataFrame,
    alerts: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """Count the rows that the jobs would drop, ignore or coerce, per table and check. Each table is read once."""
    transfer_checks = {
        "null_account": ~has_both_accounts(),
        "missing_amount": finite_or_null(F.col("txn_amt")).isNull(),
        "bad_date": parse_iso_date(F.col("txn_date")).isNull(),
        "bad_time": parse_hour_of_day(F.col("txn_time")).isNull(),
        "null_channel": F.col("channel_type").isNull(),
    }
    start = parse_long(F.col("start_date"))
    end = parse_long(F.col("end_date"))
    registration_checks = {
        "null_account": ~has_both_accounts(),
        "open_start": start.isNull(),
        "open_end": end.isNull(),
        "reversed_window": end < start,
    }
    account_list_checks = {"null_account": F.col("acct").isNull()}
    reports = (
        _run_checks(
            "transfers", raw_transfers.select(*TRANSFER_COLUMNS), transfer_checks
        ),
        _run_checks("registrations", registrations, registration_checks),
        _run_checks("alerts", alerts.select("acct"), account_list_checks),
        _run_checks("targets", targets.select("acct"), account_list_checks),
    )
    return reduce(DataFrame.union, reports)


def _run_checks(
    table_name: str, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    row_count = F.col("count")
    failures = {name: F.when(failed, row_count) for name, failed in checks.items()} | {
        "repeated_row": row_count - 1
    }
    results = [
        F.struct(F.lit(name).alias("check_name"), total(n).alias("failed_rows"))
        for name, n in failures.items()
    ]
    distinct_rows = df.groupBy(*df.columns).count()
    summary = distinct_rows.agg(
        F.array(*results).alias("results"), total(row_count).alias("total_rows")
    )
    return summary.select(
        F.lit(table_name).alias("table_name"), F.inline("results"), "total_rows"
    )


def compute_list_coverage(
    alerts: DataFrame, targets: DataFrame, transfers: DataFrame, features: DataFrame
) -> DataFrame:
    """Count each listed account's alert and target rows, and flag whether it has transfers and stored features."""
    entries = (
        alerts.selectExpr("acct", "true AS alert")
        .union(targets.selectExpr("acct", "false"))
        .dropna()
    )
    entry_counts = entries.groupBy("acct").agg(
        F.count_if("alert").alias("alert_rows"),
        F.count_if(~F.col("alert")).alias("target_rows"),
    )
    return (
        entry_counts.join(
            accounts(transfers).selectExpr("acct", "true AS has_transfers"),
            "acct",
            "left",
        )
        .join(features.selectExpr("acct", "true AS has_features"), "acct", "left")
        .fillna(False)
    )
