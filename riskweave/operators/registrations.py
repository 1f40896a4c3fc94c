"""Validity windows of payee registrations, and matching of transfers against those windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import indicator, null_to_zero
from riskweave.functions.parsing import parse_long
from riskweave.operators.skew import skew_join
from riskweave.operators.transfers import (
    PAIR_KEY,
    Period,
    explode_endpoints,
    has_both_accounts,
    with_day_index,
)

# Sentinel day indices for a window with no start or no end.
OPEN_START = -1
OPEN_END = 999


def with_validity_windows(registrations: DataFrame, period: Period) -> DataFrame:
    """Parse the string bounds of each registration into ``start_day`` and ``end_day``, both inclusive.

    A start that is missing or before day 1 is open, as is an end that is missing or after the last
    day. An open end is the greater of ``OPEN_END`` and the period's last day, so open windows never expire.
    """
    bounds = registrations.filter(has_both_accounts()).select(
        *PAIR_KEY,
        parse_long(F.col("start_date")).alias("start"),
        parse_long(F.col("end_date")).alias("end"),
    )
    start, end = F.col("start"), F.col("end")
    is_closed = end.isNotNull() if period.last_day is None else end <= period.last_day
    return bounds.select(
        *PAIR_KEY,
        F.when(start >= 1, start).otherwise(OPEN_START).alias("start_day"),
        F.when(is_closed, end)
        .otherwise(max(OPEN_END, period.last_day or 0))
        .alias("end_day"),
    )


def filter_started_by(registrations: DataFrame, day: int) -> DataFrame:
    """Return the raw registrations whose ``start_day``, as defined by ``with_validity_windows``, is at most ``day``."""
    start = parse_long(F.col("start_date"))
    return registrations.filter(F.when(start >= 1, start).otherwise(OPEN_START) <= day)


def merge_validity_windows(registrations: DataFrame, period: Period) -> DataFrame:
    """Merge each pair's validity windows into non-overlapping spans, clipped to the period.

    A day falls in at most one span, so joining transfers to the spans never duplicates a transfer. Windows
    with the same start are aggregated first, which limits a pair to one row per day regardless of how
    often it was registered.
    """
    last_day = period.last_day or 0
    clipped_start = F.least(F.greatest("start_day", F.lit(1)), F.lit(last_day + 1))
    longest_windows = (
        with_validity_windows(registrations, period)
        .groupBy(*PAIR_KEY, clipped_start.alias("first"))
        .agg(F.least(F.max("end_day"), F.lit(last_day)).alias("span_end"))
    )
    preceding_rows = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.greatest("first", F.max("span_end").over(preceding_rows) + 1)
    return longest_windows.select(
        *PAIR_KEY, span_start.alias("span_start"), "span_end"
    ).filter("span_start <= span_end")


def flag_registered(
    transfers: DataFrame, registrations: DataFrame, period: Period | None = None
) -> DataFrame:
    """Add ``day_idx`` and ``is_registered_txn``, which is 1 if one of the pair's validity windows covers that day."""
    period = period or Period.of(transfers)
    joined = skew_join(
        with_day_index(transfers, period),
        merge_validity_windows(registrations, period),
        PAIR_KEY,
        where=_span_covers_day(),
    )
    is_registered = indicator(F.col("span_start").isNotNull())
    return joined.withColumn("is_registered_txn", is_registered).drop(
        "span_start", "span_end"
    )


def get_registered_pairs(registrations: DataFrame) -> DataFrame:
    """Return the distinct registered pairs, each with its row count in ``registration_rows``."""
    return (
        registrations.filter(has_both_accounts())
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("registration_rows"))
    )


def find_unregistered_transfers(
    transfers: DataFrame, pairs: DataFrame, spans: DataFrame, period: Period
) -> DataFrame:
    """Return the transfers not covered by any span, each with a ``reason``.

    ``pairs`` and ``spans`` come from ``get_registered_pairs`` and ``merge_validity_windows``, so that
    callers can compute them once and reuse them across batches.
    """
    unmatched = skew_join(
        with_day_index(transfers, period),
        spans,
        PAIR_KEY,
        "left_anti",
        _span_covers_day(),
    )
    reason = (
        F.when(F.col("registration_rows").isNull(), "no_registration")
        .when(F.col("transfer_date").isNull(), "no_date")
        .otherwise("outside_window")
    )
    return (
        skew_join(unmatched, pairs, PAIR_KEY, keys_like=transfers)
        .withColumn("reason", reason)
        .drop("registration_rows")
    )


def count_registrations(registrations: DataFrame) -> DataFrame:
    """Count, per account, the distinct payees it registered and the distinct payers that registered it."""
    return (
        explode_endpoints(get_registered_pairs(registrations))
        .groupBy("acct")
        .agg(
            F.count_if("sent").alias("num_registered_beneficiaries"),
            F.count_if(~F.col("sent")).alias("num_registered_sources"),
        )
    )


def compute_window_usage(transfers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Count, per registered pair, the days its windows cover and its transfers inside and outside them."""
    period = Period.of(transfers)
    covered_days = (
        merge_validity_windows(registrations, period)
        .groupBy(*PAIR_KEY)
        .agg(F.expr("sum(span_end - span_start + 1) AS days"))
    )
    transfer_counts = (
        flag_registered(transfers, registrations, period)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("txns"), F.sum("is_registered_txn").alias("inside"))
    )
    return (
        get_registered_pairs(registrations)
        .join(covered_days, list(PAIR_KEY), "left")
        .join(transfer_counts, list(PAIR_KEY), "left")
        .select(
            *PAIR_KEY,
            "registration_rows",
            null_to_zero("days").cast("int").alias("covered_days"),
            null_to_zero("inside").alias("inside_txns"),
            null_to_zero(F.col("txns") - F.col("inside")).alias("outside_txns"),
        )
    )


def _span_covers_day() -> Column:
    return F.expr("day_idx >= span_start AND day_idx <= span_end")
