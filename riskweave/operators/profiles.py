"""Aggregates per sender, per pair and per account.

All of them use map-side partial aggregation, so a hub account shuffles only one row per task. Callers
select the columns they need, and Spark prunes the unused aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import EPSILON, named_expressions, total
from riskweave.operators.transfers import PAIR_KEY, Period, explode_endpoints

# The trend regression only uses transfers that have both an amount and a valid date.
_TREND_DATE_EXPR = "if(amount IS NULL, NULL, transfer_date)"
_SENDER_AGGREGATES = {
    "out_rows": "count(*)",
    "total_out_txns": "count(amount)",
    "total_out_amount": "coalesce(sum(amount), 0)",
    "avg_out_amount": "try_divide(sum(amount), count(amount))",
    "std_out_amount": "CASE WHEN min(amount) < max(amount) THEN stddev_samp(amount) WHEN count(amount) > 1 THEN 0 END",
    "max_out_amount": "max(amount)",
    "points": f"count({_TREND_DATE_EXPR})",
    "amt_trend": f"if(min({_TREND_DATE_EXPR}) < max({_TREND_DATE_EXPR}), regr_slope(amount, unix_date(transfer_date)), 0)",
    "account_lifespan_days": "datediff(max(transfer_date), min(transfer_date))",
    "late_night_out_txn_count": "sum(is_late_night)",
    "late_night_out_txn_ratio": "sum(is_late_night) / count(*)",
    "round_number_out_txn_ratio": "sum(is_round_number_txn) / count(*)",
}

_FLOW_AGGREGATES = {
    "total_in_amount": "coalesce(sum(amount) FILTER (WHERE NOT sent), 0)",
    "avg_in_amount": "try_divide(sum(amount) FILTER (WHERE NOT sent), sum(if(sent, 0, amounts)))",
    "total_in_txns": "sum(if(sent, 0, amounts))",
    "unique_from_accts": "count_if(NOT sent)",
    "total_out_amount": "coalesce(sum(amount) FILTER (WHERE sent), 0)",
    "total_out_txns": "sum(if(sent, amounts, 0))",
    "unique_to_accts": "count_if(sent)",
}


def compute_sender_statistics(transfers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each sender's amount statistics, trend, dispersion, flag rates and lifespan.

    Constant amounts and single-day histories are detected by comparing min and max, so their standard
    deviation and trend, respectively, are exactly 0 instead of floating-point noise.
    """
    senders = transfers.groupBy(F.col("from_acct").alias("acct")).agg(
        *named_expressions(_SENDER_AGGREGATES), *extra_aggs
    )
    # The largest amount has the largest z-score, so there is no need to score every transfer.
    max_zscore_sql = f"(max_out_amount - avg_out_amount) / (std_out_amount + {EPSILON})"
    return senders.selectExpr(
        "*",
        f"coalesce(try_divide(std_out_amount, avg_out_amount + {EPSILON}), 0) AS amt_volatility",
        f"if(std_out_amount > 0, {max_zscore_sql}, 0) AS max_txn_zscore",
    )


def compute_sender_activity(transfers: DataFrame) -> DataFrame:
    """Compute each sender's number of distinct valid dates, lifespan in days and activity density.

    Dates are packed into 64-day bitmaps, which gives an exact count and shuffles one row per bitmap
    instead of one per date.
    """
    bitmaps = (
        transfers.selectExpr("from_acct AS acct", "unix_date(transfer_date) AS day")
        .groupBy("acct", F.shiftright("day", 6))
        .agg(
            F.expr("bit_or(shiftleft(1L, day & 63)) AS days"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    senders = bitmaps.groupBy("acct").agg(
        total(F.bit_count("days")).alias("unique_out_txn_days"),
        (F.max("last") - F.min("first")).alias("account_lifespan_days"),
    )
    return with_activity_density(senders)


def count_distinct_days(period: Period) -> Column:
    """Return an aggregate counting distinct valid dates. It uses one bitmap per 64 days, so it suits short periods."""
    day_idx = f"(unix_date(transfer_date) - {period.origin or 0})"
    bitmap_ids = range((period.last_day or 0) // 64 + 1)
    bit_counts = [
        f"bit_count(bit_or(if(shiftright({day_idx}, 6) = {i}, shiftleft(1L, {day_idx} & 63), 0)))"
        for i in bitmap_ids
    ]
    return F.expr(f"bigint({' + '.join(bit_counts)})")


def with_activity_density(senders: DataFrame) -> DataFrame:
    """Add ``activity_density``, the fraction of active days in a sender's lifespan, or 0 if it has none."""
    return senders.selectExpr(
        "*",
        "coalesce(unique_out_txn_days / (account_lifespan_days + 1), 0) AS activity_density",
    )


def aggregate_pairs(transfers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by directed pair: transfer count (``txns``), non-null amount count (``amounts``), total ``amount``."""
    return transfers.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("txns"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("amount"),
        *extra_aggs,
    )


def compute_receiver_statistics(pairs: DataFrame) -> DataFrame:
    """Compute each receiver's amount statistics and exact distinct sender count from ``aggregate_pairs`` output."""
    return pairs.groupBy(F.col("to_acct").alias("acct")).agg(
        total("amount").alias("total_in_amount"),
        F.try_divide(F.sum("amount"), F.sum("amounts")).alias("avg_in_amount"),
        F.sum("amounts").alias("total_in_txns"),
        F.count("*").alias("unique_from_accts"),
    )


def compute_out_degree(pairs: DataFrame) -> DataFrame:
    """Compute each sender's exact distinct receiver count from ``aggregate_pairs`` output."""
    return pairs.groupBy(F.col("from_acct").alias("acct")).agg(
        F.count("*").alias("unique_to_accts")
    )


def compute_account_flows(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute inflows, outflows and counterparty counts for every account in ``aggregate_pairs`` output.

    A self-transfer counts in both directions. ``extra_aggs`` may use ``outgoing`` and ``incoming``.
    """
    return (
        explode_endpoints(pairs)
        .groupBy("acct")
        .agg(*named_expressions(_FLOW_AGGREGATES), *extra_aggs)
    )


def compute_account_totals(transfers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the transfer counts and sums of ``compute_account_flows`` in one streaming-compatible aggregation."""
    return (
        explode_endpoints(transfers)
        .groupBy("acct")
        .agg(
            F.count(incoming("amount")).alias("total_in_txns"),
            total(incoming("amount")).alias("total_in_amount"),
            F.count(outgoing("amount")).alias("total_out_txns"),
            total(outgoing("amount")).alias("total_out_amount"),
            *extra_aggs,
        )
    )


def outgoing(col_name: str) -> Column:
    """Return the column's value on sender rows of ``explode_endpoints`` output, and null on receiver rows."""
    return F.when(F.col("sent"), F.col(col_name))


def incoming(col_name: str) -> Column:
    """Return the column's value on receiver rows of ``explode_endpoints`` output, and null on sender rows."""
    return F.when(~F.col("sent"), F.col(col_name))
