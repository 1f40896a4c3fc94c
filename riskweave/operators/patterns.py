"""Temporal patterns that lifetime aggregates hide: structured payments and dormant account reactivations.

Both detectors aggregate by day first, so window size is bounded by the number of days, not by transfer volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import total
from riskweave.operators.profiles import incoming, outgoing
from riskweave.operators.transfers import PAIR_KEY, explode_endpoints


def detect_structured_payments(
    transfers: DataFrame, limit: float = 10_000, days: int = 3
) -> DataFrame:
    """Find pairs whose transfers, each below a reporting ``limit``, together reach it within ``days`` calendar days.

    Returns one row per pair and payment date that ends such a window, with its ``first_date``, ``txns`` and
    ``total_amount``. Amounts are rounded to cents and summed exactly, so results do not depend on row order.
    Self-transfers, undated transfers and non-positive amounts are excluded.
    """
    if limit <= 0 or days < 1:
        raise ValueError("limit and days must be positive")
    valid_transfers = transfers.filter(
        "from_acct != to_acct AND transfer_date IS NOT NULL AND amount > 0"
    )
    cents = F.floor(F.col("amount") * 100 + 0.5)
    daily_totals = valid_transfers.filter(F.col("amount") < limit).groupBy(
        *PAIR_KEY, "transfer_date"
    )
    daily_totals = daily_totals.agg(
        F.count("*").alias("txns"), F.sum(cents).alias("cents")
    )

    rolling_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy(F.unix_date("transfer_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_totals = daily_totals.select(
        *PAIR_KEY,
        F.min("transfer_date").over(rolling_window).alias("first_date"),
        F.col("transfer_date").alias("last_date"),
        F.sum("txns").over(rolling_window).alias("txns"),
        (F.sum("cents").over(rolling_window) / 100).alias("total_amount"),
    )
    return rolling_totals.filter((F.col("txns") > 1) & (F.col("total_amount") >= limit))


def detect_reactivations(
    transfers: DataFrame, silent_days: int = 60, days: int = 7
) -> DataFrame:
    """Find each account reactivation after at least ``silent_days`` full days with no transfers in or out.

    ``txns``, ``received`` and ``paid`` cover ``days`` calendar days starting on ``return_date``. ``earlier_turnover``
    is the total inflow and outflow before the dormant period. An account's first active day is not a reactivation.
    Self-transfers and undated transfers are excluded; a transfer with a null amount ends dormancy but adds no money.
    """
    if silent_days < 1 or days < 1:
        raise ValueError("silent_days and days must be positive")
    daily_totals = (
        explode_endpoints(
            transfers.filter("from_acct != to_acct AND transfer_date IS NOT NULL")
        )
        .groupBy("acct", "transfer_date")
        .agg(
            F.count("*").alias("txns"),
            total(incoming("amount")).alias("received"),
            total(outgoing("amount")).alias("paid"),
        )
    )
    date_window = Window.partitionBy("acct").orderBy(F.unix_date("transfer_date"))
    lookback = date_window.rowsBetween(Window.unboundedPreceding, -1)
    lookahead = date_window.rangeBetween(0, days - 1)
    candidates = daily_totals.select(
        "acct",
        F.col("transfer_date").alias("return_date"),
        (
            F.datediff("transfer_date", F.lag("transfer_date").over(date_window)) - 1
        ).alias("silent_days"),
        *(
            F.sum(name).over(lookahead).alias(name)
            for name in ("txns", "received", "paid")
        ),
        F.sum(F.col("received") + F.col("paid"))
        .over(lookback)
        .alias("earlier_turnover"),
    )
    return candidates.filter(F.col("silent_days") >= silent_days)
