"""Row-level transfer transformations: parsing, flags, day indices and per-sender scores.

``parse_transfers`` is the entry point. Other operators that take a ``transfers`` argument expect
its output.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import (
    EPSILON,
    finite_or_null,
    indicator,
    null_to_zero,
    total,
)
from riskweave.functions.parsing import (
    parse_iso_date,
    parse_hour_of_day,
    parse_second_of_day,
)
from riskweave.operators.skew import HotKeys, skew_join

TRANSFER_COLUMNS = (
    "from_acct",
    "to_acct",
    "txn_amt",
    "txn_date",
    "txn_time",
    "channel_type",
)
PAIR_KEY = ("from_acct", "to_acct")

# Late-night hours are the half-open range [start, end). Round amounts are multiples of the unit.
LATE_NIGHT_HOURS = (0, 6)
ROUND_AMOUNT_UNIT = 1000

# Number of days from 0001-01-01 to 9999-12-31, an upper bound on the day index of any valid date.
CALENDAR_DAYS = 3_652_059


def has_both_accounts() -> Column:
    """Return a predicate matching transfers or registrations with a non-null payer and payee."""
    return F.expr("from_acct IS NOT NULL AND to_acct IS NOT NULL")


def with_flags(
    raw: DataFrame,
    night_hours: tuple[int, int] = LATE_NIGHT_HOURS,
    round_unit: float = ROUND_AMOUNT_UNIT,
) -> DataFrame:
    """Add ``amount``, ``transfer_date``, ``txn_hour`` and the late-night and round-amount flags.

    Invalid values parse to null and their flags are 0. No rows are dropped.
    """
    parsed = raw.withColumns(
        {
            "amount": finite_or_null(F.col("txn_amt")),
            "transfer_date": parse_iso_date(F.col("txn_date")),
            "txn_hour": parse_hour_of_day(F.col("txn_time")),
        }
    )
    return parsed.withColumns(
        {
            "is_late_night": indicator(
                F.col("txn_hour").between(night_hours[0], night_hours[1] - 1)
            ),
            "is_round_number_txn": indicator(F.col("amount") % round_unit == 0),
        }
    )


def parse_transfers(
    raw: DataFrame,
    night_hours: tuple[int, int] = LATE_NIGHT_HOURS,
    round_unit: float = ROUND_AMOUNT_UNIT,
) -> DataFrame:
    """Drop transfers with a null payer or payee and add the ``with_flags`` columns."""
    return with_flags(raw.filter(has_both_accounts()), night_hours, round_unit)


def explode_endpoints(df: DataFrame) -> DataFrame:
    """Explode each row into a sender row and a receiver row, adding ``acct``, ``counterparty`` and a ``sent`` flag."""
    return df.selectExpr("*", "explode(array(true, false)) AS sent").selectExpr(
        "*",
        "if(sent, from_acct, to_acct) AS acct",
        "if(sent, to_acct, from_acct) AS counterparty",
    )


def compute_date_bounds(transfers: DataFrame) -> DataFrame:
    """Return one row with the first and last valid date, the last day index, and dated and undated transfer counts.

    Groups by the raw date string first so that each distinct value is parsed only once.
    """
    date_counts = (
        transfers.groupBy("txn_date")
        .count()
        .withColumn("date", parse_iso_date(F.col("txn_date")))
    )
    return date_counts.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("last_day"),
        total(F.when(F.col("date").isNotNull(), F.col("count"))).alias("dated_txns"),
        total(F.when(F.col("date").isNull(), F.col("count"))).alias("undated_txns"),
    )


@dataclass(frozen=True)
class Period:
    """Date range that defines the 1-based day index. Both fields are None when no transfer has a valid date.

    ``origin`` is day 1, expressed in days since 1970-01-01. ``last_day`` is the index of the last day.
    """

    origin: int | None
    last_day: int | None

    @classmethod
    def of(cls, transfers: DataFrame) -> Period:
        """Return the period from the earliest to the latest valid transfer date."""
        return cls(
            *compute_date_bounds(transfers)
            .select(F.unix_date("first_date"), "last_day")
            .first()
        )

    def number_of(self, day: date) -> int:
        """Return the day index of a date, which may fall outside the period."""
        return (day - date(1970, 1, 1)).days - (self.origin or 0) + 1

    def open_ended(self) -> Period:
        """Return a period with the same origin and no effective end, to cover future transfers."""
        return Period(self.origin, CALENDAR_DAYS)


def with_day_index(transfers: DataFrame, period: Period) -> DataFrame:
    """Add ``day_idx``, which is 1 on the period's first day and null for missing or invalid dates."""
    return transfers.withColumn(
        "day_idx", F.unix_date("transfer_date") - F.lit(period.origin).cast("int") + 1
    )


def with_amount_zscore(transfers: DataFrame) -> DataFrame:
    """Add ``txn_zscore``, the z-score of each amount relative to its sender's amounts.

    The mean and standard deviation cover all of the sender's amounts. The score is null for a null
    amount, and exactly 0 for a sender whose amounts are all equal.
    """
    sender_stats = transfers.groupBy("from_acct").agg(
        F.avg("amount").alias("_mean"),
        F.when(F.min("amount") < F.max("amount"), F.stddev_samp("amount")).alias(
            "_std"
        ),
    )
    amount, std = F.col("amount"), F.col("_std")
    zscore = F.when(std.isNotNull(), (amount - F.col("_mean")) / (std + EPSILON)).when(
        amount.isNotNull(), 0.0
    )
    return (
        skew_join(transfers, sender_stats, ["from_acct"])
        .withColumn("txn_zscore", zscore)
        .drop("_mean", "_std")
    )


def with_velocity(transfers: DataFrame) -> DataFrame:
    """Add ``txns_24h`` and ``amount_24h``, the sender's transfer count and amount over the trailing 24 hours.

    Transfers without a valid date and time are dropped. Hot keys are pre-aggregated per second to limit
    skew, which caps their window partitions at two days of per-second rows regardless of volume.
    """
    hot_keys = HotKeys.find(transfers, ["from_acct"])
    time_key = ["from_acct", "transfer_date", "second"]
    timestamped = transfers.withColumn("second", parse_second_of_day(F.col("txn_time")))
    result = _with_rolling_24h_totals(
        timestamped.filter(~hot_keys.is_hot()).withColumn("txns", F.lit(1))
    ).drop("txns")
    if hot_keys.salts:
        skewed = timestamped.filter(hot_keys.is_hot())
        totals = skewed.groupBy(*time_key).agg(
            F.count("*").alias("txns"), F.sum("amount").alias("amount")
        )
        result = result.unionByName(
            skew_join(
                skewed,
                _with_rolling_24h_totals(totals).drop("txns", "amount"),
                time_key,
                "inner",
            )
        )
    return result.drop("second")


def _with_rolling_24h_totals(df: DataFrame) -> DataFrame:
    """Add trailing 24-hour sums of ``txns`` and ``amount`` per sender.

    Each row is replicated into the next day's partition, so the window splits into two running sums:
    the current day up to this second and the previous day after it. This takes linear time and avoids
    the precision loss of subtracting one large sum from another.
    """
    day_flags_sql = (
        "if(transfer_date IS NULL OR second IS NULL, NULL, array(true, false))"
    )
    day_window = Window.partitionBy("from_acct", "visited_date")
    asc_window = day_window.orderBy("second")
    desc_window = day_window.orderBy(F.desc("second"), F.desc("today"))

    def rolling_sum(col_name: str) -> Column:
        is_today, value = F.col("today"), F.col(col_name)
        return null_to_zero(
            F.sum(F.when(is_today, value)).over(asc_window)
        ) + null_to_zero(F.sum(F.when(~is_today, value)).over(desc_window))

    return (
        df.selectExpr("*", f"explode({day_flags_sql}) AS today")
        .selectExpr("*", "date_add(transfer_date, int(NOT today)) AS visited_date")
        .withColumns(
            {"txns_24h": rolling_sum("txns"), "amount_24h": rolling_sum("amount")}
        )
        .filter("today")
        .drop("today", "visited_date")
    )
