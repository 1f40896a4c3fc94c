"""Queries on raw inputs and individual transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.channels import (
    channel_vocabulary,
    compare_channels,
    with_channel_flags,
)
from riskweave.operators.quality import build_quality_report
from riskweave.operators.registrations import flag_registered
from riskweave.operators.transfers import (
    Period,
    compute_date_bounds,
    with_amount_zscore,
    with_day_index,
    with_velocity,
)
from riskweave.sources.deliveries import DeliveryLog
from riskweave.sources.scratch import new_scratch_path
from riskweave.sources.tables import Tables


def ingest_transfer_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest delivered CSV files into transfer and quarantine tables at ``output``; return each row with its status."""
    delivery_log = DeliveryLog(spark, output or new_scratch_path(spark, "deliveries"))
    delivery_log.load(Tables(spark, folder).read("transfer_files"))
    return delivery_log.transfers().unionByName(
        delivery_log.quarantine().drop("raw_line")
    )


def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows that a run would drop, ignore or coerce, per table and check."""
    tables = Tables(spark, folder)
    return build_quality_report(
        tables.raw_transfers, tables.registrations, tables.alerts, tables.targets
    )


def channel_vocabulary_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report which channels are new or unused relative to the saved model's vocabulary."""
    tables = Tables(spark, folder)
    return compare_channels(tables.transfers, tables.saved_scaler)


def observation_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range of the transfers as a single row."""
    return compute_date_bounds(Tables(spark, folder).transfers)


def transfer_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transfer's hour, day index, and late-night and round-amount flags."""
    transfers = Tables(spark, folder).transfers
    indexed_transfers = with_day_index(transfers, Period.of(transfers))
    return indexed_transfers.select(
        "txn_id", "txn_hour", "is_late_night", "day_idx", "is_round_number_txn"
    )


def channel_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each transfer's channel, storing the ordered vocabulary in the column metadata."""
    transfers = Tables(spark, folder).transfers
    return with_channel_flags(transfers, channel_vocabulary(transfers)).select(
        "txn_id", "channel_flags"
    )


def registered_transfer_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag transfers whose sender had an active registration for the payee on the transfer date."""
    tables = Tables(spark, folder)
    return flag_registered(tables.transfers, tables.registrations).select(
        "txn_id", "day_idx", "is_registered_txn"
    )


def transfer_amount_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the z-score of each transfer's amount relative to its sender's transfers."""
    return with_amount_zscore(Tables(spark, folder).transfers).select(
        "txn_id", "from_acct", "txn_zscore"
    )


def transfer_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sender's rolling 24-hour transfer count and total amount at each transfer, to detect bursts."""
    return with_velocity(Tables(spark, folder).transfers).select(
        "txn_id", "from_acct", "txns_24h", "amount_24h"
    )
