"""Validate incoming transfers and route them to a date-partitioned table or a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskweave.operators.transfers import has_both_accounts, with_flags
from riskweave.streaming.job import TRANSFER_SCHEMA, start_query

_OUTPUT_SCHEMA = f"{TRANSFER_SCHEMA}, status string, is_late_night int, is_round_number_txn int, transfer_date date"


class TransferIngest:
    """Flags each transfer and appends it to ``transfers``, or to ``quarantine`` if an account is missing.

    Both are plain Parquet directories, written by Spark's file sink with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def start(
        self, raw_transfers: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume both queries; see ``start_query`` for ``trigger_interval``."""
        status = F.when(has_both_accounts(), "ok").otherwise("no_account")
        flagged_df = (
            with_flags(raw_transfers)
            .drop("amount", "txn_hour")
            .withColumn("status", status)
        )
        # Range partitioning keeps a date's few late rows in one file while spreading a high-volume date across tasks.
        valid_df = flagged_df.filter(has_both_accounts()).repartitionByRange(
            "transfer_date", "txn_id"
        )
        return [
            self._append(
                "transfers",
                valid_df.writeStream.partitionBy("transfer_date"),
                trigger_interval,
            ),
            self._append(
                "quarantine",
                flagged_df.filter(~has_both_accounts()).writeStream,
                trigger_interval,
            ),
        ]

    def read(self, name: str) -> DataFrame:
        """Read the ``transfers`` or ``quarantine`` table."""
        return self._spark.read.schema(_OUTPUT_SCHEMA).parquet(f"{self._folder}/{name}")

    def result(self) -> DataFrame:
        """Return the union of both tables, with one row per ingested transfer."""
        return self.read("transfers").unionByName(self.read("quarantine"))

    def _append(
        self, name: str, writer: DataStreamWriter, trigger_interval: str | None
    ) -> StreamingQuery:
        sink = writer.format("parquet").option("path", f"{self._folder}/{name}")
        return start_query(sink, f"{self._folder}/checkpoint/{name}", trigger_interval)
