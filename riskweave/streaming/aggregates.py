"""Stateful streaming aggregations. Totals live in Spark's state store, and each batch upserts only changed rows.

There is no watermark, because a transfer must be counted however late it arrives. The state is therefore as
large as the stored table, so ``build_session`` configures Spark to keep it in RocksDB instead of on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import total
from riskweave.operators.profiles import compute_account_totals
from riskweave.streaming.job import StreamJob


class _RunningAggregate(StreamJob):
    output_mode = "update"
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, {"result": self.key})


class AccountTotals(_RunningAggregate):
    """Total inflow, total outflow and net flow per account."""

    key = ("acct",)

    def plan(self, transfers: DataFrame) -> DataFrame:
        return compute_account_totals(transfers).selectExpr(
            "*", "total_in_amount - total_out_amount AS net_flow"
        )


class DailySenderActivity(_RunningAggregate):
    """Daily activity per sender. A late-arriving transfer updates the row for its transfer date."""

    key = ("acct", "transfer_date")

    def plan(self, transfers: DataFrame) -> DataFrame:
        return (
            transfers.filter("transfer_date IS NOT NULL")
            .groupBy(F.col("from_acct").alias("acct"), "transfer_date")
            .agg(
                F.count("*").alias("txns"),
                total("amount").alias("total_amount"),
                F.max("amount").alias("max_amount"),
                F.sum("is_late_night").alias("late_night_txns"),
            )
        )


class EdgeWeights(_RunningAggregate):
    """Edges of the directed transfer graph, each with its transfer count, first transfer ID and date range."""

    key = ("src", "dst")

    def plan(self, transfers: DataFrame) -> DataFrame:
        return transfers.groupBy(
            F.col("from_acct").alias("src"), F.col("to_acct").alias("dst")
        ).agg(
            F.count("*").alias("weight"),
            F.min("txn_id").alias("first_txn_id"),
            F.min("transfer_date").alias("first_date"),
            F.max("transfer_date").alias("last_date"),
        )
