"""Running z-scores of incoming transfer amounts against each sender's prior transfers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import EPSILON, null_to_zero, safe_divide
from riskweave.functions.moments import MergeCounts
from riskweave.sources.scratch import materialize
from riskweave.sources.store import Commit
from riskweave.streaming.job import StreamJob

_HISTORY_SEGMENT_ID = -1


class AmountZScores(StreamJob):
    """Computes ``prior_txns`` and ``txn_zscore`` for each transfer with an amount, from prior transfers only.

    A sender's transfers must arrive in ``txn_id`` order across batches; otherwise the job fails.
    Spark's per-key state would route all of a high-volume sender's transfers through one task. Instead, each
    sender's moments are stored in a table that is committed atomically with the scores.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, {"history": ["from_acct"]})

    def plan(self, transfers: DataFrame) -> DataFrame:
        return transfers.filter("amount IS NOT NULL").select(
            "txn_id", "from_acct", "amount"
        )

    def write(self, batch: DataFrame, commit: Commit) -> None:
        senders = batch.select("from_acct").distinct()
        stored_history = (
            self.store.read_matching("history", senders)
            if self.store.exists()
            else None
        )
        scores, history = compute_running_zscores(batch, stored_history)
        commit.write("history", history)
        commit.write("result", scores)


def compute_running_zscores(
    amounts: DataFrame, history: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Score ``(txn_id, from_acct, amount)`` rows against sender history; return the scores and updated history.

    Range partitioning splits a high-volume sender's rows into consecutive segments. A row's prior statistics
    combine the stored history, the moments of earlier segments, and the preceding rows of its own segment.
    """
    partitioned_df = materialize(
        amounts.repartitionByRange("from_acct", "txn_id").withColumn(
            "segment", F.spark_partition_id()
        )
    )
    segments = partitioned_df.groupBy("from_acct", "segment").agg(
        *(
            expr.alias(name)
            for name, expr in _aggregate_amount_moments(lambda agg: agg).items()
        ),
        F.min("txn_id").alias("first_txn_id"),
        F.max("txn_id").alias("last_txn_id"),
    )
    if history is not None:
        history_segments = history.withColumn("segment", F.lit(_HISTORY_SEGMENT_ID))
        segments = materialize(
            segments.unionByName(history_segments, allowMissingColumns=True)
        )

    segment_window = Window.partitionBy("from_acct").orderBy("segment")
    is_out_of_order = F.lag("last_txn_id").over(segment_window) >= F.col("first_txn_id")
    order_error = F.raise_error(
        F.concat(
            F.lit("transfers arrived out of txn_id order for sender "), "from_acct"
        )
    )
    prior_moments = segments.select(
        "from_acct",
        F.when(is_out_of_order, order_error)
        .otherwise(F.col("segment"))
        .alias("segment"),
        F.struct(
            *_merge_segment_moments(
                segment_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("before"),
    )
    new_history = (
        segments.select(
            "from_acct",
            *_merge_segment_moments(
                segment_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "last_txn_id",
            F.lead("segment").over(segment_window).alias("next_segment"),
        )
        .filter("next_segment IS NULL")
        .drop("next_segment")
    )

    prior_rows_window = (
        Window.partitionBy("from_acct", "segment")
        .orderBy("txn_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined_df = partitioned_df.join(
        prior_moments, ["from_acct", "segment"]
    ).withColumns(_aggregate_amount_moments(lambda agg: agg.over(prior_rows_window)))
    return (
        joined_df.select("txn_id", "from_acct", *_build_zscore_columns()),
        new_history,
    )


def _aggregate_amount_moments(
    apply_window: Callable[[Column], Column],
) -> dict[str, Column]:
    txn_count = apply_window(F.count("amount"))
    return {
        "txns": txn_count,
        "mean": null_to_zero(apply_window(F.avg("amount"))),
        "scatter": null_to_zero(apply_window(F.var_pop("amount")) * txn_count),
        "lowest": apply_window(F.min("amount")),
        "highest": apply_window(F.max("amount")),
    }


def _merge_segment_moments(window: WindowSpec) -> list[Column]:
    """Merge segment moments over a window frame, shifted by the first mean to avoid catastrophic cancellation."""
    reference_mean = F.first("mean").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("mean") - reference_mean
    weight = F.col("txns")
    txn_count = null_to_zero(F.sum(weight).over(window))
    shifted_sum = F.sum(weight * offset).over(window)
    shifted_sum_sq = F.sum(F.col("scatter") + weight * offset * offset).over(window)
    return [
        txn_count.alias("txns"),
        F.when(txn_count > 0, reference_mean + safe_divide(shifted_sum, txn_count))
        .otherwise(0.0)
        .alias("mean"),
        F.greatest(
            shifted_sum_sq - shifted_sum * safe_divide(shifted_sum, txn_count),
            F.lit(0.0),
        ).alias("scatter"),
        F.min("lowest").over(window).alias("lowest"),
        F.max("highest").over(window).alias("highest"),
    ]


def _build_zscore_columns() -> list[Column]:
    prior = F.col("before")
    counts = MergeCounts(prior["txns"], F.col("txns"))
    mean_delta = F.col("mean") - prior["mean"]
    mean = counts.mean(prior["mean"], F.col("mean"))
    std = F.sqrt(
        safe_divide(
            counts.scatter(prior["scatter"], F.col("scatter"), mean_delta, mean_delta),
            counts.size - 1,
        )
    )
    has_variance = F.least(prior["lowest"], "lowest") < F.greatest(
        prior["highest"], "highest"
    )
    zscore = F.when(has_variance, (F.col("amount") - mean) / (std + EPSILON))
    return [counts.size.alias("prior_txns"), zscore.alias("txn_zscore")]
