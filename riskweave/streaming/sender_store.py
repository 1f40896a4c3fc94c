"""Sender features updated incrementally from each batch of transfers, without rereading earlier batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import null_to_zero
from riskweave.functions.moments import MergeCounts
from riskweave.sources.scratch import write_scratch
from riskweave.sources.store import Store

# Per-sender statistics, aggregated over one batch. A regression point is a transfer with both an amount and a date.
_MOMENTS = {
    "txns": "count(amount)",
    "total": "sum(amount)",
    "mean": "avg(amount)",
    "scatter": "var_pop(amount) * count(amount)",
    "points": "regr_count(amount, day)",
    "point_day_mean": "regr_avgx(amount, day)",
    "point_amount_mean": "regr_avgy(amount, day)",
    "day_scatter": "regr_sxx(amount, day)",
    "day_amount_scatter": "regr_sxy(amount, day)",
}
_MIN_MAX_EXPRS = {
    "amount": "amount",
    "day": "day",
    "point_day": "if(amount IS NULL, NULL, day)",
}

# Maps each exact distinct count to the table of previously seen values and the column being counted.
_DISTINCT_COUNT_SPECS = {
    "unique_to_accts": ("payees", "to_acct"),
    "unique_out_txn_days": ("days", "day"),
}


class SenderStore:
    """Stores mergeable statistics and the distinct payees and transfer dates for each sender."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        distinct_table_keys = {
            table: ["acct", column] for table, column in _DISTINCT_COUNT_SPECS.values()
        }
        self._store = Store(spark, path, {"senders": ["acct"], **distinct_table_keys})

    def merge(self, transfers: DataFrame, batch_tag: str) -> bool:
        """Merge a batch idempotently; return False if ``batch_tag`` was already merged, otherwise True.

        Only the batch's senders are read and written. A failed merge leaves the previous state intact.
        """
        if self._store.has(batch_tag):
            return False
        df = transfers.selectExpr(
            "from_acct AS acct", "to_acct", "amount", "unix_date(transfer_date) AS day"
        )
        sender_stats = df.groupBy("acct").agg(
            *(
                F.expr(f"coalesce({aggregate}, 0) AS {name}")
                for name, aggregate in _MOMENTS.items()
            ),
            *(
                F.expr(f"{func}({expr}) AS {func}_{name}")
                for name, expr in _MIN_MAX_EXPRS.items()
                for func in ("min", "max")
            ),
        )
        batch_stats = sender_stats = write_scratch(sender_stats)
        has_state = self._store.exists()
        with self._store.update(batch_tag) as commit:
            for name, (table, column) in _DISTINCT_COUNT_SPECS.items():
                new_values = df.select("acct", column).distinct().dropna()
                if has_state:
                    new_values = new_values.join(
                        self._store.read_matching(table, batch_stats),
                        new_values.columns,
                        "left_anti",
                    )
                new_values = commit.write(table, new_values)
                sender_stats = sender_stats.join(
                    new_values.groupBy("acct").agg(F.count("*").alias(name)),
                    "acct",
                    "left",
                )
            sender_stats = sender_stats.fillna(0, list(_DISTINCT_COUNT_SPECS))
            if has_state:
                sender_stats = _merge_sender_statistics(
                    self._store.read_matching("senders", batch_stats), sender_stats
                )
            commit.write("senders", sender_stats)
        return True

    def features(self) -> DataFrame:
        """Return one feature row per sender, equivalent to a full recomputation over all merged transfers."""
        std = "CASE WHEN min_amount < max_amount THEN sqrt(scatter / (txns - 1)) WHEN txns > 1 THEN 0 END"
        return self._store.read("senders").selectExpr(
            "acct",
            "txns AS total_out_txns",
            "total AS total_out_amount",
            "try_divide(total, txns) AS avg_out_amount",
            f"{std} AS std_out_amount",
            "max_amount AS max_out_amount",
            *_DISTINCT_COUNT_SPECS,
            "max_day - min_day AS account_lifespan_days",
            "if(min_point_day < max_point_day, day_amount_scatter / day_scatter, 0) AS amt_trend",
        )


def _merge_sender_statistics(
    stored_stats: DataFrame, batch_stats: DataFrame
) -> DataFrame:
    """Combine the stored and batch statistics for each sender in the batch."""

    def get_pair(name: str) -> tuple[Column, Column]:
        return null_to_zero(f"stored.{name}"), F.col(f"delivered.{name}")

    def get_delta(name: str) -> Column:
        old, new = get_pair(name)
        return new - old

    txn_counts = MergeCounts(*get_pair("txns"))
    point_counts = MergeCounts(*get_pair("points"))
    day_delta = get_delta("point_day_mean")
    merged_cols = {
        "mean": txn_counts.mean(*get_pair("mean")),
        "scatter": txn_counts.scatter(
            *get_pair("scatter"), get_delta("mean"), get_delta("mean")
        ),
        "point_day_mean": point_counts.mean(*get_pair("point_day_mean")),
        "point_amount_mean": point_counts.mean(*get_pair("point_amount_mean")),
        "day_scatter": point_counts.scatter(
            *get_pair("day_scatter"), day_delta, day_delta
        ),
        "day_amount_scatter": point_counts.scatter(
            *get_pair("day_amount_scatter"), day_delta, get_delta("point_amount_mean")
        ),
    }
    for name in ("txns", "total", "points", *_DISTINCT_COUNT_SPECS):
        merged_cols[name] = F.expr(f"coalesce(stored.{name}, 0) + delivered.{name}")
    for name in _MIN_MAX_EXPRS:
        merged_cols[f"min_{name}"] = F.least(
            f"stored.min_{name}", f"delivered.min_{name}"
        )
        merged_cols[f"max_{name}"] = F.greatest(
            f"stored.max_{name}", f"delivered.max_{name}"
        )
    joined_df = batch_stats.alias("delivered").join(
        stored_stats.alias("stored"), "acct", "left"
    )
    return joined_df.select(
        "acct", *(merged_cols[name].alias(name) for name in batch_stats.columns[1:])
    )
