"""Global row numbering that avoids moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.sources.scratch import materialize


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order.

    Spark's range partitioning balances the sort regardless of the value distribution. Rows are numbered
    within each partition, then offset by the total row count of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    running_count = F.sum("rows").over(Window.orderBy("_range"))
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.min("_serial").alias("first_serial"))
        .select(
            "_range",
            (running_count - F.col("rows") - F.col("first_serial")).alias("_shift"),
        )
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(index_col)
    )
