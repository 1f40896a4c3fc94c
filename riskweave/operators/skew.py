"""Salted joins for skewed data, where a hot key such as a hub account makes up much of a table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import get_shuffle_partitions

# The Spark config key read by ``get_rows_per_task``, and its default.
TASK_ROWS_SETTING = "spark.riskweave.taskRows"
TASK_ROWS = 100_000

# Use a shuffle hash join up to this build-side partition size, to avoid sorting the much larger probe side.
_HASH_JOIN_BYTES_PER_PARTITION = 32 * 2**20

_SAMPLED_ROWS_PER_HOT_KEY = 200
_SALT_COLUMN = "_salt"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count below which splitting work across tasks is not worth the overhead."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's most frequent keys, each mapped to its number of salt buckets.

    Salting affects only partitioning, never which rows match, so an estimate is sufficient.
    """

    columns: tuple[str, ...]
    salts: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Estimate from a sample which keys would fill more than half of an average partition.

        There can be at most two such keys per partition, which bounds the rows collected to the driver.
        """
        min_rows = get_rows_per_task(df.sparkSession)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        sample = (
            df.select(*columns)
            .sample(fraction, seed=0)
            .select(F.xxhash64(*columns).alias("hash"))
        )
        # The rollup adds a grand total row with a null hash, which gives the sample size.
        frequent_keys = (
            sample.rollup("hash").count().filter(F.col("count") >= min_rows * fraction)
        )
        counts = dict(
            frequent_keys.orderBy(F.desc("count"), "hash").take(2 * num_partitions + 1)
        )
        threshold = counts.pop(None, 0) / (2 * num_partitions)
        hot_counts = {key: count for key, count in counts.items() if count >= threshold}
        return cls(
            tuple(columns),
            {
                key: math.ceil(2 * count / threshold)
                for key, count in hot_counts.items()
            },
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.columns).isin(list(self.salts))

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        how: str = "left",
        where: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to ``table`` on the key columns and the optional ``where`` condition.

        Rows with a hot key are salted by input partition id, which also spreads out exact duplicates. The
        matching rows of ``table`` are replicated once per salt.
        """
        join_keys = list(self.columns)
        if self.salts:
            salts_by_hash = F.map_from_arrays(
                F.lit(list(self.salts)), F.lit(list(self.salts.values()))
            )
            num_salts = F.when(
                self.is_hot(), salts_by_hash[F.xxhash64(*join_keys)]
            ).otherwise(1)
            df = df.withColumn(_SALT_COLUMN, F.spark_partition_id() % num_salts)
            table = table.withColumn(
                _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            join_keys.append(_SALT_COLUMN)
        key_aliases = {name: f"_table_{name}" for name in join_keys}
        condition = [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
        if where is not None:
            condition.append(where)
        return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
            _SALT_COLUMN, *key_aliases.values()
        )


def skew_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a table that has few rows per key.

    A table within the session's broadcast threshold is left for Spark to broadcast; otherwise, hot keys
    are salted. Pass ``keys_like`` to detect them from a DataFrame that is cheaper to scan than ``df``.
    """
    spark = df.sparkSession
    table_bytes = estimate_size_bytes(table)
    if table_bytes <= spark._jconf.autoBroadcastJoinThreshold():
        return HotKeys(tuple(on), {}).join(df, table, how, where)
    if table_bytes <= _HASH_JOIN_BYTES_PER_PARTITION * get_shuffle_partitions(spark):
        table = table.hint("shuffle_hash")
    return HotKeys.find(df if keys_like is None else keys_like, on).join(
        df, table, how, where
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the query planner's size estimate in bytes, which the Python API does not expose."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
