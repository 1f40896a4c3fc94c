"""Spark session helpers and configuration for iterative jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings reduce runtime, memory use and scratch space without affecting results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep state for every account, pair or day seen, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ITERATIVE_SETTINGS = {
    # Blocks are sized in advance, so AQE replanning after each of the many short stages only adds overhead.
    "spark.sql.adaptive.enabled": "false",
    # Omit the stage ID from generated class names so identical stages reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Delete shuffle files after each iteration instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` add to or override them."""
    builder = SparkSession.builder.appName("riskweave")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding Python workers. Missing keys become nulls."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def override_sql_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_iterative_session(spark: SparkSession) -> SparkSession:
    """Copy a session's configuration into a new session tuned for repeated shuffles. The original is unchanged."""
    iterative_session = spark.newSession()
    inherited_settings = iterative_session.conf.getAll
    for name, value in {**spark.conf.getAll, **_ITERATIVE_SETTINGS}.items():
        if inherited_settings.get(name) != value:
            # A builder can set Spark core configs on a running session, but ``conf.set`` rejects them.
            iterative_session._jconf.setConfString(name, value)
    return iterative_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame's plan to another session in the same application, so it runs with that session's settings."""
    if df.sparkSession is spark:
        return df
    view_name = f"riskweave_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def truncate_plan(df: DataFrame) -> DataFrame:
    """Plan a DataFrame eagerly and return it as a leaf node for downstream plans, preserving its RDD lineage.

    Spark may fail to match a cached plan the second time it appears in a query, and recompute it.
    """
    spark = df.sparkSession
    java_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(java_rdd, df._jdf.schema(), False),
        spark,
    )
