"""Combine exports from source systems with different date formats into one transfer table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.parsing import DAY_ONE, ISO_DATE, parse_double
from riskweave.operators.transfers import TRANSFER_COLUMNS, has_both_accounts
from riskweave.sources.csv_files import CsvReader
from riskweave.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """Path and date format of transfer CSV files with a header and a ``txn_id``; see ``parse_formatted_date``."""

    path: str
    date_format: str = ISO_DATE
    day_one: date = DAY_ONE


class CombinedExports:
    """A stored transfer table and a load report for its source exports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Store(spark, path)

    def load(self, exports: Sequence[Export]) -> None:
        """Overwrite the table. Rows with a null account are dropped, and unparseable dates become null."""
        spark = self._store.spark
        df = reduce(
            DataFrame.union,
            (
                _read_export(spark, index, export)
                for index, export in enumerate(exports)
            ),
        )
        is_valid = has_both_accounts()
        export_stats = df.groupBy("export_no").agg(
            F.count_if(is_valid).alias("transfers"),
            F.count_if(is_valid & F.col("txn_date").isNull()).alias("undated"),
            F.count_if(~is_valid).alias("dropped"),
            F.min(F.when(is_valid, F.col("txn_date"))).alias("first_date"),
        )
        export_numbers = spark.range(len(exports)).selectExpr("int(id) AS export_no")
        with self._store.replace() as commit:
            report = commit.write(
                "report",
                export_numbers.join(export_stats, "export_no", "left").fillna(0),
            ).collect()
            min_date = min(
                (row.first_date for row in report if row.first_date), default=None
            )
            valid_df = df.filter(is_valid).withColumn(
                "day_idx", F.datediff("txn_date", F.lit(min_date).cast("date")) + 1
            )
            commit.write(
                "transfers",
                valid_df.select(*df.columns[:-2], "day_idx", *df.columns[-2:]),
            )
        for row in report:
            if row.undated or row.dropped:
                path = exports[row.export_no].path
                logger.warning(
                    "%s: %d rows are undated, %d were dropped",
                    path,
                    row.undated,
                    row.dropped,
                )

    def transfers(self) -> DataFrame:
        """Return the typed transfers from all exports, ready for use by the feature stage."""
        return self._store.read("transfers")

    def report(self) -> DataFrame:
        """Return row counts per ``export_no``: loaded ``transfers``, their ``undated`` subset, and ``dropped`` rows."""
        return self._store.read("report")


def _read_export(spark: SparkSession, export_no: int, export: Export) -> DataFrame:
    reader = CsvReader(spark, export.date_format, export.day_one)
    return reader.columns(export.path, ["txn_id", *TRANSFER_COLUMNS]).select(
        F.col("txn_id").cast("bigint"),
        F.lit(export_no).alias("export_no"),
        "from_acct",
        "to_acct",
        parse_double(F.col("txn_amt")).alias("txn_amt"),
        F.col("txn_date").alias("date_text"),
        reader.date_of(F.col("txn_date")).alias("txn_date"),
        "txn_time",
        "channel_type",
    )
