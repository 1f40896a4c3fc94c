"""Ingestion of delivered transfer files, whose column order may vary by file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.csv_text import parse_csv_line, split_lines
from riskweave.functions.parsing import parse_double
from riskweave.operators.transfers import TRANSFER_COLUMNS, has_both_accounts
from riskweave.sources.scratch import cached
from riskweave.sources.store import Store

# Parse lines in chunks of this size so that a large file is distributed across tasks.
_LINES_PER_CHUNK = 1000


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse ``(file_id, csv_text)`` into one row per non-empty data line, with its fields and a status.

    The first matching status is used: ``bad_header`` (a transfer column is missing or duplicated),
    ``malformed`` (an unclosed quote or the wrong field count), ``no_account``, ``ok``. Invalid amounts,
    dates and times do not cause a row to be rejected.
    """
    header = F.col("header")
    files_with_layout = (
        files.select("file_id", split_lines(F.col("csv_text")).alias("lines"))
        .withColumn("header", parse_csv_line(F.get("lines", 0)))
        .select(
            "file_id",
            "lines",
            F.size(header).alias("width"),
            F.array(
                *(_get_unique_header_index(header, name) for name in TRANSFER_COLUMNS)
            ).alias("positions"),
        )
        .withColumn(
            "header_ok", F.forall("positions", lambda position: position.isNotNull())
        )
    )
    lines = (
        files_with_layout.select(
            "file_id",
            "width",
            "positions",
            "header_ok",
            F.posexplode("lines").alias("index", "raw_line"),
        )
        .filter("index > 0 AND raw_line != ''")
        .repartition("file_id", F.expr(f"index DIV {_LINES_PER_CHUNK}"))
        .withColumn("fields", parse_csv_line(F.col("raw_line")))
        .withColumn(
            "readable",
            F.col("header_ok") & F.array_size("fields").eqNullSafe(F.col("width")),
        )
    )
    field_exprs = {
        name: F.when(
            F.col("readable"),
            F.nullif(F.get("fields", F.get("positions", index)), F.lit("")),
        )
        for index, name in enumerate(TRANSFER_COLUMNS)
    }
    status = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(~F.col("readable"), "malformed")
        .when(~has_both_accounts(), "no_account")
        .otherwise("ok")
    )
    return (
        lines.withColumns(field_exprs)
        .withColumn("txn_amt", parse_double(F.col("txn_amt")))
        .select(
            "file_id",
            (F.col("index") + 1).cast("bigint").alias("line_no"),
            status.alias("status"),
            *TRANSFER_COLUMNS,
            "raw_line",
        )
    )


def _get_unique_header_index(header: Column, name: str) -> Column:
    """Return the zero-based index of a column name in the header, or null if it is missing or duplicated."""
    occurrences = F.size(header) - F.size(F.array_remove(header, name))
    return F.when(occurrences == 1, F.array_position(header, name).cast("int") - 1)


class DeliveryLog:
    """A transfer table, its quarantine table and a log of the files ingested into them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Store(spark, path)

    def load(self, files: DataFrame) -> None:
        """Ingest files that have not been loaded yet, updating all three tables atomically."""
        if self._store.exists():
            files = files.join(self._store.read("files"), "file_id", "left_anti")
        with cached(parse_deliveries(files)) as lines, self._store.update() as commit:
            commit.write("transfers", lines.filter("status = 'ok'").drop("raw_line"))
            commit.write("quarantine", lines.filter("status != 'ok'"))
            commit.write("files", files.select("file_id"))

    def transfers(self) -> DataFrame:
        """Return the accepted transfer rows."""
        return self._store.read("transfers")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows, each with its file ID, line number, status and raw text."""
        return self._store.read("quarantine")
