"""Shared infrastructure for streaming jobs: the source, the directory layout and exactly-once output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskweave.operators.transfers import parse_transfers
from riskweave.sources.store import Commit, Store

TRANSFER_SCHEMA = (
    "txn_id bigint, from_acct string, to_acct string, txn_amt double,"
    " txn_date string, txn_time string, channel_type string"
)

_BATCH_TAG_PREFIX = "batch-"


def read_transfer_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw transfers from the Parquet files under a path, oldest file first."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(TRANSFER_SCHEMA)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``, or, if None, processes the available data and stops."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


class StreamJob:
    """Base class for jobs that stream raw transfers into a store, with one commit per micro-batch.

    ``folder`` holds the store and the Spark checkpoint; restarting with the same folder resumes the job.
    Subclasses override ``plan`` for streaming transformations and ``write`` for per-batch processing.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.store = Store(spark, f"{folder}/tables", keys)
        self._checkpoint = f"{folder}/checkpoint"

    def plan(self, transfers: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write``."""
        return transfers

    def write(self, batch: DataFrame, commit: Commit) -> None:
        """Write one batch's changes, including those to the ``result`` table."""
        commit.write("result", batch)

    def start(
        self, raw_transfers: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job; see ``start_query`` for ``trigger_interval``."""
        writer = self.plan(parse_transfers(raw_transfers)).writeStream.outputMode(
            self.output_mode
        )
        return [
            start_query(
                writer.foreachBatch(self.process), self._checkpoint, trigger_interval
            )
        ]

    def result(self) -> DataFrame:
        """Return the output committed so far."""
        return self.store.read("result")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently, skipping the write if it was already committed."""
        last_tag = self.store.last_tag()
        if last_tag is not None and batch_id <= int(
            last_tag.removeprefix(_BATCH_TAG_PREFIX)
        ):
            # A replayed batch must still be executed so that Spark's state store advances.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.update(f"{_BATCH_TAG_PREFIX}{batch_id}") as commit:
            self.write(batch, commit)
