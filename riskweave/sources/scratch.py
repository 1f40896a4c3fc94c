"""Scratch space on shared cluster storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to a table and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="riskweave-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows."""
    checkpointed_df = materialize(frame)
    return checkpointed_df, checkpointed_df.count()


def write_scratch(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to a scratch table and reading it back.

    Unlike a checkpoint, this gives the planner accurate size statistics. Iterative joins need them: the
    estimates that checkpoints inherit multiply with each iteration until query planning stalls.
    """
    return write_table(frame, new_scratch_path(frame.sparkSession, "table"))


def write_table(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Compression defaults to the session's codec."""
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class AppendableTable:
    """A new append-only table for iterative jobs. All parts are read in a single scan."""

    def __init__(self, path: str) -> None:
        self._path = path
        self._parts: list[DataFrame] = []

    def add(self, frame: DataFrame) -> DataFrame:
        """Append rows as a new part and read back only that part."""
        self._parts.append(write_table(frame, f"{self._path}/{len(self._parts)}"))
        return self._parts[-1]

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        first_part = self._parts[0]
        paths = (f"{self._path}/{index}" for index in range(len(self._parts)))
        return first_part.sparkSession.read.schema(first_part.schema).parquet(*paths)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named folder in the shared folder, and delete it when the ``with`` block exits."""
    folder = new_scratch_path(spark, "temporary")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a writer like ``write_scratch`` whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark) as folder:
        yield lambda frame: write_table(frame, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame inside a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
