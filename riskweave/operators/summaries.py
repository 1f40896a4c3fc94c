"""Fixed-size NumPy summaries, computed per partition and merged by tree aggregation."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from riskweave.functions.vectors import to_matrix

Summary = TypeVar("Summary")

# Row count, column means, and either per-column sums of squared deviations or the full scatter matrix.
Moments = tuple[int, np.ndarray, np.ndarray]
ColumnStats = tuple[Moments, np.ndarray, np.ndarray]

# Maximum number of summaries merged by one task or collected to the driver.
FAN_IN = 64

PARTS_SCHEMA = StructType(
    [StructField("part", IntegerType()), StructField("summary", BinaryType())]
)


def serialize_summary(value: Any) -> pa.Array:
    """Pickle arrays and plain Python values into a single-row Arrow binary column."""
    data = pa.py_buffer(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.array([0, data.size], pa.int32()).buffers()[1], data]
    )


def deserialize_summary(cell: pa.BinaryScalar) -> Any:
    """Unpickle a value written by ``serialize_summary``."""
    return pickle.loads(cell.as_buffer())


def merge_summaries(
    partials: DataFrame,
    num_parts: int,
    merge: Callable[[Summary, Summary], Summary],
    fan_in: int = FAN_IN,
) -> Summary | None:
    """Merge the serialized ``summary`` values in ``part`` order, from 0 to ``num_parts`` - 1."""

    def merge_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        merged = reduce(
            merge, map(deserialize_summary, group.sort_by("part")["summary"])
        )
        return pa.table(
            {
                "part": pa.array([key[0].as_py()], pa.int32()),
                "summary": serialize_summary(merged),
            }
        )

    while num_parts > fan_in:
        groups = partials.selectExpr("*", f"int(part DIV {fan_in}) AS parent").groupBy(
            "parent"
        )
        partials, num_parts = groups.applyInArrow(merge_group, PARTS_SCHEMA), math.ceil(
            num_parts / fan_in
        )
    summaries = [pickle.loads(summary) for _, summary in sorted(partials.collect())]
    return reduce(merge, summaries) if summaries else None


def add(first: dict[str, Any], second: dict[str, Any]) -> dict[str, Any]:
    """Merge two dictionaries of partial sums by adding their values per key."""
    return {
        name: np.add(value, second[name], dtype=np.float64)
        for name, value in first.items()
    }


def compute_moments(matrix: np.ndarray, pairwise: bool = False) -> Moments:
    """Compute the column moments of a matrix, with the full scatter matrix if ``pairwise`` is set."""
    mean = matrix.sum(axis=0, dtype=np.float64) / max(len(matrix), 1)
    if pairwise:
        deviations = matrix - mean
        return len(matrix), mean, deviations.T @ deviations
    deviations = matrix - mean.astype(matrix.dtype)
    return (
        len(matrix),
        mean,
        np.square(deviations, out=deviations).sum(axis=0, dtype=np.float64),
    )


def merge_moments(first: Moments, second: Moments) -> Moments:
    """Merge the moments of two sets of rows, avoiding catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
    (count_a, mean_a, scatter_a), (count_b, mean_b, scatter_b) = first, second
    weight_b = count_b / max(count_a + count_b, 1)
    delta = mean_b - mean_a
    delta_sq = np.outer(delta, delta) if scatter_a.ndim == 2 else delta * delta
    return (
        count_a + count_b,
        mean_a + delta * weight_b,
        scatter_a + scatter_b + delta_sq * (count_a * weight_b),
    )


def compute_column_stats(matrix: np.ndarray, pairwise: bool = False) -> ColumnStats:
    """Compute the moments, minimum and maximum of each matrix column."""
    return (
        compute_moments(matrix, pairwise),
        matrix.min(axis=0, initial=np.inf),
        matrix.max(axis=0, initial=-np.inf),
    )


def merge_column_stats(first: ColumnStats, second: ColumnStats) -> ColumnStats:
    """Merge the column statistics of two sets of rows."""
    return (
        merge_moments(first[0], second[0]),
        np.minimum(first[1], second[1]),
        np.maximum(first[2], second[2]),
    )


def compute_correlations(vectors: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of the ``features`` elements; null if either is constant."""
    num_features = len(names)
    empty_stats = compute_column_stats(np.empty((0, num_features)), pairwise=True)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats, partition_id = empty_stats, None
        for batch in batches:
            stats = merge_column_stats(
                stats,
                compute_column_stats(
                    to_matrix(batch["features"], num_features), pairwise=True
                ),
            )
            partition_id = batch["part"][:1]
        if partition_id is not None:
            yield pa.record_batch(
                {"part": partition_id, "summary": serialize_summary(stats)}
            )

    keyed_vectors = vectors.selectExpr("spark_partition_id() AS part", "features")
    partials = keyed_vectors.mapInArrow(summarize_partition, PARTS_SCHEMA)
    merged = merge_summaries(
        partials, keyed_vectors.rdd.getNumPartitions(), merge_column_stats
    )
    (_, _, scatter), min_values, max_values = merged or empty_stats

    norms = np.sqrt(np.diag(scatter))
    norms[(min_values >= max_values) | (norms == 0)] = np.nan
    row_idx, col_idx = np.triu_indices(num_features, 1)
    correlations = np.clip(
        scatter[row_idx, col_idx] / (norms[row_idx] * norms[col_idx]), -1, 1
    )
    labels = pa.array(names, pa.string())
    columns = [
        labels.take(row_idx),
        labels.take(col_idx),
        pa.array(correlations, mask=np.isnan(correlations)),
    ]
    return vectors.sparkSession.createDataFrame(
        pa.table(columns, ["feature_a", "feature_b", "correlation"])
    )
