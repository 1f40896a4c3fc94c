"""Standardisation of feature vectors. Fit and transform are separate, so a fitted scaler can be reused on new data."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import null_to_zero
from riskweave.session import create_small_dataframe

SCALER_SCHEMA = (
    "feature_name string, feature_pos bigint, mean_value double, scale_value double"
)

# A value is an outlier if its absolute z-score exceeds this threshold.
OUTLIER_THRESHOLD = 3

# Relative tolerance for values that differ only because of floating-point summation order.
_ROUNDING_TOLERANCE = 8 * sys.float_info.epsilon


@dataclass(frozen=True)
class Scaler:
    """Standardisation parameters: the name, mean and scale of each feature, in vector order."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        """Load a scaler from a table with ``SCALER_SCHEMA``, which has one row per feature."""
        rows = sorted(
            table.select(
                "feature_pos", "feature_name", "mean_value", "scale_value"
            ).collect()
        )
        if not rows:
            raise ValueError("the scaler lists no features")
        positions, names, means, scales = zip(*rows)
        if positions != tuple(range(len(rows))):
            raise ValueError(
                "feature positions must run from 0 without gaps or repeats"
            )
        return cls(names, means, scales)

    @classmethod
    def identity(cls, names: Sequence[str]) -> Scaler:
        """Return a no-op scaler, for use when there are no accounts to fit on."""
        return cls(tuple(names), (0.0,) * len(names), (1.0,) * len(names))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaler as a single-partition table with ``SCALER_SCHEMA``, one row per feature."""
        rows = [
            {
                "feature_name": name,
                "feature_pos": position,
                "mean_value": mean,
                "scale_value": scale,
            }
            for position, (name, mean, scale) in enumerate(
                zip(self.names, self.means, self.scales)
            )
        ]
        return create_small_dataframe(spark, rows, SCALER_SCHEMA).coalesce(1)

    def standardize(self, vectors: DataFrame) -> DataFrame:
        """Replace each element of ``features`` with (value - mean) / scale. Values are not clipped."""
        means = _to_double_array_sql(self.means)
        scales = _to_double_array_sql(self.scales)
        scaled_expr = f"transform(features, (value, pos) -> (value - {means}[pos]) / {scales}[pos])"
        return vectors.withColumn("features", F.expr(scaled_expr))


def fit_scaler(vectors: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation of each feature. Constant features get a scale of 1."""
    min_value = F.min("value")
    max_value = F.max("value")
    is_constant = max_value - min_value <= F.abs(max_value) * _ROUNDING_TOLERANCE
    feature_stats = (
        explode_features(vectors)
        .groupBy("feature_pos")
        .agg(
            F.when(is_constant, max_value)
            .otherwise(F.avg("value"))
            .alias("mean_value"),
            F.when(is_constant, 1.0)
            .otherwise(F.stddev_pop("value"))
            .alias("scale_value"),
        )
    )
    return feature_stats.select(
        F.get(F.lit(list(names)), "feature_pos").alias("feature_name"),
        F.col("feature_pos").cast("bigint"),
        "mean_value",
        "scale_value",
    )


def compute_drift(standardized: DataFrame, scaler_table: DataFrame) -> DataFrame:
    """Measure per-feature drift from mean 0 and standard deviation 1 in vectors standardised with an older scaler."""
    value = F.col("value")
    drift_stats = (
        explode_features(standardized)
        .groupBy("feature_pos")
        .agg(
            F.avg(value).alias("mean_shift"),
            F.when(F.min(value) < F.max(value), F.stddev_pop(value))
            .otherwise(0.0)
            .alias("spread_ratio"),
            F.count_if(F.abs(value) > OUTLIER_THRESHOLD).alias("outliers"),
        )
    )
    return scaler_table.join(drift_stats, "feature_pos", "left").select(
        "feature_name",
        "mean_shift",
        "spread_ratio",
        null_to_zero("outliers").alias("outlier_accounts"),
    )


def explode_features(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``features`` into one row per element, with ``feature_pos``, ``value`` and ``passthrough_cols``."""
    return vectors.select(
        *passthrough_cols, F.posexplode("features").alias("feature_pos", "value")
    )


def _to_double_array_sql(values: Sequence[float]) -> str:
    return "array(" + ", ".join(f"double('{float(value)!r}')" for value in values) + ")"
