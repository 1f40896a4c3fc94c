"""Exact per-group evaluation metrics for a binary classifier. Inputs must have a 0/1 ``label`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from riskweave.functions.arithmetic import null_to_zero, safe_divide
from riskweave.operators.scaling import explode_features

# Cells are integer score buckets, non-decreasing in the score. A fine cell spans at most about 2^21
# doubles and a coarse cell 2^24 fine cells; the full double range needs fewer than 2^21 coarse cells.
_FINE_CELL_SQL = "if(cell = 0, 0, bigint(sign(cell) * (least(log2(abs(cell)), 1100) + 1100) * pow(2, 32)))"
_COARSE_BITS = 24


def roc_auc(
    scored: DataFrame,
    score_col: str,
    by: Sequence[str],
    aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group, counting ties as one half.

    The AUC is null when a class is absent. ``aggs`` are additional counts or sums to compute in the
    same pass.

    To avoid sorting a whole group in one task, rows are aggregated hierarchically: by score, fine cell,
    coarse cell and finally group. Each level counts the pairs across its child buckets in which a positive
    outranks a negative, and the number of child buckets is bounded regardless of the row count.
    """
    aggs = {
        "positives": F.expr("count_if(label = 1)"),
        "negatives": F.expr("count_if(label = 0)"),
        **(aggs or {}),
    }
    cells = (
        scored.groupBy(*by, F.col(score_col).cast("double").alias("cell"))
        .agg(*(aggregate.alias(name) for name, aggregate in aggs.items()))
        .selectExpr("*", "0.5d * positives * negatives AS wins")
    )
    sums = [F.expr(f"sum({name}) AS {name}") for name in aggs]
    # A coarse cell holds at most 2^16 single-precision values, so float scores can skip the fine level.
    fine_level = (
        []
        if isinstance(scored.schema[score_col].dataType, FloatType)
        else [_FINE_CELL_SQL]
    )
    for parent_sql in (
        *fine_level,
        f"shiftright({'cell' if fine_level else _FINE_CELL_SQL}, {_COARSE_BITS})",
        "0",
    ):
        running_window = (
            Window.partitionBy(*by, "parent")
            .orderBy("cell")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        cells = (
            cells.selectExpr("*", f"{parent_sql} AS parent")
            .withColumn("negatives_through", F.sum("negatives").over(running_window))
            .groupBy(*by, F.col("parent").alias("cell"))
            .agg(
                *sums,
                F.expr(
                    "sum(wins + double(positives) * (negatives_through - negatives)) AS wins"
                ),
            )
        )
    return cells.selectExpr(
        *by, *aggs, "try_divide(wins, double(positives) * negatives) AS auc"
    )


def screen_features(labelled: DataFrame, scaler_table: DataFrame) -> DataFrame:
    """Compute the univariate AUC and per-class mean of each named element of ``features``."""
    class_sums = {
        "alerted": F.expr("sum(if(label = 1, value, 0))"),
        "other": F.expr("sum(if(label = 0, value, 0))"),
    }
    feature_stats = roc_auc(
        explode_features(labelled, "label"), "value", ["feature_pos"], class_sums
    )
    return scaler_table.join(feature_stats, "feature_pos", "left").selectExpr(
        "feature_name",
        "auc",
        "try_divide(alerted, positives) AS mean_alerted",
        "try_divide(other, negatives) AS mean_other",
    )


def confusion_counts() -> dict[str, Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn`` over ``predicted`` and ``label``."""
    return {
        "tp": F.expr("count_if(predicted = 1 AND label = 1)"),
        "fp": F.expr("count_if(predicted = 1 AND label = 0)"),
        "fn": F.expr("count_if(predicted = 0 AND label = 1)"),
        "tn": F.expr("count_if(predicted = 0 AND label = 0)"),
    }


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to confusion counts; a zero denominator gives 0."""
    return counts.withColumns(
        {
            "precision": safe_divide("tp", F.expr("tp + fp")),
            "recall": safe_divide("tp", F.expr("tp + fn")),
            "f1": safe_divide(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")),
        }
    )


def classification_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion counts, precision, recall and F1 of ``predicted`` per group."""
    return with_rates(
        predictions.groupBy(*by).agg(
            *(count.alias(name) for name, count in confusion_counts().items())
        )
    )


def log_loss(
    logits: DataFrame, positive_weight: float, by: Sequence[str] = ("split",)
) -> DataFrame:
    """Compute the class-weighted cross-entropy per group, normalized by the sum of the weights."""
    sums = [
        aggregate.alias(name) for name, aggregate in _loss_sums(positive_weight).items()
    ]
    group_stats = logits.groupBy(*by).agg(F.count("*").alias("accounts"), *sums)
    return group_stats.selectExpr(
        *by, "accounts", "weight_sum", "try_divide(loss_sum, weight_sum) AS loss"
    )


def evaluate(
    scored: DataFrame, by: Sequence[str] = ("split",), positive_weight: float = 1.0
) -> DataFrame:
    """Compute account counts, confusion counts, AUC, loss, precision, recall and F1 per group."""
    group_stats = roc_auc(
        scored, "probability", by, {**confusion_counts(), **_loss_sums(positive_weight)}
    )
    metric_exprs = (
        "positives",
        "tp",
        "fp",
        "fn",
        "auc",
        "try_divide(loss_sum, weight_sum) AS loss",
    )
    return with_rates(
        group_stats.selectExpr(*by, "positives + negatives AS accounts", *metric_exprs)
    )


def _loss_sums(positive_weight: float) -> dict[str, Column]:
    # Numerically stable softplus, ln(1 + e^x), where x is the wrong-class logit minus the true-class logit.
    logit_diff = "((logit_0 - logit_1) * (2 * label - 1))"
    loss = F.expr(f"greatest({logit_diff}, 0) + log1p(exp(-abs({logit_diff})))")
    weight = F.when(F.col("label") == 1, positive_weight).otherwise(1.0)
    return {"weight_sum": F.sum(weight), "loss_sum": F.sum(weight * loss)}


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute confusion counts and rates for each ``threshold_pct`` from 1 to 99; ``is_best`` marks the top F1.

    Each account is bucketed by the highest threshold that its probability exceeds, so the
    unpartitioned windows only run over 100 rows.
    """
    rounded_pct = "int(round(probability * 100))"
    bucket = F.expr(
        f"greatest(0, {rounded_pct} - int(probability <= {rounded_pct} / 100)) AS threshold_pct"
    )
    counts = scored.groupBy(bucket).agg(
        F.expr("count_if(label = 1) AS hits"), F.expr("count_if(label = 0) AS misses")
    )
    thresholds = scored.sparkSession.range(0, 100, numPartitions=1).selectExpr(
        "int(id) AS threshold_pct"
    )
    desc_window = Window.orderBy(F.desc("threshold_pct"))
    threshold_counts = thresholds.join(counts, "threshold_pct", "left").select(
        "threshold_pct",
        null_to_zero(F.sum("hits").over(desc_window)).alias("tp"),
        null_to_zero(F.sum("misses").over(desc_window)).alias("fp"),
        null_to_zero(
            F.sum("hits").over(desc_window.rowsBetween(1, Window.unboundedFollowing))
        ).alias("fn"),
    )
    f1_rank = F.row_number().over(Window.orderBy(F.desc("f1"), "threshold_pct"))
    return with_rates(threshold_counts.filter("threshold_pct > 0")).withColumn(
        "is_best", f1_rank == 1
    )


def calibration(
    scored: DataFrame, positive_weight: float, num_bands: int = 10
) -> DataFrame:
    """Compare the observed and predicted alert rates per split and equal-width, zero-based probability ``band``.

    Training with a class weight multiplies the odds by that weight. ``mean_unweighted`` corrects for this, so it
    should be close to ``alert_share``. Empty bands are omitted, and a probability of 1 falls in the last band.
    """
    probability = F.col("probability")
    band = F.least(F.floor(probability * num_bands), F.lit(num_bands - 1)).cast("int")
    return scored.groupBy("split", band.alias("band")).agg(
        F.count("*").alias("accounts"),
        F.count_if(F.col("label") == 1).alias("alerted"),
        F.avg("label").alias("alert_share"),
        F.avg(probability).alias("mean_probability"),
        F.avg(
            F.try_divide(probability, probability + positive_weight * (1 - probability))
        ).alias("mean_unweighted"),
    )
