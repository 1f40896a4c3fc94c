"""Convert logits to probabilities, and probabilities to labels for the target accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import indicator, null_to_zero
from riskweave.operators.skew import skew_join

# An account is suspicious when its probability is strictly above this threshold.
THRESHOLD = 0.5


def with_probability(logits: DataFrame) -> DataFrame:
    """Add the softmax ``probability`` of class 1 and the ``predicted`` class. Ties resolve to class 0."""
    return logits.withColumns(
        {
            "probability": F.expr("nanvl(1 / (1 + exp(logit_0 - logit_1)), 0d)"),
            "predicted": F.expr("int(nanvl(logit_1 - logit_0, 0d) > 0)"),
        }
    )


def classify(
    probability_col: str = "probability", threshold: float = THRESHOLD
) -> Column:
    """Return 1 if the probability is strictly above the threshold and 0 otherwise, including for null and NaN."""
    return indicator(F.nanvl(probability_col, F.lit(0.0)) > threshold)


def label_targets(
    targets: DataFrame, scores: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``in_graph``, ``probability`` and ``label`` to every target row. Missing scores default to 0.0."""
    return (
        skew_join(targets, scores.select("acct", "probability"), ["acct"])
        .withColumns(
            {
                "in_graph": F.col("probability").isNotNull(),
                "probability": null_to_zero("probability"),
            }
        )
        .select(
            *targets.columns,
            "in_graph",
            "probability",
            classify(threshold=threshold).alias("label"),
        )
    )


def count_labels(labelled_targets: DataFrame) -> DataFrame:
    """Count the rows per label and rank the labels by descending frequency. Label 0 ranks first on a tie."""
    counts = labelled_targets.groupBy("label").agg(F.count("*").alias("target_rows"))
    return counts.withColumn(
        "frequency_rank",
        F.row_number().over(Window.orderBy(F.desc("target_rows"), "label")),
    )
