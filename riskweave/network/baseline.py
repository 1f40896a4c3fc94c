"""A baseline classifier that uses only an account's own features, to measure the lift from the graph."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.labels import TRAIN, positive_weight
from riskweave.operators.scoring import classify
from riskweave.sources.scratch import materialize


def score_with_baseline(
    nodes: DataFrame, regularization: float = 1e-3, max_iterations: int = 100
) -> DataFrame:
    """Fit a class-weighted logistic regression on the training split and score all nodes.

    The result replaces ``features`` with ``probability`` and ``predicted``. Features are first
    asinh-transformed to compress long tails, which would otherwise dominate a linear model.
    """
    nodes = materialize(
        nodes.withColumn(
            "features", F.transform("features", lambda value: F.asinh(value))
        )
    )
    is_train = F.col("split") == TRAIN
    class_counts = (
        nodes.filter(is_train)
        .selectExpr("count_if(label = 0)", "count_if(label = 1)")
        .first()
    )
    weight = F.when(F.col("label") == 1, positive_weight(*class_counts)).otherwise(1.0)
    examples = nodes.withColumns(
        {"features": array_to_vector("features"), "weight": weight}
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=regularization, maxIter=max_iterations
    )
    scored = estimator.fit(examples.filter(is_train)).transform(examples)
    passthrough_cols = [name for name in nodes.columns if name != "features"]
    probability = vector_to_array("probability")[1].alias("probability")
    return scored.select(*passthrough_cols, probability).withColumn(
        "predicted", classify()
    )
