"""Training labels, the stratified split and class weights."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")
TRAIN, VALIDATION, TEST = SPLITS

SEED = 42
SPLIT_SHARES = (70, 15, 15)

# Four hexadecimal digits give 65,536 evenly sized buckets per label.
_BUCKET_DIGITS = 4


def with_alerted(nodes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add an ``alerted`` flag to a table of distinct accounts. Null, duplicate and unmatched alerts are ignored."""
    alerted_accounts = (
        alerts.select("acct").distinct().withColumn("alerted", F.lit(True))
    )
    return nodes.join(alerted_accounts, "acct", "left").withColumn(
        "alerted", F.col("alerted").isNotNull()
    )


def with_label(nodes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``label``: 1 for an alerted account, otherwise 0."""
    return (
        with_alerted(nodes, alerts)
        .withColumn("label", F.col("alerted").cast("int"))
        .drop("alerted")
    )


def with_split(
    labelled: DataFrame,
    split_ratios: tuple[int, int, int] = SPLIT_SHARES,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, assigning accounts to ``SPLITS`` in exactly the given ratios, stratified by label.

    Accounts are ordered by the MD5 of ``<seed>:<acct>``, so the hold-out is deterministic across jobs.
    Sizes are rounded down, and the test set takes the remainder. Accounts are ranked within hash buckets,
    and the ranks are offset using a table of bucket sizes that has at most 131,072 rows.
    """
    hashed = labelled.withColumn(
        "_digest", F.md5(F.concat(F.lit(f"{seed}:"), "acct"))
    ).withColumn("_bucket", F.substring("_digest", 1, _BUCKET_DIGITS))
    label_window = Window.partitionBy("label")
    bucket_offsets = (
        hashed.groupBy("label", "_bucket")
        .count()
        .select(
            "label",
            "_bucket",
            (
                F.sum("count").over(label_window.orderBy("_bucket")) - F.col("count")
            ).alias("_before"),
            F.sum("count").over(label_window).alias("_size"),
        )
    )
    train_ratio, validation_ratio, test_ratio = split_ratios
    train_size = f"(_size * {train_ratio} DIV {sum(split_ratios)})"
    validation_size = f"((_size - {train_size}) * {validation_ratio} DIV {max(validation_ratio + test_ratio, 1)})"
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("label", "_bucket").orderBy("_digest", "acct")
    )
    split = (
        F.when(F.expr(f"_rank <= {train_size}"), TRAIN)
        .when(F.expr(f"_rank <= {train_size} + {validation_size}"), VALIDATION)
        .otherwise(TEST)
    )
    ranked = hashed.join(F.broadcast(bucket_offsets), ["label", "_bucket"]).withColumn(
        "_rank", F.col("_before") + rank_in_bucket
    )
    return ranked.select(*labelled.columns, split.alias("split"))


def training_counts(
    labelled: DataFrame, split_ratios: tuple[int, int, int] = SPLIT_SHARES
) -> tuple[int, int]:
    """Return the number of negatives and positives that ``with_split`` assigns to training, without ranking them."""
    class_counts = labelled.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    num_negatives, num_positives = (
        count * split_ratios[0] // sum(split_ratios) for count in class_counts
    )
    return num_negatives, num_positives


def positive_weight(num_negatives: int, num_positives: int) -> float:
    """Return the loss weight for alerted accounts. The square root dampens the class imbalance correction."""
    if num_positives == 0:
        raise ValueError(
            "the training split holds no alerted account, so there is nothing to learn from"
        )
    return math.sqrt(num_negatives / num_positives)
