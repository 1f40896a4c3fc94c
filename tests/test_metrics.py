"""Test dataset splits, thresholds and evaluation metrics on small sets of synthetic scores."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.operators.labels import positive_weight, with_split
from riskweave.operators.metrics import (
    calibration,
    classification_metrics,
    evaluate,
    log_loss,
    roc_auc,
    sweep_thresholds,
)
from riskweave.operators.scoring import label_targets, with_probability
from riskweave.session import create_small_dataframe
from tests.support.brute_force import pairwise_auc
from tests.support.compare import collect_as_dict
from tests.support.datasets import make_dataframe


def make_scored_df(spark, margins, labels):
    rows = [
        {"logit_1": margin, "label": label} for margin, label in zip(margins, labels)
    ]
    df = create_small_dataframe(spark, rows, "logit_1 double, label int")
    return with_probability(df.selectExpr("*", "0d AS logit_0", "'all' AS split"))


def test_metrics_with_tied_scores_at_threshold(spark):
    margins = [math.log(p / (1 - p)) for p in (0.9, 0.8, 0.5, 0.5, 0.2, 0.1)]
    result = evaluate(
        make_scored_df(spark, margins, [1, 0, 1, 0, 0, 0]), positive_weight=2.0
    ).first()
    assert (result.auc, result.precision, result.recall, result.f1) == (
        0.8125,
        0.5,
        0.5,
        0.5,
    )
    assert result.loss == pytest.approx(0.528513, abs=1e-6)


def test_confusion_counts_and_rates(spark):
    result = classification_metrics(
        make_scored_df(spark, [1.0, 1.0, 1.0, -1.0, -1.0], [1, 0, 0, 1, 0]), ["split"]
    ).first()
    assert result == ("all", 1, 2, 1, 1, 1 / 3, 0.5, 0.4)


def test_single_class_has_null_auc_and_zero_rates(spark):
    result = evaluate(make_scored_df(spark, [-1.0, -2.0], [0, 0])).first()
    assert (result.auc, result.precision, result.recall, result.f1) == (None, 0, 0, 0)


def test_extreme_logits_give_finite_losses_and_probabilities(spark):
    scores_df = make_scored_df(spark, [5000.0, -5000.0], [0, 0])
    assert log_loss(scores_df, 1.0).first().loss == 2500
    assert [row.probability for row in scores_df.collect()] == [1, 0]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    examples=st.lists(
        st.tuples(st.floats(allow_nan=False), st.integers(0, 1)),
        min_size=60,
        max_size=60,
    )
)
def test_auc_is_exact_for_arbitrary_and_adjacent_doubles(spark, examples):
    examples = examples + [
        (math.nextafter(score, 1), 1 - label) for score, label in examples[::2]
    ]
    scores_df = create_small_dataframe(
        spark,
        [dict(zip(("score", "label"), pair)) for pair in examples],
        "score double, label int",
    )
    assert roc_auc(scores_df, "score", []).first().auc == pytest.approx(
        pairwise_auc(*zip(*examples)), abs=1e-12
    )


def test_probability_equal_to_threshold_is_not_flagged(spark):
    scores_df = spark.range(101).selectExpr("id / 100 AS probability", "1 AS label")
    assert collect_as_dict(sweep_thresholds(scores_df), "threshold_pct", "tp") == {
        pct: 100 - pct for pct in range(1, 100)
    }


def test_label_targets_preserves_duplicates_and_defaults_to_zero(spark):
    scores_df = spark.createDataFrame(
        [("A", 0.5), ("C", 0.9), ("N", math.nan)], ["acct", "probability"]
    )
    labeled_df = label_targets(
        make_dataframe(spark, "targets", enumerate(["C", "A", "Q", "C", None, "N"])),
        scores_df,
    )
    assert [row.label for row in sorted(labeled_df.collect())] == [1, 0, 0, 1, 0, 0]


def test_splits_have_exact_sizes_and_are_independent_of_partitioning(spark):
    nodes = spark.range(100).selectExpr("string(id) AS acct", "int(id < 20) AS label")
    rows = sorted(with_split(nodes).collect())
    sizes = Counter((row.label, row.split) for row in rows)
    assert [sizes[0, split] for split in ("train", "validation", "test")] == [
        56,
        12,
        12,
    ]
    assert [sizes[1, split] for split in ("train", "validation", "test")] == [14, 3, 3]
    assert sorted(with_split(nodes.repartition(3)).collect()) == rows
    assert sorted(with_split(nodes, seed=1).collect()) != rows


def test_class_weight():
    assert positive_weight(90, 10) == 3
    with pytest.raises(ValueError, match="no alerted account"):
        positive_weight(90, 0)


def test_calibration_corrects_odds_for_class_weight(spark):
    bins_df = calibration(
        make_scored_df(
            spark, [-1000.0, 0.0, 0.0, 0.0, 0.0, 1000.0], [0, 1, 0, 0, 0, 1]
        ),
        positive_weight=3,
    )
    assert sorted(bins_df.collect()) == [
        ("all", 0, 1, 0, 0.0, 0.0, 0.0),
        ("all", 5, 4, 1, 0.25, 0.5, 0.25),
        ("all", 9, 1, 1, 1.0, 1.0, 1.0),
    ]
