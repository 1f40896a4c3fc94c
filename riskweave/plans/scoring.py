"""Queries that run the saved model, or individual layers of it, on the account graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.network.activation import Dropout, apply_relu_dropout
from riskweave.network.importance import feature_importance
from riskweave.network.inference import (
    apply_layer,
    embed,
    neighbor_means,
    normalize_first_layer,
    score,
)
from riskweave.network.investigation import explain_scores, rank_unalerted_accounts
from riskweave.operators.channels import compare_channels
from riskweave.operators.features import flagged_pair_totals, standardized_features
from riskweave.operators.graph import links
from riskweave.operators.key_filter import KeyBloomFilter
from riskweave.operators.labels import (
    SEED,
    VALIDATION,
    positive_weight,
    training_counts,
    with_alerted,
    with_label,
    with_split,
)
from riskweave.operators.metrics import (
    calibration,
    evaluate,
    log_loss,
    sweep_thresholds,
)
from riskweave.operators.profiles import aggregate_pairs
from riskweave.operators.ring_history import WINDOW_MONTHS, build_ring_history
from riskweave.operators.rings import find_rings
from riskweave.operators.scoring import classify, count_labels, label_targets
from riskweave.operators.transfers import PAIR_KEY
from riskweave.sources.scratch import materialize, new_scratch_path, write_scratch
from riskweave.sources.store import Store
from riskweave.sources.tables import Tables

logger = logging.getLogger(__name__)

_CHANNELS_IN_WARNING = 50


def neighbor_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean feature vector of each account's counterparties."""
    tables = Tables(spark, folder)
    return neighbor_means(tables.saved_features, tables.links)


def graph_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the saved model's first graph convolution, combining each account's features with its neighbor mean."""
    tables = Tables(spark, folder)
    return apply_layer(tables.saved_features, tables.links, tables.model.layer(1))


def batch_norm_training(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the first batch norm layer's training-mode statistics and write the normalized vectors to ``output``."""
    tables = Tables(spark, folder)
    normalized, statistics = normalize_first_layer(
        tables.saved_features, tables.links, tables.model
    )
    _save_table(normalized, "normalized", output)
    return statistics


def relu_dropout(spark: SparkSession, folder: str, epoch: int = 1) -> DataFrame:
    """Apply ReLU to the saved feature vectors, without dropout for scoring and with dropout for training."""
    return Tables(spark, folder).saved_features.select(
        "acct",
        apply_relu_dropout("features").alias("scoring_values"),
        apply_relu_dropout("features", Dropout(seed=SEED, epoch=epoch)).alias(
            "training_values"
        ),
    )


def graph_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved model's logits, probability and predicted class for each account with saved features."""
    return _score_accounts(Tables(spark, folder))


def account_embeddings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each account's final hidden-layer embedding to ``output`` for downstream models and search."""
    tables = Tables(spark, folder)
    return _save_table(
        embed(tables.saved_features, tables.links, tables.model), "embeddings", output
    )


def score_fresh_transfers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the features from current transfers, score them with the saved model, and store the scores."""
    tables = Tables(spark, folder)
    names = tables.scaler.names
    if tables.model.input_width != len(names):
        raise ValueError(
            f"the model takes {tables.model.input_width} features, but the saved list has {len(names)}"
        )
    unseen = materialize(
        compare_channels(tables.transfers, tables.saved_scaler).filter("status = 'new'")
    )
    if top_channels := [
        row.channel
        for row in unseen.orderBy(F.desc("txns"), "channel").take(_CHANNELS_IN_WARNING)
    ]:
        logger.warning(
            "the saved feature list lacks %d channels, the busiest being %s",
            unseen.count(),
            top_channels,
        )
    pairs = flagged_pair_totals(tables.transfers, tables.registrations)
    nodes = materialize(
        standardized_features(
            tables.transfers, tables.registrations, tables.scaler, pairs
        )
    )
    scores = score(nodes, links(pairs), tables.model).select(
        "acct", "probability", classify().alias("label")
    )
    return _save_table(scores, "scores", output)


def predicted_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count target rows per predicted label, as a sanity check on a submission."""
    tables = Tables(spark, folder)
    return count_labels(label_targets(tables.targets, _score_accounts(tables)))


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved model's AUC, precision, recall and F1 on each split."""
    return evaluate(_build_labelled_scores(Tables(spark, folder))).drop("loss")


def weighted_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved model's class-weighted cross-entropy on each split."""
    tables = Tables(spark, folder)
    weight = positive_weight(
        *training_counts(with_label(tables.saved_features, tables.alerts))
    )
    return log_loss(_build_labelled_scores(tables), weight)


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved model's scores with the observed alert rate, per split and probability bin of width 0.1."""
    tables = Tables(spark, folder)
    weight = positive_weight(
        *training_counts(with_label(tables.saved_features, tables.alerts))
    )
    return calibration(_build_labelled_scores(tables), weight)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved model's validation F1 at each threshold from 1% to 99% and flag the best threshold."""
    return sweep_thresholds(
        _build_labelled_scores(Tables(spark, folder)).filter(f"split = '{VALIDATION}'")
    )


def review_queue(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """Return the highest-risk accounts that have no alert yet."""
    tables = Tables(spark, folder)
    return rank_unalerted_accounts(
        tables.saved_features, tables.links, tables.model, tables.alerts, size
    )


def explain_flagged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each flagged account's score to its features and counterparties; see ``explain_scores``."""
    tables = Tables(spark, folder)
    return explain_scores(
        tables.saved_features, tables.links, tables.model, tables.scaler
    )


def model_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's importance to the saved model by ablation; see ``feature_importance``."""
    tables = Tables(spark, folder)
    nodes = materialize(with_split(with_label(tables.saved_features, tables.alerts)))
    deltas = feature_importance(
        nodes, tables.links, tables.model, positive_weight(*training_counts(nodes))
    )
    return (
        tables.saved_scaler.select("feature_name", "feature_pos")
        .join(deltas, "feature_pos")
        .drop("feature_pos")
    )


def suspect_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find rings of circular transfers among alerted or flagged accounts, with each member's inflows and outflows."""
    tables = Tables(spark, folder)
    suspects = _suspects(tables)
    members = find_rings(
        aggregate_pairs(
            KeyBloomFilter.of(suspects).in_any(tables.transfers, *PAIR_KEY)
        ),
        suspects,
    )
    flow_columns = ("sent_inside", "sent_outside", "received_outside")
    return with_alerted(members, tables.alerts).select(
        "acct", "ring", "ring_size", "alerted", *flow_columns
    )


def ring_history(
    spark: SparkSession, folder: str, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Track how rings of current suspects formed, grew, merged, split and dissolved across month-end snapshots."""
    tables = Tables(spark, folder)
    return build_ring_history(tables.transfers, _suspects(tables), months)


def _suspects(tables: Tables) -> DataFrame:
    """Return the distinct accounts that have an alert or are flagged by the saved model."""
    flagged = _score_accounts(tables).filter(classify() == 1).select("acct")
    return write_scratch(
        flagged.union(tables.alerts.select("acct")).dropna().distinct()
    )


def _score_accounts(tables: Tables) -> DataFrame:
    return score(tables.saved_features, tables.links, tables.model).drop("degree")


def _build_labelled_scores(tables: Tables) -> DataFrame:
    # Assign splits on the scores rather than the nodes so the ranking step does not process feature vectors.
    return with_split(materialize(with_label(_score_accounts(tables), tables.alerts)))


def _save_table(df: DataFrame, table_name: str, output: str | None) -> DataFrame:
    spark = df.sparkSession
    with Store(
        spark, output or new_scratch_path(spark, table_name)
    ).replace() as commit:
        return commit.write(table_name, df, compression="zstd")
