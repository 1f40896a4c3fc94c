"""Model outputs for investigators: a ranked review queue and score explanations for flagged accounts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.network.inference import (
    forward,
    build_input_blocks,
    apply_last_layer,
    divide_by_degree,
    relu,
    to_score_rows,
    apply_second_layer,
)
from riskweave.network.model import MARGIN, RiskModel
from riskweave.operators.blocks import Block
from riskweave.operators.graph import symmetrize_edges, join_endpoints
from riskweave.operators.labels import with_label
from riskweave.operators.scaling import Scaler
from riskweave.operators.scoring import THRESHOLD, with_probability
from riskweave.sources.scratch import materialize, write_scratch

# Upper bound on the rounding difference between probabilities computed by NumPy and by Spark.
_ROUNDING_TOLERANCE = 1e-12


def rank_unalerted_accounts(
    nodes: DataFrame, links: DataFrame, model: RiskModel, alerts: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` highest-risk accounts without an alert, with their alerted neighbour counts.

    Accounts are ranked by logit margin, which still separates them when probabilities saturate at 1.
    """

    def set_alerted_neighbors(block: Block) -> None:
        block.alerted_neighbors = block.received[:, 0]

    blocks = forward(
        build_input_blocks(with_label(nodes, alerts), links, model.input_width),
        model.scoring_layers(),
    )
    blocks = blocks.exchange(
        lambda block: block.accounts["label"].to_numpy().astype(np.int64)[:, None]
    )
    sort_keys = [F.expr("logit_1 - logit_0").desc(), "acct"]
    top_accounts = (
        to_score_rows(blocks.then(set_alerted_neighbors), "alerted_neighbors")
        .filter("label = 0")
        .orderBy(*sort_keys)
        .limit(limit)
    )
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    return top_accounts.select(
        "acct", rank.alias("queue_rank"), "probability", "degree", "alerted_neighbors"
    )


def explain_scores(
    nodes: DataFrame,
    links: DataFrame,
    model: RiskModel,
    scaler: Scaler,
    top_n: int = 5,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Decompose the log-odds of every flagged account into additive ``contribution`` rows.

    For a fixed activation pattern the network is linear, so the attribution is exact: an account's
    rows sum to its log-odds. ``kind`` identifies the type of row:

    * ``feature``: one of the account's ``top_n`` features by contribution, with its unscaled ``value``;
    * ``counterparty``: one of the ``top_n`` neighbours, including everything propagated through it;
    * ``other features`` and ``other counterparties``: the sum of the remaining contributions of each kind;
    * ``baseline``: the contribution of the model's biases.
    """
    if len(scaler.names) != model.input_width:
        raise ValueError(
            f"the model takes {model.input_width} features, but {len(scaler.names)} are named"
        )
    links = materialize(links)
    is_flagged = F.col("probability") > threshold
    flagged_only_cols = {
        name: F.when(is_flagged, F.col(name)) for name in ("own", "sensitivity")
    }
    terms = write_scratch(
        _compute_attribution_terms(nodes, links, model, threshold).withColumns(
            flagged_only_cols
        )
    )
    flagged_accounts = terms.filter(is_flagged)

    features = (
        flagged_accounts.selectExpr(
            "acct",
            "probability",
            "signal",
            "posexplode(own) AS (feature_pos, contribution)",
        )
        .selectExpr(
            "acct",
            "probability",
            "feature_pos",
            "contribution",
            "signal[feature_pos] AS standardized",
        )
        .join(F.broadcast(scaler.to_table(nodes.sparkSession)), "feature_pos")
        .selectExpr(
            "*",
            "feature_name AS name",
            "standardized * scale_value + mean_value AS value",
        )
    )

    sensitivities = flagged_accounts.selectExpr(
        "acct AS src", "probability", "sensitivity"
    )
    joined_edges = join_endpoints(
        symmetrize_edges(links),
        sensitivities,
        terms.selectExpr("acct AS dst", "signal"),
        "inner",
    )
    dot_product = "aggregate(zip_with(sensitivity, signal, (a, b) -> a * b), 0d, (sum, term) -> sum + term)"
    contribution_exprs = (
        "dst AS name",
        "double(NULL) AS value",
        f"{dot_product} AS contribution",
    )
    counterparties = materialize(
        joined_edges.selectExpr("src AS acct", "probability", *contribution_exprs)
    )

    baselines = flagged_accounts.selectExpr(
        "acct", "probability", "'baseline' AS kind", "baseline AS contribution"
    )
    return (
        _top_n_with_remainder(features, top_n, "feature", "other features")
        .unionByName(
            _top_n_with_remainder(
                counterparties, top_n, "counterparty", "other counterparties"
            )
        )
        .unionByName(baselines, allowMissingColumns=True)
    )


def _compute_attribution_terms(
    nodes: DataFrame, links: DataFrame, model: RiskModel, threshold: float
) -> DataFrame:
    """Score all nodes and return the log-odds terms of the flagged nodes and their neighbours.

    A neighbour's contribution is the dot product of its ``signal`` (the values it feeds into the three
    layers) and the account's ``sensitivity`` (the gradient of the log-odds with respect to that signal).
    """
    conv1, conv2, conv3 = model.scoring_layers()

    def record_activations(block: Block) -> None:
        hidden = relu(block.output)
        block.active, block.vote = np.packbits(hidden > 0, axis=1), hidden @ (
            conv3.neigh @ MARGIN
        )

    def compute_flags(block: Block) -> np.ndarray:
        probability = np.nan_to_num(np.exp(-np.logaddexp(0, -block.output @ MARGIN)))
        return (probability > threshold - _ROUNDING_TOLERANCE).astype(np.int64)[:, None]

    def keep_flagged_and_neighbors(block: Block) -> None:
        mask = (compute_flags(block) + block.received)[:, 0] > 0
        block.accounts = block.accounts.filter(mask)
        for name in ("inputs", "degree", "output", "active", "vote"):
            setattr(block, name, getattr(block, name)[mask])

    def compute_terms(block: Block) -> dict[str, np.ndarray]:
        features = np.hsplit(block.inputs, 2)[1]
        hidden = relu(conv1.apply(block.inputs))
        grad_conv2 = np.unpackbits(block.active, axis=1, count=len(conv3.own)) * (
            conv3.own @ MARGIN
        )
        grad_conv1 = (hidden > 0) * (grad_conv2 @ conv2.own.T)
        grad_signal = np.column_stack(
            [
                grad_conv1 @ conv1.neigh.T,
                grad_conv2 @ conv2.neigh.T,
                np.ones(len(hidden)),
            ]
        )
        return {
            "logit_0": block.output[:, 0],
            "logit_1": block.output[:, 1],
            "baseline": grad_conv1 @ conv1.bias
            + grad_conv2 @ conv2.bias
            + conv3.bias @ MARGIN,
            "own": features * (grad_conv1 @ conv1.own.T),
            "signal": np.column_stack([features, hidden, block.vote]),
            "sensitivity": divide_by_degree(block, grad_signal),
        }

    blocks = build_input_blocks(
        nodes.select("acct", "features"), links, model.input_width
    )
    hidden_blocks = apply_second_layer(blocks, [conv1, conv2]).then(record_activations)
    scored_blocks = apply_last_layer(hidden_blocks, conv3, ["active", "vote"])
    blocks = scored_blocks.exchange(
        compute_flags, ["output", "active", "vote"], onto=blocks
    ).then(keep_flagged_and_neighbors)
    vector_fields = ", ".join(
        f"{name} array<double>" for name in ("own", "signal", "sensitivity")
    )
    return with_probability(
        blocks.rows(
            compute_terms,
            f"logit_0 double, logit_1 double, baseline double, {vector_fields}",
        )
    )


def _top_n_with_remainder(
    contributions: DataFrame, top_n: int, kind: str, remainder_kind: str
) -> DataFrame:
    # Spark applies the rank limit within each task first, so a hub's rows are not all shuffled to one task.
    rank = F.row_number().over(
        Window.partitionBy("acct").orderBy(F.desc("contribution"), "name")
    )
    ranked = contributions.withColumn("rank", rank).filter(f"rank <= {top_n}")
    top_rows = ranked.selectExpr(
        "acct",
        "probability",
        f"'{kind}' AS kind",
        "rank",
        "name",
        "value",
        "contribution",
    )
    remainder = (
        contributions.selectExpr("acct", "probability", "contribution", "1 AS causes")
        .union(top_rows.selectExpr("acct", "probability", "-contribution", "-1"))
        .groupBy("acct", "probability")
        .agg(
            F.sum("contribution").alias("contribution"), F.sum("causes").alias("causes")
        )
        .filter("causes > 0")
        .selectExpr(
            "acct", "probability", f"'{remainder_kind}' AS kind", "contribution"
        )
    )
    return top_rows.unionByName(remainder, allowMissingColumns=True)
