"""Feature importance by ablation: rescore the whole graph with one feature zeroed at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.vectors import row_batches
from riskweave.network.inference import (
    build_input_blocks,
    divide_by_degree,
    relu,
    with_neighbor_inputs,
)
from riskweave.network.model import RiskModel
from riskweave.operators.blocks import Block
from riskweave.operators.labels import VALIDATION
from riskweave.operators.metrics import evaluate
from riskweave.operators.neighborhoods import Neighborhoods, sum_neighbor_rows
from riskweave.operators.scoring import with_probability
from riskweave.sources.scratch import AppendableTable, new_scratch_path

# Sentinel feature position for the baseline, in which no feature is ablated.
_BASELINE = -1

# Single-feature ablations per pass, and the number of variants whose hidden vectors a block holds at once.
_FEATURES_PER_PASS = 47
_VARIANTS_IN_MEMORY = 3


def feature_importance(
    nodes: DataFrame, links: DataFrame, model: RiskModel, positive_weight: float
) -> DataFrame:
    """Measure, per ``feature_pos``, the effect of setting that feature to 0 (its mean) for every account.

    ``loss_increase`` and ``auc_drop`` are measured on the validation split of the labelled nodes. ``flags_lost``
    and ``flags_gained`` count the accounts across all splits whose predicted class changes.
    """
    nodes = nodes.select("acct", "features", "label", "split")
    blocks = with_neighbor_inputs(build_input_blocks(nodes, links, model.input_width))
    margins = AppendableTable(new_scratch_path(nodes.sparkSession, "ablations"))
    for start in range(0, model.input_width, _FEATURES_PER_PASS):
        variants = [
            _BASELINE,
            *range(start, min(start + _FEATURES_PER_PASS, model.input_width)),
        ]
        margins.add(
            _compute_variant_margins(blocks, model, variants)
            .drop("acct")
            .withColumn("first", F.lit(start))
        )

    scored = _score_variants(margins.read())
    metrics = evaluate(
        scored.filter(F.col("split") == VALIDATION), ["feature_pos"], positive_weight
    )
    baseline = (
        metrics.filter(F.col("feature_pos") == _BASELINE)
        .select(F.struct("loss", "auc"))
        .scalar()
    )
    flag_changes = (
        scored.filter(F.col("feature_pos") != _BASELINE)
        .groupBy("feature_pos")
        .agg(
            F.expr("count_if(predicted < flagged) AS flags_lost"),
            F.expr("count_if(predicted > flagged) AS flags_gained"),
        )
    )
    return flag_changes.join(metrics, "feature_pos", "left").select(
        "feature_pos",
        (F.col("loss") - baseline["loss"]).alias("loss_increase"),
        (baseline["auc"] - F.col("auc")).alias("auc_drop"),
        "flags_lost",
        "flags_gained",
    )


def _score_variants(margins: DataFrame) -> DataFrame:
    """Return a score per account and ``feature_pos``. Every pass starts with the baseline; keep only the first."""
    flagged_expr = "int(nanvl(margins[0], 0d) > 0) AS flagged"
    exploded = margins.selectExpr(
        "label",
        "split",
        "first",
        flagged_expr,
        "posexplode(margins) AS (variant, logit_1)",
    )
    position_expr = f"if(variant = 0, {_BASELINE}, first + variant - 1) AS feature_pos"
    return with_probability(
        exploded.filter("variant > 0 OR first = 0").selectExpr(
            "*", position_expr, "0d AS logit_0"
        )
    )


def _compute_variant_margins(
    blocks: Neighborhoods, model: RiskModel, variants: Sequence[int]
) -> DataFrame:
    """Compute each account's log-odds per variant as ``margins``. Non-hub links carry one scalar per variant."""
    (conv1, conv2, conv3), width = model.scoring_layers(), model.input_width
    weights = conv1.stacked_with_bias
    margin_layer = conv3.margin

    def iter_ablated_hidden(
        inputs: np.ndarray, positions: Sequence[int]
    ) -> Iterator[np.ndarray]:
        baseline_output = inputs @ weights
        for position in positions:
            ablated_cols = [] if position == _BASELINE else [position, width + position]
            contribution = inputs[:, ablated_cols] @ weights[ablated_cols]
            yield relu(np.subtract(baseline_output, contribution, out=contribution))

    def append_bias_column(block: Block) -> np.ndarray:
        return np.column_stack([block.inputs, np.ones(len(block.inputs))])

    def sum_neighbor_hidden(block: Block, variant_slice: slice) -> list[np.ndarray]:
        def compute_replica_hidden(replica_rows: np.ndarray) -> np.ndarray:
            return np.hstack(
                list(
                    iter_ablated_hidden(
                        block.neighbor_inputs[replica_rows], variants[variant_slice]
                    )
                )
            )

        hub_slots = np.hstack(np.hsplit(block.hub_slots, len(variants))[variant_slice])
        return np.hsplit(
            sum_neighbor_rows(block, hub_slots, compute_replica_hidden),
            len(variants[variant_slice]),
        )

    def build_margin_messages(block: Block) -> np.ndarray:
        inputs = append_bias_column(block)
        block.margins, messages = np.empty((2, len(inputs), len(variants)))
        for start in range(0, len(variants), _VARIANTS_IN_MEMORY):
            variant_slice = slice(start, start + _VARIANTS_IN_MEMORY)
            sums = sum_neighbor_hidden(block, variant_slice)
            for rows in row_batches(len(inputs)):
                for column, (hidden1, neighbor_sum) in enumerate(
                    zip(
                        iter_ablated_hidden(inputs[rows], variants[variant_slice]), sums
                    ),
                    start,
                ):
                    hidden2 = relu(
                        hidden1 @ conv2.own
                        + divide_by_degree(block, neighbor_sum[rows], rows)
                        @ conv2.neigh
                        + conv2.bias
                    )
                    block.margins[rows, column], messages[rows, column] = (
                        hidden2 @ margin_layer.own[:, 0],
                        hidden2 @ margin_layer.neigh[:, 0],
                    )
        return messages

    def finalize_margins(block: Block) -> dict[str, np.ndarray]:
        return {
            "margins": block.margins
            + divide_by_degree(block, block.received)
            + margin_layer.bias
        }

    with_hub_sums = blocks.send(
        summed=lambda block: iter_ablated_hidden(append_bias_column(block), variants)
    )
    return with_hub_sums.exchange(
        build_margin_messages, ["margins", "degree"], onto=blocks.bare
    ).rows(finalize_margins, "margins array<double>")
