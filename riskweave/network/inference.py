"""The network's full-graph forward pass, with its stages exposed as standalone operators.

``nodes`` is a table of distinct ``acct`` with their ``features``; any other scalar columns pass through
to the result. ``links`` comes from ``riskweave.operators.graph.links``. No neighbour sampling is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.functions.vectors import row_batches
from riskweave.network.activation import NO_DROPOUT, Dropout
from riskweave.network.model import HIDDEN_WIDTH, GraphConvLayer, BatchNorm, RiskModel
from riskweave.operators.blocks import Block
from riskweave.operators.neighborhoods import (
    Neighborhoods,
    partition_into_neighborhoods,
    build_hub_edge_matrix,
    sum_neighbor_rows,
)
from riskweave.operators.scoring import with_probability
from riskweave.operators.summaries import (
    ColumnStats,
    compute_column_stats,
    merge_column_stats,
)
from riskweave.sources.scratch import materialize_and_count


def neighbor_means(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and the ``mean_features`` of its neighbours (zeros for isolated nodes)."""
    return build_input_blocks(nodes, links).rows(
        lambda block: {
            "degree": block.degree,
            "mean_features": np.hsplit(block.inputs, 2)[0],
        },
        "degree bigint, mean_features array<double>",
    )


def apply_layer(nodes: DataFrame, links: DataFrame, layer: GraphConvLayer) -> DataFrame:
    """Apply one graph convolution and return each node's ``layer_output``."""
    return build_input_blocks(nodes, links, len(layer.own)).rows(
        lambda block: {"layer_output": layer.apply(block.inputs)},
        "layer_output array<double>",
    )


def normalize_first_layer(
    nodes: DataFrame, links: DataFrame, model: RiskModel
) -> tuple[DataFrame, DataFrame]:
    """Batch-normalise the first layer's outputs over all nodes, as in training.

    Returns each node's normalised ``features``, and a per-``unit`` table of batch statistics, updated
    running statistics and the range of the normalised values.
    """
    layer = model.layer(1)
    blocks = build_input_blocks(nodes, links, model.input_width).then(_drop_messages)
    output_stats = blocks.summary(
        lambda block: describe_outputs(block.inputs, layer), merge_column_stats
    )
    (count, mean, sum_sq_dev), *min_max = output_stats or compute_column_stats(
        np.empty((0, 1))
    )
    batch_norm = model.norm(1)._replace(mean=mean, var=sum_sq_dev / max(count, 1))
    running_stats = model.running_statistics(1, batch_norm, count)

    normalized = blocks.rows(
        lambda block: {"features": normalized_outputs(block.inputs, layer, batch_norm)},
        "features array<double>",
    )
    unit_stats = {
        "unit": np.arange(len(mean), dtype=np.int32),
        "batch_mean": batch_norm.mean,
        "batch_var": batch_norm.var,
        "running_mean": running_stats["bn1.mean"],
        "running_var": running_stats["bn1.var"],
        "min_output": batch_norm.apply(np.array(min_max)).min(axis=0),
        "max_output": batch_norm.apply(np.array(min_max)).max(axis=0),
    }
    return normalized, nodes.sparkSession.createDataFrame(pa.table(unit_stats))


def describe_outputs(inputs: np.ndarray, layer: GraphConvLayer) -> ColumnStats:
    """Compute column statistics of a layer's outputs, in row batches to limit memory use."""
    return reduce(
        merge_column_stats,
        (
            compute_column_stats(layer.apply(inputs[rows]))
            for rows in row_batches(len(inputs))
        ),
    )


def normalized_outputs(
    inputs: np.ndarray, layer: GraphConvLayer, norm: BatchNorm
) -> np.ndarray:
    """Apply a layer and normalise its outputs in place."""
    outputs = layer.apply(inputs)
    for rows in row_batches(len(outputs)):
        outputs[rows] = norm.apply(outputs[rows])
    return outputs


def embed(nodes: DataFrame, links: DataFrame, model: RiskModel) -> DataFrame:
    """Return each node's ``embedding``, the input to the last layer."""
    return apply_second_layer(
        build_input_blocks(nodes, links, model.input_width), model.scoring_layers()
    ).rows(lambda block: {"embedding": relu(block.output)}, "embedding array<double>")


def score(nodes: DataFrame, links: DataFrame, model: RiskModel) -> DataFrame:
    """Return each node's ``degree``, two logits, ``probability`` and ``predicted`` class."""
    return to_score_rows(
        forward(
            build_input_blocks(nodes, links, model.input_width), model.scoring_layers()
        )
    )


def build_input_blocks(
    nodes: DataFrame, links: DataFrame, width: int | None = None
) -> Neighborhoods:
    """Build blocks with each account's ``degree`` and ``inputs``: its neighbour mean followed by its own features."""
    node_count, min_width, max_width = nodes.selectExpr(
        "count(*)", "min(size(features))", "max(size(features))"
    ).first()
    if min_width != max_width:
        raise ValueError(
            f"the stored vectors differ in length, from {min_width} to {max_width}"
        )
    if node_count and width not in (None, max_width):
        raise ValueError(
            f"the model takes {width} features, but the stored vectors have {max_width}"
        )
    width = width or max_width or 0
    links, link_count = materialize_and_count(links)
    # Each link replicates two input vectors, each twice the feature width.
    blocks = partition_into_neighborhoods(
        nodes, links, node_count + link_count, 8 * max(4 * width, HIDDEN_WIDTH), width
    )
    return blocks.exchange(_build_feature_messages).then(_set_inputs)


def _build_feature_messages(block: Block) -> np.ndarray:
    return np.column_stack([block.features, np.ones(len(block.features))])


def _set_inputs(block: Block) -> None:
    block.degree = block.received[:, -1].astype(np.int64)
    block.inputs = np.hstack(
        [divide_by_degree(block, block.received[:, :-1]), block.features]
    )
    del block.features


def _drop_messages(block: Block) -> None:
    del block.copies, block.hub_slots, block.received


def with_neighbor_inputs(
    blocks: Neighborhoods, summed: Callable[[Block], Iterable[np.ndarray]] | None = None
) -> Neighborhoods:
    """Add replicated ``neighbor_inputs`` to the input blocks, and send ``summed`` in the same shuffle.

    Each replica ends in a 1 for the bias term. An unknown account's replica is all zeros, and so is its output.
    """

    def save_neighbor_features(block: Block) -> None:
        block.neighbor_features = block.copies

    def set_neighbor_inputs(block: Block) -> None:
        # Shuffle sums instead of means, as they have fewer digits and compress better.
        sums = vars(block).pop("copies")
        sums[:, :-1] /= np.maximum(sums[:, -1:], 1)
        block.neighbor_inputs = np.hstack(
            [sums[:, :-1], vars(block).pop("neighbor_features")]
        )

    return (
        blocks.then(save_neighbor_features)
        .send(lambda block: block.received, summed)
        .then(set_neighbor_inputs)
    )


@dataclass(frozen=True)
class LowerLayers:
    """The per-block forward pass from the inputs to the second layer's output.

    A block also applies the first layer to its neighbour replicas, so hidden vectors are shuffled only for hub links.
    Dropout requires the ``keys`` of the block's accounts and the ``neighbor_keys`` of its replicas.
    """

    first: GraphConvLayer
    second: GraphConvLayer
    dropout: Dropout = NO_DROPOUT

    def hidden(self, block: Block) -> np.ndarray:
        """Compute the first-layer hidden vector of each of the block's own accounts."""
        hidden = np.empty(
            (len(block.inputs), len(self.first.bias)), self.first.bias.dtype
        )
        compute_hidden = self.own(block)
        for rows in row_batches(len(hidden)):
            hidden[rows] = compute_hidden(rows)
        return hidden

    def hidden_for_hubs(self, block: Block) -> list[np.ndarray]:
        """Compute only the hidden vectors sent over hub links; used as the ``summed`` callback."""
        return [build_hub_edge_matrix(block, self.own(block))]

    def own(self, block: Block) -> Callable[[np.ndarray | slice], np.ndarray]:
        """Return a function that computes first-layer hidden vectors for a subset of the block's own accounts."""
        scale = self.dropout.gain
        activate = self.activation(block, "keys")
        weights = self.first.stacked * scale
        bias = self.first.bias * scale
        return lambda rows: activate(block.inputs[rows] @ weights + bias, rows)

    def activation(
        self, block: Block, keys_attr: str
    ) -> Callable[[np.ndarray, np.ndarray | slice], np.ndarray]:
        """Return an in-place ReLU and dropout function, taking values and their rows in the block's ``keys_attr``.

        The dropout scale factor is not applied: it is cheaper to fold it into the weights that produce the values.
        """
        if not self.dropout.rate:
            return lambda values, rows: relu(values)
        seeds = self.dropout.seeds(getattr(block, keys_attr), layer=1)
        return lambda values, rows: np.multiply(
            values, self.dropout.passing(values, seeds[rows]), out=values
        )

    def set_output(self, block: Block) -> None:
        """Set the second layer's ``output``. Requires ``neighbor_inputs``, and the hidden vectors in ``hub_slots``.

        Also sets ``gates``: a bit-packed mask of active hidden units for each batch from ``iter_neighbor_batches``.
        """
        weights = self.first.stacked_with_bias * self.dropout.gain
        activate = self.activation(block, "neighbor_keys")
        block.gates = []

        def compute_replica_hidden(replica_rows: np.ndarray) -> np.ndarray:
            hidden = activate(
                block.neighbor_inputs.take(replica_rows, axis=0) @ weights, replica_rows
            )
            block.gates.append(np.packbits(hidden > 0).tobytes())
            return hidden

        block.output, compute_hidden = sum_neighbor_rows(
            block, block.hub_slots, compute_replica_hidden
        ), self.own(block)
        for rows in row_batches(len(block.output)):
            output = (
                divide_by_degree(block, block.output[rows], rows) @ self.second.neigh
            )
            output += compute_hidden(rows) @ self.second.own
            np.add(output, self.second.bias, out=block.output[rows])


def apply_second_layer(
    blocks: Neighborhoods, layers: Sequence[GraphConvLayer]
) -> Neighborhoods:
    """Run the blocks from ``build_input_blocks`` through the first two layers, setting ``output``."""
    lower_layers = LowerLayers(*layers[:2])
    return with_neighbor_inputs(blocks, lower_layers.hidden_for_hubs).then(
        lower_layers.set_output
    )


def apply_last_layer(
    blocks: Neighborhoods, layer: GraphConvLayer, extra_attrs: Sequence[str] = ()
) -> Neighborhoods:
    """Turn the second layer's ``output`` into logits, on bare blocks that also keep ``degree`` and ``extra_attrs``."""

    def build_messages(block: Block) -> np.ndarray:
        hidden = relu(block.output)
        block.output = hidden @ layer.own
        return hidden @ layer.neigh

    def finalize_logits(block: Block) -> None:
        block.output = (
            block.output + divide_by_degree(block, block.received) + layer.bias
        )

    return blocks.exchange(
        build_messages, ["output", "degree", *extra_attrs], onto=blocks.bare
    ).then(finalize_logits)


def forward(blocks: Neighborhoods, layers: Sequence[GraphConvLayer]) -> Neighborhoods:
    """Apply a model's ``scoring_layers`` to the blocks from ``build_input_blocks``, leaving logits in ``output``."""
    return apply_last_layer(apply_second_layer(blocks, layers), layers[2])


def to_score_rows(blocks: Neighborhoods, *count_attrs: str) -> DataFrame:
    """Convert the result of ``forward`` to the ``score`` schema, plus any extra per-account counts."""
    count_cols = ("degree", *count_attrs)

    def build_columns(block: Block) -> dict[str, np.ndarray]:
        logits = {
            "logit_0": block.output[:, 0].astype(np.float64),
            "logit_1": block.output[:, 1].astype(np.float64),
        }
        return {name: getattr(block, name) for name in count_cols} | logits

    schema = ", ".join(
        [*(f"{name} bigint" for name in count_cols), "logit_0 double", "logit_1 double"]
    )
    return with_probability(blocks.rows(build_columns, schema))


def divide_by_degree(
    block: Block, values: np.ndarray, rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Divide the values of each account in ``rows`` by its degree, leaving isolated accounts unchanged."""
    return values / np.maximum(block.degree[rows], 1).astype(values.dtype)[:, None]


def relu(values: np.ndarray) -> np.ndarray:
    """Set negative values to zero, in place."""
    return np.maximum(values, 0, out=values)
