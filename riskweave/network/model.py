"""The parameters of the three-layer GraphSAGE classifier (Hamilton, Ying and Leskovec, 2017).

The parameter count depends only on the feature count and the hidden width, never on the size of the data.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession

from riskweave.session import create_small_dataframe

HIDDEN_WIDTH = 128
CLASSES = 2

# The weights of the two logits in the log-odds of class 1.
MARGIN = np.array([-1.0, 1.0])

# Batch normalisation: the epsilon added to the variance, and the weight of a new batch in the running statistics.
NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1

TENSOR_SCHEMA = "tensor_name string, shape array<int>, weights array<double>"

Tensors = dict[str, np.ndarray]


def tensors_to_table(
    spark: SparkSession, tensors: Mapping[str, np.ndarray]
) -> DataFrame:
    """Convert named arrays to a single-partition table with ``TENSOR_SCHEMA``, flattened in row-major order."""
    rows = [
        {"tensor_name": name, "shape": array.shape, "weights": array.ravel()}
        for name, array in tensors.items()
    ]
    return create_small_dataframe(spark, rows, TENSOR_SCHEMA).coalesce(1)


def tensors_from_table(table: DataFrame) -> Tensors:
    """Collect a table with ``TENSOR_SCHEMA`` into named float64 arrays."""
    rows = table.select("tensor_name", "shape", "weights").collect()
    return {
        name: np.array(weights, np.float64).reshape(shape)
        for name, shape, weights in rows
    }


class BatchNorm(NamedTuple):
    """Batch normalisation with fixed statistics (Ioffe and Szegedy, 2015)."""

    mean: np.ndarray
    var: np.ndarray
    gamma: np.ndarray
    beta: np.ndarray

    @property
    def spread(self) -> np.ndarray:
        return np.sqrt(self.var + NORM_EPSILON)

    def apply(self, values: np.ndarray) -> np.ndarray:
        return (values - self.mean) * (self.gamma / self.spread) + self.beta

    def astype(self, dtype: DTypeLike) -> BatchNorm:
        return self._make(tensor.astype(dtype) for tensor in self)


class GraphConvLayer(NamedTuple):
    """A graph convolution: ``neighbour mean @ neigh + node vector @ own + bias``."""

    neigh: np.ndarray
    own: np.ndarray
    bias: np.ndarray

    @property
    def stacked(self) -> np.ndarray:
        """The weight matrix for inputs that concatenate the neighbour mean and the node's own vector."""
        return np.vstack([self.neigh, self.own])

    @property
    def stacked_with_bias(self) -> np.ndarray:
        """The ``stacked`` weights plus a bias row, for inputs with a trailing 1."""
        return np.vstack([self.neigh, self.own, self.bias])

    @property
    def margin(self) -> GraphConvLayer:
        """The last layer projected to a single log-odds output."""
        return self._make(tensor @ MARGIN[:, None] for tensor in self)

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        outputs = inputs @ self.stacked
        outputs += self.bias
        return outputs

    def followed_by(self, norm: BatchNorm) -> GraphConvLayer:
        """Return this layer fused with a subsequent batch normalisation."""
        scale = norm.gamma / norm.spread
        return self._make([self.neigh * scale, self.own * scale, norm.apply(self.bias)])

    def astype(self, dtype: DTypeLike) -> GraphConvLayer:
        return self._make(tensor.astype(dtype) for tensor in self)


@dataclass(frozen=True)
class RiskModel:
    """Layers ``conv1`` to ``conv3``, with batch normalisations ``bn1`` and ``bn2`` after the first two."""

    tensors: Tensors

    def __post_init__(self) -> None:
        shapes = {name: tensor.shape for name, tensor in self.tensors.items()}
        if len(shapes.get("conv1.self", ())) != 2:
            raise ValueError("the model has no matrix conv1.self")
        mismatched = sorted(
            {
                name
                for name, _ in shapes.items()
                ^ _tensor_shapes(*shapes["conv1.self"]).items()
            }
        )
        if mismatched:
            raise ValueError(
                f"these tensors are missing, unknown or of the wrong shape: {', '.join(mismatched)}"
            )

    @classmethod
    def random(
        cls, input_width: int, hidden_width: int = HIDDEN_WIDTH, seed: int = 0
    ) -> RiskModel:
        """Initialise a model with layer weights uniform in +/- 1/sqrt(fan_in) and identity batch normalisation."""
        rng = np.random.default_rng(seed)
        shapes = _tensor_shapes(input_width, hidden_width)
        tensors = {}
        for name, shape in shapes.items():
            layer_name, param = name.split(".")
            if layer_name.startswith("conv"):
                bound = shapes[f"{layer_name}.self"][0] ** -0.5
                tensors[name] = rng.uniform(-bound, bound, shape)
            else:
                tensors[name] = (
                    np.ones(shape) if param in ("gamma", "var") else np.zeros(shape)
                )
        return cls(tensors)

    @classmethod
    def from_table(cls, table: DataFrame) -> RiskModel:
        """Load a model from a table with ``TENSOR_SCHEMA``."""
        return cls(tensors_from_table(table))

    @property
    def input_width(self) -> int:
        return self.tensors["conv1.self"].shape[0]

    def layer(self, number: int) -> GraphConvLayer:
        """Return layer 1, 2 or 3."""
        return GraphConvLayer(
            *(
                self.tensors[f"conv{number}.{param}"]
                for param in ("neigh", "self", "bias")
            )
        )

    def norm(self, number: int) -> BatchNorm:
        """Return the batch normalisation after layer 1 or 2, with its running statistics."""
        return BatchNorm(
            *(self.tensors[f"bn{number}.{param}"] for param in BatchNorm._fields)
        )

    def scoring_layers(self, dtype: DTypeLike = np.float64) -> list[GraphConvLayer]:
        """Return the three layers for inference, with the running statistics folded in."""
        fused_layers = [
            self.layer(number).followed_by(self.norm(number)) for number in (1, 2)
        ]
        return [layer.astype(dtype) for layer in (*fused_layers, self.layer(3))]

    def running_statistics(
        self, number: int, batch_stats: BatchNorm, batch_size: int
    ) -> Tensors:
        """Return a batch normalisation's running mean and variance after a batch of ``batch_size`` accounts."""
        if batch_size < 2:
            raise ValueError("batch normalisation needs at least two accounts")
        running_stats = self.norm(number)
        sample_var = batch_stats.var * batch_size / (batch_size - 1)
        return {
            f"bn{number}.mean": (1 - NORM_MOMENTUM) * running_stats.mean
            + NORM_MOMENTUM * batch_stats.mean,
            f"bn{number}.var": (1 - NORM_MOMENTUM) * running_stats.var
            + NORM_MOMENTUM * sample_var,
        }


def _tensor_shapes(input_width: int, hidden_width: int) -> dict[str, tuple[int, ...]]:
    widths = (input_width, hidden_width, hidden_width, CLASSES)
    shapes: dict[str, tuple[int, ...]] = {}
    for number in (1, 2, 3):
        fan_in, fan_out = widths[number - 1 : number + 1]
        shapes[f"conv{number}.neigh"] = shapes[f"conv{number}.self"] = (fan_in, fan_out)
        shapes[f"conv{number}.bias"] = (fan_out,)
    return shapes | {
        f"bn{number}.{param}": (hidden_width,)
        for number in (1, 2)
        for param in BatchNorm._fields
    }
