"""ReLU and deterministic dropout (Srivastava et al., 2014)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.vectors import to_arrow_array, to_matrix

DROPOUT_RATE = 0.5

# The increment and the two mixing steps of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def account_dropout_key() -> Column:
    """Return the hash of ``acct`` that seeds the account's dropout masks."""
    return F.xxhash64("acct")


class Dropout(NamedTuple):
    """Dropout with masks determined by seed, epoch, layer, account and position.

    The backward pass and retried tasks therefore use the same masks as the forward pass, and no mask
    is ever stored or shuffled.
    """

    rate: float = DROPOUT_RATE
    seed: int = 0
    epoch: int = 0

    def gate(self, values: np.ndarray, keys: np.ndarray, layer: int) -> np.ndarray:
        """Return the multipliers that apply ReLU and dropout to ``values``; they are also the derivative."""
        return self.passing(values, self.seeds(keys, layer)) * values.dtype.type(
            self.gain
        )

    @property
    def gain(self) -> float:
        """The inverted dropout scale factor applied to retained values."""
        return 1 / (1 - self.rate)

    def seeds(self, keys: np.ndarray, layer: int) -> np.ndarray:
        """Return each key's mask seed for a layer. The cost is mostly per call, so pass keys in bulk."""
        layer_seed = np.random.SeedSequence(
            [self.seed, self.epoch, layer]
        ).generate_state(1, np.uint64)
        return _mix_bits(keys.view(np.uint64) ^ layer_seed)

    def passing(self, values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the values that are positive and not dropped, given per-row ``seeds``."""
        mask = values > 0
        if self.rate:
            mask &= _random_uint16(seeds, values.shape[1]) >= round(self.rate * 2**16)
        return mask


NO_DROPOUT = Dropout(rate=0.0)


def _random_uint16(seeds: np.ndarray, width: int) -> np.ndarray:
    """Generate uniform 16-bit integers, one row per seed."""
    counters = np.arange(1, math.ceil(width / 4) + 1, dtype=np.uint64) * np.uint64(
        _SPLITMIX_INCREMENT
    )
    return _mix_bits(seeds[:, None] + counters).view(np.uint16)[:, :width]


def _mix_bits(words: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXING_STEPS:
        words ^= words >> np.uint64(shift)
        words *= np.uint64(multiplier)
    words ^= words >> np.uint64(31)
    return words


def apply_relu_dropout(
    vector_col: str, dropout: Dropout = NO_DROPOUT, layer: int = 1
) -> Column:
    """Apply ReLU to a vector column, followed by dropout seeded by the row's ``acct``."""
    if not dropout.rate:
        return F.transform(
            vector_col, lambda value: F.greatest(value.cast("double"), F.lit(0.0))
        )

    def apply_mask(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        values = to_matrix(vectors, len(vectors[0]))
        return to_arrow_array(
            np.maximum(values, 0) * dropout.gate(values, keys.to_numpy(), layer)
        )

    return F.arrow_udf(apply_mask, "array<double>")(account_dropout_key(), vector_col)
