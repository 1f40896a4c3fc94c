"""Support vector machine (SVM) over words, using a string subsequence kernel and the Nystroem approximation.

The kernel measures similarity by shared character subsequences, down-weighting each by the characters it skips
(Lodhi et al., 2002), so a word with inserted characters stays similar to the original. Kernel values are computed
only against a small set of landmark words (Williams and Seeger, 2001).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskweave.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64_mix,
    segment_sums,
)

# Longer words get the maximum margin over sliding windows of this many characters, with 50% overlap.
MAX_WORD_LENGTH = 24

# Bit layout of the packed sort key: word row index, subsequence hash, and number of skipped characters.
_ROW_BITS, _HASH_BITS, _SKIP_BITS = 10, 50, 3

_FILTER_MASK = 2**22 - 1


@dataclass(frozen=True)
class SubsequenceKernel:
    """Gap-weighted kernel over subsequences of ``length`` characters, including word boundaries.

    Each skipped character multiplies the weight by ``decay``. Subsequences with more than ``max_skips`` skips
    contribute little and are omitted, which keeps the cost linear in the word length.
    The kernel is normalised so that a word's similarity to itself is 1.
    """

    length: int = 4
    decay: float = 0.7
    max_skips: int = 3

    def __post_init__(self) -> None:
        if (
            self.length < 2
            or not 0 < self.decay <= 1
            or not 0 <= self.max_skips < 2**_SKIP_BITS
        ):
            raise ValueError(
                f"length must be 2 or more, decay in (0, 1], and max_skips below {2**_SKIP_BITS}"
            )

    def features(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse vectors in batches of (word index, subsequence hash, weight); the kernel is their inner product."""
        for batch_start in range(0, len(words), 2**_ROW_BITS):
            keys = np.sort(
                self._occurrences(words[batch_start : batch_start + 2**_ROW_BITS])
            )
            runs = run_offsets(keys >> _SKIP_BITS)
            weights = np.add.reduceat(
                (self.decay ** np.arange(2**_SKIP_BITS))[keys & 2**_SKIP_BITS - 1],
                runs[:-1],
            )
            keys = keys[runs[:-1]] >> _SKIP_BITS
            rows = keys >> _HASH_BITS
            yield batch_start + rows, keys & 2**_HASH_BITS - 1, weights / np.sqrt(
                np.bincount(rows, weights**2)
            )[rows]

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        columns, landmark_hashes, landmark_weights = self.index(landmarks)
        values = np.zeros((len(words), len(landmarks)))
        for rows, subsequences, weights in self.features(pa.array(words, pa.string())):
            starts = np.searchsorted(landmark_hashes, subsequences)
            counts = np.searchsorted(landmark_hashes, subsequences, "right") - starts
            left = parent_indices(counts)
            right = concat_ranges(starts, counts)
            np.add.at(
                values.ravel(),
                rows[left] * len(landmarks) + columns[right],
                weights[left] * landmark_weights[right],
            )
        return values

    def index(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all ``features`` of a small word list, sorted by subsequence hash."""
        rows, subsequences, weights = map(
            np.concatenate, zip(*self.features(pa.array(words, pa.string())))
        )
        order = np.argsort(subsequences, kind="stable")
        return rows[order], subsequences[order], weights[order]

    def _occurrences(self, words: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(words).to_numpy()
        characters = np.frombuffer(
            byte_view(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        characters = np.insert(
            characters, np.repeat(lengths_to_offsets(lengths), 2)[1:-1], ord(" ")
        ).astype(np.int64)
        rows = parent_indices(lengths + 2)
        positions = concat_ranges(0, lengths + 2)
        remaining = lengths[rows] + 1 - positions
        hashes = [
            (
                splitmix64_mix(characters * self.length + pos)
                >> np.uint64(64 - _HASH_BITS)
            ).astype(np.int64)
            << _SKIP_BITS
            for pos in range(self.length)
        ]
        key_arrays = []
        for skips in range(self.max_skips + 1):
            last = self.length - 1 + skips
            starts = np.flatnonzero(remaining >= last)
            base_keys = (
                (rows[starts] << _HASH_BITS + _SKIP_BITS)
                | (hashes[0][starts] ^ hashes[-1][starts + last])
                | skips
            )
            for offsets in combinations(range(1, last), self.length - 2):
                keys = base_keys
                for pos, offset in enumerate(offsets, 1):
                    keys = keys ^ hashes[pos][offset:][starts]
                key_arrays.append(keys)
        return np.concatenate(key_arrays)


@dataclass(frozen=True)
class KernelMachine:
    """Trained kernel SVM, with the sum over landmarks precomputed as one weight per subsequence."""

    kernel: SubsequenceKernel
    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        words: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: Sequence[str],
    ) -> KernelMachine:
        """Fit the SVM to words labelled 1 or -1, weighting each word's squared hinge loss by ``costs``."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )
        solution = _minimize_hinge(
            kernel.matrix(words, landmarks) @ whitening, labels, costs
        )
        rows, subsequences, weights = kernel.index(landmarks)
        runs = run_offsets(subsequences)
        subsequence_weights = segment_sums(
            weights * (whitening @ solution[:-1])[rows], runs
        )
        return cls(
            kernel, subsequences[runs[:-1]], subsequence_weights, float(solution[-1])
        )

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value: >= 1 is a confident positive and <= -1 a confident negative."""
        words = words.cast(pa.large_string())
        is_long = pc.utf8_length(words).to_numpy() > MAX_WORD_LENGTH
        windows = [
            [
                word[start : start + MAX_WORD_LENGTH]
                for start in range(
                    0, len(word) - MAX_WORD_LENGTH // 2, MAX_WORD_LENGTH // 2
                )
            ]
            for word in words.filter(is_long).to_pylist()
        ]
        windows = pa.array(windows, pa.list_(pa.large_string()))
        margins = np.empty(len(words))
        margins[~is_long] = self._decide(words.filter(~is_long))
        margins[is_long] = np.maximum.reduceat(
            self._decide(windows.flatten()), windows.offsets.to_numpy()[:-1]
        )
        return margins

    def _decide(self, words: pa.Array) -> np.ndarray:
        # Few subsequences have a weight, so prefilter with a bitmap to skip most binary searches.
        bitmap = np.zeros(_FILTER_MASK + 1, bool)
        bitmap[self.subsequences & _FILTER_MASK] = True
        margins = np.full(len(words), self.bias)
        for rows, subsequences, weights in self.kernel.features(words):
            candidates = np.flatnonzero(bitmap[subsequences & _FILTER_MASK])
            positions = (
                np.searchsorted(self.subsequences, subsequences[candidates], "right")
                - 1
            )
            is_match = self.subsequences[positions] == subsequences[candidates]
            np.add.at(
                margins,
                rows[candidates],
                is_match * weights[candidates] * self.weights[positions],
            )
        return margins


def _minimize_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM by Newton's method on the primal (Chapelle, 2007); return the weights, then the bias."""
    signed_features = np.column_stack([features, np.ones(len(labels))])
    signed_features *= labels[:, None]
    ridge = np.append(np.ones(features.shape[1]), 1e-6)

    def loss(weights: np.ndarray) -> float:
        return (
            ridge @ weights**2
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        is_support = signed_features @ weights < 1
        scaled = signed_features[is_support] * np.sqrt(costs[is_support, None])
        newton_weights = np.linalg.solve(
            np.diag(ridge) + scaled.T @ scaled, scaled.T @ np.sqrt(costs[is_support])
        )
        best = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(20)
            ),
            key=loss,
        )
        if loss(best) >= loss(weights) * (1 - 1e-6):
            return best
        weights = best
