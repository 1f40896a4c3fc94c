"""Split texts into runs of overlapping windows that share an anchor, or minimizer (Roberts et al., 2004).

A window is a fixed-length byte string. Its anchor is the minimum hash of its k-grams, so identical windows have
the same anchor regardless of position, and adjacent windows usually do too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskweave.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64_mix,
)

# Hashing reads this many bytes at a time, so this is also the minimum window size.
WORD_BYTES = 8

# Cap the number of windows per run, since periodic text can keep the same anchor indefinitely.
_MAX_RUN_LENGTH = 64

_WINDOWS_PER_BATCH = 2**15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows. Run i has ``counts[i]`` windows from ``starts[i]`` that share ``anchors[i]``."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, window_size: int) -> AnchorRuns:
        """Build runs that cover each window exactly once, excluding windows that cross a text boundary."""
        change_points, anchors = _find_anchor_changes(data, window_size)
        start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
        split_points = np.sort(np.concatenate([change_points, offsets, start_limits]))
        starts = split_points[:-1]
        counts = np.diff(split_points)
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        in_bounds = starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        return cls(
            starts, counts, anchors[np.searchsorted(change_points, starts, "right") - 1]
        )._cut(_MAX_RUN_LENGTH)

    def __getitem__(self, indices: np.ndarray) -> AnchorRuns:
        return AnchorRuns(
            self.starts[indices], self.counts[indices], self.anchors[indices]
        )

    def singly(self, data: np.ndarray, window_size: int) -> AnchorRuns:
        """Split into single-window runs, each anchored by the hash of the full window."""
        runs = self._cut(1)
        hashes = np.zeros(len(runs.starts), np.uint64)
        for offset in _word_offsets(window_size):
            hashes = splitmix64_mix(
                hashes + _read_uint64_words(data)[runs.starts + offset]
            )
        return AnchorRuns(runs.starts, runs.counts, _hashes_to_anchors(hashes))

    def _cut(self, max_length: int) -> AnchorRuns:
        n_chunks = -(-self.counts // max_length)
        runs = self[parent_indices(n_chunks)]
        offsets = concat_ranges(0, n_chunks) * max_length
        return AnchorRuns(
            runs.starts + offsets,
            np.minimum(runs.counts - offsets, max_length),
            runs.anchors,
        )


def _find_anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchor at each."""
    kgram_size = max(WORD_BYTES, 2 * window_size // 5)
    change_points = [np.empty(0, np.int64)]
    minima = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[start : start + _WINDOWS_PER_BATCH + window_size - 1], kgram_size
        )
        min_hashes = _sliding_minimum(hashes, window_size - kgram_size + 1)
        run_starts = run_offsets(min_hashes)[:-1]
        change_points.append(start + run_starts)
        minima.append(min_hashes[run_starts])
    change_points = np.concatenate(change_points)
    minima = np.concatenate(minima)
    run_starts = run_offsets(minima)[:-1]
    return change_points[run_starts], _hashes_to_anchors(minima[run_starts])


def _hashes_to_anchors(hashes: np.ndarray) -> np.ndarray:
    """Rehash to a uniform distribution over [0, 2**63), since minimum hashes are skewed."""
    return (splitmix64_mix(hashes) >> np.uint64(1)).astype(np.int64)


def _read_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(max(0, len(data) - WORD_BYTES + 1), "<u8", data, strides=(1,))


def _word_offsets(length: int) -> list[int]:
    return [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    words = _read_uint64_words(data) * _ODD_MULTIPLIER
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in _word_offsets(length):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
