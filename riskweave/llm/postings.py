"""Intersect the posting lists of one index segment, for many phrases at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskweave.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
)
from riskweave.llm.words import TokenizedTexts

_WINDOWS_PER_BATCH = 2**16
_CANDIDATES_PER_BATCH = 2**19

# A sentinel greater than any valid position, and the key stride between consecutive terms.
_POSITION_SENTINEL = 2**31
_STRIDE = 2**32


@dataclass(frozen=True)
class PhraseWindows:
    """Query phrases. Window i belongs to ``items[i]`` and has ``lengths[i]`` terms starting at ``terms[firsts[i]]``."""

    terms: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def over(cls, words: TokenizedTexts, window_size: int) -> PhraseWindows:
        """Build sliding windows of ``window_size`` words over each text. A shorter, non-empty text is one window."""
        lengths = np.minimum(words.counts, window_size)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        return cls(
            words.codes,
            concat_ranges(words.bounds[:-1], counts),
            np.repeat(lengths, counts),
            parent_indices(counts),
        )

    def term_at(self, window_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.terms[self.firsts[window_ids] + offsets].astype(np.int64)


@dataclass(frozen=True)
class Postings:
    """Posting lists packed into one sorted array of ``term * _STRIDE + position``, with a sentinel at each end."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, positions: np.ndarray, n_terms: int) -> Postings:
        """Build postings from occurrences sorted by term and position."""
        keys = np.concatenate(
            ([-_STRIDE], terms * _STRIDE + positions, [n_terms * _STRIDE])
        )
        return cls(keys, np.bincount(terms, minlength=n_terms))

    def matches(
        self, windows: PhraseWindows, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (window id, start, exclusive end) for spans that contain a window's terms in order.

        Candidate starts are the positions of a window's rarest term minus its offset. The remaining terms, rarest
        first, then filter out candidates for which they do not occur within ``slop`` of the expected position.
        """
        posting_starts = lengths_to_offsets(self.counts) + 1
        for batch_start in range(0, len(windows.firsts), _WINDOWS_PER_BATCH):
            window_ids = np.arange(
                batch_start, min(batch_start + _WINDOWS_PER_BATCH, len(windows.firsts))
            )
            window_ids, offsets = self._by_rarity(windows, window_ids)
            rarest_terms = windows.term_at(window_ids, offsets[:, 0])
            for batch in batch_slices(self.counts[rarest_terms], _CANDIDATES_PER_BATCH):
                counts = self.counts[rarest_terms[batch]]
                rows = batch.start + parent_indices(counts)
                starts = (
                    self.keys[
                        concat_ranges(posting_starts[rarest_terms[batch]], counts)
                    ]
                    % _STRIDE
                    - offsets[rows, 0]
                )
                for offset in offsets.T[1:]:
                    expected = starts + offset[rows]
                    within_slop = (
                        self._next(
                            windows.term_at(window_ids[rows], offset[rows]),
                            expected - slop,
                        )
                        <= expected + slop
                    )
                    rows = rows[within_slop]
                    starts = starts[within_slop]
                matched_ids = window_ids[rows]
                anchor_offsets = offsets[rows, 0]
                if slop == 0:
                    yield matched_ids, starts, starts + windows.lengths[matched_ids]
                else:
                    yield self._tighten(
                        windows,
                        matched_ids,
                        anchor_offsets,
                        starts + anchor_offsets,
                        slop,
                    )

    def _by_rarity(
        self, windows: PhraseWindows, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return windows whose terms all occur and their offsets, rarest first. Short windows repeat the last offset."""
        offsets = np.minimum(
            np.arange(windows.lengths[window_ids].max()),
            windows.lengths[window_ids, None] - 1,
        )
        counts = self.counts[windows.term_at(window_ids[:, None], offsets)]
        has_all_terms = counts.all(1)
        return window_ids[has_all_terms], np.take_along_axis(
            offsets[has_all_terms], np.argsort(counts[has_all_terms], axis=1), 1
        )

    def _tighten(
        self,
        windows: PhraseWindows,
        window_ids: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the shortest span with all terms in order from each anchor position, keeping those within ``slop``."""
        first_offsets = np.zeros_like(offsets)
        last_offsets = windows.lengths[window_ids] - 1
        starts = self._walk(windows, window_ids, positions, offsets, first_offsets)
        ends = self._walk(windows, window_ids, starts, first_offsets, last_offsets)
        is_complete = (starts >= 0) & (ends < _POSITION_SENTINEL)
        starts = self._walk(windows, window_ids, ends, last_offsets, first_offsets)
        is_match = is_complete & (ends - starts <= last_offsets + slop)
        return window_ids[is_match], starts[is_match], ends[is_match] + 1

    def _walk(
        self,
        windows: PhraseWindows,
        window_ids: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
        target_offsets: np.ndarray,
    ) -> np.ndarray:
        """Step from ``offsets`` to ``target_offsets``, moving to each term's nearest position in that direction."""
        positions = positions.copy()
        offsets = offsets.copy()
        while len(
            rows := np.flatnonzero(
                (offsets != target_offsets)
                & (positions >= 0)
                & (positions < _POSITION_SENTINEL)
            )
        ):
            step = np.sign(target_offsets[rows] - offsets[rows])
            offsets[rows] += step
            terms = windows.term_at(window_ids[rows], offsets[rows])
            seek_positions = positions[rows] + step
            positions[rows] = np.where(
                step > 0,
                self._next(terms, seek_positions),
                self._previous(terms, seek_positions),
            )
        return positions

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or at least ``_POSITION_SENTINEL`` if none."""
        return (
            self.keys[np.searchsorted(self.keys, terms * _STRIDE + positions)]
            - terms * _STRIDE
        )

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position at or before the given one, or a negative value if none."""
        return (
            self.keys[
                np.searchsorted(self.keys, terms * _STRIDE + positions, "right") - 1
            ]
            - terms * _STRIDE
        )
