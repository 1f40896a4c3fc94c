"""Shingle sets, circulant MinHash signatures (Li and Li, 2022), and exact Jaccard comparison."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from riskweave.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    parent_indices,
    batch_slices,
    concat_ranges,
    splitmix64_mix,
    segment_sums,
)
from riskweave.llm.words import WHITE_SPACE, TokenizedTexts

_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. Signatures use enough bands of ``band_rows`` rows to keep the false negative rate at or
    below ``miss_rate`` for pairs exactly at the threshold. That rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    band_rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "sizes must be positive, and threshold and miss_rate must lie between 0 and 1"
            )

    @property
    def n_bands(self) -> int:
        band_match_prob = float(self.threshold) ** self.band_rows
        return (
            1
            if band_match_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))
        )

    def holds(self, intersection_size, union_size):
        """Check the Jaccard threshold without rounding. Sizes may be NumPy arrays or Spark columns."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text, stored as a flat array with offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> ShingleSets:
        """Shingle texts, splitting on ASCII whitespace and lowercasing A-Z. A short text yields one padded shingle."""
        words = TokenizedTexts.split(texts, WHITE_SPACE)
        data, bounds = byte_view(words.vocabulary)
        byte_hashes = splitmix64_mix((concat_ranges(1, np.diff(bounds)) << 8) + data)
        word_hashes = np.add.reduceat(byte_hashes, bounds[:-1])

        # Zero-pad each text so that one with too few words still fills a shingle.
        text_starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
        padded_hashes = np.zeros(
            len(words.codes) + shingle_words * (len(texts) + 1), np.uint64
        )
        padded_hashes[concat_ranges(text_starts, words.counts)] = word_hashes[
            words.codes
        ]
        window_hashes = padded_hashes[:-shingle_words]
        for offset in range(1, shingle_words):
            window_hashes = (
                splitmix64_mix(window_hashes)
                + padded_hashes[offset : offset - shingle_words]
            )
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
        )
        hashes = splitmix64_mix(window_hashes[concat_ranges(text_starts, counts)])
        bounds = lengths_to_offsets(counts)

        for start, end in zip(bounds[:-1], bounds[1:]):
            hashes[start:end].sort()
        is_first_occurrence = np.ones(len(hashes), bool)
        is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            lengths_to_offsets(segment_sums(is_first_occurrence, bounds)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        spans = zip(self.bounds[:-1], self.bounds[1:])
        return [
            hashlib.blake2b(self.hashes[start:end], digest_size=16).digest()
            for start, end in spans
        ]

    def signatures(self, n_hashes: int, seed: int) -> np.ndarray:
        """Compute one signature row per set using only two 32-bit permutations. An empty set gets zeros.

        The first permutation is applied to the shingles once. Signature element k is their minimum under the
        second, circularly shifted by k + 1 positions.
        """
        initial_key, circulant_key = np.random.default_rng(seed).integers(
            2**32, size=2, dtype=np.uint32
        )
        signatures = np.zeros((n_hashes, len(self.sizes)), np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        for batch_slice in batch_slices(self.sizes[non_empty], _SHINGLES_PER_BATCH):
            set_indices = non_empty[batch_slice]
            start = self.bounds[set_indices[0]]
            end = self.bounds[set_indices[-1] + 1]
            permuted = _permute(self.hashes[start:end].astype(np.uint32), initial_key)
            set_starts = self.bounds[set_indices] - start
            for min_hashes in signatures:
                permuted -= np.uint32(1)
                min_hashes[set_indices] = np.minimum.reduceat(
                    _permute(permuted, circulant_key), set_starts
                )
        return signatures.T

    def band_keys(self, settings: MinHashSettings) -> np.ndarray:
        """Return one 64-bit LSH key per signature band for each set."""
        n_bands = settings.n_bands
        band_rows = settings.band_rows
        bands = self.signatures(n_bands * band_rows, settings.seed).reshape(
            -1, n_bands, band_rows
        )
        keys = splitmix64_mix(np.arange(1, n_bands + 1))
        for row in range(band_rows):
            keys = splitmix64_mix(keys + bands[:, :, row])
        return keys.astype(np.int64)

    def links(
        self, labels: np.ndarray, probes: np.ndarray, settings: MinHashSettings
    ) -> list[tuple[int, int]]:
        """Return edges between component labels that connect each set in ``probes`` to every similar set.

        Sets with the same label are already connected and are not compared, so there are fewer edges than labels.
        Only shingles that also occur under another label can be in an intersection. This upper bound prunes most
        pairs before the exact intersection is computed.
        """
        shingles = pa.array(self.hashes).dictionary_encode()
        codes, sizes, labels = shingles.indices.to_numpy(), self.sizes, labels.copy()
        shingle_labels = labels[parent_indices(sizes)]
        label_by_code = np.empty(len(shingles.dictionary), np.int64)
        is_shared = np.zeros(len(shingles.dictionary), bool)
        label_by_code[codes] = shingle_labels
        is_shared[codes[label_by_code[codes] != shingle_labels]] = True
        n_shared = segment_sums(is_shared[codes], self.bounds)

        edges, in_probe = [], np.zeros_like(is_shared)
        for probe in probes[settings.holds(n_shared[probes], sizes[probes])]:
            max_overlap = np.minimum(n_shared, n_shared[probe])
            candidates = np.flatnonzero(
                (labels != labels[probe])
                & settings.holds(max_overlap, sizes + sizes[probe] - max_overlap)
            )
            if len(candidates) == 0:
                continue
            probe_codes = codes[self.bounds[probe] : self.bounds[probe + 1]]
            in_probe[probe_codes] = True
            overlap = segment_sums(
                in_probe[
                    codes[concat_ranges(self.bounds[candidates], sizes[candidates])]
                ],
                lengths_to_offsets(sizes[candidates]),
            )
            in_probe[probe_codes] = False
            matched_labels = np.unique(
                labels[
                    candidates[
                        settings.holds(
                            overlap, sizes[candidates] + sizes[probe] - overlap
                        )
                    ]
                ]
            )
            edges += [(int(labels[probe]), int(label)) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[probe]
        return edges


def _permute(values: np.ndarray, key: np.uint32) -> np.ndarray:
    """Apply a keyed permutation of the 32-bit integers. The odd multipliers come from MurmurHash3."""
    values = values ^ key
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> np.uint32(15)
    values *= np.uint32(0xC2B2AE35)
    return values
