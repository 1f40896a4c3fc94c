"""Find duplicate substrings within a block of text using the Burrows-Wheeler transform (BWT)."""

from __future__ import annotations

import numpy as np

from riskweave.llm.arrays import concat_ranges

# Alphabet, in order: the end-of-block sentinel, the excerpt separator, then the 256 byte values.
_SEPARATOR, _FIRST_BYTE = 1, 2
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


def find_earliest_doc_ids(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each byte position, return the lowest doc id whose excerpt contains the ``length`` bytes starting there.

    ``doc_ids`` has one id per excerpt. The result is undefined where fewer than ``length`` bytes remain in the excerpt.
    """
    symbols = np.append(
        np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR),
        np.uint16(0),
    )
    suffixes = build_suffix_array(symbols)
    group_starts = np.flatnonzero(bounded_lcp(symbols[suffixes - 1], length) < length)

    id_by_pos = np.append(np.repeat(doc_ids, np.diff(offsets) + 1), 0)
    min_ids = np.empty_like(id_by_pos)
    min_ids[suffixes] = np.repeat(
        np.minimum.reduceat(id_by_pos[suffixes], group_starts),
        np.diff(group_starts, append=len(symbols)),
    )
    return min_ids[symbols >= _FIRST_BYTE]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The input must end with a unique 0 sentinel."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    prefix_len = _SYMBOLS_PER_KEY
    while len(rows):
        order = np.argsort(keys)
        keys = keys[order]
        active_suffixes = suffixes[rows[order]]
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        suffixes[rows], ranks[active_suffixes] = active_suffixes, np.maximum.accumulate(
            rows * is_boundary[:-1]
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows = rows[tied]
        active_suffixes = active_suffixes[tied]
        keys = ranks[active_suffixes] * size + ranks[active_suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes


def bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array directly from the BWT, capping values at ``max_lcp``.

    Row intervals that share ``depth`` symbols are extended backward, breadth first, by each symbol they contain.
    The row after an extended interval has an LCP of exactly ``depth``, unless an interval ended there at a lower
    depth, in which case the extension is pruned (Beller, Gog, Ohlebusch and Schnattinger, 2013). Values are
    therefore found in increasing order, and the search stops before it reaches long repeats.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    repeats = np.flatnonzero(np.diff(bwt[order]) == 0)
    lf_mapping = np.empty(size, np.int32)
    prev_occ = np.full(size, -1, np.int32)
    next_occ = np.full(size, size, np.int32)
    lf_mapping[order] = np.arange(size)
    prev_occ[order[repeats + 1]], next_occ[order[repeats]] = (
        order[repeats],
        order[repeats + 1],
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts, ends = np.array([0]), np.array([size])
    for depth in range(max_lcp):
        # LF-mapping a symbol's first and last occurrences in an interval gives the bounds of the extended interval.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        starts = np.sort(lf_mapping[rows[prev_occ[rows] < np.repeat(starts, widths)]])
        ends = np.sort(lf_mapping[rows[next_occ[rows] >= np.repeat(ends, widths)]]) + 1
        unvisited = lcp[ends] == max_lcp
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = depth
    return lcp[:size]
