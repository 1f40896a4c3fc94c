"""Approximate k-hop neighbourhood size of each account (HyperANF: Boldi, Rosa and Vigna, 2011)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from riskweave.operators.blocks import Block, cut_into_blocks
from riskweave.sources.scratch import materialize_and_count

# 1,024 HyperLogLog registers per account give a standard error of 3.3%.
_REGISTER_BITS = 10
_REGISTERS = 1 << _REGISTER_BITS
_RANK_BITS = 52


def estimate_reach(nodes: DataFrame, edges: DataFrame, hops: int = 3) -> DataFrame:
    """Return ``reach_1`` to ``reach_<hops>`` per node: the number of nodes within that many hops, including itself.

    ``reach_1`` is exact. The others are estimated by merging neighbours' HyperLogLog sketches, which
    accounts for all paths through a hub without enumerating them.
    """
    hashed_nodes = nodes.selectExpr("acct", "xxhash64('reach', acct) AS hash")
    edges, edge_count = materialize_and_count(edges.filter("src != dst"))
    blocks = cut_into_blocks(
        hashed_nodes, edges, nodes.count() + edge_count, row_bytes=_REGISTERS
    )
    blocks = blocks.exchange(
        lambda block: np.ones((len(block.accounts), 1), np.int64)
    ).then(_init_sketches)
    for hop in range(1, hops + 1):
        blocks = blocks.exchange(lambda block: block.sketches, np.maximum).then(
            _merge_sketches
        )
        if hop > 1:
            blocks = blocks.then(_append_hll_estimate)
    column_names = [f"reach_{hop}" for hop in range(1, hops + 1)]
    schema = ", ".join(f"{name} bigint" for name in column_names)
    return blocks.rows(lambda block: dict(zip(column_names, block.reach)), schema).drop(
        "hash"
    )


def _init_sketches(block: Block) -> None:
    hashes = block.accounts["hash"].to_numpy()
    _, bit_length = np.frexp((hashes >> _REGISTER_BITS) & ((1 << _RANK_BITS) - 1))
    block.sketches = np.zeros((len(hashes), _REGISTERS), np.uint8)
    block.sketches[np.arange(len(hashes)), hashes & (_REGISTERS - 1)] = (
        _RANK_BITS + 1 - bit_length
    )
    block.reach = [block.received[:, 0] + 1]


def _merge_sketches(block: Block) -> None:
    block.sketches = np.maximum(block.sketches, block.received)


def _append_hll_estimate(block: Block) -> None:
    """Append the HyperLogLog estimate, using linear counting for small cardinalities (Flajolet et al., 2007)."""
    inverse_powers = np.exp2(-np.arange(_RANK_BITS + 2, dtype=np.float32))
    raw_estimate = (
        0.7213
        / (1 + 1.079 / _REGISTERS)
        * _REGISTERS**2
        / inverse_powers[block.sketches].sum(axis=1)
    )
    empty_registers = _REGISTERS - np.count_nonzero(block.sketches, axis=1)
    linear_estimate = _REGISTERS * np.log(_REGISTERS / np.maximum(empty_registers, 1))
    estimate = np.where(
        (raw_estimate <= 2.5 * _REGISTERS) & (empty_registers > 0),
        linear_estimate,
        raw_estimate,
    )
    block.reach.append(np.maximum(np.rint(estimate).astype(np.int64), block.reach[-1]))
