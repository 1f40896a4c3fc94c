"""PageRank over the directed transfer graph, with edges weighted by transfer count.

This differs from standard PageRank in two ways, and stored models depend on both. The rank of dangling nodes
(accounts that never send) is dropped instead of redistributed, so ranks sum to at most 1. When two
consecutive iterates are within the tolerance of each other, the earlier one is returned.

Each iteration is one exchange between blocks of accounts. Ids are resolved once, when the graph is partitioned,
whereas a join would hash and compare them again in every iteration. Ids, routes and weights then stay
in place, and only ranks are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.blocks import Block, Blocks, cut_into_blocks
from riskweave.operators.labels import with_alerted
from riskweave.operators.summaries import add
from riskweave.operators.transfers import explode_endpoints
from riskweave.sources.scratch import materialize

# Maximum number of iterations between checkpoints.
_LONGEST_STRIDE = 10

# Ranks are scalars, so edge layout dominates block memory: two endpoints per edge, with ids, weights and sort orders.
_EDGE_BYTES = 384


@dataclass(frozen=True)
class PageRankSettings:
    """Damping factor and stopping criteria for PageRank."""

    damping: float = 0.85
    tolerance: float = 1e-4
    max_iterations: int = 20


def pagerank(
    pairs: DataFrame, settings: PageRankSettings = PageRankSettings()
) -> DataFrame:
    """Compute each account's ``pagerank`` from checkpointed ``aggregate_pairs`` output.

    ``rounds`` is the number of the iteration that produced the returned ranks.
    """
    return _rank(
        _count_outgoing_transfers(pairs).selectExpr("*", "true AS seed"),
        pairs,
        settings,
    ).drop("seed")


def seeded_pagerank(
    pairs: DataFrame, alerts: DataFrame, settings: PageRankSettings = PageRankSettings()
) -> DataFrame:
    """Compute personalized PageRank seeded at alerted accounts, returning ``acct``, ``alerted`` and ``risk_rank``."""
    nodes = with_alerted(_count_outgoing_transfers(pairs), alerts).withColumnRenamed(
        "alerted", "seed"
    )
    return _rank(nodes, pairs, settings).selectExpr(
        "acct", "seed AS alerted", "pagerank AS risk_rank"
    )


def _count_outgoing_transfers(pairs: DataFrame) -> DataFrame:
    return (
        explode_endpoints(pairs)
        .groupBy("acct")
        .agg(F.expr("sum(if(sent, txns, 0)) AS leaving"))
    )


def _rank(nodes: DataFrame, pairs: DataFrame, settings: PageRankSettings) -> DataFrame:
    """Run power iteration with an initial rank of 1 per ``seed``, then normalize by the number of seeds."""
    damping = settings.damping

    def update_ranks(block: Block) -> None:
        block.previous, block.rank = (
            block.rank,
            (1 - damping) * _get_seed_vector(block) + damping * block.received[:, 0],
        )
        block.moves.append(np.abs(block.rank - block.previous).sum())

    def run_iterations(blocks: Blocks, num_iterations: int) -> Blocks:
        for _ in range(num_iterations):
            blocks = blocks.exchange(_rank_per_transfer).then(update_ranks)
        return blocks

    edges = pairs.selectExpr("from_acct AS src", "to_acct AS dst", "txns AS weight")
    blocks = (
        cut_into_blocks(nodes, edges, edges.count(), _EDGE_BYTES)
        .pin(lambda block: None)
        .blocks.then(_init_ranks)
    )
    deltas: list[float] = []
    while True:
        prev_blocks, prev_iteration = blocks, len(deltas)
        stored = run_iterations(
            blocks, _estimate_next_iterations(deltas, settings)
        ).store(_get_convergence_stats, materialize)
        stats = stored.summary(add) or {"seeds": 0, "moves": np.zeros(1)}
        blocks, num_seeds = stored.blocks, max(stats["seeds"], 1)
        deltas = list(stats["moves"] / num_seeds)
        result_iteration = next(
            (i for i, delta in enumerate(deltas) if delta < settings.tolerance),
            len(deltas),
        )
        if (
            result_iteration < len(deltas)
            or result_iteration >= settings.max_iterations
        ):
            break

    # Blocks only keep their last two iterates. An earlier one is recomputed from the previous checkpoint.
    rank_attr = "previous" if result_iteration == len(deltas) - 1 else "rank"
    if result_iteration < len(deltas) - 1:
        blocks = run_iterations(prev_blocks, result_iteration - prev_iteration)
    ranks = blocks.rows(
        lambda block: {"pagerank": getattr(block, rank_attr) / num_seeds},
        "pagerank double",
    )
    return ranks.selectExpr("acct", "seed", "pagerank", f"{result_iteration} AS rounds")


def _estimate_next_iterations(
    moves: Sequence[float], settings: PageRankSettings
) -> int:
    """Estimate how many iterations to run before the next checkpoint, based on the latest convergence rate."""
    max_steps = min(_LONGEST_STRIDE, settings.max_iterations - len(moves))
    if len(moves) > 1 and 0 < settings.tolerance < moves[-1] < moves[-2]:
        return min(
            max_steps,
            math.ceil(math.log(settings.tolerance / moves[-1], moves[-1] / moves[-2])),
        )
    return max_steps


def _get_seed_vector(block: Block) -> np.ndarray:
    return block.accounts["seed"].to_numpy(zero_copy_only=False).astype(np.float64)


def _init_ranks(block: Block) -> None:
    block.rank, block.moves = _get_seed_vector(block), []


def _rank_per_transfer(block: Block) -> np.ndarray:
    block.previous = None
    return (block.rank / np.maximum(block.accounts["leaving"].to_numpy(), 1))[:, None]


def _get_convergence_stats(block: Block) -> dict[str, np.ndarray]:
    return {"seeds": _get_seed_vector(block).sum(), "moves": np.array(block.moves)}
