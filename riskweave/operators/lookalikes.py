"""Approximate nearest neighbour search between two sets of feature vectors, using an inverted file (IVF) index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from riskweave.functions.vectors import to_arrow_array, to_matrix
from riskweave.session import get_shuffle_partitions, create_small_dataframe
from riskweave.sources.scratch import materialize, materialize_and_count

# Maximum number of distances a task holds in memory at once.
_DISTANCES_PER_BATCH = 4_000_000


@dataclass(frozen=True)
class SearchSettings:
    """Settings that control the trade-off between search cost and recall.

    Candidates are partitioned into cells around at most ``max_cells`` sampled centroids, and each query searches
    its ``probes`` nearest cells exhaustively. A cell with more than ``shard_size`` candidates or queries is sharded
    across tasks.
    """

    probes: int = 16
    max_cells: int = 65_536
    shard_size: int = 20_000


def nearest_accounts(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the ``k`` nearest candidates per query ``acct`` as ``match_rank``, ``similar_acct`` and ``distance``.

    Both inputs must have ``acct`` and ``features`` columns. Distances are exact and Euclidean; a closer candidate
    is missed only if it lies in a cell that the query does not probe.
    """
    spark = queries.sparkSession
    # Ties are broken by smallest id, so only the first k duplicates of a vector can ever match.
    dedup_window = Window.partitionBy("hash", "features").orderBy("acct")
    hashed = candidates.select("acct", "features", F.xxhash64("features").alias("hash"))
    pool, pool_size = materialize_and_count(
        hashed.withColumn("copy", F.row_number().over(dedup_window)).where(
            f"copy <= {k}"
        )
    )
    if pool_size == 0:
        return create_small_dataframe(
            spark,
            [],
            "acct string, match_rank int, similar_acct string, distance double",
        )

    sampled = (
        pool.where("copy = 1")
        .orderBy("hash")
        .limit(min(math.ceil(2 * math.sqrt(pool_size)), settings.max_cells))
    )
    vectors = sampled.select("features").toArrow()["features"]
    dim = len(vectors[0])
    centroids = spark.sparkContext.broadcast(to_matrix(vectors, dim))
    probes = _with_cells(queries, centroids, max(settings.probes, k))
    members = _with_cells(pool, centroids, 1)
    matches = _cogroup_by_cell(probes, members, settings.shard_size).applyInArrow(
        lambda cell_queries, cell_candidates: _search_cell(
            cell_queries, cell_candidates, dim, k
        ),
        "acct string, similar_acct string, distance double",
    )
    rank = F.row_number().over(
        Window.partitionBy("acct").orderBy("distance", "similar_acct")
    )
    return matches.select(
        "acct", rank.alias("match_rank"), "similar_acct", "distance"
    ).where(f"match_rank <= {k}")


def _with_cells(vectors: DataFrame, centroids: Broadcast, num_cells: int) -> DataFrame:
    """Assign each ``(acct, features)`` to its ``num_cells`` nearest cells, returning one row per ``cell``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _nearest_indices(
                to_matrix(batch["features"], centroids.value.shape[1]),
                centroids.value,
                num_cells,
            )
            yield batch.append_column("cells", to_arrow_array(nearest))

    double_vectors = vectors.selectExpr(
        "acct", "cast(features AS array<double>) AS features"
    )
    assigned = double_vectors.mapInArrow(
        assign_cells, "acct string, features array<double>, cells array<bigint>"
    )
    return materialize(assigned).selectExpr(
        "acct", "features", "explode(cells) AS cell"
    )


def _cogroup_by_cell(
    probes: DataFrame, members: DataFrame, shard_size: int
) -> PandasCogroupedOps:
    """Cogroup probes and members by cell, sharding each side to at most about ``shard_size`` rows per group."""
    assignments = probes.selectExpr("cell", "true AS asks").union(
        members.selectExpr("cell", "false")
    )
    # Small enough to broadcast: one row per cell, so at most ``max_cells`` rows.
    shard_counts = assignments.groupBy("cell").agg(
        F.expr(f"count_if(asks) DIV {shard_size} + 1 AS probe_shards"),
        F.expr(f"count_if(NOT asks) DIV {shard_size} + 1 AS member_shards"),
    )
    group_cols = ("cell", "probe_shard", "member_shard")

    def group_by_shard(df: DataFrame, side: str, other_side: str) -> GroupedData:
        sharded = df.join(F.broadcast(shard_counts), "cell").selectExpr(
            *df.columns,
            f"pmod(xxhash64(acct), {side}_shards) AS {side}_shard",
            f"explode(sequence(0L, {other_side}_shards - 1)) AS {other_side}_shard",
        )
        return sharded.repartition(
            get_shuffle_partitions(df.sparkSession), *group_cols
        ).groupBy(*group_cols)

    return group_by_shard(probes, "probe", "member").cogroup(
        group_by_shard(members, "member", "probe")
    )


def _search_cell(queries: pa.Table, candidates: pa.Table, dim: int, k: int) -> pa.Table:
    candidates = candidates.sort_by("acct")
    query_matrix = to_matrix(queries["features"], dim)
    candidate_matrix = to_matrix(candidates["features"], dim)
    # Fetching 2 * k covers every duplicate of the k-th match, so ties can be broken by id.
    nearest = _nearest_indices(query_matrix, candidate_matrix, 2 * k)
    distances = np.linalg.norm(
        query_matrix[:, None] - candidate_matrix[nearest], axis=2
    )
    top_k = np.lexsort((nearest, distances), axis=1)[:, :k]
    return pa.table(
        {
            "acct": queries["acct"].take(
                np.repeat(np.arange(len(query_matrix)), top_k.shape[1])
            ),
            "similar_acct": candidates["acct"].take(
                np.take_along_axis(nearest, top_k, axis=1).ravel()
            ),
            "distance": np.take_along_axis(distances, top_k, axis=1).ravel(),
        }
    )


def _nearest_indices(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest candidates for each query, in no particular order."""
    if k >= len(candidates):
        return np.tile(np.arange(len(candidates)), (len(queries), 1))
    half_sq_norms = np.einsum("ij,ij->i", candidates, candidates) / 2
    nearest = np.empty((len(queries), k), np.int64)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(candidates))
    for start in range(0, len(queries), batch_size):
        scores = half_sq_norms - queries[start : start + batch_size] @ candidates.T
        top_k = (
            scores.argmin(axis=1, keepdims=True)
            if k == 1
            else scores.argpartition(k, axis=1)[:, :k]
        )
        nearest[start : start + batch_size] = top_k
    return nearest
