"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector dimension contributes two terms, one per sign. A block of consecutive ids stores the maximum of every
term, and the query-weighted sum of those maxima is an upper bound on the block's scores. Blocks are scored in
descending order of that bound until it drops below the k-th best score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.arrays import flatten_list_array, parent_indices, concat_ranges

# A task processes one tile: a corpus shard and a query batch, each limited to about this many rows and values.
TILE_ROWS = 2**15
_TILE_VALUES = 2**21

# Runs of this many consecutive ids go to the same shard, so its blocks cover contiguous ranges of the corpus.
_ID_RUN_LENGTH = 64

_QUERIES_PER_BATCH = 512
_NO_SCORE = np.iinfo(np.int64).min
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and the integer ``vector``.

    A row is dropped if its id or vector is null, a component is null or non-finite, or the scaled vector's squared
    norm is at least 2**62, since its scores could overflow 64 bits. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Extra columns are ignored.
    """
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale)
    # Null and NaN components propagate to the norm and fail the filter (Spark orders NaN above every number).
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, value: acc + value * value
    )
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    vector = F.transform(scaled, lambda value: F.floor(value))
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_size: int = 16,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top ``k`` corpus rows per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``. Neither is collected or broadcast: each pair of corpus shard and query
    batch is searched independently and emits at most ``k`` rows per query.

    The row with the query's own id is excluded. Ties are broken by smallest id. With fewer than ``k`` candidates,
    all are returned, so empty input returns no rows. Vectors of different lengths are zero-padded.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be at least 1")
    (n_vectors, dim), (n_queries, query_dim) = _shape(corpus), _shape(queries)
    dim = max(dim, query_dim, 1)
    max_rows = max(1, min(tile_rows, _TILE_VALUES // dim))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        1,
        math.ceil(n_vectors / max_rows),
        min(parallelism, n_vectors // (16 * _ID_RUN_LENGTH)),
    )
    n_batches = max(1, math.ceil(n_queries / max_rows))

    def search_tile(shard: pa.Table, batch: pa.Table) -> pa.Table:
        if shard.num_rows == 0 or batch.num_rows == 0:
            return _HIT_SCHEMA.empty_table()
        index = BlockIndex.build(
            *_to_ids_and_matrix(shard.sort_by("vec_id"), dim), block_size
        )
        chunks = (
            batch.slice(start, _QUERIES_PER_BATCH)
            for start in range(0, batch.num_rows, _QUERIES_PER_BATCH)
        )
        return pa.concat_tables(
            index.search(*_to_ids_and_matrix(chunk, dim), k)[0] for chunk in chunks
        )

    shard_id = _hash_bucket(F.expr(f"vec_id DIV {_ID_RUN_LENGTH}"), n_shards)
    left = corpus.select(
        "vec_id",
        "vector",
        shard_id.alias("shard"),
        _explode_buckets(n_batches).alias("batch"),
    )
    batch_id = _hash_bucket(F.col("vec_id"), n_batches)
    right = queries.select(
        "vec_id",
        "vector",
        _explode_buckets(n_shards).alias("shard"),
        batch_id.alias("batch"),
    )
    # Re-alias the columns to avoid ambiguous references when the queries are derived from the corpus.
    tiles = left.groupBy("shard", "batch").cogroup(
        right.toDF(*right.columns).groupBy("shard", "batch")
    )
    hits = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class BlockIndex:
    """Block-max index of one shard: ascending ``ids``, plus a ``forward`` index and term ``maxima`` per block."""

    ids: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> BlockIndex:
        padded = np.pad(vectors, ((0, -len(ids) % block_size), (0, 0)), "edge")
        forward = padded.reshape(-1, block_size, vectors.shape[1])
        return cls(
            ids, forward, np.hstack([forward.max(1), -forward.min(1)]).astype(float)
        )

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a score upper bound for each query and block, allowing for floating-point error."""
        weights = np.hstack([queries, -queries]).clip(min=0).astype(float)
        return weights @ self.maxima.T + 1e-9 * np.abs(self.maxima).max() * weights.sum(
            1, keepdims=True
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[pa.Table, int]:
        """Return the top ``k`` rows per query and the total number of blocks scored across all queries."""
        n_rows = len(self.ids)
        block_size = self.forward.shape[1]
        bounds = self.bounds(queries)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_rows = np.zeros((len(queries), k), np.int64)
        active, n_scored = np.arange(len(queries)), 0
        for next_blocks in np.argsort(-bounds, axis=1).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, next_blocks[active]] >= best_scores[active, -1]
            ]
            if len(active) == 0:
                break
            blocks = next_blocks[active]
            n_scored = n_scored + len(active)
            scores = np.einsum("qbd,qd->qb", self.forward[blocks], queries[active])
            rows = blocks[:, None] * block_size + np.arange(block_size)
            scores[
                (rows >= n_rows)
                | (self.ids.take(rows, mode="clip") == query_ids[active, None])
            ] = _NO_SCORE

            can_improve = scores.max(1) >= best_scores[active, -1]
            to_update = active[can_improve]
            scores = np.hstack([best_scores[to_update], scores[can_improve]])
            rows = np.hstack([best_rows[to_update], rows[can_improve]])
            top = np.lexsort((rows, ~scores))[:, :k]
            best_scores[to_update] = np.take_along_axis(scores, top, 1)
            best_rows[to_update] = np.take_along_axis(rows, top, 1)
        is_hit = best_scores != _NO_SCORE
        hits = [
            np.repeat(query_ids, is_hit.sum(1)),
            self.ids[best_rows[is_hit]],
            best_scores[is_hit],
        ]
        return pa.table(hits, schema=_HIT_SCHEMA), n_scored


def _shape(vectors: DataFrame) -> tuple[int, int]:
    n_rows, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, dim or 0


def _hash_bucket(key: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_ids_and_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    values, lengths = flatten_list_array(table["vector"])
    matrix = np.zeros((table.num_rows, dim), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = values
    return table["vec_id"].to_numpy(), matrix
