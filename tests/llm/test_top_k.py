"""Tests for exact top-k search with block-max pruning."""

import math

import numpy as np

from riskweave.llm.top_k import BlockIndex, quantize, search
from tests.llm.corpora import table

SCHEMA = "vec_id long, embedding array<float>, vector string, shard string"


def brute_force_top_k(vectors, query_id, k):
    scores = {
        vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
    }
    top_ids = sorted(
        set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
    )[:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(top_ids, 1)
    ]


def test_tiled_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(0)
    rows = [
        (7 * i - 300, (rng.integers(-2, 3, 3 + i % 2) / 4).tolist()) for i in range(400)
    ]
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    corpus_df = quantize(table(spark, SCHEMA, rows + rows[:5]))
    actual = search(
        corpus_df, corpus_df.filter("vec_id % 2 = 0"), k=7, block_size=4, tile_rows=90
    ).collect()
    assert sorted(map(tuple, actual)) == [
        hit
        for query_id in vectors
        if query_id % 2 == 0
        for hit in brute_force_top_k(vectors, query_id, 7)
    ]


def test_excludes_invalid_vectors(spark):
    valid_rows = [(0, [1.0, -0.0001]), (1, [2.0**20, 0.5]), (2, [])]
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [math.inf]),
        (7, [1e30]),
        (None, [1.0]),
    ]
    corpus_df = quantize(table(spark, SCHEMA, valid_rows + invalid_rows))
    actual = search(
        corpus_df, corpus_df.filter("vec_id != 1 AND vec_id != 2")
    ).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 1, 2**40 - 512), (0, 2, 2, 0)]


def test_prunes_blocks_below_top_k_threshold():
    centroids = np.repeat(np.eye(50, dtype=np.int64) * 100, 16, axis=0)
    vectors = centroids + np.random.default_rng(1).integers(-3, 4, centroids.shape)
    hits, n_scored_blocks = BlockIndex.build(np.arange(800), vectors, 16).search(
        np.array([40]), vectors[40:41], 10
    )
    assert n_scored_blocks == 1
    assert hits["vec_id"].to_pylist() == [
        hit[2] for hit in brute_force_top_k(dict(enumerate(vectors.tolist())), 40, 10)
    ]


def test_empty_table(spark):
    corpus_df = quantize(table(spark, SCHEMA, []))
    assert search(corpus_df, corpus_df).collect() == []
