"""Tests for the shuffle, write and memory footprint of the network's jobs, using a synthetic graph and features."""

import pickle
import time
import tracemalloc
import uuid
from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from riskweave.network.activation import Dropout
from riskweave.network.inference import (
    LowerLayers,
    describe_outputs,
    build_input_blocks,
    normalized_outputs,
)
from riskweave.network.investigation import explain_scores
from riskweave.network.model import HIDDEN_WIDTH, RiskModel
from riskweave.network.rescoring import ScoreTable
from riskweave.operators import pagerank, routing
from riskweave.operators.blocks import BLOCK_BYTES_SETTING, cut_into_blocks
from riskweave.operators.connectivity import k_hop_neighborhood
from riskweave.operators.graph import links
from riskweave.operators.key_filter import KeyBloomFilter
from riskweave.operators.ring_history import build_ring_history
from riskweave.plans import scoring
from riskweave.session import truncate_plan, override_sql_settings
from riskweave.sources.scratch import write_scratch
from riskweave.sources.tables import Tables
from riskweave.streaming.screening import WatchlistTransfers
from tests.support.brute_force import load_saved_tensors, load_stored_graph
from tests.support.compare import assert_rows
from tests.support.datasets import write_tables

ACCOUNTS, FEATURES = 3000, 12

# Total size in bytes of one hidden vector per account.
HIDDEN_BYTES = ACCOUNTS * HIDDEN_WIDTH * 8


@pytest.fixture(scope="module")
def sparse(tmp_path_factory):
    """Write a graph with random links, a hub, a self-loop and an account without features."""
    rng = np.random.default_rng(0)
    pairs = [
        *rng.integers(ACCOUNTS, size=(2 * ACCOUNTS, 2)),
        *((0, n) for n in range(0, ACCOUNTS + 1, 2)),
    ]
    tensors = RiskModel.random(FEATURES).tensors
    tables = {
        "transfers": [
            (n, str(a), str(b), 1.0, "2024-01-05", "12:00:00", "web")
            for n, (a, b) in enumerate(pairs)
        ],
        "alerts": [(str(n),) for n in range(1, ACCOUNTS, 10)],
        "saved_features": [
            (str(n), rng.normal(size=FEATURES).tolist()) for n in range(ACCOUNTS)
        ],
        "saved_scaler": [(f"feature_{n}", n, 0.0, 1.0) for n in range(FEATURES)],
        "saved_model": [
            (name, tensor.shape, tensor.ravel().tolist())
            for name, tensor in tensors.items()
        ],
    }
    return write_tables(tmp_path_factory.mktemp("sparse"), tables)


@pytest.fixture
def tables(spark, sparse):
    return Tables(spark, sparse.folder)


@contextmanager
def capture_io_metrics(spark):
    """Yield metrics for the enclosed jobs, populated on exit: ``stages``, bytes ``shuffled`` and bytes ``written``."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job).stageIds
    }
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.written = sum(stage.outputBytes() for stage in stages)
    metrics.stages = stages


def test_feature_importance_does_not_shuffle_hidden_vectors_per_feature(
    spark, sparse, monkeypatch
):
    with capture_io_metrics(spark) as metrics:
        single_pass_result = scoring.model_feature_importance(
            spark, sparse.folder
        ).toArrow()
    assert len(single_pass_result) == FEATURES
    assert 0 < metrics.shuffled < 2 * HIDDEN_BYTES
    monkeypatch.setattr("riskweave.network.importance._FEATURES_PER_PASS", 7)
    assert_rows(
        scoring.model_feature_importance(spark, sparse.folder), single_pass_result
    )


def test_explanations_write_vectors_only_for_flagged_neighborhoods(
    spark, sparse, tables
):
    scores = load_stored_graph(sparse).probabilities(load_saved_tensors(sparse))
    threshold = float(np.mean(sorted(scores.values())[-21:-19]))
    with capture_io_metrics(spark) as metrics:
        df = explain_scores(
            tables.saved_features,
            tables.links,
            tables.model,
            tables.scaler,
            threshold=threshold,
        )
        explained_accounts = {row.acct for row in df.collect()}
    assert explained_accounts == {
        acct for acct, score in scores.items() if score > threshold
    }
    assert 0 < metrics.written < HIDDEN_BYTES / 5


def test_rescoring_does_not_shuffle_hidden_vectors(spark, tables, tmp_path):
    scores = ScoreTable(spark, tmp_path)
    with capture_io_metrics(spark) as metrics:
        scores.score_all(
            tables.saved_features, tables.links.filter("dst != '998'"), tables.model
        )
        changes = scores.follow_new_links(
            tables.saved_features, tables.links, tables.model
        )
    assert changes.count() > ACCOUNTS / 2
    assert 0 < metrics.shuffled < 2 * HIDDEN_BYTES


def test_neighbor_sum_does_not_materialize_a_row_per_link():
    ids = pa.array(map(str, range(200)))
    rows = np.ones((200, HIDDEN_WIDTH))
    anchors, spokes = np.divmod(np.arange(200 * 200), 200)
    columns = {"peer": [1] * len(spokes), "role": [routing.SPOKE] * len(spokes)}
    routes = routing.plan_routes(
        0,
        2,
        ids,
        pa.table(columns | {"anchor": ids.take(anchors), "spoke": ids.take(spokes)}),
    )
    tracemalloc.start()
    sums = routing.combine_rows(routes.send, rows, np.add)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (sums == 200).all() and peak_bytes < 10 * rows.nbytes


def test_pagerank_block_size_accounts_for_edge_layout(spark, monkeypatch):
    block_counts = []
    num_edges = 2000 * spark.sparkContext.defaultParallelism

    def cut_into_blocks_spy(*args, **kwargs):
        blocks = cut_into_blocks(*args, **kwargs)
        block_counts.append(blocks.count)
        return blocks

    monkeypatch.setattr(pagerank, "cut_into_blocks", cut_into_blocks_spy)
    cycle = spark.range(num_edges).selectExpr(
        "string(id)", f"string((id + 1) % {num_edges})", "1L"
    )
    with override_sql_settings(spark, {BLOCK_BYTES_SETTING: "512000"}):
        ranks = (
            pagerank.pagerank(cycle.toDF("from_acct", "to_acct", "txns"))
            .toArrow()["pagerank"]
            .to_numpy()
        )
    assert ranks == pytest.approx(np.full(num_edges, 1 / num_edges))
    assert num_edges / block_counts[0] <= 1000


@pytest.mark.parametrize("query", [scoring.graph_inference, scoring.account_embeddings])
def test_scoring_shuffles_less_than_one_hidden_vector_per_account(spark, sparse, query):
    with capture_io_metrics(spark) as metrics:
        assert len(query(spark, sparse.folder).collect()) == ACCOUNTS
    assert 0 < metrics.shuffled < HIDDEN_BYTES


def test_dropout_is_seeded_once_per_block_with_reproducible_masks(monkeypatch):
    model = RiskModel.random(FEATURES)
    dropout = Dropout(seed=1, epoch=2)
    seeds = []
    seed_sequence = np.random.SeedSequence
    inputs = np.random.default_rng(0).normal(size=(ACCOUNTS, 2 * FEATURES))
    keys = np.arange(ACCOUNTS)
    values = model.layer(1).apply(inputs)
    expected = values * dropout.gate(values, keys, layer=1)
    monkeypatch.setattr(
        np.random,
        "SeedSequence",
        lambda entropy: seeds.append(entropy) or seed_sequence(entropy),
    )
    hidden = LowerLayers(model.layer(1), model.layer(2), dropout).hidden(
        SimpleNamespace(inputs=inputs, keys=keys)
    )
    assert np.abs(hidden - expected).max() < 1e-12
    assert seeds == [[1, 2, 1]]


@pytest.mark.parametrize("spokes", [[], ["a", "c", "a", "unknown", "d"]])
def test_per_slot_matrix_product_matches_per_account_product(spokes):
    anchors = pa.array(["x", "x", "y", "z", "x"][: len(spokes)], pa.string())
    columns = {
        "peer": np.ones(len(spokes), int),
        "role": np.full(len(spokes), routing.SPOKE),
    }
    endpoints = pa.table(
        columns | {"anchor": anchors, "spoke": pa.array(spokes, pa.string())}
    )
    route = routing.plan_routes(0, 2, pa.array(list("abcd")), endpoints).receive
    rng = np.random.default_rng(0)
    hidden = rng.normal(size=(4, 3))
    slots = rng.normal(size=(len(anchors.unique()), 3))
    per_slot = (
        routing.combine_rows(
            routing.transpose_grouping(route, len(slots)), hidden, np.add
        ).T
        @ slots
    )
    assert per_slot == pytest.approx(
        hidden.T @ routing.combine_rows(route, slots, np.add), abs=1e-12
    )


def track_duplicate_link_inputs(module, monkeypatch):
    """Spy on ``module.links`` and return a list that records the number of duplicate input pairs per call."""
    duplicate_counts = []

    def links_spy(df):
        duplicate_counts.append(
            df.count() - df.select("from_acct", "to_acct").distinct().count()
        )
        return links(df)

    monkeypatch.setattr(module, "links", links_spy)
    return duplicate_counts


@pytest.fixture(scope="module")
def repetitive(tmp_path_factory):
    """Write a single-month dataset with many transfers for each of five account pairs."""
    tensors = RiskModel.random(1).tensors
    tables = {
        "transfers": [
            (n, str(n % 5), str((n + 1) % 5), 1.0, "2024-01-05", "12:00:00", "web")
            for n in range(100)
        ],
        "registrations": [],
        "dated_alerts": [],
        "saved_scaler": [("net_flow", 0, 0.0, 1.0)],
        "saved_model": [
            (name, tensor.shape, tensor.ravel().tolist())
            for name, tensor in tensors.items()
        ],
    }
    return write_tables(tmp_path_factory.mktemp("repetitive"), tables)


def test_blocks_are_shuffled_with_lossless_compression(spark):
    features_expr = f"transform(sequence(1, {FEATURES}), n -> sqrt(n + pmod(hash(id, n), 4))) AS features"
    nodes = spark.range(ACCOUNTS).selectExpr("string(id) AS acct", features_expr)
    blocks = build_input_blocks(nodes, spark.sql("SELECT '0' AS src, '1' AS dst")).bare
    assert (
        blocks.parts[0].map(lambda record: len(pickle.dumps(record))).sum()
        < ACCOUNTS * FEATURES * 8 / 3
    )
    restored = blocks.rows(
        lambda block: {"features": block.features}, "features array<double>"
    )
    assert sorted(restored.collect()) == sorted(nodes.collect())


@pytest.mark.parametrize(("words", "most_passing"), [(1, 5000), (1000, 600)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passing
):
    bloom_filter = KeyBloomFilter.of(
        spark.range(500).selectExpr("string(id) AS acct"), words=words
    )
    df = spark.range(5000).selectExpr(
        "id", "string(id) AS src", "if(id % 2 = 0, string(id), NULL) AS dst"
    )
    any_match_ids = {row.id for row in bloom_filter.in_any(df, "src", "dst").collect()}
    all_match_ids = {row.id for row in bloom_filter.in_all(df, "src", "dst").collect()}
    assert (
        set(range(500)) <= any_match_ids
        and set(range(0, 500, 2)) <= all_match_ids <= any_match_ids
    )
    assert len(any_match_ids) <= most_passing and bloom_filter.bitmap.count() <= words


UNRELATED_ACCOUNT_COUNT = 100_000


@pytest.fixture
def crowd(spark):
    """Yield transfers a -> b and b -> a plus many unrelated ones, with automatic broadcast joins disabled."""
    transfers = spark.range(UNRELATED_ACCOUNT_COUNT + 2, numPartitions=2).selectExpr(
        "id AS txn_id",
        "CASE id WHEN 0 THEN 'a' WHEN 1 THEN 'b' ELSE md5(string(id)) END AS from_acct",
        "CASE id WHEN 0 THEN 'b' WHEN 1 THEN 'a' ELSE md5(string(-id)) END AS to_acct",
        "1d AS amount",
        "date '2024-01-05' AS transfer_date",
    )
    with override_sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield transfers


def test_k_hop_search_from_few_accounts_shuffles_only_their_edges(spark, crowd):
    edges = crowd.selectExpr("from_acct AS src", "to_acct AS dst")
    with capture_io_metrics(spark) as metrics:
        distances = dict(
            k_hop_neighborhood(
                edges, spark.sql("SELECT 'a' AS acct"), 2, write_scratch
            ).collect()
        )
    assert distances == {"a": 0, "b": 1}
    assert 0 < metrics.shuffled < UNRELATED_ACCOUNT_COUNT


def test_normalization_keeps_one_copy_of_block_outputs_in_memory():
    model = RiskModel.random(FEATURES)
    inputs = np.random.default_rng(0).normal(size=(10 * ACCOUNTS, 2 * FEATURES))
    layer, norm = model.layer(1), model.norm(1)
    tracemalloc.start()
    (count, _, sum_sq_dev), minimums, _ = describe_outputs(inputs, layer)
    normalized = normalized_outputs(inputs, layer, norm)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    outputs = layer.apply(inputs)
    assert sum_sq_dev / count == pytest.approx(
        outputs.var(axis=0)
    ) and minimums == pytest.approx(outputs.min(axis=0))
    assert (
        np.array_equal(normalized, norm.apply(outputs))
        and peak_bytes < 1.1 * outputs.nbytes
    )


def test_fresh_scoring_derives_links_from_aggregated_pairs(
    spark, repetitive, monkeypatch
):
    duplicate_counts = track_duplicate_link_inputs(scoring, monkeypatch)
    assert scoring.score_fresh_transfers(spark, repetitive.folder).count() == 5
    assert duplicate_counts == [0]


def test_watchlist_shuffles_only_candidate_transfers(spark, crowd, tmp_path):
    job = WatchlistTransfers(
        spark, str(tmp_path), spark.sql("SELECT 'a' AS acct, 'alerted' AS status")
    )
    findings = []
    with capture_io_metrics(spark) as metrics:
        job.write(
            crowd, SimpleNamespace(write=lambda name, df: findings.extend(df.collect()))
        )
    assert sorted(findings) == [
        (0, "a", "b", "alerted", "clear"),
        (1, "b", "a", "clear", "alerted"),
    ]
    assert 0 < metrics.shuffled < UNRELATED_ACCOUNT_COUNT


def test_ring_history_shuffles_and_writes_only_links_between_suspects(spark, crowd):
    next_month = spark.sql("SELECT -1, 'x', 'y', 1d, date '2024-02-01'")
    with capture_io_metrics(spark) as metrics:
        history = build_ring_history(
            crowd.union(next_month),
            spark.sql("SELECT explode(array('a', 'b')) AS acct"),
            1,
        ).collect()
    assert [(row.ring, row.event) for row in sorted(history)] == [
        ("a", "formed"),
        ("a", "dissolved"),
    ]
    assert 0 < metrics.shuffled + metrics.written < 5 * UNRELATED_ACCOUNT_COUNT


def test_rings_shuffle_and_write_only_transfers_involving_suspects(
    spark, crowd, monkeypatch
):
    suspects = spark.sql("SELECT explode(array('a', 'b')) AS acct")
    transfers = crowd.union(
        spark.sql("VALUES (-1, 'x', 'a', 5d, NULL), (-2, 'b', 'y', 7d, NULL)")
    )
    monkeypatch.setattr(
        scoring,
        "Tables",
        lambda spark, folder: SimpleNamespace(transfers=transfers, alerts=suspects),
    )
    monkeypatch.setattr(scoring, "_suspects", lambda tables: suspects)
    with capture_io_metrics(spark) as metrics:
        members = scoring.suspect_rings(spark, "unused").collect()
    assert sorted(members) == [
        ("a", "a", 2, True, 1, 0, 5),
        ("b", "a", 2, True, 1, 7, 0),
    ]
    assert 0 < metrics.shuffled + metrics.written < 5 * UNRELATED_ACCOUNT_COUNT


def copied(rows, num_peers):
    """Serialize rows split evenly across peers and return the deserialized rows and the serialized size in bytes."""
    offsets = np.arange(num_peers) * len(rows) // num_peers
    routes = SimpleNamespace(
        peers=np.arange(num_peers), firsts=offsets, sent=np.arange(len(rows))
    )
    messages = [message for _, message in routing.serialize_replicas(routes, rows)]
    return routing.deserialize_replicas(messages, rows[:0]), len(pickle.dumps(messages))


@pytest.mark.parametrize("peers", [1, 20])
def test_single_precision_replicas_use_under_four_bytes_per_value(peers):
    rows = (
        np.random.default_rng(0)
        .normal(size=(ACCOUNTS, 40))
        .astype(np.float32)
        .astype(np.float64)
    )
    restored, size_bytes = copied(rows, peers)
    assert np.array_equal(restored, rows) and size_bytes < 4 * rows.size


@pytest.mark.parametrize("dtype", [np.float64, np.float32, np.int64])
@pytest.mark.parametrize("distinct", [4, 10**5])
def test_replica_serialization_is_lossless_and_compresses_repeated_values(
    dtype, distinct
):
    rng = np.random.default_rng(0)
    rows = rng.choice(
        np.frombuffer(rng.bytes(8 * distinct), dtype)[:distinct], (ACCOUNTS, FEATURES)
    )
    restored, size_bytes = copied(rows, 3)
    assert restored.tobytes() == rows.tobytes()
    assert size_bytes < rows.nbytes * (0.25 if distinct == 4 else 1.01)


def test_stored_embeddings_are_smaller_than_snappy_parquet(spark, sparse, tmp_path):
    embeddings = scoring.account_embeddings(
        spark, sparse.folder, str(tmp_path / "stored")
    )
    embeddings.coalesce(1).write.parquet(str(tmp_path / "plain"), compression="snappy")
    sizes = {
        path.name: sum(part.stat().st_size for part in path.rglob("*.parquet"))
        for path in tmp_path.iterdir()
    }
    assert 0 < sizes["stored"] < 0.95 * sizes["plain"]


def test_bloom_filter_has_low_false_positive_rate_with_several_keys_per_word(spark):
    bloom_filter = KeyBloomFilter.of(
        spark.range(5000).selectExpr("string(id) AS acct"), words=1000
    )
    candidates = bloom_filter.in_any(
        spark.range(5000 + UNRELATED_ACCOUNT_COUNT).selectExpr(
            "id", "string(id) AS src"
        ),
        "src",
    )
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and false_positives < 0.02 * UNRELATED_ACCOUNT_COUNT


@pytest.mark.parametrize(("broadcast_bytes", "shuffles"), [("10m", 0), ("-1", 1)])
def test_transfer_with_one_watchlisted_account_is_shuffled_at_most_once(
    spark, tmp_path, broadcast_bytes, shuffles
):
    pairs = [(str(n % 100), f"other-{n}")[:: 1 if n % 2 else -1] for n in range(10_000)]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    transfers = spark.createDataFrame(
        rows, "txn_id bigint, from_acct string, to_acct string"
    )
    # Truncate the plan so the planner has no size estimate, as with a watchlist built from scores.
    watchlist = truncate_plan(
        spark.range(100).selectExpr("string(id) AS acct", "'alerted' AS status")
    )
    with override_sql_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        job = WatchlistTransfers(spark, str(tmp_path), watchlist)
        findings = []
        with capture_io_metrics(spark) as metrics:
            job.write(
                transfers,
                SimpleNamespace(write=lambda name, df: findings.extend(df.collect())),
            )
    assert sorted(findings) == [
        (*row, *("alerted" if acct.isdigit() else "clear" for acct in row[1:]))
        for row in rows
    ]
    assert sum(
        stage.shuffleWriteRecords() for stage in metrics.stages
    ) <= 1.1 * shuffles * len(rows)


@pytest.mark.parametrize("words", [1, 4, 1000])
def test_watchlist_is_exact_for_skewed_keys_at_any_filter_saturation(
    spark, strained, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(KeyBloomFilter, "of", partial(KeyBloomFilter.of, words=words))
    statuses = {str(n): "alerted" if n % 2 else "suspected" for n in range(100)}
    pairs = [
        pair
        for n in range(300)
        for pair in [(n, n), (n, 7 * n % 300), (0, n), (n, 0), (n, 299)]
    ]
    rows = [(n, str(a), str(b)) for n, (a, b) in enumerate(pairs)] * 2
    watchlist = spark.createDataFrame(list(statuses.items()), ["acct", "status"])
    job = WatchlistTransfers(spark, str(tmp_path), watchlist)
    findings = []
    transfers = spark.createDataFrame(
        rows, "txn_id bigint, from_acct string, to_acct string"
    )
    job.write(
        transfers, SimpleNamespace(write=lambda name, df: findings.extend(df.collect()))
    )
    labeled_rows = [
        (n, a, b, statuses.get(a, "clear"), statuses.get(b, "clear"))
        for n, a, b in rows
    ]
    assert sorted(findings) == sorted(
        row for row in labeled_rows if row[3:] != ("clear", "clear")
    )
