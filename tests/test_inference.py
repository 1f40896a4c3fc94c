"""Test saved-model inference on Spark against a NumPy reference implementation."""

import logging
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskweave.network.activation import Dropout, apply_relu_dropout
from riskweave.network.inference import normalize_first_layer, score
from riskweave.network.model import RiskModel
from riskweave.network.rescoring import ScoreTable
from riskweave.operators.blocks import BLOCK_BYTES_SETTING
from riskweave.operators.graph import links
from riskweave.plans import features_sql, graph, scoring
from riskweave.session import override_sql_settings
from riskweave.sources.store import Store
from riskweave.sources.tables import Tables
from tests.support import brute_force
from tests.support.brute_force import DenseGraph, load_saved_tensors, load_stored_graph
from tests.support.compare import assert_rows, collect_as_dict
from tests.support.datasets import (
    make_edge_case_tables,
    make_dataframe,
    raw_transfers,
    write_tables,
)


@pytest.fixture
def dense(data):
    return load_stored_graph(data)


@pytest.fixture
def logits(data, dense):
    return dense.forward(load_saved_tensors(data))[0]


def test_graph_layer(spark, data, dense):
    _, layers = dense.forward(load_saved_tensors(data))
    assert_rows(
        scoring.graph_layer(spark, data.folder), dense.rows(layer_output=layers[0]["z"])
    )


def test_batch_norm_in_training_mode(spark, data, dense, tmp_path):
    tensors = load_saved_tensors(data)
    first_layer = dense.forward(tensors, training=True)[1][0]
    expected = [
        {
            "unit": unit,
            "batch_mean": z.mean(),
            "batch_var": z.var(),
            "running_mean": 0.9 * tensors["bn1.mean"][unit] + 0.1 * z.mean(),
            "running_var": 0.9 * tensors["bn1.var"][unit] + 0.1 * z.var(ddof=1),
            "min_output": y.min(),
            "max_output": y.max(),
        }
        for unit, (z, y) in enumerate(zip(first_layer["z"].T, first_layer["y"].T))
    ]
    assert_rows(scoring.batch_norm_training(spark, data.folder, tmp_path), expected)
    assert_rows(
        Store(spark, tmp_path).read("normalized"), dense.rows(features=first_layer["y"])
    )


def test_embeddings(spark, data, dense):
    _, layers = dense.forward(load_saved_tensors(data))
    assert_rows(
        scoring.account_embeddings(spark, data.folder),
        dense.rows(embedding=layers[2]["h"]),
    )


def test_graph_inference(spark, data, dense, logits):
    expected = dense.rows(
        logit_0=logits[:, 0],
        logit_1=logits[:, 1],
        probability=brute_force.probability(logits),
        predicted=logits.argmax(axis=1),
    )
    assert_rows(scoring.graph_inference(spark, data.folder), expected)


def test_scores_accounts_without_transfers(spark, idle):
    scores = collect_as_dict(
        scoring.graph_inference(spark, idle.folder), "acct", "probability"
    )
    assert scores == pytest.approx(
        load_stored_graph(idle).probabilities(load_saved_tensors(idle))
    )


@pytest.mark.parametrize("known", ["", "a", "abcdef"])
def test_scores_blocks_with_no_accounts_or_no_links(spark, known):
    pairs = [("a", "b"), ("a", "a"), ("c", "x"), ("x", "y"), ("y", "y"), ("z", "a")]
    vectors = {acct: [float(ord(acct) - 99), 1.0] for acct in known}
    model = RiskModel.random(2, 4)
    with override_sql_settings(spark, {BLOCK_BYTES_SETTING: "500"}):
        scores_df = score(
            make_dataframe(spark, "saved_features", vectors.items()),
            links(raw_transfers(spark, pairs)),
            model,
        )
    expected = DenseGraph(vectors, pairs).probabilities(model.tensors) if known else {}
    assert collect_as_dict(scores_df, "acct", "probability") == pytest.approx(expected)


@pytest.mark.parametrize(
    "query",
    [
        scoring.neighbor_mean,
        scoring.relu_dropout,
        scoring.evaluate_saved_model,
        scoring.review_queue,
        scoring.explain_flagged_accounts,
        graph.approx_three_hop_reach,
    ],
)
def test_empty_feature_store_returns_no_rows(spark, tmp_path, query):
    data = write_tables(tmp_path, make_edge_case_tables() | {"saved_features": []})
    assert query(spark, data.folder).collect() == []


@pytest.mark.parametrize("accounts", [0, 1])
def test_batch_norm_requires_at_least_two_accounts(spark, accounts):
    nodes = make_dataframe(spark, "saved_features", [("a", [1.0])][:accounts])
    with pytest.raises(ValueError, match="at least two accounts"):
        normalize_first_layer(
            nodes, links(raw_transfers(spark, [])), RiskModel.random(1, 2)
        )


def test_fresh_transfers_are_scored_with_saved_scaler(spark, data, caplog):
    vectors = {
        row["acct"]: row["features"]
        for row in data.sql(features_sql.APPLY_SAVED_SCALER).to_pylist()
    }
    scores = DenseGraph(vectors, data.pairs()).probabilities(load_saved_tensors(data))
    expected = [
        {"acct": acct, "probability": value, "label": int(value > 0.5)}
        for acct, value in scores.items()
    ]
    with caplog.at_level(logging.WARNING):
        assert_rows(scoring.score_fresh_transfers(spark, data.folder), expected, 1e-7)
    assert "'ATM'" in caplog.text


def test_label_counts(spark, data, dense):
    scores = dense.probabilities(load_saved_tensors(data))
    counts = Counter(
        sorted(int(scores.get(row["acct"], 0) > 0.5) for row in data.rows("targets"))
    )
    expected = [
        {"label": label, "target_rows": row_count, "frequency_rank": rank}
        for rank, (label, row_count) in enumerate(counts.most_common(), start=1)
    ]
    assert_rows(scoring.predicted_label_counts(spark, data.folder), expected)


def test_evaluation(spark, data, dense, logits):
    expected = []
    for split in set(dense.splits):
        split_logits = logits[dense.splits == split]
        labels = dense.labels[dense.splits == split]
        counts = brute_force.compute_confusion_counts(
            split_logits.argmax(axis=1), labels
        )
        auc = brute_force.pairwise_auc(
            1 / (1 + np.exp(split_logits[:, 0] - split_logits[:, 1])), labels
        )
        sizes = {
            "split": split,
            "accounts": len(labels),
            "positives": int(labels.sum()),
        }
        expected.append(
            sizes
            | counts
            | {"auc": auc}
            | brute_force.compute_classification_metrics(**counts)
        )
    assert_rows(scoring.evaluate_saved_model(spark, data.folder), expected)


def test_weighted_loss(spark, data, dense, logits):
    expected = [
        {
            "split": split,
            "accounts": size,
            "weight_sum": dense.weights(split).sum(),
            "loss": dense.loss(logits, split),
        }
        for split, size in Counter(dense.splits).items()
    ]
    assert_rows(scoring.weighted_log_loss(spark, data.folder), expected)


def test_threshold_sweep(spark, data, dense, logits):
    val_mask = dense.splits == "validation"
    expected = []
    for percent in range(1, 100):
        counts = brute_force.compute_confusion_counts(
            brute_force.probability(logits[val_mask]) > percent / 100,
            dense.labels[val_mask],
        )
        expected.append(
            {
                "threshold_pct": percent,
                **counts,
                **brute_force.compute_classification_metrics(**counts),
                "is_best": False,
            }
        )
    max(expected, key=lambda row: row["f1"])["is_best"] = True
    assert_rows(scoring.threshold_sweep(spark, data.folder), expected)


def test_review_queue_ranks_unalerted_accounts_by_risk(spark, data, dense, logits):
    margins = logits[:, 1] - logits[:, 0]
    probabilities = brute_force.probability(logits)
    queue = sorted(
        np.flatnonzero(dense.labels == 0),
        key=lambda node: (-margins[node], dense.accounts[node]),
    )[:40]
    expected = [
        {
            "acct": dense.accounts[node],
            "queue_rank": rank,
            "probability": probabilities[node],
            "degree": len(dense.adjacent[node]),
            "alerted_neighbors": int(dense.labels[dense.adjacent[node]].sum()),
        }
        for rank, node in enumerate(queue, start=1)
    ]
    assert_rows(scoring.review_queue(spark, data.folder, size=40), expected)


def test_contributions_sum_to_log_odds(spark, data, dense, logits):
    attributions = defaultdict(list)
    for row in scoring.explain_flagged_accounts(spark, data.folder).collect():
        attributions[row.acct].append(row)
    margins = {
        acct: margin
        for acct, margin in zip(dense.accounts, logits[:, 1] - logits[:, 0])
        if margin > 0
    }
    assert margins
    assert {
        acct: sum(row.contribution for row in rows)
        for acct, rows in attributions.items()
    } == pytest.approx(margins)
    for acct, rows in attributions.items():
        counterparties = sorted(
            (row.rank, row.name, row.contribution)
            for row in rows
            if row.kind == "counterparty"
        )
        assert len(counterparties) == min(5, len(dense.neighbors[acct]))
        assert {name for _, name, _ in counterparties} <= dense.neighbors[acct]
        assert [contrib for _, _, contrib in counterparties] == sorted(
            (contrib for _, _, contrib in counterparties), reverse=True
        )
        assert sum(row.kind == "feature" for row in rows) == 5


def test_feature_contribution_is_gradient_times_input_for_isolated_account(spark, idle):
    tensors = load_saved_tensors(idle)
    vectors = load_stored_graph(idle).vectors
    scaler = {row["feature_name"]: row for row in idle.rows("saved_scaler")}
    top_features = (
        scoring.explain_flagged_accounts(spark, idle.folder)
        .filter("kind = 'feature' AND rank = 1")
        .collect()
    )
    assert top_features
    for row in top_features:
        feature = scaler[row.name]
        vector = np.array(vectors[row.acct])
        perturbed = vector.copy()
        perturbed[feature["feature_pos"]] *= 1 + 1e-6
        before, after = DenseGraph({"before": vector, "after": perturbed}, []).forward(
            tensors
        )[0] @ [-1, 1]
        assert row.contribution == pytest.approx((after - before) / 1e-6, abs=1e-6)
        unscaled = (
            vector[feature["feature_pos"]] * feature["scale_value"]
            + feature["mean_value"]
        )
        assert row.value == pytest.approx(unscaled)


def test_rescoring_changes_only_accounts_near_new_links(
    spark, strained, tmp_path, monkeypatch
):
    chain = [(f"{i:02d}", f"{i + 1:02d}") for i in range(19)]
    new_links = [("00", "10"), ("16", "15"), ("19", "unknown")]
    vectors = {f"{i:02d}": [i / 4, -1.0, i % 3] for i in range(20)}
    nodes = make_dataframe(spark, "saved_features", vectors.items())
    model = RiskModel.random(3, 8)

    table = ScoreTable(spark, tmp_path)
    table.score_all(nodes, links(raw_transfers(spark, chain)), model)
    scored_accounts = set()

    def score_spy(subgraph_nodes, subgraph_edges, model):
        scored_accounts.update(row.acct for row in subgraph_nodes.collect())
        return score(subgraph_nodes, subgraph_edges, model)

    monkeypatch.setattr("riskweave.network.rescoring.score", score_spy)
    changes_df = table.follow_new_links(
        nodes, links(raw_transfers(spark, chain + new_links)), model
    )

    old, new = (
        DenseGraph(vectors, pairs).probabilities(model.tensors)
        for pairs in (chain, chain + new_links)
    )
    affected = ["00", "01", "02", "08", "09", "10", "11", "12"]
    assert collect_as_dict(changes_df, "acct", "old_probability") == pytest.approx(
        {acct: old[acct] for acct in affected}
    )
    assert collect_as_dict(changes_df, "acct", "new_probability") == pytest.approx(
        {acct: new[acct] for acct in affected}
    )
    assert collect_as_dict(table.read(), "acct", "probability") == pytest.approx(
        new, abs=1e-12
    )
    assert set(vectors) - scored_accounts == {"16", "17", "18", "19"}


def test_dropout_drops_half_of_each_feature_and_is_deterministic(spark, given):
    folder = given("sf0.01").folder
    result = scoring.relu_dropout(spark, folder).orderBy("acct").collect()
    features_df = Tables(spark, folder).saved_features
    relu_out, dropout_out = (
        np.array([row[name] for row in result])
        for name in ("scoring_values", "training_values")
    )
    assert np.array_equal(
        relu_out,
        np.maximum([row.features for row in features_df.orderBy("acct").collect()], 0),
    )
    assert np.all((dropout_out == 0) | (dropout_out == 2 * relu_out))
    for num_positive, num_kept in [
        *zip((relu_out > 0).sum(0), (dropout_out > 0).sum(0)),
        ((relu_out > 0).sum(), (dropout_out > 0).sum()),
    ]:
        assert abs(num_kept - num_positive / 2) <= 3 * np.sqrt(num_positive)

    def run_dropout(epoch):
        values = apply_relu_dropout("features", Dropout(seed=42, epoch=epoch))
        return np.array(
            [
                row[1]
                for row in sorted(
                    features_df.repartition(5).select("acct", values).collect()
                )
            ]
        )

    assert np.array_equal(run_dropout(1), dropout_out)
    assert np.mean((run_dropout(2) == dropout_out)[relu_out > 0]) == pytest.approx(
        0.5, abs=0.02
    )


def test_rejects_model_with_mismatched_feature_count(spark, awkward):
    tables = Tables(spark, awkward.folder)
    with pytest.raises(ValueError, match="takes 3 features"):
        score(tables.saved_features, tables.links, RiskModel.random(3))


def test_rejects_incomplete_model():
    tensors = RiskModel.random(3, 4).tensors | {"conv2.bias": np.zeros(5)}
    del tensors["bn2.var"]
    with pytest.raises(ValueError, match="bn2.var, conv2.bias"):
        RiskModel(tensors)
