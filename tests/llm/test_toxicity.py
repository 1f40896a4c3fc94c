"""Tests for the subsequence kernel and toxicity model. The insults are synthetic test data."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskweave.llm.string_kernel import SubsequenceKernel
from riskweave.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import documents, generate_text, table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["nitwit", "dimwitted", "blockhead"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 5)} {INSULTS[n % 3] if n % 4 == 0 else 'fine'} {generate_text(-n, 4)}.",
        )
        for n in range(1, 600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(1, 600)] + [
        (4, 1),
        (None, 1),
        (5, None),
        (700, 1),
        (701, 1),
    ]
    docs_df = documents(spark, [*rows, (700, None), (None, "no id")], ["toxic", "word"])
    return fit_toxicity(
        docs_df,
        table(spark, LABELS_SCHEMA, labels),
        ToxicitySettings(max_examples=300, landmarks=100),
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (skips := indices[-1] - indices[0] - 2) <= 4:
                weights["".join(padded[index] for index in indices)] += 0.5**skips
        norm = math.hypot(*weights.values())
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    words = ["banana", "bandana", "ananas", "a", "", "größe🙂", "aaaaaaaaaaaa"]
    expected = [
        [
            sum(w * extract_features(b)[u] for u, w in extract_features(a).items())
            for b in words
        ]
        for a in words
    ]
    assert np.allclose(SubsequenceKernel(3, 0.5, 4).matrix(words, words), expected)


def test_drops_obfuscated_insults_and_keeps_unseen_clean_texts(spark, model):
    variants = ["NITWIT", "n.i.t.w.i.t", "n i t w i t", "nit-wit!"]
    variants += ["nitxwit", "dimmwitted", "block7head", "blockheads"]
    toxic = [
        (i, f"{generate_text(i + 900, 6)} {word} {generate_text(i, 6)}")
        for i, word in enumerate(variants)
    ]
    clean = [(i, generate_text(i, 60)) for i in range(1000, 1100)]
    actual = drop_toxic(
        documents(spark, toxic + clean, ["score", "original"]), model, 0.3
    ).collect()
    assert sorted(map(tuple, actual)) == [(*row, "own", "own") for row in clean]


def test_scoring_handles_edge_cases(spark, model):
    long_text = ". ".join(generate_text(i, 10) for i in range(5000))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, f"{long_text}. nitwit"),
        (5, long_text),
        (6, "x" * 100_000),
        (None, "nitwit"),
    ]
    scored_rows = score_toxicity(
        documents(spark, rows + rows[:1], ["result", "score"]), model
    ).collect()
    assert len(scored_rows) == len(rows) + 1 and all(
        row.result == "own" for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[1] == scores[2] == scores[3] == 0
    assert max(scores[5], scores[6]) < 0.3 <= min(scores[4], scores[None])
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    model.to_table(spark).write.parquet(str(tmp_path / "model"))
    loaded_model = ToxicityModel.from_table(spark.read.parquet(str(tmp_path / "model")))
    docs_df = documents(spark, [(1, "what a dimwit")])
    assert (
        score_toxicity(docs_df, loaded_model).collect()
        == score_toxicity(docs_df, model).collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_drops_no_rows_when_trained_without_toxic_labels(spark, labels):
    docs_df = documents(spark, [(1, "nitwit")])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, labels)), 0.3
        ).count()
        == 1
    )
