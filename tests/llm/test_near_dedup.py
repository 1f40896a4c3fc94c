"""Tests for circulant MinHash and for near-duplicate grouping against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from riskweave.llm.minhash import ShingleSets, MinHashSettings
from riskweave.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import documents, generate_text


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def build_shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def cluster_brute_force(shingles, threshold):
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= threshold * len(
            shingles[left] | shingles[right]
        ):
            min_id, max_id = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return group_ids


@pytest.mark.parametrize("size", [5, 50, 1000])
def test_signature_and_band_collision_rates_match_independent_hashes(size):
    word_lists = [[f"{pair}:{i}" for i in range(size)] for pair in range(400)]
    shingles = ShingleSets.of(
        pa.array(
            [
                " ".join(part)
                for words in word_lists
                for part in (words, words[: size * 4 // 5])
            ]
        ),
        1,
    )
    signatures = shingles.signatures(175, seed=0)
    bands = shingles.band_keys(MinHashSettings())
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    band_matches = (bands[::2] == bands[1::2]).sum(axis=1)
    assert band_matches.min() > 0
    assert band_matches.mean() == pytest.approx(35 * 0.8**5, rel=0.05)
    assert band_matches.var() < 1.25 * 35 * 0.8**5 * (1 - 0.8**5)


def test_groups_match_brute_force_clustering(spark, strained):
    original = generate_text("original", 100)
    passage = generate_text("passage", 80)
    edit_chain = [generate_text("chain", 100)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    unique_words = [f"w{i}" for i in range(22)]
    texts = [
        *edit_chain,
        *(apply_random_edits(original, i, i % 5) for i in range(70)),
        *(f"{passage} {generate_text(i, 4 + i)}" for i in range(30)),
        *(" ".join(unique_words[:count]) for count in (22, 19, 15)),
        *[
            "Two Words",
            "two\twords\n",
            "É",
            "é",
            "",
            " ",
            None,
            generate_text("long", 60_000),
            generate_text("long", 59_000),
        ],
    ]
    random.Random(0).shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    shingles = {doc_id: build_shingle_set(text, 3) for doc_id, text in rows}
    expected = cluster_brute_force(shingles, Fraction(85, 100))

    actual = find_near_duplicate_groups(
        documents(spark, rows), MinHashSettings(3, 0.85), tile_shingles=600
    ).collect()
    assert {
        row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in actual
    } == {
        doc_id: (len(shingles[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in expected.items()
    }


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text("text", 200)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 0, 2)),
        (2, apply_random_edits(text, 0, 2)),
        (7, "a"),
        (7, "b"),
        (8, None),
        (None, text),
    ]
    docs_df = documents(spark, rows, ["kept", "text_hash", "node", "row"])
    deduped_df = drop_near_duplicates(docs_df).orderBy("doc_id")
    assert deduped_df.columns == docs_df.columns
    assert [(row.doc_id, row.kept) for row in deduped_df.collect()] == [
        (doc_id, "own") for doc_id in (None, 2, 7, 8)
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
