"""Tests for the positional index and benchmark contamination detection."""

import random
import re

import pytest

from riskweave.llm.decontamination import measure_contamination, drop_contaminated
from riskweave.llm.phrase_index import PhraseIndex
from tests.llm.corpora import documents, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = generate_text("question", 20)


def is_subsequence(phrase, words):
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def find_contaminated_positions(words, item, window, slop):
    """Return the word positions in every minimal span that matches an n-gram of the item, by brute force."""
    size, positions = min(window, len(item)), set()
    for phrase in (
        item[offset : offset + size]
        for offset in range(len(item) - size + 1 if size else 0)
    ):
        for start in range(len(words)):
            for end in range(start + size, min(start + size + slop, len(words)) + 1):
                span = words[start:end]
                if (
                    is_subsequence(phrase, span)
                    and not is_subsequence(phrase, span[1:])
                    and not is_subsequence(phrase, span[:-1])
                ):
                    positions.update(range(start, end))
    return positions


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    docs = [
        (i, " ".join(rng.choices("aabbcdé", k=rng.randint(0, 30)))) for i in range(60)
    ]
    items = [(i, " ".join(rng.choices("abcdéz", k=i % 8))) for i in range(24)]
    index = PhraseIndex.build(
        documents(spark, docs), str(tmp_path / "index"), segment_bytes=150
    )
    actual = index.search(
        table(spark, ITEMS_SCHEMA, items), window=4, slop=slop, block_bytes=100
    ).collect()

    expected = set()
    for doc_id, text in docs:
        for item_id, item in items:
            positions = find_contaminated_positions(text.split(), item.split(), 4, slop)
            mask = "".join(
                "x" if position in positions else " " for position in range(30)
            )
            expected.update(
                (doc_id, item_id, *match.span()) for match in re.finditer("x+", mask)
            )
    assert sorted(
        (row.doc_id, row.item_id, row.start, row.end) for row in actual
    ) == sorted(expected)


def test_contamination_report_handles_edge_cases(spark, strained, tmp_path):
    excerpt = QUESTION.split()[:13]
    rows = [
        (1, ", ".join(excerpt).upper()),
        (1, ", ".join(excerpt).upper()),
        (2, " ".join(excerpt[:12])),
        (3, f"{QUESTION} {generate_text(3, 380)}"),
        (4, f"{QUESTION} {generate_text(4, 381)}"),
        (5, f"{generate_text(5, 200_000)} Short_item"),
        (6, ""),
        (7, None),
        (None, "no name"),
    ]
    items = table(
        spark,
        ITEMS_SCHEMA,
        [
            (9, QUESTION),
            (9, QUESTION),
            (10, QUESTION),
            (11, "short item"),
            (None, "no name"),
        ],
    )
    items = items.union(table(spark, ITEMS_SCHEMA, [(12, None), (13, "?!")]))
    docs = documents(spark, rows, ["segment", "n_words", "text_hash", "row"])
    report = (
        measure_contamination(PhraseIndex.build(docs, str(tmp_path / "index")), items)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.doc_id, row.n_words, row.n_hit, row["items"], row.contaminated)
        for row in report
    ] == [
        (None, 2, 2, [], True),
        (1, 13, 13, [9, 10], True),
        (1, 13, 13, [9, 10], True),
        (2, 12, 0, [], False),
        (3, 400, 20, [9, 10], True),
        (4, 401, 20, [9, 10], False),
        (5, 200_002, 2, [11], False),
        (6, 0, 0, [], False),
        (7, 0, 0, [], False),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted((row.doc_id, row.text_hash) for row in clean_df.collect()) == [
        (n, "own") for n in (2, 4, 5, 6, 7)
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, QUESTION)])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
