"""Tests for content-defined line chunking and chunk deduplication."""

import re

import pytest
from pyspark.sql import functions as F

from riskweave.llm import line_dedup
from riskweave.llm.line_dedup import line_chunks, remove_repeated_chunks
from tests.llm.corpora import documents, get_physical_plan, generate_text


def generate_lines(seed, count):
    return [generate_text(f"{seed}:{line}", 4) for line in range(count)]


FOOTER = generate_lines("footer", 24)
ROWS = [
    *(
        (i, "\n".join(generate_lines(i, i) + FOOTER + generate_lines(-i, 3)))
        for i in range(1, 9)
    ),
    (9, "\n".join(generate_lines("twice", 20) * 2)),
    (10, "one\ntwo"),
    (11, "one\ntwo"),
    (11, "one\ntwo"),
    (12, "\n".join(generate_lines("long", 20_000))),
    (13, "alone"),
    (14, "alone"),
    (15, "\n \n"),
    (16, "\n \n"),
    (17, "S\nS\nC\r\n\nSé\n"),
    (18, ""),
    (19, None),
    (None, "one\ntwo"),
]


@pytest.fixture(scope="module")
def chunks(spark):
    return {
        row.text: row.chunks
        for row in line_chunks(documents(spark, ROWS), F.col("text")).collect()
    }


def reference_line_dedup():
    first_seen, deduped_texts = {}, {}
    for doc_id, text in sorted(set(ROWS), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        for index, pair in enumerate(zip(lines, lines[1:])):
            first_id, first_index = first_seen.setdefault(pair, (doc_id, index))
            if "".join(pair).strip() and (
                first_id != doc_id or first_index + 2 <= index
            ):
                removed_indices |= {index, index + 1}
        deduped_texts[doc_id] = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return deduped_texts


def test_chunks_reconstruct_text_and_span_multiple_lines(chunks):
    assert chunks[None] is None
    for text, text_chunks in chunks.items():
        if text is not None:
            assert "\n".join(text_chunks) == text
            assert len(text_chunks) == 1 or all("\n" in chunk for chunk in text_chunks)


def test_chunk_boundaries_are_stable_across_block_offsets(chunks):
    common_chunks = set.intersection(*(set(chunks[text]) for _, text in ROWS[:8]))
    assert sum(chunk.count("\n") + 1 for chunk in common_chunks) >= len(FOOTER) - 10


def test_removes_only_later_occurrences(spark, strained):
    deduped_df = remove_repeated_chunks(
        documents(spark, ROWS, ["chunks", "row", "text_hash", "n_chunks"])
    )
    rows = deduped_df.collect()
    expected = reference_line_dedup()
    assert len(rows) == len(ROWS)
    assert all(row.text == expected[row.doc_id] for row in rows)
    assert all(row.chunks == row.row == row.text_hash == "own" for row in rows)
    removed_counts = {row.doc_id: row.n_removed_lines for row in rows}
    assert [removed_counts[doc_id] for doc_id in (1, 10, 11, 12, 14, 16, 19, None)] == [
        0,
        0,
        2,
        0,
        0,
        0,
        0,
        2,
    ]
    assert removed_counts[2] > 10 and removed_counts[9] > 10
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(deduped_df))


def test_removes_short_and_long_duplicate_blocks_entirely(spark):
    rows, expected = [], {}
    for size in (2, 3, 4, 5, 24):
        for copy in range(12):
            before = generate_lines(f"before {size} {copy}", copy % 4)
            after = generate_lines(f"after {size} {copy}", copy % 3)
            text = "\n".join(before + generate_lines(f"block {size}", size) + after)
            expected[len(rows)] = (
                ("\n".join(before + after), size) if copy else (text, 0)
            )
            rows.append((len(rows), text))
    actual = remove_repeated_chunks(documents(spark, rows)).collect()
    assert {row.doc_id: (row.text, row.n_removed_lines) for row in actual} == expected


def test_removes_partial_duplicates_and_preserves_first_occurrence(spark):
    cases = [
        ("a\nb\nc\nd", ("a\nb\nc\nd", 1, 0, 0)),
        ("a\nb\nc\nd", ("", 1, 1, 4)),
        ("e\nb\nc\nf", ("e\nf", 3, 1, 2)),
        ("c\nb\ng\na", ("c\nb\ng\na", 1, 0, 0)),
        ("x\nx\nx", ("x\nx\nx", 1, 0, 0)),
        ("y\ny\ny\ny", ("y\ny", 2, 1, 2)),
        ("", ("", 1, 0, 0)),
        (None, (None, 0, 0, 0)),
    ]
    deduped_df = remove_repeated_chunks(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert [row[1:] for row in sorted(deduped_df.collect())] == [
        expected for _, expected in cases
    ]


def test_fingerprint_collisions_do_not_remove_extra_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_fingerprint", lambda chunk: F.length(chunk) % 2)
    assert {
        row.doc_id: row.text
        for row in remove_repeated_chunks(documents(spark, ROWS)).collect()
    } == reference_line_dedup()


def test_empty_table(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
