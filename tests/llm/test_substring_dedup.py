"""Tests for substring deduplication using the Burrows-Wheeler transform."""

import math
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm import substring_dedup
from riskweave.llm.bwt import bounded_lcp, build_suffix_array
from riskweave.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import documents, generate_text


def reference_substring_dedup(rows, length):
    """Yield ``doc_id``, removed spans and kept bytes per row, using an index of all sliding windows."""
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for rank, data in sorted(texts):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], rank)
    for (doc_id, _), (rank, data) in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ), kept_bytes


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 2, 2, 257]), max_size=80), st.integers(1, 20))
def test_suffix_array_and_bounded_lcp_match_brute_force(text, limit):
    text = [*text, 0]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    symbols = np.array(text, np.uint16)
    assert build_suffix_array(symbols).tolist() == suffix_array
    expected = [
        min(limit, len(commonprefix([text[i:], text[j:]])))
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    assert bounded_lcp(symbols[np.array(suffix_array) - 1], limit).tolist() == [
        0,
        *expected,
    ]


@pytest.mark.parametrize(("length", "crowd"), [(50, 1000), (50, 3), (9, 20)])
def test_deduplication_matches_sliding_window_reference(
    spark, monkeypatch, length, crowd
):
    monkeypatch.setattr(substring_dedup, "_CROWD", crowd)
    rng = random.Random(length)
    source = generate_text("source", 300).replace("a", "ä")

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(30, 120)]

    texts = [
        f"{sample_substring()}{generate_text(i, i % 9)}{sample_substring()}"
        for i in range(150)
    ]
    texts += [
        "ab" * 300,
        "ba" * 25,
        "\0" * 49,
        "\0" * 50,
        "\0" * 51,
        "",
        None,
        generate_text("own", 20) * 3,
    ]
    texts += [
        generate_text("long", 20_000),
        generate_text("other", 5000) + generate_text("long", 20_000)[-70:],
    ]
    texts += [generate_text("copied", 500)] * 40 + ["short"] * 3
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (None, generate_text("unnamed", 30)),
        (None, None),
    ]

    actual = remove_repeated_substrings(
        documents(spark, rows, ["shelf", "kept"]), length, 50_000
    ).collect()
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in actual)
    assert all(row.text == row.kept.decode(errors="replace") for row in actual)
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    )
    assert actual == Counter(reference_substring_dedup(rows, length))


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
