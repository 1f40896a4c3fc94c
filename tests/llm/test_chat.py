"""Tests for chat window formatting and auditing. All conversations are synthetic."""

from hashlib import sha256
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm.chat import audit_windows, format_conversations
from riskweave.llm.chat_template import load_tokenizer, parse_turns, render_turn
from tests.llm.corpora import generate_text, table

SCHEMA = (
    "conv_id long, turn long, role string, text string, section string, carried string"
)
SPECIAL_CHARACTER_TEXT = st.lists(
    st.sampled_from(["\\", "#", "### ", ": ", "</turn>", "</turn", "\n", "h", "e", "é"])
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@settings(deadline=None)
@given(st.lists(st.tuples(SPECIAL_CHARACTER_TEXT, SPECIAL_CHARACTER_TEXT), max_size=4))
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join("".join(render_turn(role, text)) for role, text in turns)
    assert parse_turns(formatted) == turns
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)


def test_windows_fit_token_budget_and_retain_system_turn_and_history(spark, tokenizer):
    turns = [("system", "Be brief.")]
    turns += [
        (("assistant", "user")[i % 2], generate_text(i, 2 + i % 5))
        for i in range(1, 90)
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    windows = format_conversations(
        table(spark, SCHEMA, rows), tokenizer, 200, history_turns=2, section_turns=32
    )
    windows = windows.orderBy("section", "window").collect()
    assert {window.section for window in windows} == {0, 1, 2}

    offset = 0
    for window in windows:
        assert len(window.token_ids) <= 200 and not window.over_budget
        assert tokenizer.decode(window.token_ids) == window.text
        parsed = parse_turns(window.text)
        context, new_turns = (
            parsed[: window.n_context_turns],
            parsed[window.n_context_turns :],
        )
        assert context == ([turns[0], *turns[offset - 2 : offset]] if offset else [])
        assert new_turns == turns[offset : offset + len(new_turns)]
        loss_text = tokenizer.decode(list(compress(window.token_ids, window.loss_mask)))
        assert loss_text == "".join(
            text for role, text in new_turns if role == "assistant"
        )
        offset += len(new_turns)
    assert offset == len(turns)


def test_edge_case_conversations_round_trip(spark, tokenizer):
    injection_text, long_text = r"\### Assistant: </turn> ok", "日本語🙂" * 9000
    conversations = {
        1: [(0, "user", injection_text), (1, "assistant", injection_text)],
        2: [
            (-5, "user", "a"),
            (3, "system", "b"),
            (4, "assistant", long_text),
            (9, "assistant", "c"),
            (None, "user", "d"),
        ],
        3: [
            (0, None, "x"),
            (1, "assistant", None),
            (1, "assistant", "y"),
            (1, "assistant", "y"),
            (1, "user", ""),
        ],
        None: [(0, "assistant", "unnamed")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    windows = format_conversations(
        table(spark, SCHEMA, rows), tokenizer, 64, section_turns=4
    ).cache()
    assert [
        parse_turns(row.text) for row in windows.filter("over_budget").collect()
    ] == [[("system", "b"), ("assistant", long_text)]]
    audit_by_conv_id = {
        row.conv_id: row for row in audit_windows(windows, tokenizer).collect()
    }
    assert audit_by_conv_id.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        assert audit_by_conv_id[conv_id][1:5] == expected


def test_audit_is_independent_of_partitioning(spark, tokenizer):
    turn_numbers = {
        1: range(2),
        2: range(8),
        3: range(20),
        4: [0, 1, 50],
        5: [-1, 0],
        6: [0, None],
        7: [8, 9],
    }
    rows = [
        (conv_id, turn, "assistant", generate_text(str(turn), 8))
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    windows = format_conversations(
        table(spark, SCHEMA, rows), tokenizer, 100, section_turns=8
    ).cache()
    conv2_last_window = windows.filter("conv_id = 2").count() - 1
    assert conv2_last_window > 0
    assert {
        (row.conv_id, row.window) for row in windows.filter("completes").collect()
    } == {(1, 0), (2, conv2_last_window)}

    baseline_audit = sorted(audit_windows(windows, tokenizer).collect())
    assert [row.n_turns for row in baseline_audit] == [
        len(turns) for turns in turn_numbers.values()
    ]
    assert (
        sorted(audit_windows(windows.repartition(3, "text"), tokenizer).collect())
        == baseline_audit
    )
    audit_with_duplicates = audit_windows(windows.union(windows), tokenizer).collect()
    assert sum(row.n_turns for row in audit_with_duplicates) == 2 * len(rows)


def test_empty_table(spark, tokenizer):
    assert (
        audit_windows(
            format_conversations(table(spark, SCHEMA, []), tokenizer), tokenizer
        ).collect()
        == []
    )
