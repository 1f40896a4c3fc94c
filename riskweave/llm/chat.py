"""Split conversations into training windows that fit a token budget.

Whole turns are packed into spans using prefix sums of their token counts. Each window prepends the system turn
and the last few turns to its span as context. An assistant turn contributes to the loss only in its own span.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskweave.llm.chat_template import parse_turns, render_turn, unescape
from riskweave.session import get_shuffle_partitions

# Tokenize longer texts in chunks, since BPE merging takes quadratic time on a single very long word.
_CHARS_PER_BATCH = 2**14

_LAST_SECTION = 2**63 - 1
_ROWS_PER_BATCH = 256
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window": pa.int32(),
        "n_context_turns": pa.int32(),
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
        "completes": pa.bool_(),
    }
)
_DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema([_WINDOW_SCHEMA.field("conv_id"), *_DIGEST_TYPE])

# Each row holds either the digest of a complete conversation or one window to be aggregated after the shuffle.
_DECODED_WINDOW_SCHEMA = pa.schema(
    [
        *(
            _WINDOW_SCHEMA.field(name)
            for name in ("conv_id", "section", "window", "n_context_turns", "text")
        ),
        pa.field("loss", pa.string()),
        pa.field("digest", _DIGEST_TYPE),
    ]
)


@dataclass(frozen=True)
class _Turn:
    """A tokenized turn. ``targets`` is its loss mask; ``carried`` marks context copied from an earlier section."""

    role: str
    text: str
    tokens: np.ndarray
    targets: np.ndarray
    carried: bool


def format_conversations(
    turns_df: DataFrame,
    tokenizer: tiktoken.Encoding,
    max_tokens: int = 2048,
    history_turns: int = 2,
    section_turns: int = 256,
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has ``text``, ``token_ids`` and a per-token ``loss_mask``. Its first ``n_context_turns`` turns are
    repeated context, excluded from the loss. ``section`` and ``window`` are the sort keys within a conversation.
    The first system turn is always retained. History uses at most half the budget and is trimmed to fit new turns.

    Conversations are shuffled once, in sections of ``section_turns`` turn numbers, so very long conversations are
    distributed across tasks. Each section starts a new window, and a task buffers only a few windows at a time. If a
    conversation has only section 0, its last window is flagged ``completes`` to tell readers that no more follow.

    A null text or role is treated as empty. A turn that exceeds the budget is never truncated; its window is flagged
    ``over_budget``. Duplicate rows are kept, and ties on ``turn`` are broken by role, then text. Rows with a null
    ``turn`` sort last and get no history from numbered turns. Rows with a null ``conv_id`` form one conversation.
    Extra columns are ignored. Empty input returns an empty DataFrame.
    """
    if max_tokens < 1 or not 0 <= history_turns < section_turns:
        raise ValueError(
            "max_tokens must be positive, and history_turns at least 0 and below section_turns"
        )

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for (conv_id, section), rows in groupby(
            _rows(batches), itemgetter("conv_id", "section")
        ):
            first_row = next(rows)
            has_sentinel = first_row["role"] is None
            rows = rows if has_sentinel else chain([first_row], rows)
            turns = (
                _tokenize_turn(tokenizer, row["role"], row["text"], row["carried"])
                for row in rows
            )
            windows = (
                _build_window(*parts, max_tokens)
                for parts in _spans(turns, max_tokens, history_turns)
            )
            for index, (window, next_window) in enumerate(
                pairwise(chain(windows, [None]))
            ):
                is_complete = section == 0 and not has_sentinel and next_window is None
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "window": index,
                    "completes": is_complete,
                    **window,
                }

    sections_df = _assign_sections(turns_df, history_turns, section_turns)
    sections_df = sections_df.repartition(
        get_shuffle_partitions(turns_df.sparkSession), "conv_id", "section"
    )
    sorted_df = sections_df.sortWithinPartitions(
        "conv_id", "section", F.desc("carried"), "turn", "role", "text"
    )
    return _flat_map_in_arrow(sorted_df, build_windows, _WINDOW_SCHEMA)


def audit_windows(windows_df: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """Compute per-conversation counts and checksums to verify that no turns were lost or targets duplicated.

    ``turns_sha256`` hashes the role and text of every turn parsed from ``text``, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` are computed from the unescaped text of the tokens selected by the loss mask.

    Windows may arrive in any order. A conversation that arrives complete and in order is hashed map-side to avoid
    reshuffling its text. Hashing is sequential, so each remaining conversation is streamed through a single task.
    """

    def decode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for batch in batches:
            target_ids = (
                ids.values.filter(mask.values)
                for ids, mask in zip(batch["token_ids"], batch["loss_mask"])
            )
            loss_texts = [
                unescape(tokenizer.decode(ids.to_numpy().tolist()))
                for ids in target_ids
            ]
            decoded = batch.drop_columns(["token_ids", "loss_mask"]).append_column(
                "loss", pa.array(loss_texts, pa.string())
            )
            for conv_id, rows in groupby(_rows([decoded]), itemgetter("conv_id")):
                windows = list(rows)
                if windows[-1]["completes"] and all(
                    row["window"] == index for index, row in enumerate(windows)
                ):
                    yield {"conv_id": conv_id, "digest": _digest(windows)}
                else:
                    yield from windows

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for (conv_id, is_pending), rows in groupby(
            _rows(batches), lambda row: (row["conv_id"], row["digest"] is None)
        ):
            for digest in (
                [_digest(rows)] if is_pending else map(itemgetter("digest"), rows)
            ):
                yield {"conv_id": conv_id, **digest}

    decoded_df = _flat_map_in_arrow(
        windows_df.select(_WINDOW_SCHEMA.names), decode_windows, _DECODED_WINDOW_SCHEMA
    ).repartition("conv_id")
    return _flat_map_in_arrow(
        decoded_df.sortWithinPartitions("conv_id", "section", "window"),
        finalize_digests,
        _DIGEST_SCHEMA,
    )


def _assign_sections(
    turns_df: DataFrame, history_turns: int, section_turns: int
) -> DataFrame:
    """Assign each turn a ``section`` and add ``carried`` copies of the turns that later sections need as context.

    If a conversation has other sections, section 0 also gets a sentinel row with a null role, which sorts first.
    """
    turn = F.col("turn").cast("long")
    position = F.pmod(turn, F.lit(section_turns))
    section = F.call_function("div", turn, F.lit(section_turns)) - (
        turn % section_turns < 0
    ).cast("long")
    base_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.coalesce(section, F.lit(_LAST_SECTION)).alias("section"),
        turn.alias("turn"),
        *(
            F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    history_df = base_df.where(position >= section_turns - history_turns).withColumn(
        "section", F.col("section") + 1
    )

    conv_key = F.struct("conv_id").alias("conversation")
    first_turn = F.min(F.struct("section", "turn", "role", "text")).alias("system")
    system_df = base_df.where("role = 'system'").groupBy(conv_key).agg(first_turn)
    sections_df = (
        base_df.select(conv_key, "section").distinct().join(system_df, "conversation")
    )
    in_history = (
        F.pmod("system.turn", F.lit(section_turns)) >= section_turns - history_turns
    )
    system_df = sections_df.where(
        F.col("section") - in_history.cast("long") > F.col("system.section")
    ).select(
        "conversation.conv_id", "section", "system.turn", "system.role", "system.text"
    )
    sentinel_df = (
        base_df.where("section != 0")
        .select("conv_id", F.lit(0).alias("section"))
        .distinct()
    )
    context_df = history_df.union(system_df).unionByName(
        sentinel_df, allowMissingColumns=True
    )
    return base_df.withColumn("carried", F.lit(False)).union(
        context_df.withColumn("carried", F.lit(True))
    )


def _tokenize_turn(
    tokenizer: tiktoken.Encoding, role: str, text: str, carried: bool
) -> _Turn:
    header, body, footer = render_turn(role, text)
    tokens = tokenizer.encode_ordinary(header)
    body_start = len(tokens)
    for start in range(0, len(body), _CHARS_PER_BATCH):
        tokens += tokenizer.encode_ordinary(body[start : start + _CHARS_PER_BATCH])
    body_end = len(tokens)
    tokens += tokenizer.encode_ordinary(footer)
    loss_mask = np.zeros(len(tokens), bool)
    loss_mask[body_start:body_end] = role == "assistant"
    return _Turn(
        role, header + body + footer, np.array(tokens, np.int32), loss_mask, carried
    )


def _spans(
    turns: Iterable[_Turn], max_tokens: int, history_turns: int
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield (context, span) pairs, ending each span when the next turn would push the window past ``max_tokens``."""
    system_turns = []
    recent_turns = deque(maxlen=history_turns)
    context = []
    span = []
    prefix_sum = limit = 0
    for turn in turns:
        if not turn.carried:
            if span and prefix_sum + len(turn.tokens) > limit:
                yield context, span
                span = []
            if not span:
                history_budget = min(
                    max_tokens // 2, max_tokens - _count_tokens([*system_turns, turn])
                )
                history = list(recent_turns)
                while history and _count_tokens(history) > history_budget:
                    del history[0]
                context = system_turns + history
                limit = prefix_sum + max_tokens - _count_tokens(context)
            span.append(turn)
            prefix_sum += len(turn.tokens)
        if turn.role == "system" and not system_turns:
            system_turns = [turn]
        else:
            recent_turns.append(turn)
    if span:
        yield context, span


def _count_tokens(turns: Sequence[_Turn]) -> int:
    return sum(len(turn.tokens) for turn in turns)


def _build_window(
    context: list[_Turn], span: list[_Turn], max_tokens: int
) -> dict[str, Any]:
    turns = context + span
    return {
        "n_context_turns": len(context),
        "text": "".join(turn.text for turn in turns),
        "token_ids": np.concatenate([turn.tokens for turn in turns]),
        "loss_mask": np.concatenate(
            [np.zeros(_count_tokens(context), bool), *(turn.targets for turn in span)]
        ),
        "over_budget": _count_tokens(turns) > max_tokens,
    }


def _digest(windows: Iterable[dict[str, Any]]) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_context_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        loss_hash.update(window["loss"].encode())
        counts["loss_chars"] += len(window["loss"])
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _flat_map_in_arrow(
    df: DataFrame,
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, Any]]],
    schema: pa.Schema,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
