"""Chat template (``### role: text</turn>`` plus a newline per turn) and tokenizer loading.

Template delimiters inside a text are replaced with backslash escape sequences, so only the template itself emits
delimiters. This prevents turn injection and lets every text round-trip exactly.
"""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import tiktoken

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Escape sequences for template delimiters. Colons only need escaping in roles.
_TEXT_ESCAPES = {"\\": r"\\", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, ":": r"\c"}
_UNESCAPE_MAP = {escaped: literal for literal, escaped in _ROLE_ESCAPES.items()}

_TURN_PATTERN = re.compile(f"{TURN_START}([^:]*){ROLE_END}(.*?){TURN_END}", re.DOTALL)

# The default vocabulary file, and the pre-tokenization regex applied before BPE merges.
_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a (header, escaped text, footer) tuple."""
    return (
        TURN_START + _escape(role, _ROLE_ESCAPES) + ROLE_END,
        _escape(text, _TEXT_ESCAPES),
        TURN_END,
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse rendered turns into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(escaped: str) -> str:
    """Restore the original text. Also works on a concatenation of escaped texts."""
    return re.sub(r"\\.", lambda match: _UNESCAPE_MAP[match[0]], escaped)


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a byte-level BPE tokenizer from a rank file, defaulting to the one in ``TOKENIZER_DIR``.

    The tokenizer is serialized with the tasks, so only the submitting machine needs the file.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a tokenizer's rank file, or set TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], _RANK_FILE)
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        Path(path).stem,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _escape(text: str, escapes: dict[str, str]) -> str:
    for literal, escaped in escapes.items():
        text = text.replace(literal, escaped)
    return text
