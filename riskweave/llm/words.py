"""Tokenize a batch of texts without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskweave.llm.arrays import byte_view, to_binary_array, batch_slices

# ASCII character classes used as word separators. They behave the same in Python and Java regexes.
WHITE_SPACE = r"\x20\x09-\x0D"
NOT_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Bytes of text processed per kernel call. Memory usage is about 20 times this size.
CHUNK_BYTES = 6 * 2**20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: the words of text i are ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, separators: str
    ) -> TokenizedTexts:
        """Split texts on ASCII ``separators`` and lowercase A-Z. Null texts produce no words."""
        data, bounds = byte_view(texts)
        translation_table = re.sub(
            f"[{separators}]".encode(), b" ", bytes(range(256)).lower()
        )
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        padded = np.insert(data, bounds, ord(" "))
        is_word_byte = padded != ord(" ")
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts, ends = transitions[::2], transitions[1::2]
        encoded = to_binary_array(
            padded[is_word_byte], ends - starts
        ).dictionary_encode()
        word_offsets = np.searchsorted(starts, bounds + np.arange(len(bounds)))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``; an oversized text gets its own slice."""
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)
