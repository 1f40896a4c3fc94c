"""A persistent positional inverted index of a corpus, for exact phrase and proximity search.

Each input partition is indexed in segments of a few megabytes, so building needs no shuffle. A posting list
holds one term's positions in one segment, so it stays short even for the most frequent word. A search shuffles
only the posting lists of its query terms and intersects them per segment.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskweave.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    merge_spans,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from riskweave.llm.frames import DOCUMENT_KEY, document_key, repartition_if_small
from riskweave.llm.postings import Postings, PhraseWindows
from riskweave.llm.words import (
    CHUNK_BYTES,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    text_chunks,
)
from riskweave.sources.scratch import write_scratch

# Each row is either a posting list, with delta-encoded positions, or a document, with its start position.
_POSTING_FIELDS = {"term": pa.binary(), "steps": pa.list_(pa.int32())}
_DOCUMENT_FIELDS = {
    "doc_id": pa.int64(),
    "text_hash": pa.int64(),
    "first": pa.int64(),
    "n_words": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    {"segment": pa.int64(), **_POSTING_FIELDS, **_DOCUMENT_FIELDS}
)


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index stored as Parquet at ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = CHUNK_BYTES
    ) -> PhraseIndex:
        """Index every word of ``text`` by ``doc_id``. A text larger than ``segment_bytes`` gets its own segment."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[chunk]
                for batch in batches
                for chunk in text_chunks(batch["text"], segment_bytes)
            )
            for segment_id, chunk in enumerate(
                chunks, TaskContext.get().partitionId() << 32
            ):
                yield from _index_segment(segment_id, chunk)

        texts = repartition_if_small(docs.select(*document_key(), "text"))
        index_rows = texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
        index_rows.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``n_words`` for every indexed row."""
        return (
            self._rows().where("n_words IS NOT NULL").select(*DOCUMENT_KEY, "n_words")
        )

    def search(
        self, items: DataFrame, window: int, slop: int = 0, block_bytes: int = 4 * 2**20
    ) -> DataFrame:
        """Search for every ``window``-word n-gram of the items (``item_id``, ``text``); shorter items match whole.

        With ``slop`` 0 the words must be consecutive. Otherwise they must appear in order with at most ``slop``
        intervening words, and the shortest such spans are used. Each result row has ``doc_id``, ``text_hash``,
        ``item_id``, and the ``start`` and exclusive ``end`` word offsets of a merged span of the item's matches.

        Items are sent to the tasks in blocks of about ``block_bytes``, and each block requires one index scan.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        items = items.select("item_id", F.col("text").cast("binary")).distinct()
        n_blocks = math.ceil(
            (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_bytes
        )
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        blocks = (items.where(block_id == i).toArrow() for i in range(n_blocks))
        return reduce(
            DataFrame.union,
            (
                write_scratch(self._search_block(block, window, slop))
                for block in blocks
            ),
        )

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        words = TokenizedTexts.split(items["text"], NOT_ALPHANUMERIC)
        windows = PhraseWindows.over(words, window)
        item_ids = items["item_id"]
        n_terms = len(words.vocabulary)
        terms = pa.table(
            {"term": words.vocabulary.cast(pa.binary()), "code": np.arange(n_terms)}
        )
        terms = self.spark.createDataFrame(terms, "term binary, code long")
        key_fields = {name: _DOCUMENT_FIELDS[name] for name in DOCUMENT_KEY}
        schema = pa.schema(
            {
                **key_fields,
                "item_id": item_ids.type,
                "start": pa.int64(),
                "end": pa.int64(),
            }
        )

        def search_segment(rows: pa.Table) -> pa.Table:
            docs = rows.filter(rows["code"].is_null()).sort_by("first")
            doc_starts = docs["first"].to_numpy()
            n_words = docs["n_words"].to_numpy()
            postings = _decode_postings(
                rows.filter(rows["code"].is_valid()).sort_by("code"), n_terms
            )
            item_indices, doc_indices, starts, ends = _find_match_spans(
                postings, windows, slop, doc_starts, doc_starts + n_words
            )
            key_columns = [
                *(docs[name].take(doc_indices) for name in DOCUMENT_KEY),
                item_ids.take(item_indices),
            ]
            return pa.table(
                [
                    *key_columns,
                    starts - doc_starts[doc_indices],
                    ends - doc_starts[doc_indices],
                ],
                schema=schema,
            )

        posting_lists = (
            self._rows()
            .select("segment", *_POSTING_FIELDS)
            .join(F.broadcast(terms), "term")
            .drop("term")
        )
        docs = (
            self._rows()
            .where("n_words IS NOT NULL")
            .select("segment", *_DOCUMENT_FIELDS)
        )
        segments = posting_lists.unionByName(docs, allowMissingColumns=True).groupBy(
            "segment"
        )
        return segments.applyInArrow(search_segment, from_arrow_schema(schema))

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self.path
        )


def _index_segment(segment_id: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield a segment's index rows. Positions are segment-relative, with a gap of one between documents."""
    words = TokenizedTexts.split(docs["text"], NOT_ALPHANUMERIC)
    doc_starts = words.bounds[:-1] + np.arange(docs.num_rows)
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | concat_ranges(doc_starts, words.counts)
    ).astype(np.int32)
    offsets = lengths_to_offsets(np.bincount(words.codes))
    deltas = np.diff(positions, prepend=np.int32(0))
    deltas[offsets[:-1]] = positions[offsets[:-1]]

    posting_columns = {
        "term": words.vocabulary,
        "steps": to_list_array(deltas, offsets),
    }
    doc_columns = {
        **{name: docs[name] for name in DOCUMENT_KEY},
        "first": doc_starts,
        "n_words": words.counts,
    }
    for columns, n_rows in (
        (posting_columns, len(words.vocabulary)),
        (doc_columns, docs.num_rows),
    ):
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in _INDEX_SCHEMA
        }
        yield pa.record_batch(
            {**null_columns, "segment": np.full(n_rows, segment_id), **columns}
        ).cast(_INDEX_SCHEMA)


def _decode_postings(posting_lists: pa.Table, n_terms: int) -> Postings:
    deltas, lengths = flatten_list_array(posting_lists["steps"])
    prefix_sums = lengths_to_offsets(deltas)
    positions = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    return Postings.of(
        posting_lists["code"].to_numpy()[parent_indices(lengths)], positions, n_terms
    )


def _find_match_spans(
    postings: Postings,
    windows: PhraseWindows,
    slop: int,
    doc_starts: np.ndarray,
    doc_ends: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the item index, document index, start and end of merged spans, ignoring cross-document matches."""
    packed_starts = packed_ends = np.empty(0, np.int64)
    for window_ids, starts, ends in postings.matches(windows, slop):
        within_doc = ends <= doc_ends[np.searchsorted(doc_starts, starts, "right") - 1]
        item_bits = windows.items[window_ids[within_doc]] << 32
        packed_starts, packed_ends = merge_spans(
            np.append(packed_starts, item_bits | starts[within_doc]),
            np.append(packed_ends, item_bits | ends[within_doc]),
        )
    starts = packed_starts & 0xFFFFFFFF
    ends = packed_ends & 0xFFFFFFFF
    return (
        packed_starts >> 32,
        np.searchsorted(doc_starts, starts, "right") - 1,
        starts,
        ends,
    )
