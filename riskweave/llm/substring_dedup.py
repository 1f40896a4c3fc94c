"""Exact substring deduplication: remove byte sequences that occur at any offset in an earlier document.

A single suffix array would be many times the size of the corpus. Instead, the corpus is split into excerpts so that
all occurrences of a substring land in the same small block, and each block gets its own Burrows-Wheeler transform:

1. Assign documents to partitions of a few megabytes (the ``shelf`` column). This is the only shuffle of full texts.
   Identical texts share a partition, or several if needed, and only the earliest in each goes through the next steps.
2. Count the anchors in each partition (see ``anchors``) and find those that occur more than once in the corpus.
3. Send the excerpts around those anchors to the anchor's block, deduplicating within each partition first. If an
   anchor is too frequent for one block (a hot key), distribute its windows by their own hash instead.
4. In each block, find the earliest document containing each window (see ``bwt``) and send the spans to remove back
   to the document partitions.

Hashes are used only for partitioning, so the result is exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskweave.llm.anchors import WORD_BYTES, AnchorRuns
from riskweave.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    to_binary_array,
    flatten_list_array,
    merge_spans,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
    gather_substrings,
    segment_sums,
    to_list_array,
)
from riskweave.llm.bwt import find_earliest_doc_ids
from riskweave.llm.frames import document_key
from riskweave.operators.skew import skew_join
from riskweave.session import get_shuffle_partitions
from riskweave.sources.scratch import temporary_tables, write_scratch

# Bytes per Burrows-Wheeler transform batch, small enough to fit in the CPU cache.
_TRANSFORM_BYTES = 2**17

# Hot key threshold: anchors that occur more often than this have their windows distributed individually.
_CROWD = 30_000

_AFTER_ALL_IDS = 2**63 - 1
_COUNTS = "block int, anchor array<long>, count array<int>, shelf int"
_REPEATS = "shelf int, anchor array<long>, crowded array<boolean>"
_EXCERPTS = (
    "block int, lane short, shelf int, start int, end int, holder long, bytes binary"
)
_REMOVALS = "shelf int, start array<int>, end array<int>"
_RESULT = "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, partition_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (half-open byte ranges), the ``kept``
    bytes, and their decoded ``text``, with U+FFFD where a removal split a character. Substrings are matched against
    the original input and never cross document boundaries. A task needs about 40 times ``partition_bytes`` of
    memory; larger partitions mean fewer shuffled messages.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts are processed in
    full. Null ids sort last. Rows with the same id, including duplicate rows, are not deduplicated against each
    other, and each produces an output row. Extra columns are ignored. Empty input returns an empty DataFrame.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    partitioned_docs, n_partitions = _partition_documents(docs, partition_bytes)
    steps = _DedupSteps(min_bytes, n_partitions, _CROWD)
    n_tasks = min(n_partitions, get_shuffle_partitions(docs.sparkSession))

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        # Assign groups round-robin. Hash partitioning would give some tasks several times the work of others.
        return df.repartitionById(n_tasks, key).groupBy(key)

    partitions = repartition_and_group(partitioned_docs, "shelf")
    counts = partitions.applyInArrow(lambda shelf: steps.count_anchors(shelf), _COUNTS)
    repeats = repartition_and_group(counts, "block").applyInArrow(
        lambda block: steps.find_repeats(block), _REPEATS
    )
    excerpts = partitions.cogroup(repartition_and_group(repeats, "shelf")).applyInArrow(
        lambda shelf, repeated_anchors: steps.cut_excerpts(shelf, repeated_anchors),
        _EXCERPTS,
    )
    removals = repartition_and_group(excerpts, "block").applyInArrow(
        lambda block: steps.compare(block), _REMOVALS
    )
    result = partitions.cogroup(repartition_and_group(removals, "shelf")).applyInArrow(
        lambda shelf, spans: _remove_spans(
            _DocumentPartition.of(shelf), spans, min_bytes
        ),
        _RESULT,
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _partition_documents(
    docs: DataFrame, partition_bytes: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``doc_id``, binary ``text`` and partition id (``shelf``), and the partition count."""
    spark = docs.sparkSession
    texts = docs.select(*document_key(), F.col("text").cast("binary"))
    size = F.coalesce(F.length("text"), F.lit(0)) + WORD_BYTES
    with temporary_tables(spark) as materialize:
        bytes_by_hash = materialize(
            texts.groupBy("text_hash").agg(F.sum(size).alias("bytes"))
        )
        total_bytes = bytes_by_hash.agg(F.sum("bytes")).first()[0] or 0
        n_salts = F.ceil(F.col("bytes") / (partition_bytes / 4)).alias("parts")
        skewed_hashes = write_scratch(
            bytes_by_hash.select("text_hash", n_salts).filter("parts > 1")
        )
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / partition_bytes),
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    partition_id = F.pmod(F.xxhash64("text_hash", salt), F.lit(n_partitions)).cast(
        "int"
    )
    return (
        skew_join(texts, skewed_hashes, ["text_hash"]).select(
            "doc_id", "text", partition_id.alias("shelf")
        ),
        n_partitions,
    )


@dataclass(frozen=True)
class _DocumentPartition:
    """A partition's texts, concatenated in an order that is deterministic across passes and task retries.

    ``copied`` flags texts that have an exact duplicate with a smaller id in the same partition.
    """

    number: int
    ids: pa.ChunkedArray
    holders: np.ndarray
    copied: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> _DocumentPartition:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = docs["doc_id"].fill_null(_AFTER_ALL_IDS)
        is_duplicate = _is_duplicate_excerpt(
            pa.table({"holder": doc_ids, "bytes": docs["text"].fill_null(b"")})
        )
        return cls(
            docs["shelf"][0].as_py(),
            docs["doc_id"],
            doc_ids.to_numpy(),
            is_duplicate,
            *byte_view(docs["text"]),
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def runs(self, window: int) -> AnchorRuns:
        runs = AnchorRuns.of(self.data, self.bounds, window)
        return runs[~self.copied[self.rows_at(runs.starts)]]


@dataclass(frozen=True)
class _DedupSteps:
    """Deduplication steps, each run on one document partition or block. Block and partition counts are equal."""

    window: int
    n_blocks: int
    crowd: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        partition = _DocumentPartition.of(docs)
        anchors = np.sort(partition.runs(self.window).anchors)
        bounds = run_offsets(anchors)
        anchors = anchors[bounds[:-1]]
        counts = np.diff(bounds).astype(np.int32)
        messages = _pack_messages(
            "block", self._blocks(anchors), anchor=anchors, count=counts
        )
        return messages.append_column(
            "shelf", pa.array(np.full(messages.num_rows, partition.number, np.int32))
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        (anchors, lengths), (counts, _) = flatten_list_array(
            messages["anchor"]
        ), flatten_list_array(messages["count"])
        codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, counts)[codes]
        partition_ids = messages["shelf"].to_numpy()[parent_indices(lengths)]
        repeated = totals > 1
        return _pack_messages(
            "shelf",
            partition_ids[repeated],
            anchor=anchors[repeated],
            crowded=totals[repeated] > self.crowd,
        )

    def cut_excerpts(self, docs: pa.Table, repeats: pa.Table) -> pa.Table:
        """Return the excerpts to compare, plus rows with null ``bytes`` for spans already known to be duplicates."""
        partition = _DocumentPartition.of(docs)
        runs = partition.runs(self.window)
        (anchors, _), (is_hot, _) = flatten_list_array(
            repeats["anchor"]
        ), flatten_list_array(repeats["crowded"])
        indices = pc.index_in(runs.anchors, pa.array(anchors)).fill_null(-1).to_numpy()
        runs = runs[indices >= 0]
        is_hot = is_hot[indices[indices >= 0]]

        excerpts = self._excerpts(partition, runs)
        is_duplicate = _is_duplicate_excerpt(excerpts)
        hot_windows = self._excerpts(
            partition, runs[is_hot & ~is_duplicate].singly(partition.data, self.window)
        )
        is_duplicate_window = _is_duplicate_excerpt(hot_windows)

        duplicates = pa.concat_tables(
            [excerpts.filter(is_duplicate), hot_windows.filter(is_duplicate_window)]
        )
        starts, ends = _merge_within_documents(
            partition, duplicates["start"].to_numpy(), duplicates["end"].to_numpy()
        )
        partition_ids = np.full(len(starts), partition.number, np.int32)
        resolved = pa.table(
            {
                "block": partition_ids,
                "shelf": partition_ids,
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )
        unresolved = [
            excerpts.filter(~is_hot & ~is_duplicate),
            hot_windows.filter(~is_duplicate_window),
        ]
        return pa.concat_tables([*unresolved, resolved], promote_options="default")

    def compare(self, block: pa.Table) -> pa.Table:
        excerpts = block.filter(block["bytes"].is_valid())
        is_duplicate = _is_duplicate_excerpt(excerpts)
        removals = [
            block.filter(block["bytes"].is_null()),
            excerpts.filter(is_duplicate),
        ]

        excerpts = excerpts.filter(~is_duplicate).sort_by("lane")
        bucket_offsets = run_offsets(excerpts["lane"].to_numpy())
        for batch in batch_slices(
            segment_sums(
                pc.binary_length(excerpts["bytes"]).to_numpy(), bucket_offsets
            ),
            _TRANSFORM_BYTES,
        ):
            removals.append(
                self._repeated_spans(
                    excerpts[bucket_offsets[batch.start] : bucket_offsets[batch.stop]]
                )
            )
        spans = pa.concat_tables(
            table.select(["shelf", "start", "end"]) for table in removals
        )
        partition_ids, starts, ends = (column.to_numpy() for column in spans.columns)
        return _pack_messages("shelf", partition_ids, start=starts, end=ends)

    def _blocks(self, anchors: np.ndarray) -> np.ndarray:
        return ((anchors >> 32) * self.n_blocks >> 31).astype(np.int32)

    def _excerpts(self, shelf: _DocumentPartition, runs: AnchorRuns) -> pa.Table:
        """Build one excerpt per run. ``lane`` holds the anchor's low bits, used to split a block into buckets."""
        lengths = runs.counts + self.window - 1
        columns = {
            "block": self._blocks(runs.anchors),
            "lane": runs.anchors.astype(np.int16),
            "shelf": np.full(len(lengths), shelf.number, np.int32),
            "start": runs.starts.astype(np.int32),
            "end": (runs.starts + lengths).astype(np.int32),
            "holder": shelf.holders[shelf.rows_at(runs.starts)],
            "bytes": gather_substrings(shelf.data, runs.starts, lengths).cast(
                pa.binary()
            ),
        }
        return pa.table(columns)

    def _repeated_spans(self, excerpts: pa.Table) -> pa.Table:
        """Return merged spans of windows that also occur in an excerpt with a smaller document id (``holder``)."""
        distinct, codes, min_doc_ids = _deduplicate_excerpts(excerpts)
        data, bounds = byte_view(distinct)
        earliest = find_earliest_doc_ids(data, bounds, min_doc_ids, self.window)

        counts = np.diff(bounds)[codes] - self.window + 1
        rows = parent_indices(counts)
        offsets = concat_ranges(0, counts)
        repeated = earliest[bounds[codes[rows]] + offsets] < min_doc_ids[codes[rows]]
        packed_positions = rows[repeated] << 32 | offsets[repeated]
        packed_starts, packed_ends = merge_spans(
            packed_positions, packed_positions + self.window
        )
        rows = packed_starts >> 32
        starts = excerpts["start"].to_numpy()[rows]
        spans = {
            "start": starts + packed_starts.astype(np.int32),
            "end": starts + packed_ends.astype(np.int32),
        }
        return pa.table({"shelf": excerpts["shelf"].take(rows), **spans})


def _deduplicate_excerpts(
    excerpts: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct byte strings, each row's dictionary index, and the minimum document id per string."""
    encoded = excerpts["bytes"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _AFTER_ALL_IDS)
    np.minimum.at(min_doc_ids, codes, excerpts["holder"].to_numpy())
    return encoded.dictionary, codes, min_doc_ids


def _is_duplicate_excerpt(excerpts: pa.Table) -> np.ndarray:
    _, codes, min_doc_ids = _deduplicate_excerpts(excerpts)
    return excerpts["holder"].to_numpy() > min_doc_ids[codes]


def _pack_messages(
    key: str, destinations: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Group values into arrays, one row per destination, which is much cheaper to shuffle than one row per value."""
    order = np.argsort(destinations, kind="stable")
    bounds = run_offsets(destinations[order])
    lists = {
        name: to_list_array(column[order], bounds) for name, column in values.items()
    }
    return pa.table({key: destinations[order[bounds[:-1]]], **lists})


def _merge_within_documents(
    shelf: _DocumentPartition, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans per document, offsetting by row index so that spans in adjacent documents stay separate."""
    rows = shelf.rows_at(starts)
    starts, ends = merge_spans(starts + rows, ends + rows)
    rows = (
        np.searchsorted(shelf.bounds + np.arange(len(shelf.bounds)), starts, "right")
        - 1
    )
    return starts - rows, ends - rows


def _remove_spans(
    shelf: _DocumentPartition, removals: pa.Table, window: int
) -> pa.Table:
    duplicate_rows = np.flatnonzero(shelf.copied & (np.diff(shelf.bounds) >= window))
    starts = np.append(
        flatten_list_array(removals["start"])[0], shelf.bounds[duplicate_rows]
    )
    ends = np.append(
        flatten_list_array(removals["end"])[0], shelf.bounds[duplicate_rows + 1]
    )
    starts, ends = _merge_within_documents(shelf, starts, ends)
    span_bounds = np.searchsorted(starts, shelf.bounds)
    doc_starts = shelf.bounds[shelf.rows_at(starts)]
    spans = to_list_array(
        pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        ),
        span_bounds,
    )

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(shelf.data)
    )
    retained = shelf.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    n_bytes = np.diff(shelf.bounds)
    n_removed = np.diff(lengths_to_offsets(ends - starts)[span_bounds])
    retained = to_binary_array(retained, n_bytes - n_removed).cast(pa.binary())
    return pa.table(
        {
            "doc_id": shelf.ids,
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": spans,
            "kept": retained,
        }
    )
