"""Assign records to shards of nearly equal byte size, using a fixed set of virtual slots.

A record's slot is a hash of its key and never changes. A small, versioned map assigns each slot to a shard.
Rebalancing or changing the shard count updates that map, and only the records in reassigned slots move.
Records are processed only with DataFrame expressions; the map is computed from per-slot totals.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.frames import pack_columns, unpack_columns
from riskweave.sources.files import Folder

VIRTUAL_SLOTS = 8192

# Bytes stored per record in addition to its text: a 64-bit id.
_RECORD_OVERHEAD = 8

# A file's rows are numbered in range buckets of 2**_RANGE_BUCKET_BITS rows.
_RANGE_BUCKET_BITS = 14


def record_size(text_col: str = "text") -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus the per-record overhead."""
    return (
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + _RECORD_OVERHEAD
    )


@dataclass(frozen=True)
class RecordOrder:
    """Record sort order: by ``stretch``, a range bucket small enough for one task, then by ``place`` within it."""

    stretch: Column
    place: Column

    @classmethod
    def by_position(
        cls, position_col: str = "position", stretches: int = 2**14
    ) -> RecordOrder:
        """Order by a column with values spread from 0 to 1, such as curriculum positions. Nulls sort first."""
        return cls(F.floor(F.col(position_col) * stretches), F.col(position_col))

    @classmethod
    def as_stored(cls, records: DataFrame) -> RecordOrder | None:
        """Return the write order of a Parquet table, or None if ``records`` is not read directly from one."""
        try:
            metadata = records.metadataColumn("_metadata")
            path = metadata["file_path"]
            row_index = metadata["row_index"]
            records.select(path, row_index)
        except AnalysisException:
            return None
        # Part file numbers can exceed five digits, so sort by path length first.
        return cls(
            F.struct(F.length(path), path, F.shiftright(row_index, _RANGE_BUCKET_BITS)),
            row_index,
        )


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map: virtual slot i belongs to ``shards[i]``."""

    version: int
    shards: tuple[int, ...]


class SlotMapStore:
    """Stores every version of a slot map in a folder. Versions are immutable, so older layouts stay readable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def read(self, version: int) -> SlotMap:
        """Read the given version of the slot map."""
        rows = self._spark.read.parquet(
            f"{self._folder.path}/versions/{version}"
        ).collect()
        return SlotMap(version, tuple(row.shard for row in sorted(rows)))

    def latest(self) -> SlotMap | None:
        """Return the latest committed version, or None if there is none."""
        committed_versions = [int(name) for name in self._folder.names("finished")]
        return self.read(max(committed_versions)) if committed_versions else None

    def add(self, shards: Sequence[int]) -> SlotMap:
        """Store a new version as a Parquet table of ``virtual_slot`` and ``shard``."""
        version = max(map(int, self._folder.names("versions")), default=0) + 1
        table = self._spark.range(0, 1, 1, 1).select(
            F.posexplode(_array_literal(shards)).alias("virtual_slot", "shard")
        )
        table.write.parquet(f"{self._folder.path}/versions/{version}")
        self._folder.write_text(f"finished/{version}", "")
        return SlotMap(version, tuple(shards))


def assign_shards(
    records: DataFrame,
    map_store: SlotMapStore,
    n_shards: int,
    size: Column | None = None,
    key: Column | None = None,
    n_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
    order: RecordOrder | None = None,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``shard_row`` (consecutive from 0 in each shard) and ``map_version``.

    The stored map is reused as long as no shard exceeds the mean size by more than ``tolerance``; otherwise a
    rebalanced version is added. ``size`` defaults to ``record_size()``. ``key`` defaults to ``doc_id``, or the hash
    of the text where the id is null, so duplicate texts with different ids are spread across shards.

    Within each shard, ``shard_row`` follows ``order``, so reading shards in parallel preserves curriculum order.
    Without ``order``, rows are numbered slot by slot and each slot is sorted by one task, so choose ``n_slots``
    once, for the largest expected corpus size. Either way the records are shuffled once.

    Null, empty and long texts are all weighted by size. Duplicate rows are retained in the same shard, since equal
    keys share a slot. Rows that tie in ``order`` get consecutive row numbers. Extra columns pass through unless an
    output column has the same name. Empty input produces empty output and an evenly distributed map.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError("n_shards must lie between 1 and n_slots")
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text")) if key is None else key
    size = record_size() if size is None else size
    sort_columns = (
        []
        if order is None
        else [order.stretch.alias("stretch"), order.place.alias("place")]
    )
    with_slots = pack_columns(
        records, size.alias("bytes"), F.xxhash64(key).alias("hash"), *sort_columns
    )
    with_slots = with_slots.withColumn(
        "slot", F.pmod("hash", F.lit(n_slots)).cast("int")
    )

    slot_bytes = [0] * n_slots
    slot_rows = [0] * n_slots
    for slot, n_bytes, n_rows in (
        with_slots.groupBy("slot").agg(F.sum("bytes"), F.count("*")).collect()
    ):
        slot_bytes[slot], slot_rows[slot] = n_bytes or 0, n_rows

    current_map = map_store.latest()
    if current_map is not None and len(current_map.shards) != n_slots:
        raise ValueError(
            f"the stored map has {len(current_map.shards)} virtual slots, not {n_slots}"
        )
    shards = rebalance_slots(
        slot_bytes, n_shards, current_map.shards if current_map else None, tolerance
    )
    if current_map is None or shards != current_map.shards:
        current_map = map_store.add(shards)

    assigned = with_slots.withColumn(
        "shard", _array_literal(shards)[F.col("slot")].cast("int")
    )
    numbered = (
        _number_rows_by_slot(assigned, shards, slot_rows)
        if order is None
        else _number_rows_in_order(assigned)
    )
    output_columns = {
        "virtual_slot": F.col("slot"),
        "shard": F.col("shard"),
        "shard_row": F.col("shard_row"),
        "map_version": F.lit(current_map.version),
    }
    return unpack_columns(numbered, output_columns)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` partitioned by shard. Files sorted by name follow ``shard_row`` order."""
    sort_columns = ("shard", "shard_row")
    assigned.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.partitionBy("shard").parquet(path)


def rebalance_slots(
    slot_bytes: Sequence[int],
    n_shards: int,
    current_shards: Sequence[int] | None = None,
    tolerance: float = 0.01,
) -> tuple[int, ...]:
    """Return a balanced slot-to-shard assignment with few changes from ``current_shards``.

    Removed shards release all their slots, and overloaded shards release as many as fit within their excess load.
    These are reassigned, largest first, to the least loaded shard. Unassigned empty slots are assigned round-robin.
    """
    shards = (
        [n_shards] * len(slot_bytes) if current_shards is None else list(current_shards)
    )
    loads = [0] * n_shards
    for shard, n_bytes in zip(shards, slot_bytes):
        if shard < n_shards:
            loads[shard] += n_bytes
    mean_load = sum(slot_bytes) / n_shards
    is_resized = max(shards) + 1 != n_shards
    needs_rebalance = [
        is_resized or load > mean_load * (1 + tolerance) for load in loads
    ]

    unassigned_slots = []
    for slot in sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot]):
        shard, n_bytes = shards[slot], slot_bytes[slot]
        if shard >= n_shards:
            unassigned_slots.append(slot)
        elif needs_rebalance[shard] and 0 < n_bytes <= loads[shard] - mean_load:
            loads[shard] -= n_bytes
            unassigned_slots.append(slot)

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, shard = load_heap[0]
        shards[slot] = shard if slot_bytes[slot] else slot % n_shards
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
    return tuple(shards)


def _number_rows_by_slot(
    assigned: DataFrame, shards: Sequence[int], slot_rows: Sequence[int]
) -> DataFrame:
    shard_row_counts, slot_offsets = Counter(), []
    for shard, n_rows in zip(shards, slot_rows):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    row_in_slot = (
        F.row_number().over(Window.partitionBy("slot").orderBy("hash", "bytes")) - 1
    )
    return assigned.withColumn(
        "shard_row", _array_literal(slot_offsets)[F.col("slot")] + row_in_slot
    )


def _number_rows_in_order(assigned: DataFrame) -> DataFrame:
    """Number rows within each range bucket and add the bucket's offset, so that no task sorts a whole shard."""
    assigned = assigned.withColumn("run", F.struct("shard", "stretch"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("run.shard").orderBy("run.stretch")
    )
    bucket_offsets = (
        assigned.groupBy("run")
        .count()
        .select("run", (cumulative_count - F.col("count")).alias("first_row"))
    )
    row_in_bucket = (
        F.row_number().over(Window.partitionBy("run").orderBy("place", "hash", "bytes"))
        - 1
    )
    return assigned.join(bucket_offsets.hint("shuffle_hash"), "run").withColumn(
        "shard_row", F.col("first_row") + row_in_bucket
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal. Encoding it as JSON sends it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")
