"""Tests for virtual-slot sharding and slot map rebalancing."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskweave.llm.sharding import (
    RecordOrder,
    SlotMapStore,
    assign_shards,
    rebalance_slots,
    write_shards,
)
from riskweave.session import override_sql_settings
from tests.llm.corpora import documents, get_physical_plan, table

ROWS = [(i, "é" * (i % 97) if i % 3 else "a copy") for i in range(3000)]
ROWS += [
    (1, "repeated"),
    (1, "repeated"),
    (None, "no id"),
    (None, None),
    (-1, ""),
    (-2, "long " * 4000),
]


def compute_shard_sizes(slot_bytes, shards):
    totals = Counter()
    for n_bytes, shard in zip(slot_bytes, shards):
        totals[shard] += n_bytes
    return totals


def test_shards_are_balanced_and_numbered_contiguously(spark, tmp_path):
    docs_df = documents(spark, ROWS, ["slot", "bytes", "shard"])
    sharded_df = assign_shards(
        docs_df, SlotMapStore(spark, str(tmp_path / "maps")), 6, n_slots=512
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(6)) and sum(map(len, shards.values())) == len(
        ROWS
    )
    shard_sizes = [
        sum(len((row.text or "").encode()) + 8 for row in rows)
        for rows in shards.values()
    ]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    assert all(row.slot == row.bytes == "own" for row in shards[0])

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, rows in shards.items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            n for file in files for n in pq.read_table(file)["shard_row"].to_pylist()
        ] == list(range(len(rows)))


def collect_by_shard(sharded_df, column):
    """Collect a column's values per shard, asserting that ``shard_row`` is contiguous from zero."""
    shards = defaultdict(list)
    for shard, shard_row, value in sorted(
        sharded_df.select("shard", "shard_row", column).collect()
    ):
        assert shard_row == len(shards[shard])
        shards[shard].append(value)
    return list(shards.values())


def test_shards_preserve_stored_row_order(spark, tmp_path):
    (tmp_path / "mix").mkdir()
    for part, indices in {
        99998: range(100),
        99999: range(100, 40_000),
        100000: range(40_000, 41_000),
    }.items():
        passthrough_columns = dict.fromkeys(
            ["text", "_metadata", "run", "stretch"], ["own"] * len(indices)
        )
        part_table = pa.table(
            {
                "doc_id": [i % 9000 for i in indices],
                "place": indices,
                **passthrough_columns,
            }
        )
        pq.write_table(
            part_table, tmp_path / "mix" / f"part-{part}.parquet", row_group_size=5000
        )
    with override_sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        mix_df = spark.read.parquet(str(tmp_path / "mix"))
        sharded_df = assign_shards(
            mix_df,
            SlotMapStore(spark, str(tmp_path / "maps")),
            5,
            order=RecordOrder.as_stored(mix_df),
        )
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
        assert sharded_df.columns == [
            *mix_df.columns,
            "virtual_slot",
            "shard",
            "shard_row",
            "map_version",
        ]
        shards = collect_by_shard(sharded_df, "place")
    assert len(shards) == 5 and all(
        positions == sorted(positions) for positions in shards
    )
    assert sorted(position for positions in shards for position in positions) == list(
        range(41_000)
    )


def test_shards_are_sorted_by_position_with_ties_and_nulls(spark, tmp_path):
    rows = [
        (i % 200, "text", i * 37 % 101 / 100 if i % 50 else None) for i in range(600)
    ]
    mix_df = table(spark, "doc_id long, text string, position double", rows)
    assert RecordOrder.as_stored(mix_df) is None
    sharded_df = assign_shards(
        mix_df,
        SlotMapStore(spark, str(tmp_path)),
        3,
        order=RecordOrder.by_position(stretches=8),
    )
    shards = collect_by_shard(sharded_df.fillna({"position": -1}), "position")
    assert sum(map(len, shards)) == len(rows) and all(
        positions == sorted(positions) for positions in shards
    )


def test_slot_map_updates_only_when_needed_and_retains_old_versions(spark, tmp_path):
    docs_df = documents(spark, ROWS[:3000])
    map_store = SlotMapStore(spark, str(tmp_path))
    initial, rerun, resharded = (
        {
            row.doc_id: row
            for row in assign_shards(
                docs_df, map_store, n_shards, n_slots=512
            ).collect()
        }
        for n_shards in (6, 6, 7)
    )
    assert (
        initial == rerun
        and initial[0].map_version == 1
        and resharded[0].map_version == 2
    )
    assert all(
        row.virtual_slot == resharded[doc_id].virtual_slot
        for doc_id, row in initial.items()
    )
    assert all(
        map_store.read(1).shards[row.virtual_slot] == row.shard
        for row in [initial[0], initial[1]]
    )
    assert (
        0
        < sum(row.shard != resharded[doc_id].shard for doc_id, row in initial.items())
        < len(initial) / 6
    )
    with pytest.raises(ValueError, match="512 virtual slots"):
        assign_shards(docs_df, map_store, 7, n_slots=256)


@pytest.mark.parametrize("n_shards", [5, 8, 13])
def test_rebalancing_moves_at_most_excess_bytes(n_shards):
    rng = random.Random(n_shards)
    before = rebalance_slots([rng.randint(0, 100) for _ in range(4096)], 8)
    slot_bytes = [rng.randint(0, 100) * (3 if shard == 0 else 1) for shard in before]
    after = rebalance_slots(slot_bytes, n_shards, before)
    mean_bytes = sum(slot_bytes) / n_shards
    assert max(compute_shard_sizes(slot_bytes, after).values()) < 1.01 * mean_bytes
    excess_bytes = sum(
        max(0, load - mean_bytes * (shard < n_shards))
        for shard, load in compute_shard_sizes(slot_bytes, before).items()
    )
    assert (
        sum(
            n_bytes
            for n_bytes, old, new in zip(slot_bytes, before, after)
            if old != new
        )
        <= excess_bytes
    )


def test_empty_table_produces_balanced_slot_map(spark, tmp_path):
    map_store = SlotMapStore(spark, str(tmp_path))
    assert assign_shards(documents(spark, []), map_store, 4, n_slots=64).collect() == []
    assert Counter(map_store.latest().shards) == dict.fromkeys(range(4), 16)
