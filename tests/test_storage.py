"""Tests for CSV files, stores and scratch space. All file contents are synthetic."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from riskweave.session import override_sql_settings
from riskweave.sources.scratch import (
    SHARED_FOLDER_SETTING,
    new_scratch_path,
    get_shared_folder,
    temporary_folder,
)
from riskweave.sources.store import BUCKET_BYTES_SETTING, Store
from tests.support.compare import collect_as_dict

JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def written(path, *lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_small_lookup_reads_only_matching_buckets(spark, tmp_path):
    store = Store(spark, tmp_path, {"latest": ["id"]}, compact_every=1)
    df = spark.range(5000)
    with override_sql_settings(spark, {BUCKET_BYTES_SETTING: "4000"}):
        for value in ("old", "new"):
            with store.update() as commit:
                commit.write("latest", df.selectExpr("id", f"'{value}' AS value"))
    matched_df = store.read_matching("latest", spark.range(7, 8))
    buckets = {
        file: pq.read_table(file)["id"].to_pylist()
        for file in tmp_path.glob("*/latest/bucket_of_*/*.parquet")
    }
    assert len(buckets) > 5 and store.read("latest").count() == 5000
    for file, ids in buckets.items():
        if 7 not in ids:
            file.write_text("spoilt on purpose, so that reading this bucket would fail")
    assert matched_df.collect() == [(7, "new")]


def test_store_upserts_appends_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riskweave.sources.store._MARKERS_PER_PAGE", 2)
    store = Store(spark, tmp_path, {"latest": ["id"]}, compact_every=2)
    for batch_id in range(4):
        df = spark.range(batch_id, batch_id + 2, numPartitions=1).selectExpr(
            "id", f"{batch_id} AS written"
        )
        with store.update(f"change-{batch_id}") as commit:
            assert (
                commit.write("latest", df).count()
                == commit.write("log", df).count()
                == 2
            )
    assert collect_as_dict(store.read("latest"), "id", "written") == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 3,
    }
    assert store.read("log").count() == 8
    assert store.has("change-0") and not store.has("change-4")

    active_files = store.read("latest").inputFiles() + store.read("log").inputFiles()
    assert [Path(path).name for path in store.superseded()] == [
        "latest",
        "latest",
        "changes.only",
    ]
    assert not any(path in file for path in store.superseded() for file in active_files)

    store.consolidate()
    assert (store.read("log").count(), len(store.read("log").inputFiles())) == (8, 1)
    assert (store.read("latest").count(), store.last_tag()) == (5, "change-3")


def append(store, row_id):
    with store.update() as commit:
        assert commit.write(
            "log", store.spark.range(row_id, row_id + 1, numPartitions=1)
        ).collect() == [(row_id,)]


def test_small_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riskweave.sources.store._MARKERS_PER_PAGE", 2)
    store = Store(spark, tmp_path, merge_every=3)
    reader = Store(spark, tmp_path)
    folder_counts = []
    for row_id in range(10):
        if row_id == 8:
            with pytest.raises(InterruptedError), store.update() as commit:
                commit.write("log", spark.range(1))
                raise InterruptedError
        append(store, row_id)
        folder_counts.append(
            len({Path(file).parent for file in reader.read("log").inputFiles()})
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(reader.read("log").collect()) == [(row_id,) for row_id in range(10)]
    assert (
        sorted(Path(path).name for path in reader.superseded())
        == ["changes.only"] * 3 + ["log"] * 8
    )
    assert not any(
        path in file
        for file in reader.read("log").inputFiles()
        for path in reader.superseded()
    )


def test_compaction_skips_base_snapshot_and_large_appends(spark, tmp_path):
    store = Store(spark, tmp_path, merge_every=2)
    append(store, -1)
    with store.replace() as commit:
        base_files = commit.write("log", spark.range(1)).inputFiles()
    for row_id in (1, 2):
        append(store, row_id)
    with override_sql_settings(spark, {BUCKET_BYTES_SETTING: "1"}):
        for row_id in (3, 4):
            append(store, row_id)
    files = store.read("log").inputFiles()
    assert (
        set(base_files) < set(files) and len({Path(file).parent for file in files}) == 4
    )
    assert sorted(store.read("log").collect()) == [(row_id,) for row_id in range(5)]


def test_aborted_commit_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        store.read("rows")
    with store.replace() as commit:
        commit.write("rows", spark.range(1))
    with pytest.raises(InterruptedError), store.replace("stopped") as commit:
        commit.write("rows", spark.range(2))
        raise InterruptedError
    assert store.read("rows").count() == 1 and not store.has("stopped")
    with store.replace() as commit:
        commit.write("rows", spark.range(3))
    assert store.read("rows").count() == 3


def test_scratch_path_is_under_shared_folder(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_temporary_folder_cleanup_preserves_other_scratch_data(spark):
    other_path = new_scratch_path(spark, "other")
    spark.range(1).write.parquet(other_path)
    with pytest.raises(InterruptedError), temporary_folder(spark) as folder:
        spark.range(1).write.parquet(f"{folder}/table")
        raise InterruptedError
    assert Path(other_path).exists() and not Path(folder).exists()


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
