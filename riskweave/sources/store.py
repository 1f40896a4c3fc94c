"""Parquet tables with atomic commits.

Each commit is written to a new numbered subdirectory and becomes visible only once its empty marker
file exists. Nothing is renamed, overwritten or deleted, so a job that fails mid-write leaves the previous
state readable, even on object stores. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.operators.skew import estimate_size_bytes
from riskweave.sources.files import Folder
from riskweave.sources.scratch import write_table

COMPACT_EVERY = 16
MERGE_EVERY = 16

# Session config key and default for the target bucket size of a compacted table.
BUCKET_BYTES_SETTING = "spark.riskweave.bucketBytes"
BUCKET_BYTES = 64 * 2**20

# Commit markers are paginated so that the latest can be found without listing the full history.
_MARKERS_PER_PAGE = 100

_COMMITS_DIR = "_commits"
_CHANGES_ONLY_MARKER = "changes.only"
_DETAILS_FILE = "details.json"
_VERSION_COLUMN = "_commit"
_BUCKET_PREFIX = "bucket_of_"
_TAG = re.compile(r"[A-Za-z0-9_-]+")

# Commit kinds: replace all tables, write changed rows, or write changed rows and compact the keyed tables.
_REPLACE = "replace"
_UPDATE = "update"
_COMPACT = "compact"


class _Version(NamedTuple):
    """Metadata for a commit. Its append-only tables also contain the rows of the previous ``absorbs`` commits."""

    number: int
    kind: str
    tag: str
    name: str
    absorbs: int = 0

    @classmethod
    def parse(cls, name: str) -> _Version:
        number, kind, tag, _, *absorbs = name.split(".")
        return cls(int(number), kind, tag, name, *map(int, absorbs))


class Store:
    """A versioned collection of named tables under one directory.

    Tables listed in ``keys`` are upserted on their key columns: an update writes only the changed rows,
    reads return the latest row per key, and every ``compact_every`` commits the table is compacted
    and bucketed by its first key column. Every commit writes all of a store's tables.

    All other tables are append-only. Appends smaller than a bucket are merged in tiers, ``merge_every`` at a
    time, so both the number of directories to read and write amplification grow only logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Mapping[str, Sequence[str]] | None = None,
        compact_every: int = COMPACT_EVERY,
        merge_every: int = MERGE_EVERY,
    ) -> None:
        if merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self.spark = spark
        self.keys = dict(keys or {})
        self._folder = Folder(spark, path)
        self._compact_every = compact_every
        self._merge_every = merge_every

    def exists(self) -> bool:
        """Return whether the store has any commits."""
        return any(self._versions())

    def has(self, tag: str) -> bool:
        """Return whether a completed commit has this tag."""
        return any(version.tag == tag for version in self._versions())

    def last_tag(self) -> str | None:
        """Return the tag of the latest commit, or None if there are no commits."""
        return next((version.tag for version in self._versions()), None)

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table."""
        df = self._all_rows(table)
        return (
            _get_latest_records(df, self.keys[table]).drop(_VERSION_COLUMN)
            if table in self.keys
            else df
        )

    def read_matching(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the current rows of a keyed table whose first key column is in ``keys_df``, with bucket pruning."""
        keys_df = keys_df.select(self.keys[table][0])
        df = self._all_rows(table, keys_df).join(keys_df, keys_df.columns, "left_semi")
        return _get_latest_records(df, self.keys[table]).drop(_VERSION_COLUMN)

    def path_of(self, table: str) -> str:
        """Return the table's path in the latest commit."""
        return f"{self._folder.path}/{self._newest_version().name}/{table}"

    def details(self) -> dict[str, Any]:
        """Return the metadata saved with the latest commit."""
        return json.loads(
            self._folder.read_text(f"{self._newest_version().name}/{_DETAILS_FILE}")
        )

    def superseded(self) -> list[str]:
        """List the obsolete directories that a retention job can delete."""
        versions = sorted(self._versions())
        current = self._since(_REPLACE)
        since_compaction = self._since(_REPLACE, _COMPACT)
        names = [version.name for version in versions if version not in current]
        names += [
            f"{version.name}/{table}"
            for version in current
            if version not in since_compaction
            for table in self.keys
        ]
        merged_versions = sorted(set(current) - set(self._unabsorbed()))
        append_tables = self._appended_tables()
        names += [
            f"{version.name}/{table}"
            for version in merged_versions
            for table in append_tables
        ]
        names += [
            f"{version.name}/{_CHANGES_ONLY_MARKER}"
            for version in current
            if version.kind == _COMPACT or version.absorbs
        ]
        return [f"{self._folder.path}/{name}" for name in names]

    def consolidate(self) -> None:
        """Compact all tables into full-sized files in a single commit that supersedes all earlier ones."""
        latest = self._newest_version()
        with self.replace(latest.tag) as commit:
            commit.details.update(self.details())
            for table in set(self._folder.names(latest.name)) - {
                _DETAILS_FILE,
                _CHANGES_ONLY_MARKER,
            }:
                commit.write(table, self.read(table).hint("rebalance"))

    def replace(self, tag: str = "run") -> AbstractContextManager[Commit]:
        """Open a commit that replaces all existing tables."""
        return self._commit(_REPLACE, tag)

    def update(self, tag: str = "run") -> AbstractContextManager[Commit]:
        """Open a commit that upserts into keyed tables and appends to the others."""
        should_compact = (
            self.keys
            and self.exists()
            and len(self._since(_REPLACE, _COMPACT)) >= self._compact_every
        )
        return self._commit(_COMPACT if should_compact else _UPDATE, tag)

    @contextmanager
    def _commit(self, kind: str, tag: str) -> Iterator[Commit]:
        if not _TAG.fullmatch(tag):
            raise ValueError(
                f"a commit tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        number = next((version.number for version in self._versions()), 0) + 1
        name = f"{number:010d}.{kind}.{tag}.{uuid.uuid4().hex[:8]}"
        existing_dfs = (
            {table: self._all_rows(table) for table in self.keys}
            if kind == _COMPACT
            else {}
        )
        if kind != _REPLACE and (to_merge := self._due_for_merging(number)):
            append_dfs = {
                table: self.spark.read.parquet(*self._paths(to_merge, table))
                for table in self._appended_tables()
            }
            if append_dfs and sum(map(estimate_size_bytes, append_dfs.values())) < len(
                to_merge
            ) * _get_bucket_bytes(self.spark):
                existing_dfs |= append_dfs
                name += f".{number - to_merge[0].number + to_merge[0].absorbs}"
        commit = Commit(f"{self._folder.path}/{name}", number, self.keys, existing_dfs)
        yield commit
        self._folder.write_text(
            f"{name}/{_DETAILS_FILE}", json.dumps(commit.details, indent=1)
        )
        self._folder.write_text(
            f"{_COMMITS_DIR}/{number // _MARKERS_PER_PAGE:010d}/{name}", ""
        )

    def _versions(self) -> Iterator[_Version]:
        """Yield the commits, newest first."""
        for page in reversed(self._folder.names(_COMMITS_DIR)):
            yield from map(
                _Version.parse, reversed(self._folder.names(f"{_COMMITS_DIR}/{page}"))
            )

    def _since(self, *kinds: str) -> list[_Version]:
        """Return the latest commit of any of the given kinds and all later commits, oldest first."""
        versions = []
        for version in self._versions():
            versions.append(version)
            if version.kind in kinds:
                break
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self._folder.path}")
        return versions[::-1]

    def _newest_version(self) -> _Version:
        return self._since(_REPLACE, _UPDATE, _COMPACT)[0]

    def _unabsorbed(self, after: int = 0) -> list[_Version]:
        """Return the commits after ``after`` that cover each appended row once, listing only their marker pages."""

        @cache
        def load_page(page_number: int) -> dict[int, _Version]:
            names = self._folder.names(f"{_COMMITS_DIR}/{page_number:010d}")
            return {version.number: version for version in map(_Version.parse, names)}

        versions = [self._newest_version()]
        while (
            versions[-1].kind != _REPLACE
            and (number := versions[-1].number - versions[-1].absorbs - 1) > after
        ):
            versions.append(load_page(number // _MARKERS_PER_PAGE)[number])
        return versions[::-1]

    def _due_for_merging(self, number: int) -> list[_Version]:
        """Return the updates to merge: those within the largest power of ``merge_every`` that divides ``number``."""
        span = 1
        while number % (span * self._merge_every) == 0:
            span *= self._merge_every
        return (
            [
                version
                for version in self._unabsorbed(number - span)
                if version.kind != _REPLACE
            ]
            if span > 1
            else []
        )

    def _appended_tables(self) -> list[str]:
        names = self._folder.names(self._newest_version().name)
        return [
            name
            for name in names
            if name not in (_DETAILS_FILE, _CHANGES_ONLY_MARKER, *self.keys)
        ]

    def _paths(self, versions: Sequence[_Version], table: str) -> list[str]:
        return [f"{self._folder.path}/{version.name}/{table}" for version in versions]

    def _all_rows(self, table: str, keys_df: DataFrame | None = None) -> DataFrame:
        versions = (
            self._since(_REPLACE, _COMPACT)
            if table in self.keys
            else self._unabsorbed()
        )
        paths = self._paths(versions, table)
        if table not in self.keys or versions[0].kind != _COMPACT:
            return self.spark.read.parquet(*paths)
        df = self.spark.read.parquet(paths[0])
        if (bucket_col := df.columns[-1]).startswith(_BUCKET_PREFIX):
            if keys_df is not None:
                bucket_ids = keys_df.select(
                    _compute_bucket_id(
                        keys_df.columns[0], int(bucket_col.removeprefix(_BUCKET_PREFIX))
                    )
                ).distinct()
                df = df.filter(
                    F.col(bucket_col).isin(
                        [bucket_id for (bucket_id,) in bucket_ids.collect()]
                    )
                )
            df = df.drop(bucket_col)
        return df.unionByName(self.spark.read.parquet(*paths[1:])) if paths[1:] else df


@dataclass
class Commit:
    """An in-progress commit. ``details`` holds JSON-serializable metadata."""

    path: str
    number: int
    keys: Mapping[str, Sequence[str]]
    carried: Mapping[str, DataFrame]
    details: dict[str, Any] = field(default_factory=dict)

    def write(
        self, table: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Write a table's new rows and return them read back from storage, which truncates their lineage."""
        path = f"{self.path}/{table}"
        if table in self.keys:
            df = df.withColumn(_VERSION_COLUMN, F.lit(self.number).cast("bigint"))
        if table not in self.carried:
            return write_table(df, path, compression).drop(_VERSION_COLUMN)
        df = write_table(df, f"{self.path}/{_CHANGES_ONLY_MARKER}/{table}", compression)
        combined_df = df.unionByName(self.carried[table])
        if table in self.keys:
            _write_buckets(combined_df, self.keys[table], path)
        else:
            combined_df.hint("rebalance").write.parquet(path)
        return df.drop(_VERSION_COLUMN)


def _write_buckets(df: DataFrame, key_cols: Sequence[str], path: str) -> None:
    """Write the latest row per key, partitioned by bucket. The partition column name encodes the bucket count."""
    num_buckets = math.ceil(
        estimate_size_bytes(df) / _get_bucket_bytes(df.sparkSession)
    )
    latest_df = _get_latest_records(df, key_cols)
    if num_buckets < 2 or df.isEmpty():
        latest_df.write.parquet(path)
    else:
        bucket_col = f"{_BUCKET_PREFIX}{num_buckets}"
        latest_df.withColumn(
            bucket_col, _compute_bucket_id(key_cols[0], num_buckets)
        ).hint("rebalance", bucket_col).write.partitionBy(bucket_col).parquet(path)


def _get_bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES)))


def _compute_bucket_id(column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets))


def _get_latest_records(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key. A key has at most one row per commit, so window partitions stay small."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc(_VERSION_COLUMN))
    )
    return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
