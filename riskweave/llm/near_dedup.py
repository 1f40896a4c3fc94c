"""Deduplicate documents by the Jaccard similarity of their word shingles, using MinHash LSH.

Texts that share a band of their circulant MinHash signatures go into the same LSH bucket. Every match is verified
against the full shingle sets, but a bucket's pairs are never enumerated, since it may hold much of the corpus:

1. Collapse identical shingle sets into one node.
2. Compare each node with one pivot, the most connected node in its buckets, and assign it the pivot's label if
   they match. This resolves a group of near duplicates in linear time.
3. Pool the buckets that still have multiple labels by their pivot's label, and compare the nodes with a different
   label (probes) with the whole pool. Large pools are first pruned of nodes with too many unique shingles to match
   anything, then split into tiles of bounded size. Each tile returns a spanning forest rather than all its edges.
4. Compute the connected components of the label graph to get the duplicate groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import to_list_array
from riskweave.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    pack_columns,
    apply_text_kernel,
    repartition_if_small,
    unpack_columns,
)
from riskweave.llm.minhash import ShingleSets, MinHashSettings
from riskweave.operators.connectivity import component_leaders
from riskweave.operators.skew import HotKeys, skew_join
from riskweave.session import get_shuffle_partitions
from riskweave.sources.scratch import Materializer, temporary_tables, write_scratch

TILE_SHINGLES = 400_000

_SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "bands": pa.list_(pa.int64())}
)
_SHINGLE_SCHEMA = pa.schema({"shingles": pa.list_(pa.int64())})


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return one row per ``doc_id``, with ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.
    Each side of a tile is capped at roughly ``tile_shingles`` shingles, which bounds memory without affecting results.

    Texts that are null or contain no words have no shingles and match nothing. Long texts are not truncated. Rows
    with the same id are treated as one document, using the text with the lowest hash. Rows with a null id are
    excluded and extra columns are ignored. Empty input produces empty output.
    """

    def compute_sketches(texts: pa.Array) -> tuple:
        shingle_sets = ShingleSets.of(texts, settings.shingle_words)
        offsets = np.arange(len(texts) + 1) * settings.n_bands
        return (
            shingle_sets.sizes,
            shingle_sets.digests(),
            to_list_array(shingle_sets.band_keys(settings).ravel(), offsets),
        )

    texts = docs.select(*document_key(), "text").filter("doc_id IS NOT NULL")
    sketches = repartition_if_small(texts).select(
        *DOCUMENT_KEY,
        apply_text_kernel(compute_sketches, _SKETCH_SCHEMA, F.col("text")).alias(
            "sketch"
        ),
    )
    sketches = sketches.groupBy("doc_id").agg(
        F.min(F.struct("text_hash", "sketch")).alias("first")
    )
    with temporary_tables(docs.sparkSession) as materialize:
        sketches = materialize(
            sketches.select("doc_id", "first.text_hash", "first.sketch.*")
        )
        representative = F.min(
            F.struct(F.col("doc_id").alias("node"), "text_hash", "n_shingles", "bands")
        ).alias("first")
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(representative)
            .select("digest", "first.*")
        )
        components = _LshSearch(settings, tile_shingles, materialize).components(
            nodes, texts
        )

        digest_components = nodes.join(components, "node", "left")
        digest_components = digest_components.select(
            "digest", F.coalesce("component_id", "node").alias("component_id")
        )
        grouped = skew_join(sketches, digest_components, ["digest"]).withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        is_canonical = F.col("doc_id") == F.col("component_id")
        return write_scratch(
            grouped.select(
                *DOCUMENT_KEY, "n_shingles", "component_id", is_canonical.alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one row, with all input columns, per document that ``find_near_duplicate_groups`` marks as kept.

    Rows with a null id cannot be identified, so they are all retained.
    """
    canonical_keys = (
        find_near_duplicate_groups(docs, settings).filter("kept").select(*DOCUMENT_KEY)
    )
    packed = pack_columns(docs, *document_key())
    deduplicated = packed.join(
        canonical_keys, list(DOCUMENT_KEY), "left_semi"
    ).dropDuplicates(list(DOCUMENT_KEY))
    return unpack_columns(deduplicated.unionByName(packed.filter("doc_id IS NULL")), {})


@dataclass(frozen=True)
class _LshSearch:
    """Finds connected components from LSH band keys. A node's id is the smallest ``doc_id`` with its shingle set."""

    similarity: MinHashSettings
    tile_shingles: int
    keep: Materializer

    def components(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``component_id`` of each ``node`` that shares a bucket with another node."""
        node_buckets = nodes.select(
            "node", "text_hash", "n_shingles", F.explode("bands").alias("bucket")
        )
        hot_buckets = HotKeys.find(node_buckets, ["bucket"])
        # Shared buckets and candidates grow with the corpus, so neither is ever broadcast. A shuffle hash join
        # avoids sorting the much larger side of each join.
        shared_buckets = (
            node_buckets.groupBy("bucket")
            .count()
            .filter("count > 1")
            .hint("shuffle_hash")
        )
        candidates = hot_buckets.join(node_buckets, shared_buckets, "inner").groupBy(
            "node", "text_hash", "n_shingles"
        )
        candidates = self.keep(
            candidates.agg(
                F.sum("count").alias("reach"), F.collect_list("bucket").alias("buckets")
            )
        )
        texts = texts.withColumnRenamed("doc_id", "node")
        texts = texts.join(
            candidates.hint("shuffle_hash"), ["node", "text_hash"], "left_semi"
        )
        texts = self.keep(
            texts.dropDuplicates(["node", "text_hash"]).select("node", "text")
        )

        labelled = self.keep(self._follow_pivots(candidates, hot_buckets, texts))
        edges = self._links(
            self._without_loners(self._open_pools(labelled, hot_buckets), texts), texts
        )
        # If a pivot took another pivot's label, add an edge so that both labels end up in the same component.
        labels = labelled.select(F.col("label").alias("node")).distinct()
        pivot_edges = (
            labelled.filter("node != label")
            .join(labels, "node")
            .selectExpr("node AS src", "label AS dst")
        )
        leaders = component_leaders(edges.union(pivot_edges), self.keep).toDF(
            "label", "leader"
        )

        min_nodes = (
            labelled.groupBy("label")
            .agg(F.min("node").alias("first"))
            .join(leaders, "label", "left")
        )
        min_nodes = self.keep(
            min_nodes.withColumn("leader", F.coalesce("leader", "label"))
        )
        component_ids = skew_join(
            min_nodes,
            min_nodes.groupBy("leader").agg(F.min("first").alias("component_id")),
            ["leader"],
        )
        return skew_join(
            labelled.select("node", "label"),
            component_ids.select("label", "component_id"),
            ["label"],
        ).drop("label")

    def _follow_pivots(
        self, candidates: DataFrame, hot_buckets: HotKeys, texts: DataFrame
    ) -> DataFrame:
        """Add ``label``: the pivot's id if the node matches its pivot, otherwise the node's own id."""
        node_buckets = candidates.select(
            "node", "n_shingles", "reach", F.explode("buckets").alias("bucket")
        )
        bucket_pivots = node_buckets.groupBy("bucket").agg(
            F.max(F.struct("reach", "node", "n_shingles")).alias("pivot")
        )
        node_pivots = (
            hot_buckets.join(node_buckets, bucket_pivots)
            .groupBy("node", "n_shingles")
            .agg(F.max("pivot").alias("pivot"))
        )
        pair = F.array(
            F.struct("node", "n_shingles"), F.struct("pivot.node", "pivot.n_shingles")
        )
        pivot_pools = (
            node_pivots.filter("node != pivot.node")
            .select(F.col("pivot.node").alias("pool"), F.inline(pair))
            .distinct()
        )
        pivot_pools = self.keep(
            pivot_pools.selectExpr("*", "node AS label", "node = pool AS probe")
        )
        pivot_matches = self._links(pivot_pools, texts).toDF("label", "node")
        return candidates.join(pivot_matches, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )

    def _open_pools(self, labelled: DataFrame, hot_buckets: HotKeys) -> DataFrame:
        """Group the nodes of buckets with multiple labels into pools, keyed by the label of each bucket's pivot."""
        node_buckets = labelled.select(
            "node", "n_shingles", "label", "reach", F.explode("buckets").alias("bucket")
        )
        buckets = node_buckets.groupBy("bucket").agg(
            F.max(F.struct("reach", "node", "label"))["label"].alias("pool"),
            (F.min("label") != F.max("label")).alias("mixed"),
        )
        members = hot_buckets.join(
            node_buckets, buckets.filter("mixed"), "inner"
        ).select("pool", "node", "n_shingles", "label")
        return self.keep(
            members.distinct().withColumn("probe", F.col("label") != F.col("pool"))
        )

    def _without_loners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune nodes that cannot reach the similarity threshold from pools whose probes need multiple tiles.

        Such pools come from texts that only share a passage and from heavily edited copies. Counting a node's
        shingles that are unique in the pool proves, in linear time, that it cannot match even the smallest member.
        """
        large_pools = (
            self._tile_counts(members)
            .filter("probe_tiles > 1")
            .select("pool", "smallest")
        )
        if large_pools.isEmpty():
            return members
        shingle_words = self.similarity.shingle_words

        def extract_shingles(chunk: pa.Array) -> tuple:
            shingle_sets = ShingleSets.of(chunk, shingle_words)
            return (
                to_list_array(
                    shingle_sets.hashes.astype(np.int64), shingle_sets.bounds
                ),
            )

        members = skew_join(members, large_pools, ["pool"])
        large_pool_texts = members.filter("smallest IS NOT NULL").join(texts, "node")
        shingles = F.explode_outer(
            apply_text_kernel(extract_shingles, _SHINGLE_SCHEMA, F.col("text"))[
                "shingles"
            ]
        )
        by_shingle = large_pool_texts.select(
            "pool", "node", shingles.alias("shingle")
        ).groupBy("pool", "shingle")
        unique_shingles = by_shingle.agg(
            F.min("node").alias("node"), F.count("*").alias("holders")
        ).filter("holders = 1")
        with_counts = members.join(
            unique_shingles.groupBy("pool", "node").count(), ["pool", "node"], "left"
        ).fillna({"count": 0})
        max_overlap = F.col("n_shingles") - F.col("count")
        can_match = self.similarity.holds(
            max_overlap, F.greatest(max_overlap, "smallest") + F.col("count")
        )
        return self.keep(with_counts.filter(can_match).drop("count", "smallest"))

    def _tile_counts(self, members: DataFrame) -> DataFrame:
        """Return each pool's tile counts for its probes and for all members, and its minimum shingle count."""
        capped_size = F.least("n_shingles", F.lit(self.tile_shingles))
        counts = members.groupBy("pool").agg(
            F.ceil(F.sum(F.when(F.col("probe"), capped_size)) / self.tile_shingles)
            .cast("int")
            .alias("probe_tiles"),
            F.ceil(F.sum(capped_size) / self.tile_shingles).cast("int").alias("tiles"),
            F.min("n_shingles").alias("smallest"),
        )
        return counts.filter("probe_tiles > 0")

    def _links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return label edges (``src``, ``dst``) that connect each probe to all similar members of its pool."""
        settings = self.similarity

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            # Sort so that a retried task produces the same spanning forest.
            tile = tile.sort_by("node")
            shingle_sets = ShingleSets.of(tile["text"], settings.shingle_words)
            edges = shingle_sets.links(
                tile["label"].to_numpy(),
                np.flatnonzero(tile["probe"].to_numpy()),
                settings,
            )
            return pa.table(
                list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["src", "dst"]
            )

        # A pool's tiles form a grid. Replicate each node down one column, and each probe also across one row.
        row, column = (
            F.pmod(F.xxhash64("node"), F.col(count_col)).cast("int")
            for count_col in ("probe_tiles", "tiles")
        )
        column_tiles = F.transform(
            F.sequence(F.lit(0), F.col("probe_tiles") - 1), lambda i: F.array(i, column)
        )
        row_tiles = F.transform(
            F.sequence(F.lit(0), F.col("tiles") - 1), lambda j: F.array(row, j)
        )
        tiles = F.when(
            F.col("probe"),
            F.concat(F.filter(column_tiles, lambda tile: tile[0] != row), row_tiles),
        ).otherwise(column_tiles)
        tiled = skew_join(
            members, self._tile_counts(members), ["pool"], "inner"
        ).withColumn("tile", F.explode(tiles))
        is_probe = F.col("probe") & (F.col("tile")[0] == row)
        tiled = tiled.select(
            "pool", "tile", "node", "label", is_probe.alias("probe")
        ).join(texts, "node")
        tiled = tiled.repartition(
            get_shuffle_partitions(members.sparkSession), "pool", "tile"
        )
        return tiled.groupBy("pool", "tile").applyInArrow(
            find_tile_edges, "src long, dst long"
        )
