"""Block-partitioned message passing between neighbouring accounts.

Joining edges to vectors would shuffle one vector per edge and skew a hub's edges onto one task.
Instead, accounts are hash-partitioned into blocks of bounded size, and each block is serialized with
its matrices as one DataFrame row. In an exchange each block pre-aggregates its outgoing messages (see
``routing``), and a single ``groupBy`` delivers them.

A *step* is a function that mutates a block in place. A new block has these attributes:

* ``number`` and ``routes``, which only exchanges use;
* ``accounts``: an Arrow table of ``acct`` and the other scalar columns of the node table;
* ``features``: a matrix with one row per account, if the node table has that column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from riskweave.functions.vectors import to_arrow_array, to_matrix
from riskweave.operators import routing
from riskweave.operators.graph import symmetrize_edges, join_endpoints
from riskweave.operators.routing import ANCHOR, COPY, LOOP, SPOKE
from riskweave.operators.summaries import (
    PARTS_SCHEMA,
    Summary,
    merge_summaries,
    serialize_summary,
    deserialize_summary,
)
from riskweave.session import (
    bind_to_session,
    create_iterative_session,
    truncate_plan,
    get_shuffle_partitions,
)
from riskweave.sources.scratch import materialize, write_scratch

# Blocks hold only standard library, NumPy and Arrow types, so executors can deserialize them without this package.
Block = SimpleNamespace
Step = Callable[[Block], None]
Kernel = Callable[[Block], pa.Table]

# Config key and default for the target size of a block's rows, in bytes.
BLOCK_BYTES_SETTING = "spark.riskweave.blockBytes"
BLOCK_BYTES = 128 * 2**20

# Config key and default for the maximum number of slots a hub uses in its own block.
HUB_SLOTS_SETTING = "spark.riskweave.hubSlots"
HUB_SLOTS = 4096

# Overhead per account or edge for ids and routes, on top of the row itself.
_ROW_OVERHEAD_BYTES = 128

# Minimum block size, as a fraction of the target size, when splitting further to use idle cores.
_MIN_SHARE = 0.05

# Tasks are capped at this many per core or the shuffle partition count, whichever is larger. Extra blocks share tasks.
_TASKS_PER_CORE = 8

# An account is a hub when its edges alone would fill this fraction of a block. Hubs are detected from a sample
# sized to include about this many edges of the smallest hub.
_HUB_SHARE = 0.01
_SAMPLED_EDGES_PER_HUB = 20

# Sentinel sender ids for a block's own state in an exchange. They sort before all real senders.
_STORED_SELF, _ITSELF = -2, -1
_MESSAGE_SCHEMA = StructType(
    [
        StructField("block", IntegerType()),
        StructField("sender", IntegerType()),
        StructField("content", BinaryType()),
    ]
)
STORED_SCHEMA = StructType(
    [
        _MESSAGE_SCHEMA["block"],
        *(StructField(name, BinaryType()) for name in ("fixed", "content", "summary")),
    ]
)


@dataclass(frozen=True)
class Blocks:
    """A block-partitioned graph as a lazy DataFrame plan. Only ``summary`` triggers execution."""

    spark: SparkSession
    count: int
    relayed: bool
    account_schema: StructType
    apply: Callable[[Kernel, StructType], DataFrame]
    pinned: GroupedData | None = None

    def then(self, step: Step) -> Blocks:
        """Apply a step to every block within the current stage."""

        def apply(kernel: Kernel, schema: StructType) -> DataFrame:
            def composed_kernel(block: Block) -> pa.Table:
                step(block)
                return kernel(block)

            return self.apply(composed_kernel, schema)

        return replace(self, apply=apply)

    def drop(self, *columns: str) -> Blocks:
        """Drop the given scalar columns from each block's accounts."""

        def drop_columns(block: Block) -> None:
            block.accounts = block.accounts.drop_columns(list(columns))

        pruned_schema = StructType(
            [field for field in self.account_schema if field.name not in columns]
        )
        return replace(self.then(drop_columns), account_schema=pruned_schema)

    def exchange(
        self,
        message_fn: Callable[[Block], np.ndarray],
        combine: np.ufunc = np.add,
        restore: StoredBlocks | None = None,
    ) -> Blocks:
        """Send one row per account to all its neighbours in a single shuffle.

        ``message_fn`` returns the rows and may mutate the block. Afterwards ``block.received`` holds the
        aggregated neighbour rows for each account, or zeros if it has no neighbours. Attributes missing
        from the block are reloaded from ``restore``, so intermediate shuffles can omit them.
        """
        num_blocks = self.count

        def send(block: Block) -> pa.Table:
            slots = routing.combine_rows(block.routes.send, message_fn(block), combine)
            block.received = np.empty((0, slots.shape[1]), slots.dtype)
            state_message = _build_message_table(
                [block.number], _ITSELF, _serialize_block(block, fixed=False)
            )
            peer_messages = _build_message_table(
                block.routes.peers,
                block.number,
                routing.split_messages(block.routes, slots),
            )
            return pa.concat_tables([state_message, peer_messages])

        def relay(inbox: pa.Table) -> pa.Table:
            if (block_id := inbox["block"][0].as_py()) < num_blocks:
                return inbox
            inbox = inbox.sort_by("sender")
            return _build_message_table(
                inbox["sender"].to_numpy(),
                block_id,
                routing.relay_messages(inbox["content"], combine),
            )

        messages, num_state_messages = self.apply(send, _MESSAGE_SCHEMA), 1
        if self.relayed:
            messages = (
                _repartition_by_block(messages, num_blocks)
                .groupBy("block")
                .applyInArrow(relay, _MESSAGE_SCHEMA)
            )
        if restore is not None:
            stored_state = truncate_plan(
                restore.table.selectExpr("block", str(_STORED_SELF), "content")
            )
            messages, num_state_messages = messages.union(stored_state), 2
        inboxes = _repartition_by_block(messages, num_blocks).groupBy("block")
        pinned = self.pinned

        def apply(kernel: Kernel, schema: StructType) -> DataFrame:
            def receive(inbox: pa.Table, fixed: Sequence[pa.BinaryScalar]) -> pa.Table:
                payloads = inbox["content"]
                order = np.argsort(inbox["sender"].to_numpy())
                block = _deserialize_block(
                    *fixed, *(payloads[index] for index in order[:num_state_messages])
                )
                slots = routing.concat_messages(
                    payloads.take(order[num_state_messages:]),
                    block.received.dtype,
                    block.received.shape[1],
                )
                block.received = routing.combine_rows(
                    block.routes.receive, slots, combine
                )
                return kernel(block)

            if pinned is None:
                return inboxes.applyInArrow(lambda inbox: receive(inbox, ()), schema)
            return inboxes.cogroup(pinned).applyInArrow(
                lambda inbox, state: receive(inbox, state["fixed"]), schema
            )

        return replace(self, apply=apply)

    def rows(
        self, columns_fn: Callable[[Block], Mapping[str, np.ndarray]], schema: str
    ) -> DataFrame:
        """Return one row per account with its scalar columns and the ``columns_fn`` arrays, typed by ``schema``."""

        def to_rows(block: Block) -> pa.Table:
            table = block.accounts
            for name, values in columns_fn(block).items():
                table = table.append_column(name, to_arrow_array(values))
            return table

        df = self.apply(
            to_rows,
            StructType(self.account_schema.fields + StructType.fromDDL(schema).fields),
        )
        return bind_to_session(df, self.spark)

    def summary(
        self,
        summarize: Callable[[Block], Summary],
        merge: Callable[[Summary, Summary], Summary],
    ) -> Summary:
        """Execute the plan, compute a fixed-size summary per block and merge the results."""

        def to_row(block: Block) -> pa.Table:
            return pa.table(
                {
                    "part": pa.array([block.number], pa.int32()),
                    "summary": serialize_summary(summarize(block)),
                }
            )

        return merge_summaries(self.apply(to_row, PARTS_SCHEMA), self.count, merge)

    def store(
        self,
        summarize: Callable[[Block], Any],
        materializer: Callable[[DataFrame], DataFrame],
    ) -> StoredBlocks:
        """Persist the blocks and their summaries for reuse. ``materializer`` caches or checkpoints the table."""

        def to_row(block: Block) -> pa.Table:
            summary = summarize(block)
            block.received = None
            serialized = [
                _serialize_block(block, fixed=True),
                _serialize_block(block, fixed=False),
                serialize_summary(summary),
            ]
            return pa.table(
                [pa.array([block.number], pa.int32()), *serialized], STORED_SCHEMA.names
            )

        return self.stored_in(materializer(self.apply(to_row, STORED_SCHEMA)))

    def stored_in(self, table: DataFrame) -> StoredBlocks:
        """Return these blocks backed by ``table``, which must have ``STORED_SCHEMA``."""
        serialized_blocks = table.select("fixed", "content")

        def apply(kernel: Kernel, schema: StructType) -> DataFrame:
            def process_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for parts in zip(batch["fixed"], batch["content"]):
                        yield from kernel(_deserialize_block(*parts)).to_batches()

            return serialized_blocks.mapInArrow(process_batches, schema)

        return StoredBlocks(replace(self, apply=apply), table)

    def pin(self, summarize: Callable[[Block], Any]) -> StoredBlocks:
        """Checkpoint the blocks, co-partitioned with their messages, as the initial state of an iterative job.

        Their current attributes become fixed: each exchange reattaches them instead of shuffling them.
        The iterations run in a separate session, so its settings do not affect other queries.
        """
        iterative_session = create_iterative_session(self.spark)
        num_blocks = self.count

        def summarize_and_freeze(block: Block) -> Any:
            summary = summarize(block)
            block.fixed = {*vars(block), "fixed"} - {"received"}
            return summary

        def checkpoint(df: DataFrame) -> DataFrame:
            return materialize(
                _repartition_by_block(
                    bind_to_session(df, iterative_session), num_blocks
                ).sortWithinPartitions("block")
            )

        stored = self.store(summarize_and_freeze, checkpoint)
        pinned = stored.table.select("block", "fixed").groupBy("block")
        return StoredBlocks(replace(stored.blocks, pinned=pinned), stored.table)


@dataclass(frozen=True)
class StoredBlocks:
    """Persisted blocks that later plans can reuse, with their backing table."""

    blocks: Blocks
    table: DataFrame

    def summary(self, merge: Callable[[Summary, Summary], Summary]) -> Summary | None:
        """Merge the summaries of all blocks. Return None for an empty graph."""
        return merge_summaries(
            self.table.selectExpr("block AS part", "summary"), self.blocks.count, merge
        )


def cut_into_blocks(
    nodes: DataFrame,
    edges: DataFrame,
    size: int,
    row_bytes: int,
    width: int = 0,
    copying: bool = False,
) -> Blocks:
    """Partition a graph of about ``size`` accounts plus edges into blocks that exchange rows of ``row_bytes``.

    ``nodes`` is unique on ``acct`` and may have ``features`` of length ``width``. ``edges`` is unique on
    ``src`` and ``dst``, which need not appear in ``nodes``, and is read three times. Unweighted edges propagate
    rows in both directions. Weighted edges propagate them from ``src`` to ``dst`` only, scaled by ``weight``.
    With ``copying``, unweighted edges with no hub endpoint go in a block's ``copy_routes`` instead of its ``routes``.
    """
    spark = nodes.sparkSession
    block_capacity = int(spark.conf.get(BLOCK_BYTES_SETTING, str(BLOCK_BYTES))) / (
        row_bytes + _ROW_OVERHEAD_BYTES
    )
    min_blocks = size / block_capacity
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = max(
        2,
        min(
            math.ceil(min_blocks / num_cores) * num_cores,
            math.ceil(min_blocks / _MIN_SHARE),
        ),
    )

    assigned_nodes = nodes.selectExpr(
        "*", f"{_block_id_sql('acct', num_blocks)} AS block"
    )
    hub_slots = int(spark.conf.get(HUB_SLOTS_SETTING, str(HUB_SLOTS)))
    endpoints = _route_edge_endpoints(
        edges,
        num_blocks,
        hub_slots,
        copying,
        hub_degree=max(min(num_blocks, hub_slots), block_capacity * _HUB_SHARE),
    )
    cogrouped = (
        _repartition_by_block(assigned_nodes, num_blocks)
        .groupBy("block")
        .cogroup(_repartition_by_block(endpoints, num_blocks).groupBy("block"))
    )
    account_schema = nodes.drop("features").schema.toNullable()

    def apply(kernel: Kernel, schema: StructType) -> DataFrame:
        def build_and_process_block(
            key: tuple[pa.Scalar], block_nodes: pa.Table, block_endpoints: pa.Table
        ) -> pa.Table:
            # Sort so that the block, and every sum over it, is deterministic across task retries.
            block_nodes = block_nodes.sort_by("acct")
            block = Block(
                number=key[0].as_py(), accounts=block_nodes.select(account_schema.names)
            )
            account_ids = block_nodes["acct"].combine_chunks()
            if copying:
                is_replica = pc.equal(block_endpoints["role"], COPY)
                block.copy_routes = routing.plan_replica_routes(
                    account_ids, block_endpoints.filter(is_replica)
                )
                block_endpoints = block_endpoints.filter(pc.invert(is_replica))
            block.routes = routing.plan_routes(
                block.number, num_blocks, account_ids, block_endpoints
            )
            if "features" in block_nodes.column_names:
                block.features = to_matrix(block_nodes["features"], width)
            return kernel(block)

        return cogrouped.applyInArrow(build_and_process_block, schema)

    return Blocks(spark, num_blocks, num_blocks > hub_slots, account_schema, apply)


def _route_edge_endpoints(
    edges: DataFrame, num_blocks: int, hub_slots: int, copying: bool, hub_degree: float
) -> DataFrame:
    """Return each block's edge routing records: ``(block, peer, role, anchor, spoke)``.

    The higher-degree hub becomes the anchor, which affects performance but not the result. There are at most about
    200 hubs per block, so their hashes can be broadcast for up to ``hub_slots`` blocks. Beyond that they are
    joined as a regular table, and their edges are routed through relays with ids starting at ``num_blocks``.
    """
    sample_fraction = min(1.0, _SAMPLED_EDGES_PER_HUB / hub_degree)
    edges = edges.selectExpr(
        "*", "xxhash64(src) AS src_hash", "xxhash64(dst) AS dst_hash"
    )
    sampled_edges = edges.filter(
        f"pmod(hash(src, dst), {2**30}) < {round(sample_fraction * 2**30)}"
    )
    degrees = (
        sampled_edges.selectExpr("explode(array(src_hash, dst_hash)) AS hash")
        .groupBy("hash")
        .count()
    )
    hubs = degrees.filter(f"count >= {round(hub_degree * sample_fraction)}")
    hubs = write_scratch(hubs) if num_blocks > hub_slots else F.broadcast(hubs)
    src_hubs = hubs.toDF("src_hash", "src_size")
    dst_hubs = hubs.toDF("dst_hash", "dst_size")
    if num_blocks > hub_slots:
        edges = join_endpoints(edges, src_hubs, dst_hubs, "left")
    else:
        edges = edges.join(src_hubs, "src_hash", "left").join(
            dst_hubs, "dst_hash", "left"
        )

    is_hub_edge = "src != dst AND coalesce(src_size, dst_size) IS NOT NULL"
    if not copying:
        return _route_slot_endpoints(edges, num_blocks, hub_slots, is_hub_edge)
    replica_endpoints = symmetrize_edges(
        edges.filter(f"NOT ({is_hub_edge})")
    ).selectExpr(
        _block_id_sql("src", num_blocks),
        _block_id_sql("dst", num_blocks),
        str(COPY),
        "dst",
        "src",
    )
    return _route_slot_endpoints(
        edges.filter(is_hub_edge), num_blocks, hub_slots, is_hub_edge
    ).union(replica_endpoints)


def _route_slot_endpoints(
    edges: DataFrame, num_blocks: int, hub_slots: int, is_hub_edge: str
) -> DataFrame:
    src_is_anchor = "coalesce(src_size, 0) > coalesce(dst_size, 0)"
    endpoint_exprs = [
        f"if({src_is_anchor}, src, dst) AS anchor",
        f"if({src_is_anchor}, dst, src) AS spoke",
    ]
    if "weight" in edges.columns:
        endpoint_exprs += [
            f"if({src_is_anchor}, 0, weight) AS send",
            f"if({src_is_anchor}, weight, int(src = dst)) AS receive",
        ]
    relayed_expr = f"{num_blocks > hub_slots} AND {is_hub_edge} AS relayed"
    oriented_edges = edges.selectExpr(*endpoint_exprs, relayed_expr)
    anchor_block = _block_id_sql("anchor", num_blocks)
    spoke_block = _block_id_sql("spoke", num_blocks)
    relay_id = (
        f"{num_blocks} + ({anchor_block} + {spoke_block} % {hub_slots}) % {num_blocks}"
    )
    spokes = oriented_edges.selectExpr(
        f"{spoke_block} AS block",
        f"if(relayed, {relay_id}, {anchor_block}) AS peer",
        f"if(anchor = spoke, {LOOP}, {SPOKE}) AS role",
        "* EXCEPT (relayed)",
    )
    anchors = oriented_edges.filter("anchor != spoke").selectExpr(
        f"{anchor_block} AS block",
        f"if(relayed, {relay_id}, {spoke_block}) AS peer",
        f"{ANCHOR} AS role",
        "anchor",
    )
    return spokes.unionByName(anchors.distinct(), allowMissingColumns=True)


def _repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Assign blocks to partitions round-robin, since hashing block ids would leave some partitions empty."""
    spark = df.sparkSession
    max_partitions = max(
        get_shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return df.repartitionById(min(num_blocks, max_partitions), "block")


def _block_id_sql(column: str, num_blocks: int) -> str:
    return f"int(pmod(xxhash64({column}), {num_blocks}))"


def _build_message_table(
    block_ids: np.ndarray | list[int], sender: int, payloads: pa.Array | pa.ChunkedArray
) -> pa.Table:
    senders = np.full(len(block_ids), sender, np.int32)
    return pa.table(
        [pa.array(block_ids, pa.int32()), pa.array(senders), payloads],
        _MESSAGE_SCHEMA.names,
    )


def _serialize_block(block: Block, fixed: bool) -> pa.Array:
    """Serialize the attributes frozen by ``pin`` if ``fixed`` is true, otherwise the remaining ones."""
    fixed_attrs = getattr(block, "fixed", ())
    return serialize_summary(
        {
            name: value
            for name, value in vars(block).items()
            if (name in fixed_attrs) == fixed
        }
    )


def _deserialize_block(*parts: pa.BinaryScalar) -> Block:
    """Deserialize a block. Attributes in later parts override those in earlier ones."""
    return Block(
        **{
            name: value
            for part in parts
            for name, value in deserialize_summary(part).items()
        }
    )
