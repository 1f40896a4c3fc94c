"""Blocks of accounts that hold replicas of their neighbours' rows, for two-hop graph computations.

Anything a block can compute from its replicas needs no further shuffle, however often the weights change. Only
hub edges are not replicated, since the replicas would not fit in a block. They send partial sums, as in ``routing``.

All data is held in RDDs keyed and partitioned by block number. Their union preserves that partitioning, which a
DataFrame loses in every Python step, so a block is co-located with its messages without being shuffled itself.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from riskweave.functions.vectors import row_batches
from riskweave.operators import routing
from riskweave.operators.blocks import (
    STORED_SCHEMA,
    Block,
    Blocks,
    Step,
    StoredBlocks,
    cut_into_blocks,
)
from riskweave.operators.summaries import Summary

RowExtractor = Callable[[Block], np.ndarray]

# A record is ``(block, (tag, key, value))``. Each record type gets a unique tag that identifies it in a union.
_tag_counter = count()


@dataclass(frozen=True)
class Neighborhoods:
    """A lazy plan: the input RDDs (``parts``) that a task reads, and the ``steps`` that build its block from them."""

    cut: Blocks
    parts: tuple[RDD, ...]
    steps: tuple[Step, ...]

    @property
    def bare(self) -> Neighborhoods:
        """The base plan, without any subsequent steps or exchanges."""
        return replace(self, parts=self.parts[:1], steps=self.steps[:1])

    def then(self, step: Step) -> Neighborhoods:
        """Append a step that runs on every block, in each stage that reads the block."""
        return replace(self, steps=(*self.steps, step))

    def joined(self, other: Neighborhoods) -> Neighborhoods:
        """Merge in the attributes from another plan over the same blocks, without a shuffle."""
        return replace(
            self, parts=self.parts + other.parts, steps=self.steps + other.steps
        )

    def send(
        self,
        replicated: RowExtractor | None = None,
        summed: Callable[[Block], Iterable[np.ndarray]] | None = None,
        carry_attrs: Sequence[str] = (),
        onto: Neighborhoods | None = None,
    ) -> Neighborhoods:
        """Send matrices with one row per account to the blocks of ``onto`` (default: this plan) in one shuffle.

        The ``replicated`` matrix is sent over regular edges and stored as ``copies``. The ``summed`` matrices are
        sent over hub edges and stacked column-wise as ``hub_slots``. The attributes in ``carry_attrs`` are
        forwarded to the target block with the same number.
        """
        local_tag = next(_tag_counter)
        replica_tag = next(_tag_counter)
        hub_tag = next(_tag_counter)
        num_blocks = self.cut.count

        def emit_messages(block: Block) -> Iterator[tuple]:
            if replicated is not None:
                rows = replicated(block)
                yield block.number, (local_tag, "copies", rows[:0])
                for peer, message in routing.serialize_replicas(
                    block.copy_routes, rows
                ):
                    yield peer, (replica_tag, block.number, message)
            if summed is not None:
                slots = np.hstack(
                    [
                        routing.combine_rows(block.routes.send, rows, np.add)
                        for rows in summed(block)
                    ]
                )
                yield block.number, (local_tag, "hub_slots", slots[:0])
                for peer, message in zip(
                    block.routes.peers.tolist(),
                    routing.split_messages(block.routes, slots),
                ):
                    yield peer, (hub_tag, block.number, message.as_py())
            yield from _to_keyed_records(block, local_tag, carry_attrs)

        def relay_hub_messages(records: Iterable[tuple]) -> Iterator[tuple]:
            inboxes = defaultdict(dict)
            for block_id, (tag, key, value) in records:
                if block_id < num_blocks:
                    yield block_id, (tag, key, value)
                else:
                    inboxes[block_id][key] = value
            for block_id, inbox in inboxes.items():
                for sender, reply in zip(
                    sorted(inbox),
                    routing.relay_messages(_to_binary_column(inbox), np.add),
                ):
                    yield sender, (hub_tag, block_id, reply.as_py())

        def receive_messages(block: Block) -> None:
            vars(block).update(block.mail.pop(local_tag))
            if replicated is not None:
                block.copies = routing.deserialize_replicas(
                    _sort_by_sender(block.mail.pop(replica_tag, {})), block.copies
                )
            if summed is not None:
                inbox = _to_binary_column(block.mail.pop(hub_tag, {}))
                template = block.hub_slots
                block.hub_slots = routing.concat_messages(
                    inbox, template.dtype, template.shape[1]
                )

        messages = _partition_by_block(
            self._blocks().flatMap(emit_messages), num_blocks
        )
        if self.cut.relayed:
            messages = _partition_by_block(
                messages.mapPartitions(relay_hub_messages), num_blocks
            )
        return (onto or self).joined(
            replace(self, parts=(messages,), steps=(receive_messages,))
        )

    def exchange(
        self,
        get_rows: RowExtractor,
        carry_attrs: Sequence[str] = (),
        onto: Neighborhoods | None = None,
    ) -> Neighborhoods:
        """``send`` the same rows over all edges and store the sum of each account's neighbour rows in ``received``."""

        def prepare_rows(block: Block) -> None:
            block.shared = get_rows(block)

        def aggregate_neighbors(block: Block) -> None:
            block.received = sum_neighbor_rows(
                block, block.hub_slots, lambda indices: block.copies[indices]
            )

        plan = self.then(prepare_rows).send(
            lambda block: block.shared, lambda block: [block.shared], carry_attrs, onto
        )
        return plan.then(aggregate_neighbors)

    @contextmanager
    def cached(self, *attr_names: str) -> Iterator[Neighborhoods]:
        """Yield a plan with only the given attributes, cached until exit. Lost partitions are recomputed."""
        tag = next(_tag_counter)
        rdd = self._blocks().flatMap(
            lambda block: _to_keyed_records(block, tag, attr_names),
            preservesPartitioning=True,
        )
        # Match the messages' serializer; otherwise each union with them costs an extra Python pass per part.
        rdd = rdd._reserialize(self.parts[0]._jrdd_deserializer)
        try:
            rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            yield replace(
                self,
                parts=(rdd,),
                steps=(lambda block: vars(block).update(block.mail.pop(tag)),),
            )
        finally:
            rdd.unpersist()

    def release(self) -> None:
        """Clean up this plan's shuffle files, stopping at cached RDDs, without waiting for garbage collection."""
        for part in self.parts:
            if not part.is_cached:
                part.cleanShuffleDependencies()

    def rows(
        self, get_columns: Callable[[Block], Mapping[str, np.ndarray]], schema: str
    ) -> DataFrame:
        """Return one row per account: its scalar columns plus the arrays from ``get_columns``, typed by ``schema``."""
        stored = self._table(
            content=lambda block: {
                "accounts": block.accounts,
                "columns": get_columns(block),
            }
        )
        return stored.blocks.rows(lambda block: block.columns, schema)

    def summary(
        self,
        summarize: Callable[[Block], Summary],
        merge: Callable[[Summary, Summary], Summary],
    ) -> Summary:
        """Run the plan and merge the fixed-size summaries of all blocks. Return None for an empty graph."""
        return self._table(summarize=summarize).summary(merge)

    def _table(
        self,
        content: Callable[[Block], dict] = lambda block: {},
        summarize: Callable[[Block], Any] = lambda block: {},
    ) -> StoredBlocks:
        def to_row(block: Block) -> tuple:
            values = {}, content(block), summarize(block)
            return block.number, *(
                pickle.dumps(value, pickle.HIGHEST_PROTOCOL) for value in values
            )

        return self.cut.stored_in(
            self.cut.spark.createDataFrame(self._blocks().map(to_row), STORED_SCHEMA)
        )

    def _blocks(self) -> RDD:
        steps = self.steps

        def build_block(records: Iterable[tuple]) -> Iterator[Block]:
            block = Block(mail=defaultdict(dict))
            for block_id, (tag, key, value) in records:
                block.number, block.mail[tag][key] = block_id, value
            if block.mail:
                for step in steps:
                    step(block)
                yield block

        records = (
            self.cut.spark.sparkContext.union(list(self.parts))
            if self.parts[1:]
            else self.parts[0]
        )
        return records.mapPartitions(build_block, preservesPartitioning=True)


def partition_into_neighborhoods(
    nodes: DataFrame, edges: DataFrame, size: int, row_bytes: int, width: int
) -> Neighborhoods:
    """Partition an unweighted graph using ``cut_into_blocks``, with one block per RDD partition."""
    blocks = cut_into_blocks(nodes, edges, size, row_bytes, width, copying=True)
    tag = next(_tag_counter)
    table = blocks.store(_sort_by_feature, lambda table: table).table

    def to_record(row: Row) -> tuple:
        return row.block, (
            tag,
            "content",
            (pa.compress(row.content, "zstd", asbytes=True), len(row.content)),
        )

    def deserialize_content(block: Block) -> None:
        vars(block).update(
            pickle.loads(pa.decompress(*block.mail.pop(tag)["content"], "zstd"))
        )

    return Neighborhoods(
        blocks,
        (_partition_by_block(table.rdd.map(to_record), blocks.count),),
        (deserialize_content,),
    )


def _sort_by_feature(block: Block) -> None:
    """Store features in column-major order, which compresses better because values repeat across accounts."""
    block.features = np.asfortranarray(block.features)


def sum_neighbor_rows(
    block: Block, hub_slots: np.ndarray, get_rows: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the neighbour rows of each account. ``get_rows`` returns the rows for the given replica indices."""
    sums = routing.combine_rows(block.routes.receive, hub_slots, np.add)
    for account_indices, replica_indices in iter_neighbor_batches(block):
        sums[account_indices] += (
            get_rows(replica_indices.ravel())
            .reshape(*replica_indices.shape, -1)
            .sum(axis=1)
        )
    return sums


def build_hub_edge_matrix(
    block: Block, get_rows: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Build a ``summed`` matrix for ``send``, with ``get_rows`` values for hub edge endpoints and zeros elsewhere."""
    endpoints = np.unique(block.routes.send.members)
    template = get_rows(endpoints[:0])
    matrix = np.zeros((len(block.accounts), template.shape[1]), template.dtype)
    for batch in row_batches(len(endpoints)):
        matrix[endpoints[batch]] = get_rows(endpoints[batch])
    return matrix


def iter_neighbor_batches(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of account indices with their neighbours' replica indices, one row per account."""
    route = block.copy_routes.receive
    for account_indices, degree, member_range in routing.iter_group_batches(route):
        if degree:
            yield account_indices, route.members[member_range].reshape(-1, degree)


def _partition_by_block(records: RDD, num_blocks: int) -> RDD:
    return records.partitionBy(num_blocks, int)


def _to_keyed_records(block: Block, tag: int, attr_names: Sequence[str]) -> list[tuple]:
    return [(block.number, (tag, name, getattr(block, name))) for name in attr_names]


def _sort_by_sender(inbox: Mapping[int, Any]) -> list:
    return [inbox[sender] for sender in sorted(inbox)]


def _to_binary_column(inbox: Mapping[int, bytes]) -> pa.ChunkedArray:
    return pa.chunked_array([_sort_by_sender(inbox)], pa.binary())
