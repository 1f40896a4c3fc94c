"""Message routing from the accounts of one block to their neighbours in other blocks.

Every edge has a *spoke* endpoint and an *anchor* endpoint; a hub is always the anchor. All edges between
one anchor and the spokes of one block share a *slot*, known to both blocks. Through it, the spokes'
block sends the sum of its spokes, and the anchor's block sends the anchor's row, which every spoke
then receives. A hub's block therefore needs one slot per peer block, not one per neighbour.

Both blocks sort their shared slots by anchor id, so a message is a plain matrix without ids.

With very many blocks, even one slot per block is too expensive. A hub's edges are then routed through a
fixed number of *relays*, each of which aggregates the partial sums of a subset of the blocks and forwards
the hub's row to them. Relays are stateless, so messages to them include the anchor ids.

Edges without a hub can use *replicas* instead: a block receives each such neighbour's row once, unaggregated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskweave.functions.vectors import BATCH_ROWS
from riskweave.operators.summaries import serialize_summary, deserialize_summary

# A block's role in a slot. A self-loop gets its own slot.
SPOKE, ANCHOR, LOOP, COPY = 0, 1, 2, 3

# Compressing each byte plane separately takes more calls, so it must save at least this fraction of the size.
_MIN_SAVINGS_RATIO = 0.05


def plan_routes(
    block_id: int, first_relay_id: int, accounts: pa.Array, endpoints: pa.Table
) -> SimpleNamespace:
    """Build the routes of block ``block_id`` from its edge endpoints ``(peer, role, anchor, spoke)``.

    An endpoint whose account is not in ``accounts`` keeps its slot but neither sends nor receives, so
    edges to unknown accounts are dropped without a join. Endpoints of weighted edges also have the weights
    ``send`` and ``receive``, one of which is 0 unless the edge is a self-loop.
    """
    peer, role = endpoints["peer"].to_numpy(), endpoints["role"].to_numpy()
    anchor = pc.rank(
        endpoints["anchor"].combine_chunks(), tiebreaker="dense"
    ).to_numpy()
    row_idx = (
        pc.index_in(pc.coalesce(endpoints["spoke"], endpoints["anchor"]), accounts)
        .fill_null(-1)
        .to_numpy()
    )
    order = np.lexsort((role, anchor, peer))
    peer, role, anchor, row_idx = (
        peer[order],
        role[order],
        anchor[order],
        row_idx[order],
    )

    is_slot_start = np.ones(len(order), dtype=bool)
    is_slot_start[1:] = (
        (peer[1:] != peer[:-1]) | (anchor[1:] != anchor[:-1]) | (role[1:] != role[:-1])
    )
    outgoing = np.cumsum(is_slot_start) - 1
    # For edges within a block, a slot's spoke and anchor entries are adjacent, and each receives what the other sent.
    incoming = outgoing + np.where(peer == block_id, np.choose(role, [1, -1, 0]), 0)

    peers, peer_offsets = np.unique(peer[is_slot_start], return_index=True)
    num_slots = int(is_slot_start.sum())
    relay_indices = np.split(
        np.flatnonzero(is_slot_start), peer_offsets[peers >= first_relay_id]
    )[1:]

    def build_route(
        direction: str, groups: np.ndarray, members: np.ndarray, num_groups: int
    ) -> SimpleNamespace:
        if direction not in endpoints.column_names:
            return _build_grouping(
                groups[row_idx >= 0], members[row_idx >= 0], num_groups
            )
        weights = endpoints[direction].fill_null(1).to_numpy()[order]
        is_active = (row_idx >= 0) & (weights != 0)
        return _build_grouping(
            groups[is_active], members[is_active], num_groups, weights[is_active]
        )

    return SimpleNamespace(
        peers=peers,
        bounds=np.append(peer_offsets, num_slots),
        labels=[
            (endpoints["anchor"].take(order[indices]).to_pylist(), role[indices])
            for indices in relay_indices
        ],
        send=build_route("send", outgoing, row_idx, num_slots),
        receive=build_route("receive", row_idx, incoming, len(accounts)),
    )


def plan_replica_routes(accounts: pa.Array, endpoints: pa.Table) -> SimpleNamespace:
    """Build replica routes from edge endpoints whose ``spoke`` is in this block and whose ``anchor`` is in ``peer``."""
    peer = endpoints["peer"].to_numpy().astype(np.int64)
    row_idx = pc.index_in(endpoints["spoke"], accounts).fill_null(-1).to_numpy()

    def build_sort_key(column: str) -> np.ndarray:
        return peer << 32 | pc.rank(
            endpoints[column].combine_chunks(), tiebreaker="dense"
        ).to_numpy().astype(np.int64)

    _, outgoing = np.unique(build_sort_key("spoke"), return_index=True)
    _, incoming = np.unique(build_sort_key("anchor"), return_inverse=True)
    peers, peer_offsets = np.unique(peer[outgoing], return_index=True)
    receive = _build_grouping(
        row_idx[row_idx >= 0], incoming[row_idx >= 0], len(accounts)
    )
    return SimpleNamespace(
        peers=peers, firsts=peer_offsets, sent=row_idx[outgoing], receive=receive
    )


def serialize_replicas(
    routes: SimpleNamespace, rows: np.ndarray
) -> Iterator[tuple[int, tuple[int, list[bytes]]]]:
    """Yield each peer with its replica count and compressed payload. An unknown account's replica is all zeros.

    Compression is lossless and column-major, since feature values repeat across accounts. More blocks mean
    shorter messages with fewer repeats. Values with few significant bits compress well even without repeats
    if each byte plane is compressed separately, so a block tries both encodings on its first message.
    """
    padded = np.vstack([rows, np.zeros((1, rows.shape[1]), rows.dtype)])
    indices_by_peer = np.split(routes.sent, routes.firsts[1:])
    plain_size, split_size = (
        sum(map(len, _compress(padded[indices_by_peer[0]], num_planes)))
        for num_planes in (1, rows.itemsize)
    )
    num_planes = (
        rows.itemsize if split_size < plain_size * (1 - _MIN_SAVINGS_RATIO) else 1
    )
    for peer, indices in zip(routes.peers.tolist(), indices_by_peer):
        yield peer, (len(indices), _compress(padded[indices], num_planes))


def deserialize_replicas(
    messages: Sequence[tuple[int, list[bytes]]], template: np.ndarray
) -> np.ndarray:
    """Decode a block's incoming messages, in peer order, into replicas with the dtype and width of ``template``."""
    replicas = np.empty(
        (sum(count for count, _ in messages), template.shape[1]), template.dtype
    )
    offset = 0
    for count, planes in messages:
        chunk = replicas[offset : offset + count]
        offset = offset + count
        chunk[:] = (
            _decompress(planes, chunk.nbytes)
            .view(template.dtype)
            .reshape(chunk.shape, order="F")
        )
    return replicas


def _compress(rows: np.ndarray, num_planes: int) -> list[bytes]:
    """Split a matrix's column-major bytes round-robin into ``num_planes`` byte planes, and compress each plane."""
    byte_planes = np.frombuffer(rows.tobytes("F"), np.uint8).reshape(-1, num_planes)
    return [
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in byte_planes.T
    ]


def _decompress(planes: Sequence[bytes], num_bytes: int) -> np.ndarray:
    byte_planes = [
        np.frombuffer(pa.decompress(plane, num_bytes // len(planes), "zstd"), np.uint8)
        for plane in planes
    ]
    return np.column_stack(byte_planes).ravel()


def _build_grouping(
    groups: np.ndarray,
    members: np.ndarray,
    num_groups: int,
    weights: np.ndarray | None = None,
) -> SimpleNamespace:
    """Sort the members by group size, so that groups of equal size can be reduced in one vectorised step."""
    sizes = np.bincount(groups, minlength=num_groups)
    distinct_sizes, run_lengths = np.unique(sizes, return_counts=True)
    order = np.lexsort((members, groups, sizes[groups]))
    return SimpleNamespace(
        groups=np.argsort(sizes, kind="stable").astype(np.int32),
        members=members[order].astype(np.int32),
        factors=None if weights is None else weights[order],
        runs=list(zip(distinct_sizes.tolist(), run_lengths.tolist())),
    )


def transpose_grouping(grouping: SimpleNamespace, num_members: int) -> SimpleNamespace:
    """Transpose a route, so that each of its ``num_members`` members aggregates the groups it belongs to."""
    sizes, run_lengths = np.array(grouping.runs, np.int64).reshape(-1, 2).T
    return _build_grouping(
        grouping.members,
        np.repeat(grouping.groups, np.repeat(sizes, run_lengths)),
        num_members,
        grouping.factors,
    )


def iter_group_batches(
    grouping: SimpleNamespace,
) -> Iterator[tuple[np.ndarray, int, slice]]:
    """Yield batches of equal-sized groups as (group ids, group size, slice of ``grouping.members``)."""
    group_offset = member_offset = 0
    for size, run_length in grouping.runs:
        batch_size = max(1, BATCH_ROWS // size) if size else run_length
        run_end = group_offset + run_length
        for start in range(group_offset, run_end, batch_size):
            groups = grouping.groups[start : min(start + batch_size, run_end)]
            yield groups, size, slice(member_offset, member_offset + size * len(groups))
            member_offset += size * len(groups)
        group_offset = run_end


def combine_rows(
    grouping: SimpleNamespace, rows: np.ndarray, combine: np.ufunc
) -> np.ndarray:
    """Reduce each group of a ``send`` or ``receive`` route to one row. Empty groups produce zeros."""
    result = np.empty((len(grouping.groups), rows.shape[1]), rows.dtype)
    for groups, size, member_slice in iter_group_batches(grouping):
        members = rows[grouping.members[member_slice]]
        if grouping.factors is not None:
            members *= grouping.factors[member_slice, None]
        if size > 1:
            members = combine.reduce(members.reshape(len(groups), size, -1), axis=1)
        result[groups] = members if size else 0
    return result


def split_messages(routes: SimpleNamespace, slots: np.ndarray) -> pa.ChunkedArray:
    """Split a matrix with one row per slot into one binary message per peer."""
    num_direct = len(routes.peers) - len(routes.labels)
    relay_payloads = zip(
        routes.labels, np.split(slots, routes.bounds[num_direct:-1])[1:]
    )
    return pa.chunked_array(
        [
            _cut(slots, routes.bounds[: num_direct + 1]),
            *(serialize_summary((*ids, rows)) for ids, rows in relay_payloads),
        ]
    )


def relay_messages(messages: pa.ChunkedArray, combine: np.ufunc) -> pa.Array:
    """Build a relay's reply to each message: a hub receives its spokes' aggregate, and spokes receive the hub's row."""
    anchors, roles, payloads = zip(*map(deserialize_summary, messages))
    hubs = pa.array(chain.from_iterable(anchors)).dictionary_encode()
    group_ids = 2 * hubs.indices.to_numpy() + (np.concatenate(roles) == ANCHOR)
    grouping = _build_grouping(
        group_ids, np.arange(len(group_ids)), 2 * len(hubs.dictionary)
    )
    combined = combine_rows(grouping, np.concatenate(payloads), combine)
    return _cut(combined[group_ids ^ 1], np.cumsum([0, *map(len, payloads)]))


def _cut(slots: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one value for the rows between each pair of consecutive bounds."""
    offsets = pa.array(bounds * slots.shape[1] * slots.itemsize, pa.int32())
    data = pa.py_buffer(slots.reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], data]
    )


def concat_messages(
    messages: pa.ChunkedArray, dtype: np.dtype, width: int
) -> np.ndarray:
    """Concatenate a block's incoming messages, in peer order, into a matrix with one row per slot."""
    if len(messages) == 0:
        return np.empty((0, width), dtype)
    concatenated = (
        messages.chunk(0) if messages.num_chunks == 1 else messages.combine_chunks()
    )
    _, offsets, data = concatenated.buffers()
    offsets = np.frombuffer(offsets, np.int32)[concatenated.offset :]
    return np.frombuffer(data[offsets[0] : offsets[len(concatenated)]], dtype).reshape(
        -1, width
    )
