"""The transfer graph as tables of accounts and edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.ordering import with_row_index
from riskweave.operators.skew import skew_join
from riskweave.operators.transfers import explode_endpoints, has_both_accounts
from riskweave.sources.scratch import materialize


def accounts(transfers: DataFrame) -> DataFrame:
    """Return the distinct accounts that send or receive a transfer."""
    return transfers.selectExpr("explode(array(from_acct, to_acct)) AS acct").distinct()


def index_accounts(transfers: DataFrame) -> DataFrame:
    """Assign a zero-based ``node_id`` to senders in order of first sent ``txn_id``, then to receive-only accounts."""
    first_seen = (
        explode_endpoints(transfers)
        .groupBy("acct")
        .agg(
            F.expr("min(txn_id) FILTER (WHERE sent) AS first_sent"),
            F.min("txn_id").alias("first_seen"),
        )
    )
    return with_row_index(
        first_seen, [F.asc_nulls_last("first_sent"), "first_seen"], "node_id"
    ).select("acct", "node_id")


def encode_edges(transfers: DataFrame, account_index: DataFrame) -> DataFrame:
    """Add ``src_id`` and ``dst_id``, the node ids of each transfer's sender and receiver."""
    senders = account_index.selectExpr("acct AS from_acct", "node_id AS src_id")
    receivers = account_index.selectExpr("acct AS to_acct", "node_id AS dst_id")
    return join_endpoints(transfers, senders, receivers, "inner")


def links(transfers: DataFrame) -> DataFrame:
    """Return the distinct undirected edges of the transfer graph, with ``src`` <= ``dst``."""
    endpoint_exprs = (
        "least(from_acct, to_acct) AS src",
        "greatest(from_acct, to_acct) AS dst",
    )
    return transfers.filter(has_both_accounts()).selectExpr(*endpoint_exprs).distinct()


def restrict_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges whose endpoints are both in ``nodes``."""
    src_nodes = nodes.selectExpr("acct AS src")
    dst_nodes = nodes.selectExpr("acct AS dst")
    return join_endpoints(materialize(edges), src_nodes, dst_nodes, "left_semi")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges. A self-loop remains a single edge."""
    exploded_edges = edges.selectExpr(
        "*", "explode(if(src = dst, array(true), array(true, false))) AS forward"
    )
    return exploded_edges.selectExpr(
        "if(forward, src, dst) AS src", "if(forward, dst, src) AS dst"
    )


def transition_probabilities(pairs: DataFrame) -> DataFrame:
    """Convert ``aggregate_pairs`` output to edges with a transfer count ``weight`` and a per-sender ``probability``."""
    edges = pairs.selectExpr("from_acct AS src", "to_acct AS dst", "txns AS weight")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    return skew_join(edges, out_weights, ["src"], "inner").selectExpr(
        *edges.columns, "weight / leaving AS probability"
    )


def join_endpoints(
    edges: DataFrame, first_lookup: DataFrame, second_lookup: DataFrame, how: str
) -> DataFrame:
    """Join edges to two lookup tables, using the first column of each as the join key."""
    joined = edges
    for lookup in (first_lookup, second_lookup):
        joined = skew_join(joined, lookup, lookup.columns[:1], how, keys_like=edges)
    return joined
