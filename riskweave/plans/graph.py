"""Queries on the structure of the transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.connectivity import connected_components, nearest_alerts
from riskweave.operators.graph import (
    symmetrize_edges,
    encode_edges,
    index_accounts,
    restrict_links,
    transition_probabilities,
)
from riskweave.operators.pagerank import pagerank, seeded_pagerank
from riskweave.operators.profiles import aggregate_pairs
from riskweave.operators.reach import estimate_reach
from riskweave.sources.scratch import materialize, new_scratch_path
from riskweave.sources.store import Store
from riskweave.sources.tables import Tables


def account_index(spark: SparkSession, folder: str) -> DataFrame:
    """Assign contiguous node IDs to the distinct accounts."""
    return index_accounts(Tables(spark, folder).transfers)


def encoded_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Encode each transfer's endpoints as node IDs and write the account index as ``accounts`` at ``output``."""
    transfers = Tables(spark, folder).transfers
    with Store(
        spark, output or new_scratch_path(spark, "dictionary")
    ).replace() as commit:
        index = commit.write("accounts", index_accounts(transfers))
    return encode_edges(transfers, index).select("txn_id", "src_id", "dst_id")


def transition_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the directed edge list with transfer counts and transition probabilities."""
    return transition_probabilities(_build_weighted_edges(Tables(spark, folder)))


def undirected_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the symmetric edge list, restricted to accounts with stored features."""
    tables = Tables(spark, folder)
    return symmetrize_edges(restrict_links(tables.links, tables.saved_features))


def account_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's PageRank in the directed transfer graph."""
    return pagerank(_build_weighted_edges(Tables(spark, folder)))


def alert_seeded_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalised PageRank with the alerted accounts as seeds."""
    tables = Tables(spark, folder)
    return seeded_pagerank(_build_weighted_edges(tables), tables.alerts)


def account_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's connected component, with the component's size and alerted account count."""
    tables = Tables(spark, folder)
    return connected_components(tables.links, tables.alerts)


def hops_to_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hop distance from each account to the nearest alerted account."""
    tables = Tables(spark, folder)
    return nearest_alerts(tables.links, tables.alerts)


def approx_three_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of accounts within one, two and three hops of each account; these can affect its score."""
    tables = Tables(spark, folder)
    return estimate_reach(tables.saved_features, tables.links)


def _build_weighted_edges(tables: Tables) -> DataFrame:
    return materialize(
        aggregate_pairs(tables.transfers).select("from_acct", "to_acct", "txns")
    )
