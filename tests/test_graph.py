"""Test graph traversals and block exchanges against brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators.blocks import (
    BLOCK_BYTES_SETTING,
    HUB_SLOTS_SETTING,
    cut_into_blocks,
)
from riskweave.operators.connectivity import connected_components, nearest_alerts
from riskweave.operators.graph import links
from riskweave.operators.summaries import FAN_IN
from riskweave.plans import graph, scoring, scoring_sql
from riskweave.session import override_sql_settings
from tests.support.brute_force import compute_hop_distances, build_adjacency_sets
from tests.support.compare import assert_matches_sql, assert_rows, collect_as_dict
from tests.support.datasets import make_dataframe, raw_transfers


def make_chain_links(spark, num_nodes):
    return links(
        raw_transfers(
            spark, [(f"{i:04d}", f"{i + 1:04d}") for i in range(num_nodes - 1)]
        )
    )


def test_connected_components(spark, data):
    neighbors = build_adjacency_sets(data.pairs())
    alerted = data.alerted()
    expected = {}
    for acct in sorted(neighbors):
        if acct not in expected:
            members = set(compute_hop_distances([acct], neighbors))
            component = {
                "component": acct,
                "component_size": len(members),
                "alerted_accounts": len(members & alerted),
            }
            expected |= {member: {"acct": member, **component} for member in members}
    assert_rows(graph.account_components(spark, data.folder), list(expected.values()))


def test_hops_to_alert(spark, data):
    neighbors = build_adjacency_sets(data.pairs())
    hops = compute_hop_distances(data.alerted() & set(neighbors), neighbors)
    nearest = {}
    for acct, distance in hops.items():
        nearest[acct] = min(
            (
                nearest[neighbor]
                for neighbor in neighbors[acct]
                if hops[neighbor] < distance
            ),
            default=acct,
        )
    expected = [
        {"acct": acct, "hops": hops.get(acct), "nearest_alert": nearest.get(acct)}
        for acct in neighbors
    ]
    assert_rows(graph.hops_to_alert(spark, data.folder), expected)


@pytest.mark.parametrize("query", [graph.account_components, graph.hops_to_alert])
def test_graph_queries_are_empty_without_transfers(spark, idle, query):
    assert query(spark, idle.folder).count() == 0


def test_long_chain_converges_to_one_component(spark, strained):
    components_df = connected_components(
        make_chain_links(spark, 5000), make_dataframe(spark, "alerts", [("4999",)])
    )
    assert components_df.drop("acct").distinct().collect() == [("0000", 5000, 1)]


def test_nearest_alerts_has_no_hop_limit(spark):
    result_df = nearest_alerts(
        make_chain_links(spark, 3001),
        make_dataframe(spark, "alerts", [("3000",), ("0000",)]),
    )
    assert collect_as_dict(result_df, "acct", "hops") == {
        f"{i:04d}": min(i, 3000 - i) for i in range(3001)
    }
    assert result_df.filter("acct = '1500'").first().nearest_alert == "0000"


def test_shortcutting_finds_shortest_path_in_cycle(spark):
    cycle = [(f"{i:02d}", f"{(i + 1) % 41:02d}") for i in range(41)]
    result_df = nearest_alerts(
        links(raw_transfers(spark, [*cycle, ("07", "07")])),
        make_dataframe(spark, "alerts", [("00",)]),
    )
    assert collect_as_dict(result_df, "acct", "hops") == {
        f"{i:02d}": min(i, 41 - i) for i in range(41)
    }


@pytest.mark.parametrize("hub_slots", ["2", "100"])
def test_exchange_respects_edge_direction_and_weight(spark, strained, hub_slots):
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 5, (40, 40)) * (rng.random((40, 40)) < 0.2)
    edges = [
        (str(src), str(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    edges = spark.createDataFrame(
        [*edges, ("1", "unknown", 9), ("unknown", "2", 9)], ["src", "dst", "weight"]
    )
    nodes = spark.range(40).selectExpr("string(id) AS acct", "double(id) AS value")

    with override_sql_settings(spark, {HUB_SLOTS_SETTING: hub_slots}):
        blocks = cut_into_blocks(nodes, edges, size=400, row_bytes=2000)
    blocks = blocks.exchange(lambda block: block.accounts["value"].to_numpy()[:, None])
    inflow = collect_as_dict(
        blocks.rows(lambda block: {"inflow": block.received[:, 0]}, "inflow double"),
        "value",
        "inflow",
    )
    assert inflow == dict(enumerate(np.arange(40) @ weights))


@pytest.mark.parametrize(("hub", "block_bytes"), [("!first", 80_000), ("last", 8_000)])
def test_hub_slots_stay_bounded_as_block_count_grows(spark, hub, block_bytes):
    spokes_df = spark.range(20_000).selectExpr("string(id) AS acct")
    star_edges = links(
        spokes_df.select(F.lit(hub).alias("from_acct"), F.col("acct").alias("to_acct"))
    )
    with override_sql_settings(
        spark, {BLOCK_BYTES_SETTING: str(block_bytes), HUB_SLOTS_SETTING: "8"}
    ):
        blocks = cut_into_blocks(
            spokes_df.union(make_dataframe(spark, "alerts", [(hub,)])),
            star_edges,
            size=40_000,
            row_bytes=8,
        )
    degree_blocks = blocks.exchange(lambda block: np.ones((len(block.accounts), 1)))
    extremes = degree_blocks.summary(
        lambda b: [b.routes.bounds[-1], b.received.max(), -b.received.min()], np.maximum
    )
    assert blocks.count > FAN_IN * 80_000 / block_bytes
    assert list(extremes) == [8 + 1, 20_000, -1]


def test_hub_relays_preserve_results(spark, awkward, strained):
    with override_sql_settings(spark, {HUB_SLOTS_SETTING: "2"}):
        assert_matches_sql(spark, awkward, scoring, scoring_sql, "neighbor_mean")


def test_pinned_blocks_are_not_reshuffled(spark):
    nodes = spark.range(50).selectExpr(
        "string(id) AS acct", "array(double(id)) AS features"
    )
    edges = spark.range(49).selectExpr("string(id) AS src", "string(id + 1) AS dst")
    pinned = (
        cut_into_blocks(nodes, edges, size=99, row_bytes=8, width=1)
        .pin(lambda block: None)
        .blocks
    )
    sums_df = pinned.exchange(lambda block: block.features).rows(
        lambda block: {"sum": block.received[:, 0]}, "sum double"
    )
    assert (
        sums_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert collect_as_dict(sums_df, "acct", "sum")["20"] == 19 + 21
    assert (
        sums_df.sparkSession is spark
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )
