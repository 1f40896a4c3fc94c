"""Connected components of the transfer graph and shortest distances to alerted accounts.

Each algorithm uses iterative joins regardless of graph size, and traverses long chains in few iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.graph import symmetrize_edges, join_endpoints
from riskweave.operators.key_filter import KeyBloomFilter
from riskweave.operators.labels import with_alerted
from riskweave.operators.skew import skew_join
from riskweave.sources.scratch import (
    AppendableTable,
    Materializer,
    temporary_folder,
    temporary_tables,
    write_scratch,
)

# Most searches converge within this many iterations and would not benefit from shortcut edges.
_PLAIN_PASSES = 3

# Cap path doubling, which could otherwise continue indefinitely on a cycle. No real path is longer than this.
_MAX_SHORTCUT_HOPS = 2**30


def connected_components(edges: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the ``component`` of each account in ``edges``, with its size and number of alerted accounts.

    A component is identified by its smallest account id.
    """
    with temporary_tables(edges.sparkSession) as materializer:
        members = write_scratch(
            with_alerted(
                component_leaders(edges, materializer).toDF("acct", "leader"), alerts
            )
        )
    components = members.groupBy("leader").agg(
        F.min("acct").alias("component"),
        F.count("*").alias("component_size"),
        F.count_if("alerted").alias("alerted_accounts"),
    )
    return skew_join(members, components, ["leader"], "inner").drop("leader", "alerted")


def component_leaders(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each ``node`` in ``edges`` (``src``, ``dst``) to its component's ``leader`` using randomised contraction.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash. This
    removes a constant fraction of the nodes regardless of graph topology, so even a long chain needs
    only a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
    """
    edges, contractions = materializer(edges), []
    while not contractions or not edges.isEmpty():
        rank_exprs = (
            f"struct(xxhash64({len(contractions)}, {endpoint}) AS hash, {endpoint} AS node)"
            for endpoint in ("src", "dst")
        )
        leader = F.expr(f"min(least({', '.join(rank_exprs)})).node AS leader")
        contraction = materializer(
            symmetrize_edges(edges).groupBy(F.col("src").alias("node")).agg(leader)
        )
        contractions.append(contraction)

        contracted_edges = join_endpoints(
            edges, contraction.toDF("src", "a"), contraction.toDF("dst", "b"), "inner"
        ).filter("a != b")
        edges = materializer(
            contracted_edges.selectExpr(
                "least(a, b) AS src", "greatest(a, b) AS dst"
            ).distinct()
        )

    leaders = contractions.pop()
    for contraction in reversed(contractions):
        resolved = skew_join(contraction, leaders.toDF("leader", "final"), ["leader"])
        leaders = materializer(
            resolved.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return leaders


def nearest_alerts(edges: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the ``nearest_alert`` and its distance in ``hops`` for each account, breaking ties by smallest id.

    Both are null if no alerted account is reachable. The edges are written once. In each iteration only
    accounts whose result just improved propagate it to their neighbours, until convergence. Along chains
    they also use shortcut edges, which double in length every iteration.
    """
    spark = edges.sparkSession
    best_result = F.min("found").alias("found")
    with temporary_tables(spark) as materializer, temporary_folder(spark) as temp_dir:
        edge_table = AppendableTable(f"{temp_dir}/edges")
        result_table = AppendableTable(f"{temp_dir}/answers")
        base_edges = edge_table.add(
            symmetrize_edges(edges).selectExpr("src", "dst", "1L AS length")
        )
        nodes = materializer(
            base_edges.groupBy(F.col("src").alias("acct")).agg(
                F.expr("count_if(src != dst) AS degree")
            )
        )
        alerted_nodes = with_alerted(nodes, alerts).filter("alerted")
        frontier = result_table.add(
            alerted_nodes.selectExpr(
                "acct", "struct(0L AS hops, acct AS nearest_alert) AS found"
            )
        )
        shortcuts: DataFrame | None = None
        for iteration in count():
            if frontier.isEmpty():
                break
            if iteration == _PLAIN_PASSES:
                shortcuts = materializer(_build_chain_paths(base_edges, nodes))
            if shortcuts is not None and not shortcuts.isEmpty():
                shortcuts = materializer(_double_paths(shortcuts))
                edge_table.add(shortcuts.select(base_edges.columns))
            frontier_edges = skew_join(
                edge_table.read(),
                frontier.withColumnRenamed("acct", "src"),
                ["src"],
                "inner",
            )
            candidate_expr = (
                "struct(found.hops + length AS hops, found.nearest_alert) AS found"
            )
            candidates = (
                frontier_edges.selectExpr("dst AS acct", candidate_expr)
                .groupBy("acct")
                .agg(best_result)
            )
            previous_results = result_table.read().toDF("other", "known")
            frontier = result_table.add(
                candidates.join(
                    previous_results,
                    F.expr("acct = other AND known <= found"),
                    "left_anti",
                )
            )
        results = nodes.join(
            result_table.read().groupBy("acct").agg(best_result), "acct", "left"
        )
        return write_scratch(
            results.selectExpr("acct", "int(found.hops) AS hops", "found.nearest_alert")
        )


def _build_chain_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges between degree-2 nodes as paths that record their ``second`` and ``penultimate`` nodes."""
    chain_nodes = nodes.filter("degree = 2").select("acct")
    chain_edges = join_endpoints(
        edges.filter("src != dst"),
        chain_nodes.toDF("src"),
        chain_nodes.toDF("dst"),
        "left_semi",
    )
    return chain_edges.selectExpr(
        "src", "dst", "length", "dst AS second", "src AS penultimate"
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with the path that continues from its end without backtracking. At most one exists."""
    next_paths = paths.toDF(*(f"next_{name}" for name in paths.columns))
    joined = paths.join(
        next_paths, F.expr("dst = next_src AND penultimate != next_second")
    )
    doubled_paths = joined.selectExpr(
        "src", "next_dst", "2 * length", "second", "next_penultimate"
    ).toDF(*paths.columns)
    return doubled_paths.filter(F.col("length") <= _MAX_SHORTCUT_HOPS)


def k_hop_neighborhood(
    edges: DataFrame, seeds: DataFrame, max_hops: int, materializer: Materializer
) -> DataFrame:
    """Return each ``acct`` within ``max_hops`` of the distinct ``seeds``, with its ``hops`` from the nearest seed."""
    visited = frontier = materializer(seeds.selectExpr("acct", "0 AS hops"))
    for hops in range(1, max_hops + 1):
        candidate_edges = KeyBloomFilter.of(frontier).in_any(edges, "src")
        # Spark would push a semi join below the filter. The frontier is distinct, so an inner join is equivalent.
        neighbors = skew_join(
            candidate_edges,
            frontier.selectExpr("acct AS src"),
            ["src"],
            "inner",
            keys_like=edges,
        )
        neighbors = neighbors.selectExpr("dst AS acct")
        frontier = materializer(
            neighbors.distinct()
            .join(visited, "acct", "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        visited = visited.union(frontier)
    return visited
