"""Ring detection: strongly connected components of suspicious accounts in the transfer graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import total
from riskweave.operators.graph import join_endpoints
from riskweave.operators.skew import skew_join
from riskweave.operators.transfers import explode_endpoints
from riskweave.sources.scratch import (
    AppendableTable,
    Materializer,
    new_scratch_path,
    temporary_tables,
    write_scratch,
)


def find_rings(pairs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return one row per member of each ring of two or more of the distinct ``suspects``.

    ``pairs`` comes from ``aggregate_pairs``. A ``ring`` is identified by its smallest account id. ``sent_inside`` is
    the amount the account sent within its ring; ``sent_outside`` and ``received_outside`` are the amounts it
    exchanged with all other accounts. Self-transfers are excluded.
    """
    pairs = write_scratch(pairs.filter("from_acct != to_acct"))
    endpoints = (
        suspects.select(F.col("acct").alias(endpoint)) for endpoint in ("src", "dst")
    )
    members = find_strongly_connected_components(
        join_endpoints(
            pairs.selectExpr("from_acct AS src", "to_acct AS dst"), *endpoints, "semi"
        )
    )
    rings = members.groupBy("leader").agg(
        F.min("acct").alias("ring"), F.count("*").alias("ring_size")
    )
    members = write_scratch(
        skew_join(members, rings.filter("ring_size > 1"), ["leader"], "inner").drop(
            "leader"
        )
    )

    flows = skew_join(explode_endpoints(pairs), members, ["acct"], "inner")
    flows = skew_join(
        flows,
        members.selectExpr("acct AS counterparty", "ring AS other_ring"),
        ["counterparty"],
    )
    flow_filters = {
        "sent_inside": "sent AND ring <=> other_ring",
        "sent_outside": "sent AND NOT ring <=> other_ring",
        "received_outside": "NOT sent AND NOT ring <=> other_ring",
    }
    sums = (
        total(F.when(F.expr(condition), F.col("amount"))).alias(name)
        for name, condition in flow_filters.items()
    )
    return flows.groupBy("acct", "ring", "ring_size").agg(*sums)


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``acct`` with its strongly connected component's ``leader``; accounts on no cycle may be omitted.

    Each phase ranks the accounts at random and labels each with its lowest-ranked ancestor and descendant.
    If the two labels match, the account belongs to that leader's component. An edge whose endpoints differ in
    either label is on no cycle and is pruned, so few phases are needed (Blelloch, Gu, Shun and Sun, 2016).
    """
    components = AppendableTable(new_scratch_path(edges.sparkSession, "components"))
    with temporary_tables(edges.sparkSession) as materialize:
        edges = materialize(edges)
        for phase in count():
            receivers, senders = (
                edges.selectExpr("dst AS src").distinct(),
                edges.selectExpr("src AS dst").distinct(),
            )
            edges = materialize(join_endpoints(edges, receivers, senders, "semi"))
            min_ancestor, min_descendant = F.max_by("lowest", "forward").alias(
                "up"
            ), F.min_by("lowest", "forward").alias("down")
            labels = materialize(
                _propagate_min_labels(edges, phase, materialize)
                .groupBy("acct")
                .agg(min_ancestor, min_descendant)
            )
            components.add(
                labels.filter("up = down").selectExpr("acct", "up AS leader")
            )
            unassigned = labels.filter("up != down").selectExpr(
                "acct", "struct(up, down)"
            )
            labelled_edges = join_endpoints(
                edges, unassigned.toDF("src", "a"), unassigned.toDF("dst", "b"), "inner"
            )
            edges = materialize(labelled_edges.filter("a = b").select("src", "dst"))
            if edges.isEmpty():
                return components.read()


def _propagate_min_labels(
    edges: DataFrame, seed: int, materialize: Materializer
) -> DataFrame:
    """Find the ``lowest`` ranked account that reaches each ``acct``, along both ``forward`` and reversed edges.

    An account also inherits its label's label (pointer jumping), so long paths take logarithmically many iterations.
    """
    bidirectional_edges = edges.selectExpr("true AS forward", "src", "dst").union(
        edges.selectExpr("false", "dst", "src")
    )
    labels = bidirectional_edges.selectExpr(
        "forward", "explode(array(src, dst)) AS acct"
    ).distinct()
    labels = materialize(labels.selectExpr("*", "acct AS lowest", "true AS changed"))
    min_label = F.min_by(
        "lowest", F.struct(F.xxhash64(F.lit(seed), "lowest"), "lowest")
    )
    while not labels.filter("changed").isEmpty():
        paths = bidirectional_edges.union(labels.select("forward", "lowest", "acct"))
        messages = skew_join(
            paths,
            labels.selectExpr("forward", "acct AS src", "lowest"),
            ["forward", "src"],
            "inner",
        )
        messages = messages.selectExpr(
            "forward", "dst AS acct", "lowest", "string(NULL) AS earlier"
        )
        messages = messages.union(
            labels.select("forward", "acct", "lowest", "lowest")
        ).groupBy("forward", "acct")
        labels = materialize(
            messages.agg(
                min_label.alias("lowest"),
                (min_label != F.max("earlier")).alias("changed"),
            )
        )
    return labels
