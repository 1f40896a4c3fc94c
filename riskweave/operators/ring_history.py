"""Ring history: track which rings form, grow, merge, split or dissolve between consecutive month ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.graph import join_endpoints
from riskweave.operators.key_filter import KeyBloomFilter
from riskweave.operators.rings import find_strongly_connected_components
from riskweave.operators.skew import skew_join
from riskweave.sources.scratch import Materializer, temporary_tables, write_scratch

WINDOW_MONTHS = 2

_DATE_LENGTH = len("yyyy-MM-dd")

_EVENT_TYPE_EXPR = """CASE
    WHEN earlier_rings = 0 THEN 'formed'
    WHEN earlier_rings > 1 THEN 'merged'
    WHEN main.heirs > 1 THEN 'split'
    WHEN ring_size > main.earlier_size THEN 'grew'
    WHEN ring_size < main.earlier_size THEN 'shrank'
    WHEN ring_size > stayed THEN 'changed'
    ELSE 'unchanged'
END"""


def build_ring_history(
    transfers: DataFrame, suspects: DataFrame, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Return one row per ``month_end`` and ``ring`` of the distinct ``suspects``, up to the last month with a transfer.

    Each month end's rings are computed over a trailing window of ``months`` calendar months. Undated transfers and
    self-transfers create no edges. A ring is identified by its smallest account id, so its id can change:
    ``earlier_ring`` is the previous month's ring that contributed the most members, with ties broken by smallest id.
    ``earlier_rings`` counts all contributing rings, and ``new_members`` counts the members that were in no ring.

    ``event`` is the first of these that applies: formed, merged, split, grew, shrank, changed (same size, different
    members) and unchanged. A ring with no members left in any ring gets a final dissolved row with size 0.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    with temporary_tables(transfers.sparkSession) as materialize:
        edges = transfers.selectExpr(
            "from_acct AS src", "to_acct AS dst", "last_day(transfer_date) AS month_end"
        )
        (last_month_end,) = transfers.agg(
            F.unix_date(F.last_day(F.max("transfer_date")))
        ).first()
        in_range = F.unix_date("month_end") <= F.lit(last_month_end)

        edges = materialize(
            KeyBloomFilter.of(suspects).in_all(edges, "src", "dst").distinct()
        ).filter("month_end IS NOT NULL")
        endpoints = (
            suspects.select(F.col("acct").alias(endpoint))
            for endpoint in ("src", "dst")
        )
        edges = join_endpoints(edges.filter("src != dst"), *endpoints, "semi")
        edges = edges.withColumn(
            "month_end", F.explode(F.array(*map(_shift_month_end, range(months))))
        ).filter(in_range)
        members = _find_monthly_members(edges, materialize)
        prev_members = members.withColumn("month_end", _shift_month_end(1)).filter(
            in_range
        )
        prev_members = prev_members.withColumnsRenamed(
            {"ring": "earlier_ring", "ring_size": "earlier_size"}
        )
        return write_scratch(_compute_ring_changes(members, prev_members, materialize))


def _shift_month_end(months: int) -> Column:
    return F.last_day(F.add_months("month_end", months))


def _find_monthly_members(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Find each ``acct``'s ring per month end. Node ids are prefixed by month, so one SCC search covers all months."""
    node_ids = (
        F.concat(F.col("month_end").cast("string"), endpoint).alias(endpoint)
        for endpoint in ("src", "dst")
    )
    members = find_strongly_connected_components(
        edges.select(*node_ids).distinct()
    ).selectExpr(
        f"date(left(acct, {_DATE_LENGTH})) AS month_end",
        f"substring(acct, {_DATE_LENGTH + 1}) AS acct",
        "leader",
    )
    rings = members.groupBy("leader").agg(
        F.min("acct").alias("ring"), F.count("*").alias("ring_size")
    )
    return materialize(
        skew_join(members, rings.filter("ring_size > 1"), ["leader"], "inner").drop(
            "leader"
        )
    )


def _compute_ring_changes(
    members: DataFrame, prev_members: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compare rings by member overlap. An account has at most one ring per month, so the join key is not skewed."""
    ring_key = ["month_end", "ring"]
    prev_ring_key = ["month_end", "earlier_ring"]
    overlaps = materialize(
        members.join(prev_members, ["month_end", "acct"])
        .groupBy(*ring_key, "earlier_ring", "earlier_size")
        .count()
    )
    successor_counts = overlaps.groupBy(*prev_ring_key).agg(F.count("*").alias("heirs"))
    main_predecessor = F.min(
        F.struct(
            (-F.col("count")).alias("order"), "earlier_ring", "earlier_size", "heirs"
        )
    )
    predecessors = skew_join(
        overlaps, successor_counts, prev_ring_key, "inner"
    ).groupBy(*ring_key)
    predecessors = predecessors.agg(
        F.count("*").alias("earlier_rings"),
        F.sum("count").alias("stayed"),
        main_predecessor.alias("main"),
    )

    active_rings = (
        members.filter("acct = ring")
        .join(predecessors, ring_key, "left")
        .fillna({"earlier_rings": 0, "stayed": 0})
    )
    active_rings = active_rings.selectExpr(
        *ring_key,
        "ring_size",
        "ring_size - stayed AS new_members",
        "main.earlier_ring",
        "earlier_rings",
        f"{_EVENT_TYPE_EXPR} AS event",
    )
    dissolved_rings = prev_members.filter("acct = earlier_ring").join(
        successor_counts, prev_ring_key, "anti"
    )
    return active_rings.union(
        dissolved_rings.selectExpr(
            *prev_ring_key, "0L", "0L", "earlier_ring", "1L", "'dissolved'"
        )
    )
