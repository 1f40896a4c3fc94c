"""Approximate aggregations using mergeable sketches, for inputs where exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.skew import HotKeys
from riskweave.operators.transfers import explode_endpoints

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_counterparties(
    transfers: DataFrame, lg_nom_entries: int = 12
) -> DataFrame:
    """Estimate the number of distinct receivers and senders per account using Theta sketches.

    A sketch keeps the ``2 ** lg_nom_entries`` smallest hashes. Counts up to that size are exact; above it, the
    standard error is 1.6% at the default size. Sketches are aggregated in two stages for hot keys and one otherwise.
    """

    def estimate_distinct(name: str) -> Column:
        # A union trims the sketch to its nominal size, which makes it independent of row order.
        return F.theta_sketch_estimate(F.theta_union(name, name, lg_nom_entries)).alias(
            name
        )

    sent = F.col("sent")
    counterparty_hash = F.xxhash64("counterparty")
    sketch_inputs = {
        "approx_to_accts": F.when(sent, counterparty_hash),
        "approx_from_accts": F.when(~sent, counterparty_hash),
    }
    sketch_aggs = [
        F.theta_sketch_agg(value, lg_nom_entries).alias(name)
        for name, value in sketch_inputs.items()
    ]
    merge_aggs = [
        F.theta_union_agg(name, lg_nom_entries).alias(name) for name in sketch_inputs
    ]

    endpoints = explode_endpoints(transfers)
    is_hot = HotKeys.find(endpoints, ["acct"]).is_hot()
    hub_sketches = (
        _with_merge_group(endpoints.filter(is_hot))
        .groupBy("acct", "part")
        .agg(*sketch_aggs)
        .groupBy("acct")
        .agg(*merge_aggs)
    )
    return (
        endpoints.filter(~is_hot)
        .groupBy("acct")
        .agg(*sketch_aggs)
        .union(hub_sketches)
        .select("acct", *map(estimate_distinct, sketch_inputs))
    )


def estimate_amount_quantiles(
    transfers: DataFrame, accuracy: int = 16_384
) -> DataFrame:
    """Estimate the amount ``QUANTILES`` per channel using KLL sketches (Karnin, Lang and Liberty, 2016).

    Results are exact for up to ``accuracy`` amounts. Above that they vary slightly between runs, with a rank
    error below ``3 / accuracy`` at 99% confidence.
    """
    sketches = (
        _with_merge_group(transfers.filter("amount IS NOT NULL"))
        .groupBy("channel_type", "part")
        .agg(
            F.count("*").alias("txns"),
            F.expr(f"kll_sketch_agg_double(amount, {accuracy}) AS sketch"),
        )
        .groupBy("channel_type")
        .agg(
            F.sum("txns").alias("txns"),
            F.expr(f"kll_merge_agg_double(sketch, {accuracy}) AS sketch"),
        )
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {rank}d) AS {name}"
        for name, rank in QUANTILES.items()
    )
    return sketches.selectExpr("channel_type", "txns", *quantile_exprs)


def estimate_hubs(
    transfers: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find heavy hitters in a single pass: accounts that send or receive at least ``min_share`` of all transfers.

    The count error is at most ``max_error`` as a fraction of all transfers, so accounts up to
    ``2 * max_error`` below the threshold may appear as false positives.
    """
    # The error of a frequent-items sketch with m counters is at most 3.5 / m of its input size.
    num_counters = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    endpoints = _with_merge_group(
        explode_endpoints(transfers).selectExpr(
            "if(sent, 'sender', 'receiver') AS side", "acct"
        )
    )
    sketches = (
        endpoints.groupBy("side", "part")
        .agg(
            F.expr(f"approx_top_k_accumulate(acct, {num_counters}) AS sketch"),
            F.count("*").alias("txns"),
        )
        .groupBy("side")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("txns").alias("total_txns"),
        )
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (acct, approx_txns)"
    )
    return sketches.selectExpr("side", top_k_expr, "total_txns").filter(
        f"approx_txns >= total_txns * {min_share - max_error}d"
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.spark_partition_id() % _MERGE_GROUPS)
