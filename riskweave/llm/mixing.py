"""Mix data sources according to target weights that change during training.

Training progress runs from 0 to 1. A source's schedule gives its weight at equally spaced points, with linear
interpolation in between. The integral of the schedule is the source's cumulative demand for words. Its documents
are put in a seeded random order, and each is scheduled at the point where that demand reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.frames import (
    join_null_safe,
    pack_columns,
    repartition_if_small,
    unpack_columns,
)
from riskweave.llm.words import WHITE_SPACE
from riskweave.operators.ordering import with_row_index
from riskweave.session import get_shuffle_partitions
from riskweave.sources.scratch import temporary_tables, write_scratch

# Adds ``weights``, an array of two or more numbers, to a DataFrame with one row per ``source``.
ScheduleAssigner = Callable[[DataFrame], DataFrame]


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace; return 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)
    ).cast("long")


def schedules_by_source(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0, 0)
) -> ScheduleAssigner:
    """Assign schedules by source name, using ``default`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), _schedule_weights(weights))
        for name, weights in schedules.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weights", F.coalesce(*cases, _schedule_weights(default))
    )


def round_robin_schedules(schedules: Sequence[Sequence[float]]) -> ScheduleAssigner:
    """Assign schedules round-robin to the sources in code point order, nulls last."""

    def assign_schedules(sources_df: DataFrame) -> DataFrame:
        indexed_df = with_row_index(sources_df, [F.asc_nulls_last("source")], "number")
        schedule_index = (F.col("number") % len(schedules)).cast("int")
        return indexed_df.withColumn(
            "weights", F.array(*map(_schedule_weights, schedules))[schedule_index]
        ).drop("number")

    return assign_schedules


def plan_mix(
    docs: DataFrame,
    assign_schedules: ScheduleAssigner,
    volume: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and each document's scheduled training ``positions``.

    A budget of ``volume`` times the corpus size is allocated to sources in proportion to their schedule integrals.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Documents are never split, so a source misses its target by at most half a document. ``size`` defaults to
    ``word_count()``.

    Cumulative sizes are computed per range of the sort key, so no single task holds all of a large source. The
    result depends on ``doc_id``, the sizes and the seed, but not on partitioning.

    Null is treated as its own source. Documents of size 0, such as null and empty texts, are never scheduled, and
    long ones simply use more of the budget. Duplicate rows and rows with a null id are scheduled individually.
    Other columns pass through unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError(
            "volume must not be negative, and max_epochs must be at least 1"
        )
    spark = docs.sparkSession
    size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    keyed_df = pack_columns(
        repartition_if_small(docs), "doc_id", "source", size.alias("size")
    )
    keyed_df = keyed_df.withColumn(
        "order", F.xxhash64(F.lit(seed), "doc_id", "size")
    ).drop("doc_id")
    range_bits = (4 * get_shuffle_partitions(spark)).bit_length()
    keyed_df = keyed_df.withColumn("range", F.shiftright("order", 64 - range_bits))

    with temporary_tables(spark) as materialize:
        range_totals = materialize(
            keyed_df.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
        )
        sources_df = assign_schedules(
            range_totals.groupBy("source").agg(F.sum("range_size").alias("source_size"))
        )
        sources_df = _with_targets(
            materialize(
                sources_df.withColumn("demand", _integrate_schedule(F.col("weights")))
            ),
            volume,
            max_epochs,
        )
        cumulative_size = F.sum("range_size").over(
            Window.partitionBy("source").orderBy("range")
        )
        range_offsets = range_totals.select(
            "source",
            "range",
            (cumulative_size - F.col("range_size")).alias("range_start"),
        )
        range_offsets = write_scratch(
            join_null_safe(range_offsets, sources_df, ["source"]).withColumn(
                "queue", _source_key()
            )
        )

    joined_df = keyed_df.withColumn("queue", _source_key()).join(
        range_offsets.drop("source", "range"), "queue"
    )
    cumulative_window = (
        Window.partitionBy("queue")
        .orderBy("order", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = joined_df.withColumn(
        "middle",
        F.col("range_start")
        + F.sum("size").over(cumulative_window)
        - F.col("size") / 2,
    )
    midpoints = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint <= F.col("target"))
    )
    positions = F.transform(
        selected_midpoints,
        lambda midpoint: _invert_cumulative_demand(midpoint / F.col("target")),
    )
    return unpack_columns(
        joined_df,
        {name: F.col(name) for name in ("size", "source_size", "target")}
        | {"positions": positions},
    )


def expand_in_training_order(plan_df: DataFrame) -> DataFrame:
    """Explode ``plan_mix`` output into one row per document and zero-based ``epoch``, sorted by ``position``."""
    exploded_df = pack_columns(
        plan_df, F.posexplode("positions").alias("epoch", "position")
    )
    exploded_df = unpack_columns(
        exploded_df, {"epoch": F.col("epoch"), "position": F.col("position")}
    ).drop("positions")
    return exploded_df.orderBy("position", F.asc_nulls_last("source"))


def _schedule_weights(schedule: Sequence[float]) -> Column:
    if len(schedule) < 2 or not all(0 <= weight < float("inf") for weight in schedule):
        raise ValueError(
            "a schedule needs two or more finite weights, none of them negative"
        )
    return F.lit([float(weight) for weight in schedule])


def _source_key() -> Column:
    """Build a struct join key, so that null sources match and the join and window can share one shuffle."""
    return F.struct("source", "range")


def _integrate_schedule(weights: Column) -> Column:
    """Return the cumulative integral at each schedule point, using the trapezoidal rule with unit spacing."""
    n_segments = F.size(weights) - 1
    areas = F.zip_with(
        F.slice(weights, 1, n_segments),
        F.slice(weights, 2, n_segments),
        lambda start, end: (start + end) / 2,
    )
    return F.aggregate(
        areas,
        F.lit([0.0]),
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )


def _with_targets(sources_df: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit of weight until uncapped sources fill the budget."""
    weight = F.element_at("demand", -1) / (F.size("demand") - 1)
    cap = (F.col("source_size") * max_epochs).cast("double")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        total_size, n_capped, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(cap, weight * size_per_weight)
            )
        size_per_weight = (volume * total_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Find the training position where demand reaches ``fraction`` of its total by solving a segment's quadratic."""
    target_demand = fraction * F.element_at("demand", -1)
    segment = F.size(F.filter("demand", lambda area: area < target_demand)) - 1
    start = F.get("weights", segment)
    end = F.get("weights", segment + 1)
    remaining = target_demand - F.get("demand", segment)
    weight_at_target = F.sqrt(
        F.greatest(start * start + 2 * (end - start) * remaining, F.lit(0.0))
    )
    return (segment + 2 * remaining / (start + weight_at_target)) / (
        F.size("weights") - 1
    )
