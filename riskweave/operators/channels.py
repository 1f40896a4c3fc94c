"""Transfer channel features: vocabulary, one-hot encoding and per-sender counts."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import indicator, null_to_zero

_PREFIX, _SUFFIX = "channel_", "_sum"


def channel_feature_name(channel: str) -> str:
    """Return the name of a channel's count feature."""
    return f"{_PREFIX}{channel}{_SUFFIX}"


def channel_from_feature(feature_name: str) -> str | None:
    """Extract the channel from a channel count feature name, or return None for any other feature."""
    channel = feature_name.removeprefix(_PREFIX).removesuffix(_SUFFIX)
    return channel if channel_feature_name(channel) == feature_name else None


def channel_vocabulary(transfers: DataFrame) -> list[str]:
    """Return the distinct non-null channels in code point order. Case and whitespace are significant.

    Each channel becomes a feature, so the collected list is no longer than one feature vector.
    """
    return sorted(
        row.channel_type
        for row in transfers.select("channel_type").dropna().distinct().collect()
    )


def with_channel_flags(transfers: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Add the one-hot encoded ``channel_flags`` column. Its metadata lists the channels in order."""
    flags = F.transform(
        _array_literal(channels),
        lambda channel: indicator(channel == F.col("channel_type")),
    )
    return transfers.select(
        "*", flags.alias("channel_flags", metadata={"channels": list(channels)})
    )


def count_channels(channels: Sequence[str]) -> Column:
    """Return an aggregate that counts transfers per channel. It uses one field per channel, so keep the list short."""
    return F.array(
        *(F.count_if(F.col("channel_type") == channel) for channel in channels)
    ).cast("array<bigint>")


def channel_counts(transfers: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Count each sender's transfers per channel as ``channel_counts``. Scales to any number of channels."""
    sender_counts = transfers.groupBy(
        F.col("from_acct").alias("acct"), F.col("channel_type").alias("channel")
    ).count()
    # At most one entry per listed channel is collected.
    entry = F.when(
        F.array_contains(_array_literal(channels), F.col("channel")),
        F.struct("channel", "count"),
    )
    count_maps = sender_counts.groupBy("acct").agg(
        F.map_from_entries(F.collect_list(entry)).alias("tally")
    )
    counts = F.transform(
        _array_literal(channels),
        lambda channel: null_to_zero(F.try_element_at("tally", channel)),
    )
    return count_maps.select("acct", counts.alias("channel_counts"))


def named_channel_counts(transfers: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Explode ``channel_counts`` into one row per sender and channel: ``acct``, ``feature_name``, ``txns``."""
    feature_names = _array_literal(
        [channel_feature_name(channel) for channel in channels]
    )
    counts = channel_counts(transfers, channels).select(
        "acct", F.posexplode("channel_counts").alias("pos", "txns")
    )
    return counts.select(
        "acct", F.get(feature_names, "pos").alias("feature_name"), "txns"
    )


def compare_channels(transfers: DataFrame, scaler_table: DataFrame) -> DataFrame:
    """Classify each channel as ``known``, ``new`` or ``unused`` relative to a saved feature list."""
    pattern = rf"(?s)\A{_PREFIX}(.*){_SUFFIX}\z"
    saved_channels = scaler_table.filter(F.col("feature_name").rlike(pattern)).select(
        F.regexp_extract("feature_name", pattern, 1).alias("channel"), "feature_pos"
    )
    observed_channels = (
        transfers.groupBy(F.col("channel_type").alias("channel")).count().dropna()
    )
    status = (
        F.when(F.col("feature_pos").isNull(), "new")
        .when(F.col("count").isNull(), "unused")
        .otherwise("known")
    )
    return saved_channels.join(observed_channels, "channel", "full").select(
        "channel",
        "feature_pos",
        null_to_zero("count").alias("txns"),
        status.alias("status"),
    )


def _array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal from JSON, which takes one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
