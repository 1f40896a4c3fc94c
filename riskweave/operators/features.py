"""The feature table: one row of behavioural, temporal, registration and graph features per account."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType

from riskweave.functions.arithmetic import EPSILON, total
from riskweave.operators.channels import (
    channel_counts,
    channel_feature_name,
    channel_vocabulary,
    count_channels,
    channel_from_feature,
)
from riskweave.operators.pagerank import pagerank
from riskweave.operators.profiles import (
    compute_account_flows,
    count_distinct_days,
    outgoing,
    aggregate_pairs,
    compute_sender_statistics,
    compute_sender_activity,
    with_activity_density,
)
from riskweave.operators.registrations import count_registrations, flag_registered
from riskweave.operators.scaling import Scaler
from riskweave.operators.transfers import Period
from riskweave.sources.scratch import materialize

# Scalar features in vector order. The channel counts are inserted between the two groups.
LEADING_FEATURES = (
    "total_out_amount",
    "avg_out_amount",
    "std_out_amount",
    "max_out_amount",
    "total_out_txns",
    "unique_to_accts",
    "unique_out_txn_days",
    "late_night_out_txn_count",
    "late_night_out_txn_ratio",
    "round_number_out_txn_ratio",
    "registered_out_txn_count",
    "registered_out_txn_ratio",
)
TRAILING_FEATURES = (
    "account_lifespan_days",
    "total_in_amount",
    "avg_in_amount",
    "total_in_txns",
    "unique_from_accts",
    "amt_trend",
    "activity_density",
    "amt_volatility",
    "max_txn_zscore",
    "pagerank",
    "num_registered_beneficiaries",
    "num_registered_sources",
    "net_flow",
    "in_out_amount_ratio",
    "hub_score",
    "risk_weighted_volume",
    "volatility_weighted_volume",
    "pagerank_weighted_flow",
    "avg_daily_out_txns",
    "avg_daily_out_amount",
    "avg_daily_in_txns",
    "anomaly_magnitude",
    "unregistered_out_count",
    "unregistered_ratio",
    "risk_unregistered_volatility",
)
SCALAR_FEATURES = LEADING_FEATURES + TRAILING_FEATURES

# Up to these sizes, all sender aggregates stay within Spark's 100-field limit for whole-stage codegen.
_MAX_INLINE_CHANNELS = 40
_MAX_INLINE_DAYS = 1280


def build_feature_table(
    transfers: DataFrame,
    registrations: DataFrame,
    channels: Sequence[str] | None = None,
    dates_and_channels: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Compute the unscaled features of every account that sends or receives, filling missing values with 0.

    ``channel_counts`` covers ``channels`` (by default all observed ones) and lists them in its metadata. To save
    a scan, pass the transfers' distinct ``txn_date`` and ``channel_type`` as ``dates_and_channels`` if available.
    To reuse an existing ``flagged_pair_totals`` result, pass it as ``pairs``.
    """
    if dates_and_channels is None:
        dates_and_channels = transfers.select("txn_date", "channel_type")
        if channels is None:
            # Materialize so that the vocabulary and the period share one scan of the transfers.
            dates_and_channels = materialize(dates_and_channels.distinct())
    channels = channel_vocabulary(dates_and_channels) if channels is None else channels
    period = Period.of(dates_and_channels)
    pairs = (
        flagged_pair_totals(transfers, registrations, period)
        if pairs is None
        else pairs
    )

    flows = compute_account_flows(
        pairs, total(outgoing("registered")).alias("registered_out_txn_count")
    )
    sender_features = _sender_features(transfers, channels, period).drop(
        "total_out_amount", "total_out_txns"
    )
    features = (
        flows.join(sender_features, "acct", "left")
        .join(count_registrations(registrations), "acct", "left")
        .join(pagerank(pairs), "acct", "left")
    )
    features = zero_fill(
        features.withColumn(
            "registered_out_txn_ratio", F.expr("registered_out_txn_count / out_rows")
        )
    )
    features = zero_fill(
        features.transform(with_flow_balance)
        .transform(with_risk_weights)
        .transform(with_daily_rates)
        .transform(with_unregistered_exposure)
    )
    counts = F.coalesce(
        "channel_counts", F.array_repeat(F.lit(0).cast("bigint"), len(channels))
    )
    counts_with_metadata = counts.alias(
        "channel_counts", metadata={"channels": list(channels)}
    )
    return features.select(
        "acct", *LEADING_FEATURES, counts_with_metadata, *TRAILING_FEATURES
    )


def flagged_pair_totals(
    transfers: DataFrame, registrations: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return checkpointed ``aggregate_pairs`` output with each pair's count of ``registered`` transfers."""
    flagged_transfers = flag_registered(transfers, registrations, period)
    return materialize(
        aggregate_pairs(
            flagged_transfers, F.sum("is_registered_txn").alias("registered")
        )
    )


def _sender_features(
    transfers: DataFrame, channels: Sequence[str], period: Period
) -> DataFrame:
    """Compute sender statistics with day and channel counts, in one pass within the inline limits, otherwise three."""
    if (
        len(channels) <= _MAX_INLINE_CHANNELS
        and (period.last_day or 0) <= _MAX_INLINE_DAYS
    ):
        count_exprs = count_distinct_days(period).alias(
            "unique_out_txn_days"
        ), count_channels(channels).alias("channel_counts")
        return with_activity_density(compute_sender_statistics(transfers, *count_exprs))
    activity = compute_sender_activity(transfers).drop("account_lifespan_days")
    return (
        compute_sender_statistics(transfers)
        .join(activity, "acct")
        .join(channel_counts(transfers, channels), "acct")
    )


def zero_fill(features: DataFrame) -> DataFrame:
    """Replace null, NaN and infinity with 0 in every integer and double column."""
    select_exprs = []
    for field in features.schema:
        name = expr = f"`{field.name}`"
        if isinstance(field.dataType, DoubleType):
            expr = f"if(abs({name}) < double('inf'), {name}, 0d)"
        elif isinstance(field.dataType, IntegralType):
            expr = f"coalesce({name}, 0)"
        select_exprs.append(f"{expr} AS {name}")
    return features.selectExpr(*select_exprs)


def with_flow_balance(features: DataFrame) -> DataFrame:
    """Add net flow, the inflow-to-outflow ratio and a hub score (distinct senders times distinct receivers)."""
    return _with_formulas(
        features,
        {
            "net_flow": "total_in_amount - total_out_amount",
            "in_out_amount_ratio": f"coalesce(try_divide(total_in_amount, total_out_amount + {EPSILON}), 0)",
            "hub_score": "unique_from_accts * unique_to_accts",
        },
    )


def with_risk_weights(features: DataFrame) -> DataFrame:
    """Add transfer amounts weighted by late-night activity, volatility, PageRank and the maximum z-score."""
    return _with_formulas(
        features,
        {
            "risk_weighted_volume": "late_night_out_txn_ratio * total_out_amount",
            "volatility_weighted_volume": "amt_volatility * total_out_amount",
            "pagerank_weighted_flow": "pagerank * net_flow",
            "anomaly_magnitude": "max_txn_zscore * avg_out_amount",
        },
    )


def with_daily_rates(features: DataFrame, inclusive_span: bool = False) -> DataFrame:
    """Add daily averages over the span of each account's outgoing transfers.

    By default the divisor is the lifespan plus ``EPSILON``, so a single-day sender's totals are
    multiplied by 1e9; saved models depend on this. ``inclusive_span`` counts both the first and last day instead.
    """
    days_expr = f"(account_lifespan_days + {1 if inclusive_span else EPSILON})"
    return _with_formulas(
        features,
        {
            "avg_daily_out_txns": f"total_out_txns / {days_expr}",
            "avg_daily_out_amount": f"total_out_amount / {days_expr}",
            "avg_daily_in_txns": f"total_in_txns / {days_expr}",
        },
    )


def with_unregistered_exposure(features: DataFrame) -> DataFrame:
    """Add features for transfers to unregistered payees. An account with no outgoing transfers has a ratio of 1."""
    return _with_formulas(
        features,
        {
            "unregistered_out_count": "total_out_txns - registered_out_txn_count",
            "unregistered_ratio": "1 - registered_out_txn_ratio",
            "risk_unregistered_volatility": "(1 - registered_out_txn_ratio) * amt_volatility",
        },
    )


def _with_formulas(features: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    return features.withColumns(
        {name: F.expr(formula) for name, formula in formulas.items()}
    )


def feature_names(features: DataFrame) -> list[str]:
    """Return the feature names of a ``build_feature_table`` result in vector order, including one per channel."""
    return [
        *LEADING_FEATURES,
        *map(channel_feature_name, _get_channels(features)),
        *TRAILING_FEATURES,
    ]


def standardized_features(
    transfers: DataFrame,
    registrations: DataFrame,
    scaler: Scaler,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Return each account's ``features`` vector, ordered and standardized by a fitted scaler.

    A channel unknown to the scaler adds no element, but its transfers still count towards all other features.
    """
    channel_by_feature = {
        name: channel_from_feature(name)
        for name in scaler.names
        if name not in SCALAR_FEATURES
    }
    _reject_unknown_features(
        [name for name, channel in channel_by_feature.items() if channel is None]
    )
    features = build_feature_table(
        transfers, registrations, list(channel_by_feature.values()), pairs=pairs
    )
    return scaler.standardize(assemble_features(features, scaler.names))


def assemble_features(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assemble the named features of a ``build_feature_table`` result into one ``features`` vector per account."""
    feature_exprs = {name: name for name in SCALAR_FEATURES}
    for index, channel in enumerate(_get_channels(features)):
        feature_exprs[channel_feature_name(channel)] = f"channel_counts[{index}]"
    _reject_unknown_features([name for name in names if name not in feature_exprs])
    return features.selectExpr(
        "acct",
        f"array({', '.join(f'double({feature_exprs[name]})' for name in names)}) AS features",
    )


def _get_channels(features: DataFrame) -> list[str]:
    return features.schema["channel_counts"].metadata["channels"]


def _reject_unknown_features(names: Sequence[str]) -> None:
    if names:
        raise ValueError(f"these features cannot be computed: {', '.join(names)}")
