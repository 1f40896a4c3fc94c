"""DuckDB reference queries for ``riskweave.plans.features``."""

from riskweave.plans.shared_sql import REGISTRATIONS, TRANSFERS, UNIFORM_PAGERANK

# ``senders``, ``receivers`` and ``degrees``: per-account aggregates, null where a value is undefined.
# ``profiles``: those aggregates joined to every account and zero-filled, plus derived features not based on PageRank.
PROFILES = f"""{REGISTRATIONS},
senders AS (
    SELECT from_acct AS acct, count(*) AS out_rows,
           coalesce(sum(amount), 0) AS total_out_amount, avg(amount) AS avg_out_amount,
           CASE WHEN count(DISTINCT amount) > 1 THEN stddev_samp(amount)
                WHEN count(amount) > 1 THEN 0 END AS std_out_amount,
           max(amount) AS max_out_amount, count(amount) AS total_out_txns,
           count(DISTINCT to_acct) AS unique_to_accts, count(DISTINCT day_idx) AS unique_out_txn_days,
           max(day_idx) - min(day_idx) AS account_lifespan_days,
           coalesce(unique_out_txn_days / (account_lifespan_days + 1), 0) AS activity_density,
           sum(is_late_night)::BIGINT AS late_night_out_txn_count, avg(is_late_night) AS late_night_out_txn_ratio,
           avg(is_round_number_txn) AS round_number_out_txn_ratio,
           sum(is_registered_txn)::BIGINT AS registered_out_txn_count,
           avg(is_registered_txn) AS registered_out_txn_ratio,
           count(amount + day_idx) AS points,
           CASE WHEN count(DISTINCT day_idx) FILTER (amount IS NOT NULL) > 1
                THEN regr_slope(amount, day_idx) ELSE 0 END AS amt_trend,
           coalesce(std_out_amount / nullif(avg_out_amount + 1e-9, 0), 0) AS amt_volatility,
           CASE WHEN std_out_amount > 0
                THEN (max_out_amount - avg_out_amount) / (std_out_amount + 1e-9) ELSE 0 END AS max_txn_zscore
    FROM flagged GROUP BY from_acct
),
receivers AS (
    SELECT to_acct AS acct, coalesce(sum(amount), 0) AS total_in_amount, avg(amount) AS avg_in_amount,
           count(amount) AS total_in_txns, count(DISTINCT from_acct) AS unique_from_accts
    FROM kept GROUP BY to_acct
),
degrees AS (
    SELECT acct, count(DISTINCT payee) AS num_registered_beneficiaries, count(DISTINCT payer) AS num_registered_sources
    FROM (SELECT from_acct AS acct, to_acct AS payee, NULL AS payer FROM windows
          UNION ALL SELECT to_acct, NULL, from_acct FROM windows)
    GROUP BY acct
),
joined AS (
    SELECT * FROM nodes LEFT JOIN senders USING (acct) LEFT JOIN receivers USING (acct) LEFT JOIN degrees USING (acct)
),
profiles AS (
    SELECT *, total_in_amount - total_out_amount AS net_flow,
           coalesce(total_in_amount / nullif(total_out_amount + 1e-9, 0), 0) AS in_out_amount_ratio,
           unique_from_accts * unique_to_accts AS hub_score,
           late_night_out_txn_ratio * total_out_amount AS risk_weighted_volume,
           amt_volatility * total_out_amount AS volatility_weighted_volume,
           total_out_txns / (account_lifespan_days + 1e-9) AS avg_daily_out_txns,
           total_out_amount / (account_lifespan_days + 1e-9) AS avg_daily_out_amount,
           total_in_txns / (account_lifespan_days + 1e-9) AS avg_daily_in_txns,
           max_txn_zscore * avg_out_amount AS anomaly_magnitude,
           total_out_txns - registered_out_txn_count AS unregistered_out_count,
           1 - registered_out_txn_ratio AS unregistered_ratio,
           unregistered_ratio * amt_volatility AS risk_unregistered_volatility
    FROM (SELECT acct, coalesce(COLUMNS(* EXCLUDE (acct)), 0) FROM joined)
)"""

_CHANNEL_MIX = """
channels AS (SELECT DISTINCT channel_type FROM kept WHERE channel_type IS NOT NULL),
mix AS (
    SELECT acct, channel_type, 'channel_' || channel_type || '_sum' AS feature_name, count(txn_id) AS txns
    FROM (SELECT acct, unnest((SELECT list(channel_type) FROM channels)) AS channel_type FROM nodes)
    LEFT JOIN (SELECT from_acct AS acct, channel_type, txn_id FROM kept) USING (acct, channel_type)
    GROUP BY acct, channel_type
)"""

_LEADING_COLUMNS = """total_out_amount, avg_out_amount, std_out_amount, max_out_amount, total_out_txns, unique_to_accts,
    unique_out_txn_days, late_night_out_txn_count, late_night_out_txn_ratio, round_number_out_txn_ratio,
    registered_out_txn_count, registered_out_txn_ratio"""
_TRAILING_COLUMNS = """account_lifespan_days, total_in_amount, avg_in_amount, total_in_txns, unique_from_accts, amt_trend,
    activity_density, amt_volatility, max_txn_zscore, pagerank, num_registered_beneficiaries, num_registered_sources,
    net_flow, in_out_amount_ratio, hub_score, risk_weighted_volume, volatility_weighted_volume,
    pagerank_weighted_flow, avg_daily_out_txns, avg_daily_out_amount, avg_daily_in_txns, anomaly_magnitude,
    unregistered_out_count, unregistered_ratio, risk_unregistered_volatility"""

# ``ranked``: all scalar features. ``cells``: one row per account and feature. ``fitted``: scaler fitted on ``cells``.
# ``rescaled``: ``cells`` standardised with the saved scaler. Requires ``WITH RECURSIVE``.
FEATURES = f"""{PROFILES}, {UNIFORM_PAGERANK}, {_CHANNEL_MIX},
ranked AS (
    SELECT profiles.*, score AS pagerank, score * net_flow AS pagerank_weighted_flow
    FROM profiles JOIN ranks USING (acct)
),
cells AS (
    SELECT acct, unnest(regexp_extract_all('{_LEADING_COLUMNS}, {_TRAILING_COLUMNS}', '[a-z_]+')) AS feature_name,
           unnest([{_LEADING_COLUMNS}, {_TRAILING_COLUMNS}]) AS raw
    FROM ranked
    UNION ALL SELECT acct, feature_name, txns FROM mix
),
fitted AS (
    SELECT feature_name,
           list_position(list_concat(
               regexp_extract_all('{_LEADING_COLUMNS}', '[a-z_]+'),
               (SELECT list('channel_' || channel_type || '_sum' ORDER BY channel_type) FROM channels),
               regexp_extract_all('{_TRAILING_COLUMNS}', '[a-z_]+')), feature_name)::BIGINT - 1 AS feature_pos,
           avg(raw) AS mean_value, CASE WHEN min(raw) = max(raw) THEN 1 ELSE stddev_pop(raw) END AS scale_value
    FROM cells GROUP BY feature_name
),
rescaled AS (
    SELECT acct, feature_name, feature_pos, (raw - mean_value) / scale_value AS z
    FROM (SELECT acct, feature_name, coalesce(raw, 0) AS raw
          FROM (SELECT acct, unnest((SELECT list(feature_name) FROM saved_scaler)) AS feature_name FROM nodes)
          LEFT JOIN cells USING (acct, feature_name))
    JOIN saved_scaler USING (feature_name)
)"""

REGISTRATION_DEGREES = f"WITH {PROFILES} SELECT * FROM degrees"

OUTGOING_PROFILE = f"""
WITH {PROFILES}
SELECT acct, total_out_amount, avg_out_amount, std_out_amount, max_out_amount, total_out_txns, unique_to_accts
FROM senders"""

INCOMING_PROFILE = f"WITH {PROFILES} SELECT * FROM receivers"

SENDER_ACTIVITY = f"""
WITH {PROFILES} SELECT acct, unique_out_txn_days, account_lifespan_days, activity_density FROM senders"""

SENDER_FLAG_RATES = f"""
WITH {PROFILES}
SELECT acct, out_rows, late_night_out_txn_count, late_night_out_txn_ratio, round_number_out_txn_ratio,
       registered_out_txn_count, registered_out_txn_ratio
FROM senders"""

CHANNEL_MIX = f"""
WITH {TRANSFERS}, {_CHANNEL_MIX}
SELECT acct, feature_name, txns FROM mix WHERE acct IN (SELECT from_acct FROM kept)"""

AMOUNT_TREND = f"WITH {PROFILES} SELECT acct, points, amt_trend FROM senders"

AMOUNT_DISPERSION = (
    f"WITH {PROFILES} SELECT acct, amt_volatility, max_txn_zscore FROM senders"
)

FLOW_BALANCE = f"WITH {PROFILES} SELECT acct, net_flow, in_out_amount_ratio, hub_score FROM profiles"

RISK_WEIGHTED_FEATURES = f"""
WITH RECURSIVE {FEATURES}
SELECT acct, risk_weighted_volume, volatility_weighted_volume, pagerank_weighted_flow, anomaly_magnitude FROM ranked"""

DAILY_RATES = f"WITH {PROFILES} SELECT acct, avg_daily_out_txns, avg_daily_out_amount, avg_daily_in_txns FROM profiles"

UNREGISTERED_EXPOSURE = f"""
WITH {PROFILES} SELECT acct, unregistered_out_count, unregistered_ratio, risk_unregistered_volatility FROM profiles"""

ACCOUNT_FEATURES = f"""
WITH RECURSIVE {FEATURES}
SELECT acct, {_LEADING_COLUMNS}, coalesce(counts, []) AS channel_counts, {_TRAILING_COLUMNS}
FROM ranked LEFT JOIN (SELECT acct, list(txns ORDER BY channel_type) AS counts FROM mix GROUP BY acct) USING (acct)"""

FIT_FEATURE_SCALER = f"WITH RECURSIVE {FEATURES} SELECT * FROM fitted"

APPLY_SAVED_SCALER = f"""
WITH RECURSIVE {FEATURES} SELECT acct, list(z ORDER BY feature_pos) AS features FROM rescaled GROUP BY acct"""

FEATURE_DRIFT = f"""
WITH RECURSIVE {FEATURES}
SELECT feature_name, avg(z) AS mean_shift, stddev_pop(z) AS spread_ratio,
       count(*) FILTER (abs(z) > 3) AS outlier_accounts
FROM saved_scaler LEFT JOIN rescaled USING (feature_name) GROUP BY feature_name"""

REFRESH_FEATURE_STORE = f"""
SELECT acct,
       CASE WHEN fresh.features IS NULL THEN 'kept' WHEN saved.features IS NULL THEN 'inserted'
            ELSE 'updated' END AS action,
       coalesce(fresh.features, saved.features::DOUBLE[]) AS features
FROM saved_features saved FULL JOIN ({APPLY_SAVED_SCALER}) fresh USING (acct)"""
