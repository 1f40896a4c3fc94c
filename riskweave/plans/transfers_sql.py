"""DuckDB SQL equivalents of the ``riskweave.plans.transfers`` queries."""

from riskweave.plans.shared_sql import REGISTRATIONS, TRANSFERS

INPUT_QUALITY_REPORT = f"""
WITH {REGISTRATIONS},
checks AS (
    SELECT 'transfers' AS table_name, count(*) AS total_rows, MAP {{
        'null_account': count(*) FILTER (from_acct IS NULL OR to_acct IS NULL),
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (txn_id) FROM transfers)),
        'missing_amount': count(*) - count(amount),
        'bad_date': count(*) - count(transfer_date),
        'bad_time': count(*) - count(txn_hour),
        'null_channel': count(*) - count(channel_type)}} AS failed
    FROM parsed
    UNION ALL SELECT 'registrations', count(*), MAP {{
        'null_account': count(*) FILTER (from_acct IS NULL OR to_acct IS NULL),
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM registrations)),
        'open_start': count(*) - count(opens),
        'open_end': count(*) - count(closes),
        'reversed_window': count(*) FILTER (closes < opens)}}
    FROM bounds
    UNION ALL SELECT 'alerts', count(*), MAP {{
        'null_account': count(*) - count(acct),
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT acct FROM alerts))}}
    FROM alerts
    UNION ALL SELECT 'targets', count(*), MAP {{
        'null_account': count(*) - count(acct),
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT acct FROM targets))}}
    FROM targets
)
SELECT table_name, unnest(map_keys(failed)) AS check_name, unnest(map_values(failed)) AS failed_rows, total_rows
FROM checks"""

CHANNEL_VOCABULARY_CHECK = f"""
WITH {TRANSFERS},
saved AS (SELECT feature_name[9:-5] AS channel, feature_pos FROM saved_scaler
          WHERE starts_with(feature_name, 'channel_') AND ends_with(feature_name, '_sum')),
used AS (SELECT channel_type AS channel, count(*) AS n FROM kept WHERE channel_type IS NOT NULL GROUP BY channel_type)
SELECT channel, feature_pos, coalesce(n, 0) AS txns,
       CASE WHEN feature_pos IS NULL THEN 'new' WHEN n IS NULL THEN 'unused' ELSE 'known' END AS status
FROM saved FULL JOIN used USING (channel)"""

OBSERVATION_BOUNDS = f"""
WITH {TRANSFERS}
SELECT min(transfer_date) AS first_date, max(transfer_date) AS last_date, max(day_idx) AS last_day,
       count(transfer_date) AS dated_txns, count(*) - count(transfer_date) AS undated_txns
FROM kept"""

TRANSFER_FLAGS = f"WITH {TRANSFERS} SELECT txn_id, txn_hour, is_late_night, day_idx, is_round_number_txn FROM kept"

CHANNEL_ONE_HOT = f"""
WITH {TRANSFERS},
listed AS (
    SELECT *, (SELECT coalesce(list_sort(list_distinct(list(channel_type))), []) FROM kept) AS channels FROM kept
)
SELECT txn_id, [(channel IS NOT DISTINCT FROM channel_type)::INT FOR channel IN channels] AS channel_flags
FROM listed"""

REGISTERED_TRANSFER_FLAGS = (
    f"WITH {REGISTRATIONS} SELECT txn_id, day_idx, is_registered_txn FROM flagged"
)

TRANSFER_AMOUNT_ZSCORES = f"""
WITH {TRANSFERS}
SELECT txn_id, from_acct,
       CASE WHEN amount IS NULL THEN NULL
            WHEN min(amount) OVER sender = max(amount) OVER sender THEN 0
            ELSE (amount - avg(amount) OVER sender) / (stddev_samp(amount) OVER sender + 1e-9) END AS txn_zscore
FROM kept WINDOW sender AS (PARTITION BY from_acct)"""

TRANSFER_VELOCITY = f"""
WITH {TRANSFERS},
timed AS (
    SELECT *, day_idx::BIGINT * 86400 + txn_hour * 3600 + try_cast(split_part(txn_time, ':', 2) AS INT) * 60
              + try_cast(split_part(txn_time, ':', 3) AS INT) AS moment
    FROM kept
)
SELECT txn_id, from_acct, count(*) OVER past AS txns_24h, coalesce(sum(amount) OVER past, 0) AS amount_24h
FROM timed WHERE moment IS NOT NULL
WINDOW past AS (PARTITION BY from_acct ORDER BY moment RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)"""
