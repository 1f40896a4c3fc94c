"""DuckDB reference queries for ``riskweave.plans.monitoring``."""

from riskweave.plans.shared_sql import (
    ALERTED,
    CLASSIFICATION_METRICS,
    REGISTRATIONS,
    TRANSFERS,
)

ACCOUNT_RISK_SUMMARY = f"""
WITH {REGISTRATIONS},
paid AS (
    SELECT from_acct AS acct, sum(amount) AS amount, avg(is_late_night) AS late,
           avg(1 - is_registered_txn) AS unregistered, sum(amount) FILTER (is_registered_txn = 0) AS exposed
    FROM flagged GROUP BY from_acct
),
received AS (SELECT to_acct AS acct, sum(amount) AS amount FROM kept GROUP BY to_acct)
SELECT acct, coalesce(received.amount, 0) AS total_in_amount, coalesce(paid.amount, 0) AS total_out_amount,
       coalesce(late, 0) AS late_night_out_txn_ratio, coalesce(unregistered, 1) AS unregistered_ratio,
       coalesce(exposed, 0) AS unregistered_out_amount
FROM paid FULL JOIN received USING (acct)"""

DAILY_CHANNEL_SUMMARY = f"""
WITH {REGISTRATIONS}
SELECT transfer_date, channel_type, count(*) AS txns, count(DISTINCT from_acct) AS senders,
       coalesce(sum(amount), 0) AS total_amount, sum(is_late_night)::BIGINT AS late_night_txns,
       sum(is_round_number_txn)::BIGINT AS round_txns, sum(is_registered_txn)::BIGINT AS registered_txns
FROM flagged GROUP BY transfer_date, channel_type"""

FLAG_RULE_METRICS = f"""
WITH {REGISTRATIONS}, {ALERTED},
verdicts AS (
    SELECT acct IN (SELECT acct FROM alerted) AS positive,
           unnest(['late_night', 'round_amount', 'unregistered']) AS rule_name,
           unnest([avg(is_late_night), avg(is_round_number_txn), avg(1 - is_registered_txn)]) > 0.5 AS hit
    FROM nodes LEFT JOIN flagged ON from_acct = acct GROUP BY acct
),
counts AS (
    SELECT rule_name,
           count(*) FILTER (hit AND positive) AS tp, count(*) FILTER (hit AND NOT positive) AS fp,
           count(*) FILTER (hit IS NOT TRUE AND positive) AS fn,
           count(*) FILTER (hit IS NOT TRUE AND NOT positive) AS tn
    FROM (SELECT unnest(['late_night', 'round_amount', 'unregistered']) AS rule_name)
    LEFT JOIN verdicts USING (rule_name) GROUP BY rule_name
)
SELECT *, {CLASSIFICATION_METRICS} FROM counts"""

WEEKLY_FEATURE_SNAPSHOTS = f"""
WITH {TRANSFERS},
seen AS (
    SELECT *, unnest(generate_series((day_idx + 6) // 7, (SELECT (max(day_idx) + 6) // 7 FROM kept)))::INT AS week_no
    FROM kept WHERE day_idx IS NOT NULL
)
SELECT from_acct AS acct, week_no, count(amount) AS total_out_txns, coalesce(sum(amount), 0) AS total_out_amount,
       count(DISTINCT to_acct) AS unique_to_accts, count(DISTINCT day_idx) AS unique_out_txn_days,
       max(day_idx) - min(day_idx) AS account_lifespan_days, avg(is_late_night) AS late_night_out_txn_ratio
FROM seen GROUP BY from_acct, week_no"""

PASS_THROUGH_ACCOUNTS = f"""
WITH {TRANSFERS},
daily AS (
    SELECT acct, sum(amount) FILTER (sent) AS paid, sum(amount) FILTER (NOT sent) AS received,
           CASE WHEN paid > 0 AND received > 0 THEN least(paid, received) END AS passed
    FROM sides WHERE acct != other AND amount > 0 AND transfer_date IS NOT NULL GROUP BY acct, transfer_date
)
SELECT acct, count(passed) AS pass_days, sum(passed) AS passed_amount, sum(passed) / sum(received) AS passed_share
FROM daily GROUP BY acct HAVING count(passed) > 0"""

STRUCTURED_PAYMENTS = f"""
WITH {TRANSFERS},
small AS (SELECT * FROM kept WHERE from_acct != to_acct AND amount > 0 AND amount < 10000),
ends AS (SELECT DISTINCT from_acct, to_acct, transfer_date AS last_date FROM small)
SELECT from_acct, to_acct, min(transfer_date) AS first_date, last_date, count(*) AS txns,
       sum(floor(amount * 100 + 0.5)) / 100 AS total_amount
FROM ends JOIN small USING (from_acct, to_acct) WHERE transfer_date BETWEEN last_date - 2 AND last_date
GROUP BY from_acct, to_acct, last_date HAVING txns > 1 AND total_amount >= 10000"""

DORMANT_REACTIVATIONS = f"""
WITH {TRANSFERS},
moved AS (SELECT * FROM sides WHERE acct != other AND transfer_date IS NOT NULL),
active AS (SELECT DISTINCT acct, transfer_date AS return_date FROM moved),
around AS (SELECT *, transfer_date - return_date AS later FROM active JOIN moved USING (acct))
SELECT acct, return_date, (-1 - max(later) FILTER (later < 0))::INT AS silent_days,
       count(*) FILTER (later >= 0) AS txns,
       coalesce(sum(amount) FILTER (later >= 0 AND NOT sent), 0) AS received,
       coalesce(sum(amount) FILTER (later >= 0 AND sent), 0) AS paid,
       coalesce(sum(amount) FILTER (later < 0), 0) AS earlier_turnover
FROM around WHERE later < 7 GROUP BY acct, return_date HAVING silent_days >= 60"""

REGISTRATION_USAGE = f"""
WITH {REGISTRATIONS},
registered AS (SELECT from_acct, to_acct, count(*) AS registration_rows FROM windows GROUP BY from_acct, to_acct),
covered AS (
    SELECT from_acct, to_acct, count(DISTINCT day_idx) AS n
    FROM (SELECT *, unnest(generate_series(
              greatest(start_day, 1), least(end_day, (SELECT coalesce(max(day_idx), 0) FROM kept)))) AS day_idx
          FROM windows)
    GROUP BY from_acct, to_acct
),
used AS (
    SELECT from_acct, to_acct, sum(is_registered_txn) AS inside, sum(1 - is_registered_txn) AS outside
    FROM flagged GROUP BY from_acct, to_acct
)
SELECT from_acct, to_acct, registration_rows, coalesce(n, 0)::INT AS covered_days,
       coalesce(inside, 0)::BIGINT AS inside_txns, coalesce(outside, 0)::BIGINT AS outside_txns
FROM registered LEFT JOIN covered USING (from_acct, to_acct) LEFT JOIN used USING (from_acct, to_acct)"""

ALERTED_COUNTERPARTY_EXPOSURE = f"""
WITH {TRANSFERS}, {ALERTED},
ties AS (SELECT *, other != acct AND other IN (SELECT acct FROM alerted) AS risky FROM sides)
SELECT acct, acct IN (SELECT acct FROM alerted) AS alerted,
       count(DISTINCT other) FILTER (other != acct) AS counterparties,
       count(DISTINCT other) FILTER (risky) AS alerted_counterparties,
       coalesce(sum(amount) FILTER (risky AND sent), 0) AS sent_to_alerted,
       coalesce(sum(amount) FILTER (risky AND NOT sent), 0) AS received_from_alerted
FROM ties GROUP BY acct"""

_STORED_VALUES = """
stored AS MATERIALIZED (
    SELECT acct, feature_name, feature_pos, x
    FROM (SELECT acct, unnest(features)::DOUBLE AS x, generate_subscripts(features, 1) - 1 AS feature_pos
          FROM saved_features)
    JOIN saved_scaler USING (feature_pos)
)"""

FEATURE_AUC_SCREENING = f"""
WITH {_STORED_VALUES}, {ALERTED},
ranked AS (
    SELECT *, acct IN (SELECT acct FROM alerted) AS positive,
           rank() OVER (PARTITION BY feature_name ORDER BY x)
               + (count(*) OVER (PARTITION BY feature_name, x) - 1) / 2 AS middle_rank
    FROM stored
),
sums AS (
    SELECT feature_name, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n,
           sum(middle_rank) FILTER (positive) AS rank_sum,
           avg(x) FILTER (positive) AS mean_alerted, avg(x) FILTER (NOT positive) AS mean_other
    FROM ranked GROUP BY feature_name
)
SELECT feature_name, (rank_sum - p * (p + 1) / 2) / nullif(p * n, 0) AS auc, mean_alerted, mean_other
FROM saved_scaler LEFT JOIN sums USING (feature_name)"""

FEATURE_CORRELATIONS = f"""
WITH {_STORED_VALUES},
measured AS (
    SELECT a.feature_name AS feature_a, b.feature_name AS feature_b,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM stored a JOIN stored b ON a.acct = b.acct AND a.feature_pos < b.feature_pos GROUP BY ALL
)
SELECT *
FROM (SELECT a.feature_name AS feature_a, b.feature_name AS feature_b
      FROM saved_scaler a JOIN saved_scaler b ON a.feature_pos < b.feature_pos)
LEFT JOIN measured USING (feature_a, feature_b)"""
