"""Common table expressions (CTEs) shared by the DuckDB queries.

They implement the definitions as directly as SQL allows and share no code with the Spark implementation.
"""

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

# ``parsed``: all transfers with their flags. ``kept``: transfers where both accounts are non-null. ``sides``: one
# sender row and one receiver row per transfer in ``kept``. ``nodes``: the distinct accounts.
TRANSFERS = """
parsed AS (
    SELECT *,
           CASE WHEN isfinite(txn_amt) THEN txn_amt END AS amount,
           CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND txn_date >= '0001'
                THEN try_cast(txn_date AS DATE) END AS transfer_date,
           CASE WHEN regexp_full_match(txn_time, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
                THEN try_cast(split_part(txn_time, ':', 1) AS INT) END AS txn_hour,
           coalesce(txn_hour < 6, false)::INT AS is_late_night,
           coalesce(amount % 1000 = 0, false)::INT AS is_round_number_txn
    FROM transfers
),
kept AS MATERIALIZED (
    SELECT *, (transfer_date - min(transfer_date) OVER () + 1)::INT AS day_idx
    FROM parsed WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL
),
sides AS (
    SELECT from_acct AS acct, to_acct AS other, true AS sent, amount, transfer_date FROM kept
    UNION ALL SELECT to_acct, from_acct, false, amount, transfer_date FROM kept
),
nodes AS (SELECT DISTINCT acct FROM sides)"""

# ``bounds``: all registrations with their numeric bounds. ``windows``: the cleaned registration windows.
# ``flagged``: the transfers in ``kept`` with their registration flag.
REGISTRATIONS = f"""{TRANSFERS},
bounds AS (
    SELECT from_acct, to_acct,
           CASE WHEN regexp_full_match(start_date, {_NUMBER_PATTERN}) AND abs(try_cast(start_date AS DOUBLE)) < 1e18
                THEN trunc(try_cast(start_date AS DOUBLE))::BIGINT END AS opens,
           CASE WHEN regexp_full_match(end_date, {_NUMBER_PATTERN}) AND abs(try_cast(end_date AS DOUBLE)) < 1e18
                THEN trunc(try_cast(end_date AS DOUBLE))::BIGINT END AS closes
    FROM registrations
),
windows AS (
    SELECT from_acct, to_acct,
           CASE WHEN opens >= 1 THEN opens ELSE -1 END AS start_day,
           CASE WHEN closes IS NULL OR closes > (SELECT max(day_idx) FROM kept)
                THEN greatest(999, (SELECT max(day_idx) FROM kept)) ELSE closes END AS end_day
    FROM bounds WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL
),
flagged AS MATERIALIZED (
    SELECT *, (day_idx IS NOT NULL AND EXISTS (
        SELECT 1 FROM bounds b
        WHERE b.from_acct = kept.from_acct AND b.to_acct = kept.to_acct
          AND kept.day_idx BETWEEN coalesce(opens, 0) AND coalesce(closes, 9999999)))::INT AS is_registered_txn
    FROM kept
)"""

# ``edges``: the undirected edges between accounts with saved features. Requires ``TRANSFERS``.
EDGES = """
edges AS (
    SELECT DISTINCT acct AS src, other AS dst FROM sides
    WHERE acct IN (SELECT acct FROM saved_features) AND other IN (SELECT acct FROM saved_features)
)"""

# ``alerted``: the distinct accounts with an alert.
ALERTED = "alerted AS (SELECT DISTINCT acct FROM alerts WHERE acct IS NOT NULL)"

CLASSIFICATION_METRICS = """
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

# ``transitions``: the directed edges with their weights and transition probabilities. Requires ``TRANSFERS``.
TRANSITIONS = """
transitions AS MATERIALIZED (
    SELECT from_acct AS src, to_acct AS dst, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY from_acct) AS probability
    FROM kept GROUP BY from_acct, to_acct
)"""

# ``ranks``: the PageRank scores at convergence, or after 20 iterations.
# Requires ``WITH RECURSIVE``, ``TRANSFERS`` and ``restart(acct, share)``.
PAGERANK = f"""{TRANSITIONS},
iterates(k, acct, score) AS (
    SELECT 0, acct, share FROM restart
    UNION ALL
    SELECT i.k + 1, i.acct, 0.15::DOUBLE * restart.share + 0.85::DOUBLE * coalesce(inflow.score, 0)
    FROM iterates i JOIN restart ON restart.acct = i.acct
    LEFT JOIN (SELECT dst, sum(score * probability) AS score
               FROM iterates JOIN transitions ON src = acct GROUP BY dst) inflow ON inflow.dst = i.acct
    WHERE i.k < 20
),
moves AS (
    SELECT a.k, sum(abs(b.score - a.score)) AS moved
    FROM iterates a JOIN iterates b ON b.acct = a.acct AND b.k = a.k + 1 GROUP BY a.k
),
ranks AS (SELECT * FROM iterates WHERE k = (SELECT coalesce(min(k), 20) FROM moves WHERE moved < 1e-4))"""

UNIFORM_PAGERANK = f"restart AS MATERIALIZED (SELECT acct, 1 / count(*) OVER () AS share FROM nodes), {PAGERANK}"
