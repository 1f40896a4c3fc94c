"""DuckDB SQL equivalents of the training input queries in ``riskweave.plans.training``."""

from riskweave.plans.shared_sql import ALERTED, EDGES, TRANSFERS

# ``assigned``: the accounts in ``population`` with their label and split.
_SPLIT_ASSIGNMENTS = f"""{ALERTED},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || acct), acct) AS place,
           count(*) OVER (PARTITION BY label) AS n
    FROM (SELECT acct, (acct IN (SELECT acct FROM alerted))::INT AS label FROM population)
),
assigned AS (
    SELECT acct, label,
           CASE WHEN place <= 7 * n // 10 THEN 'train'
                WHEN place <= 7 * n // 10 + (n - 7 * n // 10) // 2 THEN 'validation' ELSE 'test' END AS split
    FROM placed
)"""

STRATIFIED_SPLIT = f"WITH {TRANSFERS}, population AS (SELECT acct FROM nodes), {_SPLIT_ASSIGNMENTS} SELECT * FROM assigned"

CLASS_WEIGHTS = f"""
WITH population AS (SELECT acct FROM saved_features), {_SPLIT_ASSIGNMENTS},
sizes AS (
    SELECT count(*) FILTER (label = 0) AS negatives, count(*) FILTER (label = 1) AS positives
    FROM assigned WHERE split = 'train'
)
SELECT 0 AS label, negatives AS train_accounts, 1::DOUBLE AS weight FROM sizes
UNION ALL SELECT 1, positives, sqrt(negatives / positives) FROM sizes"""

TRAINING_GRAPH = f"""
WITH {TRANSFERS}, {EDGES}, population AS (SELECT acct FROM saved_features), {_SPLIT_ASSIGNMENTS}
SELECT acct, label, split, count(dst) AS degree FROM assigned LEFT JOIN edges ON src = acct GROUP BY ALL"""
