"""DuckDB reference queries for ``riskweave.plans.graph``."""

from riskweave.plans.shared_sql import (
    ALERTED,
    EDGES,
    PAGERANK,
    TRANSFERS,
    TRANSITIONS,
    UNIFORM_PAGERANK,
)

_NODE_INDEX = f"""{TRANSFERS},
appearances AS (
    SELECT from_acct AS acct, 0 AS side, txn_id FROM kept UNION ALL SELECT to_acct, 1, txn_id FROM kept
),
numbered AS (
    SELECT acct, row_number() OVER (ORDER BY min([side, txn_id])) - 1 AS node_id FROM appearances GROUP BY acct
)"""

ACCOUNT_INDEX = f"WITH {_NODE_INDEX} SELECT * FROM numbered"

ENCODED_EDGES = f"""
WITH {_NODE_INDEX}
SELECT txn_id, sender.node_id AS src_id, receiver.node_id AS dst_id
FROM kept JOIN numbered sender ON sender.acct = from_acct JOIN numbered receiver ON receiver.acct = to_acct"""

TRANSITION_EDGES = f"WITH {TRANSFERS}, {TRANSITIONS} SELECT * FROM transitions"

UNDIRECTED_EDGES = f"WITH {TRANSFERS}, {EDGES} SELECT * FROM edges"

ACCOUNT_PAGERANK = f"WITH RECURSIVE {TRANSFERS}, {UNIFORM_PAGERANK} SELECT acct, score AS pagerank, k AS rounds FROM ranks"

ALERT_SEEDED_PAGERANK = f"""
WITH RECURSIVE {TRANSFERS}, {ALERTED},
restart AS MATERIALIZED (
    SELECT acct, seed, CASE WHEN seed THEN 1 / count(*) OVER (PARTITION BY seed) ELSE 0 END AS share
    FROM (SELECT acct, acct IN (SELECT acct FROM alerted) AS seed FROM nodes)
), {PAGERANK}
SELECT acct, seed AS alerted, score AS risk_rank FROM ranks JOIN restart USING (acct)"""
