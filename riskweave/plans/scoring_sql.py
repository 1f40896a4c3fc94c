"""DuckDB SQL equivalents of the ``riskweave.plans.scoring`` queries that need no matrix algebra."""

from riskweave.plans.shared_sql import EDGES, TRANSFERS

NEIGHBOR_MEAN = f"""
WITH {TRANSFERS}, {EDGES},
means AS (
    SELECT src, pos, count(*) AS n, avg(x) AS x
    FROM (SELECT src, unnest(features)::DOUBLE AS x, generate_subscripts(features, 1) AS pos
          FROM edges JOIN saved_features ON acct = dst)
    GROUP BY src, pos
)
SELECT acct, coalesce(n, 0) AS degree, coalesce(xs, [0::DOUBLE FOR x IN features]) AS mean_features
FROM saved_features
LEFT JOIN (SELECT src AS acct, max(n) AS n, list(x ORDER BY pos) AS xs FROM means GROUP BY src) USING (acct)"""
