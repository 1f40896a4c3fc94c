"""Screen incoming transfers against reference tables that are fixed when the job is created.

The reference tables are materialized once and joined per micro-batch, which allows salting skewed account keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.graph import join_endpoints
from riskweave.operators.key_filter import KeyBloomFilter
from riskweave.operators.registrations import (
    merge_validity_windows,
    get_registered_pairs,
    find_unregistered_transfers,
)
from riskweave.operators.scoring import THRESHOLD
from riskweave.operators.skew import skew_join
from riskweave.operators.transfers import PAIR_KEY, Period
from riskweave.sources.scratch import cached, materialize, write_scratch
from riskweave.sources.store import Commit
from riskweave.streaming.job import StreamJob


class UnregisteredTransfers(StreamJob):
    """Finds transfers to payees the sender had not registered on the transfer date. ``period`` defines day 1."""

    def __init__(
        self, spark: SparkSession, folder: str, registrations: DataFrame, period: Period
    ) -> None:
        super().__init__(spark, folder)
        self._period = period.open_ended()
        self._pairs = materialize(get_registered_pairs(registrations))
        self._spans = materialize(merge_validity_windows(registrations, self._period))

    def write(self, batch: DataFrame, commit: Commit) -> None:
        unregistered_df = find_unregistered_transfers(
            batch, self._pairs, self._spans, self._period
        )
        commit.write("result", unregistered_df.select("txn_id", *PAIR_KEY, "reason"))


def build_watchlist(
    alerts: DataFrame, scores: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per watchlisted ``acct`` with its ``status``; ``alerted`` takes precedence over ``suspected``."""
    suspected = scores.filter(F.col("probability") > threshold).selectExpr(
        "acct", "false AS alerted"
    )
    entries = suspected.union(alerts.selectExpr("acct", "true").dropna())
    return entries.groupBy("acct").agg(
        F.expr("if(bool_or(alerted), 'alerted', 'suspected') AS status")
    )


class WatchlistTransfers(StreamJob):
    """Finds transfers whose sender or payee is on a watchlist from ``build_watchlist``.

    A watchlist within the broadcast threshold needs no shuffle. With a larger one, a transfer is shuffled
    once for each endpoint that passes the Bloom filter.
    """

    def __init__(self, spark: SparkSession, folder: str, watchlist: DataFrame) -> None:
        super().__init__(spark, folder)
        self._watchlist = write_scratch(watchlist)
        self._watched = KeyBloomFilter.of(self._watchlist)

    def plan(self, transfers: DataFrame) -> DataFrame:
        return transfers.select("txn_id", *PAIR_KEY)

    def write(self, batch: DataFrame, commit: Commit) -> None:
        status_cols = ["from_status", "to_status"]
        both_may_match = F.expr("maybe_from_acct AND maybe_to_acct")
        with cached(
            self._watched.marked(batch, *PAIR_KEY).filter(
                "maybe_from_acct OR maybe_to_acct"
            )
        ) as candidates:
            joined_df = self._at_one_end(candidates.filter(~both_may_match)).union(
                self._at_both_ends(candidates.filter(both_may_match))
            )
            commit.write(
                "result",
                joined_df.dropna("all", subset=status_cols).fillna(
                    "clear", status_cols
                ),
            )

    def _at_one_end(self, candidates: DataFrame) -> DataFrame:
        keyed_df = candidates.withColumnRenamed("maybe_from_acct", "sent").selectExpr(
            "txn_id",
            "sent",
            "if(sent, from_acct, to_acct) AS acct",
            "if(sent, to_acct, from_acct) AS other",
        )
        return skew_join(
            keyed_df, self._watchlist.toDF("acct", "status"), ["acct"]
        ).selectExpr(
            "txn_id",
            "if(sent, acct, other) AS from_acct",
            "if(sent, other, acct) AS to_acct",
            "if(sent, status, NULL) AS from_status",
            "if(sent, NULL, status) AS to_status",
        )

    def _at_both_ends(self, candidates: DataFrame) -> DataFrame:
        lookup_dfs = (
            self._watchlist.toDF(f"{prefix}_acct", f"{prefix}_status")
            for prefix in ("from", "to")
        )
        return join_endpoints(
            candidates.select("txn_id", *PAIR_KEY), *lookup_dfs, "left"
        )
