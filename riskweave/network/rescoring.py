"""A persisted score table that is updated incrementally as links are added to the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.network.inference import score
from riskweave.network.model import RiskModel
from riskweave.operators.connectivity import k_hop_neighborhood
from riskweave.operators.graph import symmetrize_edges, restrict_links
from riskweave.operators.scoring import classify
from riskweave.sources.scratch import temporary_tables, write_scratch
from riskweave.sources.store import Store

# Each layer extends the network's receptive field by one hop.
_NUM_LAYERS = 3

_STORED_COLUMNS = ("acct", "probability", "degree")


class ScoreTable:
    """Stores each account's ``probability`` and its ``degree`` at scoring time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Store(spark, path, {"scores": ["acct"]})

    def read(self) -> DataFrame:
        """Return the current scores."""
        return self._store.read("scores")

    def score_all(
        self, nodes: DataFrame, links: DataFrame, model: RiskModel
    ) -> DataFrame:
        """Recompute, overwrite and return all scores. Required after the features or the model change."""
        with self._store.replace() as commit:
            return commit.write(
                "scores", score(nodes, links, model).select(*_STORED_COLUMNS)
            )

    def follow_new_links(
        self, nodes: DataFrame, links: DataFrame, model: RiskModel
    ) -> DataFrame:
        """Upsert the scores that new links may have changed, and return their old and new values.

        ``links`` holds both existing and new links. An account gained a neighbour exactly when its degree
        grew, and the last two layers propagate that change two more hops. The affected accounts in turn depend
        on nodes within three further hops. This subgraph is found using ids alone, and only it is scored.
        """
        old_scores = self.read().toDF("acct", "old_probability", "old_degree")
        with temporary_tables(nodes.sparkSession) as write_temp:
            links = write_temp(restrict_links(links, nodes))
            edges = symmetrize_edges(links)
            degrees = nodes.select("acct").join(
                edges.groupBy(F.col("src").alias("acct")).count(), "acct", "left"
            )
            changed_nodes = degrees.join(old_scores, "acct", "left").filter(
                "coalesce(count, 0) IS DISTINCT FROM old_degree"
            )
            subgraph_nodes = write_temp(
                nodes.join(
                    k_hop_neighborhood(
                        edges, changed_nodes, 2 * _NUM_LAYERS - 1, write_temp
                    ),
                    "acct",
                )
            )
            new_scores = score(
                subgraph_nodes, restrict_links(links, subgraph_nodes), model
            ).filter(F.col("hops") < _NUM_LAYERS)
            changes = write_scratch(new_scores.join(old_scores, "acct", "left"))
        with self._store.update() as commit:
            commit.write("scores", changes.select(*_STORED_COLUMNS))
        return changes.select(
            "acct",
            "old_probability",
            changes.probability.alias("new_probability"),
            (classify("old_probability") != classify()).alias("label_changed"),
        )
