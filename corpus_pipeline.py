"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. See the operators'
docstrings for how nulls, duplicate rows and other edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.decontamination import drop_contaminated
from riskweave.llm.mixing import (
    round_robin_schedules,
    expand_in_training_order,
    plan_mix,
    word_count,
)
from riskweave.llm.near_dedup import drop_near_duplicates
from riskweave.llm.queries import (
    MIX_SCHEDULES,
    MIX_VOLUME,
    N_SHARDS,
    TOXIC_FROM,
    train_toxicity_model,
)
from riskweave.llm.sharding import RecordOrder, SlotMapStore, assign_shards
from riskweave.llm.toxicity import drop_toxic
from riskweave.sources.scratch import new_scratch_path, temporary_tables, write_scratch
from riskweave.sources.tables import Tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXIC_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity threshold 0.8), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the curriculum, in training order."""
    packed_df = docs.select("doc_id", "source", F.struct("*").alias("original"))
    plan = plan_mix(
        packed_df,
        round_robin_schedules(MIX_SCHEDULES),
        MIX_VOLUME,
        size=word_count("original.text"),
    )
    return expand_in_training_order(plan).select("original.*")


def assign_corpus_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign each row a shard and a position within it, preserving the order in which the mix was written."""
    slot_map_store = SlotMapStore(spark, new_scratch_path(spark, "slot-maps"))
    return assign_shards(
        docs, slot_map_store, N_SHARDS, order=RecordOrder.as_stored(docs)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_corpus_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = Tables(spark, sf_dir).read("documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_scratch(final_stage(spark, docs, sf_dir))
