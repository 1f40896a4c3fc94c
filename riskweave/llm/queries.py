"""Predefined corpus jobs. Each takes a Spark session and a folder of Parquet tables, and returns per-row results.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import top_k
from riskweave.llm.chat import audit_windows, format_conversations
from riskweave.llm.chat_template import load_tokenizer
from riskweave.llm.decontamination import measure_contamination
from riskweave.llm.frames import repartition_if_small
from riskweave.llm.language import fit_language_table, identify_languages
from riskweave.llm.line_dedup import remove_repeated_chunks
from riskweave.llm.minhash import MinHashSettings
from riskweave.llm.mixing import (
    round_robin_schedules,
    expand_in_training_order,
    plan_mix,
    word_count,
)
from riskweave.llm.near_dedup import find_near_duplicate_groups
from riskweave.llm.phrase_index import PhraseIndex
from riskweave.llm.sharding import SlotMapStore, assign_shards, record_size
from riskweave.llm.substring_dedup import remove_repeated_substrings
from riskweave.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from riskweave.sources.scratch import new_scratch_path, write_scratch
from riskweave.sources.tables import Tables

N_SHARDS = 24
TOXIC_FROM = 0.3

# Source weights at the start and end of training (means 3, 1 and 2), and the mix size relative to the corpus.
MIX_SCHEDULES = ((4, 2), (1, 1), (1, 3))
MIX_VOLUME = 1.5


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(_read_documents(spark, folder, "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours of every hundredth embedding by quantized inner product, excluding itself."""
    vectors = write_scratch(top_k.quantize(Tables(spark, folder).read("embeddings")))
    return top_k.search(vectors, vectors.filter("vec_id % 100 = 0"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    index = PhraseIndex.build(
        _read_documents(spark, folder, "text"), new_scratch_path(spark, "phrase-index")
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return measure_contamination(index, Tables(spark, folder).read("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, row index in that shard (``slot``) and checksum. Shards are balanced by bytes."""
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0))
    records = _read_documents(
        spark, folder, record_size().alias("size"), checksum.alias("text_crc32")
    )
    map_store = SlotMapStore(spark, new_scratch_path(spark, "slot-maps"))
    shard_key = F.coalesce("doc_id", "text_crc32")
    return assign_shards(
        write_scratch(records), map_store, N_SHARDS, F.col("size"), shard_key
    ).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("shard_row").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def chat_audit(conversations: DataFrame) -> DataFrame:
    """Format conversations into training windows and return digests of their decoded content."""
    tokenizer = load_tokenizer()
    return audit_windows(format_conversations(conversations, tokenizer), tokenizer)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout split."""
    return fit_toxicity(
        _read_documents(spark, folder, "text"),
        Tables(spark, folder).read("labels").filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = _read_documents(spark, folder, "text")
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return score_toxicity(docs, train_toxicity_model(spark, folder)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "margin",
        "n_toxic_sentences",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document and its first position in the curriculum."""
    sizes = (
        repartition_if_small(_read_documents(spark, folder, "source", "text"))
        .withColumn("size", word_count())
        .drop("text")
    )
    plan = write_scratch(
        plan_mix(
            write_scratch(sizes),
            round_robin_schedules(MIX_SCHEDULES),
            MIX_VOLUME,
            size=F.col("size"),
        )
    )
    doc_usage = write_scratch(expand_in_training_order(plan)).groupBy("doc_id")
    doc_usage = doc_usage.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    report = plan.join(doc_usage, "doc_id", "left").fillna({"taken": 0})
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    settings = MinHashSettings(shingle_words=3, threshold=Fraction(85, 100))
    return find_near_duplicate_groups(
        _read_documents(spark, folder, "text"), settings
    ).drop("text_hash")


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; return removal counts and a digest of the rest."""
    return remove_repeated_substrings(_read_documents(spark, folder, "text")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout split."""
    language_table = fit_language_table(
        _read_documents(spark, folder, "text", "lang").filter(~held_out())
    )
    predictions = identify_languages(
        _read_documents(spark, folder, "text"), language_table
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def _read_documents(
    spark: SparkSession, folder: str, *columns: Column | str
) -> DataFrame:
    return Tables(spark, folder).read("documents").select("doc_id", *columns)
