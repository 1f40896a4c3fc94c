"""End-to-end tests for the built-in corpus jobs and the pipeline on dataset directories."""

import zlib
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from riskweave.llm import queries, queries_sql
from riskweave.sources.scratch import write_scratch
from riskweave.sources.tables import Tables
from tests.llm.corpora import generate_text, table
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support.compare import assert_matches_sql, list_queries_with_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, score string, size string, original string, row string"


@pytest.mark.parametrize("name", list_queries_with_sql(queries, queries_sql))
def test_job_matches_reference_sql(spark, given, name):
    assert_matches_sql(spark, given("sf0.01"), queries, queries_sql, name)


def test_substring_digests(spark, given):
    data = given("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in data.rows("documents")]
    actual = queries.deduplicated_substrings(spark, data.folder).collect()
    assert {row.doc_id: (row.n_spans, row.kept_sha256) for row in actual} == {
        doc_id: (len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, spans, kept_bytes in reference_substring_dedup(rows, 50)
    }


def test_shard_manifest(spark, given):
    data = given("sf0.01")
    texts = {row["doc_id"]: row["text"].encode() for row in data.rows("documents")}
    manifest = queries.shard_manifest(spark, data.folder).collect()
    shard_sizes = Counter()
    assert {row.doc_id: row.text_crc32 for row in manifest} == {
        doc_id: zlib.crc32(text) for doc_id, text in texts.items()
    }
    for row in manifest:
        shard_sizes[row.shard] += len(texts[row.doc_id]) + 8
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


def test_source_mix_meets_targets(spark, given):
    mix_rows = queries.source_mix(spark, given("sf0.01").folder).collect()
    sampled_sizes = Counter()
    targets = {row.source: row.target for row in mix_rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in mix_rows)
    )
    for row in mix_rows:
        sampled_sizes[row.source] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in mix_rows if row.source == source) / 2
        )


def test_held_out_toxicity(spark, given):
    data = given("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in data.rows("labels")}
    predictions = (
        queries.toxicity_scores(spark, data.folder).filter("held_out").collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    )
    assert confusion[1, 1] > 0.93 * max(
        confusion[1, 1] + confusion[1, 0], confusion[1, 1] + confusion[0, 1]
    )


def test_held_out_languages(spark, given):
    data = given("sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in data.rows("documents")}
    predictions = (
        queries.document_languages(spark, data.folder)
        .filter("held_out AND lang_pred != 'und'")
        .collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in predictions)
        > 0.97 * len(predictions)
        > 200
    )


def run_pipeline(spark, data_dir, docs, labels, benchmark_items):
    table(
        spark, DOCUMENTS_SCHEMA, [(*row, *["own"] * 4) for row in docs]
    ).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The insult and the benchmark question are synthetic test data.
    clean = [(i, generate_text(i, 80), "only") for i in range(100)]
    toxic = [(i, f"{generate_text(i, 9)} nitwit", "only") for i in range(100, 130)]
    question = generate_text("question", 20)
    duplicates = [
        (200, clean[0][1], "only"),
        (201, f"{clean[1][1]} more", "only"),
        clean[2],
    ]
    edge_cases = [
        (202, f"{generate_text(202, 30)} {question}", "only"),
        (203, None, None),
        (204, "", None),
        (None, "no id", "only"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(125)]
    rows = run_pipeline(
        spark,
        tmp_path,
        clean + toxic + duplicates + edge_cases,
        labels,
        [(1, question)],
    )

    doc_counts = Counter(row.doc_id for row in rows)
    assert set(doc_counts) == {*range(100), None} and set(doc_counts.values()) == {1, 2}
    assert sum(len(row.text.split()) for row in rows) == pytest.approx(
        1.5 * 8002, abs=40
    )
    assert all(
        row.score == row.size == row.original == row.row == "own" for row in rows
    )
    assert len({(row.shard, row.shard_row) for row in rows}) == len(rows)


def test_shards_preserve_mix_order(spark, given):
    data_dir = given("sf0.01").folder
    mix_df = corpus_pipeline.mix_sources(
        spark, Tables(spark, data_dir).read("documents"), data_dir
    )
    ordered_ids = [row.doc_id for row in mix_df.collect()]
    sharded_rows = (
        corpus_pipeline.assign_corpus_shards(spark, write_scratch(mix_df), data_dir)
        .orderBy("shard", "shard_row")
        .collect()
    )
    shard_by_doc = {row.doc_id: row.shard for row in sharded_rows}
    assert [row.doc_id for row in sharded_rows] == sorted(
        ordered_ids, key=shard_by_doc.get
    )


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], [], []) == []
