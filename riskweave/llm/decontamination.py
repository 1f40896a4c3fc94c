"""Detect and drop training documents that overlap with an evaluation benchmark."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_null_safe,
    pack_columns,
    unpack_columns,
)
from riskweave.llm.phrase_index import PhraseIndex
from riskweave.sources.scratch import temporary_folder, write_scratch

WINDOW_WORDS = 13
MIN_OVERLAP_RATIO = Fraction(1, 20)


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_overlap: Fraction = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark (``item_id``, ``text``).

    ``matches`` lists the spans found by ``PhraseIndex.search``, ``items`` lists their sorted item ids, and ``n_hit``
    counts the words covered by any span. A row is ``contaminated`` if ``n_hit`` is positive and
    ``n_hit / n_words`` is at least ``min_overlap``.

    Null or empty text has no words, so such benchmark items match nothing. Long texts are not truncated. Duplicate
    documents and documents with a null id each get a row; duplicate items count once. An item with a null id counts
    toward ``n_hit`` but is omitted from ``items``. Extra columns are ignored. An empty corpus returns an empty
    DataFrame, and an empty benchmark produces no matches.
    """
    matches = F.sort_array(F.collect_set(F.struct("start", "end", "item_id")))
    doc_matches = index.search(benchmark, window, slop).groupBy(*DOCUMENT_KEY)
    doc_matches = doc_matches.agg(
        matches.alias("matches"), F.sort_array(F.collect_set("item_id")).alias("items")
    )
    report = join_null_safe(index.documents(), doc_matches, DOCUMENT_KEY, "left")
    report = report.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("matches", "items")}
    )
    n_hit = F.col("n_hit")
    meets_threshold = (
        n_hit * min_overlap.denominator >= F.col("n_words") * min_overlap.numerator
    )
    return report.withColumn("n_hit", _span_union_length(F.col("matches"))).withColumn(
        "contaminated", (n_hit > 0) & meets_threshold
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_overlap: Fraction = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Drop rows flagged by ``measure_contamination``, preserving all columns. Builds a temporary index per call."""
    with temporary_folder(docs.sparkSession) as temp_dir:
        report = measure_contamination(
            PhraseIndex.build(docs, f"{temp_dir}/index"),
            benchmark,
            window,
            slop,
            min_overlap,
        )
        flagged_df = write_scratch(report.filter("contaminated").select(*DOCUMENT_KEY))
    return unpack_columns(
        join_null_safe(
            pack_columns(docs, *document_key()), flagged_df, DOCUMENT_KEY, "left_anti"
        ),
        {},
    )


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        total = acc.total + max_end - F.greatest(acc.reach, span.start)
        return F.struct(total.alias("total"), max_end.alias("reach"))

    return F.aggregate(
        spans, F.expr("struct(0L AS total, 0L AS reach)"), merge_span
    ).total
