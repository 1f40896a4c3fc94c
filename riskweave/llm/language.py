"""Language identification using whole words, with backoff to shorter character n-grams for unseen words.

This is the backoff scheme of Jauhiainen, Lindén and Jauhiainen (2016). A feature's cost is the negative log of
its relative frequency in a language, and each text is assigned the language with the lowest total word cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    parent_indices,
    batch_slices,
    concat_ranges,
    gather_substrings,
    segment_sums,
)
from riskweave.llm.frames import with_text_kernel_columns
from riskweave.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, text_chunks
from riskweave.session import get_shuffle_partitions
from riskweave.sources.scratch import temporary_tables, write_scratch

UNDETERMINED = "und"

# The ``gram_size`` value that denotes whole-word features.
WHOLE_WORD = 0

# The cost of a feature seen only in other languages, equivalent to a frequency of one in ten million.
_UNSEEN_COST = 7.0

_COSTS_PER_BATCH = 2**21
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


def fit_language_table(
    labelled_df: DataFrame,
    texts_per_language: int = 3000,
    max_features: int = 30_000,
    longest_gram: int = 5,
) -> DataFrame:
    """Fit a model table of ``gram_size``, ``feature``, ``lang`` and ``cost`` from ``text`` and ``lang``.

    Model size is bounded regardless of corpus size. A language with more than ``texts_per_language`` distinct
    texts is downsampled to about that many by text hash. Each language keeps its ``max_features`` most frequent
    words, and as many n-grams of each size; if a tie spans the cutoff, all tied features are dropped.

    Rows with a null text or language are ignored, and duplicate texts count once.
    """
    spark = labelled_df.sparkSession
    labelled_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
    text_counts = labelled_df.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("n_texts")
    )
    is_sampled = F.pmod(F.xxhash64("text"), F.col("n_texts")) < texts_per_language
    sample_df = (
        labelled_df.join(F.broadcast(text_counts), "lang")
        .filter(is_sampled)
        .select("lang", "text")
        .distinct()
    )
    sample_df = sample_df.repartition(get_shuffle_partitions(spark)).withColumn(
        "text", F.make_valid_utf8("text")
    )

    with temporary_tables(spark) as materialize:
        word_counts = sample_df.mapInArrow(
            _count_words, "lang string, feature string, n long"
        )
        word_counts = (
            word_counts.groupBy("lang", "feature")
            .agg(F.sum("n").alias("n"))
            .repartition(get_shuffle_partitions(spark))
        )
        partial_counts = word_counts.mapInArrow(
            lambda batches: _count_features(batches, longest_gram),
            "lang string, feature string, n long, gram_size int",
        )
        feature_counts = materialize(
            partial_counts.groupBy("gram_size", "lang", "feature").agg(
                F.sum("n").alias("n")
            )
        )

        # Rank features using a small histogram of their counts to avoid sorting the features themselves.
        group_window = Window.partitionBy("gram_size", "lang")
        histogram = feature_counts.groupBy("gram_size", "lang", "n").count()
        histogram = histogram.withColumns(
            {
                "rank": F.sum("count").over(group_window.orderBy(F.desc("n"))),
                "cost": F.log10(
                    F.sum(F.col("n") * F.col("count")).over(group_window) / F.col("n")
                ),
            }
        ).filter(F.col("rank") <= max_features)
        model_df = feature_counts.join(
            F.broadcast(histogram), ["gram_size", "lang", "n"]
        )
        return write_scratch(model_df.select("gram_size", "feature", "lang", "cost"))


def identify_languages(docs: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1) using a model table from ``fit_language_table``.

    Scoring needs no shuffle and depends only on the text. A text that is null or has no letters gets ``und`` and 0,
    as do all texts if the model is empty. Long texts are not truncated. Ties resolve to the first language in code
    point order. Duplicate rows are preserved. Other columns pass through unless an output column has the same name.
    Empty input returns an empty DataFrame.
    """
    return with_text_kernel_columns(
        docs, LanguageModel.from_table(model_df.toArrow()).predict, _PREDICTION_SCHEMA
    )


@dataclass(frozen=True)
class LanguageModel:
    """The feature vocabulary and per-language cost matrix for each gram size, in backoff order."""

    languages: tuple[str, ...]
    levels: dict[int, tuple[pa.Array, np.ndarray]]

    @classmethod
    def from_table(cls, table: pa.Table) -> LanguageModel:
        languages = sorted(table["lang"].unique().to_pylist())
        levels = {}
        for gram_size in sorted(
            table["gram_size"].unique().to_pylist(),
            key=lambda size: (size != WHOLE_WORD, -size),
        ):
            rows = table.filter(pc.equal(table["gram_size"], gram_size))
            features = (
                rows["feature"]
                .cast(pa.large_binary())
                .combine_chunks()
                .dictionary_encode()
            )
            costs = np.full((len(features.dictionary), len(languages)), _UNSEEN_COST)
            lang_indices = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
            costs[features.indices.to_numpy(), lang_indices] = np.minimum(
                rows["cost"].to_numpy(), _UNSEEN_COST
            )
            levels[gram_size] = features.dictionary, costs
        return cls(tuple(languages), levels)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the lowest-cost language for each text and its normalized likelihood."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = _tokenize_words(texts)
        costs = _sum_costs_by_group(
            self._word_costs(words.vocabulary),
            words.codes,
            parent_indices(words.counts),
            len(texts),
        )
        # Words in a text are not independent, so divide the log odds by the square root of the word count.
        odds = 10.0 ** (
            (costs.min(1, keepdims=True) - costs)
            / np.sqrt(np.maximum(words.counts, 1))[:, None]
        )
        lang_indices = np.where(words.counts > 0, costs.argmin(1), len(self.languages))
        return pa.array([*self.languages, UNDETERMINED]).take(lang_indices), (
            words.counts > 0
        ) / odds.sum(1)

    def _word_costs(self, words: pa.Array) -> np.ndarray:
        """Return each word's mean cost over its known features, at the first backoff level with a match."""
        costs = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for gram_size, (vocabulary, feature_costs) in self.levels.items():
            features, counts = _extract_features(words.take(unscored), gram_size)
            indices = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
            n_known = segment_sums(indices >= 0, lengths_to_offsets(counts))
            totals = _sum_costs_by_group(
                feature_costs,
                indices[indices >= 0],
                parent_indices(n_known),
                len(unscored),
            )
            costs[unscored] = totals / np.maximum(n_known, 1)[:, None]
            unscored = unscored[n_known == 0]
            if len(unscored) == 0:
                break
        return costs


def _sum_costs_by_group(
    costs: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum ``costs[row_indices]`` by group in bounded batches. ``group_ids`` must be sorted in ascending order."""
    totals = np.zeros((n_groups, costs.shape[1]))
    batch_size = max(1, _COSTS_PER_BATCH // costs.shape[1])
    for start in range(0, len(row_indices), batch_size):
        batch_groups = group_ids[start : start + batch_size]
        offsets = np.searchsorted(
            batch_groups, np.arange(batch_groups[0], batch_groups[-1] + 2)
        )
        totals[batch_groups[0] : batch_groups[-1] + 1] += segment_sums(
            costs.take(row_indices[start : start + batch_size], axis=0), offsets
        )
    return totals


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of Unicode letters and marks. The regexes run only on distinct tokens."""
    tokens = TokenizedTexts.split(texts, NOT_ALPHANUMERIC + "0-9")
    parts = pc.split_pattern_regex(
        pc.utf8_lower(tokens.vocabulary.cast(pa.large_string())), r"[^\pL\pM]+"
    )
    has_letter = pc.match_substring_regex(parts.flatten(), r"\pL").to_numpy(
        zero_copy_only=False
    )
    words_per_token = segment_sums(
        has_letter, lengths_to_offsets(parts.value_lengths().to_numpy())
    )
    counts = words_per_token[tokens.codes]
    codes = concat_ranges(lengths_to_offsets(words_per_token)[tokens.codes], counts)
    return TokenizedTexts(
        parts.flatten().filter(has_letter),
        codes,
        lengths_to_offsets(counts)[tokens.bounds],
    )


def _extract_features(words: pa.Array, gram_size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of each space-padded word (the word itself for ``WHOLE_WORD``) and the count per word."""
    if gram_size == WHOLE_WORD:
        return words.cast(pa.large_binary()), np.ones(len(words), np.int64)
    data, word_offsets = byte_view(words)
    data = np.insert(data, np.repeat(word_offsets, 2)[1:-1], ord(" "))
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    word_offsets = np.searchsorted(
        char_offsets, word_offsets + 2 * np.arange(len(word_offsets))
    )
    counts = np.maximum(np.diff(word_offsets) - gram_size + 1, 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    return (
        gather_substrings(
            data,
            char_offsets[starts],
            char_offsets[starts + gram_size] - char_offsets[starts],
        ),
        counts,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            words = _tokenize_words(batch["text"][chunk])
            languages = batch["lang"][chunk].take(parent_indices(words.counts))
            yield from _sum_feature_counts(
                languages,
                words.vocabulary.take(words.codes),
                np.ones(len(words.codes), np.int64),
            )


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in batch_slices(
            pc.binary_length(batch["feature"]).to_numpy(), _COSTS_PER_BATCH
        ):
            words = batch[batch_slice]
            for gram_size in range(WHOLE_WORD, longest_gram + 1):
                features, counts = _extract_features(words["feature"], gram_size)
                word_indices = parent_indices(counts)
                for totals in _sum_feature_counts(
                    words["lang"].take(word_indices),
                    features,
                    words["n"].take(word_indices),
                ):
                    yield totals.append_column(
                        "gram_size",
                        pa.array(np.full(totals.num_rows, gram_size, np.int32)),
                    )


def _sum_feature_counts(
    languages: pa.Array, features: pa.Array, counts: pa.Array | np.ndarray
) -> list[pa.RecordBatch]:
    table = pa.table(
        {"lang": languages, "feature": features.cast(pa.string()), "n": counts}
    )
    totals = table.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return (
        totals.select(["lang", "feature", "n_sum"])
        .rename_columns(table.column_names)
        .to_batches()
    )
