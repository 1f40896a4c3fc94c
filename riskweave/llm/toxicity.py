"""Score text toxicity with a string-kernel support vector machine (SVM) trained on sentences.

Training uses multiple-instance learning: a sentence's toxicity is the maximum over its words (Andrews, Tsochantaridis
and Hofmann, 2002). Every word of a clean sentence is a negative example, and one word of each toxic sentence (its
keyword, or "witness" in the literature) is a positive example. Spark selects the keywords and the hard negatives,
clean words that the SVM still misclassifies; only this small set is collected to the driver.

Obfuscation is handled in three ways: punctuation within a word is ignored, spaced-out letters are joined, and the
kernel (see ``string_kernel``) tolerates inserted letters and digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    segment_sums,
    to_list_array,
)
from riskweave.llm.frames import apply_text_kernel, with_text_kernel_columns
from riskweave.llm.string_kernel import (
    MAX_WORD_LENGTH,
    KernelMachine,
    SubsequenceKernel,
)
from riskweave.llm.words import WHITE_SPACE, TokenizedTexts, text_chunks
from riskweave.session import get_shuffle_partitions, create_small_dataframe
from riskweave.sources.scratch import cached

# Runs of at least this many single letters are also joined into one word.
_MIN_SPELLED_OUT_LETTERS = 4

# Character n-gram lengths used to select toxic keywords, and the number of candidates per training example.
_FRAGMENT_LENGTHS = (5, 7)
_CANDIDATES_PER_EXAMPLE = 20

_EVIDENCE_SCHEMA = pa.schema(
    {"margin": pa.float64(), "n_sentences": pa.int64(), "n_toxic_sentences": pa.int64()}
)
_SCORE_SCHEMA = pa.schema([("score", pa.float64()), *_EVIDENCE_SCHEMA])


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. The first four cap training cost and model size regardless of corpus size.

    At most ``max_labels`` labelled rows are sampled by id hash. The SVM is fitted ``passes`` times on up to
    ``max_examples`` toxic keywords, adding up to that many clean words per pass. At most ``landmarks`` of those
    words serve as kernel landmarks.
    """

    max_labels: int = 20_000
    max_examples: int = 1500
    passes: int = 3
    landmarks: int = 768
    cost: float = 4.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """SVM that scores sentences, and the logistic coefficients (``link``) that calibrate a probability per text."""

    machine: KernelMachine
    link: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        evidence = _compute_evidence(self.machine, texts)
        return (
            _sigmoid(_calibration_features(*evidence) @ self.link) * (evidence[1] > 0),
            *evidence,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame for storage."""
        svm = self.machine
        arrays = {
            "subsequences": svm.subsequences,
            "weights": svm.weights,
            "link": self.link,
        }
        schema = "subsequences array<long>, weights array<double>, link array<double>, bias double, "
        schema += "kernel struct<length int, decay double, max_skips int>"
        return create_small_dataframe(
            spark, [{**arrays, "bias": svm.bias, "kernel": asdict(svm.kernel)}], schema
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> ToxicityModel:
        row = table.first()
        kernel = SubsequenceKernel(**row.kernel.asDict())
        subsequences = np.array(row.subsequences, np.int64)
        return cls(
            KernelMachine(kernel, subsequences, np.array(row.weights), row.bias),
            np.array(row.link),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the texts (sentences or full documents) that have a row in ``labels`` (``doc_id``, ``toxic``).

    Sentences inherit their text's label. Sentences of a toxic text count as toxic only if they contain a keyword,
    since most of a toxic document is harmless. Rows with a null id, label or text are dropped. An id with conflicting
    labels is treated as toxic, and sentences are deduplicated. If no keywords are found, as with a single class or
    no labels, the model scores every text at roughly the toxic base rate.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        settings.max_labels
    )
    sample = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = sample.select(F.make_valid_utf8("text").alias("text"), "toxic").distinct()
    with cached(
        sample.repartition(get_shuffle_partitions(docs.sparkSession))
    ) as sample:
        sentences = sample.mapInArrow(
            _extract_sentence_batches, "sentence string, toxic boolean"
        ).distinct()
        svm = _fit_kernel_machine(sentences, settings)
        evidence = apply_text_kernel(
            lambda texts: _compute_evidence(svm, texts), _EVIDENCE_SCHEMA, F.col("text")
        )
        calibration = sample.select(evidence.alias("found"), "toxic").select(
            "found.*", "toxic"
        )
        calibration = (
            calibration.withColumn("margin", F.round("margin", 2))
            .groupBy(calibration.columns)
            .count()
            .toArrow()
        )
    return ToxicityModel(
        svm,
        _fit_platt_scaling(
            calibration.sort_by(
                [(name, "ascending") for name in calibration.column_names]
            )
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` in [0, 1], the maximum sentence ``margin``, ``n_sentences`` and ``n_toxic_sentences``.

    Scores depend only on the text and require no shuffle. Null texts and texts without words score 0. Every sentence
    of a long text is scored. Duplicate rows are preserved and get equal scores. Extra columns pass through unless an
    output column has the same name. Empty input returns an empty DataFrame.
    """
    return with_text_kernel_columns(docs, model.score, _SCORE_SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the input rows, unchanged, that ``score_toxicity`` scores below ``threshold``."""
    scored = score_toxicity(docs.select(F.struct("*").alias("original"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("original.*")


def _fit_kernel_machine(
    sentences: DataFrame, settings: ToxicitySettings
) -> KernelMachine:
    """Fit the SVM with hard negative mining, starting from the most frequent clean words."""
    words = F.explode(F.array_distinct(F.split("sentence", " "))).alias("word")
    occurrences = sentences.select(
        F.xxhash64("sentence").alias("sentence"), "toxic", words
    )
    occurrences = occurrences.filter(F.length("word").between(1, MAX_WORD_LENGTH))
    counts = [
        F.count_if("toxic").alias("n_toxic"),
        F.count_if(~F.col("toxic")).alias("n_clean"),
    ]
    with cached(sentences), cached(
        occurrences.groupBy("word").agg(*counts)
    ) as vocabulary:
        svm = KernelMachine(settings.kernel, np.empty(0, np.int64), np.empty(0), -1.0)
        positives = _select_toxic_keywords(
            occurrences, vocabulary, settings.max_examples
        )
        landmarks, negatives = list(positives)[: (settings.landmarks + 1) // 2], {}
        landmarks_per_pass, priority = (settings.landmarks - len(landmarks)) // max(
            1, settings.passes - 1
        ), F.col("n_clean")
        for pass_index in range(settings.passes if positives else 0):
            ranked = vocabulary.filter("n_clean > 0").select(
                "word", "n_clean", priority.alias("urgency")
            )
            rows = ranked.orderBy(F.desc("urgency"), "word").take(settings.max_examples)
            if pass_index > 0:
                landmarks += [row.word for row in rows if row.word not in landmarks][
                    :landmarks_per_pass
                ]
            negatives.update((row.word, row.n_clean) for row in rows)
            labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
            costs = settings.cost * np.array([*positives.values(), *negatives.values()])
            svm = KernelMachine.fit(
                settings.kernel, [*positives, *negatives], labels, costs, landmarks
            )
            priority = _margin_column(svm)
    return svm


def _margin_column(svm: KernelMachine) -> Column:
    schema = pa.schema({"margin": pa.float64()})
    return apply_text_kernel(
        lambda words: [svm.margins(words).round(9)], schema, F.col("word")
    )["margin"]


def _select_toxic_keywords(
    occurrences: DataFrame, vocabulary: DataFrame, limit: int
) -> dict[str, int]:
    """Return the words that are most often the top candidate in a sentence of a toxic text, with their counts.

    A candidate contains a character n-gram that occurs mostly in toxic texts, significantly so after correcting
    for multiple comparisons across the vocabulary. N-grams pool evidence across rare forms of the same stem.
    """
    n_words, total_toxic, total_clean = vocabulary.agg(
        F.count("*"), F.sum("n_toxic"), F.sum("n_clean")
    ).first()
    if not total_toxic or not total_clean:
        return {}
    base_rate = total_toxic / (total_toxic + total_clean)
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    rate = n_toxic / (n_toxic + n_clean)
    mostly_toxic = rate > (1 + base_rate) / 2
    log_likelihood_ratio = n_toxic * F.log(rate / base_rate) + F.coalesce(
        n_clean * F.log((1 - rate) / (1 - base_rate)), F.lit(0.0)
    )

    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    ngrams = [
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{length}}}))"))
        for length in _FRAGMENT_LENGTHS
    ]
    word_ngrams = vocabulary.withColumn(
        "fragment", F.explode_outer(F.array_distinct(F.concat(*ngrams)))
    )
    toxic_ngrams = (
        word_ngrams.dropna()
        .groupBy("fragment")
        .agg(F.sum(n_toxic).alias("n_toxic"), F.sum(n_clean).alias("n_clean"))
    )
    toxic_ngrams = toxic_ngrams.filter(mostly_toxic).select(
        "fragment", log_likelihood_ratio.alias("surprise")
    )
    max_candidates = limit * _CANDIDATES_PER_EXAMPLE
    toxic_ngrams = (
        toxic_ngrams.filter(F.col("surprise") > math.log(n_words))
        .orderBy(F.desc("surprise"), "fragment")
        .limit(max_candidates)
    )
    candidates = word_ngrams.filter(mostly_toxic).join(
        F.broadcast(toxic_ngrams), "fragment"
    )
    candidates = candidates.groupBy("word").agg(F.max("surprise").alias("surprise"))
    candidates = candidates.orderBy(F.desc("surprise"), "word").limit(max_candidates)

    top_word = F.max(F.struct("surprise", "word"))["word"].alias("word")
    keywords = (
        occurrences.filter("toxic")
        .join(F.broadcast(candidates), "word")
        .groupBy("sentence")
        .agg(top_word)
    )
    return dict(
        keywords.groupBy("word").count().orderBy(F.desc("count"), "word").take(limit)
    )


def _tokenize_sentences(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return each sentence's lowercase alphanumeric tokens and the index of its source text."""
    sentences = pc.split_pattern_regex(texts.fill_null(""), r"[.!?]\s+|\n")
    tokens = TokenizedTexts.split(sentences.flatten(), WHITE_SPACE)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary.cast(pa.string())), r"[^\pL\pM\pN]+", ""
    )
    normalized = normalized.dictionary_encode()
    codes = normalized.indices.to_numpy()[tokens.codes]
    sentence_ids = parent_indices(tokens.counts)
    lengths = pc.utf8_length(normalized.dictionary).to_numpy()[codes]
    codes = codes[lengths > 0]
    sentence_ids = sentence_ids[lengths > 0]
    lengths = lengths[lengths > 0]
    text_ids = sentences.value_parent_indices().to_numpy()

    # Periods may separate the letters of a spelled-out word, so runs can cross sentence boundaries within a text.
    letters = np.flatnonzero(lengths == 1)
    runs = run_offsets(
        letters - np.arange(len(letters)) + text_ids[sentence_ids[letters]]
    )
    is_spelled_out = np.diff(runs) >= _MIN_SPELLED_OUT_LETTERS
    run_starts = letters[runs[:-1]]
    joined = pc.binary_join(
        to_list_array(normalized.dictionary.take(codes[letters]), runs).filter(
            is_spelled_out
        ),
        "",
    )
    codes = np.insert(
        codes,
        run_starts[is_spelled_out],
        len(normalized.dictionary) + np.arange(len(joined)),
    )
    sentence_ids = np.insert(
        sentence_ids,
        run_starts[is_spelled_out],
        sentence_ids[run_starts[is_spelled_out]],
    )
    bounds = run_offsets(sentence_ids)
    return (
        TokenizedTexts(
            pa.concat_arrays([normalized.dictionary, joined]), codes, bounds
        ),
        text_ids[sentence_ids[bounds[:-1]]],
    )


def _extract_sentence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            words, text_ids = _tokenize_sentences(batch["text"][chunk])
            sentences = pc.binary_join(
                to_list_array(words.vocabulary.take(words.codes), words.bounds), " "
            )
            yield pa.record_batch(
                {"sentence": sentences, "toxic": batch["toxic"][chunk].take(text_ids)}
            )


def _compute_evidence(
    svm: KernelMachine, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's maximum margin (floored at -1), sentence count, and count of positive-margin sentences."""
    words, text_ids = _tokenize_sentences(texts)
    margins = np.maximum.reduceat(
        svm.margins(words.vocabulary)[words.codes], words.bounds[:-1]
    )
    max_margins = np.full(len(texts), -1.0)
    n_sentences = np.bincount(text_ids, minlength=len(texts))
    np.maximum.at(max_margins, text_ids, margins)
    return (
        max_margins,
        n_sentences,
        segment_sums(margins > 0, lengths_to_offsets(n_sentences)),
    )


def _calibration_features(
    margin: np.ndarray, n_sentences: np.ndarray, n_toxic: np.ndarray
) -> np.ndarray:
    """Build the feature matrix for probability calibration.

    Text length contributes only when a sentence is flagged, since false positives are more likely in long texts.
    """
    return np.column_stack(
        [
            np.ones(len(margin)),
            np.minimum(margin, 1) + 1,
            np.log1p(n_toxic),
            (n_toxic > 0) * np.log1p(n_sentences),
        ]
    )


def _fit_platt_scaling(calibration: pa.Table) -> np.ndarray:
    """Fit a logistic regression of the labels on the SVM outputs (Platt, 1999)."""
    features = _calibration_features(
        *(calibration[name].to_numpy() for name in _EVIDENCE_SCHEMA.names)
    )
    labels = calibration["toxic"].to_numpy().astype(float)
    counts = calibration["count"].to_numpy()
    # Add one clean pseudo-observation with no evidence so the fit is defined even without labels.
    features = np.vstack([features, [1, 0, 0, 0]])
    labels = np.append(labels, 0)
    counts = np.append(counts, 1)
    ridge = np.array([0.01, 0.3, 0.3, 3.0])
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + np.diag(ridge)
        step = np.linalg.solve(
            hessian,
            features.T @ (counts * (labels - probabilities)) - ridge * coefficients,
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
