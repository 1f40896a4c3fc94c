"""Tests for word-based language identification with n-gram backoff, using synthetic languages."""

import math

import pyarrow as pa
import pytest

from riskweave.llm.language import (
    WHOLE_WORD,
    LanguageModel,
    fit_language_table,
    identify_languages,
)
from tests.llm.corpora import documents, generate_text, table

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ba ke li mo nu".split(),
    "bb": "sch ung ä ber ke".split(),
    "cc": "да но ми ря ст".split(),
}


def test_costs_are_negative_log_frequencies(spark):
    rows = [
        ("aa", "Öl öl, öl2ab"),
        ("aa", "Öl öl, öl2ab"),
        ("bb", "ab"),
        (None, "ignored"),
        ("aa", None),
    ]
    model_rows = fit_language_table(
        table(spark, LABELLED_SCHEMA, rows), longest_gram=3
    ).collect()
    costs = {(row.gram_size, row.feature, row.lang): row.cost for row in model_rows}
    assert {
        key: cost for key, cost in costs.items() if key[0] == WHOLE_WORD
    } == pytest.approx(
        {
            (0, "öl", "aa"): math.log10(4 / 3),
            (0, "ab", "aa"): math.log10(4),
            (0, "ab", "bb"): 0,
        }
    )
    assert costs[3, " öl", "aa"] == pytest.approx(math.log10(8 / 3))


@pytest.mark.parametrize("n_texts", [30, 200])
def test_duplicates_do_not_affect_training_sample(spark, n_texts):
    rows = [("aa", generate_text(i, 8)) for i in range(n_texts)]
    baseline, with_duplicates = (
        sorted(
            fit_language_table(
                table(spark, LABELLED_SCHEMA, input_rows),
                texts_per_language=40,
                longest_gram=1,
            ).collect()
        )
        for input_rows in (rows, rows + rows[:1] * 5000)
    )
    assert baseline and with_duplicates == baseline


def test_prediction_uses_first_matching_backoff_level():
    entries = [(WHOLE_WORD, "abc", "word"), (3, "abc", "long"), (1, "a", "short")]
    rows = [
        {"gram_size": size, "feature": feature, "lang": lang, "cost": 1.0}
        for size, feature, lang in entries
    ]
    languages, _ = LanguageModel.from_table(pa.Table.from_pylist(rows)).predict(
        pa.array(["ABC", "aabca", "axa"])
    )
    assert languages.to_pylist() == ["word", "long", "short"]


def test_identifies_unseen_texts_and_handles_edge_cases(spark):
    training_rows = [
        (lang, generate_text(i, 8, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(200)
    ]
    model_df = fit_language_table(
        table(spark, LABELLED_SCHEMA, training_rows),
        texts_per_language=40,
        max_features=60,
    )
    assert (
        max(
            row["count"]
            for row in model_df.groupBy("gram_size", "lang").count().collect()
        )
        <= 60
    )

    cases = [
        (lang, generate_text(-i, 6, syllables).upper())
        for lang, syllables in SYLLABLES.items()
        for i in range(1, 30)
    ]
    cases += [
        (
            "cc",
            f"{generate_text(0, 1000, SYLLABLES['aa'])} {generate_text(0, 200_000, SYLLABLES['cc'])}",
        )
    ]
    cases += [("und", text) for text in (None, "", "12 + 3 — 🙂 ²", "́")]
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    predictions = identify_languages(
        documents(spark, rows + rows[:1], ["lang", "score", "result"]), model_df
    ).collect()
    assert len(predictions) == len(rows) + 1
    for row in predictions:
        assert (row.lang_pred, row.lang, row.result) == (
            cases[row.doc_id][0],
            "own",
            "own",
        )
        assert row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
    assert identify_languages(documents(spark, []), model_df).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    predictions_df = identify_languages(
        documents(spark, [(None, "words")]),
        fit_language_table(table(spark, LABELLED_SCHEMA, [])),
    )
    assert [tuple(row) for row in predictions_df.collect()] == [
        (None, "words", "und", 0)
    ]
