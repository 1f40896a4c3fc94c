"""Helpers for building small test corpora. All text is synthetic."""

import random

from riskweave.session import create_small_dataframe

_SYLLABLES = "ba ke li mo nu pra sto vel wen zar qui dor fen gal hu jo".split()


def generate_text(seed, n_words, syllables=_SYLLABLES):
    """Generate words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(spark, schema, rows):
    """Create a multi-partition DataFrame from tuples."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def documents(spark, rows, extra_cols=()):
    """Create a DataFrame of ``doc_id`` and ``text``, with each of ``extra_cols`` set to "own"."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_cols)]
    )
    return table(spark, schema, [(*row, *["own"] * len(extra_cols)) for row in rows])


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
