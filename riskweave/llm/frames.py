"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskweave.llm.words import text_chunks
from riskweave.operators.skew import estimate_size_bytes

# Identifies a document even when ids are null or duplicated. Rows that match on both columns are the same document.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SMALL_BYTES_PER_CORE = 4 * 2**20


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for Spark's file splits to use them all."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _SMALL_BYTES_PER_CORE
        else df
    )


def pack_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with the working columns."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def unpack_columns(
    packed_df: DataFrame, result_cols: Mapping[str, Column]
) -> DataFrame:
    """Restore the input columns and append the result columns, replacing any input column of the same name."""
    names = packed_df.schema["row"].dataType.names
    input_cols = [
        F.col("row")[name].alias(name)
        for name in names
        if name.lower() not in result_cols
    ]
    # Compute the results before unpacking, so that an input column cannot shadow a working column.
    return packed_df.select(
        "row", *(value.alias(name) for name, value in result_cols.items())
    ).select(*input_cols, *result_cols)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    right_aliases = {name: f"other_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], Sequence], schema: pa.Schema, text: Column
) -> Column:
    """Build a struct column from a kernel that maps a chunk of texts to one array per field of ``schema``."""

    def run_kernel(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(kernel(texts[chunk])), schema.names)
            for chunk in text_chunks(texts)
        ]
        return pa.concat_arrays(
            [batch.cast(schema).to_struct_array() for batch in batches]
        )

    return F.arrow_udf(run_kernel, from_arrow_schema(schema))(text)


def with_text_kernel_columns(
    docs: DataFrame, kernel: Callable[[pa.Array], Sequence], schema: pa.Schema
) -> DataFrame:
    """Add the output of ``apply_text_kernel`` as columns. Only the text, as valid UTF-8, is sent to Python."""
    packed_df = pack_columns(
        repartition_if_small(docs),
        apply_text_kernel(kernel, schema, F.make_valid_utf8("text")).alias("result"),
    )
    return unpack_columns(
        packed_df, {name: F.col("result")[name] for name in schema.names}
    )
