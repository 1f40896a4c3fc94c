"""Helpers for comparing results regardless of row order."""

import math
import re
from inspect import isfunction

import numpy as np
import pyarrow as pa

TOLERANCE = 1e-9


def assert_rows(actual_df, expected, tolerance=TOLERANCE):
    """Assert that a DataFrame matches dicts or an Arrow table. Tolerance is absolute for magnitudes below 1."""
    actual = actual_df.toArrow()
    if isinstance(expected, pa.Table):
        assert _normalize_schema(actual) == _normalize_schema(expected)
        expected = expected.to_pylist()
    elif expected:
        assert actual.column_names == list(expected[0])
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual.to_pylist(), key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
    ):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def list_queries_with_sql(queries, queries_sql):
    """Return the names of query functions that have a matching statement in the SQL module."""
    return [
        name
        for name, value in vars(queries).items()
        if isfunction(value) and hasattr(queries_sql, name.upper())
    ]


def assert_matches_sql(spark, data, queries, queries_sql, name):
    assert_rows(
        getattr(queries, name)(spark, data.folder),
        data.sql(getattr(queries_sql, name.upper())),
    )


def collect_as_dict(df, key_column, value_column):
    """Collect a DataFrame into a dict mapping ``key_column`` to ``value_column``."""
    return {row[key_column]: row[value_column] for row in df.collect()}


def _normalize_schema(table):
    return [
        (field.name, re.sub(r"\w+: | not null", "", str(field.type)))
        for field in table.schema
    ]


def _row_sort_key(row):
    return [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, rtol=tolerance, atol=tolerance
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
