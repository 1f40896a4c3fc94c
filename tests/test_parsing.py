"""Test parsing of malformed text against Python's standard library parsers. All inputs are synthetic."""

import csv
import math
import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskweave.functions.csv_text import parse_csv_line
from riskweave.functions.parsing import (
    parse_iso_date,
    parse_double,
    parse_second_of_day,
    parse_long,
)
from riskweave.operators.transfers import TRANSFER_COLUMNS
from riskweave.plans.transfers import ingest_transfer_files
from riskweave.session import create_small_dataframe
from riskweave.sources.deliveries import DeliveryLog
from tests.support.compare import assert_rows
from tests.support.datasets import DELIVERED_FILES, EDGE_CASE_DATES, make_dataframe

BATCH_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def apply_parser(spark, parser, texts):
    df = create_small_dataframe(
        spark, [{"text": text} for text in texts], "text string"
    )
    return [row[0] for row in df.select(parser(F.col("text"))).collect()]


def reference_parse_number(text):
    try:
        value = float(text) if re.fullmatch("[-+0-9.eE ]+", text) else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def reference_parse_fields(line):
    """Parse a CSV line, returning None if an unclosed quote consumes the newline and the next record."""
    records = list(csv.reader([f"{line}\n", "next"]))
    return (records[0] or [""]) if len(records) == 2 else None


def reference_parse_lines(file_id, csv_text):
    header_line, *lines = re.split(
        "\r?\n", (csv_text or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    )
    header = reference_parse_fields(header_line) or []
    for line_no, line in enumerate(lines, start=2):
        fields, values = reference_parse_fields(line), dict.fromkeys(TRANSFER_COLUMNS)
        if any(header.count(name) != 1 for name in TRANSFER_COLUMNS):
            status = "bad_header"
        elif fields is None or len(fields) != len(header):
            status = "malformed"
        else:
            values = {
                name: fields[header.index(name)] or None for name in TRANSFER_COLUMNS
            }
            values["txn_amt"] = reference_parse_number(values["txn_amt"] or "")
            status = "ok" if values["from_acct"] and values["to_acct"] else "no_account"
        if line:
            yield {"file_id": file_id, "line_no": line_no, "status": status, **values}


def test_parse_iso_date(spark):
    invalid = [
        *EDGE_CASE_DATES,
        "2023-02-29",
        "2024-01-05\n",
        "2024-01-5T",
        "+024-01-05",
        "2024",
    ]
    assert apply_parser(spark, parse_iso_date, ["2024-02-29", *invalid]) == [
        date(2024, 2, 29),
        *[None] * len(invalid),
    ]


def test_parse_second_of_day(spark):
    cases = {
        "0:0:0": 0,
        "5:3:2": 18182,
        "23:59:59": 86399,
        "24:00:00": None,
        "1:2": None,
        "1:2:3\n": None,
    }
    assert apply_parser(spark, parse_second_of_day, cases) == list(cases.values())


def test_parse_long_boundary_values(spark):
    cases = {
        "999999999999999999.9": 10**18 - 1,
        "1e18": None,
        "-12.7": -12,
        "1e-999999999": 0,
        "1e999999999": None,
    }
    assert apply_parser(spark, parse_long, cases) == list(cases.values())


@BATCH_SETTINGS
@given(
    texts=st.lists(st.text("0123456789.e-+ ", max_size=6), min_size=150, max_size=150)
)
def test_numeric_parsers_match_reference(spark, texts):
    expected_doubles = [reference_parse_number(text) for text in texts]
    expected_longs = [
        None if n is None or abs(n) >= 1e18 else int(Decimal(text))
        for text, n in zip(texts, expected_doubles)
    ]
    assert apply_parser(spark, parse_double, texts) == expected_doubles
    assert apply_parser(spark, parse_long, texts) == expected_longs


@BATCH_SETTINGS
@given(lines=st.lists(st.text('",a \\', max_size=9), min_size=150, max_size=150))
def test_parse_csv_line_matches_reference(spark, lines):
    assert apply_parser(spark, parse_csv_line, lines) == [
        reference_parse_fields(line) for line in lines
    ]


def test_ingest_transfer_files(spark, data):
    expected = [
        line
        for file in data.rows("transfer_files")
        for line in reference_parse_lines(**file)
    ]
    assert_rows(ingest_transfer_files(spark, data.folder), expected)


@pytest.mark.parametrize("first_load", [0, 5])
def test_file_load_is_idempotent(spark, tmp_path, first_load):
    files = list(enumerate(DELIVERED_FILES))
    log = DeliveryLog(spark, tmp_path)
    log.load(make_dataframe(spark, "transfer_files", files[:first_load]))
    log.load(make_dataframe(spark, "transfer_files", files))
    statuses = [
        line["status"] for file in files for line in reference_parse_lines(*file)
    ]
    assert log.transfers().count() == statuses.count("ok")
    assert log.quarantine().count() == len(statuses) - statuses.count("ok")
    assert (
        log.quarantine().filter("file_id = 4 AND line_no = 6").first().raw_line == "7,8"
    )
