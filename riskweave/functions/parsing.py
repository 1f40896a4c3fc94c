"""Parsers for raw string columns. Invalid values become null instead of raising an error."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import finite_or_null

# yyyy-MM-dd; H:m:s with one or two digits each; a decimal number with optional sign and exponent.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# The default date format, the name of the day-number format, and its default epoch (day 1).
ISO_DATE = "yyyy-MM-dd"
DAY_NUMBER_FORMAT = "day-numbers"
DAY_ONE = date(1970, 1, 1)

# Regex for each date format field.
_DATE_FIELDS = {
    "yyyy": "(?<year>[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_formatted_date(
    text: Column, date_format: str, day_one: date = DAY_ONE
) -> Column:
    """Parse a valid calendar date that exactly matches ``date_format``, independent of time zone.

    The format requires ``yyyy``, ``MM`` and ``dd`` and may include ``HH``, ``mm`` and ``ss``. Other characters match
    literally. With ``DAY_NUMBER_FORMAT``, values are integer day numbers, where ``day_one`` is day 1.
    """
    if date_format == DAY_NUMBER_FORMAT:
        day_offset = F.when(text.rlike(r"\A-?[0-9]{1,7}\z"), text.try_cast("int") - 1)
        in_range = day_offset.between(
            (date.min - day_one).days, (date.max - day_one).days
        )
        return F.when(in_range, F.date_add(F.lit(day_one), day_offset))
    parts = [
        part for part in re.split(f"({'|'.join(_DATE_FIELDS)})", date_format) if part
    ]
    if any(parts.count(field) != 1 for field in ("yyyy", "MM", "dd")):
        raise ValueError(
            f"the date format {date_format!r} is not {DAY_NUMBER_FORMAT!r} and needs yyyy, MM and dd once each"
        )
    pattern = (
        r"\A"
        + "".join(_DATE_FIELDS.get(part, rf"\Q{part}\E") for part in parts)
        + r"\z"
    )
    return F.when(
        text.rlike(pattern),
        parse_iso_date(F.regexp_replace(text, pattern, "${year}-${month}-${day}")),
    )


def parse_hour_of_day(text: Column) -> Column:
    """Extract the hour from a time in strict ``H:m:s`` format (0:0:0 to 23:59:59)."""
    return F.when(
        text.rlike(TIME_PATTERN), F.substring_index(text, ":", 1).try_cast("int")
    )


def parse_second_of_day(text: Column) -> Column:
    """Convert a time in strict ``H:m:s`` format to seconds since midnight."""
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring_index(F.substring_index(text, ":", 2), ":", -1).try_cast("int")
    second = F.substring_index(text, ":", -1).try_cast("int")
    return F.when(text.rlike(TIME_PATTERN), hour * 3600 + minute * 60 + second)


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number. Surrounding spaces are allowed; thousands separators are not."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_long(text: Column) -> Column:
    """Parse a decimal number with magnitude below 1e18, truncating toward zero.

    The value is cast through a decimal because a double cannot represent 18 integer digits exactly. The double
    is only used to guard the decimal cast against extreme exponents.
    """
    magnitude = F.abs(text.try_cast("double"))
    exact = text.try_cast("decimal(38,20)")
    return F.when(
        text.rlike(NUMBER_PATTERN),
        F.when(magnitude < 1, 0).when(magnitude <= 1e18, exact.cast("bigint")),
    )
