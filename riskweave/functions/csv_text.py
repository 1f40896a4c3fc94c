"""Parse CSV lines whose schema varies from row to row.

``from_csv`` requires a single schema per column and silently repairs malformed lines. These
expressions preserve the field count and detect unclosed quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is quoted only if it starts with a quote; embedded quotes are escaped by doubling. Possessive
# quantifiers prevent backtracking, keeping matching linear on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'"{_QUOTED_TEXT}"[^,]*+|(?!")[^,]*+'
_FIELD_AFTER_COMMA = rf"\G,({_FIELD})"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"(.*)\z'


def split_lines(text: Column) -> Column:
    """Strip the byte order mark and split file contents on LF or CRLF."""
    return F.split(F.regexp_replace(text, r"\A\x{FEFF}", ""), r"\r?\n")


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line into unquoted fields, returning null if it has an unclosed quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    # Matching stops at an unclosed quote, in which case the rejoined fields differ from the input line.
    is_valid = F.array_join(raw_fields, ",") == line
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_valid, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
