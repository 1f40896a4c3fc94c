"""Deduplicate blocks of lines across a corpus, such as menus, footers and licence headers.

Texts are split into groups of lines by content-defined chunking. Chunk boundaries rarely align with a duplicate
block, so every pair of adjacent lines is also counted across the corpus, and boundaries are added at both ends of
each run of duplicate pairs. Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_null_safe,
    pack_columns,
    repartition_if_small,
    unpack_columns,
)
from riskweave.operators.skew import skew_join
from riskweave.sources.scratch import temporary_tables, write_scratch

# Parameters of the polynomial rolling hash over line hashes. Both are primes, small enough to avoid overflow.
_BASE = 1_000_000_007
_MODULUS = 2**31 - 1


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove from ``text`` each block of two or more lines that exactly duplicates an earlier block in the corpus.

    Earlier means a smaller ``doc_id``, or a preceding, non-overlapping position in the same text. A block is a
    duplicate only if all its adjacent line pairs are, so matching pairs finds the whole block regardless of its
    length or context. Every row is returned, with ``n_chunks``, ``n_removed_chunks`` and ``n_removed_lines`` added.
    Chunk counts refer to ``line_chunks``, split further at the boundaries of removed blocks; ``window`` and
    ``radius`` affect only these counts.

    Only pair fingerprints are shuffled to find duplicate candidates. Candidates are then grouped by their exact
    bytes with map-side aggregation, so hash collisions cause no false matches and common pairs cause no skew.

    A null text stays null and has no chunks. Empty texts, single-line texts and whitespace-only chunks are
    preserved. Long texts are not truncated. Null ids sort last. Rows with the same id and text are treated as
    one document and get the same result; other ties on the id are broken by text hash. Other columns
    pass through unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    keyed_df = pack_columns(repartition_if_small(docs), *document_key())
    lines = F.split("row.text", "\n")
    candidates_df = _suspects(keyed_df.withColumn("lines", lines))
    flagged_df = join_null_safe(
        keyed_df, candidates_df.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )
    first_occurrences_df = _find_first_occurrences(
        flagged_df.withColumn("lines", F.when(F.col("suspects").isNotNull(), lines))
    )

    annotated_df = join_null_safe(
        flagged_df, first_occurrences_df.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )
    annotated_df = _with_chunk_starts(
        annotated_df.withColumn("lines", lines), window, radius
    ).withColumn("removed", _duplicate_line_positions())
    annotated_df = annotated_df.withColumn("cuts", _chunk_boundaries())
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    result_cols = {
        "text": F.array_join(F.transform(retained_positions, _line_at), "\n"),
        "n_chunks": F.coalesce(F.array_size("cuts"), F.lit(0)),
        "n_removed_chunks": F.coalesce(
            F.array_size(F.array_intersect("cuts", "removed")), F.lit(0)
        ),
        "n_removed_lines": F.size("removed"),
    }
    return unpack_columns(annotated_df, result_cols)


def line_chunks(
    df: DataFrame, text: Column, window: int = 2, radius: int = 1
) -> DataFrame:
    """Add ``chunks``, content-defined groups of lines that reproduce the text when joined with newlines.

    Each line gets a rolling hash of itself and the ``window - 1`` lines before it. A chunk starts where that
    hash is a strict local minimum within ``radius`` lines on either side, so an edit moves only nearby boundaries.
    A chunk has more than ``radius`` lines if the text does, and ``2 * radius + 1`` on average.
    """
    packed_df = _with_chunk_starts(
        pack_columns(df, F.split(text, "\n").alias("lines")), window, radius
    )
    # Prefix each line with a start or continuation marker so that a single split yields the chunks in linear time.
    prefixed_lines = F.zip_with(
        "starts",
        "lines",
        lambda is_start, line: F.concat(F.when(is_start, "S").otherwise("C"), line),
    )
    chunks = F.split(F.substr(F.array_join(prefixed_lines, "\n"), F.lit(2)), "\nS")
    return unpack_columns(
        packed_df,
        {
            "chunks": F.transform(
                chunks, lambda chunk: F.replace(chunk, F.lit("\nC"), F.lit("\n"))
            )
        },
    )


def _with_chunk_starts(df: DataFrame, window: int, radius: int) -> DataFrame:
    """Add ``starts``, a boolean array marking which ``lines`` begin a chunk according to the rolling hash."""
    if window < 1 or radius < 1:
        raise ValueError("window and radius must be at least 1")
    df = df.withColumn(
        "hashes",
        F.transform("lines", lambda line: F.pmod(F.xxhash64(line), F.lit(_MODULUS))),
    )

    rolling_hashes = F.col("hashes")
    for lag in range(1, window):
        rolling_hashes = F.zip_with(
            rolling_hashes,
            _shift_array("hashes", -lag),
            lambda acc, x: (acc * _BASE + x) % _MODULUS,
        )
    df = df.withColumn("rolling", rolling_hashes)

    neighbour_hashes = [
        _shift_array("rolling", offset)
        for offset in range(-radius, radius + 1)
        if offset
    ]
    neighbour_min = neighbour_hashes[0]
    for shifted in neighbour_hashes[1:]:
        neighbour_min = F.zip_with(neighbour_min, shifted, lambda x, y: F.least(x, y))
    is_local_min = F.zip_with("rolling", neighbour_min, lambda x, y: x < y)
    starts = F.transform(
        is_local_min,
        lambda is_min, i: is_min & (i > radius) & (i < F.size("lines") - radius),
    )
    return df.withColumn("starts", starts)


def _shift_array(col_name: str, offset: int) -> Column:
    """Shift an array column so that element i is the original element ``i + offset``, or 0 if out of bounds."""
    padding = F.array_repeat(F.lit(0).cast("long"), abs(offset))
    return F.slice(
        F.concat(padding, col_name, padding),
        abs(offset) + offset + 1,
        F.array_size(col_name),
    )


def _line_at(place: Column) -> Column:
    return F.get("lines", place)


def _line_pair_at(place: Column) -> Column:
    """Concatenate the line at index ``place`` with the next one; return null for the last line."""
    return F.concat(_line_at(place), F.lit("\n"), _line_at(place + 1))


def _offset_positions(positions: Column, offset: int) -> Column:
    return F.transform(positions, lambda place: place + offset)


def _duplicate_line_positions() -> Column:
    """Return the positions of both lines of every candidate pair that duplicates an earlier one."""
    candidates, first_occurrences = (
        F.coalesce(name, F.array().cast("array<int>"))
        for name in ("suspects", "originals")
    )
    # With three identical lines, the second pair overlaps the first, so removing it would delete half the original.
    overlapping = F.filter(
        _offset_positions(first_occurrences, 1),
        lambda place: _line_pair_at(place) == _line_pair_at(place - 1),
    )
    duplicates = F.array_except(candidates, F.concat(first_occurrences, overlapping))
    return F.array_distinct(
        F.flatten(F.transform(duplicates, lambda place: F.array(place, place + 1)))
    )


def _chunk_boundaries() -> Column:
    """Return each chunk's start position. A ``removed`` block's boundary replaces any adjacent one in ``starts``."""
    removed = F.col("removed")
    block_bounds = F.concat(
        F.array_except(removed, _offset_positions(removed, 1)),
        F.array_except(_offset_positions(removed, 1), removed),
    )
    starts = F.array_compact(
        F.transform("starts", lambda is_start, place: F.when(is_start, place))
    )
    starts = F.array_except(
        starts,
        F.concat(
            _offset_positions(block_bounds, -1), _offset_positions(block_bounds, 1)
        ),
    )
    return F.array_except(
        F.concat(F.array(F.lit(0)), starts, block_bounds),
        F.array(F.array_size("lines")),
    )


def _suspects(lines_df: DataFrame) -> DataFrame:
    """Find each document's duplicate candidates: positions of line pairs whose fingerprint occurs more than once."""
    pairs = F.transform("lines", lambda _, place: _line_pair_at(place))
    pairs = lines_df.select(
        *DOCUMENT_KEY, F.posexplode_outer(pairs).alias("place", "pair")
    )
    pairs = pairs.filter(F.col("pair").rlike(r"\S"))
    with temporary_tables(lines_df.sparkSession) as materialize:
        fingerprints_df = materialize(
            pairs.select(
                *DOCUMENT_KEY, "place", _fingerprint(F.col("pair")).alias("fingerprint")
            )
        )
        duplicate_keys_df = (
            fingerprints_df.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .select("fingerprint")
        )
        candidates_df = skew_join(
            fingerprints_df, duplicate_keys_df, ["fingerprint"], "left_semi"
        )
        return write_scratch(
            candidates_df.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set("place").alias("suspects")
            )
        )


def _fingerprint(pair: Column) -> Column:
    return F.xxhash64(pair)


def _find_first_occurrences(lines_df: DataFrame) -> DataFrame:
    """Return, per document, the positions of candidate pairs that are the first occurrence of their exact bytes."""
    candidates = F.transform(
        "suspects",
        lambda place: F.struct(
            place.alias("place"), _line_pair_at(place).alias("pair")
        ),
    )
    earliest = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY, "place")
    ).alias("first")
    first_occurrences_df = (
        lines_df.select(*DOCUMENT_KEY, F.inline_outer(candidates))
        .filter("pair IS NOT NULL")
        .groupBy("pair")
        .agg(earliest)
    )
    return (
        first_occurrences_df.select("first.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("place").alias("originals"))
    )
