"""Bloom filtering to drop rows that cannot match a set of accounts before a join or aggregation shuffles them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.sources.scratch import materialize

# Maximum number of 64-bit words in a filter, which bounds its broadcast size regardless of the key count.
FILTER_WORDS = 2**18

# Number of bits each key sets in its word. A probed key matches only if all of its bits are set.
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over a set of keys.

    There are no false negatives, but false positives increase as the bitmap fills, so an exact join must follow.
    """

    bitmap: DataFrame
    words: int

    @classmethod
    def of(
        cls, df: DataFrame, key_column: str = "acct", words: int = FILTER_WORDS
    ) -> KeyBloomFilter:
        """Build a filter from ``key_column``. Columns tested against the filter must have the same type."""
        bits = F.expr(f"bit_or({_bit_mask_sql(key_column)})").alias("bits")
        return cls(
            materialize(
                df.groupBy(
                    F.expr(_word_index_sql(key_column, words)).alias("word")
                ).agg(bits)
            ),
            words,
        )

    def in_any(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows where at least one of the columns may match a key."""
        return self._passing(df, columns, " OR ")

    def in_all(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows where all of the columns may match a key."""
        return self._passing(df, columns, " AND ")

    def marked(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``maybe_<column>`` flag for each column, indicating whether it may match a key."""
        joined = df
        for name in columns:
            bitmap = F.broadcast(self.bitmap.toDF(f"_word_{name}", f"_bits_{name}"))
            joined = joined.join(
                bitmap,
                F.expr(f"{_word_index_sql(name, self.words)} = _word_{name}"),
                "left",
            )
        match_flags = (
            F.expr(f"(~_bits_{name} & {_bit_mask_sql(name)}) <=> 0 AS maybe_{name}")
            for name in columns
        )
        return joined.select(*df.columns, *match_flags)

    def _passing(
        self, df: DataFrame, columns: tuple[str, ...], logical_op: str
    ) -> DataFrame:
        predicate = logical_op.join(f"maybe_{name}" for name in columns)
        return self.marked(df, *columns).filter(predicate).select(*df.columns)


def _word_index_sql(column: str, words: int) -> str:
    return f"pmod(shiftright(xxhash64({column}), {6 * _BITS_PER_KEY}), {words})"


def _bit_mask_sql(column: str) -> str:
    positions = (
        f"int(shiftright(xxhash64({column}), {6 * bit}) & 63)"
        for bit in range(_BITS_PER_KEY)
    )
    return (
        "(" + " | ".join(f"shiftleft(1L, {position})" for position in positions) + ")"
    )
