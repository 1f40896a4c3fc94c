"""Merge partial means and scatters (sums of squared deviations, or products of deviations, from the mean).

Uses the numerically stable formulas of Chan, Golub and LeVeque (1979), since raw sums of squares lose
precision on large, nearly equal amounts. An empty group has a count, mean and scatter of 0.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column

from riskweave.functions.arithmetic import safe_divide


class MergeCounts(NamedTuple):
    """Row counts of the two groups being merged."""

    count_a: Column
    count_b: Column

    @property
    def size(self) -> Column:
        return self.count_a + self.count_b

    def mean(self, mean_a: Column, mean_b: Column) -> Column:
        return mean_a + (mean_b - mean_a) * safe_divide(self.count_b, self.size)

    def scatter(
        self, scatter_a: Column, scatter_b: Column, delta_x: Column, delta_y: Column
    ) -> Column:
        """Return the merged scatter (co-moment) of x and y, given the differences between the group means."""
        return (
            scatter_a
            + scatter_b
            + delta_x * safe_divide(self.count_b, self.size) * self.count_a * delta_y
        )
