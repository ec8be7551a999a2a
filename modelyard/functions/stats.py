"""Exact order statistics that stay distributed.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive a global quantile over billions of rows. Here a
value is found by narrowing a bracket around the wanted rank:

1. while the bracket holds more rows than one task should order, a sketch of
   fixed accuracy over the rows inside it gives a bracket about a thousandth
   as wide, and one aggregate counts the rows below and inside it;
2. the rows inside are reduced to (value, count) pairs, whose running total
   pinpoints the exact order statistics.

All wanted columns and ranks share these passes, so their number does not grow
with that of the columns. A quantile is the linear interpolation between the
two order statistics around ``q * (m - 1)``, as pandas and DuckDB compute it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BRACKET_ROWS = 200_000
_ACCURACY = 10_000


def _usable(col: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c)


class RankedValue(NamedTuple):
    """A value, how many rows have a smaller one and how many have the same."""

    value: float | int
    before: int
    same: int


@dataclass
class _Bracket:
    """The values from low to high (open where None) that hold one wanted rank."""

    column: Column
    rank: int
    held: int
    below: int = 0
    low: float | int | None = None
    high: float | int | None = None
    done: bool = False

    def inside(self) -> Column:
        held = self.column.isNotNull()
        if self.low is not None:
            held = held & (self.column >= F.lit(self.low))
        return held if self.high is None else held & (self.column <= F.lit(self.high))

    def around(self) -> list[float]:
        """Shares of the rows inside between which the wanted one surely lies."""
        at = (self.rank - self.below) / self.held
        return [max(0.0, at - 3 / _ACCURACY), min(1.0, at + 3 / _ACCURACY)]

    def narrow(self, low: float | int, high: float | int, under: int, upto: int) -> None:
        """Move to [low, high], before which ``under`` and up to whose end ``upto``
        of the rows inside lie. A side on which the sketch missed the rank stays."""
        low_holds, high_holds = self.below + under <= self.rank, self.below + upto > self.rank
        narrower = (upto if high_holds else self.held) - (under if low_holds else 0)
        self.done = narrower == self.held  # the rows left share one value, or nearly so
        if low_holds:
            self.low, self.below = low, self.below + under
        if high_holds:
            self.high = high
        self.held = narrower


def values_at_ranks(df: DataFrame, wanted: list[tuple[Column, int, int]]) -> list[RankedValue]:
    """The exact value at a rank (from 0, ascending) of each column, given as
    (column, rank, number of rows that are not null). Columns are of one type."""
    brackets = [_Bracket(*w) for w in wanted]
    while wide := [b for b in brackets if b.held > BRACKET_ROWS and not b.done]:
        bounds = df.agg(*[F.percentile_approx(F.when(b.inside(), b.column), b.around(), _ACCURACY) for b in wide]).first()
        counts = df.agg(*[c for b, (low, high) in zip(wide, bounds) for c in (
            F.count_if(b.inside() & (b.column < F.lit(low))), F.count_if(b.inside() & (b.column <= F.lit(high))))]).first()
        for n, (b, (low, high)) in enumerate(zip(wide, bounds)):
            b.narrow(low, high, counts[2 * n], counts[2 * n + 1])
    if not brackets:
        return []
    # Every bracket holds few distinct values, so one ordered window of each is small.
    entries = F.array(*[F.when(b.inside(), F.struct(F.lit(n).alias("n"), b.column.alias("v"))) for n, b in enumerate(brackets)])
    counted = df.select(F.inline(F.array_compact(entries))).groupBy("n", "v").agg(F.count("*").alias("same"))
    upto = F.sum("same").over(Window.partitionBy("n").orderBy("v"))
    rank = F.element_at(F.array(*[F.lit(b.rank - b.below) for b in brackets]), F.col("n") + 1)
    found = counted.withColumn("upto", upto).where((F.col("upto") > rank) & (F.col("upto") - F.col("same") <= rank)).collect()
    return [RankedValue(r["v"], brackets[r["n"]].below + r["upto"] - r["same"], r["same"]) for r in sorted(found, key=lambda r: r["n"])]


def exact_quantiles(df: DataFrame, specs: list[tuple[str, float]]) -> dict[tuple[str, float], float | None]:
    """Exact interpolated quantiles of double columns, NULL and NaN ignored.

    ``specs`` lists (column, q) pairs. Returns None for a column without usable
    values.
    """
    cols = sorted({c for c, _ in specs})
    counts = df.agg(*[F.count_if(_usable(c)).alias(c) for c in cols]).first()
    held = [(c, q, q * (counts[c] - 1)) for c, q in specs if counts[c]]
    ranks = [(F.when(_usable(c), F.col(c).cast("double")), rank, counts[c])
             for c, _, at in held for rank in (math.floor(at), math.ceil(at))]
    found = values_at_ranks(df.select(*cols), ranks)
    exact = {(c, q): low.value + (at - math.floor(at)) * (high.value - low.value)
             for (c, q, at), low, high in zip(held, found[::2], found[1::2])}
    return {spec: exact.get(spec) for spec in specs}


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    return exact_quantiles(df, [(col, q)])[(col, q)]


def exact_median(df: DataFrame, col: str) -> float | None:
    return exact_quantile(df, col, 0.5)
