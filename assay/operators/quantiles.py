"""Exact and approximate percentiles that never funnel a whole column into one task.

Spark's exact `percentile` aggregate keeps every distinct value of a group in one buffer.
`exact_percentiles` counts instead: one pass counts the values of each power of two, and each
further pass cuts only the cells that hold a wanted order statistic into smaller ones, until such a
cell has a single value. A task sends at most `CELLS` counts for each wanted value, whatever the
table size. Percentiles are linear interpolations between order statistics at position p*(n-1),
counting from 0.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 4096


class Span(NamedTuple):
    """Values between two others, and the wanted ranks among them."""

    low: float
    high: float
    below: int
    ranks: list[int]


def _values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def _count_cells(values: DataFrame, cell: Column) -> list[tuple[int, float, float, int]]:
    """Each cell with its least and largest value and its number of rows, in ascending order."""
    counts = values.groupBy(cell.cast("long").alias("cell")).agg(F.min("v"), F.max("v"), F.count("*")).collect()
    return sorted(tuple(c) for c in counts)


def _spans_with(ranks: list[int], cells: list[tuple[int, float, float, int]], below: int) -> list[Span]:
    spans = []
    for _, low, high, rows in cells:
        own = [r for r in ranks if below <= r < below + rows]
        if own:
            spans.append(Span(low, high, below, own))
        below += rows
    return spans


def _order_statistics(values: DataFrame, spans: list[Span]) -> dict[int, float]:
    """Value at each rank of the spans. No span holds more than one sign and power of two."""
    v = F.col("v")
    found: dict[int, float] = {}
    while spans:
        found |= {rank: s.low for s in spans if s.low == s.high for rank in s.ranks}
        spans = [s for s in spans if s.low < s.high]
        if spans:
            # The least value falls into a span's first cell and the largest into its last, so every pass narrows it.
            cell = F.coalesce(*[
                F.when(v.between(s.low, s.high),
                       i * CELLS + F.least(F.floor((v - s.low) / (s.high - s.low) * CELLS), F.lit(CELLS - 1)))
                for i, s in enumerate(spans)])
            cells = _count_cells(values.where(cell.isNotNull()), cell)
            spans = [inner for i, s in enumerate(spans)
                     for inner in _spans_with(s.ranks, [c for c in cells if c[0] // CELLS == i], s.below)]
    return found


def exact_percentiles(df: DataFrame, column: str, probs: list[float]) -> tuple[int, dict[float, float | None]]:
    """Count of non-null values and the linearly interpolated percentile for each p."""
    values = _values(df, column)
    v = F.col("v")
    power = F.floor(F.least(F.log2(F.abs(v)), F.lit(1024.0)))  # -1074 to 1023; 1024 for infinity
    cells = _count_cells(values, F.signum(v) * (power + 1100))
    n = sum(rows for *_, rows in cells)
    if n == 0:
        return 0, {p: None for p in probs}
    places = {p: (math.floor(p * (n - 1)), math.ceil(p * (n - 1))) for p in probs}
    stats = _order_statistics(values, _spans_with(sorted({r for pair in places.values() for r in pair}), cells, 0))
    return n, {p: stats[lo] + (p * (n - 1) - lo) * (stats[hi] - stats[lo]) for p, (lo, hi) in places.items()}


def iqr_fences(df: DataFrame, column: str, k: float = 3.0) -> tuple[float | None, float | None]:
    """[Q1 - k*IQR, Q3 + k*IQR] over the non-null values; (None, None) when there are none."""
    _, q = exact_percentiles(df, column, [0.25, 0.75])
    if q[0.25] is None:
        return None, None
    iqr = q[0.75] - q[0.25]
    return q[0.25] - k * iqr, q[0.75] + k * iqr


def remove_iqr_outliers(df: DataFrame, columns: list[str], k: float = 3.0) -> DataFrame:
    """Drop rows whose value lies strictly outside the IQR fences of each column in turn.

    Fences come from the whole input of each step; values on a fence and nulls stay.
    """
    out = df
    for c in columns:
        lo, hi = iqr_fences(out, c, k)
        if lo is None:
            continue
        v = F.col(c).cast("double")
        out = out.where(v.isNull() | F.isnan(v) | v.between(F.lit(lo), F.lit(hi)))
    return out


def approx_percentiles(df: DataFrame, column: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error at most n/accuracy) as rows (p, value)."""
    arr = F.percentile_approx("v", probs, accuracy)
    row = _values(df, column).agg(arr.alias("q"))
    return row.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value")))
    )
