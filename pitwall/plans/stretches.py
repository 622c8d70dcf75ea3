"""Convert a table of lookup values into a compact range predicate that Spark pushes down to Parquet.

In files sorted by the filter column, the scan then skips pages that contain none of the values.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Intervals are merged to stay within these limits. That may read extra rows but never misses any.
_MOST_STRETCHES_FETCHED = 20_000
_MOST_STRETCHES_TESTED = 64

# An inclusive integer interval: (start, end).
type Stretch = tuple[int, int]


def covering_intervals(
    ranges: DataFrame, start_sql: str, end_sql: str, cell: int = 1
) -> list[Stretch]:
    """Return a bounded number of intervals that cover the ranges from `start_sql` through `end_sql`.

    Ranges that start in the same bucket of width `cell` share an interval. Those with a null bound are dropped.
    """
    bounds = ranges.selectExpr(
        f"bigint({start_sql}) AS first", f"bigint({end_sql}) AS last"
    ).dropna()
    while True:
        buckets = bounds.groupBy(F.expr(f"first DIV {cell}")).agg(
            F.min("first"), F.max("last")
        )
        if (
            len(collected := buckets.take(_MOST_STRETCHES_FETCHED + 1))
            <= _MOST_STRETCHES_FETCHED
        ):
            return [(start, end) for _, start, end in collected]
        cell *= 256


def joined(intervals: Sequence[Stretch]) -> list[Stretch]:
    """Merge overlapping or adjacent intervals, then close the smallest gaps until within the predicate limit."""
    disjoint: list[Stretch] = []
    for start, end in sorted(intervals):
        if disjoint and start <= disjoint[-1][1] + 1:
            disjoint[-1] = disjoint[-1][0], max(disjoint[-1][1], end)
        else:
            disjoint.append((start, end))
    widest_gaps_first = sorted(
        range(1, len(disjoint)), key=lambda i: disjoint[i - 1][1] - disjoint[i][0]
    )
    split_indices = sorted(
        {0, *widest_gaps_first[: _MOST_STRETCHES_TESTED - 1], len(disjoint)}
    )
    return [(disjoint[i][0], disjoint[j - 1][1]) for i, j in pairwise(split_indices)]


def merge_across_gaps(intervals: Sequence[Stretch], widest: int) -> list[Stretch]:
    """Like `joined`, but also merge across gaps up to `widest` that are shorter than an adjacent interval.

    Such gaps prune little data, and dozens of predicates make the generated scan code too large to JIT-compile.
    """
    disjoint = joined(intervals)
    merged = disjoint[:1]
    for (prev_start, prev_end), (start, end) in pairwise(disjoint):
        if start - prev_end <= min(widest, max(prev_end - prev_start, end - start)):
            merged[-1] = merged[-1][0], end
        else:
            merged.append((start, end))
    return merged


def interval_predicate_sql(column: str, intervals: Sequence[Stretch]) -> str:
    """Build a SQL predicate that matches all the intervals, and possibly the smallest gaps between them."""
    predicates = [
        f"{column} BETWEEN {start}L AND {end}L" for start, end in joined(intervals)
    ]
    return f"({' OR '.join(['false', *predicates])})"
