"""Size-based range partitioning on an integer column, for tables with no natural partition key.

Each range's folder is named after its lower bound, so no other metadata is needed. A table starts as a
single range, and a range is split if it exceeds the row limit when it is rewritten.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.plans.stretches import Stretch
from pitwall.session import PIECE_ROWS

KEY_RANGE = "key_range"
# The lowest range, which also holds null keys.
FIRST_RANGE = "first"
# Use nested conditionals for up to this many range starts: Spark compiles them, but interprets a loop.
_MAX_NESTED_STARTS = 255


def range_starts(names: Iterable[str]) -> list[int]:
    return sorted({int(name) for name in names if name != FIRST_RANGE})


def find_split_points(df: DataFrame, column: str) -> list[int]:
    """Return split points for the oversized ranges in `df`, leaving each new range room to double."""
    max_rows = PIECE_ROWS.of(df.sparkSession)
    if dict(df.dtypes)[column] not in ("int", "bigint"):
        return []
    if not (
        sizes := dict(
            df.groupBy(KEY_RANGE).count().filter(F.col("count") > max_rows).collect()
        )
    ):
        return []
    n_ranges = math.ceil(2 * sum(sizes.values()) / max_rows)
    quantiles = F.percentile_approx(
        column, [i / n_ranges for i in range(1, n_ranges)], 32 * n_ranges
    )
    splits = (
        df.filter(F.col(KEY_RANGE).isin(list(sizes))).agg(quantiles).first()[0] or []
    )
    # A single key can't be split. Isolate a hot key that fills a whole range, so that adjacent ranges stay
    # small.
    return splits + [
        split + 1
        for split, next_split in pairwise(splits)
        if split == next_split < 2**63 - 1
    ]


def key_range_column(column: str, starts: Sequence[int]) -> Column:
    """Return a column with each row's range name, found by binary search over the sorted `starts`."""
    if len(starts) <= _MAX_NESTED_STARTS:
        return F.expr(_binary_search_sql(column, starts, FIRST_RANGE))
    bounds = F.from_json(F.lit(str(list(starts))), "array<bigint>")

    def advance(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, offset + step - 1) <= F.col(column), offset + step
        ).otherwise(offset)

    steps = F.lit([2**bit for bit in reversed(range(len(starts).bit_length()))])
    start = F.get(bounds, F.aggregate(steps, F.lit(0), advance) - 1)
    return F.coalesce(start.cast("string"), F.lit(FIRST_RANGE))


def _binary_search_sql(column: str, starts: Sequence[int], default_range: str) -> str:
    if not starts:
        return f"'{default_range}'"
    mid = len(starts) // 2
    upper = _binary_search_sql(column, starts[mid + 1 :], str(starts[mid]))
    return f"if(`{column}` >= {starts[mid]}L, {upper}, {_binary_search_sql(column, starts[:mid], default_range)})"


def overlapping_ranges(starts: Sequence[int], intervals: Iterable[Stretch]) -> set[str]:
    names = [FIRST_RANGE, *map(str, starts)]
    index_spans = {
        (bisect_right(starts, first), bisect_right(starts, last))
        for first, last in intervals
    }
    return {name for first, last in index_spans for name in names[first : last + 1]}
