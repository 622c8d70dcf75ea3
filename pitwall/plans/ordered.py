"""Skew-tolerant window functions over groups of any size.

`Window.partitionBy(key)` sorts a whole group in one task, which fails for hot keys such as a guest
account or a busy track. `ordered_groups` samples its input and range-partitions each oversized group
into slices. The window runs per slice, and a one-row summary (digest) of each slice propagates sums,
minima and adjacent values across slice boundaries. Other groups, and inputs without an oversized
group, use a plain window. The choice of boundaries never affects the result.

The input is read more than once, so `materialize` it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitwall.plans.sizes import is_small
from pitwall.session import SLICE_ROWS, shuffle_partitions
from pitwall.sources.scratch import materialize

_SLICE, _OVERSIZED = "_slice", "_oversized"
_MIN_SLICE_ROWS = 100_000
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class _WindowFrames:
    """Window specs that share the same partition keys and sort columns."""

    keys: Sequence[str]
    order: Sequence[str]

    @cached_property
    def sorted(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @cached_property
    def before(self) -> WindowSpec:
        return self.sorted.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def so_far(self) -> WindowSpec:
        return self.sorted.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def whole(self) -> WindowSpec:
        return self.sorted.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @cached_property
    def after(self) -> WindowSpec:
        """The following rows, in reverse order because Spark rescans an unbounded following frame per row."""
        descending = Window.partitionBy(*self.keys).orderBy(*map(F.desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged.

    `local` evaluates it within a slice, `digest` computes a slice's partial aggregate given the sort key,
    `carry` combines the partial aggregates across slices, and `merge` combines local and carry.
    """

    local: Callable[[_WindowFrames], Column]
    digest: Callable[[Column], Column]
    carry: Callable[[Column, _WindowFrames], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def _sum_before(value: Column, frames: _WindowFrames) -> Column:
    return F.sum(value).over(frames.before)


def _last_before(value: Column, frames: _WindowFrames) -> Column:
    return F.last(value, ignorenulls=True).over(frames.before)


def _first_after(value: Column, frames: _WindowFrames) -> Column:
    return F.last(value, ignorenulls=True).over(frames.after)


def _add_carry(local: Column, carry: Column) -> Column:
    return local + F.coalesce(carry, F.lit(0))


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group, as a bigint."""
    return WindowMeasure(
        local=lambda frames: F.row_number().over(frames.sorted).cast("bigint"),
        digest=lambda _: F.count("*"),
        carry=_sum_before,
        merge=_add_carry,
    )


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        local=lambda frames: F.sum(value).over(frames.so_far),
        digest=lambda _: F.sum(value),
        carry=_sum_before,
        merge=_add_carry,
    )


def min_before(value: Column) -> WindowMeasure:
    """Compute the minimum value over the preceding rows."""
    return WindowMeasure(
        local=lambda frames: F.min(value).over(frames.before),
        digest=lambda _: F.min(value),
        carry=lambda partial_agg, frames: F.min(partial_agg).over(frames.before),
        merge=F.least,
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Find the last non-null value in the preceding rows."""
    return WindowMeasure(
        local=lambda frames: _last_before(value, frames),
        digest=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=_last_before,
    )


def forward_fill(value: Column) -> WindowMeasure:
    """Fill each null with the last non-null value before it."""
    return replace(
        previous_non_null(value),
        local=lambda frames: F.last(value, ignorenulls=True).over(frames.so_far),
    )


def following(value: Column) -> WindowMeasure:
    """Find the first non-null value in the following rows."""
    return WindowMeasure(
        local=lambda frames: _first_after(value, frames),
        digest=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        carry=_first_after,
    )


def _group_aggregate(
    agg_fn: Callable[[Column], Column], value: Column
) -> WindowMeasure:
    return WindowMeasure(
        local=lambda frames: agg_fn(value).over(frames.whole),
        digest=lambda _: agg_fn(value),
        carry=lambda partial_agg, frames: agg_fn(partial_agg).over(frames.whole),
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def group_size() -> WindowMeasure:
    return _group_aggregate(F.sum, F.lit(1))


def group_min(value: Column) -> WindowMeasure:
    return _group_aggregate(F.min, value)


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with grouping keys and a sort order. Chained calls share one shuffle of the rows."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _OVERSIZED) if self.sliced else self._rows

    def add(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure."""
        # Partitioning by the flag allows filter pushdown, so later digests rescan only oversized groups.
        frames = _WindowFrames(
            [*self._keys, _OVERSIZED, _SLICE] if self.sliced else self._keys,
            self._order,
        )
        df = self._rows.withColumns(
            {name: m.local(frames) for name, m in measures.items()}
        )
        return replace(
            self, _rows=self._carry_over(df, measures) if self.sliced else df
        )

    def rank(
        self, output_col: str, rank_by: Sequence[str], **measures: WindowMeasure
    ) -> OrderedGroups:
        """Add the rank over `rank_by`, a prefix of the sort columns, along with any other measures.

        Ties share a rank and leave gaps. Tied rows may span multiple slices.
        """
        score = F.struct(*rank_by)
        numbered = self.add(
            _place=row_number(), _score_above=previous_non_null(score), **measures
        )
        is_new_rank = ~score.eqNullSafe(F.col("_score_above"))
        ranked = numbered.add(
            **{output_col: forward_fill(F.when(is_new_rank, F.col("_place")))}
        )
        return replace(ranked, _rows=ranked._rows.drop("_place", "_score_above"))

    def median(self, output_col: str, size_col: str) -> OrderedGroups:
        """Add the group's exact median of the first sort column, and its row count as `size_col`, to every row."""
        middle_value = F.expr(
            f"if(2 * _place BETWEEN {size_col} AND {size_col} + 2, {self._order[0]}, NULL)"
        )
        numbered = self.add(_place=row_number(), **{size_col: group_size()})
        summed = numbered.add(
            **{output_col: _group_aggregate(F.sum, middle_value)}
        )._rows
        mean = F.expr(f"{output_col} / (2 - {size_col} % 2)")
        return replace(self, _rows=summed.withColumn(output_col, mean).drop("_place"))

    def _carry_over(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        slice_key = F.struct(*self._keys, _SLICE)
        partial_aggs = (
            self._rows.filter(_OVERSIZED)
            .groupBy(*self._keys, _SLICE)
            .agg(*(m.digest(sort_key).alias(name) for name, m in measures.items()))
        )
        slice_frames = _WindowFrames(self._keys, [_SLICE])
        carry_struct = F.struct(
            *(m.carry(F.col(n), slice_frames).alias(n) for n, m in measures.items())
        )
        carry_df = partial_aggs.select(
            slice_key.alias("_carry_to"), carry_struct.alias("_carry")
        )
        merged_cols = {
            n: m.merge(F.col(n), F.col(f"_carry.{n}")) for n, m in measures.items()
        }
        # Safe to broadcast: there is one row per slice, and the slice count doesn't grow with the input.
        joined = df.join(F.broadcast(carry_df), slice_key == F.col("_carry_to"), "left")
        return joined.withColumns(merged_cols).drop("_carry_to", "_carry")


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Group `df` by `keys` and sort each group by the `order_by` columns, ascending.

    Rows that tie on all of `order_by` stay in one slice, so end it with a unique tiebreaker column.
    """
    group_hash = f"xxhash64({', '.join(keys)})"
    sort_key = F.struct(F.expr(group_hash).alias("_group"), *order_by).alias("_point")
    sort_keys = df.select(sort_key)
    bounds = [] if is_small(df) else _choose_slice_boundaries(sort_keys)
    if not bounds:
        return OrderedGroups(df, keys, order_by, sliced=False)

    is_oversized = F.expr(
        f"{group_hash} IN ({', '.join({f'{bound.digest}L' for bound in bounds})})"
    )
    df = df.select(
        "*", sort_key, is_oversized.alias(_OVERSIZED), F.lit(0).alias(_SLICE)
    )
    # A row's slice index is the number of boundaries at or before it. A binary search finds it bit by
    # bit, and each step needs only the boundaries on its own level of the search tree.
    for bit in reversed(range(len(bounds).bit_length())):
        level_json = ",".join(
            bound.json for bound in bounds[2**bit - 1 :: 2 ** (bit + 1)]
        )
        level_bounds = F.from_json(
            F.lit(f"[{level_json}]"),
            ArrayType(sort_keys.schema[0].dataType),
            _JSON_OPTIONS,
        )
        in_upper_half = F.col(_OVERSIZED) & (
            F.get(level_bounds, _SLICE) <= F.col("_point")
        )
        df = df.withColumn(
            _SLICE, 2 * F.col(_SLICE) + F.when(in_upper_half, 1).otherwise(0)
        )
    return OrderedGroups(df.drop("_point"), keys, order_by, sliced=True)


def _choose_slice_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Return sorted slice boundaries for oversized groups: the group hash (`digest`) and sort key (`json`)."""
    spark = sort_keys.sparkSession
    total_rows = sort_keys.count()
    target_rows = total_rows // min(
        _SLICES_PER_PARTITION * shuffle_partitions(spark), _MAX_SLICES
    )
    rows_per_slice = SLICE_ROWS.of(spark) or max(_MIN_SLICE_ROWS, target_rows)
    if total_rows <= rows_per_slice:
        return []
    # Sample a fixed number of rows per slice, regardless of input size.
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    every_nth = f"filter(points, (point, i) -> i > 0 AND i % {stride} = 0)"
    return sorted(
        sort_keys.sample(fraction=stride / rows_per_slice, seed=0)
        .groupBy(F.col("_point._group").alias("digest"))
        .agg(F.sort_array(F.collect_list("_point")).alias("points"))
        .selectExpr("digest", f"posexplode({every_nth}) AS (place, cut)")
        .select("digest", "place", F.to_json("cut", _JSON_OPTIONS).alias("json"))
        .collect()
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return one row per group with the median of its non-null values, as a double.

    This avoids Spark's built-in `median`, which holds all distinct values of a group in one task's memory.
    """
    non_null = df.filter(F.col(value).isNotNull())
    value_counts = materialize(
        non_null.groupBy(*keys, value).agg(F.count("*").alias("_copies"))
    )
    frequency = F.col("_copies")
    cumulative = ordered_groups(value_counts, keys, [value]).add(
        _through=running_sum(frequency), _size=_group_aggregate(F.sum, frequency)
    )
    middle_values = cumulative.rows.filter(
        "2 * _through >= _size AND 2 * (_through - _copies) <= _size"
    )
    return middle_values.groupBy(*keys).agg(F.avg(value).alias(output_col))
