"""Storage layout for laps: partitioned by month, sorted by time and split into files of bounded size.

Each file is called a *piece*. Pieces span variable time ranges, so a busy month has many. A job rewrites
only the files it changes, and reads only the month partitions and Parquet pages that cover the requested
times. Spark doesn't push TIMESTAMP_NTZ predicates down to Parquet, so every stored lap also has its
timestamp in epoch seconds.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import time_bucket_sql, truncate_to_month
from pitwall.plans.sizes import is_small
from pitwall.plans.stretches import (
    merge_across_gaps,
    covering_intervals,
    joined,
    interval_predicate_sql,
)

LAP_MONTH = "lap_month"
LAP_SECOND = "lap_second"
LAP_PIECE = "lap_piece"
LAYOUT_COLUMNS = (LAP_MONTH, LAP_SECOND, LAP_PIECE)

_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def with_month(laps: DataFrame) -> DataFrame:
    """Add the `LAP_MONTH` partition column if it is missing."""
    return (
        laps
        if LAP_MONTH in laps.columns
        else laps.withColumn(LAP_MONTH, truncate_to_month("date_time"))
    )


def with_layout_columns(laps: DataFrame) -> DataFrame:
    """Add the month and epoch second columns required for storage."""
    return with_month(laps).withColumn(
        LAP_SECOND, F.expr(time_bucket_sql("date_time", 1))
    )


def distinct_months(laps: DataFrame) -> list[str]:
    """Return the first day of each month with laps, as sorted ISO dates. Months are few enough to collect."""
    months = (
        with_month(laps)
        .select(LAP_MONTH)
        .distinct()
        .selectExpr(f"CAST({LAP_MONTH} AS STRING)")
    )
    return sorted(month for (month,) in months.collect())


def in_months(months: Collection[str]) -> Column:
    return F.col(LAP_MONTH).isin([F.lit(month).cast("date") for month in months])


def prefilter_laps_by_time(
    laps: DataFrame, ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Prune the scan of `laps` to the given time ranges. Some laps outside the ranges may remain."""
    return laps.filter(time_pruning_predicate(laps, ranges, start_col, end_col))


def time_pruning_predicate(
    laps: DataFrame, ranges: DataFrame, start_col: str, end_col: str
) -> Column:
    """Build the predicate that `prefilter_laps_by_time` applies to `laps`."""
    if is_small(laps) or LAP_SECOND not in laps.columns:
        return F.lit(True)
    bounds_sql = (time_bucket_sql(column, 1) for column in (start_col, end_col))
    intervals = covering_intervals(
        ranges.filter(f"{start_col} <= {end_col}"), *bounds_sql, cell=3600
    )
    # Pre-epoch timestamps round up to the second, so an interval may start in the previous second's month.
    month_ranges = joined(
        [(_month_number(first - 1), _month_number(last)) for first, last in intervals]
    )
    month_predicates = [
        f"{LAP_MONTH} BETWEEN {_month_start_sql(first)} AND {_month_start_sql(last)}"
        for first, last in month_ranges
    ]
    partition_filter = F.expr(" OR ".join(["false", *month_predicates]))
    # `LAP_SECOND` is null for laps from an attached source.
    return partition_filter & F.expr(
        f"{LAP_SECOND} IS NULL OR {interval_predicate_sql(LAP_SECOND, merge_across_gaps(intervals, _SECONDS_PER_DAY))}"
    )


def _month_number(epoch_seconds: int) -> int:
    """Return months since year 0, using the 400-year Gregorian cycle for years outside `datetime`'s range."""
    cycles, remainder = divmod(
        timedelta(seconds=epoch_seconds), timedelta(days=146_097)
    )
    timestamp = _EPOCH + remainder
    return 12 * (timestamp.year + 400 * cycles) + timestamp.month - 1


def _month_start_sql(month_number: int) -> str:
    return f"make_date({month_number // 12}, {month_number % 12 + 1}, 1)"
