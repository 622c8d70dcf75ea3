"""Sessionize events based on a maximum inactivity gap.

Events are pre-aggregated into time buckets as wide as the maximum gap, since a session cannot
break within one bucket. The window that merges buckets therefore sees a number of rows per key
that is bounded by the time range, however many events the key has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps a column to its aggregate function, which must also be valid on partial results, like `sum`.
Aggregations = Mapping[str, Callable[[str], Column]]


def sessionize(
    events: DataFrame, keys: Sequence[str], max_gap_s: int, aggs: Aggregations
) -> DataFrame:
    """Aggregate events, each lasting from `first_at` to `last_at`, into one row per session."""
    return merge_spans(
        spans_by_time_bucket(events, keys, max_gap_s, aggs), keys, max_gap_s, aggs
    )


def spans_by_time_bucket(
    events: DataFrame, keys: Sequence[str], max_gap_s: int, aggs: Aggregations
) -> DataFrame:
    """Aggregate events into one span per key and time bucket, based on their end time."""
    bucket = (
        F.window("last_at", f"{max_gap_s} seconds").getField("start").alias("_span")
    )
    return _aggregate_spans(events.select("*", bucket), keys, aggs)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_s: int, aggs: Aggregations
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap_s` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_prior_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.expr(f"first_at - INTERVAL {max_gap_s} SECONDS") > max_prior_end
    session_id = F.count_if("_break").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return _aggregate_spans(
        spans.withColumn("_break", is_new_session).withColumn("_span", session_id),
        keys,
        aggs,
    )


def _aggregate_spans(
    spans: DataFrame, keys: Sequence[str], aggs: Aggregations
) -> DataFrame:
    all_aggs = {"first_at": F.min, "last_at": F.max, **aggs}
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in all_aggs.items()]
    return spans.groupBy(*keys, "_span").agg(*agg_exprs).drop("_span")
