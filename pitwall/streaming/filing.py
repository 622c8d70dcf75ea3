"""Month partitioning of time periods, such as runs and rulings, for fast lookups by timestamp.

The few periods that span multiple months share a single partition, which is never pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import truncate_to_month
from pitwall.sources.months import distinct_months

FILED_UNDER = "filed_under"
_SEVERAL_MONTHS = "several"


def with_month_partition(periods: DataFrame, start: str, end: str) -> DataFrame:
    month = F.when(
        truncate_to_month(start) == truncate_to_month(end),
        truncate_to_month(start).cast("string"),
    )
    return periods.withColumn(FILED_UNDER, month.otherwise(_SEVERAL_MONTHS))


def prune_periods(periods: DataFrame, events: DataFrame) -> DataFrame:
    """Prune `periods` to the partitions that may cover any `date_time` in `events`."""
    return periods.filter(
        F.col(FILED_UNDER).isin(_SEVERAL_MONTHS, *distinct_months(events))
    )
