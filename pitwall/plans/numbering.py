"""Assign sequential IDs in a given order, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.scratch import materialize

# `monotonically_increasing_id` stores the row's position within its partition in the lower 33 bits.
_PARTITION_ID_SQL = "CAST(shiftright(_place, 33) AS INT)"


def assign_sequential_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, high_water: int = 0
) -> tuple[DataFrame, int]:
    """Assign IDs after `high_water` by the unique key `order_by`. Return the rows and new high-water mark."""
    tagged = df.withColumn("_series", F.lit(id_col))
    numbered, last_ids = assign_sequential_ids_by_series(
        tagged, "_series", order_by, id_col, {id_col: high_water}
    )
    return numbered.drop("_series"), last_ids[id_col]


def assign_sequential_ids_by_series(
    df: DataFrame,
    series_col: str,
    order_by: Sequence[str],
    id_col: str,
    high_water: Mapping[str, int],
) -> tuple[DataFrame, dict[str, int]]:
    """Like `assign_sequential_ids`, with a separate ID sequence for each value of `series_col`.

    Rows are range-partitioned, sorted and materialized with their position in the partition, so a task
    retry cannot renumber them. The driver collects only per-partition statistics to compute offsets.
    """
    sorted_df = df.orderBy(series_col, *order_by)
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    stats = (
        indexed.groupBy(series_col, F.expr(_PARTITION_ID_SQL))
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )

    last_ids = dict(high_water)
    n_partitions = 1 + max((partition_id for _, partition_id, _, _ in stats), default=0)
    offsets = {series: [0] * n_partitions for series in last_ids}
    for series, partition_id, first_position, count in sorted(stats):
        offsets[series][partition_id] = last_ids[series] + 1 - first_position
        last_ids[series] += count

    when_clauses = " ".join(
        f"WHEN '{series}' THEN array({', '.join(f'{offset}L' for offset in series_offsets)})"
        for series, series_offsets in offsets.items()
    )
    sequential_id = F.expr(
        f"_place + (CASE {series_col} {when_clauses} END)[{_PARTITION_ID_SQL}]"
    )
    return indexed.withColumn(id_col, sequential_id).drop("_place"), last_ids
