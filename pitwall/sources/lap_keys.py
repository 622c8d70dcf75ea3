"""Bucketed index of all stored lap keys, used to check feeds of any size against the unique constraint.

Only incoming keys are shuffled; stored keys are already bucketed. A commit appends a row with a count
of 1 for each inserted key and -1 for each deleted key. Compaction nets these counts out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.schema import LAP, LAP_KEY
from pitwall.sources.buckets import BucketSpec
from pitwall.sources.months import (
    LAP_MONTH,
    LAP_SECOND,
    with_layout_columns,
    prefilter_laps_by_time,
)
from pitwall.sources.scratch import materialize
from pitwall.sources.store import Store, Write

LAP_KEYS = "lap_keys"


def lap_key_writes(laps: DataFrame, n_buckets: int) -> dict[str, Write]:
    """Build the key index write for `laps`, weighting each row by `n_laps`."""
    key_counts = with_layout_columns(
        _net_key_counts(laps.repartition(n_buckets, *LAP_KEY))
    )
    layout = {
        "partition_by": LAP_MONTH,
        "sort_by": [LAP_SECOND],
        "buckets": BucketSpec(n_buckets, LAP_KEY),
    }
    return {LAP_KEYS: Write(key_counts, sums=["n_laps"], **layout)}


@dataclass(frozen=True)
class KeyIndex:
    store: Store

    def holders(self, incoming_laps: DataFrame) -> DataFrame:
        """Return the key and id of each stored lap that matches an incoming key, pruning the scan by time."""
        with self.store.bucketed(LAP_KEYS) as stored_keys:
            candidates = prefilter_laps_by_time(
                stored_keys, incoming_laps, "date_time", "date_time"
            )
            matches = materialize(
                candidates.join(incoming_laps.select(*LAP_KEY), LAP_KEY, "left_semi")
            )
        return _net_key_counts(matches).drop("n_laps")


def _net_key_counts(keys: DataFrame) -> DataFrame:
    return (
        keys.groupBy(*LAP_KEY, LAP.id)
        .agg(F.sum("n_laps").alias("n_laps"))
        .filter("n_laps != 0")
    )
