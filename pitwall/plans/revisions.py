"""Incrementally recompute a pipeline after a small input change, at a cost proportional to the change.

Each step computes a table group by group. A full run computes all groups. An incremental run recomputes
only those that the caller reports as affected, and reuses the full run's rows for all other groups.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.joins import prefilter_by_keys
from pitwall.plans.sizes import is_small
from pitwall.sources.scratch import materialize

# Filters an input to the groups being computed.
type Narrow = Callable[[DataFrame], DataFrame]


class StepResult(NamedTuple):
    """A step's full output (`rows`), the rows this run computed (`fresh`), and those it replaced (`stale`)."""

    rows: DataFrame
    fresh: DataFrame
    stale: DataFrame


class Run:
    """A full run, or an incremental run based on `full_run`, whose scratch tables must still exist."""

    def __init__(self, full_run: Run | None = None):
        self._full = full_run
        self._tables: dict[str, DataFrame] = {}

    def step(
        self,
        name: str,
        compute: Callable[[Narrow], DataFrame],
        get_affected_keys: Callable[[], DataFrame],
    ) -> StepResult:
        """Run a step. Only incremental runs call `get_affected_keys`; `compute` must output those keys."""
        if self._full is None:
            result = self._tables[name] = materialize(compute(lambda df: df))
            return StepResult(result, result, result.limit(0))

        baseline = self._full._tables[name]
        keys_df = materialize(get_affected_keys())
        if keys_df.isEmpty():
            return StepResult(baseline, baseline.limit(0), baseline.limit(0))
        can_broadcast = is_small(keys_df)
        lookup_df = F.broadcast(keys_df) if can_broadcast else keys_df

        def filter_affected(df: DataFrame) -> DataFrame:
            candidates = (
                df if can_broadcast else prefilter_by_keys(df, keys_df, keys_df.columns)
            )
            return candidates.join(lookup_df, keys_df.columns, "left_semi")

        fresh = materialize(compute(filter_affected))
        return StepResult(
            baseline.join(lookup_df, keys_df.columns, "left_anti").unionByName(fresh),
            fresh,
            filter_affected(baseline),
        )


def symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Each input must be free of duplicates."""
    return (
        before.unionByName(after)
        .groupBy(*before.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )
