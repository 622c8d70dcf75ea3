"""Adapt query plans to the estimated size of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import SMALL_BYTES, shuffle_partitions


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, which Spark also uses to choose broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    return estimated_bytes(df) < SMALL_BYTES.of(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would automatically broadcast `df` in a join."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, since Spark would otherwise base parallelism on the small input size."""
    spark = df.sparkSession
    n_partitions = (
        spark.sparkContext.defaultParallelism
        if is_small(df)
        else shuffle_partitions(spark)
    )
    return df.repartition(n_partitions, *keys)
