"""Read and write bucketed Parquet, which Spark can join on the bucket key without a shuffle.

Spark only tracks bucketing in its catalog, so each read or write registers a temporary external table.
Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    count: int
    key: Sequence[str]


def write_buckets(
    df: DataFrame,
    path: str,
    buckets: BucketSpec,
    partition_by: str,
    sort_by: Sequence[str],
) -> None:
    """Write one sorted file per partition and bucket into a new folder."""
    writer = df.repartition(buckets.count, *buckets.key).write.partitionBy(partition_by)
    with _temporary_table_name(df.sparkSession) as name:
        writer.bucketBy(buckets.count, *buckets.key).sortBy(*sort_by).saveAsTable(
            name, "parquet", path=path
        )


@contextmanager
def read_buckets(
    spark: SparkSession,
    path: str,
    folders: Sequence[str],
    schema: StructType,
    buckets: BucketSpec,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of the given `a=1/b=2` partitions under `path`, valid only within the context."""
    partitions = [
        dict(level.split("=") for level in folder.split("/")) for folder in folders
    ]
    specs = [
        ", ".join(f"{column} = '{value}'" for column, value in part.items())
        for part in partitions
    ]
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {path!r}
            PARTITIONED BY ({", ".join(partitions[0])})
            CLUSTERED BY ({", ".join(buckets.key)}) INTO {buckets.count} BUCKETS"""
        )
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(f'PARTITION ({spec})' for spec in specs)}"
        )
        yield spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"pitwall_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
