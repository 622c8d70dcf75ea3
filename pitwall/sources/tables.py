"""Read tables and logs from Parquet with their declared schemas."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pitwall.schema import declared_schema


class Tables(Protocol):
    """Interface for looking up tables by name, such as a `Database`, a `SourceFolder` or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from the files or has a different type."""


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(declared_schema(name)).parquet(path)


def read_with_schema_check(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Like `read_with_schema`, but fail on type mismatches and on missing columns, which Spark reads as null."""
    df = read_with_schema(spark, path, name)
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{column} must be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in df.dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{path} is not a {name} table: {'; '.join(mismatches)}")
    return df


class SourceFolder:
    """A directory that stores each table or log as `<name>.parquet`, either a file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_with_schema(self.spark, self.path(name), name)

    def verified(self, name: str) -> DataFrame:
        return read_with_schema_check(self.spark, self.path(name), name)
