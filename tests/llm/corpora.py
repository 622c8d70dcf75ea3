"""Helpers for building small test corpora. All words, names, numbers and insults in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall.llm.tables import SCHEMAS
from tests.compare import assert_same_rows

_SYLLABLES = "ba ko mi ru te sha lo ni ve da su pe qui zo an el".split()
LONG_DOC_WORD_COUNT = 60_000
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS",
    "é É\xa0😀 \x00 a\x00",
    "x" * 5000,
    "a " * 300,
]


def words(seed: object, word_count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(seed: object, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def _to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are filled with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name]).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def write(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def assert_rows_match_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the rows match the SQL output, comparing only the columns that the SQL returns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = connection.execute(sql)
        assert_same_rows(
            result.select([name for name, *_ in expected.description]),
            expected.fetchall(),
        )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
