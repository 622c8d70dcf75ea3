"""Resolve requests for unique names and flags, and assign ids to the inserted rows.

Requests are processed in `seq` order, and a failed request does not block later ones. A removal releases
a name and starts a new ownership period (`tenure`). A name has at most one owner per period, so requests
only conflict within a period, and the stored owner only matters in the first.

Names are compared exactly unless the database has a collation. In that case `normalize_by_collation` first maps
equivalent names to a canonical spelling. This is used only for comparison: rows keep their names as submitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.first_come import find_losing_contenders
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.joins import as_of_join, union_by_name
from pitwall.plans.numbering import assign_sequential_ids_by_series
from pitwall.schema import CATALOG, NATIONALITY, TABLES, Table
from pitwall.sources.database import name_collation
from pitwall.sources.scratch import materialize
from pitwall.sources.tables import Tables

_REQUEST_COLUMNS = ["table_name", "seq", "name", "flag"]
_CLAIM_KEY = ["scope", "text"]


def get_named_rows(stored: Tables, tables: Iterable[Table]) -> DataFrame:
    """Return `table_name`, `row_id`, `name` and `flag` for every row, with trailing spaces trimmed."""
    return union_by_name(
        stored[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS row_id",
            f"rtrim({table.name_column or 'NULL'}) AS name",
            f"rtrim({'flag_url' if table is NATIONALITY else 'NULL'}) AS flag",
        )
        for table in tables
    )


def claim_names(
    requests: DataFrame,
    stored: Tables,
    high_water_marks: Mapping[str, int],
    removals: DataFrame | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Determine which requests insert a row into the tables listed in `high_water_marks`.

    Requests and removals have `table_name`, `seq`, `name` and, for countries, `flag`. A country
    needs a flag to be inserted. Requests without a name, such as for engines, never conflict.
    Returns the requests with `added` and `row_id`, and the updated high-water marks. `row_id`
    identifies the row that owns the name immediately after the request, or is null if none does.
    """
    stored_names = get_named_rows(stored, map(TABLES.get, high_water_marks))
    input_dfs = [
        requests.select(*_REQUEST_COLUMNS),
        stored_names,
        *([] if removals is None else [removals]),
    ]
    claims = materialize(
        _build_claims(
            *normalize_by_collation(input_dfs, ["name", "flag"], name_collation(stored))
        )
    )
    winners = _find_winning_requests(
        claims, has_countries=NATIONALITY.name in high_water_marks
    )
    inserted, updated_marks = assign_sequential_ids_by_series(
        winners, "table_name", ["contender"], "new_id", high_water_marks
    )
    row_id_sql = "coalesce(stored_id, if(contender <= seq, new_id, NULL)) AS row_id"
    return (
        _with_winner(claims, inserted).selectExpr(
            *_REQUEST_COLUMNS, row_id_sql, "contender <=> seq AS added"
        ),
        updated_marks,
    )


def resolve_name_claims(
    requests: DataFrame,
    stored_names: DataFrame,
    removals: DataFrame,
    has_countries: bool,
) -> DataFrame:
    """Resolve requests like `claim_names`, against `get_named_rows` output, without id assignment or collation.

    The name's owner right after a request is identified by `stored_id`, or else by its insert's `seq` in `added_at`.
    """
    claims = materialize(_build_claims(requests, stored_names, removals))
    resolved = _with_winner(claims, _find_winning_requests(claims, has_countries))
    return resolved.selectExpr(
        *requests.columns,
        "stored_id",
        "if(contender <= seq, contender, NULL) AS added_at",
    )


def normalize_by_collation(
    dfs: Sequence[DataFrame], columns: Sequence[str], collation: str | None
) -> list[DataFrame]:
    """Map strings in `columns` that are equal under a Spark collation to one canonical spelling across `dfs`."""
    if collation is None:
        return list(dfs)
    values = union_by_name(
        df.select(F.explode(F.array(*columns)).alias("text")) for df in dfs
    ).dropna()
    spellings = materialize(values.distinct()).withColumn(
        "alike", F.collate("text", collation)
    )
    canonical_spellings = spellings.groupBy("alike").agg(F.min("text").alias("_first"))
    variants = materialize(
        spellings.join(canonical_spellings, "alike")
        .filter("text != _first")
        .drop("alike")
    )

    def normalize_column(df: DataFrame, column: str) -> DataFrame:
        joined = skew_join(df, variants.withColumnRenamed("text", column), [column])
        return joined.withColumn(column, F.coalesce("_first", column)).select(
            *df.columns
        )

    return [reduce(normalize_column, columns, df) for df in dfs]


def with_stored_track_names(calls: DataFrame, stored: Tables) -> DataFrame:
    """Replace each `track_name` with the stored spelling it matches under the database's collation, if any."""
    if (collation := name_collation(stored)) is None:
        return calls
    collation_key = F.collate(F.rtrim("track_name"), collation).alias("alike")
    tracks = stored["track"].select(collation_key, F.col("track_name").alias("_stored"))
    spellings = (
        calls.select("track_name")
        .distinct()
        .select("*", collation_key)
        .join(tracks, "alike")
    )
    joined = skew_join(calls, materialize(spellings.drop("alike")), ["track_name"])
    return joined.withColumn("track_name", F.coalesce("_stored", "track_name")).select(
        *calls.columns
    )


def find_name_collisions(stored: Tables, collation: str) -> DataFrame:
    """Find stored names and flags that duplicate those of an earlier row (`first_id`) under `collation`."""
    values = union_by_name(
        stored[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"'{key}' AS column_name",
            f"{table.id} AS row_id",
            f"{key} AS value",
        )
        for table in CATALOG
        for key in table.unique
    )
    collated = values.withColumn("alike", F.collate(F.rtrim("value"), collation))
    first_ids = collated.groupBy("column_name", "alike").agg(
        F.min("row_id").alias("first_id")
    )
    collisions = collated.join(first_ids, ["column_name", "alike"]).filter(
        "row_id > first_id"
    )
    return collisions.select(*values.columns, "first_id")


def _with_winner(claims: DataFrame, winners: DataFrame) -> DataFrame:
    """Left join each request's name claim to the request that wins that claim."""
    winning_claims = winners.withColumn("claim", F.explode("claims")).drop(
        "table_name", "claims"
    )
    return claims.filter("scope = table_name").join(winning_claims, "claim", "left")


def _find_winning_requests(claims: DataFrame, has_countries: bool) -> DataFrame:
    """Return the requests that win all their `claims`, with their `seq` as `contender`."""
    requests = claims.groupBy("table_name", "seq").agg(
        F.expr("array_distinct(array(min(claim), max(claim))) AS claims"),
        F.count("stored_id").alias("n_taken"),
    )
    is_country_sql = f"table_name = '{NATIONALITY.name}'"
    # Among requests with identical claims, only the earliest can succeed. Only countries can still conflict after this.
    earliest_requests = (
        requests.filter(f"n_taken = 0 AND size(claims) = if({is_country_sql}, 2, 1)")
        .groupBy("table_name", "claims")
        .agg(F.min("seq").alias("contender"))
    )
    if not has_countries:
        return earliest_requests
    earliest_requests = materialize(earliest_requests)
    country_requests = earliest_requests.filter(is_country_sql)
    rejected = find_losing_contenders(
        country_requests.selectExpr("contender", "explode(claims) AS claim")
    )
    return union_by_name(
        [
            earliest_requests.filter(f"NOT {is_country_sql}"),
            country_requests.join(rejected, "contender", "left_anti"),
        ]
    )


def _unpivot_claim_keys(df: DataFrame) -> DataFrame:
    """Unpivot each row into one row for its name, scoped to its table, and one for its flag if present."""
    unpivoted = df.selectExpr(
        "*", "stack(2, table_name, name, 'flag', flag) AS (scope, text)"
    )
    return unpivoted.filter("scope = table_name OR text IS NOT NULL")


def _build_claims(
    requests: DataFrame, stored_names: DataFrame, removals: DataFrame | None = None
) -> DataFrame:
    """Build a `claim` on one ownership period for each requested name or flag, with its owner's `stored_id`."""
    requested_keys = _unpivot_claim_keys(requests)
    if removals is None:
        requested_keys = requested_keys.withColumn("tenure", F.lit(None).cast("bigint"))
    else:
        released_keys = _unpivot_claim_keys(removals).selectExpr(
            *_CLAIM_KEY, "seq", "seq AS tenure"
        )
        requested_keys = as_of_join(
            requested_keys, released_keys, _CLAIM_KEY, "seq", "tenure", identity="seq"
        )
    stored_keys = _unpivot_claim_keys(stored_names).selectExpr(*_CLAIM_KEY, "row_id")
    # For example, "team 17:Apex" for a name released at seq 17, or "car_engine 42" for a request with no name.
    claim_sql = "concat(scope, ' ', coalesce(concat(ifnull(string(tenure), ''), ':', text), string(seq)))"
    return requested_keys.join(stored_keys, _CLAIM_KEY, "left").selectExpr(
        *requests.columns,
        "scope",
        f"{claim_sql} AS claim",
        "if(tenure IS NULL, row_id, NULL) AS stored_id",
    )
