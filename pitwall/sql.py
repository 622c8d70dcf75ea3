"""Spark SQL views over the stored tables and SQL functions for common lookups.

    SELECT race_length(7, '2024-03-05 13:00', '2024-03-05 15:00', 'North Ring');
    SELECT time_gap(time1, time2), drivetrain_share(id_track, 'RWD') FROM questions;
    SELECT * FROM filter_cars('V8', true, 'RWD', 4000, max_weight => 1300);

`race_total_ms` returns `race_length` in exact milliseconds, and `count_cars` counts the rows of `filter_cars`.
Spark inlines these SQL functions, so a call on columns is planned as a join rather than run row by row. They
read the database's precomputed `lap_totals` when available and refresh on new commits; see `register`.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.clock import format_duration_sql, millis_between_sql
from pitwall.functions.numbers import percentage_sql
from pitwall.operators import car_search
from pitwall.operators.fleet import drivetrain_totals
from pitwall.plans.joins import union_by_name
from pitwall.schema import DRIVETRAINS, TABLES
from pitwall.session import run_concurrently
from pitwall.sources.database import (
    Database,
    has_lap_totals,
    lap_totals,
    laps_by_month,
    name_collation,
)
from pitwall.sources.lap_changes import LAP_CHANGES
from pitwall.sources.lap_totals import (
    CAR_COUNTS,
    DAY_TOTALS,
    INSTANT_TOTALS,
    MINUTE_TOTALS,
    epoch_day_sql,
    epoch_minute_sql,
)
from pitwall.sources.months import LAP_MONTH, distinct_months
from pitwall.sources.store import commit_listeners
from pitwall.sources.tables import Tables

_CREATE_FUNCTION = "CREATE OR REPLACE TEMPORARY FUNCTION"

_CLOCK_READING_DDL = f"""{_CREATE_FUNCTION} clock_reading(millis BIGINT) RETURNS STRING
    COMMENT 'A duration as HH:mm:ss.SSS on a 24-hour clock'
    RETURN {format_duration_sql("millis")}"""

_TIME_GAP_DDL = f"""{_CREATE_FUNCTION} time_gap(time1 TIMESTAMP_NTZ, time2 TIMESTAMP_NTZ) RETURNS STRING
    COMMENT 'The first instant minus the second, as a clock reading'
    RETURN clock_reading({millis_between_sql("time1", "time2")})"""

# Day rollups join on `any_month`, and minute and instant rollups on `end_month`; the unused column holds this
# sentinel. This lets Spark prune minute and instant partitions for months where no queried range starts or ends.
_SENTINEL_MONTH = "DATE '0001-01-02'"

# Split each range into whole days per month, minutes of its first and last day, and instants of its first and
# last minute. A call then joins only a few rollup rows, regardless of how many laps the driver has.
_RACE_TOTAL_DDL = f"""{_CREATE_FUNCTION} race_total_ms(
        id_driver BIGINT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, track_name STRING)
    RETURNS BIGINT
    COMMENT 'Total lap time of a driver on a track in a range of time, or null without laps'
    RETURN (
        SELECT if(sum(totals.n_laps) > 0, sum(totals.total_ms), NULL)
        FROM (SELECT *, stack(5,
                  'day', {epoch_day_sql("month")}, first_day, last_day,
                  'minute', if(month = first_month, first_day, NULL), first_minute, last_minute,
                  'minute', if(month = last_month AND last_day != first_day, last_day, NULL),
                      first_minute, last_minute,
                  'instant', if(month = first_month, first_minute, NULL), NULL, NULL,
                  'instant', if(month = last_month AND last_minute != first_minute, last_minute, NULL),
                      NULL, NULL
                  ) AS (unit, filed_under, after, before)
              FROM (SELECT *, explode(filter({{months}}, m -> m BETWEEN first_month AND last_month)) AS month
                    FROM (SELECT race_total_ms.id_driver AS driver, rtrim(race_total_ms.track_name) AS name,
                              start_time AS first_at, end_time AS last_at,
                              {epoch_minute_sql("start_time")} AS first_minute,
                              {epoch_minute_sql("end_time")} AS last_minute,
                              {epoch_day_sql("start_time")} AS first_day, {epoch_day_sql("end_time")} AS last_day,
                              trunc(CAST(start_time AS DATE), 'MONTH') AS first_month,
                              trunc(CAST(end_time AS DATE), 'MONTH') AS last_month)
                    JOIN track_names ON collate(known_as, '{{collation}}') = name)
             ) AS parts
        JOIN lap_time_totals AS totals
            ON totals.id_driver = parts.driver AND totals.id_track = parts.id_track
            AND totals.any_month = if(parts.unit = 'day', parts.month, {_SENTINEL_MONTH})
            AND totals.end_month = if(parts.unit = 'day', {_SENTINEL_MONTH}, parts.month)
            AND totals.unit = parts.unit AND totals.filed_under = parts.filed_under
        WHERE parts.month <= parts.last_month AND if(totals.instant IS NOT NULL,
            totals.instant BETWEEN parts.first_at AND parts.last_at,
            totals.number > parts.after AND totals.number < parts.before))"""

_RACE_LENGTH_DDL = f"""{_CREATE_FUNCTION} race_length(
        id_driver BIGINT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, track_name STRING)
    RETURNS STRING
    COMMENT 'The result of race_total_ms as a clock reading'
    RETURN clock_reading(race_total_ms(id_driver, start_time, end_time, track_name))"""

_SHARE_OR_ZERO_DDL = f"""{_CREATE_FUNCTION} share_or_zero(shares MAP<STRING, DECIMAL(15, 2)>, code STRING)
    RETURNS DECIMAL(15, 2)
    RETURN if(shares IS NULL, NULL, coalesce(try_element_at(shares, code), 0))"""

_SHARE_MAP_ENTRIES = ", ".join(
    f"'{code}', {percentage_sql(code, 'n_all')}" for code in DRIVETRAINS
)
_DRIVETRAIN_SHARE_DDL = f"""{_CREATE_FUNCTION} drivetrain_share(id_track BIGINT, drivetrain STRING)
    RETURNS DECIMAL(15, 2)
    COMMENT 'Percentage of the laps of a track driven with a drivetrain, or null without laps'
    RETURN share_or_zero(
        (SELECT first(map({_SHARE_MAP_ENTRIES})) FROM drivetrain_counts AS counts
         WHERE counts.id_track = drivetrain_share.id_track),
        rtrim(drivetrain))"""

_BOUND_PARAMS = ", ".join(
    f"{name} INT DEFAULT {value}" for name, value in car_search.DEFAULT_BOUNDS.items()
)
_SEARCH_PARAMS = f"engine_type STRING, turbo BOOLEAN, drivetrain STRING, displacement INT, {_BOUND_PARAMS}"
_FILTER_CARS_DDL = f"""{_CREATE_FUNCTION} filter_cars({_SEARCH_PARAMS}) RETURNS TABLE (id_car BIGINT)
    COMMENT 'The cars that meet a specification; a null argument matches nothing'
    RETURN SELECT id_car FROM car_specifications WHERE {car_search.search_predicate_sql("filter_cars")}"""

# Number of salt buckets for the pre-aggregated car counts. Salting spreads a popular specification across
# tasks to reduce join skew.
_LANES = 16
_COUNT_CARS_DDL = f"""{_CREATE_FUNCTION} count_cars({_SEARCH_PARAMS}) RETURNS BIGINT
    COMMENT 'The number of cars that meet a specification; a null argument matches nothing'
    RETURN coalesce((
        SELECT sum(count) FROM (
            SELECT struct({", ".join(f"count_cars.{n} AS {n}" for n in car_search.ARGUMENTS)}) AS search,
                explode(sequence(0, {_LANES - 1})) AS lane)
        JOIN car_counts USING (lane) WHERE {car_search.search_predicate_sql("search")}), 0)"""


class LookupRegistry:
    """Manages the temporary views and functions that `register` creates in a Spark session."""

    def __init__(self, spark: SparkSession, tables: Tables):
        self.spark = spark
        self._stored = (
            Database(spark, tables.folder) if isinstance(tables, Database) else tables
        )
        self._race_total: str | None = None
        self._busy = threading.RLock()
        self._closed = threading.Event()
        self._offer_views()
        run_concurrently(
            spark,
            spark.sql,
            [_CLOCK_READING_DDL, _SHARE_OR_ZERO_DDL, _FILTER_CARS_DDL, _COUNT_CARS_DDL],
        )
        run_concurrently(
            spark, spark.sql, [_TIME_GAP_DDL, _RACE_LENGTH_DDL, _DRIVETRAIN_SHARE_DDL]
        )

    def sql(self, statement: str, **dataframes: DataFrame) -> DataFrame:
        """Refresh all views to the latest commit from any application, then run `spark.sql`."""
        with self._busy:
            self.refresh()
            return self.spark.sql(statement, **dataframes)

    def refresh(self) -> None:
        """Refresh the views to the latest commit. Costs one file existence check if they are up to date."""
        with self._busy:
            if self.follows() and self._stored.store.is_outdated():
                self._stored = Database(self.spark, self._stored.folder)
                self._offer_views()

    def follows(self) -> str | None:
        """Return the tracked database's URI, or None if there is none, the registry is closed or Spark stopped."""
        is_open = not self._closed.is_set() and self.spark.sparkContext._jsc is not None
        return (
            self._stored.store.uri
            if is_open and isinstance(self._stored, Database)
            else None
        )

    def poll(self, seconds: float) -> None:
        """Refresh periodically in a background thread for as long as the views track a database."""

        def refresh_loop() -> None:
            while not self._closed.wait(seconds) and self.follows():
                self.refresh()

        threading.Thread(
            target=refresh_loop, name="pitwall-sql-refresh", daemon=True
        ).start()

    def close(self) -> None:
        """Stop refreshing and leave the views pinned to their current commit."""
        with self._busy:
            self._closed.set()

    def _offer_views(self) -> None:
        tables = self._stored
        collation = name_collation(self._stored) or "UTF8_BINARY"
        views = {name: tables[name] for name in TABLES}
        totals = lap_totals(tables)
        counts = drivetrain_totals(totals[CAR_COUNTS], views["car"], ["id_track"])
        views |= _build_car_views(views) | {
            "track_names": views["track"].selectExpr(
                "id_track", "rtrim(track_name) AS known_as"
            ),
            "lap_time_totals": _build_lap_time_rollups(totals),
            "drivetrain_counts": counts.filter("n_all > 0"),
        }
        if isinstance(tables, Database):
            views[LAP_CHANGES] = tables.lap_changes()
        if has_lap_totals(tables):
            months = sorted(tables.store.partitions(DAY_TOTALS))
        else:
            months = distinct_months(laps_by_month(tables))

        for name, df in views.items():
            df.createOrReplaceTempView(name)
        months_sql = f"CAST(array({str(months)[1:-1]}) AS ARRAY<DATE>)"
        if (
            ddl := _RACE_TOTAL_DDL.format(months=months_sql, collation=collation)
        ) != self._race_total:
            self.spark.sql(ddl)
            self._race_total = ddl


_registered: dict[SparkSession, LookupRegistry] = {}


def register(
    spark: SparkSession, tables: Tables, poll_seconds: float | None = None
) -> LookupRegistry:
    """Register the tables as temporary views and the lookups as temporary functions, replacing existing ones.

    A database only needs to be registered once. Each statement sees all prior commits from this application.
    Commits from other applications are visible when using the returned registry's `sql` method, or after
    the next poll if `poll_seconds` is set. A DataFrame stays pinned to the snapshot its statement saw.
    """
    if spark in _registered:
        _registered.pop(spark).close()
    if _refresh_on_commit not in commit_listeners:
        commit_listeners.append(_refresh_on_commit)
    registry = _registered[spark] = LookupRegistry(spark, tables)
    if poll_seconds:
        registry.poll(poll_seconds)
    return registry


def register_car_search(spark: SparkSession, tables: Tables) -> None:
    """Register only `filter_cars` and `count_cars`, over the current snapshot of cars and engines."""
    for name, df in _build_car_views(tables).items():
        df.createOrReplaceTempView(name)
    run_concurrently(spark, spark.sql, [_FILTER_CARS_DDL, _COUNT_CARS_DDL])


def evaluate_calls(calls: DataFrame) -> DataFrame:
    """Evaluate a log of lookup calls with the functions from `register`, returning the results as strings."""
    exprs_by_kind = {
        "race_length": "race_length(id_driver, start_time, end_time, track_name)",
        "time_gap": "time_gap(time1, time2)",
        "drivetrain_share": "CAST(drivetrain_share(id_track, drivetrain) AS STRING)",
    }
    queries = [
        f"SELECT seq, kind, {expr} AS answer FROM {{calls}} WHERE kind = '{kind}'"
        for kind, expr in exprs_by_kind.items()
    ]
    return calls.sparkSession.sql(" UNION ".join(queries), calls=calls)


def evaluate_numeric_calls(calls: DataFrame) -> DataFrame:
    """Evaluate the lookups that depend on stored data, returning `total_ms`, `percentage` or `n_cars`.

    Null car search bounds fall back to their defaults.
    """
    bounds = [
        f"coalesce({name}, {value})"
        for name, value in car_search.DEFAULT_BOUNDS.items()
    ]
    exprs_by_kind = {
        "race_length": "race_total_ms(id_driver, start_time, end_time, track_name) AS total_ms",
        "drivetrain_share": "drivetrain_share(id_track, drivetrain) AS percentage",
        "car_search": f"count_cars({', '.join([*car_search.SPECIFICATION, *bounds])}) AS n_cars",
    }
    return union_by_name(
        calls.sparkSession.sql(
            f"SELECT seq, kind, {expr} FROM {{calls}} WHERE kind = '{kind}'",
            calls=calls,
        )
        for kind, expr in exprs_by_kind.items()
    ).distinct()


def _refresh_on_commit(uri: str) -> None:
    for registry in list(_registered.values()):
        if registry.follows() == uri:
            registry.refresh()


def _build_lap_time_rollups(totals: Tables) -> DataFrame:
    """Union the day, minute and instant lap time rollups, each keyed by its next coarser time bucket."""
    any_month_keys = [f"{LAP_MONTH} AS any_month", f"{_SENTINEL_MONTH} AS end_month"]
    end_month_keys = [f"{_SENTINEL_MONTH} AS any_month", f"{LAP_MONTH} AS end_month"]
    day_expr = "floor(minute / 1440)"
    exprs_by_table = {
        DAY_TOTALS: [
            *any_month_keys,
            "'day' AS unit",
            f"{epoch_day_sql(LAP_MONTH)} AS filed_under",
            "day AS number",
        ],
        MINUTE_TOTALS: [
            *end_month_keys,
            "'minute' AS unit",
            f"{day_expr} AS filed_under",
            "minute AS number",
        ],
        INSTANT_TOTALS: [
            *end_month_keys,
            "'instant' AS unit",
            f"{epoch_minute_sql('instant')} AS filed_under",
        ],
    }
    return union_by_name(
        totals[name].selectExpr("*", *exprs) for name, exprs in exprs_by_table.items()
    )


def _build_car_views(tables: Tables) -> dict[str, DataFrame]:
    cars = car_search.car_specifications(tables["car"], tables["car_engine"])
    salt = F.pmod(F.hash("curb_weight", "bhp"), F.lit(_LANES)).alias("lane")
    counts = (
        cars.groupBy(*car_search.SPECIFICATION, "curb_weight", "bhp")
        .count()
        .select("*", salt)
    )
    return {"car_specifications": cars, "car_counts": counts}
