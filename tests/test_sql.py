"""Test that the SQL functions use precomputed aggregates and read the latest commit."""

import time
from unittest import mock

import pytest
from pyspark.sql import functions as F

from pitwall import desk, sql
from pitwall.queries import lookups
from pitwall.sources.database import Changes, Database
from tests import worlds
from tests.compare import assert_matches_sql
from tests.one_by_one import ReferenceDatabase, in_order, parse_lap
from tests.stops import Stopped, stopping
from tests.work import measuring

CALLS = """SELECT race_total_ms(2, '2024-03-01', '2024-04-30 23:59:59', 'North'),
    string(drivetrain_share(1, 'FWD')), count_cars('V8', true, 'RWD', 4000), (SELECT count(*) FROM lap)"""
APRIL_LAP = dict(
    id_driver=2,
    id_track=1,
    id_car=2,
    date_time="2024-04-02 08:00:00",
    laptime="00:00:10",
)


def test_sql_functions_match_reference_at_each_stage(
    spark, odd_world, odd_dir, tmp_path
):
    results_df = lookups.sql_calls_across_commits(spark, odd_dir)
    reference_db = ReferenceDatabase(odd_world)
    stages = [
        {},
        {
            "lap_feed": lambda lap: reference_db.insert("lap", parse_lap(lap)),
            "lap_deletion": reference_db.delete_if_asked,
        },
        {
            "catalog_edit": lambda edit: edit["entity"] in ("track", "car")
            and reference_db.edit(edit)
        },
    ]
    for stage, handlers in enumerate(stages):
        for name, handler in handlers.items():
            for request in in_order(odd_world[name]):
                handler(request)
        tables = {
            name: list(rows.values()) for name, rows in reference_db.tables.items()
        }
        data_dir = worlds.write(odd_world | tables, tmp_path / str(stage))
        stage_df = results_df.filter(F.col("stage") == stage).drop("stage")
        assert (
            assert_matches_sql(stage_df, data_dir, lookups.ANSWERS_IN_NUMBERS_SQL) > 0
        )


@pytest.mark.parametrize("totals", [True, False], ids=["stored totals", "no totals"])
def test_queries_see_completed_commits_but_not_interrupted_ones(
    spark, club_dir, tmp_path, totals
):
    sql.register(spark, Database.create(spark, club_dir, tmp_path, totals))
    snapshot_df = spark.sql(CALLS)
    with stopping(), pytest.raises(Stopped):
        desk.insert_lap(Database(spark, tmp_path), **APRIL_LAP)
    assert spark.sql(CALLS).first() == (179987, "33.33", 1, 9)

    desk.insert_lap(Database(spark, tmp_path), **APRIL_LAP)
    desk.update(Database(spark, tmp_path), "car", 1, drivetrain="FWD")
    assert spark.sql(CALLS).first() == (189987, "85.71", 0, 10)
    assert snapshot_df.first() == (179987, "33.33", 1, 9)


def test_external_commits_become_visible_on_refresh_or_by_polling(
    spark, club_dir, tmp_path
):
    db = Database.create(spark, club_dir, tmp_path)
    session = sql.register(spark, db)
    count_query = "SELECT count(*) FROM lap_changes"
    with mock.patch("pitwall.sources.store.commit_listeners", []):
        desk.delete_lap(db, 4)
        assert spark.sql(count_query).first() == (0,) and session.sql(
            count_query
        ).first() == (1,)
        session.poll(0.05)
        desk.delete_lap(db, 5)
    deadline = time.monotonic() + 60
    while spark.sql(count_query).first() != (2,):
        assert time.monotonic() < deadline
    session.close()
    assert spark.sql(CALLS).first() == (None, "25.00", 1, 7)


def test_calls_on_columns_skip_laps_and_read_minute_totals_only_for_boundary_months(
    spark, club_dir, tmp_path
):
    db = Database.create(spark, club_dir, tmp_path)
    laps_df = worlds.history(spark, 52_000, 1200)
    db.apply(Changes(laps_df, append={"lap": laps_df}, high_water={"lap": 10**6}))
    sql.register(spark, db)
    start = "2020-01-10 01:20:30"
    end = "2021-12-10 07:00:00"
    with measuring(spark) as metrics:
        totals = spark.sql(
            f"SELECT race_total_ms(id_driver, '{start}', '{end}', 'North') FROM driver"
        ).collect()
    # Allow for the per-minute totals of two of the 24 months, plus the daily totals of four drivers.
    assert metrics.read < 2 * 31 * 72 + 4 * 730 + 200 and metrics.shuffled < 100
    expected = (
        laps_df.filter(F.col("date_time").between(start, end))
        .agg(F.sum("laptime_ms"))
        .first()[0]
    )
    assert sum(total for (total,) in totals) == expected
