"""With broadcast joins disabled, no task receives all laps of a hot car, driver or track key."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.models import pit_laps
from pitwall.operators.fleet import lap_details
from pitwall.operators.timing import instant
from pitwall.plans.heavy_hitters import find_hot_keys, skew_join
from pitwall.schema import TABLES
from pitwall.session import SMALL_BYTES
from pitwall.sources.database import Database
from pitwall.sources.scratch import materialize
from pitwall.sources.tables import SourceFolder
from tests import worlds
from tests.compare import assert_same_rows, collect_rows
from tests.one_by_one import ReferenceDatabase
from tests.work import measuring

N_LAPS = 8000
# A timestamp within the range covered by the `race_length` query.
RACE_START = datetime(2024, 1, 8)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins, and AQE partition coalescing because it would hide skew."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="module")
def skewed_world():
    """Build a dataset where one driver, car and track each have over half of the stored and incoming laps."""
    rng = random.Random(2)
    dataset = worlds.make_small_dataset()
    for name, column in [
        ("driver", "driver_name"),
        ("car", "car_name"),
        ("track", "track_name"),
    ]:
        dataset[name] += [
            dataset[name][0] | {f"id_{name}": n, column: f"No. {n}"}
            for n in range(5, 80)
        ]

    def sample_ids():
        return {
            f"id_{name}": rng.choice([1, 1, rng.randrange(5, 80)])
            for name in ("driver", "car", "track")
        }

    times = [datetime(2024, 1, 1) + timedelta(hours=n) for n in range(N_LAPS)]
    dataset["lap"] = [
        dataset["lap"][0] | sample_ids() | dict(id_lap=n, date_time=time)
        for n, time in enumerate(times)
    ]
    dataset["lap_feed"] = [
        sample_ids()
        | dict(
            seq=n,
            batch_id=n,
            received_at=time,
            date_time=f"{time:%Y-%m-%d %H}:30:00",
            laptime="00:01:30",
        )
        for n, time in enumerate(times)
    ]
    delete_request = dict(
        seq=1,
        received_at=times[N_LAPS // 2],
        verb="delete",
        entity="driver",
        id_driver=1,
    )
    dataset["catalog_change"] = [delete_request]
    race_length_args = dict(
        start_time=times[9], end_time=times[-9], id_driver=1, track_name="North"
    )
    share_args = dict(id_track=1, drivetrain="RWD")
    dataset["lookup_call"] = [
        dict(seq=1, kind="race_length", **race_length_args),
        dict(seq=2, kind="drivetrain_share", **share_args),
    ]
    return {
        name: worlds.to_arrow_table(name, rows).to_pylist()
        for name, rows in dataset.items()
    }


@pytest.fixture(scope="module")
def skewed_dir(skewed_world, tmp_path_factory):
    return worlds.write(skewed_world, tmp_path_factory.mktemp("skewed"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_plain_join_and_distributes_hot_unmatched_and_null_keys(
    spark, no_broadcasts, how
):
    key_expr = "CASE id % 10 DIV 3 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS key"
    fact_df = materialize(spark.range(4000).selectExpr("id", key_expr))
    lookup_df = materialize(
        spark.range(3000).selectExpr("id AS key", "nullif(id % 7, 0) AS value")
    )
    with measuring(spark) as plain_join_metrics:
        expected = collect_rows(fact_df.join(lookup_df, "key", how))
    with measuring(spark) as skew_join_metrics:
        assert_same_rows(skew_join(fact_df, lookup_df, ["key"], how), expected)
    assert (
        skew_join_metrics.busiest_task < 1100 and plain_join_metrics.busiest_task > 1500
    )


def test_hot_key_count_is_bounded_for_high_cardinality_input(spark):
    keys_df = spark.range(50_000).select(F.expr("if(id % 50 = 0, -1, id) AS key"))
    hot_keys = collect_rows(find_hot_keys(keys_df, ["key"]))
    assert (-1,) in hot_keys and len(hot_keys) == 4 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_pit_lap_training_and_scoring_avoid_track_skew(
    spark, skewed_dir, no_broadcasts, tmp_path
):
    tables = SourceFolder(spark, skewed_dir)
    with measuring(spark) as metrics:
        pit_laps.train(tables["lap"], tables, tmp_path)
        assert len(pit_laps.score(tables["lap"], tables, tmp_path).collect()) == N_LAPS
    assert 0 < metrics.busiest_task < N_LAPS / 5


def test_lap_details_distributes_hot_keys_in_all_three_joins(
    spark, skewed_dir, no_broadcasts
):
    with measuring(spark) as metrics:
        assert len(lap_details(SourceFolder(spark, skewed_dir)).collect()) == N_LAPS
    assert 0 < metrics.busiest_task < N_LAPS / 5


def test_full_replay_avoids_skew_when_hot_driver_is_deleted_mid_feed(
    spark, skewed_world, skewed_dir, no_broadcasts, configure
):
    configure({SMALL_BYTES.key: 0})
    db = Database.sandbox(spark, skewed_dir)
    logs = SourceFolder(spark, skewed_dir)
    expected = ReferenceDatabase(skewed_world)
    with measuring(spark) as metrics:
        results_df = jobs.replay_all_writes(
            db, logs["lap_feed"], logs["lap_ruling"], logs["catalog_change"]
        )
    assert 0 < metrics.busiest_task < N_LAPS / 2
    assert_same_rows(results_df, expected.replay(skewed_world))
    expected.assert_stored_in(db, *TABLES)
