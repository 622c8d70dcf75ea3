"""Check the physical plan properties that jobs need to scale to a very large lap table."""

import re
from datetime import datetime

import pytest

from pitwall import jobs, sql
from pitwall.queries import boards, fleet, lookups, pace, quality
from pitwall.sources.database import Database
from pitwall.sources.tables import SourceFolder
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_time_range_query_prunes_partitions_and_columns(
    spark, odd_dir, tmp_path, plan_of
):
    time_range = datetime(2024, 3, 31, 23, 30), datetime(2024, 4, 1)
    totals_df = jobs.race_lengths(
        Database.create(spark, odd_dir, tmp_path), *time_range
    )
    plan = plan_of(totals_df)
    assert re.search(
        r"PartitionFilters: .*lap_month#\d+ >= 2024-03-01.*lap_month#\d+ <= 2024-04-01",
        plan,
    )
    assert (
        "struct<id_driver:bigint,id_track:bigint,date_time:timestamp_ntz,laptime_ms:bigint>"
        in plan
    )
    assert_same_rows(
        totals_df,
        collect_rows(jobs.race_lengths(SourceFolder(spark, odd_dir), *time_range)),
    )


def test_drivetrain_share_reads_two_lap_columns_and_shuffles_only_counts(
    spark, odd_dir, plan_of
):
    plan = plan_of(lookups.drivetrain_share(spark, odd_dir))
    assert "ReadSchema: struct<id_track:bigint,id_car:bigint>" in plan
    assert count("Exchange", plan) == 1 and "partial_sum" in plan


def test_single_check_prunes_columns_and_pushes_down_insert_filter(
    spark, odd_dir, plan_of
):
    plan = plan_of(quality.check_codes(spark, odd_dir))
    assert (
        "ReadSchema: struct<seq:bigint,lap_info:string>" in plan
        and "EqualTo(verb,insert)" in plan
    )


@pytest.mark.parametrize(
    "query", [pace.lap_gaps, pace.stint_pace, quality.overlapping_laps]
)
def test_ordered_reports_shuffle_laps_once(spark, odd_dir, plan_of, query):
    assert count("Exchange", plan_of(query(spark, odd_dir))) == 1


def test_only_hot_groups_are_rescanned(spark, odd_dir, plan_of, as_if_huge):
    plan = plan_of(pace.stint_pace(spark, odd_dir))
    assert count("Scan parquet", plan) == 1 + len(
        re.findall(r"Condition : \(?xxhash64", plan)
    )
    assert "from_json" not in plan


def test_top_ten_applies_window_group_limit_before_ranking(spark, odd_dir, plan_of):
    assert (
        count("WindowGroupLimit", plan_of(boards.class_leaderboards(spark, odd_dir)))
        >= 2
    )


@pytest.mark.parametrize(
    "query",
    [
        lookups.sql_functions,
        lookups.filter_cars_requests,
        fleet.mileage_and_reliability,
    ],
)
def test_joins_need_no_broadcast_and_no_nested_loop(
    spark, odd_dir, plan_of, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search("Broadcast|Cartesian|Python", plan_of(query(spark, odd_dir)))


def test_race_length_with_literals_scans_only_totals_with_partition_pruning(
    spark, odd_dir, tmp_path, plan_of
):
    sql.register(spark, Database.create(spark, odd_dir, tmp_path))
    plan = plan_of(
        spark.sql(
            "SELECT race_length(1, '2024-03-10 01:00', '2024-03-10 03:00', 'Ring 1')"
        )
    )
    assert (
        not re.search(r"ReadSchema: .*laptime_ms", plan)
        and "EqualTo(id_driver,1)" in plan
    )
    assert re.search(r"PartitionFilters: .*dynamicpruningexpression\(lap_month", plan)
    assert (
        spark.table("lap_time_totals")
        .filter("unit = 'day'")
        .select("filed_under")
        .distinct()
        .count()
        > 1
    )


def test_foreign_key_check_shuffles_only_distinct_ids(
    spark, odd_dir, plan_of, as_if_huge
):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\)", plan_of(quality.check_references(spark, odd_dir))
    )
    assert shuffle_keys and not any(
        "row_id" in keys for keys in shuffle_keys
    ), shuffle_keys
