"""Test driver team history (SCD Type 2) against hand-computed results and with incremental updates."""

from pitwall import jobs
from pitwall.operators.team_history import with_period_lap_totals
from pitwall.queries.catalog import DRIVER_TEAM_HISTORY_SQL
from pitwall.sources.tables import SourceFolder
from tests.compare import assert_matches_sql, assert_same_rows
from tests.worlds import at, log


def test_team_periods_and_lap_totals_match_expected_values(spark, club_dir, tmp_path):
    def make_transfer(minute, id_team):
        update = dict(
            verb="update",
            entity="driver",
            id_driver=1,
            assigned=["id_team"],
            id_nationality=2,
        )
        return update | dict(id_team=id_team, received_at=at(10, minute))

    # The team 3 period has zero length, team 9 doesn't exist, and the transfer at 10:03 is a no-op.
    updates = [
        make_transfer(2, 3),
        make_transfer(2, 2),
        make_transfer(3, 2),
        make_transfer(3, 9),
        make_transfer(4, None),
    ]
    source = SourceFolder(spark, club_dir)
    periods_df = jobs.record_team_history(
        source, log(spark, "catalog_change", *updates), tmp_path
    )
    assert_same_rows(
        with_period_lap_totals(periods_df, source["lap"]).filter("id_driver IN (1, 4)"),
        [
            (1, 1, 1, 1, None, at(10, 2), 1, 90000),
            (1, 2, 2, 1, at(10, 2), at(10, 4), 2, 210006),
            (1, 3, None, 1, at(10, 4), None, 1, 90007),
            (4, 1, None, None, None, None, 2, 90000000),
        ],
    )
    with_reverts_df = log(
        spark, "catalog_change", *updates, make_transfer(2, 1), make_transfer(3, 1)
    )
    periods_df = jobs.record_team_history(source, with_reverts_df, tmp_path).filter(
        "id_driver = 1"
    )
    assert_same_rows(
        periods_df, [(1, 1, 1, 1, None, at(10, 4)), (1, 2, None, 1, at(10, 4), None)]
    )


def test_team_history_handles_late_and_duplicate_updates(spark, odd_dir, tmp_path):
    source = SourceFolder(spark, odd_dir)
    for predicate in ("hash(seq) % 2 = 0", "true", "true"):
        periods_df = jobs.record_team_history(
            source, source["catalog_change"].filter(predicate), tmp_path
        )
    assert_matches_sql(
        periods_df,
        odd_dir,
        f"SELECT * EXCLUDE (n_laps, total_ms) FROM ({DRIVER_TEAM_HISTORY_SQL})",
    )
