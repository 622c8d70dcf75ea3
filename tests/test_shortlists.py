"""Compare leaderboards maintained incrementally from shortlists with a full sort of all best laps."""

import random
from unittest import mock

import pyarrow as pa

from pitwall.streaming.shortlists import update_shortlists
from tests.compare import assert_same_rows

PLACES, TRACKS = 2, range(30)


def make_best_laps_df(spark, laps):
    schema = pa.schema((name, pa.int64()) for name in ("id_track", "id_driver", "lap"))
    rows = [dict(zip(schema.names, (*key, lap))) for key, lap in laps.items()]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def reference_leaderboards(laps):
    for track in TRACKS:
        ranked = sorted(
            (lap, driver)
            for (lap_track, driver), lap in laps.items()
            if lap_track == track
        )
        yield from (
            (track, position, driver)
            for position, (_, driver) in enumerate(ranked[:PLACES], 1)
        )


def select_leaderboards(shortlists_df):
    return shortlists_df.filter(f"board_position <= {PLACES}").select(
        "id_track", "board_position", "id_driver"
    )


def test_leaderboards_match_reference_after_random_inserts_updates_and_deletes(spark):
    rng, laps, shortlists_df = random.Random(5), {}, make_best_laps_df(spark, {})
    for change_rate in [0.9, 0.2, 0.2, 0.5, 0.0, 0.1, 0.3, 1.0]:
        keys = [
            (track, n)
            for track in TRACKS
            for n in range(track // 2)
            if rng.random() < change_rate
        ]
        # Use few distinct lap times so that updates often land exactly on a cutoff.
        changes = {
            key: rng.choice([None, 100 * rng.randrange(3) + key[1]]) for key in keys
        }
        load_bests = mock.Mock(return_value=make_best_laps_df(spark, laps))
        shortlists_df = update_shortlists(
            shortlists_df,
            make_best_laps_df(spark, changes),
            load_bests,
            PLACES,
            spare=1,
        )
        laps = {key: lap for key, lap in (laps | changes).items() if lap is not None}
        assert_same_rows(
            select_leaderboards(shortlists_df), reference_leaderboards(laps)
        )


def test_best_laps_are_reloaded_only_when_spare_entries_run_out(spark):
    laps = {(0, driver): driver for driver in range(20)}
    shortlists_df = make_best_laps_df(spark, laps)
    reloaded = []
    for leader in range(5):
        deletion_df = make_best_laps_df(spark, {(0, leader): None})
        load_bests = mock.Mock(return_value=make_best_laps_df(spark, laps))
        shortlists_df = update_shortlists(
            shortlists_df, deletion_df, load_bests, PLACES, spare=2
        )
        del laps[0, leader]
        assert_same_rows(
            select_leaderboards(shortlists_df), reference_leaderboards(laps)
        )
        reloaded.append(load_bests.called)
    assert reloaded == [False, False, False, True, False]
