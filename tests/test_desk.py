"""Single-row changes are validated by the same rules as bulk changes."""

import pytest

from pitwall import desk
from pitwall.jobs import RuleViolationError
from pitwall.sources.database import Database
from tests.compare import collect_rows
from tests.worlds import at


@pytest.fixture
def db(spark, club_dir):
    return Database.sandbox(spark, club_dir)


def test_driver_lifecycle_from_registration_to_deletion(db):
    assert tuple(desk.register_driver(db, "Eve", team="Nova")) == (
        5,
        4,
        None,
        True,
        False,
    )
    lap = dict(
        id_driver=5,
        id_track=1,
        id_car=1,
        date_time="2024-03-05 11:00:00",
        laptime="00:01:31.5",
    )
    assert desk.insert_lap(db, **lap) == 10
    desk.set_lap_status(db, 5, at(11), at(12))
    desk.transfer_driver(db, 5, id_team=3)
    desk.delete(db, "driver", 5)
    assert collect_rows(
        db["lap"].filter("id_driver = 5").select("laptime_ms", "lap_info")
    ) == [(91500, "DSQ")]
    assert sorted(name for _, name in db["team"].collect()) == ["Apex", "Nova", "Solo"]


def test_rejected_change_raises(db):
    assert desk.update_engine(db, 1, bhp=520) == 4
    with pytest.raises(RuleViolationError, match="reference rule on track.id_track"):
        desk.delete(db, "track", 1)
    with pytest.raises(ValueError, match="no column colour"):
        desk.insert(db, "team", colour="red")


def test_updates_car_engine_then_corrects_and_deletes_lap(db):
    assert desk.update(db, "car", 3, id_engine=desk.update_engine(db, 3, bhp=700))
    lap_key = dict(id_driver=3, id_track=1, id_car=3, date_time="2024-03-05 10:00:00")
    assert desk.correct_lap(db, **lap_key, laptime="00:01:33") == 6
    corrected_df = db["lap"].join(db["car"], "id_car").filter("id_car = 3")
    assert collect_rows(corrected_df.select("id_engine", "laptime_ms", "lap_info")) == [
        (4, 93000, "DNF")
    ]
    desk.delete_lap(db, 6)
    assert db["lap"].count() == 8
