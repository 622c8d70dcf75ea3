"""Names that are equal under the configured collation conflict in every write job."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from pitwall import desk, jobs, sql
from pitwall.operators import integrity
from pitwall.operators.names import with_stored_track_names
from pitwall.operators.timing import run_race_length_queries
from pitwall.queries import lookups, quality
from pitwall.schema import CATALOG, TABLES
from pitwall.sources.database import Database
from pitwall.sources.tables import SourceFolder
from tests import worlds
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.one_by_one import ReferenceDatabase, in_order

UNIQUE_TEXT_KEYS = [key for table in CATALOG for key in table.unique]
CATALOG_NAMES = [table.name for table in CATALOG]


def without_case_or_accents(text):
    return "".join(
        c
        for c in unicodedata.normalize("NFD", text.lower())
        if not unicodedata.combining(c)
    )


@pytest.fixture(scope="module")
def world(odd_world):
    """Return the edge-case dataset with random case and accent variants of request names and flags."""
    rng = random.Random(6)
    transforms = [str, str.upper, str.lower, lambda text: text.replace("a", "á")]

    def vary_spelling(request):
        return request | {
            key: rng.choice(transforms)(request[key])
            for key in UNIQUE_TEXT_KEYS
            if request[key]
        }

    logs = {
        name: {r["seq"]: vary_spelling(r) for r in odd_world[name]}
        for name in ("catalog_change", "catalog_edit")
    }
    drivers = [
        driver | {"driver_name": f"Racer {driver['id_driver']}"}
        for driver in odd_world["driver"]
    ]
    return (
        odd_world
        | {"driver": drivers}
        | {name: list(requests.values()) for name, requests in logs.items()}
    )


@pytest.fixture(scope="module")
def folder(world, tmp_path_factory):
    return worlds.write(world, tmp_path_factory.mktemp("respelled"))


def make_collated_database(spark, source_dir, collation="UTF8_LCASE"):
    jobs.set_name_collation(db := Database.sandbox(spark, source_dir), collation)
    return Database(spark, db.folder)


@pytest.mark.parametrize(
    ("job", "verbs", "collation", "fold"),
    [
        (jobs.register_drivers, ["register"], "UTF8_LCASE", str.lower),
        (jobs.register_drivers, ["register"], "UNICODE_CI_AI", without_case_or_accents),
        (jobs.register_drivers, ["register"], None, str),
        (jobs.replay_roster, ["register", "delete"], "UTF8_LCASE", str.lower),
    ],
    ids=["any case", "any accents", "exact", "with removals"],
)
def test_registrations_respect_collation(
    spark, world, folder, job, verbs, collation, fold
):
    db = make_collated_database(spark, folder, collation)
    expected = ReferenceDatabase(world, fold)
    job(db, SourceFolder(spark, folder)["catalog_change"])
    existing_ids = set(expected.tables["driver"])
    for request in in_order(world["catalog_change"], entity="driver"):
        if request["verb"] in verbs and (
            request["verb"] == "register" or request["id_driver"] in existing_ids
        ):
            expected.change(request)
    expected.assert_stored_in(db, "team", "nationality", "driver")


def test_inserts_respect_collation(spark, world, folder):
    db = make_collated_database(spark, folder)
    expected = ReferenceDatabase(world, str.lower)
    parent_tables = ReferenceDatabase(world).tables
    jobs.insert_catalog_rows(db, SourceFolder(spark, folder)["catalog_change"])
    for request in in_order(world["catalog_change"], verb="insert"):
        if request["entity"] in CATALOG_NAMES:
            expected.insert(request["entity"], request, parent_tables)
    expected.assert_stored_in(db, *CATALOG_NAMES)


def test_updates_respect_collation(spark, world, folder):
    db = make_collated_database(spark, folder)
    expected = ReferenceDatabase(world, str.lower)
    jobs.update_catalog_rows(db, SourceFolder(spark, folder)["catalog_edit"])
    for request in in_order(world["catalog_edit"]):
        if request["entity"] in set(CATALOG_NAMES) - {"car_engine"}:
            expected.edit(request)
    expected.assert_stored_in(db, *CATALOG_NAMES)


def test_full_replay_respects_collation(spark, world, tmp_path):
    world = world | {
        "catalog_change": in_order(world["catalog_change"])[:90],
        "lap_ruling": [],
    }
    source_dir = worlds.write(world, tmp_path)
    expected = ReferenceDatabase(world, str.lower)
    db = make_collated_database(spark, source_dir)
    logs = SourceFolder(spark, source_dir)
    results_df = jobs.replay_all_writes(
        db, logs["lap_feed"], logs["lap_ruling"], logs["catalog_change"]
    )
    assert_same_rows(results_df, case_insensitive_results := expected.replay(world))
    assert case_insensitive_results != ReferenceDatabase(world).replay(world)
    expected.assert_stored_in(db, *TABLES)


def test_collated_checks_match_exact_checks_on_lowercased_names(
    spark, world, folder, tmp_path
):
    def lowercase_keys(row):
        return row | {key: row[key].lower() for key in UNIQUE_TEXT_KEYS if row.get(key)}

    lowercase_dir = worlds.write(
        {name: list(map(lowercase_keys, rows)) for name, rows in world.items()},
        tmp_path,
    )
    logs = SourceFolder(spark, folder)
    inputs = (
        logs["lap_feed"],
        logs["catalog_change"],
        make_collated_database(spark, folder),
    )
    violation_count = assert_matches_sql(
        integrity.check_unique(*inputs), lowercase_dir, quality.CHECK_UNIQUE_SQL
    )
    assert violation_count > quality.check_unique(spark, folder).count()
    assert_matches_sql(
        integrity.audit_database(*inputs), lowercase_dir, quality.AUDIT_DATABASE_SQL
    )


def test_bulk_track_lookup_is_case_insensitive(spark, folder):
    db = make_collated_database(spark, folder)
    calls_df = SourceFolder(spark, folder)["lookup_call"]
    resolved_calls_df = with_stored_track_names(
        calls_df.withColumn("track_name", F.upper("track_name")), db
    )
    results_df = run_race_length_queries(resolved_calls_df, db["lap"], db["track"])
    lowercase_sql = "(SELECT * REPLACE (lower(track_name) AS track_name) FROM main.{})"
    ctes = ", ".join(
        f"{name} AS {lowercase_sql.format(name)}" for name in ("track", "lookup_call")
    )
    assert_matches_sql(
        results_df, folder, f"WITH {ctes} FROM ({lookups.RACE_LENGTH_REQUESTS_SQL})"
    )
    assert not results_df.filter("total_ms > 0").isEmpty()


def test_preserves_spelling_and_allows_case_only_update(spark, club_dir):
    db = make_collated_database(spark, club_dir)
    with pytest.raises(jobs.RuleViolationError, match="unique rule on team.team_name"):
        desk.insert(db, "team", team_name="APEX")
    assert desk.update(db, "team", 1, team_name="APEX")
    assert collect_rows(db["team"].filter("id_team = 1")) == [(1, "APEX")]
    query = "SELECT race_total_ms(3, '2024-03-05', '2024-03-06', 'NORTH')"
    assert sql.register(spark, db).sql(query).first() == (95000,)


def test_rejects_collation_that_makes_existing_names_conflict(spark, tmp_path):
    dataset = worlds.make_small_dataset()
    dataset["driver"][2]["driver_name"] = "ADA "
    db = Database.sandbox(spark, worlds.write(dataset, tmp_path))
    with pytest.raises(
        jobs.RuleViolationError, match="driver 3 has the same driver_name as driver 1"
    ):
        jobs.set_name_collation(db, "UTF8_LCASE")
    assert Database(spark, db.folder).store.version == 1
