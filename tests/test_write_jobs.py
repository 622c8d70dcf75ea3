"""Bulk write jobs produce the same database state as applying their requests sequentially."""

import copy
from itertools import groupby

import pytest

from pitwall import jobs
from pitwall.queries.catalog import replay_followups
from pitwall.schema import CATALOG, TABLES
from pitwall.session import SERIAL_CLAIMS
from pitwall.sources.database import Database
from pitwall.sources.tables import SourceFolder
from tests import worlds
from tests.compare import assert_same_rows
from tests.one_by_one import (
    ReferenceDatabase,
    fails_split_check,
    in_order,
    parse_lap,
    trim,
)

ROSTER_TABLES = ("team", "nationality", "driver")
CATALOG_NAMES = [table.name for table in CATALOG]
RULE_NAMES = {"type", "required", "positive", "code", "reference", "unique"}


class WriteJobHarness:
    """A sandbox database, its request logs, and a reference database for computing expected results."""

    def __init__(self, spark, source_dir):
        self.db = Database.sandbox(spark, source_dir)
        self.logs = SourceFolder(spark, source_dir)
        self.world = worlds.read(source_dir)
        self.expected = ReferenceDatabase(self.world)

    def changes(self, **filters):
        requests = in_order(self.world["catalog_change"], **filters)
        return [request for request in requests if request["entity"] in CATALOG_NAMES]

    def assert_receipts(self, log, receipts):
        """Assert that the stored receipts match and exactly the rejected requests are quarantined, unmodified."""
        assert_same_rows(self.db[f"{log}_receipts"], receipts)
        rejected = {
            seq: outcome for seq, outcome, *_ in receipts if outcome in RULE_NAMES
        }
        expected = [
            (*r.values(), rejected[r["seq"]])
            for r in in_order(self.world[log])
            if r["seq"] in rejected
        ]
        assert_same_rows(
            self.db[f"{log}_quarantine"].drop("table_name", "column_name"), expected
        )


@pytest.fixture
def odd(spark, odd_dir):
    return WriteJobHarness(spark, odd_dir)


@pytest.fixture(params=["season", "odd and huge"])
def trial(request, spark):
    if request.param == "season":
        return WriteJobHarness(spark, request.getfixturevalue("sample_dir"))
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("odd")


def test_ingest_laps(odd):
    jobs.ingest_laps(odd.db, odd.logs["lap_feed"])
    feed = in_order(odd.world["lap_feed"])
    receipts = [
        (record["seq"], *odd.expected.insert("lap", parse_lap(record)))
        for record in feed
    ]
    odd.assert_receipts("lap_feed", receipts)
    odd.expected.assert_stored_in(odd.db, "lap")
    new_laps = [odd.expected.tables["lap"][row_id] for *_, row_id in receipts if row_id]
    messages = [
        f"lap_id: {lap['id_lap']} laptime invalidated"
        for lap in new_laps
        if fails_split_check(lap)
    ]
    assert_same_rows(odd.db["split_audit"].select("message"), zip(messages))


def test_validate_splits(odd):
    jobs.validate_splits(odd.db)
    for lap in filter(fails_split_check, odd.expected.tables["lap"].values()):
        lap["lap_info"] = "DSQ"
    odd.expected.assert_stored_in(odd.db, "lap")


def test_ingest_lap_batches(trial):
    report = jobs.ingest_lap_batches(trial.db, trial.logs["lap_feed"])
    batches = {}
    for record in in_order(trial.world["lap_feed"]):
        batches.setdefault(record["batch_id"], []).append(record)
    outcomes = [
        (batch, len(rows), *trial.expected.insert_batch(rows))
        for batch, rows in batches.items()
    ]
    assert {outcome for _, _, outcome, *_ in outcomes} == {
        "accepted",
        "invalid",
        "duplicate",
    }
    assert_same_rows(report, outcomes)
    trial.expected.assert_stored_in(trial.db, "lap")
    rejected = [
        (batch, n_rows)
        for batch, n_rows, outcome, *_ in outcomes
        if outcome != "accepted"
    ]
    assert_same_rows(
        trial.db["lap_feed_quarantine"].groupBy("batch_id").count(), rejected
    )


def test_relabel_laps(odd):
    jobs.relabel_laps(odd.db, odd.logs["lap_ruling"])
    receipts = [
        (ruling["seq"], *odd.expected.rule(ruling))
        for ruling in in_order(odd.world["lap_ruling"])
    ]
    odd.assert_receipts("lap_ruling", receipts)
    odd.expected.assert_stored_in(odd.db, "lap")


def test_replay_laps_and_rulings(odd):
    jobs.replay_laps_and_rulings(odd.db, odd.logs["lap_feed"], odd.logs["lap_ruling"])
    receipts = odd.expected.replay(odd.world | {"catalog_change": []})
    for log, log_receipts in groupby(sorted(receipts), key=lambda receipt: receipt[0]):
        odd.assert_receipts(log, [receipt[1:] for receipt in log_receipts])
    odd.expected.assert_stored_in(odd.db, "lap")


def test_register_drivers(trial):
    report = jobs.register_drivers(trial.db, trial.logs["catalog_change"])
    results, rejected = [], []
    for request in trial.changes(verb="register", entity="driver"):
        outcome, *result = trial.expected.register(request)
        results.append((request["seq"], *result))
        if outcome != "accepted":
            rejected.append((request["seq"], "driver", outcome))
        if (
            outcome != "type"
            and request["country_name"] is not None
            and result[2] is None
        ):
            rejected.append(
                (
                    request["seq"],
                    "nationality",
                    "required" if request["flag_url"] is None else "unique",
                )
            )
    assert_same_rows(report, results)
    assert_same_rows(
        trial.db["catalog_change_quarantine"].select("seq", "table_name", "rule_name"),
        rejected,
    )
    trial.expected.assert_stored_in(trial.db, *ROSTER_TABLES)


def test_remove_drivers(odd):
    jobs.remove_drivers(odd.db, odd.logs["catalog_change"])
    requests = odd.changes(verb="delete", entity="driver")
    receipts = [
        (r["seq"], *odd.expected.delete("driver", r["id_driver"])) for r in requests
    ]
    assert_same_rows(odd.db["catalog_change_receipts"], receipts)
    odd.expected.assert_stored_in(odd.db, *ROSTER_TABLES, "lap")


def test_replay_roster(trial):
    report = jobs.replay_roster(trial.db, trial.logs["catalog_change"])
    original_ids = set(trial.expected.tables["driver"])
    for request in trial.changes(entity="driver"):
        if request["verb"] == "register":
            trial.expected.register(request)
        elif request["verb"] == "delete" and request["id_driver"] in original_ids:
            trial.expected.delete("driver", request["id_driver"])
    roster = [
        (name, row_id, trim(row[TABLES[name].name_column]))
        + (
            (row["id_team"], row["id_nationality"])
            if name == "driver"
            else (None, None)
        )
        for name in ROSTER_TABLES
        for row_id, row in trial.expected.tables[name].items()
    ]
    assert_same_rows(report, roster)
    trial.expected.assert_stored_in(trial.db, *ROSTER_TABLES)


def test_update_drivers(odd):
    jobs.update_drivers(odd.db, odd.logs["catalog_change"])
    requests = odd.changes(verb="update", entity="driver")
    odd.assert_receipts(
        "catalog_change", [(r["seq"], *odd.expected.update_driver(r)) for r in requests]
    )
    odd.expected.assert_stored_in(odd.db, *ROSTER_TABLES)


def test_version_engines(odd):
    jobs.version_engines(odd.db, odd.logs["catalog_change"])
    original_ids = set(odd.expected.tables["car_engine"])
    receipts = [
        (
            r["seq"],
            *(
                odd.expected.update_engine(r)
                if r["id_engine"] in original_ids
                else ("no_match", None)
            ),
        )
        for r in odd.changes(verb="update", entity="car_engine")
    ]
    odd.assert_receipts("catalog_change", receipts)
    odd.expected.assert_stored_in(odd.db, "car_engine", "car")


def test_insert_catalog_rows(trial):
    report = jobs.insert_catalog_rows(trial.db, trial.logs["catalog_change"])
    snapshot = {name: copy.copy(rows) for name, rows in trial.expected.tables.items()}
    outcomes = [
        (
            r["seq"],
            r["entity"],
            *trial.expected.insert(r["entity"], r, parents=snapshot),
        )
        for r in trial.changes(verb="insert")
    ]
    assert_same_rows(report, outcomes)
    trial.assert_receipts(
        "catalog_change", [(seq, *receipt) for seq, _, *receipt in outcomes]
    )
    trial.expected.assert_stored_in(trial.db, *CATALOG_NAMES)


def test_delete_catalog_rows(trial):
    report = jobs.delete_catalog_rows(trial.db, trial.logs["catalog_change"])
    outcomes = []
    for request in trial.changes(verb="delete"):
        table = request["entity"]
        if table != "driver":
            n_children = trial.expected.n_children(table, request[TABLES[table].id])
            outcome, row_id = trial.expected.delete(table, request[TABLES[table].id])
            outcomes.append((request["seq"], table, row_id, outcome, n_children))
    assert_same_rows(report, outcomes)
    blocked = [(seq,) for seq, _, _, outcome, _ in outcomes if outcome == "blocked"]
    assert_same_rows(trial.db["catalog_change_quarantine"].select("seq"), blocked)
    trial.expected.assert_stored_in(trial.db, *CATALOG_NAMES)


def test_replay_all_writes(odd):
    logs = [odd.logs[name] for name in ("lap_feed", "lap_ruling", "catalog_change")]
    assert_same_rows(
        jobs.replay_all_writes(odd.db, *logs), odd.expected.replay(odd.world)
    )
    odd.expected.assert_stored_in(odd.db, *TABLES)


def test_requests_can_reference_rows_inserted_earlier_in_replay(spark, sample_dir):
    dataset = worlds.read(sample_dir)
    catalog_logs = ("catalog_change", "catalog_followup")
    followups = ("catalog_followup", "lap_followup")
    changes = [
        request | {"seq": (request["seq"], log)}
        for log in catalog_logs
        for request in dataset[log]
    ]
    laps = [
        record | {"seq": (record["seq"], "lap_followup")}
        for record in dataset["lap_followup"]
    ]
    all_receipts = ReferenceDatabase(dataset).replay(
        {"catalog_change": changes, "lap_feed": laps}
    )
    receipts = [
        (log, seq, *receipt)
        for _, (seq, log), *receipt in all_receipts
        if log in followups
    ]
    outcomes = {(log, outcome) for log, _, outcome, _ in receipts}
    assert outcomes >= {
        (log, outcome) for log in followups for outcome in ("accepted", "reference")
    }
    assert_same_rows(replay_followups(spark, sample_dir), receipts)


def test_correct_laps(trial):
    results = (
        (record, trial.expected.correct(record))
        for record in in_order(trial.world["lap_feed"])
    )
    processed = [(record, *receipt) for record, receipt in results if receipt]
    for _ in range(2):
        jobs.correct_laps(trial.db, trial.logs["lap_feed"])
    assert_same_rows(
        trial.db["lap_correction_receipts"],
        [(record["seq"], *rest) for record, *rest in processed],
    )
    rejected = [
        (*record.values(), outcome)
        for record, outcome, _ in processed
        if outcome != "accepted"
    ]
    assert_same_rows(
        trial.db["lap_correction_quarantine"].drop("table_name", "column_name"),
        rejected,
    )
    trial.expected.assert_stored_in(trial.db, "lap")


def test_delete_laps(trial):
    jobs.delete_laps(trial.db, trial.logs["lap_deletion"])
    requests = [r for r in in_order(trial.world["lap_deletion"]) if r["kind"] in TABLES]
    trial.assert_receipts(
        "lap_deletion", [(r["seq"], *trial.expected.delete_laps(r)) for r in requests]
    )
    trial.expected.assert_stored_in(trial.db, "lap", "driver", "track", "car")


def test_update_catalog_rows(trial, configure):
    configure({SERIAL_CLAIMS.key: 120})
    report = jobs.update_catalog_rows(trial.db, trial.logs["catalog_edit"])
    receipts, expected_rows = [], []
    for request in in_order(trial.world["catalog_edit"]):
        if (entity := request["entity"]) in CATALOG_NAMES and entity != "car_engine":
            outcome, row_id = trial.expected.edit(request)
            row = trial.expected.tables[entity].get(row_id, {})
            report_values = [
                None if c == TABLES[entity].id else row.get(c)
                for c in report.columns[5:]
            ]
            receipts.append((request["seq"], outcome, row_id))
            expected_rows.append(
                (
                    request["seq"],
                    entity,
                    row_id,
                    outcome,
                    row.get(TABLES[entity].name_column),
                    *report_values,
                )
            )
    assert {outcome for _, outcome, _ in receipts} == {
        "missing",
        "ignored",
        "updated",
        *RULE_NAMES,
    }
    assert_same_rows(report, expected_rows)
    assert jobs.update_catalog_rows(trial.db, trial.logs["catalog_edit"]).isEmpty()
    trial.assert_receipts("catalog_edit", receipts)
    trial.expected.assert_stored_in(trial.db, *CATALOG_NAMES)


def test_replay_with_many_deletes_of_existing_and_new_rows(spark, tmp_path):
    dataset = worlds.make_high_churn_dataset(seed=3)
    harness = WriteJobHarness(spark, worlds.write(dataset, tmp_path))
    logs = [harness.logs[name] for name in ("lap_feed", "lap_ruling", "catalog_change")]
    assert_same_rows(
        jobs.replay_all_writes(harness.db, *logs),
        harness.expected.replay(harness.world),
    )
    harness.expected.assert_stored_in(harness.db, *TABLES)
