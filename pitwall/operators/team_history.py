"""SCD Type 2 history of each driver's team and country, with lap totals per period.

A period runs from `valid_from` (inclusive) to `valid_to` (exclusive); a null bound is open-ended. The history
is derived from change events: each driver's initial foreign keys and all accepted updates since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import roster, rules
from pitwall.plans.joins import as_of_join, union_by_name
from pitwall.plans.ordered import (
    following,
    forward_fill,
    ordered_groups,
    previous_non_null,
    running_sum,
)
from pitwall.schema import DRIVER
from pitwall.sources.scratch import materialize
from pitwall.sources.store import Store, Write, append, upsert
from pitwall.sources.tables import Tables

TEAM_HISTORY_TABLE = "team_history"

_MOVES, _HANDLED = "team_moves", "handled_updates"
_FOREIGN_KEY_COLUMNS = [fk.name for fk in DRIVER.links]
_PERIOD_KEY = [DRIVER.id, "period_no"]


def extend_history(
    store: Store, changes: DataFrame, tables: Tables
) -> dict[str, Write]:
    """Return the writes that add new drivers and unprocessed updates to the history.

    An update that references an unknown driver, team or country has no effect.
    """
    updates = roster.validate_transfers(changes, tables)
    processed_updates = store.lookup(
        _HANDLED, updates, ["seq"], like=updates.select("seq")
    )
    new_updates = materialize(updates.join(processed_updates, "seq", "left_anti"))
    drivers = tables[DRIVER.name]
    new_drivers = drivers.join(
        store.get(_MOVES, drivers).select(DRIVER.id).distinct(), DRIVER.id, "left_anti"
    )
    events = materialize(
        _build_change_events(
            new_drivers, new_updates.filter(F.col("outcome") == rules.ACCEPTED)
        )
    )

    periods = build_history_periods(
        union_by_name([events, store.lookup(_MOVES, events, [DRIVER.id], like=events)])
    )
    periods = materialize(
        periods.join(events.select(DRIVER.id).distinct(), DRIVER.id, "left_semi")
    )
    # A late-arriving update can merge two periods, leaving the driver's highest period numbers stale.
    existing_keys = store.lookup(
        TEAM_HISTORY_TABLE, events, [DRIVER.id], like=periods
    ).select(*_PERIOD_KEY)
    current_periods = periods.filter("valid_to IS NULL").selectExpr(
        DRIVER.id, "period_no AS last_no"
    )
    stale_keys = (
        existing_keys.join(current_periods, DRIVER.id)
        .filter("period_no > last_no")
        .select(*_PERIOD_KEY, "last_no")
    )
    history_upsert = upsert(
        union_by_name([periods, stale_keys]),
        _PERIOD_KEY,
        delete_if=F.col("last_no").isNotNull(),
    )
    return {
        TEAM_HISTORY_TABLE: history_upsert.without("last_no"),
        _MOVES: append(events, sort_by=[DRIVER.id]),
        _HANDLED: append(new_updates.select("seq"), sort_by=["seq"]),
    }


def build_history_periods(events: DataFrame) -> DataFrame:
    """Build each driver's maximal periods with unchanged foreign keys, ignoring zero-duration states."""
    event_time = F.struct("valid_from")
    state = F.struct(*(F.col(f"{fk}.id").alias(fk) for fk in _FOREIGN_KEY_COLUMNS))
    has_duration = ~F.col("next_move").eqNullSafe(event_time)
    starts_period = has_duration & ~state.eqNullSafe(F.col("before"))
    timeline = (
        ordered_groups(materialize(events), [DRIVER.id], ["valid_from", "seq"])
        .add(
            next_move=following(event_time),
            **{fk: forward_fill(F.col(f"new_{fk}")) for fk in _FOREIGN_KEY_COLUMNS},
        )
        .add(before=previous_non_null(F.when(has_duration, state)))
        .add(
            period_no=running_sum(starts_period.cast("int")),
            valid_to=following(F.when(starts_period, F.col("valid_from"))),
        )
    )
    return timeline.rows.filter(starts_period).selectExpr(
        DRIVER.id,
        "CAST(period_no AS INT) AS period_no",
        *(f"{fk}.id AS {fk}" for fk in _FOREIGN_KEY_COLUMNS),
        "valid_from",
        "valid_to",
    )


def with_period_lap_totals(periods: DataFrame, laps: DataFrame) -> DataFrame:
    """Add `n_laps` and `total_ms` for the driver's laps that ended in each period, regardless of status.

    Most laps usually predate the first change to any driver, and are aggregated per driver before the shuffle.
    """
    (first_change,) = periods.selectExpr("CAST(min(valid_from) AS STRING)").first()
    as_of_time = F.when(
        F.col("date_time") >= F.lit(first_change).cast("timestamp_ntz"),
        F.col("date_time"),
    )
    lap_groups = laps.groupBy(DRIVER.id, as_of_time.alias("valid_from"))
    lap_groups = materialize(
        lap_groups.agg(
            F.count("*").alias("n_laps"), F.sum("laptime_ms").alias("total_ms")
        )
    )
    joined = as_of_join(
        lap_groups,
        periods,
        [DRIVER.id],
        "valid_from",
        "period_no",
        identity="valid_from",
    )
    totals = joined.groupBy(*_PERIOD_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_laps", "total_ms"))
    )
    return periods.join(totals, _PERIOD_KEY, "left").fillna(0, ["n_laps", "total_ms"])


def _build_change_events(new_drivers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build change events. `new_<fk>` is a struct of the nullable id, or null if the event doesn't set that key."""
    initial_exprs = [f"struct({fk} AS id) AS new_{fk}" for fk in _FOREIGN_KEY_COLUMNS]
    update_exprs = [
        f"if(sets_{fk}, struct({fk} AS id), NULL) AS new_{fk}"
        for fk in _FOREIGN_KEY_COLUMNS
    ]
    update_events = updates.selectExpr(
        DRIVER.id, "sent.received_at AS valid_from", "seq", *update_exprs
    )
    return union_by_name(
        [update_events, new_drivers.selectExpr(DRIVER.id, *initial_exprs)]
    )
