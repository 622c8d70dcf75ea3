"""Track how far a store of derived tables has consumed a database's change table.

A consumer saves a *bookmark* in the same commit as its tables. Commit numbers reset when a database
is recreated, so the bookmark also records the history id that its commit number belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.sources.database import Database
from pitwall.sources.store import Store
from pitwall.sources.tables import Tables

_FOLLOWED = "followed_history"
_LAST_CHANGE = "last_change"


def current_bookmark(tables: Tables) -> dict[str, str | int | None]:
    """Return the latest bookmark. A source folder counts as commit 0 of any database created from it."""
    if isinstance(tables, Database):
        return {_FOLLOWED: tables.history_id, _LAST_CHANGE: tables.last_lap_commit}
    return {_FOLLOWED: None, _LAST_CHANGE: 0}


def needs_rebuild(consumer: Store, tables: Tables) -> bool:
    """Return whether the consumer's tables come from a different commit history and must be rebuilt."""
    saved_id = consumer.state.get(_FOLLOWED)
    current_id = current_bookmark(tables)[_FOLLOWED]
    return None not in (saved_id, current_id) and saved_id != current_id


def changes_since_bookmark(consumer: Store, db: Database) -> DataFrame:
    """Return the change rows after the consumer's bookmark, which must still be valid for `db`."""
    return db.lap_changes(after=consumer.state[_LAST_CHANGE])
