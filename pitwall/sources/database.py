"""The timing database: the eight tables, their id high-water marks and the request receipts.

Jobs also maintain two tables per log. `<log>_receipts` records the `seq`, `outcome` and `row_id`
of every processed request, so that none is applied twice. `<log>_quarantine` holds the original
rejected requests with the rejection reason.

A commit that changes laps also appends their before and after images to `lap_changes`, and uses those rows
to incrementally update `lap_totals` and `lap_keys` if the database maintains them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.joins import prefilter_by_keys, union_by_name
from pitwall.plans.sizes import is_small
from pitwall.schema import DRIVER, LAP, LAP_KEY, LOGS, TABLES, Table, child_tables
from pitwall.session import PIECE_ROWS
from pitwall.sources.files import Folder
from pitwall.sources.lap_changes import (
    CHANGE_COLUMNS,
    INSERT,
    LAP_CHANGES,
    RewrittenLaps,
    as_changes,
    revert_lap_changes,
    with_signed_count,
)
from pitwall.sources.lap_keys import LAP_KEYS, KeyIndex, lap_key_writes
from pitwall.sources.lap_totals import (
    CAR_COUNTS,
    DAY_TOTALS,
    LAP_TOTALS,
    minutes_driven,
    lap_total_writes,
)
from pitwall.sources.months import (
    LAP_MONTH,
    LAP_PIECE,
    LAP_SECOND,
    LAYOUT_COLUMNS,
    with_layout_columns,
    prefilter_laps_by_time,
    with_month,
)
from pitwall.sources.scratch import scratch_path
from pitwall.sources.store import FILE_SQL, Store, Write, append
from pitwall.sources.tables import SourceFolder, Tables

# Keys of the persisted state: id high-water marks, the last lap commit number, the lap key bucket count,
# and the name collation.
_MARKS = "high_water"
_LAP_COMMIT = "lap_commit"
_KEY_BUCKETS = "key_buckets"
NAME_COLLATION = "collation"
_HISTORY_ID_KEY = "history_id"
# State for an attached source: its table locations, rows per lap piece, and the pieces rewritten so far.
_SOURCE = "source"
_SOURCE_PIECE_ROWS = "source_piece_rows"
_REWRITTEN = "rewritten_pieces"
# One task aggregates and sorts an entire key bucket, which takes more memory than writing a piece.
_BUCKETS_PER_PIECE = 4
# If a commit would leave at most this fraction of the attached laps in the source, it copies those too.
_REMNANT_SHARE = 0.1


@dataclass(frozen=True)
class Changes:
    """The changes computed by a write operator. Nothing is persisted until `Database.apply` is called.

    `append`, `replace` and `high_water` are keyed by table name. `receipts` (`seq`, `outcome`, `row_id`)
    and `refused` (the struct `sent`, `table_name`, `rule_name`, `column_name`) are keyed by log name.
    """

    report: DataFrame
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    high_water: Mapping[str, int] = field(default_factory=dict)
    receipts: Mapping[str, DataFrame] = field(default_factory=dict)
    refused: Mapping[str, DataFrame] = field(default_factory=dict)
    rewritten_laps: RewrittenLaps | None = None


class Database:
    """A database folder as of its last commit. Index it by table name to get a DataFrame.

    Logs are not part of a database, but any stored in its folder as `<name>.parquet` can be read
    the same way.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.store = Store(spark, folder)
        if _MARKS not in self.store.state:
            raise FileNotFoundError(f"no database has been created in {folder}")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        source_dir: str,
        database_dir: str,
        totals: bool = True,
    ) -> Database:
        """Copy the eight tables of a source folder into a database, replacing any existing one.

        If `totals` is true, lap totals are maintained from the first commit.
        """
        source = SourceFolder(spark, source_dir)
        tables = {name: source.verified(name) for name in TABLES}
        max_ids = _max_ids(
            tables, {t.name: [t, *child_tables(t)] for t in TABLES.values()}
        )
        writes = {name: _replace_write(name, df) for name, df in tables.items()}
        if totals:
            writes |= _as_overwrites(
                lap_total_writes(_with_unit_count(tables[LAP.name]))
            )
        Store(spark, database_dir).commit(
            writes, {_MARKS: max_ids, **_new_history_state()}, start_over=True
        )
        return cls(spark, database_dir)

    @classmethod
    def attach(
        cls, spark: SparkSession, source_dir: str, database_dir: str
    ) -> Database:
        """Create a database on top of a source folder or another database, without copying its data.

        Only changes are written to `database_dir`. The source must not be modified afterwards.
        """
        source = open_tables(spark, source_dir)
        if isinstance(source, SourceFolder):
            for name in TABLES:
                source.verified(name)
        return cls._on_top_of(spark, source_dir, database_dir)

    @classmethod
    def sandbox(cls, spark: SparkSession, source_dir: str) -> Database:
        """Create a temporary database on top of `source_dir` for a dry run of a write job."""
        return cls._on_top_of(spark, source_dir, scratch_path(spark, "database"))

    @classmethod
    def _on_top_of(
        cls, spark: SparkSession, source_dir: str, database_dir: str
    ) -> Database:
        source_uri = Folder(spark, source_dir).uri
        if source_uri == Folder(spark, database_dir).uri:
            raise ValueError("a database cannot be attached to its own folder")
        source_state = Store(spark, source_dir).state
        state = {
            _MARKS: source_state.get(_MARKS, {}),
            NAME_COLLATION: source_state.get(NAME_COLLATION),
            _SOURCE: dict.fromkeys(TABLES, source_uri),
            _SOURCE_PIECE_ROWS: PIECE_ROWS.of(spark),
            **_new_history_state(),
        }
        Store(spark, database_dir).commit({}, state, start_over=True)
        return cls(spark, database_dir)

    def __getitem__(self, name: str) -> DataFrame:
        if name in LOGS:
            return SourceFolder(self.spark, self.folder)[name]
        return self.as_stored(name).drop(*LAYOUT_COLUMNS)

    def as_stored(self, name: str, pieces: bool = False) -> DataFrame:
        """Read a table including any layout columns. For laps, `pieces` adds the `LAP_PIECE` column."""
        dfs = []
        if source_dir := self.store.state.get(_SOURCE, {}).get(name):
            source = open_tables(self.spark, source_dir)
            dfs.append(
                self._attached_laps(source, pieces)
                if name == LAP.name
                else source[name]
            )
        if name in self.store or not dfs:
            dfs.append(
                self.store.with_files(name, LAP_PIECE) if pieces else self.store[name]
            )
        return union_by_name(dfs)

    def _attached_laps(self, source: Tables, pieces: bool) -> DataFrame:
        rewritten = self.store.state.get(_REWRITTEN, [])
        if not (pieces or rewritten):
            return laps_by_month(source)
        laps = laps_in_pieces(source, self.store.state[_SOURCE_PIECE_ROWS])
        laps = laps.filter(~F.col(LAP_PIECE).isin(rewritten)) if rewritten else laps
        return laps if pieces else laps.drop(LAP_PIECE)

    @property
    def history_id(self) -> str:
        """The unique id of this commit history. A database recreated in the same folder gets a new one."""
        return self.store.state.get(_HISTORY_ID_KEY, self.store.uri)

    @property
    def last_lap_commit(self) -> int:
        """The `commit_no` of the latest commit that changed laps, or 0 if there is none."""
        return self.store.state.get(_LAP_COMMIT, 0)

    def skip_lap_commits(self, commit_no: int) -> None:
        """Ensure that the next lap commit is numbered higher than `commit_no`."""
        self.remember(_LAP_COMMIT, max(commit_no, self.last_lap_commit))

    def lap_changes(self, after: int = 0) -> DataFrame:
        """Return the before and after images of laps changed since commit `after` (exclusive)."""
        if LAP_CHANGES not in self.store:
            return _with_commit_no(as_changes(self[LAP.name].limit(0), INSERT), 0)
        return self.store.between(
            LAP_CHANGES, "commit_no", after + 1, self.last_lap_commit
        )

    def laps_as_of(self, commit_no: int) -> DataFrame:
        """Return the snapshot of the laps as of `commit_no`. Commit 0 is the initial state."""
        return revert_lap_changes(
            self.lap_changes(after=self.known_commit(commit_no)), self[LAP.name]
        )

    def known_commit(self, commit_no: int) -> int:
        """Validate that `commit_no` refers to a past or current version of the laps, and return it."""
        if not 0 <= commit_no <= self.last_lap_commit:
            raise ValueError(
                f"commit_no must be from 0 to {self.last_lap_commit}, not {commit_no}"
            )
        return commit_no

    def keep_lap_totals(self) -> None:
        """Materialize lap totals for the SQL functions to read. Later commits keep them up to date."""
        self.store.commit(
            _as_overwrites(lap_total_writes(_with_unit_count(self[LAP.name])))
        )

    def index_lap_keys(self, n_buckets: int | None = None) -> None:
        """Build a bucketed lap key index, so a feed of any size is checked without shuffling stored keys.

        Each later commit updates the index, writing up to one file per bucket and month, so it is best
        suited to bulk loads. By default the bucket count scales with the number of laps, with a minimum of
        one per core. Rebuild the index after the lap table has grown substantially.
        """
        if not n_buckets:
            min_buckets = math.ceil(
                _BUCKETS_PER_PIECE * self[LAP.name].count() / PIECE_ROWS.of(self.spark)
            )
            n_buckets = max(min_buckets, self.spark.sparkContext.defaultParallelism)
        writes = _as_overwrites(
            lap_key_writes(_with_unit_count(self[LAP.name]), n_buckets)
        )
        self.store.commit(writes, {_KEY_BUCKETS: n_buckets})

    def high_water(self, *names: str) -> dict[str, int]:
        """Return the largest id ever assigned in each table, or 0 if there is none."""
        max_ids = self.store.state[_MARKS]
        # Laps can reference deleted drivers; every other foreign key references an existing row.
        tables_to_scan = {
            name: [DRIVER, LAP] if name == DRIVER.name else [TABLES[name]]
            for name in names
            if name not in max_ids
        }
        if tables_to_scan:
            max_ids.update(_max_ids(self, tables_to_scan))
        return {name: max_ids[name] for name in names}

    def pending(self, log: str, requests: DataFrame) -> DataFrame:
        """Return the requests of a log that no earlier commit has processed."""
        if receipts_table_name(log) not in self.store:
            return requests
        min_seq, max_seq = requests.agg(F.min("seq"), F.max("seq")).first()
        processed = self.store[receipts_table_name(log)].filter(
            F.col("seq").between(min_seq, max_seq)
        )
        return requests.distinct().join(processed, "seq", "left_anti")

    def remember(self, key: str, value: object) -> None:
        """Set a value in `store.state`, to be persisted with the next commit."""
        self.store.state[key] = value

    def apply(self, changes: Changes) -> DataFrame:
        """Atomically commit a write operator's changes and return its report."""
        # High-water marks of attached tables are computed lazily, so resolve them before rows are removed.
        self.high_water(
            *(changes.replace.keys() & TABLES.keys() - changes.high_water.keys())
        )
        appends = {
            **changes.append,
            **{
                receipts_table_name(log): _as_receipts(df)
                for log, df in changes.receipts.items()
            },
            **{
                quarantine_table_name(log): _as_quarantine(df)
                for log, df in changes.refused.items()
            },
        }
        writes = {name: _append_write(name, df) for name, df in appends.items()}
        writes |= {
            name: _replace_write(name, df) for name, df in changes.replace.items()
        }
        old_state = self.store.state
        state = {_MARKS: {**old_state[_MARKS], **changes.high_water}}
        if (change_rows := self._change_rows(changes)) is not None:
            state[_LAP_COMMIT] = self.last_lap_commit + 1
            changed_columns = (
                LAP.columns
                if LAP.name in changes.append
                else changes.rewritten_laps.columns
            )
            writes |= self._following(
                _with_commit_no(change_rows, state[_LAP_COMMIT]), set(changed_columns)
            )
        detached = set()
        if changes.rewritten_laps:
            df, pieces, *_, grouped = changes.rewritten_laps
            if (inserts := changes.append.get(LAP.name)) is not None:
                df = union_by_name(
                    [
                        df,
                        (
                            with_month(inserts).hint("rebalance", LAP_MONTH)
                            if grouped
                            else inserts
                        ),
                    ]
                )
            attached_pieces = self._attached_among(pieces or [])
            if (
                grouped
                and attached_pieces
                and (remaining := self._remnant(attached_pieces)) is not None
            ):
                df, detached = union_by_name(
                    [df, remaining.hint("rebalance", LAP_MONTH)]
                ), {LAP.name}
            replace_options = (
                {"replaces": True} if pieces is None else {"replaced_files": pieces}
            )
            writes[LAP.name] = replace(
                _append_write(LAP.name, df), grouped=grouped, **replace_options
            )
            state[_REWRITTEN] = [*old_state.get(_REWRITTEN, []), *attached_pieces]
        detached |= {name for name, write in writes.items() if write.replaces}
        state[_SOURCE] = {
            name: path
            for name, path in old_state.get(_SOURCE, {}).items()
            if name not in detached
        }
        self.store.commit(writes, state)
        return changes.report

    def _attached_among(self, pieces: Sequence[str]) -> list[str]:
        store_paths = set(self.store.paths(LAP.name))
        return [
            piece
            for piece in pieces
            if f"{self.store.uri}/{LAP.name}/{piece}".rpartition("/")[0]
            not in store_paths
        ]

    def _remnant(self, rewritten: Sequence[str]) -> DataFrame | None:
        """Return attached laps outside `rewritten` if too few remain to justify a source scan per read."""
        if not (source_dir := self.store.state.get(_SOURCE, {}).get(LAP.name)):
            return None
        laps = self._attached_laps(open_tables(self.spark, source_dir), pieces=True)
        is_remaining = ~F.col(LAP_PIECE).isin(rewritten)
        n_remaining, n_laps = laps.agg(F.count_if(is_remaining), F.count("*")).first()
        return (
            laps.filter(is_remaining).drop(LAP_PIECE)
            if n_remaining <= _REMNANT_SHARE * n_laps
            else None
        )

    def _change_rows(self, changes: Changes) -> DataFrame | None:
        """Return the lap change rows, or None if there are none. An insert that assigns no id adds no lap."""
        if LAP.name in changes.replace:
            raise ValueError(
                "laps are changed through `rewrite_laps`, which records their old and new rows"
            )
        dfs = [changes.rewritten_laps.changes] if changes.rewritten_laps else []
        max_ids = changes.high_water.get(LAP.name), self.store.state[_MARKS].get(
            LAP.name
        )
        if LAP.name in changes.append and (None in max_ids or max_ids[0] > max_ids[1]):
            dfs.append(as_changes(changes.append[LAP.name], INSERT))
        return union_by_name(dfs) if dfs else None

    def _following(
        self, change_rows: DataFrame, changed_columns: set[str]
    ) -> dict[str, Write]:
        """Build the writes for the change table and the derived tables that depend on `changed_columns`."""
        writes = {LAP_CHANGES: append(change_rows, sort_by=["commit_no"])}
        if DAY_TOTALS in self.store and changed_columns & {*LAP_KEY, "laptime_ms"}:
            writes |= lap_total_writes(with_signed_count(change_rows))
        if LAP_KEYS in self.store and changed_columns & {*LAP_KEY}:
            writes |= lap_key_writes(
                with_signed_count(change_rows), self.store.state[_KEY_BUCKETS]
            )
        return writes


def receipts_table_name(log: str) -> str:
    return f"{log}_receipts"


def quarantine_table_name(log: str) -> str:
    return f"{log}_quarantine"


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open `folder` as a database, falling back to a source folder."""
    try:
        return Database(spark, folder)
    except FileNotFoundError:
        return SourceFolder(spark, folder)


def laps_by_month(tables: Tables) -> DataFrame:
    """Return the laps with `LAP_MONTH`. In a database, filtering on that column prunes partitions."""
    return (
        tables.as_stored(LAP.name)
        if isinstance(tables, Database)
        else with_month(tables[LAP.name])
    )


def laps_in_pieces(tables: Tables, piece_rows: int | None = None) -> DataFrame:
    """Return `laps_by_month` with the `LAP_PIECE` column that `rewrite_laps` requires.

    In a source folder, a piece is one month's laps within a chunk of `piece_rows` consecutive rows of a file.
    """
    if isinstance(tables, Database):
        return tables.as_stored(LAP.name, pieces=True)
    laps = laps_by_month(tables)
    chunk_sql = (
        f"_metadata.row_index DIV {piece_rows or PIECE_ROWS.of(laps.sparkSession)}"
    )
    return laps.withColumn(
        LAP_PIECE,
        F.expr(f"concat_ws(' ', {FILE_SQL}, unix_date({LAP_MONTH}), {chunk_sql})"),
    )


def lap_keys(tables: Tables) -> KeyIndex | DataFrame:
    """Return the lookup for checking incoming lap keys: the bucketed index if present, otherwise the laps."""
    if isinstance(tables, Database) and LAP_KEYS in tables.store:
        return KeyIndex(tables.store)
    return laps_by_month(tables)


def has_lap_totals(tables: Tables) -> bool:
    return isinstance(tables, Database) and DAY_TOTALS in tables.store


def lap_totals(tables: Tables) -> dict[str, DataFrame]:
    """Return the `LAP_TOTALS` tables. If they aren't materialized, each read computes them from the laps."""
    if has_lap_totals(tables):
        return {name: tables.as_stored(name) for name in LAP_TOTALS}
    totals = lap_total_writes(_with_unit_count(laps_by_month(tables)), lazily=True)
    return {name: write.rows for name, write in totals.items()}


def prefilter_laps_by_driver(
    tables: Tables, laps: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `prefilter_by_keys` to `laps_by_month` or `laps_in_pieces`. `keys` must include the driver.

    Laps are sorted by time, while their totals are sorted by driver. If totals are materialized, they are
    used to look up when these drivers were active, and only laps in those time ranges are read.
    """
    if has_lap_totals(tables) and not is_small(laps):
        laps = prefilter_laps_by_time(
            laps,
            minutes_driven(tables.store, keys_df.select(*keys)),
            "start_time",
            "end_time",
        )
    return prefilter_by_keys(laps, keys_df, keys)


def get_lap_counts(tables: Tables) -> DataFrame:
    """Return rows whose `n_laps` sum to the lap count per car and track, from stored totals if available."""
    return (
        tables[CAR_COUNTS]
        if has_lap_totals(tables)
        else _with_unit_count(tables[LAP.name])
    )


def name_collation(tables: Tables) -> str | None:
    """Return the Spark collation under which names must be unique, or None for exact comparison."""
    return (
        tables.store.state.get(NAME_COLLATION) if isinstance(tables, Database) else None
    )


def _new_history_state() -> dict[str, str]:
    return {_HISTORY_ID_KEY: uuid.uuid4().hex}


def _with_unit_count(laps: DataFrame) -> DataFrame:
    return laps.selectExpr("*", "1L AS n_laps")


def _with_commit_no(change_rows: DataFrame, commit_no: int) -> DataFrame:
    return change_rows.withColumn("commit_no", F.lit(commit_no)).select(*CHANGE_COLUMNS)


def _as_overwrites(writes: Mapping[str, Write]) -> dict[str, Write]:
    return {name: replace(write, replaces=True) for name, write in writes.items()}


def _as_receipts(df: DataFrame) -> DataFrame:
    count_columns = ["n_deleted"] if "n_deleted" in df.columns else []
    return df.selectExpr(
        "seq", "outcome", "CAST(row_id AS BIGINT) AS row_id", *count_columns
    )


def _as_quarantine(df: DataFrame) -> DataFrame:
    return df.select("sent.*", "table_name", "rule_name", "column_name")


def _append_write(name: str, df: DataFrame) -> Write:
    df = df.select(*TABLES[name].columns) if name in TABLES else df
    if name != LAP.name:
        return append(df)
    return replace(
        append(with_layout_columns(df), LAP_MONTH, [LAP_SECOND]), packed=True
    )


def _replace_write(name: str, df: DataFrame) -> Write:
    return replace(_append_write(name, df), replaces=True)


def _max_ids(
    tables: Tables, tables_to_scan: Mapping[str, list[Table]]
) -> dict[str, int]:
    """Return the maximum value of each table's id column across its `tables_to_scan`."""
    id_dfs = [
        tables[table.name].selectExpr(
            f"'{name}' AS table_name", f"{TABLES[name].id} AS id"
        )
        for name, id_tables in tables_to_scan.items()
        for table in id_tables
    ]
    max_ids = dict(
        reduce(DataFrame.union, id_dfs).groupBy("table_name").max("id").collect()
    )
    return {name: max_ids.get(name) or 0 for name in tables_to_scan}
