"""A directory of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails midway. Instead, every write goes to a
new `<table>/commit=<n>` directory, and a small versioned manifest then lists the active directories.
Readers use the latest manifest. Nothing is overwritten or deleted. Only one writer may run at a time.

Every table is partitioned, either by one of its columns or by `key_ranges` of its leading column.
"""

from __future__ import annotations

import dataclasses
import json
import math
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.plans.joins import bloom_filter_by_keys
from pitwall.plans.sizes import is_small
from pitwall.plans.stretches import Stretch, covering_intervals, interval_predicate_sql
from pitwall.session import PIECE_ROWS, run_concurrently
from pitwall.sources import key_ranges
from pitwall.sources.buckets import BucketSpec, read_buckets, write_buckets
from pitwall.sources.files import Folder
from pitwall.sources.key_ranges import FIRST_RANGE, KEY_RANGE
from pitwall.sources.scratch import materialize

COMMITS_DIR = "_commits"
# The last three segments of a row's source file path. In a store, this is relative to the table directory.
FILE_SQL = "substring_index(_metadata.file_path, '/', -3)"

_COMMIT, _DELETED = "commit", "is_deleted"
_LAYOUT_OPTIONS = ("partition_by", "sort_by", "key", "sums", "buckets", "packed")

# Callbacks invoked with a store's URI after this process commits to it.
commit_listeners: list[Callable[[str], None]] = []


@dataclasses.dataclass(frozen=True)
class Write:
    """Rows to write to a table, and what they replace: the whole table, partitions, files or matching keys.

    Rows are sorted by `sort_by` within each partition. `sums` lists additive measures that readers
    aggregate, so compaction may sum rows that match on all other columns.
    Rows that are already `grouped`, such as those read from stored files, are sorted without a shuffle.
    A `packed` table uses delta encoding for numbers, which suits ids and timestamps.
    """

    rows: DataFrame
    replaces: bool = False
    replaced_partitions: Collection[str] = ()
    replaced_files: Collection[str] = ()
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    key: Sequence[str] = ()
    sums: Sequence[str] = ()
    buckets: BucketSpec | None = None
    grouped: bool = False
    packed: bool = False

    @property
    def leading_column(self) -> str:
        return [*self.sort_by, *self.rows.columns][0]

    def without(self, *columns: str) -> Write:
        """Return a copy with `columns` dropped, such as those used only in the delete condition."""
        return dataclasses.replace(self, rows=self.rows.drop(*columns))


def append(
    rows: DataFrame, partition_by: str | None = None, sort_by: Sequence[str] = ()
) -> Write:
    return Write(rows, partition_by=partition_by, sort_by=sort_by)


def replace(rows: DataFrame, partition_by: str | None = None) -> Write:
    return Write(rows, replaces=True, partition_by=partition_by)


def upsert(
    rows: DataFrame,
    key: Sequence[str],
    delete_if: Column | None = None,
    partition_by: str | None = None,
) -> Write:
    """Build a merge-on-read upsert that matches on key and partition. Only `rows` are written, sorted by key."""
    flagged_df = rows.withColumn(
        _DELETED, F.lit(False) if delete_if is None else delete_if
    )
    merge_key = [*key, partition_by] if partition_by else key
    return Write(flagged_df, partition_by=partition_by, sort_by=key, key=merge_key)


class Store:
    """A snapshot of a directory's tables at the latest commit, plus a small JSON `state` saved with them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self.uri = self._folder.uri
        self.version = self._last_version()
        manifest = (
            json.loads(self._folder.read_text(_commit_file(self.version)))
            if self.version
            else {}
        )
        self.state: dict[str, Any] = manifest.get("state", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def _last_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no file listing is needed."""

        def is_unused(version: int) -> bool:
            return not self._folder.exists(_commit_file(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 4
        return (
            bisect_left(range(upper_bound), True, upper_bound // 4 + 1, key=is_unused)
            - 1
        )

    def is_outdated(self) -> bool:
        """Return whether a commit newer than this snapshot exists."""
        return self._folder.exists(_commit_file(self.version + 1))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's active Parquet directories, one per commit and partition."""
        return [f"{self.uri}/{name}/{folder}" for folder in self._folders(name)]

    def partitions(self, name: str) -> Counter[str]:
        """Count a table's directories per partition value."""
        return Counter(map(_parse_partition_value, self._folders(name)))

    def _folders(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if name in self else []

    def __getitem__(self, name: str) -> DataFrame:
        return self._current(name, self._scan(name))

    def get(self, name: str, like: DataFrame) -> DataFrame:
        """Return the table, or an empty DataFrame with the schema of `like` if it doesn't exist yet."""
        return self[name] if name in self else like.limit(0)

    def lookup(
        self, name: str, keys_df: DataFrame, keys: Sequence[str], like: DataFrame
    ) -> DataFrame:
        """Like `get`, but return only rows whose `keys` appear in `keys_df`, plus rare false positives.

        The scan prunes key ranges and Parquet pages by the first key column, then a Bloom filter drops
        other non-matching rows. Only the remaining rows are shuffled to find the latest record per key.
        """
        if name not in self:
            return like.limit(0)
        candidates = self._scan_near(
            name, keys[0], covering_intervals(keys_df, keys[0], keys[0])
        )
        return self._current(name, bloom_filter_by_keys(candidates, keys_df, keys))

    def between(self, name: str, column: str, lower: int, upper: int) -> DataFrame:
        """Return rows with `lower <= column <= upper`. Filtering on the leading column prunes the scan."""
        return self._current(name, self._scan_near(name, column, [(lower, upper)]))

    def with_files(self, name: str, file_col: str) -> DataFrame:
        """Read an unkeyed table with each row's source file in `file_col`, in `replaced_files` format.

        Filtering on that column skips the other files.
        """
        file_sql = FILE_SQL if self._folders(name) else "''"
        return self._scan(name).selectExpr(
            *self._schema(name).names, f"{file_sql} AS {file_col}"
        )

    def bucketed(self, name: str) -> AbstractContextManager[DataFrame]:
        """Open a table written with `buckets` for shuffle-free joins. Valid only inside the `with` block."""
        metadata = self._tables[name]
        schema = self._schema(name).add(_COMMIT, "string")
        if not metadata["folders"]:
            return nullcontext(self[name])
        path = f"{self.uri}/{name}"
        bucket_spec = BucketSpec(*metadata["buckets"])
        return read_buckets(self.spark, path, metadata["folders"], schema, bucket_spec)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"]).toNullable()

    def _scan(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Scan a table or the given partitions, including superseded row versions and tombstones."""
        metadata = self._tables[name]
        schema = self._schema(name).add(_COMMIT, "string")
        if metadata["key"]:
            schema.add(_DELETED, "boolean")
        if not metadata["partition_by"]:
            schema.add(KEY_RANGE, "string")
        folders = [
            path
            for path in metadata["folders"]
            if partitions is None or _parse_partition_value(path) in partitions
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        table_path = f"{self.uri}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", table_path)
        rows = reader.parquet(*(f"{table_path}/{path}" for path in folders))
        return (
            rows.filter(~F.expr(FILE_SQL).isin(replaced_files))
            if (replaced_files := metadata["replaced_files"])
            else rows
        )

    def _scan_near(
        self, name: str, column: str, intervals: Sequence[Stretch]
    ) -> DataFrame:
        metadata, partitions = self._tables[name], None
        if not metadata["partition_by"] and metadata["sort_by"][:1] == [column]:
            partitions = key_ranges.overlapping_ranges(
                key_ranges.range_starts(self.partitions(name)), intervals
            )
        return self._scan(name, partitions).filter(
            interval_predicate_sql(column, intervals)
        )

    def _current(self, name: str, rows: DataFrame) -> DataFrame:
        """Keep the latest record per key and drop tombstones. `rows` must include every version of its keys."""
        columns = self._schema(name).names
        key = self._tables[name]["key"]
        if not key:
            return rows.select(*columns)
        if max(self.partitions(name).values(), default=0) > 1:
            values = F.struct(
                _DELETED, *(column for column in columns if column not in key)
            )
            rows = (
                rows.groupBy(*key)
                .agg(F.max_by(values, _COMMIT).alias("newest"))
                .select(*key, "newest.*")
            )
        return rows.filter(f"{_DELETED} IS NOT TRUE").select(*columns)

    def forget_tables(self) -> None:
        """Drop all tables from this snapshot. Other readers still see them until the next commit."""
        self._tables = {}

    def commit(
        self,
        writes: Mapping[str, Write],
        state: Mapping[str, Any] | None = None,
        start_over: bool = False,
    ) -> None:
        """Write the tables concurrently, then publish them and `state` atomically.

        If `start_over` is set, tables and state from earlier commits are discarded.
        """
        version = self.version + 1
        commit_dir = f"{_COMMIT}={version:012d}-{uuid.uuid4().hex[:12]}"
        written_folders = run_concurrently(
            self.spark, lambda name: self._write(name, commit_dir, writes[name]), writes
        )

        tables = {} if start_over else dict(self._tables)
        for (name, write), new_folders in zip(writes.items(), written_folders):
            retained_folders, replaced_files = (
                self._kept(name, write)
                if name in tables and not write.replaces
                else ([], [])
            )
            tables[name] = {
                "schema": write.rows.drop(_DELETED).schema.jsonValue(),
                **{option: getattr(write, option) for option in _LAYOUT_OPTIONS},
                "folders": [*retained_folders, *new_folders],
                "replaced_files": replaced_files,
            }
        merged_state = {**({} if start_over else self.state), **(state or {})}
        manifest_json = json.dumps(
            {"version": version, "state": merged_state, "tables": tables}
        )
        self._folder.publish(_commit_file(version), manifest_json.encode())
        self.version, self.state, self._tables = (
            version,
            merged_state,
            json.loads(manifest_json)["tables"],
        )
        for listener in commit_listeners:
            listener(self.uri)

    def _write(self, name: str, commit_dir: str, write: Write) -> list[str]:
        """Write one table's rows and return the new directories, relative to the table directory."""
        table_path = f"{self.uri}/{name}/"
        rows = write.rows
        partition_col = write.partition_by
        options = {
            "maxRecordsPerFile": PIECE_ROWS.of(self.spark),
            **(_parquet_encoding_options(rows) if write.packed else {}),
        }
        if partition_col is None:
            rows, range_starts = self._cut_into_ranges(name, write)
            if not range_starts:
                sorted_df = (
                    rows.sortWithinPartitions(*write.sort_by) if write.sort_by else rows
                )
                sorted_df.write.options(**options).parquet(
                    f"{table_path}{commit_dir}/{KEY_RANGE}={FIRST_RANGE}"
                )
                return [f"{commit_dir}/{KEY_RANGE}={FIRST_RANGE}"]
            partition_col = KEY_RANGE
            rows = rows.withColumn(
                partition_col,
                key_ranges.key_range_column(write.leading_column, range_starts),
            )
        if write.buckets:
            write_buckets(
                rows,
                table_path + commit_dir,
                BucketSpec(*write.buckets),
                partition_col,
                write.sort_by,
            )
        else:
            locally_sorted_df = rows.sortWithinPartitions(partition_col, *write.sort_by)
            output_df = (
                locally_sorted_df
                if write.grouped
                else _repartition_for_write(rows, partition_col, write.sort_by)
            )
            output_df.write.options(**options).parquet(
                table_path + commit_dir, partitionBy=partition_col
            )
        return [
            path.removeprefix(table_path)
            for path in self._folder.matches(f"{name}/{commit_dir}/*=*")
        ]

    def _cut_into_ranges(self, name: str, write: Write) -> tuple[DataFrame, list[int]]:
        """Return the rows to write and each key range's lower bound. Large new keyed tables are pre-split."""
        rows = write.rows
        range_starts = key_ranges.range_starts(
            [] if write.replaces else self.partitions(name)
        )
        if write.replaced_partitions:
            range_starts += key_ranges.find_split_points(
                self._scan(name, write.replaced_partitions), write.leading_column
            )
        elif (
            write.key
            and name not in self
            and not is_small(rows)
            and not is_small(rows := materialize(rows))
        ):
            range_starts += key_ranges.find_split_points(
                rows.withColumn(KEY_RANGE, F.lit("")), write.leading_column
            )
        return rows, sorted(set(range_starts))

    def _kept(self, name: str, write: Write) -> tuple[list[str], list[str]]:
        """Return the directories retained after `write`, and the superseded files within them."""
        metadata = self._tables[name]
        replaced_files = {*metadata["replaced_files"], *write.replaced_files}
        affected_folders = set(map(_parent, write.replaced_files))

        def is_fully_replaced(folder: str) -> bool:
            files = self._folder.matches(f"{name}/{folder}/*.parquet")
            return replaced_files.issuperset(
                file.removeprefix(f"{self.uri}/{name}/") for file in files
            )

        retained = [
            path
            for path in metadata["folders"]
            if _parse_partition_value(path) not in write.replaced_partitions
        ]
        retained = dict.fromkeys(
            path
            for path in retained
            if not (path in affected_folders and is_fully_replaced(path))
        )
        return list(retained), sorted(
            file for file in replaced_files if _parent(file) in retained
        )

    def compact(self, names: Sequence[str] | None = None) -> None:
        """Compact every partition that contains data from multiple commits."""
        self._rewrite({name: self._crowded(name, 2) for name in names or self.names()})

    def compact_some(self, min_folders: int) -> None:
        """Compact the most fragmented partitions with at least `min_folders` directories, up to one in `min_folders`.

        Running this after each commit keeps a partition below roughly `2 * min_folders` directories.
        """
        limits = {
            name: math.ceil(len(self.partitions(name)) / min_folders)
            for name in self.names()
        }
        self._rewrite(
            {
                name: self._crowded(name, min_folders)[:limit]
                for name, limit in limits.items()
            }
        )

    def _crowded(self, name: str, min_folders: int) -> list[str]:
        return [
            value
            for value, count in self.partitions(name).most_common()
            if count >= max(min_folders, 2)
        ]

    def _rewrite(self, partitions_by_table: Mapping[str, Sequence[str]]) -> None:
        writes = {}
        for name, partitions in partitions_by_table.items():
            if partitions:
                layout = {
                    option: self._tables[name].get(option) for option in _LAYOUT_OPTIONS
                }
                rows = _aggregate_sums(
                    self._current(name, self._scan(name, partitions)), layout["sums"]
                )
                rows = rows if layout["partition_by"] else rows.hint("rebalance")
                writes[name] = Write(
                    rows, replaced_partitions=set(partitions), **layout
                )
        if writes:
            self.commit(writes)

    def superseded_paths(self) -> list[str]:
        """List the paths that are safe to delete: replaced data and orphaned output from failed runs.

        Paths of the next commit are excluded, as a write may still be in progress.
        """
        active_paths = {path for name in self._tables for path in self.paths(name)}
        active_commit_dirs = set(map(_parent, active_paths))
        stale_commit_dirs = [
            path
            for path in self._folder.matches(f"*/{_COMMIT}=*")
            if path not in active_commit_dirs
        ]
        partition_dirs = [
            path
            for path in self._folder.matches(f"*/{_COMMIT}=*/*=*")
            if _parent(path) in active_commit_dirs
        ]
        stale_paths = [
            path
            for path in stale_commit_dirs + partition_dirs
            if path not in active_paths
        ]
        replaced_files = [
            f"{name}/{file}"
            for name, metadata in self._tables.items()
            for file in metadata["replaced_files"]
        ]
        stale_paths += [
            f"{self.uri}/{file}" for file in replaced_files if self._folder.exists(file)
        ]
        return [path for path in stale_paths if _parse_version(path) <= self.version]


def _repartition_for_write(
    rows: DataFrame, partition_col: str, sort_by: Sequence[str]
) -> DataFrame:
    """Cluster rows by `partition_col` so that the file count per partition doesn't grow with the task count."""
    if sort_by and not is_small(rows):
        return rows.orderBy(partition_col, *sort_by)
    return rows.hint("rebalance", partition_col).sortWithinPartitions(
        partition_col, *sort_by
    )


def _parquet_encoding_options(rows: DataFrame) -> dict[str, str | bool]:
    """Return writer options for delta encoding, which Parquet v2 uses where dictionary encoding is disabled."""
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": dtype == "string"
        for name, dtype in rows.dtypes
    }
    return {"compression": "zstd", "parquet.writer.version": "v2", **dictionary_options}


def _aggregate_sums(rows: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    if not sum_cols:
        return rows
    totals = rows.groupBy(*rows.drop(*sum_cols).columns).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in sum_cols)).select(
        *rows.columns
    )


def _commit_file(version: int) -> str:
    return f"{COMMITS_DIR}/{version:012d}.json"


def _parse_version(path: str) -> int:
    return int(re.findall(rf"{_COMMIT}=(\d+)", path)[-1])


def _parent(path: str) -> str:
    return path.rpartition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def publish(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Create or replace the table `name` in `folder` with `rows`, and read it back."""
    store = Store(rows.sparkSession, folder)
    store.commit({name: replace(rows, partition_by)})
    return store[name]
