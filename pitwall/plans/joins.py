"""Join strategies that Spark lacks, or that it would run in a single task for a skewed key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import time_bucket_sql
from pitwall.plans.ordered import (
    group_size,
    ordered_groups,
    previous_non_null,
    row_number,
)
from pitwall.plans.sizes import fits_broadcast, is_small, repartition_for_fanout
from pitwall.session import BROADCAST_KEYS
from pitwall.sources.scratch import materialize

_TILE_ROWS = 256
_MAX_ENUMERATED_HOURS = 48


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of keys and numbers if its files are small enough."""
    return F.broadcast(df) if is_small(df) else df


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows of a large table whose keys aren't in `keys_df`, without a shuffle.

    This is only an optimization: the caller still has to match the keys exactly.
    """
    return rows if is_small(rows) else bloom_filter_by_keys(rows, keys_df, keys)


def bloom_filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `prefilter_by_keys`, regardless of table size. Rows sharing a key are all kept or all dropped."""
    return split_by_keys(rows, keys_df, keys)[0]


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for `keys_df` and definite non-matches, without shuffling them."""
    flagged = flag_candidate_keys(rows, keys_df, keys, "_passes")
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")


def flag_candidate_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true for the rows that `bloom_filter_by_keys` would keep."""
    bloom = _BloomFilter(_cast_keys_like(keys_df, rows, keys), F.xxhash64(*keys))
    return bloom.test(rows, F.xxhash64(*keys), flag_col)


def sparse_left_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a materialized table that matches few rows. Most unmatched rows skip the shuffle."""
    if is_small(rows) or fits_broadcast(lookup_df):
        return rows.join(lookup_df, list(keys), "left")
    candidates, unmatched = split_by_keys(rows, lookup_df, keys)
    return union_by_name([candidates.join(lookup_df, list(keys), "left"), unmatched])


def deduplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of a wide table, avoiding a full-row shuffle for most rows with a unique `key`."""
    if is_small(rows):
        return rows.distinct()
    duplicate_keys = materialize(rows.groupBy(key).count().filter("count > 1"))
    candidates, unique_rows = split_by_keys(rows, duplicate_keys, [key])
    return union_by_name([candidates.distinct(), unique_rows])


def split_by_ranges(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split points into possible range matches by key and definite non-matches, without shuffling them.

    Possible matches include other points in the same hourly buckets, and all points of a key with a long range.
    Ranges run from `start_time` to `end_time`.
    """
    return (
        (points, points.limit(0))
        if is_small(points)
        else bloom_split_by_ranges(points, ranges, keys, time_col)
    )


def bloom_split_by_ranges(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Like `split_by_ranges`, but apply the Bloom filter regardless of input size."""
    start_hour, end_hour, point_hour = (
        time_bucket_sql(col, 3600) for col in ("start_time", "end_time", time_col)
    )
    hours = f"if({end_hour} - {start_hour} < {_MAX_ENUMERATED_HOURS}, sequence({start_hour}, {end_hour}), array(NULL))"
    valid_ranges = _cast_keys_like(ranges, points, keys).filter(
        "start_time <= end_time"
    )
    # xxhash64 ignores nulls, so a long range is hashed on its keys alone.
    bloom = _BloomFilter(
        valid_ranges.selectExpr(*keys, f"explode({hours}) AS _hour"),
        F.xxhash64(*keys, "_hour"),
    )
    flagged = bloom.test(points, F.xxhash64(*keys), "_any_time")
    flagged = bloom.test(flagged, F.xxhash64(*keys, F.expr(point_hour)), "_that_hour")
    is_candidate = F.expr("_any_time OR _that_hour")
    candidates, unmatched = (
        flagged.filter(cond).select(*points.columns)
        for cond in (is_candidate, ~is_candidate)
    )
    return materialize(candidates), unmatched


def _cast_keys_like(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast keys to their types in `reference_df`, since equal values need the same type to hash equally."""
    types = dict(reference_df.dtypes)
    return rows.withColumns({key: F.col(key).cast(types[key]) for key in keys})


class _BloomFilter:
    """A Bloom filter stored as a table of 64-bit words, in which each hash sets three bits.

    `BROADCAST_KEYS` caps the number of words, so the filter can always be broadcast. Adding more
    hashes only raises the false positive rate.
    """

    def __init__(self, rows: DataFrame, digest: Column):
        self._n_words = BROADCAST_KEYS.of(rows.sparkSession)
        words = rows.groupBy(F.pmod(digest, F.lit(self._n_words)).alias("_word"))
        self._words = F.broadcast(
            words.agg(F.bit_or(self._bits(digest)).alias("_bits"))
        )

    def test(self, rows: DataFrame, digest: Column, flag_col: str) -> DataFrame:
        """Add `flag_col`, which is true if the filter might contain the row's hash."""
        joined = rows.join(
            self._words, F.pmod(digest, F.lit(self._n_words)) == F.col("_word"), "left"
        )
        might_contain = (
            F.col("_bits").bitwiseAND(self._bits(digest)).eqNullSafe(self._bits(digest))
        )
        return joined.withColumn(flag_col, might_contain).drop("_word", "_bits")

    @staticmethod
    def _bits(digest: Column) -> Column:
        positions = (
            F.shiftrightunsigned(digest, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        ]
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    identity: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add `value_col` from the latest `history` record with the same keys as of each row's `time_col`.

    The inputs are unioned and sorted together, which avoids joining each row to all earlier records.
    `identity` is a column of `rows` that breaks ties between rows with equal keys and `time_col`.
    """
    entries = history.select(
        *keys, time_col, F.col(value_col).alias("_entry"), F.lit(0).alias("_side")
    )
    combined = union_by_name(
        [rows.withColumn("_side", F.lit(1 if inclusive else -1)), entries]
    )
    order_by = list(dict.fromkeys([time_col, "_side", identity]))
    filled = ordered_groups(combined, keys, order_by).add(
        **{value_col: previous_non_null(F.col("_entry"))}
    )
    return filled.rows.filter("_side != 0").drop("_side", "_entry")


def pairs_within_groups(
    rows: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return every pair within each group as `first` and `second`, for pairwise reports.

    Both are values of `member_col`, with `first < second`. Groups are split into tiles and self-joined
    on tile pairs, so that the pairs of a large group are distributed across the cluster.
    """
    numbered = ordered_groups(rows, keys, [member_col]).add(
        _place=row_number(), _size=group_size()
    )
    tiled = materialize(
        numbered.rows.filter("_size > 1").selectExpr(
            *keys,
            member_col,
            f"_place DIV {_TILE_ROWS} AS _tile",
            f"_size DIV {_TILE_ROWS} AS _last_tile",
        )
    )
    left = tiled.selectExpr(
        *keys,
        f"{member_col} AS first",
        "_tile AS _row",
        "explode(sequence(_tile, _last_tile)) AS _col",
    )
    right = tiled.selectExpr(
        *keys,
        f"{member_col} AS second",
        "explode(sequence(0L, _tile)) AS _row",
        "_tile AS _col",
    )
    join_keys = [*keys, "_row", "_col"]
    pairs = repartition_for_fanout(left, *join_keys).join(
        repartition_for_fanout(right, *join_keys), join_keys
    )
    return pairs.filter("first < second").drop("_row", "_col")
