"""Resolve overlapping time intervals (layers) by priority.

A layer has keys, a half-open interval [`start`, `stop`), and a `layer` struct that is unique per
key; a greater struct has higher priority. Comparing layers pairwise is quadratic for a hot key,
so this module uses a segment tree. Numbering a key's endpoints splits its timeline into slots. A
layer's slot range decomposes into a few aligned blocks of 1, 2, 4, ... slots, and each slot belongs
to one block of each size. Joining layers to slots on those blocks takes O(n log n) rows for n layers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.joins import as_of_join, union_by_name
from pitwall.plans.ordered import (
    following,
    group_size,
    ordered_groups,
    previous_non_null,
    row_number,
)
from pitwall.sources.scratch import materialize

ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"

_BLOCK_KEY = ["level", "block"]


def ranges_to_layers(
    ranges: DataFrame, keys: Sequence[str], layer_sql: str
) -> DataFrame:
    """Convert inclusive [`start_time`, `end_time`] ranges to layers, dropping null keys and empty ranges."""
    valid_ranges = ranges.dropna(subset=list(keys)).filter("start_time <= end_time")
    bounds = ["start_time AS start", f"end_time + {ONE_MICROSECOND} AS stop"]
    return valid_ranges.selectExpr(*keys, *bounds, f"{layer_sql} AS layer")


def resolve_top_layers(layers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return disjoint intervals with their highest-priority layer. Adjacent intervals may share a layer."""
    edges = _numbered_edges(layers, keys)
    block_max = (
        _decompose_into_blocks(edges, keys)
        .groupBy(*keys, *_BLOCK_KEY)
        .agg(F.max("layer").alias("layer"))
    )
    slots = _blocks_containing_slot(edges.filter("start < stop").drop("layer"), "slot")
    covered_slots = slots.join(materialize(block_max), [*keys, *_BLOCK_KEY])
    return covered_slots.groupBy(*keys, "start", "stop").agg(
        F.max("layer").alias("layer")
    )


def with_active_layer(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    identity: str,
) -> DataFrame:
    """Add the `layer` of the interval containing each point, or null. The intervals must be disjoint."""
    edges = intervals.selectExpr(
        *keys, f"stack(2, start, layer, stop, NULL) AS ({time_col}, layer)"
    )
    # A stop has a null layer. If the next interval starts at the same time, its layer takes precedence.
    history = edges.groupBy(*keys, time_col).agg(
        F.expr("struct(max(layer) AS layer) AS layer")
    )
    return as_of_join(points, history, keys, time_col, "layer", identity).withColumn(
        "layer", F.col("layer.layer")
    )


def min_value_per_layer(
    layers: DataFrame, points: DataFrame, keys: Sequence[str], identity: str
) -> DataFrame:
    """Return the minimum `value` of the points whose `start` is in each layer, omitting layers with none."""
    edges = _numbered_edges(layers, keys)
    slots = edges.filter("stop IS NULL OR start < stop").selectExpr(
        "*", "struct(slot, n_slots) AS place"
    )
    matched = as_of_join(points, slots, keys, "start", "place", identity).filter(
        "place IS NOT NULL"
    )
    minimum = F.min("value").alias("value")
    per_slot = matched.groupBy(*keys, "place.slot", "place.n_slots").agg(minimum)
    per_block = materialize(
        _blocks_containing_slot(per_slot, "slot")
        .groupBy(*keys, *_BLOCK_KEY)
        .agg(minimum)
    )
    return (
        _decompose_into_blocks(edges, keys)
        .join(per_block, [*keys, *_BLOCK_KEY])
        .groupBy(*keys, "layer")
        .agg(minimum)
    )


def resolve_underlying_layers(layers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each layer into intervals by `beneath`, the next lower active layer (null if there is none).

    `beneath` changes only for a layer that starts, and for the one directly above a layer that
    starts or stops. So n layers produce at most 3n intervals in total.
    """
    edges = _with_adjacent_layers(_numbered_edges(layers, keys), keys)
    changes = edges.selectExpr(
        *keys,
        "slot",
        "start",
        """stack(2,
            layer, below, opens,
            above, if(opens, layer, below), true) AS (layer, beneath, goes_on)""",
    )
    changes = materialize(changes.filter("layer IS NOT NULL"))
    intervals = ordered_groups(changes, [*keys, "layer"], ["slot"])
    intervals = intervals.add(stop=following(F.col("start"))).rows
    return intervals.filter("goes_on AND start < stop").drop("slot", "goes_on")


def _numbered_edges(layers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number the start and stop edges of the layers. Each begins a `slot` that ends at the key's next edge."""
    edges = layers.selectExpr(
        *keys, "layer", "stack(2, start, true, stop, false) AS (start, opens)"
    )
    numbered = ordered_groups(edges, keys, ["start", "layer"]).add(
        slot=row_number(), n_slots=group_size(), stop=following(F.col("start"))
    )
    return materialize(numbered.rows)


def _block_levels_sql(n_slots: str) -> str:
    """Return SQL that generates one row per block size 2^level that fits into `n_slots`."""
    return f"explode(sequence(0, length(bin({n_slots})) - 1)) AS level"


def _decompose_into_blocks(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each layer into the fewest aligned blocks, with at most two of each size."""
    slot_ranges = edges.groupBy(*keys, "layer").agg(
        F.min("slot").alias("low"), F.max("slot").alias("high")
    )
    block_ranges = slot_ranges.selectExpr(
        "*", _block_levels_sql("high - low")
    ).selectExpr(
        *keys,
        "layer",
        "level",
        "shiftright(low - 1, level) + 1 AS first_block",
        "shiftright(high, level) - 1 AS last_block",
    )
    # Sibling blocks merge into a parent at the next level, so only the first and last can be unpaired.
    unpaired_sql = """array(
        if(first_block % 2 = 1, first_block, NULL), if(last_block % 2 = 0, last_block, NULL))"""
    return (
        block_ranges.filter("first_block <= last_block")
        .selectExpr(*keys, "layer", "level", f"explode({unpaired_sql}) AS block")
        .filter("block IS NOT NULL")
    )


def _blocks_containing_slot(edges: DataFrame, slot_sql: str) -> DataFrame:
    """Explode each edge into one row per block that contains the given slot."""
    by_level = edges.selectExpr("*", _block_levels_sql("n_slots"))
    return by_level.withColumn("block", F.expr(f"shiftright({slot_sql}, level)"))


def _with_adjacent_layers(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the active layers directly `below` and `above` each edge's layer at the time of that edge."""
    # Probe the slot just outside the layer to avoid a self-match.
    probes = _blocks_containing_slot(edges, "if(opens, slot - 1, slot)").drop(
        "stop", "n_slots"
    )
    members = _decompose_into_blocks(edges, keys).withColumn("member", F.col("layer"))
    blocks = ordered_groups(
        union_by_name([probes, members]), [*keys, *_BLOCK_KEY], ["layer"]
    )
    neighbours = blocks.add(
        below=previous_non_null(F.col("member")), above=following(F.col("member"))
    ).rows
    return (
        neighbours.filter("member IS NULL")
        .groupBy(*keys, "slot", "start", "layer", "opens")
        .agg(F.max("below").alias("below"), F.min("above").alias("above"))
    )
