"""Search cars by specification: four exact-match values, plus weight and power ranges.

For batch searches, cars with the same specification are bucketed into a grid by weight and power. Each
search joins only the cells that overlap its ranges, so a common specification causes neither a
cross product of its cars and searches nor a single skewed task.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.laps import is_clean
from pitwall.plans.ordered import ordered_groups, row_number
from pitwall.plans.sizes import repartition_for_fanout
from pitwall.sources.scratch import materialize

SPECIFICATION = ["engine_type", "turbo", "drivetrain", "displacement"]
# Defaults for bounds that a search omits.
DEFAULT_BOUNDS = {"min_weight": 0, "max_weight": 100000, "min_bhp": 0, "max_bhp": 30000}
ARGUMENTS = [*SPECIFICATION, *DEFAULT_BOUNDS]

_CODE_COLUMNS = ["engine_type", "drivetrain"]
_CELL_KEY = [*SPECIFICATION, "weight_band", "bhp_band"]
_BAND_KG, _BAND_BHP = 64, 32
_CARS_PER_SHARD = 1024


@dataclass(frozen=True)
class CarSearch:
    """Criteria for a single search. Bounds are inclusive, and None is not a wildcard: it matches nothing."""

    engine_type: str | None
    turbo: bool | None
    drivetrain: str | None
    displacement: int | None
    min_weight: int | None = DEFAULT_BOUNDS["min_weight"]
    max_weight: int | None = DEFAULT_BOUNDS["max_weight"]
    min_bhp: int | None = DEFAULT_BOUNDS["min_bhp"]
    max_bhp: int | None = DEFAULT_BOUNDS["max_bhp"]


def car_specifications(cars: DataFrame, engines: DataFrame) -> DataFrame:
    """Join each car to its engine version and trim trailing spaces from the code columns."""
    return _trim_codes(cars.join(engines, "id_engine"))


def search_predicate_sql(search: str) -> str:
    """Return a SQL predicate that matches `car_specifications` rows against the criteria in `<search>.<name>`."""
    criteria = {name: f"{search}.{name}" for name in SPECIFICATION}
    criteria |= {name: f"rtrim({criteria[name]})" for name in _CODE_COLUMNS}
    return " AND ".join(
        [
            *(f"{name} = {value}" for name, value in criteria.items()),
            _within_bounds_sql(f"{search}."),
        ]
    )


def filter_cars(cars: DataFrame, engines: DataFrame, search: CarSearch) -> DataFrame:
    """Return the ids of the cars that match a single search."""
    criteria = F.struct(
        *(F.lit(value).alias(name) for name, value in asdict(search).items())
    )
    candidates = car_specifications(cars, engines).withColumn("wanted", criteria)
    return candidates.filter(search_predicate_sql("wanted")).select("id_car")


def run_car_searches(
    requests: DataFrame, cars: DataFrame, engines: DataFrame
) -> DataFrame:
    """Return one row per search request and matching car. Null bounds use their defaults."""
    numbered = ordered_groups(_bucket_cars(cars, engines), _CELL_KEY, ["id_car"]).add(
        place=row_number()
    )
    sharded_cars = materialize(
        numbered.rows.withColumn("shard", F.expr(f"place DIV {_CARS_PER_SHARD}"))
    )
    cells = _aggregate_cell_bounds(sharded_cars, F.max("shard").alias("last_shard"))
    return (
        _join_overlapping_cells(_parse_search_requests(requests), cells)
        .withColumn("shard", F.expr("explode(sequence(0L, last_shard))"))
        .join(sharded_cars, [*_CELL_KEY, "shard"])
        .filter(_within_bounds_sql())
        .select("seq", "id_car")
    )


def class_leaderboards(
    requests: DataFrame,
    cars: DataFrame,
    engines: DataFrame,
    laps: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` fastest matching cars per search request and track.

    A cell fully within the search bounds contributes only its own top N. In a partially overlapping cell,
    only the top N for each exact weight and power can qualify. Identical searches are computed once.
    """
    best_times = (
        laps.filter(is_clean())
        .groupBy("id_car", "id_track")
        .agg(F.expr("min(laptime_ms) AS best_ms"))
    )
    fastest_cars = best_times.join(_bucket_cars(cars, engines), "id_car")
    fastest_cars = materialize(
        _get_fastest_cars(fastest_cars, [*SPECIFICATION, "curb_weight", "bhp"], top_n)
    )
    candidates = fastest_cars.withColumn("whole_cell", F.lit(False)).union(
        _get_fastest_cars(fastest_cars, _CELL_KEY, top_n).withColumn(
            "whole_cell", F.lit(True)
        )
    )

    searches = _parse_search_requests(requests)
    contains_cell_expr = """min_weight <= lightest AND heaviest <= max_weight
        AND min_bhp <= weakest AND strongest <= max_bhp"""
    matched_cars = (
        _join_overlapping_cells(
            searches.select(*ARGUMENTS).distinct(), _aggregate_cell_bounds(fastest_cars)
        )
        .withColumn("whole_cell", F.expr(contains_cell_expr))
        .join(candidates, [*_CELL_KEY, "whole_cell"])
        .filter(_within_bounds_sql())
    )
    leader_ms = F.min("best_ms").over(Window.partitionBy(*ARGUMENTS, "id_track"))
    leaderboards = _get_fastest_cars(matched_cars, ARGUMENTS, top_n).withColumn(
        "gap_ms", F.col("best_ms") - leader_ms
    )
    return searches.join(leaderboards, ARGUMENTS).select(
        "seq", "id_track", "class_position", "id_car", "best_ms", "gap_ms"
    )


def _within_bounds_sql(prefix: str = "") -> str:
    suffixes = {"curb_weight": "weight", "bhp": "bhp"}
    return " AND ".join(
        f"{col} BETWEEN {prefix}min_{suffix} AND {prefix}max_{suffix}"
        for col, suffix in suffixes.items()
    )


def _parse_search_requests(requests: DataFrame) -> DataFrame:
    searches = (
        requests.filter("kind = 'car_search'")
        .dropna(subset=SPECIFICATION)
        .fillna(DEFAULT_BOUNDS)
    )
    return _trim_codes(searches).select("seq", *ARGUMENTS).distinct()


def _trim_codes(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.rtrim(name) for name in _CODE_COLUMNS})


def _bucket_cars(cars: DataFrame, engines: DataFrame) -> DataFrame:
    return car_specifications(cars, engines).selectExpr(
        "id_car",
        *SPECIFICATION,
        "curb_weight",
        "bhp",
        f"curb_weight DIV {_BAND_KG} AS weight_band",
        f"bhp DIV {_BAND_BHP} AS bhp_band",
    )


def _aggregate_cell_bounds(bucketed_cars: DataFrame, *extra_aggs: Column) -> DataFrame:
    return bucketed_cars.groupBy(*_CELL_KEY).agg(
        F.min("curb_weight").alias("lightest"),
        F.max("curb_weight").alias("heaviest"),
        F.min("bhp").alias("weakest"),
        F.max("bhp").alias("strongest"),
        *extra_aggs,
    )


def _join_overlapping_cells(searches: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each search to the cells that it overlaps. The join key includes the weight band to reduce skew."""
    bands = cells.groupBy(*SPECIFICATION).agg(
        F.collect_set("weight_band").alias("bands")
    )
    bands_in_range_expr = f"filter(bands, band -> band BETWEEN min_weight DIV {_BAND_KG} AND max_weight DIV {_BAND_KG})"
    search_bands = searches.join(materialize(bands), SPECIFICATION)
    search_bands = search_bands.selectExpr(
        *searches.columns, f"explode({bands_in_range_expr}) AS weight_band"
    )
    return (
        repartition_for_fanout(search_bands)
        .join(materialize(cells), [*SPECIFICATION, "weight_band"])
        .filter("""greatest(min_weight, lightest) <= least(max_weight, heaviest)
        AND greatest(min_bhp, weakest) <= least(max_bhp, strongest)""")
    )


def _get_fastest_cars(
    best_times: DataFrame, group_cols: list[str], top_n: int
) -> DataFrame:
    """Return the `top_n` fastest cars per group and track. Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy(*group_cols, "id_track").orderBy("best_ms", "id_car")
    ranked = best_times.withColumn("class_position", F.row_number().over(window))
    return ranked.filter(f"class_position <= {top_n}")
