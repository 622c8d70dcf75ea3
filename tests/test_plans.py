"""Compare skew-resistant plans with brute-force results on inputs where one key holds most rows."""

import random
import statistics
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.plans import first_come, handover, ordered
from pitwall.plans.first_come import find_losing_contenders
from pitwall.plans.graphs import connected_components, find_roots
from pitwall.plans.handover import find_rejected_requests
from pitwall.plans.joins import prefilter_by_keys, pairs_within_groups, split_by_keys
from pitwall.plans.layers import (
    resolve_underlying_layers,
    min_value_per_layer,
    resolve_top_layers,
)
from pitwall.plans.numbering import assign_sequential_ids
from pitwall.session import BROADCAST_KEYS, SERIAL_CLAIMS, SLICE_ROWS, SMALL_BYTES
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def skewed(spark, rng):
    keys = ["hot"] * 12 + [None] * 5 + list("abc")
    rows = [
        (rng.choice(keys), rng.randrange(9), n, rng.choice([None] * 8 + [n % 17]))
        for n in range(400)
    ]
    return spark.createDataFrame(rows, "key string, score int, id bigint, value bigint")


def test_measures_match_native_window_functions(skewed, either_size):
    value = F.col("value")
    groups = ordered.ordered_groups(skewed, ["key"], ["score", "id"]).rank(
        "rank",
        ["score"],
        place=ordered.row_number(),
        total=ordered.running_sum(F.col("id")),
        least=ordered.min_before(value),
        before=ordered.previous_non_null(value),
        latest=ordered.forward_fill(value),
        after=ordered.following(value),
        size=ordered.group_size(),
        lowest=ordered.group_min(value),
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("score", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum("id").over(ordered_window),
        F.min(value).over(preceding_window),
        F.last(value, True).over(preceding_window),
        F.last(value, True).over(ordered_window),
        F.first(value, True).over(
            ordered_window.rowsBetween(1, Window.unboundedFollowing)
        ),
        F.count("*").over(group_window),
        F.min(value).over(group_window),
        F.rank().over(group_window.orderBy("score")),
    )
    assert_same_rows(groups.rows, collect_rows(expected_df))


def test_hot_key_is_distributed_across_tasks_without_tuning(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    n_rows = 1_500_000
    df = spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, id, -1) AS key", "0 AS at", "id"
    )
    numbered_df = (
        ordered.ordered_groups(df, ["key"], ["at", "id"])
        .add(place=ordered.row_number())
        .rows
    )
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("count_if(place != if(key = -1, id - id DIV 3, 1))")
    )
    _, sizes, mismatch_counts = zip(*partition_stats_df.collect())
    assert sum(sizes) == n_rows and not any(mismatch_counts)
    assert max(sizes) < n_rows / 3


@pytest.mark.parametrize(("group_size", "sliced"), [(9, False), (300, True)])
def test_only_oversized_groups_are_sliced(spark, configure, group_size, sliced):
    configure({SMALL_BYTES.key: 0, SLICE_ROWS.key: 50})
    df = spark.range(900).selectExpr(f"id DIV {group_size} AS key", "id")
    assert ordered.ordered_groups(df, ["key"], ["id"]).sliced == sliced


def test_exact_median(skewed, either_size):
    values_by_key = {}
    for key, _, _, value in skewed.filter("value IS NOT NULL").collect():
        values_by_key.setdefault(key, []).append(value)
    medians = [
        (key, float(statistics.median(group))) for key, group in values_by_key.items()
    ]
    assert_same_rows(ordered.exact_median(skewed, ["key"], "value", "median"), medians)
    groups = ordered.ordered_groups(
        skewed.filter("value IS NOT NULL"), ["key"], ["value", "id"]
    )
    assert_same_rows(
        groups.median("median", "size").rows.select("key", "median").distinct(), medians
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_sequential_ids_do_not_depend_on_partitioning(
    spark, rng, configure, partitions
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    seqs = [-(2**63), 2**63 - 1, *rng.sample(range(10**12), 300)]
    df = spark.createDataFrame(list(zip(seqs)), "seq bigint").repartition(partitions)
    numbered_df, high_water_mark = assign_sequential_ids(
        df, ["seq"], "id", high_water=2**40
    )
    assert_same_rows(
        numbered_df.select("id", "seq"), enumerate(sorted(seqs), 2**40 + 1)
    )
    assert high_water_mark == 2**40 + len(seqs)


def test_prefilter_stays_selective_above_broadcast_key_limit(
    spark, configure, as_if_huge
):
    large_df = spark.range(20_000)
    keys_df = spark.range(500).selectExpr("CAST(id AS INT) AS id")
    assert prefilter_by_keys(large_df, keys_df, ["id"]).count() == 500
    configure({BROADCAST_KEYS.key: 100})
    candidate_ids = {
        row.id for row in prefilter_by_keys(large_df, keys_df, ["id"]).collect()
    }
    assert candidate_ids >= set(range(500)) and len(candidate_ids) < 1000


def test_split_by_keys_assigns_each_row_to_exactly_one_output(spark, configure):
    configure({BROADCAST_KEYS.key: 20})
    split_dfs = split_by_keys(spark.range(3000), spark.range(200), ["id"])
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(3000))
    assert min(unmatched_ids) >= 200 and len(candidate_ids) < 600


def test_pairs_within_group_larger_than_tile(spark):
    df = spark.range(603).selectExpr("id DIV 600 AS key", "id")
    expected = [
        (a // 600, a, b) for a, b in combinations(range(603), 2) if a // 600 == b // 600
    ]
    assert sorted(collect_rows(pairs_within_groups(df, ["key"], "id"))) == expected


def test_resolves_top_and_underlying_layers_of_overlapping_intervals(
    spark, rng, either_size
):
    starts = [rng.randrange(60) for _ in range(90)]
    intervals = [
        (rng.choice("hhhhab"), s, s + rng.choice([1, 1, 2, 9, 50]), n)
        for n, s in enumerate(starts)
    ]
    layers_df = spark.createDataFrame(
        intervals, "key string, start int, stop int, n int"
    )
    layers_df = layers_df.withColumn("layer", F.struct("n"))
    layer_stacks = {}
    for key, start, stop, n in intervals:
        for position in range(start, stop):
            layer_stacks.setdefault((key, position), []).append(n)

    def explode_intervals(df, *columns):
        return df.selectExpr("key", "explode(sequence(start, stop - 1))", *columns)

    expected_top = [(*point, stack[-1]) for point, stack in layer_stacks.items()]
    assert_same_rows(
        explode_intervals(resolve_top_layers(layers_df, ["key"]), "layer.n"),
        expected_top,
    )
    expected_pairs = [
        (*point, *pair)
        for point, stack in layer_stacks.items()
        for pair in zip(stack, [None, *stack])
    ]
    assert_same_rows(
        explode_intervals(
            resolve_underlying_layers(layers_df, ["key"]), "layer.n", "beneath.n"
        ),
        expected_pairs,
    )

    points = [
        (rng.choice("hhab"), rng.randrange(-5, 120), n, rng.randrange(999))
        for n in range(150)
    ]
    layer_values = [
        (n, [v for k, pos, _, v in points if k == key and a <= pos < b])
        for key, a, b, n in intervals
    ]
    points_df = spark.createDataFrame(
        points, "key string, start int, id int, value int"
    )
    min_values_df = min_value_per_layer(layers_df, points_df, ["key"], "id").select(
        "layer.n", "value"
    )
    assert_same_rows(
        min_values_df, [(n, min(values)) for n, values in layer_values if values]
    )


def test_finds_roots_of_long_chains(spark):
    chains_df = spark.range(1000).selectExpr(
        "id AS node", "if(id IN (0, 990), NULL, id - 1) AS parent"
    )
    assert_same_rows(
        find_roots(chains_df), [(n, n // 990 * 990, n % 990) for n in range(1000)]
    )


def test_connected_components_of_permuted_path_and_star_graphs(spark, rng, either_size):
    path = rng.sample(range(100), 100)
    leaves = range(100, 160)
    edges = [*zip(path, path[1:]), *((160, leaf) for leaf in leaves), (200, 200)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df,
        [(n, 0) for n in range(1, 100)] + [(n, 100) for n in range(101, 161)],
    )


def _reference_conflict_losers(claim_sets):
    granted, losers = set(), []
    for contender, requested in enumerate(claim_sets):
        if granted & requested:
            losers.append((contender,))
        else:
            granted |= requested
    return losers


@pytest.mark.parametrize(
    "shape", ["chain", "braid", "hot claim", "greedy contender", "random"]
)
def test_conflict_resolution_above_single_task_limit(spark, rng, configure, shape):
    configure({SERIAL_CLAIMS.key: 40})
    claim_sets = {
        "chain": [{n, n + 1} for n in range(3000)],
        "braid": [{n, n + 1, n + 2} for n in range(40)],
        "hot claim": [{-1, n // 2} for n in range(300)],
        "greedy contender": [{0}, set(range(100)), *({n} for n in range(100))],
        "random": [
            set(rng.choices(range(150), k=rng.randint(1, 3))) for _ in range(200)
        ],
    }[shape]
    claims = [
        (contender, str(claim))
        for contender, requested in enumerate(claim_sets)
        for claim in requested
    ]
    losers_df = find_losing_contenders(
        spark.createDataFrame(claims, "contender bigint, claim string")
    )
    assert_same_rows(losers_df, _reference_conflict_losers(claim_sets))


def test_independent_conflict_components_are_resolved_in_parallel(spark, configure):
    configure({SERIAL_CLAIMS.key: 400})
    claim_sets = [
        {(n % 12, n // 12 + offset) for offset in range(3)} for n in range(1200)
    ]
    claims = [
        (contender, str(claim))
        for contender, requested in enumerate(claim_sets)
        for claim in requested
    ]
    with mock.patch.object(
        first_come, "_settle_some", wraps=first_come._settle_some
    ) as pass_spy:
        losers_df = find_losing_contenders(
            spark.createDataFrame(claims, "contender bigint, claim string")
        )
    assert_same_rows(losers_df, _reference_conflict_losers(claim_sets))
    assert pass_spy.call_count == 1


def test_hot_value_and_hot_row_add_one_pass_to_long_update_chain(spark, configure):
    configure({SERIAL_CLAIMS.key: 1000})
    current_values = [(f"row {n}", f"name {n}") for n in range(400)]
    chained_updates = [(f"row {n}", f"name {n - 1}") for n in range(400)]
    hot_value_updates = [(f"rival {n}", "name 399") for n in range(3000)]
    hot_row_updates = [
        *(("rival 0", f"alias {n}") for n in range(3000)),
        ("latecomer", "name 399"),
    ]
    requests = [
        (seq, *claim)
        for seq, claim in enumerate(
            chained_updates + hot_value_updates + hot_row_updates
        )
    ]
    with mock.patch.object(
        handover, "_serve_heads", wraps=handover._serve_heads
    ) as pass_spy:
        rejected_df = find_rejected_requests(
            spark.createDataFrame(requests, "seq bigint, slot string, value string"),
            spark.createDataFrame(current_values, "slot string, value string"),
        )
    assert_same_rows(rejected_df, [(400 + n, f"rival {n}") for n in range(1, 3000)])
    # Each chained update involves a row, a value and its current owner, so the chain alone fills two tasks.
    assert pass_spy.call_count == 2 + 1
