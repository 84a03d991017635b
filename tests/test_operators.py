"""Tests comparing the generic operators with brute-force results, using hot keys where relevant."""

import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.operators import edit_distance, graphs, intervals, keys, ranks
from rosterflow.operators.edit_distance import edit_distance_join
from rosterflow.operators.joins import join_many_to_many, lookup_join
from rosterflow.operators.set_similarity import jaccard_similarity_join
from tests import brute_force
from tests.support import assert_rows, collect_sorted_rows, settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a few have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 50 != 1, row_id % 997)
    return spark.range(30_000, numPartitions=16).select(key.alias("key"), "id")


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key int, v string"
    )
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("clustered", [False, True])
def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed, clustered):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = skewed.repartition(16, "key") if clustered else skewed
        joined_df = lookup_join(df, skewed.groupBy("key").count(), ["key"])
        rows_with_partition = collect_sorted_rows(
            joined_df, "key", F.spark_partition_id()
        )
    partition_counts = Counter(
        partition_id for key, partition_id in rows_with_partition if key == 0
    )
    assert max(partition_counts.values()) <= partition_counts.total() * 0.4


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_many_to_many_join_distributes_hot_key_across_partitions(spark, threshold):
    def make_input_df(id_column):
        key = F.when(F.col("id") < 200, 0).otherwise(F.col("id")).alias("key")
        return spark.range(300, numPartitions=1).select(
            key, F.col("id").alias(id_column)
        )

    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": threshold,
    }
    with settings(spark, conf_overrides):
        joined_df = join_many_to_many(
            make_input_df("a"), make_input_df("b"), ["key"], block_rows=10
        )
        rows_with_partition = collect_sorted_rows(
            joined_df, "key", "a", "b", F.spark_partition_id()
        )
    assert [row[:3] for row in rows_with_partition] == collect_sorted_rows(
        make_input_df("a").join(make_input_df("b"), "key")
    )
    assert (
        max(Counter(row[3] for row in rows_with_partition).values())
        <= len(rows_with_partition) * 0.3
    )


@pytest.mark.parametrize(
    ("limit", "crowded", "variants"),
    [(1, 1000, 0), (1, 4, 0), (1, 4, 500), (2, 1000, 0), (2, 12, 0), (2, 4, 16)],
)
def test_edit_distance_join_matches_brute_force(spark, limit, crowded, variants):
    rng = random.Random(limit)

    def generate_rows():
        texts = (
            "".join(rng.choices("ab\U0001f600", k=rng.randrange(8))) for _ in range(150)
        )
        return {(rng.randrange(2), text) for text in texts}

    left, right = generate_rows(), generate_rows()
    expected = [
        (group, a, b, distance)
        for (group, a), (other_group, b) in product(left, right)
        if group == other_group
        and (distance := brute_force.edit_distance(a, b)) <= limit
    ]
    input_dfs = (
        spark.createDataFrame(list(side), "g int, text string")
        for side in (left, right)
    )
    assert_rows(
        edit_distance_join(*input_dfs, limit, ["g"], crowded, variants), expected
    )


def test_edit_distance_join_handles_long_common_prefix_and_suffix(spark):
    def make_text(number, prefix="plaza vacante " * 3, suffix=" por cubrir" * 2):
        return f"{prefix}{number}{suffix}"

    right = [make_text(number) for number in range(1000, 1100)]
    left = [make_text(1042), make_text(142), make_text(1007)[1:], make_text(1999)[:-1]]
    left += [
        make_text(1011, prefix="plaza vacante plazza vacante plaza vacante ") + "."
    ]
    distances = [
        (a, b, brute_force.edit_distance(a, b)) for a, b in product(left, right)
    ]
    input_dfs = (
        spark.createDataFrame(side, "string").toDF("text") for side in (left, right)
    )
    assert_rows(
        edit_distance_join(*input_dfs, 2, crowded_block=8),
        [d for d in distances if d[2] <= 2],
    )


@pytest.mark.parametrize(("limit", "swapped"), [(2, False), (2, True), (3, False)])
def test_edit_distance_join_skips_deletion_variants_for_common_given_name(
    spark, monkeypatch, limit, swapped
):
    # The names and typos are synthetic.
    rng = random.Random(limit)
    alphabet = "ABCDEFGHIJKLMÑ \U0001f600"

    def add_typos(name):
        for _ in range(rng.randint(1, limit + 1)):
            index = rng.randint(0, len(name))
            char = rng.choice(alphabet)
            replacement, delete_count = rng.choice([(char, 0), (char, 1), ("", 1)])
            name = name[:index] + replacement + name[index + delete_count :]
        return name

    stored_names = [
        "MARÍA JOSÉ " + "".join(rng.choices(alphabet, k=16 + n % 2)) for n in range(140)
    ]
    mistyped_names = sorted({add_typos(name) for name in stored_names * 2})
    left, right = (
        (stored_names, mistyped_names) if swapped else (mistyped_names, stored_names)
    )
    input_dfs = [
        spark.createDataFrame(side, "string").toDF("text") for side in (left, right)
    ]
    pairs_df = (
        input_dfs[0].coalesce(1).crossJoin(input_dfs[1].coalesce(1)).toDF("a", "b")
    )
    expected = collect_sorted_rows(
        pairs_df.withColumn("d", F.levenshtein("a", "b")).filter(F.col("d") <= limit)
    )
    assert len(expected) > 100
    monkeypatch.delattr(edit_distance, "_sharing_a_variant")
    assert_rows(edit_distance_join(*input_dfs, limit), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(60), 60)))
    star_edges = [(500, node) for node in range(100, 300)]
    random_edges = [tuple(rng.sample(range(1000, 1080), 2)) for _ in range(50)]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    expected = [
        (node, min(component))
        for node, component in brute_force.connected_components(edges).items()
    ]
    result_df = graphs.connected_components(
        spark.createDataFrame([*edges, (7, 7)], "a int, b int")
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("shape", ["tangle", "ring"])
def test_shortest_paths(spark, shape):
    rng = random.Random(5)
    edges = {
        "tangle": {(rng.randrange(40), rng.randrange(40)) for _ in range(90)},
        "ring": {(node, (node + 1) % 150) for node in range(150)},
    }[shape]
    result_df = graphs.shortest_paths(
        spark.createDataFrame(list(edges), "source int, target int")
    )
    assert_rows(result_df, brute_force.shortest_paths(edges))


def test_propagate_matches_repeated_matrix_multiplication(spark):
    rates = np.array([[0.5, 0.25, 0], [0, 0, 1], [0, 0, 0]])
    amounts, inflow, expected = np.array([8.0, 0, 1]), np.array([0, 2.0, 0]), []
    nodes = list(zip(range(3), amounts.tolist(), inflow.tolist()))
    edges = [(a, b, float(rate)) for (a, b), rate in np.ndenumerate(rates) if rate]
    for step in (1, 2, 3):
        amounts = amounts @ rates + inflow
        expected += [
            (node, step, amount) for node, amount in enumerate(amounts.tolist())
        ]
    result_df = graphs.propagate(
        spark.createDataFrame(nodes, ["node", "amount", "inflow"]),
        spark.createDataFrame(edges, ["source", "target", "rate"]),
        steps=3,
    )
    assert_rows(result_df, expected)


def test_jaccard_join_handles_duplicate_sets_and_member_shared_by_all(spark):
    rng = random.Random(11)
    base_sets = [set(rng.sample(range(60), size)) for size in (0, 1, 3, 10, 10, 25)]
    sets = {
        (rng.randrange(2), set_id): {-1}
        | rng.choice(base_sets) ^ set(rng.sample(range(60), rng.choice([0, 0, 1, 3])))
        for set_id in range(90)
    }
    expected = [
        (group, a, b, len(x & y) / len(x | y))
        for ((group, a), x), ((other_group, b), y) in combinations(sets.items(), 2)
        if group == other_group and Fraction(len(x & y), len(x | y)) >= Fraction(4, 5)
    ]
    rows = [(*key, member) for key, members in sets.items() for member in members] * 2
    members = spark.createDataFrame(rows, ["group", "set", "member"])
    assert_rows(jaccard_similarity_join(members, ["group"], Fraction(4, 5)), expected)


def test_exact_quantiles(spark):
    rng = random.Random(2)
    groups = {
        "one": [Decimal(5)],
        "equal": [Decimal(7)] * 9,
        "close": [Decimal(rng.randrange(100_000, 100_400)) / 100 for _ in range(501)],
        "wide": [Decimal(10) ** rng.randrange(-2, 15) for _ in range(42)],
    }
    probabilities = {f"q{n}": Fraction(n, 4) for n in range(5)}
    expected = [
        (
            group,
            len(v),
            *(
                sorted(v)[max(math.ceil(q * len(v)), 1) - 1]
                for q in probabilities.values()
            ),
        )
        for group, v in groups.items()
    ]
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "group string, value decimal(18,2)")
    assert_rows(ranks.exact_quantiles(df, ["group"], "value", probabilities), expected)


def test_stratified_sample_is_exact_and_independent_of_partitioning(skewed):
    non_null_df = skewed.dropna()

    def collect_sample(df, seed):
        sample_df = ranks.stratified_sample(df, ["key"], ["id"], Fraction(1, 10), seed)
        return collect_sorted_rows(sample_df, "key", "id")

    sampled_rows = collect_sample(non_null_df, 1)
    stratum_sizes = dict(collect_sorted_rows(non_null_df.groupBy("key").count()))
    assert Counter(key for key, _ in sampled_rows) == {
        key: -(-n // 10) for key, n in stratum_sizes.items()
    }
    assert (
        sampled_rows
        == collect_sample(non_null_df.repartition(5), 1)
        != collect_sample(non_null_df, 2)
    )


def test_collapse_runs_starts_new_run_for_recurring_value_and_spans_nulls(spark):
    values = [None, "A", None, "A", "B", "A"]
    rows = [
        ("k", date(2025, 1, day), value) for day, value in enumerate(values, start=1)
    ]
    df = spark.createDataFrame(rows, "key string, day date, value string")
    runs_df = intervals.collapse_runs(
        df, "key", "day", "value", F.count("*").alias("n")
    )
    day_columns = [F.dayofmonth(column) for column in ("start_date", "end_date")]
    assert_rows(
        intervals.close_intervals(runs_df, "key").select("value", *day_columns, "n"),
        [(None, None, 1, 1), ("A", 2, 4, 3), ("B", 5, 5, 1), ("A", 6, None, 1)],
    )


def test_find_new_rows_deduplicates_by_key(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (1, "a"), (2, "c")], "key int, value string"
    )
    assert collect_sorted_rows(
        keys.find_new_rows(df, df.filter("key = 2"), ["key"])
    ) == [(1, "a")]


def test_new_ids_avoid_collisions_with_existing_ids_at_int64_bounds(spark):
    existing_ids = [(-(2**63),), (0,), (7,), (2**63 - 1,)]
    df = spark.range(100, numPartitions=4).toDF("n")
    new_ids = collect_sorted_rows(
        keys.with_new_ids(df, spark.createDataFrame(existing_ids, ["id"])), "id"
    )
    assert len(set(new_ids) - set(existing_ids)) == 100


def test_sequential_ids_have_no_gaps_across_uneven_and_empty_partitions(spark):
    df = (
        spark.range(1000, numPartitions=10)
        .toDF("n")
        .filter("n < 130 OR n % 7 = 0 AND n > 400")
    )
    with_ids_df, last_id = keys.assign_sequential_ids(df, after=41)
    expected = [(n, id_) for id_, (n,) in enumerate(df.collect(), start=42)]
    assert (
        sorted(map(tuple, with_ids_df.collect())) == expected
        and last_id == expected[-1][1]
    )
    assert keys.assign_sequential_ids(df.limit(0), after=41)[1] == 41
    with pytest.raises(OverflowError):
        keys.assign_sequential_ids(df, after=keys.ID_CEILING - 5)


def test_sequential_ids_are_stable_for_nondeterministic_input(spark):
    random_uuid = F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID")).alias(
        "drawn"
    )
    with_ids_df, _ = keys.assign_sequential_ids(
        spark.range(50).select(random_uuid).repartition(5, "drawn")
    )
    assert collect_sorted_rows(with_ids_df) == collect_sorted_rows(
        with_ids_df.filter("true")
    )


def test_changed_dates_returns_dates_added_to_or_removed_from_intervals(spark):
    def make_intervals_df(*spans):
        rows = [
            (interval_id, key, date(2025, 1, start), end and date(2025, 1, end))
            for interval_id, key, start, end in spans
        ]
        return spark.createDataFrame(
            rows, "id long, key long, start_date date, end_date date"
        )

    unchanged = [(1, 1, 1, None), (2, None, 1, 31)]
    before_df = make_intervals_df(
        *unchanged, (3, 2, 2, None), (4, 3, 4, 5), (5, 4, 9, 10), (6, 5, 20, 18)
    )
    after_df = make_intervals_df(
        *unchanged, (3, 2, 2, 28), (4, 3, 4, 7), (6, 5, 20, 19), (7, 6, 15, 15)
    )
    calendar = F.array(*(F.lit(date(2025, 1, day)) for day in range(1, 31)))
    changed_df = intervals.changed_dates(before_df, after_df, "key", calendar)
    assert sorted(row.date.day for row in changed_df.collect()) == [
        6,
        7,
        9,
        10,
        15,
        29,
        30,
    ]
