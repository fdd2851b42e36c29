"""Test the operators against brute-force results, using both the small-input and large-input plans."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, create_df
from voltatlas.operators.components import connected_components
from voltatlas.operators.edit_distance import (
    generate_candidate_pairs,
    find_closest_names,
)
from voltatlas.operators.keyed import (
    get_max_row_per_key,
    join_lookup,
    upsert_by_key,
    with_upsert_outcome,
)
from voltatlas.operators.nearest import compute_nearest_distances
from voltatlas.operators.ordered import (
    Lead,
    Lag,
    RowNumber,
    PrecedingSum,
    Total,
    apply_window_functions,
)
from voltatlas.operators.proximity import cluster_sites
from voltatlas.operators.sizing import (
    get_small_input_bytes,
    get_source_bytes,
    get_task_row_limit,
)
from voltatlas.storage.scratch import materialize

DEGREES_PER_METRE = 1 / 111_195


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("large_input_plans")


def random_word(rng, alphabet, min_length, max_length):
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def to_member_sets(pairs) -> set[frozenset]:
    members_by_group = defaultdict(set)
    for member, group in pairs:
        members_by_group[group].add(member)
    return set(map(frozenset, members_by_group.values()))


def test_max_row_per_key_returns_whole_rows_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, None, "x"),
        ("a", 1, 0, None),
        ("a", None, 9, "z"),
        (None, None, None, "n"),
    ]
    result_df = get_max_row_per_key(
        create_df(spark, "k string, p int, q int, v string", rows), ["k"], ["p", "q"]
    )
    assert_same_rows(result_df, [("a", 1, 0, None), (None, None, None, "n")])


def test_join_lookup_distinguishes_null_from_empty_string(spark):
    df = create_df(spark, "k string", [(None,), ("",), ("a",)])
    lookup_df = create_df(spark, "k string, v int", [(None, 1), ("", 2)])
    assert_same_rows(
        join_lookup(df, lookup_df, ["k"]), [(None, 1), ("", 2), ("a", None)]
    )


def test_upsert_replaces_all_rows_of_matched_keys(spark, either_plan):
    target_df = create_df(
        spark, "k string, v int", [("a", 1), ("a", 2), ("a", 2), ("b", 3), (None, 4)]
    )
    updates_df = create_df(
        spark, "k string, v int, w int", [("a", 5, 0), ("a", 5, 0), ("c", 6, 0)]
    )
    expected = [
        *[("a", 5, 0, "updated")] * 2,
        ("b", 3, None, "kept"),
        (None, 4, None, "kept"),
        ("c", 6, 0, "inserted"),
    ]
    assert_same_rows(
        with_upsert_outcome(*upsert_by_key(target_df, updates_df, ["k"])), expected
    )


@pytest.mark.parametrize("keys", [["k"], []])
def test_window_functions_match_native_window(spark, either_plan, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, str(i % 90)]), i, rng.choice([None, None, i]))
        for i in range(600)
    ]
    df = create_df(
        spark,
        "k string, i int, v int",
        [*rows, *[("blank", -i, None) for i in range(1, 60)]],
    )
    functions = {
        "n": RowNumber(),
        "s": PrecedingSum("v"),
        "p": Lag("v"),
        "f": Lead("v"),
        "t": Total("v"),
    }
    result_df = apply_window_functions(df, keys, [F.desc("i")], **functions)
    window = Window.partitionBy(*keys).orderBy(F.desc("i"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    other_cols = (
        F.lag("v").over(window),
        F.lead("v").over(window),
        F.sum("v").over(Window.partitionBy(*keys)),
    )
    assert_same_rows(
        result_df,
        df.select(
            "*", F.row_number().over(window), F.sum("v").over(preceding), *other_cols
        ),
    )


def test_window_functions_support_subpartitions(spark, either_plan):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", str(i % 50)]), rng.choice([*"aaaaaaab", None]), i)
        for i in range(600)
    ]
    df = create_df(spark, "k string, part string, i int", rows)
    subkeys = ("part",)
    functions = {
        "n": RowNumber(among=subkeys),
        "p": Lag("i", among=subkeys),
        "f": Lead("i", among=subkeys),
    }
    window = Window.partitionBy("k", "part").orderBy("i")
    expected_cols = (
        F.row_number().over(window),
        F.lag("i").over(window),
        F.lead("i").over(window),
    )
    assert_same_rows(
        apply_window_functions(df, ["k"], ["i"], **functions),
        df.select("*", *expected_cols),
    )


def test_window_functions_order_duplicates_consistently(spark, either_plan):
    values = sorted(i % 3 for i in range(300))
    functions = {
        "n": RowNumber(),
        "s": PrecedingSum("v"),
        "p": Lag("v"),
        "copy": RowNumber(among=("v",)),
    }
    result_df = apply_window_functions(
        create_df(spark, "v int", zip(values)), [], ["v"], **functions
    )
    expected = [
        (value, i + 1, sum(values[:i]), values[i - 1], i % 100 + 1)
        for i, value in enumerate(values)
    ]
    assert_same_rows(result_df, [(0, 1, None, None, 1), *expected[1:]])


@pytest.mark.parametrize("value", ["id", "0L"], ids=["distinct rows", "copies"])
def test_oversized_partition_is_split_into_small_blocks(
    spark, large_input_plans, value
):
    df = spark.range(400).selectExpr("'hot' AS k", f"{value} AS v")
    numbered_df = apply_window_functions(df, ["k"], ["v"], n=RowNumber())
    materialized_df = spark.read.schema("_block int, v bigint").parquet(
        *numbered_df.inputFiles()
    )
    block_sizes = [
        size for _, size in materialized_df.dropna().groupBy("_block").count().collect()
    ]
    assert sum(block_sizes) == 400 and max(block_sizes) <= 20


def test_highly_compressible_hot_key_is_split_under_default_settings(spark):
    df = materialize(spark.range(600_000).selectExpr("'hot' AS k", "7L AS v"))
    assert get_source_bytes(df) < get_small_input_bytes(spark) / 100
    numbered_df = apply_window_functions(df, ["k"], ["v"], n=RowNumber())
    materialized_df = spark.read.schema("_block int, v bigint").parquet(
        *numbered_df.inputFiles()
    )
    block_sizes = [
        size for _, size in materialized_df.dropna().groupBy("_block").count().collect()
    ]
    assert sum(block_sizes) == 600_000 and max(block_sizes) <= get_task_row_limit(spark)


def create_names_with_common_prefix(spark, count, suffix_expr):
    """Create a DataFrame of names that share a 43-character prefix."""
    prefix = "municipal corporation of the wider area of "
    return spark.range(count).selectExpr(
        "1 AS scope", f"'{prefix}' || {suffix_expr} AS name"
    )


def test_candidate_pairs_grow_linearly_for_names_with_common_prefix(spark):
    def count_candidates(num_names):
        dictionary_df = create_names_with_common_prefix(
            spark, num_names, "left(md5(string(id)), 16)"
        )
        names_df = dictionary_df.withColumn(
            "name", F.expr("overlay(name, 'xy', 50, 1)")
        )
        return generate_candidate_pairs(names_df, dictionary_df, ["scope"], 2).count()

    assert (
        20_000
        <= count_candidates(20_000)
        <= 12 * count_candidates(2000)
        < 12 * 3 * 2000
    )


def test_closest_names_match_brute_force_with_skewed_segments(spark):
    rng = random.Random(7)
    base_name = random_word(rng, "abc", 22, 22)
    dictionary = {
        base_name[:pos] + random_word(rng, "ab", 3, 6) + base_name[pos:]
        for pos in (0, 11, 22)
        for _ in range(40)
    }

    def apply_random_edit(name):
        pos = rng.randint(0, len(name))
        return (
            name[:pos] + random_word(rng, "ax", 0, 1) + name[pos + rng.randint(0, 1) :]
        )

    names = {apply_random_edit(apply_random_edit(name)) for name in sorted(dictionary)}
    matched_df = find_closest_names(
        *(
            create_df(spark, "name string", zip(values))
            for values in (names, dictionary)
        ),
        [],
    )
    assert_same_rows(
        matched_df,
        [(name, *brute_force.find_closest_name(name, dictionary)) for name in names],
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_closest_names_match_brute_force(spark, either_plan, max_edits):
    rng = random.Random(3)
    dictionary = {
        random_word(rng, "abā😀", *length_range)
        for length_range in [(1, 7)] * 60 + [(45, 52)] * 25 + [(90, 90)] * 3
    }

    def misspell(name):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "x", "ā"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    names = {misspell(name) for name in sorted(dictionary) * 3}
    matched_df = find_closest_names(
        create_df(spark, "scope int, name string", product([1, 2], names)),
        create_df(spark, "scope int, name string", product([1], dictionary)),
        ["scope"],
        max_edits,
    )
    expected = [
        (1, name, *brute_force.find_closest_name(name, dictionary, max_edits))
        for name in names
    ]
    assert_same_rows(
        matched_df.select("scope", "name", "closest", "edit_distance"),
        [row for row in expected if row[2]],
    )


def test_connected_components_of_chains_stars_and_random_graphs(spark, either_plan):
    rng = random.Random(4)
    chain = [(node, node + 1) for node in range(1500)]
    star = [(2000, leaf) for leaf in range(2001, 2800)]
    sparse = [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(350)
    ]
    edges = [*chain, *star, *sparse, *sparse[:50], (9000, 9000)]
    actual = connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect()
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert len(actual) == len(expected)
    assert to_member_sets(actual) == set(expected.values())


def generate_edge_case_sites(rng):
    """Generate site clusters of widely varying density, including at a pole and across the antimeridian."""

    def generate_cluster(lat, lon, max_offset, size):
        offsets = (
            (rng.uniform(-max_offset, max_offset), rng.uniform(-max_offset, max_offset))
            for _ in range(size)
        )
        return [(lat + dlat, (lon + dlon + 180) % 360 - 180) for dlat, dlon in offsets]

    return sorted(
        {
            *generate_cluster(12, 77, 2, 150),
            *generate_cluster(12, 77, 400 * DEGREES_PER_METRE, 500),
            *generate_cluster(12, 77, 0.01 * DEGREES_PER_METRE, 300),
            *generate_cluster(-30, 180, 0.5, 40),
            *generate_cluster(5, 180, 100 * DEGREES_PER_METRE, 60),
            *[
                (90 - rng.uniform(0, 80 * DEGREES_PER_METRE), rng.uniform(-180, 180))
                for _ in range(30)
            ],
            *[(90.0, float(lon)) for lon in range(1, 40)],
            *[(40 + step * 24.9 * DEGREES_PER_METRE, 3.0) for step in range(200)],
            *[
                (-50.0, 10.0),
                (-50 + 24_990 * DEGREES_PER_METRE, 10.0),
                (-60.0, 10.0),
                (-60 + 25_010 * DEGREES_PER_METRE, 10.0),
            ],
        }
    )


def test_nearest_distances_match_brute_force(spark, either_plan):
    sites = generate_edge_case_sites(random.Random(5))
    distances_df = compute_nearest_distances(
        create_df(spark, "lat double, lon double", sites), within_km=25
    )
    assert_same_rows(distances_df, brute_force.nearest_site_distances_km(sites, 25))


def test_clusters_match_brute_force(spark, either_plan):
    rng = random.Random(6)
    sites = generate_edge_case_sites(rng)
    # Add pairs of dense clusters separated by roughly the 25-metre clustering radius.
    for lon, gap_m in enumerate([24.0, 24.9, 24.99, 25.01, 25.2], start=20):
        for offset_m in (0, 3 + gap_m):
            sites += [
                (
                    1 + (offset_m + rng.uniform(0, 3)) * DEGREES_PER_METRE,
                    lon + rng.uniform(0, 3) * DEGREES_PER_METRE,
                )
                for _ in range(150)
            ]
    actual = cluster_sites(
        create_df(spark, "lat double, lon double", sites), radius_km=0.025
    ).collect()
    assert len(actual) == len(sites)
    expected = set(brute_force.site_clusters(sites, 0.025).values())
    assert (
        to_member_sets(((lat, lon), cluster) for lat, lon, cluster in actual)
        == expected
    )
