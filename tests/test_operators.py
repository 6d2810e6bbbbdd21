"""Test the generic operators against brute-force implementations on inputs with hot keys."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from starshelf.operators import overlap
from starshelf.operators.joins import replicate_rows, skew_join, spread_join, tiled_join
from starshelf.operators.ordering import (
    as_of_join,
    leading_rows,
    number_rows,
    number_rows_within,
)
from starshelf.operators.overlap import similar_pairs, top_overlaps
from starshelf.operators.paths import top_two_hop_targets
from starshelf.operators.skew import HotKeys
from starshelf.sources.scratch import materialize
from tests.support import to_multiset, make_dataframe, get_executed_plan, settings

# AQE partition size and skew thresholds, scaled down to the size of the test inputs.
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def skewed_rows(spark, hot_key):
    """Return 60,000 rows, half of which are duplicates keyed by the `hot_key` SQL expression."""
    return spark.range(0, 60_000, 1, 32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, string(id % 1000)) AS key", "id % 2 AS value"
    )


def lookup_rows(spark):
    return spark.range(1200).selectExpr("string(id % 600) AS key", "id AS detail")


def group_into_sets(pairs):
    sets = defaultdict(set)
    for key, value in pairs:
        sets[key].add(value)
    return sets


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_plain_join(spark, how):
    skewed_df = skewed_rows(spark, "IF(id % 4 = 0, '8', NULL)")
    lookup_df = lookup_rows(spark)
    result_df = spread_join(skewed_df, lookup_df, "key", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert result_df.columns == expected_df.columns
    assert to_multiset(result_df.groupBy(expected_df.columns).count()) == to_multiset(
        expected_df.groupBy(expected_df.columns).count()
    )


@pytest.mark.usefixtures("large_input_plans")
@pytest.mark.parametrize("hot_key", ["'8'", "NULL"])
def test_spread_join_splits_hot_key_across_partitions_without_broadcast(spark, hot_key):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = spread_join(
            skewed_rows(spark, hot_key), lookup_rows(spark), "key", "left"
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5
    assert "Broadcast" not in get_executed_plan(joined_df)


@pytest.mark.usefixtures("large_input_plans")
def test_replicates_only_lookup_rows_matching_full_composite_hot_key(spark):
    skewed_df = skewed_rows(spark, "'8'").selectExpr(
        "'same' AS list", "int(key) AS pos"
    )
    lookup_df = spark.range(1000).selectExpr("'same' AS list", "id AS pos")
    replica_counts = to_multiset(
        HotKeys(skewed_df, "list", "pos").repeat(lookup_df).select("pos")
    )
    assert [pos for (pos,), count in replica_counts.items() if count > 1] == [8]


@pytest.mark.usefixtures("large_input_plans")
def test_salting_distributes_materialized_duplicates_and_allows_predicate_pushdown(
    spark,
):
    skewed_df = materialize(skewed_rows(spark, "'8'").coalesce(1))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = spread_join(skewed_df, lookup_rows(spark), "key")
        partition_sizes = count_rows_per_partition(joined_df)
    assert max(partition_sizes) < sum(partition_sizes) / 5
    assert re.search(
        r"PushedFilters: .*EqualTo\(value,1\)",
        get_executed_plan(joined_df.filter("value = 1")),
    )
    assert not HotKeys(joined_df, "key").can_probe


@pytest.mark.usefixtures("large_input_plans")
@pytest.mark.parametrize("is_hot_in_lookup", [False, True])
def test_skew_join_splits_hot_key_when_other_side_is_aggregated(
    spark, is_hot_in_lookup
):
    skewed_df = skewed_rows(spark, "'8'").withColumn("value", F.xxhash64(F.rand(1)))
    sides = [skewed_df, lookup_rows(spark).groupBy("key").count()]
    with settings(spark, SMALL_PARTITIONS):
        joined_df = skew_join(*(sides[::-1] if is_hot_in_lookup else sides), "key")
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("value"))
            .collect()
        )
    assert (
        max(row[1] for row in partition_stats)
        < sum(row[1] for row in partition_stats) / 5
    )


def test_large_lookup_derived_from_small_input_is_not_broadcast(spark):
    small_df = spark.range(2_000).selectExpr("id % 2 AS key", "id AS detail")
    lookup_df = small_df.join(small_df.select("key"), "key")
    plan = get_executed_plan(
        spread_join(spark.range(9).toDF("key"), lookup_df, "key", "left")
    )
    assert re.search(r"SortMergeJoin .*LeftOuter", plan)


@pytest.mark.usefixtures("large_input_plans")
def test_replicate_rows_balances_output_across_partitions(spark):
    df = spark.range(2_000).selectExpr("id % 100 AS key")
    counts_df = spark.range(99).selectExpr(
        "id AS key", "IF(id = 7, 10001, id % 3 + 1) AS copies"
    )
    with settings(spark, SMALL_PARTITIONS):
        replicated_df = replicate_rows(df, counts_df, "key", "copies")
        partition_sizes = count_rows_per_partition(replicated_df)
    assert to_multiset(replicated_df.groupBy("key").count()) == to_multiset(
        counts_df.selectExpr("key", "20 * copies")
    )
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 16


@pytest.mark.usefixtures("large_input_plans")
def test_tiled_join_splits_key_skewed_on_both_sides(spark):
    left_df = spark.range(60).selectExpr("IF(id < 40, 0, id) AS key", "id AS one")
    right_df = spark.range(560).selectExpr(
        "IF(id < 500, 0, id - 500) AS key", "id AS other"
    )
    with settings(spark, SMALL_PARTITIONS):
        joined_df = tiled_join(left_df, right_df, "key", pairs_per_tile=100)
        partition_sizes = count_rows_per_partition(joined_df)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("count", [0, 1, 500])
def test_rows_are_numbered_without_gaps(spark, count):
    values = Random(1).choices(range(40), k=count)
    numbered_df = number_rows(
        make_dataframe(spark, zip(values), "value int"), [F.desc("value")]
    )
    assert to_multiset(numbered_df) == to_multiset(
        enumerate(sorted(values, reverse=True), start=1)
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)


@pytest.mark.usefixtures("either_plan")
def test_rows_are_numbered_within_groups_across_partitions(spark):
    rng = Random(2)
    rows = [(rng.choice("abbbbbbbcd"), rng.randrange(100)) for _ in range(600)]
    expected = []
    for group in "abcd":
        values = sorted(value for key, value in rows if key == group)
        expected += [
            (group, value, pos, len(values))
            for pos, value in enumerate(values, start=1)
        ]
    numbered_df = number_rows_within(
        make_dataframe(spark, rows, "key string, value int"), ["key"], ["value"]
    )
    assert to_multiset(numbered_df) == to_multiset(expected)


def test_leading_rows_returns_top_n_per_request(spark):
    depths = [("a", 25_001), ("a", 1), ("a", 10**5), ("b", 3)]
    requests_df = make_dataframe(spark, depths, "key string, depth long")
    ranked_df = spark.range(1, 30_001).selectExpr("'a' AS key", "id AS pos")
    result_df = (
        leading_rows(requests_df, ranked_df, "key")
        .groupBy("depth")
        .agg(F.count("*"), F.max("pos"))
    )
    assert to_multiset(result_df) == to_multiset(
        [(25_001, 25_001, 25_001), (1, 1, 1), (10**5, 30_000, 30_000)]
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_record_across_partitions(spark, forward):
    rng = Random(3)
    probes = [
        (probe_id, rng.choice("abbbbbbbbc"), rng.randrange(100))
        for probe_id in range(500)
    ]
    records = [
        ("a", 50, 1),
        ("a", 50, 2),
        ("a", 70, 0),
        ("b", 3, 5),
        ("b", 97, 6),
        ("d", 1, 7),
    ]

    def find_nearest(key, as_of):
        sign = -1 if forward else 1
        candidates = [(sign * ts, sign * n) for k, ts, n in records if k == key]
        nearest = max(
            (entry for entry in candidates if entry[0] <= sign * as_of), default=None
        )
        return nearest and sign * nearest[1]

    joined_df = as_of_join(
        make_dataframe(spark, probes, "number int, key string, as_of int"),
        make_dataframe(spark, records, "key string, as_of int, n int").selectExpr(
            "key", "as_of", "struct(n) AS record"
        ),
        "key",
        forward,
    )
    expected = {probe_id: find_nearest(key, as_of) for probe_id, key, as_of in probes}
    assert dict(joined_df.select("number", "record.n").collect()) == expected


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("hub_degree", [0, 12])
def test_two_hop_targets_are_exact_with_hubs(spark, hub_degree):
    rng = Random(4)

    def sample_via_node():
        return rng.randrange(3) if rng.random() < 0.4 else rng.randrange(90)

    first_hops = {(rng.randrange(40), sample_via_node()) for _ in range(400)}
    second_hops = {(sample_via_node(), rng.randrange(80)) for _ in range(500)}
    excluded = {(rng.randrange(30), rng.randrange(30)) for _ in range(300)}
    assert_two_step_targets(spark, first_hops, second_hops, excluded, hub_degree)


def test_two_hop_targets_are_exact_with_200_hubs(spark):
    rng = Random(6)
    first_hops = {
        (source, via) for via in range(200) for source in rng.sample(range(60), 6)
    }
    second_hops = {
        (via, target) for via in range(200) for target in rng.sample(range(90), 6)
    }
    assert_two_step_targets(
        spark, first_hops | {(1, 999)}, second_hops | {(999, 5)}, {(1, 2)}, hub_degree=5
    )


def assert_two_step_targets(spark, first_hops, second_hops, excluded, hub_degree):
    targets_by_via = group_into_sets(second_hops)
    expected = []
    for source, via_nodes in group_into_sets(first_hops).items():
        path_counts = Counter(
            t
            for v in via_nodes
            for t in targets_by_via[v]
            if (source, t) not in excluded
        )
        top_targets = sorted(
            path_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:4]
        expected += [
            (source, *entry, pos) for pos, entry in enumerate(top_targets, start=1)
        ]

    result_df = top_two_hop_targets(
        make_dataframe(spark, first_hops, "source int, via int"),
        make_dataframe(spark, second_hops, "via int, target int"),
        make_dataframe(spark, excluded, "source int, target int"),
        limit=4,
        hub_degree=hub_degree,
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.fixture(scope="module")
def memberships():
    """Return (item, member) pairs with five members shared by most items and many rare members."""
    rng = Random(5)
    common_pairs = {
        (item, member)
        for item in range(70)
        for member in range(5)
        if rng.random() < 0.7
    }
    return common_pairs | {
        (rng.randrange(80), rng.randrange(5, 90)) for _ in range(220)
    }


def reference_top_overlaps(memberships):
    member_sets = group_into_sets(memberships)
    expected = []
    for item, members in member_sets.items():
        scored = [
            (
                other,
                len(members & other_members),
                len(members & other_members) / len(members | other_members),
            )
            for other, other_members in member_sets.items()
            if other != item and len(members & other_members) > 1
        ]
        top_matches = sorted(
            scored, key=lambda entry: (-entry[2], -entry[1], entry[0])
        )[:3]
        expected += [
            (item, *entry, pos) for pos, entry in enumerate(top_matches, start=1)
        ]
    return to_multiset(expected)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("hub_degree", [0, 20, 1_000])
def test_top_overlaps_are_exact_with_hubs_and_tiles(spark, memberships, hub_degree):
    memberships_df = make_dataframe(spark, memberships, "item int, member int")
    assert to_multiset(
        top_overlaps(memberships_df, 3, hub_degree, tile_size=7)
    ) == reference_top_overlaps(memberships)


def test_top_overlaps_skips_item_pair_generation_for_200_hubs(spark, monkeypatch):
    memberships = {
        (item, hub) for hub in range(200) for item in range(hub % 4 * 10, 80)
    }
    memberships |= {(item, 1_000 + item // 2) for item in range(80)}
    generate_pairs, pair_dfs = overlap._meetings, []
    monkeypatch.setattr(
        overlap,
        "_meetings",
        lambda *args: pair_dfs.append(generate_pairs(*args)) or pair_dfs[-1],
    )
    result_df = top_overlaps(
        make_dataframe(spark, memberships, "item int, member int"), 3, hub_degree=40
    )
    assert to_multiset(result_df) == reference_top_overlaps(memberships)
    # One pair for each of the 40 non-hub members, and six pairs among the four distinct hub sets.
    assert [df.distinct().count() for df in pair_dfs] == [40, 6]


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(1)])
def test_similar_pairs_matches_brute_force_jaccard(spark, memberships, threshold):
    member_sets = {
        item: members
        for item, members in sorted(group_into_sets(memberships).items())
        if len(members) >= 3
    }
    member_sets[99] = next(iter(member_sets.values()))
    expected = [
        (left, right, len(member_sets[left] & member_sets[right]), float(similarity))
        for left, right in combinations(member_sets, 2)
        if (
            similarity := Fraction(
                len(member_sets[left] & member_sets[right]),
                len(member_sets[left] | member_sets[right]),
            )
        )
        >= threshold
    ]
    memberships_df = make_dataframe(
        spark, memberships | {(99, m) for m in member_sets[99]}, "item int, member int"
    )
    assert to_multiset(
        similar_pairs(memberships_df, threshold, min_size=3, tile_size=7)
    ) == to_multiset(expected)


@pytest.mark.usefixtures("either_plan")
def test_similar_pairs_prunes_candidates_just_below_threshold(spark):
    """These sets share five of seven members; without pruning they produce 800 million pairs."""
    rare_members_sql = "2 * id, IF(id = 1, 1, 2 * id + 1)"
    memberships_df = spark.range(40_000).selectExpr(
        "id AS item",
        f"explode(array(-1, -2, -3, -4, -5, {rare_members_sql})) AS member",
    )
    assert to_multiset(similar_pairs(memberships_df, Fraction(3, 5))) == {
        (0, 1, 6, 0.75): 1
    }
