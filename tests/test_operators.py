"""Test the generic operators against brute-force results on random rows with hot keys and ties."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstar.operators.cooccurrence import top_cooccurring_items
from clickstar.operators.graphs import connected_components, pagerank, find_tree_roots
from clickstar.operators.joins import (
    ROWS_PER_SHARD_CONF,
    anti_join,
    lookup_join,
    semi_join,
)
from clickstar.operators.ranges import covering_ranges
from clickstar.operators.ranking import (
    with_row_number,
    mark_first,
    with_rank,
    with_surrogate_keys,
)
from clickstar.operators.sequences import (
    as_of_join,
    neighbours,
    with_running_aggregates,
    with_rolling_sum,
)
from clickstar.operators.sessions import with_session_start
from clickstar.sources.scratch import materialize
from tests.support import assert_rows, to_multiset, frame, get_physical_plan


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture(params=["spark", "shuffling_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def numbers(spark, column_names, rows):
    return frame(spark, dict.fromkeys(column_names.split(), "bigint"), rows)


def positions(rng, count, max_offset):
    keys = rng.choices([0, 0, 1, 2], k=count)
    return sorted({(key, rng.randint(-max_offset, max_offset)) for key in keys})


def test_joins_preserve_null_and_unmatched_keys(session, dice):
    rows = [(dice.choice([1, 1, None, dice.randrange(20)]), i) for i in range(200)]
    lookup = {key: -key for key in range(10)}
    left = numbers(session, "key at", rows)
    right = numbers(session, "key value", lookup.items())
    assert_rows(
        lookup_join(left, right, ["key"]),
        [(key, i, lookup.get(key)) for key, i in rows],
    )
    assert_rows(
        anti_join(left, right, ["key"]), [row for row in rows if row[0] not in lookup]
    )
    keys_df = numbers(session, "key", [(None,), (1,), (1,)])
    assert_rows(semi_join(left, keys_df), [row for row in rows if row[0] in (None, 1)])


def test_large_lookup_join_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_SHARD_CONF, "5")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3_000).withColumn("key", F.when(F.col("id") % 2 == 0, 7))
    joined_df = lookup_join(skewed_df, session.range(100).toDF("key"), ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert (
        max(to_multiset(joined_df.select(F.spark_partition_id())).values()) < 3_000 / 4
    )


def test_small_batch_join_does_not_shuffle_large_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    large_df = materialize(
        session.range(50_000).toDF("key").withColumn("value", F.lit(1)), "large"
    )
    batch_df = numbers(session, "key", [(5,), (-5,)])
    joined_df = lookup_join(batch_df, large_df, ["key"])
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_rows(joined_df, [(5, 1), (-5, None)])
    unmatched_df = anti_join(batch_df, large_df, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(unmatched_df)
    assert_rows(unmatched_df, [(-5,)])


def test_mark_first_flags_one_row_per_key_with_duplicates_across_partitions(
    spark, dice
):
    rows = [
        (dice.choice([1, 1, None, dice.randrange(9)]), dice.randrange(4))
        for _ in range(300)
    ]
    marked_df = mark_first(numbers(spark, "key rank", rows), "key", [F.asc("rank")])
    min_ranks = {
        key: min(rank for other, rank in rows if other == key) for key, _ in rows
    }
    assert_rows(marked_df, rows, "key", "rank")
    assert_rows(marked_df.filter("is_first"), min_ranks.items(), "key", "rank")


def test_rank_and_row_number(spark, dice):
    scores = [0, 0, 1, -3, 70_000, -70_000, 200_000]
    rows = [(dice.randrange(2), key, dice.choice(scores)) for key in range(300)]
    df = numbers(spark, "group key score", rows)
    num_higher = {
        key: sum(g == group and s > score for g, _, s in rows)
        for group, key, score in rows
    }
    ranked_df = with_rank(df, ["group"], F.col("score"))
    assert_rows(
        ranked_df,
        [(key, count + 1) for key, count in num_higher.items()],
        "key",
        "place",
    )

    numbered_df = with_row_number(df, ["group"], F.col("score"), "key")
    by_group = {
        group: sorted(s for g, _, s in rows if g == group)[::-1] for group in (0, 1)
    }
    expected = [
        (g, rank, s) for g in by_group for rank, s in enumerate(by_group[g], start=1)
    ]
    assert_rows(numbered_df, expected, "group", "place", "score")


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        to_multiset(
            with_surrogate_keys(
                spark.range(0, 50_000, 1, partitions), "key", F.lit(10**12), ["id"]
            )
        )
        for partitions in (1, 7)
    )
    assert single_partition == multi_partition
    assert len({key for _, key in single_partition if key > 10**12}) == 50_000


def test_neighbours_pairs_consecutive_rows(spark, dice):
    rows = positions(dice, 150, 300)
    pairs_df = neighbours(
        numbers(spark, "key at", rows), ["key"], ["at"], block_width=10
    )
    expected = [
        (key, *pair)
        for key in range(3)
        for pair in pairwise(
            [None, *(pos for other, pos in rows if other == key), None]
        )
    ]
    assert_rows(
        pairs_df.select("key", F.col("earlier.at").alias("before"), "later.at"),
        expected,
    )


def test_running_aggregates_and_rolling_sum(spark, dice):
    rows = [
        (key, pos, dice.randrange(100)) for key, pos in positions(dice, 1_500, 400) * 2
    ]
    df = numbers(spark, "key at value", rows)

    def get_values(key, low, high):
        return [
            value for other, pos, value in rows if other == key and low <= pos <= high
        ]

    running_df = with_running_aggregates(
        df, ["key"], "at", 25, sums={"total": "value"}, maxima={"best": "value"}
    )
    prefixes = [(key, pos, get_values(key, -400, pos)) for key, pos, _ in rows]
    expected = [(key, pos, sum(values), max(values)) for key, pos, values in prefixes]
    assert_rows(running_df, expected, "key", "at", "total", "best")

    rolling_df = with_rolling_sum(df, ["key"], "at", "value", span=3, name="total")
    assert_rows(
        rolling_df,
        [(k, pos, v, sum(get_values(k, pos - 2, pos))) for k, pos, v in rows],
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join(spark, dice, strictly_before):
    left_rows = positions(dice, 300, 200)
    right_rows = [
        (key, pos, dice.randrange(9)) for key, pos in positions(dice, 120, 200) * 2
    ]

    def find_match(key, pos):
        candidates = [
            r for r in right_rows if r[0] == key and strictly_before <= pos - r[1] <= 7
        ]
        return min(candidates, key=lambda row: (-row[1], row[2]), default=[None] * 3)[
            1:
        ]

    left = numbers(spark, "key at", left_rows)
    right = numbers(spark, "key at tie", right_rows)
    joined_df = as_of_join(left, right, ["key"], "at", 7, strictly_before)
    actual_df = joined_df.select(
        "key", "at", F.col("match.at").alias("mark_at"), "match.tie"
    )
    assert_rows(
        actual_df, [(key, pos, *find_match(key, pos)) for key, pos in left_rows]
    )


def test_sessions_split_only_when_gap_exceeds_idle_timeout(spark):
    min_int64, max_int64 = -(2**63), 2**63 - 1
    intervals = [
        (1, min_int64, min_int64, min_int64),
        (1, 0, 9_000, 0),
        (1, 10, 20, 0),
        (1, 10_800, 10_800, 0),
        (1, 12_601, 12_700, 12_601),
        (1, max_int64, max_int64, max_int64),
        (2, 11_000, 11_000, 11_000),
    ]
    df = numbers(spark, "visitor first_stamp last_stamp", intervals)
    assert_rows(with_session_start(df, "visitor"), intervals)


def test_connected_components_of_long_chains_stars_and_pairs(session):
    groups = [range(300), range(1_000, 1_200), range(2_000, 2_002), range(3_000, 3_003)]
    edges = [
        *pairwise(groups[0]),
        *((1_100, leaf) for leaf in groups[1]),
        (2_000, 2_001),
    ]
    edges += [*permutations(groups[3], 2), (9_000, 9_000), (9_001, None)]
    components = defaultdict(set)
    for node, label in connected_components(
        numbers(session, "source target", edges)
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=min) == [set(group) for group in groups]
    assert all(label in nodes for label, nodes in components.items())


def test_finds_roots_of_deep_and_branching_trees(session, dice):
    parents = {node: node - 1 for node in range(1, 130)}
    parents |= {node: dice.randrange(490, node) for node in range(500, 600)}

    def find_root(node):
        root, depth = node, 0
        while root in parents:
            root, depth = parents[root], depth + 1
        return node, root, depth

    assert_rows(
        find_tree_roots(numbers(session, "node parent", parents.items())),
        map(find_root, parents),
    )


def test_pagerank_with_dangling_and_isolated_nodes(session, dice):
    size, iterations = 30, 8
    edges = Counter((dice.randrange(20), dice.randrange(25)) for _ in range(80))
    weights = np.zeros((size, size))
    for edge, weight in edges.items():
        weights[edge] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(size, 1 / size)
    for _ in range(iterations):
        expected = 0.15 / size + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = numbers(
        session, "source target weight", [(*edge, n) for edge, n in edges.items()]
    )
    scores = dict(
        pagerank(session.range(size).toDF("node"), edges_df, iterations, 0.85).collect()
    )
    assert scores == pytest.approx(dict(enumerate(expected)), abs=1e-14)


@pytest.mark.parametrize("crawlers", [0, 1, 3, 12, 70])
def test_top_cooccurring_items_are_exact_with_any_number_of_large_baskets(
    spark, dice, crawlers
):
    baskets = [dice.sample(range(80), dice.randint(1, 5)) for _ in range(120)]
    baskets += [dice.sample(range(100), dice.randint(30, 100)) for _ in range(crawlers)]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in support:
        ranked = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == item and n >= 2
        )
        for rank, (neg_count, other) in enumerate(ranked[:3], start=1):
            expected.append(
                (
                    item,
                    other,
                    -neg_count,
                    support[item] + support[other] + neg_count,
                    rank,
                )
            )

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = top_cooccurring_items(
        numbers(spark, "basket item", rows), 3, min_shared=2, tile_size=6
    )
    assert_rows(actual_df, expected)


def test_ranges_cover_all_values_and_split_at_largest_gaps(spark):
    outliers = [-(2**63), 10**6, 2**63 - 1]
    ranges = covering_ranges(
        numbers(spark, "value", zip([*range(500), *outliers, None])), "value"
    )
    assert len(ranges) <= 16 and {(value, value) for value in outliers} < set(ranges)
    assert sum(high - low + 1 for low, high in ranges) == 503
    assert covering_ranges(spark.range(50_000), "id") == [(0, 49_999)]
    assert covering_ranges(spark.range(0), "id") == []
