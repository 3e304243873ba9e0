"""Tests for the generic operators, checked against plain Python on seeded random data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    create_df,
    get_physical_plan,
    table,
    to_sorted_tuples,
)
from watchfloor.errors import UnusableInput
from watchfloor.operators.asof import asof_join
from watchfloor.operators.bloom import probe_bloom_filter, save_bloom_filter
from watchfloor.operators.claims import resolve_claims
from watchfloor.operators.columns import with_expensive_column
from watchfloor.operators.components import connected_components
from watchfloor.operators.hierarchy import ScopeTree
from watchfloor.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    prepare_lookup,
    probe_join,
    salted_join,
    skew_join,
)
from watchfloor.operators.ranges import count_in_ranges
from watchfloor.operators.ranking import (
    latest_per_key,
    with_global_row_number,
    with_exclusive_prefix_sum,
)


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = session.range(0, 20_000, 1, 4).select(
        join_key, F.md5(F.col("id").cast("string"))
    )
    counts_df = facts_df.groupBy("key").count()

    baseline_df = facts_df.join(counts_df, "key", "left")
    skew_joined_df = skew_join(facts_df, counts_df, ["key"], "left")
    assert sorted(skew_joined_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in get_physical_plan(skew_joined_df)
    assert "skew=true" not in get_physical_plan(baseline_df)


def test_salted_join_distributes_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = session.range(0, 8000, 1, 32).select(join_key)
    lookup_df = session.range(5000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )

    joined_df = salted_join(facts_df, lookup_df, ["key"], "left")
    assert to_multiset(joined_df) == to_multiset(
        facts_df.join(lookup_df, "key", "left")
    )
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(to_sorted_tuples(partition_counts_df, "count")) < (8000 / 5,)


@pytest.mark.parametrize(("limit", "broadcast"), [(200_000, True), (50_000, False)])
def test_lookup_is_broadcast_only_if_uncompressed_size_is_within_limit(
    spark, limit, broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, limit)
    lookup = prepare_lookup(session.range(100).withColumn("text", F.lit("x" * 1000)))
    assert (
        "Broadcast" in get_physical_plan(skew_join(session.range(10), lookup, ["id"]))
    ) == broadcast


@pytest.mark.parametrize(("limit", "thinned"), [(1000, True), (10, False)])
def test_probe_join_is_exact_with_and_without_prefilter(spark, limit, thinned):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, limit)
    probes_df = create_df(session, "id bigint", [(3,), (3,), (-1,), (None,)])
    joined_df = probe_join(
        probes_df, session.range(1000).withColumn("twice", F.col("id") * 2), ["id"]
    )
    assert ("LeftSemi" in get_physical_plan(joined_df)) == thinned
    assert to_sorted_tuples(joined_df) == [(None, None), (-1, None), (3, 6), (3, 6)]


def test_skew_join_matches_across_integer_widths_but_not_null_keys(spark):
    left_df = create_df(spark, "k bigint", [(1,), (None,)])
    right_df = create_df(spark, "k int, v string", [(1, "one"), (None, "none")])
    assert to_sorted_tuples(skew_join(left_df, right_df, ["k"], "left")) == [
        (None, None),
        (1, "one"),
    ]


def test_expensive_column_is_not_inlined_into_filters(spark):
    df = with_expensive_column(
        spark.range(5), "digest", F.sha1(F.col("id").cast("string"))
    )
    assert (
        get_physical_plan(df.filter("digest > '1' AND length(digest) = 40")).count(
            "sha1("
        )
        == 1
    )


def test_latest_per_key_prunes_hot_key_rows_before_shuffle(spark):
    latest_df = latest_per_key(
        spark.range(1000).withColumn("k", F.col("id") % 2), ["k"], ["id"]
    )
    assert to_sorted_tuples(latest_df) == [(998, 0), (999, 1)]
    assert "Partial" in get_physical_plan(latest_df).split("Exchange")[-1]


def test_exclusive_prefix_sum_accumulates_across_blocks(spark):
    rng = Random(1)
    rows = [
        (k, p, rng.randint(0, 5)) for k in "ab" for p in rng.sample(range(-50, 200), 60)
    ]
    source_df = create_df(spark, "k string, p int, w int", rows)
    totals_df = with_exclusive_prefix_sum(
        source_df, ["k"], "p", F.col("w"), "before", block_size=16
    )
    assert to_sorted_tuples(totals_df, "k", "p", "before") == sorted(
        (k, p, sum(w for other_k, other_p, w in rows if other_k == k and other_p < p))
        for k, p, _ in rows
    )


def test_global_row_number_is_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    words = [str(n) for n in Random(2).sample(range(10_000), 500)]
    df = create_df(session, "word string", [(word,) for word in words])
    numbered_df = with_global_row_number(df, ["word"], "n")
    assert to_sorted_tuples(numbered_df, "n", "word") == list(
        enumerate(sorted(words), start=1)
    )
    assert len(numbered_df.inputFiles()) > 1


@pytest.mark.parametrize(
    ("cell_width", "max_sorted"), [(1, 0), (1000, 0), (7, 60), (7, 1000)]
)
def test_asof_join_finds_latest_event(spark, cell_width, max_sorted):
    rng = Random(3)
    keys = ["hot", "hot", "cold", None]
    timestamps = [*range(-20, 60), None]
    events = [(rng.choice(keys), rng.choice(timestamps), n) for n in range(50)] * 2
    probes = [
        (rng.choice([*keys, "unseen"]), rng.choice(timestamps)) for _ in range(120)
    ]

    def get_latest_value(key, ts):
        matching_events = [
            (t, v) for k, t, v in events if k == key and None not in (k, t, ts)
        ]
        return max(
            (event for event in matching_events if event[0] <= ts), default=(None, None)
        )[1]

    left_df = create_df(spark, "k string, t bigint", probes)
    right_df = create_df(spark, "k string, t bigint, v int", events)
    joined_df = asof_join(left_df, right_df, ["k"], "t", "v", cell_width, max_sorted)
    assert to_multiset(joined_df) == Counter(
        (key, ts, get_latest_value(key, ts)) for key, ts in probes
    )


def test_count_in_overlapping_ranges(spark):
    rng = Random(4)
    events = [(rng.randint(-30, 130), rng.choice("ab")) for _ in range(400)]
    ranges = [(rng.randint(-20, 100), rng.randint(0, 120)) for _ in range(25)] + [
        (0, 10)
    ] * 2
    counts_df = count_in_ranges(
        create_df(spark, "t bigint, k string", events),
        F.col("t"),
        create_df(spark, "start_ms bigint, end_ms bigint", ranges),
        {"events": F.lit(True)},
        by=["k"],
        bucket_ms=10,
    )
    expected = Counter(
        (lo, hi, k) for lo, hi in set(ranges) for t, k in events if lo <= t < hi
    )
    assert to_sorted_tuples(counts_df) == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    components = [range(60), range(100, 140), range(200, 202)]
    edges = (
        [(n, n + 1) for n in range(59)]
        + [(100, n) for n in components[1]]
        + [(201, 200)] * 2
    )
    labels = dict(
        to_sorted_tuples(connected_components(create_df(spark, "a int, b int", edges)))
    )
    actual = [
        sorted(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    ]
    assert sorted(actual) == [list(component) for component in components]


@pytest.mark.parametrize("max_folded", [0, 10, 1000])
def test_resolve_claims_matches_sequential_processing(spark, max_folded):
    rng = Random(5)
    claims = []
    occupied_slots = set()
    expected = []
    for sequence_no in range(120):
        group, required_slots = rng.choice("hhhhhhhab"), rng.sample(
            "stuvwxyz", rng.randint(1, 3)
        )
        claims.append((group, sequence_no, required_slots, required_slots[:2]))
        if not any((group, slot) in occupied_slots for slot in required_slots):
            occupied_slots.update((group, slot) for slot in required_slots[:2])
            expected.append((group, sequence_no))
    claims_df = create_df(
        spark, "g string, turn bigint, needs array<string>, takes array<string>", claims
    )
    assert to_sorted_tuples(resolve_claims(claims_df, ["g"], max_folded)) == sorted(
        expected
    )


def test_long_chain_of_conflicting_claims_resolves_in_few_passes(spark, caplog):
    chain = [
        ("hot", n, [str(n // 2 - 1), str(n // 2)], [str(n // 2)]) for n in range(5000)
    ]
    claims_df = create_df(
        spark, "g string, turn bigint, needs array<string>, takes array<string>", chain
    )
    with caplog.at_level("INFO", "watchfloor"):
        assert to_sorted_tuples(resolve_claims(claims_df, ["g"]), "turn") == [
            (n,) for n in range(0, 5000, 4)
        ]
    assert caplog.text.count("too large to fold") == 2


def test_scope_tree_supports_arbitrary_depth(spark):
    chain = [{"scope_id": str(n), "parent_id": str(n - 1)} for n in range(1, 10)]
    tree = ScopeTree(table(spark, "scopes", chain))
    lineage_df = tree.lineage(create_df(spark, "scope_id string", [("9",), ("gone",)]))
    assert to_sorted_tuples(lineage_df) == [
        *(("9", n, str(9 - n)) for n in range(10)),
        ("gone", 0, "gone"),
    ]


def test_scope_tree_rejects_cycles(spark):
    cycle = [{"scope_id": "a", "parent_id": "b"}, {"scope_id": "b", "parent_id": "a"}]
    with pytest.raises(UnusableInput, match="cycle"):
        ScopeTree(table(spark, "scopes", cycle))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    keys_df = spark.range(40_000).withColumn("key", F.md5(F.col("id").cast("string")))
    save_bloom_filter(keys_df.filter("id < 20000"), "key", str(tmp_path))
    hits_df = probe_bloom_filter(keys_df, "key", str(tmp_path), "maybe").filter("maybe")
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert false_positives < 100
