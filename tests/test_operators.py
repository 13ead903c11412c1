"""Tests for the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from shelfledger.operators.components import find_connected_components
from shelfledger.operators.fixed_effects import fit_level_effects
from shelfledger.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    join_lookup,
    fits_broadcast,
)
from shelfledger.operators.medians import median_of_counts, value_counts
from shelfledger.operators.ranking import nulls_last, top_one_by
from shelfledger.operators.rows import count_differences, repeat_rows, create_report_df
from shelfledger.operators.set_similarity import (
    set_id,
    join_on_signature,
    find_similar_sets,
)
from shelfledger.operators.skew import HotKeys
from tests.support import assert_same_rows, column, get_query_plan


def _create_skewed_facts_df(spark):
    """Create a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 1000)
    return spark.range(30_000).withColumn("key", key)


def _create_lookup_df(spark):
    return spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    facts_df = _create_skewed_facts_df(spark_at_scale)
    lookup_df = _create_lookup_df(spark_at_scale)
    salted_df = join_lookup(facts_df, lookup_df, "key", how, spread_by=["id"])
    assert "_salt" in get_query_plan(salted_df)
    assert Counter(salted_df.collect()) == Counter(
        facts_df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = join_lookup(
        _create_skewed_facts_df(session),
        _create_lookup_df(session),
        "key",
        spread_by=["id"],
    )
    hot_key_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0).alias("n")
    )
    assert max(column(hot_key_counts_df, "n")) < 10_000 / 3


def test_salt_from_another_sample_is_not_reused(spark_at_scale):
    facts_df = _create_skewed_facts_df(spark_at_scale)
    lookup_df = _create_lookup_df(spark_at_scale)
    facts_df = facts_df.withColumn("parity", col("id") % 2)
    salted_df = HotKeys(facts_df, "parity").deal(facts_df, ["id"])
    joined_df = join_lookup(salted_df, lookup_df, "key", spread_by=["id"])
    assert joined_df.count() == facts_df.join(lookup_df, "key").count()


def test_broadcast_decision_uses_measured_size_in_bytes(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "10000")
    assert fits_broadcast(session.range(100).select(lit("short")))
    assert not fits_broadcast(session.range(100).select(lit("long" * 100)))
    assert not fits_broadcast(session.range(1000))


def test_null_keys_form_one_group_and_null_values_rank_last(spark):
    rows = [(None, 2), (None, 1), ("", None), ("a", None), ("a", 5)]
    df = create_report_df(spark, rows, "key string, value int")
    assert_same_rows(
        top_one_by(df, ["key"], nulls_last(["value"])),
        [(None, 1), ("", None), ("a", 5)],
    )


def test_bucketed_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "single": [0.3],
        "far apart": [0.001, 900.0],
        "ties": [1.0, 2.0, 2.0, 2.0, 3.0, 4.0],
        "one band": [1 + rng.random() / 10**6 for _ in range(100)],
        "odd": [rng.lognormvariate(0, 2) for _ in range(501)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    counts_df = value_counts(
        create_report_df(spark, rows, "key string, value double"), ["key"], "value"
    )
    medians = dict(median_of_counts(counts_df, ["key"], "value", "median").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_finds_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((400, leaf) for leaf in range(300, 400)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(150)),
        *[(800, 800), (801, 802), (802, 801), (None, 803)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges[:-1]:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        find_connected_components(create_report_df(spark, edges, "a int, b int")),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_skewed_signature_join_distributes_all_pairs_across_partitions(spark):
    signature = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    sets_df = spark.range(9000).select(signature, "id", lit(5))
    pairs_df = join_on_signature(sets_df, sets_df)
    partition_sizes = column(pairs_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 3000 * 3000 + 6000
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(3, 5)])
def test_similarity_join_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(150)]
    sets = set()
    for size in (1, 2, 3, 5, 8, 11, 13, 23, 26, 62, 70):
        words = rng.sample(vocabulary, size + 1 + size // 3)
        sets |= {
            frozenset(rng.sample(words, size + rng.randrange(2))) for _ in range(12)
        }
    df = create_report_df(
        spark, [(list(s),) for s in [*sets, *sets, ()]], "words array<string>"
    )
    rows_with_ids = df.select(set_id("words"), "words").collect()
    sets_by_id = {bytes(key): frozenset(words) for key, words in rows_with_ids}

    actual = find_similar_sets(df, threshold).collect()
    expected = {
        frozenset((a, b)): len(a & b) / len(a | b)
        for a, b in combinations(sets, 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    }
    assert len(actual) == len(expected) > 20
    assert {
        frozenset((sets_by_id[bytes(a)], sets_by_id[bytes(b)])): s for a, b, s in actual
    } == expected


def test_level_effects_match_dense_least_squares_fit(spark):
    rng = random.Random(4)
    rows = [
        (group, level, rng.gauss(level, 1))
        for group in range(60)
        for level in rng.sample(
            range(5) if group % 2 else range(5, 8), rng.randint(1, 3)
        )
    ] + [(60, 8, 1.0)]
    design_matrix = np.zeros((len(rows), 9 + 61))
    for row_index, (group, level, _) in enumerate(rows):
        design_matrix[row_index, [level, 9 + group]] = 1
    solution = np.linalg.lstsq(design_matrix, [value for *_, value in rows])[0]
    counts = Counter(level for _, level, _ in rows)

    df = create_report_df(spark, rows, "group int, level int, value double")
    assert_same_rows(
        fit_level_effects(df, ["group"], "level", "value"),
        [
            (
                level,
                counts[level],
                float(solution[level] - solution[component].mean()),
                component[0],
            )
            for component in ([0, 1, 2, 3, 4], [5, 6, 7], [8])
            for level in component
        ],
    )


def test_rows_are_repeated_by_their_count(spark):
    counts = {"none": 0, "one": 1, "whole slices": 20_000, "many": 25_001}
    repeated_df = repeat_rows(
        create_report_df(spark, counts.items(), "key string, n bigint"), "n"
    )
    assert Counter(column(repeated_df, "key")) == +Counter(counts)


def test_count_differences_matches_duplicate_rows_one_to_one(spark):
    schema = "key string, mean double"
    left_df = create_report_df(spark, [("a", 1.0), ("a", 1.0), (None, 1.0)], schema)
    right_df = create_report_df(
        spark, [("a", 2.0), (None, 2.0), ("b", 2.0), ("c", 2.0)], schema
    )
    assert count_differences(left_df, right_df).first() == (3, 4, 1, 2)
