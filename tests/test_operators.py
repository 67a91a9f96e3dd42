"""Tests that compare the generic operators with plain Python reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemill.operators.components import connected_components
from coursemill.operators.joins import attach_counts, lookup, filter_by_values
from coursemill.operators.kmeans import kmeans
from coursemill.operators.latest import greatest_per_key, latest_per_key
from coursemill.operators.merge import insert_missing, upsert
from coursemill.operators.quantiles import quantile, value_counts
from coursemill.operators.ranking import number_rows, top_n_per_group
from coursemill.operators.skew import (
    MAX_PARTITION_BYTES_SETTING,
    many_to_many_join,
    repartition_by_keys,
)
from coursemill.operators.timeline import HOUR_MS, with_running_aggregates
from coursemill.session import temporary_settings
from tests.comparison import sort_rows, rows


def make_skewed_groups() -> dict[int | None, list[int]]:
    """Return distinct values per key for two hot keys (one of them null) and two small groups."""
    rng = random.Random(1)
    return {
        key: rng.sample(range(-500, 500), size)
        for key, size in {1: 120, None: 40, 2: 6, 3: 1}.items()
    }


def groups_to_df(spark, groups):
    return spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key long, value long",
    )


def test_lookup_matches_null_keys_only_when_enabled(spark):
    facts = spark.createDataFrame([(0,), (1,), (None,)], "key long")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key long, name string"
    )
    assert rows(lookup(facts, lookup_df, "key")) == [
        (None, None),
        (0, None),
        (1, "one"),
    ]
    assert rows(lookup(facts, lookup_df, "key", "inner", match_nulls=True)) == [
        (None, "none"),
        (1, "one"),
    ]


def test_lookup_against_aggregate_allows_aqe_skew_join(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with temporary_settings(spark, settings):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
        facts = spark.range(0, 60_000, numPartitions=8).select(
            key.alias("key"), F.xxhash64("id").alias("payload")
        )
        facts_with_counts = attach_counts(
            facts, spark.range(500).toDF("key"), "key", "matches"
        )
        totals = facts_with_counts.groupBy("key").agg(
            F.sum("matches").alias("matches"), F.max("payload")
        )
        assert sum(row.matches for row in totals.collect()) == 60_000
        totals.explain()
    assert "skew=true" in capsys.readouterr().out


def test_filter_by_values_treats_only_none_as_no_filter(spark):
    df = spark.createDataFrame(
        [(0, "a"), (1, "a"), (0, "b")], "number long, name string"
    )
    assert rows(filter_by_values(df, number=0, name=None)) == [(0, "a"), (0, "b")]


def test_nulls_sort_lowest_and_strings_compare_by_code_point(spark):
    records = [
        (1, None, "z"),
        (1, 5, "～"),
        (1, 5, "\U0001f600"),
        (2, 1, "a"),
        (2, 2, None),
        (3, None, "x"),
    ]
    df = spark.createDataFrame(records, "key long, time long, name string")
    assert rows(latest_per_key(df, ["key"], "time", ["name"])) == [
        (1, "\U0001f600"),
        (2, None),
        (3, "x"),
    ]
    assert rows(greatest_per_key(df, ["key"], ["name"])) == [
        (1, "\U0001f600"),
        (2, "a"),
        (3, "x"),
    ]


def test_upsert_overwrites_with_nulls_and_keeps_other_columns(spark):
    existing = [(1, "a", "kept"), (2, None, "kept"), (3, "c", "kept")]
    existing = spark.createDataFrame(existing, "key long, value string, other string")
    incoming = spark.createDataFrame(
        [(1, None), (2, None), (4, None)], "key long, value string"
    )
    assert rows(upsert(existing, incoming, ["key"], keep_previous=["value"])) == [
        (1, None, "kept", "updated", "a"),
        (2, None, "kept", "unchanged", None),
        (3, "c", "kept", "unchanged", "c"),
        (4, None, None, "inserted", None),
    ]


def test_insert_missing_never_overwrites(spark):
    existing = spark.createDataFrame([(1, "old")], "key long, value string")
    incoming = spark.createDataFrame([(1, "new"), (2, "new")], "key long, value string")
    assert rows(insert_missing(existing, incoming, ["key"])) == [
        (1, "old", "unchanged"),
        (2, "new", "inserted"),
    ]


def test_row_numbering_is_consistent_for_skewed_and_small_groups(
    spark, large_scale_plans
):
    groups = make_skewed_groups()
    expected = [
        (key, value, rank, len(values))
        for key, values in groups.items()
        for rank, value in enumerate(sorted(values, reverse=True), 1)
    ]
    columns = ("key", "value", "place", "group_size")
    assert rows(
        number_rows(groups_to_df(spark, groups), ["key"], [F.desc("value")]), *columns
    ) == sort_rows(expected)

    top_n_df = top_n_per_group(
        groups_to_df(spark, groups),
        ["key"],
        [F.desc("value")],
        limit=3,
        salt_by="value",
        salts=4,
    )
    assert rows(top_n_df, *columns) == sort_rows(row for row in expected if row[2] <= 3)


def test_running_totals_carry_across_hourly_buckets_of_hot_key(
    spark, large_scale_plans
):
    groups = make_skewed_groups()
    events = groups_to_df(spark, groups).withColumn(
        "at_ms", F.col("value") * (HOUR_MS // 100)
    )
    totals = with_running_aggregates(events, ["key"], ["at_ms"], {"value": F.sum})
    expected = [
        (
            key,
            value,
            (
                sum(preceding)
                if (preceding := [other for other in values if other < value])
                else None
            ),
        )
        for key, values in groups.items()
        for value in values
    ]
    assert rows(totals, "key", "value", "value_before") == sort_rows(expected)


def test_many_to_many_join_distributes_hot_key_across_partitions(
    spark, large_scale_plans
):
    learners = spark.createDataFrame(
        [(1, user) for user in range(200)] + [(2, 0), (3, 0)], "class long, user long"
    )
    tasks = spark.createDataFrame(
        [(1, 7), (1, 8), (2, 9), (4, 9)], "class long, task long"
    )
    joined = rows(
        many_to_many_join(learners, tasks, "class").withColumn(
            "part", F.spark_partition_id()
        )
    )
    assert [row[:3] for row in joined] == rows(learners.join(tasks, "class"))
    assert max(Counter(row[3] for row in joined).values()) < len(joined) / 3


def test_quantiles_from_value_counts_are_exact(spark):
    groups = {
        key: [value // 50 for value in values]
        for key, values in make_skewed_groups().items()
    }
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    counts = value_counts(groups_to_df(spark, groups), ["key"], "value")
    for key, *actual in (
        counts.groupBy("key")
        .agg(*[quantile("value", p) for p in probabilities])
        .collect()
    ):
        assert actual == pytest.approx(np.quantile(groups[key], probabilities))


def test_kmeans_finds_rare_vectors_in_imbalanced_data(spark):
    points = spark.range(200_000).select(
        F.when(F.col("id") < 4, F.col("id") * 10.0).otherwise(0.0).alias("x")
    )
    clusters = kmeans(points, ["x"], k=4).groupBy("x", "cluster", "distance").count()
    assert rows(clusters) == [
        (0, 0, 0, 199_997),
        (10, 1, 0, 1),
        (20, 2, 0, 1),
        (30, 3, 0, 1),
    ]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 2000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 480)],
        *[(rng.randrange(-50, 50), rng.randrange(-50, 50)) for _ in range(50)],
        (7000, 7000),
    ]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert rows(
        connected_components(spark.createDataFrame(edges, "one long, other long"))
    ) == sorted(expected)


def test_partition_count_scales_with_source_size(spark, tmp_path):
    spark.range(20_000).write.parquet(str(tmp_path / "rows"))
    source = spark.read.parquet(str(tmp_path / "rows"))
    source_bytes = sum(file.stat().st_size for file in tmp_path.glob("rows/*.parquet"))
    assert repartition_by_keys(source, "id").rdd.getNumPartitions() == 8
    with temporary_settings(
        spark, {MAX_PARTITION_BYTES_SETTING: str(source_bytes // 20 + 1)}
    ):
        assert (
            repartition_by_keys(source.union(source), "id").rdd.getNumPartitions() == 20
        )
        assert (
            repartition_by_keys(
                spark.createDataFrame([(1,)], "id long"), "id"
            ).rdd.getNumPartitions()
            == 8
        )
