"""Tests for joins, sorts and running totals on skewed data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, nullif, rand, when

from tests.support import assert_same_rows, get_executed_plan, largest_partition_share
from tillhouse.operators.events import sort_nulls_last
from tillhouse.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    frequent_items,
    hot_keys,
    join_null_safe,
    lookup_join,
    prefilter_by_keys,
    subtract,
)
from tillhouse.operators.running import running_total, with_position


@pytest.fixture
def many_partitions(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: one third duplicates of key 7, one third null keys, the rest evenly distributed."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(0, 30_000, numPartitions=24).select(key.cast("int").alias("key"))


@pytest.fixture
def dimension(spark):
    return (
        spark.range(500)
        .groupBy(col("id").alias("key"))
        .agg(F.max(col("id") * 2).alias("value"))
    )


def test_broadcast_size_check_uses_uncompressed_string_size(spark, settings):
    settings({BROADCAST_LIMIT_SETTING: 10_000})
    assert fits_broadcast(spark.range(10).withColumn("text", lit("x")))
    assert not fits_broadcast(spark.range(10).withColumn("text", lit("x" * 1000)))
    assert not fits_broadcast(spark.range(10).withColumn("texts", lit(["x" * 1000])))


def test_small_dimension_is_broadcast(facts, dimension, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(facts, dimension, ["key"])
    )


def test_large_dimension_is_not_broadcast_and_hot_keys_are_salted(
    facts, dimension, no_broadcasts, many_partitions
):
    joined = lookup_join(facts, dimension, ["key"])
    baseline = facts.join(dimension, "key", "left")
    assert "Broadcast" not in get_executed_plan(joined)
    assert (
        largest_partition_share(joined) < 0.2 < 0.33 < largest_partition_share(baseline)
    )
    assert_same_rows(
        joined.groupBy("key", "value").count(), baseline.groupBy("key", "value").count()
    )


def test_detects_hot_keys_across_partitions_without_merging_sketches(
    spark, many_partitions
):
    """Key -1 makes up 10% of every partition; key -2 dominates a few partitions and is absent from the rest."""
    key = (
        when(col("id") % 10 == 0, -1).when(col("id") < 20_000, -2).otherwise(col("id"))
    )
    df = spark.range(0, 200_000, numPartitions=100).select(key.alias("key"))
    assert sorted(hot_keys(df, ["key"]).values()) == pytest.approx(
        [0.09, 0.1], abs=0.002
    )
    counts = frequent_items(df, col("key"), 64)
    assert "SinglePartition" not in get_executed_plan(counts)
    assert {row.item for row in counts.collect()} == {-1, -2, None}


def test_aqe_splits_skewed_partitions_in_join_with_aggregate(
    facts, dimension, no_broadcasts, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    assert "skew=true" in get_executed_plan(
        join_null_safe(facts.withColumn("noise", rand(1)), dimension, ["key"])
    )


def test_key_prefilter_is_pushed_below_subtract_shuffle(spark, facts, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    remaining = prefilter_by_keys(
        subtract(facts, spark.range(9).toDF("key")), spark.range(7, 8).toDF("key")
    )
    plan = get_executed_plan(remaining)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert remaining.count() == 10_000 + 10 - 1


def test_sort_distributes_equal_keys_across_partitions(facts, many_partitions):
    result = sort_nulls_last(facts, ["key"], descending=True)
    keys = [row.key for row in result.collect()]
    assert keys == sorted(keys, key=lambda key: 1 if key is None else -key)
    assert largest_partition_share(result) < 0.2


def test_positions_are_consecutive_across_partitions(spark, many_partitions):
    indexed = with_position(
        spark.range(1000).select((-col("id")).alias("value")), ["value"]
    )
    assert_same_rows(
        indexed, [(position - 999, position, 1000) for position in range(1000)]
    )


def test_running_totals_span_buckets_and_handle_null_keys(spark):
    df = spark.range(20).withColumn("key", nullif(col("id") % 2, lit(0)))
    totals = running_total(df, ["key"], "id", floor(col("id") / 6), "id")
    assert_same_rows(
        totals,
        [
            (n, n % 2 or None, sum(range(n % 2, n, 2)), 90 + 10 * (n % 2))
            for n in range(20)
        ],
    )
