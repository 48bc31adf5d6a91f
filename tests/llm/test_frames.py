"""Tests that running totals and maxima match a global window without using a single partition."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct, when

from glossmill.llm.frames import (
    deterministic_sample,
    with_running_max,
    with_running_total,
)
from tests.helpers import assert_same_rows


def test_running_aggregates_carry_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(4000).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS key")
    order_cols = ["key", "id"]
    sparse_value = when(col("id") % 1500 == 7, struct("key", "id"))
    for running_fn, agg_fn, value in (
        (with_running_total, F.sum, col("id") % 7),
        (with_running_max, F.max, sparse_value),
    ):
        actual = running_fn(df, order_cols, value, "so_far")
        assert_same_rows(
            actual, df.select("*", agg_fn(value).over(Window.orderBy(*order_cols)))
        )
        partition_stats = (
            actual.groupBy(spark_partition_id())
            .agg(count("*"), F.max("so_far"))
            .collect()
        )
        assert max(size for _, size, _ in partition_stats) < 1000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        deterministic_sample(spark.range(0, 5000, 1, n), "id", 5000, 40) for n in (1, 7)
    )
    assert first.count() == 40
    assert_same_rows(first, second)
