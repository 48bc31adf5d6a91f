"""Running aggregates and join helpers that stay distributed at any scale and run in the JVM."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from glossmill.functions.arrays import constant_array
from glossmill.scratch import checkpoint

MAX_BROADCAST_ROWS = 1_000_000


def with_running_total(
    rows: DataFrame, order: Sequence[Column | str], amount: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``amount`` in ``order``, including the current row.

    A global window would send the whole table through one task. Instead, the rows are evenly
    range-partitioned and summed per partition, and only one total per partition is collected to
    the driver. The sort scans ``rows`` twice, so checkpoint them first if they are expensive.
    """
    partitioned = _range_partition(rows, order, amount.cast("long"))
    totals = dict(partitioned.groupBy("_slice").sum("_value").collect())
    n_partitions = max(totals, default=0) + 1
    offsets = constant_array(
        accumulate((totals.get(i, 0) for i in range(n_partitions)), initial=0)
    )
    total = offsets[col("_slice")] + F.sum("_value").over(_cumulative_window())
    return partitioned.repartitionById(n_partitions, "_slice").select(
        *rows.columns, total.alias(name)
    )


def with_running_max(
    rows: DataFrame, order: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add the running maximum of ``value``, which may have any type. See ``with_running_total``."""
    partitioned = _range_partition(rows, order, value)
    preceding_partitions = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_max = checkpoint(
        partitioned.groupBy("_slice")
        .agg(F.max("_value").alias("greatest"))
        .select("_slice", F.max("greatest").over(preceding_partitions).alias("_before"))
    )
    return (
        partitioned.repartitionById(max(prefix_max.count(), 1), "_slice")
        .withColumn("_value", F.max("_value").over(_cumulative_window()))
        .join(broadcast(prefix_max), "_slice")
        .select(*rows.columns, greatest("_before", "_value").alias(name))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count and assumes narrow rows of a few numeric columns. Larger DataFrames are
    returned unchanged, so a join shuffles them.
    """
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def compute_num_buckets(docs: DataFrame, bytes_per_bucket: int) -> int:
    """Return the number of buckets needed to average at most ``bytes_per_bucket`` of text each."""
    total_bytes = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0]
    return (total_bytes or 0) // bytes_per_bucket + 1


def deterministic_sample(rows: DataFrame, key: str, size: int, limit: int) -> DataFrame:
    """Return a reproducible sample of up to ``limit`` of ``size`` rows. ``key`` must be unique."""
    if size <= limit:
        return rows
    hash_bucket = pmod(xxhash64(key), lit(size))
    return (
        rows.filter(hash_bucket < 2 * limit + 100)
        .orderBy(hash_bucket, key)
        .limit(limit)
    )


def _range_partition(
    rows: DataFrame, order: Sequence[Column | str], value: Column
) -> DataFrame:
    position_cols = [
        spark_partition_id().alias("_slice"),
        monotonically_increasing_id().alias("_slot"),
    ]
    return checkpoint(
        rows.orderBy(*order).select("*", value.alias("_value"), *position_cols)
    )


def _cumulative_window() -> WindowSpec:
    return (
        Window.partitionBy("_slice")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
