"""Skew-tolerant joins for data where one list, URL or token may account for many of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, xxhash64


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits
    skewed partitions across tasks, but only if both sides are shuffled for this join alone: a
    partitioning shared with an upstream or downstream aggregation cannot be split. Adding the key's
    hash to the join key prevents that reuse, and lets the sort compare numbers instead of similar
    URLs.
    """
    key_hash = xxhash64(*on)
    df = df.withColumn("_hash", key_hash)
    lookup = lookup.withColumn("_hash", key_hash)
    return df.join(lookup, ["_hash", *on], how).drop("_hash")


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``. Keys may be skewed on both sides."""
    return join_lookup(df, other.select(*on).distinct(), on, "left_semi").select(
        *df.columns
    )


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Keys containing null never match."""
    return join_lookup(df, other.select(*on).distinct(), on, "left_anti").select(
        *df.columns
    )


def flag_matches(
    df: DataFrame, other: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, indicating whether the row's key exists in ``other``."""
    keys = other.select(*on).distinct().withColumn(flag_col, lit(True))
    return join_lookup(df, keys, on, "left").select(
        *df.columns, isnotnull(flag_col).alias(flag_col)
    )
