"""CRUD operations on DataFrames. Each returns a new DataFrame and leaves its input unchanged."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, lit, when

from glossmill.functions.arrays import constant_array
from glossmill.operators.joins import anti_join
from glossmill.scratch import checkpoint

EqualityFilter = Mapping[str, object]


class NumberedRows(NamedTuple):
    """Rows with their assigned ids, and the next available id."""

    rows: DataFrame
    next_id: int


def build_filter_condition(filters: EqualityFilter) -> Column:
    """Build a null-safe equality condition on all ``filters``; ``None`` matches only null."""
    conditions = (equal_null(name, lit(value)) for name, value in filters.items())
    return reduce(and_, conditions, lit(True))


def find_rows(
    df: DataFrame,
    filters: EqualityFilter,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    first_by: str | None = None,
) -> DataFrame:
    """Return the matching rows, selecting the ``include`` or dropping the ``exclude`` columns.

    With ``first_by``, only the match with the lowest value in that column is returned.
    """
    if include and exclude:
        raise ValueError("Name the columns to include or those to exclude, not both")
    matched = df.filter(build_filter_condition(filters))
    if first_by:
        matched = matched.orderBy(first_by).limit(1)
    return matched.select(*include) if include else matched.drop(*exclude)


def append_rows(df: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows`` without deduplicating; columns missing on either side are null-filled."""
    return df.unionByName(new_rows, allowMissingColumns=True)


def update_rows(
    df: DataFrame,
    filters: EqualityFilter,
    values: Mapping[str, object],
    first_by: str | None = None,
) -> DataFrame:
    """Set ``values`` on the matching rows; a new column is null in the other rows.

    With ``first_by``, which must be a unique column, only the match with the lowest value in that
    column is updated.
    """
    is_match = build_filter_condition(filters)
    if first_by:
        is_match = equal_null(
            first_by, df.filter(is_match).agg(F.min(first_by)).scalar()
        )
    updates = {}
    for name, value in values.items():
        old_value = col(name) if name in df.columns else None
        updates[name] = when(col("_is_hit"), lit(value)).otherwise(old_value)
    return df.withColumn("_is_hit", is_match).withColumns(updates).drop("_is_hit")


def delete_rows(df: DataFrame, filters: EqualityFilter) -> DataFrame:
    """Remove the matching rows."""
    return df.filter(~build_filter_condition(filters))


def replace_rows(df: DataFrame, new_rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete the rows that match ``keys`` on all of its columns, then append ``new_rows``."""
    return append_rows(anti_join(df, keys, keys.columns), new_rows)


def assign_sequential_ids(df: DataFrame, id_column: str, first_id: int) -> NumberedRows:
    """Assign consecutive ids starting at ``first_id``, in the current row order, without a shuffle.

    Each partition's ids are offset by the row count of the preceding partitions. The checkpoint
    keeps the ids stable across task retries.
    """
    position_exprs = (
        "spark_partition_id() AS _part",
        "monotonically_increasing_id() AS _slot",
    )
    indexed = checkpoint(df.selectExpr("*", *position_exprs))
    stats_rows = indexed.groupBy("_part").agg(count("*"), F.min("_slot")).collect()
    stats = {partition_id: (size, min_id) for partition_id, size, min_id in stats_rows}
    sizes, min_ids = zip(
        *(
            stats.get(partition_id, (0, 0))
            for partition_id in range(max(stats, default=0) + 1)
        )
    )
    *start_ids, next_id = accumulate(sizes, initial=first_id)
    offsets = constant_array(
        start_id - min_id for start_id, min_id in zip(start_ids, min_ids)
    )
    numbered = indexed.withColumn(id_column, col("_slot") + offsets[col("_part")])
    return NumberedRows(numbered.drop("_part", "_slot"), next_id)
