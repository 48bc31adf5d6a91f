"""Row numbering and top-N selection for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, row_number, struct

from glossmill.scratch import checkpoint

MAX_BROADCAST_OFFSETS = 100_000


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    size_name: str | None = None,
) -> DataFrame:
    """Sort ``df`` and add a 1-based row number within each group. ``order_by`` must have no ties.

    A window function would process each group in a single task. Instead, the data is sorted into
    even range partitions; each partition numbers its own rows, offset by the group's row count in
    the preceding partitions. If ``size_name`` is set, the group size is added under that name.
    """
    partitioned = checkpoint(
        df.orderBy(*group_cols, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _slot",
        )
    ).withColumn("_group", struct(*group_cols))
    offsets = checkpoint(
        partitioned.groupBy("_slice", "_group")
        .agg(count("*").alias("size"), F.max("_slot").alias("last_slot"))
        .selectExpr(
            "_slice",
            "_group",
            "sum(size) OVER (PARTITION BY _group ORDER BY _slice) - last_slot AS _offset",
            "sum(size) OVER (PARTITION BY _group) AS _group_size",
        )
    )
    can_broadcast = offsets.count() <= MAX_BROADCAST_OFFSETS
    joined = partitioned.join(
        broadcast(offsets) if can_broadcast else offsets, ["_slice", "_group"]
    )
    size_cols = [col("_group_size").alias(size_name)] if size_name else []
    numbered = joined.select(
        *df.columns, expr("_slot + _offset").alias(output_col), *size_cols
    )
    return numbered if can_broadcast else numbered.orderBy(*group_cols, output_col)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows before the shuffle.
    Above it, a window would shuffle each group into a single task, so ``with_row_number`` is used.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        numbered = df.withColumn(output_col, row_number().over(window))
    else:
        numbered = with_row_number(df, group_cols, order_by, output_col)
    return numbered.filter(f"{output_col} <= {n}").withColumn(
        output_col, expr(f"int({output_col})")
    )
