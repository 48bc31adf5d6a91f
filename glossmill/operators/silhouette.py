"""Mean silhouette score, using Euclidean distance on the unscaled features.

MLlib only offers squared Euclidean distance, which gives different scores. Sums of Euclidean
distances have no closed form, so rows are first aggregated into distinct weighted points. These
are hash-partitioned into blocks of a fixed target size, and the distances within each pair of
blocks (a tile) are summed in NumPy. Pairs of rows or points are never materialized as rows, and no
task holds more than two blocks, regardless of group size.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, expr, greatest, least, struct
from pyspark.sql.types import ArrayType

from glossmill.operators.joins import join_lookup
from glossmill.operators.scaling import MODEL_FEATURE_COLUMNS, aggregate_weighted_points
from glossmill.schemas import CLUSTER_IDS, DOUBLE
from glossmill.scratch import checkpoint

POINTS_PER_BLOCK = 4096

# Number of distances computed per batch, sized to fit in the CPU cache.
_DISTANCE_BATCH_SIZE = 2**15


def silhouette(
    predictions: DataFrame,
    group_cols: Sequence[str],
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return each group's ``row_count``, ``cluster_count`` and exact ``silhouette``.

    ``predictions`` must have a ``cluster_id`` column. A row in a singleton cluster scores 0. The
    score is null unless the group has at least two clusters and more rows than clusters.
    """
    points = aggregate_weighted_points(predictions, [*group_cols, "cluster_id"])
    return _compute_mean_silhouette(checkpoint(points), group_cols, points_per_block)


def approx_silhouette(
    predictions: DataFrame, group_cols: Sequence[str], max_error: float = 0.02
) -> DataFrame:
    """Approximate ``silhouette`` within ``max_error``, at a bounded cost as the point count grows.

    Each cluster's points are binned on a grid and averaged per cell. This changes a mean distance
    by at most twice the cell diagonal, while the larger of a row's two mean distances is at least
    half the gap between the two closest centroids. The error in a score is therefore at most
    8 * diagonal / gap, and the cell width is the largest that keeps this within ``max_error``.
    """
    cluster_key = [*group_cols, "cluster_id"]
    points = checkpoint(aggregate_weighted_points(predictions, cluster_key))
    means = [
        expr(f"sum(double(weight) * {name}) / sum(weight) AS {name}")
        for name in MODEL_FEATURE_COLUMNS
    ]
    centroids = points.groupBy(*cluster_key).agg(*means)
    centroid_distances = ", ".join(
        f"hypot({', '.join(f'get(centres, {i}).{x} - get(centres, {j}).{x}' for x in MODEL_FEATURE_COLUMNS)})"
        for i in CLUSTER_IDS
        for j in range(i)
    )
    cell_widths = (
        centroids.groupBy(*group_cols)
        .agg(collect_list(struct(*MODEL_FEATURE_COLUMNS)).alias("centres"))
        .selectExpr(
            *group_cols,
            f"least({centroid_distances}) * {max_error / 8 / 2**0.5} AS cell_width",
        )
    )
    cell_key = [
        expr(f"coalesce(rint(try_divide({name}, cell_width)), {name})")
        for name in MODEL_FEATURE_COLUMNS
    ]
    binned_points = (
        join_lookup(points, cell_widths, group_cols)
        .groupBy(*cluster_key, *cell_key)
        .agg(*means, expr("sum(weight) AS weight"))
        .select(*points.columns)
    )
    return _compute_mean_silhouette(
        checkpoint(binned_points), group_cols, POINTS_PER_BLOCK
    )


def _compute_mean_silhouette(
    points: DataFrame, group_cols: Sequence[str], points_per_block: int
) -> DataFrame:
    size_cols = [f"n{i}" for i in CLUSTER_IDS]
    group_stats = (
        points.groupBy(*group_cols)
        .agg(
            *(
                expr(f"sum(if(cluster_id = {i}, weight, 0)) AS n{i}")
                for i in CLUSTER_IDS
            ),
            expr(f"int(ceil(count(*) / {points_per_block})) AS blocks"),
            expr("sum(weight) AS row_count"),
        )
        .selectExpr(
            "*",
            f"{' + '.join(f'int({name} > 0)' for name in size_cols)} AS cluster_count",
        )
    )
    is_defined = "cluster_count BETWEEN 2 AND row_count - 1"
    count_cols = ["row_count", "cluster_count"]
    scorable_points = join_lookup(points, group_stats.filter(is_defined), group_cols)
    totals = _distance_totals(scorable_points, [*group_cols, *size_cols, *count_cols])

    intra_cluster = " ".join(
        f"WHEN {i} THEN try_divide(total{i}, n{i} - 1)" for i in CLUSTER_IDS
    )
    inter_cluster = ", ".join(
        f"if(cluster_id = {i}, NULL, try_divide(total{i}, n{i}))" for i in CLUSTER_IDS
    )
    unscorable_groups = group_stats.filter(f"NOT ({is_defined})").select(
        *group_cols, *count_cols
    )
    return (
        totals.selectExpr(
            "*",
            f"CASE cluster_id {intra_cluster} END AS a",
            f"least({inter_cluster}) AS b",
        )
        .selectExpr("*", "coalesce(try_divide(b - a, greatest(a, b)), 0) AS score")
        .groupBy(*group_cols, *count_cols)
        .agg(expr("sum(weight * score) / sum(weight) AS silhouette"))
        .unionByName(unscorable_groups, allowMissingColumns=True)
    )


def _distance_totals(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``total0`` to ``total2``: the sum of a point's distances to the rows of each cluster."""
    point_cols = ["cluster_id", *MODEL_FEATURE_COLUMNS, "weight"]
    tiles = (
        points.selectExpr(
            "*", f"pmod(hash({', '.join(MODEL_FEATURE_COLUMNS)}), blocks) AS block"
        )
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
        .selectExpr("*", "sign(block - partner) AS side")
        .groupBy(*group_cols, least("block", "partner"), greatest("block", "partner"))
        .agg(collect_list(struct("side", *point_cols)).alias("tile"))
    )
    return (
        tiles.withColumn("totals", _sum_tile_distances("tile"))
        .selectExpr(*group_cols, "inline(arrays_zip(tile, totals))")
        .select(*group_cols, "tile.*", "totals")
        .groupBy(*group_cols, *point_cols)
        .agg(*(expr(f"sum(totals[{i}]) AS total{i}") for i in CLUSTER_IDS))
    )


@arrow_udf(ArrayType(ArrayType(DOUBLE)))
def _sum_tile_distances(tiles: pa.Array) -> pa.Array:
    """Sum, per cluster, each point's weighted distances to the other block in its tile.

    ``side`` is -1 or 1 to distinguish the two blocks. It is 0 for a block paired with itself, whose
    points are compared with each other.
    """
    fields = tiles.flatten().flatten()
    side, cluster_id, x, y, weight = (
        field.to_numpy().astype(float) for field in fields
    )
    cluster_weights = weight[:, None] * (cluster_id[:, None] == np.array(CLUSTER_IDS))
    totals = np.zeros_like(cluster_weights)
    offsets = np.concatenate(([0], np.cumsum(tiles.value_lengths())))
    for start, end in pairwise(offsets):
        left = start + np.flatnonzero(side[start:end] <= 0)
        right = start + np.flatnonzero(side[start:end] >= 0)
        right_x = x[right]
        right_y = y[right]
        right_weights = cluster_weights[right]
        right_totals = np.zeros_like(right_weights)
        for batch in np.array_split(
            left, len(left) * len(right) // _DISTANCE_BATCH_SIZE + 1
        ):
            distances = np.sqrt(
                (x[batch, None] - right_x) ** 2 + (y[batch, None] - right_y) ** 2
            )
            totals[batch] = distances @ right_weights
            right_totals += distances.T @ cluster_weights[batch]
        totals[right] = right_totals
    point_totals = pa.ListArray.from_arrays(
        np.arange(len(totals) + 1) * len(CLUSTER_IDS), totals.ravel()
    )
    return pa.ListArray.from_arrays(offsets, point_totals)
