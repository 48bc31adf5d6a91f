"""Grouped k-means (k=3) that trains many models at once.

MLlib fits one model per call and its result depends on the partitioning. Here every language (and
every cross-validation fold) is a group of weighted points, and all groups share each Spark job.

Each fit is initialized from the best of several runs on a coreset, a bounded-size summary of its
points. It then iterates on all points until convergence. A distributed iteration is a join and an
aggregation; a group with at most ``points_per_task`` distinct points skips those jobs and runs the
same steps within a single task, so the threshold does not affect the result.

A model row contains the group columns, the scaling statistics, ``row_count``, ``point_count``, the
centroids, the cluster sizes ``n0`` to ``n2`` from the last iteration, and ``converged``.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, pandas_udf
from pyspark.sql.types import ArrayType

from glossmill.operators.difficulty import assign_clusters
from glossmill.operators.joins import join_lookup
from glossmill.operators.scaling import (
    LANGUAGE_KEY,
    compute_scaling_stats,
    standardize_features,
)
from glossmill.schemas import CENTROID_COLUMNS, CLUSTER_IDS, DOUBLE, SCALING_COLUMNS
from glossmill.scratch import materialize_table

MAX_ITER = 300
POINTS_PER_TASK = 100_000

_N_INIT = 30
_SEED = 0
# Smaller centroid shifts are floating-point noise.
_TOLERANCE = 1e-12
_MAX_LINEAGE_DEPTH = 16

_STATS_COLUMNS = (*SCALING_COLUMNS, "row_count", "point_count")
_CLUSTER_SIZE_COLUMNS = tuple(f"n{i}" for i in CLUSTER_IDS)
_WEIGHTED_POINT_EXPR = "array(z_sim, z_len, double(weight))"


class _FitResult(NamedTuple):
    centroids: np.ndarray
    members: np.ndarray
    inertia: float
    converged: bool

    def flat(self) -> list[float]:
        return [*self.centroids.ravel(), *self.members, float(self.converged)]


def fit_clusters(
    points: DataFrame,
    group_cols: Sequence[str] = LANGUAGE_KEY,
    max_iter: int = MAX_ITER,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Train a model for each group with at least three weighted points.

    Keeps the best of several seeded initializations, so the result is reproducible and independent
    of row order. Centroids are numbered by ascending coordinate sum. ``points`` is read several
    times. Half of ``max_iter`` is allotted to the coreset and the rest to the full set of points.
    """
    scaling_stats = compute_scaling_stats(points, group_cols).where(
        f"point_count >= {len(CLUSTER_IDS)}"
    )
    cells = _build_grid_cells(
        standardize_features(points, scaling_stats, group_cols),
        group_cols,
        points_per_task,
    )

    coreset_max_iter = max_iter // 2
    full_max_iter = max_iter - coreset_max_iter

    @pandas_udf(ArrayType(DOUBLE))
    def fit_group(coreset: pd.Series, group_points: pd.Series) -> list:
        result = _fit_with_restarts(*_to_sorted_arrays(coreset), coreset_max_iter)
        local_points, weights = _to_sorted_arrays(group_points)
        if len(local_points):
            result = _run_lloyd(
                local_points.round(10), weights, result.centroids, full_max_iter
            )
        return result.flat()

    models = _fit_per_group(cells, group_cols, fit_group("outline", "points"))
    models = _fit_large_groups(
        points, models, group_cols, full_max_iter, points_per_task
    )
    return _renumber_centroids_by_sum(models)


def refit_clusters(
    points: DataFrame,
    saved_models: DataFrame,
    max_iter: int = MAX_ITER,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Warm-start from each language's centroids in ``saved_models`` and iterate until convergence.

    The saved scaling statistics and cluster IDs are kept. Languages without points are omitted.
    """
    group_sizes = points.groupBy("language").agg(
        expr("sum(weight) AS row_count"), expr("count(*) AS point_count")
    )
    initial_models = join_lookup(saved_models, group_sizes, LANGUAGE_KEY)
    small_groups = standardize_features(
        points, initial_models.where(f"point_count <= {points_per_task}")
    )

    @pandas_udf(ArrayType(DOUBLE))
    def refit_group(group_points: pd.Series, init_centroids: pd.Series) -> list:
        return _run_lloyd(
            *_to_sorted_arrays(group_points),
            init_centroids.iloc[0].reshape(-1, 2),
            max_iter,
        ).flat()

    fit_expr = refit_group(expr(_WEIGHTED_POINT_EXPR), array(*CENTROID_COLUMNS))
    models = _fit_per_group(small_groups, LANGUAGE_KEY, fit_expr).unionByName(
        initial_models.where(f"point_count > {points_per_task}"),
        allowMissingColumns=True,
    )
    return _fit_large_groups(points, models, LANGUAGE_KEY, max_iter, points_per_task)


def centroid_rows(models: DataFrame) -> DataFrame:
    """Unpivot each model into one row per centroid, with ``cluster_id``, ``z_sim`` and ``z_len``."""
    stack_args = ", ".join(f"{i}, c{i}_sim, c{i}_len" for i in CLUSTER_IDS)
    return models.selectExpr(
        "*", f"stack(3, {stack_args}) AS (cluster_id, z_sim, z_len)"
    )


def describe_clusters(points: DataFrame, models: DataFrame) -> DataFrame:
    """Return each centroid with its member count and inertia (sum of squared distances)."""
    cluster_stats = (
        assign_clusters(points, models)
        .groupBy("language", "cluster_id")
        .agg(
            expr("sum(weight) AS member_count"),
            expr("sum(weight * squared_distance) AS inertia"),
        )
    )
    join_key = ["language", "cluster_id"]
    centroids = centroid_rows(models).select(*join_key, "row_count", "z_sim", "z_len")
    return centroids.join(cluster_stats, join_key, "left").fillna(0)


def centroid_shifts(refitted_models: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return each refitted centroid with its member count and its distance from the saved one."""
    old_centroids = centroid_rows(saved_models).selectExpr(
        "language", "cluster_id", "z_sim AS old_sim", "z_len AS old_len"
    )
    return (
        centroid_rows(refitted_models)
        .join(old_centroids, ["language", "cluster_id"])
        .selectExpr(
            "language",
            "cluster_id",
            "z_sim",
            "z_len",
            f"array({', '.join(_CLUSTER_SIZE_COLUMNS)})[cluster_id] AS member_count",
            "hypot(z_sim - old_sim, z_len - old_len) AS shift",
        )
    )


def _build_grid_cells(
    scaled: DataFrame, group_cols: Sequence[str], points_per_task: int
) -> DataFrame:
    """Bin each group into grid cells with a coreset (``outline``) and, in small groups, ``points``.

    Cells are 0.1 standard deviations wide at the mean and widen exponentially away from it, so each
    axis has at most a few hundred. A cell's coreset is its minimum point, its maximum point and the
    weighted mean of the rest, so three initial centroids can be sampled even if all points fall
    into one or two cells.
    """
    cell_key = [
        expr(f"floor(10 * asinh(round({z_col}, 10)))") for z_col in ("z_sim", "z_len")
    ]
    rest_weight = "(weight - low[2] - high[2])"
    mean_x, mean_y = (
        f"(sum{i} - low[{i}] * low[2] - high[{i}] * high[2]) / {rest_weight}"
        for i in (0, 1)
    )
    is_small_group = f"point_count <= {points_per_task}"
    cells = scaled.groupBy(*group_cols, *_STATS_COLUMNS, *cell_key).agg(
        expr("count(*) AS size"),
        expr(f"min({_WEIGHTED_POINT_EXPR}) AS low"),
        expr(f"max({_WEIGHTED_POINT_EXPR}) AS high"),
        expr("sum(weight * z_sim) AS sum0"),
        expr("sum(weight * z_len) AS sum1"),
        expr("sum(weight) AS weight"),
        expr(
            f"flatten(collect_list({_WEIGHTED_POINT_EXPR}) FILTER (WHERE {is_small_group})) AS points"
        ),
    )
    coreset_expr = f"""CASE size WHEN 1 THEN low WHEN 2 THEN low || high
                  ELSE low || high || array({mean_x}, {mean_y}, {rest_weight}) END AS outline"""
    return cells.selectExpr(*group_cols, *_STATS_COLUMNS, coreset_expr, "points")


def _fit_per_group(
    bounded_df: DataFrame, group_cols: Sequence[str], fit_expr: Column
) -> DataFrame:
    dtypes = {
        **dict.fromkeys(CENTROID_COLUMNS, "double"),
        **dict.fromkeys(_CLUSTER_SIZE_COLUMNS, "bigint"),
    }
    dtypes["converged"] = "boolean"
    field_exprs = [
        f"{dtype}(fit[{i}]) AS {name}" for i, (name, dtype) in enumerate(dtypes.items())
    ]
    model_cols = [*group_cols, *_STATS_COLUMNS]
    # Repartition explicitly: based on data size alone, Spark would coalesce all fits into one task.
    repartitioned = bounded_df.repartition(
        bounded_df.sparkSession.sparkContext.defaultParallelism, *model_cols
    )
    return (
        repartitioned.groupBy(*model_cols)
        .agg(fit_expr.alias("fit"))
        .selectExpr(*model_cols, *field_exprs)
    )


def _fit_large_groups(
    points: DataFrame,
    models: DataFrame,
    group_cols: Sequence[str],
    max_iter: int,
    points_per_task: int,
) -> DataFrame:
    """Run distributed iterations on all points of large groups, stopping each once it converges."""
    models = materialize_table(models)
    finished = [models.where(f"point_count <= {points_per_task}")]
    unconverged = models.where(f"point_count > {points_per_task}")
    for _ in range(max_iter):
        if unconverged.isEmpty():
            break
        updated = materialize_table(_update_centroids(points, unconverged, group_cols))
        unconverged = updated.where("NOT converged")
        finished.append(updated.where("converged"))
        if len(finished) > _MAX_LINEAGE_DEPTH:
            finished = [materialize_table(reduce(DataFrame.unionByName, finished))]
    else:
        finished.append(unconverged)
    return reduce(DataFrame.unionByName, finished)


def _update_centroids(
    points: DataFrame, models: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Update each centroid to the weighted mean of its points; empty clusters are unchanged."""
    agg_exprs = []
    for i in CLUSTER_IDS:
        cluster_filter = f"FILTER (WHERE cluster_id = {i})"
        agg_exprs.append(f"coalesce(sum(weight) {cluster_filter}, 0) AS n{i}")
        for axis in ("sim", "len"):
            mean = f"sum(weight * z_{axis}) {cluster_filter} / sum(weight) {cluster_filter}"
            agg_exprs.append(f"coalesce({mean}, c{i}_{axis}) AS next_c{i}_{axis}")
    max_shift = f"greatest({', '.join(f'abs(next_{name} - {name})' for name in CENTROID_COLUMNS)})"
    return (
        assign_clusters(points, models, group_cols)
        .groupBy(*group_cols, *_STATS_COLUMNS, *CENTROID_COLUMNS)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *group_cols,
            *_STATS_COLUMNS,
            *(f"next_{name} AS {name}" for name in CENTROID_COLUMNS),
            *_CLUSTER_SIZE_COLUMNS,
            f"{max_shift} <= {_TOLERANCE} AS converged",
        )
    )


def _renumber_centroids_by_sum(models: DataFrame) -> DataFrame:
    centroid_structs = ", ".join(
        f"struct(c{i}_sim + c{i}_len AS total, c{i}_sim AS sim, c{i}_len AS len, n{i} AS n)"
        for i in CLUSTER_IDS
    )
    renumbered_cols = {}
    for i in CLUSTER_IDS:
        for name, field in ((f"c{i}_sim", "sim"), (f"c{i}_len", "len"), (f"n{i}", "n")):
            renumbered_cols[name] = expr(f"ranked[{i}].{field}")
    ranked = models.selectExpr("*", f"sort_array(array({centroid_structs})) AS ranked")
    return ranked.withColumns(renumbered_cols).drop("ranked")


def _to_sorted_arrays(weighted_points: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    values = np.concatenate(weighted_points.to_list()).reshape(-1, 3)
    values = values[np.lexsort(values.round(10).T[::-1])]
    return values[:, :2], values[:, 2]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids[:, :1] - points[:, 0]) ** 2 + (
        centroids[:, 1:] - points[:, 1]
    ) ** 2


def _fit_with_restarts(
    points: np.ndarray, weights: np.ndarray, max_iter: int
) -> _FitResult:
    """Return the best fit of several k-means++ initializations (Arthur and Vassilvitskii, 2007)."""
    # Round the z-scores: their low-order bits depend on summation order and must not break ties.
    points = points.round(10)
    rng = np.random.default_rng(_SEED)
    results = []
    for _ in range(_N_INIT):
        centroids = np.empty((0, 2))
        sampling_weights = weights
        for _ in CLUSTER_IDS:
            sampling_weights = sampling_weights if sampling_weights.any() else weights
            sampled_index = rng.choice(
                len(points), p=sampling_weights / sampling_weights.sum()
            )
            centroids = np.vstack((centroids, points[sampled_index]))
            sampling_weights = weights * _squared_distances(points, centroids).min(
                axis=0
            )
        results.append(_run_lloyd(points, weights, centroids, max_iter))
    return min(results, key=lambda result: (not result.members.all(), result.inertia))


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray, max_iter: int
) -> _FitResult:
    """Run Lloyd's algorithm in memory, using the same update step as ``_update_centroids``."""
    weighted_coords = points.T * weights
    cluster_sizes = np.zeros(len(centroids))
    converged = False
    for _ in range(max_iter):
        labels = _squared_distances(points, centroids).argmin(axis=0)
        cluster_sizes = np.bincount(labels, weights, len(centroids))
        prev_centroids = centroids
        centroids = centroids.copy()
        for axis, axis_values in enumerate(weighted_coords):
            totals = np.bincount(labels, axis_values, len(centroids))
            np.divide(
                totals, cluster_sizes, out=centroids[:, axis], where=cluster_sizes > 0
            )
        if converged := abs(centroids - prev_centroids).max() <= _TOLERANCE:
            break
    inertia = (weights * _squared_distances(points, centroids).min(axis=0)).sum()
    return _FitResult(centroids, cluster_sizes, inertia, converged)
