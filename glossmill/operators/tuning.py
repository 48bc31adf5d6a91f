"""Cross-validation of the k-means ``max_iter`` hyperparameter."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from glossmill.operators.difficulty import assign_clusters
from glossmill.operators.joins import semi_join
from glossmill.operators.kmeans import fit_clusters
from glossmill.operators.ranking import with_row_number
from glossmill.operators.scaling import (
    LANGUAGE_KEY,
    MODEL_FEATURE_COLUMNS,
    aggregate_weighted_points,
)
from glossmill.schemas import CENTROID_COLUMNS
from glossmill.scratch import checkpoint, materialize_table

# Candidate max_iter values and the number of cross-validation folds.
MAX_ITER_GRID = (300, 500, 1000)
NUM_FOLDS = 5

_FOLD_KEY = ("language", "fold")
_NO_FOLD = -1
_TIE_TOLERANCE = 1e-9


class TuningResult(NamedTuple):
    """``scores`` has one row per language, ``max_iter`` and fold; ``models`` one refit per language."""

    scores: DataFrame
    models: DataFrame


def assign_folds(
    df: DataFrame, order: Sequence[str], num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Split each language's rows into contiguous folds; the first folds get any remainder."""
    fold_expr = """CASE WHEN _place <= _longer * (_size + 1) THEN (_place - 1) DIV (_size + 1)
                   ELSE (_place - 1 - _longer) DIV _size END"""
    return (
        with_row_number(df, LANGUAGE_KEY, order, "_place", size_name="_rows")
        .selectExpr(
            "*", f"_rows DIV {num_folds} AS _size", f"_rows % {num_folds} AS _longer"
        )
        .selectExpr(*df.columns, f"int({fold_expr}) AS fold")
    )


def tune_clusters(
    df: DataFrame,
    order: Sequence[str] = ("entry_id",),
    caps: Sequence[int] = MAX_ITER_GRID,
    num_folds: int = NUM_FOLDS,
) -> TuningResult:
    """Select each language's ``max_iter`` from ``caps`` by held-out inertia, and refit on all rows.

    Each fit standardizes features using only its own training folds. Ties go to the smallest
    ``max_iter``. A language with too little data to hold out every fold gets no scores and is
    fitted with the smallest ``max_iter``.
    """
    with_folds = assign_folds(
        df.select("language", *order, *MODEL_FEATURE_COLUMNS), order, num_folds
    )
    held_out = checkpoint(aggregate_weighted_points(with_folds, _FOLD_KEY))
    # Each point joins the training set of every other fold and of the full refit (_NO_FOLD).
    training_folds_expr = (
        f"explode(array_remove(sequence({_NO_FOLD}, {num_folds - 1}), fold)) AS fold"
    )
    training = checkpoint(
        held_out.selectExpr("* EXCEPT (fold)", training_folds_expr)
        .groupBy(*_FOLD_KEY, *MODEL_FEATURE_COLUMNS)
        .agg(expr("sum(weight) AS weight"))
    )
    grid_models = _fit_max_iter_grid(training, sorted(caps))
    scores = materialize_table(_score_folds(held_out, grid_models, num_folds))

    best_params = scores.filter("is_chosen AND fold = 0").selectExpr(
        "language", "max_iter AS chosen"
    )
    refits = grid_models.filter(f"fold = {_NO_FOLD}").join(
        best_params, "language", "left"
    )
    models = refits.filter(f"max_iter = coalesce(chosen, {min(caps)})").drop(
        "fold", "chosen"
    )
    return TuningResult(scores, models)


def _fit_max_iter_grid(training: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Fit models for each ``max_iter``, reusing those that already converged at a lower value."""
    grid_models, models = [], None
    for max_iter in caps:
        if models is None:
            models = fit_clusters(training, _FOLD_KEY, max_iter)
        elif not (unconverged := models.filter("NOT converged")).isEmpty():
            refits = fit_clusters(
                semi_join(training, unconverged, _FOLD_KEY), _FOLD_KEY, max_iter
            )
            models = models.filter("converged").unionByName(refits)
        grid_models.append(models.withColumn("max_iter", lit(max_iter)))
    return reduce(DataFrame.unionByName, grid_models)


def _score_folds(held_out: DataFrame, models: DataFrame, num_folds: int) -> DataFrame:
    max_iter_window = "OVER (PARTITION BY language, max_iter)"
    language_window = "OVER (PARTITION BY language)"
    is_best = (
        f"mean_inertia <= min(mean_inertia) {language_window} * (1 + {_TIE_TOLERANCE})"
    )
    return (
        assign_clusters(held_out, models, _FOLD_KEY)
        .groupBy("language", "max_iter", "fold", *CENTROID_COLUMNS)
        .agg(
            expr("sum(weight) AS held_out_rows"),
            expr("sum(weight * squared_distance) AS held_out_inertia"),
        )
        .selectExpr(
            "*",
            f"count(*) {max_iter_window} AS fold_count",
            f"avg(held_out_inertia) {max_iter_window} AS mean_inertia",
        )
        .filter(f"fold_count = {num_folds}")
        .selectExpr("*", f"{is_best} AS is_best")
        .selectExpr(
            "language",
            "max_iter",
            "fold",
            "held_out_rows",
            *CENTROID_COLUMNS,
            "held_out_inertia",
            f"max_iter = min(if(is_best, max_iter, NULL)) {language_window} AS is_chosen",
        )
    )
