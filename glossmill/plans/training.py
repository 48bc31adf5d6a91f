"""Jobs that train and save difficulty models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from glossmill.operators import kmeans, tuning
from glossmill.operators.languages import configured_languages
from glossmill.operators.rows import replace_rows
from glossmill.operators.scaling import (
    compute_scaling_stats,
    select_features,
    standardize_features,
    find_trainable_languages,
    aggregate_weighted_points,
)
from glossmill.plans.workspace import Workspace
from glossmill.schemas import CLUSTER_IDS, FEATURE_SCALING, MODELS
from glossmill.scratch import checkpoint


def load_or_train_models(workspace: Workspace, tune: bool = False) -> DataFrame:
    """Return all models, first training and saving any that are missing for configured languages.

    ``model_source`` is ``saved`` or ``trained``. Languages with insufficient training data are
    written to the ``languages_without_model`` report.
    """
    configured_languages = workspace.config.read().select("language")
    saved_models = workspace.models.read()
    missing_languages = _collect_language_codes(
        configured_languages.join(saved_models, "language", "anti")
    )
    was_missing = col("language").isin(missing_languages)
    models = saved_models
    training_rows = workspace.training_set().filter(was_missing)
    if missing_languages and (
        trainable_languages := _collect_language_codes(
            find_trainable_languages(training_rows)
        )
    ):
        new_models = train_models(
            select_features(
                training_rows.filter(col("language").isin(trainable_languages))
            ),
            tune,
        )
        models = workspace.models.write(
            saved_models.union(new_models.select(*saved_models.columns))
        )
    workspace.report(
        "languages_without_model", configured_languages.join(models, "language", "anti")
    )
    return models.withColumn(
        "model_source", when(was_missing, "trained").otherwise("saved")
    )


def train_models(
    rows: DataFrame, tune: bool, order: Sequence[str] = ("entry_id",)
) -> DataFrame:
    """Fit one model per language in ``rows``.

    If ``tune`` is set, the ``order`` columns determine the cross-validation folds.
    """
    if tune:
        return tuning.tune_clusters(rows, order).models
    return kmeans.fit_clusters(checkpoint(aggregate_weighted_points(rows)))


def save_models(workspace: Workspace, models: DataFrame) -> DataFrame:
    """Upsert ``models`` by language, writing a new version of the model table."""
    models = models.select(*MODELS.names)
    merged_models = replace_rows(
        workspace.models.read(), models, models.select("language")
    )
    return workspace.models.write(merged_models)


def save_feature_scaling(workspace: Workspace, training_set: DataFrame) -> DataFrame:
    """Save per-language means and standard deviations, and return the valid rows standardized."""
    features = checkpoint(select_features(training_set))
    scaling_stats = compute_scaling_stats(aggregate_weighted_points(features)).select(
        *FEATURE_SCALING.names
    )
    saved_stats = workspace.table("feature_scaling", FEATURE_SCALING).write(
        scaling_stats
    )
    return standardize_features(features, saved_stats)


def retrain_models(workspace: Workspace, training_set: DataFrame) -> DataFrame:
    """Train and save a new model for each language in the training set; return cluster summaries.

    Languages with fewer than three distinct points are written to the ``too_few_points`` report.
    """
    points = checkpoint(aggregate_weighted_points(select_features(training_set)))
    models = kmeans.fit_clusters(points)
    save_models(workspace, models)
    point_counts = points.groupBy("language").agg(expr("count(*) AS point_count"))
    workspace.report(
        "too_few_points", point_counts.filter(f"point_count < {len(CLUSTER_IDS)}")
    )
    return kmeans.describe_clusters(points, models)


def tune_models(workspace: Workspace, training_set: DataFrame) -> DataFrame:
    """Retrain and save the models with a cross-validated iteration limit; return fold scores."""
    result = tuning.tune_clusters(select_features(training_set))
    save_models(workspace, result.models)
    return result.scores


def refit_models(workspace: Workspace, training_set: DataFrame) -> DataFrame:
    """Refit the models with a warm start from the saved centroids; return each centroid's shift.

    Writes a new version of the model table; the previous version remains readable.
    """
    saved_models = workspace.models.read()
    features = select_features(training_set.join(saved_models, "language", "left_semi"))
    models = kmeans.refit_clusters(
        checkpoint(aggregate_weighted_points(features)), saved_models
    )
    save_models(workspace, models)
    return kmeans.centroid_shifts(models, saved_models)


def _collect_language_codes(languages: DataFrame) -> list[str]:
    return [row.language for row in configured_languages(languages)]
