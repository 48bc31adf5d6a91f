"""Queries that train, apply and evaluate the difficulty models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sqrt

from glossmill.operators import difficulty, scaling
from glossmill.operators import silhouette as separation
from glossmill.operators.cleaning import filter_valid_entries
from glossmill.plans import backfill, training
from glossmill.queries.presets import create_workspace
from glossmill.schemas import CENTROID_COLUMNS, FILE_KEY, SCALING_COLUMNS
from glossmill.sources.tables import read_table


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two model features for every valid enriched entry."""
    return scaling.select_features(read_table(spark, data_dir, "enriched_entries"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both features to per-language z-scores and save the scaling parameters."""
    workspace = create_workspace(spark, data_dir)
    scaled = training.save_feature_scaling(
        workspace, workspace.input("enriched_entries")
    )
    return scaled.select("entry_id", "language", "z_sim", "z_len")


def fit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save three centroids per language; return them with cluster sizes and inertia."""
    workspace = create_workspace(spark, data_dir)
    return training.retrain_models(workspace, workspace.input("enriched_entries"))


def tune_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out inertia per language, iteration limit and fold; refit with the best limit."""
    workspace = create_workspace(spark, data_dir)
    return training.tune_models(workspace, workspace.input("enriched_entries"))


def load_or_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured language's model and its source: saved, newly trained or none."""
    workspace = create_workspace(spark, data_dir)
    models = training.load_or_train_models(workspace)
    language_models = workspace.config.read().join(models, "language", "left")
    source_expr = "coalesce(model_source, 'none') AS model_source"
    return language_models.selectExpr(
        "language", source_expr, *SCALING_COLUMNS, *CENTROID_COLUMNS
    )


def train_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, cross-validate and save one model per language from the archived training files."""
    return backfill.train_from_archive(create_workspace(spark, data_dir))


def refit_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the models on the current entries, warm-starting from the saved centroids."""
    workspace = create_workspace(spark, data_dir)
    return training.refit_models(workspace, workspace.input("enriched_entries"))


def label_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid entry's nearest saved centroid and its normal and reversed difficulty."""
    return difficulty.assign_clusters(
        *_load_entries_and_models(spark, data_dir)
    ).select(
        "entry_id",
        "language",
        "cluster_id",
        sqrt("squared_distance").alias("distance"),
        difficulty.cluster_difficulty("highest").alias("difficulty"),
        difficulty.cluster_difficulty("lowest").alias("reversed_difficulty"),
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly drift of each language's entries relative to its saved model."""
    return difficulty.compute_model_drift(*_load_entries_and_models(spark, data_dir))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the saved models' clusters within each file."""
    assigned = difficulty.assign_clusters(*_load_entries_and_models(spark, data_dir))
    return separation.silhouette(assigned, FILE_KEY)


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved model's silhouette score over its whole language, to within 0.02."""
    assigned = difficulty.assign_clusters(*_load_entries_and_models(spark, data_dir))
    return separation.approx_silhouette(assigned, ["language"])


def _load_entries_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    entries = filter_valid_entries(read_table(spark, data_dir, "enriched_entries"))
    return entries, read_table(spark, data_dir, "difficulty_models")
