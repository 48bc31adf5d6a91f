"""Feature selection and standardization for the difficulty model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from glossmill.operators.cleaning import drop_incomplete, filter_valid_entries
from glossmill.operators.joins import join_lookup
from glossmill.schemas import CLUSTER_IDS

MODEL_FEATURE_COLUMNS = ("similarity_score", "number_char")
LANGUAGE_KEY = ("language",)

_FEATURE_SUFFIXES = {"similarity_score": "sim", "number_char": "len"}


def select_features(enriched: DataFrame) -> DataFrame:
    """Select spelling distance and length for valid entries. Frequency is not a model feature."""
    return filter_valid_entries(enriched).select(
        "entry_id", "language", *MODEL_FEATURE_COLUMNS
    )


def aggregate_weighted_points(
    df: DataFrame, group_cols: Sequence[str] = LANGUAGE_KEY
) -> DataFrame:
    """Aggregate each group's rows into distinct feature points, with the row count as ``weight``.

    Lengths are small integers and distances are ratios of small integers, so the number of
    distinct points stays low as the row count grows.
    """
    return df.groupBy(*group_cols, *MODEL_FEATURE_COLUMNS).agg(
        count("*").alias("weight")
    )


def find_trainable_languages(enriched: DataFrame) -> DataFrame:
    """Return languages with at least one distinct point per centroid, without shuffling any text."""
    points = aggregate_weighted_points(drop_incomplete(enriched.dropna()))
    return (
        points.groupBy("language")
        .count()
        .filter(f"count >= {len(CLUSTER_IDS)}")
        .select("language")
    )


def compute_scaling_stats(
    points: DataFrame, group_cols: Sequence[str] = LANGUAGE_KEY
) -> DataFrame:
    """Return per-group means, population standard deviations, ``row_count`` and ``point_count``.

    A constant feature gets a standard deviation of 1 and standardizes to exactly 0. Standard
    deviations are computed in a second pass for numerical stability on nearly constant features.
    """
    mean_exprs, stats_exprs = [], []
    for feature, suffix in _FEATURE_SUFFIXES.items():
        is_constant = f"min({feature}) = max({feature})"
        mean = f"sum(double(weight) * {feature}) / sum(weight)"
        stddev = f"sqrt(sum(weight * pow({feature} - mean_{suffix}, 2)) / sum(weight))"
        mean_exprs.append(f"if({is_constant}, min({feature}), {mean}) AS mean_{suffix}")
        stats_exprs.append(f"first(mean_{suffix}) AS mean_{suffix}")
        stats_exprs.append(f"if({is_constant}, 1, {stddev}) AS std_{suffix}")
    means = points.groupBy(*group_cols).agg(*map(expr, mean_exprs))
    count_exprs = ["sum(weight) AS row_count", "count(*) AS point_count"]
    points_with_means = join_lookup(points, means, group_cols)
    return points_with_means.groupBy(*group_cols).agg(
        *map(expr, stats_exprs + count_exprs)
    )


def standardize_features(
    df: DataFrame,
    scaling_stats: DataFrame,
    group_cols: Sequence[str] = LANGUAGE_KEY,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's ``scaling_stats`` or model, and add ``z_sim`` and ``z_len``."""
    z_score_exprs = [
        f"({feature} - mean_{suffix}) / if(std_{suffix} = 0, 1, std_{suffix}) AS z_{suffix}"
        for feature, suffix in _FEATURE_SUFFIXES.items()
    ]
    return join_lookup(df, scaling_stats, group_cols, how).selectExpr(
        "*", *z_score_exprs
    )
