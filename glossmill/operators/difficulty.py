"""Model inference: assign words to their nearest centroid and map clusters to difficulty levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, trunc

from glossmill.operators.scaling import LANGUAGE_KEY, standardize_features
from glossmill.schemas import CLUSTER_IDS

LEVELS = ("EASY", "MEDIUM", "HARD")

_LEVELS_BY_ASCENDING_SUM = {"highest": LEVELS[::-1], "lowest": LEVELS}


def assign_clusters(
    df: DataFrame,
    models: DataFrame,
    group_cols: Sequence[str] = LANGUAGE_KEY,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its model and assign the nearest centroid; ties go to the lower cluster ID.

    Adds the model's columns, ``z_sim``, ``z_len``, ``cluster_id`` and ``squared_distance``. With
    ``how="left"``, rows without a model are kept and have nulls in these columns.
    """
    distance_exprs = [
        f"(z_sim - c{i}_sim) * (z_sim - c{i}_sim) + (z_len - c{i}_len) * (z_len - c{i}_len) AS d{i}"
        for i in CLUSTER_IDS
    ]
    return (
        standardize_features(df, models, group_cols, how)
        .selectExpr("*", *distance_exprs)
        .selectExpr(
            "* EXCEPT (d0, d1, d2)",
            "CASE WHEN d0 <= least(d1, d2) THEN 0 WHEN d1 <= d2 THEN 1 WHEN d1 > d2 THEN 2 END"
            " AS cluster_id",
            "least(d0, d1, d2) AS squared_distance",
        )
    )


def cluster_difficulty(easy_cluster: str = "highest") -> Column:
    """Return the difficulty label for the cluster assigned by ``assign_clusters``.

    Centroids are ranked by the sum of their coordinates. By default the highest sum (long words
    that differ from their translation) is EASY; ``easy_cluster="lowest"`` reverses the order.
    """
    if easy_cluster not in _LEVELS_BY_ASCENDING_SUM:
        raise ValueError(
            f"easy_cluster must be 'highest' or 'lowest', not {easy_cluster!r}"
        )
    sum_exprs = [f"c{i}_sim + c{i}_len" for i in CLUSTER_IDS]
    rank_exprs = [
        " + ".join(
            f"int({sum_exprs[j]} {'<=' if j < i else '<'} {sum_exprs[i]})"
            for j in CLUSTER_IDS
            if j != i
        )
        for i in CLUSTER_IDS
    ]
    when_clauses = " ".join(f"WHEN {i} THEN {rank_exprs[i]}" for i in CLUSTER_IDS)
    labels = ", ".join(f"'{level}'" for level in _LEVELS_BY_ASCENDING_SUM[easy_cluster])
    return expr(f"elt(1 + CASE cluster_id {when_clauses} END, {labels})")


def label_difficulty(
    df: DataFrame, models: DataFrame, easy_cluster: str = "highest"
) -> DataFrame:
    """Add ``difficulty``, which is null for rows with no model or a missing feature."""
    difficulty = cluster_difficulty(easy_cluster).alias("difficulty")
    return assign_clusters(df, models, how="left").select(*df.columns, difficulty)


def rescore_words(
    words: DataFrame, models: DataFrame, easy_cluster: str = "highest"
) -> DataFrame:
    """Relabel stored words, keeping the previous label as ``old_difficulty`` and as a fallback."""
    words = words.withColumnRenamed("difficulty", "old_difficulty")
    labelled = label_difficulty(words, models, easy_cluster)
    return labelled.withColumn("difficulty", coalesce("difficulty", "old_difficulty"))


def compute_model_drift(
    entries: DataFrame, models: DataFrame, easy_cluster: str = "highest"
) -> DataFrame:
    """Compute drift metrics for valid entries against their model, per language and month.

    Both mean z-scores are 0 on the model's training data.
    """
    assigned = assign_clusters(entries, models).withColumns(
        {
            "difficulty": cluster_difficulty(easy_cluster),
            "month_start": trunc("created_date", "month"),
        }
    )
    return assigned.groupBy("language", "month_start").agg(
        expr("count(*) AS row_count"),
        expr("avg(z_sim) AS mean_z_sim"),
        expr("avg(z_len) AS mean_z_len"),
        expr("avg(squared_distance) AS mean_squared_distance"),
        *(
            expr(f"avg(int(difficulty = '{level}')) AS {level.lower()}_share")
            for level in LEVELS
        ),
    )
