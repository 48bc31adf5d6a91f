"""Test k-means and silhouette scoring, especially on groups too large for a single task."""

import numpy as np
import pytest
from pytest import approx

from glossmill.operators import kmeans, tuning
from glossmill.operators import silhouette as silhouettes
from glossmill.operators.difficulty import assign_clusters, label_difficulty
from glossmill.operators.scaling import aggregate_weighted_points
from glossmill.operators.silhouette import approx_silhouette, silhouette
from glossmill.schemas import CENTROID_COLUMNS, MODELS
from glossmill.scratch import checkpoint
from tests import brute_force as plain
from tests.helpers import assert_same_rows

SCHEMA = "entry_id long, language string, similarity_score double, number_char int"
DIAGONAL_POINTS = [(n / 10, n + 3) for n in (0, 1, 2, 4, 5, 6, 8, 9, 10)]


def entries(spark, **points_by_language):
    rows = [
        (language, *point)
        for language, points in points_by_language.items()
        for point in points
    ]
    return spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], SCHEMA)


def make_blobs(count: int, seed: int = 0) -> list[tuple[float, int]]:
    rng = np.random.default_rng(seed)
    centres = np.array([(0.2, 5), (0.8, 6), (0.6, 18)])[rng.integers(3, size=count)]
    return [
        (float(x), int(y)) for x, y in centres + rng.normal(0, (0.1, 2), (count, 2))
    ]


def test_labels_are_ordered_by_centroid_sum_in_either_direction(spark):
    entries_df = entries(spark, de=DIAGONAL_POINTS, eo=DIAGONAL_POINTS[:2] * 3)
    models_df = kmeans.fit_clusters(aggregate_weighted_points(entries_df))
    (model,) = models_df.collect()
    assert plain.centroids(model)[:, 0] == approx([-1.188177, 0, 1.188177], abs=1e-6)
    for easy_cluster, levels in (
        ("highest", "HARD MEDIUM EASY"),
        ("lowest", "EASY MEDIUM HARD"),
    ):
        labelled = sorted(
            label_difficulty(entries_df, models_df, easy_cluster).collect()
        )
        assert [row.difficulty for row in labelled] == [
            *np.repeat(levels.split(), 3),
            *[None] * 6,
        ]
    (score_row,) = silhouette(
        assign_clusters(entries_df, models_df), ["language"]
    ).collect()
    assert score_row.silhouette == approx(0.627778, abs=1e-6)
    with pytest.raises(ValueError, match="easy_cluster"):
        label_difficulty(entries_df, models_df, "middle")


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    square = [(0.1, 3), (0.1, 9), (0.7, 3), (0.7, 9)]
    entries_df = entries(spark, de=make_blobs(300) * 2, en=square)
    fits = [
        kmeans.fit_clusters(
            aggregate_weighted_points(entries_df).repartition(num_partitions)
        ).select("language", *CENTROID_COLUMNS)
        for num_partitions in (1, 7)
    ]
    assert sorted(fits[0].collect()) == sorted(fits[1].collect())


def test_distributed_fit_matches_single_task_fit(spark):
    rng = np.random.default_rng(2)
    uniform_points = [(rng.random(), int(rng.integers(8))) for _ in range(6000)]
    points_df = checkpoint(
        aggregate_weighted_points(
            entries(spark, de=make_blobs(5000), en=DIAGONAL_POINTS, nl=uniform_points)
        )
    )
    single_task_models = sorted(kmeans.fit_clusters(points_df).collect())
    distributed_models = sorted(
        kmeans.fit_clusters(points_df, points_per_task=100).collect()
    )
    assert len(distributed_models) == 3
    for actual, expected in zip(distributed_models, single_task_models):
        assert (
            actual.converged and actual.n0 + actual.n1 + actual.n2 == actual.row_count
        )
        assert (actual.n0, actual.n1) == (expected.n0, expected.n1)
        assert plain.centroids(actual) == approx(plain.centroids(expected), abs=1e-9)


def test_distributed_fit_finds_three_clusters_despite_outlier(spark):
    entries_df = entries(spark, de=[(n * 1e-7, 5) for n in range(40)] + [(1.0, 5)])
    (model,) = kmeans.fit_clusters(
        checkpoint(aggregate_weighted_points(entries_df)), points_per_task=10
    ).collect()
    assert min(model.n0, model.n1) >= 15 and model.n2 == 1


@pytest.mark.parametrize("max_iter", [2, 300])
@pytest.mark.parametrize("points_per_task", [100, 10_000])
def test_refit_matches_lloyds_algorithm(spark, max_iter, points_per_task):
    entries_df = entries(
        spark, de=make_blobs(600), en=make_blobs(500, seed=1), nl=DIAGONAL_POINTS
    )
    initial_centroids = {
        "de": (0, 0, 0.1, 0, 0.2, 0.1),
        "en": (0, 0, 1, 1, 90, 90),
        "nl": (0, 0, 0, 0, 1, 1),
    }
    model_rows = [
        (language, 0.5, 0.2, 9.0, 5.0, *map(float, coords))
        for language, coords in initial_centroids.items()
    ]
    models_df = spark.createDataFrame(model_rows, MODELS)
    expected = []
    for model in models_df.collect():
        language_rows = [
            row for row in entries_df.collect() if row.language == model.language
        ]
        fit = plain.run_lloyd_kmeans(
            plain.standardize_features(language_rows, model),
            plain.centroids(model),
            max_iter,
        )
        expected.append((model.language, *fit[0].ravel().tolist(), *fit[1]))
    points_df = checkpoint(aggregate_weighted_points(entries_df))
    refitted_df = kmeans.refit_clusters(points_df, models_df, max_iter, points_per_task)
    assert_same_rows(
        refitted_df.select("language", *CENTROID_COLUMNS, "n0", "n1", "n2"), expected
    )


def test_tuning_breaks_ties_by_smallest_max_iter(spark):
    rng = np.random.default_rng(4)
    entries_df = entries(
        spark, de=[(rng.random(), int(rng.integers(30))) for _ in range(2003)]
    )
    result = tuning.tune_clusters(entries_df, caps=(500, 1, 300))
    scores = plain.group_by(
        sorted(result.scores.collect()), lambda score: score.max_iter
    )
    inertia = {
        max_iter: sum(fold.held_out_inertia for fold in folds)
        for max_iter, folds in scores.items()
    }
    assert inertia[1] > inertia[300] == approx(inertia[500])
    assert [
        max_iter
        for max_iter, folds in scores.items()
        for fold in folds
        if fold.is_chosen
    ] == [300] * 5
    assert [fold.held_out_rows for fold in scores[1]] == [401, 401, 401, 400, 400]
    assert_same_rows(result.models.select("max_iter", "row_count"), [(300, 2003)])


def make_clustered_df(spark, values: np.ndarray, labels: np.ndarray):
    rows = [
        ("de", float(x), int(y), int(label)) for (x, y), label in zip(values, labels)
    ]
    schema = "language string, similarity_score double, number_char int, cluster_id int"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("points_per_block", [2, 50])
def test_silhouette_is_exact_across_multiple_blocks(spark, points_per_block):
    values = np.array(make_blobs(200) + make_blobs(20) * 3)
    labels = np.where(values[:, 1] > 10, 0, 2)
    labels[199] = 1
    result = silhouette(
        make_clustered_df(spark, values, labels), ["language"], points_per_block
    )
    assert_same_rows(result, [("de", 260, 3, plain.silhouette(values, labels))])


@pytest.mark.parametrize("measure", [silhouette, approx_silhouette])
def test_skips_pairwise_distances_when_silhouette_is_undefined(
    spark, monkeypatch, measure
):
    computed_languages = []
    original_distance_totals = silhouettes._distance_totals

    def spy_distance_totals(points, groups):
        computed_languages.extend(points.select("language").distinct().collect())
        return original_distance_totals(points, groups)

    monkeypatch.setattr(silhouettes, "_distance_totals", spy_distance_totals)
    clustered_df = spark.range(160_006).selectExpr(
        "CASE WHEN id < 2 THEN 'singles' WHEN id < 6 THEN 'two' ELSE 'one' END AS language",
        "if(id < 6, 0, id / 1e6) AS similarity_score",
        "int(id % 2) AS number_char",
        "int(if(id < 6, id % 2, 1)) AS cluster_id",
    )
    expected = [("singles", 2, 2, None), ("two", 4, 2, 1.0), ("one", 160_000, 1, None)]
    assert_same_rows(measure(clustered_df, ["language"]), expected)
    assert computed_languages == [("two",)]


@pytest.mark.parametrize("scale", [(1, 1), (1e-6, 0)])
def test_approx_silhouette_is_within_error_bound_at_any_scale(spark, scale):
    values = np.array(make_blobs(4000))
    labels = np.digitize(values[:, 0], [0.4, 0.7])
    (result,) = approx_silhouette(
        make_clustered_df(spark, values * scale, labels), ["language"]
    ).collect()
    assert result.silhouette == approx(
        plain.silhouette(values * scale, labels), abs=0.02
    )
