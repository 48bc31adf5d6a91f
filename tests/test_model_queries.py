"""Check k-means invariants for trained models and compare saved-model results with NumPy."""

from collections import namedtuple

import numpy as np
from pytest import approx

from glossmill.queries import models
from tests import brute_force as plain
from tests.helpers import assert_same_rows


def assert_converged(scaled, centroids):
    """Assert that every cluster is non-empty and its centroid is the mean of its points."""
    assignments = plain.squared_distances(scaled, centroids).argmin(axis=1)
    assert set(assignments) == {0, 1, 2}
    for cluster_id, centroid in enumerate(centroids):
        assert scaled[assignments == cluster_id].mean(axis=0) == approx(
            centroid, abs=1e-8
        )


def test_fit_clusters(spark, tables):
    fitted = sorted(models.fit_clusters(spark, tables.folder).collect())
    result = plain.group_by(fitted, lambda row: row.language)
    training = plain.get_training_rows(tables)
    assert set(result) == {
        name for name, rows in training.items() if plain.is_trainable(rows)
    }
    rng = np.random.default_rng(1)
    for language, clusters in result.items():
        mean, std = plain.fit_scaler(training[language])
        scaled = (plain.to_feature_matrix(training[language]) - mean) / std
        centroids = np.array([(cluster.z_sim, cluster.z_len) for cluster in clusters])
        assert_converged(scaled, centroids)
        assert (np.diff(centroids.sum(axis=1)) >= 0).all()
        sq_distances = plain.squared_distances(scaled, centroids)
        for cluster_id, cluster in enumerate(clusters):
            member_sq_distances = sq_distances[
                sq_distances.argmin(axis=1) == cluster_id, cluster_id
            ]
            assert cluster[1:3] == (cluster_id, len(scaled))
            assert (cluster.member_count, cluster.inertia) == (
                len(member_sq_distances),
                approx(member_sq_distances.sum()),
            )
        random_inits = (
            rng.choice(np.unique(scaled, axis=0), 3, replace=False) for _ in range(20)
        )
        reference_fits = (
            plain.run_lloyd_kmeans(scaled, init)[0] for init in random_inits
        )
        best_inertia = min(
            plain.squared_distances(scaled, fit).min(axis=1).sum()
            for fit in reference_fits
        )
        assert sq_distances.min(axis=1).sum() <= 1.05 * best_inertia + 1e-9


def test_tune_clusters(spark, tables):
    result = plain.group_by(
        models.tune_clusters(spark, tables.folder).collect(), lambda r: r[0]
    )
    for language, rows in plain.get_training_rows(tables).items():
        folds = [
            [rows[i] for i in fold] for fold in np.array_split(range(len(rows)), 5)
        ]
        train_sets = [
            sum(folds[:fold_id] + folds[fold_id + 1 :], []) for fold_id in range(5)
        ]
        fits = result.pop(language, [])
        if len(rows) < 5 or not all(map(plain.is_trainable, train_sets)):
            assert not fits
            continue
        expected_grid = [
            (max_iter, fold) for max_iter in (300, 500, 1000) for fold in range(5)
        ]
        assert sorted((fit.max_iter, fit.fold) for fit in fits) == expected_grid
        for fit in fits:
            mean, std = plain.fit_scaler(train_sets[fit.fold])
            assert_converged(
                (plain.to_feature_matrix(train_sets[fit.fold]) - mean) / std,
                plain.centroids(fit),
            )
            held_out = (plain.to_feature_matrix(folds[fit.fold]) - mean) / std
            inertia = (
                plain.squared_distances(held_out, plain.centroids(fit))
                .min(axis=1)
                .sum()
            )
            assert (fit.held_out_rows, fit.held_out_inertia) == (
                len(held_out),
                approx(inertia),
            )
            assert fit.is_chosen == (fit.max_iter == 300)
    assert not result


def test_load_or_train_model(spark, tables):
    result = models.load_or_train_model(spark, tables.folder).collect()
    saved_models = plain.load_saved_models(tables)
    assert sorted(model.language for model in result) == sorted(plain.config(tables))
    for model in result:
        rows = plain.get_training_rows(tables).get(model.language, [])
        if model.language in saved_models:
            assert model[1:] == ("saved", *saved_models[model.language][1:])
        elif plain.is_trainable(rows):
            assert model.model_source == "trained"
            assert model[2:6] == approx(np.transpose(plain.fit_scaler(rows)).ravel())
            assert_converged(
                plain.standardize_features(rows, model), plain.centroids(model)
            )
            assert (np.diff(plain.centroids(model).sum(axis=1)) >= 0).all()
        else:
            assert model[1:] == ("none", *[None] * 10)


def test_train_from_archive(spark, tables):
    Row = namedtuple(
        "Row", "language translation word category number_char f similarity_score"
    )
    complete_rows = {
        Row(*values[2:-1])
        for values in plain.parse_training_files(tables)
        if values[-1]
    }
    training = plain.group_by(complete_rows, lambda entry: entry.language)
    result = models.train_from_archive(spark, tables.folder).collect()
    trainable = [name for name, rows in training.items() if plain.is_trainable(rows)]
    assert sorted(model.language for model in result) == sorted(trainable)
    for model in result:
        rows = training[model.language]
        assert (model.row_count, model.max_iter) == (len(rows), 300)
        assert model[3:7] == approx(np.transpose(plain.fit_scaler(rows)).ravel())
        assert_converged(
            plain.standardize_features(rows, model), plain.centroids(model)
        )


def test_refit_saved_models(spark, tables):
    expected = []
    for language, model in plain.load_saved_models(tables).items():
        if rows := plain.get_training_rows(tables).get(language):
            initial_centroids = plain.centroids(model)
            centroids, member_counts = plain.run_lloyd_kmeans(
                plain.standardize_features(rows, model), initial_centroids
            )
            shifts = np.linalg.norm(centroids - initial_centroids, axis=1).tolist()
            for cluster_id, centroid in enumerate(centroids.tolist()):
                expected.append(
                    (
                        language,
                        cluster_id,
                        *centroid,
                        member_counts[cluster_id],
                        shifts[cluster_id],
                    )
                )
    assert_same_rows(models.refit_saved_models(spark, tables.folder), expected)


def expected_silhouettes(tables, key_func):
    saved_models = plain.load_saved_models(tables)
    rows_with_model = (
        row
        for name in saved_models
        for row in plain.get_training_rows(tables).get(name, [])
    )
    for group_key, rows in plain.group_by(rows_with_model, key_func).items():
        labels = plain.predict_clusters(rows, saved_models[group_key[0]])
        yield *group_key, len(rows), len(set(labels)), plain.silhouette(
            plain.to_feature_matrix(rows), labels
        )


def test_silhouette(spark, tables):
    assert_same_rows(
        models.silhouette(spark, tables.folder),
        expected_silhouettes(tables, plain.get_file_key),
    )


def test_approx_silhouette(spark, tables):
    result = sorted(
        map(tuple, models.approx_silhouette(spark, tables.folder).collect())
    )
    expected = sorted(expected_silhouettes(tables, lambda row: (row.language,)))
    assert result == [approx(row, abs=0.02) for row in expected]
