"""Tests for exact Hamming radius search and approximate nearest neighbour recall."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from glossmill.llm.binary_codes import fit_quantizer, l2_normalize
from glossmill.llm.neighbours import build_index, find_nearest_neighbours, search_radius
from tests.helpers import assert_same_rows
from tests.llm.brute_force import exact_nearest_neighbours
from tests.llm.corpora import make_df


def vectors(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def make_clustered_vectors(size: int, dimension: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(15)
    centroids = rng.standard_normal((30, dimension))
    return centroids[rng.integers(30, size=size)] + spread * rng.standard_normal(
        (size, dimension)
    )


def test_learned_rotation_reduces_quantization_error():
    sample = make_clustered_vectors(2000, 96, 0.5)
    initial = fit_quantizer(sample, iterations=0)
    learned = fit_quantizer(sample)
    centred = l2_normalize(sample) - learned.centre
    assert learned.projection.T @ learned.projection == pytest.approx(
        np.eye(64), abs=1e-9
    )
    assert (
        abs(centred @ learned.projection).sum()
        > 1.05 * abs(centred @ initial.projection).sum()
    )


@pytest.mark.parametrize(
    "radius, tile_rows", [(0, 40), (9, 40), (26, 40), (26, 10_000)]
)
def test_radius_search_returns_each_match_exactly_once(spark, radius, tile_rows):
    matrix = make_clustered_vectors(300, 16, 0.3)
    matrix[:100] = matrix[0]
    index = build_index(vectors(spark, enumerate(matrix)), 5)
    codes = {row.vec_id: row.code % 2**64 for row in index.rows.collect()}
    actual = search_radius(
        index, index.rows.filter("vec_id % 2 = 0"), radius, 300, tile_rows
    )
    expected = [
        (query_id, vec_id)
        for query_id in range(0, 300, 2)
        for vec_id in codes
        if vec_id != query_id
        and (codes[query_id] ^ codes[vec_id]).bit_count() <= radius
    ]
    assert_same_rows(actual.select("query_id", "vec_id"), expected)


@pytest.mark.parametrize("dimension, spread", [(64, 100.0), (128, 0.7)])
def test_recall_against_brute_force(spark, dimension, spread):
    matrix = make_clustered_vectors(3000, dimension, spread)
    vectors_df = vectors(spark, enumerate(matrix))
    index = build_index(vectors_df, 5, sample_rows=1000)
    actual = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 5
    ).collect()
    ground_truth = {
        (query_id, i)
        for query_id, _, i, _ in exact_nearest_neighbours(matrix, range(0, 3000, 20), 5)
    }
    assert index.radius < 36 and len(actual) == len(ground_truth)
    assert sum(
        (row.query_id, row.vec_id) in ground_truth for row in actual
    ) >= 0.95 * len(ground_truth)


@pytest.mark.parametrize("k", [4, 9])
def test_skips_invalid_rows_and_expands_radius_to_find_k_neighbours(spark, k):
    valid_vectors = [[1.0, 0.0], [0.0, 2.0], [0.0, 2.0], [-1.0, 0.0], [3.0, 4.0]]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (None, [1.0, 1.0]),
        (1, valid_vectors[1]),
        (0, [5.0, 5.0]),
    ]
    rows[4] = (4, [3e300, 4e300])
    vectors_df = vectors(spark, rows)
    actual = find_nearest_neighbours(
        replace(build_index(vectors_df, k), radius=40), vectors_df, k
    )
    assert_same_rows(
        actual, exact_nearest_neighbours(np.array(valid_vectors), range(5), k)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "single"])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = vectors(spark, rows)
    assert (
        find_nearest_neighbours(build_index(vectors_df, 5), vectors_df, 5).collect()
        == []
    )
