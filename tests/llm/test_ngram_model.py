"""Tests that Bloom filter scores match exact-count scores for both broadcast and shuffle lookups."""

import random

import numpy as np
import pytest

from glossmill.llm import bloom
from glossmill.llm.ngram_model import score_texts, train_ngram_model
from tests.helpers import assert_same_rows
from tests.llm.brute_force import SMOOTHING_PRIOR, reference_ngram_scores
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_words


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(11)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**45)
    bloom_filter = bloom.build_filter(keys, counts, bits_per_entry=12)
    level_errors = bloom.lookup_levels(bloom_filter, keys) - np.array(
        [int(n).bit_length() for n in counts]
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert (bloom.lookup_levels(bloom_filter, absent_keys) > 0).mean() < 0.02


@pytest.mark.parametrize("order", [1, 2, 3])
def test_broadcast_and_shuffle_scores_match_reference(spark, order):
    rng = random.Random(12)
    rows = [
        (i, " ".join(generate_words(rng, rng.randrange(80))).title())
        for i in range(150)
    ]
    rows += make_edge_case_rows(1000)
    train_rows = rows[50:]
    # Use enough bits per entry to avoid Bloom filter false positives.
    model = train_ngram_model(
        make_documents_df(spark, train_rows), order, SMOOTHING_PRIOR, 4000, 50_000
    )
    expected = reference_ngram_scores(train_rows, rows, order)
    assert model.n_shards > 3
    assert_same_rows(score_texts(make_documents_df(spark, rows), model), expected)
    assert_same_rows(
        score_texts(make_documents_df(spark, rows), model, max_broadcast_bytes=0),
        expected,
    )


def test_hot_key_is_counted_and_looked_up_across_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(20)
    rows = [(i, " the ".join(generate_words(rng, 3))) for i in range(90)]
    model = train_ngram_model(
        make_documents_df(spark, rows[20:]),
        2,
        SMOOTHING_PRIOR,
        4000,
        text_bytes_per_shard=12,
    )
    assert model.shards.count() < model.n_shards
    scores = score_texts(make_documents_df(spark, rows), model, max_broadcast_bytes=0)
    assert_same_rows(scores, reference_ngram_scores(rows[20:], rows, 2))


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(13)
    phrases = [" ".join(generate_words(rng, 5)) for _ in range(100)]
    *train_texts, held_out = (" ".join(rng.choices(phrases, k=40)) for _ in range(200))
    shuffled = " ".join(rng.sample(held_out.split(), 200))
    model = train_ngram_model(make_documents_df(spark, enumerate(train_texts)))
    scores = score_texts(
        make_documents_df(spark, enumerate([held_out, shuffled])), model
    )
    held_out_row, shuffled_row = scores.sort("doc_id").collect()
    assert held_out_row.base_score == pytest.approx(shuffled_row.base_score)
    assert held_out_row.score > held_out_row.base_score > shuffled_row.score


@pytest.mark.parametrize("limit", [-1, 0])
def test_empty_tables(spark, limit):
    model = train_ngram_model(make_documents_df(spark, []))
    assert score_texts(make_documents_df(spark, []), model, limit).collect() == []
    scores = score_texts(make_documents_df(spark, [(1, "a b")]), model, limit)
    assert_same_rows(scores, [(1, 3, 0, 0.0, 0.0)])
