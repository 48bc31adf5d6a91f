"""Tests for the predefined corpus queries, run against the sample tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from glossmill.llm import queries, queries_sql, recipe
from glossmill.llm.tokens import pack_ids, tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.brute_force import (
    reference_text_stats,
    reference_fingerprint,
    reference_ngram_scores,
    exact_nearest_neighbours,
)
from tests.llm.corpora import split_words


@pytest.fixture(scope="module")
def folder(sample_data):
    return f"{sample_data}/sf0.001"


def read_column_by_id(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(recipe.TOKENIZER_FILE))
    return {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}


def test_source_mix(spark, folder, texts):
    sources = read_column_by_id(folder, "documents", "source")
    rows = queries.source_mix(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(i, len(split_words(texts[i]))) for i in texts]
    )
    for source in set(sources.values()):
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < max(
            row.size for row in source_rows
        )


def test_toxicity_scores(spark, sample_data):
    toxic_labels = read_column_by_id(f"{sample_data}/sf0.01", "labels", "toxic")
    rows = queries.toxicity_scores(spark, f"{sample_data}/sf0.01").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (toxic_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )


def test_language_model_scores(spark, folder, texts):
    train_texts = {
        i: text for i, text in texts.items() if zlib.crc32(b"%d" % i) % 7 != 2
    }
    total_tokens = sum(len(split_words(text)) + 1 for text in train_texts.values())
    expected = [
        (i, i not in train_texts, n_tokens, n_known, total_tokens, base_score)
        for i, n_tokens, n_known, base_score, _ in reference_ngram_scores(
            train_texts.items(), texts.items(), 1
        )
    ]
    assert_same_rows(
        queries.language_model_scores(spark, folder).drop("score"), expected
    )


def test_token_counts(spark, folder, texts, token_ids):
    counts = {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    expected = [
        (i, len(texts[i].encode()), count, count > 2048) for i, count in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, folder), expected)


def test_simhash_components(spark, folder, texts):
    rows = {
        row.doc_id: row for row in queries.simhash_components(spark, folder).collect()
    }
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    for doc_id, text in texts.items():
        assert rows[doc_id].fingerprint == f"{reference_fingerprint(text) % 2**64:016x}"
        assert (
            rows[doc_id].component_id
            == rows[min_id_by_text[text]].component_id
            <= min_id_by_text[text]
        )


def test_quality_metrics(spark, folder, texts):
    metrics_df = queries.quality_metrics(spark, folder)
    quality_labels = read_column_by_id(folder, "labels", "quality")
    expected = [(doc_id, *reference_text_stats(text)) for doc_id, text in texts.items()]
    assert_same_rows(metrics_df.drop("kept", "score"), expected)
    for row in metrics_df.filter("NOT base_failed").collect():
        assert row.kept == quality_labels.get(row.doc_id, row.kept)


def test_nearest_neighbours(spark, folder):
    vectors = read_column_by_id(folder, "embeddings", "embedding")
    matrix = np.array([vectors[i] for i in range(len(vectors))])
    ground_truth, actual = (
        {(query_id, vec_id): score for query_id, _, vec_id, score in rows}
        for rows in (
            exact_nearest_neighbours(matrix, range(0, len(matrix), 50), 5),
            queries.nearest_neighbours(spark, folder).collect(),
        )
    )
    hits = actual.keys() & ground_truth.keys()
    assert len(actual) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert all(
        actual[pair] == pytest.approx(ground_truth[pair], abs=1e-14) for pair in hits
    )


def test_repeated_passages(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(queries_sql.REPEATED_PASSAGES).fetchall()
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_packed_segments(spark, folder, token_ids):
    segments = queries.packed_segments(spark, folder).collect()
    doc_lengths = Counter()
    for segment in segments:
        ids = [*token_ids[segment.doc_id], 1][
            segment.start : segment.start + segment.length
        ]
        assert (
            segment.ids_crc32 == zlib.crc32(pack_ids(ids))
            and segment.offset + segment.length <= 2048
        )
        doc_lengths[segment.doc_id] += segment.length
    assert doc_lengths == {doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()}
    assert doc_lengths.total() > 0.97 * 2048 * len(
        {segment.sequence_id for segment in segments}
    )
