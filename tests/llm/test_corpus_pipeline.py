"""Tests that each pipeline stage is applied and the final stage packs all remaining documents."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from glossmill.scratch import materialize_table
from tests.helpers import assert_same_rows, get_final_plan
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_words,
    split_words,
)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows, labels) -> str:
        docs = make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = make_df(spark, labels, doc_id=pa.int64(), quality=pa.int32())
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_each_stage_produces_expected_output(spark, write_corpus):
    rng = random.Random(17)
    clean_rows = [
        (i, " ".join(generate_words(rng, 150)), "large" if i % 6 else "small")
        for i in range(120)
    ]
    unique_text = " ".join(generate_words(rng, 200))
    # Synthetic rows: a corrupted text, a duplicate, and a text that repeats another's passage.
    corrupted_row = (200, " ### ".join(generate_words(rng, 900)), "large")
    duplicate_row = (201, clean_rows[0][1].replace(" ", "\n"), "large")
    overlapping_row = (
        202,
        f"{unique_text} {' '.join(clean_rows[1][1].split()[:60])}",
        "large",
    )
    data_dir = write_corpus(
        [
            *clean_rows,
            corrupted_row,
            duplicate_row,
            overlapping_row,
            *make_edge_case_rows(1000),
        ],
        [(i, 1) for i in (*range(100), 1008)],
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_table(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, deduplicated, trimmed, mixed, packed = (
        result.collect() for result in results
    )

    expected_ids = Counter([*range(120), 202, 1008, 1009, 1009, None])
    assert Counter(row.doc_id for row in filtered) == expected_ids + Counter(
        [201, 1009]
    )
    assert Counter(row.doc_id for row in deduplicated) == expected_ids
    (trimmed_row,) = set(trimmed) - set(deduplicated)
    assert (trimmed_row.text, trimmed_row.n_chars) == (unique_text, len(unique_text))
    assert (
        set(mixed) <= set(trimmed)
        and sum(row.source == "small" for row in mixed) == 3 * 20
    )
    word_budget, sampled_words = (
        sum(len(split_words(row.text)) for row in rows) for rows in (trimmed, mixed)
    )
    assert sampled_words <= word_budget
    first_segment_counts = Counter(row.doc_id for row in packed if row.start == 0)
    assert first_segment_counts == Counter(row.doc_id for row in mixed)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), packed)


@pytest.mark.parametrize(
    "name", ["simhash_near_dedup", "substring_dedup", "mix_sources"]
)
def test_stage_shuffles_text_once(spark, write_corpus, set_conf, name):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = " ".join(generate_words(random.Random(18), 80))
    data_dir = write_corpus([(1, text, "a"), (2, text, "a")], [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = get_final_plan(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
    assert plan.partition("FileScan")[0].count("Exchange") == 1
    assert name != "substring_dedup" or "ReusedExchange" in plan


def test_empty_input_writes_no_sequences(spark, write_corpus, tmp_path):
    corpus_pipeline.main([write_corpus([], []), f"{tmp_path}/sequences"])
    assert (
        spark.read.parquet(f"{tmp_path}/sequences").select("token_ids").collect() == []
    )
