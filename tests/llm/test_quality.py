"""Tests that quality metrics match the reference implementation and the filter drops corrupted text."""

import random

from pyspark.sql.functions import col

from glossmill.llm.quality import fit_log_ratios, evaluate_quality, filter_by_quality
from tests.helpers import assert_same_rows, get_final_plan
from tests.llm.brute_force import reference_text_stats
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_words


def test_metrics_match_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "b ", "b\n", " \n", "a\r\n"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(70)))) for i in range(300)
    ]
    rows += [*make_edge_case_rows(1000), (2000, "same " * 50_000)]
    docs = make_documents_df(spark, rows)
    metrics_df = evaluate_quality(docs, fit_log_ratios(docs, docs.limit(0)))
    expected = [(doc_id, *reference_text_stats(text)) for doc_id, text in rows]
    assert_same_rows(metrics_df.drop("score", "kept"), expected)
    assert not metrics_df.filter("score != 0 OR kept = base_failed").count()


def test_filter_keeps_unseen_prose_and_drops_corrupted_text(spark):
    rng = random.Random(3)
    clean_rows = [(i, " ".join(generate_words(rng, 120))) for i in range(200)]
    # Synthetic, deliberately corrupted texts.
    corrupted_rows = [
        (1000 + i, rng.choice([" | ", "!! "]).join(generate_words(rng, 120)))
        for i in range(30)
    ]
    clean_rows += [clean_rows[-1], (None, clean_rows[0][1])]
    docs = make_documents_df(
        spark, [*clean_rows, *corrupted_rows, (2000, "short"), (2001, None)]
    )
    trusted_df = docs.filter(col("doc_id") < 80)
    log_ratios = fit_log_ratios(docs, trusted_df.union(trusted_df), max_trusted=70)
    assert log_ratios == fit_log_ratios(docs.coalesce(1), trusted_df, max_trusted=70)
    filtered_df = filter_by_quality(docs.checkpoint(), log_ratios)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert not any(
        keyword in get_final_plan(filtered_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )


def test_empty_input_returns_no_metrics(spark):
    docs = make_documents_df(spark, [])
    assert evaluate_quality(docs, fit_log_ratios(docs, docs)).collect() == []
