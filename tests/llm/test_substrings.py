"""Tests that substring deduplication matches a brute-force sliding-window reference."""

import random

import pytest

from glossmill.llm.substrings import difference_cover, find_repeats, remove_repeats
from tests.helpers import assert_same_rows, get_final_plan
from tests.llm.brute_force import reference_substring_removal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    split_words,
)


def collect_removal_results(repeats_df) -> list[tuple]:
    return [
        (
            row.doc_id,
            n_words,
            [i for span in spans for i in range(*span)],
            split_words(kept_text),
        )
        for row, n_words, spans, kept_text in repeats_df.collect()
    ]


def test_difference_cover_generates_all_residues():
    for period in range(1, 80):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_only_repeats_of_at_least_fifty_words_at_any_offset(spark):
    rng, texts = random.Random(9), []
    for length in (49, 50, 51, 130):
        passage = generate_words(rng, length)
        for offset in range(40):
            prefix = [f"<{len(texts)}"] * offset
            suffix = [f">{len(texts)}"] * (offset % 3)
            texts.append(" ".join(prefix + passage + suffix))
    rng.shuffle(texts)
    rows = [*enumerate(texts, -20), (None, texts[0]), *make_edge_case_rows(1000)]
    longest_text = max((text or "" for _, text in rows), key=len)
    rows += [(2000, rows[-2][1]), (2000, texts[1]), (2001, longest_text)]
    assert_same_rows(
        collect_removal_results(find_repeats(make_documents_df(spark, rows))),
        reference_substring_removal(rows, 50),
    )


@pytest.mark.parametrize("window, period", [(12, 7), (11, 11), (12, 1)])
def test_overlapping_matches_with_many_documents(spark, window, period):
    rng = random.Random(10)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(80)]
    repeats_df = find_repeats(
        make_documents_df(spark, rows), window, period, bytes_per_bucket=500
    )
    assert_same_rows(
        collect_removal_results(repeats_df), reference_substring_removal(rows, window)
    )


def test_passage_in_every_document_is_deduplicated_across_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(19)
    passage = generate_words(rng, 60)
    rows = [
        (i, " ".join(generate_words(rng, i % 35) + passage))
        for i in rng.sample(range(500), 60)
    ]
    repeats_df = find_repeats(make_documents_df(spark, rows), bytes_per_bucket=100)
    assert_same_rows(
        collect_removal_results(repeats_df), reference_substring_removal(rows, 50)
    )


def test_preserves_whitespace_and_shuffles_text_once(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = ["a b c", " Head:\n\na  b\nc\ttail\n", "x\na b c\n", "a b c", None]
    docs = make_documents_df(spark, enumerate(texts)).checkpoint()
    deduplicated_df = remove_repeats(docs, window=3, period=2)
    assert (
        deduplicated_df.columns == docs.columns
        and "ReusedExchange" in get_final_plan(deduplicated_df)
    )
    expected = ["a b c", " Head:\n\ntail\n", "x", "", None]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), enumerate(expected))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
