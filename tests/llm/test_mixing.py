"""Tests that source mixing meets its targets in fair-queuing order, regardless of input partitioning."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from glossmill.llm.mixing import apply_mix, plan_mix, assign_round_robin_weights
from tests.helpers import assert_same_rows, get_final_plan
from tests.llm.brute_force import reference_mix_targets
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_words,
    split_words,
)

SOURCE_WEIGHTS = {"B": 1, "a": 2, "tiny": 3, "void": 1, "é": 2, None: 3}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["B"] * 300 + ["a"] * 60 + ["tiny"] * 3 + ["é"] * 90 + [None] * 40
    texts = [" ".join(generate_words(rng, rng.randrange(1, 60))) for _ in sources]
    return [
        *zip(range(len(texts)), texts, sources),
        (900, None, "void"),
        (901, " ", "a"),
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    docs = make_documents_df(spark, rows)
    return plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3)))


def test_each_source_is_within_one_document_of_target(plan, rows):
    source_sizes = Counter()
    sampled_words = Counter()
    plan_rows = plan.collect()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_mix_targets(source_sizes, SOURCE_WEIGHTS, source_sizes.total())
    assert {row.doc_id: row.size for row in plan_rows} == {
        i: len(split_words(t)) for i, t, _ in rows
    }
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in {row.size * n_draws for n_draws in range(4)}
        sampled_words[row.source] += row.taken
    assert sampled_words["tiny"] == 3 * source_sizes["tiny"]
    assert all(
        abs(sampled_words[source] - target) < 60 for source, target in targets.items()
    )
    assert source_sizes.total() - 60 < sampled_words.total() <= source_sizes.total()


def test_draws_are_contiguous_and_ordered_by_virtual_finish_time(plan):
    draws = sorted(
        (offset, row.size, row.source)
        for row in plan.collect()
        for offset in row.mix_offsets
    )
    words_by_source = defaultdict(int)
    expected_offset = 0
    finish_times = []
    for offset, size, source in draws:
        assert offset == expected_offset
        words_by_source[source] += size
        expected_offset += size
        finish_times.append(words_by_source[source] / SOURCE_WEIGHTS[source])
    assert finish_times == sorted(finish_times)


def test_plan_is_deterministic_and_avoids_python_udfs(spark, plan, rows, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = make_documents_df(spark, reversed(rows))
    rerun_plan = plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3)))
    assert_same_rows(rerun_plan, plan)
    assert not any(
        keyword in get_final_plan(rerun_plan)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_edge_case_rows_are_emitted_once_per_draw(spark):
    rows = [(*row, "weighed") for row in make_edge_case_rows(0)] + [
        (50, "has no weight", "other")
    ]
    docs = make_documents_df(spark, rows)
    weights = make_df(
        spark, [("weighed", 0.5)], source=pa.string(), weight=pa.float64()
    )
    plan = plan_mix(docs, weights, budget_share=9, max_epochs=2)
    mixed = apply_mix(docs, plan)
    assert plan.count() == len(rows) and mixed.columns == docs.columns
    sampled_rows = [row for row in rows[:-1] if split_words(row[1])]
    assert_same_rows(mixed.select("doc_id", "text", "source"), 2 * sampled_rows)


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents_df(spark, [])
    assert (
        apply_mix(
            docs, plan_mix(docs, assign_round_robin_weights(docs, (1, 2)))
        ).collect()
        == []
    )
