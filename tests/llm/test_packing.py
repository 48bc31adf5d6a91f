"""Tests that cutting-stock patterns meet demand with little waste and sequence packing is lossless."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from glossmill.llm import frames
from glossmill.llm.cutting_stock import plan_patterns, solve_relaxation
from glossmill.llm.packing import build_sequences, cut_documents, assign_segments
from glossmill.llm.tokens import tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_words

CAPACITY, END, PAD = 300, 1, 7
TOKENIZER_FILE = "word_bpe_49k.json"


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**10), max_size=20
    )
)
def test_patterns_fit_capacity_and_meet_demand_exactly(demand):
    slot_counts = Counter()
    for pattern, count in plan_patterns(demand, 64).items():
        assert 0 < sum(pattern) <= 64 and count > 0
        for length in pattern:
            slot_counts[length] += count
    assert slot_counts == demand


def test_lp_relaxation_matches_known_optimum():
    # The worked example in Chvátal, "Linear Programming", chapter 13.
    lengths = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    assert solve_relaxation(lengths, demand, 100, 0, 100)[1].sum() == pytest.approx(
        452.25
    )


def test_utilization_is_high_where_greedy_packing_is_inefficient():
    demand = Counter(random.Random(4).choices(range(450, 900, 4), k=50_000))
    total_capacity = 2048 * sum(plan_patterns(demand, 2048).values())
    assert (
        sum(length * count for length, count in demand.items()) > 0.995 * total_capacity
    )


def pack(spark, rows):
    segments = cut_documents(
        make_documents_df(spark, rows), tokenizer_path(TOKENIZER_FILE), CAPACITY, END
    )
    conflicting_cols = dict.fromkeys(
        ("piece_id", "width", "rank", "offset"), lit("extra")
    )
    return assign_segments(segments.withColumns(conflicting_cols), CAPACITY)


def test_documents_round_trip_through_packed_sequences(spark, monkeypatch, set_conf):
    rng = random.Random(5)
    rows = [
        (i, " ".join(generate_words(rng, rng.randrange(250)))) for i in range(400)
    ] + make_edge_case_rows(1000)
    segments = pack(spark, rows)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(segments, CAPACITY, PAD).collect()
    }
    sequence_lengths, actual = defaultdict(int), []
    for segment in segments.orderBy("offset").collect():
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
        ids = np.frombuffer(sequences[segment.sequence_id].token_ids, "<u4")[
            segment.offset :
        ].tolist()
        actual.append(
            (segment.doc_id, segment.start, segment.doc_tokens, ids[: segment.length])
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    tokenized_docs = [
        (doc_id, tokenizer.encode(text or "").ids + [END]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + CAPACITY])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), CAPACITY)
    ]
    assert_same_rows(actual, expected)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(sequence_lengths.values()) <= CAPACITY
    )
    assert sum(sequence_lengths.values()) > 0.98 * CAPACITY * len(sequences)

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(pack(spark, reversed(rows)), segments)


@pytest.mark.parametrize("n_words, n_ids", [(3, 4), (4, CAPACITY)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, n_ids):
    (sequence,) = build_sequences(
        pack(spark, [(1, "a " * n_words)]), CAPACITY, PAD
    ).collect()
    ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
    assert ids[n_words:] == [END] + [PAD] * (n_ids - n_words - 1)


def test_empty_input_returns_no_sequences(spark):
    assert build_sequences(pack(spark, []), CAPACITY, PAD).collect() == []
