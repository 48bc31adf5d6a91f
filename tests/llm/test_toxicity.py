"""Test that both language models are normalized and their ratio classifies unseen toxic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from glossmill.llm.batches import hash_pairs
from glossmill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_words,
)

# Synthetic insults. The last is a bigram whose words are non-toxic on their own.
TOXIC_TERMS = ("Grubnik!", "grubniks", "snorf,", "ÜBLING", "buzz off")


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(14), []
    for doc_id in range(1500):
        parts = generate_words(rng, rng.randrange(30, 90))
        parts += [rng.choice(TOXIC_TERMS)] * 2 if doc_id % 6 == 0 else []
        parts += [] if "buzz off" in parts else ["buzz around", "day off"] * 2
        rows.append((doc_id, " ".join(rng.sample(parts, len(parts)))))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(1200)]
    edge_case_labels = [(0, 0), (6, 1), (1, None), (None, 1), (99_999, 1)]
    docs_df = make_documents_df(spark, corpus)
    return train_toxicity_model(
        docs_df, make_labels_df(spark, labels + edge_case_labels), max_examples=600
    )


def test_classifies_held_out_documents(spark, corpus, model):
    scores = score_toxicity(make_documents_df(spark, corpus[1200:]), model).collect()
    assert sum((row.score >= 0.5) != (row.doc_id % 6 == 0) for row in scores) <= 3


def test_probabilities_sum_to_one_for_every_context(model):
    words, word_log_probs = model.words
    bigrams = dict(zip(model.bigrams[0].tolist(), model.bigrams[1]))
    assert bigrams and np.exp([*word_log_probs, model.unknown_word]).sum(
        axis=0
    ) == pytest.approx(1)
    for context, backoff in zip(*model.backoffs):
        keys = hash_pairs(np.full(len(words), context), words).tolist()
        log_probs = [
            bigrams.get(key, backoff + word_log_prob)
            for key, word_log_prob in zip(keys, word_log_probs)
        ]
        assert np.exp([*log_probs, backoff + model.unknown_word]).sum(
            axis=0
        ) == pytest.approx(1)


def test_large_model_retains_all_words_and_significant_bigrams(spark):
    # Synthetic corpus: each class has its own 330-word vocabulary and all bigrams over it.
    rng, rows = random.Random(15), []
    vocabularies = [[f"{letter}{i}" for i in range(330)] for letter in "xy"]
    for doc_id in range(300):
        rare_words = [f"{700 * doc_id + i:05x}" for i in range(700)]
        rows.append(
            (
                doc_id,
                " ".join(rng.choices(vocabularies[doc_id % 2], k=18_000) + rare_words),
            )
        )
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows])
    model = train_toxicity_model(make_documents_df(spark, rows), labels_df)
    assert len(model.words[0]) == 2 * 330 + 300 * 700 + 1
    assert len(model.bigrams[0]) > 210_000
    assert np.exp([*model.words[1], model.unknown_word]).sum(axis=0) == pytest.approx(1)


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = make_edge_case_rows(0)
    scores = (
        score_toxicity(make_documents_df(spark, rows), model).select("score").collect()
    )
    assert len(scores) == len(rows) and all(0 <= score < 0.5 for (score,) in scores)
    rekeyed_df = make_documents_df(
        spark, [(6, text, "other") for _, text in reversed(rows)]
    )
    assert_same_rows(score_toxicity(rekeyed_df, model).select("score"), scores)


@pytest.mark.parametrize(
    "known, share", [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1)], 2 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, known, share):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, None), (3, "c")])
    model = train_toxicity_model(docs_df, make_labels_df(spark, known))
    assert_same_rows(score_toxicity(docs_df, model).select("score"), [(share,)] * 3)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
