"""Tests that results are unchanged when shuffle output is partially lost and recomputed."""

import random

import pytest

from glossmill.llm import mixing, ngram_model, recipe, simhash, substrings
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_words


def score_with_shuffle_join(docs):
    model = ngram_model.train_ngram_model(docs, text_bytes_per_shard=5000)
    return ngram_model.score_texts(docs, model, max_broadcast_bytes=0)


def mix_documents(docs):
    return mixing.apply_mix(docs, recipe.build_mix_plan(docs))


def simulate_executor_loss(spark) -> int:
    """Drop all cached blocks and each shuffle's first map output; return the number of shuffles."""
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_ids = map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
    written_shuffle_ids = [
        shuffle_id
        for shuffle_id in shuffle_ids
        if tracker.getNumAvailableOutputs(shuffle_id)
    ]
    for shuffle_id in written_shuffle_ids:
        # Spark's ContextCleaner may remove shuffles from earlier tests at any time.
        if (status := tracker.shuffleStatuses().get(shuffle_id)).isDefined():
            status.get().removeMapOutput(0, shuffle_server_id)
    tracker.incrementEpoch()
    return len(written_shuffle_ids)


@pytest.mark.parametrize(
    "operator",
    [
        substrings.remove_repeats,
        simhash.drop_near_duplicates,
        score_with_shuffle_join,
        mix_documents,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, set_conf, operator):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(21)
    passages = [" ".join(generate_words(rng, 60)) for _ in range(8)]
    rows = [
        (i, " ".join(rng.sample(passages, 2)), rng.choice("aab")) for i in range(60)
    ]
    result = operator(make_documents_df(spark, rows))
    expected = result.collect()
    assert expected and simulate_executor_loss(spark)
    assert_same_rows(result, expected)
