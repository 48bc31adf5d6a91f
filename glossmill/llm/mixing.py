"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its shuffled documents, repeated ``max_epochs`` times. A draw's virtual
finish time is its source's cumulative word count divided by the source's weight. The mix consists
of all draws ordered by finish time and truncated at the budget. Every prefix therefore has the
target proportions, and an exhausted source's share is redistributed to the others by weight.

Nulls in ``source`` and ``doc_id`` are treated as ordinary values. Rows with the same id, source and
text are drawn together. Documents with no words and sources without a positive weight are never
drawn. Ties are broken by source and id, so the result is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from glossmill.llm.columns import text_or_empty, words
from glossmill.llm.frames import with_running_total
from glossmill.operators.joins import join_lookup
from glossmill.scratch import checkpoint, materialize_table


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling ``weights`` over sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_total(sources, [asc_nulls_last("source")], lit(1), "rank")
    weight = lit([float(weight) for weight in weights])[
        (col("rank") - 1) % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how often each row is drawn, and at which offsets in the mix.

    The budget is ``budget_share`` times the total word count. ``weights`` has the columns source
    and weight. Returns one row per row of ``docs``: doc_id, source, text_hash, size (word count),
    source_size, target (the source's fair share of words), taken (size times the number of draws)
    and mix_offsets (each draw's word offset in the mix). The mix never exceeds the budget, and
    each source deviates from its target by less than one document.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError("max_epochs must be at least 1, and budget_share at least 0")
    # Struct equality is null-safe for fields, so joins on these keys do not drop rows with nulls.
    entries = checkpoint(
        docs.groupBy(
            struct("source").alias("queue"), _entry_key(xxhash64("text")).alias("entry")
        ).agg(
            F.sum(size(words(text_or_empty()))).alias("words"), count("*").alias("rows")
        )
    )
    budget = budget_share * (entries.agg(F.sum("words")).first()[0] or 0)
    queues = materialize_table(
        _compute_fair_shares(entries, weights, budget, max_epochs)
    )
    order = ["finish_time", "queue", "entry"]
    draws = checkpoint(_get_eligible_draws(entries, queues, max_epochs, seed))
    offsets = (
        with_running_total(draws, order, col("words"), "mixed")
        .filter(col("mixed") <= budget)
        .groupBy("queue", "entry")
        .agg(sort_array(collect_list(col("mixed") - col("words"))).alias("offsets"))
    )
    words_per_row = expr("words DIV rows")
    mix_offsets = coalesce("offsets", array().cast("array<long>"))
    return (
        join_lookup(
            entries.join(offsets, ["queue", "entry"], "left"), queues, ["queue"]
        )
        .withColumn("repeat", explode(sequence(lit(1), "rows")))
        .select(
            "entry.doc_id",
            "queue.source",
            "entry.text_hash",
            words_per_row.alias("size"),
            "source_size",
            "target",
            (words_per_row * size(mix_offsets)).alias("taken"),
            mix_offsets.alias("mix_offsets"),
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per draw in ``plan``, the output of ``plan_mix``."""
    draw_counts = (
        plan.filter("taken > 0")
        .groupBy(struct("source", _entry_key(col("text_hash"))).alias("key"))
        .agg(F.max(size("mix_offsets")).alias("draws"))
    )
    join_key = struct("source", _entry_key(xxhash64("text")))
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    repeats = explode(sequence(lit(1), "draws"))
    return (
        join_lookup(keyed_docs, draw_counts, ["key"])
        .select("row", repeats)
        .select("row.*")
    )


def _entry_key(text_hash: Column) -> Column:
    return struct("doc_id", text_hash.alias("text_hash"))


def _compute_fair_shares(
    entries: DataFrame, weights: DataFrame, budget: float, epochs: int
) -> DataFrame:
    """Return each queue's size, weight, target and the total word count of all preceding queues.

    At virtual time t a source has served min(epochs * size, t * weight) words. Newton's method
    finds the time at which the budget is spent: each iteration redistributes the share that
    exhausted sources cannot serve. Weights are summed as decimals to make sums order-independent.
    """
    queue_weights = weights.groupBy(struct("source").alias("queue")).agg(
        F.max("weight").alias("weight")
    )
    sizes = (
        entries.groupBy("queue")
        .agg(F.sum("words").alias("source_size"))
        .join(queue_weights, "queue", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    queues = checkpoint(
        with_running_total(sizes, ["queue"], col("source_size"), "through")
    )
    available_words = col("source_size") * epochs
    weight = col("weight")
    virtual_time = 0.0
    while True:
        is_exhausted = available_words <= weight * virtual_time
        exhausted_words, active_weight = queues.agg(
            F.sum(when(is_exhausted, available_words)),
            F.sum(when(~is_exhausted, weight.cast("decimal(38, 18)"))),
        ).first()
        next_time = (
            (budget - (exhausted_words or 0)) / float(active_weight)
            if active_weight
            else virtual_time
        )
        if next_time <= virtual_time:
            break
        virtual_time = next_time
    return queues.select(
        "queue",
        "source_size",
        "weight",
        least(available_words.cast("double"), weight * virtual_time).alias("target"),
        (col("through") - col("source_size")).alias("words_before"),
    )


def _get_eligible_draws(
    entries: DataFrame, queues: DataFrame, epochs: int, seed: int
) -> DataFrame:
    """Return the draws that start before their source's target, with their virtual finish times.

    Later draws could only use budget left over by other sources, and would exceed their own share.
    """
    order = ["queue", xxhash64("entry", lit(seed)), "entry"]
    shuffled = with_running_total(
        entries.filter("words > 0"), order, col("words"), "through"
    )
    words_served = (
        col("epoch") * col("source_size") + col("through") - col("words_before")
    )
    return (
        join_lookup(shuffled, queues, ["queue"])
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .filter(words_served - col("words") < col("target"))
        .select(
            "queue",
            "entry",
            "words",
            (words_served / col("weight")).alias("finish_time"),
        )
    )
