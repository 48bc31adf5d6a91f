"""Single-pass approximate aggregations whose shuffle stays small regardless of row count."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, trunc

from glossmill.operators.joins import join_lookup
from glossmill.operators.lexicon import TOKEN_KEY, tokenize_documents
from glossmill.operators.translations import COMPLETE_PAIR_CONDITION
from glossmill.schemas import FEATURE_COLUMNS, TOKEN_COUNTS
from glossmill.scratch import checkpoint

PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_vocabulary_size(entries: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct words, distinct pairs and cumulative distinct words per language and month.

    Uses HyperLogLog sketches with ``2 ** precision`` registers (about 0.8% error by default).
    The cumulative count merges the monthly sketches instead of rescanning the rows.
    """
    monthly_sketches = (
        entries.filter(COMPLETE_PAIR_CONDITION)
        .groupBy("language", trunc("created_date", "month").alias("month_start"))
        .agg(
            expr("count(*) AS entry_count"),
            expr(f"hll_sketch_agg(xxhash64(word), {precision}) AS words"),
            expr(f"hll_sketch_agg(xxhash64(word, translation), {precision}) AS pairs"),
        )
    )
    cumulative_sketch = (
        "hll_union_agg(words) OVER (PARTITION BY language ORDER BY month_start)"
    )
    return monthly_sketches.selectExpr(
        "language",
        "month_start",
        "entry_count",
        "hll_sketch_estimate(words) AS distinct_words",
        "hll_sketch_estimate(pairs) AS distinct_pairs",
        f"hll_sketch_estimate({cumulative_sketch}) AS words_so_far",
    )


def approx_feature_quantiles(
    words: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of each feature per language and difficulty level.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    fractions = ", ".join(f"{pct / 100}D" for pct in percentiles)
    summary_exprs = ", ".join(
        f"struct('{feature}' AS feature, count({feature}) AS value_count,"
        f" percentile_approx(double({feature}), array({fractions}), {accuracy}) AS estimate)"
        for feature in FEATURE_COLUMNS
    )
    return (
        words.filter("difficulty IS NOT NULL")
        .groupBy("language", "difficulty")
        .agg(expr(f"array({summary_exprs}) AS summaries"))
        .selectExpr("language", "difficulty", "inline(summaries)")
        .filter("value_count > 0")
        .withColumn("pct", lit(list(percentiles)))
        .selectExpr("* EXCEPT (pct, estimate)", "inline(arrays_zip(pct, estimate))")
        .select("language", "difficulty", "feature", "pct", "value_count", "estimate")
    )


def approx_frequent_tokens(
    documents: DataFrame, min_frequency: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find every token with at least ``min_frequency`` in its language, without a full lexicon.

    Each Arrow batch emits only the tokens whose in-batch frequency exceeds ``max_error``, so at
    most ``1 / max_error`` per language. Frequencies are therefore underestimated by at most
    ``max_error`` and never overestimated. Tokens up to ``max_error`` below the threshold may
    appear as false positives.
    """

    def count_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                tokens = (
                    batch["tokens"]
                    .filter(pc.equal(batch["language"], language))
                    .flatten()
                )
                counts = tokens.value_counts()
                frequent = counts.filter(
                    pc.greater(counts.field(1), max_error * len(tokens))
                )
                # A sentinel row with a null token holds the total token count.
                token_array = pa.array(
                    [None, *frequent.field(0).to_pylist()], pa.string()
                )
                count_array = pa.array(
                    [len(tokens), *frequent.field(1).to_pylist()], pa.int64()
                )
                columns = [
                    pa.repeat(language, len(token_array)),
                    token_array,
                    count_array,
                ]
                yield pa.record_batch(columns, names=TOKEN_COUNTS.names)

    counts = checkpoint(
        tokenize_documents(documents)
        .mapInArrow(count_frequent_tokens, TOKEN_COUNTS)
        .groupBy(*TOKEN_KEY)
        .agg(expr("sum(token_count) AS token_count"))
    )
    totals = counts.filter("token IS NULL").selectExpr(
        "language", "token_count AS total_tokens"
    )
    return (
        join_lookup(counts.filter("token IS NOT NULL"), totals, ["language"])
        .selectExpr(
            *TOKEN_KEY, "token_count / total_tokens AS frequency", "total_tokens"
        )
        .filter(f"frequency >= {min_frequency - max_error}D")
    )
