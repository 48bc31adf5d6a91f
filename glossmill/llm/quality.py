"""Quality filtering by a likelihood ratio over hashed n-grams, with DataFrame operations only.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on
the whole raw corpus (as in Xie et al., 2023, "Data Selection for Language Models via Importance
Resampling"). A document's score is the mean of log(trusted / raw) over its n-grams. Text similar
to the trusted documents scores near 0, and text whose n-grams are rare in them scores much lower.

Each row is scored on its text alone, so null and duplicate ids need no special handling. With no
trusted documents all scores are 0, and only the length and repetition checks reject rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from glossmill.functions.arrays import bind_once, constant_array
from glossmill.llm.columns import WORD_PATTERN, text_or_empty, words
from glossmill.llm.frames import deterministic_sample

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_SCORE = -0.4

# Preserve case and tokenize punctuation separately, because both can signal low-quality text.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Log ratios are quantized to integer multiples of this unit, so that their sums are exact.
_NATS_PER_UNIT = 1e-4


def fit_log_ratios(
    docs: DataFrame,
    trusted_df: DataFrame,
    buckets: int = 10_000,
    prior_count: float = 2.0,
    max_trusted: int = 1_000_000,
) -> list[int]:
    """Return log(trusted / raw) for each hash bucket. ``trusted_df`` holds ids from ``docs``.

    The raw multinomial is fitted on all documents and the trusted one on at most ``max_trusted``
    labelled documents. Their ids are broadcast, so a single pass counts both and shuffles only one
    row per bucket and task. ``prior_count`` smooths the ratio of rare buckets towards 1.
    """
    trusted_ids = trusted_df.select("doc_id", lit(True).alias("is_trusted")).distinct()
    sampled_ids = broadcast(
        deterministic_sample(trusted_ids, "doc_id", trusted_ids.count(), max_trusted)
    )
    counts = (
        docs.select("doc_id", "text")
        .join(sampled_ids, "doc_id", "left")
        .select(
            explode(_hash_features(text_or_empty(), buckets)).alias("bucket"),
            "is_trusted",
        )
        .groupBy("bucket")
        .agg(F.count("is_trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0] * buckets
    for row in counts:
        ratio = (row.trusted + prior_count) / (row.raw * trusted_fraction + prior_count)
        log_ratios[row.bucket] = round(math.log(ratio) / _NATS_PER_UNIT)
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's doc_id, quality metrics and ``kept`` flag.

    n_words and word_chars count words and their code points; n_symbols counts markup characters;
    n_dup_lines counts lines that contain a word and duplicate an earlier line; n_repeat_words
    counts words covered by repeated 8-grams. base_failed flags text that is too short or
    repetitive. Any other row is kept if its score is at least ``min_score``.
    """
    return (
        _with_quality_flags(docs, log_ratios, min_score)
        .select("row.doc_id", "*")
        .drop("row")
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` flags as kept, without a shuffle."""
    return (
        _with_quality_flags(docs, log_ratios, min_score).filter("kept").select("row.*")
    )


def _with_quality_flags(
    docs: DataFrame, log_ratios: Sequence[int], min_score: float
) -> DataFrame:
    text = text_or_empty()

    def compute_metrics(text_words: Column) -> Column:
        counts = {
            "n_words": size(text_words),
            "word_chars": F.length(concat_ws("", text_words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_repeated_lines(text),
            "n_repeat_words": _count_repeated_words(text_words),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return struct(*count_cols, _mean_log_ratio(text, log_ratios).alias("score"))

    # The generator blocks predicate pushdown, so each metric is computed once however it is used.
    metrics_df = docs.select(
        struct("*").alias("row"),
        inline_outer(transform(array(words(text)), compute_metrics)),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    is_kept = ~base_failed & (col("score") >= min_score)
    return metrics_df.select(
        "*", base_failed.alias("base_failed"), is_kept.alias("kept")
    )


def _hash_features(text: Column, buckets: int) -> Column:
    """Return the hash bucket of each unigram and bigram in a text."""

    def hash_to_bucket(*tokens: Column) -> Column:
        return pmod(F.hash(*tokens), lit(buckets))

    def hash_ngrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        return concat(
            transform(tokens, lambda token: hash_to_bucket(token)),
            transform(
                next_tokens, lambda next_token, i: hash_to_bucket(tokens[i], next_token)
            ),
        )

    return bind_once(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), hash_ngrams)


def _mean_log_ratio(text: Column, log_ratios: Sequence[int]) -> Column:
    lookup = constant_array(log_ratios)

    def compute_mean(features: Column) -> Column:
        total = aggregate(
            features, lit(0).cast("long"), lambda acc, bucket: acc + lookup[bucket]
        )
        return total * _NATS_PER_UNIT / greatest(size(features), lit(1))

    return bind_once(_hash_features(text, len(log_ratios)), compute_mean)


def _count_repeated_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by windows that occur more than once, compared by 64-bit hash."""
    window_end_words = F.slice(text_words, REPEAT_WINDOW, size(text_words))
    window_hashes = transform(
        window_end_words,
        lambda _, i: xxhash64(F.slice(text_words, i + 1, REPEAT_WINDOW)),
    )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return (prev_window["hash"] == window["hash"]) | (
                next_window["hash"] == window["hash"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        non_overlapping_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(
            non_overlapping_lengths, lit(0), lambda acc, length: acc + length
        )

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        starts = bind_once(sort_array(windows), find_repeated_starts)
        return when(has_repeats, bind_once(starts, count_covered_words)).otherwise(0)

    return bind_once(window_hashes, count_from_hashes)
