"""Build a lexicon from a corpus and look up word frequencies in it.

A lexicon has one row per ``language`` and ``token``, with the token's relative frequency in the
corpus as ``frequency``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    sort_array,
    struct,
)

from glossmill.functions.arrays import value_counts
from glossmill.functions.text import tokens
from glossmill.operators.joins import join_lookup
from glossmill.scratch import checkpoint, materialize_table

TOKEN_KEY = ("language", "token")
MAX_BROADCAST_BYTES = 32 * 2**20

# Phrases of up to this many tokens can be looked up with one join per token position.
_MAX_SHORT_PHRASE_TOKENS = 4

# Salt only short tokens: they include the hot keys (e.g. articles) and are few enough to replicate.
_SALT_BUCKETS_EXPR = "if(length(token) <= 3, 16, 1)"


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Return ``language`` and ``tokens`` for documents with a non-null language and text."""
    valid_docs = documents.filter("lang IS NOT NULL AND text IS NOT NULL")
    return valid_docs.select(
        col("lang").alias("language"), tokens("text").alias("tokens")
    )


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return ``token_count`` per language and token, for batch or streaming input."""
    valid_docs = documents.filter("lang IS NOT NULL").withColumnRenamed(
        "lang", "language"
    )
    occurrences = valid_docs.select("language", explode(tokens("text")).alias("token"))
    return occurrences.groupBy(*TOKEN_KEY).agg(count("*").alias("token_count"))


def with_frequency(counts: DataFrame) -> DataFrame:
    """Normalize materialized token counts into a lexicon whose frequencies sum to 1 per language."""
    totals = materialize_table(
        counts.groupBy("language").agg(F.sum("token_count").alias("total"))
    )
    return join_lookup(counts, totals, ["language"]).selectExpr(
        *TOKEN_KEY, "token_count", "token_count / total AS frequency"
    )


def build_lexicon(documents: DataFrame) -> DataFrame:
    """Build a lexicon from the ``lang`` and ``text`` of a corpus, with no minimum token count."""
    return with_frequency(checkpoint(count_tokens(documents)))


def merge_lexicons(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two lexicons, preferring the ``new`` frequency for tokens present in both."""
    old = old.selectExpr(*TOKEN_KEY, "frequency AS old_frequency")
    merged = new.join(old, list(TOKEN_KEY), "full")
    return merged.selectExpr(
        *TOKEN_KEY, "coalesce(frequency, old_frequency) AS frequency"
    )


def with_word_frequency(
    entries: DataFrame, lexicon: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``token_count`` and ``frequency`` for each entry's ``word``.

    A phrase's frequency is ``1 / sum(1 / frequency)`` over its tokens, so it is lower than that of
    its rarest token. It is 0 if any token is unknown or there are none, and null for a null word.

    If the lexicon is small enough to broadcast, only the entries with long phrases are shuffled.
    ``key_cols`` must form a narrow, unique, non-null key.
    """
    if not _can_broadcast(lexicon):
        return _frequency_via_salted_join(entries, lexicon, key_cols)
    is_short = isnull(get(tokens("word"), _MAX_SHORT_PHRASE_TOKENS))
    short_phrases = _frequency_via_broadcast_join(entries.filter(is_short), lexicon)
    return short_phrases.union(
        _frequency_via_salted_join(entries.filter(~is_short), lexicon, key_cols)
    )


def find_missing_tokens(entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count the entries and lists in which each out-of-vocabulary token occurs.

    ``sole_gap_count`` counts the entries that would get a frequency if just that token were added.
    """
    token = explode(array_distinct(tokens("word"))).alias("token")
    occurrences = entries.select("entry_id", "language", "scrap_url", token)
    missing_tokens = join_lookup(
        occurrences, lexicon.select(*TOKEN_KEY), TOKEN_KEY, "left_anti"
    )
    return (
        missing_tokens.selectExpr(
            "*", "count(*) OVER (PARTITION BY entry_id) AS gaps_in_entry"
        )
        .groupBy(*TOKEN_KEY)
        .agg(
            expr("count(*) AS entry_count"),
            expr("count(DISTINCT scrap_url) AS list_count"),
            expr("count_if(gaps_in_entry = 1) AS sole_gap_count"),
        )
    )


def _can_broadcast(lexicon: DataFrame) -> bool:
    """Check that broadcasts are enabled and the lexicon fits, at 64 bytes of overhead per row."""
    if lexicon.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    (size_bytes,) = lexicon.selectExpr(
        "sum(64L + octet_length(language || token))"
    ).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def _frequency_via_broadcast_join(entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add frequencies to short phrases without shuffling them. All joins reuse one broadcast."""
    known_tokens = (
        lexicon.filter("frequency > 0")
        .groupBy(*TOKEN_KEY)
        .agg(expr("count(*) AS matches"), expr("sum(1 / frequency) AS rarity"))
    )
    joined = entries.withColumn("_tokens", sort_array(tokens("word")))
    count_exprs = []
    rarity_exprs = []
    for i in range(_MAX_SHORT_PHRASE_TOKENS):
        token_expr = f"get(_tokens, {i})"
        lookup = broadcast(
            known_tokens.toDF(*(f"_{name}{i}" for name in known_tokens.columns))
        )
        join_condition = expr(f"language = _language{i} AND {token_expr} = _token{i}")
        joined = joined.join(lookup, join_condition, "left")
        count_exprs.append(f"if({token_expr} IS NULL, 0, coalesce(_matches{i}, 1))")
        rarity_exprs.append(f"if({token_expr} IS NULL, 0, _rarity{i})")
    frequency_expr = f"coalesce(try_divide(1, {' + '.join(rarity_exprs)}), 0)"
    return joined.select(
        *entries.columns,
        expr(f"if(word IS NULL, NULL, int({' + '.join(count_exprs)})) AS token_count"),
        expr(f"if(word IS NULL, NULL, {frequency_expr}) AS frequency"),
    )


def _frequency_via_salted_join(
    entries: DataFrame, lexicon: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add frequencies to phrases of any length, using a lexicon of any size.

    The lexicon join shuffles only ``key_cols``, once per distinct token in the entry. Short tokens
    are salted; adaptive query execution handles any remaining skew.
    """
    occurrences = (
        entries.select(
            struct(*key_cols).alias("entry"), "language", tokens("word").alias("tokens")
        )
        .selectExpr(
            "entry", "language", f"inline({value_counts('tokens')}) AS (token, repeats)"
        )
        .selectExpr("*", f"pmod(hash(entry), {_SALT_BUCKETS_EXPR}) AS salt")
    )
    salted_lexicon = lexicon.filter("frequency > 0").selectExpr(
        *TOKEN_KEY,
        "1 / frequency AS rarity",
        f"explode(sequence(0, {_SALT_BUCKETS_EXPR} - 1)) AS salt",
    )
    entry_frequencies = (
        join_lookup(occurrences, salted_lexicon, [*TOKEN_KEY, "salt"], "left")
        .groupBy(*(f"entry.{name}" for name in key_cols))
        .agg(
            expr("int(sum(repeats)) AS token_count"),
            expr(
                "if(every(rarity IS NOT NULL), 1 / sum(repeats * rarity), 0) AS frequency"
            ),
        )
    )
    joined = entries.join(entry_frequencies, list(key_cols), "left")
    return joined.select(
        *entries.columns,
        expr("if(word IS NULL, NULL, coalesce(token_count, 0)) AS token_count"),
        expr("if(word IS NULL, NULL, coalesce(frequency, 0)) AS frequency"),
    )
