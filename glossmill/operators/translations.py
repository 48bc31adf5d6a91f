"""Analysis of word-translation pairs across all lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count_distinct, expr, posexplode

from glossmill.functions.spelling import similarity_score
from glossmill.operators.ranking import top_n_per_group
from glossmill.schemas import LIST_KEY

COMPLETE_PAIR_CONDITION = "word != '' AND translation != ''"


def closest_cognates(entries: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most similarly spelled pairs per language, excluding identical spellings."""
    pairs = (
        entries.filter(f"{COMPLETE_PAIR_CONDITION} AND word != translation")
        .groupBy("language", "word", "translation")
        .agg(count_distinct("scrap_url").alias("list_count"))
        .withColumn("similarity_score", similarity_score("word", "translation"))
    )
    order_by = ["similarity_score", "word", "translation"]
    return top_n_per_group(pairs, ["language"], order_by, n, "rank_no").select(
        "language", "rank_no", "word", "translation", "similarity_score", "list_count"
    )


def find_translation_variants(entries: DataFrame) -> DataFrame:
    """Return words with multiple translations, along with the one found in the most lists."""
    word_key = ["language", "word"]
    # Grouping by list and word shuffles each URL once per word and keeps the collected sets small.
    # It also avoids skew: both common words and long lists are spread across all tasks.
    list_translations = (
        entries.filter(COMPLETE_PAIR_CONDITION)
        .groupBy(*LIST_KEY, "word")
        .agg(collect_set("translation").alias("translations"))
        .select(
            *word_key,
            "scrap_url",
            posexplode("translations").alias("place", "translation"),
        )
    )
    # A list counts toward each of its translations, but only once (at position 0) toward the word.
    list_counts = list_translations.groupBy(*word_key, "translation").agg(
        expr("count(scrap_url) AS lists"),
        expr("count(scrap_url) FILTER (WHERE place = 0) AS word_lists"),
    )
    top_translation_expr = "min(struct(-lists AS rank, translation))"
    return (
        list_counts.groupBy(*word_key)
        .agg(
            expr("count(translation) AS translation_count"),
            expr("sum(word_lists) AS list_count"),
            expr(f"({top_translation_expr}).translation AS top_translation"),
            expr(f"-({top_translation_expr}).rank AS top_support"),
        )
        .filter("translation_count > 1")
    )
