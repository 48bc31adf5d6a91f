"""Operational reports for monitoring the work queue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnull,
    lit,
    when,
)

from glossmill.operators.joins import flag_matches, join_lookup
from glossmill.operators.languages import join_language_config
from glossmill.operators.work_queue import is_waiting_for
from glossmill.schemas import LIST_KEY
from glossmill.statuses import ENRICHING, FINISHED, KNOWN_STATUSES, SCORING


def summarize_queue_progress(queue: DataFrame, config: DataFrame) -> DataFrame:
    """Count items and lists per language and status, with each status's share of its language."""
    counts = queue.groupBy("language", "status").agg(
        count("*").alias("item_count"),
        count_distinct("scrap_url").alias("list_count"),
        F.min("created_date").alias("oldest_date"),
    )
    return join_language_config(counts, config).selectExpr(
        "language",
        "status",
        "base_name_col",
        "trans_name_col",
        "item_count",
        "list_count",
        "item_count / sum(item_count) OVER (PARTITION BY language) AS item_share",
        "oldest_date",
    )


def find_stuck_work_items(
    queue: DataFrame, words: DataFrame, run_date: date
) -> DataFrame:
    """Return the items that same-day runs will never finish, or whose words were never stored."""
    is_in_progress = is_waiting_for(ENRICHING) | is_waiting_for(SCORING)
    age_days = datediff(lit(run_date), "created_date")
    reason = (
        when(is_in_progress & (age_days > 0), "stale")
        .when(is_in_progress & isnull("created_date"), "undated")
        .when(expr(f"status = '{FINISHED}' AND NOT has_words"), "words_missing")
        .when(~col("status").isin(*KNOWN_STATUSES), "unknown_status")
    )
    return (
        flag_matches(queue, words, LIST_KEY, "has_words")
        .select(
            "item_id",
            *LIST_KEY,
            "status",
            reason.alias("reason"),
            age_days.alias("age_days"),
        )
        .filter("reason IS NOT NULL")
    )


def find_file_name_collisions(queue: DataFrame) -> DataFrame:
    """Return the lists that share a file name. File names omit the language and the full URL."""
    list_files = (
        queue.filter("file_name IS NOT NULL").select("file_name", *LIST_KEY).distinct()
    )
    counts = list_files.groupBy("file_name").agg(
        count("*").alias("list_count"),
        count_distinct("language").alias("language_count"),
    )
    return join_lookup(list_files, counts.filter("list_count > 1"), ["file_name"])
