"""Removal of the duplicate and orphaned records that reruns leave in the published words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from glossmill.operators.joins import flag_matches
from glossmill.schemas import TEXT_COLUMNS, LIST_KEY


def get_latest_records(words: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the record with the highest ``word_id`` per key, with the group size as ``copy_count``."""
    value_cols = [name for name in words.columns if name not in key_cols]
    latest_exprs = [
        expr(f"max_by(`{name}`, word_id) AS `{name}`") for name in value_cols
    ]
    latest = words.groupBy(*key_cols).agg(*latest_exprs, expr("count(*) AS copy_count"))
    return latest.select(*words.columns, "copy_count")


def compact_words(words: DataFrame) -> DataFrame:
    """Deduplicate by list key and text columns, keeping the latest record; nulls compare equal."""
    return get_latest_records(words, (*LIST_KEY, *TEXT_COLUMNS))


def get_latest_files(
    files: DataFrame, order_by: Sequence[str] = ("created_date",)
) -> DataFrame:
    """Return each list's key with the ``order_by`` columns of its latest file."""
    latest = files.groupBy(*LIST_KEY).agg(F.max(struct(*order_by)).alias("newest"))
    return latest.select(*LIST_KEY, "newest.*")


def drop_orphaned_words(words: DataFrame, queue: DataFrame) -> DataFrame:
    """Drop words whose list has no work item. Legacy records without a URL are kept."""
    flagged = flag_matches(words, queue, LIST_KEY, "is_queued")
    return flagged.filter("is_queued OR scrap_url IS NULL").drop("is_queued")
