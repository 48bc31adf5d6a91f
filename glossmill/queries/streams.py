"""Streaming jobs that each run until all files of their input table are processed."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.operators.joins import join_lookup
from glossmill.operators.rows import find_rows
from glossmill.queries.presets import SITE, create_workspace
from glossmill.schemas import TEXT_COLUMNS, FEATURE_COLUMNS, LIST_KEY
from glossmill.sources.tables import get_table_path
from glossmill.statuses import FINISHED
from glossmill.streaming import corpus, entries, fetches
from glossmill.streaming.runner import FileStreamSource


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled words from the latest successful fetch of every pending list."""
    source = FileStreamSource(get_table_path(data_dir, "page_fetches"))
    return fetches.incremental_ingest(create_workspace(spark, data_dir), source, SITE)


def stream_discover_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lists linked from index pages that are not yet in the queue."""
    source = FileStreamSource(get_table_path(data_dir, "page_fetches"))
    return fetches.discover_lists(create_workspace(spark, data_dir), source).drop(
        "first_fetched_at"
    )


def stream_publish_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ingested pages and return the word store with finished item counts per list."""
    workspace = create_workspace(spark, data_dir)
    source = FileStreamSource(get_table_path(data_dir, "page_fetches"))
    store = fetches.ingest_and_publish(workspace, source, SITE)
    finished_counts = (
        find_rows(workspace.queue.read(), {"status": FINISHED})
        .groupBy(*LIST_KEY)
        .count()
    )
    return join_lookup(store, finished_counts, LIST_KEY, "left").selectExpr(
        "if(fetch_id IS NULL, 'kept', 'new') AS origin",
        *LIST_KEY,
        "fetch_id",
        "row_pos",
        *TEXT_COLUMNS,
        *FEATURE_COLUMNS,
        "difficulty",
        "coalesce(count, 0) AS finished_items",
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and no-response fetches per day."""
    source = FileStreamSource(get_table_path(data_dir, "page_fetches"))
    return fetches.update_fetch_health(create_workspace(spark, data_dir), source)


def stream_enrich_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the complete raw entries and add their features."""
    source = FileStreamSource(get_table_path(data_dir, "raw_entries"))
    return entries.enrich_entries(create_workspace(spark, data_dir), source)


def stream_score_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts and feature means per language, day and difficulty level."""
    source = FileStreamSource(get_table_path(data_dir, "enriched_entries"))
    return entries.score_entries(create_workspace(spark, data_dir), source)


def stream_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lexicon from all documents ingested so far."""
    source = FileStreamSource(get_table_path(data_dir, "documents"))
    return corpus.update_lexicon(create_workspace(spark, data_dir), source)
