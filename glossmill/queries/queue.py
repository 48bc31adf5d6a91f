"""Queries that select, validate, update and audit work items."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.functions import urls
from glossmill.operators import queue_reports, rows, work_queue
from glossmill.plans import discovery, requeue
from glossmill.queries.presets import ITEM_COLUMNS, RUN_DATE, SITE, create_workspace
from glossmill.scratch import checkpoint
from glossmill.sources.manifests import read_url_manifest
from glossmill.sources.tables import read_table
from glossmill.statuses import FINISHED, SCRAPING


def next_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 items that each stage would process on the run date."""
    return work_queue.select_next_work_items(
        read_table(spark, data_dir, "work_queue"), RUN_DATE, 100
    )


def reject_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending items that would fail their stage and write the ``rejected_items`` report."""
    workspace = create_workspace(spark, data_dir)
    rejected = work_queue.find_rejected_items(
        workspace.queue.read(),
        workspace.config.read(),
        workspace.input("page_fetches"),
        workspace.input("raw_entries"),
        workspace.input("enriched_entries"),
        SITE.allowed_host,
    )
    return workspace.report("rejected_items", rejected)


def enqueue_manifest_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the manifest URLs that are not already queued and return the queue."""
    workspace = create_workspace(spark, data_dir)
    links = read_url_manifest(workspace.input("url_manifests"))
    return discovery.enqueue_links(workspace, links).select(*ITEM_COLUMNS, "is_new")


def replace_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the German items with the German manifests' links and return the stored queue."""
    workspace = create_workspace(spark, data_dir)
    workspace.queue.write(workspace.queue.read())
    links = read_url_manifest(
        rows.find_rows(workspace.input("url_manifests"), {"language": "de"})
    )
    queue = discovery.replace_languages(
        workspace, checkpoint(links), ["manifest_id", "link_pos"]
    )
    return queue.select(*ITEM_COLUMNS)


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the monthly maintenance updates and return the queue.

    Reset finished German lists, retry the oldest item that failed scraping, and mark any items
    of the retired language ``xx`` as finished.
    """
    queue_table = create_workspace(spark, data_dir).queue
    retry_values = {"status": SCRAPING.waiting}
    reset_values = {
        **retry_values,
        "file_name": None,
        "created_date": None,
        "reset_date": RUN_DATE,
    }
    queue = rows.update_rows(
        queue_table.read(), {"language": "de", "status": FINISHED}, reset_values
    )
    queue = rows.update_rows(
        queue, {"status": SCRAPING.failed}, retry_values, first_by="item_id"
    )
    queue = rows.update_rows(queue, {"language": "xx"}, {"status": FINISHED})
    return queue_table.write(queue).select("item_id", *ITEM_COLUMNS, "reset_date")


def advance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance lists that already have raw rows past the scraping stage and return the queue."""
    workspace = create_workspace(spark, data_dir)
    queue = workspace.queue.read()
    raw_entries = workspace.input("raw_entries")
    merged = checkpoint(
        work_queue.advance_staged_lists(queue, raw_entries, SITE.file_prefix)
    )
    workspace.queue.write(merged.drop("advanced"))
    return merged.select("item_id", *ITEM_COLUMNS, "advanced")


def retry_failed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue failed items whose cause of failure is resolved and return the queue."""
    queue = requeue.retry_failed_items(create_workspace(spark, data_dir), SITE)
    return queue.select("item_id", *ITEM_COLUMNS, "is_retried", "reason")


def requeue_changed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue finished lists whose words changed on the refetched page and return the queue."""
    workspace = create_workspace(spark, data_dir)
    queue = requeue.requeue_changed_lists(workspace, workspace.input("page_revisits"))
    return queue.select(
        "item_id", *ITEM_COLUMNS, "outcome", "added_pairs", "removed_pairs"
    )


def queue_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count work items and distinct lists per language and status."""
    queue = read_table(spark, data_dir, "work_queue")
    return queue_reports.summarize_queue_progress(
        queue, read_table(spark, data_dir, "language_config")
    )


def stranded_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck items: stale, undated, in an unknown status, or finished with no stored words."""
    queue, words = (
        read_table(spark, data_dir, name) for name in ("work_queue", "word_store")
    )
    return queue_reports.find_stuck_work_items(queue, words, RUN_DATE)


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names used by more than one list."""
    return queue_reports.find_file_name_collisions(
        read_table(spark, data_dir, "work_queue")
    )


def validate_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each queued URL points to the allowed host."""
    is_valid = urls.validate_url("scrap_url", SITE.allowed_host).alias("is_valid")
    return read_table(spark, data_dir, "work_queue").select(
        "item_id", "scrap_url", is_valid
    )


def url_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued URL's last path segment and the category derived from it."""
    return read_table(spark, data_dir, "work_queue").select(
        "item_id",
        "scrap_url",
        urls.last_path_segment("scrap_url").alias("last_segment"),
        urls.url_category("scrap_url").alias("category"),
    )
