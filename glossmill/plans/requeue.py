"""Jobs that requeue failed work items and lists whose source page has changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from glossmill.operators import work_queue
from glossmill.operators.extraction import changes_since_publishing
from glossmill.operators.joins import anti_join, join_lookup, semi_join
from glossmill.operators.scaling import find_trainable_languages
from glossmill.plans.stages import ENRICHED_BACKLOG, RAW_BACKLOG, WorkItemSelection
from glossmill.plans.workspace import Workspace
from glossmill.schemas import LIST_KEY
from glossmill.scratch import materialize_table
from glossmill.settings import SiteConfig
from glossmill.statuses import ENRICHING, FINISHED, SCORING, SCRAPING, Stage


def retry_failed_items(workspace: Workspace, site: SiteConfig) -> DataFrame:
    """Requeue each failed item at the stage where it failed, if it now passes validation there.

    A missing model passes validation if the scoring stage could train it. Returns the queue with
    ``is_retried`` and, for items that still fail, their first validation error as ``reason``.
    Those items are also written to the ``failed_items`` report.
    """
    scrape_selection, enrich_selection, score_selection = (
        WorkItemSelection(
            workspace,
            Stage(waiting=stage.failed, done=stage.waiting, failed=stage.failed),
        )
        for stage in (SCRAPING, ENRICHING, SCORING)
    )
    model_languages = workspace.models.read().select("language")
    items_without_model = score_selection.items.join(
        model_languages, "language", "left_anti"
    )
    trainable_languages = find_trainable_languages(
        semi_join(workspace.training_set(), items_without_model, ["language"])
    )
    validated_score_items = work_queue.check_model(
        score_selection.check_files(ENRICHED_BACKLOG),
        model_languages.union(trainable_languages),
    )
    validated_items = materialize_table(
        scrape_selection.moved_items(scrape_selection.check_pages(site))
        .union(enrich_selection.moved_items(enrich_selection.check_files(RAW_BACKLOG)))
        .union(score_selection.moved_items(validated_score_items))
    )
    queue = _store(
        workspace,
        anti_join(validated_items, scrape_selection.queue, ["item_id", "error"]),
    )
    report_rows = validated_items.selectExpr(
        "item_id", *LIST_KEY, "status", "error AS reason"
    )
    workspace.report("failed_items", report_rows.filter("reason IS NOT NULL"))
    outcomes = validated_items.selectExpr(
        "item_id", "error IS NULL AS is_retried", "error AS reason"
    )
    return queue.join(outcomes, "item_id", "left").fillna({"is_retried": False})


def requeue_changed_lists(workspace: Workspace, revisits: DataFrame) -> DataFrame:
    """Requeue finished lists for scraping if their page in ``revisits`` differs from the store.

    Their stored words remain until the lists are republished. Returns the queue, with the list's
    ``outcome`` and counts from ``changes_since_publishing`` added to each item that was finished.
    Lists without a current page are written to the ``vanished_lists`` report.
    """
    finished_items = workspace.queue.read().filter(col("status") == FINISHED)
    list_diffs = materialize_table(
        changes_since_publishing(finished_items, revisits, workspace.words.read())
    )
    item_diffs = join_lookup(
        finished_items.select("item_id", *LIST_KEY), list_diffs, LIST_KEY
    )
    changed_items = semi_join(
        finished_items, list_diffs.filter("outcome = 'changed'"), LIST_KEY
    )
    reset_items = changed_items.drop("file_name", "created_date", "batch", "scrape_no")
    queue = _store(workspace, reset_items.withColumn("status", lit(SCRAPING.waiting)))
    workspace.report(
        "vanished_lists", list_diffs.filter("outcome = 'not_found'").select(*LIST_KEY)
    )
    return queue.join(item_diffs.drop(*LIST_KEY), "item_id", "left")


def _store(workspace: Workspace, changed_items: DataFrame) -> DataFrame:
    queue = workspace.queue
    return queue.read() if changed_items.isEmpty() else queue.replace(changed_items)
