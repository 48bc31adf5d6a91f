"""Jobs that discover lists and add them to the work queue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from glossmill.operators.crawl import (
    current_indexes,
    extract_index_links,
    index_problems,
    filter_by_index_prefix,
)
from glossmill.operators.joins import anti_join
from glossmill.operators.languages import filter_language_config
from glossmill.operators.rows import replace_rows, assign_sequential_ids
from glossmill.operators.work_queue import make_work_items
from glossmill.plans.workspace import Workspace
from glossmill.schemas import LIST_KEY
from glossmill.scratch import materialize_table


def discover_lists(workspace: Workspace, language: str | None = None) -> DataFrame:
    """Rebuild the queue from the index pages, for one or all configured languages.

    A language whose index is missing or has no links keeps its existing items and is recorded in
    the ``index_problems`` report. Returns the new queue.
    """
    config = workspace.config.read()
    if language is not None:
        config = filter_language_config(config, language)
    fetches = filter_by_index_prefix(workspace.input("page_fetches"), config)
    indexes = current_indexes(config, fetches)
    links = materialize_table(extract_index_links(indexes, fetches))
    workspace.report("index_problems", index_problems(config, indexes, links))
    return replace_languages(workspace, links, ["language", "place"])


def replace_languages(
    workspace: Workspace, links: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Replace all items of the languages in ``links`` with one per link, sorted by ``order_by``."""
    first_id = workspace.queue.next_free_id("item_id")
    items = assign_sequential_ids(
        make_work_items(links.orderBy(*order_by)), "item_id", first_id
    ).rows
    queue = replace_rows(workspace.queue.read(), items, links.select("language"))
    return workspace.queue.write(queue)


def enqueue_links(workspace: Workspace, links: DataFrame) -> DataFrame:
    """Add a work item for each list not yet queued. Returns the queue with an ``is_new`` flag."""
    queue = workspace.queue.read()
    first_id = workspace.queue.next_free_id("item_id")
    items = make_work_items(
        anti_join(links.select(*LIST_KEY).distinct(), queue, LIST_KEY)
    )
    items, next_id = assign_sequential_ids(items, "item_id", first_id)
    updated_queue = workspace.queue.append(items) if next_id > first_id else queue
    return updated_queue.selectExpr("*", f"item_id >= {first_id} AS is_new")
