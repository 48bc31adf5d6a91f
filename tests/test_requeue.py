"""Test that only eligible items are requeued and that the next run processes them."""

from pathlib import Path

from glossmill.plans import requeue, runs
from glossmill.schemas import PAGE_FETCHES
from tests.helpers import assert_same_rows, write_parquet
from tests.odd_tables import render_list_page
from tests.small_site import (
    ANIMAL_PAIRS,
    ANIMALS,
    EMPTY,
    GONE,
    MORE_ANIMALS,
    SITE,
    TABLES,
    TODAY,
    make_fetch_row,
)


def test_failed_items_are_retried_and_published_after_error_is_resolved(make_workspace):
    workspace = make_workspace(**TABLES)
    runs.run_daily_pipeline(workspace, SITE, TODAY)
    assert requeue.retry_failed_items(workspace, SITE).filter("is_retried").isEmpty()

    fetches = [
        *TABLES["page_fetches"],
        make_fetch_row(7, GONE, render_list_page([("enfin", "endlich")])),
    ]
    write_parquet(
        Path(workspace.data_dir, "page_fetches.parquet"), "page_fetches", fetches
    )
    workspace.models.append(workspace.models.read(0).replace("de", "eo"))
    retried_df = requeue.retry_failed_items(workspace, SITE).filter("is_retried")
    expected_statuses = [(5, "WAITING FOR SCRAPING"), (10, "WAITING FOR AI PROCESSING")]
    assert_same_rows(retried_df.select("item_id", "status"), expected_statuses)
    expected_reasons = [(6, "no_category"), (7, "bad_url"), (8, "unknown_language")]
    assert_same_rows(
        workspace.last_report("failed_items").select("item_id", "reason"),
        expected_reasons,
    )

    version = workspace.queue.version()
    assert requeue.retry_failed_items(workspace, SITE).filter("is_retried").isEmpty()
    assert workspace.queue.version() == version
    published_df = runs.run_daily_pipeline(workspace, SITE, TODAY).select(
        "language", "word"
    )
    assert_same_rows(published_df, [("de", "endlich"), ("eo", "der Löwe")])


def test_requeues_only_changed_lists_and_is_idempotent(spark, make_workspace):
    workspace = make_workspace(**TABLES)
    runs.run_daily_pipeline(workspace, SITE, TODAY)
    store_version = workspace.words.version()
    pages = [(ANIMALS, ANIMAL_PAIRS[::-1]), (MORE_ANIMALS, [("le lion", "der Leu")])]
    fetches = [
        make_fetch_row(n, url, render_list_page(pairs))
        for n, (url, pairs) in enumerate(pages)
    ]
    revisits_df = spark.createDataFrame(fetches, PAGE_FETCHES)

    changed_df = requeue.requeue_changed_lists(workspace, revisits_df).filter(
        "status LIKE 'WAITING%'"
    )
    counts_df = changed_df.select(
        "item_id", "file_name", "added_pairs", "removed_pairs"
    )
    assert_same_rows(counts_df, [(3, None, 1, 1), (9, None, 1, 1)])
    assert_same_rows(workspace.last_report("vanished_lists"), [("de", EMPTY)])
    assert workspace.words.version() == store_version
    rerun_df = (
        requeue.requeue_changed_lists(workspace, revisits_df).select("outcome").dropna()
    )
    assert_same_rows(rerun_df, [("unchanged",), ("unchanged",), ("not_found",)])
