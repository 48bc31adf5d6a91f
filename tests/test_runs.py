"""Test the state that jobs persist to disk, including after reruns and interruptions."""

import csv
import gzip
from pathlib import Path

import pytest

from glossmill.plans import discovery, runs, stages, training
from glossmill.plans.workspace import Workspace
from glossmill.settings import ScoringConfig
from glossmill.sources.versioned import VersionedTable
from glossmill.sources.zones import BatchZone
from tests.helpers import assert_same_rows, write_parquet
from tests.small_site import (
    ANIMALS,
    EARLIER,
    EMPTY,
    GONE,
    MORE_ANIMALS,
    SITE,
    TABLES,
    TODAY,
    make_enriched_row,
    make_item_row,
)

EXPECTED_FINAL_ITEMS = [
    *((item_id, "FINISHED", None) for item_id in (1, 2, 3, 4, 9)),
    (5, "ERROR WHILE SCRAPING", "page_not_found"),
    (6, "ERROR WHILE SCRAPING", "no_category"),
    (7, "ERROR WHILE SCRAPING", "bad_url"),
    (8, "ERROR WHILE SCRAPING", "unknown_language"),
    (10, "ERROR WHILE AI PROCESSING", "no_model"),
]
GERMAN_WORDS = [("de", word) for word in ("der Hund", "null", "Kater", "der Löwe")]
RETAINED_WORDS = [("de", "bleibt"), ("de", "uralt")]


def read_item_statuses(workspace):
    return workspace.queue.read().select("item_id", "status", "error")


def read_words(workspace):
    return workspace.words.read().select("language", "word")


def list_workspace_files(workspace) -> set[Path]:
    return set(Path(workspace.root).rglob("*"))


def assert_daily_run_complete(workspace):
    assert_same_rows(read_item_statuses(workspace), EXPECTED_FINAL_ITEMS)
    assert_same_rows(
        read_words(workspace), [*GERMAN_WORDS, *RETAINED_WORDS, ("nl", "der Löwe")]
    )
    assert workspace.words.read().select("word_id").distinct().count() == 7
    zones = (workspace.raw_zone, workspace.enriched_zone, workspace.scored_zone)
    assert [zone.read().count() for zone in zones] == [8, 6, 5]


def test_daily_run_processes_all_items_and_is_idempotent(make_workspace):
    workspace = make_workspace(**TABLES)
    runs.run_daily_pipeline(
        workspace, SITE, TODAY, ScoringConfig(report_silhouette=True)
    )
    assert_daily_run_complete(workspace)
    assert_same_rows(workspace.models.read().select("language"), [("de",), ("nl",)])
    assert_same_rows(workspace.last_report("languages_without_model"), [("eo",)])
    assert_same_rows(
        workspace.last_report("silhouette").select("row_count"), [(3,), (1,), (1,)]
    )

    files_before = list_workspace_files(workspace)
    assert runs.run_daily_pipeline(workspace, SITE, TODAY).isEmpty()
    assert list_workspace_files(workspace) == files_before


@pytest.mark.parametrize("commits_before_stop", [0, 1, 2])
def test_crash_between_data_write_and_status_commit_causes_no_loss_or_duplicates(
    make_workspace, monkeypatch, commits_before_stop
):
    workspace = make_workspace(**TABLES)
    original_commit = stages.StagedBatch.commit

    def commit_or_interrupt(batch):
        if workspace.queue.version() == commits_before_stop:
            raise InterruptedError
        return original_commit(batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages.StagedBatch, "commit", commit_or_interrupt)
        runs.run_daily_pipeline(workspace, SITE, TODAY)
    committed_zones = [workspace.raw_zone, workspace.enriched_zone][
        :commits_before_stop
    ]
    committed_files = {
        file for zone in committed_zones for file in Path(zone.path).rglob("*.csv*")
    }

    restarted = Workspace(workspace.spark, workspace.data_dir, workspace.root)
    runs.run_daily_pipeline(restarted, SITE, TODAY)
    assert_daily_run_complete(restarted)
    assert committed_files <= list_workspace_files(restarted)


# Synthetic backlog: a duplicate row, null and empty values, and items without a date or rows.
EDGE_CASE_BACKLOG = {
    "work_queue": [
        make_item_row(1, "de", ANIMALS, "PROCESSING", TODAY),
        make_item_row(2, "de", EMPTY, "PROCESSING", TODAY),
        make_item_row(3, "de", ANIMALS, "PROCESSING"),
        make_item_row(4, "de", GONE, "PROCESSING", TODAY),
    ],
    "raw_entries": [
        *[(1, "de", ANIMALS, TODAY, "le chien", "der Hund", "animaux")] * 2,
        (2, "de", ANIMALS, None, "le chat", "Kater", "animaux"),
        (3, "de", EMPTY, TODAY, None, "leer", "vide"),
        (4, "de", EMPTY, TODAY, "vide", "", "vide"),
    ],
}


def test_restart_commits_fully_written_enriched_batch_without_recomputing(
    make_workspace, monkeypatch
):
    interrupted = make_workspace(**TABLES | EDGE_CASE_BACKLOG)
    stages.enrich(interrupted)
    monkeypatch.setattr(stages, "enrich_entries", None)
    monkeypatch.setattr(Workspace, "input", None)

    restarted = Workspace(interrupted.spark, interrupted.data_dir, interrupted.root)
    enriched_df = stages.enrich(restarted).commit()
    assert enriched_df.columns == restarted.enriched_zone.schema.names
    assert_same_rows(enriched_df.select("word", "frequency"), [("der Hund", 0.0075)])
    expected = [
        *((item_id, "WAITING FOR AI PROCESSING", None) for item_id in (1, 2)),
        *((item_id, "ERROR WHILE PROCESSING", "file_missing") for item_id in (3, 4)),
    ]
    assert_same_rows(read_item_statuses(restarted), expected)


def test_uncommitted_batch_is_recomputed_when_settings_or_inputs_change(make_workspace):
    workspace = make_workspace(**TABLES | EDGE_CASE_BACKLOG)

    def enrich_without_commit(**settings):
        return stages.enrich(workspace, **settings).rows.select("word", "frequency")

    assert enrich_without_commit(missing_words=["der Hund"]).isEmpty()
    assert_same_rows(enrich_without_commit(), [("der Hund", 0.0075)])
    workspace.lexicon.clear()
    assert_same_rows(enrich_without_commit(), [("der Hund", 0.0)])
    raw_rows = [(1, "de", GONE, TODAY, "mot", "neu", "gone")]
    write_parquet(
        Path(workspace.data_dir, "raw_entries.parquet"), "raw_entries", raw_rows
    )
    assert_same_rows(enrich_without_commit(), [("neu", 0.0)])
    workspace.config.clear()
    assert enrich_without_commit().isEmpty()


def test_validation_results_from_failed_write_are_not_committed(
    make_workspace, monkeypatch
):
    queue = [*EDGE_CASE_BACKLOG["work_queue"], make_item_row(5, "de", MORE_ANIMALS)]
    workspace = make_workspace(**TABLES | EDGE_CASE_BACKLOG | {"work_queue": queue})
    stages.scrape(workspace, SITE, TODAY).commit()
    stages.enrich(workspace, include_backlog=False)

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(BatchZone, "write", raise_disk_full)
        stages.enrich(workspace, include_backlog=True)

    enriched_df = stages.enrich(workspace, include_backlog=False).commit()
    assert_same_rows(enriched_df.select("word"), [("der Löwe",)])
    assert (
        workspace.queue.read().filter("status = 'WAITING FOR PROCESSING'").count() == 4
    )


def test_incremental_run_avoids_full_rewrites_scans_and_retraining(
    make_workspace, monkeypatch
):
    workspace = make_workspace(**TABLES)
    runs.run_daily_pipeline(workspace, SITE, TODAY, limit=2)
    written_df = workspace.spark.read.parquet(f"{workspace.queue.path}/data-*").select(
        "item_id"
    )
    assert_same_rows(written_df, [(1,), (2,)] * 3)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_read_rows", None)
        assert workspace.words.next_free_id("word_id") == 9

    monkeypatch.setattr(training, "train_models", None)
    runs.run_daily_pipeline(workspace, SITE, TODAY)
    assert_same_rows(workspace.words.read().select("word_id"), zip(range(4, 11)))


def test_same_day_scrapes_do_not_overwrite_lists_with_same_file_name(make_workspace):
    workspace = make_workspace(**TABLES)
    assert stages.scrape(workspace, SITE, TODAY, limit=2).commit().count() == 5
    assert stages.scrape(workspace, SITE, TODAY, limit=1).commit().count() == 1
    scraped_df = workspace.queue.read().filter("status != 'WAITING FOR SCRAPING'")
    expected_state = ("WAITING FOR PROCESSING", "vocab_animaux_2024-10-29.csv", TODAY)
    assert_same_rows(
        scraped_df.select("status", "file_name", "created_date"), [expected_state] * 3
    )

    csv_texts = (
        file.read_text("utf-8") for file in Path(workspace.raw_zone.path).rglob("*.csv")
    )
    words = {
        row["word"] for text in csv_texts for row in csv.DictReader(text.splitlines())
    }
    assert words == {"der Hund", "null", "Kater", "leer", "der Löwe"}

    enriched_df = (
        stages.enrich(workspace, missing_words=["null"])
        .commit()
        .select("word", "frequency")
    )
    assert_same_rows(
        enriched_df, [("der Hund", 0.0075), ("Kater", 0.0), ("der Löwe", 0.0)]
    )


def test_enriched_and_scored_zones_write_gzip_csv_and_read_uncompressed_batches(
    make_workspace,
):
    workspace = make_workspace(**TABLES)
    runs.run_daily_pipeline(workspace, SITE, TODAY)
    for zone in (workspace.enriched_zone, workspace.scored_zone):
        zone_df = zone.read().drop("batch")
        payloads = (
            gzip.decompress(file.read_bytes())
            for file in Path(zone.path).rglob("*.csv.gz")
        )
        records = (
            row
            for payload in payloads
            for row in csv.DictReader(payload.decode().splitlines())
        )
        assert_same_rows([(row["word"],) for row in records], zone_df.select("word"))

        BatchZone(workspace.spark, zone.path, zone.schema).write(zone_df, 9)
        assert_same_rows(zone.read().drop("batch"), 2 * zone_df.collect())


def test_backlog_items_are_validated_and_only_latest_file_is_published(make_workspace):
    queue = [
        make_item_row(1, "de", ANIMALS),
        make_item_row(2, "de", ANIMALS, "AI PROCESSING", EARLIER),
        make_item_row(3, "de", GONE, "AI PROCESSING", EARLIER),
        make_item_row(4, "de", GONE, "AI PROCESSING", TODAY),
        make_item_row(5, "de", GONE, "PROCESSING", TODAY),
        make_item_row(6, "de", GONE, "PROCESSING"),
        make_item_row(7, "es", GONE, "PROCESSING", TODAY),
        make_item_row(8, "de", EMPTY, "AI PROCESSING", TODAY),
    ]
    backlog = {
        "work_queue": queue,
        "word_store": [],
        "raw_entries": [(1, "de", GONE, TODAY, "mot", "roh", "gone")],
        "enriched_entries": [
            make_enriched_row(1, "de", ANIMALS, "Juli"),
            make_enriched_row(2, "de", GONE, "Juli"),
            make_enriched_row(3, "de", GONE, "heute", TODAY),
        ],
    }
    workspace = make_workspace(**TABLES | backlog)
    runs.run_daily_pipeline(workspace, SITE, TODAY)
    assert workspace.queue.read().filter("status LIKE 'WAITING%'").count() == 7

    runs.run_daily_pipeline(workspace, SITE, TODAY, include_backlog=True)
    assert_same_rows(read_words(workspace), [*GERMAN_WORDS[:3], ("de", "roh")])
    expected = [
        *((item_id, "FINISHED", None) for item_id in range(1, 6)),
        (6, "ERROR WHILE PROCESSING", "file_missing"),
        (7, "ERROR WHILE PROCESSING", "unknown_language"),
        (8, "ERROR WHILE AI PROCESSING", "file_missing"),
    ]
    assert_same_rows(read_item_statuses(workspace), expected)


def test_discovery_assigns_ids_in_link_order_and_reports_index_problems(make_workspace):
    workspace = make_workspace(**TABLES)
    queue = discovery.discover_lists(workspace).orderBy("item_id").collect()
    assert [row.item_id for row in queue[:3]] == [8, 9, 10]
    assert [row.scrap_url for row in queue[3:]] == [MORE_ANIMALS, ANIMALS, EMPTY, GONE]
    problems_df = workspace.last_report("index_problems").select("language", "reason")
    assert_same_rows(problems_df, [("nl", "no_links"), ("eo", "index_not_found")])
    rerun_df = discovery.discover_lists(workspace, "de").drop("item_id")
    assert_same_rows(rerun_df, [row[1:] for row in queue])


def test_single_language_discovery_leaves_other_languages_unchanged(make_workspace):
    workspace = make_workspace(**TABLES)
    assert_same_rows(discovery.discover_lists(workspace, "nl"), workspace.queue.read(0))
    with pytest.raises(ValueError, match="not configured"):
        discovery.discover_lists(workspace, "es")


def test_enqueue_links_deduplicates_and_assigns_unique_ids(spark, make_workspace):
    workspace = make_workspace(**TABLES)
    data = [("de", ANIMALS), ("nl", ANIMALS), ("nl", ANIMALS), ("nl", GONE)]
    links_df = spark.createDataFrame(data, "language string, scrap_url string")
    assert discovery.enqueue_links(workspace, links_df).filter("is_new").count() == 2
    assert discovery.enqueue_links(workspace, links_df).filter("is_new").isEmpty()
    assert workspace.queue.read().select("item_id").distinct().count() == 12


def test_full_refresh_produces_same_words_when_rerun_with_zones(make_workspace):
    workspace = make_workspace(**TABLES)
    first_run_rows = (
        runs.run_full_refresh(workspace, SITE, TODAY)
        .store.drop("word_id", "origin")
        .collect()
    )
    unlabelled = [("nl", "der Löwe"), ("eo", "der Löwe")]
    assert_same_rows(read_words(workspace), GERMAN_WORDS + RETAINED_WORDS + unlabelled)
    assert not workspace.raw_zone.batches() and not workspace.models.version()

    second_run_df = runs.run_full_refresh(workspace, SITE, TODAY, keep_zones=True).store
    assert_same_rows(second_run_df.drop("word_id", "origin"), first_run_rows)
    assert workspace.scored_zone.read().count() == 4
    status_counts_df = workspace.queue.read().groupBy("status").count()
    assert_same_rows(status_counts_df, [("FINISHED", 5), ("ERROR WHILE SCRAPING", 2)])


def test_failed_refresh_leaves_word_store_unchanged(make_workspace, monkeypatch):
    workspace = make_workspace(**TABLES)
    original_commit = VersionedTable._commit

    def fail_word_store_commit(table, *args):
        if table.path == workspace.words.path:
            raise OSError("disk full")
        return original_commit(table, *args)

    monkeypatch.setattr(VersionedTable, "_commit", fail_word_store_commit)
    with pytest.raises(OSError, match="disk full"):
        runs.run_full_refresh(workspace, SITE, TODAY)
    assert_same_rows(workspace.words.read(), TABLES["word_store"])
    assert workspace.queue.read().filter("status = 'FINISHED'").isEmpty()


def test_initial_load_starts_empty_and_rejects_initialized_workspace(make_workspace):
    workspace = make_workspace(**TABLES)
    config_df = workspace.input("language_config")
    runs.run_initial_load(
        workspace, config_df, SITE, TODAY, ScoringConfig(tune=True), language="de"
    )
    assert_same_rows(read_words(workspace), GERMAN_WORDS)
    assert workspace.words.read().select("difficulty").dropna().distinct().count() == 3
    assert_same_rows(
        workspace.models.read().select("language", "mean_len"), [("de", 6.25)]
    )
    status_counts_df = workspace.queue.read().groupBy("status").count()
    assert_same_rows(status_counts_df, [("FINISHED", 3), ("ERROR WHILE SCRAPING", 1)])
    with pytest.raises(FileExistsError):
        runs.run_initial_load(workspace, config_df, SITE, TODAY)


def test_missing_inputs_fail_job_without_marking_items_failed(
    spark, make_workspace, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no input tables"):
        Workspace(spark, str(tmp_path / "mistyped"), str(tmp_path / "state"))
    workspace = make_workspace(**TABLES)
    Path(workspace.data_dir, "language_config.parquet").unlink()
    with pytest.raises(FileNotFoundError, match="language_config"):
        runs.run_daily_pipeline(workspace, SITE, TODAY)
    assert workspace.queue.version() == 0


def test_stage_commit_fails_on_concurrent_queue_update(make_workspace):
    workspace = make_workspace(**TABLES)
    staged_batch = stages.scrape(workspace, SITE, TODAY)
    updated_queue_df = discovery.discover_lists(workspace)
    with pytest.raises(FileExistsError):
        staged_batch.commit()
    assert_same_rows(workspace.queue.read(), updated_queue_df)


def test_training_falls_back_to_enriched_zone_without_training_table(make_workspace):
    workspace = make_workspace(**TABLES | {"difficulty_models": []})
    Path(workspace.data_dir, "enriched_entries.parquet").unlink()
    scored_df = runs.run_daily_pipeline(workspace, SITE, TODAY)
    trained_df = scored_df.filter("model_source = 'trained'")
    assert_same_rows(trained_df.select("language", "word"), GERMAN_WORDS)
