"""Test list file exports and per-language tables as read by external tools and this library."""

from pathlib import Path

import pytest

from glossmill.operators.browse import BrowseRequest
from glossmill.plans import backfill, exchange, runs
from glossmill.plans.language_tables import load_vocabulary_tables
from glossmill.plans.word_lists import query_word_list
from glossmill.plans.workspace import Workspace
from glossmill.sources import list_files
from tests.helpers import assert_same_rows, get_final_plan
from tests.small_site import (
    ANIMALS,
    EARLIER,
    GONE,
    SITE,
    TABLES,
    TODAY,
    make_word_store_row,
)


def test_scraped_lists_are_exported_by_file_name_and_backfilled(make_workspace):
    workspace = make_workspace(**TABLES)
    published_df = runs.run_daily_pipeline(workspace, SITE, TODAY).select(
        "language", "word", "frequency"
    )
    assert_same_rows(
        backfill.enrich_archived_files(workspace).select(published_df.columns),
        published_df,
    )
    assert workspace.last_report("backfill_gaps").isEmpty()

    export_dir = workspace.path("exported_lists")
    records_df = exchange.export_list_files(workspace)
    raw_files = Path(export_dir).glob("write=1/raw-data/*/vocab_animaux_2024-10-29.csv")
    contents = [file.read_text("utf-8") for file in raw_files]
    assert (
        len(contents) == 4
        and "french,dutch,category\nle lion,der Löwe,animaux\n" in contents
    )
    unexported_df = workspace.last_report("unexported_items").select(
        "item_id", "reason"
    )
    assert_same_rows(unexported_df, [(4, "file_missing")])

    assert (
        exchange.export_list_files(workspace, only=("de", ANIMALS)).count() == 5 + 3 + 3
    )
    assert_same_rows(
        list_files.read_files(workspace.list_files.read(), export_dir), records_df
    )


def test_backfill_reads_exported_files_with_edge_case_names(
    spark, make_workspace, tmp_path
):
    file_names = ["a b%20.csv", "../outside.csv", "", "packed.csv.gz", "n" * 300]
    queue = [
        (n, "de", GONE, "FINISHED", name, TODAY) for n, name in enumerate(file_names)
    ]
    raw_entries = [(1, "de", GONE, TODAY, 'a,"b"\r\n', "der Hund", "gone")]
    data_dir = make_workspace(
        **TABLES | {"work_queue": queue, "raw_entries": raw_entries}
    ).data_dir
    workspace = Workspace(spark, data_dir, str(tmp_path / "with space"))
    exchange.export_list_files(workspace)
    backfilled_df = backfill.enrich_archived_files(workspace).select(
        "file_name", "translation", "frequency"
    )
    assert_same_rows(
        backfilled_df, [(name, raw_entries[0][4], 0.0075) for name in file_names]
    )


def test_export_does_not_shuffle_rows_by_url_before_writing(
    make_workspace, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    captured_dfs = []
    monkeypatch.setattr(
        list_files, "write_files", lambda lines_df, _: captured_dfs.append(lines_df)
    )
    queue = [(1, "de", GONE, "FINISHED", "gone.csv", TODAY)]
    exchange.export_list_files(make_workspace(**TABLES | {"work_queue": queue}))
    (lines_df,) = captured_dfs
    shuffles = [
        line
        for line in get_final_plan(lines_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert not any("scrap_url" in line for line in shuffles)
    assert_same_rows(lines_df.select("place"), [(None,), (4,)])


@pytest.mark.parametrize("buckets", [1, 1000])
def test_export_routes_rows_to_correct_files_with_edge_case_keys(
    make_workspace, monkeypatch, buckets
):
    monkeypatch.setattr(list_files, "KEY_BUCKETS", buckets)
    # Synthetic rows with null and empty keys and values, a duplicate ID, and multi-file lists.
    queue = [
        (1, "de", "", "FINISHED", "a.csv", TODAY),
        (2, "de", "", "FINISHED", "b.csv", TODAY),
        (3, "de", "", "FINISHED", "a.csv", EARLIER),
        (4, "de", None, "FINISHED", "c.csv", TODAY),
        (5, "de", "x,y", "FINISHED", "d.csv", TODAY),
    ]
    raw_entries = [
        *[(2, "de", "", TODAY, "deux", "zwei", "c")] * 2,
        (1, "de", "", TODAY, None, "", None),
        (3, "de", None, TODAY, "mot", "ohne Liste", "c"),
        (4, "de", "", None, "mot", "ohne Tag", "c"),
        (5, None, "", TODAY, "mot", "ohne Sprache", "c"),
        (6, "de", "x,y", TODAY, "mot", "Komma", "c"),
        (7, "de,x", "y", TODAY, "mot", "fremd", "c"),
    ]
    words = [
        make_word_store_row(1, "de", "", "alt"),
        make_word_store_row(2, "de", None, "uralt"),
        make_word_store_row(3, "de", GONE, "x"),
    ]
    table_overrides = {
        "work_queue": queue,
        "raw_entries": raw_entries,
        "word_store": words,
    }
    records_df = exchange.export_list_files(make_workspace(**TABLES | table_overrides))
    expected = [
        *(
            ("raw-data", "a.csv", *record)
            for record in enumerate([None, "zwei", "zwei"])
        ),
        *(
            ("raw-data", "b.csv", *record)
            for record in enumerate([None, "zwei", "zwei"])
        ),
        ("raw-data", "d.csv", 0, "Komma"),
        *(("post-processed", name, 0, "alt") for name in ("a.csv", "b.csv", "a.csv")),
    ]
    assert_same_rows(
        records_df.select("zone", "file_name", "row_pos", "word"), expected
    )


def test_vocabulary_upsert_is_idempotent_and_queryable(make_workspace):
    german_rows = [
        (7, "alt", "mot", "animaux", 1, 0.5, 0.1, 3),
        (3, "Hund", "t", "c", 4, 0.1, 0.5, 1),
    ]
    words = [("de", "alt"), ("de", "neu"), ("de", "x" * 101), ("de", ""), ("nl", "oud")]
    store_rows = [
        make_word_store_row(n, language, ANIMALS, word)
        for n, (language, word) in enumerate(words)
    ]
    workspace = make_workspace(german_vocabulary=german_rows, word_store=store_rows)
    first_load_df = load_vocabulary_tables(workspace)
    expected_actions = [
        (3, "Hund", 1, "kept"),
        (7, "alt", 1, "updated"),
        (8, "neu", 1, "inserted"),
    ]
    assert_same_rows(
        first_load_df.select("id", "word", "difficulty", "action"), expected_actions
    )
    rejected_df = workspace.last_report("refused_words").select("word_id", "reason")
    assert_same_rows(rejected_df, [(2, "text_too_long"), (3, "missing_text")])
    assert_same_rows(workspace.last_report("languages_without_table"), [("nl", 1)])

    assert_same_rows(
        load_vocabulary_tables(workspace).drop("action"), first_load_df.drop("action")
    )
    word_list_df = query_word_list(
        workspace, "german_vocabulary", BrowseRequest("animaux")
    )
    assert_same_rows(word_list_df, [("alt", "mot"), ("neu", "mot")])
