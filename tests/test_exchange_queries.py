"""Test that CSV and JSON parsing and serialization match the standard library."""

import json

from glossmill.queries import exchange, queue
from tests import brute_force as plain
from tests.helpers import assert_same_rows


def test_read_stage_csv(spark, tables):
    expected = plain.parse_archived_rows(tables, "raw-data/", ["category"])
    assert_same_rows(exchange.read_stage_csv(spark, tables.folder), expected)


def test_read_training_set(spark, tables):
    assert_same_rows(
        exchange.read_training_set(spark, tables.folder),
        plain.parse_training_files(tables),
    )


def test_enrich_archived_files(spark, tables):
    archived_rows = plain.parse_archived_rows(tables, "raw-data/", ["category"])
    rows_by_file = plain.group_by(
        archived_rows, lambda row: (row[2], row[0].removeprefix("raw-data/"))
    )
    finished_items = {
        item[:2] + item[3:4]
        for item in plain.queue(tables)
        if item.status == "FINISHED"
    }
    expected = []
    for language, url, file_name in finished_items:
        pairs = [
            plain.Pair(language, url, row[1], *row[3:])
            for row in rows_by_file[language, file_name]
        ]
        expected += [
            (language, url, file_name, *row[2:])
            for row in plain.enrich_pairs(tables, pairs)
        ]
    assert_same_rows(exchange.enrich_archived_files(spark, tables.folder), expected)


def test_read_url_manifest(spark, tables):
    assert_same_rows(
        exchange.read_url_manifest(spark, tables.folder),
        plain.extract_manifest_links(tables),
    )


def test_enqueue_manifest_urls(spark, tables):
    items = plain.queue(tables)
    new_links = {link[2:] for link in plain.extract_manifest_links(tables)} - set(
        map(plain.get_list_key, items)
    )
    expected = [(*item, False) for item in items]
    expected += [(*plain.make_work_item(*link), True) for link in new_links]
    assert_same_rows(queue.enqueue_manifest_urls(spark, tables.folder), expected)


def test_replace_language(spark, tables):
    new_items = [
        plain.make_work_item(*link[2:])
        for link in plain.extract_manifest_links(tables)
        if link[2] == "de"
    ]
    retained_items = [
        item for item in plain.queue(tables) if item.language != "de" or not new_items
    ]
    assert_same_rows(
        queue.replace_language(spark, tables.folder), new_items + retained_items
    )


def test_write_word_records(spark, tables):
    config = plain.config(tables)
    result = exchange.write_word_records(spark, tables.folder).collect()
    words = [word for word in tables.rows("word_store") if word.language in config]
    assert sorted(row[:2] + row[3:] for row in result) == sorted(
        w[:2] + w[3:] for w in words
    )
    for row in result:
        field_names = [
            config[row.language].trans_name_col,
            config[row.language].base_name_col,
        ]
        field_names += [
            "category",
            "Number_char",
            "Frequency",
            "Similarity_score",
            "Difficulty",
        ]
        assert "\n" not in row.record
        assert json.loads(row.record) == dict(zip(field_names, row[3:]))
