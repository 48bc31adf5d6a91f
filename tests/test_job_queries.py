"""Compare stages, end-to-end runs and streaming ingestion with brute-force reference results."""

from collections import Counter

import numpy as np

from glossmill.queries import jobs, queue, queue_sql, streams
from tests import brute_force as plain
from tests.helpers import assert_same_rows


def assert_labels_consistent(tables, result, expected):
    """Assert that saved models give exact labels and trained models label equal features alike."""
    saved_models = plain.load_saved_models(tables)
    languages_with_model = plain.get_languages_with_model(tables)
    rows = result.collect()
    assert_same_rows(
        [row[:-2] for row in rows],
        [e for e in expected if e.language in languages_with_model],
    )
    labels = {}
    for row in rows:
        if row.language in saved_models:
            assert row[-2:] == (
                "saved",
                plain.difficulty(row, saved_models[row.language]),
            )
        else:
            feature_key = (row.language, row.similarity_score, row.number_char)
            assert row[-2:] == (
                "trained",
                labels.setdefault(feature_key, row.difficulty),
            )
            assert row.difficulty in ("EASY", "MEDIUM", "HARD")


def test_discover_lists(spark, tables):
    expected = plain.discover_items(tables, plain.queue(tables))
    assert_same_rows(jobs.discover_lists(spark, tables.folder), expected)


def test_scrape_lists(spark, tables):
    pairs = plain.scrape_pairs(tables, plain.queue(tables))
    expected = [(*pair, f"vocab_{pair.category}_2024-10-29.csv") for pair in pairs]
    assert_same_rows(jobs.scrape_lists(spark, tables.folder), expected)


def test_enrich_vocabulary(spark, tables):
    rows = plain.get_pending_rows(tables, "WAITING FOR PROCESSING", "raw_entries")
    expected = [(*row, *plain.compute_features(tables, row)) for row in rows]
    assert_same_rows(jobs.enrich_vocabulary(spark, tables.folder), expected)


def test_score_vocabulary(spark, tables):
    expected = plain.get_pending_rows(
        tables, "WAITING FOR AI PROCESSING", "enriched_entries"
    )
    assert_labels_consistent(
        tables, jobs.score_vocabulary(spark, tables.folder), expected
    )


def test_daily_vocabulary_run(spark, tables):
    expected = plain.enrich_pairs(
        tables, plain.scrape_pairs(tables, plain.queue(tables))
    )
    assert_labels_consistent(
        tables, jobs.daily_vocabulary_run(spark, tables.folder), expected
    )


def test_refresh_vocabulary(spark, tables):
    items = plain.discover_items(tables, plain.queue(tables))
    models = plain.load_saved_models(tables)
    replaced_lists = plain.get_accepted_lists(
        tables, items, plain.current_pages(tables)
    )
    stored_words = tables.rows("word_store")
    expected = [
        ("kept", *word[1:])
        for word in stored_words
        if plain.get_list_key(word) not in replaced_lists
    ]
    expected += [
        ("new", *word[:2], *word[3:], plain.difficulty(word, models.get(word.language)))
        for word in plain.enrich_pairs(tables, plain.scrape_pairs(tables, items))
    ]
    assert_same_rows(jobs.refresh_vocabulary(spark, tables.folder), expected)


def test_first_vocabulary_run(spark, tables):
    result = jobs.first_vocabulary_run(spark, tables.folder).collect()
    expected = plain.enrich_pairs(
        tables, plain.scrape_pairs(tables, plain.discover_items(tables, []))
    )
    assert_same_rows([row[:-1] for row in result], expected)
    for rows in plain.group_by(result, lambda row: row.language).values():
        if not plain.is_trainable(rows):
            assert {row.difficulty for row in rows} == {None}
            continue
        mean, std = plain.fit_scaler(rows)
        scaled = (plain.to_feature_matrix(rows) - mean) / std
        levels = np.array(
            [("HARD", "MEDIUM", "EASY").index(row.difficulty) for row in rows]
        )
        centroids = np.array(
            [scaled[levels == level].mean(axis=0) for level in range(3)]
        )
        assert (
            plain.squared_distances(scaled, centroids).argmin(axis=1) == levels
        ).all()
        assert (np.diff(centroids.sum(axis=1)) >= 0).all()


def test_resume_after_stop(spark, tables):
    rejected = {row[0]: row[-1] for row in tables.sql(queue_sql.REJECTED_ITEMS).rows}
    languages_with_model = plain.get_languages_with_model(tables)
    scraped = plain.clean_rows(
        plain.scrape_pairs(tables, plain.queue(tables)), "row_pos"
    )
    counts = {
        plain.SCRAPING: (plain.get_list_key, Counter(map(plain.get_list_key, scraped)))
    }
    for status, table in (
        ("WAITING FOR PROCESSING", "raw_entries"),
        ("WAITING FOR AI PROCESSING", "enriched_entries"),
    ):
        rows = plain.get_pending_rows(tables, status, table)
        counts[status] = (plain.get_file_key, Counter(map(plain.get_file_key, rows)))

    def get_expected_outcome(item):
        if item.status not in counts or item.item_id in rejected:
            return rejected.get(item.item_id, item.status), None
        if item.language not in languages_with_model:
            return "ERROR WHILE AI PROCESSING", None
        key_func, word_counts = counts[item.status]
        return "FINISHED", word_counts[key_func(item)]

    expected = [
        (*item[:3], *get_expected_outcome(item)) for item in tables.rows("work_queue")
    ]
    assert_same_rows(jobs.resume_after_stop(spark, tables.folder), expected)


def test_requeue_changed_lists(spark, tables):
    pages = plain.current_pages(tables, "page_revisits")
    words_by_list = plain.group_by(tables.rows("word_store"), plain.get_list_key)

    def get_expected_row(item):
        if item.status != "FINISHED" or item.scrap_url not in pages:
            return *item, "not_found" if item.status == "FINISHED" else None, None, None
        page_pairs = set(filter(all, plain.extract_pairs(pages[item.scrap_url].html)))
        stored_pairs = set(
            filter(
                all,
                (
                    (w.translation, w.word)
                    for w in words_by_list[plain.get_list_key(item)]
                ),
            )
        )
        if page_pairs == stored_pairs:
            return *item, "unchanged", 0, 0
        counts = len(page_pairs - stored_pairs), len(stored_pairs - page_pairs)
        return *item[:3], plain.SCRAPING, None, None, "changed", *counts

    expected = map(get_expected_row, tables.rows("work_queue"))
    assert_same_rows(queue.requeue_changed_lists(spark, tables.folder), expected)


def test_stream_publish_words(spark, tables):
    _, expected = plain.expected_publish_results(tables)
    assert_same_rows(streams.stream_publish_words(spark, tables.folder), expected)


def test_incremental_ingest(spark, tables):
    assert_same_rows(
        streams.incremental_ingest(spark, tables.folder),
        plain.expected_ingested_words(tables),
    )


def test_stream_discover_lists(spark, tables):
    result = streams.stream_discover_lists(spark, tables.folder)
    assert_same_rows(result, plain.find_unqueued_links(tables))


def test_stream_enrich_entries(spark, tables):
    rows = plain.clean_rows(tables.rows("raw_entries"))
    expected = [(*row[1:], *plain.compute_features(tables, row)) for row in rows]
    assert_same_rows(streams.stream_enrich_entries(spark, tables.folder), expected)
