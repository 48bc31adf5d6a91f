"""Check that each query expressible in SQL returns the same columns and rows as its reference SQL."""

import pytest

from glossmill.queries import (
    browsing,
    browsing_sql,
    common_sql,
    entries,
    entries_sql,
    exchange,
    exchange_sql,
    models,
    models_sql,
    pages,
    pages_sql,
    queue,
    queue_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_rows

SQL_BY_QUERY = {
    queue.next_work_items: queue_sql.NEXT_WORK_ITEMS,
    queue.reject_work_items: queue_sql.REJECTED_ITEMS,
    queue.retry_failed_items: queue_sql.RETRIED_QUEUE,
    queue.update_rows: queue_sql.UPDATED_QUEUE,
    queue.advance_status: queue_sql.ADVANCED_QUEUE,
    queue.queue_progress: queue_sql.QUEUE_PROGRESS,
    queue.stranded_work_items: queue_sql.STRANDED_ITEMS,
    queue.file_name_collisions: queue_sql.FILE_NAME_COLLISIONS,
    queue.validate_url: queue_sql.VALID_URLS,
    queue.url_category: queue_sql.URL_CATEGORIES,
    pages.resolve_pages: pages_sql.CURRENT_PAGES,
    entries.clean_entries: common_sql.CLEAN_ENTRIES,
    entries.cleaning_report: entries_sql.CLEANING_REPORT,
    entries.build_lexicon: common_sql.CORPUS_LEXICON,
    entries.word_frequency: entries_sql.WORD_FREQUENCIES,
    entries.lexicon_gaps: entries_sql.LEXICON_GAPS,
    entries.translation_variants: entries_sql.TRANSLATION_VARIANTS,
    models.select_features: models_sql.MODEL_FEATURES,
    models.standardize_features: models_sql.STANDARD_SCORES,
    models.label_difficulty: models_sql.DIFFICULTY_LABELS,
    models.model_drift: models_sql.MONTHLY_DRIFT,
    store.find_rows: store_sql.FOUND_WORDS,
    store.append_rows: store_sql.STORE_AFTER_APPEND,
    store.upsert_list_words: store_sql.STORE_AFTER_UPSERT,
    store.delete_rows: store_sql.STORE_AFTER_DELETE,
    store.compact_word_store: common_sql.LATEST_WORD_RECORDS,
    store.rescore_word_store: store_sql.RESCORED_WORDS,
    store.refresh_word_frequencies: store_sql.REFRESHED_FREQUENCIES,
    browsing.browse_vocabulary: browsing_sql.BROWSE_RESULTS,
    browsing.list_categories: browsing_sql.CATEGORY_LABELS,
    browsing.sort_alphabetical: browsing_sql.ALPHABETICAL_POSITIONS,
    browsing.sort_by_frequency: browsing_sql.FREQUENCY_POSITIONS,
    browsing.category_difficulty_profile: browsing_sql.CATEGORY_PROFILES,
    browsing.top_words_per_level: browsing_sql.TOP_WORDS,
    exchange.write_stage_csv: exchange_sql.ENTRIES_AFTER_CSV,
    exchange.write_url_manifest: exchange_sql.MANIFEST_LINKS,
    exchange.import_vocabulary_tables: exchange_sql.IMPORTED_WORDS,
    exchange.export_language_views: exchange_sql.LANGUAGE_VIEWS,
    exchange.export_list_files: exchange_sql.LIST_FILE_RECORDS,
    exchange.load_vocabulary_tables: exchange_sql.LOADED_TABLES,
    streams.stream_fetch_health: streams_sql.DAILY_FETCH_COUNTS,
    streams.stream_score_entries: streams_sql.DAILY_LEVEL_COUNTS,
    streams.stream_lexicon: common_sql.CORPUS_LEXICON,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, query):
    result = query(spark, tables.folder)
    expected = tables.sql(SQL_BY_QUERY[query])
    assert result.columns == expected.columns
    assert_same_rows(result, expected.rows)
