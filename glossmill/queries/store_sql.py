"""DuckDB SQL equivalents of the word store queries."""

from glossmill.queries.common_sql import (
    CORPUS_LEXICON,
    LABELLED_ENTRIES,
    USABLE_ENTRIES,
    build_nearest_centroid_sql,
    build_phrase_frequency_sql,
)

_VALUE_COLUMNS = """
    language, scrap_url, translation, word, category, number_char, frequency, similarity_score
"""

FOUND_WORDS = """
    SELECT 2 AS lookup_no, * REPLACE (NULL::VARCHAR AS scrap_url, NULL::DOUBLE AS frequency)
    FROM word_store WHERE language = 'de' AND difficulty IS NULL
    UNION ALL BY NAME
    SELECT 1 AS lookup_no, word_id, word, translation
    FROM word_store WHERE language = 'en' AND category = 'grand_lexique' AND difficulty = 'HARD'
"""

STORE_AFTER_APPEND = f"""
    SELECT 'kept' AS origin, word_id AS source_id, {_VALUE_COLUMNS}, difficulty, NULL::DATE AS created_date
    FROM word_store
    UNION ALL
    SELECT 'new', entry_id, {_VALUE_COLUMNS}, NULL, created_date FROM enriched_entries
"""

STORE_AFTER_UPSERT = f"""
    SELECT 'kept' AS origin, word_id AS source_id, {_VALUE_COLUMNS}, difficulty
    FROM word_store ANTI JOIN enriched_entries USING (language, scrap_url)
    UNION ALL
    SELECT 'new', entry_id, {_VALUE_COLUMNS}, level
    FROM ({USABLE_ENTRIES})
    SEMI JOIN (
        SELECT language, scrap_url, max(created_date) AS created_date
        FROM enriched_entries GROUP BY ALL
    ) USING (language, scrap_url, created_date)
    LEFT JOIN (SELECT entry_id, level FROM ({LABELLED_ENTRIES})) USING (entry_id)
"""

STORE_AFTER_DELETE = """
    SELECT * FROM word_store w
    WHERE NOT (language = 'en' AND category IS NOT DISTINCT FROM 'grand_lexique')
      AND (scrap_url IS NULL OR EXISTS (
          SELECT 1 FROM work_queue q WHERE q.language = w.language AND q.scrap_url = w.scrap_url
      ))
"""

RESCORED_WORDS = f"""
    SELECT word_id, w.language, w.difficulty AS old_difficulty,
           coalesce(level, w.difficulty) AS difficulty,
           coalesce(level, w.difficulty) IS DISTINCT FROM w.difficulty AS is_changed
    FROM word_store w
    LEFT JOIN ({build_nearest_centroid_sql("SELECT * FROM word_store", "word_id")}) USING (word_id)
"""

REFRESHED_FREQUENCIES = f"""
    WITH corpus AS ({CORPUS_LEXICON}), merged AS (
        SELECT language, token, frequency FROM corpus
        UNION ALL
        SELECT language, token, frequency FROM lexicon ANTI JOIN corpus USING (language, token)
    )
    SELECT word_id, language, word, w.frequency AS old_frequency, fresh.frequency
    FROM word_store w
    LEFT JOIN ({build_phrase_frequency_sql("word_store", "word_id", "merged")}) fresh USING (word_id)
"""
