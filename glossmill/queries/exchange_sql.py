"""DuckDB SQL for the expected results of the import and export queries."""

ENTRIES_AFTER_CSV = """
    SELECT entry_id, nullif(language, '') AS language, nullif(scrap_url, '') AS scrap_url,
           created_date, nullif(translation, '') AS translation, nullif(word, '') AS word,
           nullif(category, '') AS category
    FROM raw_entries
"""

MANIFEST_LINKS = """
    SELECT language, row_number() OVER (PARTITION BY language ORDER BY item_id) - 1 AS link_pos,
           'urls_to_scrap_' || language || '.json' AS manifest_name, scrap_url
    FROM work_queue
"""

IMPORTED_WORDS = """
    SELECT language, id, french_word AS translation, word, category,
           number_char, frequency, similarity_score,
           CASE difficulty WHEN 1 THEN 'EASY' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HARD' END
               AS difficulty
    FROM (
        SELECT 'de' AS language, * RENAME (german_word AS word) FROM german_vocabulary
        UNION ALL
        SELECT 'en', * FROM english_vocabulary
    )
"""

LANGUAGE_VIEWS = """
    SELECT word_id, language, trans_name_col AS translation_column, base_name_col AS word_column,
           translation, word, category, difficulty
    FROM word_store JOIN language_config USING (language)
"""

LIST_FILE_RECORDS = """
    WITH named AS (
        SELECT language, scrap_url, created_date, file_name,
               trans_name_col || ',' || base_name_col || ',category' AS cells,
               bool_or(status = 'FINISHED') AS is_finished
        FROM work_queue JOIN language_config USING (language)
        WHERE created_date IS NOT NULL AND file_name IS NOT NULL
        GROUP BY ALL
    ), records AS (
        SELECT *, 'raw-data' AS zone, entry_id AS place, '' AS more
        FROM named JOIN raw_entries USING (language, scrap_url, created_date)
        UNION ALL BY NAME
        SELECT *, 'pre-processed' AS zone, entry_id AS place,
               ',Number_char,Frequency,Similarity_score' AS more
        FROM named JOIN enriched_entries USING (language, scrap_url, created_date)
        UNION ALL BY NAME
        SELECT *, 'post-processed' AS zone, word_id AS place,
               ',Number_char,Frequency,Similarity_score,Difficulty' AS more
        FROM named JOIN word_store USING (language, scrap_url) WHERE is_finished
    )
    SELECT zone, language, scrap_url, created_date, file_name,
           row_number() OVER in_file - 1 AS row_pos, cells || more AS header,
           nullif(translation, '') AS translation, nullif(word, '') AS word,
           nullif(category, '') AS category, number_char, frequency, similarity_score,
           nullif(difficulty, '') AS difficulty
    FROM records
    WINDOW in_file AS (
        PARTITION BY zone, language, scrap_url, created_date, file_name ORDER BY place
    )
"""

LOADED_TABLES = """
    WITH tables AS (
        SELECT 'de' AS language, * RENAME (german_word AS word, french_word AS translation)
        FROM german_vocabulary
        UNION ALL
        SELECT 'en', * FROM english_vocabulary
    ), newest AS (
        SELECT * REPLACE (
            CASE difficulty WHEN 'EASY' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HARD' THEN 3 END
            AS difficulty
        )
        FROM word_store
        WHERE language IN ('de', 'en') AND length(word) BETWEEN 1 AND 100
          AND length(translation) BETWEEN 1 AND 100 AND length(category) BETWEEN 1 AND 100
        QUALIFY word_id = max(word_id) OVER (PARTITION BY language, word, translation, category)
    ), merged AS (
        SELECT *, 'kept' AS action
        FROM tables ANTI JOIN newest USING (language, word, translation, category)
        UNION ALL BY NAME
        SELECT newest.*, id, 'updated' AS action
        FROM tables JOIN newest USING (language, word, translation, category)
        UNION ALL BY NAME
        SELECT *, 'inserted' AS action,
               (SELECT coalesce(max(id), 0) FROM tables t WHERE t.language = newest.language)
               + row_number() OVER (PARTITION BY language ORDER BY word_id) AS id
        FROM newest ANTI JOIN tables USING (language, word, translation, category)
    )
    SELECT language, id, translation, word, category, number_char, frequency, similarity_score,
           difficulty, action
    FROM merged
"""
