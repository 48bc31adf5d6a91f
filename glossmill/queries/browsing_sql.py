"""DuckDB SQL equivalents of the browsing queries."""

from glossmill.queries.common_sql import LATEST_WORD_RECORDS

BROWSE_RESULTS = """
    WITH chosen AS (SELECT * FROM german_vocabulary WHERE category = 'grand_lexique')
    SELECT 1 AS request_no, id,
           row_number() OVER (ORDER BY german_word NULLS FIRST, id) AS sort_pos,
           german_word, french_word
    FROM chosen
    UNION ALL
    SELECT 2, id, row_number() OVER (ORDER BY frequency DESC NULLS LAST, id),
           german_word, french_word
    FROM german_vocabulary
    UNION ALL
    SELECT 3, id, row_number() OVER (ORDER BY german_word DESC NULLS LAST, id),
           german_word, french_word
    FROM chosen
    UNION ALL
    SELECT 4, id, NULL, german_word, french_word FROM chosen
"""

CATEGORY_LABELS = """
    SELECT DISTINCT category, replace(category, '_', ' ') AS label
    FROM german_vocabulary WHERE category IS NOT NULL
"""

ALPHABETICAL_POSITIONS = """
    SELECT word_id, language,
           row_number() OVER (PARTITION BY language ORDER BY word NULLS FIRST, word_id) AS sort_pos,
           word, translation
    FROM word_store
"""

FREQUENCY_POSITIONS = """
    SELECT word_id, language, category,
           row_number() OVER (
               PARTITION BY language, category ORDER BY frequency DESC NULLS LAST, word_id
           ) AS sort_pos,
           word, translation
    FROM word_store
"""

CATEGORY_PROFILES = f"""
    SELECT language, category, count(*) AS word_count,
           count(*) FILTER (difficulty = 'EASY') AS easy_count,
           count(*) FILTER (difficulty = 'MEDIUM') AS medium_count,
           count(*) FILTER (difficulty = 'HARD') AS hard_count,
           count(*) FILTER (coalesce(difficulty, '') NOT IN ('EASY', 'MEDIUM', 'HARD'))
               AS unlabelled_count,
           avg(number_char) AS mean_number_char, avg(frequency) AS mean_frequency,
           avg(similarity_score) AS mean_similarity_score
    FROM ({LATEST_WORD_RECORDS})
    WHERE category IS NOT NULL
    GROUP BY ALL
"""

TOP_WORDS = """
    WITH newest AS (
        SELECT * FROM word_store WHERE word <> '' AND translation <> ''
        QUALIFY word_id = max(word_id) OVER (PARTITION BY language, word, translation)
    )
    SELECT language, difficulty,
           (row_number() OVER (
               PARTITION BY language, difficulty ORDER BY frequency DESC, word, translation
           ))::INT AS rank_no,
           word, translation, frequency
    FROM newest
    WHERE frequency IS NOT NULL AND difficulty IN ('EASY', 'MEDIUM', 'HARD')
    QUALIFY rank_no <= 100
"""
