"""DuckDB SQL equivalents of the raw entry queries."""

from glossmill.functions.csv_text import NA_VALUES
from glossmill.queries.common_sql import CLEAN_ENTRIES, build_phrase_frequency_sql

CLEANING_REPORT = f"""
    WITH files AS (
        SELECT language, scrap_url, created_date, count(*) AS total_rows,
               count(*) FILTER (translation <> '' AND word <> '' AND category <> '') AS complete
        FROM raw_entries GROUP BY ALL
    ), kept AS (
        SELECT language, scrap_url, created_date, count(*) AS kept,
               count(*) FILTER (
                   list_has_any([translation, word, category], {list(NA_VALUES)})
               ) AS at_risk
        FROM ({CLEAN_ENTRIES}) GROUP BY ALL
    )
    SELECT language, scrap_url, created_date, total_rows,
           total_rows - complete AS incomplete_rows,
           complete - coalesce(kept, 0) AS repeated_rows,
           coalesce(kept, 0) AS kept_rows,
           coalesce(at_risk, 0) AS at_risk_rows
    FROM files LEFT JOIN kept USING (language, scrap_url, created_date)
"""

WORD_FREQUENCIES = f"""
    SELECT entry_id, language, word, token_count, frequency
    FROM raw_entries
    LEFT JOIN ({build_phrase_frequency_sql("raw_entries", "entry_id", "lexicon")}) USING (entry_id)
"""

LEXICON_GAPS = rf"""
    WITH occurrences AS (
        SELECT entry_id, language, scrap_url,
               unnest(regexp_extract_all(lower(word), '\p{{L}}+')) AS token
        FROM ({CLEAN_ENTRIES})
    ), gaps AS (
        SELECT DISTINCT * FROM occurrences ANTI JOIN lexicon USING (language, token)
    )
    SELECT language, token, count(*) AS entry_count, count(DISTINCT scrap_url) AS list_count,
           count(*) FILTER (gap_count = 1) AS sole_gap_count
    FROM gaps JOIN (SELECT entry_id, count(*) AS gap_count FROM gaps GROUP BY ALL) USING (entry_id)
    GROUP BY language, token
"""

TRANSLATION_VARIANTS = """
    WITH pairs AS (
        SELECT * FROM raw_entries WHERE word <> '' AND translation <> ''
    ), words AS (
        SELECT language, word, count(DISTINCT translation) AS translation_count,
               count(DISTINCT scrap_url) AS list_count
        FROM pairs GROUP BY ALL
    ), support AS (
        SELECT language, word, translation AS top_translation,
               count(DISTINCT scrap_url) AS top_support
        FROM pairs GROUP BY ALL
    )
    SELECT * FROM words JOIN support USING (language, word)
    WHERE translation_count >= 2
    QUALIFY row_number() OVER (
        PARTITION BY language, word ORDER BY top_support DESC, top_translation
    ) = 1
"""
