"""Shared DuckDB SQL fragments. Each input table is expected as a view of the same name."""

LATEST_FETCHES = """
    SELECT * FROM page_fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

CLEAN_ENTRIES = """
    SELECT min(entry_id) AS entry_id, language, scrap_url, created_date, translation, word, category
    FROM raw_entries
    WHERE translation <> '' AND word <> '' AND category <> ''
    GROUP BY ALL
"""

USABLE_ENTRIES = """
    SELECT min(entry_id) AS entry_id, * EXCLUDE (entry_id)
    FROM enriched_entries
    WHERE translation <> '' AND word <> '' AND category <> ''
      AND number_char IS NOT NULL AND frequency IS NOT NULL AND similarity_score IS NOT NULL
    GROUP BY ALL
"""

CORPUS_LEXICON = r"""
    SELECT language, token, count(*) AS token_count,
           count(*) / sum(count(*)) OVER (PARTITION BY language) AS frequency
    FROM (
        SELECT lang AS language, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS token
        FROM documents WHERE lang IS NOT NULL
    )
    GROUP BY language, token
"""

LATEST_WORD_RECORDS = """
    SELECT *, count(*) OVER copies AS copy_count
    FROM word_store
    WINDOW copies AS (PARTITION BY language, scrap_url, translation, word, category)
    QUALIFY word_id = max(word_id) OVER copies
"""


def build_phrase_frequency_sql(table: str, id_column: str, lexicon: str) -> str:
    """Build SQL for ``token_count`` and ``frequency`` of each non-null word in ``table``, by ID."""
    return rf"""
    WITH occurrences AS (
        SELECT {id_column}, language, unnest(regexp_extract_all(lower(word), '\p{{L}}+')) AS token
        FROM {table}
    ), sums AS (
        SELECT {id_column}, count(*) AS tokens,
               CASE WHEN bool_and(coalesce(frequency > 0, false)) THEN 1 / sum(1 / frequency) END
                   AS combined
        FROM occurrences LEFT JOIN {lexicon} USING (language, token)
        GROUP BY {id_column}
    )
    SELECT {id_column}, coalesce(tokens, 0)::INT AS token_count, coalesce(combined, 0) AS frequency
    FROM {table} LEFT JOIN sums USING ({id_column})
    WHERE word IS NOT NULL
    """


def build_nearest_centroid_sql(source_sql: str, id_column: str) -> str:
    """Build SQL that assigns each row of ``source_sql`` its nearest centroid and ``level``.

    Rows with a null feature or no model for their language are dropped.
    """
    return f"""
    WITH centroids AS (
        SELECT language, 0 AS cluster_id, c0_sim AS sim, c0_len AS len FROM difficulty_models
        UNION ALL SELECT language, 1, c1_sim, c1_len FROM difficulty_models
        UNION ALL SELECT language, 2, c2_sim, c2_len FROM difficulty_models
    ), levels AS (
        SELECT *, ['HARD', 'MEDIUM', 'EASY'][
            row_number() OVER (PARTITION BY language ORDER BY sim + len, cluster_id)
        ] AS level
        FROM centroids
    ), scaled AS (
        SELECT r.*,
               (similarity_score - mean_sim) / coalesce(nullif(std_sim, 0), 1) AS z_sim,
               (number_char - mean_len) / coalesce(nullif(std_len, 0), 1) AS z_len
        FROM ({source_sql}) r JOIN difficulty_models USING (language)
        WHERE similarity_score IS NOT NULL AND number_char IS NOT NULL
    )
    SELECT scaled.*, cluster_id, level, (z_sim - sim) ^ 2 + (z_len - len) ^ 2 AS squared_distance
    FROM scaled JOIN levels USING (language)
    QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY squared_distance, cluster_id) = 1
    """


LABELLED_ENTRIES = build_nearest_centroid_sql(USABLE_ENTRIES, "entry_id")
