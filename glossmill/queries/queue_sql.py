"""DuckDB SQL equivalents of the work queue queries."""

from glossmill.queries.common_sql import LATEST_FETCHES, USABLE_ENTRIES

VALID_URLS = r"""
    SELECT item_id, scrap_url,
           regexp_matches(scrap_url, '^https?://vocab\.example\.com/') AS is_valid
    FROM work_queue
"""

URL_CATEGORIES = """
    WITH paths AS (
        SELECT item_id, scrap_url,
               regexp_extract(scrap_url, '^[^?#]*')
                   .regexp_replace('^[A-Za-z][A-Za-z0-9+.-]*:', '')
                   .regexp_replace('^//[^/]*', '')
                   .regexp_replace(';[^/]*$', '') AS path
        FROM work_queue
    )
    SELECT item_id, scrap_url,
           coalesce(list_filter(string_split(path, '/'), lambda s: s NOT IN ('', '.'))[-1], '')
               AS last_segment,
           replace(replace(last_segment, '-pdf', ''), '-', '_') AS category
    FROM paths
"""

NEXT_WORK_ITEMS = """
    SELECT item_id, language, scrap_url, status, file_name, created_date,
           (row_number() OVER (PARTITION BY status ORDER BY item_id))::INT AS pick_no
    FROM work_queue
    WHERE status = 'WAITING FOR SCRAPING'
       OR status IN ('WAITING FOR PROCESSING', 'WAITING FOR AI PROCESSING')
          AND created_date = DATE '2024-10-29'
    QUALIFY pick_no <= 100
"""

REJECTED_ITEMS = f"""
    SELECT q.item_id, q.language, q.scrap_url,
           CASE
               WHEN q.language NOT IN (SELECT language FROM language_config) THEN 'unknown_language'
               WHEN status = 'WAITING FOR SCRAPING' THEN CASE
                   WHEN NOT is_valid THEN 'bad_url'
                   WHEN category = '' THEN 'no_category'
                   WHEN status_code IS DISTINCT FROM 200 THEN 'page_not_found'
               END
               WHEN files.stage IS NULL THEN 'file_missing'
           END AS reason,
           replace(status, 'WAITING FOR', 'ERROR WHILE') AS error_status
    FROM work_queue q
    JOIN ({VALID_URLS}) v USING (item_id)
    JOIN ({URL_CATEGORIES}) c USING (item_id)
    LEFT JOIN ({LATEST_FETCHES}) f ON f.url = q.scrap_url
    LEFT JOIN (
        SELECT 'WAITING FOR PROCESSING' AS stage, language, scrap_url, created_date FROM raw_entries
        UNION
        SELECT 'WAITING FOR AI PROCESSING', language, scrap_url, created_date FROM enriched_entries
    ) files ON files.stage = q.status AND files.language = q.language
           AND files.scrap_url = q.scrap_url AND files.created_date = q.created_date
    WHERE status IN ('WAITING FOR SCRAPING', 'WAITING FOR PROCESSING', 'WAITING FOR AI PROCESSING')
      AND reason IS NOT NULL
"""

RETRIED_QUEUE = f"""
    WITH failed AS (
        SELECT * REPLACE (replace(status, 'ERROR WHILE', 'WAITING FOR') AS status)
        FROM work_queue
        WHERE regexp_full_match(status, 'ERROR WHILE (SCRAPING|PROCESSING|AI PROCESSING)')
    ), rejected AS (
        WITH work_queue AS (FROM failed) {REJECTED_ITEMS}
    ), modelled AS (
        SELECT language FROM difficulty_models
        UNION
        SELECT language FROM ({USABLE_ENTRIES})
        GROUP BY language HAVING count(DISTINCT (similarity_score, number_char)) >= 3
    ), checked AS (
        SELECT item_id, status AS stage,
               CASE WHEN reason IS NULL AND status = 'WAITING FOR AI PROCESSING'
                         AND failed.language NOT IN (FROM modelled) THEN 'no_model'
                    ELSE reason END AS failure
        FROM failed LEFT JOIN rejected USING (item_id)
    )
    SELECT item_id, language, scrap_url,
           if(stage IS NOT NULL AND failure IS NULL, stage, status) AS status,
           file_name, created_date,
           stage IS NOT NULL AND failure IS NULL AS is_retried, failure AS reason
    FROM work_queue LEFT JOIN checked USING (item_id)
"""

UPDATED_QUEUE = """
    WITH marked AS (
        SELECT *, language = 'de' AND status = 'FINISHED' AS is_reset,
               item_id = min(item_id) FILTER (status = 'ERROR WHILE SCRAPING') OVER () AS is_retried
        FROM work_queue
    )
    SELECT item_id, language, scrap_url,
           CASE WHEN language = 'xx' THEN 'FINISHED'
                WHEN is_reset OR is_retried THEN 'WAITING FOR SCRAPING'
                ELSE status END AS status,
           CASE WHEN NOT is_reset THEN file_name END AS file_name,
           CASE WHEN NOT is_reset THEN created_date END AS created_date,
           CASE WHEN is_reset THEN DATE '2024-10-29' END AS reset_date
    FROM marked
"""

ADVANCED_QUEUE = f"""
    WITH staged AS (
        SELECT item_id, max(r.created_date) AS staged_on
        FROM work_queue q JOIN raw_entries r USING (language, scrap_url)
        WHERE status = 'WAITING FOR SCRAPING'
        GROUP BY item_id
    )
    SELECT item_id, language, q.scrap_url,
           CASE WHEN staged_on IS NULL THEN status ELSE 'WAITING FOR PROCESSING' END AS status,
           coalesce('vocab_' || category || '_' || staged_on || '.csv', file_name) AS file_name,
           coalesce(staged_on, created_date) AS created_date,
           staged_on IS NOT NULL AS advanced
    FROM work_queue q JOIN ({URL_CATEGORIES}) c USING (item_id) LEFT JOIN staged USING (item_id)
"""

QUEUE_PROGRESS = """
    SELECT language, status, base_name_col, trans_name_col,
           count(*) AS item_count,
           count(DISTINCT scrap_url) AS list_count,
           count(*) / sum(count(*)) OVER (PARTITION BY language) AS item_share,
           min(created_date) AS oldest_date
    FROM work_queue LEFT JOIN language_config USING (language)
    GROUP BY language, status, base_name_col, trans_name_col
"""

STRANDED_ITEMS = """
    SELECT item_id, language, scrap_url, status,
           CASE
               WHEN status IN ('WAITING FOR PROCESSING', 'WAITING FOR AI PROCESSING') THEN CASE
                   WHEN created_date IS NULL THEN 'undated'
                   WHEN created_date < DATE '2024-10-29' THEN 'stale'
               END
               WHEN status = 'FINISHED' THEN CASE WHEN is_stored IS NULL THEN 'words_missing' END
               WHEN status NOT IN ('WAITING FOR SCRAPING', 'ERROR WHILE SCRAPING',
                                   'ERROR WHILE PROCESSING', 'ERROR WHILE AI PROCESSING')
                   THEN 'unknown_status'
           END AS reason,
           (DATE '2024-10-29' - created_date)::INT AS age_days
    FROM work_queue
    LEFT JOIN (SELECT DISTINCT language, scrap_url, true AS is_stored FROM word_store)
        USING (language, scrap_url)
    WHERE reason IS NOT NULL
"""

FILE_NAME_COLLISIONS = """
    SELECT *, count(*) OVER same_name AS list_count,
           count(DISTINCT language) OVER same_name AS language_count
    FROM (SELECT DISTINCT file_name, language, scrap_url FROM work_queue WHERE file_name NOT NULL)
    WINDOW same_name AS (PARTITION BY file_name)
    QUALIFY list_count >= 2
"""
