"""DuckDB SQL for the expected final results of the streaming aggregations."""

from glossmill.queries.common_sql import LABELLED_ENTRIES, USABLE_ENTRIES

DAILY_FETCH_COUNTS = """
    SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS fetch_count,
           count(*) FILTER (status_code = 200) AS found_count,
           count(*) FILTER (status_code <> 200) AS failed_count,
           count(*) FILTER (status_code IS NULL) AS no_answer_count
    FROM (SELECT DISTINCT fetch_id, fetched_at, status_code FROM page_fetches)
    GROUP BY ALL
"""

DAILY_LEVEL_COUNTS = f"""
    SELECT language, created_date, coalesce(level, 'UNSCORED') AS difficulty,
           count(*) AS word_count, avg(number_char) AS mean_number_char,
           avg(similarity_score) AS mean_similarity_score
    FROM ({USABLE_ENTRIES})
    LEFT JOIN (SELECT entry_id, level FROM ({LABELLED_ENTRIES})) USING (entry_id)
    GROUP BY ALL
"""
