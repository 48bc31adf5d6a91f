"""DuckDB SQL equivalents of the inference queries. Training has no unique expected result."""

from glossmill.queries.common_sql import LABELLED_ENTRIES, USABLE_ENTRIES

MODEL_FEATURES = f"""
    SELECT entry_id, language, similarity_score, number_char FROM ({USABLE_ENTRIES})
"""

STANDARD_SCORES = f"""
    SELECT entry_id, language,
           CASE WHEN count(DISTINCT similarity_score) OVER same = 1 THEN 0
                ELSE (similarity_score - avg(similarity_score) OVER same)
                     / stddev_pop(similarity_score) OVER same END AS z_sim,
           CASE WHEN count(DISTINCT number_char) OVER same = 1 THEN 0
                ELSE (number_char - avg(number_char) OVER same)
                     / stddev_pop(number_char) OVER same END AS z_len
    FROM ({USABLE_ENTRIES})
    WINDOW same AS (PARTITION BY language)
"""

DIFFICULTY_LABELS = f"""
    SELECT entry_id, language, cluster_id, sqrt(squared_distance) AS distance, level AS difficulty,
           CASE level WHEN 'EASY' THEN 'HARD' WHEN 'HARD' THEN 'EASY' ELSE level END
               AS reversed_difficulty
    FROM ({LABELLED_ENTRIES})
"""

MONTHLY_DRIFT = f"""
    SELECT language, date_trunc('month', created_date)::DATE AS month_start, count(*) AS row_count,
           avg(z_sim) AS mean_z_sim, avg(z_len) AS mean_z_len,
           avg(squared_distance) AS mean_squared_distance,
           count(*) FILTER (level = 'EASY') / count(*) AS easy_share,
           count(*) FILTER (level = 'MEDIUM') / count(*) AS medium_share,
           count(*) FILTER (level = 'HARD') / count(*) AS hard_share
    FROM ({LABELLED_ENTRIES})
    GROUP BY ALL
"""
