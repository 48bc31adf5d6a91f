"""DuckDB SQL equivalent of the page lookup. Parsing nested HTML cannot be expressed in SQL."""

from glossmill.queries.common_sql import LATEST_FETCHES

CURRENT_PAGES = f"""
    SELECT scrap_url, fetch_id, status_code,
           status_code IS NOT DISTINCT FROM 200 AS is_found,
           CASE WHEN status_code = 200 THEN html END AS html
    FROM (SELECT DISTINCT scrap_url FROM work_queue)
    LEFT JOIN ({LATEST_FETCHES}) ON url = scrap_url
"""
