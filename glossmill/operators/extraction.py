"""Extract links and word pairs from HTML pages, and audit and diff page content."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, desc, expr, lit, posexplode, rlike

from glossmill.functions.markup import parse_list_links_column, parse_table_rows_column
from glossmill.operators.fetches import (
    IS_SUCCESSFUL,
    join_page_bodies,
    get_successful_urls,
)
from glossmill.operators.ranking import top_n_per_group
from glossmill.schemas import LIST_KEY
from glossmill.scratch import materialize_table

# Each table row ``tr`` matches exactly one predicate. Headings and notes are not aligned LEFT.
_ROW_CLASS_PREDICATES = {
    "no_cell_rows": "tr.first_cell IS NULL",
    "no_align_rows": "tr.first_cell IS NOT NULL AND tr.align IS NULL",
    "other_align_rows": "tr.align != 'LEFT'",
    "one_cell_rows": "tr.align = 'LEFT' AND tr.second_cell IS NULL",
    "pair_rows": "tr.align = 'LEFT' AND tr.second_cell IS NOT NULL",
}
_PAIR_ROWS_EXPR = f"filter(table_rows, tr -> {_ROW_CLASS_PREDICATES['pair_rows']})"


def prefilter_by_tag(pages: DataFrame, tag: str) -> DataFrame:
    """Filter out pages that cannot contain a ``tag`` element, before shuffling or parsing them."""
    return pages.filter(rlike("html", lit(rf"(?i)<\Q{tag}\E")))


def extract_list_links(pages: DataFrame, list_tag: str = "ol") -> DataFrame:
    """Explode ``html`` into one row per linked item of the first list: ``link_pos`` and ``href``.

    Links are not trimmed, resolved or deduplicated. The ``html`` column is dropped.
    """
    links = array_compact(parse_list_links_column("html", list_tag))
    exploded = prefilter_by_tag(pages, list_tag).select(
        "*", posexplode(links).alias("link_pos", "href")
    )
    return exploded.drop("html")


def extract_word_pairs(pages: DataFrame) -> DataFrame:
    """Explode ``html`` into one row per word pair in the first table.

    Replaces ``html`` with ``row_pos``, ``translation`` (first cell) and ``word`` (second cell).
    Cells are untrimmed and may be empty, and duplicates are kept.
    """
    return (
        _parse_tables(prefilter_by_tag(pages, "table"))
        .selectExpr(
            "* EXCEPT (table_rows)", f"posexplode({_PAIR_ROWS_EXPR}) AS (row_pos, tr)"
        )
        .selectExpr(
            "* EXCEPT (tr)", "tr.first_cell AS translation", "tr.second_cell AS word"
        )
    )


def extract_pairs_for_lists(lists: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join the distinct ``lists`` to their pages on ``fetch_id`` and extract the word pairs."""
    return extract_word_pairs(join_page_bodies(lists, fetches))


def audit_page_layout(pages: DataFrame) -> DataFrame:
    """Count each page's table rows by the reason they are extracted or skipped."""
    rows_expr = "coalesce(table_rows, array())"
    count_exprs = [
        f"bigint(size(filter({rows_expr}, tr -> {predicate}))) AS {name}"
        for name, predicate in _ROW_CLASS_PREDICATES.items()
    ]
    return _parse_tables(pages).selectExpr(
        "url",
        "fetch_id",
        "table_rows IS NOT NULL AS has_table",
        f"bigint(size({rows_expr})) AS table_rows",
        *count_exprs,
    )


def diff_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the pairs added or removed between each URL's two latest successful fetches."""
    successful = (
        fetches.filter(IS_SUCCESSFUL).select("url", "fetched_at", "fetch_id").distinct()
    )
    newest_first = [desc("fetched_at"), desc("fetch_id")]
    fetches_to_compare = materialize_table(
        top_n_per_group(successful, ["url"], newest_first, 2, "age")
        .groupBy("url")
        .agg(
            expr("max(fetch_id) FILTER (WHERE age = 2) AS old_fetch_id"),
            expr("max(fetch_id) FILTER (WHERE age = 1) AS new_fetch_id"),
        )
        .filter("old_fetch_id IS NOT NULL")
        .selectExpr("*", "explode(array(old_fetch_id, new_fetch_id)) AS fetch_id")
    )
    return (
        extract_pairs_for_lists(fetches_to_compare, fetches)
        .filter("translation != '' AND word != ''")
        .groupBy("url", "translation", "word", "old_fetch_id", "new_fetch_id")
        .agg(
            expr("bool_or(fetch_id = old_fetch_id) AS in_old"),
            expr("bool_or(fetch_id = new_fetch_id) AS in_new"),
        )
        .filter("in_old != in_new")
        .selectExpr(
            "url",
            "translation",
            "word",
            "if(in_new, 'added', 'removed') AS change_type",
            "old_fetch_id",
            "new_fetch_id",
        )
    )


def changes_since_publishing(
    items: DataFrame, fetches: DataFrame, words: DataFrame
) -> DataFrame:
    """Compare the distinct complete pairs on each list's current page with those in ``words``.

    Returns ``added_pairs``, ``removed_pairs`` and ``outcome`` per list. The outcome is ``changed``,
    ``unchanged``, or ``not_found`` (with null counts) if the latest fetch failed or is missing.
    """
    successful_urls = get_successful_urls(fetches).withColumnRenamed("url", "scrap_url")
    lists = materialize_table(
        items.select(*LIST_KEY).distinct().join(successful_urls, "scrap_url", "left")
    )
    pair_key = [*LIST_KEY, "translation", "word"]
    change_counts = (
        extract_pairs_for_lists(lists, fetches)
        .selectExpr(*pair_key, "true AS on_page")
        .union(words.selectExpr(*pair_key, "false AS on_page"))
        .filter("translation != '' AND word != ''")
        .groupBy(pair_key)
        .agg(
            expr("every(on_page) AS is_added"), expr("every(NOT on_page) AS is_removed")
        )
        .groupBy(*LIST_KEY)
        .agg(
            expr("count_if(is_added) AS added"), expr("count_if(is_removed) AS removed")
        )
    )
    return lists.join(change_counts, list(LIST_KEY), "left").selectExpr(
        *LIST_KEY,
        "CASE WHEN fetch_id IS NULL THEN 'not_found' WHEN added + removed > 0 THEN 'changed'"
        " ELSE 'unchanged' END AS outcome",
        "if(fetch_id IS NULL, NULL, coalesce(added, 0)) AS added_pairs",
        "if(fetch_id IS NULL, NULL, coalesce(removed, 0)) AS removed_pairs",
    )


def _parse_tables(pages: DataFrame) -> DataFrame:
    return pages.withColumn("table_rows", parse_table_rows_column("html")).drop("html")
