"""Discover word lists by following links from each language's index pages."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from glossmill.functions.urls import validate_url
from glossmill.operators.extraction import extract_list_links, prefilter_by_tag
from glossmill.operators.fetches import (
    MAX_PUSHED_FILTERS,
    join_page_bodies,
    get_successful_urls,
)
from glossmill.operators.joins import join_lookup, semi_join
from glossmill.operators.languages import configured_languages
from glossmill.scratch import materialize_table

_MAX_LINEAGE_DEPTH = 16


def filter_index_pages(pages: DataFrame, config: DataFrame) -> DataFrame:
    """Keep the rows whose ``url`` is an index page, and add that index's ``language``.

    An index URL is a language's ``crawling_url``, optionally followed by ``?`` and a query string.
    """
    same_path = "substring_index(url, '?', 1) = substring_index(crawling_url, '?', 1)"
    has_prefix = "startswith(url || '?', crawling_url || '?')"
    indexes = config.select("language", "crawling_url")
    return pages.join(indexes, expr(f"{same_path} AND {has_prefix}")).drop(
        "crawling_url"
    )


def filter_by_index_prefix(fetches: DataFrame, config: DataFrame) -> DataFrame:
    """Filter fetches by index URL prefix, using a predicate that is pushed down to the scan."""
    prefixes = {language.crawling_url for language in configured_languages(config)}
    while len(prefixes) > MAX_PUSHED_FILTERS:
        max_length = max(map(len, prefixes)) - 1
        prefixes = {prefix[:max_length] for prefix in prefixes}
    return fetches.filter(
        reduce(or_, map(col("url").startswith, sorted(prefixes)), lit(False))
    )


def current_indexes(config: DataFrame, fetches: DataFrame) -> DataFrame:
    """Materialize ``url``, ``fetch_id`` and ``language`` of the currently available index pages."""
    return materialize_table(filter_index_pages(get_successful_urls(fetches), config))


def extract_index_links(indexes: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return distinct ``language`` and ``scrap_url`` links on the ``current_indexes`` pages.

    ``place`` is a sort key that orders the links by page, then by position on the page.
    """
    pages = join_page_bodies(indexes, prefilter_by_tag(fetches, "ol"))
    links = extract_list_links(pages).withColumnRenamed("href", "scrap_url")
    sort_key = expr("min(struct(length(url) AS url_length, url, link_pos)) AS place")
    return links.groupBy("language", "scrap_url").agg(sort_key)


def index_problems(
    config: DataFrame, indexes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each configured language that has no ``links``, with the reason."""
    page_counts = indexes.groupBy("language").agg(count("*").alias("page_count"))
    return (
        config.join(links.select("language").distinct(), "language", "left_anti")
        .join(page_counts, "language", "left")
        .selectExpr(
            "language",
            "crawling_url",
            "if(page_count IS NULL, 'index_not_found', 'no_links') AS reason",
        )
    )


def crawl_reachable_urls(
    config: DataFrame, fetches: DataFrame, allowed_host: str
) -> DataFrame:
    """Follow ordered-list links within the site to any depth, for all languages at once.

    Pages are parsed once into a link table. Most links point to leaf pages (word lists), so the
    search only traverses links between non-leaf pages and resolves the last hop in a single join.
    """
    successful_urls = materialize_table(get_successful_urls(fetches))
    links = extract_list_links(
        join_page_bodies(successful_urls, prefilter_by_tag(fetches, "ol"))
    )
    links = materialize_table(
        links.filter(validate_url("href", allowed_host)).select("url", "href")
    )
    non_leaf_links = materialize_table(
        semi_join(links, links.selectExpr("url AS href"), ["href"])
    )

    seeds = materialize_table(
        filter_index_pages(successful_urls, config).selectExpr(
            "language", "url", "0 AS depth"
        )
    )
    return (
        seeds.union(_follow_links(_breadth_first_search(seeds, non_leaf_links), links))
        .groupBy("language", "url")
        .agg(F.min("depth").alias("depth"))
        .join(successful_urls, "url", "left")
        .selectExpr("language", "url", "depth", "fetch_id IS NOT NULL AS is_found")
    )


def _follow_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    outlinks = join_lookup(links, pages, ["url"])
    return outlinks.selectExpr("language", "href AS url", "depth + 1 AS depth")


def _breadth_first_search(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Return all pages reachable from ``seeds``. Each level is materialized and expanded once."""
    levels = [seeds]
    while True:
        visited = reduce(DataFrame.union, levels)
        targets = _follow_links(levels[-1], links).distinct()
        frontier = materialize_table(
            targets.join(visited, ["language", "url"], "left_anti")
        )
        if frontier.isEmpty():
            return visited
        if len(levels) >= _MAX_LINEAGE_DEPTH:
            levels = [materialize_table(visited)]
        levels.append(frontier)
