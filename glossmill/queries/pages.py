"""Queries that extract and audit the content of fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.functions.urls import url_category
from glossmill.operators import crawl, extraction, fetches
from glossmill.queries.presets import SITE
from glossmill.sources.tables import read_table


def resolve_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch of every queued URL, including the HTML if it succeeded."""
    queue = read_table(spark, data_dir, "work_queue")
    return fetches.resolve_pages(queue, read_table(spark, data_dir, "page_fetches"))


def extract_list_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from the first ordered list of every successful fetch."""
    fetch_log = read_table(spark, data_dir, "page_fetches")
    pages = fetches.dedup_successful_pages(extraction.prefilter_by_tag(fetch_log, "ol"))
    return extraction.extract_list_links(pages).select(
        "fetch_id", "link_pos", "url", "href"
    )


def extract_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the word pairs from the first HTML table of every successful fetch."""
    pages = fetches.get_successful_pages(
        read_table(spark, data_dir, "page_fetches", spread=True)
    )
    pairs = extraction.extract_word_pairs(pages)
    return pairs.select("fetch_id", "row_pos", "url", "translation", "word")


def extract_menu_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links and their categories from the first unordered list of each external page."""
    pages = read_table(spark, data_dir, "pages", spread=True).select("page_id", "html")
    links = extraction.extract_list_links(pages, list_tag="ul")
    return links.withColumn("category", url_category("href"))


def page_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each current page's table rows that yield a word pair, and skipped rows by reason."""
    fetch_log = read_table(spark, data_dir, "page_fetches")
    return extraction.audit_page_layout(fetches.current_pages(fetch_log))


def list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word pairs added or removed in each page's latest refetch."""
    return extraction.diff_latest_fetches(read_table(spark, data_dir, "page_fetches"))


def crawl_reachable_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every URL reachable from each language's index page, with its minimum link depth."""
    config = read_table(spark, data_dir, "language_config")
    fetch_log = read_table(spark, data_dir, "page_fetches")
    return crawl.crawl_reachable_urls(config, fetch_log, SITE.allowed_host)
