"""Compare HTML extraction with a full element tree built by the standard library's parser."""

from collections import Counter

from glossmill.queries import pages
from tests import brute_force as plain
from tests.helpers import assert_same_rows


def test_extract_list_links(spark, tables):
    expected = [
        (fetch.fetch_id, position, fetch.url, link)
        for fetch in plain.get_successful_fetches(tables)
        for position, link in enumerate(plain.extract_links(fetch.html))
    ]
    assert_same_rows(pages.extract_list_links(spark, tables.folder), expected)


def test_extract_word_pairs(spark, tables):
    expected = [
        (fetch.fetch_id, position, fetch.url, *pair)
        for fetch in plain.get_successful_fetches(tables)
        for position, pair in enumerate(plain.extract_pairs(fetch.html))
    ]
    assert_same_rows(pages.extract_word_pairs(spark, tables.folder), expected)


def test_extract_menu_links(spark, tables):
    expected = [
        (page.page_id, position, link, plain.category(link))
        for page in tables.rows("pages")
        for position, link in enumerate(plain.extract_links(page.html, "ul"))
    ]
    assert_same_rows(pages.extract_menu_links(spark, tables.folder), expected)


def test_page_layout_audit(spark, tables):
    def classify_row(cells):
        align = cells[0].get("align") if cells else None
        return [not cells, align is None, align != "LEFT", len(cells) == 1, True].index(
            True
        )

    expected = []
    for url, fetch in plain.current_pages(tables).items():
        class_counts = Counter(map(classify_row, plain.extract_table_cells(fetch.html)))
        has_table = plain.find_first_element(fetch.html, "table") is not None
        counts = (class_counts[class_id] for class_id in range(5))
        expected.append((url, fetch.fetch_id, has_table, class_counts.total(), *counts))
    assert_same_rows(pages.page_layout_audit(spark, tables.folder), expected)


def test_list_changes(spark, tables):
    expected = []
    for url, fetches in plain.group_by(
        plain.get_successful_fetches(tables), lambda f: f.url
    ).items():
        if len(fetches) >= 2:
            old, new = (
                {p for p in plain.extract_pairs(fetch.html) if all(p)}
                for fetch in fetches[-2:]
            )
            fetch_ids = [fetch.fetch_id for fetch in fetches[-2:]]
            expected += [
                (url, *p, "added" if p in new else "removed", *fetch_ids)
                for p in old ^ new
            ]
    assert_same_rows(pages.list_changes(spark, tables.folder), expected)


def test_crawl_reachable_urls(spark, tables):
    pages_by_url = plain.current_pages(tables)
    expected = []
    for language, language_config in plain.config(tables).items():
        url_queue = [
            url for url in pages_by_url if plain.is_index_url(url, language_config)
        ]
        depths = dict.fromkeys(url_queue, 0)
        for url in url_queue:
            for link in (
                plain.extract_links(pages_by_url[url].html)
                if url in pages_by_url
                else ()
            ):
                if link.startswith(plain.SITE_PREFIXES) and link not in depths:
                    depths[link] = depths[url] + 1
                    url_queue.append(link)
        expected += [
            (language, url, depth, url in pages_by_url) for url, depth in depths.items()
        ]
    assert_same_rows(pages.crawl_reachable_urls(spark, tables.folder), expected)
