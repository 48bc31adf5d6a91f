"""Brute-force Python reference implementations that share no code with the library."""

import ast
import csv
import io
import math
import re
from collections import Counter, defaultdict, namedtuple
from difflib import SequenceMatcher
from functools import cache
from html.parser import HTMLParser
from itertools import groupby
from pathlib import PurePosixPath
from urllib.parse import urlparse
from xml.etree.ElementTree import Element, SubElement

import numpy as np
from pandas._libs.parsers import STR_NA_VALUES

SITE_PREFIXES = ("http://vocab.example.com/", "https://vocab.example.com/")
SCRAPING = "WAITING FOR SCRAPING"

Item = namedtuple("Item", "language scrap_url status file_name created_date")
Pair = namedtuple("Pair", "language scrap_url row_pos translation word category")


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_list_key(row):
    return row.language, row.scrap_url


def get_file_key(row):
    return row.language, row.scrap_url, row.created_date


def get_fetch_sort_key(fetch):
    return fetch.fetched_at, fetch.fetch_id


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attributes):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attributes}
        )
        if tag not in ("br", "hr", "img", "meta", "input", "link"):
            self.path.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, text):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = text


def find_first_element(html, tag):
    builder = _TreeBuilder()
    builder.feed(html or "")
    # close() would emit an incomplete trailing tag as text.
    if not builder.rawdata.startswith("<"):
        builder.close()
    return builder.path[0].find(f".//{tag}")


def extract_links(html, tag="ol") -> list[str]:
    container = find_first_element(html, tag)
    anchors = (
        [] if container is None else [li.find(".//a") for li in container.iter("li")]
    )
    return [a.get("href") for a in anchors if a is not None and "href" in a.attrib]


def extract_table_cells(html) -> list[list[Element]]:
    table = find_first_element(html, "table")
    return [] if table is None else [list(tr.iter("td")) for tr in table.iter("tr")]


def extract_pairs(html) -> list[tuple[str, str]]:
    return [
        ("".join(cells[0].itertext()), "".join(cells[1].itertext()))
        for cells in extract_table_cells(html)
        if len(cells) >= 2 and cells[0].get("align") == "LEFT"
    ]


def category(url: str) -> str:
    return PurePosixPath(urlparse(url).path).name.replace("-pdf", "").replace("-", "_")


def get_successful_fetches(tables) -> list:
    successful = {
        fetch for fetch in tables.rows("page_fetches") if fetch.status_code == 200
    }
    return sorted(successful, key=get_fetch_sort_key)


@cache
def current_pages(tables, table_name="page_fetches") -> dict:
    latest = {
        fetch.url: fetch
        for fetch in sorted(tables.rows(table_name), key=get_fetch_sort_key)
    }
    return {url: fetch for url, fetch in latest.items() if fetch.status_code == 200}


@cache
def config(tables) -> dict:
    return {row.language: row for row in tables.rows("language_config")}


def is_index_url(url: str, language_config) -> bool:
    return url == language_config.crawling_url or url.startswith(
        language_config.crawling_url + "?"
    )


def queue(tables) -> list[Item]:
    return [Item(*item[1:]) for item in tables.rows("work_queue")]


def make_work_item(language: str, url: str) -> Item:
    return Item(language, url, SCRAPING, None, None)


def discover_items(tables, items) -> list[Item]:
    discovered = {
        make_work_item(language_config.language, link)
        for language_config in config(tables).values()
        for url, fetch in current_pages(tables).items()
        if is_index_url(url, language_config)
        for link in extract_links(fetch.html)
    }
    languages = {item.language for item in discovered}
    return [*discovered, *(item for item in items if item.language not in languages)]


def get_accepted_lists(tables, items, pages) -> set:
    return {
        get_list_key(item)
        for item in items
        if item.status == SCRAPING
        and item.language in config(tables)
        and item.scrap_url.startswith(SITE_PREFIXES)
        and category(item.scrap_url)
        and item.scrap_url in pages
    }


def scrape_pairs(tables, items, pages=None) -> list[Pair]:
    pages = current_pages(tables) if pages is None else pages
    return [
        Pair(language, url, position, *pair, category(url))
        for language, url in get_accepted_lists(tables, items, pages)
        for position, pair in enumerate(extract_pairs(pages[url].html))
    ]


def clean_rows(rows, position="entry_id") -> list:
    complete_rows = (
        row for row in rows if None not in row and row.translation and row.word
    )
    duplicate_groups = group_by(
        complete_rows, lambda row: row._replace(**{position: 0})
    )
    return [min(group) for group in duplicate_groups.values() if group[0].category]


def get_pending_rows(tables, status: str, table_name: str) -> list:
    file_keys = {get_file_key(item) for item in queue(tables) if item.status == status}
    rows = clean_rows(
        row for row in tables.rows(table_name) if get_file_key(row) in file_keys
    )
    return [row for row in rows if row.language in config(tables)]


def string_distance(word: str, translation: str) -> float:
    return 1 - SequenceMatcher(None, word, translation).ratio()


def tokens(text: str) -> list[str]:
    return [
        "".join(run)
        for is_letter, run in groupby(text.lower(), str.isalpha)
        if is_letter
    ]


@cache
def _load_lexicon(tables) -> dict:
    return {(row.language, row.token): row.frequency for row in tables.rows("lexicon")}


def compute_features(tables, row) -> tuple[int, float, float]:
    token_freqs = [
        _load_lexicon(tables).get((row.language, token)) for token in tokens(row.word)
    ]
    frequency = (
        1 / sum(1 / freq for freq in token_freqs)
        if token_freqs and all(token_freqs)
        else 0.0
    )
    return len(row.word), frequency, string_distance(row.word, row.translation)


def enrich_pairs(tables, pairs) -> list:
    word_type = namedtuple(
        "Word", [*Pair._fields, "number_char", "frequency", "similarity_score"]
    )
    return [
        word_type(*pair, *compute_features(tables, pair))
        for pair in clean_rows(pairs, "row_pos")
    ]


def load_saved_models(tables) -> dict:
    return {model.language: model for model in tables.rows("difficulty_models")}


@cache
def get_training_rows(tables) -> dict:
    return dict(
        group_by(
            sorted(clean_rows(tables.rows("enriched_entries"))),
            lambda row: row.language,
        )
    )


def to_feature_matrix(rows) -> np.ndarray:
    return np.array([(row.similarity_score, row.number_char) for row in rows]).reshape(
        -1, 2
    )


def is_trainable(rows) -> bool:
    return len(np.unique(to_feature_matrix(rows), axis=0)) >= 3


def get_languages_with_model(tables) -> set:
    trainable = {
        language
        for language, rows in get_training_rows(tables).items()
        if is_trainable(rows)
    }
    return (trainable | set(load_saved_models(tables))) & set(config(tables))


def fit_scaler(rows) -> tuple[np.ndarray, np.ndarray]:
    features = to_feature_matrix(rows)
    return features.mean(axis=0), np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), 1
    )


def centroids(model) -> np.ndarray:
    return np.array(
        [[getattr(model, f"c{i}_{x}") for x in ("sim", "len")] for i in range(3)]
    )


def standardize_features(rows, model) -> np.ndarray:
    std_devs = (model.std_sim or 1, model.std_len or 1)
    return (to_feature_matrix(rows) - (model.mean_sim, model.mean_len)) / std_devs


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def predict_clusters(rows, model) -> np.ndarray:
    return squared_distances(
        standardize_features(rows, model), centroids(model)
    ).argmin(axis=1)


def difficulty(row, model) -> str | None:
    if model is None:
        return None
    cluster_order = np.argsort(centroids(model).sum(axis=1), kind="stable").tolist()
    return ("HARD", "MEDIUM", "EASY")[
        cluster_order.index(predict_clusters([row], model)[0])
    ]


def silhouette(points: np.ndarray, labels: np.ndarray) -> float | None:
    sizes = np.bincount(labels)
    if not 2 <= np.count_nonzero(sizes) < len(points):
        return None
    scores = []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        a = distance_sums[label] / max(sizes[label] - 1, 1)
        b = min(
            distance_sums[i] / sizes[i] for i in np.flatnonzero(sizes) if i != label
        )
        scores.append((b - a) / max(a, b) if sizes[label] > 1 else 0)
    return float(np.mean(scores))


def extract_manifest_links(tables) -> list[tuple]:
    links = []
    for manifest in tables.rows("url_manifests"):
        try:
            entries = ast.literal_eval(
                re.sub(r"\bnull\b", "None", manifest.body or "").strip()
            )
        except (SyntaxError, ValueError):
            continue
        if isinstance(entries, list) and all(
            isinstance(entry, dict) for entry in entries
        ):
            links += [
                (manifest.manifest_id, position, manifest.language, entry["scrap_url"])
                for position, entry in enumerate(entries)
                if isinstance(entry.get("scrap_url"), str)
            ]
    return links


def parse_archived_rows(tables, prefix: str, extra_columns: list[str]) -> list[tuple]:
    latest_files = {
        file.object_key: file for file in sorted(tables.rows("stage_files"))
    }
    parsed_rows = []
    for key, file in latest_files.items():
        language_config = config(tables).get(file.language)
        if key.startswith(prefix) and language_config and file.body:
            header, *records = csv.reader(io.StringIO(file.body, newline=""))
            if header == [
                language_config.trans_name_col,
                language_config.base_name_col,
                *extra_columns,
            ]:
                rows = (
                    [None if x in STR_NA_VALUES else x for x in row] for row in records
                )
                parsed_rows += [
                    (key, position, file.language, *row)
                    for position, row in enumerate(rows)
                ]
    return parsed_rows


def parse_number(text: str | None) -> float | None:
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE") else math.nan
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def parse_training_files(tables) -> list[tuple]:
    extra_columns = ["category", "Number_char", "Frequency", "Similarity_score"]
    parsed_rows = []
    for row in parse_archived_rows(tables, "training/", extra_columns):
        length, *other_features = map(parse_number, row[6:])
        is_int32 = (
            length is not None and length.is_integer() and -(2**31) <= length < 2**31
        )
        values = (*row[3:6], int(length) if is_int32 else None, *other_features)
        parsed_rows.append((*row[:3], *values, None not in values))
    return parsed_rows


def expected_ingested_words(tables, new_items=()) -> list[tuple]:
    pages = {fetch.url: fetch for fetch in get_successful_fetches(tables)}
    models = load_saved_models(tables)
    return [
        (
            *w[:3],
            pages[w.scrap_url].fetch_id,
            *w[3:],
            difficulty(w, models.get(w.language)),
        )
        for w in enrich_pairs(
            tables, scrape_pairs(tables, [*queue(tables), *new_items], pages)
        )
    ]


def find_unqueued_links(tables) -> list[tuple]:
    queued = set(map(get_list_key, queue(tables)))
    first_seen = {}
    for fetch in get_successful_fetches(tables):
        for language, language_config in config(tables).items():
            for link in (
                extract_links(fetch.html)
                if is_index_url(fetch.url, language_config)
                else ()
            ):
                first_seen.setdefault((language, link), fetch.fetch_id)
    return [
        (*key, SCRAPING, fetch_id)
        for key, fetch_id in first_seen.items()
        if key not in queued
    ]


def expected_publish_results(tables) -> tuple[list[Item], list[tuple]]:
    new_items = [make_work_item(*link[:2]) for link in find_unqueued_links(tables)]
    items, fetched_urls = queue(tables) + new_items, {
        fetch.url for fetch in get_successful_fetches(tables)
    }
    list_keys = get_accepted_lists(tables, items, fetched_urls)
    items = [
        (
            item._replace(status="FINISHED")
            if item.status == SCRAPING and item[:2] in list_keys
            else item
        )
        for item in items
    ]
    finished_counts = Counter(
        get_list_key(item) for item in items if item.status == "FINISHED"
    )
    words = [
        ("new", *w[:2], w[3], w[2], *w[4:])
        for w in expected_ingested_words(tables, new_items)
    ]
    unchanged_words = [
        word
        for word in tables.rows("word_store")
        if get_list_key(word) not in list_keys
    ]
    words += [
        ("kept", *get_list_key(word), None, None, *word[3:]) for word in unchanged_words
    ]
    return items, [(*word, finished_counts[word[1:3]]) for word in words]


def run_lloyd_kmeans(
    points: np.ndarray, initial_centres: np.ndarray, max_iter=300
) -> tuple[np.ndarray, list[int]]:
    centres = initial_centres.astype(float)
    previous_labels = None
    for _ in range(max_iter):
        labels = squared_distances(points, centres).argmin(axis=1)
        if np.array_equal(labels, previous_labels):
            break
        previous_labels = labels
        for cluster in np.unique(labels):
            centres[cluster] = points[labels == cluster].mean(axis=0)
    return centres, np.bincount(labels, minlength=3).tolist()
