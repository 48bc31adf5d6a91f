"""Test data for a synthetic site, small enough to verify expected results by hand."""

from datetime import UTC, date, datetime

from glossmill.settings import SiteConfig
from tests.odd_tables import HOST, render_index_page, render_list_page

SITE = SiteConfig("vocab.example.com")
TODAY = date(2024, 10, 29)
EARLIER = date(2024, 7, 1)
ANIMALS = f"{HOST}/animaux-pdf"
MORE_ANIMALS = f"{HOST}/2/animaux"
EMPTY, GONE = f"{HOST}/vide", f"{HOST}/gone"

CONFIG = [
    ("de", "german", "french", f"{HOST}/index-de"),
    ("nl", "dutch", "french", f"{HOST}/index-nl"),
    ("eo", "esperanto", "french", f"{HOST}/index-eo"),
]
MODELS = [("de", 0.6, 0.2, 9.0, 4.0, 0.1, 1.2, -1.1, -0.1, 0.9, -0.7)]


def make_fetch_row(
    fetch_id: int, url: str, html: str | None, status: int = 200
) -> tuple:
    return fetch_id, url, datetime(2024, 10, 1, 0, fetch_id, tzinfo=UTC), status, html


def make_item_row(
    item_id: int, language: str, url: str, stage="SCRAPING", created_date=None
) -> tuple:
    return item_id, language, url, f"WAITING FOR {stage}", None, created_date


def make_enriched_row(
    entry_id: int, language: str, url: str, word: str, created_date=EARLIER
) -> tuple:
    return (
        entry_id,
        language,
        url,
        created_date,
        "mot",
        word,
        "animaux",
        len(word),
        0.0,
        1 / len(word),
    )


def make_word_store_row(
    word_id: int, language: str, url: str | None, word: str
) -> tuple:
    return word_id, language, url, "mot", word, "animaux", len(word), 0.0, 0.5, "EASY"


ANIMAL_PAIRS = [("le chien", "der Hund"), ("zéro", "null"), ("le chat", "Kater")]
TABLES = {
    "language_config": CONFIG,
    "difficulty_models": MODELS,
    "lexicon": [("de", "der", 0.03), ("de", "hund", 0.01)],
    "page_fetches": [
        make_fetch_row(
            1,
            f"{HOST}/index-de",
            render_index_page([MORE_ANIMALS, ANIMALS, ANIMALS, EMPTY, GONE]),
        ),
        make_fetch_row(2, f"{HOST}/index-nl", "<p>nothing yet</p>"),
        make_fetch_row(
            3, ANIMALS, render_list_page([*ANIMAL_PAIRS, ANIMAL_PAIRS[0], ("", "leer")])
        ),
        make_fetch_row(4, MORE_ANIMALS, render_list_page([("le lion", "der Löwe")])),
        make_fetch_row(5, EMPTY, "<p>no table</p>"),
        make_fetch_row(6, GONE, render_list_page([("voir", "aussi")]), status=404),
    ],
    "work_queue": [
        make_item_row(1, "de", ANIMALS),
        make_item_row(2, "de", ANIMALS),
        make_item_row(3, "de", MORE_ANIMALS),
        make_item_row(4, "de", EMPTY),
        make_item_row(5, "de", GONE),
        make_item_row(6, "de", f"{HOST}/"),
        make_item_row(7, "de", "https://elsewhere.example/liste"),
        make_item_row(8, "es", "https://elsewhere.example/liste"),
        make_item_row(9, "nl", MORE_ANIMALS),
        make_item_row(10, "eo", MORE_ANIMALS),
    ],
    "enriched_entries": [
        make_enriched_row(n, "nl", ANIMALS, "w" * n) for n in range(1, 7)
    ],
    "word_store": [
        make_word_store_row(1, "de", ANIMALS, "alt"),
        make_word_store_row(2, "de", ANIMALS, "alt"),
        make_word_store_row(3, "de", EMPTY, "weg"),
        make_word_store_row(4, "de", GONE, "bleibt"),
        make_word_store_row(5, "de", None, "uralt"),
    ],
}
