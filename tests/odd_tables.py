"""Generate small input tables that cover edge-case values.

All data is synthetic, and the malformed HTML, CSV and JSON are intentional.
"""

import csv
import html
import io
import json
from datetime import UTC, date, datetime, timedelta
from random import Random

HOST = "https://vocab.example.com"
DAYS = [date(2024, 10, 29), date(2024, 10, 28), date(2024, 8, 31)]

CONFIG = [
    ("de", "german", "french", f"{HOST}/index-de"),
    ("en", "english", "french", f"{HOST}/index?of=en"),
    ("nl", "dutch", "italian", f"{HOST}/index-nl"),
    ("eo", "esperanto", "french", f"{HOST}/index-eo"),
    ("pt/BR", "brazilian portuguese", "french", f"{HOST}/index-pt"),
    ("sv", "swedish", "french", f"{HOST}/never-fetched"),
    ("", "unnamed", "french", f"{HOST}/never-fetched"),
]
LANGUAGES = [
    "de",
    "de",
    "de",
    "en",
    "en",
    "nl",
    "nl",
    "eo",
    "pt/BR",
    "DE",
    "en ",
    "",
    "xx",
    "01",
]
MODELS = [
    ("de", 0.6, 0.2, 9.0, 4.0, 0.1, 1.2, -1.1, -0.1, 0.9, -0.7),
    ("en", 0.5, 0.0, 8.0, 2.0, 0.25, -0.25, -0.25, 0.25, 40.0, 40.0),
    ("xx", 0.5, 0.25, 8.0, 4.0, 1.0, 1.0, 1.0, 1.0, -1.0, -1.0),
]
STATUSES = [
    *["WAITING FOR SCRAPING", "WAITING FOR PROCESSING", "WAITING FOR AI PROCESSING"]
    * 3,
    *["FINISHED"] * 3,
    *[
        "ERROR WHILE SCRAPING",
        "ERROR WHILE PROCESSING",
        "ERROR WHILE AI PROCESSING",
        "finished",
    ],
]
LIST_URLS = [
    f"{HOST}/grand-lexique-pdf",
    f"{HOST}/a/verbes-pdf-action/",
    f"{HOST}/b/verbes-action;v=2?via=a/b&x=1#top",
    'http://vocab.example.com/café "au" l\'ait, 50%25',
    f"{HOST}/vide",
]
URLS = [
    *LIST_URLS * 3,
    *[
        f"{HOST}/gone",
        f"{HOST}/down",
        f"{HOST}/",
        f"{HOST}/-pdf",
        HOST,
        f" {HOST}/padded",
    ],
    *[
        "",
        "/relative/.",
        "https://vocab.example.com.example.org/x",
        "a;b/c;d;e",
        "x:\n\\],",
    ],
]
CELL_TEXTS = [
    *[
        "der Hund",
        "Der Hund",
        "der Hund ",
        "le chien",
        "die Katze",
        "la chatte",
        "der der",
        "taxi",
    ],
    *[
        "Hotel",
        "hôtel",
        "ho\u0302tel",
        "Straße",
        "Äpfel",
        "Zug",
        "tide",
        "diet",
        "l'eau-2-vie",
    ],
    *[
        None,
        "",
        " ",
        "\t",
        "\u00a0",
        "null",
        "NA",
        "Null",
        "NaN",
        "!!!",
        "🌿 Hund",
        "＊",
        "собака",
    ],
    *[
        '"',
        '""',
        'say "hi"',
        '"a",b',
        "a,b",
        "back\\",
        '\\"',
        "#1",
        "\ufeffbom",
        "\u2028",
    ],
    *[
        "two\nlines",
        "two\r\nlines",
        "cr\ronly",
        "\n",
        "der Hund und die Katze " * 12,
        "ab" * 150,
    ],
]
CATEGORIES = [*["grand_lexique"] * 5, "a_b", "a b", "A_b", "", "None", None]
DIFFICULTY_LEVELS = ["EASY", "MEDIUM", "HARD", "HARD", "easy", "", None]
NUMERIC_STRINGS = [
    "7",
    "7.0",
    "7.5",
    "+.5",
    "1e1",
    "3.",
    "0,5",
    "inf",
    "1e999",
    " 7",
    "7d",
    "3e9",
    "?",
    "",
]

EDGE_CASE_TABLE_ROWS = [
    "<tr></tr>",
    "<tr><th align='LEFT'>a</th><th>b</th></tr>",
    "<tr><td valign='LEFT' data-align='LEFT'>a</td><td>b</td></tr>",
    "<tr><td align='left'>a</td><td>b</td></tr><tr><td align>a</td><td>b</td></tr>",
    "<tr><td align='LEFT'>alone</td></tr>",
    "<TR><TD title='a > b' ALIGN=LEFT>l&#39;h&ocirc;tel<br>1 < 2<TD> Ho<b>tel</font> </TR>",
    "<tr><td align=LEFT>out<table><tr><td align=LEFT>in</td><td>ner</td></tr></table></td></tr>",
    "<!-- <tr><td align='LEFT'>no</td><td>no</td></tr> -->",
    "<tr><td align='LEFT'>a<script>'</td><td>'</script></td><td><style>b{}</style>c</td></tr>",
]
EDGE_CASE_MANIFESTS = [
    *[
        None,
        "",
        " ",
        "null",
        "[]",
        "<h1>503</h1>",
        '[{"scrap_url": "cut',
        '{"scrap_url": "bare"}',
    ],
    *[
        '[{"scrap_url": "a"}] tail',
        '[{"scrap_url": "a"}],[]',
        '[{"scrap_url": "a"}, 1]',
    ],
    *['[null, {"scrap_url": "a"}]', '[[{"scrap_url": "a"}]]'],
    '[{"scrap_url": 7}, {}, {"scrap_url": null}, {"scrap_url": ["x"]}, {"scrap_url": "7", "n": 1}]',
    "\n [{'scrap_url': 'caf\\u00e9 \"x\"'}, {'Scrap_URL': 'no'}, {'scrap_url': \"l'eau\"}] ",
]


def render_list_page(pairs, extra_rows: str = "") -> str:
    """Render (translation, word) pairs as a list page."""
    rows = "".join(
        f'<tr><td align="LEFT">{html.escape(translation)}</td><td>{html.escape(word)}</td></tr>'
        for translation, word in pairs
    )
    return f"<html><body><div><table>{extra_rows}{rows}</table></div></body></html>"


def render_index_page(urls) -> str:
    """Render links as an index page."""
    items = "".join(f'<li><a href="{html.escape(url)}">link</a></li>' for url in urls)
    return f"<ul><li><a href='/menu-pdf'>menu</a></ul><ol><li>no link</li>{items}</ol>"


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def with_ids(rows):
        return [
            (row_id, *row)
            for row_id, row in zip(rng.sample(range(-50, 2**33), len(rows)), rows)
        ]

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    def random_cells():
        return choice(CELL_TEXTS), choice(CELL_TEXTS), choice(CATEGORIES)

    def random_features(language="de"):
        length = 5 if language in ("eo", "pt/BR") else choice([None, *range(1, 25)])
        distances = (
            [0.1, 0.7] if language == "eo" else [None, *(n / 17 for n in range(18))]
        )
        return (
            length,
            choice([None, 0.0, 0.0, 4e-11, 1 / 3, *[0.01] * 9]),
            choice(distances),
        )

    def random_entry():
        return choice(LANGUAGES), choice(URLS[:17]), choice(DAYS), *random_cells()

    def random_stored_word():
        return choice(LANGUAGES), choice([*URLS, None, f"{HOST}/old"]), *random_cells()

    file_names = ["a.csv", "b.csv", "c.csv", "d.csv", "", None]
    queue = [
        (
            choice(LANGUAGES),
            choice(URLS),
            choice(STATUSES),
            choice(file_names),
            choice([*DAYS, None]),
        )
        for _ in range(400)
    ]
    enriched = [
        (*row, *random_features(row[0])) for row in (random_entry() for _ in range(500))
    ]
    words = with_duplicates([random_stored_word() for _ in range(300)])
    manifests = [
        json.dumps([{"scrap_url": choice(URLS)} for _ in range(6)]) for _ in range(6)
    ]
    texts = [" ".join(filter(None, rng.choices(CELL_TEXTS, k=30))) for _ in range(20)]
    legacy_tables = {
        name: with_ids(
            [
                (*random_cells(), *random_features(), choice([None, 0, 1, 2, 3]))
                for _ in range(80)
            ]
        )
        for name in ("german_vocabulary", "english_vocabulary")
    }
    return legacy_tables | {
        "language_config": CONFIG,
        "difficulty_models": MODELS,
        "lexicon": [
            (language, token, rng.uniform(1e-9, 0.05))
            for language in ("de", "nl", "")
            for token in "der die hund katze straße hotel null a b собака".split()
        ],
        "work_queue": with_ids(with_duplicates(queue)),
        "page_fetches": with_duplicates(with_ids(_generate_fetches(rng))),
        "raw_entries": with_ids(with_duplicates([random_entry() for _ in range(400)])),
        "enriched_entries": with_ids(with_duplicates(enriched)),
        "word_store": with_ids(
            [(*word, *random_features(), choice(DIFFICULTY_LEVELS)) for word in words]
        ),
        "stage_files": with_ids(_generate_stage_files(rng)),
        "url_manifests": with_ids(
            [
                (language, body)
                for body in manifests + EDGE_CASE_MANIFESTS
                for language in ("de", "sv")
            ]
        ),
        "documents": with_ids(
            [
                (text, choice([None, *LANGUAGES[:5], ""]))
                for text in with_duplicates([*texts, None, ""])
            ]
        ),
        "pages": with_ids(
            [("u", body) for body in (None, "", render_index_page(URLS), "<UL><li><a")]
        ),
        "page_revisits": with_duplicates(with_ids(_generate_fetches(rng))),
    }


def _generate_fetches(rng: Random) -> list[tuple]:
    def timestamp(hours):
        return datetime(2024, 10, 27, tzinfo=UTC) + timedelta(hours=hours)

    def random_list_page():
        pairs = [[rng.choice(CELL_TEXTS) or "" for _ in range(2)] for _ in range(25)]
        page = render_list_page(
            pairs + pairs[:3], "".join(rng.sample(EDGE_CASE_TABLE_ROWS, 7))
        )
        return page[: rng.choice([None, None, -34, -38, -43])]

    index_urls = [url for *_, url in CONFIG]
    cycle_urls = [f"{HOST}/theme-{n}" for n in range(3)]
    return [
        *(
            (url, timestamp(hours), 200, random_list_page())
            for url in LIST_URLS[:4]
            for hours in (0, 23.99, 23.99)
        ),
        (LIST_URLS[1], timestamp(5), 500, random_list_page()),
        (LIST_URLS[4], timestamp(0), 200, random_list_page()),
        (LIST_URLS[4], timestamp(1), 200, None),
        (f"{HOST}/down", timestamp(0), 200, random_list_page()),
        (f"{HOST}/down", timestamp(30), None, None),
        (f"{HOST}/", timestamp(0), 200, random_list_page()),
        (index_urls[0], timestamp(0), 200, render_index_page([f"{HOST}/dropped"])),
        (index_urls[0], timestamp(9), 200, render_index_page(URLS)),
        (
            f"{index_urls[0]}?page=2",
            timestamp(-500),
            200,
            render_index_page([cycle_urls[0], f"{HOST}/dropped"]),
        ),
        (
            f"{index_urls[0]}-other",
            timestamp(0),
            200,
            render_index_page([f"{HOST}/unrelated"]),
        ),
        (
            index_urls[1],
            timestamp(0),
            200,
            render_index_page([*LIST_URLS[:2], cycle_urls[2]]),
        ),
        (
            f"{index_urls[1]}x",
            timestamp(0),
            200,
            render_index_page([f"{HOST}/unrelated"]),
        ),
        (f"{index_urls[2]}?", timestamp(0), 200, render_index_page(LIST_URLS)),
        (index_urls[3], timestamp(0), 200, "<p>no list</p>"),
        (index_urls[4], timestamp(0), 200, render_index_page(LIST_URLS)),
        (index_urls[4], timestamp(1), 503, render_index_page([f"{HOST}/help"])),
        *(
            (url, timestamp(0), 200, render_index_page([cycle_urls[(n + 1) % 3]]))
            for n, url in enumerate(cycle_urls)
        ),
    ]


def _generate_stage_files(rng: Random) -> list[tuple]:
    def random_csv(header):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        records = [
            [
                *rng.choices(CELL_TEXTS, k=3),
                *rng.choices(NUMERIC_STRINGS, k=len(header) - 3),
            ]
            for _ in range(40)
        ]
        writer.writerows([header, *records, *records[:5], [""] * len(header)])
        return rng.choice([str, str.rstrip])(buffer.getvalue())

    german_header = ["french", "german", "category"]
    dutch_header = ["italian", "dutch", "category"]
    feature_columns = ["Number_char", "Frequency", "Similarity_score"]
    return [
        *(("raw-data/a.csv", "de", random_csv(german_header)) for _ in range(3)),
        ("raw-data/b.csv", "de", random_csv(german_header)),
        ("raw-data/b.csv", "nl", random_csv(dutch_header)),
        ("raw-data/c.csv", "de", random_csv(["german", "french", "category"])),
        ("raw-data/", "nl", random_csv(dutch_header)),
        ("raw-data/upper.csv", "DE", random_csv(german_header)),
        ("raw-data/header.csv", "de", "french,german,category"),
        ("raw-data/empty.csv", "de", ""),
        ("raw-data/null.csv", "de", None),
        ("old/raw-data/a.csv", "de", random_csv(german_header)),
        ("training/de.csv", "de", random_csv(german_header + feature_columns)),
        ("training/nl.csv", "nl", random_csv(dutch_header + feature_columns)),
        ("training/short.csv", "de", random_csv(german_header)),
    ]
