"""Test operator options and edge cases that the built-in queries do not cover."""

import csv
from pathlib import Path

import pytest

from glossmill.functions.csv_text import NA_VALUES
from glossmill.operators import browse, cleaning, crawl, rows
from glossmill.operators.browse import BrowseRequest
from glossmill.operators.lexicon import with_word_frequency
from glossmill.operators.translations import find_translation_variants
from glossmill.plans.word_lists import query_word_list, write_word_lists
from glossmill.schemas import LEXICON
from tests.helpers import assert_same_rows
from tests.odd_tables import render_index_page
from tests.small_site import CONFIG, HOST, SITE, make_fetch_row


@pytest.fixture
def table(spark):
    data = [(3, "de", "a"), (1, "de", None), (2, "de", "a"), (4, "en", "a")]
    return spark.createDataFrame(data, "id long, language string, note string")


def test_find_rows_is_null_safe_and_can_return_first_match(table):
    assert_same_rows(rows.find_rows(table, {"note": None}, include=["id"]), [(1,)])
    first_match_df = rows.find_rows(
        table, {"language": "de", "note": "a"}, exclude=["note"], first_by="id"
    )
    assert_same_rows(first_match_df, [(2, "de")])
    assert rows.find_rows(table, {}).count() == 4
    with pytest.raises(ValueError, match="not both"):
        rows.find_rows(table, {}, include=["id"], exclude=["note"])


def test_update_rows_matches_on_pre_update_values(table):
    updated_df = rows.update_rows(
        table, {"note": "a"}, {"note": "b", "seen": 1}, first_by="id"
    )
    unchanged_rows = [(*row, None) for row in table.collect() if row.id != 2]
    assert_same_rows(updated_df, [(2, "de", "b", 1), *unchanged_rows])


def test_update_and_delete_leave_unmatched_rows_unchanged(table):
    assert_same_rows(
        rows.update_rows(table, {"note": "?"}, {"note": "b"}, first_by="id"), table
    )
    assert_same_rows(rows.delete_rows(table, {"note": "?"}), table)
    assert_same_rows(rows.delete_rows(table, {"note": "a"}), [(1, "de", None)])


def test_na_values_are_dropped_only_when_configured(spark):
    data = [
        ("zéro", "null", "c"),
        ("zéro", "Null", "c"),
        (" ", "x", "c"),
        ("", "x", "c"),
    ]
    entries_df = spark.createDataFrame(
        data, "translation string, word string, category string"
    )
    complete_df = cleaning.drop_incomplete(entries_df)
    assert_same_rows(cleaning.drop_na_values(complete_df, ()), data[:3])
    assert_same_rows(cleaning.drop_na_values(complete_df, NA_VALUES), data[1:3])


def test_phrase_frequency_is_lower_than_token_frequencies(spark):
    lexicon_df = spark.createDataFrame(
        [("de", "der", 0.03), ("de", "hund", 0.01)], LEXICON
    )
    expected = [
        (1, "de", "Hund", 1, 0.01),
        (2, "de", "der Hund", 2, 0.0075),
        (3, "de", "der der", 2, 0.015),
        (4, "de", "der Xyz", 2, 0.0),
        (5, "de", "!!!", 0, 0.0),
        (6, "en", "Hund", 1, 0.0),
        (7, "de", None, None, None),
        (8, "de", "der " * 300_000, 300_000, 1e-7),
    ]
    words_df = spark.createDataFrame(
        [e[:3] for e in expected], "id int, language string, word string"
    )
    assert_same_rows(with_word_frequency(words_df, lexicon_df, ["id"]), expected)


@pytest.mark.parametrize(
    ("wanted", "words"),
    [
        (
            BrowseRequest("les noms", browse.ALPHABETICAL),
            [None, "Baum", "Zug", "apfel", "Äpfel"],
        ),
        (
            BrowseRequest("les noms", browse.ALPHABETICAL, "any"),
            ["Äpfel", "apfel", "Zug", "Baum", None],
        ),
        (
            BrowseRequest("All", browse.BY_FREQUENCY, "desc"),
            ["x", None, "Baum", "Äpfel", "Zug", "apfel"],
        ),
        (BrowseRequest("unknown"), []),
    ],
)
def test_word_list_has_two_columns_and_requested_sort_order(
    make_workspace, wanted, words
):
    entries = [(word, "les_noms") for word in ("apfel", "Zug", "Äpfel", "Baum", None)]
    entries.append(("x", None))
    german_rows = [
        (n, word, "t", category, 1, n / 10, 0.5, 1)
        for n, (word, category) in enumerate(entries)
    ]
    workspace = make_workspace(german_vocabulary=german_rows)
    result_df = query_word_list(workspace, "german_vocabulary", wanted)
    assert result_df.columns == ["German word", "French word"]
    assert [row[0] for row in result_df.collect()] == words

    write_word_lists(workspace, "german_vocabulary", [BrowseRequest(), wanted])
    files = sorted(Path(workspace.root).glob("word_lists/*/request_no=2/*.csv"))
    written_rows = (
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").split("\n"))
    )
    assert [row["German word"] or None for row in written_rows] == words


def test_reversed_sorts_break_ties_by_lowest_id(spark):
    data = [(1, "a", 0.2), (2, None, None), (3, "b", 0.1), (4, "b", 0.1)]
    words_df = spark.createDataFrame(
        data, "word_id long, word string, frequency double"
    ).selectExpr("*", "'de' AS language", "string(NULL) AS category")
    for sorted_df, expected_ids in (
        (browse.sort_alphabetical(words_df, browse.DESCENDING), [3, 4, 1, 2]),
        (browse.sort_by_frequency(words_df, browse.ASCENDING), [2, 3, 4, 1]),
    ):
        assert [(row.sort_pos, row.word_id) for row in sorted_df.collect()] == list(
            enumerate(expected_ids, 1)
        )


def test_crawl_has_no_depth_limit(make_workspace):
    urls = [f"{HOST}/index-de", *(f"{HOST}/theme-{n}" for n in range(19))]
    fetches = [
        make_fetch_row(n, url, render_index_page([*urls[: n + 2]]))
        for n, url in enumerate(urls[:-1])
    ]
    workspace = make_workspace(language_config=CONFIG, page_fetches=fetches)
    reachable_df = crawl.crawl_reachable_urls(
        workspace.config.read(), workspace.input("page_fetches"), SITE.allowed_host
    )
    assert_same_rows(
        reachable_df, [("de", url, n, url != urls[-1]) for n, url in enumerate(urls)]
    )


def test_translation_variants_count_distinct_non_null_urls(spark):
    # Synthetic rows with duplicates, multiple translations in one list, and null or empty values.
    data = [
        *[("de", "u1", "Bank", "banc")] * 3,
        ("de", "u1", "Bank", "banque"),
        ("de", "u2", "Bank", "banque"),
        ("de", None, "Bank", "rive"),
        *(("de", "u3", "Bank", missing) for missing in ("", None)),
        *(
            ("de", "u3", missing, translation)
            for missing in ("", None)
            for translation in "ab"
        ),
        *(("de", None, "See", translation) for translation in ("mer", "lac")),
        *((None, "", "Tor", translation) for translation in ("but", "Porte")),
        *(("de", url, "Hund", "chien") for url in ("u1", "u2")),
    ]
    schema = "language string, scrap_url string, word string, translation string"
    entries_df = spark.createDataFrame(data, schema)
    expected = [
        ("de", "Bank", 3, 2, "banque", 2),
        ("de", "See", 2, 0, "lac", 0),
        (None, "Tor", 2, 1, "Porte", 1),
    ]
    assert_same_rows(find_translation_variants(entries_df), expected)
    assert find_translation_variants(entries_df.limit(0)).isEmpty()
