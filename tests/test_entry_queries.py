"""Test that spelling distance queries match a difflib reference implementation."""

from glossmill.queries import entries
from tests import brute_force as plain
from tests.helpers import assert_same_rows


def test_similarity_score(spark, tables):
    expected = []
    for row in tables.rows("raw_entries"):
        pair = (row.word, row.translation)
        length = None if row.word is None else len(row.word)
        distance = None if None in pair else plain.string_distance(*pair)
        expected.append((row.entry_id, *pair, length, distance))
    assert_same_rows(entries.similarity_score(spark, tables.folder), expected)


def test_closest_cognates(spark, tables):
    candidate_rows = (
        row
        for row in tables.rows("raw_entries")
        if row.word and row.translation and row.word != row.translation
    )
    expected = []
    for language, rows in plain.group_by(
        candidate_rows, lambda row: row.language
    ).items():
        rows_by_pair = plain.group_by(rows, lambda row: (row.word, row.translation))
        closest = sorted((plain.string_distance(*pair), pair) for pair in rows_by_pair)[
            :20
        ]
        expected += [
            (
                language,
                rank,
                *pair,
                distance,
                len({row.scrap_url for row in rows_by_pair[pair]}),
            )
            for rank, (distance, pair) in enumerate(closest, 1)
        ]
    assert_same_rows(entries.closest_cognates(spark, tables.folder), expected)
