"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pytest import approx

from glossmill.queries import estimates
from tests import brute_force as plain


def test_approx_vocabulary_size(spark, tables):
    pairs = [row for row in tables.rows("raw_entries") if row.word and row.translation]
    pairs_by_month = plain.group_by(
        pairs, lambda row: (row.language, row.created_date.replace(day=1))
    )
    result = sorted(estimates.approx_vocabulary_size(spark, tables.folder).collect())
    assert [row[:3] for row in result] == sorted(
        (*key, len(rows)) for key, rows in pairs_by_month.items()
    )
    cumulative_words = {}
    for row in result:
        words = {entry.word for entry in pairs_by_month[row[:2]]}
        distinct_pairs = {
            (entry.word, entry.translation) for entry in pairs_by_month[row[:2]]
        }
        cumulative_words.setdefault(row.language, set()).update(words)
        exact_counts = (
            len(words),
            len(distinct_pairs),
            len(cumulative_words[row.language]),
        )
        assert row[3:] == approx(exact_counts, rel=0.05, abs=2)


def test_approx_feature_quantiles(spark, tables):
    labelled = (
        word for word in tables.rows("word_store") if word.difficulty is not None
    )
    values_by_key = {
        (*group, feature): sorted(
            x for word in words if (x := getattr(word, feature)) is not None
        )
        for group, words in plain.group_by(
            labelled, lambda w: (w.language, w.difficulty)
        ).items()
        for feature in ("number_char", "frequency", "similarity_score")
    }
    result = sorted(estimates.approx_feature_quantiles(spark, tables.folder).collect())
    assert [row[:5] for row in result] == sorted(
        (*key, pct, len(values))
        for key, values in values_by_key.items()
        for pct in (10, 25, 50, 75, 90, 99)
        if values
    )
    for key, rows in plain.group_by(result, lambda row: row[:3]).items():
        values = values_by_key[key]
        assert [row.estimate for row in rows] == sorted(row.estimate for row in rows)
        for row in rows:
            min_rank = bisect_left(values, row.estimate) + 1
            max_rank = bisect_right(values, row.estimate)
            target_rank = len(values) * row.pct / 100
            tolerance = len(values) / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )


def test_approx_frequent_tokens(spark, tables):
    result = estimates.approx_frequent_tokens(spark, tables.folder).collect()
    result_by_language = plain.group_by(result, lambda row: row.language)
    documents = (
        row for row in tables.rows("documents") if row.text and row.lang is not None
    )
    for language, rows in plain.group_by(documents, lambda row: row.lang).items():
        counts = Counter(token for row in rows for token in plain.tokens(row.text))
        total, actual_rows = counts.total(), result_by_language.pop(language, [])
        tokens = {row.token for row in actual_rows}
        assert len(tokens) == len(actual_rows)
        assert tokens >= {
            token for token, count in counts.items() if count >= 0.001 * total
        }
        for row in actual_rows:
            exact_frequency = counts[row.token] / total
            assert row.total_tokens == total
            assert (
                max(0.0008, exact_frequency - 0.0002)
                <= row.frequency
                <= exact_frequency
            )
    assert not result_by_language
