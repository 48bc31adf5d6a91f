"""Learner-facing queries that filter, sort and summarize word lists.

Text sorts by code point, so ``Zug`` precedes ``apfel``. Nulls come first in ascending order and
last in descending order, and ties are always broken by ascending id.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    translate,
    when,
)

from glossmill.operators.difficulty import LEVELS
from glossmill.operators.ranking import top_n_per_group, with_row_number
from glossmill.operators.translations import COMPLETE_PAIR_CONDITION
from glossmill.operators.word_store import compact_words, get_latest_records
from glossmill.schemas import FEATURE_COLUMNS

# Option values sent by the word-list page.
ALL_CATEGORIES = "All"
NO_SORT = "no sort"
ALPHABETICAL = "alphabetical order"
BY_FREQUENCY = "frequency"
NO_ORDER = "no order"
ASCENDING = "asc"
DESCENDING = "desc"

_SORT_COLUMNS = {ALPHABETICAL: "word", BY_FREQUENCY: "frequency"}


@dataclass(frozen=True)
class BrowseRequest:
    """Filter and sort options for a request from the word-list page.

    ``category`` is a label from ``list_categories``. An unknown ``sort_field`` leaves the words
    unsorted, and any ``order`` other than ``"asc"`` means descending.
    """

    category: str = ALL_CATEGORIES
    sort_field: str = NO_SORT
    order: str = ASCENDING

    @property
    def sort_column(self) -> str | None:
        """The column to sort by, if any."""
        return _SORT_COLUMNS.get(self.sort_field)


def list_categories(words: DataFrame) -> DataFrame:
    """Return each distinct ``category`` with its display ``label``."""
    categories = words.filter("category IS NOT NULL").select("category").distinct()
    return categories.withColumn("label", translate("category", "_", " "))


def filter_category(words: DataFrame, label: str) -> DataFrame:
    """Filter words by category label; ``"All"`` matches every word."""
    return words.filter(_matches_category(label))


def select_display_columns(
    words: DataFrame,
    word_language: str,
    translation_language: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select word and translation with headers such as ``German word`` and ``French word``."""
    headers = (
        f"{name.capitalize()} word" for name in (word_language, translation_language)
    )
    return words.select("word", "translation", *extra_columns).toDF(
        *headers, *extra_columns
    )


def browse(
    words: DataFrame, request: BrowseRequest, id_column: str = "id"
) -> DataFrame:
    """Filter and sort words according to a single request."""
    filtered = filter_category(words, request.category)
    if request.sort_column is None:
        return filtered
    return filtered.orderBy(_sort_order(request.sort_column, request.order), id_column)


def browse_batch(
    words: DataFrame, requests: Sequence[BrowseRequest], id_column: str = "id"
) -> DataFrame:
    """Evaluate several requests in one sort, adding 1-based ``request_no`` and ``sort_pos``.

    ``sort_pos`` is null for requests without a sort column.
    """
    numbered_requests = dict(enumerate(requests, 1))
    request_matches = [
        when(_matches_category(request.category), i)
        for i, request in numbered_requests.items()
    ]
    exploded = words.withColumn(
        "request_no", explode(array_compact(array(*request_matches)))
    )
    sort_requests = {
        i: request for i, request in numbered_requests.items() if request.sort_column
    }
    sort_keys = [
        _sort_order(
            F.expr(f"if(request_no = {i}, {request.sort_column}, NULL)"), request.order
        )
        for i, request in sort_requests.items()
    ]
    ranked = with_row_number(
        exploded, ["request_no"], [*sort_keys, id_column], "sort_pos"
    )
    is_sorted = col("request_no").isin(*sort_requests)
    return ranked.withColumn("sort_pos", when(is_sorted, col("sort_pos")))


def sort_alphabetical(words: DataFrame, order: str = ASCENDING) -> DataFrame:
    """Add ``sort_pos``, the row number per language when ordered by ``word``."""
    return with_row_number(
        words, ["language"], [_sort_order("word", order), "word_id"], "sort_pos"
    )


def sort_by_frequency(words: DataFrame, order: str = DESCENDING) -> DataFrame:
    """Add ``sort_pos``, the row number per language and category when ordered by ``frequency``."""
    sort_keys = [_sort_order("frequency", order), "word_id"]
    return with_row_number(words, ["language", "category"], sort_keys, "sort_pos")


def category_difficulty_profile(words: DataFrame) -> DataFrame:
    """Return each category's word count, level counts and feature means after deduplication."""
    count_exprs = [f"count_if(difficulty = '{level}')" for level in LEVELS]
    return (
        compact_words(words.filter("category IS NOT NULL"))
        .groupBy("language", "category")
        .agg(
            F.expr("count(*) AS word_count"),
            *(
                F.expr(f"{expr} AS {level.lower()}_count")
                for expr, level in zip(count_exprs, LEVELS)
            ),
            F.expr(f"count(*) - {' - '.join(count_exprs)} AS unlabelled_count"),
            *(
                F.expr(f"avg({feature}) AS mean_{feature}")
                for feature in FEATURE_COLUMNS
            ),
        )
    )


def top_words_per_level(words: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent pairs per language and level, using their latest records."""
    pair_key = ("language", "word", "translation")
    records = words.filter(COMPLETE_PAIR_CONDITION).select(
        "word_id", *pair_key, "frequency", "difficulty"
    )
    labeled = get_latest_records(records, pair_key).filter(
        isnotnull("frequency") & col("difficulty").isin(*LEVELS)
    )
    sort_keys = [desc("frequency"), "word", "translation"]
    return top_n_per_group(
        labeled, ["language", "difficulty"], sort_keys, n, "rank_no"
    ).select("language", "difficulty", "rank_no", "word", "translation", "frequency")


def _matches_category(label: str) -> Column:
    return (
        lit(True)
        if label == ALL_CATEGORIES
        else col("category") == label.replace(" ", "_")
    )


def _sort_order(column: Column | str, order: str) -> Column:
    return asc(column) if order == ASCENDING else desc(column)
