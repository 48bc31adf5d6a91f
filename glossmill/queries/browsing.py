"""Queries for browsing learners' word lists."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.operators import browse
from glossmill.operators.browse import BrowseRequest
from glossmill.plans.exchange import export_dictionary
from glossmill.plans.word_lists import write_word_lists
from glossmill.queries.presets import create_workspace
from glossmill.sources.tables import read_table
from glossmill.sources.vocabulary_tables import read_vocabulary_table

REQUESTS = (
    BrowseRequest("grand lexique", browse.ALPHABETICAL, browse.ASCENDING),
    BrowseRequest(browse.ALL_CATEGORIES, browse.BY_FREQUENCY, browse.DESCENDING),
    BrowseRequest("grand lexique", browse.ALPHABETICAL, browse.NO_ORDER),
    BrowseRequest("grand lexique", browse.NO_SORT, browse.ASCENDING),
)


def browse_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``REQUESTS`` against the German table and return the results with sort positions."""
    results = write_word_lists(
        create_workspace(spark, data_dir), "german_vocabulary", REQUESTS
    )
    return results.selectExpr(
        "request_no",
        "id",
        "sort_pos",
        "word AS german_word",
        "translation AS french_word",
    )


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories of the German table with their display labels."""
    return browse.list_categories(
        read_vocabulary_table(spark, data_dir, "german_vocabulary")
    )


def sort_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each language's words alphabetically and export them in that order to ``dictionary``."""
    return export_dictionary(create_workspace(spark, data_dir))


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the words in each language and category by descending frequency."""
    columns = ("word_id", "language", "category", "frequency", "word", "translation")
    ranked_words = browse.sort_by_frequency(
        read_table(spark, data_dir, "word_store").select(*columns)
    )
    return ranked_words.select(
        "word_id", "language", "category", "sort_pos", "word", "translation"
    )


def category_difficulty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's word count, difficulty distribution and feature means."""
    return browse.category_difficulty_profile(read_table(spark, data_dir, "word_store"))


def top_words_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent word pairs per language and difficulty level."""
    return browse.top_words_per_level(read_table(spark, data_dir, "word_store"), 100)
