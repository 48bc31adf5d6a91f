"""Word lists formatted for display: sorted, with two columns named like ``German word``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from glossmill.operators.browse import (
    BrowseRequest,
    browse_batch,
    browse,
    select_display_columns,
)
from glossmill.operators.languages import filter_language_config
from glossmill.operators.rows import find_rows
from glossmill.plans.language_tables import current_table
from glossmill.plans.workspace import Workspace
from glossmill.sources.vocabulary_tables import get_table_spec
from glossmill.sources.zones import write_csv


def query_word_list(
    workspace: Workspace, table_name: str, request: BrowseRequest
) -> DataFrame:
    """Run a browse request against a per-language table."""
    words = current_table(workspace, table_name)
    return _format_for_display(browse(words, request), table_name)


def query_stored_word_list(
    workspace: Workspace, language: str, request: BrowseRequest
) -> DataFrame:
    """Run a browse request against the published words of a configured language."""
    language_config = filter_language_config(workspace.config.read(), language).first()
    result = browse(
        find_rows(workspace.words.read(), {"language": language}), request, "word_id"
    )
    return select_display_columns(
        result, language_config.base_name_col, language_config.trans_name_col
    )


def write_word_lists(
    workspace: Workspace, table_name: str, requests: Sequence[BrowseRequest]
) -> DataFrame:
    """Run a batch of browse requests and write one CSV folder per request under ``word_lists``.

    Returns the combined results, with each word's ``request_no`` and ``sort_pos``.
    """
    words = current_table(workspace, table_name)
    projected_words = words.select("id", "word", "translation", "category", "frequency")
    results = browse_batch(projected_words, requests)
    sorted_results = results.sortWithinPartitions("request_no", "sort_pos")
    formatted_results = _format_for_display(
        sorted_results, table_name, keep=["request_no"]
    )
    write_csv(formatted_results, workspace.path("word_lists"), folders=["request_no"])
    return results


def _format_for_display(
    words: DataFrame, table_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    table_spec = get_table_spec(table_name)
    return select_display_columns(
        words, table_spec.word_language, table_spec.translation_language, keep
    )
