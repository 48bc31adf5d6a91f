"""Import and export jobs for external systems. Each export reads back and returns its output."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, lit

from glossmill.operators.browse import ASCENDING, sort_alphabetical
from glossmill.operators.joins import anti_join, semi_join
from glossmill.operators.languages import join_language_config
from glossmill.operators.rows import find_rows
from glossmill.operators.work_queue import FILE_MISSING, UNKNOWN_LANGUAGE
from glossmill.plans.stages import ENRICHED_BACKLOG, RAW_BACKLOG, read_staged_files
from glossmill.plans.workspace import Workspace
from glossmill.schemas import FILE_KEY, IMPORTED_WORDS, LIST_FILES, LIST_KEY
from glossmill.scratch import new_scratch_path, materialize_table
from glossmill.sources import exports, list_files, manifests, vocabulary_tables
from glossmill.sources.versioned import VersionedTable
from glossmill.sources.writes import new_write_dir
from glossmill.sources.zones import POST_PROCESSED, PRE_PROCESSED, RAW_DATA
from glossmill.statuses import FINISHED

_EXPORT_FILE_KEY = (*FILE_KEY, "file_name")


def import_vocabulary_tables(
    workspace: Workspace,
    jdbc_url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Consolidate the legacy per-language tables into the ``imported_words`` table.

    They are read from ``jdbc_url`` if given, and otherwise from their copies in the input data.
    """

    def read_table(name: str) -> DataFrame:
        spark, options = workspace.spark, properties or {}
        if jdbc_url:
            return vocabulary_tables.read_vocabulary_database(
                spark, jdbc_url, name, options
            )
        return vocabulary_tables.read_vocabulary_table(spark, workspace.data_dir, name)

    target_table = workspace.table("imported_words", IMPORTED_WORDS, by_language=True)
    return target_table.write(
        reduce(DataFrame.union, map(read_table, vocabulary_tables.VOCABULARY_TABLES))
    )


def load_manifests(workspace: Workspace) -> DataFrame:
    """Return the links in the saved manifests, and write the ``unreadable_manifests`` report."""
    raw_manifests = workspace.input("url_manifests")
    workspace.report(
        "unreadable_manifests", manifests.find_unreadable_manifests(raw_manifests)
    )
    return manifests.read_url_manifest(raw_manifests)


def export_manifests(workspace: Workspace) -> DataFrame:
    """Write each language's queued links as a JSON manifest under ``manifests``."""
    path = workspace.path("manifests")
    manifests.write_url_manifest(workspace.queue.read(), path)
    return manifests.read_written_manifests(workspace.spark, path)


def export_word_records(workspace: Workspace) -> DataFrame:
    """Write the stored words as JSON records under ``word_records``.

    Words in unconfigured languages go to the ``unconfigured_words`` report instead.
    """
    words = workspace.words.read()
    config = workspace.config.read()
    unconfigured_words = words.select("word_id", "language").join(
        config, "language", "left_anti"
    )
    workspace.report("unconfigured_words", unconfigured_words)
    path = workspace.path("word_records")
    exports.write_word_records(words, config, path)
    return exports.read_word_records(workspace.spark, config, path)


def export_language_views(workspace: Workspace) -> DataFrame:
    """Write one table per configured language under ``language_views``."""
    path = workspace.path("language_views")
    words = workspace.words.read()
    if workspace.words.has_initial_rows():
        # The initial rows are not partitioned by language, so each export would need a full scan.
        scratch_dir = new_scratch_path(workspace.spark, "scratch")
        words = VersionedTable(
            workspace.spark, scratch_dir, words.schema, by_language=True
        ).write(words)
    exports.write_language_views(words, workspace.config.read(), path)
    return exports.read_language_views(workspace.spark, path)


def export_list_files(
    workspace: Workspace, only: tuple[str, str] | None = None
) -> DataFrame:
    """Export all staged lists, or ``only`` one (language, scrap_url), as one CSV per list and zone.

    The post-processed file contains a finished list's stored words. The ``list_files`` table maps
    each item to its files under ``exported_lists``; a list's new files replace its earlier ones.
    Items that have a ``file_name`` but no exported file go to the ``unexported_items`` report.
    """
    items = find_rows(workspace.queue.read(), dict(zip(LIST_KEY, only or ())))
    candidates = join_language_config(
        items.filter("file_name IS NOT NULL"), workspace.config.read()
    )
    exportable = (
        candidates.filter("base_name_col IS NOT NULL AND created_date IS NOT NULL")
        .groupBy(*_EXPORT_FILE_KEY, "trans_name_col", "base_name_col")
        .agg(bool_or(col("status") == FINISHED).alias("is_finished"))
    )
    raw = read_staged_files(workspace, workspace.raw_zone, RAW_BACKLOG)
    enriched = read_staged_files(workspace, workspace.enriched_zone, ENRICHED_BACKLOG)
    sources = {
        RAW_DATA: (raw, FILE_KEY, "entry_id"),
        PRE_PROCESSED: (enriched, FILE_KEY, "entry_id"),
        POST_PROCESSED: (workspace.words.read(), LIST_KEY, "word_id"),
    }
    non_empty_files = (
        semi_join(exportable, source_df, join_key).withColumn("zone", lit(zone))
        for zone, (source_df, join_key, _) in sources.items()
    )
    files_to_export = reduce(DataFrame.union, non_empty_files).filter(
        f"is_finished OR zone != '{POST_PROCESSED}'"
    )

    export_dir = workspace.path("exported_lists")
    with new_write_dir(workspace.spark, export_dir) as write_dir:
        path = concat_ws(
            "/",
            lit(write_dir.removeprefix(f"{export_dir}/")),
            list_files.build_file_path(),
        )
        file_index = materialize_table(files_to_export.withColumn("path", path))
        lines = (
            list_files.build_csv_lines(zone, file_index, *source)
            for zone, source in sources.items()
        )
        list_files.write_files(reduce(DataFrame.union, lines), export_dir)
    workspace.list_files.replace(file_index.select(*LIST_FILES.names), items)

    reason_expr = (
        f"CASE WHEN base_name_col IS NULL THEN '{UNKNOWN_LANGUAGE}'"
        f" WHEN created_date IS NULL THEN 'no_date' ELSE '{FILE_MISSING}' END AS reason"
    )
    unexported = anti_join(candidates, file_index, _EXPORT_FILE_KEY).selectExpr(
        "item_id", *_EXPORT_FILE_KEY, reason_expr
    )
    workspace.report("unexported_items", unexported)
    return list_files.read_files(file_index, export_dir)


def export_dictionary(workspace: Workspace, order: str = ASCENDING) -> DataFrame:
    """Write the ``dictionary`` table, partitioned by language with files sorted alphabetically."""
    words = workspace.words.read().select("word_id", "language", "word", "translation")
    sorted_words = sort_alphabetical(words, order)
    entries = sorted_words.select(
        "word_id", "language", "sort_pos", "word", "translation"
    )
    dictionary = workspace.table("dictionary", entries.schema, by_language=True)
    # A write partitioned by language only preserves row order if the sort is explicit.
    return dictionary.write(entries.sortWithinPartitions("language", "sort_pos"))
