"""Backfill and training jobs that read the CSV files archived by earlier runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, max_by

from glossmill.operators.cleaning import dedup_entries
from glossmill.operators.features import enrich_entries
from glossmill.operators.joins import anti_join, join_lookup, semi_join
from glossmill.operators.rows import append_rows
from glossmill.operators.tuning import tune_clusters
from glossmill.operators.work_queue import FILE_MISSING
from glossmill.plans.training import save_models
from glossmill.plans.workspace import Workspace
from glossmill.schemas import (
    BACKFILLED_ENTRIES,
    TEXT_COLUMNS,
    CENTROID_COLUMNS,
    FEATURE_COLUMNS,
    LIST_KEY,
    SCALING_COLUMNS,
)
from glossmill.sources import archives, list_files
from glossmill.sources.zones import PRE_PROCESSED, RAW_DATA
from glossmill.statuses import FINISHED

_LIST_FILE_KEY = (*LIST_KEY, "file_name")


def load_raw_files(workspace: Workspace) -> DataFrame:
    """Return the rows of the archived lists, and write the ``refused_raw_files`` report."""
    archive = archives.read_raw_files(
        workspace.input("stage_files"), workspace.config.read()
    )
    workspace.report("refused_raw_files", archive.refused)
    return archive.rows


def load_training_files(workspace: Workspace) -> DataFrame:
    """Return the rows of the archived training files.

    Writes the ``refused_training_files`` and ``languages_without_training_rows`` reports.
    """
    config = workspace.config.read()
    archive = archives.read_training_set(workspace.input("stage_files"), config)
    workspace.report("refused_training_files", archive.refused)
    untrainable = anti_join(config, archive.rows.filter("is_complete"), ["language"])
    workspace.report("languages_without_training_rows", untrainable.select("language"))
    return archive.rows


def enrich_archived_files(workspace: Workspace) -> DataFrame:
    """Recompute the features of finished lists from the files their work items reference.

    Lists scraped in this workspace are read from its raw-data zone. Other lists are read from their
    exported file, falling back to the archive. The output overwrites the previous backfill in the
    pre-processed zone. Lists whose file is missing, rejected or overwritten by another language
    are recorded in the ``backfill_gaps`` report.
    """
    finished = workspace.queue.read().filter(f"status = '{FINISHED}'")
    scraped = (
        finished.filter(col("scrape_no").isin(workspace.raw_zone.batches()))
        .groupBy(*_LIST_FILE_KEY)
        .agg(F.max("scrape_no").alias("batch"))
    )
    external_lists = anti_join(
        finished.select(*_LIST_FILE_KEY).distinct(), scraped, _LIST_FILE_KEY
    )
    lists, file_contents = _load_raw_file_contents(workspace, external_lists)
    archive = archives.read_raw_files(file_contents, workspace.config.read())

    files = archive.files.selectExpr(
        "object_key", "language AS file_language", "reason AS refusal"
    )
    reason_expr = (
        f"CASE WHEN file_language IS NULL THEN '{FILE_MISSING}'"
        " WHEN file_language != language THEN 'overwritten' ELSE refusal END AS reason"
    )
    joined = join_lookup(lists, files, ["object_key"], "left")
    gaps = joined.selectExpr(*LIST_KEY, "file_name", reason_expr).filter(
        "reason IS NOT NULL"
    )
    workspace.report("backfill_gaps", gaps)

    # Compute features once per file, even if multiple lists reference it.
    lexicon = workspace.lexicon.read()
    enriched = enrich_entries(archive.rows, lexicon, position="row_pos")
    backfilled = join_lookup(enriched, lists, ["language", "object_key"])
    if workspace.raw_zone.batches():
        raw = join_lookup(workspace.raw_zone.read(), scraped, [*LIST_KEY, "batch"])
        raw = raw.selectExpr(*_LIST_FILE_KEY, "int(entry_id) AS row_pos", *TEXT_COLUMNS)
        backfilled = append_rows(
            backfilled, enrich_entries(raw, lexicon, position="row_pos")
        )
    return workspace.zone(f"{PRE_PROCESSED}/backfill", BACKFILLED_ENTRIES).write(
        backfilled, batch=0
    )


def train_from_archive(workspace: Workspace) -> DataFrame:
    """Train, cross-validate and save a model for every language in the archived training files.

    Incomplete rows are dropped, and rows are deduplicated across files. Returns the new models
    with their ``row_count`` and the selected ``max_iter``.
    """
    complete_rows = load_training_files(workspace).filter("is_complete")
    position_expr = "struct(object_key, row_pos) AS place"
    entries = complete_rows.selectExpr(
        "language", *TEXT_COLUMNS, *FEATURE_COLUMNS, position_expr
    )
    models = tune_clusters(
        dedup_entries(entries, position="place"), order=["place"]
    ).models
    save_models(workspace, models)
    return models.select(
        "language", "row_count", "max_iter", *SCALING_COLUMNS, *CENTROID_COLUMNS
    )


def _load_raw_file_contents(
    workspace: Workspace, lists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``lists`` with the ``object_key`` of each raw file, and the contents of those files."""
    object_key = concat(lit(archives.RAW_PREFIX), "file_name")
    file_contents = workspace.optional_input("stage_files", spread=True)
    if workspace.list_files.version():
        file_index = workspace.list_files.read().filter(col("zone") == RAW_DATA)
        exported = (
            semi_join(file_index, lists, _LIST_FILE_KEY)
            .groupBy(*_LIST_FILE_KEY)
            .agg(max_by("path", "created_date").alias("path"))
        )
        file_contents = file_contents.union(
            list_files.read_as_stage_files(exported, workspace.path("exported_lists"))
        )
        lists = lists.join(exported, list(_LIST_FILE_KEY), "left")
        object_key = coalesce(list_files.build_archive_key(), object_key)
    keyed_lists = lists.select(*_LIST_FILE_KEY, object_key.alias("object_key"))
    return keyed_lists, semi_join(file_contents, keyed_lists, ["object_key"])
