"""The scrape, enrich and score stages, which load a list from its page into the word store.

A stage processes all pending items at once. It writes their rows to its zone as one batch and
returns a ``StagedBatch``; item statuses change only on ``commit``. The batch number is the queue
version that the commit will write, which makes stages idempotent: a rerun before the commit
rewrites the same batch, and a rerun after it finds no pending items. ``enrich`` skips the rewrite
if its batch is complete and its inputs are unchanged.

The backlog consists of items that were already in progress in the input tables. They have no batch:
their rows are in the input tables ``raw_entries`` and ``enriched_entries``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from glossmill.operators import work_queue
from glossmill.operators.cleaning import drop_na_values, filter_valid_entries
from glossmill.operators.difficulty import assign_clusters, cluster_difficulty
from glossmill.operators.extraction import extract_pairs_for_lists
from glossmill.operators.features import enrich_entries
from glossmill.operators.joins import anti_join, join_lookup, semi_join
from glossmill.operators.silhouette import silhouette
from glossmill.operators.word_store import get_latest_files
from glossmill.plans.store import publish_words
from glossmill.plans.training import load_or_train_models
from glossmill.plans.workspace import Workspace
from glossmill.schemas import TEXT_COLUMNS, FILE_KEY, LIST_KEY
from glossmill.scratch import materialize_table
from glossmill.settings import ScoringConfig, SiteConfig
from glossmill.sources.files import get_path_fingerprint
from glossmill.sources.tables import empty_table, get_table_path
from glossmill.sources.zones import BatchZone
from glossmill.statuses import ENRICHING, FINISHED, SCORING, SCRAPING, Stage

_SCRAPE_KEY = (*FILE_KEY, "scrape_no")


class BacklogSource(NamedTuple):
    """The input table with a stage's backlog files, and their sort order among same-day scrapes."""

    table: str
    scrape_no: int


# For files with the same date, backlog files sort before any scraped by the workspace,
# and enriched backlog files sort before raw ones.
RAW_BACKLOG = BacklogSource("raw_entries", scrape_no=0)
ENRICHED_BACKLOG = BacklogSource("enriched_entries", scrape_no=-1)


@dataclass(frozen=True)
class StagedBatch:
    """The rows written by a stage, and the queue updates to apply on commit."""

    workspace: Workspace
    rows: DataFrame
    moved_items: DataFrame | None = None
    queue_version: int | None = None

    def commit(self) -> DataFrame:
        """Advance the statuses of the stage's items, and return its rows."""
        if self.moved_items is not None:
            self.workspace.queue.replace(self.moved_items, based_on=self.queue_version)
        return self.rows


class WorkItemSelection:
    """The pending items for one run of a stage, optionally filtered by the ``only`` predicate."""

    def __init__(self, workspace: Workspace, stage: Stage, only: Column | None = None):
        self.workspace = workspace
        self.stage = stage
        self.version = workspace.queue.version()
        self.queue, self.batch = workspace.queue.read(self.version), self.version + 1
        pending_items = self.queue.filter(work_queue.is_waiting_for(stage))
        self.items = pending_items if only is None else pending_items.filter(only)
        # Safe to collect: at most one batch number per queue version, plus None for the backlog.
        self.sources = {
            row.batch for row in self.items.select("batch").distinct().collect()
        }

    def check_pages(self, site: SiteConfig) -> DataFrame:
        """Validate the items for scraping, and return them with an ``error`` column."""
        config = self.workspace.config.read()
        fetches = self.workspace.input("page_fetches")
        return work_queue.check_pages(self.items, config, fetches, site.allowed_host)

    def check_files(self, backlog: BacklogSource) -> DataFrame:
        """Validate the items for a downstream stage, and return them with an ``error`` column.

        Only backlog items can have missing files, because a batch is fully written before any item
        references it.
        """
        config = self.workspace.config.read()
        validated_items = work_queue.check_language(
            self.items.filter("batch IS NOT NULL"), config
        )
        if None not in self.sources:
            return validated_items
        backlog_items = self.items.filter("batch IS NULL").withColumn(
            "scrape_no", lit(backlog.scrape_no)
        )
        entries = self.workspace.optional_input(backlog.table)
        return validated_items.unionByName(
            work_queue.check_files(backlog_items, config, entries)
        )

    def page_rows(self, validated_items: DataFrame) -> DataFrame:
        """Extract word pairs from the valid items' pages; ``entry_id`` is the row position."""
        lists = (
            validated_items.filter("error IS NULL")
            .select(*LIST_KEY, "category", "fetch_id")
            .distinct()
        )
        pairs = extract_pairs_for_lists(lists, self.workspace.input("page_fetches"))
        return pairs.selectExpr("bigint(row_pos) AS entry_id", *LIST_KEY, *TEXT_COLUMNS)

    def scrape_details(self, site: SiteConfig, run_date: date) -> dict[str, Column]:
        """Return this run's scrape metadata columns, which are added to both items and rows."""
        scrape_metadata = work_queue.scrape_details(lit(run_date), site.file_prefix)
        return {**scrape_metadata, "scrape_no": lit(self.batch)}

    def zone_rows(self, validated_items: DataFrame, zone: BatchZone) -> DataFrame:
        """Read the rows that the previous stage wrote for the valid items.

        If the queue has not changed since a batch was committed, all its items are selected, and
        validation can only reject entire languages. This common case avoids a join on the list key
        and its shuffle.
        """
        valid_items = validated_items.filter("error IS NULL")
        latest_batches = self.sources & {self.version}
        valid_languages = semi_join(
            self.workspace.config.read(), valid_items, ["language"]
        )
        latest_rows = zone.read(latest_batches).join(
            valid_languages, "language", "left_semi"
        )
        older_rows = zone.read(sorted(self.sources - latest_batches - {None}))
        matched_older_rows = semi_join(older_rows, valid_items, [*_SCRAPE_KEY, "batch"])
        return matched_older_rows.unionByName(latest_rows).drop("batch")

    def backlog_rows(
        self, validated_items: DataFrame, backlog: BacklogSource
    ) -> DataFrame:
        """Read the backlog rows for the valid items that have no batch."""
        entries = self.workspace.optional_input(backlog.table).filter(
            lit(None in self.sources)
        )
        rows = semi_join(
            entries, validated_items.filter("error IS NULL AND batch IS NULL"), FILE_KEY
        )
        return rows.withColumn("scrape_no", lit(backlog.scrape_no))

    def moved_items(self, validated_items: DataFrame, **updates: Column) -> DataFrame:
        """Return the validated items, advanced to the next status or marked as failed."""
        return work_queue.advance_status(validated_items, self.stage, updates).select(
            *self.queue.columns
        )

    def write(
        self,
        zone: BatchZone,
        rows: DataFrame,
        validated_items: DataFrame,
        **updates: Column,
    ) -> StagedBatch:
        """Write ``rows`` to ``zone`` as this run's batch."""
        updated_items = self.moved_items(
            validated_items, batch=lit(self.batch), **updates
        )
        return StagedBatch(
            self.workspace, zone.write(rows, self.batch), updated_items, self.version
        )

    def take_over(self, zone: BatchZone, validated_items: DataFrame) -> StagedBatch:
        """Reuse the batch that an interrupted run wrote to ``zone`` for ``validated_items``."""
        rows = zone.read([self.batch]).drop("batch")
        updated_items = self.moved_items(validated_items, batch=lit(self.batch))
        return StagedBatch(self.workspace, rows, updated_items, self.version)


def scrape(
    workspace: Workspace, site: SiteConfig, run_date: date, limit: int | None = None
) -> StagedBatch:
    """Extract the word pairs of the lists pending scraping and write them to the raw-data zone.

    With ``limit``, only that many of the oldest items are processed. A page without pairs is not
    an error: its list passes through the downstream stages and ends up with no words.
    """
    selection = WorkItemSelection(
        workspace, SCRAPING, _build_oldest_items_filter(workspace, run_date, limit)
    )
    if not selection.sources:
        return _empty_staged_batch(workspace, workspace.raw_zone)

    validated_items = materialize_table(selection.check_pages(site))
    scrape_metadata = selection.scrape_details(site, run_date)
    pairs = selection.page_rows(validated_items).withColumns(scrape_metadata)
    return selection.write(
        workspace.raw_zone, pairs, validated_items, **scrape_metadata
    )


def enrich(
    workspace: Workspace,
    include_backlog: bool = True,
    missing_words: Sequence[str] = (),
) -> StagedBatch:
    """Clean the pending lists' raw pairs, add features and write them to the enriched zone.

    Values in ``missing_words`` are treated as missing. A complete but uncommitted batch is reused,
    unless its settings or input tables have changed.
    """
    zone = workspace.enriched_zone
    validation_table = workspace.enrich_checks
    selection = WorkItemSelection(
        workspace, ENRICHING, None if include_backlog else isnotnull("batch")
    )
    if not selection.sources:
        return _empty_staged_batch(workspace, zone)

    lineage = _build_enrich_lineage(workspace, include_backlog, missing_words)
    if zone.origin(selection.batch) == lineage | {
        "checks_version": validation_table.version()
    }:
        return selection.take_over(zone, validation_table.read())

    validated_items = validation_table.write(selection.check_files(RAW_BACKLOG))
    backlog_rows = selection.backlog_rows(validated_items, RAW_BACKLOG)
    raw = selection.zone_rows(validated_items, workspace.raw_zone).unionByName(
        backlog_rows
    )
    enriched = enrich_entries(
        drop_na_values(raw, missing_words), workspace.lexicon.read()
    )
    staged = selection.write(zone, enriched, validated_items)
    zone.record_origin(
        selection.batch, lineage | {"checks_version": validation_table.version()}
    )
    return staged


def score(
    workspace: Workspace,
    scoring: ScoringConfig = ScoringConfig(),
    include_backlog: bool = True,
) -> StagedBatch:
    """Label the pending lists' words, write them to the scored zone and publish them to the store.

    Missing models are trained first. If a list has several files, all are scored but only the
    latest is published, and only if the workspace has not already published a newer one.
    """
    selection = WorkItemSelection(
        workspace, SCORING, None if include_backlog else isnotnull("batch")
    )
    if not selection.sources:
        return _empty_staged_batch(workspace, workspace.scored_zone)

    models = load_or_train_models(workspace, tune=scoring.tune)
    validated_items = materialize_table(
        work_queue.check_model(selection.check_files(ENRICHED_BACKLOG), models)
    )

    backlog_rows = filter_valid_entries(
        selection.backlog_rows(validated_items, ENRICHED_BACKLOG)
    )
    enriched = selection.zone_rows(
        validated_items, workspace.enriched_zone
    ).unionByName(backlog_rows)
    clustered = assign_clusters(enriched, models)
    labelled = clustered.withColumn(
        "difficulty", cluster_difficulty(scoring.easy_cluster)
    )
    staged = selection.write(workspace.scored_zone, labelled, validated_items)

    scored_items = validated_items.filter("error IS NULL")
    outdated_files = materialize_table(
        _find_outdated_files(scored_items, selection.queue)
    )
    words, lists = (
        anti_join(df, outdated_files, _SCRAPE_KEY) for df in (staged.rows, scored_items)
    )
    publish_words(workspace, words, lists)
    if scoring.report_silhouette:
        workspace.report("silhouette", silhouette(clustered, _SCRAPE_KEY))
    return staged


def word_counts(workspace: Workspace) -> DataFrame:
    """Return the queue with a ``word_count`` for each finished item that has a scored batch."""
    join_key = [*_SCRAPE_KEY, "batch"]
    queue = workspace.queue.read()
    counts = (
        workspace.scored_zone.read().groupBy(*join_key).agg(expr("count(*) AS words"))
    )
    word_count_expr = (
        f"if(status = '{FINISHED}' AND batch IS NOT NULL, coalesce(words, 0), NULL)"
    )
    queue_with_counts = join_lookup(queue, counts, join_key, "left")
    return queue_with_counts.select(
        *queue.columns, expr(word_count_expr).alias("word_count")
    )


def read_staged_files(
    workspace: Workspace, zone: BatchZone, backlog: BacklogSource
) -> DataFrame:
    """Read all files of a zone and its backlog, keeping each list's latest scrape per day."""
    backlog_rows = workspace.optional_input(backlog.table)
    if not zone.batches():
        return backlog_rows
    zone_rows = zone.read()
    latest_scrapes = zone_rows.groupBy(*FILE_KEY).agg(
        expr("max(struct(scrape_no, batch)) AS last")
    )
    latest_scrapes = materialize_table(latest_scrapes.select(*FILE_KEY, "last.*"))
    latest_rows = semi_join(zone_rows, latest_scrapes, latest_scrapes.columns).select(
        *backlog_rows.columns
    )
    return latest_rows.union(anti_join(backlog_rows, latest_scrapes, FILE_KEY))


def _empty_staged_batch(workspace: Workspace, zone: BatchZone) -> StagedBatch:
    return StagedBatch(workspace, empty_table(workspace.spark, zone.schema))


def _build_enrich_lineage(
    workspace: Workspace, include_backlog: bool, missing_words: Sequence[str]
) -> dict:
    """Return the settings, table versions and input fingerprints that determine an enriched batch.

    The batch number already pins the queue version and the raw zone.
    """
    table_names = ("work_queue", "language_config", "lexicon", RAW_BACKLOG.table)
    paths = (get_table_path(workspace.data_dir, name) for name in table_names)
    return {
        "include_backlog": include_backlog,
        "missing_words": list(missing_words),
        "config_version": workspace.config.version(),
        "lexicon_version": workspace.lexicon.version(),
        "inputs": {path: get_path_fingerprint(workspace.spark, path) for path in paths},
    }


def _build_oldest_items_filter(
    workspace: Workspace, run_date: date, limit: int | None
) -> Column | None:
    if limit is None:
        return None
    pending_items = workspace.queue.read().filter(work_queue.is_waiting_for(SCRAPING))
    (max_item_id,) = (
        work_queue.select_next_work_items(pending_items, run_date, limit)
        .agg(F.max("item_id"))
        .first()
    )
    return lit(False) if max_item_id is None else col("item_id") <= max_item_id


def _find_outdated_files(scored_items: DataFrame, queue: DataFrame) -> DataFrame:
    scored_files = scored_items.select(*_SCRAPE_KEY)
    published_files = queue.filter(
        f"status = '{FINISHED}' AND scrape_no IS NOT NULL"
    ).select(*_SCRAPE_KEY)
    latest_files = get_latest_files(
        scored_files.union(published_files), ("created_date", "scrape_no")
    )
    return join_lookup(scored_files, latest_files, _SCRAPE_KEY, "left_anti")
