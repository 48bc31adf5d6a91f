"""End-to-end pipeline runs, from the work queue or the index pages to the word store."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, when

from glossmill.operators.difficulty import label_difficulty
from glossmill.operators.features import enrich_entries
from glossmill.plans import stages
from glossmill.plans.discovery import discover_lists
from glossmill.plans.store import publish_words
from glossmill.plans.training import save_models, train_models
from glossmill.plans.workspace import Workspace
from glossmill.scratch import checkpoint, materialize_table
from glossmill.settings import ScoringConfig, SiteConfig
from glossmill.sources.zones import BatchZone
from glossmill.statuses import FINISHED, SCRAPING

_END_TO_END_STAGE = SCRAPING._replace(done=FINISHED)


class PublishResult(NamedTuple):
    """The entries labelled by a run, and the full word store with each record's ``origin``."""

    entries: DataFrame
    store: DataFrame


def run_daily_pipeline(
    workspace: Workspace,
    site: SiteConfig,
    run_date: date,
    scoring: ScoringConfig = ScoringConfig(),
    limit: int | None = None,
    include_backlog: bool = False,
) -> DataFrame:
    """Scrape, enrich, score and publish the pending lists, and return the scored entries.

    Each stage commits before the next starts, so the same call also resumes an interrupted run,
    even on a later date. ``limit`` caps the number of items scraped. ``include_backlog`` also
    processes the items that were already in progress in the input tables.
    """
    stages.scrape(workspace, site, run_date, limit).commit()
    stages.enrich(workspace, include_backlog).commit()
    return stages.score(workspace, scoring, include_backlog).commit()


def run_full_refresh(
    workspace: Workspace,
    site: SiteConfig,
    run_date: date,
    scoring: ScoringConfig = ScoringConfig(),
    keep_zones: bool = False,
) -> PublishResult:
    """Rediscover all lists and replace their stored words, without retraining the models.

    Words in a language with no model are stored with a null difficulty. ``keep_zones`` also writes
    the three CSV zones, which does not affect the results.
    """
    discover_lists(workspace)
    return _run_end_to_end(workspace, site, run_date, scoring, keep_zones, train=False)


def run_initial_load(
    workspace: Workspace,
    config: DataFrame,
    site: SiteConfig,
    run_date: date,
    scoring: ScoringConfig = ScoringConfig(),
    language: str | None = None,
) -> PublishResult:
    """Initialize empty tables, then ingest one or all languages and train models on their words."""
    if workspace.words.version() and not workspace.words.read().isEmpty():
        raise FileExistsError(f"{workspace.root} holds published words already")
    workspace.config.write(config)
    for table in (workspace.queue, workspace.words, workspace.models):
        table.clear()
    discover_lists(workspace, language)
    return _run_end_to_end(
        workspace, site, run_date, scoring, keep_zones=False, train=True
    )


def _run_end_to_end(
    workspace: Workspace,
    site: SiteConfig,
    run_date: date,
    scoring: ScoringConfig,
    keep_zones: bool,
    train: bool,
) -> PublishResult:
    """Process and publish all lists pending scraping in one plan, with a single queue update."""
    selection = stages.WorkItemSelection(workspace, _END_TO_END_STAGE)
    scrape_metadata = selection.scrape_details(site, run_date)

    def maybe_write_zone(zone: BatchZone, df: DataFrame) -> DataFrame:
        return (
            zone.write(df.withColumns(scrape_metadata), selection.batch)
            if keep_zones
            else df
        )

    validated_items = materialize_table(selection.check_pages(site))
    raw = maybe_write_zone(workspace.raw_zone, selection.page_rows(validated_items))
    enriched = maybe_write_zone(
        workspace.enriched_zone, enrich_entries(raw, workspace.lexicon.read())
    )
    if train:
        enriched = checkpoint(enriched)
        save_models(
            workspace, train_models(enriched, scoring.tune, ("scrap_url", "entry_id"))
        )
    labelled = label_difficulty(enriched, workspace.models.read(), scoring.easy_cluster)
    model_source = when(isnotnull("difficulty"), "trained" if train else "saved")
    entries = maybe_write_zone(
        workspace.scored_zone, labelled.withColumn("model_source", model_source)
    )
    store = publish_words(workspace, entries, validated_items.filter("error IS NULL"))

    batch = lit(selection.batch if keep_zones else None)
    workspace.queue.replace(
        selection.moved_items(validated_items, batch=batch, **scrape_metadata)
    )
    return PublishResult(entries, store)
