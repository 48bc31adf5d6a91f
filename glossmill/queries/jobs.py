"""Pipeline stages and end-to-end jobs that transform fetched pages into published words."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.functions.urls import stage_file_name
from glossmill.plans import discovery, runs, stages
from glossmill.plans.workspace import Workspace
from glossmill.queries.presets import (
    ITEM_COLUMNS,
    RUN_DATE,
    SITE,
    WORD_COLUMNS,
    create_workspace,
)
from glossmill.schemas import TEXT_COLUMNS, FEATURE_COLUMNS, LIST_KEY

_SCRAPED_COLUMNS = (*LIST_KEY, "int(entry_id) AS row_pos", *TEXT_COLUMNS)


def discover_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the work items of every language with a usable index page and return the queue."""
    return discovery.discover_lists(create_workspace(spark, data_dir)).select(
        *ITEM_COLUMNS
    )


def scrape_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape all valid pending lists and return the word pairs staged in the raw-data zone."""
    staged = stages.scrape(create_workspace(spark, data_dir), SITE, RUN_DATE).commit()
    file_name = stage_file_name("category", "created_date", SITE.file_prefix)
    return staged.withColumn("file_name", file_name).selectExpr(
        *_SCRAPED_COLUMNS, "file_name"
    )


def enrich_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the word pairs of all lists pending processing and add the three features."""
    return stages.enrich(create_workspace(spark, data_dir)).commit().drop("scrape_no")


def score_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the words of all lists pending scoring, training any missing models."""
    return stages.score(create_workspace(spark, data_dir)).commit().drop("scrape_no")


def daily_vocabulary_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline (scrape, enrich, label, publish) and return the words it processed."""
    scored = runs.run_daily_pipeline(create_workspace(spark, data_dir), SITE, RUN_DATE)
    return scored.selectExpr(
        *_SCRAPED_COLUMNS, *FEATURE_COLUMNS, "model_source", "difficulty"
    )


def refresh_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh: rediscover all lists, replace their words and return the word store."""
    published = runs.run_full_refresh(create_workspace(spark, data_dir), SITE, RUN_DATE)
    return published.store.select("origin", *WORD_COLUMNS)


def first_vocabulary_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and return its words, labelled by models trained on those words."""
    workspace = create_workspace(spark, data_dir)
    published = runs.run_initial_load(
        workspace, workspace.input("language_config"), SITE, RUN_DATE
    )
    return published.entries.selectExpr(
        *_SCRAPED_COLUMNS, *FEATURE_COLUMNS, "difficulty"
    )


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery and return each work item's final status and word count.

    The first run is interrupted at the worst-case point: the enriched rows are written, but the
    status updates are not committed. The second run resumes from persisted state only.
    """
    interrupted_workspace = create_workspace(spark, data_dir)
    stages.scrape(interrupted_workspace, SITE, RUN_DATE).commit()
    stages.enrich(interrupted_workspace)

    resumed_workspace = Workspace(spark, data_dir, interrupted_workspace.root)
    runs.run_daily_pipeline(resumed_workspace, SITE, RUN_DATE, include_backlog=True)
    return stages.word_counts(resumed_workspace).select(
        "item_id", *LIST_KEY, "status", "word_count"
    )
