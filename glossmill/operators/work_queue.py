"""Creation, selection, validation and status transitions of work items.

Validation never raises. The first failure is recorded in the ``error`` column, so that one invalid
list does not block the others.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from glossmill.functions.urls import stage_file_name, url_category, validate_url
from glossmill.operators.fetches import get_successful_urls
from glossmill.operators.joins import flag_matches, join_lookup
from glossmill.operators.languages import join_language_config
from glossmill.operators.ranking import top_n_per_group
from glossmill.schemas import FILE_KEY, LIST_KEY
from glossmill.statuses import ENRICHING, SCORING, SCRAPING, Stage

UNKNOWN_LANGUAGE = "unknown_language"
BAD_URL = "bad_url"
NO_CATEGORY = "no_category"
PAGE_NOT_FOUND = "page_not_found"
FILE_MISSING = "file_missing"
NO_MODEL = "no_model"


def is_waiting_for(stage: Stage) -> Column:
    """Return a condition that matches items ready for ``stage``."""
    return expr(f"status = '{stage.waiting}'")


def make_work_items(links: DataFrame) -> DataFrame:
    """Create work items awaiting scraping from rows of ``language`` and ``scrap_url``."""
    return links.select(*LIST_KEY, lit(SCRAPING.waiting).alias("status"))


def select_next_work_items(
    queue: DataFrame, run_date: date, batch_size: int
) -> DataFrame:
    """Select the oldest ``batch_size`` items per stage, numbered by ``pick_no``.

    Only lists scraped on ``run_date`` are eligible for enrichment and scoring.
    """
    is_due = (is_waiting_for(ENRICHING) | is_waiting_for(SCORING)) & (
        col("created_date") == run_date
    )
    eligible = queue.filter(is_waiting_for(SCRAPING) | is_due)
    return top_n_per_group(eligible, ["status"], ["item_id"], batch_size, "pick_no")


def check_pages(
    items: DataFrame, config: DataFrame, fetches: DataFrame, allowed_host: str
) -> DataFrame:
    """Validate items before scraping, and add their ``category`` and their page's ``fetch_id``."""
    fetched_urls = get_successful_urls(fetches).withColumnRenamed("url", "scrap_url")
    items = join_lookup(items, fetched_urls, ["scrap_url"], "left")
    return _with_first_error(
        items.withColumn("category", url_category("scrap_url")),
        config,
        {
            BAD_URL: ~validate_url("scrap_url", allowed_host),
            NO_CATEGORY: expr("category = ''"),
            PAGE_NOT_FOUND: isnull("fetch_id"),
        },
    )


def check_files(items: DataFrame, config: DataFrame, entries: DataFrame) -> DataFrame:
    """Validate items before enrichment or scoring: each item's file must have rows in ``entries``."""
    items = flag_matches(items, entries, FILE_KEY, "has_file")
    error_conditions = {FILE_MISSING: expr("NOT has_file")}
    return _with_first_error(items, config, error_conditions).drop("has_file")


def check_language(items: DataFrame, config: DataFrame) -> DataFrame:
    """Validate only that each item's language is configured."""
    return _with_first_error(items, config, {})


def check_model(validated_items: DataFrame, models: DataFrame) -> DataFrame:
    """Validate that each item's language has a model for scoring. Earlier errors take precedence."""
    error = expr(f"coalesce(error, if(has_model, NULL, '{NO_MODEL}'))")
    flagged = flag_matches(validated_items, models, ["language"], "has_model")
    return flagged.withColumn("error", error).drop("has_model")


def find_rejected_items(
    queue: DataFrame,
    config: DataFrame,
    fetches: DataFrame,
    raw_entries: DataFrame,
    enriched_entries: DataFrame,
    allowed_host: str,
) -> DataFrame:
    """Return the pending items that would fail their stage, with the reason and error status."""

    def find_stage_rejections(stage: Stage, validator, *args) -> DataFrame:
        validated_items = validator(queue.filter(is_waiting_for(stage)), config, *args)
        return validated_items.filter("error IS NOT NULL").selectExpr(
            "item_id", *LIST_KEY, "error AS reason", f"'{stage.failed}' AS error_status"
        )

    return (
        find_stage_rejections(SCRAPING, check_pages, fetches, allowed_host)
        .union(find_stage_rejections(ENRICHING, check_files, raw_entries))
        .union(find_stage_rejections(SCORING, check_files, enriched_entries))
    )


def advance_status(
    validated_items: DataFrame, stage: Stage, changes: Mapping[str, Column]
) -> DataFrame:
    """Mark items as done or failed for ``stage``, applying ``changes`` only where ``error`` is null."""
    is_valid = isnull("error")
    updates = {
        name: when(is_valid, value).otherwise(col(name))
        for name, value in changes.items()
    }
    status = when(is_valid, stage.done).otherwise(stage.failed)
    return validated_items.withColumns({**updates, "status": status})


def scrape_details(scrape_date: Column, file_prefix: str) -> dict[str, Column]:
    """Return the column updates for an item whose list was scraped on ``scrape_date``."""
    file_name = stage_file_name(url_category("scrap_url"), scrape_date, file_prefix)
    return {"file_name": file_name, "created_date": scrape_date}


def advance_staged_lists(
    queue: DataFrame, raw_entries: DataFrame, file_prefix: str
) -> DataFrame:
    """Advance items that are awaiting scraping but whose list already has raw rows.

    These items are updated to reference the list's latest file and flagged as ``advanced``.
    """
    staged = raw_entries.groupBy(*LIST_KEY).agg(
        F.max("created_date").alias("staged_on")
    )
    should_advance = is_waiting_for(SCRAPING) & isnotnull("staged_on")
    changes = {
        "status": lit(SCRAPING.done),
        **scrape_details(col("staged_on"), file_prefix),
    }
    updates = {
        name: when(should_advance, value).otherwise(col(name))
        for name, value in changes.items()
    }
    joined = join_lookup(queue, staged, LIST_KEY, "left")
    return joined.withColumns({**updates, "advanced": should_advance}).select(
        *queue.columns, "advanced"
    )


def _with_first_error(
    items: DataFrame, config: DataFrame, error_conditions: Mapping[str, Column]
) -> DataFrame:
    error = when(isnull("base_name_col"), UNKNOWN_LANGUAGE)
    for reason, condition in error_conditions.items():
        error = error.when(condition, reason)
    validated_items = join_language_config(items, config).withColumn("error", error)
    return validated_items.drop("base_name_col", "trans_name_col")
