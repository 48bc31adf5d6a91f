"""Streaming jobs for the page fetch log. Results are independent of arrival order and batching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from glossmill import schemas
from glossmill.functions.urls import url_category, validate_url
from glossmill.operators.crawl import filter_index_pages
from glossmill.operators.difficulty import label_difficulty
from glossmill.operators.extraction import extract_list_links, extract_pairs_for_lists
from glossmill.operators.features import enrich_entries
from glossmill.operators.fetches import IS_SUCCESSFUL, get_latest_fetches
from glossmill.operators.joins import anti_join, flag_matches, join_lookup, semi_join
from glossmill.operators.rows import append_rows
from glossmill.operators.work_queue import is_waiting_for
from glossmill.plans.discovery import enqueue_links
from glossmill.plans.store import publish_words
from glossmill.plans.workspace import Workspace
from glossmill.schemas import LIST_KEY
from glossmill.scratch import materialize_table
from glossmill.settings import SiteConfig
from glossmill.sources.tables import empty_table
from glossmill.sources.versioned import VersionedTable
from glossmill.statuses import FINISHED, SCRAPING
from glossmill.streaming.runner import FileStreamSource, catch_up, deduplicate_stream

_LINEAGE_SCHEMA = schemas.build_schema(fetch_id=schemas.LONG, row_pos=schemas.INT)


def incremental_ingest(
    workspace: Workspace,
    source: FileStreamSource,
    site: SiteConfig,
    easy_cluster: str = "highest",
) -> DataFrame:
    """Update the ``ingested_words`` table from the latest successful fetch of each watched list.

    A valid list is watched while it is waiting for scraping and, once ingested, for as long as it
    stays in the queue. Newly watched lists are first backfilled from files consumed by earlier
    runs. ``ingested_fetches`` tracks each list's ingested fetch, even for a page with no words, so
    failed, duplicate and late-arriving older fetches have no effect. Only newer pages are parsed.
    """
    words_table, fetches_table = _get_ingest_tables(workspace)
    lexicon = workspace.lexicon.read()
    models = workspace.models.read()
    watched_lists = _get_watched_lists(workspace, site)

    def upsert(fetches: DataFrame, lists: DataFrame) -> None:
        latest_fetches = get_latest_fetches(fetches).withColumnRenamed(
            "url", "scrap_url"
        )
        existing = fetches_table.read().selectExpr(
            *LIST_KEY, "struct(fetched_at, fetch_id) AS known"
        )
        updates = materialize_table(
            join_lookup(lists, latest_fetches, ["scrap_url"])
            .join(existing, list(LIST_KEY), "left")
            .filter("known IS NULL OR struct(fetched_at, fetch_id) > known")
        )
        if updates.isEmpty():
            return
        pairs = extract_pairs_for_lists(
            updates.select(*LIST_KEY, "category", "fetch_id"), fetches
        )
        entries = enrich_entries(pairs, lexicon, position="row_pos")
        words_table.replace(label_difficulty(entries, models, easy_cluster), updates)
        fetches_table.replace(updates.select(*fetches_table.schema.names))

    watched_table = workspace.table("watched_lists", watched_lists.schema)
    if watched_table.version():
        backfill_fetches = source.so_far(workspace.spark, schemas.PAGE_FETCHES).filter(
            IS_SUCCESSFUL
        )
        new_lists = materialize_table(
            anti_join(watched_lists, watched_table.read(), LIST_KEY)
        )
        if not new_lists.isEmpty():
            upsert(backfill_fetches, new_lists)
    watched_lists = watched_table.write(watched_lists)
    stream = source.read(workspace.spark, schemas.PAGE_FETCHES).filter(IS_SUCCESSFUL)
    catch_up(
        workspace, "ingest", stream, lambda batch_df, _: upsert(batch_df, watched_lists)
    )
    return words_table.read()


def ingest_and_publish(
    workspace: Workspace,
    source: FileStreamSource,
    site: SiteConfig,
    easy_cluster: str = "highest",
) -> DataFrame:
    """Enqueue new lists, ingest new pages, publish their words and mark their work items finished.

    Returns the word store, with ``fetch_id`` and ``row_pos`` set for these words. The
    ``published_fetches`` table tracks which fetch of each list is in the store, so the next run
    recovers from an interruption at any point, and a run with no new data publishes nothing.
    """
    discover_lists(workspace, source)
    words = incremental_ingest(workspace, source, site, easy_cluster)
    ingested = _get_ingest_tables(workspace)[1].read()
    published_table = workspace.table(
        "published_fetches", schemas.INGESTED_FETCHES, key=LIST_KEY
    )
    waiting_items = workspace.queue.read().filter(is_waiting_for(SCRAPING))
    flagged = flag_matches(
        ingested, published_table.read(), [*LIST_KEY, "fetch_id"], "is_published"
    )
    to_publish = materialize_table(
        flag_matches(flagged, waiting_items, LIST_KEY, "is_waiting")
        .filter("is_waiting OR NOT is_published")
        .select(*ingested.columns)
    )
    if not to_publish.isEmpty():
        publish_words(
            workspace,
            semi_join(words, to_publish, LIST_KEY),
            to_publish,
            _LINEAGE_SCHEMA.names,
        )
        published_table.replace(to_publish)
        finished_items = semi_join(waiting_items, to_publish, LIST_KEY).withColumn(
            "status", lit(FINISHED)
        )
        workspace.queue.replace(finished_items)
    return append_rows(
        workspace.words.read(), empty_table(workspace.spark, _LINEAGE_SCHEMA)
    )


def discover_lists(workspace: Workspace, source: FileStreamSource) -> DataFrame:
    """Enqueue linked lists missing from the work queue and return all lists discovered so far.

    The ``discovered_items`` table stores each list with the earliest index fetch linking to it,
    even if that fetch arrives late. Existing lists are never reset, and a list removed from the
    queue is re-enqueued only if another incoming page links to it.
    """
    discovered_table = workspace.table(
        "discovered_items", schemas.DISCOVERED_ITEMS, key=LIST_KEY
    )

    def upsert(batch_df: DataFrame, _: int) -> None:
        earliest_fetch = expr("min(struct(fetched_at, fetch_id)) AS seen")
        linked_lists = (
            batch_df.withColumnRenamed("href", "scrap_url")
            .groupBy(*LIST_KEY)
            .agg(earliest_fetch)
        )
        queue = workspace.queue.read()
        candidates = materialize_table(
            flag_matches(linked_lists, queue, LIST_KEY, "is_queued")
        )
        existing = discovered_table.read().selectExpr(
            *LIST_KEY,
            "struct(first_fetched_at AS fetched_at, first_fetch_id AS fetch_id) AS known",
        )
        discovered_table.replace(
            candidates.join(existing, list(LIST_KEY), "left")
            .filter("if(known IS NULL, NOT is_queued, seen < known)")
            .selectExpr(
                *LIST_KEY,
                f"'{SCRAPING.waiting}' AS status",
                "seen.fetch_id AS first_fetch_id",
                "seen.fetched_at AS first_fetched_at",
            )
        )
        enqueue_links(workspace, candidates.filter("NOT is_queued"))

    fetches = source.read(workspace.spark, schemas.PAGE_FETCHES).filter(IS_SUCCESSFUL)
    links = extract_list_links(filter_index_pages(fetches, workspace.config.read()))
    catch_up(workspace, "discover", links, upsert)
    return discovered_table.read()


def update_fetch_health(workspace: Workspace, source: FileStreamSource) -> DataFrame:
    """Update ``fetch_health``: counts of successful, failed and no-response fetches per UTC day."""
    utc_date_expr = "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))"
    fetches = source.read(workspace.spark, schemas.PAGE_FETCHES)
    counts = (
        deduplicate_stream(
            fetches.selectExpr(
                "fetch_id", "status_code", f"{utc_date_expr} AS fetch_date"
            )
        )
        .groupBy("fetch_date")
        .agg(
            expr("count(*) AS fetch_count"),
            expr("count_if(status_code = 200) AS found_count"),
            expr("count_if(status_code != 200) AS failed_count"),
            expr("count_if(status_code IS NULL) AS no_answer_count"),
        )
    )
    table = workspace.table("fetch_health", counts.schema)
    catch_up(
        workspace,
        "fetch_health",
        counts,
        lambda batch_df, _: table.write(batch_df),
        "complete",
    )
    return table.read()


def _get_ingest_tables(workspace: Workspace) -> tuple[VersionedTable, VersionedTable]:
    words_table = workspace.table(
        "ingested_words", schemas.INGESTED_WORDS, key=LIST_KEY
    )
    return words_table, workspace.table(
        "ingested_fetches", schemas.INGESTED_FETCHES, key=LIST_KEY
    )


def _get_watched_lists(workspace: Workspace, site: SiteConfig) -> DataFrame:
    ingested = _get_ingest_tables(workspace)[1].read()
    return (
        flag_matches(workspace.queue.read(), ingested, LIST_KEY, "is_ingested")
        .filter(is_waiting_for(SCRAPING) | col("is_ingested"))
        .join(workspace.config.read(), "language", "left_semi")
        .filter(validate_url("scrap_url", site.allowed_host))
        .select(*LIST_KEY, url_category("scrap_url").alias("category"))
        .filter("category != ''")
        .distinct()
    )
