"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from glossmill.operators.browse import ALL_CATEGORIES, ASCENDING, NO_SORT, BrowseRequest
from glossmill.operators.queue_reports import summarize_queue_progress
from glossmill.plans import (
    backfill,
    discovery,
    exchange,
    requeue,
    runs,
    stages,
    store,
    training,
)
from glossmill.plans.language_tables import load_vocabulary_tables
from glossmill.plans.word_lists import query_stored_word_list, query_word_list
from glossmill.plans.workspace import Workspace
from glossmill.schemas import PAGE_FETCHES
from glossmill.session import build_session
from glossmill.settings import ScoringConfig, SiteConfig
from glossmill.sources.tables import read_language_config
from glossmill.streaming import corpus, entries, fetches
from glossmill.streaming.runner import FileStreamSource

JobFn = Callable[[Workspace, Namespace], DataFrame]

_EXPORTERS = {
    "records": exchange.export_word_records,
    "views": exchange.export_language_views,
    "dictionary": exchange.export_dictionary,
    "manifests": exchange.export_manifests,
}
_OPTIONS = {
    "host": {"required": True, "help": "the one site whose lists may be scraped"},
    "file-prefix": {
        "default": SiteConfig.file_prefix,
        "help": "the start of staged files' names",
    },
    "run-date": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD; today (UTC) by default",
    },
    "language": {"help": "only this configured language"},
    "limit": {"type": int, "help": "scrape only this many of the oldest items"},
    "config": {"help": "a JSON array of languages, in place of the input table"},
    "missing-words": {"nargs": "*", "default": (), "help": "cells that count as empty"},
    "easy-cluster": {
        "choices": ("highest", "lowest"),
        "default": ScoringConfig.easy_cluster,
    },
    "tune": {"action": "store_true", "help": "cross-validate new models"},
    "report-silhouette": {
        "action": "store_true",
        "help": "measure each scored file's clusters",
    },
    "include-backlog": {
        "action": "store_true",
        "help": "also finish the input tables' items",
    },
    "keep-zones": {"action": "store_true", "help": "also write the three CSV zones"},
    "arrivals": {
        "required": True,
        "type": FileStreamSource,
        "help": "the folder that files arrive in",
    },
    "table": {"default": "german_vocabulary"},
    "category": {"default": ALL_CATEGORIES},
    "sort-field": {"default": NO_SORT, "help": "'alphabetical order' or 'frequency'"},
    "order": {"default": ASCENDING, "help": "'asc' or 'desc'"},
    "format": {"required": True, "choices": tuple(_EXPORTERS)},
    "list": {"nargs": 2, "metavar": ("LANGUAGE", "URL"), "help": "only this list"},
    "revisits": {
        "help": "a Parquet log of fetches, in place of the input table page_revisits"
    },
    "jdbc-url": {
        "help": "read the tables from this database, not from their Parquet copies"
    },
    "jdbc-property": {"nargs": 2, "action": "append", "metavar": ("KEY", "VALUE")},
    "name": {"required": True, "help": "the report's name, such as index_problems"},
}
_SCRAPE_OPTIONS = ("host", "file-prefix", "run-date")
_SCORING_OPTIONS = ("easy-cluster", "tune", "report-silhouette")

_COMMANDS: dict[str, tuple[JobFn, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[JobFn], JobFn]:
    def register(job: JobFn) -> JobFn:
        _COMMANDS[name] = (job, options)
        return job

    return register


def _parse_scrape_args(args: Namespace) -> tuple[SiteConfig, date]:
    return (
        SiteConfig(args.host, args.file_prefix),
        args.run_date or datetime.now(UTC).date(),
    )


def _parse_scoring_args(args: Namespace) -> ScoringConfig:
    return ScoringConfig(args.easy_cluster, args.tune, args.report_silhouette)


@_register_command(
    "init", *_SCRAPE_OPTIONS, "config", "language", "easy-cluster", "tune"
)
def _init(workspace: Workspace, args: Namespace) -> DataFrame:
    """Initialize an empty workspace, run the initial load and train the models."""
    if args.config:
        config = read_language_config(workspace.spark, args.config)
    else:
        config = workspace.input("language_config")
    scoring = ScoringConfig(args.easy_cluster, args.tune)
    return runs.run_initial_load(
        workspace, config, *_parse_scrape_args(args), scoring, args.language
    ).store


@_register_command("discover", "language")
def _discover(workspace: Workspace, args: Namespace) -> DataFrame:
    """Rebuild the work queue from the index pages."""
    return discovery.discover_lists(workspace, args.language)


@_register_command("enqueue")
def _enqueue(workspace: Workspace, _: Namespace) -> DataFrame:
    """Enqueue new lists from the saved manifests."""
    return discovery.enqueue_links(workspace, exchange.load_manifests(workspace))


@_register_command("retry", "host")
def _retry(workspace: Workspace, args: Namespace) -> DataFrame:
    """Requeue failed items at their stage if the cause of the failure is resolved."""
    return requeue.retry_failed_items(workspace, SiteConfig(args.host))


@_register_command("requeue-changed", "revisits")
def _requeue_changed(workspace: Workspace, args: Namespace) -> DataFrame:
    """Requeue completed lists whose page no longer matches their stored words."""
    if args.revisits:
        revisits = workspace.spark.read.schema(PAGE_FETCHES).parquet(args.revisits)
    else:
        revisits = workspace.input("page_revisits")
    return requeue.requeue_changed_lists(workspace, revisits)


@_register_command(
    "daily", *_SCRAPE_OPTIONS, *_SCORING_OPTIONS, "limit", "include-backlog"
)
def _daily(workspace: Workspace, args: Namespace) -> DataFrame:
    """Scrape, enrich, score and publish pending lists, or resume an interrupted run."""
    scoring = _parse_scoring_args(args)
    return runs.run_daily_pipeline(
        workspace, *_parse_scrape_args(args), scoring, args.limit, args.include_backlog
    )


@_register_command("scrape", *_SCRAPE_OPTIONS, "limit")
def _scrape(workspace: Workspace, args: Namespace) -> DataFrame:
    """Run only the scrape stage, which extracts raw word pairs from pages."""
    return stages.scrape(workspace, *_parse_scrape_args(args), args.limit).commit()


@_register_command("enrich", "missing-words")
def _enrich(workspace: Workspace, args: Namespace) -> DataFrame:
    """Run only the enrich stage, which cleans word pairs and computes their features."""
    return stages.enrich(workspace, missing_words=args.missing_words).commit()


@_register_command("score", *_SCORING_OPTIONS)
def _score(workspace: Workspace, args: Namespace) -> DataFrame:
    """Run only the score stage, which labels and publishes words."""
    return stages.score(workspace, _parse_scoring_args(args)).commit()


@_register_command("refresh", *_SCRAPE_OPTIONS, "easy-cluster", "keep-zones")
def _refresh(workspace: Workspace, args: Namespace) -> DataFrame:
    """Rediscover all lists and replace their stored words without retraining the models."""
    scoring = ScoringConfig(args.easy_cluster)
    return runs.run_full_refresh(
        workspace, *_parse_scrape_args(args), scoring, args.keep_zones
    ).store


@_register_command("train", "tune")
def _train(workspace: Workspace, args: Namespace) -> DataFrame:
    """Train new models on the enriched entries."""
    job = training.tune_models if args.tune else training.retrain_models
    return job(workspace, workspace.training_set())


@_register_command("train-from-archive")
def _train_from_archive(workspace: Workspace, _: Namespace) -> DataFrame:
    """Train new models on the archived training files."""
    return backfill.train_from_archive(workspace)


@_register_command("refit")
def _refit(workspace: Workspace, _: Namespace) -> DataFrame:
    """Refit the models on the enriched entries, warm-starting from the saved centroids."""
    return training.refit_models(workspace, workspace.training_set())


@_register_command("rescore", "easy-cluster")
def _rescore(workspace: Workspace, args: Namespace) -> DataFrame:
    """Relabel all stored words with the saved models."""
    return store.rescore_store(workspace, args.easy_cluster)


@_register_command("build-lexicon")
def _build_lexicon(workspace: Workspace, _: Namespace) -> DataFrame:
    """Rebuild the lexicon using only the corpus."""
    return store.rebuild_lexicon(workspace, workspace.input("documents", spread=True))


@_register_command("refresh-frequencies")
def _refresh_frequencies(workspace: Workspace, _: Namespace) -> DataFrame:
    """Merge the corpus into the lexicon and recompute the stored words' frequencies."""
    return store.refresh_frequencies(
        workspace, workspace.input("documents", spread=True)
    )


@_register_command("compact")
def _compact(workspace: Workspace, _: Namespace) -> DataFrame:
    """Deduplicate the word store."""
    return store.compact_store(workspace)


@_register_command("backfill")
def _backfill(workspace: Workspace, _: Namespace) -> DataFrame:
    """Recompute the features of completed lists from their archived files."""
    return backfill.enrich_archived_files(workspace)


@_register_command("import-tables", "jdbc-url", "jdbc-property")
def _import_tables(workspace: Workspace, args: Namespace) -> DataFrame:
    """Import the legacy per-language tables into the common schema."""
    properties = dict(args.jdbc_property or ())
    return exchange.import_vocabulary_tables(workspace, args.jdbc_url, properties)


@_register_command("load-tables")
def _load_tables(workspace: Workspace, _: Namespace) -> DataFrame:
    """Merge the published words into the per-language tables."""
    return load_vocabulary_tables(workspace)


@_register_command("export-lists", "list")
def _export_lists(workspace: Workspace, args: Namespace) -> DataFrame:
    """Export the staged lists as one CSV file per list and zone."""
    return exchange.export_list_files(workspace, args.list)


@_register_command("export", "format")
def _export(workspace: Workspace, args: Namespace) -> DataFrame:
    """Export the stored words or the queued links for downstream systems."""
    return _EXPORTERS[args.format](workspace)


@_register_command("stream-ingest", "arrivals", "host", "easy-cluster")
def _stream_ingest(workspace: Workspace, args: Namespace) -> DataFrame:
    """Extract and label words from new page fetches."""
    return fetches.incremental_ingest(
        workspace, args.arrivals, SiteConfig(args.host), args.easy_cluster
    )


@_register_command("stream-publish", "arrivals", "host", "easy-cluster")
def _stream_publish(workspace: Workspace, args: Namespace) -> DataFrame:
    """Ingest new page fetches into the word store and mark their queue items complete."""
    return fetches.ingest_and_publish(
        workspace, args.arrivals, SiteConfig(args.host), args.easy_cluster
    )


@_register_command("stream-discover", "arrivals")
def _stream_discover(workspace: Workspace, args: Namespace) -> DataFrame:
    """Enqueue the lists linked from newly fetched index pages."""
    return fetches.discover_lists(workspace, args.arrivals)


@_register_command("stream-health", "arrivals")
def _stream_health(workspace: Workspace, args: Namespace) -> DataFrame:
    """Count new page fetches by day and outcome."""
    return fetches.update_fetch_health(workspace, args.arrivals)


@_register_command("stream-enrich", "arrivals")
def _stream_enrich(workspace: Workspace, args: Namespace) -> DataFrame:
    """Clean and enrich new raw entries."""
    return entries.enrich_entries(workspace, args.arrivals)


@_register_command("stream-score", "arrivals", "easy-cluster")
def _stream_score(workspace: Workspace, args: Namespace) -> DataFrame:
    """Count new enriched entries by day and level."""
    return entries.score_entries(workspace, args.arrivals, args.easy_cluster)


@_register_command("stream-lexicon", "arrivals")
def _stream_lexicon(workspace: Workspace, args: Namespace) -> DataFrame:
    """Update the lexicon with token counts from new documents."""
    return corpus.update_lexicon(workspace, args.arrivals)


@_register_command("progress")
def _show_progress(workspace: Workspace, _: Namespace) -> DataFrame:
    """Show work queue progress for each language."""
    return summarize_queue_progress(workspace.queue.read(), workspace.config.read())


@_register_command("report", "name")
def _show_report(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show the latest saved report with the given name."""
    return workspace.last_report(args.name)


@_register_command("browse", "table", "language", "category", "sort-field", "order")
def _browse(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show a word list from a per-language table, or from the published words of a language."""
    request = BrowseRequest(args.category, args.sort_field, args.order)
    if args.language is not None:
        return query_stored_word_list(workspace, args.language, request)
    return query_word_list(workspace, args.table, request)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = ArgumentParser(prog="glossmill", description=__doc__)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--workspace", required=True, help="the folder that keeps the state"
    )
    parser.add_argument(
        "--location",
        nargs=2,
        action="append",
        metavar=("NAME", "PATH"),
        help="keep one table or zone outside the workspace folder",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    workspace = Workspace(
        build_session(), args.data, args.workspace, dict(args.location or ())
    )
    result = args.job(workspace, args)
    if args.show:
        result.show(args.show, truncate=60)
