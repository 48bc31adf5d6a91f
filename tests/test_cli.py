"""Smoke tests that run each CLI command against a workspace."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader

from glossmill import cli
from glossmill.schemas import LANGUAGE_CONFIG
from tests.helpers import SCHEMAS
from tests.small_site import CONFIG, TABLES

HOST_ARG = "--host=vocab.example.com"


@pytest.fixture
def run(make_workspace, capsys):
    german_rows = [(1, "Hund", "chien", "les_noms", 4, 0.1, 0.5, 1)]
    workspace = make_workspace(
        **TABLES, german_vocabulary=german_rows, documents=[(1, "Hund", "de")]
    )

    def run_command(*args: str) -> str:
        args = [arg.format(data=workspace.data_dir) for arg in args]
        cli.main(["--data", workspace.data_dir, "--workspace", workspace.root, *args])
        return capsys.readouterr().out

    return run_command


def test_init_and_daily_pipeline_commands(run, tmp_path):
    config_path = tmp_path / "languages.json"
    config_path.write_text(
        json.dumps([dict(zip(LANGUAGE_CONFIG.names, row)) for row in CONFIG])
    )
    assert "der Hund" in run("init", HOST_ARG, f"--config={config_path}")
    assert "index_not_found" in run("report", "--name=index_problems")
    assert "WAITING FOR SCRAPING" in run("discover", "--language=de")
    assert "2024-01-02" in run("scrape", HOST_ARG, "--run-date=2024-01-02", "--limit=1")
    assert "der Löwe" in run("enrich")
    assert "der Löwe" in run("score", "--easy-cluster=lowest")
    assert "Kater" in run("daily", HOST_ARG)
    assert "WAITING" not in run("progress")


def test_maintenance_commands(run):
    assert "Kater" in run("refresh", HOST_ARG)
    assert "is_new" in run("enqueue")
    assert "page_not_found" in run("retry", HOST_ARG)
    assert "unchanged" in run(
        "requeue-changed", "--revisits={data}/page_fetches.parquet"
    )
    assert "post-processed" in run("export-lists")
    assert "inserted" in run("load-tables")
    assert "inertia" in run("train")
    assert "max_iter" in run("train-from-archive")
    assert "shift" in run("refit")
    assert "old_difficulty" in run("rescore")
    assert "hund" in run("build-lexicon")
    assert "old_frequency" in run("refresh-frequencies")
    assert "copy_count" in run("compact")
    assert "row_pos" in run("backfill")
    assert "chien" in run("browse", "--category=les noms", "--sort-field=frequency")
    assert "Dutch word" in run("browse", "--language=nl")


def test_export_supports_reruns_and_location_override(run, tmp_path):
    assert "chien" in run("import-tables")
    assert "urls_to_scrap_de.json" in run("export", "--format=manifests")
    for export_format in ("dictionary", "views", "views", "records", "records"):
        location_args = ("--location", "word_records", str(tmp_path / "elsewhere"))
        assert "uralt" in run(*location_args, "export", f"--format={export_format}")
    assert any((tmp_path / "elsewhere").rglob("*.json"))


def test_imports_tables_over_jdbc(spark, run, monkeypatch):
    row = (1, "from the database", "mot", "c", 4, 0.1, 0.5, 1)
    jdbc_results = []
    for name in ("german_vocabulary", "english_vocabulary"):
        jdbc_results += [
            spark.createDataFrame([(1, 1)]),
            spark.createDataFrame([row], SCHEMAS[name]),
        ]
    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc := Mock(side_effect=jdbc_results))
    # The JDBC URL and user are dummy values.
    assert row[1] in run(
        "import-tables", "--jdbc-url=jdbc:x", "--jdbc-property", "user", "reader"
    )
    assert jdbc.call_args.args[0] == "jdbc:x"
    assert jdbc.call_args.kwargs == {"properties": {"user": "reader"}}


def test_streaming_commands(run):
    fetches_arg = "--arrivals={data}/page_fetches.parquet"
    assert "Kater" in run("stream-ingest", fetches_arg, HOST_ARG)
    assert "uralt" in run("stream-publish", fetches_arg, HOST_ARG)
    assert "first_fetch_id" in run("stream-discover", fetches_arg)
    assert "2024-10-01" in run("stream-health", fetches_arg)
    assert "frequency" in run("stream-enrich", "--arrivals={data}/raw_entries.parquet")
    assert "UNSCORED" in run(
        "stream-score", "--arrivals={data}/enriched_entries.parquet"
    )
    assert "hund" in run("stream-lexicon", "--arrivals={data}/documents.parquet")
