"""Tests for the on-disk behavior of versioned tables, CSV zones and data exchange formats."""

import csv
import json
from datetime import date
from functools import partial
from random import Random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from glossmill import scratch
from glossmill.operators.browse import sort_alphabetical
from glossmill.schemas import (
    LIST_KEY,
    RAW_ENTRIES,
    STRING,
    URL_MANIFESTS,
    WORK_QUEUE,
    build_schema,
)
from glossmill.sources import archives, exports, manifests, vocabulary_tables, zones
from glossmill.sources.versioned import VersionedTable
from tests.helpers import SCHEMAS, assert_same_rows
from tests.small_site import CONFIG, TABLES

WORDS_SCHEMA = build_schema(language=STRING, scrap_url=STRING, word=STRING)
DAYS = [date(2024, 10, 28), date(2024, 10, 29)]


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), WORDS_SCHEMA, LIST_KEY, by_language=True, max_folders=3
    )


def test_each_version_matches_changes_applied_in_order(spark, table):
    rng, snapshots = Random(3), [[]]
    list_keys = [
        (language, url) for language in ("de", "DE", "de ", "") for url in ("a", None)
    ]
    for step in range(10):
        new_rows = [(*key, f"word {step}") for key in rng.choices(list_keys, k=3)]
        if step % 3 == 0:
            table.append(spark.createDataFrame(new_rows, WORDS_SCHEMA))
            snapshots.append(snapshots[-1] + new_rows)
        else:
            keys = [row[:2] for row in new_rows] + [rng.choice(list_keys)]
            table.replace(
                spark.createDataFrame(new_rows, WORDS_SCHEMA),
                spark.createDataFrame(keys, WORDS_SCHEMA[:2]),
            )
            snapshots.append(
                [r for r in snapshots[-1] if r[:2] not in keys or r[1] is None]
                + new_rows
            )
    assert table.version() == 10
    for version, expected in enumerate(snapshots):
        assert_same_rows(table.read(version), expected)


def test_failed_write_preserves_latest_version(spark, table):
    table.write(spark.createDataFrame([("de", "a", "alt")], WORDS_SCHEMA))
    failing_df = table.read().selectExpr(
        *LIST_KEY, "string(raise_error('broken')) AS word"
    )
    for write_fn in (table.write, table.append, table.replace):
        with pytest.raises(Exception, match="broken"):
            write_fn(failing_df)
        assert_same_rows(table.read(), [("de", "a", "alt")])
    assert_same_rows(
        table.write(table.read().replace("alt", "neu")), [("de", "a", "neu")]
    )


def test_append_evolves_schema_without_rewriting_files(spark, table):
    existing_files = table.write(
        spark.createDataFrame([("de", "a", "alt")], WORDS_SCHEMA)
    ).inputFiles()
    result_df = table.append(
        spark.createDataFrame([(7, "en")], "level int, language string")
    )
    assert_same_rows(result_df, [("de", "a", "alt", None), ("en", None, None, 7)])
    assert set(existing_files) < set(result_df.inputFiles())


def test_conflicting_commit_of_same_version_is_rejected(table, monkeypatch):
    table.clear()
    monkeypatch.setattr(VersionedTable, "version", lambda _: 0)
    with pytest.raises(FileExistsError):
        table.clear()


def test_sorted_export_preserves_order_across_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    words_df = spark.range(2000).selectExpr(
        "id AS word_id",
        "if(id % 3 = 0, 'en', 'de') AS language",
        "md5(string(id % 900)) AS word",
    )
    sorted_df = sort_alphabetical(words_df).sortWithinPartitions("language", "sort_pos")
    VersionedTable(spark, str(tmp_path), sorted_df.schema, by_language=True).write(
        sorted_df
    )
    files = sorted(tmp_path.glob("*/language=de/*.parquet"))
    written_words = [
        word
        for file in files
        for word in pq.ParquetFile(file).read()["word"].to_pylist()
    ]
    assert len(files) > 1 and written_words == sorted(written_words)


@pytest.fixture
def awkward_entries():
    """Generate raw entries containing the characters most likely to break a CSV round trip."""
    rng = Random(5)

    def random_text():
        return "".join(rng.choices('a ",\\\n\r\t#\0\ufeff\u0085🌿', k=rng.randrange(6)))

    languages = ["de", "DE", "de ", "a/b=c%20"]
    return [
        (
            n,
            rng.choice(languages),
            "u",
            rng.choice(DAYS),
            random_text(),
            random_text(),
            random_text() or None,
        )
        for n in range(3000)
    ]


def test_csv_round_trips_special_characters_with_spark_and_stdlib_readers(
    spark, tmp_path, awkward_entries
):
    zone = zones.BatchZone(spark, str(tmp_path), RAW_ENTRIES)
    written_df = zone.write(
        spark.createDataFrame(awkward_entries, RAW_ENTRIES), batch=1
    )
    assert_same_rows(written_df, awkward_entries)
    words_by_id = {}
    for path in tmp_path.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            words_by_id |= {
                int(row["entry_id"]): row["word"] for row in csv.DictReader(file)
            }
    assert words_by_id == {row[0]: row[5] for row in awkward_entries}


def test_rewriting_a_date_overwrites_only_its_partition(spark, tmp_path):
    path = str(tmp_path / "zone")
    initial_rows = [
        (n, "de", "u", day, "", "erst", "c") for n, day in enumerate(DAYS * 2)
    ]
    retry_rows = [(9, "de", "u", DAYS[1], "t", "dann", "c")]
    zones.write_stage_csv(spark.createDataFrame(initial_rows, RAW_ENTRIES), path)
    initial_partitions = set(zones.list_stage_partitions(spark, path))
    zones.write_stage_csv(spark.createDataFrame(retry_rows, RAW_ENTRIES), path)
    expected = retry_rows + [(n, "de", "u", DAYS[0], None, "erst", "c") for n in (0, 2)]
    assert_same_rows(zones.read_stage_csv(spark, path, RAW_ENTRIES), expected)
    (unchanged_partition,) = initial_partitions & set(
        zones.list_stage_partitions(spark, path)
    )
    assert unchanged_partition.endswith(f"language=de/created_date={DAYS[0]}")
    active_dirs = json.loads((tmp_path / "zone/_in_force/2.json").read_text()).values()
    assert (
        spark.read.csv(
            [f"{path}/{directory}" for directory in active_dirs], header=True
        ).count()
        == 3
    )


def test_reading_missing_zone_or_batch_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        zones.BatchZone(spark, str(tmp_path), RAW_ENTRIES).read([1])
    with pytest.raises(FileNotFoundError):
        zones.read_stage_csv(spark, str(tmp_path / "zone"), RAW_ENTRIES)


def test_failed_retry_raises_and_preserves_committed_files(spark, tmp_path):
    entries_df = spark.createDataFrame(
        [(1, "de", "u", DAYS[0], "t", "w", "c")], RAW_ENTRIES
    )
    failing_df = entries_df.selectExpr(
        "* EXCEPT (word)", "string(raise_error('broken')) AS word"
    )
    stage_path = str(tmp_path / "days")
    zone = zones.BatchZone(spark, str(tmp_path), RAW_ENTRIES)
    for write_fn in (
        partial(zones.write_stage_csv, path=stage_path),
        partial(zone.write, batch=1),
    ):
        write_fn(entries_df)
        with pytest.raises(Exception, match="broken"):
            write_fn(failing_df)
    assert_same_rows(zones.read_stage_csv(spark, stage_path, RAW_ENTRIES), entries_df)
    assert_same_rows(zone.read().drop("batch"), entries_df)


def test_null_markers_are_configurable(make_workspace):
    file_row = (1, "raw-data/a.csv", "de", "french,german,category\n?,null,\n")
    workspace = make_workspace(language_config=CONFIG, stage_files=[file_row])
    files_df = workspace.input("stage_files")
    config_df = workspace.config.read()
    archive = archives.read_raw_files(files_df, config_df, missing_words=["?"])
    assert_same_rows(archive.rows, [("raw-data/a.csv", 0, "de", None, "null", None)])


@pytest.mark.parametrize(("links_per_file", "file_count"), [(1000, 1), (4, 3), (1, 10)])
def test_each_manifest_part_file_is_a_json_array(
    spark, tmp_path, links_per_file, file_count
):
    urls = ['"]', "", ",[", "a\nb", "é🌿", *"abcab"]
    queue_rows = [(n, "de ", url, "FINISHED", None, None) for n, url in enumerate(urls)]
    old_queue_df = spark.createDataFrame(
        [(1, "en", "old", "FINISHED", None, None)], WORK_QUEUE
    )
    for queue_df in (old_queue_df, spark.createDataFrame(queue_rows[::-1], WORK_QUEUE)):
        manifests.write_url_manifest(queue_df, str(tmp_path), links_per_file)

    files = sorted(
        tmp_path.glob("write=2/manifest_name=urls_to_scrap_de .json/*/*.txt")
    )
    assert len(files) == file_count
    written_links = [
        link for file in files for link in json.loads(file.read_text("utf-8"))
    ]
    assert written_links == [{"scrap_url": url} for url in urls]
    links_df = manifests.read_written_manifests(spark, str(tmp_path)).drop(
        "manifest_name"
    )
    assert_same_rows(links_df, [("de ", *link) for link in enumerate(urls)])


def test_unreadable_manifests_are_reported_with_reason(spark):
    bodies = ["[]", "[{}]", None, "", "[{", "[1]", '[{"scrap_url": "a"}],[]] junk']
    manifests_df = spark.createDataFrame(
        [(n, "de", body) for n, body in enumerate(bodies)], URL_MANIFESTS
    )
    expected = enumerate(["empty_body"] * 2 + ["not_an_array_of_objects"] * 3, 2)
    assert_same_rows(
        manifests.find_unreadable_manifests(manifests_df).drop("language"), expected
    )


def test_each_language_view_uses_configured_column_name(make_workspace, tmp_path):
    workspace = make_workspace(**TABLES)
    path = tmp_path / "views"
    exports.write_language_views(
        workspace.words.read(), workspace.config.read(), str(path)
    )
    for language, word_column, *_ in CONFIG:
        file = next(path.glob(f"*/language={language}/*.parquet"))
        assert pq.read_schema(file).names == [
            "word_id",
            "french",
            word_column,
            "category",
            "difficulty",
        ]


def test_read_vocabulary_table_validates_name_and_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown vocabulary table"):
        vocabulary_tables.read_vocabulary_table(spark, str(tmp_path), "word_store")
    english_df = spark.createDataFrame([], SCHEMAS["english_vocabulary"])
    invalid_df = english_df.selectExpr("* EXCEPT (difficulty)", "'EASY' AS difficulty")
    invalid_df.write.parquet(str(tmp_path / "german_vocabulary.parquet"))
    with pytest.raises(ValueError, match="difficulty, german_word"):
        vocabulary_tables.read_vocabulary_table(
            spark, str(tmp_path), "german_vocabulary"
        )


def test_jdbc_read_is_partitioned_by_id_range(spark):
    rows = [(3, "Hund", "chien", "c", 4, 0.1, 0.5, 1)]
    source_df = spark.createDataFrame(rows, SCHEMAS["german_vocabulary"])
    mock_spark = Mock()
    bounds_df = spark.createDataFrame([(3, 90)])
    mock_spark.read.jdbc.side_effect = [
        bounds_df,
        source_df.toDF(*map(str.upper, source_df.columns)),
    ]
    words_df = vocabulary_tables.read_vocabulary_database(
        mock_spark, "jdbc:x", "german_vocabulary", {}
    )
    assert mock_spark.read.jdbc.call_args.args == (
        "jdbc:x",
        "german_vocabulary",
        "id",
        3,
        91,
        16,
    )
    assert_same_rows(words_df, [("de", 3, "chien", "Hund", "c", 4, 0.1, 0.5, "EASY")])


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_spark = Mock(**{"conf.get.return_value": None})
    cluster_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(cluster_spark)
