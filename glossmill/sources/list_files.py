"""One CSV file per list and zone, with the list's file name and language-specific headers.

Spark's writers do not support custom file names, so tasks stream these files through PyArrow file
systems: local or mounted directories, HDFS, S3 and GCS. A ``LIST_FILES`` table indexes their paths;
neither writing nor reading lists a directory or holds a whole file in memory.
"""

import csv
import io
import posixpath
import shutil
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    octet_length,
    pmod,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from glossmill.functions.csv_text import csv_line
from glossmill.schemas import (
    TEXT_COLUMNS,
    FEATURE_COLUMNS,
    FILE_KEY,
    COLUMN_HEADERS,
    LIST_FILES,
    WORD_STORE,
)
from glossmill.sources import files
from glossmill.sources.zones import POST_PROCESSED, PRE_PROCESSED, RAW_DATA

ZONE_COLUMNS = {
    RAW_DATA: TEXT_COLUMNS,
    PRE_PROCESSED: (*TEXT_COLUMNS, *FEATURE_COLUMNS),
    POST_PROCESSED: (*TEXT_COLUMNS, *FEATURE_COLUMNS, "difficulty"),
}

KEY_BUCKETS = 2**20

_RECORDS_PER_BATCH = 10_000


def build_file_path() -> Column:
    """Build ``<zone>/<digest>/<file_name>``, replacing an invalid file name with ``list.csv``."""
    digest = sha2(to_json(struct(*FILE_KEY, "file_name")), 224)
    file_name = col("file_name")
    is_invalid = file_name.rlike(r"\A\.{0,2}\z|[/\x00]") | (
        octet_length(file_name) > 255
    )
    return concat_ws(
        "/", "zone", digest, when(is_invalid, "list.csv").otherwise(file_name)
    )


def build_csv_lines(
    zone: str, index_df: DataFrame, rows: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Return the CSV lines for the files of ``zone`` as (source, path, line, place).

    ``index_df`` lists the files and their language names. Each file holds the ``rows`` matching
    its ``key``. Only headers have a ``path``, and only records have a ``place`` (the sort key).
    Both carry ``source``, built from the zone and key, so the single shuffle in ``write_files``
    co-locates them; a join here would add a second shuffle.
    """
    zone_index_df = index_df.filter(col("zone") == zone)
    columns = ZONE_COLUMNS[zone]
    header_fields = [
        "trans_name_col",
        "base_name_col",
        *(lit(COLUMN_HEADERS[name]) for name in columns[2:]),
    ]
    source = csv_line([lit(zone), *key]).alias("source")
    headers_df = zone_index_df.select(
        source, "path", csv_line(header_fields).alias("line")
    )
    records_df = _prefilter_by_key_hash(
        rows.dropna(subset=list(key)), zone_index_df, key
    )
    lines_df = records_df.select(
        source, col(order).alias("place"), csv_line(columns).alias("line")
    )
    return headers_df.unionByName(lines_df, allowMissingColumns=True)


def write_files(lines_df: DataFrame, base_dir: str) -> None:
    """Write each source's files from one task, and skip records whose source has no header."""
    spark = lines_df.sparkSession
    location = files.qualify_path(spark, base_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(location)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, source_rows in groupby(rows, itemgetter(0)):
            _, first_path, header = next(source_rows)
            if first_path is None:
                continue
            copy_paths = []
            with _open_atomic_output(fs, f"{root}/{first_path}") as stream:
                stream.write(f"{header}\n".encode())
                for _, path, line in source_rows:
                    if path is None:
                        stream.write(f"{line}\n".encode())
                    else:
                        copy_paths.append(path)
            for path in copy_paths:
                _copy_file(fs, f"{root}/{first_path}", f"{root}/{path}")
            yield pa.record_batch({"path": [first_path, *copy_paths]})

    headers_first = asc_nulls_last("path")
    sorted_df = lines_df.repartition("source").sortWithinPartitions(
        "source", headers_first, "place"
    )
    sorted_df.select("source", "path", "line").mapInArrow(
        write_partition, "path string"
    ).count()


def read_files(index_df: DataFrame, base_dir: str) -> DataFrame:
    """Read the files in ``index_df``, adding ``row_pos`` and the file's ``header`` to each record.

    Empty fields and columns that a zone does not have are null.
    """
    location = files.qualify_path(index_df.sparkSession, base_dir)

    def iter_records(paths: pa.Array) -> Iterator[tuple]:
        fs, root = _resolve_filesystem(location)
        csv.field_size_limit(sys.maxsize)
        for file_idx, path in enumerate(paths.to_pylist()):
            with fs.open_input_stream(f"{root}/{path}", None) as stream:
                reader = csv.reader(
                    io.TextIOWrapper(stream, "utf-8", newline=""), strict=True
                )
                header = ",".join(next(reader))
                yield from (
                    (file_idx, row_pos, header, fields)
                    for row_pos, fields in enumerate(reader)
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = iter_records(batch["path"])
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                file_indices, *columns = map(pa.array, zip(*chunk))
                column_names = [*batch.schema.names, "row_pos", "header", "fields"]
                yield pa.record_batch(
                    [*batch.take(file_indices).columns, *columns], column_names
                )

    value_columns = [
        nullif(get("fields", field_idx), lit(""))
        .cast(WORD_STORE[name].dataType)
        .alias(name)
        for field_idx, name in enumerate(ZONE_COLUMNS[POST_PROCESSED])
    ]
    output_schema = (
        f"{LIST_FILES.toDDL()}, row_pos long, header string, fields array<string>"
    )
    records_df = _repartition_file_index(index_df.select(*LIST_FILES.names)).mapInArrow(
        read_partition, output_schema
    )
    return records_df.select("*", *value_columns).drop("path", "fields")


def read_as_stage_files(index_df: DataFrame, base_dir: str) -> DataFrame:
    """Read the files in ``index_df`` into the archive schema, with their full text in ``body``."""
    location = files.qualify_path(index_df.sparkSession, base_dir)

    @arrow_udf("string")
    def read_body(paths: pa.Array) -> pa.Array:
        fs, root = _resolve_filesystem(location)
        contents = []
        for path in paths.to_pylist():
            with fs.open_input_stream(f"{root}/{path}", None) as stream:
                contents.append(stream.read())
        return pa.array(contents, pa.string())

    file_id = lit(0).cast("long").alias("file_id")
    return _repartition_file_index(index_df).select(
        file_id, build_archive_key(), "language", read_body("path").alias("body")
    )


def build_archive_key() -> Column:
    """Build the ``object_key`` used by ``read_as_stage_files``: the path starting at the zone."""
    return substring_index("path", "/", -3).alias("object_key")


def _prefilter_by_key_hash(
    rows: DataFrame, index_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``index_df``, without shuffling ``rows``.

    Matching rows are always kept. The keys may be too numerous to broadcast, so this broadcasts
    their hash buckets, of which there are at most ``KEY_BUCKETS``.
    """
    bucket = pmod(xxhash64(*key), lit(KEY_BUCKETS))
    buckets_df = index_df.select(bucket.alias("_bucket")).distinct()
    return rows.join(broadcast(buckets_df), bucket == col("_bucket"), "left_semi")


@contextmanager
def _open_atomic_output(fs: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and move it to ``path`` on success, so that task retries are safe."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, None, buffer_size=1 << 16) as stream:
        yield stream
    fs.move(temp_path, path)


def _copy_file(fs: FileSystem, source_path: str, path: str) -> None:
    with fs.open_input_stream(source_path, None) as src, _open_atomic_output(
        fs, path
    ) as dst:
        shutil.copyfileobj(src, dst)


def _repartition_file_index(index_df: DataFrame) -> DataFrame:
    """Repartition across all cores; each row is a whole file, so Spark underestimates the work."""
    return index_df.repartition(
        index_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
