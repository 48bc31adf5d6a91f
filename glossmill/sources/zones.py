"""CSV zones that store each stage's output for downstream stages and external tools."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from glossmill.schemas import INT, build_schema
from glossmill.sources import files
from glossmill.sources.tables import empty_table, restore_empty_language
from glossmill.sources.writes import (
    get_committed_folders,
    new_write_dir,
    commit_folders,
)

# Directory names of the three zones.
RAW_DATA = "raw-data"
PRE_PROCESSED = "pre-processed"
POST_PROCESSED = "post-processed"

_LINEAGE_FILE = "_ORIGIN.json"

# RFC 4180 quoting. By default Spark would escape with backslashes, trim cells when writing and
# split quoted line breaks when reading.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"}
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV is not splittable (one task reads each file), so cap the file size.
    "maxRecordsPerFile": 1_000_000,
}


def write_csv(
    rows: DataFrame, path: str, folders: Sequence[str], **options: str
) -> str:
    """Write CSV partitioned by ``folders`` to a new directory in ``path``; return its name."""
    with new_write_dir(rows.sparkSession, path) as output_path:
        rows.write.options(**_WRITE_OPTIONS, **options).partitionBy(*folders).csv(
            output_path
        )
    return output_path.removeprefix(f"{path}/")


def write_stage_csv(rows: DataFrame, path: str) -> None:
    """Overwrite only the ``language`` and ``created_date`` partitions present in ``rows``."""
    spark = rows.sparkSession
    partition_cols = ("language", "created_date")
    # Rebalancing writes a small partition from one task and splits a large one across many.
    write_dir = write_csv(rows.hint("rebalance", *partition_cols), path, partition_cols)
    partitions = [
        f"{language_dir}/{date_dir}"
        for language_dir in files.child_names(spark, f"{path}/{write_dir}")
        if language_dir.startswith("language=")
        for date_dir in files.child_names(spark, f"{path}/{write_dir}/{language_dir}")
    ]
    commit_folders(
        spark, path, {partition: f"{write_dir}/{partition}" for partition in partitions}
    )


def list_stage_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the committed directory of each language and date partition."""
    return [
        f"{path}/{folder}" for folder in get_committed_folders(spark, path).values()
    ]


def read_stage_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the zone at ``path``, failing on a missing zone or a malformed record.

    All values round-trip, except that empty strings are read as null.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no zone at {path}")
    return _read(spark, list_stage_partitions(spark, path), schema, basePath=path)


@dataclass(frozen=True)
class BatchZone:
    """A zone of numbered batches, each partitioned by language.

    Writes are idempotent: a retry reuses its batch ID and overwrites only that batch, even with
    several runs on the same day. Rows round-trip exactly, including empty strings.

    ``compression`` applies to new batches; reads infer the codec from the file extension. Even
    ``gzip`` costs no parallelism here, because one task reads each file anyway.
    """

    spark: SparkSession
    path: str
    schema: StructType
    compression: str = "none"

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write one batch and return its rows as read back from storage."""
        name = f"batch={batch}"
        rows = rows.select(*self.schema.names)
        write_dir = write_csv(
            rows, f"{self.path}/{name}", ["language"], compression=self.compression
        )
        commit_folders(self.spark, self.path, {name: f"{name}/{write_dir}"})
        return self.read([batch]).drop("batch")

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        return sorted(self._folders())

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        committed = self._folders()
        batch_ids = list(committed if batches is None else batches)
        if missing := set(batch_ids) - set(committed):
            raise FileNotFoundError(f"The zone {self.path} has no batch {min(missing)}")
        folders = [committed[batch_id] for batch_id in batch_ids]
        schema = build_schema(self.schema, batch=INT)
        # With a null marker that never occurs in the data, only unquoted empty fields are null.
        df = _read(
            self.spark, folders, schema, basePath=self.path, nullValue=uuid4().hex
        )
        return restore_empty_language(df)

    def record_origin(self, batch: int, origin: dict) -> None:
        """Record a batch's lineage. Overwriting the batch invalidates the record."""
        files.write_text_atomically(
            self.spark, f"{self._folders()[batch]}/{_LINEAGE_FILE}", json.dumps(origin)
        )

    def origin(self, batch: int) -> dict | None:
        """Return a batch's lineage, or None if the batch is uncommitted or has none recorded."""
        folder = self._folders().get(batch)
        if folder is None or not files.exists(self.spark, f"{folder}/{_LINEAGE_FILE}"):
            return None
        return json.loads(files.read_text(self.spark, f"{folder}/{_LINEAGE_FILE}"))

    def _folders(self) -> dict[int, str]:
        committed = get_committed_folders(self.spark, self.path).items()
        return {
            int(name.partition("=")[2]): f"{self.path}/{folder}"
            for name, folder in committed
        }


def _read(
    spark: SparkSession, folders: list[str], schema: StructType, **options: str
) -> DataFrame:
    if not folders:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).options(**_READ_OPTIONS, **options)
    return reader.csv(folders).select(*schema.names)
