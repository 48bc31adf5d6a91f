"""File stream source and helpers for running queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from glossmill.plans.workspace import Workspace
from glossmill.session import is_local
from glossmill.sources.tables import empty_table

# Rows can arrive arbitrarily late, so state is never evicted and must be stored off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A Parquet landing directory or single file, with a size limit per micro-batch."""

    path: str
    bytes_per_batch: int = 256 * 2**30

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        # The file source rejects a path to a single file but accepts a glob that matches it.
        folder, _, name = self.path.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.bytes_per_batch
        )
        # The default maxFileAge would skip files over a week older than the newest one.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{folder or '.'}/{{{name}}}"
        )

    def so_far(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all current files, processed or not, as a batch DataFrame."""
        return spark.read.schema(schema).parquet(self.path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows across micro-batches and restarts.

    Spark shuffles all duplicates of a row to the one task that holds its state, so rows are first
    deduplicated map-side to reduce skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def catch_up(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last checkpoint of query ``name``, then stop.

    The last micro-batch is replayed after a failure, so ``batch_handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stream's own session. Rooting the plan in the
        # job's session re-enables it, including skew handling for hot keys.
        batch_handler(
            empty_table(workspace.spark, batch_df.schema).union(batch_df), batch_id
        )

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", workspace.path(f"progress/{name}"))
        .trigger(availableNow=True)
    )
    with _state_store_defaults(workspace.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a starting query copies them."""
    defaults = dict(_STATE_STORE_CONF)
    if is_local(spark):
        # Each partition has its own state store; the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
