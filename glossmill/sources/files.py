"""Lightweight helpers for any Hadoop-compatible file system. None of them delete data."""

from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_FOOTERS = 16


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_latest_commit_number(spark: SparkSession, directory: str) -> int:
    """Return the highest ``n`` among a directory's ``<n>.json`` files, or 0 if there are none."""
    commit_files = (
        name for name in child_names(spark, directory) if name.endswith(".json")
    )
    return max((int(name.removesuffix(".json")) for name in commit_files), default=0)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_path_fingerprint(spark: SparkSession, path: str) -> list[int] | None:
    """Return a path's size in bytes, file count and modification time, or None if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return [summary.getLength(), summary.getFileCount(), status.getModificationTime()]


def has_few_row_groups(spark: SparkSession, path: str, max_row_groups: int) -> bool:
    """Return whether a Parquet file or directory has at most ``max_row_groups`` row groups.

    Directories with subdirectories or more than ``_MAX_FOOTERS`` entries always return False.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    if len(statuses) > _MAX_FOOTERS or not all(status.isFile() for status in statuses):
        return False
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footers = (
        reader.readFooter(fs.getConf(), status)
        for status in statuses
        if not status.getPath().getName().startswith(("_", "."))
    )
    return sum(footer.getBlocks().size() for footer in footers) <= max_row_groups


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, so that readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
