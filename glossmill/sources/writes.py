"""Atomic replacement of outputs without deleting existing data.

Each write goes to a new ``write=<n>`` directory and gets a success marker on completion. Readers
use the latest marked directory, so they never see a partial write, and a failed write leaves the
previous one active.

When a write replaces only some directories of an output, the commit file ``_in_force/<n>.json``
lists all active directories. Any tool can read the output using only the latest commit file.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from glossmill.sources import files

_SUCCESS_MARKER = "_COMPLETE"
_COMMIT_LOG_DIR = "_in_force"


@contextmanager
def new_write_dir(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new directory under ``path``, and write its success marker if the block succeeds."""
    write_dir = f"{path}/write={max(_list_write_numbers(spark, path), default=0) + 1}"
    yield write_dir
    files.write_text_atomically(spark, f"{write_dir}/{_SUCCESS_MARKER}", "")


def get_latest_write_dir(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest successful write."""
    for write_number in sorted(_list_write_numbers(spark, path), reverse=True):
        if files.exists(spark, f"{path}/write={write_number}/{_SUCCESS_MARKER}"):
            return f"{path}/write={write_number}"
    raise FileNotFoundError(f"Nothing has been written to {path}")


def get_committed_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the committed directory, relative to ``path``, for each partition of an output."""
    return _read_commit(
        spark, path, files.get_latest_commit_number(spark, f"{path}/{_COMMIT_LOG_DIR}")
    )


def commit_folders(
    spark: SparkSession, path: str, partition_dirs: Mapping[str, str]
) -> None:
    """Commit ``partition_dirs``, superseding earlier directories for the same partitions."""
    commit_number = files.get_latest_commit_number(spark, f"{path}/{_COMMIT_LOG_DIR}")
    commit_json = json.dumps(
        {**_read_commit(spark, path, commit_number), **partition_dirs}, indent=1
    )
    files.write_text_atomically(
        spark, f"{path}/{_COMMIT_LOG_DIR}/{commit_number + 1}.json", commit_json
    )


def _read_commit(spark: SparkSession, path: str, commit_number: int) -> dict[str, str]:
    return (
        json.loads(
            files.read_text(spark, f"{path}/{_COMMIT_LOG_DIR}/{commit_number}.json")
        )
        if commit_number
        else {}
    )


def _list_write_numbers(spark: SparkSession, path: str) -> list[int]:
    split_names = (name.partition("=") for name in files.child_names(spark, path))
    return [int(number) for prefix, _, number in split_names if prefix == "write"]
