"""Versioned Parquet tables backed by immutable data directories and a commit log."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from glossmill.operators.rows import append_rows, replace_rows
from glossmill.sources import files
from glossmill.sources.tables import empty_table, restore_empty_language


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, merge-on-read table, optionally partitioned by language.

    Every change writes a new data directory (a segment) and then commits ``versions/<n>.json``,
    which lists the segments of version ``n``. A job can therefore read the table that it is
    replacing, and a failed write leaves the previous version intact. Appends and upserts write only
    their own rows, so their cost does not grow with the table; once there are ``max_folders``
    segments, the next change compacts them.

    Version 0 is the read-only Parquet table at ``initial``. If there is none, the table starts
    empty, unless ``required`` is set, in which case reading it raises an error.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    by_language: bool = False
    initial: str | None = None
    required: bool = False
    max_folders: int = 16

    def version(self) -> int:
        """Return the latest committed version number."""
        return files.get_latest_commit_number(self.spark, f"{self.path}/versions")

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot of ``version`` (the latest by default), unaffected by later commits."""
        schema, segments = self._describe(
            self.version() if version is None else version
        )
        segment_dfs, tombstone_dfs = [], []
        old_key_exprs = [f"{name} AS _old_{name}" for name in self.key]
        for segment_idx, segment in enumerate(segments):
            df = self._read_rows(segment, schema)
            segment_dfs.append(df.selectExpr("*", f"{segment_idx} AS _layer"))
            if segment["replaces"]:
                keys_df = (
                    df if segment.get("keys_in_rows") else self._read_keys(segment)
                )
                tombstone_dfs.append(
                    keys_df.selectExpr(*old_key_exprs, f"{segment_idx} AS _since")
                )
        if not segment_dfs:
            return empty_table(self.spark, schema)
        df = segment_dfs.pop()
        if segment_dfs:
            older_df = reduce(DataFrame.unionByName, segment_dfs)
            if tombstone_dfs:
                keys_match = " AND ".join(f"{name} = _old_{name}" for name in self.key)
                is_replaced = expr(f"{keys_match} AND _layer < _since")
                older_df = older_df.join(
                    reduce(DataFrame.union, tombstone_dfs), is_replaced, "left_anti"
                )
            df = older_df.unionByName(df)
        return df.select(*schema.names)

    def next_free_id(self, id_column: str) -> int:
        """Return an ID above all stored IDs, from the latest commit's ``next_id`` or by a scan."""
        version = self.version()
        if version and (next_id := self._record(version).get("next_id")) is not None:
            return next_id
        schema, segments = self._describe(version)
        segment_dfs = (
            self._read_rows(segment, schema).select(id_column) for segment in segments
        )
        ids_df = reduce(
            DataFrame.union,
            segment_dfs,
            empty_table(self.spark, schema).select(id_column),
        )
        return (ids_df.agg(F.max(id_column)).first()[0] or 0) + 1

    def has_initial_rows(self) -> bool:
        """Return whether the latest version still references the ``initial`` table."""
        return any(
            segment["name"] is None for segment in self._describe(self.version())[1]
        )

    def write(self, rows: DataFrame, based_on: int | None = None) -> DataFrame:
        """Commit ``rows`` as the full contents of the next version, and return that version.

        If ``based_on`` is given, fail when it is no longer the latest version.
        """
        version = self.version() if based_on is None else based_on
        return self._commit(version, rows.schema, [self._store(rows)])

    def clear(self) -> DataFrame:
        """Commit an empty version with the declared schema."""
        return self._commit(self.version(), self.schema, [])

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows``, matching columns by name and adding new columns to the table schema."""
        version = self.version()
        _, segments = self._describe(version)
        combined_df = append_rows(self.read(version), rows)
        if len(segments) >= self.max_folders:
            return self._commit(version, combined_df.schema, [self._store(combined_df)])
        aligned_df = append_rows(empty_table(self.spark, combined_df.schema), rows)
        return self._commit(
            version, combined_df.schema, [*segments, self._store(aligned_df)]
        )

    def replace(
        self,
        rows: DataFrame,
        keys_df: DataFrame | None = None,
        based_on: int | None = None,
        next_id: int | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with the same ``key``.

        Pass every key to replace as ``keys_df``, unless each has exactly one new row. ``based_on``
        works as in ``write``, and ``next_id`` is stored in the commit for ``next_free_id``.
        """
        version = self.version() if based_on is None else based_on
        schema, segments = self._describe(version)
        rows = append_rows(empty_table(self.spark, schema), rows)
        segment = self._store(rows)
        if len(segments) >= self.max_folders:
            updates_df = self._read_rows(segment, rows.schema)
            keys_df = (updates_df if keys_df is None else keys_df).select(*self.key)
            segments = []
            segment = self._store(replace_rows(self.read(version), updates_df, keys_df))
        elif segments:
            segment |= {"replaces": True, "keys_in_rows": keys_df is None}
            if keys_df is not None:
                keys_df.select(*self.key).distinct().write.parquet(
                    self._keys_path(segment)
                )
        return self._commit(version, rows.schema, [*segments, segment], next_id)

    def _record(self, version: int) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self.path}/versions/{version}.json")
        )

    def _describe(self, version: int) -> tuple[StructType, list[dict]]:
        if version == 0:
            has_initial = self.initial and files.exists(self.spark, self.initial)
            if self.required and not has_initial:
                raise FileNotFoundError(
                    f"There is no table at {self.initial} or {self.path}"
                )
            return self.schema, (
                [{"name": None, "replaces": False}] if has_initial else []
            )
        commit = self._record(version)
        return StructType.fromJson(commit["schema"]), commit["folders"]

    def _read_rows(self, segment: dict, schema: StructType) -> DataFrame:
        if segment["name"] is None:
            return self.spark.read.schema(schema).parquet(self.initial)
        df = self.spark.read.schema(schema).parquet(f"{self.path}/{segment['name']}")
        return restore_empty_language(df) if self.by_language else df

    def _read_keys(self, segment: dict) -> DataFrame:
        key_schema = StructType([self.schema[name] for name in self.key])
        return self.spark.read.schema(key_schema).parquet(self._keys_path(segment))

    def _keys_path(self, segment: dict) -> str:
        return f"{self.path}/{segment['name']}-keys"

    def _store(self, rows: DataFrame) -> dict:
        segment_name = f"data-{uuid4().hex}"
        partition_cols = ["language"] if self.by_language else None
        rows.write.parquet(f"{self.path}/{segment_name}", partitionBy=partition_cols)
        return {"name": segment_name, "replaces": False}

    def _commit(
        self,
        based_on: int,
        schema: StructType,
        segments: list[dict],
        next_id: int | None = None,
    ) -> DataFrame:
        commit_json = json.dumps(
            {"folders": segments, "next_id": next_id, "schema": schema.jsonValue()}
        )
        files.write_text_atomically(
            self.spark, f"{self.path}/versions/{based_on + 1}.json", commit_json
        )
        return self.read(based_on + 1)
