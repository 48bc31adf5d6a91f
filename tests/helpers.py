"""Test helpers for writing small input tables and comparing results regardless of row order."""

import math
from collections import namedtuple
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from glossmill.schemas import DOUBLE, INPUT_TABLES, INT, LONG, STRING, build_schema

SCHEMAS = INPUT_TABLES | {
    f"{language}_vocabulary": build_schema(
        id=LONG,
        **dict.fromkeys((f"{language}_word", "french_word", "category"), STRING),
        number_char=INT,
        frequency=DOUBLE,
        similarity_score=DOUBLE,
        difficulty=INT,
    )
    for language in ("german", "english")
}

SqlResult = namedtuple("SqlResult", "columns rows")


class InputTables:
    """A directory of input tables that can be read as named tuples or queried with DuckDB."""

    def __init__(self, folder: str):
        self.folder = folder
        self.rows = cache(self._read)

    def _read(self, name: str) -> list:
        table = pq.read_table(
            f"{self.folder}/{name}.parquet", columns=SCHEMAS[name].names
        )
        row_type = namedtuple(name, table.column_names)
        return [row_type(**record) for record in table.to_pylist()]

    def sql(self, statement: str) -> SqlResult:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            result = connection.sql(statement)
            return SqlResult(result.columns, result.fetchall())


def write_parquet(path: Path, table_name: str, rows) -> None:
    schema = to_arrow_schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, rows_by_table: dict) -> InputTables:
    for name in SCHEMAS:
        write_parquet(folder / f"{name}.parquet", name, rows_by_table.get(name, ()))
    return InputTables(str(folder))


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return type(actual) is type(wanted) and actual == wanted
