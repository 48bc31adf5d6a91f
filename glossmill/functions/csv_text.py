"""Parse and format CSV content stored in a string column.

Spark's CSV reader expects files and ``from_csv`` parses a single record, so whole files in a column
are split with regular expressions. Possessive quantifiers prevent stack overflows on long fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# The strings that pandas treats as missing values, in addition to the empty field.
NA_VALUES = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def csv_header(body: Column | str) -> Column:
    """Return the fields of the first record without parsing the rest."""
    return _fields(regexp_extract(body, _RECORD_PATTERN, 0))


def csv_records(
    body: Column | str, missing_words: Sequence[str] | None = None
) -> Column:
    """Return all records, starting with the header, as arrays of untrimmed fields.

    If ``missing_words`` is given, fields that are empty or exactly match one of them become null.
    """

    def parse_record(record: Column) -> Column:
        if missing_words is None:
            return _fields(record)
        return transform(
            _fields(record), lambda x: when(~x.isin("", *missing_words), x)
        )

    return transform(regexp_extract_all(body, lit(_RECORD_PATTERN), 0), parse_record)


def csv_line(values: Sequence[Column | str]) -> Column:
    """Format values as one CSV record with minimal quoting. Nulls become empty fields."""

    def quote_if_needed(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return concat_ws(",", *(quote_if_needed(concat_ws("", value)) for value in values))


def _fields(record: Column) -> Column:
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
