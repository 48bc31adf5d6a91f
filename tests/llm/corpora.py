"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "size",
        "kept",
        "score",
        "n_words",
        "starts",
        "checksum",
        "draws",
        "offset",
    ),
    *(
        "fingerprint",
        "text_hash",
        "label",
        "bucket",
        "weight",
        "queue",
        "_hash",
        "_slice",
        "a.b c",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS\n",
    "nbsp\xa0and\u2003em\x1cspace\x85are\x00not separators",
    "ÄÖÜ İstanbul ΟΔΟΣ straße e\u0301 😀👍🏽 中文没有空格 it's 1234",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> # * $ % & | < >",
)

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
_VOCABULARY = _SYLLABLES + [
    first + second for first in _SYLLABLES for second in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return rng.choices(_VOCABULARY, _ZIPF_WEIGHTS, k=n_words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match.group().lower(), text or "")


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that test for name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    extra_columns = [
        lit(name).alias(name) for name in CONFLICTING_COLUMNS if name not in columns
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, an ID collision and a null ID."""
    rng = random.Random(first_id)
    long_text, duplicate_text, conflicting_text, null_id_text = (
        " ".join(generate_words(rng, n)) for n in (60_000, 70, 80, 90)
    )
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text, duplicate_text], first_id))
    return [*rows, rows[-1], (rows[-1][0], conflicting_text), (None, null_id_text)]
