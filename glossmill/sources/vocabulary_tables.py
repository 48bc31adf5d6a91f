"""Readers for the legacy per-language vocabulary tables, from Parquet copies or a SQL database."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructType

from glossmill.operators.difficulty import LEVELS
from glossmill.schemas import DOUBLE, INT, LONG, STRING, build_schema
from glossmill.sources.tables import get_table_path


class VocabularyTable(NamedTuple):
    """A table's language code, and the language names that prefix its two word columns."""

    language: str
    word_language: str
    translation_language: str

    @property
    def names(self) -> dict[str, str]:
        """The source column names for ``word`` and ``translation``."""
        languages = {
            "word": self.word_language,
            "translation": self.translation_language,
        }
        return {column: f"{language}_word" for column, language in languages.items()}

    @property
    def schema(self) -> StructType:
        """The source table's schema."""
        text_fields = dict.fromkeys((*self.names.values(), "category"), STRING)
        feature_fields = {
            "number_char": INT,
            "frequency": DOUBLE,
            "similarity_score": DOUBLE,
        }
        return build_schema(id=LONG, **text_fields, **feature_fields, difficulty=INT)


MAX_TEXT_LENGTH = 100
VOCABULARY_TABLES = {
    "german_vocabulary": VocabularyTable("de", "german", "french"),
    "english_vocabulary": VocabularyTable("en", "english", "french"),
}


def get_table_spec(table_name: str) -> VocabularyTable:
    """Look up a table spec. Only allowlisted names may be used in a path or SQL statement."""
    if table_name not in VOCABULARY_TABLES:
        raise ValueError(
            f"Unknown vocabulary table {table_name!r}; known: {sorted(VOCABULARY_TABLES)}"
        )
    return VOCABULARY_TABLES[table_name]


def read_vocabulary_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table's Parquet copy into the common word schema."""
    spec = get_table_spec(table_name)
    return to_common_schema(
        spark.read.parquet(get_table_path(data_dir, table_name)), spec
    )


def read_vocabulary_database(
    spark: SparkSession,
    url: str,
    table_name: str,
    properties: Mapping[str, str],
    num_partitions: int = 16,
) -> DataFrame:
    """Read a table over JDBC into the common word schema, in parallel partitions by ID range."""
    spec = get_table_spec(table_name)
    options = dict(properties)
    bounds_query = (
        f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {table_name}) bounds"
    )
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=options).first()
    df = spark.read.jdbc(
        url,
        table_name,
        "id",
        min_id or 0,
        (max_id or 0) + 1,
        num_partitions,
        properties=options,
    )
    return to_common_schema(df, spec)


def to_common_schema(df: DataFrame, spec: VocabularyTable) -> DataFrame:
    """Validate a table's schema, rename its columns and map difficulty levels 1 to 3 to labels."""
    word_col, translation_col = spec.names.values()
    expected_types = {
        **dict.fromkeys(("id", "number_char", "difficulty"), IntegralType),
        **dict.fromkeys((word_col, translation_col, "category"), StringType),
        **dict.fromkeys(("frequency", "similarity_score"), FractionalType),
    }
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    invalid_cols = [
        name
        for name, dtype in expected_types.items()
        if not isinstance(actual_types.get(name), dtype)
    ]
    if invalid_cols:
        raise ValueError(
            f"Columns missing or of the wrong type: {', '.join(invalid_cols)}"
        )
    when_clauses = " ".join(
        f"WHEN {level} THEN '{label}'" for level, label in enumerate(LEVELS, 1)
    )
    return df.withColumn("language", lit(spec.language)).selectExpr(
        "language",
        "bigint(id) AS id",
        f"{translation_col} AS translation",
        f"{word_col} AS word",
        "category",
        "int(number_char) AS number_char",
        "double(frequency) AS frequency",
        "double(similarity_score) AS similarity_score",
        f"CASE difficulty {when_clauses} END AS difficulty",
    )
