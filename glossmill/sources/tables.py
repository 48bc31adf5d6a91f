"""Readers for input tables: ``<name>.parquet`` files or directories with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from glossmill.schemas import INPUT_TABLES, LANGUAGE_CONFIG
from glossmill.sources import files


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table. Set ``spread`` to repartition it, if small, for costly per-row work."""
    path = get_table_path(data_dir, table_name)
    df = spark.read.schema(INPUT_TABLES[table_name]).parquet(path)
    return repartition_if_small(df, path) if spread else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition by the first (ID) column if scanning ``path`` would leave half the cores idle.

    Each row group is read by a single task. Large tables have enough of them and are not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if files.has_few_row_groups(spark, path, num_cores // 2):
        return df.repartition(num_cores, df.columns[0])
    return df


def read_language_config(spark: SparkSession, path: str) -> DataFrame:
    """Read the language config from a manually maintained JSON array of objects."""
    return spark.read.schema(LANGUAGE_CONFIG).json(
        path, multiLine=True, mode="FAILFAST"
    )


def restore_empty_language(df: DataFrame) -> DataFrame:
    """Restore empty language codes, which are read back as null when partitioned by language."""
    return df.fillna({"language": ""})


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
