"""Readers and writers for URL manifests: JSON arrays like ``[{"scrap_url": "..."}]``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from glossmill.operators.ranking import with_row_number
from glossmill.schemas import LONG, STRING, build_schema
from glossmill.sources import files
from glossmill.sources.tables import empty_table
from glossmill.sources.writes import get_latest_write_dir, new_write_dir

# A language's manifest is named urls_to_scrap_<language>.json.
NAME_PREFIX = "urls_to_scrap_"
NAME_SUFFIX = ".json"
LINKS_PER_FILE = 500_000


def read_url_manifest(manifests_df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per link, with ``link_pos`` and ``scrap_url``.

    Single quotes are accepted. An object without a string ``scrap_url`` is skipped but still counts
    toward ``link_pos``. A body that is not a single well-formed array of objects yields no rows.
    """
    return (
        _parse_manifests(manifests_df)
        .selectExpr(
            "* EXCEPT (body, objects)", "posexplode(objects) AS (link_pos, link)"
        )
        .filter("schema_of_variant(link.scrap_url) = 'STRING'")
        .selectExpr("* EXCEPT (link)", "string(link.scrap_url) AS scrap_url")
    )


def find_unreadable_manifests(manifests_df: DataFrame) -> DataFrame:
    """Return the manifests that ``read_url_manifest`` cannot parse, with a ``reason``."""
    reason_expr = (
        "if(coalesce(body, '') = '', 'empty_body', 'not_an_array_of_objects') AS reason"
    )
    unreadable_df = _parse_manifests(manifests_df).filter("objects IS NULL")
    return unreadable_df.selectExpr("* EXCEPT (body, objects)", reason_expr)


def write_url_manifest(
    queue_df: DataFrame, path: str, links_per_file: int = LINKS_PER_FILE
) -> None:
    """Write each language's links in queue order, replacing the manifests at ``path``.

    A manifest is a directory of part files, partitioned and ordered by ``first_link``. Each part
    is a complete JSON array of up to ``links_per_file`` links, one per line, so parts are written
    in parallel and no array is built in memory.
    """
    links_df = queue_df.select("item_id", "language", "scrap_url")
    numbered_df = with_row_number(
        links_df, ["language"], ["item_id"], "place", size_name="link_count"
    )
    line_prefix = f"if((place - 1) % {links_per_file} = 0, '[', ',')"
    line_suffix = f"if(place % {links_per_file} = 0 OR place = link_count, ']', '')"
    lines_df = numbered_df.selectExpr(
        f"'{NAME_PREFIX}' || language || '{NAME_SUFFIX}' AS manifest_name",
        f"(place - 1) DIV {links_per_file} * {links_per_file} AS first_link",
        "place",
        f"{line_prefix} || to_json(struct(scrap_url)) || {line_suffix} AS line",
    )
    partition_cols = ("manifest_name", "first_link")
    sorted_df = (
        lines_df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "place")
        .drop("place")
    )
    with new_write_dir(queue_df.sparkSession, path) as write_dir:
        sorted_df.write.partitionBy(*partition_cols).text(write_dir)


def read_written_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_url_manifest``, parsing each part file independently."""
    schema = build_schema(value=STRING, manifest_name=STRING, first_link=LONG)
    write_dir = get_latest_write_dir(spark, path)
    if any(name.endswith(NAME_SUFFIX) for name in files.child_names(spark, write_dir)):
        parts_df = spark.read.schema(schema).text(write_dir, wholetext=True)
    else:
        parts_df = empty_table(spark, schema)
    language_length = f"length(manifest_name) - {len(NAME_PREFIX + NAME_SUFFIX)}"
    return read_url_manifest(parts_df.withColumnRenamed("value", "body")).selectExpr(
        f"substr(manifest_name, {len(NAME_PREFIX) + 1}, {language_length}) AS language",
        "first_link + link_pos AS link_pos",
        "manifest_name",
        "scrap_url",
    )


def _parse_manifests(manifests_df: DataFrame) -> DataFrame:
    """Add ``objects``: the parsed body, or null unless it is a single well-formed array of objects.

    On its own, ``from_json`` would accept a bare object and ignore text after the array. Wrapping
    the body as the first of exactly two elements of an outer array rejects both cases. The second
    element holds a random sentinel, so that no body can spoof it.
    """
    sentinel = uuid4().hex
    wrapper_suffix = f',[{{"end_mark": "{sentinel}"}}]]'
    wrapper_schema = "array<array<struct<scrap_url: variant, end_mark: string>>>"
    parse_expr = f"from_json('[' || body || '{wrapper_suffix}', '{wrapper_schema}')"
    is_valid = (
        f"size(wrapped) = 2 AND get(get(wrapped, 1), 0).end_mark = '{sentinel}'"
        " AND forall(get(wrapped, 0), link -> link IS NOT NULL)"
    )
    # The explode blocks predicate pushdown, which would re-parse the body in downstream filters.
    parsed_df = manifests_df.selectExpr("*", f"explode(array({parse_expr})) AS wrapped")
    return parsed_df.selectExpr(
        "* EXCEPT (wrapped)", f"if({is_valid}, wrapped[0], NULL) AS objects"
    )
