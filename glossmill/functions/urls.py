"""Validate a list's URL against the allowed host and derive its category and file name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    date_format,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    startswith,
    translate,
    try_element_at,
)

# Spark's parse_url rejects URLs with spaces, which do occur on index pages.
_PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"
_PATH_PARAMS_PATTERN = r";[^/]*+\z"


def validate_url(url: Column | str, allowed_host: str) -> Column:
    """Return whether ``url`` starts with exactly ``http(s)://<allowed_host>/``. Never null."""
    matches_http = startswith(url, lit(f"http://{allowed_host}/"))
    matches_https = startswith(url, lit(f"https://{allowed_host}/"))
    return coalesce(matches_http | matches_https, lit(False))


def last_path_segment(url: Column | str) -> Column:
    """Return the last path segment that is neither empty nor ``.``, or ``""`` if there is none."""
    path = regexp_replace(
        regexp_extract(url, _PATH_PATTERN, 1), _PATH_PARAMS_PATTERN, ""
    )
    segments = array_remove(array_remove(split(path, "/"), ""), ".")
    return coalesce(try_element_at(segments, lit(-1)), lit(""))


def url_category(url: Column | str) -> Column:
    """Derive a list's category from its URL: ``.../liste-verbes-pdf`` gives ``liste_verbes``."""
    return translate(replace(last_path_segment(url), lit("-pdf")), "-", "_")


def stage_file_name(
    category: Column | str, run_date: Column | str, prefix: str
) -> Column:
    """Return the staged file name for a scraped list: ``<prefix>_<category>_<YYYY-MM-DD>.csv``."""
    return concat(
        lit(f"{prefix}_"),
        category,
        lit("_"),
        date_format(run_date, "yyyy-MM-dd"),
        lit(".csv"),
    )
