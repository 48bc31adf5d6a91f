"""Resolve the current page of each URL from the HTTP fetch log.

The latest fetch is selected using only the log's narrow columns, and partial aggregation reduces
frequently polled URLs before the shuffle. Page bodies are then joined to the selected fetches only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from glossmill.scratch import materialize_table

IS_SUCCESSFUL = "status_code <=> 200"
BITMAP_WORDS = 2**22
MAX_PUSHED_FILTERS = 64


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return ``url``, ``fetched_at``, ``fetch_id`` and ``status_code`` of each URL's latest fetch."""
    latest = expr("max(struct(fetched_at, fetch_id, status_code)) AS latest")
    return fetches.groupBy("url").agg(latest).select("url", "latest.*")


def get_successful_urls(fetches: DataFrame) -> DataFrame:
    """Return ``url`` and ``fetch_id`` where the latest fetch succeeded, ignoring earlier fetches."""
    return get_latest_fetches(fetches).filter(IS_SUCCESSFUL).select("url", "fetch_id")


def get_successful_pages(fetches: DataFrame) -> DataFrame:
    """Return ``fetch_id``, ``url`` and ``html`` of all successful fetches, deduplicated by ID.

    Duplicates are detected on the ID column, so only bodies of potential duplicates are shuffled.
    """
    successful = fetches.filter(IS_SUCCESSFUL).select("fetch_id", "url", "html")
    duplicate_ids = successful.groupBy("fetch_id").count().filter("count > 1")
    unique_pages = _join_bitmap(successful, duplicate_ids, "left_anti")
    return unique_pages.union(
        dedup_successful_pages(_join_bitmap(fetches, duplicate_ids, "left_semi"))
    )


def dedup_successful_pages(fetches: DataFrame) -> DataFrame:
    """Deduplicate like ``get_successful_pages``, but in a single scan, for prefiltered fetches."""
    return (
        fetches.filter(IS_SUCCESSFUL)
        .select("fetch_id", "url", "html")
        .dropDuplicates(["fetch_id"])
    )


def join_page_bodies(selected: DataFrame, fetches: DataFrame) -> DataFrame:
    """Inner-join ``selected`` to the successful fetches on ``fetch_id`` to add ``html``.

    Bodies are shuffled once, by ``fetch_id``, for both the deduplication and the join.
    ``selected`` is read three times, so it should be materialized.
    """
    bodies = dedup_successful_pages(_prefilter_fetches(fetches, selected)).drop("url")
    return bodies.join(selected, "fetch_id")


def current_pages(fetches: DataFrame) -> DataFrame:
    """Return ``fetch_id``, ``url`` and ``html`` for every URL whose latest fetch succeeded."""
    return join_page_bodies(materialize_table(get_successful_urls(fetches)), fetches)


def resolve_pages(items: DataFrame, fetches: DataFrame) -> DataFrame:
    """Look up each distinct ``scrap_url``; ``html`` is null unless its latest fetch succeeded."""
    latest = get_latest_fetches(fetches).withColumnRenamed("url", "scrap_url")
    resolved = materialize_table(
        items.select("scrap_url").distinct().join(latest, "scrap_url", "left")
    )
    candidates = _prefilter_fetches(fetches, resolved).filter(IS_SUCCESSFUL)
    bodies = candidates.selectExpr("fetch_id", "url AS scrap_url", "html")
    # Include the URL in the join key to avoid skew from the null fetch_id of unfetched URLs.
    join_key = ["fetch_id", "scrap_url"]
    return resolved.join(bodies.dropDuplicates(join_key), join_key, "left").selectExpr(
        "scrap_url", "fetch_id", "status_code", f"{IS_SUCCESSFUL} AS is_found", "html"
    )


def _prefilter_fetches(fetches: DataFrame, selected: DataFrame) -> DataFrame:
    """Filter fetches to those in ``selected``, plus some false positives, without shuffling them.

    Range predicates covering the selected IDs are pushed down to the scan, so Parquet skips the row
    groups and pages between them without reading the bodies. A bitmap filters the remaining rows.
    """
    predicates = [
        f"fetch_id >= {low} AND fetch_id <= {high}"
        for low, high in _compute_id_ranges(selected)
    ]
    return _join_bitmap(
        fetches.filter(" OR ".join(predicates) or "false"), selected, "left_semi"
    )


def _compute_id_ranges(selected: DataFrame) -> list[tuple[int, int]]:
    """Cover all IDs with at most ``MAX_PUSHED_FILTERS`` ranges, splitting at the widest gaps."""
    # Log-scale buckets about 0.1% wide; the full bigint range yields fewer than 100,000 of them.
    buckets = sorted(
        selected.filter("fetch_id IS NOT NULL")
        .groupBy(expr("floor(1000 * sign(fetch_id) * log1p(abs(double(fetch_id))))"))
        .agg(F.min("fetch_id"), F.max("fetch_id"))
        .collect()
    )
    if not buckets:
        return []
    _, min_ids, max_ids = zip(*buckets)
    indices_by_gap = sorted(
        range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
    )
    boundaries = sorted([0, len(min_ids), *indices_by_gap[: MAX_PUSHED_FILTERS - 1]])
    return [
        (min_ids[start], max_ids[end - 1])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def _join_bitmap(fetches: DataFrame, selected: DataFrame, how: str) -> DataFrame:
    """Join fetches to a bitmap of the IDs in ``selected``; false positive matches are possible.

    The selected IDs may be too many to broadcast, so they are aggregated into a bitmap of at most
    ``BITMAP_WORDS`` rows, which is broadcast instead.
    """
    word_index = f"pmod(shiftright(fetch_id, 6), {BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(fetch_id & 63))"
    bitmap = selected.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_bit_set = expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0")
    return fetches.join(broadcast(bitmap), is_bit_set, how)
