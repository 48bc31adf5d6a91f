"""Table schemas and the key columns for word lists and their files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()

# A list is one page of word pairs; a file is one day's scrape of a list.
LIST_KEY = ("language", "scrap_url")
FILE_KEY = (*LIST_KEY, "created_date")

TEXT_COLUMNS = ("translation", "word", "category")
FEATURE_COLUMNS = ("number_char", "frequency", "similarity_score")

# Column headers in archived files and exported records. The translation and word columns use
# their language names as headers.
COLUMN_HEADERS = {
    "category": "category",
    "number_char": "Number_char",
    "frequency": "Frequency",
    "similarity_score": "Similarity_score",
    "difficulty": "Difficulty",
}

# A model standardizes (similarity_score, number_char) and has three centroids in the scaled space.
SCALING_COLUMNS = ("mean_sim", "std_sim", "mean_len", "std_len")
CENTROID_COLUMNS = ("c0_sim", "c0_len", "c1_sim", "c1_len", "c2_sim", "c2_len")
CLUSTER_IDS = range(3)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Return a schema with the fields of ``base`` followed by the nullable ``columns``."""
    return StructType(
        [*(base or ()), *(StructField(*column) for column in columns.items())]
    )


_LIST_KEY_FIELDS = {"language": STRING, "scrap_url": STRING}
_TEXT_FIELDS = dict.fromkeys(TEXT_COLUMNS, STRING)
_FEATURE_FIELDS = {"number_char": INT, "frequency": DOUBLE, "similarity_score": DOUBLE}

LANGUAGE_CONFIG = build_schema(
    language=STRING, base_name_col=STRING, trans_name_col=STRING, crawling_url=STRING
)
LEXICON = build_schema(language=STRING, token=STRING, frequency=DOUBLE)
TOKEN_COUNTS = build_schema(language=STRING, token=STRING, token_count=LONG)
FEATURE_SCALING = build_schema(
    language=STRING, **dict.fromkeys(SCALING_COLUMNS, DOUBLE)
)
MODELS = build_schema(FEATURE_SCALING, **dict.fromkeys(CENTROID_COLUMNS, DOUBLE))

PAGE_FETCHES = build_schema(
    fetch_id=LONG, url=STRING, fetched_at=TIMESTAMP, status_code=INT, html=STRING
)
PAGES = build_schema(page_id=LONG, url=STRING, html=STRING)
DOCUMENTS = build_schema(doc_id=LONG, text=STRING, lang=STRING)
STAGE_FILES = build_schema(
    file_id=LONG, object_key=STRING, language=STRING, body=STRING
)
URL_MANIFESTS = build_schema(manifest_id=LONG, language=STRING, body=STRING)

WORK_QUEUE = build_schema(
    item_id=LONG, **_LIST_KEY_FIELDS, status=STRING, file_name=STRING, created_date=DATE
)
# A workspace also tracks where each item's data is stored. ``batch`` identifies the zone directory
# written by its last stage, and ``scrape_no`` distinguishes same-day scrapes of a list.
TRACKED_QUEUE = build_schema(WORK_QUEUE, batch=INT, scrape_no=INT, error=STRING)

RAW_ENTRIES = build_schema(
    entry_id=LONG, **_LIST_KEY_FIELDS, created_date=DATE, **_TEXT_FIELDS
)
ENRICHED_ENTRIES = build_schema(RAW_ENTRIES, **_FEATURE_FIELDS)
WORD_STORE = build_schema(
    word_id=LONG,
    **_LIST_KEY_FIELDS,
    **_TEXT_FIELDS,
    **_FEATURE_FIELDS,
    difficulty=STRING,
)

RAW_ZONE = build_schema(RAW_ENTRIES, scrape_no=INT)
ENRICHED_ZONE = build_schema(ENRICHED_ENTRIES, scrape_no=INT)
SCORED_ZONE = build_schema(
    ENRICHED_ENTRIES, model_source=STRING, difficulty=STRING, scrape_no=INT
)
BACKFILLED_ENTRIES = build_schema(
    **_LIST_KEY_FIELDS, file_name=STRING, row_pos=INT, **_TEXT_FIELDS, **_FEATURE_FIELDS
)
LIST_FILES = build_schema(
    zone=STRING, **_LIST_KEY_FIELDS, created_date=DATE, file_name=STRING, path=STRING
)

IMPORTED_WORDS = build_schema(
    language=STRING, id=LONG, **_TEXT_FIELDS, **_FEATURE_FIELDS, difficulty=STRING
)
INGESTED_WORDS = build_schema(
    **_LIST_KEY_FIELDS,
    row_pos=INT,
    fetch_id=LONG,
    **_TEXT_FIELDS,
    **_FEATURE_FIELDS,
    difficulty=STRING,
)
INGESTED_FETCHES = build_schema(**_LIST_KEY_FIELDS, fetched_at=TIMESTAMP, fetch_id=LONG)
DISCOVERED_ITEMS = build_schema(
    **_LIST_KEY_FIELDS, status=STRING, first_fetch_id=LONG, first_fetched_at=TIMESTAMP
)

INPUT_TABLES = {
    "language_config": LANGUAGE_CONFIG,
    "lexicon": LEXICON,
    "difficulty_models": MODELS,
    "page_fetches": PAGE_FETCHES,
    "page_revisits": PAGE_FETCHES,
    "work_queue": WORK_QUEUE,
    "raw_entries": RAW_ENTRIES,
    "enriched_entries": ENRICHED_ENTRIES,
    "word_store": WORD_STORE,
    "stage_files": STAGE_FILES,
    "url_manifests": URL_MANIFESTS,
    "documents": DOCUMENTS,
    "pages": PAGES,
}
