"""The directory where a deployment persists its state between runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from glossmill import schemas
from glossmill.schemas import LIST_KEY
from glossmill.sources import files
from glossmill.sources.tables import empty_table, read_table, get_table_path
from glossmill.sources.versioned import VersionedTable
from glossmill.sources.zones import POST_PROCESSED, PRE_PROCESSED, RAW_DATA, BatchZone


class Workspace:
    """A stateless handle to the tables, zones and reports under ``root``.

    ``data_dir`` contains the input tables and is read-only. Any configuration, lexicon, queue,
    models or words found there seed the workspace's initial state. ``locations`` overrides the
    paths of individual tables or zones, such as ``work_queue`` or ``raw-data``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        locations: Mapping[str, str] | None = None,
    ):
        if not files.exists(spark, data_dir):
            raise FileNotFoundError(f"There are no input tables at {data_dir}")
        self.spark = spark
        self.data_dir = data_dir
        self.root = root
        self.locations = dict(locations or {})

        self.config = self.table(
            "language_config", schemas.LANGUAGE_CONFIG, required=True
        )
        self.lexicon = self.table(
            "lexicon", schemas.LEXICON, by_language=True, required=True
        )
        self.models = self.table("difficulty_models", schemas.MODELS)
        self.queue = self.table("work_queue", schemas.TRACKED_QUEUE, key=["item_id"])
        self.words = self.table(
            "word_store", schemas.WORD_STORE, key=LIST_KEY, by_language=True
        )
        self.list_files = self.table("list_files", schemas.LIST_FILES, key=LIST_KEY)
        self.enrich_checks = self.table("enrich_checks", schemas.TRACKED_QUEUE)

        self.raw_zone = self.zone(f"{RAW_DATA}/lists", schemas.RAW_ZONE)
        # These two zones also receive the backlog; uncompressed, they would dominate write volume.
        self.enriched_zone = self.zone(
            f"{PRE_PROCESSED}/lists", schemas.ENRICHED_ZONE, "gzip"
        )
        self.scored_zone = self.zone(
            f"{POST_PROCESSED}/lists", schemas.SCORED_ZONE, "gzip"
        )

    def path(self, name: str) -> str:
        """Resolve a workspace-relative path, applying any override in ``locations``."""
        top_dir, separator, subpath = name.partition("/")
        return (
            self.locations.get(top_dir, f"{self.root}/{top_dir}") + separator + subpath
        )

    def input(self, name: str, spread: bool = False) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name, spread)

    def has_input(self, name: str) -> bool:
        """Return whether an input table exists."""
        return files.exists(self.spark, get_table_path(self.data_dir, name))

    def optional_input(self, name: str, spread: bool = False) -> DataFrame:
        """Read an input table, or return an empty DataFrame if it does not exist."""
        if self.has_input(name):
            return self.input(name, spread)
        return empty_table(self.spark, schemas.INPUT_TABLES[name])

    def training_set(self) -> DataFrame:
        """Return the ``enriched_entries`` input table, falling back to the enriched zone."""
        if self.has_input("enriched_entries"):
            return self.input("enriched_entries")
        # In a zone, entry_id is only unique within its file.
        unique_id_expr = (
            "xxhash64(scrap_url, created_date, batch, entry_id) AS entry_id"
        )
        return self.enriched_zone.read().selectExpr(
            unique_id_expr, *schemas.ENRICHED_ENTRIES.names[1:]
        )

    def table(self, name: str, schema: StructType, **options) -> VersionedTable:
        """Open a versioned table, seeded from the input table of the same name if one exists."""
        initial_path = get_table_path(self.data_dir, name)
        return VersionedTable(
            self.spark, self.path(name), schema, initial=initial_path, **options
        )

    def zone(
        self, name: str, schema: StructType, compression: str = "none"
    ) -> BatchZone:
        """Open a CSV zone."""
        return BatchZone(self.spark, self.path(name), schema, compression)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version of ``reports/<name>``, and return them."""
        return self.table(f"reports/{name}", rows.schema).write(rows)

    def last_report(self, name: str) -> DataFrame:
        """Read the latest version of the report ``name``."""
        table = self.table(f"reports/{name}", StructType())
        if not table.version():
            raise FileNotFoundError(
                f"No report {name!r} has been written in {self.root}"
            )
        return table.read()
