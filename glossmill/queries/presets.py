"""Shared settings for the built-in queries."""

import logging
from datetime import date

from pyspark.sql import SparkSession

from glossmill.plans.workspace import Workspace
from glossmill.schemas import TEXT_COLUMNS, FEATURE_COLUMNS, LIST_KEY
from glossmill.scratch import new_scratch_path
from glossmill.settings import SiteConfig

RUN_DATE = date(2024, 10, 29)
SITE = SiteConfig(allowed_host="vocab.example.com")

ITEM_COLUMNS = (*LIST_KEY, "status", "file_name", "created_date")
WORD_COLUMNS = (*LIST_KEY, *TEXT_COLUMNS, *FEATURE_COLUMNS, "difficulty")

_log = logging.getLogger(__name__)


def create_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a new scratch workspace that reads its input tables from ``data_dir``."""
    workspace = Workspace(spark, data_dir, new_scratch_path(spark, "workspace"))
    _log.info("Writing to %s", workspace.root)
    return workspace
