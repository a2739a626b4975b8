"""Access to the consultation's stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONSULTATION_TABLES = (
    "contributions",
    "contribution_feed",
    "export_records",
    "district_communes",
    "postal_communes",
    "representatives",
    "departments",
    "meeting_listing",
    "annotations",
    "reading_ledger",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table; its schema comes from the Parquet footers."""
    return spark.read.parquet(table_path(base, name))
