"""Read the project's Parquet tables with their declared schemas.

A folder holds one ``<name>.parquet`` per table.  Schemas are declared, never
inferred, so a stray or missing field cannot silently change the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast import schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled impressions, one row per ad shown."""
    return spark.read.schema(schema.IMPRESSIONS).parquet(table_path(tables_dir, "impressions"))


def read_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bid-request lines: ``source_file``, ``line_no`` and the line's text."""
    return spark.read.schema(schema.REQUEST_LINES).parquet(table_path(tables_dir, "request_lines"))


def read_taxonomy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interest taxonomy as stored: ``code`` and ``interest``, unvalidated."""
    return spark.read.schema(schema.TAXONOMY).parquet(table_path(tables_dir, "interest_taxonomy"))


def read_json_lines(spark: SparkSession, path: str, declared=schema.IMPRESSIONS) -> DataFrame:
    """JSON Lines files read with a declared schema (fields outside it are ignored)."""
    return spark.read.schema(declared).json(path)
