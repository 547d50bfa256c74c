"""Upload-file queries over a folder of service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import ingest
from tessera.session import new_state_dir
from tessera.sources.tables import Tables


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).upload_files


def parse_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """One record per data line of every uploaded file, keyed by header."""
    return ingest.parse_csv_records(_files(spark, folder))


def csv_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.csv_row_count(_files(spark, folder))


def dangerous_content_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.dangerous_content_scan(_files(spark, folder))


def validate_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.validate_upload_files(_files(spark, folder))


def csv_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.csv_column_profile(_files(spark, folder))


def sanitize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.sanitize_column_names(_files(spark, folder))


def column_name_safety(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.column_name_safety(_files(spark, folder))


def sanitize_file_names(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.sanitize_file_names(_files(spark, folder))


def sanitize_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every file with its cells sanitised as CSV text, and return the lines written."""
    root = new_state_dir(spark, "sanitized")
    ingest.sanitize_upload_lines(_files(spark, folder)).write.parquet(f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    ingest.write_sanitized_csv(lines, f"{root}/csv")
    return lines
