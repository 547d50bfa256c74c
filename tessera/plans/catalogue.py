"""Catalogue and mapping queries over a folder of service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalogue as cat
from tessera.operators import normalize as norm_op
from tessera.session import new_state_dir
from tessera.sources.tables import Tables


def upload_history(spark: SparkSession, folder: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """Paged upload history per owned dataset, newest batch first."""
    t = Tables(spark, folder)
    return cat.upload_history(t.upload_batches, t.datasets, t.batch_columns, t.column_mappings, limit, offset)


def batch_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch of an owned dataset with its columns and mapped fields."""
    t = Tables(spark, folder)
    return cat.batch_details(t.upload_batches, t.datasets, t.batch_columns, t.column_mappings)


def columns_with_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Every profiled column with the system field it maps to, if any."""
    t = Tables(spark, folder)
    return cat.columns_with_mappings(t.batch_columns, t.column_mappings, t.system_fields)


def mapping_info(spark: SparkSession, folder: str) -> DataFrame:
    """Field dictionary per batch with the columns mapped to each field."""
    t = Tables(spark, folder)
    return cat.mapping_info(t.system_fields, t.column_mappings, t.upload_batches)


def datasets_by_user(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.datasets_by_user(t.accounts, t.datasets)


def batch_count_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.batch_count_by_dataset(t.datasets, t.upload_batches)


def mapped_fields_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.mapped_fields_by_dataset(t.upload_batches, t.column_mappings)


def quota_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.quota_report(t.datasets, t.upload_batches)


def repair_orphan_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Write the datasets table with the owners that no longer exist removed, and return it."""
    t = Tables(spark, folder)
    path = new_state_dir(spark, "datasets-repaired")
    cat.repair_orphan_owners(t.datasets, t.accounts).write.parquet(path)
    return spark.read.parquet(path)


def catalogue_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.catalogue_integrity_checks(
        t.datasets, t.upload_batches, t.batch_columns, t.column_mappings, t.upload_rows, t.accounts
    )


def validate_mapping_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.validate_mapping_requests(t.mapping_requests, t.upload_batches, t.batch_columns)


def apply_mapping_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The mapping table after each batch's newest accepted request replaced its rows."""
    t = Tables(spark, folder)
    validation = cat.validate_mapping_requests(t.mapping_requests, t.upload_batches, t.batch_columns)
    table = cat.accepted_mapping_table(t.mapping_requests, validation, t.column_mappings)
    return table


def batch_size_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Rows reported at upload against rows stored, per batch."""
    t = Tables(spark, folder)
    return cat.batch_size_drift(t.upload_batches, t.upload_rows)


def metric_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets whose newest stored row is later than the newest update of their batches."""
    t = Tables(spark, folder)
    return cat.metric_freshness(t.datasets, t.upload_batches, t.upload_rows)


def mapping_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped columns that stored rows do not carry under the same key."""
    t = Tables(spark, folder)
    return norm_op.mapping_key_drift(t.column_mappings, t.upload_rows)


def suggest_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """A system field for each column of the batches that wait for a mapping."""
    t = Tables(spark, folder)
    return cat.suggest_mappings(t.upload_batches, t.batch_columns, t.column_mappings)


def create_datasets(requests: DataFrame) -> DataFrame:
    """Decide requests for new datasets, write the accepted ones, and return the decisions.

    The new datasets lie in a new folder of the shared storage, under the id of their request, so
    that a repeated run makes the same ones.
    """
    spark = requests.sparkSession
    decided = cat.decide_dataset_requests(requests)
    decided.filter("accepted").select(
        F.col("request_id").alias("dataset_id"),
        "name",
        F.col("user_id").alias("owner_id"),
        F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"),
    ).write.parquet(new_state_dir(spark, "datasets-created"))
    return decided.select("request_id", "user_id", "accepted", "reason")


def batch_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """How long each batch stayed in each status, and the rows stored meanwhile."""
    t = Tables(spark, folder)
    return cat.batch_status_history(t.batch_status_log, t.upload_rows)


def suggest_column_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The closest real column for each unknown one in the refused mapping requests."""
    t = Tables(spark, folder)
    return cat.suggest_column_corrections(t.mapping_requests, t.upload_batches, t.batch_columns)
