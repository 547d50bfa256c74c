"""Column mappings: per-batch lookup of the column that feeds each system field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.schema import FIELD_CUSTOMER_ID, READ_FIELDS


def lookup_column(field_code: int) -> str:
    """Name of the lookup column holding the source column mapped to a read field."""
    return f"{READ_FIELDS[field_code]}_col"


def mapping_lookup(column_mappings: DataFrame) -> DataFrame:
    """One row per mapped batch: the chosen source column of each read field.

    When several columns of a batch map to one field, the smallest name in binary order wins.
    ``has_customer_mapping`` tells whether the batch maps a customer id at all, which decides
    between distinct-customer counts and row counts in stage one. A single aggregation by
    ``batch_id``; the result has one row per batch and is small next to the stored rows.
    """
    field = F.col("system_field")
    chosen = [
        F.min(F.when(field == code, F.col("source_column"))).alias(lookup_column(code))
        for code in READ_FIELDS
    ]
    return column_mappings.groupBy("batch_id").agg(
        *chosen, F.bool_or(field == FIELD_CUSTOMER_ID).alias("has_customer_mapping")
    )
