"""Small service tables built inside tests."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 7, 1, tzinfo=UTC)

BATCHES_SCHEMA = (
    "batch_id bigint, dataset_id bigint, source_filename string, total_rows bigint, status string, "
    "error_message string, created_at timestamp, updated_at timestamp"
)
ROWS_SCHEMA = "row_id bigint, batch_id bigint, row_json string, created_at timestamp"
MAPPINGS_SCHEMA = (
    "mapping_id bigint, batch_id bigint, source_column string, system_field int, created_at timestamp, "
    "updated_at timestamp"
)
DATASETS_SCHEMA = "dataset_id bigint, name string, owner_id bigint, created_at timestamp, updated_at timestamp"
FILES_SCHEMA = (
    "file_id bigint, dataset_id bigint, user_id bigint, file_name string, uploaded_at timestamp, content string"
)
REQUESTS_SCHEMA = (
    "request_id bigint, batch_id bigint, user_id bigint, submitted_at timestamp, "
    "mappings array<struct<source_column: string, system_field: int>>"
)
COLUMNS_SCHEMA = (
    "column_id bigint, batch_id bigint, source_name string, data_type string, sample_value string, "
    "created_at timestamp, updated_at timestamp"
)
DELETIONS_SCHEMA = "request_id bigint, user_id bigint, batch_id bigint, dataset_id bigint, requested_at timestamp"


def batches(spark, rows):
    """rows: (batch_id, dataset_id, status)."""
    return spark.createDataFrame(
        [(b, d, f"f{b}.csv", 0, s, None, T0, T0) for b, d, s in rows], BATCHES_SCHEMA
    )


def stored_rows(spark, rows):
    """rows: (row_id, batch_id, dict of header -> text)."""
    return spark.createDataFrame(
        [(r, b, json.dumps(v, ensure_ascii=False), T0) for r, b, v in rows], ROWS_SCHEMA
    )


def mappings(spark, rows):
    """rows: (batch_id, source_column, system_field)."""
    return spark.createDataFrame(
        [(i + 1, b, c, f, T0, T0) for i, (b, c, f) in enumerate(rows)], MAPPINGS_SCHEMA
    )


def datasets(spark, rows):
    """rows: (dataset_id, owner_id)."""
    return spark.createDataFrame([(d, f"set {d}", o, T0, T0) for d, o in rows], DATASETS_SCHEMA)


def files(spark, rows):
    """rows: (file_id, dataset_id, file_name, content)."""
    return spark.createDataFrame(
        [(f, d, 1, n, T0 + dt.timedelta(minutes=f), c) for f, d, n, c in rows], FILES_SCHEMA
    )
