"""Uploaded CSV files at rest in a folder, read into the layout of the upload table.

Each file becomes one row (``wholetext``) with its name, path, size-bearing content and
modification time, so the same checks, profiles and parsers run on files landing in a
folder as on the stored upload table. Files are read in parallel, one task per file or
split group; a file is never cut into pieces, because its first lines drive its checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_upload_folder(
    spark: SparkSession, path: str, dataset_id: int | None = None, user_id: int | None = None
) -> DataFrame:
    """Files under ``path`` as ``file_id, dataset_id, user_id, file_name, uploaded_at, content``.

    ``file_id`` is a stable 64-bit hash of the file's full path, so a rerun over the same
    folder gives the same ids.
    """
    raw = spark.read.text(path, wholetext=True)
    meta = F.col("_metadata")
    return raw.select(
        F.xxhash64(meta.getField("file_path")).alias("file_id"),
        F.lit(dataset_id).cast("bigint").alias("dataset_id"),
        F.lit(user_id).cast("bigint").alias("user_id"),
        meta.getField("file_name").alias("file_name"),
        meta.getField("file_modification_time").alias("uploaded_at"),
        F.col("value").alias("content"),
    )
