"""Read the service's tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` under the folder. Reads are lazy,
so projections and filters of the queries reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SERVICE_TABLES = (
    "accounts",
    "datasets",
    "upload_batches",
    "batch_columns",
    "column_mappings",
    "upload_rows",
    "upload_files",
    "mapping_requests",
    "deletion_requests",
    "erasure_requests",
    "batch_status_log",
    "metric_values",
    "system_fields",
    "metric_keys",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


SCAN_PARTITIONS = "spark.tessera.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan over ``spark.tessera.scanPartitions`` partitions, where the session sets it.

    A table kept as few large files is read by few tasks, and costly work per row follows. The
    setting is off by default, since a table of many files is read by many tasks anyway.
    """
    wanted = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df


# Input for one task, as stored: such rows take up to some hundred MB once they are parsed and grouped.
TASK_BYTES = 8 * 2**20
BATCH_PARTS = 16


def task_count(df: DataFrame) -> int:
    """The session's shuffle partitions, or more where the tables that ``df`` comes from are large.

    Their size is that of their files. Tables of unknown size, as rows made by a program, don't count.
    """
    tables = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [tables.apply(i).stats().sizeInBytes() for i in range(tables.size())]
    stored = sum(size for size in sizes if size < 2**62)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-stored // TASK_BYTES))


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows over tasks by ``keys``, with more tasks for more input, so that none needs more memory.

    Grouping by these keys and others then needs no further exchange.
    """
    return df.repartition(task_count(df), *keys)


def join_batches(rows: DataFrame, batches: DataFrame, how: str = "inner", deal_by: str = "row_id") -> DataFrame:
    """Stored rows joined by ``batch_id`` to a table of far fewer rows about their batches.

    Stored rows are wide. A task keeps only its part of ``batches`` in memory and lets the rows pass,
    where a merge join would sort all rows of a task first. One batch may hold a large share of all
    rows, so the rows of each are dealt into parts by ``deal_by``, and every part meets a copy of the
    batch. What follows the join then never has a whole batch in one task. The number of tasks grows
    with the tables read (:func:`deal`).
    """
    part = F.pmod(F.xxhash64(deal_by), F.lit(BATCH_PARTS)).cast("int")
    dealt = deal(rows.withColumn("_part", part), "batch_id", "_part")
    copies = batches.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(BATCH_PARTS - 1))))
    return dealt.join(copies.hint("shuffle_hash"), ["batch_id", "_part"], how).drop("_part")


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table of the folder read as a file stream: each new file of it is new input.

    The table may be one file, several files with its name first, or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


class Tables:
    """Named access to the tables of one folder: ``Tables(spark, folder).upload_rows``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
