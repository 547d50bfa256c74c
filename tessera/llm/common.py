"""Helpers shared by the text operators: inputs, working tables, row numbering, text slices."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_state_dir
from tessera.sources.tables import read_table

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

MARK_BITS = 1 << 24
SLICE_CHARS = 2_000_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def fold(doc_id: Column) -> Column:
    """One of five folds of the documents, fixed by the document's id alone (null: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5, F.lit(0)).cast("int")


# Folders of the working tables that this process has written.
WRITTEN: list[str] = []


def working_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    The result does not depend on executors that computed it, and later steps that use it
    several times do not compute it again.
    """
    path = new_state_dir(df.sparkSession, name)
    WRITTEN.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed_table(df: DataFrame, name: str, column: str, buckets: int) -> DataFrame:
    """Like :func:`working_table`, with the rows kept by ``column``: grouping by it needs no shuffle."""
    path = new_state_dir(df.sparkSession, name)
    WRITTEN.append(path)
    table = f"{name}_{path[-12:]}"
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Remove working tables of this process and empty the list. Results that depend on them can't be computed any more."""
    while paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` written with ``_row``, a number of each row that stays the same however often it is read.

    A column of that name is put aside; :func:`unnumbered` brings it back.
    """
    kept = docs.withColumnRenamed("_row", "_given_row")
    return working_table(kept.withColumn("_row", F.monotonically_increasing_id()), name)


def unnumbered(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of :func:`numbered` with the ``columns`` they had before."""
    return rows.drop("_row").withColumnRenamed("_given_row", "_row").select(columns)


def running_total(
    df: DataFrame, within: list[str], order: list[str], amount: Column, name: str, ties: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one among those with equal ``within``.

    Rows are ordered by a hash of ``order``, then by ``order`` and ``ties``, so the result depends
    neither on how the rows are stored nor on the number of partitions. Ranges of the hash are
    summed first and then worked on apart, so a key that holds a large share of all rows never
    meets in one task. ``df`` is read twice.
    """
    cells = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        df.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(*order), 33))
        .withColumn("_cell", F.shiftright(F.col("_hash") * cells, 31).cast("int"))
        .withColumn("_amount", amount)
    )
    keys = [*within, "_cell"]
    earlier = Window.partitionBy(*within).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*keys)
        .agg(F.sum("_amount").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .drop("_sum")
    )
    in_cell = Window.partitionBy(*keys).orderBy("_hash", *order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(offsets, keys)
        .withColumn(name, F.col("_before") + F.coalesce(F.sum("_amount").over(in_cell), F.lit(0)))
        .drop("_hash", "_cell", "_amount", "_before")
    )


def number_rows(df: DataFrame, within: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps; see :func:`running_total`."""
    return running_total(df, within, order, F.lit(1).cast("long"), name)


def marked(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``df`` with ``_marked``: false if its ``column`` is surely not among the one column of ``keys``.

    The keys are hashed into a bitmap of fixed size, which is broadcast: 2 MB however many keys
    there are. It spares most rows the shuffle of an exact join, which must follow for the marked.
    """
    bit = F.pmod(F.xxhash64(keys.columns[0]), F.lit(MARK_BITS))
    bits = keys.select(bit.alias("bit")).groupBy(F.expr("bit div 32768").alias("_part")).agg(
        F.bitmap_construct_agg(F.col("bit") % 32768).alias("_bits")
    )
    own = F.pmod(F.xxhash64(column), F.lit(MARK_BITS))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit % 32768 div 8 + 1 as int), 1)")), 16, 10).cast("int")
    is_set = F.expr("_byte >> cast(_bit % 8 as int) & 1") == 1
    return (
        df.withColumn("_bit", own)
        .join(F.broadcast(bits), F.expr("_bit div 32768") == F.col("_part"), "left")
        .withColumn("_byte", byte)
        .withColumn("_marked", F.coalesce(is_set, F.lit(False)))
        .select(*df.columns, "_marked")
    )


def without_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``column`` is among the one column of ``ids``."""
    told = marked(docs, ids, column)
    exact = told.filter("_marked").join(ids, F.col(column) == F.col(ids.columns[0]), "left_anti")
    return told.filter("not _marked").unionByName(exact).drop("_marked")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``size`` bytes of text, one row at least.

    At the end, free memory goes back to the system: Python workers outlive their tasks.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(int(start), int(end - start))
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)
