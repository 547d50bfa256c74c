"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed size. The distinct blocks, byte for byte, are put in order
and numbered, so that a block has an integer name; then neighbouring names are paired and the distinct
pairs numbered, again and again, until one name stands for the whole text. Two texts of equal block
count have the same name exactly if they are equal, also where hashes of different blocks collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import marked, numbered, read_documents, unnumbered, without_ids, working_table

BLOCK_BYTES = 512

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; a null text becomes empty.

    ``lower`` also changes other letters, so it serves only texts that are all ASCII.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def _with_names(rows: DataFrame, key: list[str]) -> DataFrame:
    """Give each distinct ``key`` an integer and put it on the rows as ``name``.

    Each partition sorts and numbers its own keys; the numbers are written, so they stay as they are.
    """
    ordered = rows.select(*key).distinct().sortWithinPartitions(*key)
    names = working_table(ordered.withColumn("name", F.monotonically_increasing_id()), "names-keys")
    same = [rows[k].eqNullSafe(names[k]) for k in key]
    return rows.join(names, same).select(*(rows[c] for c in rows.columns if c not in key), "name")


def name_blocks(blocks: DataFrame, code: Column | None = None) -> DataFrame:
    """Give each distinct ``block`` an integer and put it on the rows as ``name``.

    Rows find their name by a short ``code`` of the block (by default a 64-bit hash), so its bytes are
    shuffled once. Different blocks of one code get names of their own, and are told apart by their bytes.
    """
    coded = blocks.withColumn("code", F.xxhash64("block") if code is None else code)
    met = coded.groupBy("code").agg(F.collect_set("block").alias("own"))
    each = met.select("code", F.size("own").alias("own"), F.explode("own").alias("block")).sortWithinPartitions("block")
    unclear = F.when(F.col("own") > 1, F.col("block")).alias("bytes")
    names = working_table(each.select("code", F.monotonically_increasing_id().alias("name"), unclear), "block-names")
    told = marked(coded, names.filter("bytes is not null").select("code"), "code")
    found = told.withColumn("block", F.when(F.col("_marked"), F.col("block"))).join(names, "code")
    return found.filter("bytes is null or bytes = block").select(*(c for c in blocks.columns if c != "block"), "name")


def name_texts(rows: DataFrame) -> DataFrame:
    """One integer name for each row of ``rows`` (row, blocks: the text's bytes in blocks).

    Returns row, length (number of blocks) and name. Only texts that still have several names
    take part in the next round, so long texts cost rounds but few rows.
    """
    blocks = rows.select("row", F.size("blocks").alias("length"), F.posexplode("blocks").alias("place", "block"))
    named = working_table(name_blocks(blocks), "names")
    longest = rows.agg(F.max(F.size("blocks"))).first()[0] or 1
    done = named.filter("length = 1").select("row", "length", "name")
    open_rows, width = named.filter("length > 1"), 1
    while width < longest:
        width *= 2
        pairs = open_rows.groupBy("row", "length", F.expr("place div 2").cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"),
        )
        named = working_table(_with_names(working_table(pairs, "names-pairs"), ["left", "right"]), "names")
        done = done.unionByName(named.filter(F.col("length") <= width).select("row", "length", "name"))
        open_rows = named.filter(F.col("length") > width)
    return done


def find_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text), and which row stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Returns doc_id,
    keep_id (the largest doc_id of the group; null if it has none), group_size, kept and
    text_sha256. Of rows that share the largest doc_id, or of rows without any, one is kept.
    Other columns of ``docs`` are ignored.
    """
    return _row_copies(docs.withColumn("_row", F.monotonically_increasing_id()), block_bytes).drop("row")


def _row_copies(numbered_docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """:func:`find_copies` of rows numbered by ``_row``, with that number as ``row``."""
    body = numbered_docs.select(
        F.col("_row").alias("row"), "doc_id", lower_ascii(F.col("text")).cast("binary").alias("body")
    )
    cut = F.expr(
        f"transform(sequence(0, greatest(octet_length(body) - 1, 0) div {block_bytes}),"
        f" i -> substring(body, cast(i * {block_bytes} + 1 as int), {block_bytes}))"
    )
    rows = working_table(body.select("row", "doc_id", F.sha2("body", 256).alias("text_sha256"), cut.alias("blocks")), "texts")
    names = working_table(rows.drop("blocks").join(name_texts(rows.select("row", "blocks")), "row"), "texts-named")
    groups = names.groupBy("length", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    alike = Window.partitionBy("length", "name", "doc_id").orderBy("row")
    return (
        names.withColumn("_copy", F.row_number().over(alike))
        .join(groups, ["length", "name"])
        .select(
            "row",
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows are told apart by a number of their own, so they may share doc_id or have none.
    """
    rows = numbered(docs, "copies-rows")
    dropped = working_table(_row_copies(rows).filter(~F.col("kept")).select(F.col("row").alias("_dropped")), "copies")
    return unnumbered(without_ids(rows, dropped, "_row"), docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_copies(read_documents(spark, folder))
