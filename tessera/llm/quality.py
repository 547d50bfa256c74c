"""Quality rules: text statistics, and lines that many documents of a host share.

Lines are normalised and hashed, and the distinct documents of each host that hold a line are
counted. Lines above the limit are boilerplate and removed; a document with too little left is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.common import numbered, read_documents, slices, unnumbered, working_table

WINDOW = 5
MOST_DOCUMENTS = 30  # of a host that may share a line
LEAST_WORDS = 10
LEAST_SHARE = 0.2  # of the words that must be left
MOST_REPEATED = 20  # per cent of the words

BLANKS = b" \t\n\v\f\r"

STATISTICS = (
    "row bigint, doc_id bigint, host string, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, lines array<struct<hash: bigint, words: int>>, content bigint"
)


def repeated_words(words: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Words of each document that stand in a window of five words found twice or more in it.

    ``words`` holds a number for each word, document after document, and ``doc`` its document.
    """
    if len(words) < WINDOW:
        return np.zeros(docs, np.int64)
    inside = doc[: len(words) - WINDOW + 1] == doc[WINDOW - 1 :]
    key = doc[: len(inside)].astype(np.uint64)
    for i in range(WINDOW):
        key = (key ^ words[i : i + len(inside)]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    at = np.flatnonzero(inside)
    order = np.argsort(key[at], kind="stable")
    sorted_keys = key[at][order]
    same = sorted_keys[1:] == sorted_keys[:-1]
    twice = at[order[np.append(same, False) | np.append(False, same)]]
    edges = np.bincount(twice, minlength=len(words) + 1) - np.bincount(twice + WINDOW, minlength=len(words) + 1)
    return np.bincount(doc[np.cumsum(edges[:-1]) > 0], minlength=docs)


def line_hash(words: list[bytes]) -> int:
    """Hash of a line in which case and the kind and number of blanks do not matter."""
    return xxhash.xxh64_intdigest(b" ".join(words).lower()) - (1 << 63)


def _line_facts(text: str) -> tuple[int, list[dict]]:
    """Lines equal to an earlier one, and the distinct normalised lines with the words of all their occurrences."""
    seen, again, hashes = set(), 0, {}
    for line in text.split("\n"):
        words = line.encode("utf-8", "replace").split()
        if words:
            again += line in seen
            seen.add(line)
            key = line_hash(words)
            hashes[key] = hashes.get(key, 0) + len(words)
    return again, [{"hash": h, "words": n} for h, n in hashes.items()]


def text_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per row of ``docs``, numbered by ``_row``, with its counts and its lines; null texts count as empty."""
    names = StructType.fromDDL(STATISTICS).fieldNames()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            raw = [t.encode("utf-8", "replace") for t in texts]
            words = [r.split() for r in raw]
            lengths = np.array([len(w) for w in words], np.int64)
            numbers = np.array([hash(w) for own in words for w in own], np.int64).view(np.uint64)
            lines = [_line_facts(t) for t in texts]
            columns = [
                part.column("row"),
                part.column("doc_id"),
                part.column("host"),
                pa.array(lengths, pa.int64()),
                pa.array([len(t) - len(r) + len(r.translate(None, BLANKS)) for t, r in zip(texts, raw)], pa.int64()),
                pa.array([len(r) - len(r.translate(None, b"#*$%&|<>")) for r in raw], pa.int64()),
                pa.array([x[0] for x in lines], pa.int64()),
                pa.array(repeated_words(numbers, np.repeat(np.arange(len(texts)), lengths), len(texts))),
                pa.array([x[1] for x in lines], pa.list_(pa.struct({"hash": pa.int64(), "words": pa.int32()}))),
                pa.array([xxhash.xxh64_intdigest(r) - (1 << 63) for r in raw], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(
        F.col("_row").alias("row"),
        F.col("doc_id").cast("long"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        "text",
    )
    return rows.mapInArrow(measure, STATISTICS)


def shared_lines(statistics: DataFrame, most: int = MOST_DOCUMENTS, copies: bool = True) -> DataFrame:
    """Lines of any length that more than ``most`` documents of a host hold.

    Without ``copies``, documents of equal text count as one.
    """
    lines = statistics.select("host", "content", F.explode("lines.hash").alias("hash"))
    return (lines if copies else lines.distinct()).groupBy("host", "hash").count().filter(F.col("count") > most)


def judge(docs: DataFrame, host: str = "source", copies: bool = True) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text and a column naming the host).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under ten words, or over 20% of the words in repeated five-word windows), n_left (words
    outside shared lines), shared (hashes of the shared lines) and kept. A document that passes
    is rejected if shared lines leave it fewer than ten words or less than a fifth of its words.
    Rows that share doc_id, or have none, are judged apart. An empty table gives an empty result.
    Without ``copies``, documents of equal text count as one where shared lines are counted: for
    tables that still hold copies, whose every line would else be shared.
    """
    return _judge_rows(docs.withColumn("_row", F.monotonically_increasing_id()), host, copies).drop("row")


def _judge_rows(docs: DataFrame, host: str = "source", copies: bool = True) -> DataFrame:
    """:func:`judge` of rows numbered by ``_row``, with that number as ``row``."""
    rows = working_table(text_statistics(docs, host), "quality")
    lines = rows.select("row", "host", F.explode("lines").alias("line")).select(
        "row", "host", F.col("line.hash").alias("hash"), F.col("line.words").alias("words")
    )
    found = (
        lines.join(shared_lines(rows, copies=copies).drop("count"), ["host", "hash"])
        .groupBy("row")
        .agg(F.sum("words").alias("removed"), F.collect_list("hash").alias("shared"))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.greatest(F.col("n_words") - F.coalesce("removed", F.lit(0)), F.lit(0))
    depleted = (left < LEAST_WORDS) | (left < LEAST_SHARE * F.col("n_words"))
    return rows.join(found, "row", "left").select(
        "row",
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("removed").isNull() | ~depleted)).alias("kept"),
        left.alias("n_left"),
        "shared",
    )


def clean_documents(docs: DataFrame, host: str = "source", copies: bool = True) -> DataFrame:
    """``docs`` without rejected documents and without the lines that its host's documents share.

    All columns stay, whatever their names. Rows that share doc_id, or have none, are told apart.
    """
    rows = numbered(docs, "quality-rows")
    verdict = _judge_rows(rows, host, copies).select(F.col("row").alias("_row"), F.col("kept").alias("_kept"), F.col("shared").alias("_shared"))
    known = rows.join(verdict, "_row").filter("_kept")
    given = [f for f in rows.schema if f.name != "_row"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = []
            for text, shared in zip(part.column("text").to_pylist(), part.column("_shared").to_pylist()):
                if text and shared:
                    gone = set(shared)
                    text = "\n".join(x for x in text.split("\n") if line_hash(x.encode("utf-8", "replace").split()) not in gone)
                texts.append(text)
            columns = {f.name: part.column(f.name) for f in given} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return unnumbered(known.mapInArrow(remove, StructType(given)), docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, its source taken as the host."""
    return judge(read_documents(spark, folder))
