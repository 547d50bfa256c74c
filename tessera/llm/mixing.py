"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of a source are laid end to end and cut into blocks. A source's share of the mix is a
number of block slots, which a multinomial draw deals over the output shards; a pseudorandom
permutation of the source's block numbers says which block fills which slot.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.common import WORD, numbered, read_documents, running_total, slices, unnumbered, working_table

BLOCK_WORDS = 1024
OUTPUT_SHARDS = 16
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 20_240


class Quota(NamedTuple):
    """What the mix takes from one source."""

    number: int
    source: str | None
    size: int
    target: float


def quotas(sizes: dict[str | None, int]) -> list[Quota]:
    """Targets of the sources: 150% of all words by weight, none above twice its source.

    Sources are ordered by name, null last, and weigh 3, 1, 2, 3, ... What a source cannot take
    is shared among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, free = SHARE * sum(sizes.values()), list(names)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = [s for s in free if weights[s] * unit >= MOST_REPEATS * sizes[s]]
        if not full:
            targets |= {s: weights[s] * unit for s in free}
            break
        targets |= {s: float(MOST_REPEATS * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free = [s for s in free if s not in targets]
    return [Quota(i, s, sizes[s], targets[s]) for i, s in enumerate(names)]


def permute(numbers: np.ndarray, count: int, key: int, back: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0..count-1, or its inverse: a Feistel network walked into range."""
    side = np.uint64(max(2, int(np.ceil(np.sqrt(count)))))
    keys = [np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % (1 << 64)) for turn in range(4)]

    def mixed(half: np.ndarray, turn_key: np.uint64) -> np.ndarray:
        x = (half + turn_key) * np.uint64(0xBF58476D1CE4E5B9)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(7)) % side

    def once(x: np.ndarray) -> np.ndarray:
        a, b = x // side, x % side
        for turn_key in reversed(keys) if back else keys:
            a, b = ((b + side - mixed(a, turn_key)) % side, a) if back else (b, (a + mixed(b, turn_key)) % side)
        return a * side + b

    out = once(numbers.astype(np.uint64))
    while (outside := out >= count).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def small_table(spark: SparkSession, rows: list[tuple], kinds: dict[str, pa.DataType]) -> DataFrame:
    """``rows`` as a table, by way of Arrow: plain rows would start Python workers of their own, which stay."""
    columns = {c: pa.array([row[i] for row in rows], kind) for i, (c, kind) in enumerate(kinds.items())}
    return spark.createDataFrame(pa.table(columns))


def draw_slots(spark: SparkSession, plan: list[Quota], block_words: int, shards: int, seed: int) -> DataFrame:
    """The slots of the mix: source number, output shard, round, block and the words it takes.

    Round 0 uses each block at most once, round 1 uses it again. The last slot of a source takes
    only the words missing to its target.
    """
    rows = []
    for quota in plan:
        if quota.size == 0:
            continue
        blocks = -(-quota.size // block_words)
        # Each round may meet the source's short last block early, and then needs another one.
        missing = MOST_REPEATS * (blocks * block_words - quota.size)
        slots = min(MOST_REPEATS * blocks, -(-(round(quota.target) + missing) // block_words))
        dealt = np.random.default_rng([seed, quota.number]).multinomial(slots, np.full(shards, 1 / shards))
        first = np.cumsum(dealt) - dealt
        step = 1 << 16
        for shard, (start, count) in enumerate(zip(first.tolist(), dealt.tolist())):
            rows += [
                (quota.number, shard, start + at, min(step, count - at), quota.size, round(quota.target))
                for at in range(0, count, step)
            ]
    kinds = {"source_no": pa.int32(), "shard": pa.int32()} | dict.fromkeys(("first", "slots", "source_size", "wanted"), pa.int64())
    runs = small_table(spark, rows, kinds).repartition("source_no", "first")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                size, blocks = run["source_size"], -(-run["source_size"] // block_words)
                short = size - (blocks - 1) * block_words
                slot = np.arange(run["first"], run["first"] + run["slots"])
                turn, within = slot // blocks, slot % blocks
                block = np.empty_like(slot)
                before = turn * size + within * block_words
                for t in np.unique(turn).tolist():
                    key = seed * 1_000_003 + run["source_no"] * 2 + t
                    block[turn == t] = permute(within[turn == t], blocks, key)
                    # the source's last block may be short: slots after it start earlier
                    at = permute(np.array([blocks - 1]), blocks, key, back=True)[0]
                    before[(turn == t) & (within > at)] -= block_words - short
                words = np.where(block == blocks - 1, short, block_words)
                words = np.clip(run["wanted"] - before, 0, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(slot), run["source_no"], np.int32)),
                        pa.array(np.full(len(slot), run["shard"], np.int32)),
                        pa.array(turn.astype(np.int32)),
                        pa.array(block),
                        pa.array(words),
                    ],
                    ["source_no", "shard", "turn", "block", "words"],
                )

    return runs.mapInArrow(fill, "source_no int, shard int, turn int, block bigint, words bigint").filter("words > 0")


def word_spans(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = SEED) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source) as spans of words.

    Returns every document, also those the mix leaves out: doc_id, size, source, source_size,
    target and spans, an array of (turn, shard, start, end) in words of the document, end
    exclusive. A null text has no words; a null source is a source of its own. Rows that share
    doc_id are separate documents.
    """
    return _row_spans(docs.withColumn("_row", F.monotonically_increasing_id()), block_words, shards, seed).drop("row")


def _row_spans(rows: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = SEED) -> DataFrame:
    """:func:`word_spans` of rows numbered by ``_row``, with that number as ``row``."""
    spark = rows.sparkSession
    sized = working_table(
        rows.select(
            F.col("_row").alias("row"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    plan = quotas({r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()})
    sources = small_table(
        spark, plan, {"source_no": pa.int32(), "_source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
    )
    known = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = working_table(running_total(known, ["source_no"], ["doc_id"], F.col("size"), "at", ("row",)), "mix-places")
    blocks = placed.filter("size > 0").select(
        "row",
        "source_no",
        "at",
        "size",
        F.explode(F.expr(f"sequence(at div {block_words}, (at + size - 1) div {block_words})")).alias("block"),
    )
    slots = draw_slots(spark, plan, block_words, shards, seed)
    from_block = F.col("block") * block_words - F.col("at")
    spans = (
        blocks.join(slots, ["source_no", "block"])
        .select(
            "row",
            F.struct(
                "turn",
                "shard",
                F.greatest(from_block, F.lit(0)).alias("start"),
                F.least(from_block + F.col("words"), F.col("size")).alias("end"),
            ).alias("span"),
        )
        .filter("span.start < span.end")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    return placed.join(spans, "row", "left").select("row", "doc_id", "size", "source", "source_size", "target", "spans")


def take_words(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with the words taken as text, once for each time they are taken.

    All columns stay; n_chars, where there is one, follows the new text. Documents that the mix
    leaves out go. The text between the first and the last word of a span is unchanged. Rows that
    share doc_id, or have none, are separate documents.
    """
    rows = numbered(docs, "mix-rows")
    spans = _row_spans(rows).filter("spans is not null").select(F.col("row").alias("_row"), F.col("spans").alias("_spans"))
    # a hash join holds spans in memory, where a merge join would sort the texts
    turns = rows.join(spans.hint("shuffle_hash"), "_row").withColumn("_turn", F.explode(F.array_distinct(F.col("_spans.turn"))))
    word = re.compile(WORD)
    given = [f for f in rows.schema if f.name != "_row"]
    names = [f.name for f in given]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = []
            for text, spans, turn in zip(*(part.column(c).to_pylist() for c in ("text", "_spans", "_turn"))):
                own = sorted((s["start"], s["end"]) for s in spans if s["turn"] == turn)
                starts = [m.start() for m in word.finditer(text)]
                starts[0], ends = 0, [*starts, len(text)]
                texts.append("".join(text[starts[a] : ends[b]] for a, b in own))
            columns = {c: part.column(c) for c in names} | {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                columns["n_chars"] = pa.array(map(len, texts), part.column("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return unnumbered(turns.mapInArrow(cut, StructType(given)), docs.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's target."""
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return word_spans(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken")
    )
