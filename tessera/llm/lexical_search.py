"""Rank documents for each item by the weight of the terms they share, with exact scores.

Documents are dealt into shards of some megabytes of text. A shard has for each term a list of its
documents, sorted by impact, the score that the term adds. For an item its lists are read in turn
from the highest impact down, without looking up documents (NRA, no random access). What was read
gives each document a lower bound; what its other terms could still add, at most the impact reached
in their lists, gives an upper one. Reading ends when the first k documents are sure and their
bounds have met, so ranks, ties and scores are exact. The best of all shards are then ranked together.

Weights come from all documents. Lists are made only for terms that items may ask for, told by a
bitmap of fixed size, and then exactly by a join.

A null text has no terms and is never found. Rows are kept apart, also with equal or no doc_id;
equal scores come by ascending doc_id (null last). An item without terms, or an empty table, gives
no rows. Texts may be of any length. Other columns are not read, whatever their names.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_documents, slices, working_table
from tessera.sources.tables import read_table

BEST = 20
SHARD_BYTES = 32_000_000
ITEM_BLOCK = 1000
MARK_BITS = 1 << 24

# Bytes of terms: digits, letters (A-Z become a-z) and all non-ASCII characters. Others separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A shard has one row with null ``term``: the ids of its documents, the number of terms of each (``times``) and of
# all (``n``). The others have the places of a term's documents and how often it occurs in each. ``docs`` counts
# the documents with a term.
SHARDED = "shard bigint, term string, docs bigint, n bigint, ids array<bigint>, places binary, times binary"
FOUND = "item bigint, shard bigint, place bigint, doc_id bigint, score bigint"


def term_bits(terms: DataFrame) -> np.ndarray:
    """True at the hash of each of the ``terms``."""
    bit = F.crc32(F.col("term").cast("binary")) % MARK_BITS
    parts = terms.select(bit.alias("bit")).groupBy(F.expr("bit div 32768").alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")
    )
    found = np.zeros((MARK_BITS // 32768, 4096), np.uint8)
    for part, bits in parts.collect():
        found[part] = np.frombuffer(bits, np.uint8)
    return np.unpackbits(found.ravel(), bitorder="little").astype(bool)


def shard_lists(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Shards of ``docs`` (doc_id, text) with the lists of the given ``terms``."""
    asked = np.packbits(term_bits(terms))

    def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(asked).astype(bool)
        shard = TaskContext.get().partitionId() << 32
        ids, found, size = [], [], 0
        for part in slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                ids.append(doc_id)
                found.append(text.as_buffer().to_pybytes().translate(TERM_BYTES).split() if text.is_valid else [])
                size += 8 * len(found[-1])
            if size > SHARD_BYTES:
                yield as_shard(shard, ids, found, wanted)
                shard, ids, found, size = shard + 1, [], [], 0
        if ids:
            yield as_shard(shard, ids, found, wanted)

    def as_shard(shard: int, ids: list, found: list[list[bytes]], wanted: np.ndarray) -> pa.RecordBatch:
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        numbers: dict[bytes, int] = {}
        for terms in found:
            for term in terms:
                if term not in numbers:
                    numbers[term] = len(numbers) if wanted[zlib.crc32(term) % MARK_BITS] else -1
        own = np.fromiter((numbers[t] for terms in found for t in terms), np.int64, int(lengths.sum()))
        place = np.repeat(np.arange(len(ids)), lengths)
        keys, times = np.unique(own[own >= 0] * len(ids) + place[own >= 0], return_counts=True)
        number, place = np.divmod(keys, len(ids))
        names = {n: term for term, n in numbers.items() if n >= 0}
        rows = [(shard, None, int((lengths > 0).sum()), int(lengths.sum()), ids, b"", lengths.tobytes())]
        starts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)] if len(number) else [0]
        place, times = place.astype(np.int32), times.astype(np.int32)
        for a, b in zip(starts, starts[1:]):
            rows.append((shard, names[int(number[a])].decode(), b - a, 0, None, place[a:b].tobytes(), times[a:b].tobytes()))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary())
        columns = ["shard", "term", "docs", "n", "ids", "places", "times"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    lists = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sharded, SHARDED)
    known = terms.withColumn("known", F.lit(True))
    return lists.join(known, "term", "left").filter("known or term is null").drop("known")


def read_in_turn(lists: list[tuple[np.ndarray, np.ndarray, int]], documents: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the ``best`` documents and of all that tie with the last of them, and their scores.

    ``lists`` has for each term of an item the places of its documents, their impacts in descending
    order, and how often the item has the term.
    """
    lower = np.zeros(documents, np.int64)
    met = np.zeros((len(lists), documents), bool)
    read = [0] * len(lists)
    depth = max((int(impacts[0]) for _, impacts, _ in lists), default=0)
    while True:
        depth //= 2
        reach = np.zeros(len(lists), np.int64)
        for i, (places, impacts, times) in enumerate(lists):
            end = len(impacts) - int(np.searchsorted(impacts[::-1], depth, "left"))
            lower[places[read[i] : end]] += times * impacts[read[i] : end]
            met[i, places[read[i] : end]] = True
            read[i] = end
            reach[i] = times * impacts[end] if end < len(impacts) else 0
        least = int(np.partition(lower, -best)[-best]) if documents >= best else 0
        if reach.sum() >= max(least, 1):
            continue  # a document that no list has shown yet could still be among the best
        could = np.flatnonzero(lower)
        could = could[lower[could] + reach.sum() >= least]
        still = reach @ ~met[:, could]
        among = lower[could] + still >= least
        if not still[among].any():
            return could[among], lower[could[among]]


def first_of_each(scored: DataFrame, best: int) -> DataFrame:
    """The ``best`` rows of each item with their ``rank``, equal scores by doc_id and place."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "shard", "place")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) of each item (item_id, text): item_id, rank, doc_id, score."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long"), lowered.alias("text"))
    asked = working_table(asked, "items")
    terms = asked.select("item", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
    terms = terms.groupBy("item", "term").agg(F.count("*").alias("times"))
    shards = working_table(shard_lists(docs, terms.select("term").distinct()), "shards")

    of_all = shards.filter("term is null").agg(F.count("*"), F.sum("docs"), F.sum("n")).first()
    n_shards, n_docs, n_terms = (value or 0 for value in of_all)
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.sum("docs") + 1)))
    weights = shards.filter("term is not null").groupBy("term").agg(weight.alias("weight"))
    entry = F.struct("term", "times", "weight")
    queries = terms.join(weights, "term").groupBy("item").agg(F.collect_list(entry).alias("terms"))

    def search_shards(lists: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        queries = queries.to_pylist()
        for shard in lists.column("shard").unique():
            rows = {row["term"]: row for row in lists.filter(pc.equal(lists.column("shard"), shard)).to_pylist()}
            ids, lengths = rows[None]["ids"], np.frombuffer(rows[None]["times"], np.int64)
            slowness = 12 * (100 - 25 + 25 * lengths * n_docs // max(n_terms, 1))
            sorted_lists = {}
            for query in queries:
                own = []
                for term, times, weight in (e.values() for e in query["terms"] if e["term"] in rows and e["weight"] > 0):
                    if term not in sorted_lists:
                        places, often = (np.frombuffer(rows[term][c], np.int32) for c in ("places", "times"))
                        often = often.astype(np.int64)
                        impacts = weight * (1_000_000_000 * often // (1000 * often + slowness[places]))
                        order = np.argsort(-impacts, kind="stable")
                        sorted_lists[term] = places[order], impacts[order]
                    own.append((*sorted_lists[term], times))
                places, scores = read_in_turn(own, len(ids), best)
                hits = zip((-scores).tolist(), places.tolist(), (ids[p] for p in places.tolist()))
                first = heapq.nsmallest(best, ((s, i is None, i or 0, p) for s, p, i in hits))
                found += [(query["item"], shard.as_py(), p, None if none else i, -s) for s, none, i, p in first]
        names = ["item", "shard", "place", "doc_id", "score"]
        return pa.table(dict(zip(names, zip(*found) if found else [[]] * 5)), pa.schema([(n, pa.int64()) for n in names]))

    # Every item meets every shard, some hundred items at a time.
    item_blocks, groups = max(1, -(-asked.count() // ITEM_BLOCK)), max(1, n_shards)
    lists = shards.withColumn("_group", F.pmod(F.xxhash64("shard"), F.lit(groups)).cast("int")).withColumn(
        "_items", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1)))
    )
    dealt = queries.withColumn("_block", F.pmod(F.xxhash64("item"), F.lit(item_blocks)).cast("int")).withColumn(
        "_of_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    )
    met = lists.groupBy("_group", "_items").cogroup(dealt.groupBy("_of_group", "_block")).applyInArrow(search_shards, FOUND)
    ranked = first_of_each(met, best).join(asked.select("item", "item_id"), "item")
    return ranked.select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
