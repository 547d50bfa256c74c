"""Deal documents into shards of nearly equal size, keeping equal texts together.

Groups of equal texts are atomic and ordered by the digest of their text. The smallest
capacity for which the ordered groups fit into the wanted number of shards is found by binary
search with a greedy check, and the sequence is cut under that capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import number_rows, read_documents, working_table

SHARDS = 16
# The digest order is summed by its first hexadecimal digits; parts near a cut are summed again
# by more digits. The driver holds 16^3 sums at first and a few hundred times 16^2 later.
FIRST_DIGITS = 3
MORE_DIGITS = 2


class Part(NamedTuple):
    """A run of groups in digest order: all whose digest starts with ``prefix``."""

    prefix: str
    size: int
    groups: int


def _reach(ends: list[int], whole: np.ndarray, shards: int, capacity: int, optimistic: bool) -> list[int]:
    """Greedy cuts: how far each shard reaches under ``capacity``.

    A part of several groups can be cut somewhere inside, but not known where. Pessimistic cuts
    stay at the part's start, optimistic ones use up the capacity; the true cut lies between.
    """
    cuts, at = [], 0
    for _ in range(shards):
        limit = min(at + capacity, ends[-1])
        j = bisect_right(ends, limit) - 1
        at = limit if optimistic and j < len(whole) and not whole[j] else max(at, ends[j])
        cuts.append(at)
    return cuts


def _least(ends: list[int], whole: np.ndarray, shards: int, optimistic: bool) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _reach(ends, whole, shards, middle, optimistic)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def search_capacity(parts: list[Part], shards: int) -> tuple[int, int, list[int]]:
    """Bounds of the smallest feasible capacity, and the parts that must be known more finely."""
    ends = [0, *np.cumsum([p.size for p in parts], dtype=np.int64).tolist()]
    whole = np.array([p.groups == 1 for p in parts])
    low, high = _least(ends, whole, shards, True), _least(ends, whole, shards, False)
    unclear: set[int] = set()
    if low < high:
        first = [0, *_reach(ends, whole, shards, low, False)]
        last = [0, *_reach(ends, whole, shards, high, True)]
        for a, b in zip(first, last):
            start = max(0, bisect_right(ends, a + low) - 1)
            end = min(len(parts), bisect_left(ends, b + high) + 1)
            unclear.update(i for i in range(start, end) if not whole[i])
    return low, high, sorted(unclear)


def balanced_cuts(parts: list[Part], shards: int, capacity: int) -> list[str]:
    """Cuts under ``capacity`` that lie as near as possible to equal shards.

    Returns the digest prefix at which each shard after the first starts.
    """
    ends = [0, *np.cumsum([p.size for p in parts], dtype=np.int64).tolist()]
    total = ends[-1]
    earliest = [total]  # where the shards that follow can start at the earliest
    for _ in range(shards - 1):
        earliest.append(ends[bisect_left(ends, max(0, earliest[-1] - capacity))])
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        wanted = at + (total - at) / (left + 1)
        j = bisect_left(ends, wanted)
        j -= j > 0 and (j == len(ends) or wanted - ends[j - 1] < ends[j] - wanted)
        j = max(j, bisect_left(ends, max(at, earliest[left])))
        j = min(j, bisect_right(ends, at + capacity) - 1)
        at = ends[j]
        cuts.append(parts[j].prefix if j < len(parts) else "g")  # "g" sorts after every digest
    return cuts


def _sums(groups: DataFrame, digits: int) -> list[Part]:
    rows = groups.groupBy(F.substring("digest", 1, digits).alias("prefix")).agg(F.sum("bytes"), F.count("*")).collect()
    return [Part(*row) for row in rows]


def shard_starts(groups: DataFrame, shards: int) -> list[str]:
    """Digest prefixes that start the shards; ``groups`` holds digest and bytes of each group."""
    digits = FIRST_DIGITS
    parts = sorted(_sums(groups, digits))
    if not parts:
        return []
    while True:
        low, high, unclear = search_capacity(parts, shards)
        if low == high:
            return balanced_cuts(parts, shards, high)
        prefixes = [parts[i].prefix for i in unclear]
        digits += MORE_DIGITS
        by_length: dict[int, list[str]] = {}
        for prefix in prefixes:
            by_length.setdefault(len(prefix), []).append(prefix)
        wanted = F.lit(False)
        for length, those in by_length.items():
            wanted |= F.substring("digest", 1, length).isin(those)
        split = set(prefixes)
        parts = sorted([p for p in parts if p.prefix not in split] + _sums(groups.filter(wanted), digits))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) a shard and a place in it.

    A row's size is the UTF-8 length of its text plus 1; a null text counts as empty. Rows with
    equal texts share a shard, however many they are. Returns doc_id, size, text_crc32, shard
    and slot (0, 1, ... within the shard). An empty table gives an empty result; other columns
    of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = working_table(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("digest"),
        ),
        "shard-rows",
    )
    groups = working_table(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "shard-groups")
    shard = F.lit(0)
    for start in shard_starts(groups, shards):
        shard += (F.col("digest") >= start).cast("int")
    placed = rows.withColumn("shard", shard.cast("int"))
    return number_rows(placed, ["shard"], ["doc_id", "digest"], "slot").drop("digest")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size, copies of a text in one shard."""
    placed = shard_documents(read_documents(spark, folder))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
