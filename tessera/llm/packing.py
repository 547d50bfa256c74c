"""Pack documents into token sequences of a fixed length with as little waste as possible.

Only lengths matter for the plan, so it is made on the number of pieces of each length. A piece
is completed by one, two or three others whose lengths fill the gap exactly, as often as they are
available; what is left is placed best-fit. Each step uses up a length, so the plan has at most a
few thousand entries however many documents there are. Spark then numbers the pieces of each
length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import number_rows, read_documents, slices, working_table

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
KNOWN_WORDS = 150_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


# Characters by which the tokenizer's model knows the 256 byte values: printable ones stand for
# themselves, the others follow from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


class WordIds(dict):
    """Token ids of words as little-endian bytes.

    The tokenizer drops white space and never joins characters across it, so the ids of a text
    are those of its words in order. Words looked up are remembered; when there are many, those not
    used since the last such moment are forgotten.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        with open(tokenizer_path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}

    def of(self, text: str) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.look_up(word)
        self[word] = found
        return found

    def look_up(self, word: str) -> bytes:
        if word.isalpha() and (word.isascii() or max(word) < "\u0130"):
            lower = word.lower()
            return self.of_letters(word) if lower == word else self[lower]
        if word[-1:] in {".", ","} and word[-2:-1].isascii() and word[-2:-1].isalpha():
            # after a letter a-z, one final mark is a token apart
            return self[word[:-1]] + self[word[-1]]
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def of_letters(self, word: str) -> bytes:
        """Ids of a lower-case word of Latin letters, which the tokenizer neither changes nor splits."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_NAMES)
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()


@cache
def word_ids(tokenizer_path: str) -> WordIds:
    """One lookup for each Python process, so that later tasks know the words of earlier ones."""
    return WordIds(tokenizer_path)


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts, end each with id 0, and cut those above ``capacity`` into pieces.

    Returns doc_id, piece, start, length and the CRC-32 of the piece's ids as little-endian
    32-bit numbers. A null text counts as empty and has the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                tokens = ids.of(text or "") + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    own = tokens[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = list(zip(*rows))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def _exact_fill(counts: np.ndarray, gap: int, own: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first."""

    def free(*lengths: int) -> bool:
        return all(counts[x] >= lengths.count(x) + (x == own) for x in lengths)

    if free(gap):
        return [gap]
    there = np.flatnonzero(counts[:gap])[::-1]
    mates = there[counts[gap - there] > 0]
    for a in mates.tolist():
        if free(a, gap - a):
            return [a, gap - a]
    for a in there.tolist():
        rest = gap - a
        some = np.flatnonzero(counts[1:rest]) + 1
        for b in some[counts[rest - some] > 0].tolist():
            if free(a, b, rest - b):
                return [a, b, rest - b]
    return None


def plan_packing(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences to make: how many of each, and the lengths of the pieces in one of them.

    ``counts[n]`` is the number of pieces of length n, for 0 < n <= capacity.
    """
    counts = counts.astype(np.int64).copy()
    counts[0] = 0
    plan: list[tuple[int, list[int]]] = [(int(counts[capacity]), [capacity])] if counts[capacity] else []
    counts[capacity] = 0
    rest: list[tuple[int, int]] = []
    for longest in range(capacity - 1, 0, -1):
        while counts[longest]:
            fill = _exact_fill(counts, capacity - longest, longest)
            if fill is None:
                rest.append((longest, int(counts[longest])))
                counts[longest] = 0
                break
            lengths = [longest, *fill]
            times = min(int(counts[x]) // lengths.count(x) for x in set(lengths))
            for x in lengths:
                counts[x] -= times
            plan.append((times, lengths))
    return plan + _best_fit(rest, capacity)


def _best_fit(rest: list[tuple[int, int]], capacity: int) -> list[tuple[int, list[int]]]:
    """Place (length, count) in descending length, each into the smallest gap that takes it."""
    by_gap: dict[int, list[tuple[int, list[int]]]] = {}
    for length, count in rest:
        while count:
            gap = min((g for g in by_gap if g >= length), default=None)
            if gap is None:
                fit = capacity // length
                sequences, left = divmod(count, fit)
                if sequences:
                    by_gap.setdefault(capacity - fit * length, []).append((sequences, [length] * fit))
                if left:
                    by_gap.setdefault(capacity - left * length, []).append((1, [length] * left))
                break
            times, lengths = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap]
            used = min(times, count)
            if times > used:
                by_gap.setdefault(gap, []).append((times - used, lengths))
            by_gap.setdefault(gap - length, []).append((used, [*lengths, length]))
            count -= used
    return [group for groups in by_gap.values() for group in groups]


def _places(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """The plan by piece: length, first rank, pieces of that length in a sequence, first sequence,
    and the offset of the first of them; ordered by length and rank."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in plan:
        lengths = sorted(lengths, reverse=True)
        for length in sorted(set(lengths)):
            alike = lengths.count(length)
            start = rank.get(length, 0)
            rows.append((length, start, alike, sequence, sum(x for x in lengths if x > length)))
            rank[length] = start + times * alike
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, more columns may follow)."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    places = _places(plan_packing(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far = 1 << 48
        starts = places[:, 0] * far + places[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, alike, sequence, offset = places[np.searchsorted(starts, length * far + rank, "right") - 1].T
            nth = rank - first
            added = [pa.array(sequence + nth // alike), pa.array(offset + nth % alike * length)]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *added], [*kept, "sequence_id", "offset"]
            )

    ranked = number_rows(pieces, ["length"], ["doc_id", "piece"], "rank")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, f"{kept}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place every piece in a sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. An empty table gives
    an empty result; repeated rows are packed as often as they occur.
    """
    return pack(working_table(cut_into_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer_file())
