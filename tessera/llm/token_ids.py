"""Encode texts with a byte-level BPE tokenizer, each distinct word once, and decode them again.

The tokenizer never joins characters across the start of a run of white space, so a text is a
list of words (each with the white space before it) that are encoded apart. Texts are taken in
blocks of some megabytes. A block numbers its own words, and each text becomes the list of its
words' numbers. All blocks deal out their words by hash, so equal words meet in one task, which
encodes each once and sends its ids back to the blocks. There the ids take the places of the
numbers. Decoding looks up the piece of each id.

Lists travel packed, many words in a row, because half of the distinct words of a text corpus occur
only once. No word has more than one entry in a block, so no task gets much more than the others.

A null text counts as empty and has no ids. Rows are kept apart, also with equal or no doc_id.
Texts may be of any length: a very long one has a block of its own. The tokenizer's special token
in a text gets its own id, as the tokenizer does by default. An empty table gives an empty result.
Other columns of the table are not read, whatever their names.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bucketed_table, read_documents, slices

TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK_CHARS = 32_000_000

# A word with the ASCII white space before it. Where it ends in any other white space or an invisible
# character, what follows belongs to it too, because the tokenizer may take both as one run.
OTHER_SPACE = r"\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028\u2029\u202f\u205f-\u2064\u3000\ufeff"
SPACED_WORD = re.compile(
    rf"[\t-\r ]*[^\t-\r ]+(?:(?<=[{OTHER_SPACE}])[\t-\r ]+[^\t-\r ]*)*|[\t-\r ]+"
)

# A row has either a text, as the packed numbers of its words, or some words of a block. ``size`` counts both.
NUMBERED = "block bigint, doc_id bigint, share int, size int, packed binary"
KINDS = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}


class Numbers(dict):
    """Words numbered from 0 in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def by_byte(numbers: np.ndarray) -> bytes:
    """32-bit numbers as their lowest bytes, then all second ones, and so on, which packs better."""
    return np.ascontiguousarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(data: memoryview) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def pack_list(steps: np.ndarray, lengths: np.ndarray, values: bytes) -> bytes:
    """Values of the given lengths, one after the other, and the steps from each one's number to the next."""
    return zstandard.compress(by_byte(steps) + by_byte(lengths) + values)


def unpack_list(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray, memoryview]:
    data = memoryview(zstandard.decompress(packed))
    return from_bytes(data[: 4 * size]), from_bytes(data[4 * size : 8 * size]), data[8 * size :]


def number_words(docs: DataFrame, shares: int) -> DataFrame:
    """Each text as the numbers of its words in its block, and the words of each block in ``shares`` lists."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        numbers, seen = Numbers(), 0
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                words = SPACED_WORD.findall(text or "")
                places = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                rows.append((block, doc_id, None, len(words), zstandard.compress(by_byte(places))))
                seen += len(text or "")
            yield as_batch(rows)
            if seen > BLOCK_CHARS:
                yield from word_lists(block, numbers)
                block, numbers, seen = block + 1, Numbers(), 0
        yield from word_lists(block, numbers)

    def word_lists(block: int, numbers: Numbers) -> Iterator[pa.RecordBatch]:
        words = [w.encode() for w in numbers]
        share = np.fromiter((zlib.crc32(w) % shares for w in words), np.int32, len(words))
        order = np.argsort(share, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(share[order])) + 1):
            if len(own):
                values = [words[i] for i in own.tolist()]
                lengths = np.fromiter(map(len, values), np.int32, len(values))
                packed = pack_list(np.diff(own, prepend=0), lengths, b"".join(values))
                yield as_batch([(block, None, int(share[own[0]]), len(values), packed)])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        names = ["block", "doc_id", "share", "size", "packed"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(numbered, NUMBERED)


@cache
def tokenizer(path: str):
    """One tokenizer for each Python process."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        return Tokenizer.from_str(file.read())


class WordIds(dict):
    """Ids of words as little-endian bytes; a word is encoded when it is first asked for."""

    def __init__(self, tokenizer_path: str):
        self.encode = tokenizer(tokenizer_path).encode

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = np.array(self.encode(word.decode(), add_special_tokens=False).ids, "<i4").tobytes()
        return ids


def encode_words(words: DataFrame, tokenizer_path: str) -> DataFrame:
    """The word lists of all blocks (block, size, packed) with ids in place of words."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(tokenizer_path)
        for part in batches:
            for row in part.to_pylist():
                steps, lengths, values = unpack_list(row["packed"], row["size"])
                ends = np.cumsum(lengths).tolist()
                found = [known[bytes(values[a:b])] for a, b in zip([0, *ends], ends)]
                counts = np.fromiter((len(ids) // 4 for ids in found), np.int32, len(found))
                packed = pack_list(steps, counts, by_byte(np.frombuffer(b"".join(found), "<i4")))
                columns = [pa.array([row["block"]]), pa.array([row["size"]], pa.int32()), pa.array([packed])]
                yield pa.RecordBatch.from_arrays(columns, ["of_block", "words", "ids"])

    return words.select("block", "size", "packed").mapInArrow(encoded, "of_block bigint, words int, ids binary")


def ids_by_number(lists: pa.Table) -> pa.Array:
    """The ids of each word of a block, in the order of the words' numbers."""
    found = [unpack_list(row["ids"], row["words"]) for row in lists.to_pylist()]
    if not found:
        return pa.array([], pa.large_binary())
    numbers = np.concatenate([np.cumsum(steps) for steps, _, _ in found])
    ends = np.cumsum(np.concatenate([counts for _, counts, _ in found]), dtype=np.int64)
    ids = np.concatenate([from_bytes(values) for _, _, values in found])
    buffers = [None, pa.py_buffer(np.concatenate([[0], 4 * ends])), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(numbers), buffers).take(pa.array(np.argsort(numbers)))


def joined(values: pa.Array, places: np.ndarray) -> memoryview:
    """The bytes of ``values`` (large_binary) at the given places, one after the other."""
    _, offsets, data = values.take(pa.array(places)).buffers()
    return memoryview(data or b"")[: np.frombuffer(offsets, np.int64)[len(places)]]


def with_ids(docs: DataFrame, tokenizer_path: str, result: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """``doc_id`` and ``result(ids)``, columns named in ``schema``, of every row of ``docs`` (doc_id, text)."""
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Kept by block, so the texts need not be shuffled to meet their ids.
    numbered = bucketed_table(number_words(docs, shares), "numbered_words", "block", shares)
    lists = numbered.filter("share is not null").repartition(shares, "share")
    names = ["doc_id", *(field.split()[0] for field in schema.split(","))]

    def fill_in(texts: pa.Table, lists: pa.Table) -> pa.Table:
        by_number = ids_by_number(lists)
        found = []
        for doc_id, packed in zip(texts.column("doc_id").to_pylist(), texts.column("packed")):
            places = from_bytes(memoryview(zstandard.decompress(packed.as_buffer())))
            found.append((doc_id, *result(np.frombuffer(joined(by_number, places), "<i4"))))
        return pa.table(dict(zip(names, zip(*found))), pa.schema(list(zip(names, kinds))))

    kinds = [pa.int64(), *(KINDS[field.split()[1]] for field in schema.split(","))]
    texts = numbered.filter("share is null").select("block", "doc_id", "packed").groupBy("block")
    of_blocks = encode_words(lists, tokenizer_path).groupBy("of_block")
    return texts.cogroup(of_blocks).applyInArrow(fill_in, f"doc_id bigint, {schema}")


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit numbers) of every row of ``docs`` (doc_id, text)."""
    return with_ids(docs, tokenizer_path, lambda ids: (ids.tobytes(),), "ids binary")


def pieces(tokenizer_path: str) -> pa.Array:
    """The bytes that each id of the tokenizer stands for."""
    own = tokenizer(tokenizer_path)
    # The tokenizer writes printable bytes as themselves, the others as characters from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = own.get_added_tokens_decoder()
    names = [own.id_to_token(i) or "" for i in range(own.get_vocab_size())]
    return pa.array(
        [name.encode() if i in special else bytes(byte_of[c] for c in name) for i, name in enumerate(names)], pa.large_binary()
    )


def decode_ids(ids: np.ndarray, table: pa.Array) -> str:
    """The text of some ids, by a table of :func:`pieces`; bytes that are no text become U+FFFD."""
    return str(joined(table, ids), "utf-8", "replace")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of a table made by :func:`encode_documents`."""
    table = pieces(tokenizer_path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids"):
            texts = [decode_ids(np.frombuffer(i.as_buffer(), "<i4"), table) for i in part.column("ids")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.mapInArrow(decoded, "doc_id bigint, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every row of ``docs``.

    Returns doc_id, n_tokens and the SHA-256 of the ids (in decimal, with commas) and of the decoded text.
    """
    table = pieces(tokenizer_path)
    decimal = pa.array([b"%d," % i for i in range(len(table))], pa.large_binary())

    def digests(ids: np.ndarray) -> tuple[int, str, str]:
        decoded = decode_ids(ids, table)
        return len(ids), sha256(joined(decimal, ids)[:-1]).hexdigest(), sha256(decoded.encode()).hexdigest()

    return with_ids(docs, tokenizer_path, digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again, as counts and digests."""
    return round_trip_digests(read_documents(spark, folder), tokenizer_file())
