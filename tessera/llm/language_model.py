"""Exact text likelihood under a hidden Markov language model.

A word's class is emitted by a latent state, and the word by its class. Frequent words are classes
of their own; the others fall into classes by their ending. Word counts come from the whole
training corpus. Baum-Welch turns run as Spark jobs: each partition adds up expected counts, Spark
sums them, and the next turn starts from the new model.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chains import Chains, backward, forward
from tessera.llm.common import fold, read_documents, slices, working_table

STATES = 6
TURNS = 4
OWN_CLASSES = 2000  # the most frequent words
ENDINGS = 500
FREQUENT_WORDS = 150_000  # looked up where the text is read; all others by a join
END = b"\n"  # the end of a text counts as a word; no word can be written like this
KNOWN_WORDS = 150_000
CLASS_SLICE = 600_000  # bytes, two for each word

UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
ENCODED = (
    "row bigint, doc_id bigint, training boolean, n_tokens bigint, n_known bigint, log_counts double,"
    " classes binary, rare array<bigint>"
)


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased, then its end."""
    return [*(text or "").encode("utf-8", "replace").translate(UPPER).split(), END]


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """Count every word of ``docs`` (text): word (a 64-bit hash), ending and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [[word_key(w) for w in found], [ending(w) for w in found], list(found.values())]
            kinds = (pa.int64(), pa.int32(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "ending", "n"])

        for part in slices(batches):
            for text in part.column("text").to_pylist():
                found.update(tokens(text))
            if len(found) > KNOWN_WORDS:
                yield counted()
                found.clear()
        yield counted()

    counted = docs.select("text").mapInArrow(count, "word bigint, ending int, n bigint")
    return counted.groupBy("word", "ending").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Corpus totals, the frequent words by hash, and the classes' token and word counts."""

    tokens: int
    words: int
    frequent: np.ndarray
    counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray


def summarize(counts: DataFrame) -> Vocabulary:
    """Totals of ``counts`` and its most frequent words; the first of them are their own class."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().to_pandas()
    own = top.head(OWN_CLASSES)
    by_ending = counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    class_tokens, class_words = np.zeros(OWN_CLASSES + ENDINGS), np.zeros(OWN_CLASSES + ENDINGS)
    for e, n, words in by_ending:
        class_tokens[OWN_CLASSES + e], class_words[OWN_CLASSES + e] = n, words
    total, distinct = int(class_tokens.sum()), int(class_words.sum())
    class_tokens[OWN_CLASSES:] -= np.bincount(own["ending"], own["n"], ENDINGS)
    class_words[OWN_CLASSES:] -= np.bincount(own["ending"], minlength=ENDINGS)
    return Vocabulary(total, distinct, top["word"].to_numpy(), top["n"].to_numpy(), class_tokens, class_words)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The texts as word classes, with the counts of their frequent words and the rare words left over.

    ``docs`` has doc_id, text and training. ``log_counts`` sums log10(count + 0.5) over the
    frequent words; ``rare`` holds every other word, as often as it occurs.
    """
    place = {w: i for i, w in enumerate(vocabulary.frequent.tolist())}
    logs = np.log10(vocabulary.counts + 0.5).tolist()

    class Words(dict):
        """Number of a word in three lists: class, logarithm of the count (rare: 0), and hash."""

        def __init__(self) -> None:
            self.classes, self.logs, self.keys, self.rare = [], [], [], []

        def __missing__(self, word: bytes) -> int:
            key = word_key(word)
            at = place.get(key)
            self[word] = number = len(self.keys)
            self.classes.append(at if at is not None and at < OWN_CLASSES else OWN_CLASSES + ending(word))
            self.logs.append(0.0 if at is None else logs[at])
            self.keys.append(key)
            self.rare.append(at is None)
            return number

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for part in slices(batches):
            if len(known) > KNOWN_WORDS:
                known = Words()
            texts = [tokens(text) for text in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, texts)])
            word = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1])
            rare = np.array(known.rare)[word]
            rare_ends = np.append(0, np.cumsum(rare))[ends]
            classes = np.array(known.classes, np.uint16)[word]
            columns = [
                pa.array(np.diff(ends)),
                pa.array(np.diff(ends) - np.diff(rare_ends)),
                pa.array(np.add.reduceat(np.array(known.logs)[word], ends[:-1])),
                pa.array([classes[start:end].tobytes() for start, end in zip(ends, ends[1:])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(np.array(known.keys)[word[rare]], pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("row", "doc_id", "training")), *columns],
                ["row", "doc_id", "training", "n_tokens", "n_known", "log_counts", "classes", "rare"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "training", "text")
    return rows.mapInArrow(read, ENCODED)


class Model(NamedTuple):
    """Probabilities of the first state, of state changes, and of classes by state."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def _class_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for part in slices(batches, "classes", CLASS_SLICE):
        texts = [np.frombuffer(c, np.uint16) for c in part.column("classes").to_pylist()]
        yield part, np.concatenate(texts), np.array([len(t) for t in texts])


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, turns: int = TURNS) -> Model:
    """Baum-Welch over all texts of ``encoded``, from a fixed random start."""
    rng = np.random.default_rng(7)
    share = (vocabulary.class_tokens + 0.5) / (vocabulary.class_tokens + 0.5).sum()
    share[: len(vocabulary.counts[:OWN_CLASSES])] = vocabulary.counts[:OWN_CLASSES] / max(1, vocabulary.tokens)
    emission = share * rng.uniform(0.5, 1.5, (states, len(share)))
    model = Model(
        np.full(states, 1 / states),
        np.full((states, states), 0.3 / states) + 0.7 * np.eye(states),
        emission / emission.sum(1, keepdims=True),
    )
    for _ in range(turns):
        model = _improve(encoded, model)
    return model


def _improve(encoded: DataFrame, model: Model) -> Model:
    states, classes = model.emission.shape
    by_class = np.ascontiguousarray(model.emission.T)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, changes, emitted = np.zeros(states), np.zeros((states, states)), np.zeros((states, classes))
        for _, own, lengths in _class_slices(batches):
            chains = Chains.of(lengths)
            own = own[chains.order()]
            emission = by_class[own]
            alpha, factor = forward(emission, chains, model.start, model.transition)
            gamma, moved = backward(emission, chains, model.transition, alpha, factor)
            start += gamma[: len(lengths)].sum(0)  # every text has a first token, its end at least
            changes += moved
            for s in range(states):
                emitted[s] += np.bincount(own, gamma[:, s], classes)
        counts = np.concatenate([start, changes.ravel(), emitted.ravel()])
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])

    summed = encoded.select("classes").mapInArrow(expect, "at bigint, n double").groupBy("at").agg(F.sum("n")).collect()
    counts = np.full(states + states * states + states * classes, 1e-2)
    for at, n in summed:
        counts[at] += n
    start, changes, emitted = np.split(counts, [states, states + states * states])
    changes, emitted = changes.reshape(states, states), emitted.reshape(states, classes)
    return Model(start / start.sum(), changes / changes.sum(1, keepdims=True), emitted / emitted.sum(1, keepdims=True))


def _likelihood(encoded: DataFrame, model: Model, vocabulary: Vocabulary) -> DataFrame:
    """log10 probability of each text's classes, less what its words lose to others of their class."""
    by_class = np.ascontiguousarray(model.emission.T)
    within = np.log10(vocabulary.class_tokens + 0.5 * (vocabulary.class_words + 1))
    own_logs = np.log10(vocabulary.counts[:OWN_CLASSES] + 0.5)
    within[: len(own_logs)] = own_logs  # a class of one word: its count cancels out

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own, lengths in _class_slices(batches):
            chains, factor = Chains.of(lengths), np.empty(len(own))
            order = chains.order()
            factor[order] = forward(by_class[own[order]], chains, model.start, model.transition)[1]
            text = np.repeat(np.arange(len(lengths)), lengths)
            logs = np.bincount(text, np.log10(factor) - within[own], len(lengths))
            kept = ["row", "doc_id", "training", "n_tokens", "n_known", "log_counts"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(logs)], [*kept, "class_score"])

    return encoded.drop("rare").mapInArrow(
        score,
        "row bigint, doc_id bigint, training boolean, n_tokens bigint, n_known bigint, log_counts double, class_score double",
    )


def score_texts(docs: DataFrame, training: str = "true") -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text), learning from rows where ``training`` holds.

    Returns doc_id, training, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (log10 probability by smoothed word counts alone) and score (by the
    hidden Markov model). A null text counts as empty and has its end alone. An empty table gives
    an empty result.
    """
    docs = docs.select("doc_id", "text", F.expr(training).alias("training"))
    counts = working_table(count_words(docs.filter("training")), "word-counts")
    vocabulary = summarize(counts)
    # texts of like length go together: a slice takes as many steps as its longest text has words
    encoded = working_table(encode(docs, vocabulary).sortWithinPartitions("n_tokens"), "encoded")
    model = train(encoded.filter("training"), vocabulary)
    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_logs"))
    )
    log_counts = F.col("log_counts") + F.coalesce("_logs", F.lit(0.0))
    base = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.words + 1)))
    return (
        _likelihood(encoded, model, vocabulary)
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "training",
            "n_tokens",
            (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * base).alias("base_score"),
            (log_counts + F.col("class_score")).alias("score"),
        )
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document, learned from four of the five folds."""
    docs = read_documents(spark, folder).withColumn("_fold", fold(F.col("doc_id")))
    return score_texts(docs, "_fold <> 1").select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
