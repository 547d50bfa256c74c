"""Toxic spans by a linear-chain conditional random field.

Words are tagged toxic or not. The tags to learn from come from labelled documents: a word of a
toxic document is toxic if it, or one of its beginnings, is found in toxic documents far more
often than in others. The field learns a weight for each such feature and for the change from
tag to tag. A document's score comes from the expected number of toxic words, which the
forward-backward marginals give; the offending words are returned as spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chains import Chains, backward, forward
from tessera.llm.common import fold, read_documents, slices
from tessera.sources.tables import read_table

# Training uses at most this many labelled documents, none longer than this many characters.
SAMPLE_DOCUMENTS = 5000
SAMPLE_CHARS = 20_000

BEGINNINGS = (3, 4, 5, 6, 7, 8)
LEAST_EVIDENCE = 20.0  # likelihood-ratio statistic
LEAST_LIFT = 10.0  # times as frequent in toxic documents
TURNS = 40
RIDGE = 0.05
KNOWN_WORDS = 150_000

OUTER = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")
SPANS = "array<struct<start: int, end: int, probability: double>>"


def features(word: str) -> list[str]:
    """What all words share, the word without outer punctuation, lower-cased, and its beginnings."""
    core = (word if word.isalpha() else OUTER.sub("", word)).lower()
    return ["*", core, *(core[:n] + "*" for n in BEGINNINGS if len(core) > n)] if core else ["*"]


@dataclass
class Tagger:
    """Weights of a trained field, and the step from expected toxic words to a score."""

    weights: dict[str, float] = field(default_factory=dict)
    start: np.ndarray = field(default_factory=lambda: np.ones(2))
    transition: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    slope: float = 0.0
    base: float = -5.0

    def score(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log(expected + 1e-3) + self.base)))


def _marginals(toxic_weight: np.ndarray, lengths: np.ndarray, start: np.ndarray, transition: np.ndarray):
    emission = np.stack([np.ones(len(toxic_weight)), np.exp(np.clip(toxic_weight, -30, 30))], 1)
    chains = Chains.of(lengths)
    order = chains.order()
    emission = emission[order]
    alpha, factor = forward(emission, chains, start, transition)
    gamma = np.empty_like(alpha)
    gamma[order], changes = backward(emission, chains, transition, alpha, factor)
    return gamma, changes


def _telling(own: np.ndarray, others: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """Which features are found in toxic documents much more often than in clean ones."""
    share = (own + others) / (toxic + clean)
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [
            np.where(seen > 0, seen * np.log(seen / (total * p)), 0)
            for seen, total, p in (
                (own, toxic, share), (others, clean, share), (toxic - own, toxic, 1 - share), (clean - others, clean, 1 - share)
            )
        ]
    lift = (own + 0.5) / toxic / ((others + 0.5) / clean)
    return (2 * sum(parts) >= LEAST_EVIDENCE) & (lift >= LEAST_LIFT)


def _contexts(docs: list[np.ndarray], of_word: np.ndarray, label: np.ndarray, features: int) -> np.ndarray:
    """How many different words precede each feature in toxic texts: copies of a text add none."""
    pairs = [np.stack([d[1:], d[:-1]]) for d, toxic in zip(docs, label) if toxic and len(d) > 1]
    if not pairs:
        return np.zeros(features)
    word, before = np.unique(np.concatenate(pairs, 1), axis=1)
    codes = of_word[word] * len(of_word) + before[:, None]
    return np.bincount(np.unique(codes) // len(of_word), minlength=features)


def train_tagger(texts: list[str], toxic: list[int]) -> Tagger:
    """Fit the field to labelled texts. Without both kinds of text, every score is near 0."""
    label = np.array(toxic, bool)
    if not label.any() or label.all():
        return Tagger()
    words: dict[str, int] = {}
    docs = [np.array([words.setdefault(w, len(words)) for w in t.split()], np.int64) for t in texts]
    lengths = np.array([len(d) for d in docs])
    names: dict[str, int] = {"": 0, "*": 1}
    of_word = np.zeros((len(words), 2 + len(BEGINNINGS)), np.int64)
    for word, i in words.items():
        found = [names.setdefault(f, len(names)) for f in features(word)]
        of_word[i, : len(found)] = found
    seen = np.zeros((2, len(names)))
    for doc, is_toxic in zip(docs, label):
        seen[int(is_toxic), np.unique(of_word[np.unique(doc)])] += 1
    telling = _telling(np.minimum(seen[1], _contexts(docs, of_word, label, len(names))), seen[0], int(label.sum()), int((~label).sum()))
    telling[[0, names["*"]]] = False

    # the weights are learned from all toxic texts and as many clean ones, the score from all
    fitted = np.sort(np.concatenate([np.flatnonzero(label), np.flatnonzero(~label)[: int(label.sum())]]))
    every, every_length, every_label = np.concatenate(docs), lengths, label
    docs, lengths, label = [docs[i] for i in fitted], lengths[fitted], label[fitted]
    word = np.concatenate(docs)
    tag = telling[of_word].any(1)[word] & np.repeat(label, lengths)
    # weights are learned for telling features and for what all words share, others stay 0
    free = telling.astype(float)
    free[names["*"]] = 1
    at = np.flatnonzero(lengths)
    first = (np.cumsum(lengths) - lengths)[at]
    inner = np.ones(len(word), bool)
    inner[first] = False
    change_seen = np.bincount((2 * np.roll(tag, 1) + tag)[inner], minlength=4).reshape(2, 2)
    start_seen = np.bincount(tag[first].astype(int), minlength=2)
    value = [np.zeros(len(names)), np.zeros(2), np.zeros((2, 2))]
    mean = [np.zeros_like(v) for v in value]
    square = [np.zeros_like(v) for v in value]
    for turn in range(1, TURNS + 1):
        gamma, changes = _marginals(value[0][of_word].sum(1)[word], lengths, np.exp(value[1]), np.exp(value[2]))
        by_word = np.bincount(word, tag - gamma[:, 1], len(words))
        by_feature = np.bincount(of_word.ravel(), np.repeat(by_word, of_word.shape[1]), len(names))
        slope = [by_feature * free, start_seen - gamma[first].sum(0), change_seen - changes]
        for v, g, m, s in zip(value, slope, mean, square):
            g = g - RIDGE * v
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v += 0.4 * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.99**turn)) + 1e-6)
    gamma, _ = _marginals(value[0][of_word].sum(1)[every], every_length, np.exp(value[1]), np.exp(value[2]))
    expected = np.bincount(np.repeat(np.arange(len(every_length)), every_length), gamma[:, 1], len(every_length))
    slope, base = _logistic(np.log(expected + 1e-3), every_label)
    weights = {name: float(value[0][i]) for name, i in names.items() if abs(value[0][i]) > 1e-3}
    return Tagger(weights, np.exp(value[1]), np.exp(value[2]), slope, base)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one input by Newton's method, with a small ridge."""
    inputs, coef = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-inputs @ coef))
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        coef += np.linalg.solve(bend, inputs.T @ (y - p) - 0.1 * coef)
    return float(coef[0]), float(coef[1])


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``SAMPLE_DOCUMENTS`` labelled texts, chosen by a hash of their id."""
    chosen = (
        labels.filter("doc_id is not null and toxic in (0, 1)")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(SAMPLE_DOCUMENTS)
    )
    short = docs.filter(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    return short.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def tag_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) and list its toxic words.

    Returns doc_id, score (0 to 1) and spans: start, end (exclusive, in characters) and marginal
    probability of each word that is more likely toxic than not. Null and empty texts have no
    words and the lowest score.
    """

    class Weights(dict):
        def __missing__(self, word: str) -> float:
            if len(self) > KNOWN_WORDS:
                self.clear()
            self[word] = weight = sum(tagger.weights.get(f, 0.0) for f in features(word))
            return weight

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Weights()
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            words = [t.split() for t in texts]
            lengths = np.array([len(w) for w in words])
            weight = np.array([known[w] for own in words for w in own], float)
            toxic = _marginals(weight, lengths, tagger.start, tagger.transition)[0][:, 1]
            doc = np.repeat(np.arange(len(texts)), lengths)
            spans: list[list[dict]] = [[] for _ in texts]
            flagged = np.flatnonzero(toxic > 0.5)
            first = np.cumsum(lengths) - lengths
            for d in np.unique(doc[flagged]).tolist():
                places = _places(texts[d], words[d])
                for i in flagged[doc[flagged] == d].tolist():
                    start, end = places[i - first[d]]
                    spans[d].append({"start": start, "end": end, "probability": float(toxic[i])})
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(tagger.score(np.bincount(doc, toxic, len(texts)))),
                    pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}))),
                ],
                ["doc_id", "score", "spans"],
            )

    # texts of like length go together: a slice takes as many steps as its longest text has words
    ordered = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(F.length("text"))
    return ordered.mapInArrow(tag, f"doc_id bigint, score double, spans {SPANS}")


def _places(text: str, words: list[str]) -> list[tuple[int, int]]:
    """Start and end of each word of ``text``, given its words in order."""
    places, at = [], 0
    for word in words:
        at = text.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    return places


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of the five folds."""
    docs = read_documents(spark, folder)
    labels = read_table(spark, folder, "labels").filter(fold(F.col("doc_id")) != 0)
    rows = labelled_sample(docs, labels).collect()
    tagger = train_tagger([r["text"] for r in rows], [r["toxic"] for r in rows])
    return tag_documents(docs, tagger).select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )
