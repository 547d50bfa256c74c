"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams by rank. A document is compared by
the out-of-place distance: how far each of its own most frequent n-grams stands from its rank in
the profile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import fold, numbered, read_documents, slices, unnumbered, without_ids, working_table

PROFILE_SIZE = 400
UNKNOWN = "und"
COUNTED_AT_ONCE = 1_000_000
# Documents whose n-grams lie further from every profile than this are in none of the languages.
LEAST_SCORE = 0.1

SPACE = 32
LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams (1 to 3 characters) of a text as numbers, with their counts.

    Everything that is not a letter separates words; an n-gram may include one separator at
    either end. A number holds the characters' code points, 21 bits each.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.concatenate([[SPACE], np.where(LETTERS[points], points, SPACE), [SPACE]]).astype(np.int64)
    points = points[np.append(True, (points[1:] != SPACE) | (points[:-1] != SPACE))]
    letter = points != SPACE
    pairs = points[:-1] | points[1:] << 21
    triples = pairs[:-1] | points[2:] << 42
    return np.unique(np.concatenate([points[letter], pairs, triples[letter[1:-1]]]), return_counts=True)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the documents of each lang (null langs and texts are skipped)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            return codes, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)

        for part in slices(batches, size=COUNTED_AT_ONCE):
            texts: dict[str, list[str]] = defaultdict(list)
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                texts[lang].append(text)
            for lang, own in texts.items():
                found[lang] = [merged([*found[lang], ngrams("\n".join(own))])]
        for lang, [(codes, counts)] in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes)), pa.array(codes), pa.array(counts)], ["lang", "ngram", "n"]
            )

    usable = docs.filter("text is not null and lang is not null").select("text", "lang")
    return usable.mapInArrow(count, "lang string, ngram bigint, n bigint").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language in ``docs`` (text, lang), by rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = count_ngrams(docs).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = defaultdict(list)
    for row in sorted(top.select("lang", "rank", "ngram").collect()):
        profiles[row["lang"]].append(row["ngram"])
    return dict(profiles)


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred and score: 1 if the document's n-grams stand at the same ranks as in
    the profile, 0 if the profile has none of them. Texts that are null or have no letter get
    ``und`` and 0, as does every text if no profile is known. Of equally near languages the first
    by name is taken.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[x], np.int64) for x in langs] or [np.zeros(0, np.int64)]))
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int64)  # the last row: in no profile
    for i, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        if not langs or not text:
            return UNKNOWN, 0.0
        codes, counts = ngrams(text)
        if len(codes) == 0 or codes[-1] == SPACE:
            return UNKNOWN, 0.0
        codes = codes[np.lexsort((codes, -counts))[:size]]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        there = ranks[np.where(known[at] == codes, at, len(known))]
        apart = np.where(there < 0, size, np.minimum(size, np.abs(there - np.arange(len(codes))[:, None]))).sum(0)
        best = int(apart.argmin())
        return langs[best], 1 - float(apart[best]) / (size * len(codes))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [nearest(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x[0] for x in found]), pa.array([x[1] for x in found])],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def drop_unidentified(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the rows whose text is in none of the languages that ``docs`` itself shows.

    Rows are told apart by a number of their own, so they may share doc_id or have none. A table
    without any lang is returned as it is.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    rows = numbered(docs, "language-rows")
    found = identify(rows.select(F.col("_row").alias("doc_id"), "text"), profiles)
    rejected = found.filter((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score)).select(F.col("doc_id").alias("_id"))
    return unnumbered(without_ids(rows, working_table(rejected, "language-rejected"), "_row"), docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four of the five folds."""
    docs = read_documents(spark, folder)
    profiles = learn_profiles(docs.filter(fold(F.col("doc_id")) != 0))
    return identify(docs, profiles).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score"
    )
