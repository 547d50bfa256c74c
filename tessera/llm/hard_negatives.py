"""Find rows of another label that score almost as high against an anchor as its true neighbours.

Vectors are scored by the inner product of their components in 256ths, as integers. Each vector
also has a code of one bit per dimension: the signs after a rotation. With it are stored how much of
the vector lies along its code and how much beside it. Counting bits of the code under the bits of
the rotated anchor gives the part of the score along the code; the Cauchy-Schwarz inequality limits
the part beside it. So each score has an interval that surely holds it, and only vectors whose
interval reaches the best ones found are scored as integers. Results are exact.

Every anchor meets every row, in blocks: a task has some thousand rows and some hundred anchors, and
keeps the first few rows of each anchor.

Rows with a null label, a null vector, or a null or non-finite component take no part. Shorter
vectors count as filled up with zeros. Equal scores come by ascending vec_id. Rows are kept apart,
also with equal or no vec_id; an anchor never meets its own row. An empty table gives no rows. Other
columns are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import working_table

UNIT = 256
POSITIVES = 5
NEGATIVES = 3
ANCHOR_EVERY = 50
# A hard negative scores 50 to 95 hundredths of what the positive does.
LEAST_PERCENT, MOST_PERCENT = 50, 95

ROW_BLOCK = 8192
ANCHOR_BLOCK = 1024
# Bits to which the components of a rotated anchor are rounded.
ANCHOR_BITS = 6
SEED = 11
# Rows that are scored to find what others must beat.
TRIED = 64

CODED = "row bigint, vec_id bigint, label bigint, units binary, code binary, along double, beside double"
NEAR = "anchor bigint, anchor_id bigint, row bigint, vec_id bigint, score bigint"
HARD = "anchor bigint, goal bigint, row bigint, vec_id bigint, score bigint"


def usable(vector: Column) -> Column:
    """True for a vector whose components are all finite."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def signs_for(dimensions: int) -> np.ndarray:
    """The random signs of a rotation of at least ``dimensions``: two rows, as long as a power of two."""
    width = max(64, 1 << (dimensions - 1).bit_length())
    return np.random.default_rng(SEED).choice([-1.0, 1.0], (2, width))


def rotate(units: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """``units`` turned by signs and Hadamard steps, and longer by the factor ``signs.shape[1]``.

    Only whole numbers are added, so all machines get the same result.
    """
    width = signs.shape[1]
    turned = np.zeros((len(units), width))
    turned[:, : units.shape[1]] = units
    for sign in signs:
        turned *= sign
        step = 1
        while step < width:
            pairs = turned.reshape(len(units), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(-1, width)
            step *= 2
    return turned


def encode_vectors(vectors: DataFrame, dimensions: int, unit_type: str) -> DataFrame:
    """Number the rows of ``vectors`` (vec_id, label, embedding) and add integer components and codes."""
    signs = signs_for(dimensions)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            vectors = batch.column("embedding")
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            units = np.zeros((len(vectors), dimensions))
            units[np.arange(dimensions) < lengths[:, None]] = np.floor(UNIT * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
            turned = rotate(units, signs)
            along = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
            beside = np.sqrt(np.maximum((turned**2).sum(1) - along**2, 0))
            codes = np.packbits(turned > 0, axis=1)
            columns = [
                pa.array(np.arange(row, row + len(vectors))),
                batch.column("vec_id"),
                batch.column("label"),
                pa.array([u.tobytes() for u in units.astype(unit_type)], pa.binary()),
                pa.array([c.tobytes() for c in codes], pa.binary()),
                pa.array(along),
                pa.array(beside),
            ]
            row += len(vectors)
            yield pa.RecordBatch.from_arrays(columns, ["row", "vec_id", "label", "units", "code", "along", "beside"])

    return vectors.mapInArrow(encoded, CODED)


def matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


class Rows:
    """A block of coded rows that anchors are compared with."""

    def __init__(self, table: pa.Table, unit_type: str):
        self.row, self.vec_id, self.label, self.along, self.beside = (
            table.column(c).to_numpy() for c in ("row", "vec_id", "label", "along", "beside")
        )
        self.units = matrix(table.column("units"), unit_type).astype(np.int64)
        self.codes = np.ascontiguousarray(matrix(table.column("code"), "<u8").T)
        self.ones = np.bitwise_count(self.codes).sum(0, dtype=np.int64)

    def intervals(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bound of the score of each row against a rotated anchor."""
        width = len(turned)
        least = turned.min()
        step = max((turned.max() - least) / (2**ANCHOR_BITS - 1), 1e-9)
        levels = np.round((turned - least) / step).astype(np.uint8)
        rounded = least + step * levels
        under = np.zeros(len(self.row), np.int64)
        for bit in range(ANCHOR_BITS):
            plane = np.packbits(levels >> bit & 1).view("<u8")
            for codes, word in zip(self.codes, plane):
                under += np.bitwise_count(codes & word).astype(np.int64) << bit
        # The anchor's share along each code, up to its own rounding.
        shared = (2 * (least * self.ones + step * under) - rounded.sum()) / np.sqrt(width)
        off = np.linalg.norm(turned - rounded)
        length = np.linalg.norm(turned)
        rest = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(shared) - off, 0) ** 2, 0))
        margin = self.along * off + self.beside * rest + 1e-9 * length * (self.along + self.beside)
        return (self.along * shared - margin) / width**2 - 1e-6, (self.along * shared + margin) / width**2 + 1e-6

    def first(self, units: np.ndarray, turned: np.ndarray, allowed: np.ndarray, most: int, windows: list[tuple[float, float]]):
        """For each window (least, limit), the ``most`` highest-scoring of the ``allowed`` rows with a score in it.

        ``units`` and ``turned`` are an anchor before and after the rotation. Returns places and scores.
        """
        lower, upper = self.intervals(turned)
        # The most promising rows are scored first: others must be able to beat them.
        promising = np.where(allowed & (lower <= max(limit for _, limit in windows)), lower + upper, -np.inf)
        tried = np.argpartition(promising, -TRIED)[-TRIED:] if len(promising) > TRIED else np.arange(len(promising))
        tried_scores = self.units[tried[promising[tried] > -np.inf]] @ units
        left = np.zeros(len(allowed), bool)
        for least, limit in windows:
            inside = np.sort(tried_scores[(tried_scores >= least) & (tried_scores <= limit)])
            left |= (upper >= (inside[-most] if len(inside) >= most else least)) & (lower <= limit)
        left = np.flatnonzero(left & allowed)
        scores = self.units[left] @ units
        found = []
        for least, limit in windows:
            inside = np.flatnonzero((scores >= least) & (scores <= limit))
            if len(inside) > most:
                inside = inside[scores[inside] >= np.partition(scores[inside], -most)[-most]]
            order = inside[np.lexsort((self.row[left[inside]], self.vec_id[left[inside]], -scores[inside]))[:most]]
            found.append((left[order], scores[order]))
        return found


def in_blocks(coded: DataFrame, anchors: DataFrame, compare, schema: str) -> DataFrame:
    """``compare(rows, anchors)`` for every block of rows with every block of anchors."""
    row_blocks = max(1, -(-coded.count() // ROW_BLOCK))
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))

    def block(of: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    rows = coded.withColumn("_rows", block("row", row_blocks)).withColumn("_anchors", every(anchor_blocks))
    asked = anchors.withColumn("_of_anchors", block("anchor", anchor_blocks)).withColumn("_of_rows", every(row_blocks))
    return rows.groupBy("_rows", "_anchors").cogroup(asked.groupBy("_of_rows", "_of_anchors")).applyInArrow(compare, schema)


def first_rows(met: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` highest-scoring rows of each key, with ``rank``; equal scores by vec_id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id", "row")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine(vectors: DataFrame, anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of every row of ``vectors`` (vec_id, label, embedding) whose vec_id ``anchor_every`` divides.

    An anchor's positives are the highest-scoring other rows of its label. For each, the
    highest-scoring rows of another label with 50% to 95% of its score are returned: anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    own = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable(F.col("embedding"))
    )
    largest = F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double")))))
    dimensions, reach = own.agg(F.max(F.size("embedding")), largest).first()
    dimensions, reach = dimensions or 1, UNIT * (reach or 0) + 1
    unit_type = next((kind for kind, most in (("<i2", 2**15), ("<i4", 2**31)) if reach < most), "<i8")
    signs = signs_for(dimensions)
    coded = working_table(encode_vectors(own, dimensions, unit_type), "coded-vectors")
    anchors = coded.filter(F.col("vec_id") % anchor_every == 0).select(
        F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("units").alias("anchor_units")
    )

    def compare_labels(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(asked):
            block, units = Rows(rows, unit_type), matrix(asked.column("anchor_units"), unit_type).astype(np.int64)
            for i, (own_units, turned) in enumerate(zip(units, rotate(units, signs))):
                anchor, anchor_id, label = (asked.column(c)[i].as_py() for c in ("anchor", "anchor_id", "anchor_label"))
                alike = (block.label == label) & (block.row != anchor)
                [(places, scores)] = block.first(own_units, turned, alike, positives, [(-np.inf, np.inf)])
                found += zip([anchor] * len(places), [anchor_id] * len(places), block.row[places], block.vec_id[places], scores)
        return as_table(found, ["anchor", "anchor_id", "row", "vec_id", "score"])

    near = first_rows(in_blocks(coded, anchors, compare_labels, NEAR), ["anchor"], positives)
    near = working_table(near, "positives")
    wanted = near.groupBy("anchor").agg(F.sort_array(F.collect_set("score")).alias("goals"))

    def compare_others(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(asked):
            block, units = Rows(rows, unit_type), matrix(asked.column("anchor_units"), unit_type).astype(np.int64)
            for i, (own_units, turned) in enumerate(zip(units, rotate(units, signs))):
                anchor, label, goals = (asked.column(c)[i].as_py() for c in ("anchor", "anchor_label", "goals"))
                windows = {goal: (-(-LEAST_PERCENT * goal // 100), MOST_PERCENT * goal // 100) for goal in goals if goal >= 0}
                if not windows:
                    continue
                hard = block.first(own_units, turned, block.label != label, negatives, list(windows.values()))
                for goal, (places, scores) in zip(windows, hard):
                    found += zip([anchor] * len(places), [goal] * len(places), block.row[places], block.vec_id[places], scores)
        return as_table(found, ["anchor", "goal", "row", "vec_id", "score"])

    met = in_blocks(coded, anchors.join(wanted, "anchor"), compare_others, HARD)
    hard = first_rows(met, ["anchor", "goal"], negatives).select(
        "anchor", "goal", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    pairs = near.select("anchor", "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("goal"))
    return pairs.join(hard, ["anchor", "goal"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("goal").alias("positive_score"), "negative_score"
    )


def as_table(rows: list[tuple], names: list[str]) -> pa.Table:
    values = np.array(rows, np.int64).reshape(-1, len(names))
    return pa.table({name: pa.array(column) for name, column in zip(names, values.T)})
