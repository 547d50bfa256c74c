"""Hard negatives against scoring every anchor with every row."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, row string, score int"


def floored(vector):
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def scored_in_full(rows, every, positives, negatives):
    usable = [
        (i, vec_id, label, floored(vector))
        for i, (vec_id, label, vector) in enumerate(rows)
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = Counter()
    for anchor, anchor_id, label, own in usable:
        if anchor_id % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v)), j, i, other) for i, j, other, v in usable if i != anchor)
        near = [s for s in scores if s[3] == label][:positives]
        for score, positive_id, _, _ in near:
            hard = [s for s in scores if s[3] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            for rank, (other, negative_id, _, _) in enumerate(hard, 1):
                found[anchor_id, positive_id, rank, negative_id, -score, -other] += 1
    return found


def test_mined_rows_are_those_of_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 40)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.2) for _ in range(70)] for _ in range(5)]
    rows = []
    for i in range(600):
        centre = centres[rng.randrange(5)]
        rows.append((i, rng.randrange(3), [c + rng.gauss(0, 0.08) for c in centre]))
    rows += [(1000 + i, i % 2, rows[5][2]) for i in range(90)]  # many copies of one vector
    rows += [rows[7], (2000, None, rows[1][2]), (2010, 1, None), (2020, 1, [0.5, None]), (2030, 1, [float("nan")] * 70)]
    rows += [(None, 1, rows[2][2]), (2040, 2, [float("inf")]), (2050, 2, []), (2060, 2, [0.9, -0.9]), (2070, 1, [0.0] * 70)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA).repartition(3)
    found = Counter(map(tuple, hard_negatives.mine(table, 10, 4, 3).collect()))
    assert found == scored_in_full(rows, 10, 4, 3) and found
    assert hard_negatives.mine(table.limit(0)).count() == 0


def test_intervals_hold_the_score():
    rng = np.random.default_rng(4)
    units = rng.integers(-300, 300, (500, 90))
    signs = hard_negatives.signs_for(90)
    turned = hard_negatives.rotate(units, signs)
    assert np.array_equal(turned @ turned[0], units @ units[0] * signs.shape[1] ** 2)
    along = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
    beside = np.sqrt((turned**2).sum(1) - along**2)
    codes = [c.tobytes() for c in np.packbits(turned > 0, axis=1)]
    zero = np.zeros(500, np.int64)
    table = {"row": zero, "vec_id": zero, "label": zero, "along": along, "beside": beside}
    table |= {"units": pa.array([u.astype("<i2").tobytes() for u in units]), "code": pa.array(codes)}
    rows = hard_negatives.Rows(pa.table(table), "<i2")
    for i in range(40):
        lower, upper = rows.intervals(turned[i])
        score = units @ units[i]
        assert (lower <= score).all() and (score <= upper).all()
