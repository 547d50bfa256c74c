"""Five hand-worked rows over two batches: every stage and read checked against hand values.

Batch 1 uses English headers, batch 2 snake-case headers mapped to the same fields.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera.operators import finals as finals_op
from tessera.operators import normalize as norm_op
from tessera.operators import partials as partials_op
from tests import tables

FIELDS_1 = {"Date": 8, "Amount": 9, "Gender": 3, "Age": 5, "Region": 11, "Category": 12,
            "Customer": 6, "Order": 7, "Status": 10}
FIELDS_2 = {"order_date": 8, "amount": 9, "sex": 3, "age": 5, "area": 11, "type": 12,
            "cust": 6, "order_no": 7, "state": 10}


def _row(keys, values):
    return dict(zip(keys, values))


@pytest.fixture(scope="module")
def example(spark):
    k1, k2 = list(FIELDS_1), list(FIELDS_2)
    rows = tables.stored_rows(spark, [
        (1, 1, _row(k1, ["2024-01-05", "100.00", "Male", "25", "North", "Books", "c1", "o1", "pending"])),
        (2, 1, _row(k1, ["2024-01-05", "50.00", "Male", "25", "North", "Toys", "c1", "o1", "Pending"])),
        (3, 1, _row(k1, ["2024-02-10", "30", "female", "37", "South", "Books", "c2", "o2", "done"])),
        (4, 1, _row(k1, ["", "20.5", "F", "101", "???", "Books", "c3", "o3", "pending"])),
        (5, 2, _row(k2, ["2024-02-11", "70", "female", "37", "South", "Books", "c2", "o2", "done"])),
    ])
    batches = tables.batches(spark, [(1, 10, "Succeeded"), (2, 10, "Mapped")])
    maps = tables.mappings(
        spark, [(1, c, f) for c, f in FIELDS_1.items()] + [(2, c, f) for c, f in FIELDS_2.items()]
    )
    datasets = tables.datasets(spark, [(10, 7)])
    norm = norm_op.normalize_with_flags(rows, batches, maps)
    finals = finals_op.final_metrics(partials_op.partial_metrics(norm))
    return {"norm": norm, "finals": finals, "datasets": datasets}


JAN, FEB, SENTINEL = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(1900, 1, 1)


def _finals(example):
    return {
        (r.metric_key, r.bucket, r.period): r.value for r in example["finals"].collect()
    }


def test_final_values(example):
    got = _finals(example)
    d = Decimal
    expected = {
        (0, None, JAN): d("150"), (0, None, FEB): d("100"), (0, None, SENTINEL): d("20.5"),
        (9, None, JAN): d("150"), (9, None, FEB): d("100"), (9, None, SENTINEL): d("20.5"),
        (1, None, JAN): d("1"), (1, None, FEB): d("2"), (1, None, SENTINEL): d("1"),
        (2, None, JAN): d("1"), (2, None, FEB): d("2"), (2, None, SENTINEL): d("1"),
        (3, None, JAN): d("75"), (3, None, FEB): d("50"), (3, None, SENTINEL): d("20.5"),
        (6, None, JAN): d("2"), (6, None, SENTINEL): d("1"),
        (8, "Books", JAN): d("1"), (8, "Books", FEB): d("2"), (8, "Books", SENTINEL): d("1"),
        (8, "Toys", JAN): d("1"),
        (10, "North", SENTINEL): d("0.3333"), (10, "South", SENTINEL): d("0.6667"),
        (11, "20-29", SENTINEL): d("1"), (11, "30-39", SENTINEL): d("2"),
        (12, "male", SENTINEL): d("0.25"), (12, "female", SENTINEL): d("0.5"), (12, "f", SENTINEL): d("0.25"),
    }
    assert got == expected


def test_additive_metrics_do_not_depend_on_batching(spark, example):
    """Putting all five rows in one batch keeps revenue, average, pending and categories."""
    norm = example["norm"].withColumn("batch_id", example["norm"].batch_id * 0 + 1)
    merged = finals_op.final_metrics(partials_op.partial_metrics(norm))
    one = {(r.metric_key, r.bucket, r.period): r.value for r in merged.collect()}
    two = _finals(example)
    for key, value in two.items():
        if key[0] in (0, 3, 6, 8, 9):
            assert one[key] == value


@pytest.mark.parametrize("metric", partials_op.STAGE_ONE_METRICS)
def test_one_metric_alone_has_the_rows_it_has_among_all(example, metric):
    alone = finals_op.final_metrics(partials_op.partial_metrics(example["norm"], metrics=(metric,))).collect()
    among_all = example["finals"].filter(f"metric_key = {metric}").collect()
    assert alone and sorted(alone, key=repr) == sorted(among_all, key=repr)
