"""Erasure, yearly customers, mapping repair, quarantine and column suggestions on small tables with known answers."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tessera.operators import catalogue as cat
from tests import tables as T
from tests.conftest import folder

ERASURES = "request_id bigint, dataset_id bigint, customer_id string, requested_at timestamp"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row = row, [i] + [0] * len(b)
        for j, y in enumerate(b, 1):
            row[j] = min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (x != y))
    return row[-1]


def test_closest_column_for_unknown_names(spark):
    names = ["Amount", "amounts", "客戶編號", "B"]
    columns = spark.createDataFrame([(i, 1, c, None, None, T.T0, T.T0) for i, c in enumerate(names)], T.COLUMNS_SCHEMA)
    asked = [("Amuont", 9), ("客戶", 6), ("", 1), (None, 2), ("AMOUNT", 3), ("Amuont", 4), ("c", 5)]
    requests = spark.createDataFrame(
        [(1, 1, 7, T.T0, asked), (2, 2, 7, T.T0, [("x", 1)]), (3, 1, 7, T.T0, [("B", 1)]), (4, 9, 7, T.T0, [("B", 1)])], T.REQUESTS_SCHEMA
    )
    batches = T.batches(spark, [(1, 10, "Mapped"), (2, 10, "Pending")])
    found = cat.suggest_column_corrections(requests, batches, columns).collect()
    expected = {(2, "x"): (None, None)}
    for name in ("Amuont", "客戶", "c"):
        expected[1, name] = min((edits(name.lower(), c.lower()), c) for c in names)[::-1]
    assert {(r.request_id, r.source_column): (r.suggested_column, r.edits) for r in found} == expected
    assert len(found) == len(expected)
