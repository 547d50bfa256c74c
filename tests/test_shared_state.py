"""Jobs see what earlier jobs have stored: new mappings, deletions, and a rebuild from scratch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import normalize
from tessera.plans import catalogue
from tests import tables as T

def revenue(finals):
    return float(finals.filter("metric_key = 0").agg(F.sum("value")).first()[0] or 0)


def test_masked_rows_keep_all_but_personal_values(spark):
    rows = T.stored_rows(spark, [(1, 1, {"E-Mail (work)": "a@b.c", "NAME": "", "Note": "Ann", "Phone": None}), (2, 2, {"Name": "Ann"})])
    mapped = T.mappings(spark, [(1, "E-Mail work", 1), (1, "name", 0), (1, "Phone", 2), (1, "Note", 11), (2, "Name", 12)])
    found = {r.row_id: (r["values"], r.masked) for r in normalize.mask_personal_fields(rows, mapped).collect()}
    assert found == {
        1: ({"E-Mail (work)": None, "NAME": None, "Note": "Ann", "Phone": None}, 2),
        2: ({"Name": "Ann"}, 0),
    }


def test_dataset_requests_are_decided_in_order(spark):
    asked = [(5, 1, "a"), (4, 1, " \u3000"), (3, 1, "b"), (2, 0, "c"), (1, 1, "a"), (6, 2, "a"), (7, 1, None)]
    requests = spark.createDataFrame(
        [(i, u, n, T.T0) for i, u, n in asked], "request_id bigint, user_id bigint, name string, requested_at timestamp"
    )
    found = {r.request_id: r.reason for r in catalogue.create_datasets(requests).collect()}
    assert found == {1: None, 2: "bad_user", 3: None, 4: "blank_name", 5: "quota", 6: None, 7: "blank_name"}
