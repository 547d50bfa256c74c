"""Stateful jobs and streaming forms against direct computations and plain-Python models."""

from __future__ import annotations

import tempfile

import pytest

from tessera.plans import  metrics, oracle
from tests import tables as T
from tests.conftest import duck_for, folder


def _same(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


@pytest.fixture(scope="module")
def small():
    return folder("sf0.001")


def test_approximate_counts_within_five_percent(spark):
    path = folder("sf0.01")
    approx = {(r.dataset_id, r.period_month): (r.customers_approx, r.orders_approx)
              for r in metrics.approx_customer_counts(spark, path).collect()}
    sql = oracle.sql_for("normalize_rows")
    exact = duck_for(path).execute(
        f"SELECT dataset_id, period_month, count(DISTINCT customer_id), count(DISTINCT order_id) "
        f"FROM ({sql}) WHERE customer_id IS NOT NULL OR order_id IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(exact) == len(approx)
    for dataset_id, month, customers, orders in exact:
        got_c, got_o = approx[(dataset_id, month)]
        assert abs(got_c - customers) <= 0.05 * customers
        assert abs(got_o - orders) <= 0.05 * orders
