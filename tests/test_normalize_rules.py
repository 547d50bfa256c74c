"""Edge values of the value normalisers and of CSV splitting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tessera.functions import normalize as N


def _apply(spark, fn, values, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r.out for r in df.select(fn(F.col("v")).alias("out")).collect()]


def test_dates(spark):
    bad = ["2024-02-30", "2024-2-3", " 2024-01-01", "1899-12-31", "2101-01-01", "", "2024-01-01\n", None]
    assert _apply(spark, N.safe_date, bad) == [None] * len(bad)
    assert _apply(spark, N.safe_date, ["1900-01-01", "2100-12-31"]) == [dt.date(1900, 1, 1), dt.date(2100, 12, 31)]


def test_amounts(spark):
    bad = ["1,200", "$5", "1e3", ".5", "5.", "+3", "", "N/A", "１２", None]
    assert _apply(spark, N.safe_amount, bad) == [None] * len(bad)
    assert _apply(spark, N.safe_amount, [" 12.50 ", "-3", "1.123456785"]) == [
        Decimal("12.5"), Decimal("-3"), Decimal("1.12345679")
    ]


def test_ages(spark):
    assert _apply(spark, N.safe_age, ["0", "100", "101", "-1", " 25 ", "25.0", "99999999999"]) == [
        0, 100, None, None, None, None, None
    ]
    assert _apply(spark, N.loose_age, [" 25 ", "250", "99999999999"]) == [25, 250, None]
    assert _apply(spark, N.age_band, [0, 100, 37, None], "int") == ["0-9", "100-109", "30-39", None]


def test_regions(spark):
    assert _apply(spark, N.clean_region, ["???", "123", "12-3", "台北", "São", "東京1", " North"]) == [
        None, None, None, "台北", "São", "東京1", " North"
    ]


def test_lower_not_trimmed(spark):
    assert _apply(spark, N.lower_or_null, ["PENDING", " pending", ""]) == ["pending", " pending", None]
