"""Queries over stored rows keep the rows themselves out of memory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.llm import mixing
from tessera.sources.tables import join_batches


@pytest.fixture
def no_broadcast(spark):
    """Tables about batches that are too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def sorted_columns(df) -> str:
    """What the plan of ``df`` sorts rows by, with the columns that these rows have."""
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.initialPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    found, left = [], [plan]
    while left:
        node = left.pop()
        if node.getClass().getSimpleName() == "SortExec":
            found.append(node.output().mkString(" "))
        children = node.children()
        left += [children.apply(i) for i in range(children.size())]
    return " ".join(found)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_a_large_batch_is_dealt_over_tasks(spark, how):
    rows = spark.range(1000).selectExpr("id as row_id", "id div 1000 + 1 as batch_id")
    batches = spark.createDataFrame([(1, 10), (2, 20)], "batch_id bigint, dataset_id bigint")
    found = join_batches(rows, batches, how).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.row_id for r in found) == list(range(1000))
    assert len({r.task for r in found}) > 1


def test_texts_are_not_sorted_to_cut_them(spark, no_broadcast):
    docs = spark.range(40).selectExpr("id as doc_id", "repeat(concat('w', id, ' '), 50) as text", "'a' as source")
    mixed = mixing.take_words(docs)
    assert mixed.count() > 0
    assert "text#" not in sorted_columns(mixed)
