"""Python workers outlive their tasks, so none are started without need."""

from __future__ import annotations

import pyarrow as pa

from tessera.llm import mixing


def test_small_tables_start_no_python_workers(spark):
    table = mixing.small_table(spark, [(1, None), (2, "b")], {"n": pa.int32(), "name": pa.string()})
    assert [tuple(r) for r in table.collect()] == [(1, None), (2, "b")]
    assert "PythonRDD" not in table._jdf.queryExecution().toRdd().toDebugString()
