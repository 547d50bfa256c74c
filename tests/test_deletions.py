"""Deletion requests against a sequential replay written in plain Python."""

from __future__ import annotations

import datetime as dt
from tests import tables

REQ_SCHEMA = "request_id bigint, user_id bigint, batch_id bigint, dataset_id bigint, requested_at timestamp"


def _replay(requests, owners, batch_dataset):
    """Apply requests one by one in (requested_at, request_id) order."""
    deleted_ds, deleted_b, out = set(), set(), {}
    for rid, user, batch, ds, at in sorted(requests, key=lambda r: (r[4], r[0])):
        if batch is not None:
            target_ds = batch_dataset.get(batch)
            exists = batch in batch_dataset and batch not in deleted_b and target_ds not in deleted_ds
            owner = owners.get(target_ds)
        else:
            exists = ds in owners and ds not in deleted_ds
            owner = owners.get(ds)
        if not exists:
            out[rid] = (False, "not_found")
        elif owner is None or owner != user:
            out[rid] = (False, "not_owner")
        else:
            out[rid] = (True, None)
            if batch is not None:
                deleted_b.add(batch)
            else:
                deleted_ds.add(ds)
    return out


def test_column_upsert_keeps_newest(spark):
    from tessera.operators.catalogue import upsert_columns

    schema = "column_id bigint, batch_id bigint, source_name string, data_type string, sample_value string, " \
             "created_at timestamp, updated_at timestamp"
    t0, t1 = tables.T0, tables.T0 + dt.timedelta(hours=1)
    current = spark.createDataFrame([(1, 5, "a", "text", "x", t0, t0), (2, 5, "b", "number", "1", t0, t1)], schema)
    incoming = spark.createDataFrame([(3, 5, "a", "number", "2", t1, t1), (4, 5, "b", "text", "y", t0, t0)], schema)
    got = {(r.batch_id, r.source_name): (r.column_id, r.data_type) for r in upsert_columns(current, incoming).collect()}
    assert got == {(5, "a"): (3, "number"), (5, "b"): (2, "number")}
