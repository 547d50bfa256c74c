"""Rows that share doc_id or have none are told apart everywhere; counts and targets against plain Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, language_id, mixing, near_dedup, personal_data, quality
from tests.llm.conftest import prose

# Made up for the test: addresses and numbers of nobody.
PRIVATE = [
    "write to ann@example.org or bob.b@mail.example.com today",
    "host 10.0.0.1 and 300.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-0199",
    "nothing to hide in this text at all",
    None,
    "",
]
SCHEMA = "doc_id bigint, text string, lang string, source string, _row string, kept string, shared string"


@pytest.fixture(scope="module")
def twins(spark):
    """Different texts with one doc_id or none, and columns named like those the operators use."""
    texts = [*PRIVATE, *(prose(i, 60) for i in range(12))]
    rows = [(7 if i % 2 else None, t, "en", "s", f"r{i}", "k", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_registered_personal_data_counts(spark, tmp_path):
    spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data.personal_data(spark, str(tmp_path)).collect()}
    assert found == {0: (2, 0, 0, 0), 1: (0, 1, 1, 1), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}


def test_forms_that_no_rule_knows_are_added(spark):
    known = [f"mail me: user{i}@host{i}.com or tel +1 555 {1000 + i} {200 + i % 700}" for i in range(300)]
    plain = [f"the sum of {i}000{i} and {i * 7}2345{i} items in 2019-{i % 12 + 1}-11 {i}" for i in range(300)]
    hidden = ["mail me: someone (at) example (dot) com now", "or tel 1 555 2345 678 please"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*known, *plain, *hidden])], "doc_id bigint, text string")
    added = {r.doc_id: r.added for r in personal_data.find_personal_data(docs).filter(F.size("added") > 0).collect()}
    assert {600, 601} <= added.keys()
    assert sum(300 <= i < 600 for i in added) < 0.05 * len(plain)


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    used, assemble = [], personal_data.assemble
    monkeypatch.setattr(personal_data, "assemble", lambda rows: used.append(rows) or assemble(rows))
    value = F.struct(F.col("id").cast("string").alias("value"), F.lit(0).alias("start"))
    facts = [(F.col("id") % 3).cast("double").alias(name) for name in personal_data.FEATURES]
    label = (F.col("id") % 3 == 0).cast("double").alias("label")
    personal_data.train(spark.range(12_000).select(F.col("id").alias("row"), value.alias("candidate"), label, *facts))
    assert sum(rows.agg(F.sum("weight")).first()[0] for rows in used) == 12_000


def test_redaction_keeps_rows_apart(twins):
    clean = personal_data.redact(twins)
    assert clean.columns == twins.columns
    before = {r._row: r for r in twins.collect()}
    after = {r._row: r for r in clean.collect()}
    assert after.keys() == before.keys()
    assert after["r0"].text == "write to <email> or <email> today"
    assert after["r1"].text == "host <ip> and 300.1.1.1, card <card>, call <phone>"
    assert all(after[k] == before[k] for k in before if k not in ("r0", "r1"))


def test_every_stage_keeps_clean_rows_and_their_columns(twins):
    every = rows_of(twins)
    blank = {"r3", "r4"}
    for drop, gone in ((language_id.drop_unidentified, blank), (exact_dedup.drop_copies, 1), (near_dedup.drop_near_copies, 1)):
        left = drop(twins)
        assert left.columns == twins.columns
        missing = {r[4] for r in every - rows_of(left)}
        assert missing == gone if isinstance(gone, set) else len(missing) == gone and missing < blank
        assert not rows_of(left) - every
    mixed = mixing.take_words(twins)
    assert mixed.columns == twins.columns and {r._row for r in mixed.collect()} <= {r[4] for r in every}


def test_cleaning_keeps_repeated_rows(twins):
    doubled = twins.union(twins)
    judged = quality.judge(doubled)
    clean = quality.clean_documents(doubled)
    assert clean.columns == twins.columns and clean.count() == judged.filter("kept").count() > 12


@pytest.mark.parametrize("size", [1025, 1500, 2049, 5000])
def test_mix_reaches_its_targets(spark, size):
    docs = spark.createDataFrame([(1, "w " * size, "a"), (2, "w " * 40_000, "b"), (3, "w " * 9000, "c")], "doc_id bigint, text string, source string")
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    found = mixing.word_spans(docs).select("doc_id", "size", "target", taken.alias("taken")).collect()
    total, weights = size + 49_000, {1: 3, 2: 1, 3: 2}
    sizes = {1: size, 2: 40_000, 3: 9000}
    left, free, target = 1.5 * total, {1, 2, 3}, {}
    while free:
        share = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        full = {i for i in free if share[i] >= 2 * sizes[i]}
        target |= {i: 2 * sizes[i] for i in full} if full else share
        left -= sum(2 * sizes[i] for i in full)
        free = free - full if full else set()
    for r in found:
        assert abs(r.target - target[r.doc_id]) < 1e-6
        assert abs((r.taken or 0) - r.target) <= 1
