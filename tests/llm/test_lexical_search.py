"""Ranks and scores of the lexical search against scoring every document for every item."""

import math
import re
from collections import Counter

from tessera.llm import lexical_search
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, best):
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    length = sum(c.total() for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counted:
            score = 0
            for term, times in terms(text).items():
                if term in own:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1)))
                    m = 100 - 25 + (25 * own.total() * n_docs) // length
                    score += times * weight * ((1000000000 * own[term]) // (1000 * own[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:best])]
    return Counter(rows)


def test_ranks_are_those_of_scoring_everything(spark, docs, texts, empty):
    common = [(100 + i, "the and of " + prose(i, 30, "w")[: 9 * i] + " Tail tail") for i in range(60)]
    same = [(200 + i, "ties ties tie the") for i in range(9)]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(common + same, "doc_id bigint, text string"))
    items = [(1, texts[5]), (2, "the AND of tail"), (3, "ties the"), (4, None), (5, "nowhere-found"), (6, "tail"), (6, "tail")]
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    expected = ranked([(r.doc_id, r.text) for r in every.collect()], items, 4)
    assert Counter(map(tuple, lexical_search.search(every, asked, 4).collect())) == expected
    assert lexical_search.search(empty, asked).count() == 0
    assert lexical_search.search(every, asked.limit(0)).count() == 0


def test_registered_search_over_odd_documents(spark, tmp_path, docs, texts):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items = [(i, (texts[i] or "")[:200]) for i in (3, 8, 43)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = lexical_search.best_documents(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = ranked([(r.doc_id, r.text) for r in docs.collect()], items, 20)
    assert Counter(map(tuple, found.collect())) == expected
