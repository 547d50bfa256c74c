"""Each operator against a brute-force version or a round trip, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (
    exact_dedup,
    language_id,
    language_model,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    sharding,
    toxicity,
)
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_shards_keep_copies_together_under_the_least_capacity(docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count() and sharding.shard_documents(empty, 4).count() == 0
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    groups = Counter()
    for r in docs.collect():
        groups[hashlib.sha256((r.text or "").encode()).hexdigest()] += len((r.text or "").encode()) + 1
    ordered = [groups[k] for k in sorted(groups)]

    def fits(capacity):
        shards, left = 1, capacity
        for size in ordered:
            if size > capacity:
                return False
            if size > left:
                shards, left = shards + 1, capacity
            left -= size
        return shards <= 4

    assert fits(max(sizes.values())) and not fits(max(sizes.values()) - 1)


def test_exact_copies(docs, empty):
    found = exact_dedup.find_copies(docs, block_bytes=64).collect()
    groups = {}
    for r in docs.collect():
        groups.setdefault(lowered(r.text), []).append(r.doc_id)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(found) == docs.count()
    for r in found:
        ids = by_digest[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.drop_copies(empty).count() == 0


def test_blocks_whose_codes_collide_have_names_of_their_own(spark):
    rows = [(i, bytes([i % 50, i % 7])) for i in range(400)] + [(400, b"")]
    blocks = spark.createDataFrame(rows, "row int, block binary")
    for code in (None, F.length("block"), F.xxhash64("block") % 20):
        names = {r.row: r.name for r in exact_dedup.name_blocks(blocks, code).collect()}
        assert len(names) == len(rows) == exact_dedup.name_blocks(blocks, code).count()
        assert len(set(names.values())) == len({b for _, b in rows}) == len({(names[i], b) for i, b in rows})


def test_copies_are_dropped_by_row(spark):
    one, two, three = prose(1, 40), prose(2, 40), prose(3, 40)
    rows = [(None, one), (None, one), (7, two), (7, three), (9, two), (None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    order = lambda left: sorted(map(tuple, left.collect()), key=str)
    assert order(exact_dedup.drop_copies(table)) == sorted([(None, one), (7, three), (9, two), (None, None)], key=str)
    assert order(near_dedup.drop_near_copies(table)) == sorted([(None, one), (7, two), (7, three), (None, None)], key=str)


def test_near_copies_match_all_pairs(docs, texts, empty):
    found = {r.doc_id: r.class_id for r in near_dedup.near_classes(docs).collect() if r.doc_id is not None}

    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    shingles = {i: runs(t) for i, t in texts.items()}
    for i, a in shingles.items():
        for j, b in shingles.items():
            alike = bool(a) and len(a & b) >= 0.8 * len(a | b)
            assert not alike or found[i] == found[j]
    assert len(set(found.values())) == len(texts) - 4  # 30, 31 and 32 join others, and 41 joins 40
    assert near_dedup.drop_near_copies(empty).count() == 0


def test_near_copies_in_a_large_family(spark):
    # Texts made up from one template; most pairs are about as alike as the limit asks.
    template, rng = prose(5, 300).split(), np.random.default_rng(3)
    texts = {}
    for i in range(400):
        own = list(template)
        for at in rng.choice(300, 3, replace=False):
            own[at] = f"filled{i}x{at}"
        texts[i] = own
    table = spark.createDataFrame([(i, " ".join(own)) for i, own in texts.items()], "doc_id bigint, text string")
    found = {r.doc_id: r for r in near_dedup.near_classes(table).collect()}
    runs = {i: {tuple(own[k : k + 5]) for k in range(296)} for i, own in texts.items()}
    links, root = Counter(), {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()} if old != new else root
    assert sum(links.values()) > 20_000
    assert {i: found[i].links for i in texts} == {i: links[i] for i in texts}
    assert {i: found[i].class_id for i in texts} == root


def test_packing_round_trip(docs, empty, tmp_path):
    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 256).collect()
    pieces = Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows)
    expected = Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 256):
            own = np.array(ids[at : at + 256], "<u4")
            expected[r.doc_id, at, len(own), zlib.crc32(own.tobytes())] += 1
    assert pieces == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 256) + 2
    assert packing.pack_documents(empty, path).count() == 0


def test_words_forgotten_and_looked_up_again_have_the_same_tokens(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    ids = packing.WordIds(packing.tokenizer_file())
    texts = ["The cat, the Dog.", "", "naïve café 12.5 the", "a\nb  c the cat,", "The cat, the Dog."]
    for text in texts * 2:
        expected = ids.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.of(text), "<u4").tolist() == expected


def test_mixing_meets_its_targets(docs, empty):
    rows = mixing.word_spans(docs, block_words=16).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        own = sum(s.end - s.start for s in r.spans or [])
        assert own <= 2 * r.size
        taken[r.source] += own
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = mixing.take_words(docs)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r.text)) for r in mixed.filter("doc_id <> 5").collect())
    assert words == sum(s.end - s.start for r in rows if r.doc_id not in (5, None) for s in r.spans or [])
    assert mixing.take_words(empty).count() == 0
    assert sorted(mixing.permute(np.arange(1000), 1000, 5)) == list(range(1000))
    assert (mixing.permute(mixing.permute(np.arange(77), 77, 9), 77, 9, back=True) == np.arange(77)).all()


def test_mixing_keeps_rows_with_the_same_or_no_id_apart(spark):
    texts = [(None, prose(1, 30)), (None, prose(2, 900)), (None, None), (7, prose(3, 2000)), (7, prose(4, 10)), (8, prose(5, 50))]
    table = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id bigint, text string, source string")
    taken = Counter(w for r in mixing.take_words(table).collect() for w in WORD.findall(r.text))
    spans = mixing.word_spans(table).collect()
    assert sum(taken.values()) == sum(s.end - s.start for r in spans for s in r.spans or [])
    # the target is one and a half times the source: every word once, and half of them again
    held = Counter(w for _, t in texts for w in (t or "").split())
    assert all(held[w] <= taken[w] <= 2 * held[w] for w in held) and taken.keys() == held.keys()


def test_languages(spark, docs, empty):
    rows = [(i, prose(i, 40, "k" if i % 2 else "ü"), "kk" if i % 2 else "uu") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = language_id.learn_profiles(table.filter("doc_id < 40"))
    found = {r.doc_id: r.lang_pred for r in language_id.identify(table, profiles).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, profiles).collect()}
    assert odd[40] == odd[41] == odd[42] == ("und", 0.0)
    assert language_id.drop_unidentified(empty).count() == 0


def test_quality_counts(docs, empty):
    for r in quality.judge(docs).collect():
        assert r.kept <= (not r.base_failed)
    line = "all rights reserved by the made up company of this test"
    rows = [(i, f"{prose(i, 30)}\n{line}\n{prose(1000 + i, 5)}", "h") for i in range(40)] + [(99, line, "h")]
    table = docs.sparkSession.createDataFrame(rows, "doc_id bigint, text string, source string")
    verdict = {r.doc_id: r for r in quality.judge(table).collect()}
    assert not verdict[99].kept and all(verdict[i].kept and verdict[i].n_left == 35 for i in range(40))
    clean = quality.clean_documents(table).collect()
    assert len(clean) == 40 and not any(line in r.text for r in clean)
    assert quality.judge(empty).count() == 0


def test_long_shared_lines_are_removed(spark):
    # A licence paragraph made up for the test.
    licence = prose(1007, 60)
    rows = [(i, f"{prose(i, 80)}\n{licence}", "h") for i in range(40)] + [(99, f"{licence}\n{prose(99, 5)}", "h")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    verdict = {r.doc_id: (r.kept, r.n_left) for r in quality.judge(table).collect()}
    assert verdict == {i: (True, 80) for i in range(40)} | {99: (False, 5)}


def test_every_occurrence_of_a_shared_line_is_removed(spark):
    menu = "home news shop contact"
    rows = [(i, f"{prose(i, 30)}\n{menu}", "h") for i in range(40)]
    rows.append((99, "\n".join(f"{menu}\n{word}" for word in prose(99, 6).split()), "h"))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = quality.judge(table).filter("doc_id = 99").first()
    assert (found.base_failed, found.n_left, found.kept) == (False, 6, False)


def test_personal_data(spark, empty):
    # Made-up addresses and numbers for the test.
    text = "x😀 a.b@c.d_e@f.g tel +1 (459) 555-7415, ip 10.0.0.256 10.0.0.25 card 4406265717522066."
    table = spark.createDataFrame([(1, text), (2, None), (3, "1" * 5000 + "a" * 5000)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    values = [text[s.start : s.end] for s in found[1].rules]
    assert values == ["a.b@c.d", "_e@f.g", "10.0.0.25", "+1 (459) 555-7415"]
    assert not found[2].rules and not found[3].rules
    assert "a.b@c.d" not in personal_data.redact(table).filter("doc_id = 1").first().text
    assert personal_data.find_personal_data(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, docs, empty):
    # "grubword" stands for an insult in texts made up for this test.
    def text(i):
        words = prose(i, 60).split()
        for at in (7 + i % 5, 30 + i % 9) if i % 4 == 0 else ():
            words[at] = "grubword" + "xyz"[i % 3]
        return " ".join(words)

    tagger = toxicity.train_tagger([text(i) for i in range(200)], [int(i % 4 == 0) for i in range(200)])
    table = spark.createDataFrame([(i, text(i)) for i in range(200, 260)], "doc_id bigint, text string")
    for r in toxicity.tag_documents(table, tagger).collect():
        assert (r.score >= 0.5) == (r.doc_id % 4 == 0)
        assert all(text(r.doc_id)[s.start : s.end].startswith("grubword") for s in r.spans)
    assert toxicity.tag_documents(docs, tagger).filter("score < 0 or score > 1 or score is null").count() == 0
    assert toxicity.tag_documents(empty, tagger).count() == 0


def test_likelihoods(docs, empty):
    rows = {r.doc_id: r for r in language_model.score_texts(docs, "coalesce(doc_id % 5, 0) <> 1").collect()}
    tokens = [(r.doc_id, [*WORD.findall(lowered(r.text)), "\n"]) for r in docs.collect()]
    counts = Counter(w for i, own in tokens if (i or 0) % 5 != 1 for w in own)
    total = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for i, own in tokens:
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(w in counts for w in own))
        assert math.isclose(rows[i].base_score, sum(math.log10(counts[w] + 0.5) - total for w in own), rel_tol=1e-9)
        assert rows[i].score < 0
    assert language_model.score_texts(empty).count() == 0


def test_likelihood_model_is_fully_trained(docs):
    texts = docs.select("doc_id", "text").withColumn("training", F.lit(True))
    vocabulary = language_model.summarize(language_model.count_words(texts))
    encoded = language_model.encode(texts, vocabulary).cache()
    model, expected = language_model.train(encoded, vocabulary), language_model.train(encoded, vocabulary, 6, 4)
    assert model.emission.shape == expected.emission.shape and np.allclose(model.emission, expected.emission)
    assert toxicity.TURNS == 40


def test_prefixes_are_shortened_until_similar_texts_are_found():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.integers(1, 200, (50, 20, 4)), 2)[:, :, ::-1]
    sizes[0], sizes[1, :10] = 1, 1
    lengths = near_dedup.prefix_lengths(sizes, 5)
    found = 1 - (1 - near_dedup.SIMILARITY**lengths).prod(1)
    assert (found >= near_dedup.RECALL).all() and lengths.min() >= 5 and lengths.max() <= 8
    # a text shortens the prefixes that it shares with few others first
    assert lengths[1, :10].mean() < lengths[1, 10:].mean() and len({tuple(own) for own in lengths.tolist()}) > 40


def test_lines_of_copies_count_unless_left_out(spark):
    text = f"{prose(1, 40)}\n{prose(2, 40)}"
    table = spark.createDataFrame([(i, text, "h") for i in range(40)], "doc_id bigint, text string, source string")
    assert [r.kept for r in quality.judge(table).collect()] == [False] * 40
    assert [r.kept for r in quality.judge(table, copies=False).collect()] == [True] * 40
