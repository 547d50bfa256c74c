"""Token ids and decoded texts against the tokenizer itself, on odd and on random texts."""

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import token_ids

# Made up for the test: white space of many kinds, invisible characters, and the special token as text.
ODD = [
    "a   x", "x   ", "  ", "", None, "\u3000 \xa0  y", "a\xa0   b  ", "!\x1c?\x1c  a", "\t a\r\n\r\n b's  c'll 12 3,4",
    "foo<|endoftext|> bar  <|endoftext|>x\n\n  y", "\x85  \x85 v", "a\u200b  \u200b b\ufeff   c",
]
LETTERS = " \t\n  abcZ1,'s!\xe9\u3000\xa0\x1c\x1f\x85\u200b\u180e\ufeff\u4f60\U0001f600"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_and_texts_are_those_of_the_tokenizer(spark, docs, empty):
    path = token_ids.tokenizer_file()
    rng = random.Random(5)
    texts = [*ODD, *("".join(rng.choices(LETTERS, k=rng.randint(1, 50))) for _ in range(3000))]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    every = made.union(docs.select("doc_id", "text"))
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in every.collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(decoded)))
    encoded = token_ids.encode_documents(every, path)
    found = token_ids.round_trip_digests(every, path).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    decoded = token_ids.decode_documents(encoded, path).collect()
    assert sorted((r.doc_id, r.text) for r in decoded if r.doc_id == 0) == sorted(
        (i, t or "") for i, t in every.collect() if i == 0
    )
    assert token_ids.round_trip_digests(empty, path).count() == 0


def test_ids_cut_inside_a_character_decode_to_a_replacement(spark):
    path = token_ids.tokenizer_file()
    ids = Tokenizer.from_file(path).encode("\U0001f9ff", add_special_tokens=False).ids
    assert len(ids) > 1
    assert token_ids.decode_ids(np.array(ids[:1]), token_ids.pieces(path)) == Tokenizer.from_file(path).decode(ids[:1])
