"""A few documents made up for the tests: copies, near copies, nulls, blanks, long and odd texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, name string"


def prose(seed: int, words: int, stem: str = "") -> str:
    rng = random.Random(seed)
    return " ".join(stem + "".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    found: dict[int, str | None] = {i: prose(i, 20 + 7 * i) for i in range(24)}
    long = found[20].split()
    found |= {30: found[3].upper(), 31: found[3], 32: " ".join([*long[:80], "changed", *long[81:]])}
    found |= {40: None, 41: "", 42: " \n\t ", 43: "É é 你好 😀\x00", 44: prose(99, 9000), 45: "x" * 30_000}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with a repeated row, a row without id, and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}" if i % 5 else None, len(t or ""), "x", "y") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
