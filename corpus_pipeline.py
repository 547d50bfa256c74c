"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it left, and its result is written to the
shared storage and read back, so a lost executor costs at most one stage. As ``docs`` is always such a
written table, a stage first removes the working tables of those before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.common import WRITTEN, read_documents, remove_tables
from tessera.llm.exact_dedup import drop_copies
from tessera.llm.language_id import drop_unidentified
from tessera.llm.mixing import take_words
from tessera.llm.near_dedup import drop_near_copies
from tessera.llm.packing import pack_documents, tokenizer_file
from tessera.session import new_state_dir

# Working tables of the stage that ran last.
USED: list[str] = []


def stage_result(spark: SparkSession, operator: Callable[..., DataFrame], *inputs) -> DataFrame:
    """What ``operator`` makes of its inputs, once the working tables of the stage before are removed."""
    remove_tables(spark, USED)
    before = len(WRITTEN)
    result = operator(*inputs)
    USED.extend(WRITTEN[before:])
    return result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return stage_result(spark, drop_unidentified, docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return stage_result(spark, drop_copies, docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return stage_result(spark, drop_near_copies, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source up to its target; what is taken twice comes in two rows."""
    return stage_result(spark, take_words, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a token sequence."""
    return stage_result(spark, pack_documents, docs, tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_state_dir(spark, name.replace(" ", "-"))
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    remove_tables(spark, USED)
    return docs
