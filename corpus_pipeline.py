"""From raw documents to packed training sequences.

Every stage gets all documents that the one before kept.  Its result is written
as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparklens.llm.byte_bpe import vocabulary_path
from sparklens.llm.common import documents, settle
from sparklens.llm.exact_dedup import drop_copies
from sparklens.llm.language_id import keep_identified
from sparklens.llm.near_duplicates import drop_near_duplicates
from sparklens.llm.packing import pack
from sparklens.llm.repeated_text import drop_repeats


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, with that language where they had none; those without any letter go."""
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long strings that occur more than once."""
    return drop_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in the training sequences."""
    return pack(docs, vocabulary_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify_language", identify_language),
    ("remove_exact_copies", remove_exact_copies),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_repeated_text", remove_repeated_text),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name)
    return docs
