"""Preparation of a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns those it
keeps, in the columns of ``documents``; the last one returns the pieces of
packed token sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.common import saved
from coview.llm.exact_duplicates import exact_duplicates
from coview.llm.near_duplicates import near_duplicates
from coview.llm.packing import pack_documents
from coview.llm.personal_data import redact
from coview.llm.quality_attention import good_documents
from coview.session import load_table


def _one_of_each(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``find`` keeps; it returns a verdict for each ``doc_id``.

    Rows that share an id or have none are told apart by a number that is written
    with them, in the order of their ids, those without one last.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.join(find(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    order = F.col("doc_id").asc_nulls_last()
    rows = docs.repartitionByRange(order).sortWithinPartitions(order).select(
        F.monotonically_increasing_id().alias("doc_id"), "text", F.struct(*docs.columns).alias("row")
    )
    rows = saved(rows, "numbered-documents")
    dropped = find(rows.select("doc_id", "text")).where("not kept").select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, rejects."""
    return good_documents(docs, load_table(spark, tables_dir, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents with equal texts."""
    return _one_of_each(docs, exact_duplicates)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _one_of_each(docs, near_duplicates)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew."""
    redacted = redact(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written and read again."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
