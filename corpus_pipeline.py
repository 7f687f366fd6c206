"""Prepares a corpus for training: filters, deduplicates, mixes and packs its documents.

Each stage is a function of (spark, docs, data_dir). All but the last return a table with the
columns of ``documents``; the last returns where each piece of a document lies in the packed
sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_duplicates import exact_duplicates
from tidemark.llm.mixing import mix
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import score_quality
from tidemark.llm.storage import numbered_rows, saved

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality scorer takes for poor."""
    return score_quality(docs).filter("quality_score >= 0.5").select(*docs.columns)


def _one_of_each(docs: DataFrame, groups: Callable[[DataFrame], DataFrame], group: str) -> DataFrame:
    """The document with the smallest doc_id of each ``group`` that ``groups`` finds among the texts.

    Rows are known by numbers of their own, so missing or shared ids lose no document: those
    without an id stay only where none of their group has one.
    """
    rows = numbered_rows(docs, "_number")
    order = rows.select(F.col("_number").alias("doc_id"), F.struct(F.col("doc_id").isNull(), "doc_id", "_number").alias("_order"))
    members = saved(groups(rows.select(F.col("_number").alias("doc_id"), "text")).join(order, "doc_id").select(
        F.col(group).alias("_group"), "_order"), "members")
    first = members.groupBy("_group").agg(F.min("_order").alias("_first"))
    # Far fewer documents go than stay, so the texts are held against a short list of those that go.
    removed = saved(members.join(first, "_group").filter("_order._number != _first._number").select("_order._number"), "removed")
    return rows.join(removed, "_number", "left_anti").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of those with equal texts."""
    return _one_of_each(docs, exact_duplicates, "text_sha256")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80 % of its five-word shingles."""
    return _one_of_each(docs, lambda rows: near_duplicate_groups(rows, width=5), "component_id")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of smaller sources, up to 1.5 times on average, to even out the weights."""
    return mix(docs).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each written to shared storage before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
