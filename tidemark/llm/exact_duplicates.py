"""Groups of documents whose texts are equal but for the case of the letters A to Z.

Texts are grouped by a 128-bit hash together with the text itself, so equality is decided
on the bytes and a hash collision never merges two texts. Copies are combined before the
shuffle; a text that a third of all rows repeat crosses it once per input partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What ``exact_duplicate_documents`` returns, over a table ``documents``.
EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}') AS t FROM documents)
"""


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def exact_duplicates(docs: DataFrame, keep: Callable[[str], Column] = F.min,
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep`` picks the doc_id that stays of each group, the smallest by default. A null text
    equals an empty one. Rows without a doc_id count in their group but are kept only if no
    row of it has one. Rows that repeat a doc_id share its fate. Other columns are ignored.
    """
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("_text")).withColumn("_hash", content_hash("_text"))
    digest = F.sha2("_text", 256).alias("text_sha256")
    groups = (texts.groupBy("_hash", "_text").agg(keep("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("_hash", digest, "keep_id", "group_size"))
    return (texts.select("doc_id", "_hash", digest).join(groups, ["_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents, of which the one with the largest doc_id stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=F.max)
