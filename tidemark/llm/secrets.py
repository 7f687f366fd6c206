"""Finds credentials in texts: by their form, and by how random a string looks.

Beside assignments, access keys and long hexadecimal numbers, any long string is a candidate.
A window slides over it, and counts that change by one character in and one out give the
window's Shannon entropy. A string is reported when its most random window exceeds the
limit of its character class, unless the allow-list names it as a placeholder or a path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.spans import between, how_many, matches, spans, written

#: The forms that are always reported.
PATTERNS = {
    "assign": "(?:(?i:password|passwd|secret|token|api_?key))[\"']?\\x20*+[:=]\\x20*+[\"']?[A-Za-z0-9+/_.=-]++",
    "access": "AKIA[A-Z0-9]{12,}+",
    "hex": "[0-9a-f]{32,}+",
}
WINDOW = 20
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}+"
#: Digits among the letters as in keys: before a letter in two places, or in one beside five consonants in a row.
_TWICE = "(?i:.*[0-9][a-z].*[0-9][a-z])"
_ONCE = "(?i:.*[0-9][a-z].*[b-df-hj-np-tv-xz]{5}|.*[b-df-hj-np-tv-xz]{5}.*[0-9][a-z])"
#: Least entropy, in bits, of the most random window for each class of characters; the first class that fits counts.
#: About 99 % of random strings of ``WINDOW`` characters exceed the limit of their alphabet. Long words and
#: paths reach the same entropy, so strings without digits among their letters have to exceed the last limit.
LIMITS = {
    "[0-9a-fA-F]+": 2.85,
    f"(?={_TWICE})[a-z0-9]+": 3.35,
    f"(?={_TWICE}|{_ONCE})[A-Z0-9]+": 3.3,
    f"(?={_TWICE}|{_ONCE})(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+": 3.6,
    "[A-Za-z0-9+/_=-]+": 3.9,
}
#: Strings that look random or secret but are not: placeholders, paths and repeated marks.
ALLOWED = "(?i)^[0-9]+$|example|sample|placeholder|changeme|your[_-]|x{6}|0{8}|^[a-z]*/[a-z/_-]+$|[-=_/+]{6}"


def window_entropy(value: Column, width: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits, of all windows of ``width`` characters; 0 for shorter strings.

    With c as the count of a character, the entropy is log2(width) - sum(c * log2(c)) / width,
    and a step of the window changes two of the sum's terms.
    """
    terms = F.array(*[F.lit(0.0 if c < 2 else c * math.log2(c)) for c in range(width + 2)])
    size = F.char_length(value)

    def moves(characters: Column, i: Column) -> Column:
        enter = F.struct(F.get(characters, i).alias("char"), F.lit(1).alias("by"))
        leave = F.struct(F.get(characters, i - width).alias("char"), F.lit(-1).alias("by"))
        return F.when(i >= width, F.array(leave, enter)).otherwise(F.array(enter))

    def step(state: Column, move: Column) -> Column:
        count = F.coalesce(F.try_element_at(state["counts"], move["char"]), F.lit(0))
        total = state["sum"] + F.get(terms, count + move["by"]) - F.get(terms, count)
        length = state["length"] + move["by"]
        others = F.map_filter(state["counts"], lambda char, n: (char != move["char"]) & (n > 0))
        return F.struct(F.map_concat(others, F.create_map(move["char"], count + move["by"])).alias("counts"),
                        total.alias("sum"), length.alias("length"),
                        F.when(length == width, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    start = F.struct(F.create_map().cast("map<string,int>").alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0).alias("length"), F.lit(math.inf).alias("least"))
    # The array of one element gives the characters a name, so that the string is cut up only once.
    every = F.flatten(F.flatten(F.transform(F.array(F.split(value, "")), lambda characters: F.transform(
        F.sequence(F.lit(0), size - 1), lambda i: moves(characters, i)))))
    return F.when(size < width, F.lit(0.0)).otherwise(
        F.aggregate(every, start, step, lambda state: F.lit(math.log2(width)) - state["least"] / width))


def _looks_random(span: Column) -> Column:
    """Whether the span's most random window exceeds the limit of its character class."""
    limit = F.lit(None).cast("double")
    for characters, least in reversed(LIMITS.items()):
        limit = F.when(span["value"].rlike(f"^{characters}$"), F.lit(least)).otherwise(limit)
    return ~span["value"].rlike(ALLOWED) & (window_entropy(span["value"]) > limit)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``found`` and ``random``, two arrays of spans.

    ``found`` has the matches of ``PATTERNS`` by position, and ``random`` the strings reported
    for their entropy alone, which never overlap the former. A null text has none, and the
    whole of a long one is searched, in time that grows with its length. Other columns are
    ignored.
    """
    patterns = PATTERNS | {"random": CANDIDATE}
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    text = text.select("doc_id", "_text", *(between(F.col("_text"), p).alias(f"_{k}_gaps") for k, p in patterns.items()))
    text = text.select("doc_id", *(f"_{k}_gaps" for k in patterns),
                       *(matches(F.col("_text"), p, F.col(f"_{k}_gaps")).alias(f"_{k}") for k, p in patterns.items()))
    text = text.select("doc_id", *(spans(k, F.col(f"_{k}_gaps"), F.col(f"_{k}")).alias(k) for k in patterns))
    long_enough = F.filter("assign", lambda s: F.char_length(
        F.regexp_extract(s["value"], "[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)$", 1)) >= 8)
    # Equal starts keep the order of the kinds above.
    placed = F.transform(F.concat(long_enough, "access", "hex"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, PATTERNS)), s["kind"]).alias("rank"), s.alias("span")))
    text = text.select("doc_id", "random", F.transform(F.array_sort(placed), lambda p: p["span"]).alias("found"))
    return text.select("doc_id", "found", F.filter(
        "random", lambda s: ~_overlaps(s, F.col("found")) & _looks_random(s)).alias("random"))


def secret_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts and a checksum of the patterns' spans, and all spans by position."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    every = F.array_sort(F.transform(F.concat("found", "random"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, [*PATTERNS, "random"])), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id", *(how_many(F.col("found"), k).alias(f"n_{k}") for k in PATTERNS),
        F.sha2(written(F.col("found")), 256).alias("base_sha256"), written(every).alias("spans"))
