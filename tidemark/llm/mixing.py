"""Mixes the sources of a corpus to tempered weights.

Each source's share of all tokens is raised to an exponent between 0 (all sources equal) and
1 (as found) and normalised. Bisection finds the largest change that keeps to a limit on
repetition, or meets a target entropy. The weights are then realised in whole blocks: every
pass over a source goes through its blocks in a new random order and stops at the budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import saved
from tidemark.llm.tokens import token_count

#: Blocks per source; the budget of a source is met to within half a block.
BLOCKS = 256
#: Sources are told apart by share in steps of 2**(1/32) when the exponent is sought.
_STEPS = 32


def bisect(reached: Callable[[float], bool], rounds: int = 40) -> float:
    """The smallest exponent in [0, 1] for which ``reached`` holds; it must hold at 1 and stay true above."""
    low, high = 0.0, 1.0
    if reached(low):
        return low
    for _ in range(rounds):
        middle = (low + high) / 2
        low, high = (low, middle) if reached(middle) else (middle, high)
    return high


def exponent(shares: list[tuple[float, int]], repetition: float | None = None, entropy: float | None = None) -> float:
    """The exponent for sources given as (share, how many sources have it).

    With ``repetition``, no document is seen more than that often while each is seen at
    least once. With ``entropy``, the weights have at most that entropy in bits.
    """
    if not shares:
        return 1.0
    if repetition is not None:
        spread = math.log(max(s for s, _ in shares) / min(s for s, _ in shares))
        return bisect(lambda a: (1 - a) * spread <= math.log(repetition))

    def bits(a: float) -> float:
        total = sum(n * s**a for s, n in shares)
        return -sum(n * s**a / total * math.log2(s**a / total) for s, n in shares)

    return bisect(lambda a: a == 1 or bits(a) <= entropy)


def mix(docs: DataFrame, repetition: float | None = 1.5, entropy: float | None = None,
        tokens: Callable[[str], Column] = token_count, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as the mixture shows them, with four more columns.

    ``mix_weight`` is the source's share of the mixture, ``mix_pass`` counts the passes over
    the source from 0, ``mix_tokens`` is the row's length by ``tokens``, and sorting by ``mix_position``
    (0 to 1) interleaves the sources at their weights. The budget is the smallest at which
    every row appears at least once, so no source is thinned. Rows without a source form one
    of their own; a source without any tokens appears once. Columns of these names are replaced.
    """
    names = ("mix_weight", "mix_pass", "mix_tokens", "mix_position")
    docs = docs.drop(*names)
    identity = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    rows = docs.withColumns({"_block": F.pmod(identity, F.lit(BLOCKS)), "mix_tokens": tokens("text")})
    blocks = saved(rows.groupBy("source", "_block").agg(F.sum("mix_tokens").alias("size")), "blocks")
    sources = blocks.groupBy("source").agg(F.sum("size").alias("total"))
    # At most a few thousand steps of size, however many sources there are.
    steps = (sources.filter("total > 0").groupBy(F.round(F.log2("total") * _STEPS)).agg(
        F.avg("total").alias("total"), F.count("*").alias("n")).collect())
    everything = sum(r["total"] * r["n"] for r in steps) or 1
    power = exponent([(r["total"] / everything, r["n"]) for r in steps], repetition, entropy)
    norm = sum(r["n"] * (r["total"] / everything)**power for r in steps) or 1
    largest = max((r["total"] for r in steps), default=1)
    # The source with the largest share is passed once, smaller ones more often.
    sources = sources.select(
        F.col("source").alias("_source"), "total",
        F.when(F.col("total") > 0, F.pow(F.col("total") / everything, F.lit(power)) / norm).otherwise(0.0).alias("mix_weight"),
        F.when(F.col("total") > 0, F.greatest(F.lit(1.0), F.pow(F.lit(largest) / F.col("total"), F.lit(1 - power))))
        .otherwise(1.0).alias("passes"))
    order = Window.partitionBy("source", "mix_pass").orderBy(F.xxhash64(F.lit(seed), "mix_pass", "_block"), "_block")
    plan = (blocks.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
            .withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    taken = (F.col("mix_pass") + 1 <= F.col("passes")) | (
        F.col("before") + F.col("size") / 2 <= (F.col("passes") - F.col("mix_pass")) * F.col("total"))
    plan = saved(plan.filter(taken).select(
        F.col("source").alias("_source"), F.col("_block").alias("_planned"), "mix_weight", "mix_pass",
        ((F.col("mix_pass") + F.try_divide("before", "total")) / F.col("passes")).alias("_from"),
        (F.try_divide("size", "total") / F.col("passes")).alias("_width")), "mixture")
    within = F.pmod(F.xxhash64(identity, "mix_pass"), F.lit(1 << 20)) / float(1 << 20)
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_planned")))
            .withColumn("mix_position", F.coalesce(F.col("_from") + F.col("_width") * within, F.lit(0.0)))
            .select(*docs.columns, *names))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents' sources: each appearance of a document, its pass and its position."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # Texts are encoded once; from then on their number of tokens and a hash stand for them.
    counted = saved(docs.select("doc_id", "source", F.xxhash64("text").alias("text"), token_count("text").alias("n")), "lengths")
    return mix(counted, tokens=lambda _: F.col("n")).select(
        "doc_id", "source", "mix_weight", "mix_pass", "mix_tokens", "mix_position")
