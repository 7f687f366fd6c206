"""Positions of pattern matches in texts, with built-in functions only.

Positions count characters (code points), ends are exclusive, and matches of one pattern are
leftmost and never overlap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
#: Characters kept of the text before a match.
CONTEXT = 48


def between(text: Column, pattern: str) -> Column:
    """The stretches of ``text`` around the matches of ``pattern``: one more than there are matches."""
    return F.split(text, pattern, -1)


def matches(text: Column, pattern: str, gaps: Column) -> Column:
    """The matches themselves; texts without one are not searched again."""
    return F.when(F.size(gaps) > 1, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def running_sums(numbers: Column) -> Column:
    """Sum of each element of an array and all before it.

    Every step adds to each element the one twice as far before it as in the last step, so an
    array is copied once per doubling of its length and not once per element.
    """
    steps = F.transform(F.filter(F.sequence(F.lit(0), F.lit(30)), lambda e: F.pow(F.lit(2), e) < F.size(numbers)),
                        lambda e: F.pow(F.lit(2), e).cast("int"))
    return F.aggregate(steps, numbers, lambda sums, far: F.transform(
        sums, lambda x, i: x + F.when(i >= far, F.get(sums, i - far)).otherwise(0)))


def spans(kind: str, gaps: Column, found: Column) -> Column:
    """An array of ``SPAN`` from the matches and the stretches between them."""
    lengths = F.transform(found, lambda value, i: F.char_length(F.get(gaps, i)) + F.char_length(value))

    def span(ends: Column, value: Column, i: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (F.get(ends, i) - F.char_length(value)).alias("start"),
                        F.get(ends, i).alias("end"), value.alias("value"), F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"))

    # The array of one element gives the sums a name, so that they are computed once.
    placed = F.transform(F.array(running_sums(lengths)), lambda ends: F.transform(found, lambda value, i: span(ends, value, i)))
    return F.when(F.size(found) > 0, F.get(placed, F.lit(0))).otherwise(F.array().cast(f"array<{SPAN}>"))


def written(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def how_many(found: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
