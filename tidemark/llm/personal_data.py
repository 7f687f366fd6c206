"""Finds personal data in texts by combining weak labelers.

Emails, IP addresses, payment cards and international phone numbers of valid form are always
reported. Looser candidates (national phone numbers, identity and account numbers, names after a
title or starting with a listed given name) are judged by three labelers: one looks at the form,
one at a gazetteer, one at cue words before the span. Their reliabilities are estimated from all candidates without labels,
and the resulting probabilities train a classifier of spans, which decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.spans import between, how_many, matches, spans, written
from tidemark.llm.storage import saved
from tidemark.llm.weak_labels import estimate

#: A run of name characters starts where none precedes it, or where the last match ended.
PATTERNS = {
    "email": "(?:(?<![A-Za-z0-9._%+-])|\\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?:(?<![0-9])|\\G)[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "[0-9](?:[\\x20-]?[0-9]){12,}+",
    "phone": "\\+[0-9][\\x20().0-9-]+[0-9]",
}
#: Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Adam Alejandro Alexander Alice Amelie Ana Anna Andrea Andreas Andrew Angela Anne Antoine Antonio Barbara Beatriz Ben
    Bernd Camille Carlos Carmen Caroline Catherine Charles Charlotte Christian Christine Claire Claudia Daniel David Diego
    Elena Elizabeth Emily Emma Eric Eva Felix Fernando Francisco Frank Franz Friedrich George Grace Greta Hannah Hans
    Heinrich Helen Henri Hugo Isabel Jack Jacques James Jan Javier Jean Jennifer Jessica Johann John Jonas José Juan Julia
    Julie Karl Kate Klaus Laura Lena Leon Linda Lisa Louis Lucas Lucía Luis Lukas Manuel Marco Maria María Marie Mark Markus
    Martin Mary Matthias Max Mia Michael Miguel Monika Nicolas Nina Olivia Oscar Pablo Patricia Patrick Paul Paula Pedro
    Peter Philippe Pierre Rafael Richard Robert Rosa Sabine Samuel Sandra Sara Sarah Sebastian Simon Sofia Sophie Stefan
    Stephen Susan Sven Thomas Ursula Uwe Victor Walter William Wolfgang Yves
""".split()
#: Words that introduce a telephone number.
PHONE_CUES = "(?i:tel|telefon|telephone|phone|mobile|mobil|handy|fax|call|teléfono|móvil|téléphone|portable)"
LOOSE = {
    # What a match starts with comes first, as most places in a text fail there at once.
    "local_phone": "(?=[(0-9])(?<![0-9+().-])(?<![0-9+)] )(?:\\(?[0-9]{3}\\)?[ .-][0-9]{3}[ .-][0-9]{4}"
                   "|\\(?0[1-9][0-9]{0,4}\\)?(?:[ /.-]{1,2}[0-9]{2,8}){1,5}"
                   f"|(?<={PHONE_CUES}[.:]{{0,2}} {{0,2}})[0-9]{{2,5}}(?:[ /.-][0-9]{{2,7}}){{1,4}})(?![0-9])",
    "identity": "(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "account": "\\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\\b",
    "person": "\\b(?=\\p{Lu}\\p{Ll}+\\.?[ -]\\p{Lu}\\p{Ll})(?:(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sra?)\\.? \\p{Lu}\\p{Ll}+(?:[ -]\\p{Lu}\\p{Ll}+)?"
              f"|(?:{'|'.join(GIVEN_NAMES)})(?:[ -]\\p{{Lu}}\\p{{Ll}}+){{1,2}})(?!\\p{{L}})",
}
LABELERS = ("form", "gazetteer", "context")
#: Words that introduce personal data, in the languages of the texts.
CUES = "(?i)\\b(?:e-?mail|mail|phone|tel|call|fax|mobile|mobil|handy|portable|móvil|telefon|teléfono|téléphone|ssn|social|iban|account|konto|cuenta|compte|card|visa|contact|name|nombre|nom)\\b[^\\n]*$"
#: Given names, mail hosts, account countries and area codes that occur in real data.
GAZETTEER = (f"(?:^|[ -])(?:{'|'.join(GIVEN_NAMES)})(?:[ -]|$)|@.*\\.(?:com|org|net|edu|gov|de|fr|es|uk)$"
             "|^(?:DE|FR|ES|GB|IT|NL|AT|BE|CH)[0-9]{2}"
             "|^\\(?(?:202|212|213|310|312|415|617|650|718)\\b"  # cities of the United States
             "|^\\(?0(?:20|30|40|69|89|221|351|711|1[5-7][0-9])\\b|^0[1-79] ")  # Germany and Britain; France


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def value(i: Column) -> Column:
        digit = F.substr(digits, F.char_length(digits) - i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2))

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.char_length(digits)), value), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _valid(span: Column) -> Column:
    """Whether a span has the form that its kind demands."""
    digits, kind = _digits(span), span["kind"]
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "ip", span["value"].rlike(f"^{part}(?:\\.{part}){{3}}$"))
            .when(kind == "card", F.when(F.char_length(digits).between(13, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.char_length(digits).between(9, 15))
            .when(kind == "identity", ~digits.rlike("^(?:000|666|9)|^...00|0000$"))
            .when(kind == "local_phone", digits.rlike("^(?:[2-9]..[2-9].{6}|0[1-9].{6,10}|[1-9].{6,9})$"))
            .otherwise(True))


def _votes(span: Column) -> dict[str, Column]:
    """1, 0 or null (no opinion) from each labeler."""
    return {"form": F.when(_valid(span), 1).otherwise(0),
            "gazetteer": F.when(span["value"].rlike(GAZETTEER), 1).when(span["kind"] == "person", 0),
            "context": F.when(span["before"].rlike(CUES), 1).when(span["before"].rlike("[A-Za-z0-9]$"), 0)}


def _features(span: Column) -> dict[str, Column]:
    """What the classifier sees of a span; each feature has a small fixed set of values."""
    return {"kind": span["kind"],
            "form": F.when(_valid(span), "valid").otherwise("invalid"),
            "length": F.least(F.char_length(span["value"]) / 4, F.lit(8)).cast("int").cast("string"),
            "cue": F.when(span["before"].rlike(CUES), "cue").otherwise("none"),
            "listed": F.when(span["value"].rlike(GAZETTEER), "listed").otherwise("unlisted")}


def train(candidates: DataFrame) -> dict[tuple[str, str], float]:
    """Weights of a naive Bayes classifier of spans, learned from the labelers' votes.

    Returns the log odds that each value of each feature adds, with the prior under
    ("", ""). Spark aggregates all candidates; only one row per feature value is fetched.
    """
    span = F.col("span")
    votes = candidates.select("span", *(v.cast("int").alias(k) for k, v in _votes(span).items()))
    likely = votes.withColumn("_p", estimate(votes, LABELERS).posterior())
    values = F.array(*(F.struct(F.lit(n).alias("feature"), v.alias("value")) for n, v in _features(span).items()))
    counts = (likely.select("_p", F.explode(F.array_append(values, F.struct(F.lit("").alias("feature"), F.lit("").alias("value")))).alias("f"))
              .groupBy("f.feature", "f.value").agg(F.sum("_p").alias("yes"), F.count("*").alias("n")).collect())
    prior = next((math.log((r["yes"] + 1) / (r["n"] - r["yes"] + 1)) for r in counts if not r["feature"]), 0.0)
    return {(r["feature"], r["value"]): math.log((r["yes"] + 1) / (r["n"] - r["yes"] + 1)) - (prior if r["feature"] else 0)
            for r in counts} | {("", ""): prior}


def _is_personal(span: Column, weights: dict[tuple[str, str], float]) -> Column:
    total = F.lit(weights["", ""])
    for name, value in _features(span).items():
        known = [F.when(value == v, F.lit(w)) for (n, v), w in weights.items() if n == name]
        total = total + F.coalesce(*known, F.lit(0.0))
    return total > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``found`` and ``likely``, two arrays of spans.

    ``found`` has the valid matches of ``PATTERNS`` by kind and position, ``likely`` the
    candidates that the classifier accepts. A null text has none, and the whole of a long one
    is searched, in time that grows with its length. Other columns are ignored.
    """
    patterns = PATTERNS | LOOSE
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    text = text.select("doc_id", "_text", *(between(F.col("_text"), p).alias(f"_{k}_gaps") for k, p in patterns.items()))
    text = text.select("doc_id", *(f"_{k}_gaps" for k in patterns),
                       *(matches(F.col("_text"), p, F.col(f"_{k}_gaps")).alias(f"_{k}") for k, p in patterns.items()))
    every = saved(text.select("doc_id", F.concat(*(spans(k, F.col(f"_{k}_gaps"), F.col(f"_{k}")) for k in patterns))
                              .alias("spans")), "candidate-spans")
    weights = train(every.select(F.explode("spans").alias("span")))
    base = lambda s: s["kind"].isin(*PATTERNS)
    return every.select("doc_id", F.filter("spans", lambda s: base(s) & _valid(s)).alias("found"),
                        F.filter("spans", lambda s: ~base(s) & _is_personal(s, weights)).alias("likely"))


def personal_data_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts and a checksum of the patterns' spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", *(how_many(F.col("found"), k).alias(f"n_{k}") for k in PATTERNS),
        F.sha2(written(F.col("found")), 256).alias("base_sha256"), written(F.concat("found", "likely")).alias("spans"))
