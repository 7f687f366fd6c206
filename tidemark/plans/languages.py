"""Recognises the language of reviews, learned from their own labels, and corrects wrong labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import nfc, strip_ws
from tidemark.plans.reviews import REVIEW_LANGUAGES
from tidemark.session import checkpoint_root
from tidemark.sources import read_table

#: Words and letter triples are counted in this many places, so the model has one size for any input.
PLACES = 1 << 15
#: Added to every count, so that a new word does not rule out a language.
SMOOTHING = 0.1


def language_features(text: str | Column) -> Column:
    """The places of a text's words and of every three letters in a row, word ends included.

    A text without letters has no features.
    """
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))
    parts = F.flatten(F.transform(words, lambda word: F.concat(
        F.array(word), F.transform(F.sequence(F.lit(1), F.char_length(word)),
                                   lambda at: F.substr(F.concat(F.lit(" "), word, F.lit(" ")), at, F.lit(3))))))
    return F.transform(parts, lambda part: F.pmod(F.xxhash64(part), F.lit(PLACES)).cast("int"))


def language_weights(labelled: DataFrame) -> np.ndarray:
    """Log probability of each feature in each language, from a table with ``features`` and ``lang``.

    Counts are summed in Spark; at most ``PLACES`` of them per language reach the driver.
    """
    counts = labelled.select("lang", F.explode("features").alias("place")).groupBy("lang", "place").count().toArrow()
    table = np.zeros((PLACES, len(REVIEW_LANGUAGES)))
    column = [REVIEW_LANGUAGES.index(lang) for lang in counts["lang"].to_pylist()]
    table[counts["place"].to_numpy(), np.array(column, int)] = counts["count"].to_numpy()
    total = table.sum(axis=0)
    # A language without any review is never chosen while others have some.
    return np.where(total > 0, np.log((table + SMOOTHING) / (total + SMOOTHING * PLACES)), -1e3)


def likeliest_language(features: str | Column, weights: np.ndarray) -> Column:
    """The language that makes the features likeliest, all being equally common; null without features."""

    @F.arrow_udf("string")
    def choose(rows: pa.Array) -> pa.Array:
        lengths = np.diff(rows.offsets.to_numpy())
        scores = np.zeros((len(rows), len(REVIEW_LANGUAGES)))
        filled = np.flatnonzero(lengths)
        if len(filled):
            starts = np.cumsum(lengths)[filled] - lengths[filled]
            scores[filled] = np.add.reduceat(weights[rows.flatten().to_numpy()], starts)
        best = pa.array(scores.argmax(axis=1), mask=lengths == 0)
        return pa.array(REVIEW_LANGUAGES).take(best)

    return choose(features)


def detect_languages(reviews: DataFrame) -> DataFrame:
    """Adds ``stored_lang`` and ``detected_lang`` to reviews with ``lang`` and ``body``.

    All stored labels are learned from. The wrong ones among them matter little, as a language's
    words stay far commoner under its own label than under any other.
    """
    checkpoint_root(reviews.sparkSession)
    lang = F.lower(strip_ws("lang"))
    # Upper case first turns a sharp s into two letters, so that texts in capitals count alike.
    letters = F.coalesce(F.lower(F.upper(nfc("body"))), F.lit(""))
    # Features are stored, as both learning and recognising read them.
    rows = reviews.withColumns({"stored_lang": F.when(lang.isin(*REVIEW_LANGUAGES), lang), "_letters": letters}).withColumn(
        "_features", language_features("_letters")).drop("_letters").checkpoint()
    weights = language_weights(rows.filter("stored_lang IS NOT NULL").select(
        F.col("stored_lang").alias("lang"), F.col("_features").alias("features")))
    # Stored too: a later filter on the language would otherwise call the Python function within the filter.
    return rows.withColumn("detected_lang", likeliest_language("_features", weights)).drop("_features").checkpoint()


def review_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the stored and the recognised language of each review, and whether the label changes."""
    reviews = read_table(spark, data_dir, "product_reviews").select("review_id", "lang", "body")
    return detect_languages(reviews).select(
        "review_id", "stored_lang", "detected_lang",
        (F.col("detected_lang").isNotNull() & ~F.col("stored_lang").eqNullSafe(F.col("detected_lang"))).alias("relabelled"))
