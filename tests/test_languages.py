"""Recognised review languages agree with common words that a reader would go by."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
import pytest

from tests.conftest import data_dir
from tidemark.plans.languages import detect_languages, review_languages

#: Words that stand in one of the four languages only.
TELLING = {"en": "the and was very not again too is would it".split(), "de": "und war sehr nicht wieder ist zu für gut über".split(),
           "es": "y muy fue también vez demasiado pequeño envío calidad".split(),
           "fr": "et très était pas encore trop où qualité est".split()}


def as_read(body: str) -> str | None:
    words = re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", body).lower())
    if len(words) < 5:
        return None
    counts = sorted((sum(w in telling for w in words), lang) for lang, telling in TELLING.items())
    return counts[-1][1] if counts[-1][0] > counts[-2][0] else None


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_languages_are_right_where_labels_are_wrong_too(spark, scale):
    reviews = pd.read_parquet(f"{data_dir(scale)}/product_reviews.parquet")
    rows = {r["review_id"]: r for r in review_languages(spark, data_dir(scale)).collect()}
    assert len(rows) == len(reviews)
    right, mislabelled = [], []
    for review, body in zip(reviews["review_id"], reviews["body"]):
        row = rows[review]
        assert (row["detected_lang"] is None) == (not re.search(r"[^\W\d_]", body))
        assert row["relabelled"] == (row["detected_lang"] is not None and row["detected_lang"] != row["stored_lang"])
        if truth := as_read(body):
            right.append(row["detected_lang"] == truth)
            if row["stored_lang"] != truth:
                mislabelled.append(row["detected_lang"] == truth)
    assert sum(right) >= 0.97 * len(right) > 0
    assert sum(mislabelled) >= 0.9 * len(mislabelled)


def test_form_makes_no_difference_and_odd_rows_have_results(spark):
    body = "Die Größe ist schön"
    forms = [body, body.upper(), f"\t{body.replace(' ', '   ')}\n", unicodedata.normalize("NFD", body)]
    rows = [(i, " DE " if i else None, form) for i, form in enumerate(forms)]
    rows += [(10, "en", "The size is nice"), (11, "xx", "12 !"), (12, "en", None), (13, None, "")]
    reviews = spark.createDataFrame(rows, "review_id long, lang string, body string")
    found = {r["review_id"]: (r["stored_lang"], r["detected_lang"]) for r in detect_languages(reviews).collect()}
    assert found == {0: (None, "de"), 1: ("de", "de"), 2: ("de", "de"), 3: ("de", "de"), 10: ("en", "en"),
                     11: (None, None), 12: ("en", None), 13: (None, None)}
    assert detect_languages(reviews.limit(0)).count() == 0
    unlabelled = detect_languages(reviews.filter("review_id = 0")).collect()
    assert unlabelled[0]["detected_lang"] is not None
