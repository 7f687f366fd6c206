"""Product search ranks a small made-up catalog as plain arithmetic does."""

from __future__ import annotations

import math

from tidemark.plans.search import ranked_products

PRODUCTS = "product_id bigint, title string, category_path string, tags array<string>, is_active boolean"


def test_ranking_follows_rarity_frequency_and_length(spark):
    products = spark.createDataFrame([
        (1, "Red lamp", None, ["red", None], True), (2, "Blue LAMP", "Home > Lamps", None, True),
        (3, "Red lamp", None, None, False), (4, "Cafe\u0301", None, [], True), (5, "", None, None, True),
    ], PRODUCTS)
    terms = spark.createDataFrame([("red lamp",), ("red lamp",), ("caf\u00e9",), ("...",), (None,), ("tent",)], "term string")
    lengths = {1: 3, 2: 4, 4: 1, 5: 0}

    def weight(product, times, holders):
        mean = sum(lengths.values()) / 4
        return (math.log(1 + (4 - holders + 0.5) / (holders + 0.5)) * times * 2.2
                / (times + 1.2 * (0.25 + 0.75 * lengths[product] / mean)))

    rows = {(r["term"], r["rank"]): (r["product_id"], r["score"]) for r in ranked_products(terms, products).collect()}
    assert rows == {("red lamp", 1): (1, round(weight(1, 2, 1) + weight(1, 1, 2), 6)),
                    ("red lamp", 2): (2, round(weight(2, 1, 2), 6)), ("caf\u00e9", 1): (4, round(weight(4, 1, 1), 6))}


def test_ties_rank_by_id_and_empty_tables_give_nothing(spark):
    terms = spark.createDataFrame([("lamp",)], "term string")
    equal = spark.createDataFrame([(i, "Lamp", None, None, True) for i in range(12, 0, -1)], PRODUCTS)
    assert [r["product_id"] for r in ranked_products(terms, equal).orderBy("rank").collect()] == list(range(1, 11))
    assert ranked_products(terms, equal.limit(0)).count() == 0
    assert ranked_products(terms.limit(0), equal).count() == 0
