"""Product reviews: ingest with validation, rating histograms, reposts and term counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import clean_spaces, nfc, strip_ws
from tidemark.plans.orders import distinct_lines, write_keyed
from tidemark.session import table_dir
from tidemark.sources import read_table

#: Review languages kept by the ingest; others become null.
REVIEW_LANGUAGES = ["en", "de", "es", "fr"]
#: A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def _valid_rating():
    return F.col("rating").between(1, 5)


def classify_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews with ``reason``, the first rule broken, null for accepted reviews."""
    known = products.select("product_id", F.lit(True).alias("_known"))
    r = reviews.join(known, "product_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_product")
              .when(~F.coalesce(_valid_rating(), F.lit(False)), "bad_rating")
              .when(strip_ws("body") == "", "empty_body"))
    return r.withColumn("reason", reason).drop("_known")


def ingest_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: validate reviews, normalize language and text, write clean and quarantine tables."""
    checked = classify_reviews(read_table(spark, data_dir, "product_reviews"),
                               read_table(spark, data_dir, "products")).persist()
    try:
        bad_path = table_dir(spark, "ingest_product_reviews", data_dir, "reviews_quarantine")
        clean_path = table_dir(spark, "ingest_product_reviews", data_dir, "reviews_clean")
        checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(bad_path)
        lang = F.lower(strip_ws("lang"))
        body = clean_spaces(nfc("body"))
        clean = checked.filter(F.col("reason").isNull()).select(
            "review_id", "product_id", "shopper_id", "rating", "review_ts", "helpful_votes",
            F.when(lang.isin(*REVIEW_LANGUAGES), lang).alias("lang"), body.alias("body_clean")
        ).withColumn("body_chars", F.char_length("body_clean").cast("int"))
        write_keyed(clean, clean_path, "review_id")
    finally:
        checked.unpersist()
    return spark.read.parquet(clean_path)


def rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per product, counts of valid ratings at each star level and their mean."""
    r = read_table(spark, data_dir, "product_reviews").filter(_valid_rating())
    counts = [F.count(F.when(F.col("rating") == s, F.lit(1))) for s in range(1, 6)]
    return r.groupBy("product_id").agg(
        F.array(*counts).cast("array<bigint>").alias("histogram"),
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("rating").cast("double").alias("mean_rating"))


def product_rating_vs_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per product, valid review ratings beside the share of its lines that were returned."""
    products, reviews, order_lines = [read_table(spark, data_dir, n)
                                      for n in ("products", "product_reviews", "order_lines")]
    rev = reviews.filter(_valid_rating()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.avg("rating").alias("_avg"))
    lines = (distinct_lines(order_lines).filter(F.col("quantity") > 0)
             .groupBy("product_id").agg(
                 F.count(F.lit(1)).alias("_lines"),
                 F.count(F.when(F.lower(strip_ws("line_status")) == "returned", F.lit(1))).alias("_returned")))
    out = products.select("product_id").join(rev, "product_id", "left").join(lines, "product_id", "left")
    n_lines = F.coalesce("_lines", F.lit(0)).cast("bigint")
    returned = F.coalesce("_returned", F.lit(0)).cast("bigint")
    return out.select("product_id", F.coalesce("_reviews", F.lit(0)).cast("bigint").alias("reviews"),
                      F.col("_avg").cast("double").alias("avg_rating"), n_lines.alias("lines"),
                      returned.alias("returned_lines"),
                      F.when(n_lines > 0, (returned / n_lines).cast("double")).alias("return_rate"))


def review_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: word counts of review texts per review language.

    In a review's sorted terms, each one's first occurrence counts the review. Both numbers are
    then sums, combined before the shuffle, which moves about one row per term and task.
    """
    r = read_table(spark, data_dir, "product_reviews")
    lang = F.lower(strip_ws("lang"))
    lang = F.when(lang.isNull() | (lang == ""), F.lit("unknown")).otherwise(lang)
    terms = r.select(lang.alias("lang"), F.array_sort(
        F.regexp_extract_all(F.lower(nfc("body")), F.lit(TERM_PATTERN), 0)).alias("_terms"))
    counted = terms.select("lang", F.inline(F.transform("_terms", lambda term, i: F.struct(
        term.alias("term"), F.when((i > 0) & (F.get("_terms", i - 1) == term), 0).otherwise(1).alias("_first")))))
    return counted.groupBy("lang", "term").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"), F.sum("_first").cast("bigint").alias("reviews"))


def reposted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: reviews repeating an earlier review of the same shopper and product with the same text."""
    r = read_table(spark, data_dir, "product_reviews").filter(F.col("shopper_id").isNotNull())
    keyed = r.select("review_id", "product_id", "shopper_id", "review_ts",
                     clean_spaces(F.lower(nfc("body"))).alias("_body")).filter(F.col("_body") != "")
    keys = ["product_id", "shopper_id", "_body"]
    originals = keyed.groupBy(*keys).agg(
        F.min(F.struct("review_ts", "review_id")).alias("_orig"), F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") > 1)
    return keyed.join(originals, keys).filter(F.col("review_id") != F.col("_orig.review_id")).select(
        "review_id", F.col("_orig.review_id").alias("original_review_id"), "product_id", "shopper_id", "review_ts")


# --- reference SQL (DuckDB) -----------------------------------------------------------------

RATING_HISTOGRAMS_SQL = """
SELECT product_id,
       [count(*) FILTER (WHERE rating = 1), count(*) FILTER (WHERE rating = 2), count(*) FILTER (WHERE rating = 3),
        count(*) FILTER (WHERE rating = 4), count(*) FILTER (WHERE rating = 5)]::BIGINT[] AS histogram,
       CAST(count(*) AS BIGINT) AS reviews, avg(rating) AS mean_rating
FROM product_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY product_id
"""

PRODUCT_RATING_VS_RETURNS_SQL = """
WITH r AS (SELECT product_id, count(*) AS n, avg(rating) AS a FROM product_reviews
           WHERE rating BETWEEN 1 AND 5 GROUP BY ALL),
l AS (SELECT product_id, count(*) AS n, count(*) FILTER (WHERE lower(trim(line_status)) = 'returned') AS ret
      FROM (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines) WHERE quantity > 0 GROUP BY ALL)
SELECT p.product_id, CAST(coalesce(r.n, 0) AS BIGINT) AS reviews, r.a AS avg_rating,
       CAST(coalesce(l.n, 0) AS BIGINT) AS lines, CAST(coalesce(l.ret, 0) AS BIGINT) AS returned_lines,
       CASE WHEN coalesce(l.n, 0) > 0 THEN l.ret / l.n END AS return_rate
FROM products p LEFT JOIN r USING (product_id) LEFT JOIN l USING (product_id)
"""

INGEST_PRODUCT_REVIEWS_SQL = """
WITH r AS (
  SELECT *, regexp_replace(regexp_replace(nfc_normalize(body), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS b
  FROM product_reviews
  WHERE product_id IN (SELECT product_id FROM products) AND rating BETWEEN 1 AND 5
    AND regexp_replace(body, '^\\s+|\\s+$', '', 'g') <> '')
SELECT review_id, product_id, shopper_id, rating, review_ts, helpful_votes,
       CASE WHEN lower(trim(lang)) IN ('en', 'de', 'es', 'fr') THEN lower(trim(lang)) END AS lang,
       b AS body_clean, CAST(length(b) AS INTEGER) AS body_chars
FROM r
"""

REPOSTED_REVIEWS_SQL = """
WITH k AS (
  SELECT review_id, product_id, shopper_id, review_ts,
         regexp_replace(regexp_replace(lower(nfc_normalize(body)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS b
  FROM product_reviews WHERE shopper_id IS NOT NULL),
o AS (
  SELECT product_id, shopper_id, b, arg_min(review_id, (review_ts, review_id)) AS orig
  FROM k WHERE b <> '' GROUP BY ALL)
SELECT k.review_id, o.orig AS original_review_id, k.product_id, k.shopper_id, k.review_ts
FROM k JOIN o USING (product_id, shopper_id, b) WHERE k.review_id <> o.orig
"""
