"""How well the shop's search works."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import clean_spaces, json_number, json_string, nfc, parse_props
from tidemark.operators.rangejoin import time_bucket
from tidemark.operators.topk import top_k_per_group
from tidemark.plans.events import UNIQUE_EVENTS_CTE_SQL, unique_events
from tidemark.sources import read_table

#: A view or cart addition credits the searches on its device in this many seconds before it.
CREDIT_SECONDS = 30 * 60


def search_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: per search term, how often it was searched, found nothing, and led to a view or a cart addition.

    Devices are cut into time buckets of half an hour, so a busy device is spread over many
    tasks. An action goes to its own bucket and the one before, where it can credit searches.
    """
    events = unique_events(read_table(spark, data_dir, "web_events"), ["event_ts", "device_id", "event_type", "props"])
    events = events.filter(F.col("event_type").isin("search", "product_view", "add_to_cart"))
    kind, bucket = F.col("event_type"), time_bucket("event_ts", CREDIT_SECONDS)
    buckets = F.when(kind == "search", F.array(bucket)).otherwise(F.array(bucket, bucket - 1))
    events = events.select("device_id", "event_type", F.unix_micros("event_ts").alias("at"),
                           F.when(kind == "search", F.col("props")).alias("props"), F.explode(buckets).alias("bucket"))
    later = (Window.partitionBy("device_id", "bucket").orderBy(F.desc("at"))
             .rangeBetween(Window.unboundedPreceding, -1))

    def followed_by(action: str):
        soonest = F.min(F.when(kind == action, F.col("at"))).over(later)
        return F.coalesce(soonest - F.col("at") <= CREDIT_SECONDS * 1_000_000, F.lit(False))

    searches = (events.withColumns({"viewed": followed_by("product_view"), "carted": followed_by("add_to_cart")})
                .filter(kind == "search").withColumn("_props", parse_props("props"))
                .select("viewed", "carted", json_string(F.col("_props"), "$.query").alias("query"),
                        F.coalesce(json_number(F.col("_props"), "$.results") == 0, F.lit(False)).alias("empty"))
                .filter(F.col("query").isNotNull())
                .withColumn("term", clean_spaces(F.lower(nfc("query")))).filter("term <> ''"))
    return searches.groupBy("term").agg(
        F.count("*").alias("searches"), F.count_if("empty").alias("empty_searches"), F.count_if("viewed").alias("viewed"),
        F.count_if("carted").alias("carted"), (F.count_if("carted") / F.count("*")).alias("cart_rate"))


SEARCH_EFFECTIVENESS_SQL = "WITH " + UNIQUE_EVENTS_CTE_SQL + r""",
s AS (
  SELECT event_id, device_id, event_ts, json_extract_string(props, '$.query') AS q,
         json_type(props, '$.results') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           AND TRY_CAST(json_extract_string(props, '$.results') AS DOUBLE) = 0 AS nothing
  FROM (SELECT * FROM ev WHERE t = 'search' AND json_valid(props))
  WHERE json_type(props) = 'OBJECT' AND json_type(props, '$.query') = 'VARCHAR'),
terms AS (
  SELECT *, trim(regexp_replace(lower(nfc_normalize(q)), '\s+', ' ', 'g')) AS term,
         EXISTS (SELECT 1 FROM ev a WHERE a.device_id = s.device_id AND a.t = 'product_view'
                 AND a.event_ts > s.event_ts AND a.event_ts <= s.event_ts + INTERVAL 30 MINUTE) AS viewed,
         EXISTS (SELECT 1 FROM ev a WHERE a.device_id = s.device_id AND a.t = 'add_to_cart'
                 AND a.event_ts > s.event_ts AND a.event_ts <= s.event_ts + INTERVAL 30 MINUTE) AS carted
  FROM s)
SELECT term, count(*) AS searches, count(*) FILTER (WHERE nothing) AS empty_searches,
       count(*) FILTER (WHERE viewed) AS viewed, count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE carted) / count(*) AS cart_rate
FROM terms WHERE term <> '' GROUP BY term
"""


def words(text: str | Column) -> Column:
    """The runs of letters and digits of a text in composed Unicode form and lower case, repeats included."""
    return F.regexp_extract_all(F.lower(nfc(text)), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def ranked_products(terms: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` active products that match each distinct ``term`` best, by BM25 over title, category and tags.

    Returns (term, rank, product_id, score). A word counts more the fewer products have it, and
    the more often and in the shorter a text it stands. Equal scores rank by product_id. Terms
    without any word of the catalog return nothing; neither do null terms or inactive products.
    Only words that someone searched for are joined.
    """
    texts = products.filter("is_active").select("product_id", words(F.concat_ws(" ", "title", "category_path", "tags")).alias("words"))
    size = texts.agg(F.count("*").alias("products"), F.avg(F.size("words")).alias("length")).first()
    asked = terms.select("term").distinct().select("term", F.explode(F.array_distinct(words("term"))).alias("word"))
    found = (texts.select("product_id", F.size("words").alias("length"), F.explode("words").alias("word"))
             .join(asked.select("word").distinct(), "word", "left_semi")
             .groupBy("word", "product_id", "length").agg(F.count("*").alias("times")))
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (size["products"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    # An empty catalog has no mean length, and no rows to divide by it.
    damping = F.col("times") + 1.2 * (0.25 + 0.75 * F.col("length") / (size["length"] or 1.0))
    weighed = found.join(holders, "word").select("word", "product_id", (rarity * F.col("times") * 2.2 / damping).alias("weight"))
    scores = (asked.join(weighed, "word").groupBy("term", "product_id")
              .agg(F.round(F.sum("weight"), 6).alias("score")))
    return top_k_per_group(scores, ["term"], [F.desc("score"), F.asc("product_id")], k, "rank").select(
        "term", "rank", "product_id", "score")


def product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: for every term searched in the shop, the ten active products whose texts match it best."""
    events = unique_events(read_table(spark, data_dir, "web_events"), ["event_type", "props"])
    terms = events.filter("event_type = 'search'").select(
        clean_spaces(F.lower(nfc(json_string(parse_props("props"), "$.query")))).alias("term"))
    return ranked_products(terms, read_table(spark, data_dir, "products"))


PRODUCT_SEARCH_SQL = "WITH " + UNIQUE_EVENTS_CTE_SQL + r""",
terms AS (
  SELECT DISTINCT trim(regexp_replace(lower(nfc_normalize(json_extract_string(props, '$.query'))), '\s+', ' ', 'g')) AS term
  FROM (SELECT * FROM ev WHERE t = 'search' AND json_valid(props))
  WHERE json_type(props) = 'OBJECT' AND json_type(props, '$.query') = 'VARCHAR'),
asked AS (SELECT DISTINCT term, unnest(regexp_extract_all(term, '[\p{L}\p{Nd}]+')) AS word FROM terms),
texts AS (
  SELECT product_id, regexp_extract_all(lower(nfc_normalize(
           concat_ws(' ', title, category_path, array_to_string(tags, ' ')))), '[\p{L}\p{Nd}]+') AS words
  FROM products WHERE is_active),
size AS (SELECT count(*) AS n, avg(len(words)) AS a FROM texts),
found AS (
  SELECT word, product_id, l, count(*) AS f
  FROM (SELECT product_id, len(words) AS l, unnest(words) AS word FROM texts) GROUP BY ALL),
scores AS (
  SELECT term, product_id,
         round(sum(ln(1 + (size.n - h + 0.5) / (h + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
  FROM asked JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS h FROM found) USING (word), size
  GROUP BY term, product_id)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY score DESC, product_id) AS INT) AS rank, product_id, score
FROM scores QUALIFY rank <= 10
"""
