"""Product catalog: normalized codes, categories and tags.

The catalog is bounded (it does not grow with traffic), so its per-product work is
cheap; joins against it are broadcast by Spark's size-checked join selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import category_parts, strip_ws
from tidemark.plans.orders import write_keyed
from tidemark.session import table_dir
from tidemark.sources import read_table


def normalized_tags(c="tags"):
    """Distinct trimmed, lower-cased, non-empty tags in ascending order; empty for null."""
    cleaned = F.filter(F.transform(F.col(c), lambda t: F.lower(strip_ws(t))),
                       lambda t: t.isNotNull() & (t != F.lit("")))
    return F.coalesce(F.array_sort(F.array_distinct(cleaned)), F.array().cast("array<string>"))


def normalize_catalog(products: DataFrame) -> DataFrame:
    """One row per product with normalized sku, title, brand, category and tags."""
    parts = category_parts("category_path")
    brand = strip_ws("brand")
    out = products.select(
        "product_id", F.upper(strip_ws("sku")).alias("sku"), strip_ws("title").alias("title"),
        F.when(brand != "", brand).alias("brand"),
        F.when(F.size(parts) > 0, F.array_join(parts, " > ")).alias("category"),
        "list_price", normalized_tags().alias("tags"),
        F.col("dimensions.weight_g").alias("weight_g"), "is_active")
    same_sku = F.count(F.lit(1)).over(Window.partitionBy("sku"))
    return out.withColumn("sku_conflict", same_sku > 1)


def catalog_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the normalized catalog and flag products whose code collides with another's."""
    out = normalize_catalog(read_table(spark, data_dir, "products"))
    path = table_dir(spark, "catalog_normalized", data_dir, "catalog")
    write_keyed(out, path, "product_id")
    return spark.read.parquet(path)


def category_path_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: each product's category path split into levels, case kept."""
    products = read_table(spark, data_dir, "products")
    parts = F.col("levels")
    return products.select("product_id", category_parts("category_path", lower=False).alias("levels")).select(
        "product_id", *[F.try_element_at(parts, F.lit(i)).alias(f"level{i}") for i in (1, 2, 3)],
        F.size(parts).cast("int").alias("depth"), "levels")


def product_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: products, and active products, carrying each tag."""
    products = read_table(spark, data_dir, "products")
    tagged = products.select("is_active", F.explode(normalized_tags()).alias("tag"))
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count(F.when(F.col("is_active"), F.lit(1))).cast("bigint").alias("active_products"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

CATEGORY_PATH_LEVELS_SQL = """
WITH p AS (
  SELECT product_id,
         coalesce(list_filter(list_transform(string_split_regex(category_path, '[>/]'), lambda x: trim(x)),
                              lambda x: x <> ''), []) AS levels
  FROM products)
SELECT product_id, levels[1] AS level1, levels[2] AS level2, levels[3] AS level3,
       CAST(len(levels) AS INTEGER) AS depth, levels
FROM p
"""

PRODUCT_TAG_COUNTS_SQL = """
WITH t AS (
  SELECT DISTINCT product_id, is_active, lower(trim(tag)) AS tag FROM products, unnest(tags) AS u(tag))
SELECT tag, CAST(count(*) AS BIGINT) AS products, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_products
FROM t WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag
"""

CATALOG_NORMALIZED_SQL = """
WITH p AS (
  SELECT product_id, upper(trim(sku)) AS sku, trim(title) AS title, nullif(trim(brand), '') AS brand,
         nullif(array_to_string(list_filter(list_transform(string_split_regex(category_path, '[>/]'),
                                                           lambda x: lower(trim(x))), lambda x: x <> ''), ' > '), '')
           AS category,
         list_price,
         coalesce(list_sort(list_distinct(list_filter(list_transform(tags, lambda t: lower(trim(t))),
                                                      lambda t: t IS NOT NULL AND t <> ''))), []) AS tags,
         dimensions.weight_g AS weight_g, is_active
  FROM products)
SELECT *, count(*) OVER (PARTITION BY sku) > 1 AS sku_conflict FROM p
"""
