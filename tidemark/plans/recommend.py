"""Product recommendations learned from what all shoppers bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import global_position, top_k_per_group
from tidemark.plans.orders import live_orders
from tidemark.session import checkpoint_root
from tidemark.sources import read_table

PER_SHOPPER = 10
#: Products whose factors are held in memory at once; a larger catalog is scored in several passes.
PRODUCTS_AT_ONCE = 100_000
#: Scores computed at once, to bound a task's memory.
_SCORES = 1 << 22


def purchases(web_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (shopper_id, product_id) bought in current orders that aren't cancelled."""
    lines = order_lines.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull()).select("order_id", "product_id")
    lines = lines.join(products.select("product_id"), "product_id", "left_semi")
    orders = live_orders(web_orders, ["shopper_id"]).filter(F.col("shopper_id").isNotNull()).select("order_id", "shopper_id")
    return lines.join(orders, "order_id").select("shopper_id", "product_id").distinct()


def recommend(bought: DataFrame, products: DataFrame, per_shopper: int = PER_SHOPPER, rank: int = 8,
              at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """The ``per_shopper`` products that suit each shopper best, of those active, sold and not yet bought.

    ``bought`` holds distinct (shopper_id, product_id). It is factorised into ``rank`` numbers per
    shopper and product, whose products come close to 1 where something was bought. The score
    adds the share of shoppers who bought the product, as most shoppers bought too little to
    show a taste of their own. Returns (shopper_id, rank, product_id, score), with all
    candidates where there are fewer.
    """
    checkpoint_root(bought.sparkSession)
    bought = bought.checkpoint()
    # The factorisation knows both sides by 32-bit numbers.
    users = global_position(bought.select("shopper_id").distinct(), [F.col("shopper_id")], "user")
    items = global_position(bought.select("product_id").distinct(), [F.col("product_id")], "item")
    numbered = bought.join(users, "shopper_id").join(items, "product_id").select(
        "shopper_id", F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"), F.lit(1.0).alias("bought"))
    numbered = numbered.checkpoint()
    schema = bought.select("shopper_id", F.lit(0).alias("rank"), "product_id", F.lit(0.0).alias("score")).schema
    if numbered.isEmpty():
        return bought.sparkSession.createDataFrame([], schema)
    model = ALS(rank=rank, maxIter=8, regParam=0.1, implicitPrefs=True, alpha=1.0, seed=7, userCol="user", itemCol="item",
                ratingCol="bought").fit(numbered)
    # A shopper's list is at most as long as the catalog.
    tastes = (numbered.groupBy("user", "shopper_id").agg(F.collect_list("item").alias("own"))
              .join(model.userFactors, F.col("user") == F.col("id")).select("shopper_id", "own", "features"))
    shoppers = users.count()
    share = numbered.groupBy("item").agg((F.count("*") / shoppers).cast("float").alias("share"))
    offered = model.itemFactors.join(items, F.col("id") == F.col("item")).join(share, "item").join(
        products.filter("is_active").select("product_id"), "product_id", "left_semi").select(
        "item", "product_id", "share", "features")
    offered = offered.checkpoint()

    def best_of(part: pa.Table) -> DataFrame:
        item, product = part["item"].to_numpy(), part["product_id"].to_numpy()
        factors, share = np.stack(part["features"].to_numpy()), part["share"].to_numpy()
        place = np.full(int(item.max()) + 1, -1)
        place[item] = np.arange(len(item))
        size = min(per_shopper, len(item))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, max(1, _SCORES // len(item))):
                    some = batch.slice(at, max(1, _SCORES // len(item)))
                    scores = np.stack(some["features"].to_numpy(zero_copy_only=False)) @ factors.T + share
                    own = some["own"].flatten().to_numpy()
                    row = np.repeat(np.arange(some.num_rows), some["own"].value_lengths().to_numpy())
                    known = own < len(place)
                    row, own = row[known], place[own[known]]
                    scores[row[own >= 0], own[own >= 0]] = -np.inf
                    top = np.argpartition(-scores, size - 1, axis=1)[:, :size].ravel()
                    row = np.repeat(np.arange(some.num_rows), size)
                    value = scores[row, top].astype(float)
                    open_ = np.isfinite(value)
                    yield pa.RecordBatch.from_arrays(
                        [some["shopper_id"].take(pa.array(row[open_])), pa.array(product[top[open_]]), pa.array(value[open_])],
                        ["shopper_id", "product_id", "score"])

        return tastes.mapInArrow(run, "shopper_id long, product_id long, score double")

    passes = [best_of(part) for low in range(0, items.count(), at_once)
              if (part := offered.filter((F.col("item") > low) & (F.col("item") <= low + at_once)).toArrow()).num_rows]
    if not passes:
        return bought.sparkSession.createDataFrame([], schema)
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    return top_k_per_group(found, ["shopper_id"], [F.desc("score"), F.col("product_id")], per_shopper, "rank").select(
        "shopper_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: ten products for every shopper who has bought something."""
    web_orders, order_lines, products = (read_table(spark, data_dir, t) for t in ("web_orders", "order_lines", "products"))
    return recommend(purchases(web_orders, order_lines, products), products)
