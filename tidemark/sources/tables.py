"""Declared schemas of the raw feeds and a reader that applies them.

Reading with a declared schema means a drifted or corrupt feed fails loudly at the scan
instead of silently changing column types downstream, and it skips schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw shop feeds, as delivered.
SCHEMAS: dict[str, str] = {
    "shoppers": (
        "shopper_id bigint, email string, full_name string, country_code string, segment string, "
        "signup_ts timestamp, marketing_opt_in boolean, primary_device_id string"
    ),
    "shopper_updates": (
        "change_id bigint, shopper_id bigint, op string, email string, full_name string, "
        "country_code string, segment string, changed_ts timestamp, ingest_ts timestamp"
    ),
    "products": (
        "product_id bigint, sku string, title string, brand string, category_path string, "
        "list_price decimal(12,2), tags array<string>, "
        "dimensions struct<weight_g:int,length_mm:int,width_mm:int,height_mm:int>, "
        "is_active boolean, created_ts timestamp"
    ),
    "web_orders": (
        "order_id bigint, shopper_id bigint, order_ts timestamp, updated_ts timestamp, status string, "
        "channel string, currency string, order_total decimal(14,2), shipping_fee decimal(10,2), "
        "campaign_code string, ship_to struct<country:string,postal_code:string,city:string>"
    ),
    "order_lines": (
        "order_id bigint, line_no int, product_id bigint, quantity int, unit_price decimal(12,2), "
        "discount_pct int, tax_rate double, line_status string, ship_ts timestamp"
    ),
    "web_events": (
        "event_id string, event_ts timestamp, received_ts timestamp, device_id string, shopper_id bigint, "
        "event_type string, page_url string, product_id bigint, order_id bigint, value double, "
        "props string, user_agent string"
    ),
    "product_reviews": (
        "review_id bigint, product_id bigint, shopper_id bigint, rating int, review_ts timestamp, "
        "lang string, title string, body string, helpful_votes int"
    ),
    "fx_rates": "currency string, rate_date date, usd_per_unit decimal(18,8), published_ts timestamp",
    "campaigns": (
        "campaign_id bigint, campaign_code string, channel string, start_ts timestamp, "
        "end_ts timestamp, budget decimal(12,2)"
    ),
    # Shared star schema and vector store.
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name`` as a StructType."""
    return T.StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
