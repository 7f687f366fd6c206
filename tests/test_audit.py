"""The feed audit agrees with counting every column on its own."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck
from tidemark.plans.audit import FEEDS, audit_feeds

KNOWN = {
    "product_id": ("products", "SELECT product_id FROM products"),
    "order_id": ("web_orders", "SELECT order_id FROM web_orders"),
    "shopper_id": ("shoppers", "SELECT shopper_id FROM shoppers UNION SELECT shopper_id FROM shopper_updates WHERE op = 'I'"),
    "campaign_code": ("campaigns", "SELECT campaign_code FROM campaigns"),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_column_is_counted(spark, scale):
    con, expected = duck(data_dir(scale)), set()
    for table in FEEDS:
        for column in (c[0] for c in con.execute(f"SELECT * FROM {table} LIMIT 0").description):
            rows, nulls = con.execute(f"SELECT count(*), count(*) FILTER (WHERE {column} IS NULL) FROM {table}").fetchone()
            owner, known = KNOWN.get(column, (table, ""))
            unknown = None
            if owner != table:
                value = f"upper(trim({column}))" if column == "campaign_code" else column
                unknown = con.execute(f"SELECT count(*) FROM {table} WHERE {column} IS NOT NULL AND {value} NOT IN "
                                      f"(SELECT * FROM ({known}) k(v) WHERE v IS NOT NULL)").fetchone()[0]
            expected.add((table, column, rows, nulls, unknown))
    assert {tuple(r) for r in audit_feeds(spark, data_dir(scale)).collect()} == expected
