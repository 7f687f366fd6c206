"""Jobs agree with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from tidemark.plans import (
    audit, catalog, events, finance, fx, loyalty, orders, revenue, reviews, search, shoppers, star,
)

CASES = [
    (search.product_search, search.PRODUCT_SEARCH_SQL),
    (star.revenue_by_region_year, star.REVENUE_BY_REGION_YEAR_SQL),
    (fx.fx_rates_latest, fx.FX_RATES_LATEST_SQL),
    (orders.orders_with_lines, orders.ORDERS_WITH_LINES_SQL),
    (orders.orders_without_lines, orders.ORDERS_WITHOUT_LINES_SQL),
    (orders.order_line_counts, orders.ORDER_LINE_COUNTS_SQL),
    (orders.lines_unknown_products, orders.LINES_UNKNOWN_PRODUCTS_SQL),
    (orders.discounted_lines, orders.DISCOUNTED_LINES_SQL),
    (orders.pricing_summary, orders.PRICING_SUMMARY_SQL),
    (orders.order_total_mismatches, orders.ORDER_TOTAL_MISMATCHES_SQL),
    (revenue.order_net_revenue_usd, revenue.ORDER_NET_REVENUE_USD_SQL),
    (revenue.daily_revenue_usd, revenue.DAILY_REVENUE_USD_SQL),
    (revenue.top_shoppers, revenue.TOP_SHOPPERS_SQL),
    (revenue.revenue_rollup_channel_status, revenue.REVENUE_ROLLUP_CHANNEL_STATUS_SQL),
    (events.device_sessions, events.DEVICE_SESSIONS_SQL),
    (events.session_funnel_daily, events.SESSION_FUNNEL_DAILY_SQL),
    (events.late_events, events.LATE_EVENTS_SQL),
    (events.hourly_traffic_by_weekday, events.HOURLY_TRAFFIC_BY_WEEKDAY_SQL),
    (events.busiest_devices_daily, events.BUSIEST_DEVICES_DAILY_SQL),
    (events.abandoned_carts, events.ABANDONED_CARTS_SQL),
    (events.views_before_purchase, events.VIEWS_BEFORE_PURCHASE_SQL),
    (shoppers.shoppers_current, shoppers.SHOPPERS_CURRENT_SQL),
    (shoppers.shopper_history_scd2, shoppers.SHOPPER_HISTORY_SCD2_SQL),
    (revenue.revenue_cube_country_channel, revenue.REVENUE_CUBE_COUNTRY_CHANNEL_SQL),
    (revenue.revenue_grouping_sets, revenue.REVENUE_GROUPING_SETS_SQL),
    (revenue.category_revenue_share, revenue.CATEGORY_REVENUE_SHARE_SQL),
    (revenue.top_products_per_category, revenue.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (revenue.product_rank_in_category, revenue.PRODUCT_RANK_IN_CATEGORY_SQL),
    (revenue.campaign_performance, revenue.CAMPAIGN_PERFORMANCE_SQL),
    (revenue.moving_avg_daily_revenue, revenue.MOVING_AVG_DAILY_REVENUE_SQL),
    (revenue.rfm_scores, revenue.RFM_SCORES_SQL),
    (loyalty.shoppers_active_both_years, loyalty.SHOPPERS_ACTIVE_BOTH_YEARS_SQL),
    (loyalty.shoppers_active_either_year, loyalty.SHOPPERS_ACTIVE_EITHER_YEAR_SQL),
    (loyalty.shoppers_lapsed, loyalty.SHOPPERS_LAPSED_SQL),
    (loyalty.monthly_cohort_retention, loyalty.MONTHLY_COHORT_RETENTION_SQL),
    (orders.orders_current, orders.ORDERS_CURRENT_SQL),
    (orders.order_status_durations, orders.ORDER_STATUS_DURATIONS_SQL),
    (orders.ingest_order_lines, orders.INGEST_ORDER_LINES_SQL),
    (fx.fx_rates_daily_filled, fx.FX_RATES_DAILY_FILLED_SQL),
    (catalog.category_path_levels, catalog.CATEGORY_PATH_LEVELS_SQL),
    (catalog.product_tag_counts, catalog.PRODUCT_TAG_COUNTS_SQL),
    (reviews.rating_histograms, reviews.RATING_HISTOGRAMS_SQL),
    (reviews.product_rating_vs_returns, reviews.PRODUCT_RATING_VS_RETURNS_SQL),
    (shoppers.orders_with_shopper_asof, shoppers.ORDERS_WITH_SHOPPER_ASOF_SQL),
    (shoppers.ingest_shopper_updates, shoppers.INGEST_SHOPPER_UPDATES_SQL),
    (shoppers.top_shoppers_per_country, shoppers.TOP_SHOPPERS_PER_COUNTRY_SQL),
    (reviews.ingest_product_reviews, reviews.INGEST_PRODUCT_REVIEWS_SQL),
    (reviews.reposted_reviews, reviews.REPOSTED_REVIEWS_SQL),
    (catalog.catalog_normalized, catalog.CATALOG_NORMALIZED_SQL),
    (events.product_conversion, events.PRODUCT_CONVERSION_SQL),
    (events.campaign_touches_from_urls, events.CAMPAIGN_TOUCHES_FROM_URLS_SQL),
    (loyalty.shopper_order_history, loyalty.SHOPPER_ORDER_HISTORY_SQL),
    (shoppers.shopper_profile, shoppers.SHOPPER_PROFILE_SQL),
    (finance.sales_tax_report, finance.SALES_TAX_REPORT_SQL),
    (finance.refund_rate_by_channel, finance.REFUND_RATE_BY_CHANNEL_SQL),
    (finance.customer_lifetime_value, finance.CUSTOMER_LIFETIME_VALUE_SQL),
    (audit.reconcile_purchases, audit.RECONCILE_PURCHASES_SQL),
    (search.search_effectiveness, search.SEARCH_EFFECTIVENESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)
