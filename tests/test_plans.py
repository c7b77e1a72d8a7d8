"""Tests for the predefined queries against their reference SQL on sample, edge-case and empty tables."""

import pytest

from starloom.plans import (
    cleaning,
    cleaning_sql,
    forecast,
    forecast_sql,
    identity,
    identity_sql,
    music,
    music_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    warehouse,
    warehouse_sql,
)

ORDERED_QUERIES = {
    sales.top_customers: sales_sql.TOP_CUSTOMERS,
    sales.monthly_revenue: sales_sql.MONTHLY_REVENUE,
    sales.top_products: sales_sql.TOP_PRODUCTS,
    sales.top_customer_activity: sales_sql.TOP_CUSTOMER_ACTIVITY,
    sales.customers_without_orders: sales_sql.CUSTOMERS_WITHOUT_ORDERS,
    music.monthly_listens: music_sql.MONTHLY_LISTENS,
    music.genre_region_listens: music_sql.GENRE_REGION_LISTENS,
}
UNORDERED_QUERIES = {
    cleaning.canonical_order_ids: cleaning_sql.CANONICAL_ORDER_IDS,
    cleaning.parsed_order_amounts: cleaning_sql.PARSED_ORDER_AMOUNTS,
    cleaning.parsed_event_times: cleaning_sql.PARSED_EVENT_TIMES,
    cleaning.clean_customers: cleaning_sql.CLEAN_CUSTOMERS,
    cleaning.clean_products: cleaning_sql.CLEAN_PRODUCTS,
    cleaning.clean_orders: cleaning_sql.CLEAN_ORDERS,
    cleaning.clean_payments: cleaning_sql.CLEAN_PAYMENTS,
    cleaning.clean_events: cleaning_sql.CLEAN_EVENTS,
    cleaning.cleaning_counts: cleaning_sql.CLEANING_COUNTS,
    cleaning.rejected_rows: cleaning_sql.REJECTED_ROWS,
    cleaning.recoverable_keys: cleaning_sql.RECOVERABLE_KEYS,
    cleaning.daily_volumes: cleaning_sql.DAILY_VOLUMES,
    quality.export_profiles: quality_sql.EXPORT_PROFILES,
    quality.business_rule_violations: quality_sql.BUSINESS_RULE_VIOLATIONS,
    quality.constraint_violations: quality_sql.CONSTRAINT_VIOLATIONS,
    quality.monthly_error_rates: quality_sql.MONTHLY_ERROR_RATES,
    warehouse.load_dim_customer: warehouse_sql.DIM_CUSTOMER,
    warehouse.load_dim_product: warehouse_sql.DIM_PRODUCT,
    warehouse.load_dim_date: warehouse_sql.DIM_DATE,
    warehouse.load_fact_order: warehouse_sql.FACT_ORDER,
    warehouse.load_fact_payment: warehouse_sql.FACT_PAYMENT,
    warehouse.load_fact_event: warehouse_sql.FACT_EVENT,
    warehouse.load_warehouse: warehouse_sql.INITIAL_LOAD,
    warehouse.load_watermarks: warehouse_sql.STORED_WATERMARKS,
    warehouse.warehouse_integrity: warehouse_sql.WAREHOUSE_INTEGRITY,
    sales.order_payment_reconciliation: sales_sql.ORDER_PAYMENT_RECONCILIATION,
    sales.customer_summary: sales_sql.CUSTOMER_SUMMARY,
    sales.category_city_revenue: sales_sql.CATEGORY_CITY_REVENUE,
    sales.product_conversion: sales_sql.PRODUCT_CONVERSION,
    music.top_album_in_genre: music_sql.TOP_ALBUM_IN_GENRE,
    music.top_albums_per_genre: music_sql.TOP_ALBUMS_PER_GENRE,
    music.hit_songs: music_sql.HIT_SONGS,
    music.top_artist_by_hits: music_sql.TOP_ARTIST_BY_HITS,
    music.top_collaboration_album: music_sql.TOP_COLLABORATION_ALBUM,
    music.artist_monthly_listens: music_sql.ARTIST_MONTHLY_LISTENS,
    music.artist_collaboration_pairs: music_sql.ARTIST_COLLABORATION_PAIRS,
    music.exported_report_totals: music_sql.EXPORTED_REPORT_TOTALS,
    music.frequent_songs: music_sql.FREQUENT_SONGS,
    identity.resolve_linked_ids: identity_sql.LINKED_IDS,
    identity.resolve_all_ids: identity_sql.ALL_IDS,
    identity.merge_observed_links: identity_sql.IDS_BEFORE_AND_AFTER_LINKS,
    identity.monthly_listeners: identity_sql.MONTHLY_LISTENERS,
    identity.merge_lookalike_names: identity_sql.LOOKALIKE_NAMES,
    identity.customer_identity_clusters: identity_sql.CUSTOMER_IDENTITY_CLUSTERS,
    identity.merged_customer_spend: identity_sql.MERGED_CUSTOMER_SPEND,
    identity.duplicate_pairs: identity_sql.DUPLICATE_PAIRS,
    identity.duplicate_product_sales: identity_sql.DUPLICATE_PRODUCT_SALES,
    forecast.monthly_grid: forecast_sql.MONTHLY_GRID,
    forecast.series_status: forecast_sql.SERIES_STATUS,
    forecast.standard_forecast: forecast_sql.STANDARD_FORECAST,
    forecast.baseline_errors: forecast_sql.BASELINE_ERRORS,
}
VIOLATION_QUERIES = {
    quality.error_log: quality_sql.ERROR_LOG,
    quality.invalid_emails: quality_sql.INVALID_EMAILS,
    quality.orphan_orders: quality_sql.ORPHAN_ORDERS,
    quality.orphan_payments: quality_sql.ORPHAN_PAYMENTS,
    quality.orphan_events: quality_sql.ORPHAN_EVENTS,
    quality.duplicate_customers: quality_sql.DUPLICATE_CUSTOMERS,
    quality.negative_values: quality_sql.NEGATIVE_VALUES,
}


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_ordered_query_matches_sql(check_on_every_folder, query):
    check_on_every_folder(query, ORDERED_QUERIES[query], ordered=True)


@pytest.mark.parametrize("query", UNORDERED_QUERIES)
def test_unordered_query_matches_sql(check_on_every_folder, query):
    check_on_every_folder(query, UNORDERED_QUERIES[query])


@pytest.mark.parametrize("query", VIOLATION_QUERIES)
def test_violation_query_matches_sql(check_on_every_folder, query):
    check_on_every_folder(
        query, VIOLATION_QUERIES[query], without=["id", "error_timestamp", "raw_data"]
    )
