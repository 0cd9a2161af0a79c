"""Every report query equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from orderlake.jobs import reference_sql as S
from orderlake.jobs import reports as J
from tests.conftest import assert_same_rows, duck

# (query function, reference SQL, whether row order is part of the result)
CASES = [
    (J.bronze_orders, S.BRONZE_ORDERS_SQL, False),
    (J.silver_orders, S.SILVER_ORDERS_SQL, False),
    (J.fct_order, S.FCT_ORDER_SQL, False),
    (J.dim_customer, S.DIM_CUSTOMER_SQL, False),
    (J.dim_product, S.DIM_PRODUCT_SQL, False),
    (J.dim_customer_latest, S.DIM_CUSTOMER_LATEST_SQL, False),
    (J.dim_product_latest, S.DIM_PRODUCT_LATEST_SQL, False),
    (J.star_lookup, S.STAR_LOOKUP_SQL, False),
    (J.category_price_bands, S.CATEGORY_PRICE_BANDS_SQL, False),
    (J.join_customer_rows, S.JOIN_CUSTOMER_SQL, False),
    (J.join_product_rows, S.JOIN_PRODUCT_SQL, False),
    (J.orders_in_us_and_canada, S.ORDERS_IN_COUNTRY_SQL, False),
    (J.daily_revenue, S.DAILY_REVENUE_SQL, True),
    (J.revenue_by_country, S.REVENUE_BY_COUNTRY_SQL, True),
    (J.category_volume, S.CATEGORY_VOLUME_SQL, True),
    (J.revenue_by_category, S.REVENUE_BY_CATEGORY_SQL, False),
    (J.customers_per_country, S.CUSTOMERS_PER_COUNTRY_SQL, False),
    (J.sales_kpis, S.SALES_KPIS_SQL, False),
    (J.payment_method_share, S.PAYMENT_METHOD_SHARE_SQL, False),
    (J.order_status_share, S.ORDER_STATUS_SHARE_SQL, False),
    (J.revenue_by_weekday, S.REVENUE_BY_WEEKDAY_SQL, True),
    (J.revenue_date_drill, S.REVENUE_DATE_DRILL_SQL, False),
    (J.revenue_by_status, S.REVENUE_BY_STATUS_SQL, False),
    (J.daily_status_mix, S.DAILY_STATUS_MIX_SQL, False),
    (J.customer_order_summary, S.CUSTOMER_ORDER_SUMMARY_SQL, False),
    (J.top_customers_by_revenue, S.TOP_CUSTOMERS_BY_REVENUE_SQL, True),
    (J.top_customers_by_orders, S.TOP_CUSTOMERS_BY_ORDERS_SQL, True),
    (J.top_customer_names_by_revenue, S.TOP_CUSTOMER_NAMES_BY_REVENUE_SQL, True),
    (J.top_categories_by_revenue, S.TOP_CATEGORIES_BY_REVENUE_SQL, True),
    (J.top_categories_by_quantity, S.TOP_CATEGORIES_BY_QUANTITY_SQL, True),
    (J.top_products_by_revenue, S.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (J.top_products_by_orders, S.TOP_PRODUCTS_BY_ORDERS_SQL, True),
    (J.most_common_status, S.MOST_COMMON_STATUS_SQL, True),
    (J.top_customers_per_country, S.TOP_CUSTOMERS_PER_COUNTRY_SQL, False),
    (J.top_products_per_category, S.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    (J.payment_method_by_country, S.PAYMENT_METHOD_BY_COUNTRY_SQL, False),
    (J.monthly_revenue_by_country_category, S.MONTHLY_REVENUE_BY_COUNTRY_CATEGORY_SQL, False),
    (J.dq_duplicate_transaction, S.DQ_DUPLICATE_TRANSACTION_SQL, False),
    (J.dq_invalid_country, S.DQ_INVALID_COUNTRY_SQL, False),
    (J.dq_negative_quantity, S.DQ_NEGATIVE_QUANTITY_SQL, False),
    (J.quality_gate_report, S.QUALITY_GATE_SQL, False),
    (J.quality_gate_with_threshold, S.QUALITY_GATE_WITH_THRESHOLD_SQL, False),
    (J.duplicate_sample, S.DUPLICATE_SAMPLE_SQL, True),
    (J.loaded_transactions, S.LOADED_TRANSACTIONS_SQL, False),
    (J.future_dated_orders, S.FUTURE_DATED_ORDERS_SQL, False),
    (J.silver_drop_summary, S.SILVER_DROP_SUMMARY_SQL, False),
    (J.customer_dimension_conflicts, S.CUSTOMER_DIMENSION_CONFLICTS_SQL, False),
    (J.column_checks, S.COLUMN_CHECKS_SQL, False),
    (J.reconcile_source_to_raw, S.RECONCILE_SOURCE_TO_RAW_SQL, False),
    (J.revenue_by_latest_country, S.REVENUE_BY_LATEST_COUNTRY_SQL, True),
    (J.cancellation_spikes, S.CANCELLATION_SPIKES_SQL, False),
    (J.customer_history, S.CUSTOMER_HISTORY_SQL, False),
    (J.customer_follow_up, S.CUSTOMER_FOLLOW_UP_SQL, False),
    (J.monthly_repeat_customers, S.MONTHLY_REPEAT_CUSTOMERS_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql, ordered):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    actual = query(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in actual], expected, ordered=ordered)


STATEFUL_CASES = [
    ("incremental_silver_upsert", S.INCREMENTAL_SILVER_UPSERT_SQL),
    ("silver_change_feed", S.SILVER_CHANGE_FEED_SQL),
    ("insert_unseen_transactions", S.INSERT_UNSEEN_TRANSACTIONS_SQL),
    ("write_bucketed_gold", S.WRITE_BUCKETED_GOLD_SQL),
    ("build_layers_counts", S.BUILD_LAYERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", STATEFUL_CASES, ids=[c[0] for c in STATEFUL_CASES])
def test_table_writing_query_matches_reference_sql(spark, folder, name, sql):
    import os

    from orderlake.jobs import tables
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    actual = getattr(tables, name)(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in actual], expected)
