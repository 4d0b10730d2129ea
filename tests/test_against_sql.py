"""Spark results against the plain-SQL statement of the same load, in DuckDB."""

import pytest

from landfall.plans import loads, star_sql
from tests.sql_compare import duck, rows_equal

RUN_TIME_FREE = {
    "trans": ["source_file_name", "raw_load_timestamp"],
}


JOBS = [
    (loads.append_raw_orders, star_sql.APPEND_RAW_ORDERS_SQL, None),
    (loads.append_raw_customers, star_sql.APPEND_RAW_CUSTOMERS_SQL, None),
    (loads.append_raw_products, star_sql.APPEND_RAW_PRODUCTS_SQL, None),
    (
        loads.transform_orders,
        star_sql.TRANSFORM_ORDERS_SQL,
        ["order_id", "customer_id", "product_id", "quantity", "order_amount", "order_date", "order_year",
         "order_month", "order_status", "last_updated_date", "source_file_name", "raw_load_timestamp"],
    ),
    (
        loads.transform_customers,
        star_sql.TRANSFORM_CUSTOMERS_SQL,
        ["customer_id", "customer_name", "city", "created_date", "is_active", "source_file_name", "raw_load_timestamp"],
    ),
    (
        loads.transform_products,
        star_sql.TRANSFORM_PRODUCTS_SQL,
        ["product_id", "product_name", "category", "unit_price", "is_active", "source_file_name", "raw_load_timestamp"],
    ),
    (
        loads.load_dim_customer,
        star_sql.LOAD_DIM_CUSTOMER_SQL,
        ["customer_key", "customer_id", "customer_name", "city", "created_date", "is_active"],
    ),
    (
        loads.load_fact_sales,
        star_sql.LOAD_FACT_SALES_SQL,
        ["order_id", "customer_key", "product_key", "quantity", "order_amount", "order_date", "order_year",
         "order_month", "order_status"],
    ),
]


@pytest.mark.parametrize("query,sql,cols", JOBS, ids=[q.__name__ for q, _, _ in JOBS])
def test_jobs_on_disk_match_sql(spark, odd_dir, query, sql, cols):
    ok, why = rows_equal(query(spark, odd_dir), duck(odd_dir), sql, cols)
    assert ok, why
