"""The full load written as plain SQL (DuckDB dialect), for cross-checking.

These statements compute, over the landing tables registered as views under
their own names, the same verdicts, raw rows, trans state, dimensions, fact
and reports that the Spark jobs compute.  The tests run them in DuckDB and
compare.  Times that depend on the run (transformation, effective and fact
load times) are left out of the comparison.
"""

from __future__ import annotations

# Unicode white space: tab, line feed, vertical tab, form feed, carriage
# return, next line and every space/line/paragraph separator.
_WS = r"[\t\n\x0b\f\r\x{85}\p{Z}]"


def _std(c: str) -> str:
    # DuckDB upper-cases 'ß' to 'ẞ'; full case mapping gives 'SS'.
    return f"upper(replace(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), 'ß', 'ss'))"


def _short_date(v: str) -> str:
    y = f"try_cast(regexp_extract({v}, '^(\\d{{1,2}})-(\\d{{1,2}})-(\\d{{2}})$', 3) AS INTEGER)"
    m = f"try_cast(regexp_extract({v}, '^(\\d{{1,2}})-(\\d{{1,2}})-(\\d{{2}})$', 2) AS INTEGER)"
    d = f"try_cast(regexp_extract({v}, '^(\\d{{1,2}})-(\\d{{1,2}})-(\\d{{2}})$', 1) AS INTEGER)"
    year = f"(CASE WHEN {y} >= 69 THEN 1900 ELSE 2000 END + {y})"
    return (
        f"(CASE WHEN regexp_full_match({v}, '\\d{{1,2}}-\\d{{1,2}}-\\d{{2}}') "
        f"THEN try_cast(printf('%04d-%02d-%02d', {year}, {m}, {d}) AS DATE) END)"
    )


def _date_ok(v: str) -> str:
    return f"({v} IS NULL OR {v} = '' OR {_short_date(v)} IS NOT NULL)"


def _money(v: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({v}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN try_cast({v} AS DECIMAL(38,9)) END)"
    )


def _money_ok(v: str) -> str:
    return f"({v} IS NULL OR regexp_full_match({v}, '(?i)nan') OR {_money(v)} IS NOT NULL)"


def _null_map(cols: list[str]) -> str:
    names = ", ".join(f"'{c}'" for c in cols)
    counts = ", ".join(f"sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)::BIGINT" for c in cols)
    return f"map([{names}], [{counts}])"


_ORDER_COLS = [
    "order_id", "customer_id", "product_id", "quantity", "order_amount", "order_date", "order_status",
    "last_updated_date",
]
_CUSTOMER_COLS = ["customer_id", "customer_name", "city", "created_date"]
_PRODUCT_COLS = ["product_id", "product_name", "category", "unit_price"]

# Verdicts, raw rows, trans state, dimensions and fact of one full load.
STAR_SCHEMA_CTES = f"""
WITH
attempted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY generation) AS rn
    FROM landing_files WHERE NOT ends_with(file_name, '/')) WHERE rn = 1
),
files AS (
  SELECT a.*, split_part(string_split(a.file_name, '/')[-1], '_', 1) AS entity FROM attempted a
),
fc AS (
  SELECT f.*, c.entity IS NOT NULL AS has_contract, c.allowed_extensions, c.mandatory_columns,
         c.mandatory_non_null_columns, c.target_table, c.row_count_threshold
  FROM files f LEFT JOIN entity_contracts c ON c.entity = f.entity
),
row_checks AS (
  SELECT generation, count(*) AS n, {_null_map(_ORDER_COLS)} AS nulls,
         bool_or(NOT ({_date_ok('order_date')} AND {_date_ok('last_updated_date')})) AS bad_date,
         bool_or(NOT {_money_ok('order_amount')}) AS bad_amount
  FROM order_rows GROUP BY generation
  UNION ALL
  SELECT generation, count(*), {_null_map(_CUSTOMER_COLS)}, false, false FROM customer_rows GROUP BY generation
  UNION ALL
  SELECT generation, count(*), {_null_map(_PRODUCT_COLS)}, false, bool_or(NOT {_money_ok('unit_price')})
  FROM product_rows GROUP BY generation
),
checked AS (
  SELECT fc.*, coalesce(rc.n, 0) AS rows_seen, rc.nulls, coalesce(rc.bad_date, false) AS bad_date, coalesce(rc.bad_amount, false) AS bad_amount,
    coalesce(list_bool_or(list_transform(fc.allowed_extensions,
      lambda e: ends_with(lower(fc.file_name), lower(e)))), false) AS ext_ok,
    list_filter(fc.mandatory_columns,
      lambda m: NOT list_contains(list_transform(fc.footer_columns, lambda x: lower(x)), m))[1] AS missing,
    list_filter(fc.mandatory_non_null_columns, lambda c: coalesce(rc.nulls[c], 0) > 0)[1] AS null_col
  FROM fc LEFT JOIN row_checks rc ON rc.generation = fc.generation
),
verdicts AS (
  SELECT *,
    CASE WHEN NOT has_contract THEN 'contract'
         WHEN NOT ext_ok THEN 'extension'
         WHEN magic IS DISTINCT FROM 'PAR1' THEN 'read'
         WHEN missing IS NOT NULL THEN 'required_column'
         WHEN null_col IS NOT NULL THEN 'not_null'
         WHEN bad_date THEN 'date'
         WHEN bad_amount THEN 'amount' END AS failed_check
  FROM checked
),
passing AS (
  SELECT generation, file_name, entity, landed_at FROM verdicts
  WHERE failed_check IS NULL AND abs(rows_seen - footer_row_count) <= coalesce(row_count_threshold, 0)
),
customers_raw AS (
  SELECT r.customer_id, r.customer_name, r.city, r.created_date,
         p.file_name AS source_file_name, p.landed_at AS load_timestamp
  FROM customer_rows r JOIN passing p ON p.generation = r.generation AND p.entity = 'customers'
),
products_raw AS (
  SELECT r.product_id, r.product_name, r.category, {_money('r.unit_price')} AS unit_price,
         p.file_name AS source_file_name, p.landed_at AS load_timestamp
  FROM product_rows r JOIN passing p ON p.generation = r.generation AND p.entity = 'products'
),
orders_raw AS (
  SELECT r.order_id, r.customer_id, r.product_id, r.quantity, {_money('r.order_amount')} AS order_amount,
         {_short_date('r.order_date')} AS order_date, r.order_status,
         {_short_date('r.last_updated_date')} AS last_updated_date,
         p.file_name AS source_file_name, p.landed_at AS load_timestamp
  FROM order_rows r JOIN passing p ON p.generation = r.generation AND p.entity = 'orders'
),
customers_trans AS (
  SELECT customer_id, {_std('customer_name')} AS customer_name, {_std('city')} AS city, created_date,
         'Y' AS is_active, source_file_name, load_timestamp AS raw_load_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC,
          source_file_name DESC, customer_name DESC NULLS LAST, city DESC NULLS LAST,
          created_date DESC NULLS LAST) AS rn
        FROM customers_raw WHERE customer_id IS NOT NULL) WHERE rn = 1
),
products_trans AS (
  SELECT product_id, {_std('product_name')} AS product_name, {_std('category')} AS category, unit_price,
         'Y' AS is_active, source_file_name, load_timestamp AS raw_load_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_timestamp DESC,
          source_file_name DESC, product_name DESC NULLS LAST, category DESC NULLS LAST,
          unit_price DESC NULLS LAST) AS rn
        FROM products_raw WHERE product_id IS NOT NULL) WHERE rn = 1
),
orders_trans AS (
  SELECT order_id, customer_id, product_id, quantity, order_amount, order_date,
         CAST(year(order_date) AS BIGINT) AS order_year, CAST(month(order_date) AS BIGINT) AS order_month,
         {_std('order_status')} AS order_status, last_updated_date, source_file_name,
         load_timestamp AS raw_load_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC,
          source_file_name DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
          quantity DESC NULLS LAST, order_amount DESC NULLS LAST, order_date DESC NULLS LAST,
          order_status DESC NULLS LAST, last_updated_date DESC NULLS LAST) AS rn
        FROM orders_raw WHERE order_id IS NOT NULL) WHERE rn = 1
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id, customer_name,
         city, created_date, is_active
  FROM customers_trans
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id, product_name,
         category, unit_price, is_active
  FROM products_trans
),
fact_sales AS (
  SELECT o.order_id, c.customer_key, p.product_key, o.quantity, o.order_amount, o.order_date, o.order_year,
         o.order_month, o.order_status
  FROM orders_trans o JOIN dim_customer c ON c.customer_id = o.customer_id
  JOIN dim_product p ON p.product_id = o.product_id
)
"""

VALIDATE_LANDING_FILES_SQL = STAR_SCHEMA_CTES + """
SELECT file_name, generation, entity, CASE WHEN failed_check IS NULL THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       failed_check, footer_row_count AS row_count
FROM verdicts
"""

APPEND_RAW_CUSTOMERS_SQL = STAR_SCHEMA_CTES + """
SELECT *, CAST(load_timestamp AS DATE) AS load_date FROM customers_raw
"""
APPEND_RAW_PRODUCTS_SQL = STAR_SCHEMA_CTES + """
SELECT *, CAST(load_timestamp AS DATE) AS load_date FROM products_raw
"""
APPEND_RAW_ORDERS_SQL = STAR_SCHEMA_CTES + """
SELECT *, CAST(load_timestamp AS DATE) AS load_date FROM orders_raw
"""
TRANSFORM_CUSTOMERS_SQL = STAR_SCHEMA_CTES + "SELECT * FROM customers_trans"
TRANSFORM_PRODUCTS_SQL = STAR_SCHEMA_CTES + "SELECT * FROM products_trans"
TRANSFORM_ORDERS_SQL = STAR_SCHEMA_CTES + "SELECT * FROM orders_trans"
LOAD_DIM_CUSTOMER_SQL = STAR_SCHEMA_CTES + "SELECT * FROM dim_customer"
LOAD_DIM_PRODUCT_SQL = STAR_SCHEMA_CTES + "SELECT * FROM dim_product"
LOAD_FACT_SALES_SQL = STAR_SCHEMA_CTES + "SELECT * FROM fact_sales"

SALES_BY_CATEGORY_YEAR_SQL = STAR_SCHEMA_CTES + """
SELECT p.category, f.order_year, count(*) AS order_count, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.order_amount) AS DECIMAL(38,9)) AS total_amount
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.category, f.order_year
"""

DAILY_SALES_BY_ORDER_DATE_SQL = STAR_SCHEMA_CTES + """
SELECT order_date, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(order_amount) AS DECIMAL(38,9)) AS total_amount
FROM fact_sales GROUP BY order_date
"""

MONTHLY_SALES_BY_CITY_SQL = STAR_SCHEMA_CTES + """
SELECT c.city, f.order_year, f.order_month, count(*) AS order_count,
       CAST(sum(f.order_amount) AS DECIMAL(38,9)) AS total_amount
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.city, f.order_year, f.order_month
"""

TOP_PRODUCTS_BY_REVENUE_SQL = STAR_SCHEMA_CTES + """
SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, product_name, revenue, order_count FROM (
  SELECT p.category, p.product_id, p.product_name,
         CAST(coalesce(sum(f.order_amount), 0) AS DECIMAL(38,9)) AS revenue, count(*) AS order_count,
         row_number() OVER (PARTITION BY p.category
                            ORDER BY coalesce(sum(f.order_amount), 0) DESC, p.product_id) AS rnk
  FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
  GROUP BY p.category, p.product_id, p.product_name) WHERE rnk <= 10
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = STAR_SCHEMA_CTES + """
SELECT CAST(rnk AS INTEGER) AS rank, customer_id, customer_name, city, revenue, order_count FROM (
  SELECT c.customer_id, c.customer_name, c.city,
         CAST(coalesce(sum(f.order_amount), 0) AS DECIMAL(38,9)) AS revenue, count(*) AS order_count,
         row_number() OVER (ORDER BY coalesce(sum(f.order_amount), 0) DESC, c.customer_id) AS rnk
  FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
  GROUP BY c.customer_id, c.customer_name, c.city) WHERE rnk <= 100
"""

CUSTOMER_ORDER_SUMMARY_SQL = STAR_SCHEMA_CTES + """
SELECT c.customer_key, c.customer_id, count(f.order_id) AS order_count,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(f.order_amount), 0) AS DECIMAL(38,9)) AS total_amount,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM dim_customer c LEFT JOIN fact_sales f ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_id
"""

ORDER_STATUS_BY_MONTH_SQL = STAR_SCHEMA_CTES + """
SELECT order_year, order_month, order_status, count(*) AS order_count,
       CAST(sum(order_amount) AS DECIMAL(38,9)) AS total_amount
FROM orders_trans GROUP BY order_year, order_month, order_status
"""

ORPHAN_ORDERS_SQL = STAR_SCHEMA_CTES + """
SELECT o.order_id, o.customer_id, o.product_id, o.order_status,
       CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'both'
            WHEN c.customer_id IS NULL THEN 'customer' ELSE 'product' END AS reason
FROM orders_trans o LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
LEFT JOIN dim_product p ON p.product_id = o.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL
"""
