"""Explicit schemas of every warehouse table.

Every layer table has a fixed ``StructType``; a column a file lacks is NULL.
Money is ``decimal(38,9)``; all times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(38, 9)


def table(*fields) -> StructType:
    """The schema of a table from ``(name, type)`` pairs; every column may be NULL."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ROW_ORIGIN = [("file_name", StringType()), ("generation", LongType())]
RAW_LINEAGE = [("source_file_name", StringType()), ("load_timestamp", TimestampType()), ("load_date", DateType())]
TRANS_LINEAGE = [
    ("source_file_name", StringType()),
    ("raw_load_timestamp", TimestampType()),
    ("transformation_timestamp", TimestampType()),
]
VALIDITY = [("effective_from", TimestampType()), ("effective_to", TimestampType()), ("current_flag", StringType())]

CUSTOMERS_RAW = table(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("city", StringType()),
    ("created_date", DateType()),
    *RAW_LINEAGE,
)
PRODUCTS_RAW = table(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", MONEY),
    *RAW_LINEAGE,
)
ORDERS_RAW = table(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("order_amount", MONEY),
    ("order_date", DateType()),
    ("order_status", StringType()),
    ("last_updated_date", DateType()),
    *RAW_LINEAGE,
)

CUSTOMERS_TRANS = table(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("city", StringType()),
    ("created_date", DateType()),
    ("is_active", StringType()),
    *TRANS_LINEAGE,
)
PRODUCTS_TRANS = table(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", MONEY),
    ("is_active", StringType()),
    *TRANS_LINEAGE,
)
ORDERS_TRANS = table(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("order_amount", MONEY),
    ("order_date", DateType()),
    ("order_year", LongType()),
    ("order_month", LongType()),
    ("order_status", StringType()),
    ("last_updated_date", DateType()),
    *TRANS_LINEAGE,
)

DIM_CUSTOMER = table(
    ("customer_key", LongType()),
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("city", StringType()),
    ("created_date", DateType()),
    ("is_active", StringType()),
    *VALIDITY,
)
DIM_PRODUCT = table(
    ("product_key", LongType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", MONEY),
    ("is_active", StringType()),
    *VALIDITY,
)
FACT_SALES = table(
    ("order_id", LongType()),
    ("customer_key", LongType()),
    ("product_key", LongType()),
    ("quantity", LongType()),
    ("order_amount", MONEY),
    ("order_date", DateType()),
    ("order_year", LongType()),
    ("order_month", LongType()),
    ("order_status", StringType()),
    ("load_timestamp", TimestampType()),
)

PROCESS_CONTROL = table(
    ("table_name", StringType()),
    ("last_processed_timestamp", TimestampType()),
    ("status", StringType()),
    ("updated_at", TimestampType()),
)
TRANSFORM_AUDIT = table(
    ("run_id", StringType()),
    ("source_table", StringType()),
    ("target_table", StringType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("source_row_count", LongType()),
    ("target_row_count", LongType()),
    ("status", StringType()),
    ("error_message", StringType()),
)
LOAD_AUDIT = table(
    ("table_name", StringType()),
    ("source_file_name", StringType()),
    ("generation", LongType()),
    ("file_received_timestamp", TimestampType()),
    ("load_timestamp", TimestampType()),
    ("records_loaded", LongType()),
    ("records_rejected", LongType()),
    ("status", StringType()),
    ("failed_check", StringType()),
    ("error_message", StringType()),
    ("disposition", StringType()),
)
PROCESSED_FILES = table(
    ("file_name", StringType()),
    ("status", StringType()),
    ("created_timestamp", TimestampType()),
)
CLAIM_LEDGER = table(
    ("file_name", StringType()),
    ("event_id", StringType()),
    ("generation", LongType()),
    ("claimed_at", TimestampType()),
    ("skipped_events", LongType()),
    ("status", StringType()),
    ("created_timestamp", TimestampType()),
    ("counted_in", StringType()),  # last stream batch whose events the row counts
    ("batch", StringType()),  # load batch that the file belongs to
)
LOAD_NOTICES_OUT = table(
    ("file_name", StringType()),
    ("table_name", StringType()),
    ("status", StringType()),
    ("rows_loaded", LongType()),
    ("payload", StringType()),
    ("data", StringType()),
    ("published_at", TimestampType()),
)
FILE_ROUTES = table(
    ("file_name", StringType()),
    ("generation", LongType()),
    ("disposition", StringType()),
    ("quarantined_rows", LongType()),
)
QUARANTINE_ORDERS = table(
    ("file_name", StringType()),
    ("generation", LongType()),
    ("failed_check", StringType()),
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("order_amount", StringType()),
    ("order_date", StringType()),
    ("order_status", StringType()),
    ("last_updated_date", StringType()),
)
QUARANTINE_CUSTOMERS = table(
    ("file_name", StringType()),
    ("generation", LongType()),
    ("failed_check", StringType()),
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("city", StringType()),
    ("created_date", DateType()),
)
QUARANTINE_PRODUCTS = table(
    ("file_name", StringType()),
    ("generation", LongType()),
    ("failed_check", StringType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", StringType()),
)

# Landing-side inputs.
LANDING_FILES = table(
    ("file_name", StringType()),
    ("generation", LongType()),
    ("bucket", StringType()),
    ("landed_at", TimestampType()),
    ("size_bytes", LongType()),
    ("magic", StringType()),
    ("footer_columns", ArrayType(StringType())),
    ("footer_row_count", LongType()),
)
FILE_EVENTS = table(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("bucket", StringType()),
    ("object_name", StringType()),
    ("generation", LongType()),
    ("event_time", TimestampType()),
    ("delivered_at", TimestampType()),
)
FILE_NOTICES = table(
    ("notice_id", LongType()),
    ("published_at", TimestampType()),
    ("table_name", StringType()),
    ("generation", LongType()),
    ("rows_loaded", LongType()),
)
LOAD_NOTICES_IN = table(
    ("message_id", StringType()),
    ("publish_time", TimestampType()),
    ("subscription", StringType()),
    ("delivery_attempt", IntegerType()),
    ("data", StringType()),
)
ENTITY_CONTRACTS = table(
    ("entity", StringType()),
    ("target_layer", StringType()),
    ("target_table", StringType()),
    ("file_pattern", StringType()),
    ("file_format", StringType()),
    ("allowed_extensions", ArrayType(StringType())),
    ("mandatory_columns", ArrayType(StringType())),
    ("mandatory_non_null_columns", ArrayType(StringType())),
    ("reject_empty_file", BooleanType()),
    ("multiple_files_allowed", BooleanType()),
    ("load_type", StringType()),
    ("row_count_validation", BooleanType()),
    ("row_count_threshold", LongType()),
)
CUSTOMER_ROWS = table(
    ("file_name", StringType()),
    ("generation", LongType()),
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("city", StringType()),
    ("created_date", DateType()),
)
PRODUCT_ROWS = table(
    ("file_name", StringType()),
    ("generation", LongType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", StringType()),
)
ORDER_ROWS = table(
    ("file_name", StringType()),
    ("generation", LongType()),
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("order_amount", StringType()),
    ("order_date", StringType()),
    ("order_status", StringType()),
    ("last_updated_date", StringType()),
)
