"""The entities the shop delivers, and how each one is typed and cleaned.

A contract (``entity_contracts``) says which files belong to an entity and
which columns they must carry; this module says how the entity's rows are
typed on the way into the raw layer and which columns rank and clean them on
the way into the trans layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, DateType, StructType

from landfall import schemas


@dataclass(frozen=True)
class Entity:
    name: str
    key: str
    rows_table: str
    raw_table: str
    trans_table: str
    data_columns: tuple[str, ...]
    date_columns: tuple[str, ...]
    money_columns: tuple[str, ...]
    text_columns: tuple[str, ...]
    raw_schema: StructType
    trans_schema: StructType
    rows_schema: StructType

    @property
    def business_columns(self) -> tuple[str, ...]:
        """Raw non-key columns, in schema order, that break load-time ties."""
        return tuple(c for c in self.data_columns if c != self.key)


CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    rows_table="customer_rows",
    raw_table="customers_raw",
    trans_table="customers_trans",
    data_columns=("customer_id", "customer_name", "city", "created_date"),
    date_columns=(),
    money_columns=(),
    text_columns=("customer_name", "city"),
    raw_schema=schemas.CUSTOMERS_RAW,
    trans_schema=schemas.CUSTOMERS_TRANS,
    rows_schema=schemas.CUSTOMER_ROWS,
)
PRODUCTS = Entity(
    name="products",
    key="product_id",
    rows_table="product_rows",
    raw_table="products_raw",
    trans_table="products_trans",
    data_columns=("product_id", "product_name", "category", "unit_price"),
    date_columns=(),
    money_columns=("unit_price",),
    text_columns=("product_name", "category"),
    raw_schema=schemas.PRODUCTS_RAW,
    trans_schema=schemas.PRODUCTS_TRANS,
    rows_schema=schemas.PRODUCT_ROWS,
)
ORDERS = Entity(
    name="orders",
    key="order_id",
    rows_table="order_rows",
    raw_table="orders_raw",
    trans_table="orders_trans",
    data_columns=(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "order_amount",
        "order_date",
        "order_status",
        "last_updated_date",
    ),
    date_columns=("order_date", "last_updated_date"),
    money_columns=("order_amount",),
    text_columns=("order_status",),
    raw_schema=schemas.ORDERS_RAW,
    trans_schema=schemas.ORDERS_TRANS,
    rows_schema=schemas.ORDER_ROWS,
)


def define_entity(
    name: str,
    key: str,
    columns: dict[str, DataType],
    text_columns: tuple[str, ...] = (),
    date_columns: tuple[str, ...] = (),
    money_columns: tuple[str, ...] = (),
) -> Entity:
    """A further entity, from its columns and their types in the files.

    Text columns are standardised in the trans layer.  Date and money columns
    come as text and are parsed on the way into the raw layer.  Its rows reach
    the raw and trans layers; the star schema does not use them.
    """
    typed = columns | dict.fromkeys(date_columns, DateType()) | dict.fromkeys(money_columns, schemas.MONEY)
    return Entity(
        name=name,
        key=key,
        rows_table=f"{name}_rows",
        raw_table=f"{name}_raw",
        trans_table=f"{name}_trans",
        data_columns=tuple(columns),
        date_columns=date_columns,
        money_columns=money_columns,
        text_columns=text_columns,
        raw_schema=schemas.table(*typed.items(), *schemas.RAW_LINEAGE),
        trans_schema=schemas.table(*typed.items(), *schemas.TRANS_LINEAGE),
        rows_schema=schemas.table(*schemas.ROW_ORIGIN, *columns.items()),
    )


ENTITIES: dict[str, Entity] = {e.name: e for e in (CUSTOMERS, PRODUCTS, ORDERS)}
# Order of the scheduled catch-up: customers, orders, then products.
REFRESH_ORDER = ("customers", "orders", "products")
