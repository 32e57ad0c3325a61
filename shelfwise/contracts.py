"""Feed contracts: what each delivered feed must contain and how it is typed.

A contract names the feed, the raw table its valid lines land in, every business
column with its raw type, the columns that must be filled, and the optional
column whose value may occur only once per delivery file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw column kinds. Text keeps its value and has a length limit; the others are parsed.
TEXT = "text"
DATE = "date"
TIMESTAMP = "timestamp"
MONEY = "money"        # decimal(12,2)
QUANTITY = "quantity"  # decimal(10,0)

SPARK_TYPES = {
    TEXT: T.StringType(),
    DATE: T.DateType(),
    TIMESTAMP: T.TimestampNTZType(),
    MONEY: T.DecimalType(12, 2),
    QUANTITY: T.DecimalType(10, 0),
}


@dataclass(frozen=True)
class FeedColumn:
    name: str
    kind: str = TEXT
    limit: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class FeedContract:
    feed: str            # feed name as used in file names, e.g. "order_items"
    table: str           # delivered table name, e.g. "order_item_feed"
    target_table: str    # raw table the valid lines are appended to
    columns: tuple[FeedColumn, ...]
    required: tuple[str, ...]
    unique_key: str | None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def raw_schema(self) -> T.StructType:
        fields = [T.StructField(c.name, c.spark_type, True) for c in self.columns]
        fields += [
            T.StructField("_ingested_at", T.TimestampNTZType(), True),
            T.StructField("_source_file", T.StringType(), True),
            T.StructField("_batch_id", T.StringType(), True),
        ]
        return T.StructType(fields)

    @property
    def raw_name(self) -> str:
        """Short name of the raw table, e.g. ``order_items``."""
        return self.target_table.split(".", 1)[1].lower()


def _text(name: str, limit: int) -> FeedColumn:
    return FeedColumn(name, TEXT, limit)


CUSTOMERS = FeedContract(
    feed="customers",
    table="customer_feed",
    target_table="RAW.CUSTOMERS",
    columns=(
        _text("customer_id", 20), _text("first_name", 100), _text("last_name", 100),
        _text("email", 255), _text("phone", 50), _text("address_line1", 255),
        _text("city", 100), _text("state", 50), _text("postal_code", 20),
        _text("country", 50), _text("loyalty_tier", 20),
        FeedColumn("signup_date", DATE), FeedColumn("updated_at", TIMESTAMP),
    ),
    required=("customer_id", "email", "signup_date"),
    unique_key="customer_id",
)

PRODUCTS = FeedContract(
    feed="products",
    table="product_feed",
    target_table="RAW.PRODUCTS",
    columns=(
        _text("product_id", 20), _text("sku", 50), _text("product_name", 255),
        _text("category", 100), _text("subcategory", 100), _text("brand", 100),
        FeedColumn("unit_cost", MONEY), FeedColumn("unit_price", MONEY),
        _text("is_active", 10),
        FeedColumn("created_at", TIMESTAMP), FeedColumn("updated_at", TIMESTAMP),
    ),
    required=("product_id", "sku", "unit_price"),
    unique_key="product_id",
)

STORES = FeedContract(
    feed="stores",
    table="store_feed",
    target_table="RAW.STORES",
    columns=(
        _text("store_id", 20), _text("store_name", 255), _text("store_type", 20),
        _text("region", 50), _text("city", 100), _text("state", 50), _text("country", 50),
        FeedColumn("open_date", DATE), FeedColumn("updated_at", TIMESTAMP),
    ),
    required=("store_id", "store_name"),
    unique_key="store_id",
)

ORDERS = FeedContract(
    feed="orders",
    table="order_feed",
    target_table="RAW.ORDERS",
    columns=(
        _text("order_id", 20), _text("customer_id", 20), _text("store_id", 20),
        FeedColumn("order_date", TIMESTAMP), _text("order_status", 20),
        _text("payment_method", 30), _text("currency", 10),
        FeedColumn("updated_at", TIMESTAMP),
    ),
    required=("order_id", "customer_id", "order_date"),
    unique_key="order_id",
)

ORDER_ITEMS = FeedContract(
    feed="order_items",
    table="order_item_feed",
    target_table="RAW.ORDER_ITEMS",
    columns=(
        _text("order_item_id", 20), _text("order_id", 20), _text("product_id", 20),
        FeedColumn("quantity", QUANTITY), FeedColumn("unit_price", MONEY),
        FeedColumn("discount_amount", MONEY), FeedColumn("line_total", MONEY),
        FeedColumn("updated_at", TIMESTAMP),
    ),
    required=("order_item_id", "order_id", "product_id", "quantity"),
    unique_key="order_item_id",
)

INVENTORY = FeedContract(
    feed="inventory_snapshots",
    table="inventory_feed",
    target_table="RAW.INVENTORY_SNAPSHOTS",
    columns=(
        FeedColumn("snapshot_date", DATE), _text("store_id", 20), _text("product_id", 20),
        FeedColumn("quantity_on_hand", QUANTITY), FeedColumn("quantity_reserved", QUANTITY),
        FeedColumn("reorder_point", QUANTITY), FeedColumn("updated_at", TIMESTAMP),
    ),
    required=("snapshot_date", "store_id", "product_id"),
    unique_key=None,
)

ALL_FEEDS: tuple[FeedContract, ...] = (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_ITEMS, INVENTORY)
BY_FEED: dict[str, FeedContract] = {c.feed: c for c in ALL_FEEDS}


def contract_for(feed: str) -> FeedContract | None:
    """The contract of a feed name, or None when the feed has none."""
    return BY_FEED.get(feed)
