"""Declared schemas and rules of the shop tables.

Every table is read under a fixed schema; nothing is inferred.  Money is whole
currency units held in 64-bit integers, so order totals cannot overflow the
way 32-bit columns would.  The rule tables below are plain data consumed by
``shopspark.operators.quality``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _struct(("categoryid", IntegerType()), ("category_name", StringType()))

CUSTOMERS = _struct(
    ("customerid", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("address", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("bank_name", StringType()),
    ("bank_account", StringType()),
    ("username", StringType()),
    ("password", StringType()),
    ("dob", DateType()),
    ("gender", StringType()),
)

PRODUCTS = _struct(
    ("productid", LongType()),
    ("categoryid", IntegerType()),
    ("product_name", StringType()),
    ("chip", StringType()),
    ("memory", IntegerType()),
    ("storage", IntegerType()),
    ("display_size", DecimalType(4, 2)),
    ("discount", IntegerType()),
    ("original_price", LongType()),
    ("import_price", LongType()),
    ("manufacturer", StringType()),
    ("opening_stock", LongType()),
)

ORDERS = _struct(
    ("orderid", LongType()),
    ("customerid", LongType()),
    ("order_date", DateType()),
    ("order_status", StringType()),
    ("payment_method", StringType()),
)

ORDERLINES = _struct(("orderid", LongType()), ("productid", LongType()), ("quantity", ShortType()))

CARTLINES = _struct(("customerid", LongType()), ("productid", LongType()), ("quantity", IntegerType()))

FEEDBACK = _struct(
    ("customerid", LongType()),
    ("productid", LongType()),
    ("rate", ShortType()),
    ("comments", StringType()),
    ("feedback_date", DateType()),
    ("media1", StringType()),
    ("media2", StringType()),
)

# The seven columns a product change record carries in its row images.
PRODUCT_IMAGE = _struct(
    ("productid", LongType()),
    ("categoryid", IntegerType()),
    ("product_name", StringType()),
    ("discount", IntegerType()),
    ("original_price", LongType()),
    ("import_price", LongType()),
    ("manufacturer", StringType()),
)


def change_schema(image: StructType) -> StructType:
    """Change record: commit order, time, operation and the old/new row images."""
    return _struct(
        ("change_id", LongType()),
        ("seq", LongType()),
        ("ts", TimestampType()),
        ("op", StringType()),
        ("old", image),
        ("new", image),
    )


CREDENTIAL_REQUESTS = _struct(
    ("request_id", LongType()),
    ("username", StringType()),
    ("old_token", StringType()),
    ("new_token", StringType()),
    ("requested_at", TimestampType()),
)

# Order lines with the day they were ordered and the day they were delivered.
DATED_LINES = _struct(
    ("line_id", LongType()),
    ("orderid", LongType()),
    ("productid", LongType()),
    ("quantity", ShortType()),
    ("order_date", DateType()),
    ("delivery_date", DateType()),
)

# Shop table name -> schema.  Orders are stored as ``shop_orders``.
TABLES: dict[str, StructType] = {
    "categories": CATEGORIES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "orderlines": ORDERLINES,
    "cartlines": CARTLINES,
    "feedback": FEEDBACK,
}

FEEDS: dict[str, StructType] = {
    "line_changes": change_schema(ORDERLINES),
    "order_changes": change_schema(ORDERS),
    "product_changes": change_schema(PRODUCT_IMAGE),
    "cart_changes": change_schema(CARTLINES),
}

OTHER: dict[str, StructType] = {"credential_requests": CREDENTIAL_REQUESTS, "dated_lines": DATED_LINES}

# Primary key of each table, in key order.
KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("categoryid",),
    "customers": ("customerid",),
    "products": ("productid",),
    "shop_orders": ("orderid",),
    "orderlines": ("orderid", "productid"),
    "cartlines": ("customerid", "productid"),
    "feedback": ("customerid", "productid"),
}

# Columns declared NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "categories": ("categoryid", "category_name"),
    "customers": ("customerid", "first_name", "last_name", "address", "phone", "username", "password"),
    "products": ("productid", "categoryid", "product_name", "discount", "original_price", "import_price"),
    "shop_orders": ("orderid", "order_date", "payment_method"),
    "orderlines": ("orderid", "productid", "quantity"),
    "cartlines": ("customerid", "productid", "quantity"),
    "feedback": ("customerid", "productid", "rate"),
}

# Declared varchar limits in characters.  The password column is an opaque
# token whose length depends on the hash in use, so it is not checked.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "categories": {"category_name": 50},
    "customers": {
        "first_name": 50,
        "last_name": 50,
        "address": 50,
        "email": 50,
        "phone": 10,
        "bank_name": 15,
        "bank_account": 15,
        "username": 50,
    },
    "products": {"product_name": 50, "chip": 50, "manufacturer": 50},
    "shop_orders": {"order_status": 30, "payment_method": 20},
    "feedback": {"comments": 200, "media1": 50, "media2": 50},
}

# Allowed values of the enumerated columns.
GENDERS = ("F", "M")
ORDER_STATUSES = ("new order", "order placed", "in transit", "delivered")
PAYMENT_METHODS = ("COD", "bank transfer")
MEDIA_KINDS = ("image", "video")
DELIVERED = "delivered"
OPEN_STATUSES = ("new order", "order placed")

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "categoryid", "categories", "categoryid"),
    ("shop_orders", "customerid", "customers", "customerid"),
    ("orderlines", "orderid", "shop_orders", "orderid"),
    ("orderlines", "productid", "products", "productid"),
    ("cartlines", "customerid", "customers", "customerid"),
    ("cartlines", "productid", "products", "productid"),
    ("feedback", "customerid", "customers", "customerid"),
    ("feedback", "productid", "products", "productid"),
)

# Declared column defaults for rows inserted with columns omitted.  The order
# date and feedback date default to the load date, supplied as ``as_of``.
DEFAULTS: dict[str, dict[str, object]] = {
    "customers": {"cart_count": 0, "total_paid": 0},
    "products": {"discount": 0, "stock": 0, "total_sale": 0},
    "shop_orders": {
        "order_date": "as_of",
        "order_status": "new order",
        "payment_method": "bank transfer",
        "order_price": 0,
        "order_count": 0,
    },
    "feedback": {"feedback_date": "as_of"},
}
