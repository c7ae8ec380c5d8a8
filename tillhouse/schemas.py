"""Schemas and event type constants for the shop's data."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(19, 2)
TOTAL_TYPE = DecimalType(29, 2)

EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampNTZType(), nullable=False),
        StructField("event_type", StringType()),
        StructField("product_id", IntegerType()),
        StructField("price", PRICE_TYPE),
        StructField("user_id", LongType()),
        StructField("user_session", StringType(), metadata={"format": "uuid"}),
    ]
)

ATTRIBUTE_SCHEMA = StructType(
    [
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
    ]
)

ITEM_SCHEMA = StructType(
    [StructField("product_id", IntegerType()), *ATTRIBUTE_SCHEMA.fields]
)

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
ATTRIBUTES = tuple(ATTRIBUTE_SCHEMA.names)

# Recognized event types. Matching is exact: "Purchase" and "purchase " do not match "purchase".
VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
