"""Explicit input schemas. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID_TYPE = LongType()
_COUNT_TYPE = IntegerType()
_DOUBLE_TYPE = DoubleType()
_STRING_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


# Record schemas for the five source feeds, with fields in CSV column order.
RECORD_SCHEMAS = {
    "receipt_lines": _schema(
        receipt_id=_ID_TYPE,
        store_id=_ID_TYPE,
        ts=_TIMESTAMP_TYPE,
        loyalty_id=_ID_TYPE,
        product_id=_ID_TYPE,
        qty=_COUNT_TYPE,
    ),
    "products": _schema(
        product_id=_ID_TYPE,
        family=_STRING_TYPE,
        size_class=_STRING_TYPE,
        sku=_STRING_TYPE,
        price=_DOUBLE_TYPE,
        margin=_DOUBLE_TYPE,
    ),
    "loyalty_members": _schema(
        loyalty_id=_ID_TYPE, home_distance_km=_DOUBLE_TYPE, household_size=_COUNT_TYPE
    ),
    "restaurant_orders": _schema(
        order_id=_ID_TYPE,
        store_id=_ID_TYPE,
        ts=_TIMESTAMP_TYPE,
        loyalty_id=_ID_TYPE,
        menu_items=_STRING_TYPE,
        basket_value=_DOUBLE_TYPE,
    ),
    "campaigns": _schema(
        family=_STRING_TYPE,
        start_date=_STRING_TYPE,
        end_date=_STRING_TYPE,
        campaign_type=_STRING_TYPE,
    ),
}

# Schemas of the typed Parquet tables. The two fact tables add each row's load timestamp.
TABLES = {
    **RECORD_SCHEMAS,
    "receipt_lines": _schema(
        *RECORD_SCHEMAS["receipt_lines"], loaded_at=_TIMESTAMP_TYPE
    ),
    "restaurant_orders": _schema(
        *RECORD_SCHEMAS["restaurant_orders"], loaded_at=_TIMESTAMP_TYPE
    ),
}

# Schema of an archived CSV export: one row per text line, where line 1 of each file is the header.
ARCHIVE_SCHEMA = _schema(
    file_name=_STRING_TYPE, line_no=LongType(), line_text=_STRING_TYPE
)
