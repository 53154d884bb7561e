"""Schemas for the warehouse's input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_KEY = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(12, 2)

CUSTOMER = _build_schema(
    c_custkey=_KEY,
    c_name=_TEXT,
    c_address=_TEXT,
    c_nationkey=_KEY,
    c_phone=_TEXT,
    c_acctbal=_MONEY,
    c_mktsegment=_TEXT,
    c_comment=_TEXT,
)

# Maximum string lengths in the customer system. Longer values are loaded, but flagged by audits.
CUSTOMER_LENGTHS = {
    "c_name": 25,
    "c_address": 40,
    "c_phone": 15,
    "c_mktsegment": 10,
    "c_comment": 117,
}


def _build_order_schema(price_type: DecimalType) -> StructType:
    return _build_schema(
        o_orderkey=_KEY,
        o_custkey=_KEY,
        o_orderstatus=_TEXT,
        o_totalprice=price_type,
        o_orderdate=DateType(),
        o_orderpriority=_TEXT,
        o_clerk=_TEXT,
        o_shippriority=IntegerType(),
        o_comment=_TEXT,
    )


ORDER = _build_order_schema(_MONEY)
# The landing table stores prices with scale 0, so cents are lost on ingestion.
LANDED_ORDER = _build_order_schema(DecimalType(38, 0))
NATION = _build_schema(
    n_nationkey=_KEY, n_name=_TEXT, n_regionkey=_KEY, n_comment=_TEXT
)
REGION = _build_schema(r_regionkey=_KEY, r_name=_TEXT, r_comment=_TEXT)

_LINEAGE = _build_schema(
    ldts=_TIME, rsrc=_TEXT, filename=_TEXT, file_row_seq=_KEY, visible_at=_TIME
)

INPUTS = {
    "landing_customer": StructType([StructField("raw_json", _TEXT), *_LINEAGE]),
    "landing_orders": StructType([*LANDED_ORDER, *_LINEAGE]),
    "source_customer": CUSTOMER,
    "source_orders": ORDER,
    "source_nation": NATION,
    "source_region": REGION,
}
