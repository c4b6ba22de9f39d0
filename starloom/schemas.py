"""Column layouts of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

S, L, D = StringType(), LongType(), DateType()
AMOUNT = DecimalType(10, 2)
RATE = DecimalType(10, 3)


def _struct(cols):
    return StructType([StructField(n, t, True) for n, t in cols])


# The 16 business fields of a landed sales line, in file order.
LANDED_FIELDS = [
    "order_id", "customer_name", "mobile_model", "quantity", "price_per_unit",
    "total_price", "promotion_code", "order_amount", "tax", "order_date",
    "payment_status", "shipping_status", "payment_method", "payment_provider",
    "phone", "delivery_address",
]

# Keys of a France JSON record, in the same order as LANDED_FIELDS.
JSON_KEYS = [
    "Order ID", "Customer Name", "Mobile Model", "Quantity", "Price per Unit",
    "Total Price", "Promotion Code", "Order Amount", "Tax", "Order Date",
    "Payment Status", "Shipping Status", "Payment Method", "Payment Provider",
    "Phone", "Delivery Address",
]

LINEAGE = [("file_name", S), ("file_row", L), ("file_modified", TimestampNTZType())]

# Landed rows of a text feed: lineage plus 16 strings.
LANDED_TEXT = _struct(LINEAGE + [(f, S) for f in LANDED_FIELDS])


def raw_sales_columns(contact: str) -> list[tuple[str, object]]:
    return [
        ("sales_order_key", L), ("order_id", S), ("customer_name", S),
        ("mobile_key", S), ("order_quantity", L), ("unit_price", L),
        ("order_value", L), ("promotion_code", S),
        ("final_order_amount", AMOUNT), ("tax_amount", AMOUNT),
        ("order_dt", D), ("payment_status", S), ("shipping_status", S),
        ("payment_method", S), ("payment_provider", S), (contact, S),
        ("shipping_address", S), ("_metadata_file_name", S),
        ("_metadata_row_number", L),
        ("_metadata_last_modified", TimestampNTZType()),
    ]


def raw_sales_schema(contact: str) -> StructType:
    return _struct(raw_sales_columns(contact))


CURATED_COLUMNS = [
    ("sales_order_key", L), ("order_id", S), ("order_dt", D),
    ("customer_name", S), ("mobile_key", S), ("country", S), ("region", S),
    ("order_quantity", L), ("local_currency", S), ("local_unit_price", L),
    ("promotion_code", S), ("local_total_order_amt", AMOUNT),
    ("local_tax_amt", AMOUNT), ("exchange_rate", DecimalType(15, 3)),
    ("eu_total_order_amt", DecimalType(23, 3)),
    ("eu_tax_amt", DecimalType(23, 3)), ("payment_status", S),
    ("shipping_status", S), ("payment_method", S), ("payment_provider", S),
    ("contact_no", S), ("shipping_address", S),
]
CURATED = _struct(CURATED_COLUMNS)

FACT = _struct([
    ("order_id_pk", L), ("order_code", S), ("date_id_fk", L),
    ("region_id_fk", L), ("customer_id_fk", L), ("payment_id_fk", L),
    ("product_id_fk", L), ("promo_code_id_fk", L), ("order_quantity", L),
    ("local_total_order_amt", AMOUNT), ("local_tax_amt", AMOUNT),
    ("exchange_rate", DecimalType(15, 2)),
    ("eu_total_order_amt", DecimalType(23, 2)),
    ("eu_tax_amt", DecimalType(23, 2)),
])
