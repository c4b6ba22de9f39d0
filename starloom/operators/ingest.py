"""Typed loads of the three sales feeds and the quote lines.

Each loader is a pure transform from landed rows to raw-table rows:
lineage is copied, values are parsed with the feed's policy, and load keys
continue from a given start. India skips lines that fail to cast; the USA
and France loads raise, so their write job fails and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType, StringType

from ..feeds import FRANCE, INDIA, USA, Feed
from ..functions import casts
from ..schemas import JSON_KEYS, LANDED_FIELDS, raw_sales_columns
from .keys import file_row_keys

# Landed text fields that must convert, in file order, with their parsers.
INDIA_TYPED_FIELDS = [
    ("quantity", "order_quantity", casts.whole_from_text),
    ("price_per_unit", "unit_price", casts.whole_from_text),
    ("total_price", "order_value", casts.whole_from_text),
    ("order_amount", "final_order_amount", casts.amount_from_text),
    ("tax", "tax_amount", casts.amount_from_text),
    ("order_date", "order_dt", casts.date_from_text),
]

# Landed field -> raw column for the fields kept as text.
TEXT_FIELDS = {
    "order_id": "order_id", "customer_name": "customer_name",
    "mobile_model": "mobile_key", "promotion_code": "promotion_code",
    "payment_status": "payment_status", "shipping_status": "shipping_status",
    "payment_method": "payment_method", "payment_provider": "payment_provider",
    "delivery_address": "shipping_address",
}

LINEAGE_OUT = {
    "file_name": "_metadata_file_name",
    "file_row": "_metadata_row_number",
    "file_modified": "_metadata_last_modified",
}


def _raw_layout(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select([F.col(n).cast(t).alias(n) for n, t in raw_sales_columns(feed.contact_column)])


def _lineage(df: DataFrame) -> list[Column]:
    return [F.col(src).alias(dst) for src, dst in LINEAGE_OUT.items()]


def india_typed(landed: DataFrame) -> DataFrame:
    """India lines parsed with the lenient rules, keeping the raw text.

    Adds ``_bad_column`` / ``_bad_value``: the first field, in file order,
    whose present value fails its cast (NULL for a clean line).
    """
    text = {f: casts.null_token(F.col(f)) for f in LANDED_FIELDS}
    parsed = {src: fn(text[src]) for src, _, fn in INDIA_TYPED_FIELDS}
    bad_col = F.lit(None).cast("string")
    bad_val = F.lit(None).cast("string")
    for src, _, _ in reversed(INDIA_TYPED_FIELDS):
        failed = casts.fails(text[src], parsed[src])
        bad_col = F.when(failed, F.lit(src)).otherwise(bad_col)
        bad_val = F.when(failed, F.col(src)).otherwise(bad_val)
    cols = [F.col(c) for c in ("file_name", "file_row", "file_modified")]
    cols += [text[src].alias(dst) for src, dst in TEXT_FIELDS.items()]
    cols += [parsed[src].alias(dst) for src, dst, _ in INDIA_TYPED_FIELDS]
    cols += [text["phone"].alias(INDIA.contact_column),
             bad_col.alias("_bad_column"), bad_val.alias("_bad_value")]
    return landed.select(*cols)


def load_india(landed: DataFrame, start=0) -> DataFrame:
    """Raw India rows: clean lines only, keyed before rejects are dropped."""
    typed = file_row_keys(india_typed(landed), "sales_order_key", "file_name", "file_row", start)
    kept = typed.filter(F.col("_bad_column").isNull())
    return _raw_layout(kept.select("*", *_lineage(kept)), INDIA)


def india_rejects(landed: DataFrame) -> DataFrame:
    """India lines that the load skips, with the first failing field."""
    typed = india_typed(landed)
    return typed.filter(F.col("_bad_column").isNotNull()).select(
        "file_name", "file_row", F.col("_bad_column").alias("bad_column"),
        F.col("_bad_value").alias("bad_value"))


def _checked(name: str, convert) -> Column:
    """A converted USA value; a present value that cannot be stored (not
    finite, too large) raises and fails the load."""
    return casts.strict(F.col(name), convert(F.col(name)), name)


def load_usa(landed: DataFrame, start=0) -> DataFrame:
    """Raw USA rows from typed Parquet records; a bad value raises."""
    cols = [F.col(src).alias(dst) for src, dst in TEXT_FIELDS.items()]
    cols += [
        F.col("quantity").cast(LongType()).alias("order_quantity"),
        _checked("price_per_unit", casts.whole_from_number_or_null).alias("unit_price"),
        _checked("total_price", casts.whole_from_number_or_null).alias("order_value"),
        _checked("order_amount", lambda c: c.try_cast(DecimalType(10, 2))).alias("final_order_amount"),
        _checked("tax", casts.whole_amount_or_null).alias("tax_amount"),
        F.col("order_date").cast("date").alias("order_dt"),
        F.col("phone").alias(USA.contact_column),
        "file_name", "file_row", "file_modified",
    ]
    typed = file_row_keys(landed.select(*cols), "sales_order_key", "file_name", "file_row", start)
    return _raw_layout(typed.select("*", *_lineage(typed)), USA)


JSON_RECORD = StructType([StructField(k, StringType(), True) for k in JSON_KEYS])


def load_france(landed: DataFrame, start=0) -> DataFrame:
    """Raw France rows from JSON records; a bad record or value raises.

    Keys are matched exactly; bare and quoted numbers are both accepted.
    """
    rec = landed.select("file_name", "file_row", "file_modified",
                        F.from_json("record", JSON_RECORD, {"mode": "FAILFAST"}).alias("r"))
    field = dict(zip(LANDED_FIELDS, JSON_KEYS))

    def j(name: str) -> Column:
        return F.col("r").getField(field[name])

    def number(name: str, target) -> Column:
        return casts.strict(j(name), j(name).try_cast(target), name)

    cols = [j(src).alias(dst) for src, dst in TEXT_FIELDS.items()]
    cols += [
        number("quantity", DecimalType(38, 0)).cast(LongType()).alias("order_quantity"),
        number("price_per_unit", DecimalType(38, 0)).cast(LongType()).alias("unit_price"),
        number("total_price", DecimalType(38, 0)).cast(LongType()).alias("order_value"),
        number("order_amount", DecimalType(10, 2)).alias("final_order_amount"),
        number("tax", DecimalType(38, 0)).cast(DecimalType(10, 2)).alias("tax_amount"),
        casts.strict(j("order_date"), casts.date_from_text(j("order_date")), "order_date").alias("order_dt"),
        j("phone").alias(FRANCE.contact_column),
        "file_name", "file_row", "file_modified",
    ]
    typed = file_row_keys(rec.select(*cols), "sales_order_key", "file_name", "file_row", start)
    return _raw_layout(typed.select("*", *_lineage(typed)), FRANCE)


LOADERS = {INDIA.code: load_india, USA.code: load_usa, FRANCE.code: load_france}


def load_feed(landed: DataFrame, feed: Feed, start=0) -> DataFrame:
    return LOADERS[feed.code](landed, start)


def with_feed(raw: DataFrame, feed: Feed, contact_as: str = "phone") -> DataFrame:
    """Raw rows tagged with their feed code, the contact column renamed so
    the three feeds share one layout."""
    return raw.withColumnRenamed(feed.contact_column, contact_as).select(
        F.lit(feed.code).alias("feed"), "*")
