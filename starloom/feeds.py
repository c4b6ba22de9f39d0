"""Per-feed configuration: the only values in which the three feeds differ."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    code: str            # feed code carried in reports: IN, US, FR
    landed_table: str    # table of landed rows, one row per line/record
    country: str         # country written into curated rows
    region: str          # sales region of the country
    currency: str        # local currency
    rate_column: str     # column of the daily rate table used to convert
    contact_column: str  # name of the contact column in the raw table
    whole_tax: bool      # tax is rounded to whole units on load
    strict: bool         # a bad value fails the load instead of skipping it
    raw_table: str       # raw (source layer) table name
    curated_table: str   # curated table name


# The three regional feeds of the warehouse.
INDIA = Feed("IN", "india_orders_csv", "IN", "APAC", "INR", "eu2inr", "mobile",
             False, False, "source.in_sales_order", "curated.in_sales_order")
USA = Feed("US", "usa_orders_parquet", "USA", "NA", "USD", "eu2usd", "phone",
           True, True, "source.us_sales_order", "curated.us_sales_order")
FRANCE = Feed("FR", "france_orders_json", "FR", "EU", "EUR", "eu", "phone",
              True, True, "source.fr_sales_order", "curated.fr_sales_order")

FEEDS = (INDIA, USA, FRANCE)
FEEDS_BY_CODE = {f.code: f for f in FEEDS}

# Exact status values that curation keeps.
PAID = "Paid"
DELIVERED = "Delivered"

# Quote files: file name -> (series code, rate column).
FX_SERIES = {
    "eur_inr.csv": ("INR", "eu2inr"),
    "eur_usd.csv": ("USD", "eu2usd"),
}
