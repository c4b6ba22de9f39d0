"""Insert-only dimensions with stable surrogate keys.

Five dimensions share one shape: distinct members of the curated sales,
a null-safe anti join against the members already present, new keys that
continue after the current maximum, and ``is_active = 'Y'``. The date
dimension enumerates every day of the curated range instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fx import date_bounds, date_spine
from .keys import bucketed_keys, date_key, max_key


@dataclass(frozen=True)
class Dimension:
    table: str                  # table name within the consumption layer
    export_name: str            # folder name in the CSV export
    key: str                    # surrogate key column
    fk: str                     # foreign key column in the fact
    members: tuple[str, ...]    # natural key of a member
    lookup: tuple[str, ...]     # columns the fact matches on


REGION = Dimension("region_dim", "region_dim", "region_id_pk", "region_id_fk",
                   ("country", "region"), ("country", "region"))
PRODUCT = Dimension("product_dim", "product_dim", "product_id_pk", "product_id_fk",
                    ("mobile_key",), ("mobile_key",))
PROMO = Dimension("promo_code_dim", "promo_dim", "promo_code_id_pk", "promo_code_id_fk",
                  ("promotion_code", "country", "region"), ("promotion_code", "country", "region"))
CUSTOMER = Dimension("customer_dim", "customer_dim", "customer_id_pk", "customer_id_fk",
                     ("customer_name", "contact_no", "shipping_address", "country", "region"),
                     ("customer_name", "country", "region"))
PAYMENT = Dimension("payment_dim", "payment_dim", "payment_id_pk", "payment_id_fk",
                    ("payment_method", "payment_provider", "country", "region"),
                    ("payment_method", "payment_provider", "country", "region"))
DATE = Dimension("date_dim", "date_dim", "date_id_pk", "date_id_fk", ("order_dt",), ("order_dt",))

MEMBER_DIMENSIONS = (REGION, PRODUCT, PROMO, CUSTOMER, PAYMENT)
ALL_DIMENSIONS = (DATE, REGION, CUSTOMER, PAYMENT, PRODUCT, PROMO)

NO_PROMOTION = "NA"


def promo_code(c: Column) -> Column:
    """A missing promotion code is recorded as 'NA'."""
    return F.coalesce(c, F.lit(NO_PROMOTION))


def product_parts(mobile_key: Column) -> list[Column]:
    """brand/model/color/memory: the first four '/'-separated parts, NULL
    where the key is shorter; parts are not trimmed."""
    parts = F.split(mobile_key, "/", -1)
    return [F.get(parts, i).alias(n) for i, n in enumerate(("brand", "model", "color", "memory"))]


def candidate_members(curated: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct members found in the curated sales (map-side combined)."""
    src = curated
    if dim is PROMO:
        src = curated.withColumn("promotion_code", promo_code(F.col("promotion_code")))
    return src.select(*dim.members).distinct()


def null_safe_anti(candidates: DataFrame, existing: DataFrame, cols) -> DataFrame:
    """Candidates with no equal row in ``existing``; NULL equals NULL."""
    ex = existing.select(*[F.col(c).alias(f"_e_{c}") for c in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in cols]
    return candidates.join(ex, cond, "left_anti")


def _finish(dim: Dimension, keyed: DataFrame) -> DataFrame:
    extra = []
    if dim is PRODUCT:
        extra = product_parts(F.col("mobile_key"))
    return keyed.select(dim.key, *dim.members, *extra, F.lit("Y").alias("is_active"))


def new_members(curated: DataFrame, dim: Dimension, existing: DataFrame | None = None) -> DataFrame:
    """Members of ``curated`` not yet in ``existing``, keyed after its
    largest key. With no existing table this is the whole dimension."""
    cand = candidate_members(curated, dim)
    if existing is not None:
        cand = null_safe_anti(cand, existing, dim.members)
    keyed = bucketed_keys(cand, dim.key, dim.members, max_key(existing, dim.key))
    return _finish(dim, keyed)


def calendar_columns(d: Column) -> list[Column]:
    """Calendar parts of a date; weekday counts Monday as 0, the day name is
    the full English name."""
    return [
        F.year(d).alias("order_year"), F.month(d).alias("order_month"),
        F.quarter(d).alias("order_quarter"), F.dayofmonth(d).alias("order_day"),
        F.weekday(d).alias("order_dayofweek"),
        F.date_format(d, "EEEE").alias("order_dayname"),
    ]


def new_dates(curated: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Every day of the curated date range not yet in the date dimension.

    The key is the date as yyyymmdd, so reruns and later ranges give the
    same day the same key.
    """
    days = date_spine(date_bounds(curated), "order_dt")
    if existing is not None:
        days = null_safe_anti(days, existing, ["order_dt"])
    return days.select(date_key(F.col("order_dt")).alias(DATE.key), "order_dt",
                       *calendar_columns(F.col("order_dt")))


def build_dimension(curated: DataFrame, dim: Dimension, existing: DataFrame | None = None) -> DataFrame:
    """The new rows of one dimension (date or member dimension)."""
    if dim is DATE:
        return new_dates(curated, existing)
    return new_members(curated, dim, existing)


def with_new_members(curated: DataFrame, dim: Dimension, existing: DataFrame) -> DataFrame:
    """Existing rows unchanged plus the new members (insert-only)."""
    return existing.unionByName(build_dimension(curated, dim, existing))
