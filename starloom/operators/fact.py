"""The sales fact: curated sales joined to their dimension members."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import FEEDS
from ..schemas import FACT
from .broadcasting import written_side
from .counted import ROWS
from .dimensions import ALL_DIMENSIONS, CUSTOMER, PROMO, Dimension, promo_code


NAMESAKES = "namesakes_id"
#: Fact rows that a task makes from its sales, on average; about three seconds of work.
ROWS_PER_TASK = 5_000_000


def _lookup_side(dim: Dimension, table: DataFrame) -> DataFrame:
    return table.select(F.col(dim.key).alias(dim.fk), *[F.col(c).alias(f"_{dim.fk}_{c}") for c in dim.lookup])


def namesake_groups(customers: DataFrame) -> DataFrame:
    """Customers by the columns that a sale names them by: the smallest key of
    the group as ``namesakes_id`` and its size as ``fact_rows``."""
    return customers.groupBy(*CUSTOMER.lookup).agg(
        F.min(CUSTOMER.key).alias(NAMESAKES), F.count(F.lit(1)).alias(ROWS))


def namesakes(customers: DataFrame) -> DataFrame:
    """Each customer that a sale can name, with its group and its number there.

    A sale gets one fact row per namesake, so any group that can be joined at
    all is small enough to number in one task."""
    group = Window.partitionBy(*CUSTOMER.lookup).orderBy(CUSTOMER.key)
    return customers.dropna(subset=list(CUSTOMER.lookup)).select(
        F.first(CUSTOMER.key).over(group).alias(NAMESAKES), F.col(CUSTOMER.key).alias(CUSTOMER.fk),
        F.row_number().over(group).alias("_namesake"))


def fact_key(groups: DataFrame) -> Column:
    """The key of a sale's first fact row, from its feed and its load key; its
    further rows have the keys that follow. Equal inputs give equal keys, and
    no fact row is moved for it. A key beyond the range of a long raises."""
    most = groups.agg(F.coalesce(F.max(ROWS), F.lit(1))).scalar()
    feed = F.array_position(F.array(*[F.lit(f.country) for f in FEEDS]), F.col("country"))
    return (F.col("sales_order_key") * (len(FEEDS) + 1) + feed) * most


def attach_keys(curated: DataFrame, dims: dict[str, DataFrame], groups: DataFrame) -> DataFrame:
    """Curated rows with their foreign keys, by plain equality (a NULL lookup
    value matches nothing). The customer lookup uses name, country and region
    only and gives the group of namesakes, so a sale stays one row.

    Dimensions are expected as written tables: the planner then knows
    their file sizes and broadcasts those under the broadcast threshold.
    """
    df = curated.withColumn("_promo", promo_code(F.col("promotion_code")))
    for dim in ALL_DIMENSIONS:
        if dim is CUSTOMER:
            side = groups.withColumnsRenamed({c: f"_{dim.fk}_{c}" for c in dim.lookup})
        else:
            side = _lookup_side(dim, dims[dim.table])
        left_cols = ["_promo" if (dim is PROMO and c == "promotion_code") else c for c in dim.lookup]
        cond = [F.col(lc) == F.col(f"_{dim.fk}_{c}") for lc, c in zip(left_cols, dim.lookup)]
        df = df.join(side, cond).drop(*[f"_{dim.fk}_{c}" for c in dim.lookup])
    return df.drop("_promo")


def keyed_sales(curated: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact with one row per sale, however many namesakes its customer has.

    ``namesakes_id`` stands in place of the customer key, ``fact_rows`` is the
    number of the sale's fact rows and ``order_id_pk`` the key of the first.
    The rate and euro amounts are narrowed to two decimals."""
    groups = written_side(namesake_groups(dims[CUSTOMER.table]))
    keyed = attach_keys(curated, dims, groups).withColumn("order_id_pk", fact_key(groups))
    values = {"order_code": F.col("order_id")}
    return keyed.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
                          for f in FACT.fields if f.name != CUSTOMER.fk], NAMESAKES, ROWS)


def spread_sales(sales: DataFrame) -> DataFrame:
    """Keyed sales in as many parts as their fact rows call for.

    The size of the sales says little about the work of multiplying them: a few
    files of sales can stand for billions of fact rows."""
    rows = sales.agg(F.sum(ROWS)).first()[0] or 0
    parts = math.ceil(rows / ROWS_PER_TASK)
    return sales.repartition(parts, "order_id_pk") if parts > 1 else sales


def with_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows of keyed sales: one per sale and namesake of its customer.
    ``sales`` are read twice, so they should be a written table."""
    rows = spread_sales(sales).join(customers, NAMESAKES)
    return rows.withColumn("order_id_pk", F.col("order_id_pk") + F.col("_namesake") - 1).select(FACT.names)


def build_fact(curated: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows: a unique key, the order id, six keys and six measures.
    Namesakes multiply rows, and do so after all other lookups."""
    return with_customers(written_side(keyed_sales(curated, dims)), namesakes(dims[CUSTOMER.table]))


def lookup_flags(curated: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Curated rows with ``missing_lookup``: the first of date, region,
    customer, payment, product, promo whose lookup fails (a NULL column or
    no matching member), NULL when all match. ``customer_members`` counts the
    customers that the sale matches."""
    df = curated.withColumn("_promo", promo_code(F.col("promotion_code")))
    names = {"date_dim": "date", "region_dim": "region", "customer_dim": "customer",
             "payment_dim": "payment", "product_dim": "product", "promo_code_dim": "promo"}
    missing = F.lit(None).cast("string")
    flags = []
    for dim in ALL_DIMENSIONS:
        marker = f"_hit_{dim.fk}"
        keys = dims[dim.table].groupBy(*[F.col(c).alias(f"_{marker}_{c}") for c in dim.lookup]).agg(
            F.count(F.lit(1)).alias(marker))
        left_cols = ["_promo" if (dim is PROMO and c == "promotion_code") else c for c in dim.lookup]
        cond = [F.col(lc) == F.col(f"_{marker}_{c}") for lc, c in zip(left_cols, dim.lookup)]
        df = df.join(keys, cond, "left").drop(*[f"_{marker}_{c}" for c in dim.lookup])
        flags.append((names[dim.table], marker))
    for name, marker in reversed(flags):
        missing = F.when(F.col(marker).isNull(), F.lit(name)).otherwise(missing)
    members = F.coalesce(F.col(f"_hit_{CUSTOMER.fk}"), F.lit(0)).alias("customer_members")
    return df.select("*", missing.alias("missing_lookup"), members).drop("_promo", *[m for _, m in flags])


def dropped_sales(curated: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Curated sales that get no fact row, with the first failing lookup."""
    return lookup_flags(curated, dims).filter(F.col("missing_lookup").isNotNull()).select(
        "order_id", "country", "order_dt", "missing_lookup")
