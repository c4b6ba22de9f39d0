"""Key checks of the star schema and lookup diagnostics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .counted import ROWS, row_count, total
from .dimensions import ALL_DIMENSIONS, CUSTOMER, Dimension
from .fact import NAMESAKES, lookup_flags


def _check(name: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(F.lit(name).alias("check_name"),
                           F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key also appears on another row or is NULL."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))
                             .otherwise(0)).alias("violations"))


def duplicate_first_keys(sales: DataFrame, key: str) -> DataFrame:
    """``duplicate_keys`` of the rows that keyed sales stand for.

    A sale has as many keys as fact rows, counted up from its first, and first
    keys lie so far apart that only sales with an equal one can share keys.
    Of these, the longest run shares what the second longest has; all others
    share all their keys."""
    w = Window.partitionBy(key).orderBy(F.col(ROWS).desc())
    ranked = sales.select(key, ROWS, F.row_number().over(w).alias("_i"), F.lead(ROWS, 1, 0).over(w).alias("_next"))
    shared = F.when(F.col(key).isNull() | (F.col("_i") > 1), F.col(ROWS)).otherwise(F.col("_next"))
    return ranked.agg(F.sum(shared).alias("violations"))


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame],
                of: tuple[Dimension, ...] = ALL_DIMENSIONS) -> DataFrame:
    """Per foreign key, the fact rows that match no dimension row, all
    counted in one pass over the fact."""
    fks = [d.fk for d in of]
    df = fact.select(*fks, *[c for c in fact.columns if c == ROWS])
    for d in of:
        keys = dims[d.table].select(F.col(d.key).alias(f"_{d.fk}")).distinct()
        df = df.join(keys, F.col(d.fk) == F.col(f"_{d.fk}"), "left")
    found = df.select(*[c for c in df.columns if c == ROWS],
                      *[F.when(F.col(f"_{fk}").isNull(), True).alias(f"fk_orphan:{fk}") for fk in fks])
    counts = found.agg(*[row_count(found, f"fk_orphan:{fk}").alias(f"fk_orphan:{fk}") for fk in fks])
    return counts.unpivot([], [F.col(f"`fk_orphan:{fk}`") for fk in fks], "check_name", "violations")


def lookup_checks(curated: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Sales that match several customers, and sales that get no fact row,
    counted in one pass over the curated sales."""
    counts = lookup_flags(curated, dims).agg(
        F.count_if(F.col("customer_members") > 1).alias("lookup_fanout:customer"),
        F.count_if(F.col("missing_lookup").isNotNull()).alias("lookup_dropped"))
    return counts.unpivot([], [F.col(f"`{c}`") for c in counts.columns], "check_name", "violations")


def customer_fanout(curated: DataFrame, customers: DataFrame) -> DataFrame:
    """(name, country, region) lookups that match several customer members,
    with the sales they multiply."""
    look = list(CUSTOMER.lookup)
    members = (customers.filter(F.col("customer_name").isNotNull())
               .groupBy(*look).agg(F.count(F.lit(1)).alias("members"))
               .filter(F.col("members") > 1))
    sales = curated.groupBy(*look).agg(F.count(F.lit(1)).alias("sales"))
    return members.join(sales, look, "inner").select(
        *look, "members", "sales",
        (F.col("sales") * (F.col("members") - 1)).alias("extra_fact_rows"))


def star_key_checks(curated: DataFrame, dims: dict[str, DataFrame], fact: DataFrame,
                    namesakes: DataFrame | None = None) -> DataFrame:
    """One row per check with its violation count; 0 on a correct build for
    the primary- and foreign-key checks. With ``namesakes``, ``fact`` is given
    as keyed sales, and its rows are counted without being made."""
    checks = [_check(f"pk_dup:{d.table}", duplicate_keys(dims[d.table], d.key))
              for d in (ALL_DIMENSIONS[1], ALL_DIMENSIONS[4], ALL_DIMENSIONS[5],
                        ALL_DIMENSIONS[2], ALL_DIMENSIONS[3], ALL_DIMENSIONS[0])]
    if namesakes is None:
        checks += [_check("pk_dup:sales_fact", duplicate_keys(fact, "order_id_pk")), orphan_keys(fact, dims)]
    else:
        # Every customer has a fact row for each sale under its name.
        sales = fact.groupBy(NAMESAKES).agg(F.count(F.lit(1)).alias(ROWS))
        by_customer = sales.join(namesakes, NAMESAKES)
        others = tuple(d for d in ALL_DIMENSIONS if d is not CUSTOMER)
        checks += [_check("pk_dup:sales_fact", duplicate_first_keys(fact, "order_id_pk")),
                   orphan_keys(fact, dims, others), orphan_keys(by_customer, dims, (CUSTOMER,))]
    checks.append(lookup_checks(curated, dims))
    return reduce(lambda a, b: a.unionByName(b), checks)


def reconcile(curated: DataFrame, fact: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Rows and euro revenue of curated sales against the fact, by country."""
    from pyspark.sql.types import DecimalType

    cur = curated.groupBy("country").agg(
        F.count(F.lit(1)).alias("curated_rows"),
        F.sum(F.col("eu_total_order_amt").cast(DecimalType(23, 2))).alias("curated_eur"))
    regions = region_dim.select(F.col("region_id_pk").alias("region_id_fk"), "country")
    fct = fact.join(F.broadcast(regions), "region_id_fk").groupBy("country").agg(
        row_count(fact).alias("fact_rows"),
        total(fact, "eu_total_order_amt").alias("fact_eur"))
    both = cur.join(fct, "country", "full")
    return both.select(
        "country",
        F.coalesce("curated_rows", F.lit(0)).cast("long").alias("curated_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.col("curated_eur").cast(DecimalType(33, 2)).alias("curated_eur"),
        F.col("fact_eur").cast(DecimalType(33, 2)).alias("fact_eur"),
        (F.col("fact_eur") - F.col("curated_eur")).cast(DecimalType(34, 2)).alias("difference"))
