"""Revenue analytics over the star (fact joined to its members) and over
curated sales. Every function is an aggregate plan with map-side partial
aggregation; windows only run over already aggregated, calendar-bounded
rows (days, months, quarters) or over small product lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from .broadcasting import written_side
from .counted import row_count, total
from .ranking import rank_within

EUR = "eu_total_order_amt"
CUSTOMER_ID = ["customer_name", "contact_no", "shipping_address"]


def _mean(df: DataFrame, c: str) -> Column:
    """Mean of the non-NULL values as a double: exact decimal sum over the
    count (``avg`` of a decimal would round to six places first)."""
    return total(df, c).cast("double") / row_count(df, c)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def monthly_revenue(star: DataFrame) -> DataFrame:
    return star.groupBy("country", "order_year", "order_month").agg(
        row_count(star).alias("orders"),
        total(star, "order_quantity").alias("units"),
        total(star, EUR).alias("eur_revenue"),
        total(star, "eu_tax_amt").alias("eur_tax"))


def daily_running_total(star: DataFrame) -> DataFrame:
    daily = star.groupBy("country", "order_dt").agg(total(star, EUR).alias("eur_revenue"))
    w = Window.partitionBy("country").orderBy("order_dt").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_eur", F.sum("eur_revenue").over(w).cast(DecimalType(38, 2)))


def top_products(star: DataFrame, n: int = 10) -> DataFrame:
    per = star.groupBy("country", "product_id_fk", "mobile_key", "brand").agg(
        total(star, EUR).alias("eur_revenue"), total(star, "order_quantity").alias("units"))
    w = Window.partitionBy("country").orderBy(F.col("eur_revenue").desc_nulls_last(),
                                              F.col("mobile_key").asc_nulls_last(),
                                              F.col("product_id_fk"))
    # One row per product and country: bounded by the catalogue size.
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("country", "rank", "mobile_key", "brand", "eur_revenue", "units")


def brand_share(star: DataFrame) -> DataFrame:
    per = star.groupBy("country", "brand").agg(total(star, EUR).alias("eur_revenue"))
    of_country = F.sum("eur_revenue").over(Window.partitionBy("country"))
    return per.withColumn("share", _ratio(F.col("eur_revenue"), of_country))


def promo_performance(star: DataFrame) -> DataFrame:
    return star.groupBy("promotion_code", "country").agg(
        row_count(star).alias("orders"),
        total(star, EUR).alias("eur_revenue"),
        _mean(star, EUR).alias("avg_order_eur"))


def payment_mix(star: DataFrame) -> DataFrame:
    per = star.groupBy("country", "payment_method", "payment_provider").agg(
        row_count(star).alias("orders"))
    return per.withColumn("share", _ratio(F.col("orders"), F.sum("orders").over(Window.partitionBy("country"))))


def customer_lifetime(star: DataFrame, namesakes: DataFrame, customers: DataFrame) -> DataFrame:
    """Totals of the sales under each name, given to all customers of that name."""
    per = star.groupBy("namesakes_id", "country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_dt").alias("first_order_dt"),
        F.max("order_dt").alias("last_order_dt"),
        F.sum(EUR).alias("eur_revenue"))
    members = customers.select(F.col("customer_id_pk").alias("customer_id_fk"), *CUSTOMER_ID)
    return per.join(namesakes, "namesakes_id").join(members, "customer_id_fk").select(
        *CUSTOMER_ID, "country", "orders", "first_order_dt", "last_order_dt", "eur_revenue")


def weekday_pattern(star: DataFrame, date_dim: DataFrame) -> DataFrame:
    per = star.groupBy("country", "order_dayofweek", "order_dayname").agg(
        row_count(star).alias("orders"), total(star, EUR).alias("eur_revenue"))
    days = date_dim.groupBy("order_dayofweek").agg(F.count(F.lit(1)).alias("days"))
    out = per.join(F.broadcast(days), "order_dayofweek", "left")
    return out.select("country", "order_dayofweek", "order_dayname", "orders", "eur_revenue",
                      F.coalesce("days", F.lit(0)).cast("long").alias("days"),
                      _ratio(F.col("eur_revenue"), F.col("days")).alias("avg_daily_eur"))


def quarterly_yoy(star: DataFrame) -> DataFrame:
    q = star.groupBy("country", "order_year", "order_quarter").agg(total(star, EUR).alias("eur_revenue"))
    prev = q.select("country", (F.col("order_year") + 1).alias("order_year"), "order_quarter",
                    F.col("eur_revenue").alias("prev_year_eur"))
    out = q.join(prev, ["country", "order_year", "order_quarter"], "left")
    return out.select("country", "order_year", "order_quarter", "eur_revenue", "prev_year_eur",
                      (_ratio(F.col("eur_revenue"), F.col("prev_year_eur")) - 1).alias("growth"))


def order_value_by_month(star: DataFrame) -> DataFrame:
    return star.groupBy("country", "order_year", "order_month").agg(
        _mean(star, EUR).alias("avg_order_eur"),
        F.max(EUR).alias("max_order_eur"))


def tax_rate(star: DataFrame) -> DataFrame:
    per = star.groupBy("country", "order_year").agg(
        total(star, "local_total_order_amt").alias("local_total"),
        total(star, "local_tax_amt").alias("local_tax"))
    return per.withColumn("tax_share", _ratio(F.col("local_tax"), F.col("local_total")))


def memory_mix(star: DataFrame) -> DataFrame:
    per = star.groupBy("country", "memory").agg(total(star, "order_quantity").alias("units"))
    return per.withColumn("share", _ratio(F.col("units"), F.sum("units").over(Window.partitionBy("country"))))


def quantity_distribution(curated: DataFrame) -> DataFrame:
    per = curated.groupBy("country", "order_quantity").agg(F.count(F.lit(1)).alias("sales"))
    return per.withColumn("share", _ratio(F.col("sales"), F.sum("sales").over(Window.partitionBy("country"))))


# -- customers over curated sales ------------------------------------------

def customer_orders(curated: DataFrame) -> DataFrame:
    """Per customer (name, contact, address within a country): distinct
    order ids, latest order date and spend."""
    return curated.groupBy("country", *CUSTOMER_ID).agg(
        F.countDistinct("order_id").alias("frequency"),
        F.max("order_dt").alias("last_dt"),
        F.sum(F.coalesce(F.col(EUR), F.lit(0).cast(DecimalType(23, 3)))).alias("monetary"))


def repeat_rate(curated: DataFrame) -> DataFrame:
    # Two different orders are enough, so order ids are not told apart one by one.
    several = F.coalesce(F.min("order_id") < F.max("order_id"), F.lit(False))
    per = curated.groupBy(*CUSTOMER_ID, "country").agg(several.alias("_several"))
    out = per.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col("_several"), 1).otherwise(0)).cast("long").alias("repeat_customers"))
    return out.withColumn("repeat_rate", _ratio(F.col("repeat_customers"), F.col("customers")))


def rfm(curated: DataFrame) -> DataFrame:
    """Recency, frequency, monetary per customer with 1-5 scores by rank
    within the country (ties share the lowest rank)."""
    dated = curated.filter(F.col("order_dt").isNotNull())
    latest = dated.agg(F.max("order_dt")).scalar()
    customers = written_side(customer_orders(dated).withColumn(
        "recency_days", F.datediff(latest, F.col("last_dt")).cast("int")))
    sizes = customers.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    per = rank_within(customers, ["country"], "monetary", "_m")
    per = rank_within(per, ["country"], "frequency", "_f")
    per = rank_within(per, ["country"], "recency_days", "_r", descending=True)
    sized = per.join(F.broadcast(sizes), "country")

    def score(r: str) -> Column:
        return (1 + F.floor(5 * (F.col(r) - 1) / F.col("_n"))).cast("int")

    return sized.select(*CUSTOMER_ID, "country", "recency_days", "frequency",
                        F.col("monetary").cast(DecimalType(33, 3)).alias("monetary"),
                        score("_r").alias("r_score"), score("_f").alias("f_score"),
                        score("_m").alias("m_score"))


def first_orders(curated: DataFrame) -> DataFrame:
    dated = curated.filter(F.col("order_dt").isNotNull())
    return dated.groupBy("country", *CUSTOMER_ID).agg(F.min("order_dt").alias("first_dt"))


def new_customers(curated: DataFrame) -> DataFrame:
    firsts = first_orders(curated)
    return firsts.groupBy("country", F.year("first_dt").alias("order_year"),
                          F.month("first_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("new_customers"))


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def cohort_retention(curated: DataFrame) -> DataFrame:
    dated = curated.filter(F.col("order_dt").isNotNull())
    active = dated.select("country", *CUSTOMER_ID, _month_index(F.col("order_dt")).alias("_m")).distinct()
    # After the distinct a customer has at most one row per calendar month,
    # so the per-customer window is small even for the busiest customer.
    first = F.min("_m").over(Window.partitionBy("country", *CUSTOMER_ID))
    joined = active.select("country", first.alias("_c"), "_m").select(
        "country", "_c", (F.col("_m") - F.col("_c")).alias("month_offset"))
    per = joined.groupBy("country", "_c", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = per.filter(F.col("month_offset") == 0).select(
        "country", "_c", F.col("active_customers").alias("cohort_size"))
    out = per.join(sizes, ["country", "_c"], "inner")
    cohort = F.format_string("%04d-%02d", F.floor(F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"))
    return out.select("country", cohort.alias("cohort"), F.col("month_offset").cast("int"),
                      "active_customers", "cohort_size")


def fx_impact(curated: DataFrame, daily: DataFrame) -> DataFrame:
    """Monthly euro revenue at daily rates against the month's mean rate."""
    parts = []
    for country, rate_col in (("IN", "eu2inr"), ("USA", "eu2usd")):
        avg = daily.filter(F.col(rate_col).isNotNull()).groupBy(
            F.year("exg_dt").alias("order_year"), F.month("exg_dt").alias("order_month")).agg(
            F.avg(F.col(rate_col).cast("double")).alias("avg_rate")).withColumn("country", F.lit(country))
        parts.append(avg)
    avg_rates = parts[0].unionByName(parts[1])
    sales = curated.filter(F.col("country").isin("IN", "USA") & F.col("exchange_rate").isNotNull()
                           & F.col("order_dt").isNotNull())
    per = sales.groupBy("country", F.year("order_dt").alias("order_year"),
                        F.month("order_dt").alias("order_month")).agg(
        F.sum(EUR).cast(DecimalType(33, 3)).alias("eur_at_daily"),
        F.sum("local_total_order_amt").alias("_local"))
    out = per.join(F.broadcast(avg_rates), ["country", "order_year", "order_month"], "left")
    at_avg = F.col("_local").cast("double") / F.col("avg_rate")
    return out.select("country", "order_year", "order_month", "avg_rate", "eur_at_daily",
                      at_avg.alias("eur_at_avg"),
                      (F.col("eur_at_daily").cast("double") - at_avg).alias("impact"))


def fx_monthly(paired: DataFrame) -> DataFrame:
    return paired.groupBy(F.year("exchange_rate_dt").alias("quote_year"),
                          F.month("exchange_rate_dt").alias("quote_month")).agg(
        F.count(F.lit(1)).alias("quote_days"),
        F.avg(F.col("eu2inr").cast("double")).alias("avg_inr"),
        F.min("eu2inr").alias("min_inr"), F.max("eu2inr").alias("max_inr"),
        F.avg(F.col("eu2usd").cast("double")).alias("avg_usd"),
        F.min("eu2usd").alias("min_usd"), F.max("eu2usd").alias("max_usd"))


def fx_volatility(paired: DataFrame, window: int = 20) -> DataFrame:
    """Log returns between consecutive paired dates and their rolling
    sample standard deviation over ``window`` returns. One row per paired
    day and series, so the per-series window is calendar-bounded."""
    long = paired.select(F.lit("INR").alias("series"), "exchange_rate_dt", F.col("eu2inr").alias("rate")).unionByName(
        paired.select(F.lit("USD").alias("series"), "exchange_rate_dt", F.col("eu2usd").alias("rate")))
    w = Window.partitionBy("series").orderBy("exchange_rate_dt")
    ret = long.withColumn("log_return", F.log(F.col("rate").cast("double") / F.lag("rate").over(w).cast("double")))
    roll = w.rowsBetween(-(window - 1), 0)
    return ret.withColumn("vol_20", F.when(F.count("log_return").over(roll) >= window,
                                           F.stddev_samp("log_return").over(roll)))


def trend_fit(monthly: DataFrame) -> DataFrame:
    """Least-squares line through monthly revenue per country, months
    without revenue inside the span counting as 0."""
    m = monthly.select("country", (F.col("order_year") * 12 + F.col("order_month") - 1).alias("_m"),
                       F.col("eur_revenue").cast("double").alias("_y"))
    per = m.groupBy("country", "_m").agg(F.sum("_y").alias("_y"))
    span = per.groupBy("country").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    months = span.select("country", "_lo", F.explode(F.sequence("_lo", "_hi")).alias("_m"))
    full = months.join(per, ["country", "_m"], "left").select(
        "country", (F.col("_m") - F.col("_lo")).cast("double").alias("x"),
        F.coalesce("_y", F.lit(0.0)).alias("y"))
    s = full.groupBy("country").agg(
        F.count(F.lit(1)).alias("months"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    n = F.col("months").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("months") > 1, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    return s.select("country", "months", slope.alias("slope"),
                    F.when(F.col("months") > 1, (F.col("sy") - slope * F.col("sx")) / n).alias("intercept"))
