"""DuckDB SQL stating what the core queries return.

Each constant is a complete query over the landed tables, registered as
views under their own names. They are written independently of the Spark
code (different operators, integer arithmetic for the euro conversion) and
serve as test oracles for the Spark queries of the same name.
"""

from __future__ import annotations

_DEC = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"


def _null_token(c: str) -> str:
    return f"CASE WHEN {c} = 'null' THEN NULL ELSE {c} END AS {c}"


def _whole(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DEC}) THEN TRY_CAST(TRY_CAST({c} AS DECIMAL(38,0)) AS BIGINT) END"


def _amount(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DEC}) THEN TRY_CAST({c} AS DECIMAL(10,2)) END"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


_FIELDS = ["order_id", "customer_name", "mobile_model", "quantity", "price_per_unit",
           "total_price", "promotion_code", "order_amount", "tax", "order_date",
           "payment_status", "shipping_status", "payment_method", "payment_provider",
           "phone", "delivery_address"]
_TYPED = [("quantity", "order_quantity", _whole), ("price_per_unit", "unit_price", _whole),
          ("total_price", "order_value", _whole), ("order_amount", "final_order_amount", _amount),
          ("tax", "tax_amount", _amount), ("order_date", "order_dt", _date)]


def _offsets(src: str) -> str:
    return (f"(SELECT file_name AS o_file, COALESCE(SUM(m) OVER (ORDER BY file_name ROWS BETWEEN "
            f"UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o_off FROM "
            f"(SELECT file_name, MAX(file_row) AS m FROM {src} GROUP BY file_name))")


def _raw_select(contact: str) -> str:
    return (f"o_off + file_row AS sales_order_key, order_id, customer_name, mobile_model AS mobile_key, "
            f"order_quantity, unit_price, order_value, promotion_code, final_order_amount, tax_amount, "
            f"order_dt, payment_status, shipping_status, payment_method, payment_provider, "
            f"phone AS {contact}, delivery_address AS shipping_address, file_name AS _metadata_file_name, "
            f"file_row AS _metadata_row_number, file_modified AS _metadata_last_modified")


_bad_col = "CASE " + " ".join(
    f"WHEN {s} IS NOT NULL AND {_f(s)} IS NULL THEN '{s}'" for s, _, _f in _TYPED) + " END"
_bad_val = "CASE " + " ".join(
    f"WHEN {s} IS NOT NULL AND {_f(s)} IS NULL THEN {s}" for s, _, _f in _TYPED) + " END"

IN_TYPED = (
    "in_text AS (SELECT file_name, file_row, file_modified, "
    + ", ".join(_null_token(f) for f in _FIELDS) + " FROM india_orders_csv), "
    "in_typed AS (SELECT *, " + ", ".join(f"{fn(s)} AS {d}" for s, d, fn in _TYPED)
    + f", {_bad_col} AS bad_column, {_bad_val} AS bad_value FROM in_text)"
)

RAW_IN = (IN_TYPED + ", raw_in AS (SELECT " + _raw_select("mobile")
          + f" FROM in_typed JOIN {_offsets('india_orders_csv')} ON o_file = file_name WHERE bad_column IS NULL)")

RAW_US = (
    "raw_us AS (SELECT " + _raw_select("phone") + " FROM (SELECT file_name, file_row, file_modified, "
    "order_id, customer_name, mobile_model, CAST(quantity AS BIGINT) AS order_quantity, "
    "CAST(CAST(price_per_unit AS DECIMAL(38,0)) AS BIGINT) AS unit_price, "
    "CAST(CAST(total_price AS DECIMAL(38,0)) AS BIGINT) AS order_value, promotion_code, "
    "CAST(order_amount AS DECIMAL(10,2)) AS final_order_amount, "
    "CAST(CAST(tax AS DECIMAL(38,0)) AS DECIMAL(10,2)) AS tax_amount, CAST(order_date AS DATE) AS order_dt, "
    "payment_status, shipping_status, payment_method, payment_provider, phone, delivery_address "
    f"FROM usa_orders_parquet) u JOIN {_offsets('usa_orders_parquet')} ON o_file = file_name)"
)

_JSON_KEYS = ["Order ID", "Customer Name", "Mobile Model", "Quantity", "Price per Unit", "Total Price",
              "Promotion Code", "Order Amount", "Tax", "Order Date", "Payment Status", "Shipping Status",
              "Payment Method", "Payment Provider", "Phone", "Delivery Address"]


def _j(field: str) -> str:
    key = _JSON_KEYS[_FIELDS.index(field)]
    return f"json_extract_string(record, '$.\"{key}\"')"


RAW_FR = (
    "raw_fr AS (SELECT " + _raw_select("phone") + " FROM (SELECT file_name, file_row, file_modified, "
    + ", ".join(f"{_j(f)} AS {f}" for f in ["order_id", "customer_name", "mobile_model", "promotion_code",
                                             "payment_status", "shipping_status", "payment_method",
                                             "payment_provider", "phone", "delivery_address"])
    + f", CAST(CAST({_j('quantity')} AS DECIMAL(38,0)) AS BIGINT) AS order_quantity"
    + f", CAST(CAST({_j('price_per_unit')} AS DECIMAL(38,0)) AS BIGINT) AS unit_price"
    + f", CAST(CAST({_j('total_price')} AS DECIMAL(38,0)) AS BIGINT) AS order_value"
    + f", CAST({_j('order_amount')} AS DECIMAL(10,2)) AS final_order_amount"
    + f", CAST(CAST({_j('tax')} AS DECIMAL(38,0)) AS DECIMAL(10,2)) AS tax_amount"
    + f", {_date(_j('order_date'))} AS order_dt"
    + f" FROM france_orders_json) f JOIN {_offsets('france_orders_json')} ON o_file = file_name)"
)

QUOTES = (
    "quotes AS (SELECT source_file, " + _date("quote_date") + " AS quote_dt, "
    "CAST(CAST(" + _amount("rate").replace("DECIMAL(10,2)", "DECIMAL(10,4)") + " AS DECIMAL(10,4)) AS DECIMAL(10,3)) AS rate "
    "FROM fx_quote_lines), "
    "q_ok AS (SELECT * FROM quotes WHERE quote_dt IS NOT NULL AND rate IS NOT NULL), "
    "exg_rate AS (SELECT CAST(strftime(i.quote_dt, '%Y%m%d') AS BIGINT) AS exg_key, i.quote_dt AS exchange_rate_dt, "
    "1 AS eu, u.r AS eu2usd, i.r AS eu2inr FROM "
    "(SELECT quote_dt, MAX(rate) AS r FROM q_ok WHERE source_file = 'eur_inr.csv' GROUP BY 1) i JOIN "
    "(SELECT quote_dt, MAX(rate) AS r FROM q_ok WHERE source_file = 'eur_usd.csv' GROUP BY 1) u "
    "ON i.quote_dt = u.quote_dt)"
)

ALL_RAW = RAW_IN + ", " + RAW_US + ", " + RAW_FR


def _daily(bounded: bool) -> str:
    cols = ["exg_key", "eu", "eu2usd", "eu2inr"]
    if bounded:
        fill = ", ".join(f"COALESCE({c}, LAG({c}, 1) OVER w, LAG({c}, 2) OVER w) AS {c}" for c in cols)
        win = "WINDOW w AS (ORDER BY exg_dt)"
    else:
        fill = ", ".join(f"LAST_VALUE({c} IGNORE NULLS) OVER w AS {c}" for c in cols)
        win = "WINDOW w AS (ORDER BY exg_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (
        "bounds AS (SELECT MIN(order_dt) AS lo, MAX(order_dt) AS hi FROM (SELECT order_dt FROM raw_in "
        "UNION ALL SELECT order_dt FROM raw_us UNION ALL SELECT order_dt FROM raw_fr)), "
        "spine AS (SELECT CAST(d AS DATE) AS exg_dt FROM bounds, generate_series(CAST(lo AS TIMESTAMP), "
        "CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d) WHERE lo IS NOT NULL), "
        "joined AS (SELECT exg_dt, exg_key, eu, eu2usd, eu2inr FROM spine LEFT JOIN exg_rate "
        "ON exchange_rate_dt = exg_dt), "
        f"daily AS (SELECT exg_dt, {fill} FROM joined {win})"
    )


def _euro(amount: str) -> str:
    a = f"CAST({amount} * 100 AS HUGEINT)"
    r = "CAST(exchange_rate * 1000 AS HUGEINT)"
    q = f"((2 * abs({a}) * 10000 + {r}) // (2 * {r}))"
    return f"CAST(sign({a}) * {q} AS DECIMAL(38,0)) / 1000"


def _curated(raw: str, country: str, region: str, currency: str, rate: str, contact: str) -> str:
    return (
        f"(SELECT sales_order_key, order_id, order_dt, customer_name, mobile_key, '{country}' AS country, "
        f"'{region}' AS region, order_quantity, '{currency}' AS local_currency, unit_price AS local_unit_price, "
        f"promotion_code, final_order_amount AS local_total_order_amt, tax_amount AS local_tax_amt, "
        f"exchange_rate, CAST({_euro('final_order_amount')} AS DECIMAL(23,3)) AS eu_total_order_amt, "
        f"CAST({_euro('tax_amount')} AS DECIMAL(23,3)) AS eu_tax_amt, payment_status, shipping_status, "
        f"payment_method, payment_provider, {contact} AS contact_no, shipping_address FROM "
        f"(SELECT k.*, CAST(d.{rate} AS DECIMAL(15,3)) AS exchange_rate FROM "
        f"(SELECT * FROM {raw} WHERE payment_status = 'Paid' AND shipping_status = 'Delivered') k "
        f"LEFT JOIN daily d ON d.exg_dt = k.order_dt "
        f"WHERE k._metadata_last_modified = (SELECT MAX(x._metadata_last_modified) FROM {raw} x "
        f"WHERE x.payment_status = 'Paid' AND x.shipping_status = 'Delivered' "
        f"AND x.order_dt IS NOT DISTINCT FROM k.order_dt)))"
    )


CURATED = (
    "WITH " + ALL_RAW + ", " + QUOTES + ", " + _daily(True) + ", "
    "cur_in AS " + _curated("raw_in", "IN", "APAC", "INR", "eu2inr", "mobile") + ", "
    "cur_us AS " + _curated("raw_us", "USA", "NA", "USD", "eu2usd", "phone") + ", "
    "cur_fr AS " + _curated("raw_fr", "FR", "EU", "EUR", "eu", "phone") + ", "
    "cur_all AS (SELECT * FROM cur_in UNION ALL SELECT * FROM cur_us UNION ALL SELECT * FROM cur_fr) "
)

INGEST_INDIA_SALES = "WITH " + RAW_IN + " SELECT * FROM raw_in"
INGEST_USA_SALES = "WITH " + RAW_US + " SELECT * FROM raw_us"
INGEST_FRANCE_SALES = "WITH " + RAW_FR + " SELECT * FROM raw_fr"
INDIA_REJECT_QUARANTINE = ("WITH " + IN_TYPED + " SELECT file_name, file_row, bad_column, bad_value "
                           "FROM in_typed WHERE bad_column IS NOT NULL")
INGEST_FX_QUOTES = "WITH " + QUOTES + " SELECT * FROM exg_rate"
BUILD_DAILY_FX_RATES = "WITH " + ALL_RAW + ", " + QUOTES + ", " + _daily(True) + " SELECT * FROM daily"
DAILY_FX_RATES_UNBOUNDED_FILL = "WITH " + ALL_RAW + ", " + QUOTES + ", " + _daily(False) + " SELECT * FROM daily"
FX_ONE_SIDED_DAYS = (
    "WITH " + QUOTES + " SELECT quote_dt, MIN(CASE source_file WHEN 'eur_inr.csv' THEN 'INR' ELSE 'USD' END) "
    "AS quoted_series FROM (SELECT DISTINCT quote_dt, source_file FROM q_ok WHERE source_file IN "
    "('eur_inr.csv', 'eur_usd.csv')) GROUP BY quote_dt HAVING COUNT(*) = 1")
CURATE_INDIA_SALES = CURATED + "SELECT * FROM cur_in"
CURATE_USA_SALES = CURATED + "SELECT * FROM cur_us"
CURATE_FRANCE_SALES = CURATED + "SELECT * FROM cur_fr"
REVENUE_BY_COUNTRY = (CURATED + "SELECT country, COUNT(*) AS sales, "
                      "SUM(CAST(eu_total_order_amt AS DECIMAL(23,2))) AS eur_revenue FROM cur_all GROUP BY country")


def _key_text(cols: list[str]) -> str:
    parts = ", ".join(f"COALESCE('v' || CAST({c} AS VARCHAR), 'n')" for c in cols)
    return f"concat_ws(chr(1), {parts})"


def _member_dim(key: str, cols: list[str], source: str, extra: str = "") -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in cols)
    return (f"SELECT CAST(ROW_NUMBER() OVER (ORDER BY substr(md5({_key_text(cols)}), 1, 6), {order}) AS BIGINT) "
            f"AS {key}, {', '.join(cols)}{extra}, 'Y' AS is_active FROM (SELECT DISTINCT {', '.join(cols)} FROM {source})")


BUILD_REGION_DIM = CURATED + _member_dim("region_id_pk", ["country", "region"], "cur_all")
BUILD_PROMO_CODE_DIM = CURATED + _member_dim(
    "promo_code_id_pk", ["promotion_code", "country", "region"],
    "(SELECT COALESCE(promotion_code, 'NA') AS promotion_code, country, region FROM cur_all)")
BUILD_CUSTOMER_DIM = CURATED + _member_dim(
    "customer_id_pk", ["customer_name", "contact_no", "shipping_address", "country", "region"], "cur_all")
BUILD_PAYMENT_DIM = CURATED + _member_dim(
    "payment_id_pk", ["payment_method", "payment_provider", "country", "region"], "cur_all")
_PARTS = ", ".join(
    f"CASE WHEN len(string_split(mobile_key, '/')) >= {i + 1} THEN string_split(mobile_key, '/')[{i + 1}] END AS {n}"
    for i, n in enumerate(["brand", "model", "color", "memory"]))
BUILD_PRODUCT_DIM = CURATED + _member_dim("product_id_pk", ["mobile_key"], "cur_all", ", " + _PARTS)
BUILD_DATE_DIM = (
    CURATED + "SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id_pk, d AS order_dt, "
    "CAST(year(d) AS INTEGER) AS order_year, CAST(month(d) AS INTEGER) AS order_month, "
    "CAST(quarter(d) AS INTEGER) AS order_quarter, CAST(day(d) AS INTEGER) AS order_day, "
    "CAST(isodow(d) - 1 AS INTEGER) AS order_dayofweek, strftime(d, '%A') AS order_dayname FROM "
    "(SELECT CAST(t.g AS DATE) AS d FROM (SELECT MIN(order_dt) AS lo, MAX(order_dt) AS hi FROM cur_all) b, "
    "generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(g) WHERE b.lo IS NOT NULL)")

EXPECTED_SQL = {
    "ingest_india_sales": INGEST_INDIA_SALES,
    "ingest_usa_sales": INGEST_USA_SALES,
    "ingest_france_sales": INGEST_FRANCE_SALES,
    "india_reject_quarantine": INDIA_REJECT_QUARANTINE,
    "ingest_fx_quotes": INGEST_FX_QUOTES,
    "build_daily_fx_rates": BUILD_DAILY_FX_RATES,
    "daily_fx_rates_unbounded_fill": DAILY_FX_RATES_UNBOUNDED_FILL,
    "fx_one_sided_days": FX_ONE_SIDED_DAYS,
    "curate_india_sales": CURATE_INDIA_SALES,
    "curate_usa_sales": CURATE_USA_SALES,
    "curate_france_sales": CURATE_FRANCE_SALES,
    "revenue_by_country": REVENUE_BY_COUNTRY,
}


def _member_cte(key: str, cols: list[str], source: str, extra: str = "") -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in cols)
    return (f"SELECT CAST(ROW_NUMBER() OVER (ORDER BY substr(md5({_key_text(cols)}), 1, 6), {order}) AS BIGINT) "
            f"AS {key}, {', '.join(cols)}{extra}, 'Y' AS is_active FROM (SELECT DISTINCT {', '.join(cols)} FROM {source})")


_DATE_DIM = BUILD_DATE_DIM[len(CURATED):]
STAR_CTES = (
    CURATED.rstrip() + ", "
    "region_dim AS (" + _member_cte("region_id_pk", ["country", "region"], "cur_all") + "), "
    "promo_dim AS (" + _member_cte("promo_code_id_pk", ["promotion_code", "country", "region"],
                                   "(SELECT COALESCE(promotion_code, 'NA') AS promotion_code, country, region FROM cur_all)") + "), "
    "customer_dim AS (" + _member_cte("customer_id_pk", ["customer_name", "contact_no", "shipping_address", "country", "region"], "cur_all") + "), "
    "payment_dim AS (" + _member_cte("payment_id_pk", ["payment_method", "payment_provider", "country", "region"], "cur_all") + "), "
    "product_dim AS (" + _member_cte("product_id_pk", ["mobile_key"], "cur_all", ", " + _PARTS) + "), "
    "date_dim AS (" + _DATE_DIM + "), "
    "wide AS (SELECT c.*, d.date_id_pk, r.region_id_pk, cu.customer_id_pk, p.payment_id_pk, pr.product_id_pk, "
    "pm.promo_code_id_pk, cu.namesake FROM cur_all c "
    "JOIN date_dim d ON d.order_dt = c.order_dt "
    "JOIN region_dim r ON r.country = c.country AND r.region = c.region "
    "JOIN (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_name, country, region ORDER BY customer_id_pk) AS namesake "
    "FROM customer_dim) cu ON cu.customer_name = c.customer_name AND cu.country = c.country AND cu.region = c.region "
    "JOIN payment_dim p ON p.payment_method = c.payment_method AND p.payment_provider = c.payment_provider "
    "AND p.country = c.country AND p.region = c.region "
    "JOIN product_dim pr ON pr.mobile_key = c.mobile_key "
    "JOIN promo_dim pm ON pm.promotion_code = COALESCE(c.promotion_code, 'NA') AND pm.country = c.country "
    "AND pm.region = c.region), "
    "fact AS (SELECT CAST((sales_order_key * 4 + CASE country WHEN 'IN' THEN 1 WHEN 'USA' THEN 2 ELSE 3 END) "
    "* (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM customer_dim GROUP BY customer_name, country, region)) "
    "+ namesake - 1 AS BIGINT) AS order_id_pk, "
    "order_id AS order_code, date_id_pk AS date_id_fk, region_id_pk AS region_id_fk, customer_id_pk AS customer_id_fk, "
    "payment_id_pk AS payment_id_fk, product_id_pk AS product_id_fk, promo_code_id_pk AS promo_code_id_fk, "
    "order_quantity, local_total_order_amt, local_tax_amt, CAST(exchange_rate AS DECIMAL(15,2)) AS exchange_rate, "
    "CAST(eu_total_order_amt AS DECIMAL(23,2)) AS eu_total_order_amt, CAST(eu_tax_amt AS DECIMAL(23,2)) AS eu_tax_amt "
    "FROM wide) "
)

BUILD_SALES_FACT = STAR_CTES + "SELECT * FROM fact"
MONTHLY_REVENUE_BY_COUNTRY = (
    STAR_CTES + "SELECT r.country, d.order_year, d.order_month, COUNT(*) AS orders, SUM(f.order_quantity) AS units, "
    "SUM(f.eu_total_order_amt) AS eur_revenue, SUM(f.eu_tax_amt) AS eur_tax FROM fact f "
    "JOIN region_dim r ON r.region_id_pk = f.region_id_fk JOIN date_dim d ON d.date_id_pk = f.date_id_fk "
    "GROUP BY 1, 2, 3")
REVENUE_TREND_FIT = (
    STAR_CTES + ", m AS (SELECT r.country, d.order_year * 12 + d.order_month - 1 AS mi, "
    "CAST(SUM(f.eu_total_order_amt) AS DOUBLE) AS y FROM fact f JOIN region_dim r ON r.region_id_pk = f.region_id_fk "
    "JOIN date_dim d ON d.date_id_pk = f.date_id_fk GROUP BY 1, 2), "
    "span AS (SELECT country, MIN(mi) AS lo, MAX(mi) AS hi FROM m GROUP BY 1), "
    "pts AS (SELECT s.country, CAST(g.x AS DOUBLE) AS x, COALESCE(m.y, 0) AS y FROM span s, "
    "generate_series(0, s.hi - s.lo) g(x) LEFT JOIN m ON m.country = s.country AND m.mi = s.lo + g.x) "
    "SELECT country, COUNT(*) AS months, CASE WHEN COUNT(*) > 1 THEN REGR_SLOPE(y, x) END AS slope, "
    "CASE WHEN COUNT(*) > 1 THEN REGR_INTERCEPT(y, x) END AS intercept FROM pts GROUP BY 1")

EXPECTED_SQL.update({
    "monthly_revenue_by_country": MONTHLY_REVENUE_BY_COUNTRY,
    "revenue_trend_fit": REVENUE_TREND_FIT,
})


_STAR_WIDE = (
    ", star AS (SELECT f.*, d.order_dt, d.order_year, d.order_month, d.order_quarter, d.order_dayofweek, "
    "d.order_dayname, r.country, cu.customer_name, cu.contact_no, cu.shipping_address, p.payment_method, "
    "p.payment_provider, pr.mobile_key, pr.brand, pr.memory, pm.promotion_code FROM fact f "
    "JOIN date_dim d ON d.date_id_pk = f.date_id_fk JOIN region_dim r ON r.region_id_pk = f.region_id_fk "
    "JOIN customer_dim cu ON cu.customer_id_pk = f.customer_id_fk JOIN payment_dim p ON p.payment_id_pk = f.payment_id_fk "
    "JOIN product_dim pr ON pr.product_id_pk = f.product_id_fk JOIN promo_dim pm ON pm.promo_code_id_pk = f.promo_code_id_fk) "
)
STAR = STAR_CTES.rstrip() + _STAR_WIDE

TOP_PRODUCTS_BY_COUNTRY = STAR + (
    "SELECT country, CAST(rk AS INTEGER) AS rank, mobile_key, brand, eur_revenue, units FROM ("
    "SELECT country, mobile_key, brand, eur_revenue, units, ROW_NUMBER() OVER (PARTITION BY country ORDER BY "
    "eur_revenue DESC NULLS LAST, mobile_key ASC NULLS LAST) AS rk FROM (SELECT country, product_id_fk, mobile_key, "
    "brand, SUM(eu_total_order_amt) AS eur_revenue, SUM(order_quantity) AS units FROM star GROUP BY 1, 2, 3, 4)) "
    "WHERE rk <= 10")
QUARTERLY_YOY_GROWTH = STAR + (
    ", q AS (SELECT country, order_year, order_quarter, SUM(eu_total_order_amt) AS eur_revenue FROM star GROUP BY 1, 2, 3) "
    "SELECT a.country, a.order_year, a.order_quarter, a.eur_revenue, b.eur_revenue AS prev_year_eur, "
    "CASE WHEN b.eur_revenue <> 0 THEN CAST(a.eur_revenue AS DOUBLE) / CAST(b.eur_revenue AS DOUBLE) - 1 END AS growth "
    "FROM q a LEFT JOIN q b ON b.country = a.country AND b.order_quarter = a.order_quarter AND b.order_year = a.order_year - 1")
WEEKDAY_SALES_PATTERN = STAR + (
    ", days AS (SELECT order_dayofweek, COUNT(*) AS days FROM date_dim GROUP BY 1) "
    "SELECT s.country, s.order_dayofweek, s.order_dayname, COUNT(*) AS orders, SUM(s.eu_total_order_amt) AS eur_revenue, "
    "MAX(d.days) AS days, CAST(SUM(s.eu_total_order_amt) AS DOUBLE) / MAX(d.days) AS avg_daily_eur "
    "FROM star s JOIN days d ON d.order_dayofweek = s.order_dayofweek GROUP BY 1, 2, 3")
CUSTOMER_LIFETIME_REVENUE = STAR + (
    "SELECT customer_name, contact_no, shipping_address, country, COUNT(*) AS orders, MIN(order_dt) AS first_order_dt, "
    "MAX(order_dt) AS last_order_dt, SUM(eu_total_order_amt) AS eur_revenue FROM star "
    "GROUP BY customer_id_fk, customer_name, contact_no, shipping_address, country")
BRAND_REVENUE_SHARE = STAR + (
    "SELECT country, brand, eur_revenue, CASE WHEN SUM(eur_revenue) OVER (PARTITION BY country) <> 0 THEN "
    "CAST(eur_revenue AS DOUBLE) / CAST(SUM(eur_revenue) OVER (PARTITION BY country) AS DOUBLE) END AS share "
    "FROM (SELECT country, brand, SUM(eu_total_order_amt) AS eur_revenue FROM star GROUP BY 1, 2)")
_CUST = "country, customer_name, contact_no, shipping_address"
RFM_QUINTILES = CURATED + (
    ", per AS (SELECT " + _CUST + ", CAST((SELECT MAX(order_dt) FROM cur_all) - MAX(order_dt) AS INTEGER) AS recency_days, "
    "COUNT(DISTINCT order_id) AS frequency, CAST(SUM(COALESCE(eu_total_order_amt, 0)) AS DECIMAL(33,3)) AS monetary "
    "FROM cur_all WHERE order_dt IS NOT NULL GROUP BY " + _CUST + "), "
    "rk AS (SELECT *, COUNT(*) OVER (PARTITION BY country) AS n, RANK() OVER (PARTITION BY country ORDER BY recency_days DESC) AS rr, "
    "RANK() OVER (PARTITION BY country ORDER BY frequency) AS fr, RANK() OVER (PARTITION BY country ORDER BY monetary) AS mr FROM per) "
    "SELECT customer_name, contact_no, shipping_address, country, recency_days, frequency, monetary, "
    "CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score, "
    "CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score FROM rk")
COHORT_RETENTION = CURATED + (
    ", act AS (SELECT DISTINCT " + _CUST + ", year(order_dt) * 12 + month(order_dt) - 1 AS m FROM cur_all WHERE order_dt IS NOT NULL), "
    "firsts AS (SELECT *, MIN(m) OVER (PARTITION BY " + _CUST + ") AS c FROM act) "
    "SELECT country, printf('%04d-%02d', CAST(c // 12 AS INTEGER), CAST(c % 12 + 1 AS INTEGER)) AS cohort, "
    "CAST(m - c AS INTEGER) AS month_offset, COUNT(*) AS active_customers, "
    "MAX(cs) AS cohort_size FROM (SELECT *, COUNT(*) FILTER (WHERE m = c) OVER (PARTITION BY country, c) AS cs FROM firsts) "
    "GROUP BY country, c, m - c")
REPEAT_CUSTOMER_RATE = CURATED + (
    "SELECT country, COUNT(*) AS customers, SUM(CASE WHEN k >= 2 THEN 1 ELSE 0 END) AS repeat_customers, "
    "SUM(CASE WHEN k >= 2 THEN 1 ELSE 0 END) / COUNT(*) AS repeat_rate FROM "
    "(SELECT " + _CUST + ", COUNT(DISTINCT order_id) AS k FROM cur_all GROUP BY " + _CUST + ") GROUP BY country")
_RAW_ALL = (", raw_all AS (SELECT 'IN' AS feed, * EXCLUDE (mobile), mobile AS phone FROM raw_in "
            "UNION ALL BY NAME SELECT 'US' AS feed, * FROM raw_us UNION ALL BY NAME SELECT 'FR' AS feed, * FROM raw_fr) ")
_BUSINESS = ("order_id, customer_name, mobile_key, order_quantity, unit_price, order_value, promotion_code, "
             "final_order_amount, tax_amount, order_dt, payment_status, shipping_status, payment_method, "
             "payment_provider, phone, shipping_address")
SUPERSEDED_DELIVERIES = "WITH " + ALL_RAW + _RAW_ALL + (
    ", kept AS (SELECT *, MAX(_metadata_last_modified) OVER (PARTITION BY feed, order_dt) AS newest FROM raw_all "
    "WHERE payment_status = 'Paid' AND shipping_status = 'Delivered') "
    "SELECT feed, order_dt, _metadata_file_name AS file_name, COUNT(*) AS rows_dropped, MAX(newest) AS newest_file_modified "
    "FROM kept WHERE _metadata_last_modified < newest GROUP BY 1, 2, 3")
DUPLICATE_ORDER_LINES = "WITH " + ALL_RAW + _RAW_ALL + (
    "SELECT feed, order_id, COUNT(*) AS lines, COUNT(DISTINCT _metadata_file_name) AS files, "
    "COUNT(DISTINCT md5(CAST(ROW(" + _BUSINESS + ") AS VARCHAR))) = 1 AS identical FROM raw_all "
    "WHERE order_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2")
FILE_LOAD_AUDIT = "WITH " + ALL_RAW + _RAW_ALL + (
    ", lines AS (SELECT file_name AS path, 'IN' AS feed, COUNT(*) AS lines FROM india_orders_csv GROUP BY 1 "
    "UNION ALL SELECT file_name, 'US', COUNT(*) FROM usa_orders_parquet GROUP BY 1 "
    "UNION ALL SELECT file_name, 'FR', COUNT(*) FROM france_orders_json GROUP BY 1), "
    "loaded AS (SELECT _metadata_file_name AS path, COUNT(*) AS loaded FROM raw_all GROUP BY 1), "
    "man AS (SELECT path, rows_loaded FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY path ORDER BY loaded_at DESC, "
    "rows_loaded DESC) AS r FROM load_manifest) WHERE r = 1) "
    "SELECT l.path, l.feed, l.lines, COALESCE(d.loaded, 0) AS loaded, lf.size_bytes, m.rows_loaded AS manifest_rows "
    "FROM lines l LEFT JOIN loaded d ON d.path = l.path LEFT JOIN landing_files lf ON lf.path = l.path "
    "LEFT JOIN man m ON m.path = l.path")
NEW_OR_CHANGED_FILES = (
    "SELECT l.path, l.feed, l.size_bytes, l.modified, CASE WHEN EXISTS (SELECT 1 FROM load_manifest m2 WHERE m2.path = l.path) "
    "THEN 'changed' ELSE 'new' END AS change FROM landing_files l WHERE starts_with(l.path, 'source=') AND "
    "(ends_with(l.path, '.csv') OR ends_with(l.path, '.parquet') OR ends_with(l.path, '.json')) AND NOT EXISTS "
    "(SELECT 1 FROM load_manifest m WHERE m.path = l.path AND m.size_bytes = l.size_bytes AND m.modified = l.modified)")
FX_ROLLING_VOLATILITY = "WITH " + QUOTES + (
    ", s AS (SELECT 'INR' AS series, exchange_rate_dt, eu2inr AS rate FROM exg_rate UNION ALL "
    "SELECT 'USD', exchange_rate_dt, eu2usd FROM exg_rate), "
    "r AS (SELECT *, ln(CAST(rate AS DOUBLE) / CAST(LAG(rate) OVER (PARTITION BY series ORDER BY exchange_rate_dt) AS DOUBLE)) "
    "AS log_return FROM s) "
    "SELECT series, exchange_rate_dt, rate, log_return, CASE WHEN COUNT(log_return) OVER w >= 20 THEN STDDEV_SAMP(log_return) "
    "OVER w END AS vol_20 FROM r WINDOW w AS (PARTITION BY series ORDER BY exchange_rate_dt ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)")

EXPECTED_SQL.update({
    "top_products_by_country": TOP_PRODUCTS_BY_COUNTRY,
    "quarterly_yoy_growth": QUARTERLY_YOY_GROWTH,
    "weekday_sales_pattern": WEEKDAY_SALES_PATTERN,
    "customer_lifetime_revenue": CUSTOMER_LIFETIME_REVENUE,
    "brand_revenue_share": BRAND_REVENUE_SHARE,
    "rfm_quintiles": RFM_QUINTILES,
    "cohort_retention": COHORT_RETENTION,
    "repeat_customer_rate": REPEAT_CUSTOMER_RATE,
    "superseded_deliveries": SUPERSEDED_DELIVERIES,
    "duplicate_order_lines": DUPLICATE_ORDER_LINES,
    "file_load_audit": FILE_LOAD_AUDIT,
    "new_or_changed_files": NEW_OR_CHANGED_FILES,
    "fx_rolling_volatility": FX_ROLLING_VOLATILITY,
})


def _share(num: str, part: str) -> str:
    return f"CAST({num} AS DOUBLE) / CAST(SUM({num}) OVER (PARTITION BY {part}) AS DOUBLE)"


PROMO_CODE_PERFORMANCE = STAR + (
    "SELECT promotion_code, country, COUNT(*) AS orders, SUM(eu_total_order_amt) AS eur_revenue, "
    "AVG(CAST(eu_total_order_amt AS DOUBLE)) AS avg_order_eur FROM star GROUP BY 1, 2")
PAYMENT_MIX_BY_COUNTRY = STAR + (
    "SELECT country, payment_method, payment_provider, orders, " + _share("orders", "country") + " AS share FROM "
    "(SELECT country, payment_method, payment_provider, COUNT(*) AS orders FROM star GROUP BY 1, 2, 3)")
AVERAGE_ORDER_VALUE_BY_MONTH = STAR + (
    "SELECT country, order_year, order_month, AVG(CAST(eu_total_order_amt AS DOUBLE)) AS avg_order_eur, "
    "MAX(eu_total_order_amt) AS max_order_eur FROM star GROUP BY 1, 2, 3")
EFFECTIVE_TAX_RATE = STAR + (
    "SELECT country, order_year, SUM(local_total_order_amt) AS local_total, SUM(local_tax_amt) AS local_tax, "
    "CASE WHEN SUM(local_total_order_amt) <> 0 THEN CAST(SUM(local_tax_amt) AS DOUBLE) / CAST(SUM(local_total_order_amt) AS DOUBLE) END "
    "AS tax_share FROM star GROUP BY 1, 2")
MEMORY_VARIANT_MIX = STAR + (
    "SELECT country, memory, units, " + _share("units", "country") + " AS share FROM "
    "(SELECT country, memory, SUM(order_quantity) AS units FROM star GROUP BY 1, 2)")
DAILY_REVENUE_RUNNING_TOTAL = STAR + (
    "SELECT country, order_dt, eur_revenue, CAST(SUM(eur_revenue) OVER (PARTITION BY country ORDER BY order_dt "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_eur FROM "
    "(SELECT country, order_dt, SUM(eu_total_order_amt) AS eur_revenue FROM star GROUP BY 1, 2)")
RECONCILE_FACT_TO_CURATED = STAR + (
    ", c AS (SELECT country, COUNT(*) AS n, SUM(CAST(eu_total_order_amt AS DECIMAL(23,2))) AS e FROM cur_all GROUP BY 1), "
    "f AS (SELECT country, COUNT(*) AS n, SUM(eu_total_order_amt) AS e FROM star GROUP BY 1) "
    "SELECT COALESCE(c.country, f.country) AS country, COALESCE(c.n, 0) AS curated_rows, COALESCE(f.n, 0) AS fact_rows, "
    "CAST(c.e AS DECIMAL(33,2)) AS curated_eur, CAST(f.e AS DECIMAL(33,2)) AS fact_eur, "
    "CAST(f.e - c.e AS DECIMAL(34,2)) AS difference FROM c FULL JOIN f ON c.country = f.country")
FX_GAP_SALES = CURATED + (
    "SELECT country, order_dt, COUNT(*) AS sales, SUM(local_total_order_amt) AS local_amount FROM cur_all "
    "WHERE exchange_rate IS NULL GROUP BY 1, 2")
QUANTITY_DISTRIBUTION = CURATED + (
    "SELECT country, order_quantity, sales, " + _share("sales", "country") + " AS share FROM "
    "(SELECT country, order_quantity, COUNT(*) AS sales FROM cur_all GROUP BY 1, 2)")
NEW_CUSTOMERS_BY_MONTH = CURATED + (
    "SELECT country, CAST(year(f) AS INTEGER) AS order_year, CAST(month(f) AS INTEGER) AS order_month, COUNT(*) AS new_customers "
    "FROM (SELECT " + _CUST + ", MIN(order_dt) AS f FROM cur_all WHERE order_dt IS NOT NULL GROUP BY " + _CUST + ") GROUP BY 1, 2, 3")
FX_MONTHLY_AVERAGE_RATES = "WITH " + QUOTES + (
    " SELECT CAST(year(exchange_rate_dt) AS INTEGER) AS quote_year, CAST(month(exchange_rate_dt) AS INTEGER) AS quote_month, "
    "COUNT(*) AS quote_days, AVG(CAST(eu2inr AS DOUBLE)) AS avg_inr, MIN(eu2inr) AS min_inr, MAX(eu2inr) AS max_inr, "
    "AVG(CAST(eu2usd AS DOUBLE)) AS avg_usd, MIN(eu2usd) AS min_usd, MAX(eu2usd) AS max_usd FROM exg_rate GROUP BY 1, 2")
RETURN_RATE_BY_PRODUCT = "WITH " + ALL_RAW + _RAW_ALL + (
    "SELECT mobile_key, COUNT(*) AS paid_orders, COUNT(*) FILTER (WHERE shipping_status = 'Returned') AS returned, "
    "COUNT(*) FILTER (WHERE shipping_status = 'Returned') / COUNT(*) AS return_rate FROM raw_all "
    "WHERE payment_status = 'Paid' GROUP BY 1")
PAYMENT_FAILURE_RATE = "WITH " + ALL_RAW + _RAW_ALL + (
    "SELECT feed, payment_method, payment_provider, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE payment_status = 'Failed') "
    "AS failed, COUNT(*) FILTER (WHERE payment_status = 'Failed') / COUNT(*) AS failure_rate FROM raw_all GROUP BY 1, 2, 3")
DELIVERY_ARRIVAL_PROFILE = "WITH " + ALL_RAW + _RAW_ALL + (
    "SELECT feed, order_dt, COUNT(DISTINCT _metadata_file_name) AS files, MIN(_metadata_last_modified) AS first_arrival, "
    "MAX(_metadata_last_modified) AS last_arrival, CAST(CAST(MIN(_metadata_last_modified) AS DATE) - order_dt AS INTEGER) "
    "AS lag_days FROM raw_all WHERE order_dt IS NOT NULL GROUP BY 1, 2")
PRODUCT_KEY_SHAPES = "WITH " + ALL_RAW + _RAW_ALL + (
    "SELECT mobile_key, CAST(len(string_split(mobile_key, '/')) AS INTEGER) AS parts, COUNT(*) AS rows FROM raw_all "
    "WHERE mobile_key IS NOT NULL GROUP BY 1 HAVING len(string_split(mobile_key, '/')) <> 4")
STATUS_VALUE_PROFILE = "WITH " + ALL_RAW + _RAW_ALL + (
    "SELECT feed, column_name, value, COUNT(*) AS rows, lower(trim(value)) AS canonical FROM "
    "(SELECT feed, 'payment_status' AS column_name, payment_status AS value FROM raw_all UNION ALL "
    "SELECT feed, 'shipping_status', shipping_status FROM raw_all) GROUP BY 1, 2, 3")
LIST_LANDING_FILES = (
    "SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, regexp_extract(path, '([^/]*)$', 1) AS file_name, "
    "size_bytes, modified FROM landing_files WHERE starts_with(path, 'source=IN/format=csv/') AND ends_with(path, '.csv')")
LOAD_ROW_COUNTS = "WITH " + ALL_RAW + ", " + QUOTES + (
    " SELECT 'source.in_sales_order' AS table_name, 0 AS rows_before, (SELECT COUNT(*) FROM raw_in) AS rows_after, "
    "(SELECT COUNT(*) FROM in_typed WHERE bad_column IS NOT NULL) AS rows_rejected UNION ALL "
    "SELECT 'source.us_sales_order', 0, (SELECT COUNT(*) FROM raw_us), 0 UNION ALL "
    "SELECT 'source.fr_sales_order', 0, (SELECT COUNT(*) FROM raw_fr), 0 UNION ALL "
    "SELECT 'source.exg_rate', 0, (SELECT COUNT(*) FROM exg_rate), 0")
CUSTOMER_LOOKUP_FANOUT = STAR_CTES.rstrip() + (
    ", m AS (SELECT customer_name, country, region, COUNT(*) AS members FROM customer_dim WHERE customer_name IS NOT NULL "
    "GROUP BY 1, 2, 3 HAVING COUNT(*) > 1), s AS (SELECT customer_name, country, region, COUNT(*) AS sales FROM cur_all "
    "GROUP BY 1, 2, 3) SELECT m.customer_name, m.country, m.region, members, sales, sales * (members - 1) AS extra_fact_rows "
    "FROM m JOIN s ON s.customer_name = m.customer_name AND s.country = m.country AND s.region = m.region")
PRODUCT_DIM_INCREMENTAL = CURATED + (
    ", new AS (SELECT DISTINCT mobile_key FROM cur_all c WHERE NOT EXISTS (SELECT 1 FROM product_dim_prev p "
    "WHERE p.mobile_key IS NOT DISTINCT FROM c.mobile_key)) "
    "SELECT * FROM product_dim_prev UNION ALL SELECT CAST((SELECT MAX(product_id_pk) FROM product_dim_prev) + ROW_NUMBER() OVER "
    "(ORDER BY substr(md5(" + _key_text(["mobile_key"]) + "), 1, 6), mobile_key NULLS FIRST) AS BIGINT) AS product_id_pk, "
    "mobile_key, " + _PARTS + ", 'Y' AS is_active FROM new")

EXPECTED_SQL.update({
    "promo_code_performance": PROMO_CODE_PERFORMANCE,
    "payment_mix_by_country": PAYMENT_MIX_BY_COUNTRY,
    "average_order_value_by_month": AVERAGE_ORDER_VALUE_BY_MONTH,
    "effective_tax_rate": EFFECTIVE_TAX_RATE,
    "memory_variant_mix": MEMORY_VARIANT_MIX,
    "daily_revenue_running_total": DAILY_REVENUE_RUNNING_TOTAL,
    "quantity_distribution": QUANTITY_DISTRIBUTION,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH,
    "fx_monthly_average_rates": FX_MONTHLY_AVERAGE_RATES,
    "return_rate_by_product": RETURN_RATE_BY_PRODUCT,
    "payment_failure_rate": PAYMENT_FAILURE_RATE,
    "delivery_arrival_profile": DELIVERY_ARRIVAL_PROFILE,
    "product_key_shapes": PRODUCT_KEY_SHAPES,
    "status_value_profile": STATUS_VALUE_PROFILE,
    "list_landing_files": LIST_LANDING_FILES,
    "load_row_counts": LOAD_ROW_COUNTS,
})


FX_IMPACT_VS_MONTHLY_RATE = (
    "WITH " + ALL_RAW + ", " + QUOTES + ", " + _daily(True) + ", "
    "cur_in AS " + _curated("raw_in", "IN", "APAC", "INR", "eu2inr", "mobile") + ", "
    "cur_us AS " + _curated("raw_us", "USA", "NA", "USD", "eu2usd", "phone") + ", "
    "avg_rates AS (SELECT 'IN' AS country, year(exg_dt) AS y, month(exg_dt) AS m, AVG(CAST(eu2inr AS DOUBLE)) AS avg_rate "
    "FROM daily WHERE eu2inr IS NOT NULL GROUP BY 2, 3 UNION ALL SELECT 'USA', year(exg_dt), month(exg_dt), "
    "AVG(CAST(eu2usd AS DOUBLE)) FROM daily WHERE eu2usd IS NOT NULL GROUP BY 2, 3), "
    "s AS (SELECT country, year(order_dt) AS y, month(order_dt) AS m, CAST(SUM(eu_total_order_amt) AS DECIMAL(33,3)) AS d, "
    "SUM(local_total_order_amt) AS l FROM (SELECT * FROM cur_in UNION ALL SELECT * FROM cur_us) "
    "WHERE exchange_rate IS NOT NULL AND order_dt IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT s.country, CAST(s.y AS INTEGER) AS order_year, CAST(s.m AS INTEGER) AS order_month, a.avg_rate, "
    "s.d AS eur_at_daily, CAST(s.l AS DOUBLE) / a.avg_rate AS eur_at_avg, "
    "CAST(s.d AS DOUBLE) - CAST(s.l AS DOUBLE) / a.avg_rate AS impact FROM s LEFT JOIN avg_rates a "
    "ON a.country = s.country AND a.y = s.y AND a.m = s.m")
_NULL_COLS = ["order_id", "customer_name", "mobile_key", "order_quantity", "unit_price", "order_value",
              "promotion_code", "final_order_amount", "tax_amount", "order_dt", "payment_status",
              "shipping_status", "payment_method", "payment_provider", "phone", "shipping_address"]
FEED_NULL_PROFILE = "WITH " + ALL_RAW + _RAW_ALL + " " + " UNION ALL ".join(
    f"SELECT feed, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls "
    f"FROM raw_all GROUP BY feed" for c in _NULL_COLS)
_FLAGS = (
    ", flags AS (SELECT c.*, CASE "
    "WHEN NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.order_dt = c.order_dt) THEN 'date' "
    "WHEN NOT EXISTS (SELECT 1 FROM region_dim r WHERE r.country = c.country AND r.region = c.region) THEN 'region' "
    "WHEN NOT EXISTS (SELECT 1 FROM customer_dim u WHERE u.customer_name = c.customer_name AND u.country = c.country "
    "AND u.region = c.region) THEN 'customer' "
    "WHEN NOT EXISTS (SELECT 1 FROM payment_dim p WHERE p.payment_method = c.payment_method AND p.payment_provider = "
    "c.payment_provider AND p.country = c.country AND p.region = c.region) THEN 'payment' "
    "WHEN NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.mobile_key = c.mobile_key) THEN 'product' "
    "WHEN NOT EXISTS (SELECT 1 FROM promo_dim p WHERE p.promotion_code = COALESCE(c.promotion_code, 'NA') AND "
    "p.country = c.country AND p.region = c.region) THEN 'promo' END AS missing_lookup FROM cur_all c) ")
FACT_DROPPED_SALES = STAR_CTES.rstrip() + _FLAGS + (
    "SELECT order_id, country, order_dt, missing_lookup FROM flags WHERE missing_lookup IS NOT NULL")


def _pk_dup(table: str, key: str, name: str) -> str:
    return (f"SELECT 'pk_dup:{name}' AS check_name, COALESCE(SUM(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) "
            f"AS violations FROM (SELECT {key} AS k, COUNT(*) AS n FROM {table} GROUP BY 1)")


def _fk_orphan(fk: str, table: str, key: str) -> str:
    return (f"SELECT 'fk_orphan:{fk}', COUNT(*) FROM fact f WHERE NOT EXISTS "
            f"(SELECT 1 FROM {table} d WHERE d.{key} = f.{fk})")


CHECK_STAR_KEYS = STAR_CTES.rstrip() + _FLAGS + " " + " UNION ALL ".join([
    _pk_dup("region_dim", "region_id_pk", "region_dim"), _pk_dup("product_dim", "product_id_pk", "product_dim"),
    _pk_dup("promo_dim", "promo_code_id_pk", "promo_code_dim"), _pk_dup("customer_dim", "customer_id_pk", "customer_dim"),
    _pk_dup("payment_dim", "payment_id_pk", "payment_dim"), _pk_dup("date_dim", "date_id_pk", "date_dim"),
    _pk_dup("fact", "order_id_pk", "sales_fact"),
    _fk_orphan("date_id_fk", "date_dim", "date_id_pk"), _fk_orphan("region_id_fk", "region_dim", "region_id_pk"),
    _fk_orphan("customer_id_fk", "customer_dim", "customer_id_pk"),
    _fk_orphan("payment_id_fk", "payment_dim", "payment_id_pk"),
    _fk_orphan("product_id_fk", "product_dim", "product_id_pk"),
    _fk_orphan("promo_code_id_fk", "promo_dim", "promo_code_id_pk"),
    "SELECT 'lookup_fanout:customer', COUNT(*) FROM cur_all c WHERE (SELECT COUNT(*) FROM customer_dim u WHERE "
    "u.customer_name = c.customer_name AND u.country = c.country AND u.region = c.region) > 1",
    "SELECT 'lookup_dropped', COUNT(*) FROM flags WHERE missing_lookup IS NOT NULL",
])

EXPECTED_SQL.update({
    "fx_impact_vs_monthly_rate": FX_IMPACT_VS_MONTHLY_RATE,
    "feed_null_profile": FEED_NULL_PROFILE,
})


_TABLE_COUNTS = [
    ("source.in_sales_order", "raw_in"), ("source.us_sales_order", "raw_us"), ("source.fr_sales_order", "raw_fr"),
    ("source.exg_rate", "exg_rate"), ("source.final_exg_tbl", "daily"), ("curated.in_sales_order", "cur_in"),
    ("curated.us_sales_order", "cur_us"), ("curated.fr_sales_order", "cur_fr"),
    ("consumption.region_dim", "region_dim"), ("consumption.product_dim", "product_dim"),
    ("consumption.promo_code_dim", "promo_dim"), ("consumption.customer_dim", "customer_dim"),
    ("consumption.payment_dim", "payment_dim"), ("consumption.date_dim", "date_dim"),
    ("consumption.sales_fact", "fact"),
]
# Table name and the query step that states its rows.
TABLE_COUNT_SOURCES = _TABLE_COUNTS
WAREHOUSE_FULL_REFRESH = STAR_CTES + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {cte}) AS row_count" for name, cte in _TABLE_COUNTS)
EXPORT_STAR_CSV = STAR_CTES + " UNION ALL ".join(
    f"SELECT '{folder}' AS table_name, (SELECT COUNT(*) FROM {cte}) AS row_count"
    for folder, cte in [("region_dim", "region_dim"), ("product_dim", "product_dim"), ("promo_dim", "promo_dim"),
                        ("customer_dim", "customer_dim"), ("payment_dim", "payment_dim"), ("date_dim", "date_dim"),
                        ("sales_fact", "fact")])

EXPECTED_SQL.update({
})
