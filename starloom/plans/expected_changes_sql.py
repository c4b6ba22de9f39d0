"""DuckDB SQL stating what the queries on histories and corrections return,
over the landed tables registered as views under their own names."""

from __future__ import annotations

from .expected_sql import _RAW_ALL, ALL_RAW, CURATED, _curated

CUSTOMER_ADDRESS_HISTORY = CURATED + """
, days AS (SELECT country, contact_no, order_dt, MIN(shipping_address) AS a, COUNT(*) AS n, SUM(eu_total_order_amt) AS e FROM cur_all
    WHERE contact_no IS NOT NULL AND order_dt IS NOT NULL AND shipping_address IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, a IS DISTINCT FROM LAG(a) OVER (PARTITION BY country, contact_no ORDER BY order_dt) AS s FROM days),
numbered AS (SELECT *, SUM(s::INT) OVER (PARTITION BY country, contact_no ORDER BY order_dt) AS v FROM marked),
versions AS (SELECT country, contact_no, v, ANY_VALUE(a) AS a, MIN(order_dt) AS f, SUM(n) AS n, SUM(e) AS e FROM numbered GROUP BY ALL)
SELECT country, contact_no, a AS shipping_address, f AS valid_from, LEAD(f) OVER w - 1 AS valid_to,
    CASE WHEN LEAD(f) OVER w IS NULL THEN 'Y' ELSE 'N' END AS is_active, n::BIGINT AS sales, e AS eur_revenue
FROM versions WINDOW w AS (PARTITION BY country, contact_no ORDER BY v)"""

PROMO_DISCOUNT_VS_LAST_PRICE = CURATED + """
, priced AS (SELECT *, local_total_order_amt::DOUBLE / order_quantity AS price, COALESCE(promotion_code, 'NA') <> 'NA' AS coded
    FROM cur_all WHERE order_dt IS NOT NULL AND mobile_key IS NOT NULL AND local_total_order_amt IS NOT NULL AND order_quantity > 0),
base AS (SELECT country, mobile_key, order_dt, AVG(price) AS b FROM priced WHERE NOT coded GROUP BY ALL),
found AS (SELECT country, promotion_code, price, (SELECT ARG_MAX(b, base.order_dt) FROM base WHERE base.country = priced.country
    AND base.mobile_key = priced.mobile_key AND base.order_dt BETWEEN priced.order_dt - 30 AND priced.order_dt - 1) AS b FROM priced WHERE coded)
SELECT country, promotion_code, COUNT(*) AS sales, COUNT(*) FILTER (b > 0) AS compared, AVG(1 - price / b) FILTER (b > 0) AS avg_discount
FROM found GROUP BY ALL"""

DELIVERY_CORRECTIONS = "WITH " + ALL_RAW + _RAW_ALL + """
, rows AS (SELECT feed, order_dt, _metadata_last_modified AS m, order_id, {'p': payment_status, 's': shipping_status, 'a': final_order_amount} AS state
    FROM raw_all WHERE order_dt IS NOT NULL),
times AS (SELECT feed, order_dt, m, LAG(m) OVER (PARTITION BY feed, order_dt ORDER BY m) AS p FROM (SELECT DISTINCT feed, order_dt, m FROM rows)),
orders AS (SELECT feed, order_dt, m, order_id, LIST(DISTINCT state ORDER BY state) AS state FROM rows WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT feed, order_dt, m AS delivered_at, p AS previous_at,
    (SELECT COUNT(*) FROM orders o WHERE o.feed = t.feed AND o.order_dt = t.order_dt AND o.m = t.m AND o.order_id NOT IN (
        SELECT order_id FROM orders q WHERE q.feed = t.feed AND q.order_dt = t.order_dt AND q.m = t.p)) AS added,
    (SELECT COUNT(*) FROM orders o WHERE o.feed = t.feed AND o.order_dt = t.order_dt AND o.m = t.p AND o.order_id NOT IN (
        SELECT order_id FROM orders q WHERE q.feed = t.feed AND q.order_dt = t.order_dt AND q.m = t.m)) AS dropped,
    (SELECT COUNT(*) FROM orders o JOIN orders q USING (feed, order_dt, order_id) WHERE o.feed = t.feed AND o.order_dt = t.order_dt
        AND o.m = t.m AND q.m = t.p AND o.state <> q.state) AS changed
FROM times t WHERE p IS NOT NULL"""

_CLOSED = "".join(f", {raw}_c AS (SELECT * FROM {raw} WHERE _metadata_last_modified < DATE_TRUNC('month', order_dt) + INTERVAL 1 MONTH + INTERVAL 5 DAY)"
                  for raw in ("raw_in", "raw_us", "raw_fr"))
REVENUE_RESTATEMENTS = CURATED + _CLOSED + (
    ", closed AS (SELECT * FROM " + _curated("raw_in_c", "IN", "APAC", "INR", "eu2inr", "mobile") + " UNION ALL SELECT * FROM "
    + _curated("raw_us_c", "USA", "NA", "USD", "eu2usd", "phone") + " UNION ALL SELECT * FROM " + _curated("raw_fr_c", "FR", "EU", "EUR", "eu", "phone") + """),
figures AS (SELECT country, order_dt, eu_total_order_amt AS cur, 0 AS cls FROM cur_all UNION ALL SELECT country, order_dt, 0, eu_total_order_amt FROM closed)
SELECT country, YEAR(order_dt)::INT AS order_year, MONTH(order_dt)::INT AS order_month, COALESCE(SUM(cls), 0) AS closed_eur,
    COALESCE(SUM(cur), 0) AS current_eur, COALESCE(SUM(cur), 0) - COALESCE(SUM(cls), 0) AS restated_eur
FROM figures WHERE order_dt IS NOT NULL GROUP BY ALL""")

EXPECTED_CHANGES_SQL = {
    "customer_address_history": CUSTOMER_ADDRESS_HISTORY,
    "promo_discount_vs_last_price": PROMO_DISCOUNT_VS_LAST_PRICE,
    "delivery_corrections": DELIVERY_CORRECTIONS,
    "revenue_restatements": REVENUE_RESTATEMENTS,
}
