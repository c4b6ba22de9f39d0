"""Reports without SQL oracles, checked against brute-force versions."""
import os
import random
import unicodedata

from pyspark.sql import functions as F

from starloom.operators import analytics, approx, identity
from starloom.plans.pipeline import pipeline_for


def _union_find(members):
    parent = list(range(len(members)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def norm(s):
        return unicodedata.normalize("NFC", s).strip().lower() if s is not None else None

    for i, a in enumerate(members):
        for j, b in enumerate(members):
            if j <= i or a[3] != b[3]:
                continue
            da = "".join(ch for ch in (a[1] or "") if ch.isdigit())
            db = "".join(ch for ch in (b[1] or "") if ch.isdigit())
            same_phone = da != "" and da == db and a[1] is not None and b[1] is not None
            same_name = (a[0] is not None and b[0] is not None and norm(a[0]) == norm(b[0])
                         and a[2] is not None and a[2] == b[2])
            if same_phone or same_name:
                parent[find(i)] = find(j)
    return [find(i) for i in range(len(members))]


def test_identity_clusters_equal_union_find(spark):
    # Made-up customer members: spaced phones, decomposed accents, chains.
    members = [
        ("Zoé Roux", "+33 555-001", "1 rue A", "FR", "EU"),
        ("Zoé roux ", "33555002", "1 rue A", "FR", "EU"),
        ("Other", "33-555-002", "9 rue B", "FR", "EU"),
        ("Other", "555-003", "9 rue B", "USA", "NA"),
        ("Solo", None, None, "FR", "EU"),
        ("Solo", "", "x", "FR", "EU"),
        ("Chain", "700", "c1", "IN", "APAC"),
        ("Chain2", "700", "c2", "IN", "APAC"),
        ("chain2", "800", "c2", "IN", "APAC"),
    ]
    rows = [(i + 1,) + m for i, m in enumerate(members)]
    dim = spark.createDataFrame(rows, "customer_id_pk long, customer_name string, contact_no string, "
                                      "shipping_address string, country string, region string")
    got = {(r["customer_name"], r["contact_no"], r["country"]): (r["cluster_size"], r["cluster_phone"])
           for r in identity.identity_clusters(dim).collect()}
    roots = _union_find(members)
    for i, m in enumerate(members):
        group = [j for j in range(len(members)) if roots[j] == roots[i]]
        digits = sorted(d for d in ("".join(c for c in (members[j][1] or "") if c.isdigit()) for j in group) if d)
        assert got[(m[0], m[1], m[3])] == (len(group), digits[0] if digits else None)


def test_sketches_and_sample(spark, data_dir):
    p = pipeline_for(spark, os.path.join(data_dir, "sf0.001"))
    cur = p.curated_all
    est = {(r[0], r[1], r[2]): r[3] for r in approx.approx_customers_by_month(cur).collect()}
    dated = cur.filter(F.col("order_dt").isNotNull())
    exact = dated.groupBy("country", F.year("order_dt"), F.month("order_dt")).agg(
        F.count_distinct(F.coalesce("customer_name", F.lit("\u0000")), F.coalesce("contact_no", F.lit("\u0000")),
                         F.coalesce("shipping_address", F.lit("\u0000")))).collect()
    for c, y, m, n in exact:
        assert abs(est[(c, y, m)] - n) <= 0.05 * n
    pct = {r["country"]: r for r in approx.approx_percentiles(cur).collect()}
    for country, r in pct.items():
        vals = sorted(float(v[0]) for v in cur.filter((F.col("country") == country) & F.col("eu_total_order_amt").isNotNull())
                      .select("eu_total_order_amt").collect())
        n = len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            import math
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert vals[lo - 1] <= got <= vals[hi - 1]
    s1 = approx.seeded_sample(cur, 0.05, 11, ["country", "sales_order_key"])
    s2 = approx.seeded_sample(cur.repartition(7), 0.05, 11, ["country", "sales_order_key"])
    a = sorted(tuple(r) for r in s1.select("country", "sales_order_key").collect())
    assert a == sorted(tuple(r) for r in s2.select("country", "sales_order_key").collect())
    total = cur.count()
    assert abs(len(a) - 0.05 * total) <= 4 * (total * 0.05 * 0.95) ** 0.5 + 1


def test_running_total_and_trend(spark):
    import datetime
    from decimal import Decimal
    star = spark.createDataFrame(
        [("IN", datetime.date(2024, 1, d), Decimal(v) if v is not None else None)
         for d, v in [(1, None), (2, "1.00"), (2, "2.50"), (4, None), (5, "4.00")]],
        "country string, order_dt date, eu_total_order_amt decimal(23,2)")
    got = [(r["order_dt"].day, r["eur_revenue"], r["running_eur"])
           for r in analytics.daily_running_total(star).orderBy("order_dt").collect()]
    assert got == [(1, None, None), (2, Decimal("3.50"), Decimal("3.50")), (4, None, Decimal("3.50")),
                   (5, Decimal("4.00"), Decimal("7.50"))]
    monthly = spark.createDataFrame([("IN", 2024, 1, Decimal("1")), ("IN", 2024, 3, Decimal("5")),
                                     ("FR", 2024, 2, Decimal("2"))],
                                    "country string, order_year int, order_month int, eur_revenue decimal(33,2)")
    fit = {r["country"]: r for r in analytics.trend_fit(monthly).collect()}
    assert fit["IN"]["months"] == 3 and abs(fit["IN"]["slope"] - 2.0) < 1e-9 and abs(fit["IN"]["intercept"] - 0.0) < 1e-9
    assert fit["FR"]["months"] == 1 and fit["FR"]["slope"] is None
