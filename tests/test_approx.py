"""The approximate reports against exact figures computed by brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import sales_metrics as M
from shelfwise.sources.tables import SalesTables


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, spark, small_dir, odd_dir):
    return SalesTables.read(spark, small_dir if request.param == "small" else odd_dir)


def test_distinct_products_within_error(tables):
    got = {r.fiscal_year: r.approx_products for r in M.approx_distinct_products_by_year(tables).collect()}
    exact = {
        r.fiscal_year: r.n
        for r in tables.sales.where(F.col("fiscal_year").isNotNull())
        .groupBy("fiscal_year")
        .agg(F.countDistinct("product_code").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for fy, n in exact.items():
        assert abs(got[fy] - n) <= max(1.0, 0.08 * n), (fy, got[fy], n)


def test_discount_median_is_a_middle_value(tables):
    got = {r.market: r.approx_median for r in M.approx_discount_median_by_market(tables).collect()}
    joined = tables.discount.join(tables.customer.select("customer_code", "market"), "customer_code")
    values: dict = {}
    for r in joined.where(F.col("pre_invoice_discount_pct").isNotNull()).collect():
        values.setdefault(r.market, []).append(float(r.pre_invoice_discount_pct))
    for market, vals in values.items():
        vals.sort()
        n = len(vals)
        # within the rank error of 1/accuracy around the middle
        lo = vals[max(0, int(n * 0.5) - 1 - int(n / 10000) - 1)]
        hi = vals[min(n - 1, int(n * 0.5) + int(n / 10000) + 1)]
        assert lo <= got[market] <= hi, (market, got[market], lo, hi)


def test_heavy_customers_match_exact_shares(tables):
    got = {r.customer_code: r.approx_units for r in M.approx_heavy_customers(tables, min_share=0.02).collect()}
    total = sum(int(r.sold_quantity) for r in tables.sales.select("sold_quantity").collect() if r.sold_quantity is not None)
    per: dict = {}
    for r in tables.sales.select("customer_code", "sold_quantity").collect():
        if r.customer_code is not None and r.sold_quantity is not None:
            per[r.customer_code] = per.get(r.customer_code, 0) + int(r.sold_quantity)
    want = {c: float(u) for c, u in per.items() if u >= total * 0.02}
    assert got == want
    assert want, "the table promises at least one large account"
