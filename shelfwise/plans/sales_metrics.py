"""Further sales metrics: net invoice sales, margins, market and channel
revenue, growth, shares, running totals and approximate aggregates.

All revenue here is at year-matched list price.  Where sales shrink much when
summed by product and year, they meet the rate tables as such totals (see
``operators.pricing``).  Reports per customer, market or channel join the
small tables first, which Spark broadcasts while they are small, and so
shuffle only rows already reduced to the report's own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import (
    exact_ratio,
    fiscal_quarter_of,
    percent_change,
    units,
    year_month,
)
from shelfwise.functions.sql_text import ratio_sql
from shelfwise.operators.pricing import join_rate_totals, sum_quantities
from shelfwise.operators.ranking import top_k_with_ties
from shelfwise.sources.tables import SalesTables

DEC2 = T.DecimalType(38, 2)
DEC4 = T.DecimalType(38, 4)
DEC8 = T.DecimalType(38, 8)
PRICE_KEY = {"product_code": "product_code", "fiscal_year": "fiscal_year"}
COST_KEY = {"product_code": "product_code", "cost_year": "fiscal_year"}
DISC_KEY = {"customer_code": "customer_code", "fiscal_year": "fiscal_year"}


def _priced(sales_grain: DataFrame, t: SalesTables) -> DataFrame:
    """Attach year-matched price totals; adds ``revenue`` and ``paired_qty``."""
    priced = join_rate_totals(sales_grain, t.price, PRICE_KEY, "gross_price", "price")
    return priced.withColumn("revenue", F.col("qty") * F.col("price_sum")).withColumn(
        "paired_qty", F.col("qty") * F.col("price_rows")
    )


def customer_net_invoice_sales(t: SalesTables) -> DataFrame:
    """Gross and net-of-pre-invoice-discount sales per customer code and fiscal year.

    Over the (sale, price row, discount row) triples of a customer-year,
    gross = (discount rows) x R and net = sum(1 - d) x R, where R is the
    year-matched revenue of the customer-year and d runs over non-NULL
    discounts.  Sales lacking either rate drop.
    """
    priced = _priced(t.sales.withColumn("qty", units()), t)
    per_cust = priced.groupBy("customer_code", "fiscal_year").agg(F.sum("revenue").alias("r"))
    disc = t.discount.groupBy("customer_code", "fiscal_year").agg(
        F.count(F.lit(1)).alias("d_rows"),
        (F.count("pre_invoice_discount_pct") - F.sum("pre_invoice_discount_pct")).alias("keep"),
    )
    joined = per_cust.join(disc, ["customer_code", "fiscal_year"])
    r = F.col("r").cast(T.DecimalType(28, 4))
    return joined.select(
        "customer_code",
        "fiscal_year",
        (F.col("r") * F.col("d_rows")).cast(DEC4).alias("gross_sales"),
        (r * F.col("keep").cast(T.DecimalType(9, 4))).cast(DEC8).alias("net_invoice_sales"),
    )


def market_fiscal_revenue(t: SalesTables) -> DataFrame:
    """Units and revenue per market and fiscal year; repeated price rows pair twice."""
    with_market = t.sales.join(t.customer.select("customer_code", "market"), "customer_code")
    per_market = sum_quantities(with_market, ["market", "product_code", "fiscal_year"])
    return (
        _priced(per_market, t)
        .groupBy("market", "fiscal_year")
        .agg(F.sum("paired_qty").alias("units"), F.sum("revenue").cast(DEC4).alias("revenue"))
    )


def product_yearly_margin(t: SalesTables) -> DataFrame:
    """Revenue, cost and gross margin % per product code and fiscal year."""
    per_key = sum_quantities(t.sales, ["product_code", "fiscal_year"])
    priced = join_rate_totals(per_key, t.price, PRICE_KEY, "gross_price", "price")
    costed = join_rate_totals(priced, t.cost, COST_KEY, "manufacturing_cost", "cost")
    out = costed.select(
        "product_code",
        "fiscal_year",
        (F.col("qty") * F.col("price_sum") * F.col("cost_rows")).cast(DEC4).alias("revenue"),
        (F.col("qty") * F.col("cost_sum") * F.col("price_rows")).cast(DEC4).alias("cost"),
    )
    margin = exact_ratio((F.col("revenue") - F.col("cost")) * 100, "revenue", 2)
    return out.withColumn("margin_pct", margin.cast(DEC2))


def channel_quarter_revenue(t: SalesTables) -> DataFrame:
    """Revenue per channel, fiscal year and fiscal quarter (whole months)."""
    sales = t.sales.where(F.col("date").isNotNull()).withColumn("fiscal_quarter", fiscal_quarter_of("date"))
    with_channel = sales.join(t.customer.select("customer_code", "channel"), "customer_code")
    per_channel = sum_quantities(with_channel, ["channel", "product_code", "fiscal_year", "fiscal_quarter"])
    return (
        _priced(per_channel, t)
        .groupBy("channel", "fiscal_year", "fiscal_quarter")
        .agg(F.sum("revenue").cast(DEC4).alias("revenue"))
    )


def customer_units_growth(t: SalesTables, y0: int = 2020, y1: int = 2021) -> DataFrame:
    """Units per customer code in two fiscal years and the % change, for customers active in both."""
    fy = F.col("fiscal_year")
    per = t.sales.where(fy.isin(y0, y1) & F.col("customer_code").isNotNull()).groupBy("customer_code").agg(
        F.sum(F.when(fy == y0, units())).alias(f"units_{y0}"),
        F.sum(F.when(fy == y1, units())).alias(f"units_{y1}"),
        F.count_if(fy == y0).alias("_n0"),
        F.count_if(fy == y1).alias("_n1"),
    )
    both = per.where((F.col("_n0") > 0) & (F.col("_n1") > 0))
    return both.select(
        "customer_code",
        f"units_{y0}",
        f"units_{y1}",
        percent_change(f"units_{y1}", f"units_{y0}").cast(DEC2).alias("growth_pct"),
    )


def division_market_share(t: SalesTables, fy: int = 2021) -> DataFrame:
    """Each division's share of revenue within each market for one fiscal year."""
    sales = t.sales.where(F.col("fiscal_year") == fy)
    with_market = sales.join(t.customer.select("customer_code", "market"), "customer_code")
    per_market = sum_quantities(with_market, ["market", "product_code", "fiscal_year"])
    with_div = per_market.join(t.product.select("product_code", "division"), "product_code")
    per_div = (
        _priced(with_div, t)
        .groupBy("market", "division")
        .agg(F.sum("revenue").cast(DEC4).alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy("market"))
    share = exact_ratio(F.col("revenue") * 100, F.nullif(total, F.lit(0)), 2)
    return per_div.withColumn("share_pct", share.cast(DEC2))


def monthly_revenue_trend(t: SalesTables) -> DataFrame:
    """Revenue per fiscal year and 'yyyy-MM' month, with the running total inside the year."""
    sales = t.sales.where(F.col("date").isNotNull() & F.col("fiscal_year").isNotNull())
    per_key = sum_quantities(
        sales.withColumn("month", year_month("date")), ["fiscal_year", "month", "product_code"]
    )
    per_month = (
        _priced(per_key, t).groupBy("fiscal_year", "month").agg(F.sum("revenue").cast(DEC4).alias("revenue"))
    )
    w = Window.partitionBy("fiscal_year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("ytd_revenue", F.sum("revenue").over(w).cast(DEC4)).orderBy(
        "fiscal_year", "month"
    )


def market_top_customers(t: SalesTables, fy: int = 2021, n: int = 3) -> DataFrame:
    """Customer codes ranked ``n`` or better by revenue within their market; ties kept."""
    sales = t.sales.where(F.col("fiscal_year") == fy).withColumn("qty", units())
    per_cust = _priced(sales, t).groupBy("customer_code").agg(F.sum("revenue").cast(DEC4).alias("revenue"))
    named = per_cust.join(t.customer.select("customer_code", "customer", "market"), "customer_code")
    ranked = top_k_with_ties(named, [F.desc_nulls_last("revenue")], n, "rank_order", partition=["market"])
    return ranked.select("market", "customer_code", "customer", "revenue", "rank_order")


def customer_discount_change(t: SalesTables, y0: int = 2020, y1: int = 2021) -> DataFrame:
    """Change in mean pre-invoice discount per customer code between two years, in points."""
    fy = F.col("fiscal_year")
    pct = F.col("pre_invoice_discount_pct")
    per = t.discount.where(fy.isin(y0, y1)).groupBy("customer_code").agg(
        F.avg(F.when(fy == y0, pct)).alias("d0"), F.avg(F.when(fy == y1, pct)).alias("d1")
    )
    both = per.where(F.col("d0").isNotNull() & F.col("d1").isNotNull())
    return both.select(
        "customer_code",
        F.col("d0").cast("double").alias(f"discount_{y0}"),
        F.col("d1").cast("double").alias(f"discount_{y1}"),
        ((F.col("d1") - F.col("d0")) * 100).cast("double").alias("change_points"),
    )


def approx_distinct_products_by_year(t: SalesTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct product codes sold per fiscal year.

    Each task keeps a fixed-size sketch per year, so memory does not grow
    with the number of products.
    """
    return (
        t.sales.where(F.col("fiscal_year").isNotNull())
        .groupBy("fiscal_year")
        .agg(F.approx_count_distinct("product_code", rsd).cast("double").alias("approx_products"))
    )


def approx_discount_median_by_market(t: SalesTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median discount fraction per market (Greenwald-Khanna summaries)."""
    joined = t.discount.join(t.customer.select("customer_code", "market"), "customer_code")
    return joined.groupBy("market").agg(
        F.percentile_approx("pre_invoice_discount_pct", 0.5, accuracy).cast("double").alias("approx_median")
    )


def approx_heavy_customers(t: SalesTables, min_share: float = 0.02) -> DataFrame:
    """Customer codes holding at least ``min_share`` of all units, with their units.

    Units are summed per code with map-side combining (exact, and no larger
    than the number of accounts), then compared with the grand total taken
    as a scalar subquery.
    """
    per_code = sum_quantities(t.sales.where(F.col("customer_code").isNotNull()), ["customer_code"])
    total = t.sales.agg(F.sum(units()).alias("t")).select("t").scalar()
    heavy = per_code.where(F.col("qty") >= total * F.lit(min_share))
    return heavy.select("customer_code", F.col("qty").cast("double").alias("approx_units"))


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the default parameters; tests compare each report with it.  The
# approximate reports have none: tests check them against exact figures.
_SALES_PRICE = """fact_sales_monthly s
JOIN fact_gross_price g ON s.product_code = g.product_code AND s.fiscal_year = g.fiscal_year"""

CUSTOMER_NET_INVOICE_SALES_SQL = f"""
SELECT s.customer_code, s.fiscal_year,
       CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS gross_sales,
       CAST(sum(s.sold_quantity * g.gross_price * (1 - d.pre_invoice_discount_pct)) AS DECIMAL(38,8))
         AS net_invoice_sales
FROM {_SALES_PRICE}
JOIN fact_pre_invoice_deductions d ON s.customer_code = d.customer_code AND s.fiscal_year = d.fiscal_year
GROUP BY 1, 2
"""

MARKET_FISCAL_REVENUE_SQL = f"""
SELECT c.market, s.fiscal_year, sum(s.sold_quantity)::BIGINT AS units,
       CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS revenue
FROM {_SALES_PRICE}
JOIN dim_customer c ON s.customer_code = c.customer_code
GROUP BY 1, 2
"""

PRODUCT_YEARLY_MARGIN_SQL = f"""
WITH t AS (
  SELECT s.product_code, s.fiscal_year,
         CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS revenue,
         CAST(sum(s.sold_quantity * m.manufacturing_cost) AS DECIMAL(38,4)) AS cost
  FROM {_SALES_PRICE}
  JOIN fact_manufacturing_cost m ON s.product_code = m.product_code AND s.fiscal_year = m.cost_year
  GROUP BY 1, 2)
SELECT product_code, fiscal_year, revenue, cost,
       {ratio_sql('(revenue - cost) * 100', 'revenue')} AS margin_pct
FROM t
"""

CHANNEL_QUARTER_REVENUE_SQL = f"""
SELECT c.channel, s.fiscal_year,
       'Q' || CAST((month(s.date) + 3) % 12 // 3 + 1 AS VARCHAR) AS fiscal_quarter,
       CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS revenue
FROM {_SALES_PRICE}
JOIN dim_customer c ON s.customer_code = c.customer_code
WHERE s.date IS NOT NULL
GROUP BY 1, 2, 3
"""

CUSTOMER_UNITS_GROWTH_SQL = f"""
WITH t AS (
  SELECT customer_code,
         sum(sold_quantity) FILTER (WHERE fiscal_year = 2020) AS u0,
         sum(sold_quantity) FILTER (WHERE fiscal_year = 2021) AS u1
  FROM fact_sales_monthly
  WHERE customer_code IS NOT NULL AND fiscal_year IN (2020, 2021)
  GROUP BY customer_code
  HAVING count(*) FILTER (WHERE fiscal_year = 2020) > 0 AND count(*) FILTER (WHERE fiscal_year = 2021) > 0)
SELECT customer_code, u0::BIGINT AS units_2020, u1::BIGINT AS units_2021,
       {ratio_sql('(u1 - u0) * 100', 'u0')} AS growth_pct
FROM t
"""

DIVISION_MARKET_SHARE_SQL = f"""
WITH r AS (
  SELECT c.market, p.division, CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS revenue
  FROM {_SALES_PRICE}
  JOIN dim_customer c ON s.customer_code = c.customer_code
  JOIN dim_product p ON s.product_code = p.product_code
  WHERE s.fiscal_year = 2021
  GROUP BY 1, 2),
w AS (SELECT *, sum(revenue) OVER (PARTITION BY market) AS total FROM r)
SELECT market, division, revenue, {ratio_sql('revenue * 100', 'total')} AS share_pct FROM w
"""

MONTHLY_REVENUE_TREND_SQL = f"""
WITH m AS (
  SELECT s.fiscal_year, strftime(s.date, '%Y-%m') AS month,
         CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS revenue
  FROM {_SALES_PRICE}
  WHERE s.date IS NOT NULL AND s.fiscal_year IS NOT NULL
  GROUP BY 1, 2)
SELECT fiscal_year, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY fiscal_year ORDER BY month) AS DECIMAL(38,4)) AS ytd_revenue
FROM m ORDER BY fiscal_year, month
"""

MARKET_TOP_CUSTOMERS_SQL = f"""
WITH r AS (
  SELECT s.customer_code, CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS revenue
  FROM {_SALES_PRICE}
  WHERE s.fiscal_year = 2021
  GROUP BY 1),
n AS (
  SELECT c.market, r.customer_code, c.customer, r.revenue,
         rank() OVER (PARTITION BY c.market ORDER BY r.revenue DESC NULLS LAST)::INTEGER AS rank_order
  FROM r JOIN dim_customer c ON r.customer_code = c.customer_code)
SELECT * FROM n WHERE rank_order <= 3
"""

CUSTOMER_DISCOUNT_CHANGE_SQL = f"""
WITH t AS (
  SELECT customer_code,
         {ratio_sql('sum(pre_invoice_discount_pct) FILTER (WHERE fiscal_year = 2020)',
                    'count(pre_invoice_discount_pct) FILTER (WHERE fiscal_year = 2020)', 8)} AS d0,
         {ratio_sql('sum(pre_invoice_discount_pct) FILTER (WHERE fiscal_year = 2021)',
                    'count(pre_invoice_discount_pct) FILTER (WHERE fiscal_year = 2021)', 8)} AS d1
  FROM fact_pre_invoice_deductions WHERE fiscal_year IN (2020, 2021)
  GROUP BY customer_code)
SELECT customer_code, CAST(d0 AS DOUBLE) AS discount_2020, CAST(d1 AS DOUBLE) AS discount_2021,
       CAST((d1 - d0) * 100 AS DOUBLE) AS change_points
FROM t WHERE d0 IS NOT NULL AND d1 IS NOT NULL
"""
