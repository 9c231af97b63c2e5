"""Descriptive and reusable sales reports: trends, rankings, revenue, cost,
profit and discounts, plus the parameterised reports, views and snapshots.

Revenue and cost are priced with ``operators.pricing``: sales are summed
to the rate key (product and fiscal year) before they meet a rate table,
and names are joined only after the measures are reduced to one row per
code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import exact_ratio, units, year_month
from shelfwise.functions.sql_text import ratio_sql
from shelfwise.operators.pricing import join_rate_totals, sum_quantities
from shelfwise.operators.ranking import top_k
from shelfwise.sources.tables import SalesTables, snapshot_table

DEC2 = T.DecimalType(38, 2)
DEC4 = T.DecimalType(38, 4)
YEAR = {"fiscal_year": "fiscal_year", "product_code": "product_code"}
COST_YEAR = {"cost_year": "fiscal_year", "product_code": "product_code"}


def code_revenue(t: SalesTables) -> DataFrame:
    """Revenue per product code at year-matched list price (sales without a price row drop)."""
    per_key = sum_quantities(t.sales, ["product_code", "fiscal_year"])
    priced = join_rate_totals(per_key, t.price, YEAR, "gross_price", "price")
    return priced.groupBy("product_code").agg(
        F.sum(F.col("qty") * F.col("price_sum")).alias("revenue")
    )


def monthly_units_trend(t: SalesTables) -> DataFrame:
    """Units per 'yyyy-MM' month, in month order; empty months are absent."""
    return (
        t.sales.groupBy(year_month("date").alias("month"))
        .agg(F.sum(units()).alias("total_units_sold"))
        .orderBy(F.asc_nulls_first("month"))
    )


def _units_by_customer(t: SalesTables) -> DataFrame:
    per_code = sum_quantities(t.sales, ["customer_code"])
    return per_code.join(t.customer, "customer_code")


def top_customers_by_units(t: SalesTables, n: int = 5) -> DataFrame:
    """Top customer names by units; codes sharing a name merge, ties to the smallest name."""
    per_name = _units_by_customer(t).groupBy("customer").agg(F.sum("qty").alias("total_units"))
    return top_k(per_name, [F.desc_nulls_last("total_units"), F.asc_nulls_first("customer")], n)


def top_products_by_revenue(t: SalesTables, n: int = 10) -> DataFrame:
    """Top product names by revenue at year-matched list price.

    "Estimated" revenue: discounts are ignored and cost plays no part.
    Variants sharing a name merge; ties go to the smallest name.
    """
    per_code = code_revenue(t).join(t.product.select("product_code", "product"), "product_code")
    per_name = per_code.groupBy("product").agg(F.sum("revenue").cast(DEC4).alias("estimated_revenue"))
    return top_k(per_name, [F.desc_nulls_last("estimated_revenue"), F.asc_nulls_first("product")], n)


def division_avg_cost(t: SalesTables) -> DataFrame:
    """Plain mean of product-year cost rows per division (not weighted by sales)."""
    joined = t.cost.join(t.product.select("product_code", "division"), "product_code")
    return joined.groupBy("division").agg(
        F.avg("manufacturing_cost").cast("double").alias("avg_cost")
    )


def customer_avg_discount(t: SalesTables) -> DataFrame:
    """Mean discount fraction per customer name over all years, highest first."""
    joined = t.discount.join(t.customer.select("customer_code", "customer"), "customer_code")
    return (
        joined.groupBy("customer")
        .agg(F.avg("pre_invoice_discount_pct").cast("double").alias("avg_discount"))
        .orderBy(F.desc_nulls_last("avg_discount"), F.asc_nulls_first("customer"))
    )


def _revenue_and_cost_per_code(t: SalesTables) -> DataFrame:
    """Revenue and cost per product code with both rates matched to the sale's year.

    Over the (sale, price row, cost row) triples of one key, the revenue sum
    is (sum of q) x (sum of prices) x (cost rows), and the cost likewise.
    """
    per_key = sum_quantities(t.sales, ["product_code", "fiscal_year"])
    priced = join_rate_totals(per_key, t.price, YEAR, "gross_price", "price")
    costed = join_rate_totals(priced, t.cost, COST_YEAR, "manufacturing_cost", "cost")
    return costed.groupBy("product_code").agg(
        F.sum(F.col("qty") * F.col("price_sum") * F.col("cost_rows")).alias("revenue"),
        F.sum(F.col("qty") * F.col("cost_sum") * F.col("price_rows")).alias("cost"),
    )


def product_profit(t: SalesTables) -> DataFrame:
    """Revenue, cost and profit per product name with year-matched rates, by profit."""
    per_code = _revenue_and_cost_per_code(t).join(
        t.product.select("product_code", "product"), "product_code"
    )
    per_name = per_code.groupBy("product").agg(
        F.sum("revenue").cast(DEC4).alias("total_revenue"),
        F.sum("cost").cast(DEC4).alias("total_cost"),
    )
    return per_name.withColumn(
        "profit", (F.col("total_revenue") - F.col("total_cost")).cast(DEC4)
    ).orderBy(F.desc_nulls_last("profit"), F.asc_nulls_first("product"))


def gross_profit(t: SalesTables, match_year: bool = False) -> DataFrame:
    """Company-wide revenue, cost and profit, to 2 places; always one row.

    By default price and cost are joined on product alone, so with two rate
    years each sale counts four times; ``match_year=True`` matches both
    rates to the sale's fiscal year.  Profit sums per-pair differences, so
    pairs with either rate NULL add nothing to it.
    """
    grain = ["product_code"] + (["fiscal_year"] if match_year else [])
    per_key = sum_quantities(t.sales, grain)
    pmap = {"product_code": "product_code", **({"fiscal_year": "fiscal_year"} if match_year else {})}
    cmap = {"product_code": "product_code", **({"cost_year": "fiscal_year"} if match_year else {})}
    priced = join_rate_totals(per_key, t.price, pmap, "gross_price", "price")
    costed = join_rate_totals(priced, t.cost, cmap, "manufacturing_cost", "cost")
    q, p, c = F.col("qty"), F.col("price_sum"), F.col("cost_sum")
    totals = costed.agg(
        F.sum(q * p * F.col("cost_rows")).alias("r"),
        F.sum(q * c * F.col("price_rows")).alias("c"),
        F.sum(q * (p * F.col("cost_valued") - c * F.col("price_valued"))).alias("g"),
    )
    return totals.select(
        F.round("r", 2).cast(DEC2).alias("total_revenue"),
        F.round("c", 2).cast(DEC2).alias("total_cost"),
        F.round("g", 2).cast(DEC2).alias("gross_profit"),
    )


def top_markets_by_units(t: SalesTables, n: int = 5) -> DataFrame:
    """Top markets by units; ties go to the smallest market name."""
    per_market = _units_by_customer(t).groupBy("market").agg(F.sum("qty").alias("total_units"))
    return top_k(per_market, [F.desc_nulls_last("total_units"), F.asc_nulls_first("market")], n)


def declining_products(t: SalesTables, y0: int = 2020, y1: int = 2021) -> DataFrame:
    """Product codes with strictly fewer units in y1 than in y0.

    A product absent from either year is left out, never treated as zero.
    """
    fy = F.col("fiscal_year")
    both = t.sales.where(fy.isin(y0, y1)).groupBy("product_code").agg(
        F.sum(F.when(fy == y0, units())).alias(f"sales_{y0}"),
        F.sum(F.when(fy == y1, units())).alias(f"sales_{y1}"),
        F.count_if(fy == y0).alias("_n0"),
        F.count_if(fy == y1).alias("_n1"),
    )
    return both.where(
        (F.col("_n0") > 0) & (F.col("_n1") > 0) & (F.col(f"sales_{y1}") < F.col(f"sales_{y0}"))
    ).select("product_code", f"sales_{y0}", f"sales_{y1}")


def monthly_product_revenue(t: SalesTables) -> DataFrame:
    """Revenue per stored sales date and product code at year-matched price."""
    per_key = sum_quantities(t.sales, ["date", "product_code", "fiscal_year"])
    priced = join_rate_totals(per_key, t.price, YEAR, "gross_price", "price")
    named = priced.join(t.product.select("product_code", "product"), "product_code")
    return named.groupBy("date", "product_code", "product").agg(
        F.sum(F.col("qty") * F.col("price_sum")).cast(DEC4).alias("revenue")
    )


def customer_sales_region(t: SalesTables) -> DataFrame:
    """Every sales row that has a customer, with its name, market and region; not aggregated."""
    cust = t.customer.select("customer_code", "customer", "market", "region")
    return t.sales.join(cust, "customer_code").select("date", "customer", "market", "region", "product_code", "sold_quantity")


def top_products_by_sales(t: SalesTables, n: int = 10) -> DataFrame:
    """Top ``n`` product names by units over all years; ties to the smallest name."""
    per_code = sum_quantities(t.sales, ["product_code"])
    per_name = (
        per_code.join(t.product.select("product_code", "product"), "product_code")
        .groupBy("product")
        .agg(F.sum("qty").alias("total_units"))
    )
    return top_k(per_name, [F.desc_nulls_last("total_units"), F.asc_nulls_first("product")], n)


def region_sales_summary(t: SalesTables, region: str = "APAC") -> DataFrame:
    """Units sold in one region over all years; no row for a region with no sales."""
    codes = t.customer.where(F.col("region") == region).select("customer_code", "region")
    per_code = sum_quantities(t.sales, ["customer_code"])
    return (
        per_code.join(codes, "customer_code")
        .groupBy("region")
        .agg(F.sum("qty").alias("total_units"))
    )


def top_product_codes_by_revenue(
    t: SalesTables, n: int = 10, snapshot_name: str | None = None
) -> DataFrame:
    """Top ``n`` product codes by year-matched revenue, ties to the smallest code.

    With ``snapshot_name`` the result is computed once, frozen in the shared
    checkpoint folder and named for the session.
    """
    per_code = code_revenue(t).join(t.product.select("product_code", "product"), "product_code")
    out = top_k(
        per_code.select("product_code", "product", F.col("revenue").cast(DEC4).alias("revenue")),
        [F.desc_nulls_last("revenue"), F.asc("product_code")],
        n,
    )
    return snapshot_table(out, snapshot_name) if snapshot_name else out


def customer_discount_summary(
    t: SalesTables, precise: bool = False, snapshot_name: str | None = None
) -> DataFrame:
    """Units and mean discount per customer code over its sales rows.

    The mean is over joined sales rows, so busier years weigh more.  By
    default it is rounded to one place as a fraction and then scaled by 100,
    giving multiples of 10; ``precise=True`` scales first.  With
    ``snapshot_name`` the result is frozen for the session.
    """
    per_key = t.sales.groupBy("customer_code", "fiscal_year").agg(
        F.sum(units()).alias("qty"), F.count(F.lit(1)).alias("rows")
    )
    disc_map = {"customer_code": "customer_code", "fiscal_year": "fiscal_year"}
    joined = join_rate_totals(per_key, t.discount, disc_map, "pre_invoice_discount_pct", "disc")
    per_code = joined.groupBy("customer_code").agg(
        F.sum(F.col("qty") * F.col("disc_rows")).alias("total_units"),
        F.sum(F.col("rows") * F.col("disc_sum")).alias("disc_total"),
        F.sum(F.col("rows") * F.col("disc_valued")).alias("disc_count"),
    )
    named = per_code.join(t.customer.select("customer_code", "customer"), "customer_code")
    if precise:
        avg = exact_ratio(F.col("disc_total") * 100, F.nullif(F.col("disc_count"), F.lit(0)), 1)
    else:
        avg = exact_ratio("disc_total", F.nullif(F.col("disc_count"), F.lit(0)), 1) * 100
    out = named.select(
        "customer_code",
        "customer",
        "total_units",
        avg.cast(T.DecimalType(38, 1)).alias("avg_discount"),
    )
    return snapshot_table(out, snapshot_name) if snapshot_name else out


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the default parameters; tests compare each report with it.
_SALES_PRICE = """fact_sales_monthly s
JOIN fact_gross_price g ON s.product_code = g.product_code AND s.fiscal_year = g.fiscal_year"""

MONTHLY_UNITS_TREND_SQL = """
SELECT strftime(date, '%Y-%m') AS month, sum(sold_quantity)::BIGINT AS total_units_sold
FROM fact_sales_monthly GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TOP_CUSTOMERS_BY_UNITS_SQL = """
SELECT c.customer, sum(s.sold_quantity)::BIGINT AS total_units
FROM fact_sales_monthly s JOIN dim_customer c ON s.customer_code = c.customer_code
GROUP BY c.customer ORDER BY total_units DESC NULLS LAST, c.customer NULLS FIRST LIMIT 5
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT p.product, CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS estimated_revenue
FROM {_SALES_PRICE}
JOIN dim_product p ON s.product_code = p.product_code
GROUP BY p.product ORDER BY estimated_revenue DESC NULLS LAST, p.product NULLS FIRST LIMIT 10
"""

DIVISION_AVG_COST_SQL = f"""
SELECT p.division,
       CAST({ratio_sql('sum(c.manufacturing_cost)', 'count(c.manufacturing_cost)', 8)} AS DOUBLE) AS avg_cost
FROM fact_manufacturing_cost c JOIN dim_product p ON c.product_code = p.product_code
GROUP BY p.division
"""

CUSTOMER_AVG_DISCOUNT_SQL = f"""
SELECT c.customer,
       CAST({ratio_sql('sum(d.pre_invoice_discount_pct)', 'count(d.pre_invoice_discount_pct)', 8)} AS DOUBLE)
         AS avg_discount
FROM fact_pre_invoice_deductions d JOIN dim_customer c ON d.customer_code = c.customer_code
GROUP BY c.customer ORDER BY avg_discount DESC NULLS LAST, c.customer NULLS FIRST
"""

PRODUCT_PROFIT_SQL = f"""
WITH t AS (
  SELECT p.product,
         CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS total_revenue,
         CAST(sum(s.sold_quantity * m.manufacturing_cost) AS DECIMAL(38,4)) AS total_cost
  FROM {_SALES_PRICE}
  JOIN fact_manufacturing_cost m ON s.product_code = m.product_code AND s.fiscal_year = m.cost_year
  JOIN dim_product p ON s.product_code = p.product_code
  GROUP BY p.product)
SELECT product, total_revenue, total_cost, CAST(total_revenue - total_cost AS DECIMAL(38,4)) AS profit
FROM t ORDER BY profit DESC NULLS LAST, product NULLS FIRST
"""

GROSS_PROFIT_SQL = """
SELECT round(sum(s.sold_quantity * g.gross_price), 2) AS total_revenue,
       round(sum(s.sold_quantity * m.manufacturing_cost), 2) AS total_cost,
       round(sum(s.sold_quantity * g.gross_price - s.sold_quantity * m.manufacturing_cost), 2) AS gross_profit
FROM fact_sales_monthly s
JOIN fact_gross_price g ON s.product_code = g.product_code
JOIN fact_manufacturing_cost m ON s.product_code = m.product_code
"""

GROSS_PROFIT_YEAR_MATCHED_SQL = """
SELECT round(sum(s.sold_quantity * g.gross_price), 2) AS total_revenue,
       round(sum(s.sold_quantity * m.manufacturing_cost), 2) AS total_cost,
       round(sum(s.sold_quantity * g.gross_price - s.sold_quantity * m.manufacturing_cost), 2) AS gross_profit
FROM fact_sales_monthly s
JOIN fact_gross_price g ON s.product_code = g.product_code AND s.fiscal_year = g.fiscal_year
JOIN fact_manufacturing_cost m ON s.product_code = m.product_code AND s.fiscal_year = m.cost_year
"""

TOP_MARKETS_BY_UNITS_SQL = """
SELECT c.market, sum(s.sold_quantity)::BIGINT AS total_units
FROM fact_sales_monthly s JOIN dim_customer c ON s.customer_code = c.customer_code
GROUP BY c.market ORDER BY total_units DESC NULLS LAST, c.market NULLS FIRST LIMIT 5
"""

DECLINING_PRODUCTS_SQL = """
SELECT product_code,
       sum(sold_quantity) FILTER (WHERE fiscal_year = 2020)::BIGINT AS sales_2020,
       sum(sold_quantity) FILTER (WHERE fiscal_year = 2021)::BIGINT AS sales_2021
FROM fact_sales_monthly WHERE fiscal_year IN (2020, 2021)
GROUP BY product_code
HAVING count(*) FILTER (WHERE fiscal_year = 2020) > 0
   AND count(*) FILTER (WHERE fiscal_year = 2021) > 0
   AND sales_2021 < sales_2020
"""

MONTHLY_PRODUCT_REVENUE_SQL = f"""
SELECT s.date, s.product_code, p.product,
       CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS revenue
FROM {_SALES_PRICE}
JOIN dim_product p ON s.product_code = p.product_code
GROUP BY 1, 2, 3
"""

CUSTOMER_SALES_REGION_SQL = """
SELECT s.date, c.customer, c.market, c.region, s.product_code, s.sold_quantity
FROM fact_sales_monthly s JOIN dim_customer c ON s.customer_code = c.customer_code
"""

TOP_PRODUCTS_BY_SALES_SQL = """
SELECT p.product, sum(s.sold_quantity)::BIGINT AS total_units
FROM fact_sales_monthly s JOIN dim_product p ON s.product_code = p.product_code
GROUP BY p.product ORDER BY total_units DESC NULLS LAST, p.product NULLS FIRST LIMIT 10
"""

REGION_SALES_SUMMARY_SQL = """
SELECT c.region, sum(s.sold_quantity)::BIGINT AS total_units
FROM fact_sales_monthly s JOIN dim_customer c ON s.customer_code = c.customer_code
WHERE c.region = 'APAC' GROUP BY c.region
"""

TOP_PRODUCT_CODES_BY_REVENUE_SQL = f"""
SELECT s.product_code, p.product, CAST(sum(s.sold_quantity * g.gross_price) AS DECIMAL(38,4)) AS revenue
FROM {_SALES_PRICE}
JOIN dim_product p ON s.product_code = p.product_code
GROUP BY 1, 2 ORDER BY revenue DESC NULLS LAST, s.product_code LIMIT 10
"""

CUSTOMER_DISCOUNT_SUMMARY_SQL = f"""
SELECT s.customer_code, c.customer, sum(s.sold_quantity)::BIGINT AS total_units,
       CAST({ratio_sql('sum(d.pre_invoice_discount_pct)', 'count(d.pre_invoice_discount_pct)', 1)} * 100
            AS DECIMAL(38,1)) AS avg_discount
FROM fact_sales_monthly s
JOIN dim_customer c ON s.customer_code = c.customer_code
JOIN fact_pre_invoice_deductions d ON s.customer_code = d.customer_code AND s.fiscal_year = d.fiscal_year
GROUP BY 1, 2
"""
