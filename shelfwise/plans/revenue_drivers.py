"""Why a market's revenue changed between two fiscal years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.pricing import join_rate_totals, sum_quantities
from shelfwise.session import tune
from shelfwise.sources.tables import SalesTables

EFFECTS = ["volume_effect", "price_effect", "new_products", "dropped_products"]


def revenue_drivers(t: SalesTables, before: int = 2020, after: int = 2021) -> DataFrame:
    """Each market's revenue in both years, and the change split into four effects that add up to it.

    A product sold in both years adds its change in units at the old mean
    price to ``volume_effect`` and the rest of its change to ``price_effect``.
    The revenue of products sold in one of the years only is ``new_products``
    or, negative, ``dropped_products``.
    """
    sold = t.sales.where(F.col("fiscal_year").isin(before, after) & F.col("sold_quantity").isNotNull())
    placed = sold.join(t.customer.select("customer_code", "market"), "customer_code")
    units = sum_quantities(placed, ["market", "product_code", "fiscal_year"])
    priced = join_rate_totals(units, t.price, {"product_code": "product_code", "fiscal_year": "fiscal_year"}, "gross_price", "price").where("price_valued > 0")
    money = "decimal(38,4)"
    in_year = lambda year, amount: F.coalesce(F.sum(F.when(F.col("fiscal_year") == year, amount)), F.lit(0))
    pieces, revenue = F.col("qty") * F.col("price_valued"), F.col("qty") * F.col("price_sum")
    products = priced.groupBy("market", "product_code").agg(
        in_year(before, pieces).alias("u0"),
        in_year(after, pieces).alias("u1"),
        in_year(before, revenue).cast(money).alias("r0"),
        in_year(after, revenue).cast(money).alias("r1"),
    )
    change = (F.col("r1") - F.col("r0")).cast("double")
    new, dropped = F.col("u0") <= 0, (F.col("u0") > 0) & (F.col("u1") <= 0)
    volume = F.when(~new & ~dropped, (F.col("u1") - F.col("u0")) * F.col("r0").cast("double") / F.col("u0"))
    split = products.select("market", "r0", "r1", volume.alias("volume_effect"), (change - volume).alias("price_effect"), F.when(new, change).alias("new_products"), F.when(dropped, change).alias("dropped_products"))
    rounded = [F.round(F.coalesce(F.sum(e), F.lit(0.0)), 2).alias(e) for e in EFFECTS]
    return split.groupBy("market").agg(F.sum("r0").cast(money).alias("revenue_before"), F.sum("r1").cast(money).alias("revenue_after"), *rounded)


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What changed each market's revenue from fiscal year 2020 to 2021."""
    return revenue_drivers(SalesTables.read(tune(spark), root))


# What the report returns, in DuckDB's SQL.
REVENUE_CHANGE_DRIVERS_SQL = """
WITH p AS (
  SELECT c.market, s.product_code,
         coalesce(sum(s.sold_quantity) FILTER (s.fiscal_year = 2020), 0) AS u0, coalesce(sum(s.sold_quantity) FILTER (s.fiscal_year = 2021), 0) AS u1,
         coalesce(sum(s.sold_quantity * g.gross_price) FILTER (s.fiscal_year = 2020), 0) AS r0,
         coalesce(sum(s.sold_quantity * g.gross_price) FILTER (s.fiscal_year = 2021), 0) AS r1
  FROM fact_sales_monthly s JOIN dim_customer c USING (customer_code)
  JOIN fact_gross_price g ON s.product_code = g.product_code AND s.fiscal_year = g.fiscal_year
  WHERE s.fiscal_year IN (2020, 2021) AND s.sold_quantity * g.gross_price IS NOT NULL GROUP BY 1, 2),
e AS (
  SELECT *, CASE WHEN u0 > 0 AND u1 > 0 THEN (u1 - u0)::DOUBLE * r0::DOUBLE / u0::DOUBLE END AS volume FROM p)
SELECT market, sum(r0)::DECIMAL(38,4) AS revenue_before, sum(r1)::DECIMAL(38,4) AS revenue_after,
       round(coalesce(sum(volume), 0), 2) AS volume_effect, round(coalesce(sum((r1 - r0)::DOUBLE - volume), 0), 2) AS price_effect,
       round(coalesce(sum((r1 - r0)::DOUBLE) FILTER (u0 <= 0), 0), 2) AS new_products,
       round(coalesce(sum((r1 - r0)::DOUBLE) FILTER (u0 > 0 AND u1 <= 0), 0), 2) AS dropped_products
FROM e GROUP BY market
"""
