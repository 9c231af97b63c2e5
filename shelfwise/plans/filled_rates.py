"""Sales priced in full: a rate missing for a sale's year is carried over from the nearest one.

An inner join on code and year drops every sale without a rate of its own
year, and its revenue with it.  Here each code's few yearly rates travel as
one short list, so a sale meets them in a single join on the code and picks
its year there; no join repeats or drops a sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import line_amount
from shelfwise.plans.quality import SALES_COLUMNS
from shelfwise.session import tune
from shelfwise.sources.tables import SalesTables, default_table_root, replace_table


def yearly_rates(rates: DataFrame, code: str, year: str, rate: str, name: str) -> DataFrame:
    """(code, name): each code's rates as (year, rate) in the order of years, the highest of each year."""
    best = rates.where(F.col(code).isNotNull() & F.col(year).isNotNull() & F.col(rate).isNotNull()).groupBy(code, F.col(year).alias("year")).agg(F.max(rate).alias("rate"))
    return best.groupBy(code).agg(F.array_sort(F.collect_list(F.struct("year", "rate"))).alias(name))


def nearest_rate(rates: str, year: str) -> Column:
    """The (year, rate) of the latest year not after ``year``, else of the earliest later one; NULL without a year."""
    not_after = F.filter(rates, lambda r: r["year"] <= F.col(year))
    return F.when(F.col(year).isNotNull(), F.coalesce(F.try_element_at(not_after, F.lit(-1)), F.try_element_at(F.col(rates), F.lit(1))))


def fill_rates(t: SalesTables) -> DataFrame:
    """Every sale once, with price, cost and discount and the year each of them comes from.

    A rate is NULL only if the sale has no code or year, or its code no rate at all.
    """
    prices = yearly_rates(t.price, "product_code", "fiscal_year", "gross_price", "prices")
    costs = yearly_rates(t.cost, "product_code", "cost_year", "manufacturing_cost", "costs")
    discounts = yearly_rates(t.discount, "customer_code", "fiscal_year", "pre_invoice_discount_pct", "discounts")
    # Each list is cut to the sale's rate before the next join moves the sales again.
    discounted = t.sales.join(discounts, "customer_code", "left").select(*SALES_COLUMNS, nearest_rate("discounts", "fiscal_year").alias("discounts"))
    rated = discounted.join(prices.join(costs, "product_code", "full"), "product_code", "left")
    picked = rated.select(*SALES_COLUMNS, "discounts", *[nearest_rate(name, "fiscal_year").alias(name) for name in ("prices", "costs")])
    return picked.select(
        *SALES_COLUMNS,
        F.col("prices.rate").alias("gross_price"),
        F.col("prices.year").alias("price_year"),
        F.col("costs.rate").alias("manufacturing_cost"),
        F.col("costs.year").alias("cost_year"),
        F.col("discounts.rate").alias("pre_invoice_discount_pct"),
        F.col("discounts.year").alias("discount_year"),
        line_amount("sold_quantity", "prices.rate").cast("decimal(27,4)").alias("gross_sales_amount"),
    )


def write_filled_sales(spark: SparkSession, t: SalesTables, database: str = "sales", root: str | None = None) -> DataFrame:
    """Write ``fill_rates`` as table ``sales_priced``, partitioned by fiscal year, replacing an earlier copy."""
    return replace_table(fill_rates(t), "sales_priced", database, root or default_table_root(spark), partition_by=("fiscal_year",))


def sales_rates_filled_write(spark: SparkSession, root: str) -> DataFrame:
    """Price all sales of the tables in ``root`` and write them."""
    return write_filled_sales(tune(spark), SalesTables.read(spark, root))


# What the job returns, in DuckDB's SQL.
def _filled_sql(table: str, code: str, year: str, rate: str) -> str:
    return f"""(SELECT {{part}} FROM {table} r WHERE r.{code} = s.{code} AND r.{rate} IS NOT NULL AND s.fiscal_year IS NOT NULL
      ORDER BY r.{year} > s.fiscal_year, abs(r.{year} - s.fiscal_year), r.{rate} DESC LIMIT 1)"""


_PRICE = _filled_sql("fact_gross_price", "product_code", "fiscal_year", "gross_price")
_COST = _filled_sql("fact_manufacturing_cost", "product_code", "cost_year", "manufacturing_cost")
_DISCOUNT = _filled_sql("fact_pre_invoice_deductions", "customer_code", "fiscal_year", "pre_invoice_discount_pct")

SALES_RATES_FILLED_WRITE_SQL = f"""
WITH keys AS (
  SELECT DISTINCT product_code, customer_code, fiscal_year FROM fact_sales_monthly),
rated AS (
  SELECT s.*, {_PRICE.format(part="r.gross_price")} AS gross_price, {_PRICE.format(part="r.fiscal_year")} AS price_year,
         {_COST.format(part="r.manufacturing_cost")} AS manufacturing_cost, {_COST.format(part="r.cost_year")} AS cost_year,
         {_DISCOUNT.format(part="r.pre_invoice_discount_pct")} AS pre_invoice_discount_pct, {_DISCOUNT.format(part="r.fiscal_year")} AS discount_year
  FROM keys s)
SELECT f.date, f.product_code, f.customer_code, f.sold_quantity, f.fiscal_year, gross_price, price_year, manufacturing_cost, cost_year,
       pre_invoice_discount_pct, discount_year, CAST(f.sold_quantity * gross_price AS DECIMAL(27,4)) AS gross_sales_amount
FROM fact_sales_monthly f JOIN rated r ON f.product_code IS NOT DISTINCT FROM r.product_code
  AND f.customer_code IS NOT DISTINCT FROM r.customer_code AND f.fiscal_year IS NOT DISTINCT FROM r.fiscal_year
"""
