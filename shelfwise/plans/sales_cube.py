"""One summary table for dashboards: all subtotals over year, market, channel and division.

Distinct customers cannot be added up, so they are never counted by
``count(DISTINCT ...)`` over sixteen copies of the sales.  An account has one
market and one channel: sales are first summed to one row per account for each
of the four groupings by year and division, and every further grouping then
only counts and adds such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.pricing import join_rate_totals, sum_quantities
from shelfwise.session import tune
from shelfwise.sources.tables import SalesTables, default_table_root, replace_table

DIMENSIONS = ["fiscal_year", "market", "channel", "division"]
MEASURES = ["units", "revenue", "cost"]


def account_totals(t: SalesTables) -> DataFrame:
    """Units, revenue and cost per account, fiscal year and division, at the rates of the sale's year."""
    sold = sum_quantities(t.sales, ["product_code", "customer_code", "fiscal_year"])
    priced = join_rate_totals(sold, t.price, {"product_code": "product_code", "fiscal_year": "fiscal_year"}, "gross_price", "price")
    rated = join_rate_totals(priced, t.cost, {"product_code": "product_code", "cost_year": "fiscal_year"}, "manufacturing_cost", "cost")
    money = "decimal(38,4)"
    return (
        rated.join(t.product.select("product_code", "division"), "product_code")
        .groupBy("customer_code", "fiscal_year", "division")
        .agg(
            F.sum(F.col("qty") * F.col("price_rows") * F.col("cost_rows")).alias("units"),
            F.sum((F.col("qty") * F.col("cost_rows") * F.col("price_sum")).cast(money)).cast(money).alias("revenue"),
            F.sum((F.col("qty") * F.col("price_rows") * F.col("cost_sum")).cast(money)).cast(money).alias("cost"),
        )
    )


def sales_cube(t: SalesTables) -> DataFrame:
    """One row per combination of values for each of the 16 subsets of ``DIMENSIONS``.

    ``grouped_by`` names the subset; dimensions outside it are NULL, and a
    NULL inside it is a value of its own.
    """
    customer, year, division = "customer_code", "fiscal_year", "division"
    totals = lambda: [F.sum(m).cast("bigint" if m == "units" else "decimal(38,4)").alias(m) for m in MEASURES]
    sets = [[customer], [customer, year], [customer, division], [customer, year, division]]
    by_account = account_totals(t).groupingSets(sets, customer, year, division).agg(*totals(), F.grouping(year).alias("all_years"), F.grouping(division).alias("all_divisions"))
    placed = by_account.join(t.customer.select(customer, "market", "channel"), customer)
    kept = ["all_years", "all_divisions", year, division]
    sets = [kept, [*kept, "market"], [*kept, "channel"], [*kept, "market", "channel"]]
    cube = placed.groupingSets(sets, *kept, "market", "channel").agg(
        *totals(), F.count("*").alias("active_customers"), F.grouping("market").alias("all_markets"), F.grouping("channel").alias("all_channels")
    )
    names = [F.when(F.col(flag) == 0, F.lit(name)) for flag, name in zip(("all_years", "all_markets", "all_channels", "all_divisions"), DIMENSIONS)]
    return cube.select(F.concat_ws(",", *names).alias("grouped_by"), *DIMENSIONS, *MEASURES, "active_customers")


def write_sales_cube(spark: SparkSession, t: SalesTables, database: str = "sales", root: str | None = None) -> DataFrame:
    """Write ``sales_cube`` as a table of that name, replacing an earlier copy."""
    return replace_table(sales_cube(t), "sales_cube", database, root or default_table_root(spark))


def sales_cube_write(spark: SparkSession, root: str) -> DataFrame:
    """Sum up the tables in ``root`` and write the summary."""
    return write_sales_cube(tune(spark), SalesTables.read(spark, root))


# What the job returns, in DuckDB's SQL.
SALES_CUBE_WRITE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(s.fiscal_year) = 0 THEN 'fiscal_year' END, CASE WHEN grouping(c.market) = 0 THEN 'market' END,
                 CASE WHEN grouping(c.channel) = 0 THEN 'channel' END, CASE WHEN grouping(p.division) = 0 THEN 'division' END) AS grouped_by,
       s.fiscal_year, c.market, c.channel, p.division, sum(s.sold_quantity)::BIGINT AS units,
       sum(s.sold_quantity * g.gross_price)::DECIMAL(38,4) AS revenue, sum(s.sold_quantity * m.manufacturing_cost)::DECIMAL(38,4) AS cost,
       count(DISTINCT s.customer_code) AS active_customers
FROM fact_sales_monthly s
JOIN dim_customer c USING (customer_code)
JOIN dim_product p USING (product_code)
JOIN fact_gross_price g ON s.product_code = g.product_code AND s.fiscal_year = g.fiscal_year
JOIN fact_manufacturing_cost m ON s.product_code = m.product_code AND s.fiscal_year = m.cost_year
GROUP BY CUBE (s.fiscal_year, c.market, c.channel, p.division)
"""
