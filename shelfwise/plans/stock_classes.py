"""Products in classes A, B and C by their part in a year's revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.pricing import join_rate_totals, sum_quantities
from shelfwise.session import new_run_dir, tune
from shelfwise.sources.tables import SalesTables

# Share of revenue above a product up to which it is in class A, and in class B.
CLASS_BOUNDS = (0.8, 0.95)
SLICES = 200


def product_revenue(t: SalesTables, fiscal_year: int = 2021) -> DataFrame:
    """(product_code, revenue) of a fiscal year's sales with units and price above 0."""
    sold = t.sales.where((F.col("fiscal_year") == fiscal_year) & (F.col("sold_quantity") > 0))
    keys = {"product_code": "product_code", "fiscal_year": "fiscal_year"}
    priced = join_rate_totals(sum_quantities(sold, list(keys)), t.price.where("gross_price > 0"), keys, "gross_price", "price")
    return priced.select("product_code", (F.col("qty") * F.col("price_sum")).cast("decimal(38,4)").alias("revenue"))


def stock_classes(revenue: DataFrame) -> DataFrame:
    """(product_code, revenue, share_above, stock_class) of ``product_revenue``.

    ``share_above`` is the part of all revenue that products with higher revenue
    make.  The products are ranked in slices of similar revenue, whose totals
    are added up first, so no task ranks them all.  ``revenue`` is read three
    times: give a written table.
    """
    bounds = revenue.agg(F.percentile_approx("revenue", F.array(*[F.lit(k / SLICES) for k in range(1, SLICES)]), F.lit(10_000))).first()[0] or []
    edges = F.array(*[F.lit(b).cast("decimal(38,4)") for b in sorted(set(bounds))]).cast("array<decimal(38,4)>")
    sliced = revenue.withColumn("slice", F.size(F.filter(edges, lambda b: b < F.col("revenue"))))
    money = "decimal(38,4)"
    totals = {r.slice: r.revenue for r in sliced.groupBy("slice").agg(F.sum("revenue").cast(money).alias("revenue")).collect()}
    whole = sum(totals.values())
    above = [(s, sum((r for k, r in totals.items() if k > s), start=whole * 0)) for s in totals]
    slices = revenue.sparkSession.createDataFrame(above, f"slice int, higher {money}")
    order = Window.partitionBy("slice").orderBy(F.desc("revenue"))
    # The sum up to a product includes all of the same revenue; they are not above it.
    equal = F.count("*").over(Window.partitionBy("slice", "revenue")) * F.col("revenue")
    higher = (F.sum("revenue").over(order) - equal + F.col("higher")).cast(money)
    shared = sliced.join(F.broadcast(slices), "slice").withColumn("share_above", higher.cast("double") / F.lit(float(whole)))
    a, b = CLASS_BOUNDS
    return shared.select("product_code", "revenue", "share_above", F.when(F.col("share_above") < a, "A").when(F.col("share_above") < b, "B").otherwise("C").alias("stock_class"))


def product_stock_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of all products in ``root`` by their revenue of fiscal year 2021."""
    path = new_run_dir(tune(spark), "product-revenue")
    product_revenue(SalesTables.read(spark, root)).write.parquet(path)
    return stock_classes(spark.read.parquet(path))


# What the report returns, in DuckDB's SQL.
PRODUCT_STOCK_CLASSES_SQL = """
WITH r AS (
  SELECT s.product_code, sum(s.sold_quantity * g.gross_price)::DECIMAL(38,4) AS revenue
  FROM fact_sales_monthly s JOIN fact_gross_price g ON s.product_code = g.product_code AND s.fiscal_year = g.fiscal_year
  WHERE s.fiscal_year = 2021 AND s.sold_quantity > 0 AND g.gross_price > 0 GROUP BY 1),
a AS (SELECT r.*, coalesce((SELECT sum(h.revenue) FROM r h WHERE h.revenue > r.revenue), 0)::DOUBLE / (SELECT sum(revenue) FROM r)::DOUBLE AS share_above FROM r)
SELECT product_code, revenue, share_above, CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS stock_class FROM a
"""
