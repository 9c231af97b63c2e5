"""How strongly each promoted product's units respond to its price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import tune
from shelfwise.sources.tables import PromotionTables

# Price per unit during a promotion: (part of the base price, amount taken off).
PROMOTION_PRICES = {"BOGOF": (0.5, 0), "50% OFF": (0.5, 0), "25% OFF": (0.75, 0), "33% OFF": (0.67, 0), "500 Cashback": (1.0, 500)}


def price_response(p: PromotionTables) -> DataFrame:
    """(product_code, observations, elasticity, r_squared) from the week before and the time of each promotion.

    ``elasticity`` is the slope of ln(units) on ln(price), so it is about the
    percentage by which units change when the price rises by one percent.  It is
    NULL if a product had one price only; ``r_squared``, the part of the
    variation that the price explains, also if it had one quantity only.
    Promotions of another type tell only the week before; prices or
    quantities of 0 or less tell nothing.  All sums are taken in one pass.
    """
    base = F.col("base_price").cast("double")
    reduced = F.coalesce(*[F.when(F.col("promo_type") == kind, base * part - off) for kind, (part, off) in PROMOTION_PRICES.items()])
    seen = F.explode(F.array(F.struct(base.alias("price"), F.col("quantity_sold_before_promo").alias("units")), F.struct(reduced.alias("price"), F.col("quantity_sold_after_promo").alias("units"))))
    told = p.events.select("product_code", seen.alias("seen")).select("product_code", "seen.*").where("price > 0 AND units > 0")
    price, sold = F.ln("price"), F.ln("units")
    one_price, one_quantity = F.min("price") == F.max("price"), F.min("units") == F.max("units")
    return told.groupBy("product_code").agg(
        F.count("*").alias("observations"),
        F.when(~one_price, F.regr_slope(sold, price)).alias("elasticity"),
        F.when(~one_price & ~one_quantity, F.regr_r2(sold, price)).alias("r_squared"),
    )


def product_price_response(spark: SparkSession, root: str) -> DataFrame:
    """Price response of all promoted products in ``root``."""
    return price_response(PromotionTables.read(tune(spark), root))


# What the report returns, in DuckDB's SQL.
PRODUCT_PRICE_RESPONSE_SQL = """
WITH o AS (
  SELECT product_code, base_price::DOUBLE AS price, quantity_sold_before_promo AS units FROM fact_events
  UNION ALL
  SELECT product_code, CASE promo_type WHEN 'BOGOF' THEN 0.5::DOUBLE * base_price WHEN '50% OFF' THEN 0.5::DOUBLE * base_price WHEN '25% OFF' THEN 0.75::DOUBLE * base_price
         WHEN '33% OFF' THEN 0.67::DOUBLE * base_price WHEN '500 Cashback' THEN base_price::DOUBLE - 500 END, quantity_sold_after_promo FROM fact_events)
SELECT product_code, count(*) AS observations, CASE WHEN min(price) < max(price) THEN regr_slope(ln(units), ln(price)) END AS elasticity,
       CASE WHEN min(price) < max(price) AND min(units) < max(units) THEN regr_r2(ln(units), ln(price)) END AS r_squared
FROM o WHERE price > 0 AND units > 0 GROUP BY product_code
"""
