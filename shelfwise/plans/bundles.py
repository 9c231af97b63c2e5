"""Products that the same accounts buy in the same month, as candidates for bundled deals.

Only products that are themselves in enough baskets can be in a frequent pair,
and a basket holds few of those however large it is: the baskets' mean size
divided by the smallest share bounds their number.  So baskets are cut down
to frequent products before any pair is formed, and pairs are counted where
they arise before the counts are shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start
from shelfwise.session import new_run_dir, tune
from shelfwise.sources.tables import SalesTables

BASKET = ["customer_code", "month"]


def basket_items(sales: DataFrame) -> DataFrame:
    """(customer_code, month, product_code): what each account bought in each month, every product once."""
    bought = sales.where("sold_quantity > 0 AND date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL")
    return bought.select("customer_code", month_start("date").alias("month"), "product_code").distinct()


def frequent_pairs(items: DataFrame, min_share: str = "0.01") -> DataFrame:
    """Pairs of products found together in at least ``min_share`` of all baskets of ``basket_items``.

    ``support`` is the pair's share of all baskets, ``confidence_ab`` its share
    of the baskets with ``product_a``, and ``lift`` how many times more often the
    two are together than by chance.  ``items`` is read three times: give a
    written table, not the sales themselves.
    """
    total = items.select(*BASKET).distinct().count()
    enough = F.col("baskets") >= F.lit(Decimal(min_share)) * F.lit(total)
    known = items.groupBy("product_code").agg(F.count("*").alias("baskets")).where(enough)
    kept = items.join(known.select("product_code"), "product_code").groupBy(*BASKET).agg(F.array_sort(F.collect_list("product_code")).alias("items"))
    first = kept.select("items", F.posexplode("items").alias("at", "product_a"))
    both = first.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
    pairs = both.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")).where(enough)
    for side in ("a", "b"):
        pairs = pairs.join(known.select(F.col("product_code").alias(f"product_{side}"), F.col("baskets").alias(f"with_{side}")), f"product_{side}")
    share = lambda part, whole: F.col(part).cast("double") / whole
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        share("baskets", F.lit(total)).alias("support"),
        share("baskets", F.col("with_a")).alias("confidence_ab"),
        share("baskets", F.col("with_b")).alias("confidence_ba"),
        (share("baskets", F.col("with_a")) / share("with_b", F.lit(total))).alias("lift"),
    )


def product_bundle_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Frequent product pairs of all sales in ``root``; the baskets are formed once and written."""
    path = new_run_dir(tune(spark), "baskets")
    basket_items(SalesTables.read(spark, root).sales).write.parquet(path)
    return frequent_pairs(spark.read.parquet(path))


# What the report returns, in DuckDB's SQL.
PRODUCT_BUNDLE_PAIRS_SQL = """
WITH b AS (
  SELECT DISTINCT customer_code, date_trunc('month', date) AS month, product_code FROM fact_sales_monthly
  WHERE sold_quantity > 0 AND date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL),
n AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT customer_code, month FROM b)),
one AS (SELECT product_code, count(*) AS baskets FROM b GROUP BY 1),
two AS (
  SELECT x.product_code AS a, y.product_code AS b, count(*) AS baskets
  FROM b x JOIN b y ON x.customer_code = y.customer_code AND x.month = y.month AND x.product_code < y.product_code GROUP BY 1, 2)
SELECT two.a AS product_a, two.b AS product_b, two.baskets, two.baskets::DOUBLE / n.baskets AS support,
       two.baskets::DOUBLE / pa.baskets AS confidence_ab, two.baskets::DOUBLE / pb.baskets AS confidence_ba,
       (two.baskets::DOUBLE / pa.baskets) / (pb.baskets::DOUBLE / n.baskets) AS lift
FROM two, n, one pa, one pb WHERE pa.product_code = two.a AND pb.product_code = two.b AND two.baskets * 100 >= n.baskets
"""
