"""Named views of three reports, which show the tables as they are at each read.

Each view is SQL over the tables' own folders, so every read lists the files
anew and sees rows added since it was published.  Facts are summed to their
join keys before they meet prices and names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import publish_view

# {table} stands for the place of that table.
MONTHLY_PRODUCT_REVENUE_VIEW = """
SELECT s.date, product_code, p.product, CAST(sum(s.units * g.price) AS DECIMAL(38,4)) AS revenue
FROM (SELECT date, product_code, fiscal_year, sum(CAST(sold_quantity AS BIGINT)) AS units
      FROM {fact_sales_monthly} GROUP BY date, product_code, fiscal_year) s
JOIN (SELECT product_code, fiscal_year, sum(gross_price) AS price
      FROM {fact_gross_price} GROUP BY product_code, fiscal_year) g USING (product_code, fiscal_year)
JOIN {dim_product} p USING (product_code)
GROUP BY s.date, product_code, p.product
"""

CUSTOMER_SALES_REGION_VIEW = """
SELECT s.date, c.customer, c.market, c.region, s.product_code, s.sold_quantity
FROM {fact_sales_monthly} s JOIN {dim_customer} c ON s.customer_code = c.customer_code
"""

PRODUCT_CAMPAIGN_SUMMARY_VIEW = """
SELECT min(p.product_name) AS product_name, min(c.campaign_name) AS campaign_name, sum(e.before) AS before_qty, sum(e.after) AS after_qty,
       sum(e.after) - sum(e.before) AS uplift, CAST(sum(e.revenue) AS DECIMAL(38,2)) AS revenue_after
FROM (SELECT product_code, campaign_id, sum(CAST(quantity_sold_before_promo AS BIGINT)) AS before,
             sum(CAST(quantity_sold_after_promo AS BIGINT)) AS after, sum(CAST(base_price AS DECIMAL(20,0)) * quantity_sold_after_promo) AS revenue
      FROM {fact_events} GROUP BY product_code, campaign_id) e
JOIN {dim_products} p USING (product_code)
JOIN {dim_campaigns} c USING (campaign_id)
GROUP BY collate(p.product_name, 'UNICODE_CI_AI'), collate(c.campaign_name, 'UNICODE_CI_AI')
"""


def monthly_product_revenue_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish revenue per date and product as a session view and read it."""
    return publish_view(spark, "monthly_product_revenue", MONTHLY_PRODUCT_REVENUE_VIEW, root)


def customer_sales_region_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish the sales rows with their customer's region as a session view and read it."""
    return publish_view(spark, "customer_sales_region", CUSTOMER_SALES_REGION_VIEW, root)


def product_campaign_summary_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish units and revenue per product and campaign as a session view and read it."""
    return publish_view(spark, "product_campaign_summary", PRODUCT_CAMPAIGN_SUMMARY_VIEW, root)


def permanent_report_views(spark: SparkSession, root: str, database: str = "reports") -> DataFrame:
    """Publish the three reports as permanent views of ``database`` and sum them up as a new session reads them.

    The views are kept by the session's catalog and outlive the session as
    the catalog does.  One row per view: its rows, and the sum of its last column.
    """
    views = {
        "monthly_product_revenue": MONTHLY_PRODUCT_REVENUE_VIEW,
        "customer_sales_region": CUSTOMER_SALES_REGION_VIEW,
        "vw_product_campaign_summary": PRODUCT_CAMPAIGN_SUMMARY_VIEW,
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    summary = None
    for name, sql in views.items():
        publish_view(spark, name, sql, root, database)
        view = spark.newSession().table(f"`{database}`.`{name}`")
        total = F.sum(F.col(view.columns[-1]).cast("decimal(38,4)")).cast("decimal(38,4)")
        one = view.agg(F.lit(name).alias("view_name"), F.count("*").alias("row_count"), total.alias("total"))
        summary = one if summary is None else summary.unionByName(one)
    return summary
