"""Run a set of named reports and write each result as a named table.

``run_reports`` takes report names and per-report parameters, builds each
report lazily, writes it with one overwrite per table, and returns one row
per report with the number of rows written (read back from the table, so
no result passes through the driver).  A failing report raises, failing
the run; rerunning replaces every output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import promotions as P
from shelfwise.plans import sales_questions as Q
from shelfwise.sources.tables import PromotionTables, SalesTables, default_table_root, replace_table

SALES_QUESTIONS: dict[str, Callable[..., DataFrame]] = {
    "customer_markets": Q.customer_markets,
    "product_count_growth": Q.product_count_growth,
    "segment_product_counts": Q.segment_product_counts,
    "top_segment_growth": Q.top_segment_growth,
    "cost_extremes": Q.cost_extremes,
    "top_discount_customers": Q.top_discount_customers,
    "customer_monthly_gross_sales": Q.customer_monthly_gross_sales,
    "fiscal_quarter_units": Q.fiscal_quarter_units,
    "channel_sales_share": Q.channel_sales_share,
    "division_top_products": Q.division_top_products,
}

PROMOTION_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "high_value_promotions": P.high_value_promotions,
    "city_store_counts": P.city_store_counts,
    "campaign_revenue_millions": P.campaign_revenue_millions,
    "category_isu": P.category_isu,
    "category_isu_second": P.category_isu_second,
    "top_products_by_ir": P.top_products_by_ir,
    "campaign_uplift": P.campaign_uplift,
    "promo_type_uplift": P.promo_type_uplift,
    "top_categories_after_promo": P.top_categories_after_promo,
    "city_uplift": P.city_uplift,
    "campaign_revenue_uplift": P.campaign_revenue_uplift,
    "product_campaign_summary": P.product_campaign_summary,
    "campaign_top_products": P.campaign_top_products,
}


def run_reports(
    spark: SparkSession,
    tables: SalesTables | PromotionTables,
    catalog: Mapping[str, Callable[..., DataFrame]],
    names: Sequence[str] | None = None,
    params: Mapping[str, Mapping[str, Any]] | None = None,
    database: str = "reports",
    root: str | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Run ``names`` (default: all of ``catalog``) and write each as ``database.name``.

    Up to ``parallel`` reports are built and written at once from driver
    threads, so the many short jobs of small reports overlap instead of
    queueing behind one another; each write is still one Spark job over the
    whole input.  Returns ``(report_name, rows_written)``, one row per
    report, in the order of ``names``.  If any report fails, the run raises
    once every started write has finished.
    """
    names = list(names or catalog)
    params = params or {}
    root = root or default_table_root(spark)
    unknown = [n for n in names if n not in catalog]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def write(name: str) -> DataFrame:
        result = catalog[name](tables, **dict(params.get(name, {})))
        return replace_table(result, name, database, root)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(write, names))
    out = None
    for name, table in zip(names, written):
        part = table.agg(F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("rows_written"))
        out = part if out is None else out.unionByName(part)
    return out


def sales_adhoc_report_run(
    spark: SparkSession,
    t: SalesTables,
    names: Sequence[str] | None = None,
    params: Mapping[str, Mapping[str, Any]] | None = None,
    database: str = "sales_adhoc",
    root: str | None = None,
) -> DataFrame:
    """The ten sales business questions, each written as a named table."""
    return run_reports(spark, t, SALES_QUESTIONS, names, params, database, root)


def promotion_report_run(
    spark: SparkSession,
    p: PromotionTables,
    names: Sequence[str] | None = None,
    params: Mapping[str, Mapping[str, Any]] | None = None,
    database: str = "promotion_reports",
    root: str | None = None,
) -> DataFrame:
    """The thirteen promotion reports, each written as a named table."""
    return run_reports(spark, p, PROMOTION_REPORTS, names, params, database, root)


def _run_counts_sql(reports: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql.strip()})) AS rows_written"
        for name, sql in reports.items()
    )


# Reference SQL (DuckDB dialect): the row count each runner writes per report.
SALES_ADHOC_REPORT_RUN_SQL = _run_counts_sql(
    {
        "customer_markets": Q.CUSTOMER_MARKETS_SQL,
        "product_count_growth": Q.PRODUCT_COUNT_GROWTH_SQL,
        "segment_product_counts": Q.SEGMENT_PRODUCT_COUNTS_SQL,
        "top_segment_growth": Q.TOP_SEGMENT_GROWTH_SQL,
        "cost_extremes": Q.COST_EXTREMES_SQL,
        "top_discount_customers": Q.TOP_DISCOUNT_CUSTOMERS_SQL,
        "customer_monthly_gross_sales": Q.CUSTOMER_MONTHLY_GROSS_SALES_SQL,
        "fiscal_quarter_units": Q.FISCAL_QUARTER_UNITS_SQL,
        "channel_sales_share": Q.CHANNEL_SALES_SHARE_SQL,
        "division_top_products": Q.DIVISION_TOP_PRODUCTS_SQL,
    }
)

PROMOTION_REPORT_RUN_SQL = _run_counts_sql(
    {
        "high_value_promotions": P.HIGH_VALUE_PROMOTIONS_SQL,
        "city_store_counts": P.CITY_STORE_COUNTS_SQL,
        "campaign_revenue_millions": P.CAMPAIGN_REVENUE_MILLIONS_SQL,
        "category_isu": P.CATEGORY_ISU_SQL,
        "category_isu_second": P.CATEGORY_ISU_SECOND_SQL,
        "top_products_by_ir": P.TOP_PRODUCTS_BY_IR_SQL,
        "campaign_uplift": P.CAMPAIGN_UPLIFT_SQL,
        "promo_type_uplift": P.PROMO_TYPE_UPLIFT_SQL,
        "top_categories_after_promo": P.TOP_CATEGORIES_AFTER_PROMO_SQL,
        "city_uplift": P.CITY_UPLIFT_SQL,
        "campaign_revenue_uplift": P.CAMPAIGN_REVENUE_UPLIFT_SQL,
        "product_campaign_summary": P.PRODUCT_CAMPAIGN_SUMMARY_SQL,
        "campaign_top_products": P.CAMPAIGN_TOP_PRODUCTS_SQL,
    }
)
