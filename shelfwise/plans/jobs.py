"""Runnable jobs: each reads the tables from a folder and runs one report.

Every function here takes ``(spark, root)``, where ``root`` is a folder
holding one Parquet file (or folder) per table, and returns a DataFrame.
Parameters are the reports' defaults; call the report functions in
``sales_questions``, ``sales_reports``, ``sales_metrics``, ``promotions``,
``quality`` and ``promotion_checks`` directly to pass others.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import promotion_checks as PC
from shelfwise.plans import promotions as P
from shelfwise.plans import quality as QC
from shelfwise.plans import report_views, runs
from shelfwise.plans import sales_metrics as M
from shelfwise.plans import sales_questions as Q
from shelfwise.plans import sales_reports as D
from shelfwise.plans import writes as W
from shelfwise.session import new_run_dir, tune
from shelfwise.sources.tables import PromotionTables, SalesTables
from shelfwise.streaming import jobs as S


def _sales(spark: SparkSession, root: str) -> SalesTables:
    tune(spark)
    return SalesTables.read(spark, root)


def _promo(spark: SparkSession, root: str) -> PromotionTables:
    tune(spark)
    return PromotionTables.read(spark, root)


# Sales business questions
def customer_markets(spark: SparkSession, root: str) -> DataFrame:
    return Q.customer_markets(_sales(spark, root))


def product_count_growth(spark: SparkSession, root: str) -> DataFrame:
    return Q.product_count_growth(_sales(spark, root))


def segment_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.segment_product_counts(_sales(spark, root))


def top_segment_growth(spark: SparkSession, root: str) -> DataFrame:
    return Q.top_segment_growth(_sales(spark, root))


def cost_extremes(spark: SparkSession, root: str) -> DataFrame:
    return Q.cost_extremes(_sales(spark, root))


def top_discount_customers(spark: SparkSession, root: str) -> DataFrame:
    return Q.top_discount_customers(_sales(spark, root))


def top_mean_discount_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customers of a market with the highest mean pre-invoice discount in one fiscal year."""
    return Q.top_mean_discount_customers(_sales(spark, root))


def top_discount_customers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Highest discount rows of a market's customers in one fiscal year above that year's mean."""
    return Q.top_discount_customers(_sales(spark, root), fy=2021)


def customer_monthly_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    return Q.customer_monthly_gross_sales(_sales(spark, root))


def customer_monthly_gross_sales_year_matched(spark: SparkSession, root: str) -> DataFrame:
    """A named customer's monthly gross sales at the price of each sale's own fiscal year."""
    return Q.customer_monthly_gross_sales(_sales(spark, root), match_year=True)


def fiscal_quarter_units(spark: SparkSession, root: str) -> DataFrame:
    return Q.fiscal_quarter_units(_sales(spark, root))


def fiscal_quarter_units_whole_months(spark: SparkSession, root: str) -> DataFrame:
    """Units per fiscal quarter of one fiscal year, every day of a month in its quarter."""
    return Q.fiscal_quarter_units(_sales(spark, root), whole_months=True)


def channel_sales_share(spark: SparkSession, root: str) -> DataFrame:
    return Q.channel_sales_share(_sales(spark, root))


def channel_sales_share_year_matched(spark: SparkSession, root: str) -> DataFrame:
    """Channel share of one fiscal year's gross sales, priced at that year's rates."""
    return Q.channel_sales_share(_sales(spark, root), match_year=True)


def division_top_products(spark: SparkSession, root: str) -> DataFrame:
    return Q.division_top_products(_sales(spark, root))


# Descriptive and parameterised sales reports
def monthly_units_trend(spark: SparkSession, root: str) -> DataFrame:
    return D.monthly_units_trend(_sales(spark, root))


def top_customers_by_units(spark: SparkSession, root: str) -> DataFrame:
    return D.top_customers_by_units(_sales(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return D.top_products_by_revenue(_sales(spark, root))


def division_avg_cost(spark: SparkSession, root: str) -> DataFrame:
    return D.division_avg_cost(_sales(spark, root))


def customer_avg_discount(spark: SparkSession, root: str) -> DataFrame:
    return D.customer_avg_discount(_sales(spark, root))


def product_profit(spark: SparkSession, root: str) -> DataFrame:
    return D.product_profit(_sales(spark, root))


def gross_profit(spark: SparkSession, root: str) -> DataFrame:
    return D.gross_profit(_sales(spark, root))


def gross_profit_year_matched(spark: SparkSession, root: str) -> DataFrame:
    """Company-wide revenue, cost and profit with both rates of the sale's own fiscal year."""
    return D.gross_profit(_sales(spark, root), match_year=True)


def top_markets_by_units(spark: SparkSession, root: str) -> DataFrame:
    return D.top_markets_by_units(_sales(spark, root))


def declining_products(spark: SparkSession, root: str) -> DataFrame:
    return D.declining_products(_sales(spark, root))


def monthly_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return report_views.monthly_product_revenue_view(tune(spark), root)


def customer_sales_region(spark: SparkSession, root: str) -> DataFrame:
    return report_views.customer_sales_region_view(tune(spark), root)


SALES_PROCEDURES: dict[str, Callable[..., DataFrame]] = {
    "top_products_by_sales": D.top_products_by_sales,
    "region_sales_summary": D.region_sales_summary,
}


def run_report(spark: SparkSession, root: str, name: str, **args: Any) -> DataFrame:
    """Call a parameterised sales report by name, e.g. ``run_report(s, r, "top_products_by_sales", n=10)``."""
    return SALES_PROCEDURES[name](_sales(spark, root), **args)


def top_products_by_sales(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "top_products_by_sales", n=10)


def region_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, root, "region_sales_summary", region="APAC")


def top_product_codes_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return D.top_product_codes_by_revenue(_sales(spark, root), snapshot_name="top_product_codes_by_revenue")


def customer_discount_summary(spark: SparkSession, root: str) -> DataFrame:
    return D.customer_discount_summary(_sales(spark, root), snapshot_name="customer_discount_summary")


# Further sales metrics
def customer_net_invoice_sales(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_net_invoice_sales(_sales(spark, root))


def market_fiscal_revenue(spark: SparkSession, root: str) -> DataFrame:
    return M.market_fiscal_revenue(_sales(spark, root))


def product_yearly_margin(spark: SparkSession, root: str) -> DataFrame:
    return M.product_yearly_margin(_sales(spark, root))


def channel_quarter_revenue(spark: SparkSession, root: str) -> DataFrame:
    return M.channel_quarter_revenue(_sales(spark, root))


def customer_units_growth(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_units_growth(_sales(spark, root))


def division_market_share(spark: SparkSession, root: str) -> DataFrame:
    return M.division_market_share(_sales(spark, root))


def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_revenue_trend(_sales(spark, root))


def market_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return M.market_top_customers(_sales(spark, root))


def customer_discount_change(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_discount_change(_sales(spark, root))


def approx_distinct_products_by_year(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_distinct_products_by_year(_sales(spark, root))


def approx_discount_median_by_market(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_discount_median_by_market(_sales(spark, root))


def approx_heavy_customers(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_heavy_customers(_sales(spark, root))


# Sales data quality
def sales_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return QC.sales_duplicate_rows(_sales(spark, root))


def customer_null_count(spark: SparkSession, root: str) -> DataFrame:
    return QC.customer_null_count(_sales(spark, root))


def product_null_count(spark: SparkSession, root: str) -> DataFrame:
    return QC.product_null_count(_sales(spark, root))


def sales_null_count(spark: SparkSession, root: str) -> DataFrame:
    return QC.sales_null_count(_sales(spark, root))


def sales_out_of_range_rows(spark: SparkSession, root: str) -> DataFrame:
    return QC.sales_out_of_range_rows(_sales(spark, root))


def sales_non_positive_rows(spark: SparkSession, root: str) -> DataFrame:
    return QC.sales_non_positive_rows(_sales(spark, root))


def sales_orphan_products(spark: SparkSession, root: str) -> DataFrame:
    return QC.sales_orphan_products(_sales(spark, root))


def sales_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return QC.sales_quality_summary(_sales(spark, root))


def sales_fiscal_year_check(spark: SparkSession, root: str) -> DataFrame:
    return QC.sales_fiscal_year_check(_sales(spark, root))


def rate_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return QC.rate_key_duplicates(_sales(spark, root))


def sales_missing_rates(spark: SparkSession, root: str) -> DataFrame:
    return QC.sales_missing_rates(_sales(spark, root))


def customer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return QC.customer_name_variants(_sales(spark, root))


# Promotion reports
def high_value_promotions(spark: SparkSession, root: str) -> DataFrame:
    return P.high_value_promotions(_promo(spark, root))


def city_store_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.city_store_counts(_promo(spark, root))


def campaign_revenue_millions(spark: SparkSession, root: str) -> DataFrame:
    return P.campaign_revenue_millions(_promo(spark, root))


def category_isu(spark: SparkSession, root: str) -> DataFrame:
    return P.category_isu(_promo(spark, root))


def category_isu_second(spark: SparkSession, root: str) -> DataFrame:
    return P.category_isu_second(_promo(spark, root))


def top_products_by_ir(spark: SparkSession, root: str) -> DataFrame:
    return P.top_products_by_ir(_promo(spark, root))


def campaign_uplift(spark: SparkSession, root: str) -> DataFrame:
    return P.campaign_uplift(_promo(spark, root))


def promo_type_uplift(spark: SparkSession, root: str) -> DataFrame:
    return P.promo_type_uplift(_promo(spark, root))


def top_categories_after_promo(spark: SparkSession, root: str) -> DataFrame:
    return P.top_categories_after_promo(_promo(spark, root))


def city_uplift(spark: SparkSession, root: str) -> DataFrame:
    return P.city_uplift(_promo(spark, root))


def campaign_revenue_uplift(spark: SparkSession, root: str) -> DataFrame:
    return P.campaign_revenue_uplift(_promo(spark, root))


def campaign_revenue_uplift_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Revenue during and before each campaign, and their difference as the uplift."""
    return P.campaign_revenue_uplift(_promo(spark, root), fix_uplift=True)


def product_campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    return report_views.product_campaign_summary_view(tune(spark), root)


def campaign_top_products(spark: SparkSession, root: str) -> DataFrame:
    return P.campaign_top_products(_promo(spark, root))


def campaign_top_products_units_after(spark: SparkSession, root: str) -> DataFrame:
    """Top products per campaign, ranked and shown by units sold during the campaign."""
    return P.campaign_top_products(_promo(spark, root), show_after=True)


def store_ir_ranking(spark: SparkSession, root: str) -> DataFrame:
    return P.store_ir_ranking(_promo(spark, root))


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return P.product_price_changes(_promo(spark, root))


# Promotion checks
def check_promotion_constraints(spark: SparkSession, root: str) -> DataFrame:
    return PC.check_promotion_constraints(_promo(spark, root))


def events_malformed_ids(spark: SparkSession, root: str) -> DataFrame:
    return PC.events_malformed_ids(_promo(spark, root))


def events_repeated_combinations(spark: SparkSession, root: str) -> DataFrame:
    return PC.events_repeated_combinations(_promo(spark, root))


def events_unknown_references(spark: SparkSession, root: str) -> DataFrame:
    return PC.events_unknown_references(_promo(spark, root))


# Jobs that write tables
def load_sales_tables(spark: SparkSession, root: str) -> DataFrame:
    return W.load_sales_tables(spark, _sales(spark, root))


def load_promotion_tables(spark: SparkSession, root: str) -> DataFrame:
    return W.load_promotion_tables(spark, _promo(spark, root))


def sales_enriched_write(spark: SparkSession, root: str) -> DataFrame:
    return W.sales_enriched_write(spark, _sales(spark, root))


def events_enriched_write(spark: SparkSession, root: str) -> DataFrame:
    return W.events_enriched_write(spark, _promo(spark, root))


def events_dedup_write(spark: SparkSession, root: str) -> DataFrame:
    return W.events_dedup_write(spark, _promo(spark, root))


def sales_monthly_grain_rollup(spark: SparkSession, root: str) -> DataFrame:
    return W.sales_monthly_grain_rollup(spark, _sales(spark, root))


def sales_clean_write(spark: SparkSession, root: str) -> DataFrame:
    return W.sales_clean_write(spark, _sales(spark, root))


def sales_adhoc_report_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.sales_adhoc_report_run(spark, _sales(spark, root))


def promotion_report_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.promotion_report_run(spark, _promo(spark, root))


# Streaming jobs, each run until its input is drained.  Every call uses a
# fresh checkpoint and table location, so it streams ``root`` from the start.
def _fresh_stream(spark: SparkSession, database: str, table: str) -> tuple[str, str]:
    tune(spark)
    run = new_run_dir(spark, f"stream-{table}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    return f"{run}/tables", f"{run}/checkpoint"


def incremental_sales_load(spark: SparkSession, root: str) -> DataFrame:
    tables, ck = _fresh_stream(spark, "sales", "fact_sales_monthly_stream")
    q = S.start_sales_load(spark, *S.table_source(spark, root, "fact_sales_monthly"), root=tables, checkpoint=ck)
    return S.run_to_end(q, spark, "sales", "fact_sales_monthly_stream")


def streaming_monthly_units(spark: SparkSession, root: str) -> DataFrame:
    tables, ck = _fresh_stream(spark, "sales", "monthly_units_live")
    q = S.start_monthly_units(spark, *S.table_source(spark, root, "fact_sales_monthly"), root=tables, checkpoint=ck)
    return S.run_to_end(q, spark, "sales", "monthly_units_live")


def streaming_campaign_uplift(spark: SparkSession, root: str) -> DataFrame:
    tables, ck = _fresh_stream(spark, "retail_events", "campaign_uplift_live")
    q = S.start_campaign_uplift(spark, *S.table_source(spark, root, "fact_events"), root=tables, checkpoint=ck)
    return S.run_to_end(q, spark, "retail_events", "campaign_uplift_live")


def streaming_sales_dedup(spark: SparkSession, root: str) -> DataFrame:
    tables, ck = _fresh_stream(spark, "sales", "fact_sales_distinct")
    q = S.start_sales_dedup(spark, *S.table_source(spark, root, "fact_sales_monthly"), root=tables, checkpoint=ck)
    return S.run_to_end(q, spark, "sales", "fact_sales_distinct")
