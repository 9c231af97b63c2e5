"""Plan shape of the reports: pruning, pushdown and no all-pairs joins.

These read the executed (adaptive) plan text, so they hold whatever the
data size, and catch a change that would make a report scan columns it does
not need, keep a year filter above the scan, or plan a cartesian product.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shelfwise.plans import jobs

REPORTS = [
    "customer_markets",
    "product_count_growth",
    "top_segment_growth",
    "top_discount_customers",
    "customer_monthly_gross_sales",
    "fiscal_quarter_units",
    "channel_sales_share",
    "division_top_products",
    "top_products_by_revenue",
    "product_profit",
    "gross_profit",
    "declining_products",
    "market_fiscal_revenue",
    "division_market_share",
    "market_top_customers",
    "sales_quality_summary",
    "sales_orphan_products",
    "campaign_uplift",
    "store_ir_ranking",
    "campaign_top_products",
    "events_unknown_references",
]

ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    """The final adaptive plan after running ``df`` (the initial plan text is cut off)."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    text = out.getvalue()
    assert "isFinalPlan=true" in text, text
    return text.split("== Initial Plan ==")[0]


def _fact_scans(plan: str) -> list[str]:
    """The scan lines of the sales fact (one per scan node)."""
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "fact_sales_monthly" in line]


@pytest.mark.parametrize("name", REPORTS)
def test_no_all_pairs_join_and_no_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not [k for k in ALL_PAIRS + PYTHON if k in plan], plan


def test_year_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.channel_sales_share(spark, small_dir))
    scans = _fact_scans(plan)
    assert scans and all("EqualTo(fiscal_year,2021)" in s for s in scans), scans


def test_unit_report_reads_only_its_columns(spark, small_dir):
    plan = _plan(jobs.top_markets_by_units(spark, small_dir))
    schemas = [re.search(r"ReadSchema: (struct<[^>]*>)", s).group(1) for s in _fact_scans(plan)]
    assert schemas == ["struct<customer_code:bigint,sold_quantity:int>"], schemas


def test_ranking_limits_rows_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.store_ir_ranking(spark, small_dir))
    assert plan.count("WindowGroupLimit") == 2, plan
