"""Incremental loads and continuously updated aggregates (Structured Streaming)."""

from shelfwise.streaming.jobs import (
    campaign_uplift_totals,
    monthly_units_totals,
    read_arriving,
    run_to_end,
    start_campaign_uplift,
    start_monthly_units,
    start_sales_dedup,
    start_sales_load,
)

__all__ = [
    "campaign_uplift_totals",
    "monthly_units_totals",
    "read_arriving",
    "run_to_end",
    "start_campaign_uplift",
    "start_monthly_units",
    "start_sales_dedup",
    "start_sales_load",
]
