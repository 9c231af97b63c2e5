"""Column builders: revenue, exact ratios, fiscal calendar, labels, collation."""

from shelfwise.functions.columns import (
    CI_AI,
    any_null,
    ci_ai,
    exact_ratio,
    fiscal_quarter_of,
    fiscal_year_of,
    in_units_of,
    is_hex_id,
    line_amount,
    month_label,
    month_start,
    percent_change,
    percent_of,
    units,
    year_month,
)

__all__ = [
    "CI_AI",
    "any_null",
    "ci_ai",
    "exact_ratio",
    "fiscal_quarter_of",
    "fiscal_year_of",
    "in_units_of",
    "is_hex_id",
    "line_amount",
    "month_label",
    "month_start",
    "percent_change",
    "percent_of",
    "units",
    "year_month",
]
