"""Reusable DataFrame shapes used by the reports."""

from shelfwise.operators.constraints import check_constraints, key_violations
from shelfwise.operators.joins import not_in, salted_join
from shelfwise.operators.pricing import join_rate_totals, rate_totals, sum_quantities
from shelfwise.operators.ranking import share_of_total, top_k, top_k_with_ties, with_rank

__all__ = [
    "check_constraints",
    "salted_join",
    "join_rate_totals",
    "key_violations",
    "not_in",
    "rate_totals",
    "share_of_total",
    "sum_quantities",
    "top_k",
    "top_k_with_ties",
    "with_rank",
]
