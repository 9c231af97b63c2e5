"""Text fragments for the reference SQL kept beside each report.

The reference SQL states what a report returns in plain SQL (DuckDB
dialect) so tests can compare the Spark plan with an independent engine.
DuckDB divides decimals as doubles, so exact rounded ratios are written
with integer arithmetic: values are scaled to integers, divided with
``//`` and rounded half away from zero.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, places: int = 2, scale: int = 4) -> str:
    """``num / den`` rounded half away from zero to ``places``, as DECIMAL(38, places).

    ``num`` and ``den`` are SQL expressions with at most ``scale`` decimal
    places; NULL when ``den`` is 0 or NULL.
    """
    n = f"CAST(CAST(({num}) AS DECIMAL(38,{scale})) * {10 ** scale} AS HUGEINT)"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,{scale})) * {10 ** scale} AS HUGEINT)"
    r = (
        f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** places} + abs({d}))"
        f" // (2 * abs(NULLIF({d}, 0)))))"
    )
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({r} AS DECIMAL(38,0)) * {unit} AS DECIMAL(38,{places}))"


def ci_key_sql(col: str) -> str:
    """Grouping key of a name compared ignoring case and accents."""
    return f"lower(strip_accents({col}))"
