"""Data-quality checks on the sales tables.  They report and never modify.

Each check works on the whole input and returns either the offending rows
or a count.  ``sales_quality_summary`` runs all seven core checks as one
job with one row per check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import any_null, fiscal_year_of
from shelfwise.operators.joins import not_in
from shelfwise.sources.tables import SalesTables

SALES_COLUMNS = ["date", "product_code", "customer_code", "sold_quantity", "fiscal_year"]
SPAN_START = dt.date(2019, 9, 1)
SPAN_END = dt.date(2021, 8, 31)


def duplicate_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Groups of rows identical on ``cols`` (NULLs equal) that occur more than once, with ``cnt``."""
    cols = cols or list(df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def null_row_count(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``null_count`` of rows with a NULL in any of ``cols`` (each row once)."""
    return df.agg(F.count_if(any_null(*cols)).alias("null_count"))


def out_of_range_rows(
    df: DataFrame, col: str = "date", start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """Rows whose ``col`` lies outside [start, end]; NULL values are not reported."""
    return df.where(~F.col(col).between(F.lit(start), F.lit(end)))


def non_positive_rows(df: DataFrame, col: str = "sold_quantity") -> DataFrame:
    """Rows whose ``col`` is zero or negative; NULL is not reported."""
    return df.where(F.col(col) <= 0)


def orphan_keys(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Distinct fact keys missing from the dimension, with SQL ``NOT IN`` semantics."""
    return not_in(fact.select(key).distinct(), dim, key)


def sales_duplicate_rows(t: SalesTables) -> DataFrame:
    """Sales rows repeated on all five columns, with their count."""
    return duplicate_rows(t.sales, SALES_COLUMNS)


def customer_null_count(t: SalesTables) -> DataFrame:
    """Customer rows missing a code or a name."""
    return null_row_count(t.customer, ["customer_code", "customer"])


def product_null_count(t: SalesTables) -> DataFrame:
    """Product rows missing a code or a name."""
    return null_row_count(t.product, ["product_code", "product"])


def sales_null_count(t: SalesTables) -> DataFrame:
    """Sales rows missing a date, product code or customer code."""
    return null_row_count(t.sales, ["date", "product_code", "customer_code"])


def sales_out_of_range_rows(t: SalesTables, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Sales dated outside the expected fiscal span (FY2020-FY2021 by default)."""
    return out_of_range_rows(t.sales, "date", start, end)


def sales_non_positive_rows(t: SalesTables) -> DataFrame:
    """Sales with a quantity of zero or less."""
    return non_positive_rows(t.sales, "sold_quantity")


def sales_orphan_products(t: SalesTables) -> DataFrame:
    """Product codes sold but missing from the product table (``NOT IN`` semantics)."""
    return orphan_keys(t.sales, t.product, "product_code")


def sales_quality_summary(
    t: SalesTables, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """All seven checks in one job: one ``(check_name, violations)`` row per check."""
    d = F.col("date")
    row_checks = t.sales.agg(
        F.count_if(any_null("date", "product_code", "customer_code")).alias("sales_nulls"),
        F.count_if(d.isNotNull() & ((d < F.lit(start)) | (d > F.lit(end)))).alias("out_of_range"),
        F.count_if(F.col("sold_quantity") <= 0).alias("non_positive"),
    )
    dups = duplicate_rows(t.sales, SALES_COLUMNS).agg(
        F.coalesce(F.sum(F.col("cnt") - 1), F.lit(0)).alias("duplicate_rows")
    )
    cust = null_row_count(t.customer, ["customer_code", "customer"]).withColumnRenamed("null_count", "customer_nulls")
    prod = null_row_count(t.product, ["product_code", "product"]).withColumnRenamed("null_count", "product_nulls")
    orphans = sales_orphan_products(t).agg(F.count(F.lit(1)).alias("orphan_products"))

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col(name).cast(T.LongType()).alias("violations"))

    # The three row-level counts come from one scan, turned into three rows.
    row_parts = row_checks.unpivot(
        [], ["sales_nulls", "out_of_range", "non_positive"], "check_name", "violations"
    ).select("check_name", F.col("violations").cast(T.LongType()).alias("violations"))
    parts = [
        one(dups, "duplicate_rows"),
        one(cust, "customer_nulls"),
        one(prod, "product_nulls"),
        row_parts,
        one(orphans, "orphan_products"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_fiscal_year_check(t: SalesTables) -> DataFrame:
    """Sales rows whose fiscal_year disagrees with their date (September-August year)."""
    expected = fiscal_year_of("date")
    return t.sales.where(F.col("date").isNotNull() & ~F.col("fiscal_year").eqNullSafe(expected)).select(
        *SALES_COLUMNS, expected.alias("expected_fiscal_year")
    )


def rate_key_duplicates(t: SalesTables) -> DataFrame:
    """Entity-year keys held by more than one row of a rate table.

    Such keys make every year-matched join count a sale more than once.
    """

    def dupes(df: DataFrame, table: str, entity: str, year: str, rate: str) -> DataFrame:
        g = df.groupBy(entity, year).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(rate).alias("distinct_values")
        )
        return g.where(F.col("row_count") > 1).select(
            F.lit(table).alias("table_name"),
            F.col(entity).cast("string").alias("entity_code"),
            F.col(year).alias("year"),
            "row_count",
            "distinct_values",
        )

    return (
        dupes(t.price, "fact_gross_price", "product_code", "fiscal_year", "gross_price")
        .unionByName(dupes(t.cost, "fact_manufacturing_cost", "product_code", "cost_year", "manufacturing_cost"))
        .unionByName(
            dupes(t.discount, "fact_pre_invoice_deductions", "customer_code", "fiscal_year", "pre_invoice_discount_pct")
        )
    )


def sales_missing_rates(t: SalesTables) -> DataFrame:
    """Per fiscal year, sales rows lacking a price, a cost or a discount for their year.

    Rate keys holding a non-NULL rate are reduced to distinct keys and
    left-joined to sales counts per product and per customer, so the fact is
    aggregated before any join and hot keys are already collapsed.
    """
    sales = t.sales.where(F.col("fiscal_year").isNotNull())

    def has(df: DataFrame, keys: dict[str, str], rate: str, flag: str) -> DataFrame:
        return (
            df.where(F.col(rate).isNotNull())
            .select(*[F.col(s).alias(d) for s, d in keys.items()])
            .distinct()
            .withColumn(flag, F.lit(True))
        )

    price = has(t.price, {"product_code": "product_code", "fiscal_year": "fiscal_year"}, "gross_price", "_p")
    cost = has(t.cost, {"product_code": "product_code", "cost_year": "fiscal_year"}, "manufacturing_cost", "_c")
    disc = has(
        t.discount, {"customer_code": "customer_code", "fiscal_year": "fiscal_year"}, "pre_invoice_discount_pct", "_d"
    )
    per_product = sales.groupBy("fiscal_year", "product_code").agg(F.count(F.lit(1)).alias("rows"))
    prod_flags = per_product.join(price, ["product_code", "fiscal_year"], "left").join(
        cost, ["product_code", "fiscal_year"], "left"
    )
    per_customer = sales.groupBy("fiscal_year", "customer_code").agg(F.count(F.lit(1)).alias("rows"))
    cust_flags = per_customer.join(disc, ["customer_code", "fiscal_year"], "left")
    a = prod_flags.groupBy("fiscal_year").agg(
        F.sum("rows").alias("sales_rows"),
        F.coalesce(F.sum(F.when(F.col("_p").isNull(), F.col("rows"))), F.lit(0)).alias("missing_price"),
        F.coalesce(F.sum(F.when(F.col("_c").isNull(), F.col("rows"))), F.lit(0)).alias("missing_cost"),
    )
    b = cust_flags.groupBy("fiscal_year").agg(
        F.coalesce(F.sum(F.when(F.col("_d").isNull(), F.col("rows"))), F.lit(0)).alias("missing_discount")
    )
    return a.join(b, "fiscal_year").select(
        "fiscal_year",
        F.col("sales_rows").cast("bigint"),
        F.col("missing_price").cast("bigint"),
        F.col("missing_cost").cast("bigint"),
        F.col("missing_discount").cast("bigint"),
    )


def customer_name_variants(t: SalesTables) -> DataFrame:
    """Customer names written several ways that differ only by outer white space or case."""
    spelled = t.customer.where(F.col("customer").isNotNull()).select(
        F.lower(F.regexp_replace("customer", r"(?U)^\s+|\s+$", "")).alias("normal_name"),
        "customer",
        "customer_code",
    )
    per_norm = spelled.groupBy("normal_name").agg(
        F.count_distinct("customer").alias("spellings"),
        F.count_distinct("customer_code").alias("codes"),
    )
    return per_norm.where(F.col("spellings") > 1)


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the default parameters; tests compare each check with it.
_SALES_COLS = "date, product_code, customer_code, sold_quantity, fiscal_year"

SALES_DUPLICATE_ROWS_SQL = f"""
SELECT {_SALES_COLS}, count(*) AS cnt FROM fact_sales_monthly
GROUP BY {_SALES_COLS} HAVING count(*) > 1
"""

CUSTOMER_NULL_COUNT_SQL = """
SELECT count(*) FILTER (WHERE customer_code IS NULL OR customer IS NULL) AS null_count FROM dim_customer
"""

PRODUCT_NULL_COUNT_SQL = """
SELECT count(*) FILTER (WHERE product_code IS NULL OR product IS NULL) AS null_count FROM dim_product
"""

SALES_NULL_COUNT_SQL = """
SELECT count(*) FILTER (WHERE date IS NULL OR product_code IS NULL OR customer_code IS NULL) AS null_count
FROM fact_sales_monthly
"""

SALES_OUT_OF_RANGE_ROWS_SQL = f"""
SELECT {_SALES_COLS} FROM fact_sales_monthly
WHERE date NOT BETWEEN DATE '2019-09-01' AND DATE '2021-08-31'
"""

SALES_NON_POSITIVE_ROWS_SQL = f"""
SELECT {_SALES_COLS} FROM fact_sales_monthly WHERE sold_quantity <= 0
"""

SALES_ORPHAN_PRODUCTS_SQL = """
SELECT DISTINCT product_code FROM fact_sales_monthly
WHERE product_code NOT IN (SELECT product_code FROM dim_product)
"""

SALES_QUALITY_SUMMARY_SQL = f"""
SELECT 'duplicate_rows' AS check_name,
       (SELECT coalesce(sum(cnt - 1), 0) FROM ({SALES_DUPLICATE_ROWS_SQL}))::BIGINT AS violations
UNION ALL SELECT 'customer_nulls', ({CUSTOMER_NULL_COUNT_SQL})
UNION ALL SELECT 'product_nulls', ({PRODUCT_NULL_COUNT_SQL})
UNION ALL SELECT 'sales_nulls', ({SALES_NULL_COUNT_SQL})
UNION ALL SELECT 'out_of_range', (SELECT count(*) FROM ({SALES_OUT_OF_RANGE_ROWS_SQL}))
UNION ALL SELECT 'non_positive', (SELECT count(*) FROM ({SALES_NON_POSITIVE_ROWS_SQL}))
UNION ALL SELECT 'orphan_products', (SELECT count(*) FROM ({SALES_ORPHAN_PRODUCTS_SQL}))
"""

SALES_FISCAL_YEAR_CHECK_SQL = f"""
SELECT * FROM (
  SELECT {_SALES_COLS},
         CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS INTEGER) AS expected_fiscal_year
  FROM fact_sales_monthly WHERE date IS NOT NULL)
WHERE fiscal_year IS DISTINCT FROM expected_fiscal_year
"""

RATE_KEY_DUPLICATES_SQL = """
SELECT 'fact_gross_price' AS table_name, product_code AS entity_code, fiscal_year AS year,
       count(*) AS row_count, count(DISTINCT gross_price) AS distinct_values
FROM fact_gross_price GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'fact_manufacturing_cost', product_code, cost_year, count(*), count(DISTINCT manufacturing_cost)
FROM fact_manufacturing_cost GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'fact_pre_invoice_deductions', CAST(customer_code AS VARCHAR), fiscal_year, count(*),
       count(DISTINCT pre_invoice_discount_pct)
FROM fact_pre_invoice_deductions GROUP BY 2, 3 HAVING count(*) > 1
"""

SALES_MISSING_RATES_SQL = """
SELECT s.fiscal_year, count(*) AS sales_rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_gross_price g WHERE g.product_code = s.product_code
                   AND g.fiscal_year = s.fiscal_year AND g.gross_price IS NOT NULL)) AS missing_price,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_manufacturing_cost m WHERE m.product_code = s.product_code
                   AND m.cost_year = s.fiscal_year AND m.manufacturing_cost IS NOT NULL)) AS missing_cost,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_pre_invoice_deductions d
                   WHERE d.customer_code = s.customer_code AND d.fiscal_year = s.fiscal_year
                   AND d.pre_invoice_discount_pct IS NOT NULL)) AS missing_discount
FROM fact_sales_monthly s WHERE s.fiscal_year IS NOT NULL
GROUP BY s.fiscal_year
"""

CUSTOMER_NAME_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(customer, '^\s+|\s+$', '', 'g')) AS normal_name,
       count(DISTINCT customer) AS spellings, count(DISTINCT customer_code) AS codes
FROM dim_customer WHERE customer IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer) > 1
"""
