"""The ten ad-hoc business questions on hardware sales.

Each function takes the ``SalesTables`` bundle plus parameters and returns
a lazy DataFrame.  Defaults are the values the questions were asked with.
Where the original question's SQL computes something different from what
its wording suggests, the default follows the SQL and a keyword option
gives the corrected figure; each docstring says which.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import (
    fiscal_quarter_of,
    in_units_of,
    month_label,
    month_start,
    percent_change,
    percent_of,
    units,
)
from shelfwise.functions.sql_text import ratio_sql
from shelfwise.operators.pricing import join_rate_totals, sum_quantities
from shelfwise.operators.ranking import share_of_total, top_k, top_k_with_ties
from shelfwise.sources.tables import SalesTables

DEC2 = T.DecimalType(38, 2)
DEC4 = T.DecimalType(38, 4)


def customer_markets(t: SalesTables, customer: str = "Vistamart", region: str = "APAC") -> DataFrame:
    """Distinct markets of a named customer within a region (exact text match)."""
    return (
        t.customer.where((F.col("customer") == customer) & (F.col("region") == region))
        .select("market")
        .distinct()
    )


def _distinct_year_codes(t: SalesTables, y0: int, y1: int) -> DataFrame:
    """Distinct (fiscal_year, product_code) pairs sold in either year."""
    return (
        t.sales.where(F.col("fiscal_year").isin(y0, y1) & F.col("product_code").isNotNull())
        .select("fiscal_year", "product_code")
        .distinct()
    )


def product_count_growth(t: SalesTables, y0: int = 2020, y1: int = 2021) -> DataFrame:
    """Distinct product codes sold in two fiscal years and the percentage change.

    Always one row.  Codes are counted whether or not the product table
    knows them.  The pairs are de-duplicated first (a partial aggregate),
    so the final count needs no per-year ``count(DISTINCT)`` expansion.
    """
    pairs = _distinct_year_codes(t, y0, y1)
    counts = pairs.agg(
        F.count_if(F.col("fiscal_year") == y0).alias("n0"),
        F.count_if(F.col("fiscal_year") == y1).alias("n1"),
    )
    return counts.select(
        F.col("n0").alias(f"unique_products_{y0}"),
        F.col("n1").alias(f"unique_products_{y1}"),
        percent_change("n1", "n0").cast(DEC2).alias("pct_change"),
    )


def segment_product_counts(t: SalesTables, distinct: bool = False) -> DataFrame:
    """Product names per segment, largest first.

    The count is of rows with a name, so variants sharing a name each count;
    ``distinct=True`` counts each name once instead.
    """
    measure = F.count_distinct("product") if distinct else F.count("product")
    return (
        t.product.groupBy("segment")
        .agg(measure.alias("product_count"))
        .orderBy(F.desc("product_count"), F.asc_nulls_first("segment"))
    )


def top_segment_growth(t: SalesTables, y0: int = 2020, y1: int = 2021) -> DataFrame:
    """The segment whose count of distinct products sold grew most from y0 to y1.

    Only segments sold in both years compete; a product missing from one
    year is never counted as zero.  Ties go to the smallest segment name.
    """
    pairs = _distinct_year_codes(t, y0, y1)
    joined = pairs.join(t.product.select("product_code", "segment"), "product_code")
    per_segment = joined.groupBy("segment").agg(
        F.count_if(F.col("fiscal_year") == y0).alias(f"product_count_{y0}"),
        F.count_if(F.col("fiscal_year") == y1).alias(f"product_count_{y1}"),
    )
    c0, c1 = F.col(f"product_count_{y0}"), F.col(f"product_count_{y1}")
    competing = per_segment.where((c0 > 0) & (c1 > 0) & F.col("segment").isNotNull())
    return top_k(
        competing.withColumn("difference", c1 - c0),
        [F.desc("difference"), F.asc("segment")],
        1,
    )


def cost_extremes(t: SalesTables) -> DataFrame:
    """The dearest and the cheapest product cost rows over all years.

    NULL sorts lowest, so a NULL cost is the cheapest.  The two rows are
    united without duplicates: one row when both ends are the same row.
    Each end is a distributed top-1, not a full sort.
    """
    rows = t.cost.join(t.product.select("product_code", "product"), "product_code").select(
        "product_code", "product", "manufacturing_cost"
    )
    tie = [F.asc("product_code"), F.asc_nulls_first("product")]
    highest = top_k(rows, [F.desc_nulls_last("manufacturing_cost"), *tie], 1)
    lowest = top_k(rows, [F.asc_nulls_first("manufacturing_cost"), *tie], 1)
    return highest.unionByName(lowest).distinct()


def top_discount_customers(
    t: SalesTables, market: str = "India", n: int = 5, fy: int | None = None
) -> DataFrame:
    """Highest discount rows of a market's customers that beat the overall mean.

    The threshold is the mean discount of the whole deductions table; each
    returned row is one deduction row, so a customer can appear once per
    year.  ``fy`` restricts both the rows and the threshold to one year.
    """
    disc = t.discount if fy is None else t.discount.where(F.col("fiscal_year") == fy)
    # Compared as discount * count > sum, which is exact; a mean would be rounded.
    given = disc.agg(F.sum("pre_invoice_discount_pct").alias("total"), F.count("pre_invoice_discount_pct").alias("n"))
    total, n_given = given.select("total").scalar(), given.select(F.col("n").cast("decimal(18,0)")).scalar()
    local = t.customer.where(F.col("market") == market).select("customer_code", "customer")
    rows = disc.join(local, "customer_code").where(F.col("pre_invoice_discount_pct") * n_given > total)
    best = top_k(
        rows,
        [F.desc("pre_invoice_discount_pct"), F.asc("customer_code"), F.asc_nulls_first("customer")],
        n,
    )
    return best.select(
        "customer_code",
        "customer",
        F.col("pre_invoice_discount_pct").alias("average_discount_percentage"),
    )


def top_mean_discount_customers(t: SalesTables, market: str = "India", fy: int = 2021, n: int = 5) -> DataFrame:
    """The ``n`` customers of a market with the highest mean discount in one fiscal year.

    The mean is over each customer's deduction rows of that year (NULL
    discounts skipped), so every customer appears once; ties go to the
    smaller customer code.
    """
    disc = t.discount.where(F.col("fiscal_year") == fy)
    local = t.customer.where(F.col("market") == market).select("customer_code", "customer")
    per_customer = disc.join(local, "customer_code").groupBy("customer_code", "customer").agg(
        F.avg("pre_invoice_discount_pct").alias("average_discount_percentage")
    )
    return top_k(
        per_customer,
        [F.desc_nulls_last("average_discount_percentage"), F.asc("customer_code"), F.asc_nulls_first("customer")],
        n,
    )


def customer_monthly_gross_sales(
    t: SalesTables, customer: str = "Vistamart", match_year: bool = False
) -> DataFrame:
    """A named customer's gross sales per calendar month, to 2 places.

    By default every price row of the product is paired with the sale,
    whatever its year, so with two price years the amount counts each sale
    twice at two prices; ``match_year=True`` prices each sale in its own
    fiscal year.  Sorted by fiscal year, then month.
    """
    codes = t.customer.where(F.col("customer") == customer).select("customer_code")
    sales = t.sales.join(codes, "customer_code", "left_semi")
    keys = ["product_code"] + (["fiscal_year"] if match_year else [])
    per_month = sum_quantities(
        sales.withColumn("month_start", month_start("date")),
        ["month_start", "fiscal_year", "product_code"],
    )
    priced = join_rate_totals(
        per_month, t.price, {k: k for k in keys}, "gross_price", "price"
    ).withColumn("amount", F.col("qty") * F.col("price_sum"))
    out = priced.groupBy("month_start", "fiscal_year").agg(F.sum("amount").alias("amount"))
    return out.orderBy(F.asc_nulls_first("fiscal_year"), F.asc_nulls_first("month_start")).select(
        month_label("month_start").alias("month"),
        "fiscal_year",
        F.round("amount", 2).cast(DEC2).alias("gross_sales_amount"),
    )


def fiscal_quarter_units(
    t: SalesTables, fy: int = 2020, unit: int = 1_000_000, whole_months: bool = False
) -> DataFrame:
    """Units per fiscal quarter of one fiscal year, in ``unit``s, largest first.

    By default each quarter runs from the 1st of its first month to the 1st
    of its last month, inclusive, so later days of that last month fall in
    a NULL quarter; ``whole_months=True`` assigns every day to its quarter.
    """
    sales = t.sales.where(F.col("fiscal_year") == fy)
    if whole_months:
        quarter = fiscal_quarter_of("date")
    else:
        d = F.col("date")
        y = fy - 1
        quarter = (
            F.when(d.between(F.lit(dt.date(y, 9, 1)), F.lit(dt.date(y, 11, 1))), "Q1")
            .when(d.between(F.lit(dt.date(y, 12, 1)), F.lit(dt.date(fy, 2, 1))), "Q2")
            .when(d.between(F.lit(dt.date(fy, 3, 1)), F.lit(dt.date(fy, 5, 1))), "Q3")
            .when(d.between(F.lit(dt.date(fy, 6, 1)), F.lit(dt.date(fy, 8, 1))), "Q4")
        )
    per_q = sales.groupBy(quarter.alias("quarters")).agg(F.sum(units()).alias("qty"))
    return per_q.select(
        "quarters", in_units_of("qty", unit).cast(DEC2).alias("total_sold_quantity_in_mln")
    ).orderBy(F.desc_nulls_last("total_sold_quantity_in_mln"), F.asc_nulls_first("quarters"))


def channel_sales_share(
    t: SalesTables, fy: int = 2021, unit: int = 1_000_000, match_year: bool = False
) -> DataFrame:
    """Gross sales per channel in one fiscal year, in ``unit``s, and percent of total.

    By default the price table is joined on product alone, so each sale is
    priced once per price year; ``match_year=True`` prices it in its own
    year.  Sorted by unrounded sales, largest first.
    """
    sales = t.sales.where(F.col("fiscal_year") == fy)
    with_channel = sales.join(t.customer.select("customer_code", "channel"), "customer_code")
    keys = ["product_code"] + (["fiscal_year"] if match_year else [])
    per_channel_product = sum_quantities(with_channel, ["channel", *keys])
    priced = join_rate_totals(per_channel_product, t.price, {k: k for k in keys}, "gross_price", "price")
    totals = priced.groupBy("channel").agg(F.sum(F.col("qty") * F.col("price_sum")).alias("total_sales"))
    shared = share_of_total(totals, "total_sales", "grand_total")
    return shared.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("channel")).select(
        "channel",
        in_units_of("total_sales", unit).cast(DEC2).alias("gross_sales_in_mln"),
        percent_of("total_sales", "grand_total").cast(DEC2).alias("percentage"),
    )


def division_top_products(t: SalesTables, fy: int = 2021, n: int = 3) -> DataFrame:
    """Products ranked ``n`` or better by units within their division; ties kept.

    Units are summed per product code before the product table is joined,
    and the rank filter is pushed below the shuffle as a partial
    ``WindowGroupLimit``.
    """
    per_code = sum_quantities(
        t.sales.where(F.col("fiscal_year") == fy), ["product_code"], out="total_sold_quantity"
    )
    joined = per_code.join(t.product.select("product_code", "division", "product"), "product_code")
    ranked = top_k_with_ties(
        joined, [F.desc_nulls_last("total_sold_quantity")], n, "rank_order", partition=["division"]
    )
    return ranked.select("division", "product_code", "product", "total_sold_quantity", "rank_order")


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the default parameters; tests compare each report with it.
CUSTOMER_MARKETS_SQL = """
SELECT DISTINCT market FROM dim_customer
WHERE customer = 'Vistamart' AND region = 'APAC'
"""

PRODUCT_COUNT_GROWTH_SQL = f"""
WITH c AS (
  SELECT count(DISTINCT product_code) FILTER (WHERE fiscal_year = 2020) AS n0,
         count(DISTINCT product_code) FILTER (WHERE fiscal_year = 2021) AS n1
  FROM fact_sales_monthly)
SELECT n0 AS unique_products_2020, n1 AS unique_products_2021,
       {ratio_sql('(n1 - n0) * 100', 'n0')} AS pct_change
FROM c
"""

SEGMENT_PRODUCT_COUNTS_SQL = """
SELECT segment, count(product) AS product_count FROM dim_product
GROUP BY segment ORDER BY product_count DESC, segment NULLS FIRST
"""

TOP_SEGMENT_GROWTH_SQL = """
WITH s AS (
  SELECT p.segment,
         count(DISTINCT f.product_code) FILTER (WHERE f.fiscal_year = 2020) AS c0,
         count(DISTINCT f.product_code) FILTER (WHERE f.fiscal_year = 2021) AS c1
  FROM fact_sales_monthly f JOIN dim_product p ON f.product_code = p.product_code
  GROUP BY p.segment)
SELECT segment, c0 AS product_count_2020, c1 AS product_count_2021, c1 - c0 AS difference
FROM s WHERE c0 > 0 AND c1 > 0 AND segment IS NOT NULL
ORDER BY difference DESC, segment LIMIT 1
"""

COST_EXTREMES_SQL = """
WITH j AS (
  SELECT c.product_code, p.product, c.manufacturing_cost
  FROM fact_manufacturing_cost c JOIN dim_product p ON c.product_code = p.product_code)
(SELECT * FROM j ORDER BY manufacturing_cost DESC NULLS LAST, product_code, product NULLS FIRST LIMIT 1)
UNION
(SELECT * FROM j ORDER BY manufacturing_cost ASC NULLS FIRST, product_code, product NULLS FIRST LIMIT 1)
"""

TOP_DISCOUNT_CUSTOMERS_SQL = """
SELECT d.customer_code, c.customer, d.pre_invoice_discount_pct AS average_discount_percentage
FROM fact_pre_invoice_deductions d JOIN dim_customer c ON d.customer_code = c.customer_code
WHERE c.market = 'India'
  AND d.pre_invoice_discount_pct > (SELECT avg(pre_invoice_discount_pct) FROM fact_pre_invoice_deductions)
ORDER BY d.pre_invoice_discount_pct DESC, d.customer_code, c.customer NULLS FIRST
LIMIT 5
"""

TOP_DISCOUNT_CUSTOMERS_BY_YEAR_SQL = """
SELECT d.customer_code, c.customer, d.pre_invoice_discount_pct AS average_discount_percentage
FROM fact_pre_invoice_deductions d JOIN dim_customer c ON d.customer_code = c.customer_code
WHERE c.market = 'India' AND d.fiscal_year = 2021
  AND d.pre_invoice_discount_pct > (
    SELECT avg(pre_invoice_discount_pct) FROM fact_pre_invoice_deductions WHERE fiscal_year = 2021)
ORDER BY d.pre_invoice_discount_pct DESC, d.customer_code, c.customer NULLS FIRST
LIMIT 5
"""

TOP_MEAN_DISCOUNT_CUSTOMERS_SQL = """
SELECT d.customer_code, c.customer, avg(d.pre_invoice_discount_pct) AS average_discount_percentage
FROM fact_pre_invoice_deductions d JOIN dim_customer c ON d.customer_code = c.customer_code
WHERE c.market = 'India' AND d.fiscal_year = 2021
GROUP BY d.customer_code, c.customer
ORDER BY average_discount_percentage DESC NULLS LAST, d.customer_code, c.customer NULLS FIRST
LIMIT 5
"""

CUSTOMER_MONTHLY_GROSS_SALES_SQL = """
SELECT strftime(s.date, '%B (%Y)') AS month, s.fiscal_year,
       round(sum(s.sold_quantity * g.gross_price), 2) AS gross_sales_amount
FROM fact_sales_monthly s
JOIN dim_customer c ON s.customer_code = c.customer_code
JOIN fact_gross_price g ON s.product_code = g.product_code
WHERE c.customer = 'Vistamart'
GROUP BY 1, 2
ORDER BY s.fiscal_year NULLS FIRST, min(s.date) NULLS FIRST
"""

CUSTOMER_MONTHLY_GROSS_SALES_YEAR_MATCHED_SQL = """
SELECT strftime(s.date, '%B (%Y)') AS month, s.fiscal_year,
       round(sum(s.sold_quantity * g.gross_price), 2) AS gross_sales_amount
FROM fact_sales_monthly s
JOIN dim_customer c ON s.customer_code = c.customer_code
JOIN fact_gross_price g ON s.product_code = g.product_code AND s.fiscal_year = g.fiscal_year
WHERE c.customer = 'Vistamart'
GROUP BY 1, 2
ORDER BY s.fiscal_year NULLS FIRST, min(s.date) NULLS FIRST
"""

FISCAL_QUARTER_UNITS_SQL = f"""
SELECT CASE
         WHEN date BETWEEN DATE '2019-09-01' AND DATE '2019-11-01' THEN 'Q1'
         WHEN date BETWEEN DATE '2019-12-01' AND DATE '2020-02-01' THEN 'Q2'
         WHEN date BETWEEN DATE '2020-03-01' AND DATE '2020-05-01' THEN 'Q3'
         WHEN date BETWEEN DATE '2020-06-01' AND DATE '2020-08-01' THEN 'Q4'
       END AS quarters,
       {ratio_sql('sum(sold_quantity)', '1000000')} AS total_sold_quantity_in_mln
FROM fact_sales_monthly WHERE fiscal_year = 2020
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
"""

FISCAL_QUARTER_UNITS_WHOLE_MONTHS_SQL = f"""
SELECT 'Q' || CAST(quarter(date + INTERVAL 4 MONTH) AS VARCHAR) AS quarters,
       {ratio_sql('sum(sold_quantity)', '1000000')} AS total_sold_quantity_in_mln
FROM fact_sales_monthly WHERE fiscal_year = 2020
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
"""

CHANNEL_SALES_SHARE_SQL = f"""
WITH t AS (
  SELECT c.channel, sum(s.sold_quantity * g.gross_price) AS total
  FROM fact_sales_monthly s
  JOIN dim_customer c ON s.customer_code = c.customer_code
  JOIN fact_gross_price g ON s.product_code = g.product_code
  WHERE s.fiscal_year = 2021
  GROUP BY c.channel)
SELECT channel, {ratio_sql('total', '1000000')} AS gross_sales_in_mln,
       {ratio_sql('total * 100', '(SELECT sum(total) FROM t)')} AS percentage
FROM t ORDER BY total DESC NULLS LAST, channel NULLS FIRST
"""

CHANNEL_SALES_SHARE_YEAR_MATCHED_SQL = f"""
WITH t AS (
  SELECT c.channel, sum(s.sold_quantity * g.gross_price) AS total
  FROM fact_sales_monthly s
  JOIN dim_customer c ON s.customer_code = c.customer_code
  JOIN fact_gross_price g ON s.product_code = g.product_code AND s.fiscal_year = g.fiscal_year
  WHERE s.fiscal_year = 2021
  GROUP BY c.channel)
SELECT channel, {ratio_sql('total', '1000000')} AS gross_sales_in_mln,
       {ratio_sql('total * 100', '(SELECT sum(total) FROM t)')} AS percentage
FROM t ORDER BY total DESC NULLS LAST, channel NULLS FIRST
"""

DIVISION_TOP_PRODUCTS_SQL = """
WITH u AS (
  SELECT p.division, s.product_code, p.product, sum(s.sold_quantity)::BIGINT AS total_sold_quantity
  FROM fact_sales_monthly s JOIN dim_product p ON s.product_code = p.product_code
  WHERE s.fiscal_year = 2021
  GROUP BY p.division, s.product_code, p.product),
r AS (
  SELECT *, rank() OVER (PARTITION BY division ORDER BY total_sold_quantity DESC NULLS LAST)::INTEGER AS rank_order
  FROM u)
SELECT * FROM r WHERE rank_order <= 3
"""
