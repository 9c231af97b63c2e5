"""Jobs that write tables: typed loads, enriched fact tables, cleaned and
de-duplicated copies, monthly roll-ups and rate-table merges.

Every job overwrites its outputs in one write per table, so running it
again, or after a stop part-way, leaves the same tables.  Tables go to
``root/database/name`` (default root: under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import any_null, month_start, units
from shelfwise.operators.joins import salted_join
from shelfwise.plans.promotion_checks import EVENT_COLUMNS, check_promotion_constraints
from shelfwise.plans.quality import SALES_COLUMNS, SPAN_END, SPAN_START
from shelfwise.session import new_run_dir
from shelfwise.sources.tables import (
    PromotionTables,
    SalesTables,
    default_table_root,
    replace_table,
)


class ConstraintViolation(Exception):
    """Raised when a table breaks a declared rule and must not be written."""


def _row_counts(spark: SparkSession, db: str, names: list[str], label: str) -> DataFrame:
    """One row per written table with its row count, read back from the table."""
    out = None
    for n in names:
        part = spark.table(f"`{db}`.`{n}`").agg(
            F.lit(n).alias(label), F.count(F.lit(1)).alias("rows_loaded")
        )
        out = part if out is None else out.unionByName(part)
    return out


def load_sales_tables(
    spark: SparkSession, t: SalesTables, database: str = "sales", root: str | None = None
) -> DataFrame:
    """Write the six sales tables unchanged under their declared types.

    No rule is declared for them, so nothing is cleaned.  The sales table is
    partitioned by fiscal year so that a one-year report reads one folder.
    """
    root = root or default_table_root(spark)
    for name, df in t.as_dict().items():
        part = ("fiscal_year",) if name == "fact_sales_monthly" else ()
        replace_table(df, name, database, root, partition_by=part)
    return _row_counts(spark, database, list(t.as_dict()), "table_name")


def load_promotion_tables(
    spark: SparkSession, p: PromotionTables, database: str = "retail_events", root: str | None = None
) -> DataFrame:
    """Validate the declared rules, then write the four promotion tables unchanged.

    The rule check is one job whose result is at most one row per declared
    rule; if any rule is broken nothing is written and the job fails.
    """
    broken = check_promotion_constraints(p).where(F.col("violations") > 0).collect()
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in broken)
        raise ConstraintViolation(f"promotion tables break declared rules: {detail}")
    root = root or default_table_root(spark)
    for name, df in p.as_dict().items():
        replace_table(df, name, database, root)
    return _row_counts(spark, database, list(p.as_dict()), "table_name")


def _rate_lists(rates: DataFrame, code: str, year: str, rate: str) -> DataFrame:
    """(code, list named like ``rate``): all rows of each code as (year, rate)."""
    return rates.groupBy(code).agg(F.collect_list(F.struct(F.col(year).alias("year"), F.col(rate).alias("rate"))).alias(rate))


def _of_its_year(sales: DataFrame, rate: str) -> DataFrame:
    """``sales`` with the list ``rate`` replaced by its rates of the sale's year, one row for each; NULL if there is none."""
    same = F.filter(rate, lambda r: r["year"] == F.col("fiscal_year"))
    return sales.withColumn(rate, F.explode_outer(F.transform(same, lambda r: r["rate"])))


def enrich_sales(t: SalesTables) -> DataFrame:
    """Every sales row with customer, product and year-matched rates attached.

    Every sale is kept; a rate key with k rows repeats the sale k times.  What
    belongs to an account or a product, yearly rates included, is brought
    together first, so the sales are joined twice and not once per table.
    """
    discounts = _rate_lists(t.discount, "customer_code", "fiscal_year", "pre_invoice_discount_pct")
    accounts = t.customer.select("customer_code", "customer", "channel", "market").join(discounts, "customer_code", "full")
    products = t.product.select("product_code", "product", "division", "segment")
    for rates in (_rate_lists(t.price, "product_code", "fiscal_year", "gross_price"), _rate_lists(t.cost, "product_code", "cost_year", "manufacturing_cost")):
        products = products.join(rates, "product_code", "full")
    joined = _of_its_year(t.sales.join(accounts, "customer_code", "left"), "pre_invoice_discount_pct").join(products, "product_code", "left")
    joined = _of_its_year(_of_its_year(joined, "gross_price"), "manufacturing_cost")
    return joined.select(
        *SALES_COLUMNS,
        "customer",
        "channel",
        "market",
        "product",
        "division",
        "segment",
        "gross_price",
        "manufacturing_cost",
        "pre_invoice_discount_pct",
        (units("sold_quantity") * F.col("gross_price")).cast(T.DecimalType(27, 4)).alias("gross_sales_amount"),
    )


def sales_enriched_write(
    spark: SparkSession, t: SalesTables, database: str = "sales", root: str | None = None
) -> DataFrame:
    """Write ``enrich_sales`` as table ``sales_enriched``, partitioned by fiscal year."""
    return replace_table(
        enrich_sales(t), "sales_enriched", database, root or default_table_root(spark), partition_by=("fiscal_year",)
    )


def enrich_events(p: PromotionTables) -> DataFrame:
    """Every event row with city, campaign and product details and revenue at list price."""
    price = F.col("base_price").cast(T.LongType())
    joined = (
        p.events.join(p.stores.select("store_id", "city"), "store_id", "left")
        .join(p.campaigns, "campaign_id", "left")
        .join(p.products.select("product_code", "product_name", "category"), "product_code", "left")
    )
    return joined.select(
        *EVENT_COLUMNS,
        "city",
        "campaign_name",
        "start_date",
        "end_date",
        "product_name",
        "category",
        (price * units("quantity_sold_before_promo")).alias("revenue_before"),
        (price * units("quantity_sold_after_promo")).alias("revenue_after"),
    )


def events_enriched_write(
    spark: SparkSession, p: PromotionTables, database: str = "retail_events", root: str | None = None
) -> DataFrame:
    """Write ``enrich_events`` as table ``events_enriched``.

    Not partitioned: folder names cannot tell an empty campaign id from NULL.
    """
    return replace_table(enrich_events(p), "events_enriched", database, root or default_table_root(spark))


def events_dedup_write(
    spark: SparkSession, p: PromotionTables, database: str = "retail_events", root: str | None = None
) -> DataFrame:
    """Write the distinct event rows (all eight columns, NULLs equal) as ``events_dedup``.

    Rows that differ in any column all stay, so conflicting events remain
    for review.
    """
    return replace_table(p.events.distinct(), "events_dedup", database, root or default_table_root(spark))


def monthly_grain_rollup(t: SalesTables) -> DataFrame:
    """Sales collapsed to month x product x customer x fiscal year, with source row counts."""
    return t.sales.groupBy(
        month_start("date").alias("month"), "product_code", "customer_code", "fiscal_year"
    ).agg(F.sum(units()).alias("sold_quantity"), F.count(F.lit(1)).alias("source_rows"))


def sales_monthly_grain_rollup(
    spark: SparkSession, t: SalesTables, database: str = "sales", root: str | None = None
) -> DataFrame:
    """Write ``monthly_grain_rollup`` as table ``sales_monthly``, partitioned by fiscal year."""
    return replace_table(
        monthly_grain_rollup(t), "sales_monthly", database, root or default_table_root(spark), partition_by=("fiscal_year",)
    )


# Extra copies of one row that are written out at a time.
COPIES_PER_RUN = 100_000

REJECT_REASONS = ["null_field", "out_of_range", "non_positive", "unknown_product", "duplicate"]


def tag_sales(t: SalesTables, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Each distinct sales row once, with ``reason`` (NULL: valid) and its number of ``copies``.

    A row's reason is the first failing test in the order of
    ``REJECT_REASONS``.  Known product codes are a distinct list joined to the
    sales, never collected.
    """
    known = t.product.select("product_code").where(F.col("product_code").isNotNull()).distinct()
    flagged = salted_join(t.sales, known.withColumn("_known", F.lit(True)), ["product_code"], SALES_COLUMNS, keep_salt=True)
    d, q = F.col("date"), F.col("sold_quantity")
    reason = (
        F.when(any_null(*SALES_COLUMNS), "null_field")
        .when(~d.between(F.lit(start), F.lit(end)), "out_of_range")
        .when(q <= 0, "non_positive")
        .when(F.col("_known").isNull(), "unknown_product")
    )
    # Equal rows have one salt, so with it the rows are grouped where the join has put them.
    return flagged.groupBy(*SALES_COLUMNS, "_salt", reason.alias("reason")).agg(F.count(F.lit(1)).alias("copies")).drop("_salt")


def split_clean_sales(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of ``tag_sales``: valid rows once each, and every other row with its reason.

    Extra copies of a valid row go to quarantine as ``duplicate``, so clean
    plus quarantined rows equal the input rows.
    """
    valid = F.col("reason").isNull()
    rejected = tagged.withColumn("_n", F.col("copies") - valid.cast("long")).where("_n > 0")
    # Copies are written out in runs, so a row repeated very often needs no huge array.
    run, columns = F.lit(COPIES_PER_RUN), [*SALES_COLUMNS, F.coalesce("reason", F.lit("duplicate")).alias("reason")]
    runs = rejected.select(*columns, "_n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), run)).alias("_from"))
    copies = runs.select(*SALES_COLUMNS, "reason", F.explode(F.sequence("_from", F.least(F.col("_from") + run - 1, F.col("_n")))).alias("_copy"))
    return tagged.where(valid).select(*SALES_COLUMNS), copies.drop("_copy")


def sales_clean_write(
    spark: SparkSession, t: SalesTables, database: str = "sales", root: str | None = None
) -> DataFrame:
    """Write ``sales_clean`` and ``sales_quarantine``; returns the clean table.

    The sales are read, joined and grouped once; both tables come from that written step.
    """
    root = root or default_table_root(spark)
    path = new_run_dir(spark, "tagged-sales")
    tag_sales(t).write.parquet(path)
    clean, quarantine = split_clean_sales(spark.read.parquet(path))
    replace_table(quarantine, "sales_quarantine", database, root, partition_by=("reason",))
    return replace_table(clean, "sales_clean", database, root, partition_by=("fiscal_year",))


RATE_TABLES = {
    "fact_gross_price": (["product_code", "fiscal_year"], "gross_price"),
    "fact_manufacturing_cost": (["product_code", "cost_year"], "manufacturing_cost"),
    "fact_pre_invoice_deductions": (["customer_code", "fiscal_year"], "pre_invoice_discount_pct"),
}


def upsert_rates(current: DataFrame, batch: DataFrame, keys: list[str], rate: str) -> DataFrame:
    """Merge ``batch`` into ``current`` so each key keeps exactly one rate.

    A key present in the batch takes the batch's rate; other keys keep their
    current rate.  Where one side repeats a key, a non-NULL rate wins over
    NULL and the highest rate over lower ones, so the result does not
    depend on row order.  One aggregation, no window and no driver loop.
    """
    both = current.select(*keys, rate, F.lit(0).alias("_src")).unionByName(
        batch.select(*keys, rate, F.lit(1).alias("_src"))
    )
    best = both.groupBy(*keys).agg(
        F.max(F.struct(F.col("_src"), F.col(rate).isNotNull().alias("_has"), F.col(rate))).alias("_best")
    )
    return best.select(*keys, F.col(f"_best.{rate}").alias(rate))


def rate_table_upsert(
    spark: SparkSession,
    t: SalesTables,
    batches: dict[str, DataFrame],
    database: str = "sales",
    root: str | None = None,
) -> DataFrame:
    """Merge each batch into its rate table and write the result back as a named table.

    ``batches`` maps a rate table name to its new rows.  Returns every
    merged row of the three tables as (table_name, entity_code, year, rate).
    """
    root = root or default_table_root(spark)
    tables = t.as_dict()
    out = None
    for name, (keys, rate) in RATE_TABLES.items():
        cur = tables[name]
        merged = upsert_rates(cur, batches[name], keys, rate) if name in batches else upsert_rates(
            cur, cur.limit(0), keys, rate
        )
        # Freeze the merge before overwriting: the current rows may come
        # from the very table being replaced.
        written = replace_table(merged.checkpoint(eager=True), name, database, root)
        part = written.select(
            F.lit(name).alias("table_name"),
            F.col(keys[0]).cast("string").alias("entity_code"),
            F.col(keys[1]).alias("year"),
            F.col(rate).cast(T.DecimalType(15, 4)).alias("rate"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the rows each job writes; tests compare the written tables with it.
def _counts_sql(names: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, count(*) AS rows_loaded FROM {n}" for n in names
    )


LOAD_SALES_TABLES_SQL = _counts_sql(
    [
        "dim_customer",
        "dim_product",
        "fact_sales_monthly",
        "fact_gross_price",
        "fact_manufacturing_cost",
        "fact_pre_invoice_deductions",
    ]
)

LOAD_PROMOTION_TABLES_SQL = _counts_sql(["dim_campaigns", "dim_products", "dim_stores", "fact_events"])

SALES_ENRICHED_WRITE_SQL = """
SELECT s.date, s.product_code, s.customer_code, s.sold_quantity, s.fiscal_year,
       c.customer, c.channel, c.market, p.product, p.division, p.segment,
       g.gross_price, m.manufacturing_cost, d.pre_invoice_discount_pct,
       CAST(s.sold_quantity * g.gross_price AS DECIMAL(27,4)) AS gross_sales_amount
FROM fact_sales_monthly s
LEFT JOIN dim_customer c ON s.customer_code = c.customer_code
LEFT JOIN dim_product p ON s.product_code = p.product_code
LEFT JOIN fact_gross_price g ON s.product_code = g.product_code AND s.fiscal_year = g.fiscal_year
LEFT JOIN fact_manufacturing_cost m ON s.product_code = m.product_code AND s.fiscal_year = m.cost_year
LEFT JOIN fact_pre_invoice_deductions d ON s.customer_code = d.customer_code AND s.fiscal_year = d.fiscal_year
"""

EVENTS_ENRICHED_WRITE_SQL = """
SELECT e.*, s.city, c.campaign_name, c.start_date, c.end_date, p.product_name, p.category,
       e.base_price::BIGINT * e.quantity_sold_before_promo AS revenue_before,
       e.base_price::BIGINT * e.quantity_sold_after_promo AS revenue_after
FROM fact_events e
LEFT JOIN dim_stores s ON e.store_id = s.store_id
LEFT JOIN dim_campaigns c ON e.campaign_id = c.campaign_id
LEFT JOIN dim_products p ON e.product_code = p.product_code
"""

EVENTS_DEDUP_WRITE_SQL = "SELECT DISTINCT * FROM fact_events"

SALES_MONTHLY_GRAIN_ROLLUP_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, product_code, customer_code, fiscal_year,
       sum(sold_quantity)::BIGINT AS sold_quantity, count(*) AS source_rows
FROM fact_sales_monthly GROUP BY 1, 2, 3, 4
"""

SALES_CLEAN_WRITE_SQL = """
SELECT DISTINCT date, product_code, customer_code, sold_quantity, fiscal_year
FROM fact_sales_monthly
WHERE date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL
  AND sold_quantity IS NOT NULL AND fiscal_year IS NOT NULL
  AND date BETWEEN DATE '2019-09-01' AND DATE '2021-08-31'
  AND sold_quantity > 0
  AND product_code IN (SELECT product_code FROM dim_product)
"""
