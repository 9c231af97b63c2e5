"""Retail promotion reports: revenue and unit uplift per campaign, category,
city, product and promotion type.

Names in the promotion schema compare equal ignoring case and accents, so
campaigns, products, categories and cities that differ only that way merge
(both years of a recurring campaign form one row).  Every report first
sums the event table per id (campaign, store or product code) with an
ordinary hash aggregate, joins the small per-id totals to the dimensions,
and only then merges names under the case/accent-insensitive collation.
Money is base price x units, exact in 64-bit integers; it ignores the
promotion's own discount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import ci_ai, in_units_of, percent_change, units
from shelfwise.functions.sql_text import ci_key_sql, ratio_sql
from shelfwise.operators.ranking import merge_names, top_k, top_k_with_ties, with_rank
from shelfwise.sources.tables import PromotionTables

DEC2 = T.DecimalType(38, 2)
BEFORE = "quantity_sold_before_promo"
AFTER = "quantity_sold_after_promo"


def _price() -> Column:
    return F.col("base_price").cast(T.LongType())


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: units before/after and revenue before/after at base price."""
    return df.groupBy(*keys).agg(
        F.sum(units(BEFORE)).alias("before"),
        F.sum(units(AFTER)).alias("after"),
        F.sum(_price() * units(BEFORE)).alias("rev_before"),
        F.sum(_price() * units(AFTER)).alias("rev_after"),
    )


def _per_campaign(p: PromotionTables) -> DataFrame:
    totals = _sums(p.events, ["campaign_id"])
    return totals.join(p.campaigns.select("campaign_id", "campaign_name"), "campaign_id")


def high_value_promotions(
    p: PromotionTables, min_price: int = 500, promo_type: str = "BOGOF", distinct: bool = False
) -> DataFrame:
    """Events of one promotion type priced strictly above ``min_price``, dearest first.

    One row per event, so a product repeats once per event; ``distinct=True``
    keeps one row per (name, price, type).
    """
    ev = p.events.where((F.col("base_price") > min_price) & (ci_ai("promo_type") == F.lit(promo_type)))
    out = ev.join(p.products.select("product_code", "product_name"), "product_code").select(
        "product_name", "base_price", "promo_type"
    )
    if distinct:
        out = out.distinct()
    return out.orderBy(F.desc("base_price"), F.asc("product_name"))


def city_store_counts(p: PromotionTables) -> DataFrame:
    """Stores per city, largest first."""
    per_city = p.stores.groupBy("city").agg(F.count("store_id").alias("n"))
    merged = merge_names(per_city, ["city"], [F.sum("n").alias("store_count")])
    return merged.orderBy(F.desc("store_count"), F.asc("city"))


def campaign_revenue_millions(p: PromotionTables, unit: int = 1_000_000) -> DataFrame:
    """Revenue at base price before and during each campaign, in ``unit``s to 2 places."""
    merged = merge_names(
        _per_campaign(p),
        ["campaign_name"],
        [F.sum("rev_before").alias("rb"), F.sum("rev_after").alias("ra")],
    )
    return merged.select(
        "campaign_name",
        in_units_of("rb", unit).cast(DEC2).alias("total_revenue_before_promotion"),
        in_units_of("ra", unit).cast(DEC2).alias("total_revenue_after_promotion"),
    )


def category_isu(p: PromotionTables, campaign: str = "Festival of Lights") -> DataFrame:
    """Incremental sold units (ISU%) per category in one campaign, ranked.

    ISU% = (after - before) / before x 100, exact, to 2 places; the rank is
    on the unrounded ratio, highest first, with a zero base (NULL ratio)
    last.  All campaigns with the given name (ignoring case and accents)
    count together.
    """
    ids = p.campaigns.where(ci_ai("campaign_name") == F.lit(campaign)).select("campaign_id", "campaign_name")
    per_code = _sums(p.events.join(ids.select("campaign_id"), "campaign_id", "left_semi"), ["campaign_id", "product_code"])
    joined = per_code.join(ids, "campaign_id").join(
        p.products.select("product_code", "category"), "product_code"
    )
    per_cat = merge_names(
        joined, ["category", "campaign_name"], [F.sum("before").alias("b"), F.sum("after").alias("a")]
    )
    ratio = F.try_divide((F.col("a") - F.col("b")).cast(T.DecimalType(24, 4)), F.col("b").cast(T.DecimalType(24, 4)))
    ranked = with_rank(per_cat.withColumn("_ratio", ratio), [F.desc_nulls_last("_ratio")], "rank_order")
    return ranked.select(
        "category",
        "campaign_name",
        percent_change("a", "b").cast(DEC2).alias("isu%"),
        "rank_order",
    ).orderBy("rank_order", "category")


def category_isu_second(p: PromotionTables, campaign: str = "Harvest Fest") -> DataFrame:
    """``category_isu`` for the second festival campaign."""
    return category_isu(p, campaign)


def top_products_by_ir(p: PromotionTables, n: int = 5) -> DataFrame:
    """Top product names by incremental revenue (IR%) over all campaigns.

    IR% = (revenue after - revenue before) / revenue before x 100, exact, to
    2 places; the top ``n`` are taken on the rounded value, ties to the
    smallest name and category.
    """
    per_code = _sums(p.events, ["product_code"]).join(
        p.products.select("product_code", "product_name", "category"), "product_code"
    )
    merged = merge_names(
        per_code,
        ["product_name", "category"],
        [F.sum("rev_before").alias("rb"), F.sum("rev_after").alias("ra")],
    )
    out = merged.select("product_name", "category", percent_change("ra", "rb").cast(DEC2).alias("ir%"))
    return top_k(out, [F.desc_nulls_last("ir%"), F.asc("product_name"), F.asc("category")], n)


def campaign_uplift(p: PromotionTables) -> DataFrame:
    """Units before and during each campaign, and the uplift (may be negative)."""
    merged = merge_names(
        _per_campaign(p),
        ["campaign_name"],
        [F.sum("before").alias("total_before"), F.sum("after").alias("total_after")],
    )
    return merged.withColumn("uplift", F.col("total_after") - F.col("total_before"))


def promo_type_uplift(p: PromotionTables) -> DataFrame:
    """Unit uplift per promotion type, largest first; a NULL type is its own row."""
    per_type = _sums(p.events, ["promo_type"])
    merged = merge_names(
        per_type, ["promo_type"], [(F.sum("after") - F.sum("before")).alias("total_uplift")]
    )
    return merged.orderBy(F.desc_nulls_last("total_uplift"), F.asc_nulls_first("promo_type"))


def top_categories_after_promo(p: PromotionTables, n: int = 5) -> DataFrame:
    """Top ``n`` categories by units sold during campaigns; ties to the smallest name."""
    per_code = _sums(p.events, ["product_code"]).join(
        p.products.select("product_code", "category"), "product_code"
    )
    merged = merge_names(per_code, ["category"], [F.sum("after").alias("total_after")])
    return top_k(merged, [F.desc_nulls_last("total_after"), F.asc("category")], n)


def city_uplift(p: PromotionTables) -> DataFrame:
    """Unit uplift per store city over all campaigns, largest first."""
    per_store = _sums(p.events, ["store_id"]).join(p.stores, "store_id")
    merged = merge_names(per_store, ["city"], [(F.sum("after") - F.sum("before")).alias("uplift")])
    return merged.orderBy(F.desc_nulls_last("uplift"), F.asc("city"))


def campaign_revenue_uplift(p: PromotionTables, fix_uplift: bool = False) -> DataFrame:
    """Revenue during and before each campaign and the revenue uplift.

    By default the uplift is the sum over events of
    ``base_price x units after - units before``: units before are subtracted
    unpriced, which is the figure the original report prints.
    ``fix_uplift=True`` gives revenue after minus revenue before.
    """
    ev = p.events
    if fix_uplift:
        lift = _price() * (units(AFTER) - units(BEFORE))
    else:
        lift = _price() * units(AFTER) - units(BEFORE)
    per_id = ev.groupBy("campaign_id").agg(
        F.sum(_price() * units(AFTER)).alias("ra"),
        F.sum(_price() * units(BEFORE)).alias("rb"),
        F.sum(lift).alias("lift"),
    )
    merged = merge_names(
        per_id.join(p.campaigns.select("campaign_id", "campaign_name"), "campaign_id"),
        ["campaign_name"],
        [F.sum("ra").alias("ra"), F.sum("rb").alias("rb"), F.sum("lift").alias("lift")],
    )
    return merged.select(
        "campaign_name",
        F.col("ra").cast(DEC2).alias("revenue_after"),
        F.col("rb").cast(DEC2).alias("revenue_before"),
        F.col("lift").cast(DEC2).alias("revenue_uplift"),
    )


def _per_product_campaign(p: PromotionTables) -> DataFrame:
    per_ids = _sums(p.events, ["product_code", "campaign_id"])
    joined = per_ids.join(p.products.select("product_code", "product_name"), "product_code").join(
        p.campaigns.select("campaign_id", "campaign_name"), "campaign_id"
    )
    return merge_names(
        joined,
        ["product_name", "campaign_name"],
        [
            F.sum("before").alias("before_qty"),
            F.sum("after").alias("after_qty"),
            F.sum("rev_after").alias("rev_after"),
        ],
    )


def product_campaign_summary(p: PromotionTables) -> DataFrame:
    """Units before, during, uplift and revenue during, per product name and campaign."""
    return _per_product_campaign(p).select(
        "product_name",
        "campaign_name",
        "before_qty",
        "after_qty",
        (F.col("after_qty") - F.col("before_qty")).alias("uplift"),
        F.col("rev_after").cast(DEC2).alias("revenue_after"),
    )


def campaign_top_products(p: PromotionTables, n: int = 5, show_after: bool = False) -> DataFrame:
    """Product names ranked ``n`` or better in each campaign by units during it; ties kept.

    By default ``total_qty`` shows the units *before* the campaign while the
    rank uses units during it, as the original report does;
    ``show_after=True`` shows the ranking sum.
    """
    ranked = top_k_with_ties(
        _per_product_campaign(p), [F.desc_nulls_last("after_qty")], n, "rnk", partition=[ci_ai("campaign_name")]
    )
    shown = "after_qty" if show_after else "before_qty"
    return ranked.select("product_name", "campaign_name", F.col(shown).alias("total_qty"), "rnk")


def store_ir_ranking(p: PromotionTables, n: int = 10) -> DataFrame:
    """Stores ranked ``n`` or better by incremental revenue over all campaigns; ties kept."""
    per_store = p.events.groupBy("store_id").agg(
        F.sum(_price() * (units(AFTER) - units(BEFORE))).alias("incremental_revenue")
    )
    joined = per_store.join(p.stores.select("store_id", "city"), "store_id")
    ranked = top_k_with_ties(joined, [F.desc_nulls_last("incremental_revenue")], n, "rank_order")
    return ranked.select("store_id", "city", "incremental_revenue", "rank_order")


def product_price_changes(p: PromotionTables) -> DataFrame:
    """Promoted products whose base price differs between their events."""
    per_code = p.events.groupBy("product_code").agg(
        F.min("base_price").alias("min_price"),
        F.max("base_price").alias("max_price"),
        F.count_distinct("base_price").alias("price_count"),
        F.count_distinct("campaign_id").alias("campaign_count"),
    )
    changed = per_code.where(F.col("price_count") > 1)
    return changed.join(p.products.select("product_code", "product_name"), "product_code").select(
        "product_code", "product_name", "min_price", "max_price", "price_count", "campaign_count"
    )


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the default parameters; tests compare each report with it.  Names merge
# on lower-cased, accent-stripped text and are shown as their smallest
# spelling.
_B = "e.quantity_sold_before_promo::BIGINT"
_A = "e.quantity_sold_after_promo::BIGINT"
_P = "e.base_price::BIGINT"

HIGH_VALUE_PROMOTIONS_SQL = f"""
SELECT p.product_name, e.base_price, e.promo_type
FROM fact_events e JOIN dim_products p ON e.product_code = p.product_code
WHERE e.base_price > 500 AND {ci_key_sql('e.promo_type')} = 'bogof'
ORDER BY e.base_price DESC, p.product_name
"""

CITY_STORE_COUNTS_SQL = f"""
SELECT min(city) AS city, count(store_id) AS store_count FROM dim_stores
GROUP BY {ci_key_sql('city')} ORDER BY store_count DESC, city
"""

CAMPAIGN_REVENUE_MILLIONS_SQL = f"""
WITH t AS (
  SELECT min(c.campaign_name) AS campaign_name, sum({_B} * {_P}) AS rb, sum({_A} * {_P}) AS ra
  FROM fact_events e JOIN dim_campaigns c ON e.campaign_id = c.campaign_id
  GROUP BY {ci_key_sql('c.campaign_name')})
SELECT campaign_name, {ratio_sql('rb', '1000000')} AS total_revenue_before_promotion,
       {ratio_sql('ra', '1000000')} AS total_revenue_after_promotion
FROM t
"""


def _category_isu_sql(campaign: str) -> str:
    return f"""
WITH t AS (
  SELECT min(p.category) AS category, min(c.campaign_name) AS campaign_name,
         sum({_B}) AS b, sum({_A}) AS a
  FROM fact_events e
  JOIN dim_products p ON e.product_code = p.product_code
  JOIN dim_campaigns c ON e.campaign_id = c.campaign_id
  WHERE {ci_key_sql('c.campaign_name')} = {ci_key_sql(repr(campaign))}
  GROUP BY {ci_key_sql('p.category')})
SELECT category, campaign_name, {ratio_sql('(a - b) * 100', 'b')} AS "isu%",
       rank() OVER (ORDER BY (a - b) / NULLIF(b, 0) DESC NULLS LAST)::INTEGER AS rank_order
FROM t ORDER BY rank_order, category
"""


CATEGORY_ISU_SQL = _category_isu_sql("Festival of Lights")
CATEGORY_ISU_SECOND_SQL = _category_isu_sql("Harvest Fest")

TOP_PRODUCTS_BY_IR_SQL = f"""
WITH t AS (
  SELECT min(p.product_name) AS product_name, min(p.category) AS category,
         sum({_B} * {_P}) AS rb, sum({_A} * {_P}) AS ra
  FROM fact_events e JOIN dim_products p ON e.product_code = p.product_code
  GROUP BY {ci_key_sql('p.product_name')}, {ci_key_sql('p.category')})
SELECT product_name, category, {ratio_sql('(ra - rb) * 100', 'rb')} AS "ir%"
FROM t ORDER BY 3 DESC NULLS LAST, 1, 2 LIMIT 5
"""

CAMPAIGN_UPLIFT_SQL = f"""
SELECT min(c.campaign_name) AS campaign_name, sum({_B})::BIGINT AS total_before,
       sum({_A})::BIGINT AS total_after, (sum({_A}) - sum({_B}))::BIGINT AS uplift
FROM fact_events e JOIN dim_campaigns c ON e.campaign_id = c.campaign_id
GROUP BY {ci_key_sql('c.campaign_name')}
"""

PROMO_TYPE_UPLIFT_SQL = f"""
SELECT min(e.promo_type) AS promo_type, (sum({_A}) - sum({_B}))::BIGINT AS total_uplift
FROM fact_events e GROUP BY {ci_key_sql('e.promo_type')}
ORDER BY total_uplift DESC NULLS LAST, promo_type NULLS FIRST
"""

TOP_CATEGORIES_AFTER_PROMO_SQL = f"""
SELECT min(p.category) AS category, sum({_A})::BIGINT AS total_after
FROM fact_events e JOIN dim_products p ON e.product_code = p.product_code
GROUP BY {ci_key_sql('p.category')} ORDER BY total_after DESC NULLS LAST, category LIMIT 5
"""

CITY_UPLIFT_SQL = f"""
SELECT min(s.city) AS city, (sum({_A}) - sum({_B}))::BIGINT AS uplift
FROM fact_events e JOIN dim_stores s ON e.store_id = s.store_id
GROUP BY {ci_key_sql('s.city')} ORDER BY uplift DESC NULLS LAST, city
"""

CAMPAIGN_REVENUE_UPLIFT_SQL = f"""
SELECT min(c.campaign_name) AS campaign_name,
       CAST(sum({_P} * {_A}) AS DECIMAL(38,2)) AS revenue_after,
       CAST(sum({_P} * {_B}) AS DECIMAL(38,2)) AS revenue_before,
       CAST(sum({_P} * {_A} - {_B}) AS DECIMAL(38,2)) AS revenue_uplift
FROM fact_events e JOIN dim_campaigns c ON e.campaign_id = c.campaign_id
GROUP BY {ci_key_sql('c.campaign_name')}
"""

CAMPAIGN_REVENUE_UPLIFT_CORRECTED_SQL = f"""
SELECT min(c.campaign_name) AS campaign_name,
       CAST(sum({_P} * {_A}) AS DECIMAL(38,2)) AS revenue_after,
       CAST(sum({_P} * {_B}) AS DECIMAL(38,2)) AS revenue_before,
       CAST(sum({_P} * ({_A} - {_B})) AS DECIMAL(38,2)) AS revenue_uplift
FROM fact_events e JOIN dim_campaigns c ON e.campaign_id = c.campaign_id
GROUP BY {ci_key_sql('c.campaign_name')}
"""

_PRODUCT_CAMPAIGN = f"""
  SELECT min(p.product_name) AS product_name, min(c.campaign_name) AS campaign_name,
         sum({_B})::BIGINT AS before_qty, sum({_A})::BIGINT AS after_qty, sum({_P} * {_A}) AS rev_after
  FROM fact_events e
  JOIN dim_products p ON e.product_code = p.product_code
  JOIN dim_campaigns c ON e.campaign_id = c.campaign_id
  GROUP BY {ci_key_sql('p.product_name')}, {ci_key_sql('c.campaign_name')}"""

PRODUCT_CAMPAIGN_SUMMARY_SQL = f"""
WITH t AS ({_PRODUCT_CAMPAIGN})
SELECT product_name, campaign_name, before_qty, after_qty, after_qty - before_qty AS uplift,
       CAST(rev_after AS DECIMAL(38,2)) AS revenue_after
FROM t
"""

CAMPAIGN_TOP_PRODUCTS_SQL = f"""
WITH t AS ({_PRODUCT_CAMPAIGN}),
r AS (
  SELECT product_name, campaign_name, before_qty AS total_qty,
         rank() OVER (PARTITION BY {ci_key_sql('campaign_name')} ORDER BY after_qty DESC NULLS LAST)::INTEGER AS rnk
  FROM t)
SELECT * FROM r WHERE rnk <= 5
"""

CAMPAIGN_TOP_PRODUCTS_UNITS_AFTER_SQL = f"""
WITH t AS ({_PRODUCT_CAMPAIGN}),
r AS (
  SELECT product_name, campaign_name, after_qty AS total_qty,
         rank() OVER (PARTITION BY {ci_key_sql('campaign_name')} ORDER BY after_qty DESC NULLS LAST)::INTEGER AS rnk
  FROM t)
SELECT * FROM r WHERE rnk <= 5
"""

STORE_IR_RANKING_SQL = f"""
WITH t AS (
  SELECT e.store_id, s.city, sum({_P} * ({_A} - {_B}))::BIGINT AS incremental_revenue
  FROM fact_events e JOIN dim_stores s ON e.store_id = s.store_id
  GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (ORDER BY incremental_revenue DESC NULLS LAST)::INTEGER AS rank_order FROM t)
SELECT * FROM r WHERE rank_order <= 10
"""

PRODUCT_PRICE_CHANGES_SQL = """
WITH t AS (
  SELECT product_code, min(base_price) AS min_price, max(base_price) AS max_price,
         count(DISTINCT base_price) AS price_count, count(DISTINCT campaign_id) AS campaign_count
  FROM fact_events GROUP BY product_code HAVING count(DISTINCT base_price) > 1)
SELECT t.product_code, p.product_name, t.min_price, t.max_price, t.price_count, t.campaign_count
FROM t JOIN dim_products p ON t.product_code = p.product_code
"""
