"""Tables kept up to date from dated deliveries: customer history and current sales lines.

Both can be built from all deliveries at once or grow delivery by delivery,
with the same result, and loading a delivery again changes nothing.  A job
that stops part-way leaves the earlier table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import fiscal_year_of
from shelfwise.session import tune
from shelfwise.sources.schemas import CUSTOMER_DELIVERIES, DIM_CUSTOMER, SALES_CHANGES
from shelfwise.sources.tables import default_table_root, load_typed, switch_table, table_path

ATTRIBUTES = [c for c in DIM_CUSTOMER.names if c != "customer_code"]
HISTORY = "customer_history"
VERSIONS = "sales_line_versions"
CURRENT = "sales_current"


def _listed(deliveries: DataFrame) -> DataFrame:
    """One row per delivery and account: the one with the highest ``row_id``."""
    last = F.max_by(F.struct(*ATTRIBUTES), "row_id")
    return deliveries.groupBy("delivery_date", "customer_code").agg(last.alias("seen")).select("delivery_date", "customer_code", "seen.*")


def customer_history(deliveries: DataFrame) -> DataFrame:
    """Every account's versions with ``valid_from`` and ``valid_to``, from all ``deliveries`` of the customer list.

    A version lasts as long as consecutive deliveries list the account
    unchanged; ``valid_to`` is the first delivery that doesn't, NULL if there is none.
    """
    # One row per delivery; each names the one before and after it.
    by_date = Window.orderBy("delivery_date")
    dates = deliveries.select("delivery_date").distinct().select("delivery_date", F.lag("delivery_date").over(by_date).alias("_before"), F.lead("delivery_date").over(by_date).alias("_after"))
    account = Window.partitionBy("customer_code").orderBy("delivery_date")
    state = F.struct(*ATTRIBUTES)
    goes_on = F.lag("delivery_date").over(account).eqNullSafe(F.col("_before")) & F.lag(state).over(account).eqNullSafe(state)
    runs = _listed(deliveries).join(dates, "delivery_date").withColumn("_new", (~goes_on).cast("int")).withColumn("_run", F.sum("_new").over(account))
    spans = runs.groupBy("customer_code", "_run", *ATTRIBUTES).agg(F.min("delivery_date").alias("valid_from"), F.max_by("_after", "delivery_date").alias("valid_to"))
    return spans.select("customer_code", *ATTRIBUTES, "valid_from", "valid_to")


def add_delivery(history: DataFrame, delivery: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after the ``delivery`` of ``day``: changed and missing accounts end, changed and new ones begin.

    A delivery older than the latest change in ``history`` has been loaded before and changes nothing.
    """
    known = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if known and day < known:
        return history
    listed = _listed(delivery.where(F.col("delivery_date") == F.lit(day))).withColumnRenamed("delivery_date", "_day")
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ["customer_code", *ATTRIBUTES]]
    match = same[0]
    for test in same[1:]:
        match &= test
    open_rows = history.where("valid_to IS NULL")
    both = open_rows.alias("h").join(listed.alias("n"), F.col("h.customer_code") == F.col("n.customer_code"), "full").withColumn("_same", F.coalesce(match, F.lit(False)))
    kept = both.where("h.customer_code IS NOT NULL").select("h.customer_code", *[f"h.{c}" for c in ATTRIBUTES], "h.valid_from", F.when(~F.col("_same"), F.lit(day)).alias("valid_to"))
    begun = both.where("n.customer_code IS NOT NULL AND NOT _same").select("n.customer_code", *[f"n.{c}" for c in ATTRIBUTES], F.col("n._day").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return history.where("valid_to IS NOT NULL").unionByName(kept).unionByName(begun)


def accounts_at(history: DataFrame, day: dt.date) -> DataFrame:
    """The accounts as they were on ``day``."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).drop("valid_from", "valid_to")


def load_delivery(spark: SparkSession, delivery: DataFrame, day: dt.date, database: str = "sales", root: str | None = None) -> DataFrame:
    """Add the ``delivery`` of ``day`` to the table ``customer_history``, which begins with the first one."""
    full = f"`{database}`.`{HISTORY}`"
    history = spark.table(full) if spark.catalog.tableExists(full) else customer_history(delivery.limit(0))
    return switch_table(add_delivery(history, delivery, day), HISTORY, database, root or default_table_root(spark))


def customer_history_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all customer deliveries in ``root`` as table ``customer_history``."""
    deliveries = load_typed(tune(spark), table_path(root, "customer_deliveries"), CUSTOMER_DELIVERIES)
    return switch_table(customer_history(deliveries), HISTORY, "sales", default_table_root(spark))


def latest_versions(changes: DataFrame) -> DataFrame:
    """The counting version of each sales line: the latest loaded, of equally late ones that with the highest ``change_id``."""
    rest = [c for c in SALES_CHANGES.names if c not in ("line_id", "loaded_at", "change_id")]
    last = F.max_by(F.struct("change_id", "loaded_at", *rest), F.struct("loaded_at", "change_id"))
    return changes.groupBy("line_id").agg(last.alias("last")).select("line_id", "last.*").select(*SALES_CHANGES.names)


def current_sales(versions: DataFrame) -> DataFrame:
    """The sales lines that are not cancelled, with the fiscal year of their date."""
    columns = ["line_id", "change_id", "date", "product_code", "customer_code", "sold_quantity"]
    return versions.where("NOT cancelled").select(*columns, fiscal_year_of("date").alias("fiscal_year"))


def apply_changes(spark: SparkSession, changes: DataFrame, database: str = "sales", root: str | None = None, anew: bool = False) -> DataFrame:
    """Apply a piece of the feed to the table ``sales_current`` and return it; ``anew`` starts from an empty table.

    The counting version of every line, cancelled ones too, is kept in
    ``sales_line_versions``, so pieces may come in any order and more than once.
    """
    root, full = root or default_table_root(spark), f"`{database}`.`{VERSIONS}`"
    if not anew and spark.catalog.tableExists(full):
        changes = spark.table(full).unionByName(changes.select(*SALES_CHANGES.names))
    versions = switch_table(latest_versions(changes), VERSIONS, database, root)
    return switch_table(current_sales(versions), CURRENT, database, root)


def sales_changes_merge(spark: SparkSession, root: str) -> DataFrame:
    """Build the current sales from the whole feed in ``root``, in a database of their own."""
    changes = load_typed(tune(spark), table_path(root, "sales_changes"), SALES_CHANGES)
    return apply_changes(spark, changes, database="sales_feed", anew=True)


# What the jobs return, in DuckDB's SQL.
CUSTOMER_HISTORY_WRITE_SQL = """
WITH d AS (SELECT delivery_date, dense_rank() OVER (ORDER BY delivery_date) AS k FROM (SELECT DISTINCT delivery_date FROM customer_deliveries)),
l AS (
  SELECT c.*, d.k FROM customer_deliveries c JOIN d USING (delivery_date)
  QUALIFY row_number() OVER (PARTITION BY delivery_date, customer_code ORDER BY row_id DESC) = 1),
g AS (
  SELECT *, k - row_number() OVER (PARTITION BY customer_code, customer, platform, channel, market, region ORDER BY k) AS run FROM l)
SELECT customer_code, customer, platform, channel, market, region, min(delivery_date) AS valid_from,
       (SELECT delivery_date FROM d WHERE d.k = max(g.k) + 1) AS valid_to
FROM g GROUP BY customer_code, customer, platform, channel, market, region, run
"""

SALES_CHANGES_MERGE_SQL = """
SELECT line_id, change_id, date, product_code, customer_code, sold_quantity,
       CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS INT) AS fiscal_year
FROM (SELECT * FROM sales_changes QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC, change_id DESC) = 1)
WHERE NOT cancelled
"""
