"""Customer accounts in four segments by volume, regularity and breadth of buying.

The segments are those of k-means, from two fixed starts: four equally large
groups by units, and the accounts that lie farthest apart.  The tighter result
counts, so a rerun gives the same segments and they are never looser than
those groups.  Each turn is one aggregation over the accounts; only the four
centres return to the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start, units
from shelfwise.session import new_run_dir, tune
from shelfwise.sources.tables import SalesTables

SEGMENTS = 4
MEASURES = ["volume", "regularity", "breadth"]
# Share of the accounts that may still change their segment when the turns end.
SETTLED = 0.005


def customer_activity(sales: DataFrame) -> DataFrame:
    """(customer_code, units, active_months, products) of accounts with sales of more than 0 units."""
    bought = sales.where("sold_quantity > 0 AND customer_code IS NOT NULL")
    # First one row per account, month and product, so that no account's sales meet in one task.
    items = bought.groupBy("customer_code", month_start("date").alias("month"), "product_code").agg(F.sum(units()).alias("units"))
    return items.groupBy("customer_code").agg(F.sum("units").alias("units"), F.count_distinct("month").alias("active_months"), F.count_distinct("product_code").alias("products"))


def scale_measures(activity: DataFrame) -> DataFrame:
    """``activity`` with ln(units), months and products scaled to mean 0 and deviation 1; a constant measure is 0."""
    raw = {"volume": F.ln("units"), "regularity": F.col("active_months"), "breadth": F.col("products")}
    seen = activity.agg(*[f(c).alias(f"{m}_{n}") for m, c in raw.items() for n, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    scaled = [((c - seen[f"{m}_mean"]) / seen[f"{m}_dev"] if seen[f"{m}_dev"] else F.lit(0.0)).alias(m) for m, c in raw.items()]
    return activity.select("*", *scaled)


def _nearest(centres: list[Row]) -> Column:
    """(distance, segment) of the nearest centre."""
    square = lambda c: sum(((F.col(m) - c[m]) * (F.col(m) - c[m]) for m in MEASURES), F.lit(0.0))
    return F.array_min(F.array(*[F.struct(square(c).alias("distance"), F.lit(k).alias("segment")) for k, c in enumerate(centres)]))


def _centres(grouped: DataFrame) -> list[Row]:
    """One row per segment: its centre, its farthest account, and how many accounts came from another segment."""
    centre = [F.avg(m).alias(m) for m in MEASURES]
    return grouped.groupBy("segment").agg(*centre, F.max_by(F.struct(*MEASURES), "distance").alias("outermost"), F.max("distance").alias("distance"), F.sum("distance").alias("spread"), F.count_if("moved").alias("moved")).orderBy("segment").collect()


def _settle(accounts: DataFrame, before: Column, settled: float) -> tuple[float, Column]:
    """(summed squared distance, segment) once hardly any account moves, starting from the segments ``before``."""
    centres = _centres(accounts.select(*MEASURES, before.alias("segment"), F.lit(0.0).alias("distance"), F.lit(True).alias("moved")))
    while sum(c.moved for c in centres) > settled or (len(centres) < SEGMENTS and max((c.distance for c in centres), default=0) > 0):
        if len(centres) < SEGMENTS:
            # A segment without accounts starts again at the account farthest from its centre.
            centres = [*centres, max(centres, key=lambda c: c.distance).outermost]
        near = _nearest(centres)
        centres = _centres(accounts.select(*MEASURES, near["segment"].alias("segment"), near["distance"].alias("distance"), (near["segment"] != before).alias("moved")))
        before = near["segment"]
    return sum(c.spread for c in centres), before


def segment_customers(accounts: DataFrame) -> DataFrame:
    """(customer_code, units, active_months, products, segment) for ``accounts`` as ``scale_measures`` gives them.

    ``segment`` is 1 to ``SEGMENTS``, 1 having the highest mean units; accounts
    with equal measures share one.  Fewer different accounts than segments give
    fewer segments.  ``accounts`` is read every turn: give a written table.
    """
    settled = SETTLED * accounts.count()
    bounds = accounts.agg(F.percentile("volume", F.array(*[F.lit(k / SEGMENTS) for k in range(1, SEGMENTS)]))).first()[0] or []
    by_units = sum(((F.col("volume") > b).cast("int") for b in bounds), F.lit(0))
    before = min((_settle(accounts, start, settled) for start in (by_units, F.lit(0))), key=lambda found: found[0])[1]
    placed = accounts.withColumn("_segment", before)
    order = placed.groupBy("_segment").agg(F.avg("units").alias("mean")).orderBy(F.desc("mean"), "_segment").collect()
    number = F.element_at(F.create_map(*[F.lit(v) for k, r in enumerate(order, 1) for v in (r._segment, k)]), F.col("_segment")) if order else F.lit(None).cast("int")
    return placed.select("customer_code", "units", "active_months", "products", number.alias("segment"))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of all accounts in ``root``; their measures are taken once and written."""
    path = new_run_dir(tune(spark), "customer-activity")
    customer_activity(SalesTables.read(spark, root).sales).write.parquet(path)
    return segment_customers(scale_measures(spark.read.parquet(path)))
