"""Reading, writing and naming tables.

* ``load_typed``      - read Parquet, CSV or JSON data under a declared schema
* ``SalesTables`` / ``PromotionTables`` - the two bundles the reports take
* ``replace_table``   - write a DataFrame as a named table, replacing it
* ``switch_table``    - the same in one step, for tables made from their own earlier rows
* ``publish_view``    - name SQL over the tables' places, read anew each time
* ``snapshot_table``  - freeze a result for the rest of the session

Reads go through ``spark.read.parquet`` so that column pruning and
predicate pushdown reach the files.  Casting to the declared schema is a
projection on top of the scan, which Catalyst keeps after pruning.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import shared_dir
from shelfwise.sources import schemas as S


def load_typed(spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet", **options: str) -> DataFrame:
    """Read the data at ``path`` under the declared ``schema``.

    A declared column that the files lack is an error, never a column of
    NULLs; other columns of the files are not read.  Values stored as another
    type than the declared one (int for bigint, narrower decimals) are cast.
    Nothing is dropped, trimmed or deduplicated.

    ``format`` and ``options`` are those of Spark's reader.  CSV files need a
    header (``header="true"``), by which their columns are found.  A text value
    that does not fit its type, and a broken or short record, stop the job that
    reads it; ``deliveries.read_records`` sets such records aside instead.
    """
    reader = spark.read.format(format).options(**options)
    found = reader.load(path)
    kinds = {f.name: f.dataType for f in schema.fields}
    missing = [name for name in kinds if name not in found.columns]
    if missing:
        raise ValueError(f"{path} lacks the declared columns {', '.join(missing)}")
    if format in ("csv", "json"):
        # CSV fields go by place, and all of them are read so that a short record shows.
        placed = schema if format == "json" else T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in found.columns])
        found = reader.options(mode="FAILFAST", columnPruning="false").schema(placed).load(path)
    stored = {f.name: f.dataType for f in found.schema.fields}
    return found.select(*[F.col(f"`{name}`") if stored[name] == kind else F.col(f"`{name}`").cast(kind).alias(name) for name, kind in kinds.items()])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


class _TableBundle:
    """A fixed set of named tables, each read on first use.

    Tables are given as DataFrames by keyword, or read from a folder by
    ``read``; a report that touches two of the tables lists and opens only
    those two.
    """

    _TABLES: dict[str, str] = {}
    _SCHEMAS: dict[str, T.StructType] = {}

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame) -> None:
        unknown = set(frames) - set(self._TABLES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._frames: dict[str, DataFrame] = dict(frames)
        self._loader = loader

    def __getattr__(self, attr: str) -> DataFrame:
        tables = type(self)._TABLES
        if attr.startswith("_") or attr not in tables:
            raise AttributeError(attr)
        if attr not in self._frames:
            if self._loader is None:
                raise AttributeError(f"table {tables[attr]} was not given")
            self._frames[attr] = self._loader(tables[attr])
        return self._frames[attr]

    @classmethod
    def read(cls, spark: SparkSession, root: str):
        """The bundle of tables stored as ``root/<table>.parquet``, read lazily."""

        def load(name: str) -> DataFrame:
            return load_typed(spark, table_path(root, name), cls._SCHEMAS[name])

        return cls(loader=load)

    def as_dict(self) -> dict[str, DataFrame]:
        """Every table by its table name."""
        return {name: getattr(self, attr) for attr, name in self._TABLES.items()}


class SalesTables(_TableBundle):
    """The six tables of the hardware sales schema.

    Attributes: ``customer``, ``product``, ``sales``, ``price``, ``cost``,
    ``discount``.
    """

    _TABLES = {
        "customer": "dim_customer",
        "product": "dim_product",
        "sales": "fact_sales_monthly",
        "price": "fact_gross_price",
        "cost": "fact_manufacturing_cost",
        "discount": "fact_pre_invoice_deductions",
    }
    _SCHEMAS = S.SALES_SCHEMAS


class PromotionTables(_TableBundle):
    """The four tables of the retail promotion schema.

    Attributes: ``campaigns``, ``products``, ``stores``, ``events``.
    """

    _TABLES = {
        "campaigns": "dim_campaigns",
        "products": "dim_products",
        "stores": "dim_stores",
        "events": "fact_events",
    }
    _SCHEMAS = S.PROMOTION_SCHEMAS


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row and column of one table under its declared schema."""
    schema = {**S.SALES_SCHEMAS, **S.PROMOTION_SCHEMAS}[name]
    return load_typed(spark, table_path(root, name), schema)


def replace_table(
    df: DataFrame,
    name: str,
    database: str | None = None,
    root: str | None = None,
    partition_by: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Write ``df`` as table ``name``, replacing any earlier copy.

    With ``root`` the table is external, stored at ``root/database/name``
    (on a cluster, a folder under the shared storage); otherwise it is a
    managed table in the warehouse.  ``partition_by`` lays the files out by
    those columns so a filter on them reads only the matching folders.  The
    write is one overwrite job: a run stopped part-way is simply replaced by
    the next run.  Returns the table as read back.
    """
    spark = df.sparkSession
    db = database or "default"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    full = f"`{db}`.`{name}`"
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if root:
        writer = writer.option("path", f"{root.rstrip('/')}/{db}/{name}")
    writer.saveAsTable(full)
    # Partition columns are stored last; read back in the frame's own order.
    return spark.table(full).select(*[F.col(f"`{c}`") for c in df.columns])


def switch_table(df: DataFrame, name: str, database: str, root: str) -> DataFrame:
    """Write ``df`` to a new folder under ``root`` and then point table ``name`` at it.

    ``df`` may read the table itself.  Until the new rows are complete, and if
    the job stops before, the table keeps its earlier rows.  Their folder is
    not removed.
    """
    spark = df.sparkSession
    full, path = f"`{database}`.`{name}`", f"{root.rstrip('/')}/{database}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(full):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.catalog.refreshTable(full)
    else:
        spark.catalog.createTable(full, path, "parquet")
    return spark.table(full)


def default_table_root(spark: SparkSession) -> str:
    """Where jobs write their tables unless told otherwise: under ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/tables"


def publish_view(spark: SparkSession, name: str, sql: str, root: str, database: str | None = None) -> DataFrame:
    """Name ``sql`` as a view and read it; ``{table}`` in it stands for that table in the folder ``root``.

    The view names the tables' places, not their present files, so each read
    sees rows added later.  Without ``database`` it belongs to the session;
    with one it is permanent and replaces an earlier view of that name.
    """
    names = {n: f"parquet.`{table_path(root, n)}`" for n in (*S.SALES_SCHEMAS, *S.PROMOTION_SCHEMAS)}
    full = f"`{database}`.`{name}`" if database else f"`{name}`"
    spark.sql(f"CREATE OR REPLACE {'' if database else 'TEMPORARY '}VIEW {full} AS {sql.format(**names)}")
    return spark.table(full)


def snapshot_table(df: DataFrame, name: str) -> DataFrame:
    """Freeze ``df`` once and name it for the session.

    The rows are written to the shared checkpoint folder
    (``spark.checkpoint.dir``) by an eager ``checkpoint``; later reads use
    those files, so they neither change when the inputs change nor need the
    original lineage if an executor is lost.
    """
    shared_dir(df.sparkSession)
    frozen = df.checkpoint(eager=True)
    frozen.createOrReplaceTempView(name)
    return frozen
