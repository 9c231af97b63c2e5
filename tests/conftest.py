"""Shared fixtures: one local Spark session, the table folders and DuckDB views."""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = [
    "dim_customer",
    "dim_product",
    "fact_sales_monthly",
    "fact_gross_price",
    "fact_manufacturing_cost",
    "fact_pre_invoice_deductions",
    "dim_campaigns",
    "dim_products",
    "dim_stores",
    "fact_events",
    "customer_deliveries",
    "sales_changes",
    "store_receipts",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfwise-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The odd-rows copy of the tables (NULLs, repeated rows and keys), beside the scale folders."""
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
