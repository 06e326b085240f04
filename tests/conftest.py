"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["staged_customers", "staged_products", "staged_orders", "staged_order_details", "import_tracking",
          "staged_customer_deletes", "staged_product_deletes"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="strata-test-ckpt-")
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "America/Los_Angeles")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(checkpoints)
    yield s


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    from decimal import Decimal
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01"))) if v.as_tuple().exponent <= -2 else str(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    return sorted((tuple(norm(x) for x in r) for r in rel), key=repr)
