"""Staged extracts: typed reads, Parquet landing and catalog registration.

Staged tables carry ``load_date`` ('yyyy-MM-dd', a string, never a date), the
daily batch that landed each row.  Reads always pass the declared schema, so
nothing is inferred and a filter on ``load_date`` is pushed into the scan (or
prunes partitions of a landed folder tree).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.time import epoch_millis
from strata.operators.snapshots import row_digest
from strata.session import move_files, path_exists, write_marker
from strata.specs import STAGED_SCHEMAS, TRACKING_SCHEMA


def read_staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A staged table stored as ``folder/name.parquet``, read with its declared schema."""
    return spark.read.schema(STAGED_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """The import-tracking table; a missing or unreadable table is an error."""
    return spark.read.schema(TRACKING_SCHEMA).parquet(f"{folder}/import_tracking.parquet")


def typed(df: DataFrame) -> DataFrame:
    """Staging frame with source times converted to epoch milliseconds (zone-free)."""
    out = df
    for c in ("last_updated", "order_date"):
        if c in df.columns:
            out = out.withColumn(c, epoch_millis(c))
    return out


def batch_folder(root: str, table: str, load_date: str) -> str:
    """Folder of one batch: ``root/table/load_date=<date>`` (a Hive-style partition folder)."""
    return f"{root}/{table}/load_date={load_date}"


def land(df: DataFrame, root: str, table: str, load_date: str, mode: str, batch: str | None = None) -> str:
    """Write one extract as Parquet under ``root/table/load_date``.

    ``mode='snapshot'`` replaces the folder; ``mode='increment'`` adds all rows
    to it, unless this batch was added before.  A batch is known by ``batch``,
    or by a digest of its rows.  It is first written to a hidden folder of its
    own, whose files then move next to the others; a stopped run goes on from
    there.  The input must not be read from the folder it is written to.
    """
    target = batch_folder(root, table, load_date)
    body = df.drop("load_date") if "load_date" in df.columns else df
    spark = df.sparkSession
    if mode not in ("snapshot", "increment"):
        raise ValueError(f"unknown landing mode {mode!r}")
    if mode == "snapshot":
        body.write.mode("overwrite").parquet(target)
        # the digest is taken from the files, so that the extract is computed once
        name = batch or rows_digest(spark.read.schema(body.schema).parquet(target))
        write_marker(spark, f"{target}/_batch-{name}/_SUCCESS")
    else:
        own = f"{target}/_batch-{batch or rows_digest(body)}"
        if not path_exists(spark, f"{own}/_SUCCESS"):
            body.write.mode("overwrite").parquet(own)
        move_files(spark, own, target)
    return target


def rows_digest(df: DataFrame) -> str:
    """Names the rows of ``df``, whatever their order: their number and the sum of their hashes."""
    n, total = df.agg(F.count(F.lit(1)), F.sum(row_digest(df).cast("decimal(38,0)"))).first()
    return f"{n}-{int(total or 0) % 2**64:016x}"


def read_landed(spark: SparkSession, root: str, table: str, load_date: str, schema: StructType) -> DataFrame:
    """One landed batch read back with the declared staging schema."""
    body = StructType([f for f in schema.fields if f.name != "load_date"])
    return (spark.read.schema(body).parquet(batch_folder(root, table, load_date))
                 .withColumn("load_date", F.lit(load_date)))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "load_date")


def create_staging_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Declare a staging table partitioned by a string ``load_date`` if it is missing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}, load_date STRING) "
              f"USING parquet PARTITIONED BY (load_date) LOCATION '{location}'")


def add_partition(spark: SparkSession, name: str, load_date: str, location: str) -> None:
    """Attach a landed folder as partition ``load_date``; attaching it again changes nothing."""
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (load_date='{load_date}') "
              f"LOCATION '{location}'")


def add_partitions(spark: SparkSession, name: str, folders: list[tuple[str, str]], chunk: int = 500) -> None:
    """Attach many (load_date, location) folders with a few multi-partition statements."""
    for i in range(0, len(folders), chunk):
        specs = " ".join(f"PARTITION (load_date='{d}') LOCATION '{loc}'" for d, loc in folders[i:i + chunk])
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")


def create_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 partition_by: list[str] | None = None) -> None:
    """Create a warehouse table (tracking, dimension or fact) if it is missing."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part} LOCATION '{location}'")
