"""Full and incremental import of source tables into date-partitioned staging.

A run for load date L:

1. reads each table's stored mark (defaulting only when none is stored),
2. extracts the source rows above the mark (and before the run's cut-off), or
   those that no earlier batch holds, for tables whose old rows may change,
3. lands them as batch L of the staging table, replacing any partial landing
   of L left by a stopped run,
4. attaches the batch folder as partition L of the registered staging table,
5. after all four tables succeeded, replaces the tracking table in one write.

A failure stops the run at that table; since marks move only at the end, a
rerun for L extracts the same rows and lands them over the partial batch.
Sources are plain DataFrames: a JDBC read (``sources.jdbc``) in production,
any frame in tests.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.time import format_seconds, millis_to_ts, parse_mark_ts
from strata.operators.snapshots import changed_rows, row_digest
from strata.sources import marks as mk
from strata.sources.staging import add_partition, batch_folder, create_staging_table, create_table, land
from strata.session import checkpoint_base, list_subdirs, path_exists
from strata.specs import FIRST_LOAD, SOURCE_TABLES, TRACKING_SCHEMA, SourceTable


ID_RANGES = 10_000


class ImportStopped(RuntimeError):
    """Raised when a run is stopped on purpose after landing a table."""


def cutoff(load_date: str) -> datetime:
    """The run's cut-off: midnight starting ``load_date``."""
    return datetime.strptime(load_date, "%Y-%m-%d")


def extract_increment(source: DataFrame, table: SourceTable, mark: str, load_date: str,
                      lookback_seconds: int = 0) -> DataFrame:
    """Rows above the mark: ``mark - lookback < check < cut-off`` for times, ``check > mark`` for ids.

    Rows with a null check value are never extracted.  An id mark that is not
    an integer is an error.
    """
    c = F.col(table.check_col)
    if table.kind == "id":
        return source.where(c > F.lit(int(mark)))
    m = parse_mark_ts(F.lit(mark))
    if lookback_seconds:
        m = F.timestamp_add("SECOND", F.lit(-int(lookback_seconds)), m)
    return source.where((c > m) & (c < F.lit(cutoff(load_date)).cast("timestamp_ntz")))


def _digests(rows: DataFrame, table: SourceTable) -> DataFrame:
    """The id and a digest of all columns of each row."""
    return rows.select(F.col(table.split_col).alias("id"), row_digest(rows).alias("digest"))


def _store_digests(rows: DataFrame, table: SourceTable, root: str, load_date: str) -> None:
    _digests(rows, table).write.mode("overwrite").parquet(batch_folder(root, f"_digests/{table.staged}", load_date))


def not_landed_before(rows: DataFrame, table: SourceTable, root: str, load_date: str) -> DataFrame:
    """Rows that no batch before ``load_date`` holds; all columns are compared, and nulls are equal.

    Landed rows are known by their ids and digests, kept beside the batches.  A
    batch without digests is read once to make them, so old batches are never
    read again.  A row that goes back to contents it had in an earlier batch
    counts as landed.  Sums over ranges of ids are compared first; only rows of
    ranges that differ are then joined, so a day with few changes moves few rows.
    """
    spark, folder = rows.sparkSession, f"{root}/_digests/{table.staged}"
    kept = {d for d in list_subdirs(spark, folder) if path_exists(spark, f"{folder}/{d}/_SUCCESS")}
    for batch in list_subdirs(spark, f"{root}/{table.staged}"):
        day = batch.removeprefix("load_date=")
        if batch not in kept and day < load_date:
            _store_digests(spark.read.schema(rows.schema).parquet(batch_folder(root, table.staged, day)), table, root, day)
    known = spark.read.schema("id long, digest long, load_date string").parquet(folder).where(F.col("load_date") < load_date)
    low, high = rows.agg(F.min(table.split_col), F.max(table.split_col)).first()
    if low is None:
        low = high = 0
    width = (high - low) // ID_RANGES + 1

    def place(key: str) -> Column:
        return F.coalesce(F.floor((F.col(key) - F.lit(low)) / F.lit(width)), F.lit(-1))

    def sums(digests: DataFrame, name: str) -> DataFrame:
        return digests.groupBy(place("id").alias("range")).agg(
            F.struct(F.count(F.lit(1)), F.bit_xor("digest"), F.sum(F.col("digest").cast("decimal(38,0)"))).alias(name))

    # one row per range of ids that the source has, so at most ID_RANGES + 1
    differ = F.broadcast(sums(_digests(rows, table), "now").join(sums(known, "was"), "range", "left")
                          .where(~F.col("now").eqNullSafe(F.col("was"))).select("range"))
    new = rows.join(differ, place(table.split_col) == differ["range"], "left_semi")
    old = known.join(differ, place("id") == differ["range"], "left_semi")
    return new.join(old, (row_digest(rows) == old["digest"]) & new[table.split_col].eqNullSafe(old["id"]), "left_anti")


def staging_name(prefix: str, table: SourceTable) -> str:
    return f"{prefix}{table.staged.replace('staged_', 'staging_')}"


def _land_and_register(spark: SparkSession, df: DataFrame, table: SourceTable, root: str, load_date: str,
                       prefix: str | None) -> str:
    path = land(df, root, table.staged, load_date, mode="snapshot")
    if path_exists(spark, batch_folder(root, f"_digests/{table.staged}", load_date)):
        # the batch was landed before, perhaps with other rows
        _store_digests(spark.read.schema(df.schema).parquet(path), table, root, load_date)
    if prefix is not None:
        name = staging_name(prefix, table)
        create_staging_table(spark, name, df.schema, f"{root}/{table.staged}")
        add_partition(spark, name, load_date, path)
    return path


def landed_max(spark: SparkSession, landed: DataFrame, path: str, table: SourceTable) -> str | None:
    """The largest check value among the rows landed under ``path``, as mark text."""
    rows = spark.read.schema(landed.schema).parquet(path)
    if table.kind == "timestamp":
        rows = rows.withColumn(table.check_col, millis_to_ts(table.check_col))
    return mk.batch_max(rows, table).first()["batch_value"]


def store_marks(spark: SparkSession, rows: list[tuple], root: str) -> DataFrame:
    """Replace the tracking table in one write (the rows are four small tuples).

    A copy is kept per load date under ``import_tracking_history`` so that a
    rerun of a load can start again from the marks that were current before it.
    """
    df = spark.createDataFrame(rows, TRACKING_SCHEMA)
    load = rows[0][2]
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/import_tracking_history/load_date={load}")
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/import_tracking")
    return spark.read.schema(TRACKING_SCHEMA).parquet(f"{root}/import_tracking")


def read_marks(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TRACKING_SCHEMA).parquet(f"{root}/import_tracking")


def marks_before(spark: SparkSession, root: str, load_date: str) -> DataFrame:
    """The marks that were current before the import of ``load_date`` (for first runs and reruns)."""
    kept = sorted(d.split("=", 1)[1] for d in list_subdirs(spark, f"{root}/import_tracking_history")
                  if d.startswith("load_date="))
    earlier = [d for d in kept if d < load_date]
    if not earlier:
        raise ValueError(f"no import finished before {load_date}; run the initial import first")
    return spark.read.schema(TRACKING_SCHEMA).parquet(f"{root}/import_tracking_history/load_date={earlier[-1]}")


def initial_import(spark: SparkSession, sources: dict[str, DataFrame], root: str,
                   load_date: str = FIRST_LOAD, prefix: str | None = "",
                   tables: Sequence[SourceTable] = SOURCE_TABLES) -> DataFrame:
    """Copy every source table whole into batch ``load_date`` and seed the marks.

    A mark is the largest check value landed (null when the table has none).
    It is taken from the landed files, so rows that reach the source meanwhile
    stay above it.
    """
    from strata.sources.staging import typed
    if prefix is not None:
        create_table(spark, f"{prefix}import_tracking", TRACKING_SCHEMA, f"{root}/import_tracking")
    seeds = []
    for t in tables:
        rows = typed(sources[t.name])
        path = _land_and_register(spark, rows, t, root, load_date, prefix)
        seeds.append((t.name, landed_max(spark, rows, path, t), load_date))
    return store_marks(spark, seeds, root)


def incremental_import(spark: SparkSession, sources: dict[str, DataFrame], tracking: DataFrame, root: str,
                       load_date: str, prefix: str | None = "", stop_after: str | None = None,
                       lookback_seconds: int = 0, tables: Sequence[SourceTable] = SOURCE_TABLES,
                       compared: Sequence[str] = ()) -> DataFrame:
    """Extract, land and register each table's rows above its mark, then advance the marks.

    Of the tables named in ``compared``, all rows that no earlier batch holds
    are landed instead, also those below the mark.
    ``stop_after`` names a table after whose landing the run stops (to test
    restarts); the marks are then left as they were.
    """
    from strata.sources.staging import typed
    old = mk.lookup_marks(tracking).collect()
    stored = {r["table_name"]: r["last_value"] for r in old if not r["is_default"]}
    marks = {t.name: stored.get(t.name, t.default_mark) for t in tables}
    batch_values = {}
    for t in tables:
        mark = marks[t.name]
        lb = lookback_seconds if t.kind == "timestamp" and t.name in ("customers", "products") else 0
        if t.name in compared:
            rows = not_landed_before(typed(sources[t.name]), t, root, load_date)
        else:
            rows = typed(extract_increment(sources[t.name], t, mark, load_date, lb))
        path = _land_and_register(spark, rows, t, root, load_date, prefix)
        batch_values[t.name] = landed_max(spark, rows, path, t)
        if stop_after == t.name:
            raise ImportStopped(f"stopped after landing {t.name} for {load_date}")
    return store_marks(spark, [(t.name, _greater(t, marks[t.name], batch_values[t.name]), load_date) for t in tables], root)


def _greater(t: SourceTable, old: str | None, new: str | None) -> str | None:
    if new is None:
        return old
    if old is None:
        return new
    if t.kind == "id":
        return old if int(old) >= int(new) else new
    fmt = "%Y-%m-%d %H:%M:%S"
    return old if datetime.strptime(old, fmt) >= datetime.strptime(new, fmt) else new


def import_by_comparison(old: DataFrame, new: DataFrame, staged: str, key: str, root: str, load_date: str) -> DataFrame:
    """Land what changed between two snapshots of a source table as batch ``load_date``, and return the changes.

    Inserted and updated rows are landed whole in ``staged``; the ids of deleted
    ones in a table of deletions beside it.  Landing a batch again replaces it.
    """
    checkpoint_base(old.sparkSession)
    changes = changed_rows(old, new, key).checkpoint()
    land(changes.where(F.col("change") != "deleted").select("row.*"), root, staged, load_date, "snapshot")
    land(changes.where(F.col("change") == "deleted").select(key), root, f"{staged}_deleted", load_date, "snapshot")
    return changes


def next_day(load_date: str) -> str:
    return (datetime.strptime(load_date, "%Y-%m-%d") + timedelta(days=1)).strftime("%Y-%m-%d")


def landed_counts(spark: SparkSession, root: str, load_date: str) -> dict[str, int]:
    """Rows landed under ``load_date`` per staging table."""
    out = {}
    for t in SOURCE_TABLES:
        out[t.name] = spark.read.parquet(batch_folder(root, t.staged, load_date)).count()
    return out


def format_mark_ts(col) -> F.Column:
    return format_seconds(col)
