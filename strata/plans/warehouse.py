"""Warehouse jobs that store tables: initial load, daily load, catch-up, backfill, rerun, recovery, withdrawal.

Every job adds one step: a set of new folders, one per table, that nothing else
writes to::

    <root>/dim_customers/step=<S>/state=open|closed/       likewise dim_products
    <root>/fact_sales/step=<S>/order_year=<Y>/              in order of load_date
    <root>/unmatched_lines/step=<S>/                       lines that wait for a header, customer or product
    <root>/daily_revenue/step=<S>/                         running revenue per order day and tier (optional)
    <root>/_live/steps                                     the steps that count, with the loads of each

A step writes each key's newest version as open, and those that it closed as
closed, so a closed version is stored once, however many loads follow.  The
dimension after a step is what it holds open and what it and earlier steps closed.

A step counts once it is listed in ``_live/steps``, which is replaced last, in
one write.  So a stopped job changes nothing and can be run again.  A job that
redoes loads (a rerun, late files, a withdrawn batch) lists the steps before
them and its own, which takes all that followed back at once: rows of the fact,
waiting lines and totals alike.

A step applies all staged batches after the step before it, up to its target: one
set-based merge that equals applying them one by one in order.  The lines first
landed in these batches are then bound to the stored versions.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.functions.money import revenue_sum
from strata.functions.text import label
from strata.functions.time import day_text
from strata.operators import facts, scd2
from strata.operators.mentions import only_mentioned
from strata.operators.skew import split_hot_keys
from strata.session import list_names, path_exists, read_small_text, write_marker
from strata.specs import (CUSTOMERS, FACT_COLUMNS, FACT_SCHEMA, FIRST_LOAD, PRODUCTS, REVENUE, STAGED_SCHEMAS,
                          DimensionSpec, dimension_schema)

log = logging.getLogger(__name__)
STAGED_NAMES = ("staged_customers", "staged_products", "staged_orders", "staged_order_details")
LOADS_PER_STEP = 366   # a backfill keeps the new fact rows of about a year of daily loads at a time
ROWS_PER_TASK = 100_000   # enough for a task to write files of its own
LINE_COLUMNS = ["order_id", "product_id", "quantity", "unit_price"]


class LoadStopped(RuntimeError):
    """Raised when a load is stopped on purpose after one of its writes."""


def _with(schema: StructType, *texts: str) -> StructType:
    return StructType([*schema.fields, *[StructField(t, StringType()) for t in texts]])


TOTALS_SCHEMA = StructType([StructField("order_day", StringType()), StructField("tier", StringType()),
                            StructField("revenue", REVENUE), StructField("lines", LongType())])
UNMATCHED_SCHEMA = _with(StructType([STAGED_SCHEMAS["staged_order_details"][c] for c in LINE_COLUMNS]), "load_date", "reason")


@dataclass(frozen=True)
class Step:
    """One finished job: its folder name and the loads that it applied (none, if it recovered lines)."""

    name: str
    loads: tuple[str, ...]

    @property
    def target(self) -> str:
        return self.name.split("~")[0]


@dataclass
class Warehouse:
    """A warehouse stored under ``root``, fed by staged tables (name -> DataFrame)."""

    spark: SparkSession
    root: str
    staged: dict[str, DataFrame]
    daily_revenue: bool = False   # also keep running revenue per (order day, tier at sale)
    late_lines: bool = False      # every load also tries the waiting lines again, and the fact notes the load that bound each

    def __post_init__(self) -> None:
        gone = self.withdrawn()
        if gone:
            self.staged = {n: df.where(~F.col("load_date").isin(gone)) for n, df in self.staged.items()}

    # ---- what counts -----------------------------------------------------
    def steps(self, through: str | None = None) -> list[Step]:
        """The steps that count, oldest first, up to load ``through``."""
        path = f"{self.root}/_live/steps"
        lines = read_small_text(self.spark, path).split("\n") if path_exists(self.spark, path) else []
        found = [Step(name, tuple(x for x in loads.split(",") if x)) for name, loads in (x.split("\t") for x in lines if x)]
        return [s for s in found if through is None or s.target <= through]

    def _finish(self, steps: list[Step]) -> None:
        write_marker(self.spark, f"{self.root}/_live/steps", "\n".join(f"{s.name}\t{','.join(s.loads)}" for s in steps))

    def completed_loads(self) -> list[str]:
        return sorted({load for s in self.steps() for load in s.loads})

    def last_completed(self, before: str | None = None) -> str | None:
        done = [d for d in self.completed_loads() if before is None or d < before]
        return done[-1] if done else None

    def last_snapshot(self, before: str | None = None) -> str | None:
        """The newest load before ``before`` that a step ended with; a later step can start from there."""
        return max((s.target for s in self.steps() if s.loads and (before is None or s.target < before)), default=None)

    def withdrawn(self) -> list[str]:
        """Batches that were taken back, and that no load reads any more."""
        return list_names(self.spark, f"{self.root}/_withdrawn")

    def pending_loads(self, after: str | None, through: str) -> list[str]:
        frames = [self.staged[n].select("load_date") for n in STAGED_NAMES]
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        if after is not None:
            df = df.where(F.col("load_date") > after)
        df = df.where(F.col("load_date") <= through)
        return [r[0] for r in df.distinct().orderBy("load_date").collect()]

    def leftovers(self, load: str) -> dict[str, bool]:
        """What earlier runs, also stopped ones, wrote for ``load``; a new run takes its place."""
        found = {t: any(n.startswith(f"step={load}~") for n in list_names(self.spark, f"{self.root}/{t}"))
                 for t in (CUSTOMERS.name, PRODUCTS.name, "fact_sales")}
        return found | {"completed": load in self.completed_loads()}

    # ---- stored tables ---------------------------------------------------
    def _read(self, table: str, schema: StructType, steps: list[Step]) -> DataFrame:
        return (self.spark.read.schema(_with(schema, "step")).parquet(f"{self.root}/{table}")
                    .where(F.col("step").isin([s.name for s in steps])))

    def _write(self, rows: DataFrame, table: str, step: Step, *partitions: str) -> None:
        rows.write.partitionBy(*partitions).parquet(f"{self.root}/{table}/step={step.name}")

    def _versions(self, spec: DimensionSpec, steps: list[Step]) -> DataFrame:
        """The dimension after the last of ``steps``, with next_load_date: the load that closed a version."""
        newest = [s for s in steps if s.loads][-1]
        rows = self._read(spec.name, _with(dimension_schema(spec), "next_load_date", "state"), steps)
        return rows.where((F.col("state") == "closed") | (F.col("step") == newest.name)).select(*spec.columns, "next_load_date")

    def dimension(self, spec: DimensionSpec, load: str | None = None) -> DataFrame:
        """The stored dimension, as it stood after ``load`` (by default, as it stands)."""
        return self._versions(spec, self.steps(load)).select(*spec.columns)

    def history(self, spec: DimensionSpec) -> DataFrame:
        """The stored dimension with next_load_date, the load that closed each version."""
        return self._versions(spec, self.steps())

    def fact(self) -> DataFrame:
        return self._read("fact_sales", FACT_SCHEMA, self.steps()).select(*FACT_COLUMNS)

    def fact_with_bound_load(self) -> DataFrame:
        """The stored fact of a warehouse with ``late_lines``, with the load that completed each line."""
        return self._read("fact_sales", _with(FACT_SCHEMA, "bound_load"), self.steps()).select(*FACT_COLUMNS, "bound_load")

    def sales(self) -> DataFrame:
        """The stored fact with the attributes of its versions, as ``facts.bind_lines`` returns it."""
        rows = self.fact()
        for spec, key, columns in ((CUSTOMERS, "customer_surrogate_key", {"membership_tier": "membership_tier"}),
                                   (PRODUCTS, "product_surrogate_key", {"product_name": "product_name", "category": "category",
                                                                        "price": "list_price"})):
            versions = self.dimension(spec).select(F.col("surrogate_key").alias("_key"), spec.key,
                                                   *[F.col(c).alias(name) for c, name in columns.items()])
            rows, versions = split_hot_keys(rows, versions, [key], ["_key"], spread_by=["order_id"])
            versions = versions.withColumnRenamed("_salt", "_part")
            rows = rows.join(versions, (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_part"))).drop("_key", "_salt", "_part")
        return rows

    def unmatched(self) -> DataFrame:
        """Lines that no load could bind so far, with their own load and the reason at that time."""
        return self._unmatched(self.steps())

    def _unmatched(self, steps: list[Step]) -> DataFrame:
        # a recovery writes all lines that still wait, and so does every load that tries them again
        last = max((i for i, s in enumerate(steps) if self.late_lines or not s.loads), default=0)
        return self._read("unmatched_lines", UNMATCHED_SCHEMA, steps[last:]).drop("step")

    def daily_revenue_totals(self) -> DataFrame:
        """Running revenue and lines per order day and tier at sale."""
        return self._totals(self.steps())

    def _totals(self, steps: list[Step]) -> DataFrame:
        return self._read("daily_revenue", TOTALS_SCHEMA, steps[-1:]).drop("step")

    def _orders_to_load(self, base: str | None, target: str, waiting: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Staged lines and headers up to ``target`` of the orders that have lines after ``base`` or ``waiting`` ones.

        Copies of a line share its order, so nothing else is needed; those of a
        few other orders come along.  The range of the ids is pushed into both scans.
        """
        tables = [self.staged[n].where(F.col("load_date") <= target) for n in ("staged_order_details", "staged_orders")]
        if base is None:
            return tables[0], tables[1]
        orders = tables[0].where(F.col("load_date") > base).select("order_id")
        if waiting is not None:
            orders = orders.unionByName(waiting.select("order_id"))
        low, high, count = orders.agg(F.min("order_id"), F.max("order_id"), F.count("order_id")).first()
        lines, headers = (only_mentioned(t.where(F.col("order_id").between(low, high)), "order_id", orders, count) for t in tables)
        return lines, headers

    # ---- the one step ----------------------------------------------------
    def advance(self, target: str, base: str | None, stop_after: str | None = None) -> dict[str, int]:
        """Apply every staged batch in (base, target] and store the results in place of all after ``base``.

        ``base`` must be the last load of a step (or None for an empty warehouse).
        ``stop_after`` ('dim_customers', 'dim_products' or 'fact_sales') stops
        the step after that write, to exercise restarts.  Returns row counts.
        """
        before = self.steps(base) if base is not None else []
        loads = self.pending_loads(base, target)
        step = Step(f"{target}~{uuid.uuid4().hex[:8]}", tuple(sorted({*loads, target})))
        steps, counts, versions = [*before, step], {}, {}
        for spec in (CUSTOMERS, PRODUCTS):
            known = None
            if before:
                known = self._versions(spec, before).where("next_load_date IS NULL").select(*spec.columns)
            batch = self.staged[spec.staged].where(F.col("load_date") <= target)
            merged = scd2.merge(known, batch, spec).withColumn(
                "state", F.when(F.col("next_load_date").isNull(), "open").otherwise("closed"))
            self._write(merged.sortWithinPartitions(spec.key, "effective_date"), spec.name, step, "state")
            versions[spec.name] = self._versions(spec, steps)
            counts[spec.name] = versions[spec.name].count()
            if stop_after == spec.name:
                raise LoadStopped(f"stopped after writing {spec.name} for {target}")
        waiting = self._unmatched(before).select(*LINE_COLUMNS, "load_date") if before and self.late_lines else None
        raw_lines, raw_headers = self._orders_to_load(base, target, waiting)
        lines = facts.distinct_lines(raw_lines)
        if base is not None:
            lines = lines.where(F.col("load_date") > base)
        inputs = (facts.header_spans(raw_headers), versions[CUSTOMERS.name], versions[PRODUCTS.name])
        hot = facts.hot_inputs(*[self.staged[n].where(F.col("load_date") <= target) for n in ("staged_order_details", "staged_orders")])
        if self.late_lines:
            bound = facts.bind_when_complete(lines if waiting is None else lines.unionByName(waiting), *inputs, hot)
        else:
            bound = facts.bind_lines(lines, *inputs, keep_unmatched=True, hot=hot, as_of_load=len(loads) > 1,
                                     prune_versions=len(loads) == 1,
                                     long={spec.key: facts.long_histories(versions[spec.name], spec.key) for spec in (CUSTOMERS, PRODUCTS)})
        # used by the fact write, the unmatched lines and the running totals;
        # a lost block is recomputed from its lineage
        bound = self._to_store(bound).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts |= self._store_lines(bound, bound.where(F.col("reason").isNotNull()), step, before, stop_after)
        finally:
            bound.unpersist()
        self._finish(steps)
        log.info("loaded %s: %s", target, counts)
        return counts

    def _to_store(self, bound: DataFrame) -> DataFrame:
        """``bound`` with the columns that ``_store_lines`` reads; the joins then carry no others."""
        more = ["was_unmatched", "bound_load", *["membership_tier"] * self.daily_revenue]
        return bound.select(*FACT_COLUMNS, "product_id", "reason", *[c for c in more if c in bound.columns])

    def _store_lines(self, bound: DataFrame, waiting: DataFrame, step: Step, before: list[Step],
                     stop_after: str | None = None) -> dict[str, int]:
        """Write the fact rows of ``bound``, the ``waiting`` lines, and the totals after both."""
        matched = bound.where(F.col("reason").isNull())
        more = [c for c in ("was_unmatched", "bound_load") if c in bound.columns]
        rows = matched.select(*FACT_COLUMNS, *more)
        # a step may hold hundreds of loads, so a load has no folder of its own: rows are written from where they are
        count = matched.count()
        rows = rows.coalesce(count // ROWS_PER_TASK + 1)
        self._write(rows.sortWithinPartitions("order_year", "load_date", "order_id"), "fact_sales", step, "order_year")
        if stop_after == "fact_sales":
            raise LoadStopped(f"stopped after writing fact_sales for {step.target}")
        self._write(waiting.select(*UNMATCHED_SCHEMA.names), "unmatched_lines", step)
        if self.daily_revenue:
            totals = (matched.groupBy(day_text("order_date").alias("order_day"), label("membership_tier").alias("tier"))
                             .agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("lines")))
            if before:
                totals = (totals.unionByName(self._totals(before)).groupBy("order_day", "tier")
                                .agg(F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("lines").alias("lines")))
            self._write(totals.coalesce(1), "daily_revenue", step)
        return {"fact_sales": count, "unmatched_lines": waiting.count()}

    def recover(self) -> dict[str, int]:
        """Try the waiting lines again, with headers and dimensions as they stand; those that can be bound move to the fact.

        A recovered line keeps its own load_date.  Both moves count at once, when
        the step is listed; a second run finds only lines that still lack something.
        """
        steps = self.steps()
        load = steps[-1].target
        waiting = self._unmatched(steps)
        lines = waiting.select(*LINE_COLUMNS, F.lit(load).alias("load_date"), F.col("load_date").alias("own_load"),
                               F.col("reason").alias("was_unmatched"))
        headers = only_mentioned(self.staged["staged_orders"].where(F.col("load_date") <= load), "order_id", waiting.select("order_id"),
                                 waiting.count())
        tried = facts.bind_lines(lines, facts.header_spans(headers), self._versions(CUSTOMERS, steps), self._versions(PRODUCTS, steps),
                                 keep_unmatched=True, as_of_load=False, prune_versions=True, carry=("own_load", "was_unmatched"))
        tried = tried.withColumn("load_date", F.col("own_load"))
        tried = self._to_store(tried).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if tried.where(F.col("reason").isNull()).isEmpty():
                return {"fact_sales": 0, "unmatched_lines": tried.count()}
            step = Step(f"{load}~recovered-{uuid.uuid4().hex[:8]}", ())
            still = tried.where(F.col("reason").isNotNull()).withColumn("reason", F.col("was_unmatched"))
            counts = self._store_lines(tried, still, step, steps)
        finally:
            tried.unpersist()
        self._finish([*steps, step])
        log.info("recovered lines at %s: %s", load, counts)
        return counts

    def recovered(self) -> DataFrame:
        """Fact rows that came from waiting lines, with the reason for which their own load dropped them."""
        rows = self._read("fact_sales", _with(FACT_SCHEMA, "was_unmatched"), [s for s in self.steps() if not s.loads])
        return rows.select(*FACT_COLUMNS, F.col("was_unmatched").alias("reason"))

    def withdraw(self, load: str) -> None:
        """Take the batch ``load`` back: redo all loads since without it, and keep it out of later ones."""
        if load in self.withdrawn():
            return
        write_marker(self.spark, f"{self.root}/_withdrawn/{load}")
        self.__post_init__()
        done, base = self.completed_loads(), self.last_snapshot(before=load)
        if load in done:
            last = [d for d in done if d != load][-1]
            if last == base:
                self._finish(self.steps(base))
            else:
                self.advance(last, base)

    def publish(self, prefix: str = "") -> list[str]:
        """Name both dimensions and the fact in the catalog, for SQL users.

        The views look up the steps that count whenever they are read, so a
        later load shows without publishing again and a running one doesn't.
        """
        live = f"SELECT split(value, '\\t')[0] FROM text.`{self.root}/_live`"
        newest = f"SELECT max_by(split(value, '\\t')[0], value) FROM text.`{self.root}/_live` WHERE value NOT LIKE '%~recovered-%'"
        versions = f"state = 'closed' AND step IN ({live}) OR state = 'open' AND step = ({newest})"
        wanted = {spec.name: (dimension_schema(spec), versions) for spec in (CUSTOMERS, PRODUCTS)}
        wanted["fact_sales"] = (FACT_SCHEMA, f"step IN ({live})")
        for name, (schema, rows) in wanted.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS SELECT "
                           + ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
                           + f" FROM parquet.`{self.root}/{name}` WHERE {rows}")
        return [prefix + name for name in wanted]

    # ---- jobs ------------------------------------------------------------
    def initial_load(self, load: str = FIRST_LOAD) -> dict[str, int]:
        """First load: both dimensions and the fact from the full snapshot batch."""
        return self.advance(load, None)

    def daily_load(self, load: str, stop_after: str | None = None) -> dict[str, int]:
        """Merge batch ``load`` into both dimensions, then append its facts.

        Loads after the last completed one and before ``load`` are applied too
        (a daily run after missed days catches up first).
        """
        base = self.last_snapshot(before=load)
        later = [d for d in self.completed_loads() if d > load]
        if later:
            raise ValueError(f"load {load} is older than completed load {later[-1]}; only the latest may be rerun")
        # what an earlier, possibly stopped, run of this load left behind; all of it is replaced
        found = self.leftovers(load)
        counts = self.advance(load, base, stop_after=stop_after)
        counts.update({f"replaced_{k}": int(v) for k, v in found.items()})
        return counts

    def catch_up(self, through: str) -> list[str]:
        """Process every pending load up to ``through`` one at a time, in order."""
        base = self.last_completed()
        done = []
        for load in self.pending_loads(base, through):
            self.daily_load(load)
            done.append(load)
        return done

    def backfill(self, through: str, loads_per_step: int = LOADS_PER_STEP) -> dict[str, int]:
        """Rebuild from the last completed load (nothing, at first) up to ``through``.

        Each step applies up to ``loads_per_step`` loads at once and is marked
        complete, so a stopped backfill goes on from its last finished step.
        """
        base = self.last_snapshot(before=through)
        ends = [*self.pending_loads(base, through)[loads_per_step - 1:-1:loads_per_step], through]
        totals = {"fact_sales": 0, "unmatched_lines": 0}
        for end in ends:
            counts = self.advance(end, base)
            totals = counts | {name: totals[name] + counts[name] for name in ("fact_sales", "unmatched_lines")}
            base = end
        return totals
