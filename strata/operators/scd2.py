"""Type 2 slowly changing dimensions.

Rules (one code path for the first load, a daily load, a catch-up over many
days, a full backfill and each streaming micro-batch):

1. Rows without a business key or write time are set aside.
2. Rows sharing (key, batch, write time) give one candidate: the greatest
   attribute tuple, nulls lowest.
3. A candidate of batch b becomes a version iff its write time is later than
   every write time of the same key in batches before b (and than the key's
   newest version already in the dimension).  Late, replayed and stale rows are
   ignored; unchanged rewrites still make versions.
4. Versions of a key are chained by write time: ``expiry_date`` is the next
   version's ``effective_date`` (``OPEN_END`` for the last), only the last is
   active.
5. New versions get dense surrogate keys after the current maximum, in
   (load_date, key, effective_date) order, so applying batches one by one or
   all at once gives the same keys.

Every per-key step runs on pre-aggregated rows: one row per (key, batch) for
the "newer than earlier batches" test and for linking batches, so a key with a
huge number of raw rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import label
from strata.functions.time import as_millis
from strata.operators.keys import dense_keys
from strata.operators.mentions import mark_mentioned
from strata.specs import DAY_MS, OPEN_END, DimensionSpec


def staged_writes(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One candidate per (key, load_date, write time) with the greatest attribute tuple."""
    # dealt out by key and batch once, which the later steps of a merge keep to
    valid = staged.where(F.col(spec.key).isNotNull() & F.col(spec.ts).isNotNull()).repartition(spec.key, "load_date")
    return (valid.groupBy(spec.key, "load_date", as_millis(staged, spec.ts).alias("effective_date"))
                 .agg(F.max(F.struct(*spec.attributes)).alias("_a"))
                 .select(spec.key, *[F.col(f"_a.{a}").alias(a) for a in spec.attributes],
                         "effective_date", "load_date"))


def newer_than_earlier(writes: DataFrame, spec: DimensionSpec, seed: DataFrame | None = None) -> DataFrame:
    """Keep candidates later than every write of their key in earlier batches.

    ``seed`` holds (key, _bmax): the newest effective_date already stored per key.
    """
    k = spec.key
    per_batch = writes.groupBy(k, "load_date").agg(F.max("effective_date").alias("_bmax"))
    if seed is not None:
        per_batch = per_batch.unionByName(seed.select(k, F.lit("").alias("load_date"), "_bmax"))
    earlier = Window.partitionBy(k).orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = (per_batch.withColumn("_prior", F.max("_bmax").over(earlier))
                      .where(F.col("load_date") != "")
                      .select(k, "load_date", "_prior"))
    return (writes.join(prior, [k, "load_date"])
                  .where(F.col("_prior").isNull() | (F.col("effective_date") > F.col("_prior")))
                  .drop("_prior"))


def newest_writes(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The newest write time of each key (``_bmax``), whether or not it made a version."""
    return staged.groupBy(spec.key).agg(F.max(as_millis(staged, spec.ts)).alias("_bmax"))


def drop_unchanged(new: DataFrame, spec: DimensionSpec, stored_open: DataFrame | None = None) -> DataFrame:
    """Drop new versions whose attributes equal (null-safely) their predecessor's.

    The predecessor is the previous version of the key: inside the same batch,
    else the last version of the key's previous batch, else the stored active
    version.  Comparing with the immediate predecessor collapses runs of equal
    versions, so A, A, B, A keeps A, B, A.
    """
    k = spec.key
    attrs = F.struct(*spec.attributes)
    cand = new.select(k, "load_date", "effective_date", attrs.alias("_a"), F.lit(True).alias("_new"))
    if stored_open is not None:
        cand = cand.unionByName(stored_open.select(k, "load_date", "effective_date", attrs.alias("_a"),
                                                   F.lit(False).alias("_new")))
    in_batch = Window.partitionBy(k, "load_date").orderBy("effective_date")
    batches = Window.partitionBy(k).orderBy("load_date")
    last_of_batch = (cand.groupBy(k, "load_date")
                         .agg(F.max_by("_a", "effective_date").alias("_last"))
                         .select(k, "load_date", F.lag("_last").over(batches).alias("_prev_batch_last")))
    c = (cand.withColumn("_prev_in", F.lag("_a").over(in_batch))
             .withColumn("_n_in", F.row_number().over(in_batch))
             .join(last_of_batch, [k, "load_date"]))
    prev = F.when(F.col("_n_in") > 1, F.col("_prev_in")).otherwise(F.col("_prev_batch_last"))
    keep = c.where(F.col("_new") & (prev.isNull() | ~prev.eqNullSafe(F.col("_a")))).select(k, "load_date", "effective_date")
    return new.join(keep, [k, "load_date", "effective_date"], "left_semi")


def chain(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Set expiry_date, is_active and next_load_date on versions of each key.

    The successor is found in two levels: inside the same (key, batch), then the
    first version of the key's next batch, read from a (key, batch) summary.
    """
    k = spec.key
    in_batch = Window.partitionBy(k, "load_date").orderBy("effective_date")
    batches = Window.partitionBy(k).orderBy("load_date")
    summary = (versions.groupBy(k, "load_date").agg(F.min("effective_date").alias("_first"))
                       .select(k, "load_date",
                               F.lead("_first").over(batches).alias("_nb_first"),
                               F.lead("load_date").over(batches).alias("_nb_load")))
    v = versions.withColumn("_next_in", F.lead("effective_date").over(in_batch)).join(summary, [k, "load_date"])
    next_eff = F.coalesce(F.col("_next_in"), F.col("_nb_first"))
    next_load = F.when(F.col("_next_in").isNotNull(), F.col("load_date")).otherwise(F.col("_nb_load"))
    return (v.withColumn("expiry_date", F.coalesce(next_eff, F.lit(OPEN_END).cast("bigint")))
             .withColumn("is_active", next_eff.isNull())
             .withColumn("next_load_date", next_load)
             .drop("_next_in", "_nb_first", "_nb_load"))


def build_history(staged: DataFrame, spec: DimensionSpec, through: str | None = None,
                  skip_unchanged: bool = False, attributes: Sequence[str] | None = None) -> DataFrame:
    """The dimension after applying every staged batch up to ``through`` in order.

    Returns the dimension's columns plus ``next_load_date``: the batch that
    created the successor version (null for the last version), which lets a
    lookup see the dimension as it stood at any earlier load.  ``attributes``
    names those to bring along (all by default); the versions stay the same.
    """
    s = staged if through is None else staged.where(F.col("load_date") <= through)
    left_out = [] if attributes is None else [a for a in spec.attributes if a not in attributes]
    new = newer_than_earlier(staged_writes(s, spec).drop(*left_out), spec)
    if skip_unchanged:
        new = drop_unchanged(new, spec)
    # numbered last, so that what is read afterwards needs no further shuffle
    keyed = dense_keys(chain(new, spec), ["load_date", spec.key, "effective_date"])
    return keyed.select(*[c for c in spec.columns if c not in left_out], "next_load_date")


def merge(dim: DataFrame | None, staged: DataFrame, spec: DimensionSpec,
          through: str | None = None, skip_unchanged: bool = False, seen: DataFrame | None = None) -> DataFrame:
    """Apply the staged batches later than the dimension's last load (up to ``through``).

    ``dim`` is a stored snapshot with the dimension's columns (or None for an
    empty dimension).  Closed versions pass through untouched; only each key's
    active version can be closed.  Any number of batches can be applied in
    one call: the result equals applying them one by one in load order.
    Returns the new snapshot plus ``next_load_date`` (see ``build_history``;
    null on versions that were already closed before these batches).  With
    ``skip_unchanged`` a write equal to its predecessor makes no version; such
    writes leave no trace in ``dim``, so merging day by day then also needs
    ``seen``, the newest write of each key so far (see ``newest_writes``).
    Keys without new writes pass through untouched.
    """
    s = staged if through is None else staged.where(F.col("load_date") <= through)
    if dim is None:
        return build_history(s, spec, skip_unchanged=skip_unchanged)
    stats = dim.agg(F.max("load_date").alias("last"), F.max("surrogate_key").alias("top")).first()
    last, top = stats["last"], stats["top"]
    if last is not None:
        s = s.where(F.col("load_date") > last)
    # a version that is marked without a new write goes through the steps below unchanged
    dim = mark_mentioned(dim, spec.key, s.select(spec.key), s.count(), "_touched")
    open_now = F.col("is_active") & F.col("_touched")
    stored = dim.where("_touched").select(spec.key, F.col("effective_date").alias("_bmax"))
    if seen is not None:
        stored = stored.unionByName(seen.select(spec.key, "_bmax"))
    seed = stored.groupBy(spec.key).agg(F.max("_bmax").alias("_bmax"))
    new = newer_than_earlier(staged_writes(s, spec), spec, seed)
    open_rows = dim.where(open_now).select("surrogate_key", spec.key, *spec.attributes,
                                                     "effective_date", "load_date")
    if skip_unchanged:
        new = drop_unchanged(new, spec, open_rows)
    keyed = dense_keys(new, ["load_date", spec.key, "effective_date"], after=int(top or 0))
    chained = chain(open_rows.unionByName(keyed), spec).select(*spec.columns, "next_load_date")
    closed = dim.where(~open_now).select(*spec.columns, F.lit(None).cast("string").alias("next_load_date"))
    return closed.unionByName(chained)


def with_next_load(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add ``next_load_date`` to a stored snapshot: the batch of each version's successor.

    The successor is the version of the same key starting at this version's
    expiry_date, so this is an equi-join on (key, time).
    """
    succ = dim.select(F.col(spec.key).alias("_sk_key"), F.col("effective_date").alias("_sk_eff"),
                      F.col("load_date").alias("next_load_date"))
    j = dim.join(succ, (F.col(spec.key) == F.col("_sk_key")) & (F.col("expiry_date") == F.col("_sk_eff")), "left")
    return j.drop("_sk_key", "_sk_eff")


def close_deleted(dim: DataFrame, deletions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """End each version at the first deletion of its key that falls inside it.

    ``deletions`` holds (key, deleted_at).  Copies, their order, unknown keys
    and deletions applied before change nothing.  Adds closed_by_deletion.
    """
    times = deletions.select(F.col(spec.key).alias("_gone"), as_millis(deletions, "deleted_at").alias("_at")).dropna()
    inside = ((F.col(spec.key) == F.col("_gone")) & (F.col("effective_date") < F.col("_at"))
              & (F.col("_at") < F.col("expiry_date")))
    ends = dim.join(times.distinct(), inside).groupBy("surrogate_key").agg(F.min("_at").alias("_end"))
    closed = F.col("_end").isNotNull()
    before = F.col("closed_by_deletion") if "closed_by_deletion" in dim.columns else F.lit(False)
    return (dim.join(ends, "surrogate_key", "left")
               .withColumn("expiry_date", F.coalesce("_end", "expiry_date"))
               .withColumn("is_active", F.col("is_active") & ~closed)
               .withColumn("closed_by_deletion", before | closed)
               .select(*spec.columns, "closed_by_deletion"))


def by_write_time(staged: DataFrame, spec: DimensionSpec, attributes: Sequence[str] | None = None) -> DataFrame:
    """The history in which every write counts from its own time on, whichever batch delivered it.

    ``load_date`` is the batch that first delivered the version's time.
    ``attributes`` names those to bring along, as in ``build_history``.
    """
    left_out = [] if attributes is None else [a for a in spec.attributes if a not in attributes]
    valid = staged.where(F.col(spec.key).isNotNull() & F.col(spec.ts).isNotNull())
    # the day of the write takes the place of the batch, so that no key's whole chain is sorted in one window
    writes = valid.select(spec.key, *spec.attributes, as_millis(staged, spec.ts).alias("effective_date"), F.col("load_date").alias("_batch"))
    days = writes.withColumn("load_date", F.floor(F.col("effective_date") / DAY_MS)).repartition(spec.key, "load_date")
    versions = (days.groupBy(spec.key, "load_date", "effective_date")
                    .agg(F.max(F.struct(*spec.attributes)).alias("_a"), F.min("_batch").alias("_delivered"))
                    .select(spec.key, "_a.*", "effective_date", "load_date", "_delivered").drop(*left_out))
    keyed = dense_keys(chain(versions, spec), ["effective_date", spec.key])
    return keyed.withColumn("load_date", F.col("_delivered")).select(
        *[c for c in spec.columns if c not in left_out])


def rejected_writes(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Staged rows no merge can use: null business key or null write time."""
    return staged.where(F.col(spec.key).isNull() | F.col(spec.ts).isNull())


def as_of_load(history: DataFrame, load_date: str) -> DataFrame:
    """The dimension as it stood after ``load_date``, from ``build_history`` output."""
    later = F.col("next_load_date").isNotNull() & (F.col("next_load_date") > load_date)
    return (history.where(F.col("load_date") <= load_date)
                   .withColumn("expiry_date", F.when(later, F.lit(OPEN_END).cast("bigint"))
                                               .otherwise(F.col("expiry_date")))
                   .withColumn("is_active", F.col("is_active") | later)
                   .withColumn("next_load_date", F.when(later, F.lit(None)).otherwise(F.col("next_load_date"))))


def valid_at(dim: DataFrame, t_ms) -> DataFrame:
    """Versions with effective_date <= t < expiry_date: at most one per key."""
    t = F.lit(t_ms) if not isinstance(t_ms, Column) else t_ms
    return dim.where((F.col("effective_date") <= t) & (t < F.col("expiry_date")))


def current(dim: DataFrame) -> DataFrame:
    """The active version of every key."""
    return dim.where(F.col("is_active"))


def changes(dim: DataFrame, spec: DimensionSpec, column: str, normalise=None) -> DataFrame:
    """Versions whose ``column`` differs null-safely from the key's previous version.

    The previous version is the one whose expiry_date equals this version's
    effective_date, so this is an equi-join on (key, time) rather than a window
    over each key's whole chain.  ``normalise`` maps the column before comparing
    (e.g. to a trimmed label).  Returns key, changed_at, old, new and the new
    version's surrogate_key; first versions give no row.
    """
    norm = normalise or (lambda c: c)
    cur = dim.select(spec.key, "surrogate_key", "effective_date", norm(F.col(column)).alias("new"))
    prev = dim.where(~F.col("is_active")).select(spec.key, F.col("expiry_date").alias("effective_date"),
                                                norm(F.col(column)).alias("old"))
    return (cur.join(prev, [spec.key, "effective_date"])
               .where(~F.col("old").eqNullSafe(F.col("new")))
               .select(spec.key, F.col("effective_date").alias("changed_at"), "old", "new", "surrogate_key"))


def tier_label(c="membership_tier") -> Column:
    return label(c)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
