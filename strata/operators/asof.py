"""Looking up the last version before each event, at a cost that doesn't grow with the number of versions.

An equi-join on the key pairs an event with every version of its key, which is
fine for a few versions but not for a price that changes by the hour.  Here events
and versions are sorted together, by key and time, over all tasks.  Inside a task,
the last version seen so far holds for the events after it; the last version of a
task is carried on to the tasks after it, from one row per key and task.  So a key
of any size, in events or versions, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_base


def last_version(events: DataFrame, versions: DataFrame, key: tuple[Column, Column], time: tuple[Column, Column],
                 name: str) -> DataFrame:
    """Add ``name`` to each event: the version (as a struct) with the greatest time not after the event's, or null.

    ``key`` and ``time`` are given for events and for versions, and have one type
    each; of versions with equal keys and times, the greatest counts.  Events
    without a key or time get null.
    """
    checkpoint_base(events.sparkSession)
    event, version = F.struct(*[events[c] for c in events.columns]), F.struct(*[versions[c] for c in versions.columns])
    known = versions.where(key[1].isNotNull() & time[1].isNotNull()).groupBy(key[1].alias("k"), time[1].alias("t")).agg(
        F.max(version).alias("version"))
    rows = events.select(key[0].alias("k"), time[0].alias("t"), event.alias("event")).unionByName(known, allowMissingColumns=True)
    # versions go before the events of the same time; events of the same time may lie in several tasks
    order = ["k", "t", F.col("event").isNotNull(), F.xxhash64("event")]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("k", "task").orderBy("t", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("k").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.where("k IS NOT NULL").groupBy("k", "task").agg(F.max_by("version", F.when(F.col("version").isNotNull(), F.col("t"))).alias("last"))
                     .select("k", "task", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    keyed = placed.where("k IS NOT NULL").withColumn("near", F.last("version", ignorenulls=True).over(so_far)).where("event IS NOT NULL")
    found = keyed.join(carried, ["k", "task"]).select("event", F.when(F.col("t").isNotNull(), F.coalesce("near", "carried")).alias(name))
    return found.unionByName(placed.where("k IS NULL").select("event"), allowMissingColumns=True).select("event.*", name)
