"""Dividing a corpus into shards of nearly equal size, with copies of a text always in one shard.

Texts are put in the order of their hashes, which mixes sources and languages,
and cut into contiguous shards.  The capacity of a shard is the smallest at
which the texts still fit: it is found by binary search, filling shards greedily
at each candidate.  A text whose copies alone exceed it has a shard to itself.
Within that capacity, the cuts are placed where the shards come out most even.

The search sees texts as 65,536 pieces of neighbours in that order, however large
the corpus is, so what reaches the driver is bounded; a shard exceeds the best
possible capacity by less than one piece.

* A null text counts as empty.  Texts of any length are one unit.
* Repeated rows each have a slot of their own, in the order of their ids.
* An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.numbering import numbered

PIECE_BITS = 16
ROW_BYTES = 16


def running(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Running sums from 0; a piece larger than a shard fills just one."""
    return np.concatenate([[0], np.cumsum(np.minimum(sizes, capacity))])


def fits(sizes: np.ndarray, capacity: int, shards: int) -> bool:
    """Whether shards of ``capacity``, filled greedily, take all pieces."""
    ends, at = running(sizes, capacity), 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
    return at == len(sizes)


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which contiguous runs of ``sizes`` fit into the shards, with a shard for each larger piece."""
    low, high = 1, max(1, int(sizes.sum()))
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(sizes, middle, shards) else (middle + 1, high)
    return low


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each piece: contiguous, within the smallest capacity, and otherwise as even as possible."""
    capacity = smallest_capacity(sizes, shards)
    ends = running(sizes, capacity)
    # from where on the rest fits into the last k shards
    latest = [len(sizes)]
    for _ in range(shards):
        latest.append(int(np.searchsorted(ends, ends[latest[-1]] - capacity, side="left")))
    starts = [0]
    for left in range(shards, 0, -1):
        at = starts[-1]
        even = ends[at] + (ends[-1] - ends[at]) / left
        near = int(np.abs(ends - even).argmin())
        full = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        starts.append(min(max(near, at + 1, latest[left - 1]), full))
    return np.repeat(np.arange(shards), np.diff(starts))


def _placed(docs: DataFrame, text_col: str) -> tuple[Column, Column, Column]:
    """Where a text stands in the order, the piece that it belongs to, and its size in bytes with what a row costs."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.xxhash64(text)
    return place, F.shiftrightunsigned(place, 64 - PIECE_BITS), F.octet_length(text).cast("long") + ROW_BYTES


def shard_of_piece(docs: DataFrame, shards: int, text_col: str = "text") -> DataFrame:
    """(piece, shard), of at most 65,536 rows."""
    _, piece, size = _placed(docs, text_col)
    found = docs.select(piece.alias("piece"), size.alias("size")).groupBy("piece").agg(F.sum("size").alias("size")).toPandas()
    found = found.sort_values("piece")
    if len(found):
        found["shard"] = cut(found["size"].to_numpy("int64"), shards)
    rows = [(int(p), int(s)) for p, s in zip(found["piece"], found["shard"])] if len(found) else []
    return docs.sparkSession.createDataFrame(rows, "piece long, shard int")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  keep: Sequence[Column] = ()) -> DataFrame:
    """Per row: its id, ``size``, ``shard``, gapless ``slot`` in it, and ``keep`` as the struct ``kept``."""
    place, piece, size = _placed(docs, text_col)
    rows = docs.select(F.col(id_col).alias("id"), place.alias("place"), piece.alias("piece"), size.alias("size"),
                       F.struct(F.lit(0), *keep).alias("kept"))
    dealt = rows.join(F.broadcast(shard_of_piece(docs, shards, text_col)), "piece")
    return numbered(dealt, ["shard"], ["place", "id"]).select(
        F.col("id").alias(id_col), "size", "shard", F.col("pos").alias("slot"), "kept")


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole rows as Parquet, in a folder for each shard; a shard may have several files."""
    place, piece, _ = _placed(docs, text_col)
    order = F.struct(place.alias("place"), F.col(id_col).alias("id"))
    rows = docs.select(piece.alias("piece"), order.alias("order"), F.struct("*").alias("row"))
    dealt = rows.join(F.broadcast(shard_of_piece(docs, shards, text_col)), "piece")
    (dealt.repartitionByRange("shard", "order").sortWithinPartitions("shard", "order")
          .select("row.*", F.col("shard").alias("_shard")).write.partitionBy("_shard").parquet(path))
