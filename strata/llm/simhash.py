"""Near duplicates by SimHash fingerprints, compared only around shared anchor points.

Fingerprints have 64 bits.  Two of them within ``max_distance`` bits differ in
at most one bit in one of ``max_distance // 2 + 1`` equal parts.  The anchors of
a part are the codewords of a Hamming code on its first 2**m - 1 bits, with the
remaining bits as they are: every value lies within one bit of exactly one
anchor, its home (covering radius 1).  A fingerprint is copied to all anchors
within radius + 1 of its part, about half as many as the part has bits, and
meets there the fingerprints at home.  So no close pair is lost, however many
fingerprints there are, and far ones seldom meet.

* Null texts count as empty; texts without words have fingerprint 0 and are
  linked like any other.
* Equal fingerprints are folded into one before the comparison, so groups of
  copies cost nothing.
* A null id never names a group unless all ids of the group are null.
  ``drop_near_copies`` keeps the row with the smallest id of each group, of
  repeated rows one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import components
from strata.llm.rows import pick_rows
from strata.session import checkpoint_base

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at: at + BLOCK].tolist(), ends[at: at + BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(line[a:z], SEED) for a, z in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _bit(i: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), i.cast("int"))


def _home(value: Column, code_bits: int) -> Column:
    """The anchor nearest to ``value``: the bit that the Hamming checks point to is flipped."""
    wrong = F.lit(0)
    for k in range(code_bits.bit_length()):
        mask = sum(1 << (p - 1) for p in range(1, code_bits + 1) if p >> k & 1)
        wrong = wrong + (F.bit_count(value.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
    return F.when(wrong == 0, value).otherwise(value.bitwiseXOR(_bit(wrong - 1)))


def _homes_nearby(value: Column, width: int, code_bits: int) -> Column:
    """The anchors of all values that differ from ``value`` in one of its ``width`` bits."""
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: _home(value.bitwiseXOR(_bit(i)), code_bits))


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """(a, b) with a < b for all values of the one column of ``prints`` that differ in up to ``max_distance`` bits.

    The values are distinct.  A pair may be returned once for each part.
    """
    parts = max_distance // 2 + 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    value = F.col(prints.columns[0])
    home, around = [], []
    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
        width = high - low
        code_bits = (1 << (width + 1).bit_length() - 1) - 1
        here = F.shiftrightunsigned(value, low)
        here = here if width == 64 else here.bitwiseAND(F.lit((1 << width) - 1))
        home.append(_home(here, code_bits))
        around.append(F.array_distinct(F.array_append(_homes_nearby(here, width, code_bits), home[-1])))
    at_home = prints.select(value.alias("a"), F.posexplode(F.array(*home)).alias("part", "anchor"))
    copies = (prints.select(value.alias("b"), F.posexplode(F.array(*around)).alias("part", "anchors"))
                    .select("b", "part", F.explode("anchors").alias("anchor")))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return at_home.join(copies, ["part", "anchor"]).where(near).select("a", "b")


def _grouped(rows: DataFrame, max_distance: int) -> DataFrame:
    """``rows`` (with a column fingerprint) and root, the smallest fingerprint of each row's component."""
    # each fingerprint becomes dozens of rows, so they are dealt out again after the copies are folded
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = rows.select("fingerprint").distinct().repartition(tasks).checkpoint()
    roots = components(close_pairs(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    return rows.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id, the smallest id it is linked with."""
    checkpoint_base(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    grouped = _grouped(rows, max_distance)
    names = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    return grouped.join(names, "root").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns unchanged."""
    checkpoint_base(docs.sparkSession)
    key = F.concat_ws(":", F.xxhash64(text_col), F.col(id_col).cast("string"))
    rows = docs.select(F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), key.alias("key")).alias("row"),
                       fingerprints(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    first = _grouped(rows, max_distance).groupBy("root").agg(F.min("row").alias("row"))
    return pick_rows(docs, key, first.select("row.key"))
