"""Boilerplate lines: lines that occur on many different sites.

Each distinct line gets a HyperLogLog sketch of the sites it was seen on.
Sketches are merged by aggregation, so a line that is on every page costs one
small sketch per task.  Where an estimate is too near the threshold to be sure
(within three standard errors), the sites of that line are counted exactly.

* Lines are compared without white space around them.  However short, a line
  is boilerplate once it is on enough sites; only blank lines always stay.
  ``min_chars`` can be raised to keep all shorter lines.
* Rows without a site count for no site, but lose their boilerplate too.
* Null texts stay null; a text that was all boilerplate becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 11


def _trimmed(line: Column) -> Column:
    return F.trim(F.translate(line, "\t\r\x0b\x0c", "    "))


def line_key(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def _lines(text: Column, min_chars: int) -> Column:
    """Keys of the lines of a text that are long enough."""
    return F.transform(F.filter(F.split(text, "\n"), lambda x: F.length(_trimmed(x)) >= min_chars), line_key)


def boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text", min_sites: int = 10,
                min_chars: int = 1, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Keys of the lines that occur on at least ``min_sites`` sites."""
    lines = docs.select(F.col(site_col).cast("string").alias("site"), F.explode(_lines(F.col(text_col), min_chars)).alias("line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites"))
    unsure = 3 * 1.04 / 2 ** (sketch_bits / 2)
    often = spread.where(F.col("sites") >= min_sites * (1 - unsure)).select(
        "line", (F.col("sites") > min_sites * (1 + unsure)).alias("sure"))
    near = often.where("NOT sure").select("line")
    counted = lines.join(near, "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("sites"))
    return often.where("sure").select("line").union(counted.where(F.col("sites") >= min_sites).select("line"))


def drop_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text", min_sites: int = 10,
                     min_chars: int = 1) -> DataFrame:
    """``docs`` packed as column row, with the remaining text as text and the numbers of lines before and removed."""
    known = boilerplate(docs, site_col, text_col, min_sites, min_chars)
    text = F.col(text_col)
    found = (docs.select(F.xxhash64(text).alias("key"), F.explode(F.array_distinct(_lines(text, min_chars))).alias("line"))
                 .join(known, "line", "left_semi").groupBy("key").agg(F.collect_set("line").alias("found")))
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.xxhash64(text).alias("key"))
    lines = F.split(F.col("row")[text_col], "\n")
    clean = F.filter(lines, lambda x: (F.length(_trimmed(x)) < min_chars) | ~F.array_contains("found", line_key(x)))
    kept = F.when(F.col("found").isNull(), lines).otherwise(clean)
    return packed.join(found, "key", "left").withColumn("kept", kept).select(
        "row", F.array_join("kept", "\n").alias("text"), F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size("kept")).alias("n_removed"))
