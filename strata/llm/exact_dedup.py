"""Exact duplicates: documents whose texts are equal up to white space.

Copies are combined in three steps, each of which compares whole texts and not
just their digests: within every input task, then within salted groups of a
digest (so that a text which fills a third of the corpus is merged by many
tasks), then across the salts, where only one row per text and salt is left.

* A null text counts as empty, and all empty texts are copies of each other.
* The row with the smallest id stays; a null id counts as the largest.
* Repeated rows with one id are all marked as kept by ``mark_copies``, since
  they are the same document; ``drop_copies`` keeps one of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import pick_rows
from strata.session import checkpoint_base

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _texts(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    return (docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
                .withColumn("digest", digest(F.col("body"))))


def _groups(texts: DataFrame, salts: int) -> tuple[DataFrame, list[str]]:
    """One row per distinct text (keep_id, group_size) and the columns that name the text.

    The digest names it, unless two different texts share one: then the whole
    text does.
    """
    checkpoint_base(texts.sparkSession)
    salted = (texts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
                   .groupBy("digest", "salt", "body")
                   .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    merged = (salted.repartition("digest").groupBy("digest", "body")
                    .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    by_digest = (merged.groupBy("digest")
                       .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                            F.count(F.lit(1)).alias("texts"))
                       .checkpoint())
    if by_digest.where("texts > 1").isEmpty():
        return by_digest.drop("texts"), ["digest"]
    return merged, ["digest", "body"]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256, salts: int = 64) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and the SHA-256 of the normalised text."""
    texts = _texts(docs, id_col, text_col, digest)
    groups, names = _groups(texts, salts)
    hashed = F.lower(F.hex("digest")) if digest is sha256 else F.sha2("body", 256)
    return (texts.join(groups, names)
                 .select(F.col("id").alias(id_col), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), hashed.alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 64) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    def key(digest: Column, row_id: Column) -> Column:
        return F.concat_ws(":", F.hex(digest), row_id.cast("string"))

    groups, _ = _groups(_texts(docs, id_col, text_col, sha256), salts)
    return pick_rows(docs, key(sha256(normalised(F.col(text_col))), F.col(id_col)),
                     groups.select(key(F.col("digest"), F.col("keep_id")).alias("key")))
