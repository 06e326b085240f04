"""Byte-level BPE: token ids of whole texts, and texts back from ids.

A text is cut into chunks that overlap by some characters, so that one very
long document is worked on by many tasks.  The chunks are pre-tokenised
independently.  A chunk that starts in the middle of a word finds other
boundaries than its predecessor at first, but once both have a boundary at the
same place they agree from there on.  The chunks are stitched at the first such
place, and the pieces between two stitches are encoded, again in parallel.

Chunks end before a blank that follows a word, where any split pattern that
keeps blanks at the front of words has a boundary; so neighbours always meet.
A text without such a place is one chunk.

* A null text counts as empty and has no tokens.
* Repeated rows and repeated ids are encoded one by one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
TEXTS = 200


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines})


def chunks(text: str, size: int = CHUNK, overlap: int = OVERLAP) -> list[tuple[int, str]]:
    """(start, chunk) of a text; each chunk begins at least ``overlap`` characters before the last one ends."""
    found, start = [], 0
    while True:
        end = start + size
        while (end := text.find(" ", end)) > 0 and text[end - 1].isspace():
            end += 1
        if end < 0:
            return [*found, (start, text[start:])]
        found.append((start, text[start:end]))
        start = end - overlap


def word_ends(text: str, start: int, low: int, high: int, pattern: str = PATTERN) -> list[int]:
    """Positions from ``low`` to ``high`` where a piece ends in a visible character, ``text`` beginning at ``start``."""
    ends = (m.end() for m in regex.finditer(pattern, text))
    return [start + e for e in ends if low <= start + e <= high and not text[e - 1].isspace()]


def _stitched(docs: DataFrame, pattern: str, size: int, overlap: int) -> DataFrame:
    """Rows (doc, chunk, text): the texts of ``docs`` (doc, text) cut at pre-token boundaries."""
    @F.pandas_udf("array<struct<start:int,text:string>>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "text": t} for s, t in chunks(x, size, overlap)] for x in texts])

    @F.pandas_udf("struct<head:array<int>,tail:array<int>>")
    def bounds(starts: pd.Series, texts: pd.Series) -> pd.DataFrame:
        found = []
        for s, t in zip(starts, texts):
            ends = word_ends(t, s, s, s + len(t), pattern)
            found.append(([e for e in ends if e <= s + overlap], [e for e in ends if e >= s + len(t) - overlap]))
        return pd.DataFrame(found, columns=["head", "tail"])

    cuts = (docs.select("doc", F.posexplode(cut("text")).alias("chunk", "part")).select("doc", "chunk", "part.*")
                .repartition("doc", "chunk").withColumn("ends", bounds("start", "text")))
    order = Window.partitionBy("doc").orderBy("chunk")
    meet = F.array_min(F.array_intersect("ends.head", F.lag("ends.tail").over(order)))
    begin = F.coalesce(F.col("meet"), F.lit(0))
    length = F.coalesce(F.lead("meet").over(order) - begin, F.length("text"))
    return (cuts.withColumn("meet", meet).withColumn("length", length)
                .select("doc", "chunk", F.substring("text", begin - F.col("start") + 1, F.col("length")).alias("text"))
                .repartition("doc", "chunk"))


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(id, ids) for every document; ``ranks`` is the content of a tiktoken rank file."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(shared.value, pattern)
        for texts in batches:
            for at in range(0, len(texts), TEXTS):
                yield pd.Series([np.array(encoding.encode_ordinary(t), np.int32) for t in texts.iloc[at: at + TEXTS]])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > size
    short = rows.where(~is_long).select("id", ids("text").alias("ids"))
    cut = rows.where(is_long).select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("doc"), "text")
    joined = (_stitched(cut, pattern, size, overlap).select("doc", F.struct("chunk", ids("text").alias("ids")).alias("part"))
              .groupBy("doc").agg(F.sort_array(F.collect_list("part")).alias("parts"))
              .select("doc.id", F.flatten("parts.ids").alias("ids")))
    return short.union(joined).withColumnRenamed("id", id_col)


def decode(ids: Column, ranks: bytes, session, pattern: str = PATTERN) -> Column:
    """The bytes that token ids stand for, end to end; null for null."""
    shared = session.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def text(rows: pd.Series) -> pd.Series:
        encoding = _encoding(shared.value, pattern)
        return pd.Series([None if r is None else encoding.decode_bytes(r.tolist()) for r in rows], dtype=object)

    return text(ids)


def ids_sha256(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by single spaces."""
    @F.pandas_udf("string")
    def digest(rows: pd.Series) -> pd.Series:
        return pd.Series([sha256(" ".join(map(str, r.tolist())).encode()).hexdigest() for r in rows], dtype=object)

    return digest(ids)
