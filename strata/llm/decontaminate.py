"""Benchmark decontamination: test passages found in, and taken out of, training texts.

Texts are lower-cased (A-Z) and reduced to words of letters, digits and
non-ASCII characters.  Every ``window`` consecutive words of a benchmark item
form an n-gram; an item with fewer words is one n-gram.  The n-grams go to all
tasks as a hash table that maps their words to the items; each window of a
document is looked up in it, which also compares the words themselves.

The table is broadcast in blocks of at most ``block_bytes`` of benchmark text,
each of which is one more search of the documents.  A table takes up to about
55 times its text, so a block of 4 MB stays near 220 MB in each task.

* Texts are searched whole, however long; repeated documents are searched each.
* Null and empty texts have no words and are clean; so are items without words.
* An item is named by its id as text; items that repeat an id count once, and
  items without an id are still searched for but not named.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_BYTES = 4 << 20
HITS = "struct<n_words:long,spans:array<int>,items:array<string>>"
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_WORD = regex.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def ngrams(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> dict[int, dict[bytes, set[str | None]]]:
    """By number of words: the n-grams of all items and the ids of the items that have them."""
    found: dict[int, dict[bytes, set[str | None]]] = {}
    for item, text in items:
        if own := words(text):
            size = min(window, len(own))
            for i in range(len(own) - size + 1):
                found.setdefault(size, {}).setdefault(b" ".join(own[i: i + size]), set()).add(item)
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges without their overlaps, in order."""
    joined: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if joined and low <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(high, joined[-1][1])
        else:
            joined.append((low, high))
    return joined


def search(text: str | None, known: dict[int, dict[bytes, set[str | None]]]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, ranges of words that lie in a known n-gram, and ids of the items found."""
    own = words(text)
    line = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own]) - 1 if own else np.zeros(0, int)
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends, spans, items = ends.tolist(), [], set()
    for size, table in known.items():
        for i, (a, z) in enumerate(zip(starts, ends[size - 1:])):
            if (gram := line[a:z]) in table:
                spans.append((i, i + size))
                items |= table[gram]
    return len(own), merged(spans), items - {None}


def _searching(shared: Broadcast) -> Callable[..., Column]:
    """Function of a text and its hits so far: these and the hits of the n-grams in ``shared``."""
    @F.pandas_udf(HITS)
    def hits_in(texts: pd.Series, hits: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans, names in zip(texts, hits["spans"], hits["items"]):
            n, new, found = search(text, shared.value)
            if spans is not None:
                new, found = merged([*new, *zip(spans[::2], spans[1::2])]), found | set(names)
            rows.append((n, [at for span in new for at in span], sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return hits_in


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` packed as column row, with hits: n_words, spans (first and past-the-end word, in turn) and items."""
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    marked = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.lit(None).cast(HITS).alias("hits"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        shared = spark.sparkContext.broadcast(ngrams([tuple(r) for r in part.collect()], window))
        marked = marked.withColumn("hits", _searching(shared)(F.col("row")[text_col], "hits"))
    return marked


def words_hit(spans: Column) -> Column:
    """Number of words in ``spans``."""
    signed = F.transform(spans, lambda at, i: F.when(i % 2 == 0, -at).otherwise(at).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, b: a + b)


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark passage occurs, unchanged."""
    return find_passages(docs, items, **options).where(F.size("hits.spans") == 0).select("row.*")


def cut_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, without the words of benchmark passages and what stands between those."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or not len(s) else without(t, s.tolist()) for t, s in zip(texts, spans)], dtype=object)

    found = find_passages(docs, items, text_col=text_col, **options)
    return found.withColumn("row", F.col("row").withField(f"`{text_col}`", cut(F.col("row")[text_col], "hits.spans"))).select("row.*")


def without(text: str, spans: list[int]) -> str:
    """``text`` without the words of ``spans``."""
    raw = text.encode()
    at = [m.span() for m in _WORD.finditer(raw.lower())]
    cuts = [0, *(x for low, high in zip(spans[::2], spans[1::2]) for x in (at[low][0], at[high - 1][1])), len(raw)]
    return b"".join(raw[a:z] for a, z in list(pairwise(cuts))[::2]).decode()
