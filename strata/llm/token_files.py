"""Token ids in Parquet files that can be read in part.

Each row is a document: its id, n_tokens, the ids as a list column and any
metadata columns as the struct ``meta``.  Documents are in ascending order of
their id across and within files.  Ids below 2**16 or so repeat often, so the
list column is dictionary-encoded (two bytes an id) and compressed; row groups
have a fixed size and carry page indexes.  A reader can therefore take only the
lengths, only the metadata, or only the documents of a range of ids.

* A null text counts as empty; its only token is the end id.
* Rows with a null id come first; repeated ids stand side by side.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.byte_bpe import PATTERN

REMEMBERED = 24 << 20  # bytes of words whose ids a task keeps
PIECES = 100_000
LONG_PIECE = 100
PORTION = 12 << 20
FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": 64 << 20, "parquet.page.size": 1 << 20,
                "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": 1 << 20}


_PIECE = regex.compile(PATTERN)
# Byte-level vocabularies write a byte as the visible character with its number, all others as characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_BLANK = chr(_LETTERS[32])


class WordIds:
    """Token ids of words under a byte-level BPE tokenizer, learned when a word is first met.

    A word is what stands between two blanks, with the blank before it.  A word
    that begins with a visible character has the same ids in every text, since
    no piece reaches over a blank that follows a word.  Texts with other words
    (blanks in a row, a blank before a line end) are encoded whole.

    Known words are kept as one Arrow array and their ids as one numpy array, which
    take a tenth of the memory of a dictionary, and are looked up for many texts at once.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], "string")
        self.ids, self.sizes = np.zeros(0, "<i4"), np.zeros(0, "int32")
        self.pieces: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> list[bytes]:
        """Ids of words that follow a blank; none for those that texts are encoded whole for."""
        if len(self.pieces) > PIECES:
            self.pieces.clear()
        found = []
        for word in words:
            letters = word.rstrip(punctuation)
            if not word or word[0].isspace():
                found.append(b"")
            elif letters.isalpha():
                end = word[len(letters):]
                found.append(self.tokens(" " + letters) + b"".join(map(self.piece, _PIECE.findall(end) if end else ())))
            else:
                found.append(b"".join(map(self.piece, _PIECE.findall(" " + word))))
        return found

    def piece(self, piece: str) -> bytes:
        if piece not in self.pieces and len(piece) <= LONG_PIECE:
            self.pieces[piece] = self.tokens(piece)
        return self.pieces.get(piece) or self.tokens(piece)

    def tokens(self, piece: str) -> bytes:
        written = piece.replace(" ", _BLANK) if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(_LETTERS)
        return array("i", [t.id for t in self.model.tokenize(written)]).tobytes()

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<i4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct ``words`` stands among the known ones; new ones are learned."""
        if self.words.nbytes > REMEMBERED:
            self.forget()
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        places = at.fill_null(-1).to_numpy().copy()
        places[places < 0] = len(self.words) + np.arange(len(new))
        found = self.learn(new.to_numpy(zero_copy_only=False).tolist())
        self.words = pa.concat_arrays([self.words, new])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<i4")])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), "int32", len(found)) // 4])
        return places

    def encode(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The ids of each text, then ``end``, as lists of 32-bit integers."""
        split = pc.split_pattern(texts, " ")
        bounds, words = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        starts, distinct = bounds[:-1], words.dictionary
        places = self.places(distinct)
        codes = places[words.indices.to_numpy()]
        # the first word of a text has no blank before it; where another word is odd, the whole text stands for its first word
        odd = self.sizes[codes] == 0
        odd[starts] = False
        odd_texts = np.logical_or.reduceat(odd, starts)
        firsts = distinct.take(words.indices.take(pa.array(starts))).to_pylist()
        for i in np.flatnonzero(odd_texts):
            firsts[i] = texts[int(i)].as_py()
        more = [*self.whole(firsts), b"", end]
        sizes = np.concatenate([self.sizes, np.fromiter(map(len, more), "int32", len(more)) // 4])
        codes[np.repeat(odd_texts, np.diff(bounds))] = len(sizes) - 2
        codes[starts] = len(self.sizes) + np.arange(len(starts))
        codes = np.insert(codes, bounds[1:], len(sizes) - 1)

        counts, begins = sizes[codes], (np.cumsum(sizes, dtype="int32") - sizes)[codes]
        ends = np.cumsum(counts, dtype="int32")
        known = np.concatenate([self.ids, np.frombuffer(b"".join(more), "<i4")])
        ids = known[np.repeat(begins - ends + counts, counts) + np.arange(ends[-1], dtype="int32")]
        offsets = np.concatenate([[0], ends[bounds[1:] + np.arange(len(starts))]])
        return pa.ListArray.from_arrays(pa.array(offsets, "int32"), pa.array(ids, "int32"))


def portions(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``PORTION`` bytes, so that memory doesn't depend on how long they are."""
    number = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // PORTION
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 0, id_col: str = "doc_id",
                 text_col: str = "text", metadata: tuple[str, ...] = (), options: dict | None = None) -> None:
    """Encode all documents into new files under ``path``.

    ``tokenizer`` is the JSON definition of a byte-level BPE tokenizer;
    ``end_id`` is appended to each document; ``options`` override ``FILE_OPTIONS``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = b"" if end_id is None else np.array([end_id], "<i4").tobytes()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_ids(shared.value)
        for texts in batches:
            yield from (words.encode(part, end) for part in portions(texts))

    meta = [F.struct(*metadata).alias("meta")] if metadata else []
    (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *meta)
         .repartitionByRange("id").sortWithinPartitions("id")
         .withColumn("tokens", encode("text"))
         .select("id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", *(["meta"] if metadata else []),
                 F.spark_partition_id().alias("file"))
         .write.options(**{**FILE_OPTIONS, **(options or {})}).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, n_tokens, tokens and, if written, meta); columns that aren't selected aren't read."""
    return spark.read.parquet(path).drop("file")


def positions(spark: SparkSession, path: str) -> DataFrame:
    """id, start (number of tokens in all documents before), n_tokens and the CRC-32 of the ids as 32-bit integers.

    A running sum within each file is shifted by the total of the files before it.
    """
    @F.arrow_udf("long")
    def crc32(rows: pa.Array) -> pa.Array:
        ids, ends = memoryview(rows.values.to_numpy()).cast("B"), (rows.offsets.to_numpy() * 4).tolist()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], "int64")

    files = spark.read.parquet(path)
    rows = files.select("id", "n_tokens", "file", F.col("_metadata.row_index").alias("row"), crc32("tokens").alias("ids_crc32"))
    totals = files.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return rows.withColumn("within", within).join(before, "file").select(
        "id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
