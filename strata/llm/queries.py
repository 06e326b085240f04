"""The operators of this package over a folder of tables, with the settings used in production.

Every function takes (spark, folder), reads whole tables and returns one row
per document or page.  Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (byte_bpe, decontaminate, exact_dedup, language, line_dedup, quality, shards, simhash,
                        token_counts, token_files, url_filter)
from strata.llm.shipping import ship_package
from strata.session import new_work_dir

GOOD = 0.3
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(row_id: Column, folds: int) -> Column:
    """Stable fold of a document, from its id."""
    return F.crc32(row_id.cast("string")) % folds


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text up to white space, and which one stays."""
    return exact_dedup.mark_copies(table(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Learned from the labelled documents outside the held-out fifth."""
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return quality.fit_quality(table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out for checking."""
    score = quality.quality_score(F.col("text"), quality_model(spark, folder), spark)
    return (table(spark, folder, "documents").select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out for checking."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language.language_of(F.col("text"), language.fit_language(docs.where(~held_out)), spark)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by steps of up to three bits."""
    return simhash.near_copies(table(spark, folder, "documents"))


def encoded(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, token ids and their number, with digests of the ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = byte_bpe.encode(docs, ranks)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_bpe.ids_sha256(F.col("ids")).alias("ids_sha256"),
                      F.sha2(byte_bpe.decode(F.col("ids"), ranks, spark), 256).alias("decoded_sha256"), "ids")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, as digests, and the round trip back to text."""
    return encoded(spark, table(spark, folder, "documents")).drop("ids")


def ranked_pieces(model: bytes) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece vocabulary that text can match, with log probabilities that fall with their rank by Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return [(pieces.id_to_piece(i), -math.log(i + 1)) for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many unigram tokens each document has, to plan a corpus by tokens before encoding it."""
    count = token_counts.token_count(F.col("text"), ranked_pieces(tokenizer_file("piece_bpe_32k.model")), spark)
    return table(spark, folder, "documents").select("doc_id", "source", count.alias("n_tokens"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that occur on at least ten sources."""
    return line_dedup.drop_boilerplate(table(spark, folder, "documents")).select("row.doc_id", "text", "n_lines", "n_removed")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in each document, and how many of its words they cover."""
    found = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("row.doc_id", "hits.n_words", decontaminate.words_hit(F.col("hits.spans")).alias("n_hit"),
                        F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array("hits.items"), ","), 256).alias("items_sha256"),
                        (F.size("hits.spans") > 0).alias("contaminated"))


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back where each document lies in them."""
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json").decode(),
                             metadata=("lang", "source"))
    return token_files.positions(spark, path).withColumnRenamed("id", "doc_id")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each page is allowed or blocked, and by which rule."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents dealt into 40 training shards of nearly equal bytes, copies of a text together."""
    check = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    found = shards.assign_shards(table(spark, folder, "documents"), 40, keep=[check])
    return found.select("doc_id", "size", "kept.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
