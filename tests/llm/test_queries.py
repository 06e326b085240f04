"""The queries over a folder of tables and the corpus pipeline, on small tables made up for the test."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import queries

GOOD = "the river runs past quiet fields where people walk home in the evening light and talk about their day".split()
BAD = "click win free cash now buy cheap pills offer deal bonus casino prize".split()
GERMAN = "der fluss fließt an stillen feldern vorbei und die menschen gehen am abend langsam nach hause zurück".split()
PASSAGE = "an exam asks which of these seven planets has the longest day and the coldest night of all"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """240 documents: good and bad English, German, odd ones, copies and one with a benchmark passage."""
    rng, folder = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    texts = []
    for i in range(240):
        words = (GOOD, BAD, GERMAN)[i % 3]
        texts.append(" ".join(rng.choices(words, k=40)))
    texts[0], texts[3], texts[6], texts[9] = None, "", texts[12], f"{texts[15]} {PASSAGE}"
    docs = [(i, t, "de" if i % 3 == 2 else "en", f"s{i % 12}", len(t or ""), "x") for i, t in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score string"),
        "labels": spark.createDataFrame([(i, int(i % 3 != 1), 0) for i in range(240)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, PASSAGE)], "item_id long, text string"),
        "pages": spark.createDataFrame([(1, "http://a.example.org/es/x"), (2, None), (3, "https://b.com/fr/"), (4, "http://c.net")], "page_id long, url string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder, texts


def test_every_document_gets_one_row(spark, corpus):
    folder, texts = corpus
    wanted = {
        queries.exact_copies: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
        queries.near_copies: ["doc_id", "fingerprint", "component_id"],
        queries.document_tokens: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        queries.unigram_token_counts: ["doc_id", "n_tokens"],
        queries.documents_without_boilerplate: ["doc_id", "text"],
        queries.token_positions: ["doc_id", "start", "n_tokens", "ids_crc32"],
        queries.document_shards: ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    }
    for query, columns in wanted.items():
        rows = query(spark, folder)
        assert set(columns) <= set(rows.columns), query.__name__
        assert sorted(r.doc_id for r in rows.select("doc_id").collect()) == list(range(len(texts))), query.__name__


def test_quality_and_language_hold_documents_out(spark, corpus):
    folder, texts = corpus
    quality = queries.document_quality(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in quality)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in quality)
    judged = [r for r in quality if r.held_out and texts[r.doc_id]]
    assert sum(r.predicted == (r.doc_id % 3 != 1) for r in judged) >= 0.9 * len(judged)
    found = queries.document_language(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert {r.lang_pred for r in found if not texts[r.doc_id]} == {"und"}
    judged = [r for r in found if r.held_out and texts[r.doc_id]]
    assert sum((r.lang_pred == "de") == (r.doc_id % 3 == 2) for r in judged) >= 0.9 * len(judged)


def test_passages_and_addresses(spark, corpus):
    folder, _ = corpus
    hit = queries.benchmark_passages(spark, folder).where("contaminated").collect()
    assert [(r.doc_id, r.n_hit, r.n_items) for r in hit] == [(9, len(PASSAGE.split()), 1)]
    verdicts = {r.page_id: (r.rule, r.verdict) for r in queries.page_verdicts(spark, folder).collect()}
    assert verdicts[1] == ("example.org/es/", "block") and verdicts[3] == ("com/fr/", "allow") and verdicts[4][0] is None


def test_pipeline_keeps_good_distinct_clean_documents(spark, corpus):
    folder, texts = corpus
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert 9 not in kept and not {6, 12} <= kept
    good = {i for i in range(20, 240) if i % 3 != 1}
    assert len(kept & good) >= 0.9 * len(good) and len([i for i in kept if i % 3 == 1]) <= 8
    assert spark.read.parquet(f"{folder}/documents.parquet").where(F.col("doc_id").isin(list(kept))).count() == len(kept)
