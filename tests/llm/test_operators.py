"""The text operators against brute-force versions, on small rows that the tests build.

All texts, addresses and rules here are made up.
"""

from __future__ import annotations

import base64
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from strata.llm import (byte_bpe, components, decontaminate, exact_dedup, language, line_dedup, ngram_features, quality,
                        simhash, token_counts, token_files, url_filter)

WORDS = "the quick brown fox jumps over lazy dogs while é ü naïve 12 foxes' don't — 中文 end. (b)".split()
ODD = [None, "", " ", "\n\n a  b \n c", "a b", "a  b", "x" * 3000, "Word " * 500, "don't stop\t\nnow  ", "🙂 ok\x00 \u2028x"]


def table(spark, texts, **columns):
    """Documents with ids from 1, and extra columns whose names helper columns might have."""
    rows = [(i + 1, t, "k", 0, *(v[i] for v in columns.values())) for i, t in enumerate(texts)]
    extra = "".join(f", {c} string" for c in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string, key string, digest int{extra}")


def sentences(n, seed=1, words=30):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(0, words))) for _ in range(n)]


@pytest.fixture(scope="session")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.length(c) % 2])
def test_copies_are_told_by_their_whole_text(spark, digest):
    texts = [*ODD, *ODD, *sentences(20, words=3)]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(plain(t), []).append(i + 1)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(table(spark, texts), digest=digest).collect()}
    assert got == {i + 1: (min(g := groups[plain(t)]), len(g), min(g) == i + 1) for i, t in enumerate(texts)}


def test_dropping_copies_keeps_one_row_of_each_text(spark):
    docs = table(spark, [*ODD, *ODD])
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({plain(t): i + 1 for i, t in reversed([*enumerate(ODD)])}.values())
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_anchors_lose_no_close_pair(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(20)} | {0, 2**64 - 1}
    for _ in range(300):
        value = rng.choice([*values])
        for _ in range(rng.randint(1, 4)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    signed = np.array([*values], np.uint64).view(np.int64).tolist()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "v long"), distance)
    assert {tuple(r) for r in got.collect()} == want


def test_near_copies_and_their_representatives(spark):
    base = " ".join(f"w{i}" for i in range(400))
    docs = table(spark, [base, "something else entirely", base + " w400", None, "", "a B", "A b", base])
    got = {r.doc_id: (r.component_id, r.fingerprint) for r in simhash.near_copies(docs).collect()}
    assert {i: c for i, (c, _) in got.items()} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 4, 6: 6, 7: 6, 8: 1}
    assert got[4][1] == "0" * 16
    kept = simhash.drop_near_copies(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 6] and kept.columns == docs.columns
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5)]
    got = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(200, 230)}}


@pytest.mark.parametrize("size", [20, 1 << 16])
def test_chunked_encoding_equals_the_library(spark, ranks, size):
    table_ = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("all", pat_str=byte_bpe.PATTERN, mergeable_ranks=table_, special_tokens={})
    texts = [*ODD, *sentences(30)]
    ids = byte_bpe.encode(table(spark, texts), ranks, size=size, overlap=8).cache()
    assert {r.doc_id: r.ids for r in ids.collect()} == {i + 1: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    back = ids.select("doc_id", byte_bpe.decode(F.col("ids"), ranks, spark).alias("raw")).collect()
    assert {r.doc_id: bytes(r.raw).decode() for r in back} == {i + 1: t or "" for i, t in enumerate(texts)}


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_token_counts_equal_the_unigram_library(spark, byte_fallback):
    rng = random.Random(5)
    pieces = [("<unk>", 0.0), *((f"<0x{b:02X}>", -9.0) for b in range(256) if byte_fallback)]
    parts = {"".join(rng.choices("▁abcd", k=rng.randint(1, 4))) for _ in range(60)} - {"c"}
    pieces += [(p, -float(rng.randint(1, 4))) for p in sorted(parts)]  # few scores, so many ties
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=byte_fallback))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = [*ODD, *("".join(rng.choices("abcd  é", k=rng.randint(0, 25))) for _ in range(200))]
    got = table(spark, texts).select("doc_id", token_counts.token_count(F.col("text"), pieces, spark, byte_fallback).alias("n"))
    assert {r.doc_id: r.n for r in got.collect()} == {i + 1: len(library.encode(t or "").ids) for i, t in enumerate(texts)}


def test_lines_of_many_sites_go(spark):
    common, rare = "All rights reserved by us.", "Seen on three sites, not more."
    texts = [f"{common}\nOwn line number {i} here.\n{rare if i < 3 else 'ok'}" for i in range(12)] + [None, "", common, f" {common}"]
    docs = table(spark, texts, source=[f"s{i}" for i in range(12)] + [None] * 4)
    got = {r.row.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_boilerplate(docs, min_sites=5).collect()}
    assert got[1] == (f"Own line number 0 here.\n{rare}", 1)
    assert got[13][0] is None and got[14] == ("", 0) and got[15] == ("", 1) and got[16] == ("", 1)
    for near in (12, 13):  # at the threshold the sites are counted exactly
        left = line_dedup.boilerplate(docs, min_sites=near).count()
        assert left == (near == 12)


def test_short_lines_of_many_sites_go_and_blank_ones_stay(spark):
    texts = [f"Read more\n\n\r\n \t\nOwn {i}\n\tOK\r" for i in range(10)] + ["Read more\nrare", "rare"]
    docs = table(spark, texts, source=[f"s{i}" for i in range(10)] + ["s0", "s1"])
    got = {r.row.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got == {**{i + 1: (f"\n\r\n \t\nOwn {i}", 2) for i in range(10)}, 11: ("rare", 1), 12: ("rare", 0)}


def test_benchmark_passages(spark):
    item = " ".join(f"q{i}" for i in range(14))
    items = spark.createDataFrame([(1, item), (2, "Two words"), (3, None), (4, "?!"), (None, "zz yy")], "item_id long, text string")
    texts = [f"Start. {item.upper()}, end", "q1 q2 q3", "say TWO-words now", None, "", "zz yy", " ".join(item.split()[:9])]
    for size in (1 << 20, 40):  # 40 bytes: several tables that are searched in turn
        found = decontaminate.find_passages(table(spark, texts), items, block_bytes=size)
        got = {r.row.doc_id: (r.hits.n_words, r.hits.spans, r.hits["items"]) for r in found.collect()}
        assert got == {1: (16, [1, 15], ["1"]), 2: (3, [], []), 3: (4, [1, 3], ["2"]), 4: (0, [], []), 5: (0, [], []),
                       6: (2, [0, 2], []), 7: (9, [], [])}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(table(spark, texts), items).collect()) == [2, 4, 5, 7]
    cut = {r.doc_id: r.text for r in decontaminate.cut_passages(table(spark, texts), items).collect()}
    assert cut[1] == "Start. , end" and cut[3] == "say  now" and cut[2] == texts[1] and cut[4] is None


def test_token_files_read_back_in_part(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        definition = file.read()
    texts = [*ODD, *sentences(40)]
    docs = table(spark, texts).repartition(4, "text")
    token_files.write_tokens(docs, str(tmp_path / "t"), definition, metadata=("key",))
    library = Tokenizer.from_str(definition)
    start, want = 0, []
    for i, t in enumerate(texts):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        want.append((i + 1, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.positions(spark, str(tmp_path / "t")).collect())) == want
    assert token_files.read_tokens(spark, str(tmp_path / "t")).select("meta.key").distinct().collect()[0].key == "k"
    column = pq.ParquetFile(next((tmp_path / "t").glob("part-*"))).metadata.row_group(0).column(2)
    assert "DICTIONARY" in str(column.encodings) and column.has_offset_index and column.compression == "ZSTD"


def test_longest_url_rule_decides(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "a.example.org/en/1")]
    urls = ["http://x.example.org/es/1", "https://EXAMPLE.org/en/12?q", "http://example.org/en/2", "http://a.example.org/en/1",
            "http://myexample.org/es/", "http://example.org", None, "example.org/es/", "http://b.net/#x://example.org/es/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    for block in (100, 1):
        got = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, block_rules=block).orderBy("row.page_id").collect()]
        assert got == [("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("a.example.org/en/1", "allow"),
                       ("org/", "allow"), *[(None, "allow")] * 4]


def test_features_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(sentences(40)).encode()
    whole = np.sort(np.concatenate([*ngram_features.features(text, (3, 5), 12, words=True)]))
    monkeypatch.setattr(ngram_features, "BLOCK", 64)
    assert np.array_equal(whole, np.sort(np.concatenate([*ngram_features.features(text, (3, 5), 12, words=True)])))


def test_quality_learns_and_scores_unseen_texts(spark):
    good = sentences(120, seed=2, words=60)
    bad = [t.upper().replace(" ", "!! ") + " $$$" for t in sentences(120, seed=3, words=60)]
    docs = table(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i + 1, int(i < 120)) for i in range(240) if i % 4] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(F.col("text"), model, spark).alias("s")).collect()}
    held = [i for i in range(240) if not i % 4 and len([*good, *bad][i]) > 20]
    assert np.mean([(scores[i + 1] >= 0.5) == (i < 120) for i in held]) > 0.95
    assert scores[241] == scores[242] and all(0 <= s <= 1 for s in scores.values())
    assert quality.fit_quality(docs, labels.limit(0)).score("any") == 0.5


def test_samples_are_filled_from_usable_texts(spark):
    texts = [f"short {i}" if i % 5 == 0 else None if i % 5 == 1 else "long " * 10 for i in range(60)]
    docs = table(spark, texts, lang=["aa", "bb"] * 30)
    rows = quality.labelled_sample(docs, docs, "lang", 6, 20)
    assert sorted(rows) == sorted((f"short {i}", "ab"[i % 2] * 2) for i in range(0, 60, 5))
    assert language.fit_language(docs, max_rows=1, max_chars=20).languages == ["aa", "bb"]


def test_languages(spark):
    made_up = {"aa": "bada gaba daga", "bb": "milo kilo limo", "cc": "stru prus turs"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(made_up[lang].split(), k=8)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [model.predict(t)[0] for t in ("Daga BADA", "limo kilo!", "turs", None, "", "12 !?")] == ["aa", "bb", "cc", "und", "und", "und"]
    assert language.train([], []).predict("text")[0] == "und" and language.train(["a"], ["x"]).predict("text")[0] == "x"
    codes = language.codewords(20)
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= 10


def test_long_words_without_blanks_are_counted_in_little_memory():
    pieces = (("ab", -1.0), ("a", -2.0), ("b", -2.5), ("\u2581", -3.0))
    known = token_counts.PieceCounts(pieces, True)
    tracemalloc.start()
    assert known.tokens("ab" * 1_000_000) == 1_000_001
    # the text and its copy with a blank take up to 4 bytes a character
    assert tracemalloc.get_traced_memory()[1] < 30_000_000
    tracemalloc.stop()
    assert not known
