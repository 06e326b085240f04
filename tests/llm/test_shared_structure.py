"""Manifest, shards and prefix trie against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import merkle, numbering, prefix_trie, shards

ODD = [None, "", " ", "a", "a", "Ünï 中文", "x" * 50_000, "A b\nC"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The top, and for each leaf the hashes beside its nodes, level by level."""
    beside, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    beside[leaf] += [nodes[j] for j in run if j != k]
        nodes, members = [sha(*[nodes[k] for k in run]) for run in runs], [[m for k in run for m in members[k]] for run in runs]
    return nodes[0], beside


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], sha(*map(field, row)), row))
    tops, proofs = [], []
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for group in order:
        leaves = sorted(groups[group], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        top, beside = plain_tree([leaf for _, leaf, _ in leaves])
        tops.append(top)
        proofs.append([(i, leaf, b) for (i, leaf, _), b in zip(leaves, beside)])
    root, last = plain_tree(tops)
    return sorted(((i, leaf, top, root, sha(*b, *above)) for top, proof, above in zip(tops, proofs, last) for i, leaf, b in proof), key=repr)


@pytest.mark.parametrize("sizes", [[1], [4100, 9, 64, *[1] * 7]])
def test_manifest_equals_plain_trees(spark, sizes):
    rows = [(100 * g + i if i % 7 or i == 0 else i, None if g == 1 else f"g{g}", ODD[i % 8] if i < 40 else str(i))
            for g, size in enumerate(sizes) for i in range(size)]
    docs = spark.createDataFrame(rows, "id long, part string, hash string").withColumnRenamed("hash", "tree")
    found = merkle.manifest(docs, ["id", "part", "tree"], "id", "part").withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    beside = F.sha2(F.concat_ws("", F.flatten(F.transform("proof", lambda p: F.array(p["left"], p["right"])))), 256)
    got = found.select("id", "leaf", "subroot", "root", beside.alias("p"), "folded").collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == plain_manifest(rows)
    assert all(r.folded == r.root for r in got)


def test_manifest_tells_changed_rows(spark):
    docs = spark.createDataFrame([(i, "t", f"Row {i}") for i in range(30)], "id long, part string, text string")
    columns = [F.col("id"), F.col("part")]
    changed = merkle.row_hash([*columns, F.when(F.col("id") == 3, F.lit("row 3")).otherwise(F.col("text"))])
    found = merkle.manifest(docs, ["id", "part", "text"], "id", "part", keep=[changed.alias("now")])
    wrong = found.where(merkle.fold(F.col("kept.now"), F.col("proof")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [3]


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert merkle.manifest(docs).count() == 0
    assert shards.assign_shards(docs, 5).count() == 0
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_positions_count_from_zero_in_every_group(spark):
    rng = random.Random(5)
    rows = [("big" if rng.random() < 0.7 else rng.choice("abc"), rng.choice([None, *range(50)])) for _ in range(400)]
    got = numbering.numbered(spark.createDataFrame(rows, "g string, x long"), ["g"], ["x"]).collect()
    for group, found in itertools.groupby(sorted(got, key=lambda r: (r.g, r.pos)), lambda r: r.g):
        found = list(found)
        assert [r.pos for r in found] == list(range(len(found))) and {r.n for r in found} == {len(found)}
        assert [r.x for r in found] == sorted((r.x for r in found), key=lambda x: (x is not None, x or 0))


@pytest.mark.parametrize("seed", range(8))
def test_shard_capacity_is_the_smallest(seed):
    rng = random.Random(seed)
    sizes = np.array([rng.choice([1, 2, 9, 40]) for _ in range(rng.randint(1, 11))])
    count = rng.randint(1, 5)

    def largest(cuts):
        return max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))

    best = min(largest(c) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), count - 1))
    found = shards.cut(sizes, count)
    assert shards.smallest_capacity(sizes, count) <= best == max(np.bincount(found, weights=sizes))
    assert len(found) == len(sizes) and (np.diff(found) >= 0).all() and found.max() < count


def test_a_huge_group_leaves_no_shard_empty():
    sizes = np.array([10] * 500 + [5000] + [10] * 500)
    loads = np.bincount(shards.cut(sizes, 20), weights=sizes)
    assert len(loads) == 20 and sorted(loads)[-2] <= 1.15 * (sizes.sum() - 5000) / 19


def test_shards_hold_whole_groups_and_every_row(spark, tmp_path):
    texts = [*ODD, *["copy"] * 30, *[f"text {i} " * (i % 9) for i in range(200)]]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    got = shards.assign_shards(docs, 6).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    assert all(r["size"] == 16 + len((texts[r.doc_id] or "").encode()) for r in got)
    for shard in range(6):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    of = {}
    for r in got:
        assert of.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    shards.write_shards(docs, str(tmp_path / "out"), 6)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {(r.doc_id, r.text, r.shard, r._shard) for r in back.collect()} == {(r.doc_id, texts[r.doc_id], 7, r.shard) for r in got}


def plain_trie(talks):
    """All columns of the trie of {conv_id: [(role, text), ...]}."""
    members, ends = {}, {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, sha(",".join(map(str, sorted(ends.get(node, [])))))))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_plain_version(spark, monkeypatch, seed):
    monkeypatch.setattr(prefix_trie, "LONG", 2)
    monkeypatch.setattr(prefix_trie, "ENDS_PER_ROW", 3)
    rng = random.Random(seed)
    script = [(rng.choice(["user", "", "bot"]), rng.choice(["", "hi there", "a  b\nc", "é"])) for _ in range(45)]
    talks = {}
    for c in rng.sample(range(1000), 60):
        start = script[:rng.choice([0, 1, 3, 7, 8, 9, 16, 17, 40, 45])]
        talks[c] = start + [(rng.choice(["user", "bot"]), rng.choice(["x", "y y"])) for _ in range(rng.choice([0, 0, 1, 2, 12]))]
    rows = [(c, None if i == 0 else i, role or None, text or None, "extra") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "belongs to no conversation", "extra"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_trie(talks)
