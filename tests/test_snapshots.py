"""Comparing full snapshots against a plain comparison of all rows; the rows are made up."""

from __future__ import annotations

import random

from strata.operators import snapshots
from strata.sources import ingest


def test_changes_equal_a_full_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "KEYS_PER_RANGE", 10)
    rng = random.Random(2)
    old = {k: (rng.choice(["a", None, "A "]), rng.choice([None, 1, 2])) for k in rng.sample(range(400), 250)}
    new = {k: v for k, v in old.items() if k % 17}
    new |= {k: (rng.choice(["a", None, "b"]), rng.choice([None, 1])) for k in range(90, 120)}
    frames = [spark.createDataFrame([(k, *v) for k, v in rows.items()], "id long, name string, size int") for rows in (old, new)]
    want = {k: "inserted" if k not in old else "deleted" if k not in new else [c for c, a, b in zip(("name", "size"), old[k], new[k]) if a != b]
            for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    for _ in range(2):  # landing the batch again doubles nothing
        got = ingest.import_by_comparison(*frames, "staged_things", "id", str(tmp_path), "2025-01-02").collect()
        assert {r.id: r.changed_columns if r.change == "updated" else r.change for r in got} == want
        landed = spark.read.parquet(str(tmp_path / "staged_things")).collect()
        gone = spark.read.parquet(str(tmp_path / "staged_things_deleted")).collect()
        applied = {k: v for k, v in old.items() if k not in {r.id for r in gone}} | {r.id: (r.name, r["size"]) for r in landed}
        assert applied == new and len(landed) + len(gone) == len(want)


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    old, new = (spark.createDataFrame([row], "id long, first string, last string") for row in ((1, "A", None), (1, None, "A")))
    assert [r.change for r in snapshots.changed_rows(old, new, "id").collect()] == ["updated"]
