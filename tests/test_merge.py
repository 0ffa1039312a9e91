"""Keyed merges: the ordered upsert against a one-archive-at-a-time MERGE, and the backfill."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bottega.operators.merge import insert_missing, upsert, upsert_archives

SCHEMA = "k long, v string"


def test_upsert_worked_case(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], SCHEMA)
    source = spark.createDataFrame([(2, None), (3, "d"), (None, "e")], SCHEMA)
    got = Counter(tuple(r) for r in upsert(target, source, ["k"]).collect())
    assert got == Counter([(1, "a"), (2, None), (3, "d"), (None, "c"), (None, "e")])


def test_insert_missing_worked_case(spark):
    live = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], SCHEMA)
    history = spark.createDataFrame([(2, None), (3, "d"), (None, "e")], SCHEMA)
    got = Counter(tuple(r) for r in insert_missing(live, history, ["k"]).collect())
    assert got == Counter([(1, "a"), (2, "b"), (3, "d"), (None, "c"), (None, "e")])


def test_upsert_rejects_two_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    source = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    with pytest.raises(ValueError):
        upsert(target, source, ["k"]).collect()


def test_upsert_requires_every_key_column_unless_allowed(spark):
    target = spark.createDataFrame([(1, "a", 1)], "k long, v string, j long")
    source = spark.createDataFrame([(1, "b")], SCHEMA)
    with pytest.raises(ValueError):
        upsert(target, source, ["k", "j"])
    target2 = spark.createDataFrame([(1, "a")], SCHEMA)
    got = upsert(target2, source, ["k", "j"], allow_partial_keys=True).collect()
    assert [tuple(r) for r in got] == [(1, "b")]


def sequential_merge(rows, keys=("k",), start=()):
    """Apply archives one at a time in lower-cased name order, as a row-by-row MERGE would."""
    target: list[dict] = [dict(r) for r in start]
    for archive in sorted({r["archive"] for r in rows}, key=lambda a: (a.lower(), a)):
        batch = [dict(r) for r in rows if r["archive"] == archive]
        keyed = Counter(tuple(r[k] for k in keys) for r in batch if all(r[k] is not None for k in keys))
        present = {tuple(t[k] for k in keys) for t in target}
        if any(n > 1 and key in present for key, n in keyed.items()):
            continue
        new_target = []
        for t in target:
            key = tuple(t[k] for k in keys)
            match = [r for r in batch if None not in key and tuple(r[k] for k in keys) == key]
            new_target.append({**t, **{c: match[0][c] for c in t if c not in keys}} if match else t)
        for r in batch:
            key = tuple(r[k] for k in keys)
            if None in key or key not in present:
                new_target.append({c: r[c] for c in r if c != "archive"})
        target = new_target
    return Counter(tuple(t[c] for c in ("k", "v")) for t in target)


@pytest.mark.parametrize("seed", range(6))
def test_ordered_upsert_equals_sequential_merge(spark, seed):
    rnd = random.Random(seed)
    archives = ["b_2.zip", "A_1.zip", "c_3.zip", "a_4.zip", "D_5.zip"]
    rows = []
    for archive in archives:
        for _ in range(rnd.randint(0, 7)):
            key = rnd.choice([1, 2, 3, 4, None])
            rows.append({"archive": archive, "k": key, "v": rnd.choice(["x", "y", None])})
    if not rows:
        rows = [{"archive": "a.zip", "k": 1, "v": "x"}]
    df = spark.createDataFrame([(r["archive"], r["k"], r["v"]) for r in rows], "archive string, k long, v string")
    result = upsert_archives(None, df, ["k"])
    got = Counter(tuple(r) for r in result.table.select("k", "v").collect())
    assert got == sequential_merge(rows)


def test_failed_archive_changes_nothing(spark):
    rows = [("a.zip", 1, "x"), ("b.zip", 1, "y"), ("b.zip", 1, "z"), ("b.zip", 2, "w"), ("c.zip", 1, "q")]
    df = spark.createDataFrame(rows, "archive string, k long, v string")
    result = upsert_archives(None, df, ["k"])
    assert result.failed == ["b.zip"]
    assert Counter(tuple(r) for r in result.table.collect()) == Counter([(1, "q")])


def test_rerun_of_same_snapshot_changes_nothing(spark):
    rows = [("a.zip", 1, "x"), ("a.zip", 2, "y"), ("a.zip", None, "n")]
    once = upsert_archives(None, spark.createDataFrame(rows, "archive string, k long, v string"), ["k"]).table
    again = upsert(once.filter("k is not null"), once.filter("k is not null"), ["k"])
    assert Counter(tuple(r) for r in again.collect()) == Counter([(1, "x"), (2, "y")])


def test_hot_key_copies_are_aggregated_not_windowed(spark):
    rows = [("a.zip", 1, "x")] * 500 + [("b.zip", 1, "y")] + [("a.zip", k, "z") for k in range(2, 50)]
    df = spark.createDataFrame(rows, "archive string, k long, v string")
    result = upsert_archives(None, df, ["k"])
    plan = result.table._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    got = Counter(tuple(r) for r in result.table.collect())
    assert got[(1, "y")] == 500 and got[(1, "x")] == 0 and sum(got.values()) == 548


@pytest.mark.parametrize("seed", range(4))
def test_ordered_upsert_into_existing_target_equals_sequential_merge(spark, seed):
    rnd = random.Random(100 + seed)
    start = [{"k": rnd.choice([1, 2, 3, 7, 8, None]), "v": rnd.choice(["t", "u", None])}
             for _ in range(rnd.randint(0, 8))]
    rows = [{"archive": a, "k": rnd.choice([1, 2, 3, 4, None]), "v": rnd.choice(["x", "y", None])}
            for a in ["b.zip", "a.zip", "C.zip"] for _ in range(rnd.randint(0, 5))]
    if not rows:
        rows = [{"archive": "a.zip", "k": 1, "v": "x"}]
    target = spark.createDataFrame([(r["k"], r["v"]) for r in start], "k long, v string")
    df = spark.createDataFrame([(r["archive"], r["k"], r["v"]) for r in rows], "archive string, k long, v string")
    got = Counter(tuple(r) for r in upsert_archives(target, df, ["k"]).table.select("k", "v").collect())
    assert got == sequential_merge(rows, start=start)


def test_one_snapshot_is_merged_in_a_single_join(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], SCHEMA)
    rows = [("a.zip", 1, None), ("a.zip", 3, "e"), ("a.zip", 3, "f"), ("a.zip", None, "g"), ("a.zip", None, "g")]
    table = upsert_archives(target, spark.createDataFrame(rows, f"archive string, {SCHEMA}"), ["k"]).table
    assert table._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert Counter(tuple(r) for r in table.collect()) == Counter(
        [(1, None), (1, None), (2, "c"), (None, "d"), (3, "e"), (3, "f"), (None, "g"), (None, "g")])


def test_rows_of_unrepeated_keys_are_not_joined_with_their_counts(spark):
    rows = [(archive, key, archive) for archive in ("a.zip", "b.zip") for key in range(5)]
    result = upsert_archives(None, spark.createDataFrame(rows, f"archive string, {SCHEMA}"), ["k"])
    # The only joins give the rows with and without a key the place of their snapshot.
    assert result.table._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
    assert Counter(tuple(r) for r in result.table.collect()) == Counter((key, "b.zip") for key in range(5))
