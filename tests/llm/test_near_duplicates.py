"""SimHash groups and components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from bottega.llm import simhash
from bottega.llm.components import connected_components


def test_some_mask_avoids_any_positions_within_the_radius():
    masks = simhash.covering_masks()
    for positions in combinations(range(64), 3):
        changed = sum(1 << position for position in positions)
        assert any(not mask & changed for mask in masks)


def test_links_join_exactly_what_near_pairs_join(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for value in list(prints)[:40]:  # chains and clusters around some of them
        for _ in range(6):
            value ^= sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 4)))
            prints.add(value % 2**64)
    parent = {value: value for value in prints}

    def root(value):
        while parent[value] != value:
            value = parent[value]
        return value

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            parent[root(a)] = root(b)
    signed = [(value - (value >> 63 << 64),) for value in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "print long"))
    groups = {row.node % 2**64: row.component % 2**64 for row in connected_components(links).collect()}
    for a, b in combinations(prints, 2):
        assert (root(a) == root(b)) == (groups.get(a, a) == groups.get(b, b))


def test_a_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5)], "a long, b long")
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_odd_rows(odd_documents, no_documents):
    found = simhash.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    empty = [row for row in found if row.doc_id in (3, 4, 5)]
    assert [(row.fingerprint, row.component_id) for row in empty] == [("0" * 16, 3)] * 3
    assert {row.component_id for row in found if row.doc_id in (1, 2)} == {1}
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted((row.doc_id or 0, row.text or "") for row in kept.select("doc_id", "text").collect())
    assert [key for key, _ in ids] == [0, 1, 3, 6, 6, 7, 9]
    assert simhash.near_duplicates(no_documents).collect() == simhash.drop_near_duplicates(no_documents).collect() == []


def test_fingerprint_hashes_as_spark_does(spark):
    text = "one two three"
    expected = spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] % 2**64
    assert simhash.fingerprint("One  two\tthree") == expected
