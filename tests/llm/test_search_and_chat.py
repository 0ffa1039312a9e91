"""Vector search, URL verdicts and chat windows."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bottega.llm import chat_windows, url_filter, vector_search
from bottega.sources.tables import read_table


@pytest.mark.parametrize("block_bytes", [10**6, 100])
def test_top_k_equals_brute_force_with_ties_to_the_smaller_id(spark, block_bytes):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(60)]
    odd = [(70, None), (80, [1.0, None, 0.0, 0.0]), (90, [float("nan")] * 4), (100, [float("inf")] * 4), (110, [1.0, 2.0]),
           (None, [1.0] * 4)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    found = vector_search.top_k(frame, F.col("vec_id") % 10 == 0, 5, block_bytes=block_bytes).collect()
    expected = []
    for query, vector in rows[::10]:
        scores = sorted((-int(np.dot(np.array(vector) * 256, np.array(other) * 256)), i) for i, other in rows if i != query)
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_k(frame.limit(0), F.lit(True), 5).collect() == []


def test_cascade_is_exact_for_every_key_of_the_universe():
    rng = np.random.default_rng(4)
    first, second = rng.integers(0, 2**64, (2, 50_000), dtype=np.uint64)
    for share in (0.0, 0.01, 0.5, 1.0):
        listed = rng.random(50_000) < share
        cascade = url_filter.Cascade.unpack(url_filter.Cascade.build(first, second, listed).pack())
        assert (cascade.holds(first, second) == listed).all()


def test_url_verdicts(spark):
    urls = ["http://Bad.Example.com/x?q#f", "https://www.bad.example.com", "https://notbad.example.com/de/1", None, "no scheme/",
            "https://a.org/es/", "https://a.org#/es/", "ftp://a.org?x/y", "http://x://y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("listed", F.lit(1))
    listed = spark.createDataFrame([("bad.example.com",), ("elsewhere.net",)], "name string")
    rules = [("block", "com", "/de/"), ("allow", "org", "/"), ("block", "a.org", "/es/")]
    found = {row.page_id: row[1:] for row in url_filter.judge_urls(pages, listed, rules).collect()}
    assert found == {
        0: ("bad.example.com", "/x", None, "block"), 1: ("www.bad.example.com", "", None, "block"),
        2: ("notbad.example.com", "/de/1", "com/de/", "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("a.org", "/es/", "a.org/es/", "block"), 6: ("a.org", "", None, "allow"), 7: ("a.org", "", None, "allow"),
        8: ("x:", "//y", None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), listed, rules).collect() == []


def test_cascades_in_several_passes_list_the_same_hosts(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SHARD_HOSTS", 10)
    frame = spark.range(50).select("id", F.array(F.concat(F.lit("h"), F.col("id"))).alias("hosts"))
    frame = frame.unionByName(spark.createDataFrame([(60, None), (70, ["h1", "h7"])], "id long, hosts array<string>"))
    listed = spark.range(0, 100, 7).select(F.concat(F.lit("h"), F.col("id")))
    found = url_filter.mark_listed(frame, F.col("hosts"), listed, pass_bytes=40).filter("listed").collect()
    assert sorted(row.id for row in found) == [0, 7, 14, 21, 28, 35, 42, 49, 70]


def test_windows_say_every_turn_once_within_their_budget(spark):
    # Made-up turns, among them control strings, escapes, NULLs, a repeated row and very many turns.
    tricky = "<|end|> \\<| <\\| \\\\ <|turn|>user\n"
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (2, 0, "user", None),
            (2, None, None, "first"), (2, 3, "assistant", ""), (3, 0, "user", "again"), (3, 0, "user", "again"),
            (4, 0, "role\nwith <|feed", "x"), (None, 0, "assistant", "no id")]
    rows += [(5, turn, ("system" if turn == 0 else ("user", "assistant")[turn % 2]), f"turn {turn} " * (turn % 7)) for turn in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit(0))
    windows = chat_windows.format_windows(turns, budget=200).cache()
    found = {row.conv_id: row for row in chat_windows.conversation_digests(windows).collect()}
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv, parts in said.items():
        whole = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(parts))
        targets = "".join(text for _, _, role, text in sorted(parts) if role == "assistant")
        assert found[conv].n_turns == len(parts)
        assert found[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(targets), hashlib.sha256(targets.encode()).hexdigest())
    long = windows.filter("conv_id = 5").orderBy("window").collect()
    assert max(len(row.text) for row in long) <= 4 * 200
    assert all(row.text.startswith("<|turn|>system\n") for row in long)
    assert sum(row.context_turns > 1 for row in long) > len(long) / 2
    assert chat_windows.format_windows(turns.limit(0)).collect() == []


def test_no_window_of_many_turns_has_more_tokens_than_its_budget(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    turns = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", "conversations").limit(2000)
    turns = turns.select(F.lit(1).alias("conv_id"), F.monotonically_increasing_id().alias("turn"), "role", "text")
    windows = chat_windows.format_windows(turns).collect()
    tokens = [len(found.ids) for found in tokenizer.encode_batch([row.text for row in windows], add_special_tokens=False)]
    single = [row.text.count(chat_windows.TURN) == 1 + row.context_turns for row in windows]
    assert all(count <= chat_windows.BUDGET or alone for count, alone in zip(tokens, single, strict=True))
    assert sorted(tokens)[len(tokens) // 2] > chat_windows.BUDGET / 4
