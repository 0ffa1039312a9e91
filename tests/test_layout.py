"""Layout tables: interval containment, frames and corrections on hand-built pages."""

from __future__ import annotations

from bottega.operators import layout as L

PAGES = ("image_id string, page int, width int, height int, text string, "
         "blocks array<struct<block_id int, segments array<struct<start int, `end` int>>>>, "
         "tokens array<struct<token_pos int, segments array<struct<start int, `end` int>>, bold boolean, "
         "vertices array<struct<x double, y double>>, colour struct<r int, g int, b int>>>")


def test_tokens_inside_block_span(spark):
    block = [(0, [(0, 10)])]
    tokens = [(0, [(0, 4)], False, [], (0, 0, 0)), (1, [(5, 10)], True, [], (0, 0, 0)),
              (2, [(8, 12)], False, [], (0, 0, 0)), (3, [], False, [], (0, 0, 0)),
              (4, [(None, 3)], False, [], (0, 0, 0))]
    pages = spark.createDataFrame([("i.png", 1, 100, 100, "abcd efghij kl", block, tokens)], PAGES)
    got = sorted((r.block_id, r.token_pos, r.pos) for r in L.tokens_in_blocks(pages).collect())
    assert got == [(0, 0, 0), (0, 1, 1), (0, 4, 2)]


def test_blocks_list_their_words_in_order_without_a_shuffle(spark):
    blocks = [(0, [(0, 11)]), (1, [(5, 16)]), (2, [(17, 20)]), (3, [])]
    tokens = [(2, [(12, 16)], False, [(0.5, 0.25)], (1, 2, 3)), (1, [(5, 11)], True, None, None),
              (0, [(0, 4)], None, [], None), (3, [(4, 5)], True, [], None)]
    pages = spark.createDataFrame([("i.png", 1, 100, 40, "Ciao grande sole", blocks, tokens)], PAGES)
    found = L.block_markdown(pages)
    assert {row.block_id: (row.markdown, row.words) for row in found.collect()} == {
        0: ("Ciao **grande**", ["Ciao", "grande"]), 1: ("**grande** sole", ["grande", "sole"])}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    logical = spark.createDataFrame([("i.png", 7, [1, 9, 0], None), ("i.png", 8, [], 1)],
                                    "image_id string, id int, ids_originali array<int>, id_blocco int")
    words = L.logical_block_words(logical, pages).collect()
    assert sorted((row.id, row.source_pos, row.token_pos, row.text) for row in words) == [
        (7, 0, 1, "grande"), (7, 0, 2, "sole"), (7, 2, 0, "Ciao"), (7, 2, 1, "grande"), (7, 2, 3, None),
        (8, 0, 1, "grande"), (8, 0, 2, "sole")]
    sun = next(row for row in words if row.text == "sole")
    assert (sun.vertices[0].x, sun.vertices[0].y, sun.r, sun.g, sun.b) == (50, 10, 1, 2, 3)


def test_span_text_drops_empty_tokens_keeps_blocks(spark):
    block = [(0, [(0, 4), (5, 9)]), (1, [(20, 25)])]
    tokens = [(0, [(0, 4)], False, None, None), (1, [(4, 5)], False, None, None)]
    pages = spark.createDataFrame([("i.png", 1, 10, 10, "ciao mondo", block, tokens)], PAGES)
    got = sorted((r.kind, r.id, r.text) for r in L.span_text(pages).collect())
    assert got == [("block", 0, "ciaomond"), ("block", 1, ""), ("token", 0, "ciao")]


def test_centred_title_frame_clamps_to_margin(spark):
    shifted = spark.createDataFrame([("i.png", "en", 0, 40, 10, 200, 50)],
                                    "image_id string, lang string, id int, x int, y int, width int, height int")
    alignment = spark.createDataFrame([("i.png", 0, "centro")], "image_id string, id int, alignment string")
    roles = spark.createDataFrame([("i.png", 0, "Titolo")], "image_id string, id int, ruolo string")
    sizes = spark.createDataFrame([("i.png", 1000, 800)], "image_id string, image_width int, image_height int")
    r = L.text_frames(shifted, alignment, roles, sizes).first()
    assert (r.x, r.width, r.max_height) == (30.0, 220.0, 65.0)


def test_left_frame_cut_at_right_margin(spark):
    shifted = spark.createDataFrame([("i.png", "en", 0, 900, 10, 100, 40)],
                                    "image_id string, lang string, id int, x int, y int, width int, height int")
    alignment = spark.createDataFrame([("i.png", 0, "sinistra")], "image_id string, id int, alignment string")
    roles = spark.createDataFrame([("i.png", 0, "Paragrafo")], "image_id string, id int, ruolo string")
    sizes = spark.createDataFrame([("i.png", 1000, 800)], "image_id string, image_width int, image_height int")
    r = L.text_frames(shifted, alignment, roles, sizes).first()
    assert (r.x, r.width) == (900.0, 70.0)


def test_appended_callouts_are_ready_to_draw(spark, sf001):
    from pyspark.sql import functions as F

    from bottega.operators.layout import tokens_in_blocks
    from bottega.plans.layout import _layouts, localized_layouts

    appended = _layouts(spark, sf001).appended().select("image_id", "lang", "id", F.col("id_ocr_mancante").alias("block_id"))
    pages = spark.read.parquet(f"{sf001}/ocr_pages.parquet").filter("page = 1")
    with_words = tokens_in_blocks(pages).select("image_id", "block_id").distinct()
    expected = appended.join(with_words, ["image_id", "block_id"])
    found = localized_layouts(spark, sf001).join(expected, ["image_id", "lang", "id"]).collect()
    assert found
    for row in found:
        assert None not in (row.x, row.y, row.width, row.max_height, row.r, row.alignment)
        assert row.masks
