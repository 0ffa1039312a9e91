"""Layout localisation: OCR tokens and model replies -> positioned text per image and language.

Everything is keyed by ``image_id`` (and the OCR ``page``), so all work is
spread over images; the only groups ever gathered are one text block's
words or one image's block list, both bounded by what fits on an image.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bottega import config
from bottega.functions.text import trim_all


def span_piece(text: Column, segments: Column) -> Column:
    """Concatenated half-open slices of ``text`` (NULL start = 0, NULL end = to the end), stripped."""
    def cut(s: Column) -> Column:
        start = F.coalesce(s.start, F.lit(0))
        end = F.coalesce(s.end, F.length(text))
        return F.substring(text, start + 1, F.greatest(end - start, F.lit(0)))
    return trim_all(F.coalesce(F.array_join(F.transform(segments, cut), ""), F.lit("")))


def span_text(pages: DataFrame) -> DataFrame:
    """Text of every token (empty ones dropped) and block (all kept) of each page."""
    tokens = pages.select("image_id", "page", "text", F.explode("tokens").alias("t")).select(
        "image_id", "page", F.lit("token").alias("kind"), F.col("t.token_pos").alias("id"),
        span_piece(F.col("text"), F.col("t.segments")).alias("text")).filter(F.col("text") != "")
    blocks = pages.select("image_id", "page", "text", F.explode("blocks").alias("b")).select(
        "image_id", "page", F.lit("block").alias("kind"), F.col("b.block_id").alias("id"),
        span_piece(F.col("text"), F.col("b.segments")).alias("text"))
    return tokens.unionByName(blocks)


def pixel_vertices(vertices: Column, width: Column, height: Column) -> Column:
    """Normalised polygon -> integer pixels, truncated toward zero; NULL -> empty list."""
    return F.transform(F.coalesce(vertices, F.array()), lambda v: F.struct(
        (v.x * width).cast("int").alias("x"), (v.y * height).cast("int").alias("y")))


def scale_vertices(pages: DataFrame) -> DataFrame:
    return pages.select("image_id", "page", "width", "height", F.explode("tokens").alias("t")).select(
        "image_id", "page", F.col("t.token_pos").alias("token_pos"),
        pixel_vertices(F.col("t.vertices"), F.col("width"), F.col("height")).alias("vertices"))


def _span(segments: Column) -> tuple[Column, Column]:
    first, last = F.get(segments, 0), F.get(segments, F.size(segments) - 1)
    return F.coalesce(first.start, F.lit(0)), last.end


def _attributes(token: Column) -> list[Column]:
    """Text, weight, place and colour of a token, from the columns of its page."""
    return [F.nullif(span_piece(F.col("text"), token.segments), F.lit("")).alias("text"), token.bold.alias("bold"),
            pixel_vertices(token.vertices, F.col("width"), F.col("height")).alias("vertices"),
            token.colour.r.alias("r"), token.colour.g.alias("g"), token.colour.b.alias("b")]


def block_tokens(pages: DataFrame, attributes: Callable[[Column], list[Column]] = lambda token: []) -> DataFrame:
    """One row per OCR block: ``image_id``, ``page``, ``block_id`` and its ``tokens`` in order, with ``attributes``.

    A token belongs to the blocks whose span holds its own.  Both are arrays of one page's row and are matched there,
    so nothing is shuffled; ``pages`` has one row per image and page.
    """
    def placed(token: Column) -> Column:
        start, end = _span(token.segments)
        return F.struct(token.token_pos.alias("token_pos"), start.alias("start"), end.alias("end"), *attributes(token))

    tokens = F.array_sort(F.transform(F.filter("tokens", lambda token: F.size(token.segments) > 0), placed))
    blocks = pages.select("image_id", "page", tokens.alias("_tokens"), "blocks").select(
        "image_id", "page", "_tokens", F.explode("blocks").alias("_block")).filter(F.size("_block.segments") > 0)
    first, last = _span(F.col("_block.segments"))
    return blocks.select("image_id", "page", F.col("_block.block_id").alias("block_id"), F.filter(
        "_tokens", lambda token: (token.start >= first) & (token.end <= last)).alias("tokens"))


def tokens_in_blocks(pages: DataFrame) -> DataFrame:
    """(block, token) pairs where the token's span lies inside the block's span, per page."""
    return block_tokens(pages).select("image_id", "page", "block_id", F.posexplode("tokens").alias("pos", "token")).select(
        "image_id", "page", "block_id", "token.token_pos", "pos")


def block_markdown(pages: DataFrame) -> DataFrame:
    """Per OCR block: words in order joined by spaces (bold as **word**) and the plain word list."""
    found = block_tokens(pages, _attributes).select(
        "image_id", "page", "block_id", F.filter("tokens", lambda token: token.text.isNotNull()).alias("_w"))
    md = F.transform("_w", lambda w: F.when(F.coalesce(w.bold, F.lit(False)), F.concat(F.lit("**"), w.text, F.lit("**")))
                     .otherwise(w.text))
    return found.filter(F.size("_w") > 0).select("image_id", "page", "block_id", F.array_join(md, " ").alias("markdown"),
                                                 F.transform("_w", lambda w: w.text).alias("words"))


# Model replies ---------------------------------------------------------------

GROUPING_SCHEMA = ("blocchi_validi array<struct<ids_originali:array<int>, id_blocco:int, ruolo:string, "
                   "testo_markdown:string, allineamento:string>>")
TRANSLATION_SCHEMA = ("traduzioni array<struct<id_blocco:int, testi_tradotti:struct<"
                      + ", ".join(f"{lang}:string" for lang in config.LANGUAGES) + ">>>")
CORRECTION_SCHEMA = ("correzioni array<struct<id_blocco_logico:int, id_ocr_mancante:int, nuovo_testo:string, "
                     "offset_x_pct:double, offset_y_pct:double, parole_da_preservare:array<string>>>")


def replies_of(replies: DataFrame, task: str) -> DataFrame:
    return replies.filter(F.col("task") == task).withColumnRenamed("subject", "image_id")


def parse_logical_blocks(replies: DataFrame) -> DataFrame:
    """Logical blocks of each grouping reply, id = array position, with defaults."""
    g = replies_of(replies, "grouping").select("image_id", F.from_json("body", GROUPING_SCHEMA).alias("j"))
    rows = g.select("image_id", F.posexplode("j.blocchi_validi").alias("id", "b"))
    return rows.select(
        "image_id", F.col("id").cast("int"),
        F.coalesce(F.col("b.ids_originali"), F.array().cast("array<int>")).alias("ids_originali"),
        F.col("b.id_blocco").alias("id_blocco"),
        F.coalesce(F.col("b.testo_markdown"), F.lit("")).alias("testo"),
        F.coalesce(F.col("b.ruolo"), F.lit("Sconosciuto")).alias("ruolo"),
        F.coalesce(F.col("b.allineamento"), F.lit("sinistra")).alias("allineamento"))


def translation_requests(logical: DataFrame) -> DataFrame:
    """One JSON object per image: block id (text, ascending) -> original text and role."""
    entry = F.struct("id", F.struct(F.col("testo").alias("testo_originale_md"), "ruolo").alias("v"))
    return logical.groupBy("image_id").agg(F.array_sort(F.collect_list(entry)).alias("_e")).select(
        "image_id", F.to_json(F.map_from_entries(F.transform("_e", lambda e: F.struct(
            e.id.cast("string"), e.v)))).alias("request"))


def parse_translations(replies: DataFrame) -> DataFrame:
    """Per image, block and language the last non-empty translation in reply order."""
    t = replies_of(replies, "translation").select(
        "image_id", "received_at", "reply_id", F.from_json("body", TRANSLATION_SCHEMA).alias("j"))
    el = t.select("image_id", "received_at", "reply_id", F.posexplode("j.traduzioni").alias("pos", "e"))
    cand = el.select("image_id", "received_at", "reply_id", "pos", F.col("e.id_blocco").alias("id_blocco"),
                     F.inline(F.array(*[F.struct(F.lit(lang).alias("lang"), F.col(f"e.testi_tradotti.{lang}").alias("testo"))
                                        for lang in config.LANGUAGES])))
    cand = cand.filter(F.col("testo").isNotNull() & (F.col("testo") != ""))
    return cand.groupBy("image_id", "id_blocco", "lang").agg(
        F.max_by("testo", F.struct("received_at", "reply_id", "pos")).alias("testo"))


def parse_reviews(replies: DataFrame) -> DataFrame:
    """Status and reason of each review; anything but a JSON object with a text status is 'ko'."""
    r = replies_of(replies, "review").select("image_id", "lang", "attempt", F.try_parse_json("body").alias("v"))
    is_text = F.schema_of_variant(F.variant_get("v", "$.status", "variant")) == "STRING"
    is_object = F.schema_of_variant("v").startswith("OBJECT")
    status = F.when(F.coalesce(is_object & is_text, F.lit(False)), F.try_variant_get("v", "$.status", "string"))
    return r.select("image_id", "lang", "attempt", F.coalesce(status, F.lit("ko")).alias("status"),
                    F.try_variant_get("v", "$.ragionamento", "string").alias("reason"))


def parse_corrections(replies: DataFrame) -> DataFrame:
    """Ordered corrections of each correction reply; malformed replies give none."""
    c = replies_of(replies, "correction").select("image_id", "lang", "attempt",
                                                 F.from_json("body", CORRECTION_SCHEMA).alias("j"))
    rows = c.select("image_id", "lang", "attempt", F.posexplode("j.correzioni").alias("pos", "e"))
    return rows.select(
        "image_id", "lang", "attempt", F.col("pos").cast("int"), "e.id_blocco_logico", "e.id_ocr_mancante",
        "e.nuovo_testo",
        F.coalesce(F.col("e.offset_x_pct"), F.lit(0.0)).alias("offset_x_pct"),
        F.coalesce(F.col("e.offset_y_pct"), F.lit(0.0)).alias("offset_y_pct"),
        F.coalesce(F.col("e.parole_da_preservare"), F.array().cast("array<string>")).alias("parole_da_preservare"))


def review_outcomes(reviews: DataFrame, corrections: DataFrame,
                    max_attempts: int = config.MAX_REVIEW_ATTEMPTS) -> DataFrame:
    """Per image and language, the attempt at which the review loop stops, and why."""
    has_fix = corrections.select("image_id", "lang", "attempt").distinct().withColumn("_fix", F.lit(True))
    r = reviews.join(has_fix, ["image_id", "lang", "attempt"], "left")
    reason = (F.when(F.col("status") == "ok", F.lit("approved"))
              .when(F.col("attempt") >= max_attempts, F.lit("max_attempts"))
              .when(F.col("_fix").isNull(), F.lit("no_corrections")))
    r = r.withColumn("_reason", reason)
    stop = F.min_by(F.struct("attempt", "_reason"), F.when(F.col("_reason").isNotNull(), F.col("attempt")))
    agg = r.groupBy("image_id", "lang").agg(stop.alias("_stop"), F.max("attempt").alias("_last"))
    return agg.select(
        "image_id", "lang",
        F.coalesce(F.col("_stop.attempt"), F.col("_last")).cast("int").alias("final_attempt"),
        F.coalesce(F.col("_stop._reason"), F.lit("incomplete")).alias("reason"))


def applied_corrections(corrections: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Corrections of the attempts before each loop's final attempt."""
    return corrections.join(outcomes.select("image_id", "lang", "final_attempt"), ["image_id", "lang"]).filter(
        F.col("attempt") < F.col("final_attempt")).drop("final_attempt")


def append_missing_blocks(logical: DataFrame, applied: DataFrame) -> DataFrame:
    """A left-aligned callout per applied correction naming an OCR block the grouping missed."""
    counts = logical.groupBy("image_id").agg(F.count(F.lit(1)).alias("_n"))
    missed = applied.filter(F.col("id_ocr_mancante").isNotNull())
    rank = F.row_number().over(Window.partitionBy("image_id", "lang").orderBy("attempt", "pos"))
    ranked = missed.withColumn("_rank", rank).join(counts, "image_id", "left")
    return ranked.select(
        "image_id", "lang", (F.coalesce(F.col("_n"), F.lit(0)) + F.col("_rank") - 1).cast("int").alias("id"),
        "id_ocr_mancante", F.lit("Callout").alias("ruolo"), F.lit("sinistra").alias("allineamento"),
        F.coalesce(F.col("nuovo_testo"), F.lit("")).alias("testo"), "attempt", "pos")


def apply_corrections(logical: DataFrame, translations: DataFrame, applied: DataFrame,
                      appended: DataFrame, langs=config.LANGUAGES) -> DataFrame:
    """Final text, offsets and protected words per image, language and block."""
    base = logical.select("image_id", "id", "testo", F.explode(F.array(*[F.lit(x) for x in langs])).alias("lang"))
    tr = translations.select("image_id", F.col("id_blocco").alias("id"), "lang", F.col("testo").alias("_t"))
    base = base.join(tr, ["image_id", "id", "lang"], "left").select(
        "image_id", "lang", "id", F.coalesce("_t", "testo").alias("testo"))
    base = base.unionByName(appended.select("image_id", "lang", "id", "testo"))
    ids = appended.select("image_id", "lang", "attempt", "pos", F.col("id").alias("_new"))
    fixes = applied.join(ids, ["image_id", "lang", "attempt", "pos"], "left").withColumn(
        "id", F.when(F.col("id_ocr_mancante").isNotNull(), F.col("_new")).otherwise(F.col("id_blocco_logico")))
    fixes = fixes.filter(F.col("id").isNotNull())
    order = F.struct("attempt", "pos")
    text_set = F.col("nuovo_testo").isNotNull() & (F.col("nuovo_testo") != "")
    moved = (F.col("offset_x_pct") != 0) | (F.col("offset_y_pct") != 0)
    kept = F.size("parole_da_preservare") > 0
    agg = fixes.groupBy("image_id", "lang", "id").agg(
        F.max_by("nuovo_testo", F.when(text_set, order)).alias("_text"),
        F.max_by(F.struct("offset_x_pct", "offset_y_pct"), F.when(moved, order)).alias("_off"),
        F.max_by("parole_da_preservare", F.when(kept, order)).alias("_prot"))
    out = base.join(agg, ["image_id", "lang", "id"], "left")
    return out.select(
        "image_id", "lang", "id", F.coalesce("_text", "testo").alias("testo"),
        F.coalesce(F.col("_off.offset_x_pct"), F.lit(0.0)).alias("offset_x_pct"),
        F.coalesce(F.col("_off.offset_y_pct"), F.lit(0.0)).alias("offset_y_pct"),
        F.coalesce(F.col("_prot"), F.array().cast("array<string>")).alias("protected"))


def logical_block_words(logical: DataFrame, pages: DataFrame, page: int = 1) -> DataFrame:
    """OCR words of each logical block in source-block, then token order (first page)."""
    sources = F.when(F.size("ids_originali") > 0, F.col("ids_originali")).otherwise(
        F.when(F.col("id_blocco").isNotNull(), F.array("id_blocco")).otherwise(F.array().cast("array<int>")))
    src = logical.select("image_id", "id", F.posexplode(sources).alias("source_pos", "block_id"))
    words = block_tokens(pages.filter(F.col("page") == page), _attributes).select(
        "image_id", "block_id", F.explode("tokens").alias("token")).select("image_id", "block_id", "token.*")
    return src.join(words, ["image_id", "block_id"]).select(
        "image_id", "id", F.col("source_pos").cast("int"), "token_pos", "text", "bold", "vertices", "r", "g", "b")


def drop_protected(words: DataFrame, corrected: DataFrame, langs=config.LANGUAGES) -> DataFrame:
    """Words to paint over per language: a block's words minus its protected words (case-insensitive)."""
    per_lang = words.withColumn("lang", F.explode(F.array(*[F.lit(x) for x in langs])))
    prot = corrected.select("image_id", "lang", "id", "protected")
    joined = per_lang.join(prot, ["image_id", "lang", "id"], "left")
    keep = ~F.coalesce(F.exists(F.coalesce("protected", F.array().cast("array<string>")),
                                lambda p: F.lower(p) == F.lower(F.col("text"))), F.lit(False))
    return joined.filter(keep).drop("protected")


def block_boxes(words: DataFrame) -> DataFrame:
    """Bounding box of each block's word vertices and the colour of its first word."""
    v = words.select("image_id", "id", F.explode("vertices").alias("v"))
    box = v.groupBy("image_id", "id").agg(
        F.min("v.x").alias("_x0"), F.min("v.y").alias("_y0"), F.max("v.x").alias("_x1"), F.max("v.y").alias("_y1"))
    colour = words.groupBy("image_id", "id").agg(
        F.min_by(F.struct("r", "g", "b"), F.struct("source_pos", "token_pos")).alias("_c"))
    return box.join(colour, ["image_id", "id"]).select(
        "image_id", "id", F.col("_x0").alias("x"), F.col("_y0").alias("y"),
        (F.col("_x1") - F.col("_x0")).alias("width"), (F.col("_y1") - F.col("_y0")).alias("height"),
        "_c.r", "_c.g", "_c.b")


def page_sizes(pages: DataFrame, page: int = 1) -> DataFrame:
    return pages.filter(F.col("page") == page).select(
        "image_id", F.col("width").alias("image_width"), F.col("height").alias("image_height"))


def resolve_alignment(boxes: DataFrame, logical: DataFrame, sizes: DataFrame) -> DataFrame:
    """Callouts and near-centred titles are centred; others keep their alignment."""
    b = boxes.join(logical.select("image_id", "id", "ruolo", "allineamento"), ["image_id", "id"]).join(sizes, "image_id")
    centre = F.abs(F.col("x") + F.col("width") / 2 - F.col("image_width") / 2)
    near = centre < config.TITLE_CENTRE_TOLERANCE * F.col("image_width")
    align = (F.when(F.col("ruolo") == "Callout", F.lit("centro"))
             .when((F.col("ruolo") == "Titolo") & near, F.lit("centro"))
             .otherwise(F.col("allineamento")))
    return b.select("image_id", "id", align.alias("alignment"))


def mask_boxes(kept_words: DataFrame, roles: DataFrame) -> DataFrame:
    """Padded rectangle over each word being replaced, per language (words without vertices skipped)."""
    w = kept_words.join(roles.select("image_id", "id", "ruolo"), ["image_id", "id"], "left").filter(
        F.size("vertices") > 0)
    xs, ys = F.transform("vertices", lambda v: v.x), F.transform("vertices", lambda v: v.y)
    x0, y0, x1, y1 = F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)
    h = y1 - y0
    title = F.col("ruolo") == "Titolo"
    left, top, right, bottom = config.MASK_PADDING
    pl = F.when(title, F.lit(8)).otherwise(F.lit(left))
    pt = F.when(title, F.lit(8)).otherwise(F.lit(top))
    pr = F.when(title, F.greatest(F.lit(15), (h * 0.30).cast("int"))).otherwise(F.lit(right))
    pb = F.when(title, F.greatest(F.lit(10), (h * 0.25).cast("int"))).otherwise(F.lit(bottom))
    return w.select("image_id", "lang", "id", "token_pos",
                    (x0 - pl).alias("x0"), (y0 - pt).alias("y0"), (x1 + pr).alias("x1"), (y1 + pb).alias("y1"))


def shift_boxes(boxes: DataFrame, corrected: DataFrame, sizes: DataFrame, langs=config.LANGUAGES) -> DataFrame:
    """Boxes moved by the corrected offsets; a move right also narrows the box."""
    b = boxes.withColumn("lang", F.explode(F.array(*[F.lit(x) for x in langs]))).join(sizes, "image_id")
    b = b.join(corrected.select("image_id", "lang", "id", "offset_x_pct", "offset_y_pct"), ["image_id", "lang", "id"], "left")
    dx = (F.col("image_width") * F.coalesce("offset_x_pct", F.lit(0.0))).cast("int")
    dy = (F.col("image_height") * F.coalesce("offset_y_pct", F.lit(0.0))).cast("int")
    return b.select("image_id", "lang", "id", (F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y"),
                    F.when(dx > 0, F.col("width") - dx).otherwise(F.col("width")).alias("width"), "height")


def text_frames(shifted: DataFrame, alignment: DataFrame, roles: DataFrame, sizes: DataFrame) -> DataFrame:
    """Text frame per block: widened by role, placed by alignment and kept inside the margin."""
    f = shifted.join(alignment, ["image_id", "id"], "left").join(
        roles.select("image_id", "id", "ruolo"), ["image_id", "id"], "left").join(sizes, "image_id")
    role = F.col("ruolo")
    wf = F.lit(config.FRAME_WIDTH_DEFAULT)
    for name, factor in config.FRAME_WIDTH.items():
        wf = F.when(role == name, F.lit(factor)).otherwise(wf)
    hf = F.lit(config.FRAME_HEIGHT_DEFAULT)
    for name, factor in config.FRAME_HEIGHT.items():
        hf = F.when(role == name, F.lit(factor)).otherwise(hf)
    width = F.col("width") * wf
    extra = width - F.col("width")
    align = F.col("alignment")
    left = (F.when(align == "centro", F.col("x") - extra / 2)
            .when(align == "destra", F.col("x") - extra).otherwise(F.col("x")))
    m = F.lit(float(config.FRAME_MARGIN))
    f = f.select("image_id", "lang", "id", "alignment", "image_width", left.alias("_l"), width.alias("_w"),
                 F.col("y").cast("double").alias("y"), (F.col("height") * hf).alias("max_height"))
    l, w, iw = F.col("_l"), F.col("_w"), F.col("image_width")
    x = F.when((align == "centro") & (l < m), m).when((align == "destra") & (l < m), m).otherwise(l)
    width_out = (F.when((align == "centro") & (l < m), w - 2 * (m - l))
                 .when((align == "destra") & (l < m), l + w - m)
                 .when(~align.isin("centro", "destra") | align.isNull(), F.least(w, iw - m - l))
                 .otherwise(w))
    return f.select("image_id", "lang", "id", x.cast("double").alias("x"), "y",
                    width_out.cast("double").alias("width"), F.col("max_height").cast("double"))
