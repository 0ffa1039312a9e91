"""Layout jobs: OCR pages and model replies -> localised layout tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bottega import config
from bottega.functions.names import output_name
from bottega.operators import layout as L
from bottega.operators.translations import translation_memory as remembered
from bottega.sources import tables
from bottega.sources.files import route
from bottega.sources.sinks import overwrite_table

DEFAULT_DAY = dt.date(2025, 12, 31)

# Ids set aside for each appended block, one per language.
OWN_IDS = len(config.LANGUAGES) + 1


class Layouts:
    """The layout tables of one run, built from ``ocr_pages`` and ``model_replies``.

    Several tables feed many others (the logical blocks, their words, the
    corrected texts and the block boxes).  With ``keep=True`` each of those is
    written once under a fresh run folder in the shared checkpoint directory
    and read back, so it is computed once per run and later steps start from
    written files; with ``keep=False`` everything stays one lazy plan.
    """

    def __init__(self, pages: DataFrame, replies: DataFrame, keep: bool = True):
        self.pages = pages
        self.replies = replies
        self.keep = keep
        self._root: str | None = None
        self._kept: dict[str, DataFrame] = {}

    def _stored(self, name: str, build) -> DataFrame:
        if not self.keep and name not in self._kept:
            return build()
        if name not in self._kept:
            if self._root is None:
                self._root = tables.new_run_folder(self.pages.sparkSession, "layouts")
            self._kept[name] = overwrite_table(build(), f"{self._root}/{name}")
        return self._kept[name]

    def logical(self) -> DataFrame:
        return self._stored("logical", lambda: L.parse_logical_blocks(self.replies))

    def corrections(self) -> DataFrame:
        return L.parse_corrections(self.replies)

    def outcomes(self) -> DataFrame:
        return L.review_outcomes(L.parse_reviews(self.replies), self.corrections())

    def applied(self) -> DataFrame:
        return L.applied_corrections(self.corrections(), self.outcomes())

    def appended(self) -> DataFrame:
        return L.append_missing_blocks(self.logical(), self.applied())

    def corrected(self) -> DataFrame:
        return self._stored("corrected", lambda: L.apply_corrections(
            self.logical(), L.parse_translations(self.replies), self.applied(), self.appended()))

    def words(self) -> DataFrame:
        return self._stored("words", lambda: L.logical_block_words(self.logical(), self.pages))

    def kept_words(self) -> DataFrame:
        return L.drop_protected(self.words(), self.corrected())

    def boxes(self) -> DataFrame:
        return self._stored("boxes", lambda: L.block_boxes(self.words()))

    def sizes(self) -> DataFrame:
        return L.page_sizes(self.pages)

    def alignment(self) -> DataFrame:
        return L.resolve_alignment(self.boxes(), self.logical(), self.sizes())

    def masks(self) -> DataFrame:
        return L.mask_boxes(self.kept_words(), self.logical())

    def shifted(self) -> DataFrame:
        return L.shift_boxes(self.boxes(), self.corrected(), self.sizes())

    def frames(self) -> DataFrame:
        return L.text_frames(self.shifted(), self.alignment(), self.logical(), self.sizes())

    def with_appended_blocks(self) -> Layouts:
        """The same layouts with blocks that corrections append placed like all others, by the OCR block they name.

        Such a block exists in one language only, so it gets an id of its own, below zero, for each language.
        """
        langs = F.array(*[F.lit(lang) for lang in config.LANGUAGES])
        own = -(F.col("id") * OWN_IDS + F.array_position(langs, F.col("lang"))).cast("int")
        appended = self.appended().select("image_id", "lang", "id", own.alias("own"), "ruolo", "allineamento", "testo",
                                          F.array(F.col("id_ocr_mancante").cast("int")).alias("ids_originali"))
        logical, corrected = self.logical(), self.corrected()
        placed = Layouts(self.pages, self.replies, self.keep)
        placed._kept = {
            "logical": logical.unionByName(
                appended.drop("lang", "id").withColumnRenamed("own", "id"), allowMissingColumns=True),
            "corrected": corrected.join(appended.select("image_id", "lang", "id", "own"), ["image_id", "lang", "id"], "left")
                .withColumn("id", F.coalesce("own", "id")).drop("own"),
        }
        return placed

    def layouts(self, day: dt.date = DEFAULT_DAY) -> DataFrame:
        """Per image, language and logical block, appended ones included: text, frame, colour, alignment and masks."""
        return self.with_appended_blocks()._drawn(day)

    def _drawn(self, day: dt.date) -> DataFrame:
        images = self.pages.select("image_id").distinct().filter(route(F.col("image_id"), F.lit("images")) == "image")
        masks = self.masks().groupBy("image_id", "lang", "id").agg(
            F.array_sort(F.collect_list(F.struct("token_pos", "x0", "y0", "x1", "y1"))).alias("masks"))
        boxes = self.boxes().select("image_id", "id", "r", "g", "b")
        out = (self.corrected().join(images, "image_id")
               .join(self.logical().select("image_id", "id", "ruolo"), ["image_id", "id"], "left")
               .join(self.frames(), ["image_id", "lang", "id"], "left")
               .join(self.alignment(), ["image_id", "id"], "left")
               .join(boxes, ["image_id", "id"], "left")
               .join(masks, ["image_id", "lang", "id"], "left"))
        return out.select(
            "image_id", "lang", F.when(F.col("id") < 0, F.floor(-F.col("id") / OWN_IDS)).otherwise(F.col("id"))
            .cast("int").alias("id"), F.coalesce("ruolo", F.lit("Callout")).alias("ruolo"), "testo",
            "alignment", "x", "y", "width", "max_height", "r", "g", "b",
            F.coalesce("masks", F.array().cast("array<struct<token_pos:int,x0:int,y0:int,x1:int,y1:int>>")).alias("masks"),
            "offset_x_pct", "offset_y_pct",
            output_name(F.col("image_id"), F.col("lang"), day).alias("output_name"))


def _layouts(spark: SparkSession, data_dir: str) -> Layouts:
    return Layouts(tables.read_table(spark, data_dir, "ocr_pages"), tables.read_table(spark, data_dir, "model_replies"))


def span_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every OCR token (empty ones dropped) and block, cut from the page text by its segments."""
    return L.span_text(tables.read_table(spark, data_dir, "ocr_pages"))


def scale_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token's polygon in whole pixels (normalised vertices times page size, truncated)."""
    return L.scale_vertices(tables.read_table(spark, data_dir, "ocr_pages"))


def tokens_in_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which OCR tokens lie inside which blocks' character spans, per page, with their order."""
    return L.tokens_in_blocks(tables.read_table(spark, data_dir, "ocr_pages"))


def block_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each OCR block's words joined in order, bold words as **word**, plus the plain word list."""
    return L.block_markdown(tables.read_table(spark, data_dir, "ocr_pages"))


def parse_logical_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical blocks of each image's grouping reply, with defaults for text, role and alignment."""
    return _layouts(spark, data_dir).logical()


def translation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON translation request per image: block id -> original text and role."""
    return L.translation_requests(_layouts(spark, data_dir).logical())


def parse_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translated text per image, block and language; the last non-empty candidate wins."""
    return L.parse_translations(tables.read_table(spark, data_dir, "model_replies"))


def parse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and reason of each review reply; malformed replies count as rejected."""
    return L.parse_reviews(tables.read_table(spark, data_dir, "model_replies"))


def parse_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered corrections of each correction reply; offsets default to zero."""
    return _layouts(spark, data_dir).corrections()


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image and language, the review attempt at which the loop stops, and why."""
    return _layouts(spark, data_dir).outcomes()


def append_missing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callout blocks added, per language, for OCR blocks a correction says the grouping missed."""
    return _layouts(spark, data_dir).appended().drop("attempt", "pos")


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final text, offsets and protected words per image, language and block."""
    return _layouts(spark, data_dir).corrected()


def logical_block_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """OCR words of each logical block with text, boldness, pixel polygon and colour."""
    return _layouts(spark, data_dir).words()


def drop_protected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to paint over per language: a block's words minus its protected words."""
    return _layouts(spark, data_dir).kept_words().select(
        "image_id", "lang", "id", "source_pos", "token_pos", "text")


def block_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and text colour of each logical block."""
    return _layouts(spark, data_dir).boxes()


def resolve_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective alignment of each block: callouts and near-centred titles are centred."""
    return _layouts(spark, data_dir).alignment()


def mask_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded rectangle over each word being replaced, per language."""
    return _layouts(spark, data_dir).masks()


def shift_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block boxes moved by the corrected offsets, per language."""
    return _layouts(spark, data_dir).shifted()


def text_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text frame of each block and language: widened by role, placed by alignment, inside the margin."""
    return _layouts(spark, data_dir).frames()


def localized_layouts(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Per image, language and block: final text, frame, colour, alignment and masks, ready to draw."""
    return _layouts(spark, data_dir).layouts(day)


def translation_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approved translation of each recurring text per language, and how many versions of it there are."""
    layouts = _layouts(spark, data_dir)
    return remembered(layouts.logical(), layouts.corrected(), layouts.outcomes())


def output_names(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Output names of processed sheets and of localised images."""
    sheets = tables.read_table(spark, data_dir, "item_sheets").select(F.col("file_name").alias("source")).distinct()
    images = tables.read_table(spark, data_dir, "ocr_pages").select(F.col("image_id").alias("source")).distinct()
    s = sheets.select("source", F.lit(None).cast("string").alias("lang"), output_name(F.col("source")).alias("output_name"))
    i = images.select("source", F.explode(F.array(*[F.lit(x) for x in config.LANGUAGES])).alias("lang"))
    i = i.select("source", "lang", output_name(F.col("source"), F.col("lang"), day).alias("output_name"))
    return s.unionByName(i)
