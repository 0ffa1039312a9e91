"""A memory of approved translations, so that recurring texts need not be translated again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bottega import config
from bottega.functions.text import trim_all


def plain_form(text: Column) -> Column:
    """Text without bold marks and letter case, its words parted by single spaces."""
    return F.lower(trim_all(F.regexp_replace(F.replace(text, F.lit("**"), F.lit("")), f"[{config.WHITESPACE}]+", " ")))


def translation_memory(logical: DataFrame, corrected: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per original text and language the translation that most approved blocks use.

    Originals that share their ``plain_form`` are one text; translations are kept as they are.  Empty and untranslated
    blocks are left out, and of equally frequent translations the lowest is taken.
    """
    approved = outcomes.filter(F.col("reason") == "approved").select("image_id", "lang")
    blocks = corrected.select("image_id", "lang", "id", F.col("testo").alias("translation")).join(
        approved, ["image_id", "lang"]).join(
        logical.select("image_id", "id", plain_form(F.col("testo")).alias("source_text")), ["image_id", "id"])
    target = plain_form(F.col("translation"))
    used = blocks.filter((F.col("source_text") != "") & (target != "") & (target != F.col("source_text"))).groupBy(
        "source_text", "lang", "translation").agg(F.count(F.lit(1)).alias("uses"))
    best = F.min(F.struct((-F.col("uses")).alias("rank"), "translation", "uses"))
    return used.groupBy("source_text", "lang").agg(
        best.alias("best"), F.sum("uses").alias("blocks"), F.count(F.lit(1)).alias("variants")).select(
        "source_text", "lang", "best.translation", "best.uses", "blocks", "variants")
