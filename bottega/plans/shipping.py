"""Shipping jobs: item workbooks and rate-card replies -> fees in four markets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from bottega.operators import rates as RT
from bottega.operators import sheets as SH
from bottega.operators import shipping as S
from bottega.sources import sinks, tables

log = logging.getLogger(__name__)


def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "item_sheets")


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "model_replies")


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows after each file's header row, as maps from header text to cell text."""
    return SH.promote_header(_sheets(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook's header names: trimmed, upper-cased, unique, blank ones as NAN."""
    return SH.normalize_headers(_sheets(spark, data_dir))


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook cells without all-empty rows, all-empty columns and UNNAMED columns."""
    return SH.drop_empty(_sheets(spark, data_dir))


def classified_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with sides, weights, rate table and class."""
    return S.classify_size(S.billable_weight(S.parcels(SH.item_rows(_sheets(spark, data_dir)))))


def parse_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three package sides in centimetres read from each item's size text."""
    return S.parcels(SH.item_rows(_sheets(spark, data_dir))).select("file_name", "row_no", "d1", "d2", "d3")


def parse_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual weight in grams of each item, from a number or free text."""
    return S.parcels(SH.item_rows(_sheets(spark, data_dir))).select("file_name", "row_no", "PESO_G")


def billable_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumetric and billable grams of each item."""
    return S.billable_weight(S.parcels(SH.item_rows(_sheets(spark, data_dir)))).select(
        "file_name", "row_no", "volumetric_g", "billable_g")


def classify_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size class of each item by the ordered rules of its rate table."""
    return classified_items(spark, data_dir).select("file_name", "row_no", "CLASSE")


def rate_cards_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four rate cards in long form, computed but not exported."""
    return RT.rate_cards(_replies(spark, data_dir))


def stepped_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee and fee status per item and market (long form)."""
    rates = RT.unify_rate_cards(rate_cards_table(spark, data_dir))
    return S.stepped_fee(classified_items(spark, data_dir), rates).select(
        "file_name", "row_no", "market", "fee", "fee_status")


def shipping_fees(spark: SparkSession, data_dir: str, dot_decimal: bool = False) -> DataFrame:
    """Items plus sides, weights, class and one fee column per market, exported with a header.

    With ``dot_decimal``, sizes such as ``10.5 x 20 x 3`` have three sides; else a dot parts two numbers.
    """
    root = tables.new_run_folder(spark, "shipping")
    bands = sinks.overwrite_table(S.market_bands(RT.unify_rate_cards(rate_cards_table(spark, data_dir))),
                                  f"{root}/bands")
    out = S.priced(SH.item_rows(_sheets(spark, data_dir)), bands, dot_decimal)
    safe = out.toDF(*[c.replace(" ", "_") for c in out.columns])
    return sinks.export_table(safe, f"{root}/fees").toDF(*out.columns)


def parse_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of each rate-card reply, malformed replies and mistyped fields kept visible."""
    return RT.parse_rate_rows(_replies(spark, data_dir))


def clean_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-card class labels cut before the first ':', '≤' or '<'."""
    return RT.clean_class_labels(RT.parse_rate_rows(_replies(spark, data_dir)))


def band_grams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight band of each rate-card row in grams."""
    return RT.band_grams_of(RT.parse_rate_rows(_replies(spark, data_dir)))


def resolve_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-list page of each rate card from the page index; a card without a page fails the job."""
    return RT.resolve_pages(tables.read_table(spark, data_dir, "page_index"))


def rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four clean rate cards in long form, each card exported with a header in its own folder.

    The page index must resolve every card (the job fails otherwise), and
    class labels that match no size class are reported as a warning.
    """
    RT.resolve_pages(tables.read_table(spark, data_dir, "page_index")).collect()
    root = tables.new_run_folder(spark, "rate_cards")
    cards = sinks.overwrite_table(rate_cards_table(spark, data_dir), f"{root}/table")
    (cards.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy("card").csv(f"{root}/export"))
    unknown = RT.unknown_rate_labels(cards).count()
    if unknown:
        log.warning("%d rate-card class labels match no size class", unknown)
    return cards


def unify_rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long rate table: market, rate table, class, band, price and increment."""
    return RT.unify_rate_cards(rate_cards_table(spark, data_dir))


def unknown_rate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-card class labels that are no class of the size-class table, for review."""
    return RT.unknown_rate_labels(rate_cards_table(spark, data_dir))
