"""Catalog jobs: the weekly product master and its building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bottega import config
from bottega.functions import text as T
from bottega.operators import catalog as C
from bottega.plans.reports import DEFAULT_DAY
from bottega.plans.warehouse import Warehouse
from bottega.sources import sinks


def pivot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per SKU with the 33 attribute columns."""
    return C.pivot_attributes(Warehouse(spark, data_dir).attributes())


def join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full join of attributes, articles and galleries: sku, article id, galleries, has_attributes."""
    wh = Warehouse(spark, data_dir)
    articles = wh.articles()
    joined = C.join_catalog(C.pivot_attributes(wh.attributes()), articles, C.gallery_rows(articles))
    return joined.select("sku", F.col("b_id").alias("article_id"), "has_attributes", *C.GALLERY)


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article name, description and short description with HTML entities decoded."""
    articles = Warehouse(spark, data_dir).raw("article_rows")
    return articles.select("id", *[T.decode_entities(F.col(c)).alias(c) for c in config.ARTICLE_TEXT])


def split_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's additional images as ten gallery slots."""
    return C.gallery_rows(Warehouse(spark, data_dir).raw("article_rows")).drop("sku")


def image_urls(spark: SparkSession, data_dir: str, prefix: str = config.IMAGE_PREFIX) -> DataFrame:
    """Public URLs of each article's images."""
    articles = Warehouse(spark, data_dir).raw("article_rows")
    images = {name: T.clean_image_path(F.col(name)) for name in config.SINGLE_IMAGES}
    images |= dict(zip(C.GALLERY, T.split_gallery(F.col("additional_images")), strict=True))
    return articles.select("id", *C.image_columns(F.col("base_image"), images, prefix))


def canonical_supplier(spark: SparkSession, data_dir: str, pairs=config.SUPPLIER_PAIRS) -> DataFrame:
    """Raw and canonical supplier name per SKU."""
    pivot = C.pivot_attributes(Warehouse(spark, data_dir).attributes(), ["fornitore"])
    return pivot.select("sku", F.col("fornitore").alias("fornitore_raw"),
                        T.canonical_supplier(F.col("fornitore"), pairs).alias("fornitore"))


def decimal_comma_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and marketplace prices per SKU with comma decimal marks."""
    pivot = C.pivot_attributes(Warehouse(spark, data_dir).attributes(), config.PRICE_ATTRIBUTES)
    return pivot.select("sku", *[T.to_decimal_comma(F.col(c)).alias(c) for c in config.PRICE_ATTRIBUTES])


def strip_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text without ASCII control characters other than tab, LF and CR."""
    articles = Warehouse(spark, data_dir).raw("article_rows")
    return articles.select("id", *[T.strip_controls(F.col(c)).alias(c) for c in config.ARTICLE_TEXT])


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names without double quotes at either end."""
    return Warehouse(spark, data_dir).raw("article_rows").select("id", T.strip_quotes(F.col("name")).alias("nome"))


def product_catalog(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY,
                    prefix: str = config.IMAGE_PREFIX, pairs=config.SUPPLIER_PAIRS, live: str | None = None,
                    publications: str | None = None) -> DataFrame:
    """The 58-column product master, published as a dated copy (newest 4 kept)."""
    wh = Warehouse(spark, data_dir, live)
    master = wh.catalog(prefix, pairs).drop("article_id")
    publications = publications or f"{wh.root}/published"
    stored = sinks.publish_dated(master, publications, "catalog", day)
    sinks.prune_copies(spark, publications, config.RETAIN_COPIES)
    return stored.select(*master.columns)


def catalog_one_row_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product-master row per SKU, from its lowest article id."""
    one = C.one_row_per_sku(Warehouse(spark, data_dir).catalog())
    return one.select("sku", "fornitore", "costo", "iva", "name")
