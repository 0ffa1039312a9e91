"""Product master: attribute pivot, catalog joins, text and image clean-up."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bottega import config
from bottega.functions import text as T
from bottega.operators.common import null_key_spread

GALLERY = [f"gallery_{i}" for i in range(config.GALLERY_SLOTS)]


def attribute_name(key: str) -> str:
    return config.ATTRIBUTE_ALIASES.get(key, key)


def pivot_attributes(rows: DataFrame, keys: Iterable[str] = config.ATTRIBUTE_KEYS) -> DataFrame:
    """One row per SKU (NULL included) with one column per attribute key.

    A row feeds key ``k`` when its text starts with ``k=`` ignoring case, each
    '_' of the key matching any one character (SQL LIKE); the value is the
    text after that prefix, case kept.  Per SKU the greatest value in binary
    order wins.  One grouped pass with partial (map-side) aggregation, so a
    SKU with very many rows is reduced before the shuffle.
    """
    keys = list(keys)
    width = max(len(k) for k in keys) + 1
    head = F.lower(F.substring("additional_attributes", 1, width))
    attr = F.col("additional_attributes")
    prepared = rows.select("sku", attr.alias("additional_attributes"), head.alias("_head"))
    aggs = []
    for key in keys:
        value = attr.substr(F.lit(len(key) + 2), F.greatest(F.length(attr), F.lit(1)))
        aggs.append(F.max(F.when(F.col("_head").like(f"{key}=%"), value)).alias(attribute_name(key)))
    return prepared.groupBy("sku").agg(*aggs)


def gallery_rows(articles: DataFrame) -> DataFrame:
    """One row per article: id, sku and the ten cleaned gallery slots."""
    slots = T.split_gallery(F.col("additional_images"))
    return articles.select("id", "sku", *[s.alias(g) for s, g in zip(slots, GALLERY)])


def join_catalog(attributes: DataFrame, articles: DataFrame, galleries: DataFrame) -> DataFrame:
    """Full join of pivoted attributes, articles and galleries on SKU.

    ``A full join B on A.sku = trim(B.sku)``, then ``full join G on A.sku =
    G.sku``; output ``sku = coalesce(A.sku, B.sku)``.  A SKU with attributes
    and k articles gives k x k rows, and an article without attributes gets a
    NULL-sku extra row holding its gallery: that is what the published table
    has always contained, so it is kept.  Rows without a key match nothing
    and are spread over many tasks.  Attribute columns keep their names,
    article columns are prefixed ``b_`` and gallery columns keep theirs.
    """
    a = attributes.select(*[F.col(c).alias(c if c != "sku" else "_a_sku") for c in attributes.columns],
                          F.lit(True).alias("has_attributes"))
    b = articles.select(*[F.col(c).alias(f"b_{c}") for c in articles.columns])
    g = galleries.select(F.col("sku").alias("_g_sku"), *GALLERY)
    a = a.withColumn("_a_spread", null_key_spread("_a_sku", "_a_sku"))
    b = b.withColumn("_b_key", T.trim_all(F.col("b_sku"))).withColumn("_b_spread", null_key_spread("_b_key", "b_id"))
    ab = a.join(b, (F.col("_a_sku") == F.col("_b_key")) & (F.col("_a_spread") == F.col("_b_spread")), "full")
    ab = ab.drop("_a_spread", "_b_key", "_b_spread").withColumn("_ab_spread", null_key_spread("_a_sku", "b_id"))
    g = g.withColumn("_g_spread", null_key_spread("_g_sku", *GALLERY))
    abg = ab.join(g, (F.col("_a_sku") == F.col("_g_sku")) & (F.col("_ab_spread") == F.col("_g_spread")), "full")
    abg = abg.drop("_ab_spread", "_g_spread")
    return abg.select(
        F.coalesce(F.col("_a_sku"), F.col("b_sku")).alias("sku"),
        F.coalesce(F.col("has_attributes"), F.lit(False)).alias("has_attributes"),
        *[c for c in abg.columns if c not in ("_a_sku", "_g_sku", "has_attributes")],
    )


def image_columns(base: Column, images: dict[str, Column], prefix: str) -> list[Column]:
    """Public URLs for named image columns, foldered by the cleaned base image."""
    b = T.clean_image_path(base)
    return [T.image_url(c, b, prefix).alias(name) for name, c in images.items()]


def catalog_columns(joined: DataFrame, prefix: str = config.IMAGE_PREFIX,
                    supplier_pairs=config.SUPPLIER_PAIRS) -> list[Column]:
    """The 58 published catalog columns, in order, from a ``join_catalog`` row."""
    named_later = {"fornitore", "dettagli", *config.PRICE_ATTRIBUTES}
    plain = [attribute_name(k) for k in config.ATTRIBUTE_KEYS if k not in named_later]
    images = {name: T.clean_image_path(F.col(f"b_{name}")) for name in config.SINGLE_IMAGES}
    images.update({g: F.col(g) for g in GALLERY})
    return [
        F.col("sku"),
        *[F.col(c) for c in plain],
        *[F.col(f"b_{c}").alias(c) for c in config.ARTICLE_PASSTHROUGH],
        T.canonical_supplier(F.col("fornitore"), supplier_pairs).alias("fornitore"),
        *[T.decode_entities(F.col(f"b_{c}")).alias(c) for c in config.ARTICLE_TEXT],
        T.decode_entities(F.col("dettagli")).alias("dettagli"),
        *[T.to_decimal_comma(F.col(c)).alias(c) for c in config.PRICE_ATTRIBUTES],
        *image_columns(F.col("b_base_image"), images, prefix),
    ]


def product_catalog(attribute_rows: DataFrame, articles: DataFrame, prefix: str = config.IMAGE_PREFIX,
                    supplier_pairs=config.SUPPLIER_PAIRS, with_article_id: bool = False) -> DataFrame:
    """The 58-column product master from loaded attribute rows and articles."""
    joined = join_catalog(pivot_attributes(attribute_rows), articles, gallery_rows(articles))
    cols = catalog_columns(joined, prefix, supplier_pairs)
    if with_article_id:
        cols.append(F.col("b_id").alias("article_id"))
    return joined.select(*cols)


def one_row_per_sku(catalog: DataFrame) -> DataFrame:
    """One catalog row per non-NULL SKU: the one from its lowest article id (no article last).

    An aggregate with ``min_by`` on ``(no article, article id)``; partial
    aggregation keeps a SKU with many rows from reaching one task whole.
    """
    rest = [c for c in catalog.columns if c not in ("sku", "article_id")]
    order = F.struct(F.col("article_id").isNull(), F.col("article_id"))
    best = F.min_by(F.struct(*rest), order).alias("_row")
    return (catalog.filter(F.col("sku").isNotNull()).groupBy("sku").agg(best)
            .select("sku", *[F.col(f"_row.{c}").alias(c) for c in rest]))
