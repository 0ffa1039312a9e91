"""Cleaning of snapshot rows and lookups, as every load does before merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bottega.functions.text import trim_all


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip Unicode white space from both ends of every string column (one projection)."""
    return df.select(
        *[trim_all(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
          for f in df.schema.fields]
    )


def normalize_keys(df: DataFrame, compact: str = "SKU", as_text: tuple[str, ...] = ("MOVIMENTO", "TIPO")) -> DataFrame:
    """Remove every ASCII space inside ``compact`` (if present) and cast code columns to text."""
    out = df
    if compact in df.columns:
        out = out.withColumn(compact, F.replace(F.col(compact), F.lit(" "), F.lit("")))
    for c in as_text:
        if c in df.columns:
            out = out.withColumn(c, F.col(c).cast("string"))
    return out


def clean_movements(movements: DataFrame) -> DataFrame:
    """Movement rows ready to join and merge: codes as text, trimmed, SKU without spaces."""
    codes_as_text = movements.select(
        *[F.col(c).cast("string").alias(c) if c in ("MOVIMENTO", "TIPO") else F.col(c) for c in movements.columns])
    return normalize_keys(trim_strings(codes_as_text))


def first_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the one with the lowest ``order`` value.

    An aggregate (``min_by`` over a struct of the other columns) rather than a
    sorted window, so each key is reduced map-side before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*rest), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def dedupe_lookup(lookup: DataFrame, code: str) -> DataFrame:
    """Trim values, drop blank codes, keep the lowest ``row_no`` per code."""
    clean = trim_strings(lookup).filter(F.col(code).isNotNull() & (F.col(code) != ""))
    return first_per_key(clean, [code], "row_no").drop("row_no")


def dedupe_lookups(codes: DataFrame, types: DataFrame) -> DataFrame:
    """Both movement lookups in one long table: kind, code, description, classification."""
    c = dedupe_lookup(codes, "MOVIMENTO").select(
        F.lit("MOVIMENTO").alias("kind"), F.col("MOVIMENTO").alias("code"),
        F.col("DESCRIZIONE_MOVIMENTO").alias("description"), F.col("CLASSIFICAZIONE").alias("classification"))
    t = dedupe_lookup(types, "TIPO").select(
        F.lit("TIPO").alias("kind"), F.col("TIPO").alias("code"),
        F.col("DESCRIZIONE_TIPO").alias("description"), F.lit(None).cast("string").alias("classification"))
    return c.unionByName(t)


def enrich_movements(movements: DataFrame, codes: DataFrame, types: DataFrame) -> DataFrame:
    """Add code description, classification and type description by exact code.

    Lookups are de-duplicated first, so the row count never changes; they are
    small, size-checked and broadcast, so the movements never shuffle here.
    """
    c = dedupe_lookup(codes, "MOVIMENTO").select("MOVIMENTO", "DESCRIZIONE_MOVIMENTO", "CLASSIFICAZIONE")
    t = dedupe_lookup(types, "TIPO").select("TIPO", "DESCRIZIONE_TIPO")
    return movements.join(c, "MOVIMENTO", "left").join(t, "TIPO", "left").select(
        *movements.columns, "DESCRIZIONE_MOVIMENTO", "CLASSIFICAZIONE", "DESCRIZIONE_TIPO")


def unmatched_movement_codes(movements: DataFrame, codes: DataFrame, types: DataFrame) -> DataFrame:
    """Per kind and code without a lookup row (NULL included), how many movements carry it."""
    lookups = dedupe_lookups(codes, types).select("kind", "code")
    pairs = movements.select(F.inline(F.array(
        F.struct(F.lit("MOVIMENTO").alias("kind"), F.col("MOVIMENTO").alias("code")),
        F.struct(F.lit("TIPO").alias("kind"), F.col("TIPO").alias("code")),
    )))
    counts = pairs.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(lookups, ["kind", "code"], "left_anti")
