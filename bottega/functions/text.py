"""Text column functions: trimming, entity decoding, image paths and names.

All are native Spark expressions, so they stay inside whole-stage codegen
(except the higher-order ones, which Spark evaluates per row on the JVM).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bottega import config

# Characters removed by strip_controls: ASCII controls except tab, LF and CR.
CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"

# Splits text into entity candidates, runs without '&', and bare '&'.
ENTITY_PIECES = "&[#A-Za-z0-9]+;|[^&]+|&"


def trim_all(c: Column) -> Column:
    """Remove every Unicode white-space character from both ends."""
    return F.btrim(c, F.lit(config.WHITESPACE))


def strip_controls(c: Column) -> Column:
    """Drop ASCII control characters other than tab, line feed and carriage return."""
    return F.regexp_replace(c, CONTROL_CHARS, "")


def strip_quotes(c: Column) -> Column:
    """Remove every leading and trailing double quote."""
    return F.btrim(c, F.lit('"'))


def _entity_map() -> Column:
    pairs: list[Column] = []
    for body, text in config.ENTITIES.items():
        pairs += [F.lit(f"&{body};"), F.lit(text)]
    return F.create_map(*pairs)


def decode_entities(c: Column) -> Column:
    """Decode the configured HTML entities in a single left-to-right pass.

    The text is cut into entity-shaped pieces, runs without '&' and bare '&';
    each piece is looked up once, so decoded output is never decoded again
    ('&amp;lt;' gives '&lt;') and unknown entities stay as they are.  Text
    without '&' skips the split entirely.
    """
    mapping = _entity_map()
    pieces = F.regexp_extract_all(c, F.lit(ENTITY_PIECES), 0)
    decoded = F.array_join(F.transform(pieces, lambda p: F.coalesce(F.try_element_at(mapping, p), p)), "")
    return F.when(c.contains("&"), decoded).otherwise(c)


def clean_image_path(c: Column) -> Column:
    """Remove the literal '[path]' marker and every leading '/'."""
    return F.regexp_replace(F.replace(c, F.lit("[path]"), F.lit("")), "^/+", "")


def split_gallery(c: Column, slots: int = config.GALLERY_SLOTS) -> list[Column]:
    """The first ``slots`` comma-separated gallery items, cleaned; missing slots are NULL."""
    items = F.split(F.replace(c, F.lit("[path]"), F.lit("")), ",", -1)
    return [F.regexp_replace(F.get(items, i), "^/+", "") for i in range(slots)]


def image_url(c: Column, base: Column, prefix: str) -> Column:
    """Public URL of an image, foldered by the first two characters of the base image.

    With s = base, or the image itself when base is NULL: a non-empty image
    whose s has at least two characters becomes prefix + s[:2] + '/' + image;
    anything else is returned unchanged.
    """
    s = F.coalesce(base, c)
    return F.when(
        (F.length(c) > 0) & (F.length(s) >= 2),
        F.concat(F.lit(prefix), F.substring(s, 1, 2), F.lit("/"), c),
    ).otherwise(c)


def canonical_supplier(c: Column, pairs: Iterable[tuple[str, str]] = config.SUPPLIER_PAIRS) -> Column:
    """Apply ordered, case-sensitive substring replacements; later pairs see earlier results."""
    out = c
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def to_decimal_comma(c: Column) -> Column:
    """Every '.' becomes ','."""
    return F.translate(c, ".", ",")
