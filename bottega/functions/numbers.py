"""Number and date grammars of the back office.

The same text reads differently by context: '1.250' is 1.25 as a price
(parse_decimal_comma), two numbers in a size (parse_dimensions), 1250 grams
as a weight (parse_weight) and 1 gram as a rate band (band_grams).  Each
grammar is its own function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bottega.functions.text import trim_all

# A plain decimal number: optional sign, digits, at most one '.'.
PLAIN_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

MONEY = "decimal(18,4)"

# Reports add up money exactly as it was written: up to 28 digits before the mark and 10 after it.
REPORT_MONEY = "decimal(38,10)"


def parse_decimal_comma(c: Column, dtype: str = MONEY) -> Column:
    """Comma-decimal money text as a decimal: ',' -> '.', then a plain number, else NULL."""
    text = F.replace(trim_all(c), F.lit(","), F.lit("."))
    return F.when(text.rlike(PLAIN_NUMBER), text).try_cast(dtype)


def compact_date(c: Column) -> tuple[Column, Column, Column]:
    """(date, year, month) of compact 'yyyyMMdd...' text.

    The date is NULL unless the first eight characters are a real date; year
    and month are plain substrings and survive an invalid date.
    """
    return date_parts(trim_all(c))


def date_parts(text: Column) -> tuple[Column, Column, Column]:
    """``compact_date`` of text that is already trimmed, or of the first eight characters of such text."""
    day = F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd")
    return day, F.substring(text, 1, 4), F.substring(text, 5, 2)


def utc_date(moment: Column) -> Column:
    """The UTC date of a point in time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def parse_dimensions(c: Column, dot_decimal: bool = False) -> tuple[Column, Column, Column]:
    """Three package sides from free text.

    Numbers are digits with an optional decimal comma; '.' separates numbers,
    unless ``dot_decimal`` makes it a decimal mark as well.
    Three or more numbers give the first three; exactly two with a diameter
    sign give (d, d, h); anything else gives NULLs.
    """
    mark = "[,.]" if dot_decimal else ","
    nums = F.regexp_extract_all(c, F.lit(f"[0-9]+(?:{mark}[0-9]+)?"), 0)

    def num(i: int) -> Column:
        return F.replace(F.get(nums, i), F.lit(","), F.lit(".")).try_cast("double")

    n = F.size(nums)
    diameter = c.contains("Ø") | c.contains("ø")
    three = n >= 3
    two_round = (n == 2) & diameter
    d1 = F.when(three | two_round, num(0))
    d2 = F.when(three, num(1)).when(two_round, num(0))
    d3 = F.when(three, num(2)).when(two_round, num(1))
    return d1, d2, d3


def parse_weight_text(c: Column) -> Column:
    """Grams from weight text, ignoring units; blank or unreadable gives 0.

    Letters and white space go.  With a comma, dots are thousands marks and
    the comma is the decimal mark; with no comma, a text ending in '.ddd' loses
    all its dots.  Units are not applied ('1,5 kg' is 1.5).
    """
    t = F.regexp_replace(c, "(?U)[a-zA-Z\\s]", "")
    with_comma = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    thousands = F.replace(t, F.lit("."), F.lit(""))
    t = F.when(t.contains(","), with_comma).when(t.rlike("[.][0-9]{3}$"), thousands).otherwise(t)
    return F.coalesce(F.when(t.rlike(PLAIN_NUMBER), t).try_cast("double"), F.lit(0.0))


def parse_weight(text: Column, num: Column) -> Column:
    """Weight of a cell holding a number or text: numbers pass through, text is parsed."""
    return F.when(num.isNotNull(), num.cast("double")).otherwise(parse_weight_text(text))


def clean_class_label(c: Column) -> Column:
    """Rate-card class label: the part before the first ':', '≤' or '<', stripped."""
    return trim_all(F.regexp_extract(c, "^[^:≤<]*", 0))


def band_grams(c: Column) -> Column:
    """Weight band in grams: first number (comma as decimal), x1000 for 'kg', truncated exactly."""
    text = F.replace(c, F.lit(","), F.lit("."))
    first = F.regexp_extract(text, "[0-9]+(?:[.][0-9]+)?", 0)
    value = F.when(first != "", first).try_cast("decimal(30,6)")
    grams = F.when(F.lower(text).contains("kg"), value * F.lit(1000)).otherwise(value)
    return F.floor(grams).cast("bigint")
