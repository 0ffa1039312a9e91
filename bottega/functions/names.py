"""Output file names of processed inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from bottega import config


def split_extension(name: Column) -> tuple[Column, Column]:
    """(stem, extension with its dot); a name without a dot has an empty extension."""
    has_dot = name.contains(".")
    stem = F.when(has_dot, F.regexp_extract(name, "^(.*)\\.[^.]*$", 1)).otherwise(name)
    ext = F.when(has_dot, F.regexp_extract(name, "(\\.[^.]*)$", 1)).otherwise(F.lit(""))
    return stem, ext


def output_name(name: Column, lang: Column | None = None, day: dt.date | None = None) -> Column:
    """'x.ext' -> 'x_elaborato.ext'; with a language, 'elaborato_<day>/x_<lang>.ext'."""
    stem, ext = split_extension(name)
    if lang is None:
        return F.concat(stem, F.lit(config.PROCESSED_MARK), ext)
    folder = f"elaborato_{(day or dt.date.today()).isoformat()}/"
    return F.concat(F.lit(folder), stem, F.lit("_"), lang, ext)
