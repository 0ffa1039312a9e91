"""Join helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of tasks over which rows with a NULL join key are spread.
NULL_KEY_SPREAD = 256
SPREAD_KEY = "_null_key_spread"


def all_present(cols: list[str]) -> Column:
    """True when every named column is non-NULL (a key that can match)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def null_key_spread(key: str, *row: str) -> Column:
    """A second join key: 0 where ``key`` is present, else one of many values taken from the columns ``row``."""
    return F.when(F.col(key).isNotNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*row), F.lit(NULL_KEY_SPREAD)) + 1)


def left_join_present_keys(left: DataFrame, right: DataFrame, keys: list[str],
                           spread: int = NULL_KEY_SPREAD, spread_by: Sequence[str] | None = None) -> DataFrame:
    """Left equi-join in one pass, where rows with a NULL key part cannot pile into one task.

    NULL keys never match, but hash partitioning would send them all to one
    task.  Both sides carry one extra join key: 0 on every right row and on
    left rows whose key is complete; for a left row with a NULL key part, a
    value in 1..``spread`` taken from a hash of the row, or of its columns
    ``spread_by`` (columns that no later step uses then need not be moved).  Such rows still
    match nothing, but they spread over many tasks, and the input is read
    once.  Identical rows share a hash, so a hot group of exact copies is
    left to adaptive execution's skew-join splitting.  The result equals
    ``left.join(right, keys, "left")``.
    """
    present = all_present(keys)
    salt = F.when(present, F.lit(0)).otherwise(F.pmod(F.xxhash64(*(spread_by or left.columns)), F.lit(spread)) + 1)
    salted = left.withColumn(SPREAD_KEY, salt)
    keyed = right.filter(all_present(keys)).withColumn(SPREAD_KEY, F.lit(0))
    return salted.join(keyed, [*keys, SPREAD_KEY], "left").drop(SPREAD_KEY)
