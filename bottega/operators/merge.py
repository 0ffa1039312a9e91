"""Keyed merges: ordered snapshot upserts and the insert-only history backfill.

Applying N weekly snapshots one MERGE at a time would cost N full joins
against the target.  ``upsert_archives`` computes the same final table in
one pass over all snapshots instead:

* For a key that can match (no NULL part), the first successful snapshot
  that holds it inserts all of its ``c`` rows; every later successful
  snapshot holds it at most once (two rows for a key already in the target
  make that snapshot's load fail) and overwrites all ``c`` target rows.  So
  the final table holds ``c`` copies of the key's row from its last
  snapshot, or the first snapshot's rows as they are when no later one has
  the key.
* Rows with a NULL key part never match and are inserted by every
  successful snapshot.
* A snapshot fails when it repeats a key already present in an earlier
  successful snapshot (or the starting target).  Only snapshot-level
  conflict pairs reach the driver (at most snapshots squared, never rows),
  where failures are resolved in snapshot order.

A single snapshot needs none of this: it is one full join with the target.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bottega.operators.common import NULL_KEY_SPREAD, SPREAD_KEY, all_present

RANK = "_snapshot_rank"

# Snapshots noted in one whole number, a bit for each.
BITS = 63


@dataclass
class MergeResult:
    """Merged table plus the snapshots that loaded and those whose load failed.

    ``inserted`` is None after a single snapshot: it inserts as many rows as the table grows by.
    """

    table: DataFrame
    loaded: list[str] = field(default_factory=list)
    failed: list[str] = field(default_factory=list)
    read: dict[str, int] = field(default_factory=dict)
    inserted: DataFrame | None = None

    def accounts(self) -> dict[str, int]:
        """Rows inserted by each of several snapshots; a failed one inserts none."""
        return dict(map(tuple, self.inserted.collect()))


def load_order(archive: str) -> tuple[str, str]:
    """Snapshots are loaded by lower-cased name, then name."""
    return archive.lower(), archive


def _resolve_failures(order: list[str], conflicts: set[tuple[int, int]]) -> set[int]:
    """Ranks of snapshots that fail, given (later, earlier) pairs sharing a repeated key."""
    earlier: dict[int, set[int]] = {}
    for later, before in conflicts:
        earlier.setdefault(later, set()).add(before)
    ok = {0}
    failed: set[int] = set()
    for rank in range(1, len(order) + 1):
        if earlier.get(rank, set()) & ok:
            failed.add(rank)
        else:
            ok.add(rank)
    return failed


def _merge_snapshot(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame | None:
    """The target after a MERGE of one snapshot, in one join; None if the snapshot repeats a key of the target."""
    repeated = source.filter(all_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    if not repeated.isEmpty() and not target.join(repeated.select(*keys), keys, "left_semi").isEmpty():
        return None
    # Rows with a NULL key part match nothing; they are spread over many tasks.
    spread = F.when(all_present(keys), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*source.columns), F.lit(NULL_KEY_SPREAD)) + 1)
    arrived = source.select(*[F.col(c).alias(f"_new_{c}") for c in source.columns], spread.alias(f"_new_{SPREAD_KEY}"))
    match = [F.col(k) == F.col(f"_new_{k}") for k in [*keys, SPREAD_KEY]]
    joined = target.select(*source.columns, spread.alias(SPREAD_KEY)).join(arrived, match, "full")
    taken = F.col(f"_new_{SPREAD_KEY}").isNotNull()
    return joined.select(*[F.when(taken, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in source.columns])


def upsert_archives(target: DataFrame | None, batches: DataFrame, keys: list[str], archive: str = "archive",
                    drop: tuple[str, ...] = (), read: dict[str, int] | None = None) -> MergeResult:
    """Upsert every snapshot of ``batches`` (tagged by ``archive``) into ``target``, in order.

    ``target`` may be None (start empty).  Columns named in ``drop`` (and the
    archive column) are not part of the target.  The result equals applying,
    one snapshot at a time in ascending lower-cased name order, a MERGE in
    which matched rows take every non-key source value, NULLs included,
    unmatched rows are inserted and nothing is deleted.  ``read`` holds the
    rows of each snapshot, where the caller has counted them.
    """
    cols = [c for c in batches.columns if c != archive and c not in drop]
    missing = [k for k in keys if k not in cols]
    if missing:
        raise ValueError(f"merge keys {missing} are not columns of the source")
    if read is None:
        read = dict(map(tuple, batches.groupBy(archive).count().collect()))  # a row per snapshot
    order = sorted(read, key=load_order)
    if len(order) == 1:
        source = batches.select(*cols)
        merged = source if target is None else _merge_snapshot(target, source, keys)
        return MergeResult(target, [], order, read) if merged is None else MergeResult(merged, order, [], read)
    spark = batches.sparkSession
    ranks = spark.createDataFrame([(n, i + 1) for i, n in enumerate(order)], f"{archive} string, {RANK} int")
    # One row per snapshot, built on the driver from the names.
    rows = batches.join(F.broadcast(ranks), archive).select(*cols, RANK)
    present = all_present(keys)
    untouched = None
    if target is not None:
        # Only target rows whose key the incoming snapshots hold can change; the rest pass through untouched, so a
        # large target is filtered by the incoming keys instead of being re-aggregated.  Target rows with a NULL key part never match and are always untouched.
        incoming = rows.filter(present).select(*keys).distinct()
        current = target.select(*cols)
        untouched = current.join(incoming, keys, "left_anti")
        touched = current.join(incoming, keys, "left_semi")
        rows = touched.withColumn(RANK, F.lit(0)).unionByName(rows)

    # Few keys occur twice in one snapshot.  All others are reduced to their last row in one grouped pass; only these need
    # their rows counted per snapshot.
    keyed = rows.filter(present)
    ranks_seen = [F.bit_or(F.when(F.floor(F.col(RANK) / BITS) == at, F.expr(f"shiftleft(1L, {RANK} % {BITS})")).otherwise(
        F.lit(0).cast("long"))) for at in range(len(order) // BITS + 1)]
    snapshots = reduce(lambda a, b: a + b, [F.bit_count(seen) for seen in ranks_seen])
    repeated = keyed.groupBy(*keys).agg((F.count(F.lit(1)) > snapshots).alias("_repeated")).filter("_repeated").select(*keys)
    repeated = repeated.persist()
    several = repeated.count() > 0
    plain = keyed.join(repeated, keys, "left_anti") if several else keyed
    odd = keyed.join(repeated, keys, "left_semi") if several else keyed.limit(0)

    counts = odd.groupBy(*keys, RANK).agg(F.count(F.lit(1)).alias("_n"))
    failed: set[int] = set()
    if several:
        later = counts.filter((F.col("_n") > 1) & (F.col(RANK) > 0)).select(*keys, F.col(RANK).alias("_later"))
        seen = counts.select(*keys, F.col(RANK).alias("_before"))
        pairs = (later.join(seen, keys).filter(F.col("_before") < F.col("_later"))
                 .select("_later", "_before").distinct().collect())
        failed = _resolve_failures(order, {(r._later, r._before) for r in pairs})

    def good(df: DataFrame) -> DataFrame:
        return df.filter(~F.col(RANK).isin(list(failed))) if failed else df

    # Both are aggregates, so a key with very many rows is combined map-side and never gathered into one task.
    rest = [c for c in cols if c not in keys]
    last = good(plain).groupBy(*keys).agg(F.max_by(F.struct(F.lit(0).alias("_row"), *rest), RANK).alias("_row"))
    table = last.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in cols])
    # Per key: first and last successful snapshot holding it, and how many rows the first inserted.
    spans = good(counts).groupBy(*keys).agg(
        F.min(RANK).alias("_first"), F.max(RANK).alias("_last"), F.min_by("_n", RANK).alias("_first_n"))
    if several:
        latest = good(odd).join(spans, keys).filter(F.col(RANK) == F.col("_last"))
        copies = F.when(F.col("_first") < F.col("_last"), F.col("_first_n")).otherwise(F.lit(1))
        table = table.unionByName(
            latest.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int")))).select(*cols))
    unkeyed = good(rows).filter(~present)
    table = table.unionByName(unkeyed.select(*cols))
    if untouched is not None:
        table = untouched.unionByName(table)

    loaded = [n for i, n in enumerate(order, start=1) if i not in failed]
    # A key's rows in its first snapshot are inserted, and so are all rows without a full key; the others are updates.
    one = F.lit(1).cast("long").alias("_n")
    inserted = (good(plain).groupBy(*keys).agg(F.min(RANK).alias(RANK)).select(RANK, one)
                .unionByName(spans.select(F.col("_first").alias(RANK), F.col("_first_n").alias("_n")))
                .unionByName(unkeyed.select(RANK, one)).filter(F.col(RANK) > 0))
    named = F.broadcast(ranks)  # one row per snapshot
    return MergeResult(table, loaded, [order[i - 1] for i in sorted(failed)],
                       read, inserted.groupBy(RANK).agg(F.sum("_n").alias("_n")).join(named, RANK).select(archive, "_n"))


def upsert(target: DataFrame, source: DataFrame, keys: list[str], allow_partial_keys: bool = False) -> DataFrame:
    """MERGE ``source`` into ``target`` on ``keys``: update matched rows, insert the rest.

    Matched rows take every non-key source value, NULLs included; nothing is
    deleted; NULL key parts never match.  Key columns absent from the source
    are an error unless ``allow_partial_keys``; no usable key is always an
    error.  Two source rows for one existing target key raise ``ValueError``.
    """
    usable = [k for k in keys if k in source.columns]
    if not usable:
        raise ValueError("no merge key column is present in the source")
    if len(usable) < len(keys) and not allow_partial_keys:
        raise ValueError(f"merge key columns missing from the source: {sorted(set(keys) - set(usable))}")
    tagged = source.select(F.lit("source").alias("_archive"), *target.columns)
    result = upsert_archives(target, tagged, usable, archive="_archive")
    if result.failed:
        raise ValueError("source holds repeated rows for a key already in the target")
    return result.table


def missing_rows(live: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """History rows whose key the live table lacks.

    History rows with a NULL key part never match and are always among them;
    repeated history rows all are.  Live keys are de-duplicated before the
    anti join so its build side is one row per key.
    """
    live_keys = live.filter(all_present(keys)).select(*keys).distinct()
    return history.select(*live.columns).join(live_keys, keys, "left_anti").select(*live.columns)


def insert_missing(live: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-only merge: the live table plus its ``missing_rows``; the live row always wins."""
    return live.unionByName(missing_rows(live, history, keys))
