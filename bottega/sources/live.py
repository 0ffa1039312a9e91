"""Live tables that last between runs.

A table is a set of written parts and a manifest that lists them.  A change writes new parts and then the next
manifest, so readers see a change whole or not at all, and a stopped run leaves the table as it was.  The manifest also
holds what a load must remember, such as the export or the stream batch it took last: rows and progress change
together.  Earlier manifests and their parts stay for readers that still use them.

Rows may lie in buckets, such as ranges of order numbers.  A change then writes only the buckets that it touches; the
manifest keeps pointing at the parts that hold the others, and knows how many rows each bucket has.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bottega.sources import tables

MANIFESTS = "_manifests"
BUCKET = "_bucket"

# The bucket of tables without a layout, and of rows that lack what theirs is made from; and that of unusual values.
NO_BUCKET, ODD_BUCKET = "none", "odd"


def bucket_name(bucket: Column) -> Column:
    """A bucket's folder name: its value behind a letter, so that it stays text."""
    text = bucket.cast("string")
    return (F.when(text.isNull(), F.lit(NO_BUCKET)).when(text.rlike("^[0-9A-Za-z-]+$"), F.concat(F.lit("b"), text))
            .otherwise(F.lit(ODD_BUCKET)))


class LiveTables:
    """The live tables under ``root``, a folder on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest(self, name: str) -> tuple[int, dict]:
        folder = f"{self.root}/{name}/{MANIFESTS}"
        done = [int(entry) for entry in tables.list_dir(self.spark, folder) if entry.isdigit()]
        if not done:
            return 0, {"schema": None, "buckets": {}, "state": {}}
        return max(done), json.loads(tables.read_text(self.spark, f"{folder}/{max(done)}"))

    def read(self, name: str, buckets: Iterable[str] | None = None) -> DataFrame | None:
        """The table as last committed, or only some of its buckets; None if it was never written."""
        return self._read(name, self._newest(name)[1], buckets)

    def _read(self, name: str, manifest: dict, buckets: Iterable[str] | None = None) -> DataFrame | None:
        if manifest["schema"] is None:
            return None
        schema = StructType.fromJson(manifest["schema"])
        chosen = manifest["buckets"] if buckets is None else set(buckets) & set(manifest["buckets"])
        paths = [f"{self.root}/{name}/{part}/{BUCKET}={bucket}" for bucket in sorted(chosen)
                 for part in manifest["buckets"][bucket]["parts"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def state(self, name: str) -> dict:
        """What was stored with the table's last change."""
        return self._newest(name)[1]["state"]

    def buckets(self, name: str) -> list[str]:
        """The folder names of the buckets that hold rows."""
        return sorted(bucket for bucket, held in self._newest(name)[1]["buckets"].items() if held["rows"])

    def retire(self, name: str, buckets: Iterable[str]) -> None:
        """Take buckets out of the table.  Their files stay, for readers that still use them."""
        version, manifest = self._newest(name)
        gone = set(buckets)
        held = {bucket: parts for bucket, parts in manifest["buckets"].items() if bucket not in gone}
        self._publish(name, version + 1, manifest | {"buckets": held})

    def rows(self, name: str) -> int:
        """How many rows the table has, without reading it."""
        return sum(bucket["rows"] for bucket in self._newest(name)[1]["buckets"].values())

    def replace(self, name: str, rows: DataFrame, bucket: Column | str | None = None,
                only: Iterable[str] | None = None, counted: Callable[[int], dict] | None = None, **state) -> None:
        """Make ``rows``, which may come from the table itself, its new content.

        ``bucket`` lays the rows out, or names the one that takes them all; with ``only``, they replace the content of
        those buckets and the others stay.  ``counted`` gives more to remember, from the number of rows that the table then has.
        """
        emptied = {} if only is None else {held: {"parts": [], "rows": 0} for held in only}
        kept = {} if only is None else self._newest(name)[1]["buckets"]
        self._change(name, rows, bucket, kept | emptied, state, counted)

    def append(self, name: str, rows: DataFrame, bucket: Column | None = None, **state) -> None:
        """Add ``rows``; the parts already there aren't written again."""
        self._change(name, rows, bucket, self._newest(name)[1]["buckets"], state)

    def note(self, name: str, **state) -> None:
        """Store progress without changing any rows."""
        version, manifest = self._newest(name)
        self._publish(name, version + 1, manifest | {"state": manifest["state"] | state})

    def _change(self, name: str, rows: DataFrame, bucket: Column | str | None, kept: dict, state: dict,
                counted: Callable[[int], dict] | None = None) -> None:
        version, manifest = self._newest(name)
        part = f"part-{uuid.uuid4().hex}"
        if isinstance(bucket, Column):
            # A bucket's rows meet in few files; large buckets are split over several tasks.
            placed = rows.withColumn(BUCKET, bucket_name(bucket)).hint("rebalance", BUCKET)
        else:
            placed = rows.withColumn(BUCKET, F.lit(NO_BUCKET) if bucket is None else bucket_name(F.lit(bucket)))
        placed.write.partitionBy(BUCKET).parquet(f"{self.root}/{name}/{part}")
        buckets = dict(kept)
        written = self.spark.read.schema(placed.select(BUCKET).schema).parquet(f"{self.root}/{name}/{part}")
        for row in written.groupBy(BUCKET).count().collect():
            held = kept.get(row[0], {"parts": [], "rows": 0})
            buckets[row[0]] = {"parts": [*held["parts"], part], "rows": held["rows"] + row[1]}
        if counted is not None:
            state = state | counted(sum(held["rows"] for held in buckets.values()))
        self._publish(name, version + 1, {
            "schema": rows.schema.jsonValue(), "buckets": buckets, "state": manifest["state"] | state})

    def _publish(self, name: str, version: int, manifest: dict) -> None:
        tables.publish_text(self.spark, f"{self.root}/{name}/{MANIFESTS}/{version}", json.dumps(manifest))
