"""The warehouse of one run: cleaned, upserted and backfilled snapshot tables.

``Warehouse`` reads the raw export tables from a data folder and builds the
live tables on demand, writing each one once under a fresh run folder in the
cluster's shared checkpoint directory.  Later steps read the written tables
back, so every job's lineage is cut at each table boundary and a lost
executor only recomputes from the last written table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bottega import config
from bottega.operators import catalog as C
from bottega.operators.cleaning import clean_movements, enrich_movements, trim_strings
from bottega.operators.merge import insert_missing, upsert_archives
from bottega.sources import tables
from bottega.sources.live import LiveTables
from bottega.sources.sinks import overwrite_table

# Raw export table of each snapshot table.
RAW_TABLES = {
    config.ORDER_LINES: "order_rows",
    config.ORDER_HEADERS: "order_head_rows",
    config.MOVEMENTS: "movement_rows",
    config.ATTRIBUTES: "attribute_rows",
    config.ARTICLES: "article_rows",
}

# Snapshot tables exported with an archive column (weekly plus history).
ARCHIVED = (config.ORDER_LINES, config.ORDER_HEADERS, config.MOVEMENTS)


class Warehouse:
    """Live tables of one run over the raw export tables in ``data_dir``.

    With ``live``, the folder of tables kept by earlier loads, those are read instead of being built anew.
    """

    def __init__(self, spark: SparkSession, data_dir: str, live: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = tables.new_run_folder(spark, "warehouse")
        self._kept = LiveTables(spark, live) if live else None
        self._stored: dict[str, DataFrame] = {}

    def kept(self, table: str) -> DataFrame | None:
        """The table as earlier loads left it, if there is one."""
        return self._kept.read(table) if self._kept else None

    def raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def prepare(self, *steps) -> None:
        """Build several independent tables at once, from driver threads.

        Each step is a zero-argument callable such as ``lambda:
        wh.backfilled(t)``; their Spark jobs share the cluster instead of
        queuing behind each other.  Steps must store distinct tables.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
            for future in [pool.submit(step) for step in steps]:
                future.result()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _store(self, name: str, build) -> DataFrame:
        if name not in self._stored:
            self._stored[name] = overwrite_table(build(), self.path(name))
        return self._stored[name]

    # Cleaning -----------------------------------------------------------

    def cleaned(self, table: str) -> DataFrame:
        """Raw rows of a snapshot table, cleaned as every load cleans them (archive kept)."""
        raw = self.raw(RAW_TABLES[table])
        if table == config.MOVEMENTS:
            return enrich_movements(clean_movements(raw), self.raw("movement_codes"), self.raw("movement_types"))
        return trim_strings(raw)

    def weekly(self, table: str) -> DataFrame:
        rows = self.cleaned(table)
        return rows.filter(F.col("archive") != config.HISTORY_ARCHIVE) if table in ARCHIVED else rows

    def history(self, table: str) -> DataFrame:
        """Cleaned history rows, without archive columns."""
        rows = self.cleaned(table).filter(F.col("archive") == config.HISTORY_ARCHIVE)
        return rows.drop("archive", "exported_at")

    # Loads --------------------------------------------------------------

    def load(self, table: str) -> DataFrame:
        """Target after upserting every weekly snapshot of ``table`` in order, from empty."""
        def build() -> DataFrame:
            rows = self.weekly(table)
            if table not in ARCHIVED:
                rows = rows.withColumn("archive", F.lit(RAW_TABLES[table]))
            result = upsert_archives(None, rows, config.TABLE_KEYS[table], drop=("exported_at",))
            if table not in ARCHIVED and result.failed:
                raise ValueError(f"{table}: the snapshot repeats a key")
            return result.table
        return self._store(f"live/{table}", build)

    def checked_snapshot(self, table: str) -> DataFrame:
        """Cleaned rows of a one-snapshot table (attributes, articles): fails on a repeated key."""
        rows = self.cleaned(table)
        keys = config.TABLE_KEYS[table]
        repeated = rows.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
        if repeated:
            raise ValueError(f"{table}: the snapshot repeats a key")
        return rows

    def single_snapshot(self, table: str) -> DataFrame:
        """A one-snapshot table as loaded."""
        kept = self.kept(table)
        return self._store(f"live/{table}", lambda: self.checked_snapshot(table)) if kept is None else kept

    def with_history(self, table: str) -> DataFrame:
        """``backfilled``, but not written: for a job that reads the table once, of which only the needed columns then move.

        The live table is written, as it is read twice.
        """
        kept = self.kept(table)
        if kept is not None:
            return kept
        return insert_missing(self.load(table), self.history(table), config.TABLE_KEYS[table])

    def backfilled(self, table: str) -> DataFrame:
        """Live table plus history rows whose key it lacks (the live row always wins).

        A table kept by earlier loads is returned as it is.
        """
        kept = self.kept(table)
        return self._store(f"merged/{table}", lambda: self.with_history(table)) if kept is None else kept

    # Catalog ------------------------------------------------------------

    def attributes(self) -> DataFrame:
        return self.single_snapshot(config.ATTRIBUTES)

    def articles(self) -> DataFrame:
        return self.single_snapshot(config.ARTICLES)

    def catalog(self, prefix: str = config.IMAGE_PREFIX, supplier_pairs=config.SUPPLIER_PAIRS) -> DataFrame:
        """The product master with its article id (dropped on publication)."""
        return self._store("catalog", lambda: C.product_catalog(
            self.attributes(), self.articles(), prefix, supplier_pairs, with_article_id=True))

    def order_catalog(self) -> DataFrame:
        """The columns of the product master that reports on orders use; the others are never built.

        They are read from the checked snapshots themselves, without a copy of all their columns.
        """
        def snapshot(table: str) -> DataFrame:
            kept = self.kept(table)
            return self.checked_snapshot(table) if kept is None else kept
        return self._store("order_catalog", lambda: C.product_catalog(
            snapshot(config.ATTRIBUTES), snapshot(config.ARTICLES), with_article_id=True).select(
            "sku", "fornitore", "costo", "iva", "name", "article_id"))
