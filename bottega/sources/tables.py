"""Table scans and the shared working folder of a run.

Input tables are Parquet datasets named after their table, one folder (or
file) per table under a data directory.  Jobs that must write (targets,
dated reports, streaming state) write under a fresh run folder inside the
cluster's shared checkpoint directory, never on a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    This is the checkpoint directory named by ``spark.checkpoint.dir`` (or set
    on the context).  It must be set; a machine-local fallback would break on a
    cluster, so none is invented here.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/bottega/{purpose}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop file system (empty if missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting) on any Hadoop file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file on any Hadoop file system."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; fails if it is there already."""
    draft = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    fs, target = _fs(spark, path)
    if fs.exists(target) or not fs.rename(_fs(spark, draft)[1], target):
        raise FileExistsError(f"{path} was written by another run")
