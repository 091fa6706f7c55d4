"""Where jobs write: the shared folder, run folders and lineage cuts.

Every write goes under the folder the cluster names in ``spark.checkpoint.dir``, into a
fresh folder for each run. Tables that change together are committed by ``snapshots``.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh folder is created under the
    system temporary directory, since there the local disk is the shared disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not path:
        path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder")
        path = tempfile.mkdtemp(prefix="jobsift-")
    if not (sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None):
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_id() -> str:
    """A unique, time-ordered name for one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/jobsift/{job}/{new_run_id()}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return the cut plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for what runs inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def arrow_batches(spark: SparkSession, rows: int):
    """Hand at most ``rows`` rows at once to the Python tasks of what runs inside the block."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a whole to ``path`` (overwriting) and return a scan of the result.

    The shuffle files of the write are dropped when it ends, so a job of many steps needs no more
    disk than its largest step.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with setting(spark, _DROP_SHUFFLES, "true"):
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_file(spark: SparkSession, path: str, data: bytes) -> str:
    """Write a small file through Spark's file systems; returns its path."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return target.toString()


def share_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Write a small file into the shared folder; returns its path.

    With ``SparkContext.addFile`` or ``addPyFile`` every executor then fetches it from there.
    """
    return write_file(spark, f"{run_dir(spark, 'files')}/{name}", data)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Jobs with Arrow-batched Python tasks call this once per application; it zips the
    package and adds it to the session's Python files, which Spark copies to every
    executor. A cluster where the package is installed needs nothing more.
    """
    import importlib.util
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(importlib.util.find_spec("jobsift").origin)
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(
        share_file(spark, f"jobsift-{uuid.uuid4().hex[:8]}.zip", archive.getvalue()))
    _SHIPPED.add(app)
