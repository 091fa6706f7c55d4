"""Stored tables that change together.

A store is a folder with a chain of numbered commits. A commit is one small file that names
the folder of every table, so all tables of a change become visible at once or not at all.
Tables are never overwritten: a reader keeps the snapshot it started with, and a run that
fails leaves the last commit as it was.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobsift import storage


class CommitConflict(RuntimeError):
    """Another run has committed since this one read the store."""


@dataclass(frozen=True)
class Snapshot:
    """The tables of one commit; ``version`` counts from 1."""

    spark: SparkSession
    version: int
    tables: dict[str, dict]

    def table(self, name: str) -> DataFrame:
        """Scan ``name`` as it was committed."""
        entry = self.tables[name]
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(entry["path"])


@dataclass
class Change:
    """Tables written for the next commit, in a folder of their own."""

    folder: str
    tables: dict[str, dict] = field(default_factory=dict)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of the coming commit and return a scan of it."""
        path = f"{self.folder}/{name}"
        written = storage.write_parquet(df, path)
        self.tables[name] = {"path": path, "schema": written.schema.jsonValue()}
        return written


class Store:
    """The commits under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str) -> Store:
        """The store, in the shared folder, of what is derived from the tables under ``base_dir``."""
        label = re.sub("[^A-Za-z0-9]+", "_", base_dir.rstrip("/"))[-40:]
        key = zlib.crc32(base_dir.rstrip("/").encode())
        return cls(spark, f"{storage.shared_dir(spark)}/jobsift/stores/{label}_{key:08x}")

    def _path(self, version: int):
        name = f"{version:012d}.json" if version else ""
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{name}")

    def _files(self):
        return self._path(0).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Numbers of all commits, in order."""
        files, folder = self._files(), self._path(0)
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted(int(n[:12]) for n in names if re.fullmatch(r"\d{12}\.json", n))

    def snapshot(self, version: int) -> Snapshot:
        """The tables of commit ``version``."""
        stream = self._files().open(self._path(version))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Snapshot(self.spark, version, json.loads(text))

    def latest(self) -> Snapshot | None:
        """The tables of the last commit, None before the first."""
        versions = self.versions()
        return self.snapshot(versions[-1]) if versions else None

    @contextmanager
    def change(self, after: int | None = None) -> Iterator[Change]:
        """Write tables inside the block; they are committed together when it ends without an error.

        Tables that the change does not write stay as they were. A change that builds on stored
        tables passes their version (0 for an empty store) as ``after`` and fails with
        ``CommitConflict`` if another commit has come in between; without it, the commit follows
        whatever is the last one by then.
        """
        change = Change(f"{self.root}/runs/{storage.new_run_id()}")
        yield change
        while True:
            last = self.latest()
            version = last.version if last else 0
            if after is not None and version != after:
                raise CommitConflict(f"expected commit {after} to be the last of {self.root}, found {version}")
            if self._publish(version + 1, (last.tables if last else {}) | change.tables, change.folder):
                return

    def _publish(self, version: int, tables: dict[str, dict], folder: str) -> bool:
        """Put a complete commit file in place; False if that number is taken."""
        spark = self.spark.sparkContext
        fs = spark._jvm.org.apache.hadoop.fs
        draft = fs.Path(storage.write_file(self.spark, f"{folder}/commit.json", json.dumps(tables).encode()))
        self._files().mkdirs(self._path(0))
        target = self._path(version)
        no_overwrite = spark._gateway.new_array(getattr(fs, "Options$Rename"), 0)
        try:
            fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(
                draft, target, no_overwrite)
        except Py4JJavaError:
            if self._files().exists(target):
                return False
            raise
        return True
