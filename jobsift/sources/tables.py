"""Scans of the stored tables with their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobsift import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table under ``base_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Captured pages (``page_id, url, source_name, kind, fetched_at, html``)."""
    return spark.read.schema(schemas.CAPTURED_PAGES).parquet(path)


@contextmanager
def registered(spark: SparkSession, views: Mapping[str, DataFrame]) -> Iterator[None]:
    """Make ``views`` known to SQL by name inside the block; views they hide come back after it."""
    hidden = {t.name: spark.table(t.name) for t in spark.catalog.listTables()
              if t.isTemporary and t.name.lower() in {name.lower() for name in views}}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in hidden.items():
            df.createOrReplaceTempView(name)


def run_query(spark: SparkSession, statement: str, columns: list[str] | None = None,
              views: Mapping[str, Callable[[], DataFrame]] | None = None) -> DataFrame:
    """Run a SELECT statement; ``columns`` renames the result's columns by position.

    ``views`` maps names to functions that make their DataFrames. Only those whose name occurs in
    the statement are made, so a costly view costs nothing where it isn't used. A wrong number of
    ``columns`` is an error.
    """
    words = {word.lower() for word in re.findall(r"\w+", statement)}
    used = {name: make() for name, make in (views or {}).items() if name.lower() in words}
    with registered(spark, used):
        df = spark.sql(statement)
    if columns is None:
        return df
    if len(columns) != len(df.columns):
        raise ValueError(f"{len(columns)} names for {len(df.columns)} columns")
    return df.toDF(*columns)


class Tables:
    """Lazy, declared-schema scans of every table under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
