"""Reading the input tables under their declared schemas.

A table is a Parquet file or folder, or a folder of CSV files with a header. Parquet
columns are bound by name and cast to the declared type, so a job sees the same types
whatever the storage; only the columns a job selects are read (column pruning reaches
the scan), and date filters reach it as pushed filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise import schemas


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives inside ``folder``: ``name.parquet`` or ``name.csv``."""
    for candidate in (f"{folder}/{name}.parquet", f"{folder}/{name}.csv", f"{folder}/{name}"):
        if "://" in candidate or os.path.exists(candidate):
            return candidate
    return f"{folder}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet or CSV table and bind its columns by name to ``schema``.

    CSV columns are found by their header, in any order; a missing one fails, and so does a
    value that doesn't fit its declared type, when it is read.
    """
    if path.endswith(".csv") or path.rstrip("/").endswith("_csv"):
        from tillwise.sources.files import CSV_READ_OPTIONS
        texts = spark.read.options(**CSV_READ_OPTIONS).csv(path)
        return texts.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    # The declared schema is handed to the reader: columns bind by name, no footer has
    # to be read to infer a schema, and a missing column reads as NULL.
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the known input tables (purchases, shoppers, articles, lyric_lines)."""
    return read_declared(spark, table_path(folder, name), schemas.TABLE_SCHEMAS[name])


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shoppers")


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "articles")


def lyric_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lyric_lines")


def stream_source(path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for reading ``path`` as a file stream.

    A stream source watches a folder. A table stored as a single file is watched through
    its parent folder, restricted to that file's name.
    """
    if "://" not in path and os.path.isfile(path):
        return os.path.dirname(path) or ".", os.path.basename(path)
    return path, None
