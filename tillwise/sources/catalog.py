"""Tables in the session catalog: staging loads, summary tables, stored marts."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.config import changed_settings
from tillwise.sources.files import clustered_for_partitions


_CATALOG_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"
_ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


class SchemaViolation(ValueError):
    """Raised when input values do not fit the declared schema of a staging table."""


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create database ``name`` (at ``location`` if given) unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return name


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name and cast each to its declared type (ANSI: overflow raises)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def violations(df: DataFrame, schema: StructType) -> dict[str, int]:
    """Per declared column, how many non-NULL values do not fit its type (one pass)."""
    checks = [F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
              .alias(f.name) for f in schema.fields]
    row = df.agg(*checks).first()
    return {name: n for name, n in row.asDict().items() if n}


def stage_table(df: DataFrame, schema: StructType, table: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Replace staging table ``table`` with ``df`` under the declared schema.

    Every value is checked first; a value that does not fit fails the load before
    anything is written, so the previous table stays in place.
    """
    bad = violations(df, schema)
    if bad:
        raise SchemaViolation(f"values do not fit the schema of {table}: {bad}")
    return create_table_as(conform(df, schema), table, partition_by)


def _partitions_from_folders(spark: SparkSession):
    """Let tables created in a block find their partitions by listing their folder.

    The catalog would otherwise hold each partition's path, which a new table name changes.
    """
    return changed_settings(spark, {_CATALOG_PARTITIONS: "false"})


def joins_within_buckets(spark: SparkSession):
    """Let joins in a block use buckets whose column is only one of several join columns.

    For columns of which no value holds a large share of the rows, such as the customer of
    customer-months: all rows of a value meet in one task.
    """
    return changed_settings(spark, {_ALL_JOIN_KEYS: "false"})


def create_table_as(df: DataFrame, table: str, partition_by: list[str] | None = None,
                    buckets: tuple[str, int] | None = None) -> DataFrame:
    """Store a query result as table ``table``, replacing it as a whole.

    The result is written in full as a new version beside the table, which then takes its
    name. Until then readers see the old rows, also when the job is stopped, and ``df`` may
    read the table itself. A stopped job leaves an unused ``<table>__<version>`` behind.

    ``buckets`` names a column and into how many buckets its values are dealt. Joins and
    aggregations on that column then read the table without a shuffle.
    """
    spark = df.sparkSession
    if buckets:
        column, count = buckets
        writer = df.repartition(count, column).write.format("parquet").bucketBy(count, column)  # one file per bucket and partition
    else:
        writer = (clustered_for_partitions(df, partition_by) if partition_by else df).write.format("parquet")
    writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    version = f"{table}__{uuid.uuid4().hex[:12]}"
    with _partitions_from_folders(spark):
        writer.saveAsTable(version)
    if spark.catalog.tableExists(table):
        old = f"{table}__{uuid.uuid4().hex[:12]}"
        spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
        spark.sql(f"ALTER TABLE {version} RENAME TO {table}")
        spark.sql(f"DROP TABLE {old}")
    else:
        spark.sql(f"ALTER TABLE {version} RENAME TO {table}")
    return spark.table(table)


def declare_table(spark: SparkSession, table: str, schema: StructType,
                  partition_by: list[str] | None = None) -> None:
    """Declare an empty Parquet table with ``schema`` unless it exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{part}")


def insert_overwrite(df: DataFrame, table: str) -> DataFrame:
    """Replace the rows of declared table ``table`` by column position, casting to its types."""
    target = df.sparkSession.table(table)
    cast = [F.col(src).cast(dst.dataType).alias(dst.name)
            for src, dst in zip(df.columns, target.schema.fields)]
    df.select(*cast).write.insertInto(table, overwrite=True)
    return df.sparkSession.table(table)


@contextmanager
def staged_view(df: DataFrame, name: str, materialize: bool = False):
    """Name an intermediate result for SQL while a block runs, then drop it.

    With ``materialize`` the result is computed once and kept for the block's several
    readers (storage spills to disk when memory is short); otherwise it stays lazy.
    """
    staged = df.persist() if materialize else df
    staged.createOrReplaceTempView(name)
    try:
        yield staged
    finally:
        df.sparkSession.catalog.dropTempView(name)
        if materialize:
            staged.unpersist()
