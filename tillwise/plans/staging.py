"""Staging loads: typed copies of the raw inputs, replaced as a whole.

A staging load checks every value against the declared schema first; a value that
does not fit fails the load before anything is written, so the previous table stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise import schemas
from tillwise.sources import catalog, files, tables


def _table(spark: SparkSession, name: str, table: str | None) -> str:
    if table:
        return table
    from tillwise.plans.text_jobs import _scratch_table
    return _scratch_table(spark, name)


def stage_purchases(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace the typed purchases staging table from the raw input."""
    raw = spark.read.parquet(tables.table_path(folder, "purchases")) \
        if tables.table_path(folder, "purchases").endswith(".parquet") else tables.purchases(spark, folder)
    return catalog.stage_table(raw, schemas.PURCHASES, _table(spark, "stg_purchases", table))


def stage_shoppers(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace the typed shoppers staging table from the raw input."""
    raw = spark.read.parquet(tables.table_path(folder, "shoppers")) \
        if tables.table_path(folder, "shoppers").endswith(".parquet") else tables.shoppers(spark, folder)
    return catalog.stage_table(raw, schemas.SHOPPERS, _table(spark, "stg_shoppers", table))


def stage_articles(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace the typed articles staging table (25 columns) from the raw input."""
    raw = spark.read.parquet(tables.table_path(folder, "articles")) \
        if tables.table_path(folder, "articles").endswith(".parquet") else tables.articles(spark, folder)
    return catalog.stage_table(raw, schemas.ARTICLES, _table(spark, "stg_articles", table))


def load_delimited(spark: SparkSession, path: str, schema: StructType, table: str) -> DataFrame:
    """Replace the contents of a declared table with plain comma-delimited text."""
    catalog.declare_table(spark, table, schema)
    return catalog.insert_overwrite(files.read_delimited(spark, path, schema), table)


def as_basic_purchases(purchases: DataFrame) -> DataFrame:
    """The five basic columns; a value that does not fit its type becomes NULL.

    The basic price type holds two integer digits, so prices of 100 or more read as NULL.
    """
    return purchases.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                              for f in schemas.PURCHASES_BASIC.fields])


def read_purchases_basic(spark: SparkSession, path: str) -> DataFrame:
    """A raw purchases file under the basic schema, columns found by header name.

    CSV values are read as text and converted with ``try_cast``; Parquet values keep
    their stored type until the same conversion.
    """
    if path.endswith(".csv") or path.rstrip("/").endswith("_csv"):
        from tillwise.sources.files import CSV_READ_OPTIONS
        return as_basic_purchases(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    return as_basic_purchases(spark.read.parquet(path))


def purchases_basic_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases under the five-column basic schema, misfits as NULL."""
    return read_purchases_basic(spark, tables.table_path(folder, "purchases"))


# ---------------------------------------------------------------- reference SQL
# A staging table holds the input rows unchanged under the declared types.

STAGE_PURCHASES_SQL = "SELECT * FROM purchases"
STAGE_SHOPPERS_SQL = "SELECT * FROM shoppers"
STAGE_ARTICLES_SQL = "SELECT * FROM articles"
PURCHASES_BASIC_TYPED_SQL = """
SELECT t_dat, customer_id, article_id, TRY_CAST(price AS DECIMAL(22,20)) AS price, sales_channel_id
FROM purchases"""
