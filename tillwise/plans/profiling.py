"""Profiling and look-up jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import scratch_path
from tillwise.operators import profile
from tillwise.sources import files, tables

ARTICLE_CODE_COLUMNS = ("article_id", "product_code", "product_type_no", "graphical_appearance_no",
                        "colour_group_code", "perceived_colour_value_id", "perceived_colour_master_id",
                        "department_no", "index_group_no", "section_no", "garment_group_no")


def describe_numeric_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric column of purchases."""
    p = tables.purchases(spark, folder)
    return profile.describe_numeric(p, profile.numeric_columns(p))


def describe_numeric_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric columns of shoppers."""
    s = tables.shoppers(spark, folder)
    return profile.describe_numeric(s, profile.numeric_columns(s))


def describe_numeric_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the integer code columns of articles."""
    return profile.describe_numeric(tables.articles(spark, folder), ARTICLE_CODE_COLUMNS)


def describe_categorical_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct values, top value and its frequency for each text column of articles."""
    a = tables.articles(spark, folder)
    return profile.describe_categorical(a, profile.string_columns(a))


def value_counts_garment_group(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(tables.articles(spark, folder), "garment_group_name")


def value_counts_active(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(tables.shoppers(spark, folder), "active")


def value_counts_article_id(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(tables.purchases(spark, folder), "article_id")


def sample_rows(spark: SparkSession, folder: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly n purchase rows drawn without replacement, repeatable for the seed."""
    return profile.sample_rows(tables.purchases(spark, folder), n, seed)


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any n purchase rows for a quick look."""
    return tables.purchases(spark, folder).limit(n)


def most_frequent_customer(purchases: DataFrame):
    """Scalar subquery: the customer id with most purchase rows (ties to the lowest id)."""
    counts = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.min_by("customer_id", F.struct(-F.col("n"), F.col("customer_id")))).scalar()


def customer_lookup(spark: SparkSession, folder: str, customer_id: str | None = None, n: int = 3) -> DataFrame:
    """The first n purchases of one customer by date (NULL last), then id."""
    p = tables.purchases(spark, folder)
    who = F.lit(customer_id) if customer_id is not None else most_frequent_customer(p)
    order = [F.col("t_dat").asc_nulls_last(), F.col("id")] + [F.col(c) for c in p.columns if c not in ("t_dat", "id")]
    return p.where(F.col("customer_id") == who).orderBy(*order).limit(n)


def total_purchase_count(spark: SparkSession, folder: str) -> DataFrame:
    """All purchase rows, counted."""
    return tables.purchases(spark, folder).agg(F.count(F.lit(1)).alias("transactions"))


def infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """A raw table with types inferred from its values (CSV) or its own footer (Parquet)."""
    if path.endswith(".csv") or path.rstrip("/").endswith("_csv"):
        return files.read_csv_inferred(spark, path)
    return spark.read.parquet(path)


def infer_purchase_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The purchases as raw CSV, read with column types inferred from the values."""
    path = scratch_path(spark, "purchases")
    spark.read.parquet(tables.table_path(folder, "purchases")).write.options(**files.CSV_OPTIONS).csv(path)
    return files.read_csv_inferred(spark, path)


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper and article ids on several rows, with how many distinct rows they carry."""
    def conflicts(df: DataFrame, table: str, key: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in df.columns])
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("distinct_rows"))
                .where(F.col("rows") > 1)
                .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("id"),
                        "rows", "distinct_rows"))
    return (conflicts(tables.shoppers(spark, folder), "shoppers", "customer_id")
            .unionByName(conflicts(tables.articles(spark, folder), "articles", "article_id")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements; the numeric summaries use quantile_cont (linear interpolation).

def _describe_numeric_sql(table: str, columns) -> str:
    parts = [f"""SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
  stddev_samp(CAST({c} AS DOUBLE)) AS std, CAST(min({c}) AS DOUBLE) AS min,
  quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM {table}"""
             for c in columns]
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_PURCHASES_SQL = _describe_numeric_sql(
    "purchases", ("id", "article_id", "price", "sales_channel_id"))
DESCRIBE_NUMERIC_SHOPPERS_SQL = _describe_numeric_sql("shoppers", ("fn", "active", "age"))
DESCRIBE_NUMERIC_ARTICLES_SQL = _describe_numeric_sql("articles", ARTICLE_CODE_COLUMNS)

_ARTICLE_TEXT_COLUMNS = ("prod_name", "product_type_name", "product_group_name", "graphical_appearance_name",
                         "colour_group_name", "perceived_colour_value_name", "perceived_colour_master_name",
                         "department_name", "index_code", "index_name", "index_group_name", "section_name",
                         "garment_group_name", "detail_desc")

DESCRIBE_CATEGORICAL_ARTICLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count,
  CAST(count(DISTINCT {c}) AS BIGINT) AS unique,
  (SELECT {c} FROM articles WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM articles WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq
FROM articles""" for c in _ARTICLE_TEXT_COLUMNS)

VALUE_COUNTS_GARMENT_GROUP_SQL = """
SELECT garment_group_name, count(*) AS count FROM articles WHERE garment_group_name IS NOT NULL GROUP BY ALL"""
VALUE_COUNTS_ACTIVE_SQL = "SELECT active, count(*) AS count FROM shoppers WHERE active IS NOT NULL GROUP BY ALL"
VALUE_COUNTS_ARTICLE_ID_SQL = """
SELECT article_id, count(*) AS count FROM purchases WHERE article_id IS NOT NULL GROUP BY ALL"""
TOTAL_PURCHASE_COUNT_SQL = "SELECT count(*) AS transactions FROM purchases"
CUSTOMER_LOOKUP_SQL = """
SELECT * FROM purchases WHERE customer_id = (
  SELECT customer_id FROM purchases GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
ORDER BY t_dat NULLS LAST, id, customer_id, article_id, price, sales_channel_id, currency,
         current_exchange_rate LIMIT 3"""
DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'shoppers' AS table_name, customer_id AS id, count(*) AS rows, count(DISTINCT s) AS distinct_rows
FROM (SELECT customer_id, (fn, active, club_member_status, fashion_news_frequency, age, postal_code) AS s
      FROM shoppers) GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'articles', CAST(article_id AS VARCHAR), count(*), count(DISTINCT a) FROM (
  SELECT article_id, a FROM articles a) GROUP BY article_id HAVING count(*) > 1"""
