"""Mart jobs over a folder of input tables: one month, every month, and their outputs.

Each job takes the folder holding ``purchases``, ``shoppers`` and ``articles`` (Parquet
or CSV, read under the declared schemas) and returns the mart as a DataFrame. Jobs
that store their result write it first and return what was written. The ``run_*``
functions are the entry points with explicit input and output paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import scratch_path
from tillwise.functions.currency import check_target
from tillwise.functions.dates import as_date, month_bounds
from tillwise.plans import marts
from tillwise.sources import catalog, files, tables

DEFAULT_PART_DATE = "2018-12-31"
DEFAULT_TARGET = "BYN"
DEFAULT_LEVEL = 3
PARTITIONS = ("part_date", "dm_currency")


class EmptyPeriod(RuntimeError):
    """A month the job needs holds no purchase rows."""


def _inputs(spark: SparkSession, folder: str):
    return tables.purchases(spark, folder), tables.shoppers(spark, folder), tables.articles(spark, folder)


def months_without_purchases(purchases: DataFrame, month_ends) -> list:
    """Which of ``month_ends`` hold no dated purchase row (one small grouped count)."""
    wanted = sorted({as_date(m) for m in month_ends})
    first, last = month_bounds(wanted[0])[0], month_bounds(wanted[-1])[1]
    counts = (purchases.where(F.col("t_dat").between(F.lit(first), F.lit(last)))
              .groupBy(F.last_day("t_dat").alias("part_date")).count())
    present = {r["part_date"] for r in counts.collect()}
    return [m for m in wanted if month_bounds(m)[1] not in present]


def require_purchases(purchases: DataFrame, month_ends) -> None:
    missing = months_without_purchases(purchases, month_ends)
    if missing:
        raise EmptyPeriod(f"no purchases in month(s) ending {', '.join(map(str, missing))}")


def read_back(spark: SparkSession, path: str, schema, partitioned: bool = False) -> DataFrame:
    """Read a CSV output under its schema (partition columns come from the folders)."""
    if partitioned:
        return spark.read.options(**files.CSV_READ_OPTIONS).csv(path).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return files.read_csv_typed(spark, path, schema)


# ---------------------------------------------------------------- one month

def run_mart_basic_month(spark: SparkSession, part_date, input_dir: str, output_path: str) -> DataFrame:
    """Entry point: build the basic mart of one month and write it as one CSV file."""
    p, s, a = _inputs(spark, input_dir)
    mart = marts.mart_basic(p, s, a, marts.month_range(part_date))
    files.write_single_csv(mart, output_path, sort_by=["customer_id"])
    return files.read_csv_typed(spark, output_path, schemas.MART_BASIC)


def mart_basic_month(spark: SparkSession, folder: str, part_date=DEFAULT_PART_DATE,
                     output_path: str | None = None) -> DataFrame:
    """Spend, age group, top article and counts per customer for one month (one CSV file)."""
    out = output_path or scratch_path(spark, "mart_basic_month")
    return run_mart_basic_month(spark, part_date, folder, out)


def run_mart_currency_month(spark: SparkSession, part_date, target: str, input_dir: str,
                            output_dir: str) -> DataFrame:
    """Entry point: the currency mart of one month, written to that month's folder.

    Rejects unsupported targets and stops when the month has no purchases; only the
    month's own folder under ``output_dir`` is replaced.
    """
    check_target(target)
    p, s, a = _inputs(spark, input_dir)
    require_purchases(p, [part_date])
    mart = marts.mart_currency(p, s, a, target, marts.month_range(part_date))
    end = month_bounds(part_date)[1]
    files.write_partitioned_csv(mart, output_dir, PARTITIONS, cluster=False, replace=[(end, target)])
    return (read_back(spark, output_dir, schemas.MART_CURRENCY, partitioned=True)
            .where((F.col("part_date") == F.lit(end)) & (F.col("dm_currency") == target)))


def mart_currency_month(spark: SparkSession, folder: str, part_date=DEFAULT_PART_DATE,
                        target: str = DEFAULT_TARGET, output_dir: str | None = None) -> DataFrame:
    """One month's mart on prices converted to ``target`` by each row's own rates."""
    out = output_dir or scratch_path(spark, "mart_currency_month")
    return run_mart_currency_month(spark, part_date, target, folder, out)


def mart_currency_month_all_targets(spark: SparkSession, folder: str, part_date=DEFAULT_PART_DATE,
                                    output_dir: str | None = None) -> DataFrame:
    """The one-month currency mart for every supported target, one folder per (month, currency).

    The month is scanned once; each target's conversion is a projection of the same rows.
    """
    from tillwise.functions.currency import SUPPORTED_CURRENCIES
    p, s, a = _inputs(spark, folder)
    out = output_dir or scratch_path(spark, "mart_currency_all_targets")
    union = marts.mart_currency_targets(p, s, a, SUPPORTED_CURRENCIES, marts.month_range(part_date))
    end = month_bounds(part_date)[1]
    files.write_partitioned_csv(union, out, PARTITIONS, replace=[(end, c) for c in SUPPORTED_CURRENCIES])
    return read_back(spark, out, schemas.MART_CURRENCY, partitioned=True).where(F.col("part_date") == F.lit(end))


def run_mart_offers_month(spark: SparkSession, part_date, target: str, level: int, input_dir: str,
                          output_dir: str) -> DataFrame:
    """Entry point: the offers mart of one month, written to that month's folder.

    Fails before writing when the month or one of its ``level - 1`` look-back months
    has no purchases.
    """
    p, s, a = _inputs(spark, input_dir)
    from tillwise.functions.dates import months_back
    require_purchases(p, months_back(part_date, max(level - 1, 0)))
    mart = marts.mart_offers(p, s, a, target, level, marts.month_range(part_date))
    end = month_bounds(part_date)[1]
    files.write_partitioned_csv(mart, output_dir, PARTITIONS, cluster=False, replace=[(end, target)])
    return (read_back(spark, output_dir, schemas.MART_OFFERS, partitioned=True)
            .where((F.col("part_date") == F.lit(end)) & (F.col("dm_currency") == target)))


def mart_offers_month(spark: SparkSession, folder: str, part_date=DEFAULT_PART_DATE,
                      target: str = DEFAULT_TARGET, level: int = DEFAULT_LEVEL,
                      output_dir: str | None = None) -> DataFrame:
    """Converted spend, favourite group, active months, loyalty and offer flag for one month."""
    out = output_dir or scratch_path(spark, "mart_offers_month")
    return run_mart_offers_month(spark, part_date, target, level, folder, out)


def run_mart_month_thirds(spark: SparkSession, part_date, input_dir: str, output_path: str,
                          staging_database: str | None = None) -> DataFrame:
    """Entry point: stage the raw inputs, build the thirds mart of one month, write one CSV.

    With ``staging_database`` the three inputs first replace typed staging tables there
    and the mart reads those tables.
    """
    p, s, a = _inputs(spark, input_dir)
    if staging_database:
        p = catalog.stage_table(p, schemas.PURCHASES, f"{staging_database}.stg_purchases")
        s = catalog.stage_table(s, schemas.SHOPPERS, f"{staging_database}.stg_shoppers")
        a = catalog.stage_table(a, schemas.ARTICLES, f"{staging_database}.stg_articles")
    mart = marts.mart_thirds(p, s, a, marts.month_range(part_date))
    files.write_single_csv(mart, output_path, sort_by=["customer_id"])
    return files.read_csv_typed(spark, output_path, schemas.MART_THIRDS)


def mart_month_thirds(spark: SparkSession, folder: str, part_date=DEFAULT_PART_DATE,
                      output_path: str | None = None, staging_database: str | None = None) -> DataFrame:
    """One month with spend, busiest third and two-month loyalty (SQL-style rules).

    The raw inputs first replace typed staging tables (in a scratch database unless one
    is named), and the mart is built from those tables.
    """
    out = output_path or scratch_path(spark, "mart_month_thirds")
    if staging_database is None:
        staging_database = catalog.ensure_database(spark, f"tillwise_staging_{uuid.uuid4().hex[:12]}",
                                                   scratch_path(spark, "staging"))
    return run_mart_month_thirds(spark, part_date, folder, out, staging_database)


def run_mart_month_observed(spark: SparkSession, part_date, input_dir: str, output_path: str) -> DataFrame:
    """Entry point: build the in-memory-rule mart of one month and write it as one CSV file."""
    mart = marts.mart_observed(*_inputs(spark, input_dir), marts.month_range(part_date))
    files.write_single_csv(mart, output_path, sort_by=["customer_id"])
    return files.read_csv_typed(spark, output_path, schemas.MART_THIRDS)


def mart_month_observed(spark: SparkSession, folder: str, part_date=DEFAULT_PART_DATE,
                        output_path: str | None = None) -> DataFrame:
    """One month under the in-memory rules, written as one CSV file."""
    return run_mart_month_observed(spark, part_date, folder, output_path or scratch_path(spark, "mart_month_observed"))


# ---------------------------------------------------------------- every month

def mart_basic_all_months(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The basic mart for every month, stored as Parquet partitioned by part_date."""
    p, s, a = _inputs(spark, folder)
    out = output_dir or scratch_path(spark, "mart_basic_all_months")
    mart = files.clustered_for_partitions(marts.mart_basic(p, s, a), ["part_date"])
    mart.write.mode("overwrite").partitionBy("part_date").parquet(out)
    return spark.read.parquet(out).select(*[F.col(f.name).cast(f.dataType) for f in schemas.MART_BASIC.fields])


def mart_currency_all_months(spark: SparkSession, folder: str, target: str = DEFAULT_TARGET,
                             output_dir: str | None = None) -> DataFrame:
    """The currency mart for every month in one target, replacing only the months written."""
    p, s, a = _inputs(spark, folder)
    out = output_dir or scratch_path(spark, "mart_currency_all_months")
    mart = files.clustered_for_partitions(marts.mart_currency(p, s, a, target), PARTITIONS)
    (mart.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(out))
    return (spark.read.parquet(out).where(F.col("dm_currency") == target)
            .select(*[F.col(f.name).cast(f.dataType) for f in schemas.MART_CURRENCY.fields]))


def mart_offers_all_months(spark: SparkSession, folder: str, target: str = DEFAULT_TARGET,
                           level: int = DEFAULT_LEVEL) -> DataFrame:
    """The offers mart for every month in one pass, history taken from the same data."""
    p, s, a = _inputs(spark, folder)
    return marts.mart_offers(p, s, a, target, level)


def mart_history_all_months(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The thirds mart for every month, stored as a table partitioned by part_date."""
    p, s, a = _inputs(spark, folder)
    mart = marts.mart_history(p, s, a)
    if table is None:
        return _store_in_scratch(spark, mart, "mart_history_all_months")
    return catalog.create_table_as(mart, table, partition_by=["part_date"])


def _store_in_scratch(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = scratch_path(spark, name)
    cols = df.columns
    files.clustered_for_partitions(df, ["part_date"]).write.mode("overwrite").partitionBy("part_date").parquet(out)
    return spark.read.parquet(out).select(*cols)


def mart_observed_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """The in-memory-rule mart for every month in one pass."""
    p, s, a = _inputs(spark, folder)
    return marts.mart_observed(p, s, a)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named purchases, shoppers and articles. They restate
# each mart with window functions and joins, independently of the builders above,
# and serve as the tests' expected results.

SHOPPER_ROW_SQL = """shopper AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY age DESC NULLS LAST, club_member_status DESC NULLS LAST,
               fashion_news_frequency DESC NULLS LAST) AS rn
    FROM shoppers) WHERE rn = 1)"""

ARTICLE_GROUP_SQL = """article AS (
  SELECT article_id, min(product_group_name) AS product_group_name
  FROM articles GROUP BY article_id)"""

# Price converted by the map rule to BYN (rates rounded to 2 decimals, factor 1 without
# usable rates), and by the JSON-path rule to BYN as a double.
RATE_TEXT_SQL = "replace(upper(current_exchange_rate), '''', '\"')"
MAP_RATES_VALID_SQL = f"""(CASE WHEN NOT coalesce(json_valid({RATE_TEXT_SQL}), false) THEN false
  WHEN json_type({RATE_TEXT_SQL}) <> 'OBJECT' THEN false
  ELSE coalesce(list_bool_and(list_transform(json_keys({RATE_TEXT_SQL}), lambda k:
      json_type({RATE_TEXT_SQL}, '$."' || k || '"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
      AND abs(round(TRY_CAST(json_extract_string({RATE_TEXT_SQL}, '$."' || k || '"') AS DECIMAL(38,10)), 2))
          <= 9999.99)), true) END)"""
MAP_PRICE_BYN_SQL = f"""CASE WHEN currency IS NULL OR currency = 'BYN' THEN CAST(price AS DECIMAL(28,16))
  ELSE CAST(round(price * coalesce(CASE WHEN {MAP_RATES_VALID_SQL} THEN CAST(round(
      CAST(json_extract_string({RATE_TEXT_SQL}, '$.BYN') AS DECIMAL(38,10)), 2) AS DECIMAL(6,2)) END,
      CAST(1 AS DECIMAL(6,2))), 16) AS DECIMAL(28,16)) END"""
JSON_PRICE_BYN_SQL = f"""coalesce(CAST(price AS DOUBLE) * CASE WHEN json_valid({RATE_TEXT_SQL})
  THEN TRY_CAST(json_extract_string({RATE_TEXT_SQL}, '$.BYN') AS DOUBLE) END, CAST(price AS DOUBLE))"""


def _basic_sql(price: str, where: str, extra_cols: str = "") -> str:
    return f"""
WITH {SHOPPER_ROW_SQL}, {ARTICLE_GROUP_SQL},
kept AS (
  SELECT last_day(p.t_dat) AS part_date, p.customer_id, p.t_dat, p.article_id,
         {price} AS price, a.product_group_name, s.age
  FROM purchases p
  JOIN article a ON a.article_id = p.article_id
  JOIN shopper s ON s.customer_id = p.customer_id
  WHERE {where}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY part_date, customer_id
                               ORDER BY price DESC NULLS LAST, t_dat, article_id) AS rn
  FROM kept)
SELECT part_date, customer_id,
       CASE WHEN max(age) < 23 THEN 'S' WHEN max(age) < 60 THEN 'A' ELSE 'R' END AS customer_group_by_age,
       CAST(sum(price) AS DECIMAL(38,16)) AS transaction_amount,
       CAST(max(CASE WHEN rn = 1 THEN article_id END) AS BIGINT) AS most_exp_article_id,
       CAST(count(*) AS BIGINT) AS number_of_articles,
       CAST(count(DISTINCT product_group_name) AS BIGINT) AS number_of_product_groups{extra_cols}
FROM ranked GROUP BY part_date, customer_id"""


DECEMBER_2018 = "p.t_dat BETWEEN DATE '2018-12-01' AND DATE '2018-12-31'"
MART_BASIC_MONTH_SQL = _basic_sql("p.price", DECEMBER_2018)
MART_BASIC_ALL_MONTHS_SQL = _basic_sql("p.price", "p.t_dat IS NOT NULL")
MART_CURRENCY_MONTH_SQL = _basic_sql(MAP_PRICE_BYN_SQL, DECEMBER_2018, ", 'BYN' AS dm_currency")
MART_CURRENCY_ALL_MONTHS_SQL = _basic_sql(MAP_PRICE_BYN_SQL, "p.t_dat IS NOT NULL", ", 'BYN' AS dm_currency")


def _offers_sql(where_output: str, level: int = 3) -> str:
    return f"""
WITH {SHOPPER_ROW_SQL}, {ARTICLE_GROUP_SQL},
kept AS (
  SELECT last_day(p.t_dat) AS part_date, p.customer_id, p.t_dat, p.article_id,
         {JSON_PRICE_BYN_SQL} AS price, a.product_group_name
  FROM purchases p
  JOIN article a ON a.article_id = p.article_id
  JOIN shopper s ON s.customer_id = p.customer_id
  WHERE p.t_dat IS NOT NULL),
months AS (SELECT DISTINCT customer_id, part_date FROM kept),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY part_date, customer_id
                               ORDER BY price DESC NULLS LAST, t_dat, article_id) AS rn
  FROM kept WHERE {where_output}),
fav AS (
  SELECT part_date, customer_id, product_group_name FROM (
    SELECT part_date, customer_id, product_group_name,
           row_number() OVER (PARTITION BY part_date, customer_id
                              ORDER BY count(*) DESC, product_group_name) AS rn
    FROM kept WHERE product_group_name IS NOT NULL
    GROUP BY part_date, customer_id, product_group_name) WHERE rn = 1),
core AS (
  SELECT part_date, customer_id, sum(price) AS transaction_amount,
         max(CASE WHEN rn = 1 THEN article_id END) AS most_exp_article_id,
         count(*) AS number_of_articles, count(DISTINCT product_group_name) AS number_of_product_groups
  FROM ranked GROUP BY part_date, customer_id),
hist AS (
  SELECT c.part_date, c.customer_id, count(m.part_date) AS prior
  FROM core c LEFT JOIN months m ON m.customer_id = c.customer_id
   AND m.part_date < c.part_date AND m.part_date >= last_day(c.part_date - INTERVAL {max(level - 1, 0)} MONTH)
  GROUP BY c.part_date, c.customer_id)
SELECT c.part_date, c.customer_id,
       CASE WHEN s.age < 23 THEN 'S' WHEN s.age < 60 THEN 'A' ELSE 'R' END AS customer_group_by_age,
       c.transaction_amount, 'BYN' AS dm_currency, CAST(c.most_exp_article_id AS BIGINT) AS most_exp_article_id,
       CAST(c.number_of_articles AS BIGINT) AS number_of_articles,
       CAST(c.number_of_product_groups AS BIGINT) AS number_of_product_groups,
       f.product_group_name AS most_freq_product_group_name,
       CAST(1 + h.prior AS INTEGER) AS loyal_months_nr,
       CAST(CASE WHEN 1 + h.prior >= {level} THEN 1 ELSE 0 END AS INTEGER) AS customer_loyalty,
       CAST(CASE WHEN 1 + h.prior >= {level} AND s.club_member_status = 'ACTIVE'
                  AND s.fashion_news_frequency = 'Regularly' THEN 1 ELSE 0 END AS INTEGER) AS offer
FROM core c JOIN shopper s ON s.customer_id = c.customer_id
JOIN hist h ON h.part_date = c.part_date AND h.customer_id = c.customer_id
LEFT JOIN fav f ON f.part_date = c.part_date AND f.customer_id = c.customer_id"""


MART_OFFERS_MONTH_SQL = _offers_sql("part_date = DATE '2018-12-31'")
MART_OFFERS_ALL_MONTHS_SQL = _offers_sql("true")


def _thirds_sql(where: str, variant: str) -> str:
    """variant: 'thirds' (raw-row loyalty), 'history' (mart-row loyalty) or 'observed'."""
    top_order = ("price DESC NULLS FIRST, t_dat, article_id NULLS LAST" if variant != "observed"
                 else "price DESC, t_dat, article_id NULLS LAST")
    top_filter = "true" if variant != "observed" else "price IS NOT NULL"
    qualify = "n > 0" if variant != "observed" else "n > 0 AND priced > 0"
    null_age = "'R'" if variant != "observed" else "'S'"
    if variant == "history":
        loyalty = """CASE WHEN h.prior = 2 OR b.part_date = fm.f
                     OR (b.part_date = last_day(fm.f + INTERVAL 1 MONTH) AND h.prior = 1) THEN 1 ELSE 0 END"""
        hist = """hist AS (
  SELECT b.part_date, b.customer_id, count(m.part_date) AS prior
  FROM base b LEFT JOIN base m ON m.customer_id = b.customer_id AND m.part_date < b.part_date
   AND m.part_date >= last_day(b.part_date - INTERVAL 2 MONTH)
  GROUP BY b.part_date, b.customer_id),
fm AS (SELECT min(part_date) AS f FROM base)"""
    else:
        hist = """act AS (SELECT DISTINCT customer_id, last_day(t_dat) AS part_date FROM purchases WHERE t_dat IS NOT NULL),
hist AS (
  SELECT b.part_date, b.customer_id, count(m.part_date) AS prior
  FROM base b LEFT JOIN act m ON m.customer_id = b.customer_id AND m.part_date < b.part_date
   AND m.part_date >= last_day(b.part_date - INTERVAL 2 MONTH)
  GROUP BY b.part_date, b.customer_id),
dm AS (SELECT DISTINCT last_day(t_dat) AS part_date FROM purchases WHERE t_dat IS NOT NULL),
present AS (
  SELECT b.part_date, count(d.part_date) AS n FROM (SELECT DISTINCT part_date FROM base) b
  LEFT JOIN dm d ON d.part_date < b.part_date AND d.part_date >= last_day(b.part_date - INTERVAL 2 MONTH)
  GROUP BY b.part_date),
fm AS (SELECT last_day(min(t_dat)) AS f FROM purchases)"""
        if variant == "thirds":
            loyalty = """CASE WHEN h.prior = 2 OR b.part_date = fm.f
                     OR (b.part_date = last_day(fm.f + INTERVAL 1 MONTH) AND h.prior = 1) THEN 1 ELSE 0 END"""
        else:
            loyalty = "CASE WHEN h.prior = pr.n THEN 1 ELSE 0 END"
    present_join = "JOIN present pr ON pr.part_date = b.part_date" if variant == "observed" else ""
    return f"""
WITH {SHOPPER_ROW_SQL}, {ARTICLE_GROUP_SQL},
mrows AS (
  SELECT last_day(p.t_dat) AS part_date, p.customer_id, p.t_dat, p.article_id, p.price,
         a.product_group_name, a.article_id IS NOT NULL AS known
  FROM purchases p
  JOIN shopper s ON s.customer_id = p.customer_id
  LEFT JOIN article a ON a.article_id = p.article_id
  WHERE {where}),
tot AS (
  SELECT part_date, customer_id,
         sum(CASE WHEN known THEN coalesce(price, 0) END) AS amt,
         count(*) FILTER (WHERE known) AS n,
         count(DISTINCT CASE WHEN known THEN product_group_name END) AS g,
         count(price) AS priced
  FROM mrows GROUP BY part_date, customer_id),
top AS (
  SELECT part_date, customer_id, article_id FROM (
    SELECT *, row_number() OVER (PARTITION BY part_date, customer_id ORDER BY {top_order}) AS rn
    FROM mrows WHERE {top_filter}) WHERE rn = 1),
dec AS (
  SELECT part_date, customer_id, decade FROM (
    SELECT *, row_number() OVER (PARTITION BY part_date, customer_id ORDER BY spend DESC, decade) AS rn
    FROM (SELECT part_date, customer_id,
                 CASE WHEN day(t_dat) <= 10 THEN 1 WHEN day(t_dat) <= 20 THEN 2 ELSE 3 END AS decade,
                 sum(coalesce(price, 0)) AS spend
          FROM mrows GROUP BY ALL)) WHERE rn = 1),
base AS (SELECT * FROM tot WHERE {qualify}),
{hist}
SELECT b.part_date, b.customer_id,
       CASE WHEN s.age IS NULL THEN {null_age} WHEN s.age < 23 THEN 'S' WHEN s.age < 60 THEN 'A' ELSE 'R' END
         AS customer_group_by_age,
       CAST(b.amt AS DECIMAL(38,16)) AS transaction_amount,
       CAST(t.article_id AS BIGINT) AS most_exp_article_id,
       CAST(b.n AS BIGINT) AS number_of_articles, CAST(b.g AS BIGINT) AS number_of_product_groups,
       CAST(d.decade AS INTEGER) AS most_active_decade,
       CAST({loyalty} AS INTEGER) AS customer_loyalty
FROM base b JOIN shopper s ON s.customer_id = b.customer_id
LEFT JOIN top t ON t.part_date = b.part_date AND t.customer_id = b.customer_id
JOIN dec d ON d.part_date = b.part_date AND d.customer_id = b.customer_id
JOIN hist h ON h.part_date = b.part_date AND h.customer_id = b.customer_id
{present_join}
CROSS JOIN fm"""


MART_MONTH_THIRDS_SQL = _thirds_sql(DECEMBER_2018, "thirds")
MART_HISTORY_ALL_MONTHS_SQL = _thirds_sql("p.t_dat IS NOT NULL", "history")
MART_MONTH_OBSERVED_SQL = _thirds_sql(DECEMBER_2018, "observed")
MART_OBSERVED_ALL_MONTHS_SQL = _thirds_sql("p.t_dat IS NOT NULL", "observed")
