"""Declared schemas of the inputs and the mart outputs.

Inputs are bound by column name; every column is nullable. Prices keep their
declared decimal type so sums stay exact.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE = DecimalType(22, 16)
AMOUNT = DecimalType(38, 16)
# Converted prices keep 16 decimals and room for any rate of up to four integer digits.
CONVERTED_PRICE = DecimalType(28, 16)

PURCHASES = _schema(
    ("id", LongType()), ("t_dat", DateType()), ("customer_id", StringType()),
    ("article_id", LongType()), ("price", PRICE), ("sales_channel_id", IntegerType()),
    ("currency", StringType()), ("current_exchange_rate", StringType()))

# The five-column basic layout; its price holds only two integer digits.
PURCHASES_BASIC = _schema(
    ("t_dat", DateType()), ("customer_id", StringType()), ("article_id", LongType()),
    ("price", DecimalType(22, 20)), ("sales_channel_id", IntegerType()))

SHOPPERS = _schema(
    ("customer_id", StringType()), ("fn", DecimalType(2, 1)), ("active", DecimalType(2, 1)),
    ("club_member_status", StringType()), ("fashion_news_frequency", StringType()),
    ("age", IntegerType()), ("postal_code", StringType()))

ARTICLES = _schema(
    ("article_id", LongType()), ("product_code", LongType()), ("prod_name", StringType()),
    ("product_type_no", IntegerType()), ("product_type_name", StringType()),
    ("product_group_name", StringType()), ("graphical_appearance_no", IntegerType()),
    ("graphical_appearance_name", StringType()), ("colour_group_code", IntegerType()),
    ("colour_group_name", StringType()), ("perceived_colour_value_id", IntegerType()),
    ("perceived_colour_value_name", StringType()), ("perceived_colour_master_id", IntegerType()),
    ("perceived_colour_master_name", StringType()), ("department_no", IntegerType()),
    ("department_name", StringType()), ("index_code", StringType()), ("index_name", StringType()),
    ("index_group_no", IntegerType()), ("index_group_name", StringType()),
    ("section_no", IntegerType()), ("section_name", StringType()),
    ("garment_group_no", IntegerType()), ("garment_group_name", StringType()),
    ("detail_desc", StringType()))

LYRIC_LINES = _schema(("file_name", StringType()), ("line_no", LongType()), ("value", StringType()))

TABLE_SCHEMAS = {
    "purchases": PURCHASES,
    "shoppers": SHOPPERS,
    "articles": ARTICLES,
    "lyric_lines": LYRIC_LINES,
}

MART_BASIC = _schema(
    ("part_date", DateType()), ("customer_id", StringType()),
    ("customer_group_by_age", StringType()), ("transaction_amount", AMOUNT),
    ("most_exp_article_id", LongType()), ("number_of_articles", LongType()),
    ("number_of_product_groups", LongType()))

MART_CURRENCY = StructType(MART_BASIC.fields + [StructField("dm_currency", StringType(), True)])

MART_THIRDS = StructType(MART_BASIC.fields + [
    StructField("most_active_decade", IntegerType(), True),
    StructField("customer_loyalty", IntegerType(), True)])

MART_OFFERS = _schema(
    ("part_date", DateType()), ("customer_id", StringType()),
    ("customer_group_by_age", StringType()), ("transaction_amount", DoubleType()),
    ("dm_currency", StringType()), ("most_exp_article_id", LongType()),
    ("number_of_articles", LongType()), ("number_of_product_groups", LongType()),
    ("most_freq_product_group_name", StringType()), ("loyal_months_nr", IntegerType()),
    ("customer_loyalty", IntegerType()), ("offer", IntegerType()))
