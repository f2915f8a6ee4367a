"""Customer-by-month data marts.

Every mart has one row per (part_date, customer_id), part_date being the month's last
day. The variants differ in how they treat unknown keys, NULL prices and NULL ages,
and in what loyalty means:

* ``mart_basic``: spend, age group, top article and counts over kept rows (dated in
  the month, customer id equal to a shopper id, article in the catalogue).
* ``mart_currency``: the basic mart on prices converted by the map rule.
* ``mart_offers``: converted double prices (JSON-path rule), favourite product group,
  active-month count, loyalty at a level and a marketing offer flag.
* ``mart_thirds``: the SQL-style mart: unknown articles still compete for the top
  article (NULL prices first) and the busiest third; two-month loyalty from raw rows.
* ``mart_history``: ``mart_thirds`` for every month, loyalty from its own rows.
* ``mart_observed``: the in-memory rules: NULL age is young, NULL prices are unranked,
  loyalty only over preceding months that hold data.

Builders take DataFrames and are lazy, but for ``mart_history``; month ranges are ``(first_day, last_day)``
date pairs or ``None`` for every month. Dimension rows are reduced to one per key
first; facts are aggregated per customer-month before meeting the shopper table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import checkpoint_root, small_join_tasks
from tillwise.functions.currency import check_target, convert_price_json, convert_price_map
from tillwise.functions.customers import RETIRED, YOUNG, age_group, offer_flag
from tillwise.functions.dates import as_date, month_bounds, shift_months
from tillwise.operators.dimensions import article_groups, shopper_profiles
from tillwise.operators.loyalty import (attach_prior_months, consecutive_loyalty, data_months,
                                        months_with_data_before, prior_active_months)
from tillwise.operators.month_features import (basic_features, customer_months, offers_features,
                                               thirds_features, with_part_date)



def month_range(part_date) -> tuple[dt.date, dt.date]:
    """The one-month range of the month containing ``part_date``."""
    return month_bounds(part_date)


def extend_back(months, lookback: int):
    """A month range widened by ``lookback`` whole months at its start."""
    if months is None:
        return None
    first, last = months
    return shift_months(as_date(first), -lookback).replace(day=1), last


def dated_rows(purchases: DataFrame, months=None, columns=("t_dat", "customer_id", "article_id", "price")) -> DataFrame:
    """Purchases with a date inside ``months`` (all dated rows if None), plus part_date.

    The date bounds are literals on the bare column, so they reach the Parquet scan.
    """
    rows = purchases.select(*columns)
    if months is not None:
        first, last = months
        rows = rows.where(F.col("t_dat").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return with_part_date(rows)


def _in_months(months) -> Column:
    if months is None:
        return F.lit(True)
    first, last = months
    return F.col("part_date").between(F.lit(as_date(first)), F.lit(as_date(last)))


def finish(df: DataFrame, schema) -> DataFrame:
    """The declared columns of a mart, in their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_profile(features: DataFrame, shoppers: DataFrame, null_age_as: str = RETIRED) -> DataFrame:
    """Keep customer-months of known customers and add their age group."""
    profiles = shopper_profiles(shoppers)
    return (features.join(profiles, "customer_id", "inner")
            .withColumn("customer_group_by_age", age_group(F.col("age"), null_age_as)))


def kept_rows(purchases: DataFrame, articles: DataFrame, months=None, price: Column | None = None,
              extra=()) -> DataFrame:
    """Dated purchase rows of catalogue articles, with their product group.

    ``price`` replaces the price column (a conversion); known customers are applied
    after aggregation, which keeps the same rows because the mart groups by customer.
    """
    cols = ("t_dat", "customer_id", "article_id", "price") + tuple(extra)
    rows = dated_rows(purchases, months, cols)
    if price is not None:
        rows = rows.withColumn("price", price)
    return rows.join(article_groups(articles), "article_id", "inner")


def mart_basic(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame, months=None) -> DataFrame:
    """Core columns for every month in ``months``."""
    feats = basic_features(kept_rows(purchases, articles, months))
    return finish(with_profile(feats, shoppers), schemas.MART_BASIC)


def mart_currency(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame, target: str,
                  months=None) -> DataFrame:
    """The basic mart on prices converted to ``target`` by the map rule, plus dm_currency."""
    return mart_currency_targets(purchases, shoppers, articles, [target], months)


def mart_currency_targets(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame, targets,
                          months=None) -> DataFrame:
    """The currency mart for several targets from one scan and one aggregation.

    Each kept row is repeated once per target (a generator over a fixed list, not a
    join) and converted for that target; the aggregation groups by target as well.
    """
    targets = [check_target(t) for t in targets]
    rows = kept_rows(purchases, articles, months, extra=("currency", "current_exchange_rate"))
    if len(targets) == 1:
        rows = rows.withColumn("dm_currency", F.lit(targets[0]))
    else:
        rows = rows.withColumn("dm_currency", F.explode(F.array(*[F.lit(t) for t in targets])))
    converted = F.lit(None).cast(schemas.CONVERTED_PRICE)
    for t in targets:
        converted = F.when(F.col("dm_currency") == t, convert_price_map(
            F.col("price"), F.col("currency"), F.col("current_exchange_rate"), t)).otherwise(converted)
    feats = basic_features(rows.withColumn("price", converted), extra_keys=("dm_currency",))
    return finish(with_profile(feats, shoppers), schemas.MART_CURRENCY)


def mart_offers(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame, target: str,
                level: int = 3, months=None) -> DataFrame:
    """Converted spend, favourite group, active months, loyalty at ``level`` and offer flag.

    ``loyal_months_nr`` is 1 plus the number of the ``level - 1`` preceding calendar months
    in which the customer has a kept row; the history is read as far back as needed, so
    every month in ``months`` gets its full look-back.
    """
    lookback = max(level - 1, 0)
    price = convert_price_json(F.col("price"), F.col("current_exchange_rate"), target)
    rows = kept_rows(purchases, articles, extend_back(months, lookback), price,
                     extra=("current_exchange_rate",))
    # Every month's look-back lies inside the data when all months are built, and the
    # mart rows are then the activity itself.
    activity = None if months is None else customer_months(rows)
    return offers_from_features(offers_features(rows.where(_in_months(months))), shoppers, target, level, activity)


def offers_from_features(features: DataFrame, shoppers: DataFrame, target: str, level: int = 3,
                         activity: DataFrame | None = None) -> DataFrame:
    """The offers mart from the features of its customer-months.

    Without an ``activity`` table these must be all months of their customers.
    """
    mart = attach_prior_months(with_profile(features, shoppers), activity, max(level - 1, 0))
    mart = (mart.withColumn("loyal_months_nr", (F.col("prior_months") + 1).cast("int"))
            .withColumn("customer_loyalty",
                        F.when(F.col("loyal_months_nr") >= level, 1).otherwise(0).cast("int"))
            .withColumn("offer", offer_flag(F.col("customer_loyalty"), F.col("club_member_status"),
                                            F.col("fashion_news_frequency")))
            .withColumn("dm_currency", F.lit(target)))
    return finish(mart, schemas.MART_OFFERS)


def marked_rows(rows: DataFrame, articles: DataFrame) -> DataFrame:
    """Purchase rows with their product group, marked ``known`` when the article is in the catalogue."""
    groups = article_groups(articles).withColumn("known", F.lit(True))
    return rows.join(groups, "article_id", "left").withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


def first_data_month(purchases: DataFrame) -> Column:
    """Scalar subquery: the last day of the earliest month with a dated purchase."""
    return purchases.select(F.last_day(F.min("t_dat"))).scalar()


def mart_thirds(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame, months=None) -> DataFrame:
    """Thirds-and-loyalty mart; loyalty counts raw purchase months of the customer.

    Loyal when active in both preceding months, or in the dataset's first month, or in
    its second month with one active preceding month.
    """
    feats = thirds_features(marked_rows(dated_rows(purchases, months), articles), null_prices="first")
    mart = with_profile(feats.where(F.col("known_rows") > 0), shoppers)
    activity = customer_months(dated_rows(purchases, extend_back(months, 2), ("t_dat", "customer_id")))
    mart = attach_prior_months(mart, activity, 2)
    if months is not None and as_date(months[0]).replace(day=1) == month_bounds(months[1])[0]:
        # One month: whether it is the data's first or second month needs only two
        # existence checks (a purchase dated before it, or before the month before it).
        # Each is a limit-1 query whose date bound reaches the scan, instead of a
        # minimum over the whole date column.
        start = as_date(months[0]).replace(day=1)
        first_month = F.when(_any_dated_before(purchases, start).isNull(), F.lit(month_bounds(start)[1])) \
            .when(_any_dated_before(purchases, shift_months(start, -1).replace(day=1)).isNull(),
                  F.lit(shift_months(start, -1))) \
            .otherwise(F.lit(shift_months(start, -2)))
    else:
        first_month = first_data_month(purchases)
    mart = consecutive_loyalty(mart, "prior_months", "part_date", first_month)
    return finish(mart, schemas.MART_THIRDS)


def _any_dated_before(purchases: DataFrame, day) -> Column:
    """Scalar subquery: 1 if some purchase is dated before ``day``, else NULL."""
    return purchases.where(F.col("t_dat") < F.lit(day)).select(F.lit(1)).limit(1).scalar()


def mart_history(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame) -> DataFrame:
    """``mart_thirds`` for every month; loyalty counts only months with a mart row.

    Loyalty needs the mart's own rows twice (the per-customer window and the earliest
    month), so the rows before loyalty are computed once and checkpointed to the shared
    checkpoint folder when this is called; the fact table is read and aggregated a single time.
    """
    feats = thirds_features(marked_rows(dated_rows(purchases), articles), null_prices="first")
    return history_from_features(feats.where(F.col("known_rows") > 0), shoppers)


def history_and_observed(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``mart_history`` and ``mart_observed`` for every month, from one pass over the purchases.

    They differ in which article of a customer-month is the top one; both are found in the
    same aggregation, whose result is checkpointed for the two marts.
    """
    checkpoint_root(purchases.sparkSession)
    feats = thirds_features(marked_rows(dated_rows(purchases), articles), null_prices="first", top_priced=True)
    with small_join_tasks(purchases.sparkSession):
        feats = feats.checkpoint()
    history = history_from_features(feats.where(F.col("known_rows") > 0), shoppers, stored=True)
    return history, observed_from_features(feats.withColumn("most_exp_article_id", F.col("top_priced_article_id")), shoppers)


def history_from_features(features: DataFrame, shoppers: DataFrame, stored: bool = False) -> DataFrame:
    """The history mart from the features of all its customer-months.

    ``stored`` features are read where they are needed, and not checkpointed again.
    """
    mart = with_profile(features, shoppers)
    if not stored:
        checkpoint_root(mart.sparkSession)
        with small_join_tasks(mart.sparkSession):
            mart = mart.checkpoint(eager=True)
    mart = attach_prior_months(mart, None, 2)
    first = mart.select(F.min("part_date")).scalar()
    mart = consecutive_loyalty(mart, "prior_months", "part_date", first)
    return finish(mart, schemas.MART_THIRDS)


def mart_observed(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame, months=None) -> DataFrame:
    """The in-memory-rule mart.

    A customer-month needs a known-article row and a row with a price. NULL ages are
    young; NULL prices never win the top article. Loyal when the customer bought in
    every one of the two preceding months that hold any purchase.
    """
    feats = thirds_features(marked_rows(dated_rows(purchases, months), articles), null_prices="skip")
    history = None if months is None else dated_rows(purchases, extend_back(months, 2), ("t_dat", "customer_id"))
    return observed_from_features(feats, shoppers, history)


def observed_from_features(feats: DataFrame, shoppers: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The in-memory-rule mart from the features of its customer-months.

    Without a ``history`` of dated rows these must be the customer-months of all purchases.
    """
    if history is None:
        # Every customer-month with any dated row is a group of ``feats`` (customers are
        # filtered later), so the activity and the months holding data come from the
        # same single aggregation: a window per customer and a small month table.
        present = months_with_data_before(data_months(feats), 2)
        feats = prior_active_months(feats, 2, "prior_months")
    else:
        present = months_with_data_before(data_months(history), 2)
    qualified = feats.where((F.col("known_rows") > 0) & (F.col("priced_rows") > 0))
    mart = with_profile(qualified, shoppers, null_age_as=YOUNG)
    if history is not None:
        mart = attach_prior_months(mart, customer_months(history), 2)
    mart = (mart.join(F.broadcast(present), "part_date", "left")
            .withColumn("customer_loyalty",
                        F.when(F.col("prior_months") == F.coalesce(F.col("months_present"), F.lit(0)), 1)
                        .otherwise(0).cast("int")))
    return finish(mart, schemas.MART_THIRDS)
