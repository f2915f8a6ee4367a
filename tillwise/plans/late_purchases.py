"""Marts that take in purchases as they are delivered, late ones too.

A mart is stored as mergeable states of its customer-months. A delivery adds states for
the customer-months it touches; all others stay as they are, and earlier purchases are not
read again. The basic mart keeps recorded prices. The offers mart converts them to its
currency, and a late purchase can change a customer's loyalty in the months that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.functions.currency import convert_price_json
from tillwise.operators import mart_state
from tillwise.operators.mart_state import CONVERTED
from tillwise.plans.marts import finish, kept_rows, offers_from_features, with_profile

KEYS = list(mart_state.KEYS)
VALUES = ("transaction_amount", "number_of_articles", "most_exp_article_id")
OFFER_VALUES = ("transaction_amount", "number_of_articles", "loyal_months_nr", "customer_loyalty", "offer")


def add_purchases(delivered: DataFrame, articles: DataFrame, store: str, delivery: str) -> None:
    """Add the purchases of one delivery to a store; doing it again changes nothing."""
    mart_state.store_delivery(mart_state.states(kept_rows(delivered, articles)), store, delivery)


def add_converted_purchases(delivered: DataFrame, articles: DataFrame, store: str, delivery: str, target: str) -> None:
    """As ``add_purchases``, for a store of the offers mart in currency ``target``."""
    price = convert_price_json(F.col("price"), F.col("current_exchange_rate"), target)
    rows = kept_rows(delivered, articles, price=price, extra=("current_exchange_rate",))
    mart_state.store_delivery(mart_state.states(rows, CONVERTED), store, delivery)


def stored_mart(spark: SparkSession, store: str, shoppers: DataFrame) -> DataFrame:
    """The basic mart of all purchases that a store was given."""
    return finish(with_profile(mart_state.features(mart_state.read_store(spark, store)), shoppers), schemas.MART_BASIC)


def stored_offers_mart(spark: SparkSession, store: str, shoppers: DataFrame, target: str, level: int = 3) -> DataFrame:
    """The offers mart of every month, from all purchases that a store was given."""
    features = mart_state.features(mart_state.read_store(spark, store, CONVERTED), CONVERTED)
    return offers_from_features(features, shoppers, target, level)


def merge_late_purchases(delivered: DataFrame, shoppers: DataFrame, articles: DataFrame, store: str, delivery: str) -> DataFrame:
    """Add a late delivery to a store; returns each changed customer-month, old and new.

    Old values are those without this delivery, so a rerun after a stop gives the same
    store and the same report. Rows of unknown customers are stored but not reported.
    """
    add_purchases(delivered, articles, store, delivery)
    states = mart_state.read_store(delivered.sparkSession, store)
    late = F.col(mart_state.DELIVERY) == delivery
    touched = states.where(late).select(*KEYS).join(shoppers.select("customer_id"), "customer_id", "left_semi")
    states = states.join(touched, KEYS, "left_semi")
    return _old_and_new(*mart_state.before_and_after(states, delivery), VALUES)


def refresh_offers(delivered: DataFrame, shoppers: DataFrame, articles: DataFrame, store: str, delivery: str,
                   target: str, level: int = 3) -> DataFrame:
    """Add a late delivery to a store of the offers mart; returns each changed row, old and new.

    Only customers in the delivery are computed anew, over all their months: a month
    without late purchases changes too when an earlier one makes the customer loyal.
    Old values are those without this delivery (NULL for new rows), so a rerun gives the
    same store and report.
    """
    add_converted_purchases(delivered, articles, store, delivery, target)
    states = mart_state.read_store(delivered.sparkSession, store, CONVERTED)
    late = F.col(mart_state.DELIVERY) == delivery
    states = states.join(states.where(late).select("customer_id"), "customer_id", "left_semi")
    old, new = (offers_from_features(some, shoppers, target, level) for some in mart_state.before_and_after(states, delivery, CONVERTED))
    report = _old_and_new(old, new, OFFER_VALUES)
    same = [F.col("old_" + c).eqNullSafe(F.col("new_" + c)) for c in ("number_of_articles", "loyal_months_nr")]
    return report.where(~(same[0] & same[1]))


def _old_and_new(old: DataFrame, new: DataFrame, values) -> DataFrame:
    """Every customer-month of ``new`` with ``values`` of both."""
    named = lambda df, prefix: df.select(*KEYS, *[F.col(c).alias(prefix + c) for c in values])
    return named(new, "new_").join(named(old, "old_"), KEYS, "left").select(*KEYS, *[p + c for c in values for p in ("old_", "new_")])
