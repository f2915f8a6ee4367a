"""Jobs against their DuckDB reference SQL on the small and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys.
"""

import decimal
import math
import os

import duckdb
import pytest

from tillwise.plans import customer_history, customer_mix, drill_down, mart_jobs, marts, profiling, reports, text_jobs
from tillwise.sources import tables
from tillwise.streaming import purchase_streams

TABLE_NAMES = ("purchases", "shoppers", "articles", "lyric_lines")


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _same_rows(got, expected):
    """Equal as multisets of rows; doubles equal to a relative 1e-9."""
    got, expected = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    if len(got) != len(expected):
        return False
    for a, b in zip(got, expected):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _inputs(spark, folder):
    return tables.purchases(spark, folder), tables.shoppers(spark, folder), tables.articles(spark, folder)


DEC = marts.month_range("2018-12-31")

CASES = {
    "basic_month": (lambda s, f: marts.mart_basic(*_inputs(s, f), DEC), mart_jobs.MART_BASIC_MONTH_SQL),
    "basic_all": (lambda s, f: marts.mart_basic(*_inputs(s, f)), mart_jobs.MART_BASIC_ALL_MONTHS_SQL),
    "currency_all": (lambda s, f: marts.mart_currency(*_inputs(s, f), "BYN"), mart_jobs.MART_CURRENCY_ALL_MONTHS_SQL),
    "offers_all": (lambda s, f: marts.mart_offers(*_inputs(s, f), "BYN", 3), mart_jobs.MART_OFFERS_ALL_MONTHS_SQL),
    "offers_month": (lambda s, f: marts.mart_offers(*_inputs(s, f), "BYN", 3, DEC), mart_jobs.MART_OFFERS_MONTH_SQL),
    "thirds_month": (lambda s, f: marts.mart_thirds(*_inputs(s, f), DEC), mart_jobs.MART_MONTH_THIRDS_SQL),
    "history_all": (lambda s, f: marts.mart_history(*_inputs(s, f)), mart_jobs.MART_HISTORY_ALL_MONTHS_SQL),
    "observed_all": (lambda s, f: marts.mart_observed(*_inputs(s, f)), mart_jobs.MART_OBSERVED_ALL_MONTHS_SQL),
    "loyalty_transitions": (reports.loyalty_transitions_by_month, reports.LOYALTY_TRANSITIONS_BY_MONTH_SQL),
    "quality": (reports.purchase_quality_by_month, reports.PURCHASE_QUALITY_BY_MONTH_SQL),
    "price_rank": (reports.price_rank, reports.PRICE_RANK_SQL),
    "quarantine": (reports.mart_currency_rate_quarantine, reports.MART_CURRENCY_RATE_QUARANTINE_SQL),
    "in_currency": (reports.purchases_in_currency, reports.PURCHASES_IN_CURRENCY_SQL),
    "in_currency_json": (reports.purchases_in_currency_json, reports.PURCHASES_IN_CURRENCY_JSON_SQL),
    "cohorts": (reports.first_purchase_cohorts, reports.FIRST_PURCHASE_COHORTS_SQL),
    "top_customers": (reports.top_customers_by_month, reports.TOP_CUSTOMERS_BY_MONTH_SQL),
    "describe_purchases": (profiling.describe_numeric_purchases, profiling.DESCRIBE_NUMERIC_PURCHASES_SQL),
    "describe_text": (profiling.describe_categorical_articles, profiling.DESCRIBE_CATEGORICAL_ARTICLES_SQL),
    "key_conflicts": (profiling.dimension_key_conflicts, profiling.DIMENSION_KEY_CONFLICTS_SQL),
    "enriched": (drill_down.enriched_purchases, drill_down.ENRICHED_PURCHASES_SQL),
    "rule_differences": (drill_down.mart_rule_differences, drill_down.MART_RULE_DIFFERENCES_SQL),
    "bought_together": (customer_mix.product_groups_bought_together, customer_mix.PRODUCT_GROUPS_BOUGHT_TOGETHER_SQL),
    "stream_recipients": (purchase_streams.stream_offer_recipients, purchase_streams.OFFER_RECIPIENTS_SQL),
    "against_history": (customer_history.spend_against_history, customer_history.SPEND_AGAINST_HISTORY_SQL),
    "bigrams": (text_jobs.bigram_counts_by_file, text_jobs.BIGRAM_COUNTS_BY_FILE_SQL),
    "tokens_per_file": (text_jobs.tokens_per_file, text_jobs.TOKENS_PER_FILE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference_sql(spark, data_root, scale, case):
    folder = os.path.join(data_root, scale)
    build, sql = CASES[case]
    df = build(spark, folder)
    cols, expected = _duck(folder, sql)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert _same_rows(got, [tuple(_norm(v) for v in r) for r in expected])
