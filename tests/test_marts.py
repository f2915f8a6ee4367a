"""Mart variants on hand-built rows whose expected values are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tests import fixtures as fx
from tillwise.config import changed_settings, small_join_tasks
from tillwise.plans import marts

DEC = marts.month_range("2018-12-31")


@pytest.fixture(scope="module")
def inputs(spark):
    return fx.purchases(spark), fx.shoppers(spark), fx.articles(spark)


def _by_customer(df, cols):
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def _amount(x):
    return None if x is None else Decimal(str(x))


CORE = ["customer_group_by_age", "transaction_amount", "most_exp_article_id", "number_of_articles",
        "number_of_product_groups"]


def test_basic_month(inputs):
    got = _by_customer(marts.mart_basic(*inputs, DEC), CORE)
    assert got == {
        "c1": ("S", _amount("0.70"), 3, 4, 2),
        "c2": ("A", _amount("0.20"), 2, 2, 2),
        "c3": ("A", _amount("0.10"), 4, 1, 0),
        "c4": ("R", None, 1, 1, 1),
        "c5": ("R", _amount("0.50"), 2, 1, 1),
    }


def test_thirds_month(inputs):
    got = _by_customer(marts.mart_thirds(*inputs, DEC), CORE + ["most_active_decade", "customer_loyalty"])
    assert got == {
        "c1": ("S", _amount("0.70"), 3, 4, 2, 1, 1),
        "c2": ("A", _amount("0.20"), 1, 2, 2, 2, 0),
        "c3": ("A", _amount("0.10"), 99, 1, 0, 3, 1),
        "c4": ("R", _amount("0"), 1, 1, 1, 2, 0),
        "c5": ("R", _amount("0.50"), 2, 1, 1, 1, 0),
    }


def test_observed_month(inputs):
    got = _by_customer(marts.mart_observed(*inputs, DEC), CORE + ["most_active_decade", "customer_loyalty"])
    assert got == {
        "c1": ("S", _amount("0.70"), 3, 4, 2, 1, 1),
        "c2": ("A", _amount("0.20"), 2, 2, 2, 2, 0),
        "c3": ("A", _amount("0.10"), 99, 1, 0, 3, 1),
        "c5": ("S", _amount("0.50"), 2, 1, 1, 1, 0),
    }


def test_history_differs_from_thirds_only_in_loyalty_of_unknown_article_month(inputs):
    hist = marts.mart_history(*inputs).where("part_date = DATE'2018-12-31'")
    thirds = marts.mart_thirds(*inputs, DEC)
    h = _by_customer(hist, CORE + ["most_active_decade", "customer_loyalty"])
    t = _by_customer(thirds, CORE + ["most_active_decade", "customer_loyalty"])
    assert h["c3"][-1] == 0 and t["c3"][-1] == 1
    assert {k: v for k, v in h.items() if k != "c3"} == {k: v for k, v in t.items() if k != "c3"}


def _loyalty(df):
    return {(r["customer_id"], r["part_date"]): r["customer_loyalty"] for r in df.collect()}


def test_loyalty_across_gaps_and_year_end(inputs):
    d = dt.date
    thirds = _loyalty(marts.mart_thirds(*inputs))
    observed = _loyalty(marts.mart_observed(*inputs))
    history = _loyalty(marts.mart_history(*inputs))
    for rule in (thirds, observed, history):
        assert rule[("c1", d(2018, 10, 31))] == 1   # first month of the data
        assert rule[("c1", d(2018, 11, 30))] == 1   # second month, one active month
        assert rule[("c1", d(2019, 1, 31))] == 1    # both previous months across the year end
    assert thirds[("c2", d(2018, 11, 30))] == 0 or ("c2", d(2018, 11, 30)) not in thirds
    # March follows an empty February: only the data-aware rule stays loyal.
    assert observed[("c1", d(2019, 3, 31))] == 1
    assert thirds[("c1", d(2019, 3, 31))] == 0
    assert history[("c1", d(2019, 3, 31))] == 0


def test_offers_month(inputs):
    cols = CORE + ["most_freq_product_group_name", "loyal_months_nr", "customer_loyalty", "offer"]
    got = _by_customer(marts.mart_offers(*inputs, "BYN", 3, DEC), cols)
    assert {k: v[5:] for k, v in got.items()} == {
        "c1": ("Tops", 3, 1, 1),
        "c2": ("Shoes", 2, 0, 0),
        "c3": (None, 2, 0, 0),
        "c4": ("Tops", 1, 0, 0),
        "c5": ("Shoes", 1, 0, 0),
    }
    assert got["c1"][1] == pytest.approx(0.70)
    level2 = _by_customer(marts.mart_offers(*inputs, "BYN", 2, DEC), ["customer_loyalty", "offer"])
    assert {c for c, v in level2.items() if v[0] == 1} == {"c1", "c2", "c3"}
    assert {c for c, v in level2.items() if v[1] == 1} == {"c1"}


def test_offers_all_months_equals_each_single_month(inputs):
    every = marts.mart_offers(*inputs, "BYN", 3)
    for end in (dt.date(2018, 11, 30), dt.date(2018, 12, 31), dt.date(2019, 1, 31)):
        one = marts.mart_offers(*inputs, "BYN", 3, marts.month_range(end))
        assert sorted(every.where(every.part_date == end).collect()) == sorted(one.collect())


def test_currency_rate_one_equals_basic(spark, inputs):
    p = fx.purchases(spark, currency="USD", rates='{"byn": 1}')
    conv = marts.mart_currency(p, inputs[1], inputs[2], "BYN", DEC).drop("dm_currency")
    assert sorted(conv.collect()) == sorted(marts.mart_basic(*inputs, DEC).collect())


def test_marts_do_not_depend_on_partitioning(spark, inputs):
    p, s, a = inputs
    base = sorted(marts.mart_thirds(p, s, a).collect())
    shuffled = sorted(marts.mart_thirds(p.repartition(7), s.repartition(3), a.repartition(2)).collect())
    assert base == shuffled


def test_shopper_with_repeated_id_uses_greatest_age(spark, inputs):
    s = fx.shoppers(spark, fx.SHOPPER_ROWS + [("c5", 70, "LEFT CLUB", "NONE"), ("c1", None, "ACTIVE", "Z")])
    got = _by_customer(marts.mart_basic(inputs[0], s, inputs[2], DEC), CORE)
    assert got["c5"][0] == "R" and got["c1"][0] == "S"
    assert got["c1"][3] == 4  # a repeated shopper id never duplicates purchase rows


def test_all_targets_in_one_pass_equals_each_target(spark, inputs):
    # Made-up rate texts with several codes, and rows in several currencies.
    p = fx.purchases(spark, currency="EUR", rates='{"byn": 3.1, "usd": 1.15, "pln": 4.3}')
    p = p.withColumn("currency", marts.F.when(p.id % 3 == 0, "USD").when(p.id % 3 == 1, "PLN").otherwise("EUR"))
    targets = ["USD", "EUR", "BYN", "PLN"]
    together = marts.mart_currency_targets(p, inputs[1], inputs[2], targets, DEC)
    one_by_one = [r for t in targets for r in marts.mart_currency(p, inputs[1], inputs[2], t, DEC).collect()]
    assert sorted(together.collect()) == sorted(one_by_one)
    assert together.where("dm_currency = 'BYN' AND customer_id = 'c5'").first()["transaction_amount"] == Decimal("1.55")


def test_loyalty_transitions_by_hand(spark, inputs):
    from tillwise.plans import reports
    got = {r["part_date"]: tuple(r)[1:] for r in reports.loyalty_transitions(marts.mart_history(*inputs)).collect()}
    d = dt.date
    # c1 is loyal Oct to Jan. In November c2 and c3 have no mart row in October (c3 bought
    # only an unknown article), so neither is loyal then, and December loses nobody.
    # March follows the empty February: c1 has a row but is not loyal.
    assert got[d(2018, 10, 31)] == (1, 1, 0, 0)
    assert got[d(2018, 12, 31)][2:] == (1, 0)
    assert got[d(2019, 3, 31)] == (1, 0, 0, 0)


def test_one_month_thirds_equals_the_all_months_rows(spark, inputs):
    every = marts.mart_thirds(*inputs)
    for end in (dt.date(2018, 10, 31), dt.date(2018, 11, 30), dt.date(2018, 12, 31), dt.date(2019, 3, 31)):
        one = marts.mart_thirds(*inputs, marts.month_range(end))
        assert sorted(one.collect()) == sorted(every.where(every.part_date == end).collect())


def test_offers_level_one_makes_every_buyer_loyal(inputs):
    got = marts.mart_offers(*inputs, "BYN", 1, DEC).collect()
    assert {r["loyal_months_nr"] for r in got} == {1}
    assert all(r["customer_loyalty"] == 1 for r in got)
    assert {r["customer_id"] for r in got if r["offer"] == 1} == {"c1", "c4"}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_frequent_article_is_split_when_the_catalogue_is_not_broadcast(spark, workdir, how):
    from pyspark.sql import functions as F

    from tillwise.operators.dimensions import article_groups
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    spark.range(0, 200_000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 500).alias("article_id"), F.rand(1).alias("price")).write.parquet(f"{workdir}/p")
    spark.range(500).select(F.col("id").alias("article_id"), F.lit("Shoes").alias("product_group_name")).write.parquet(f"{workdir}/a")
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = spark.read.parquet(f"{workdir}/p").join(article_groups(spark.read.parquet(f"{workdir}/a")), "article_id", how)
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_join_hashes_its_small_side_and_splits_a_partition_of_three_times_the_usual_size(spark, workdir):
    from pyspark.sql import functions as F
    spark.range(0, 200_000, numPartitions=8).select(
        F.when(F.col("id") % 5 == 0, 7).when(F.col("id") % 1000 != 1, F.col("id") % 499).alias("article_id"), F.rand(1).alias("price")).write.parquet(f"{workdir}/p")
    articles = spark.range(2 * 498).select((F.col("id") % 498).alias("article_id"), F.lit("Shoes").alias("product_group_name"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k"}
    before = spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor")
    with changed_settings(spark, settings), small_join_tasks(spark):
        joined = marts.marked_rows(spark.read.parquet(f"{workdir}/p"), articles)
        rows = joined.collect()
    assert len(rows) == 200_000 and {r["article_id"] for r in rows if not r["known"]} == {498, None}
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin(skew=true)" in plan.partition("== Initial Plan ==")[0]
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == before


def _joins_at_checkpoints(spark, monkeypatch, build):
    """How shuffled joins run in what ``build`` checkpoints, where no table is small enough for a broadcast."""
    plans, kind = [], type(spark.range(1))
    checkpoint = kind.checkpoint

    def watched(df, eager=True):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0])
        return checkpoint(df, eager)

    monkeypatch.setattr(kind, "checkpoint", watched)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        build()
    return [(plan.count("ShuffledHashJoin"), plan.count("SortMergeJoin")) for plan in plans]


@pytest.mark.parametrize("build", [marts.mart_history, marts.history_and_observed])
def test_history_does_not_sort_purchases_to_find_their_articles(spark, inputs, monkeypatch, build):
    joins = _joins_at_checkpoints(spark, monkeypatch, lambda: build(*inputs))
    assert len(joins) == 1 and joins[0][0] > 0 == joins[0][1]


def test_history_and_observed_share_one_aggregation(inputs, monkeypatch):
    separate = [sorted(map(repr, build(*inputs).collect())) for build in (marts.mart_history, marts.mart_observed)]
    passes, build = [], marts.thirds_features
    monkeypatch.setattr(marts, "thirds_features", lambda *given, **how: passes.append(how) or build(*given, **how))
    assert [sorted(map(repr, mart.collect())) for mart in marts.history_and_observed(*inputs)] == separate
    assert len(passes) == 1
