"""Reports on the small hand-built tables, with results worked out by hand."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tillwise import cli
from tillwise.config import changed_settings
from tillwise.operators import mart_state
from tillwise.plans import drill_down, full_load, late_purchases, marts, profiling, reports
from tillwise.sources import catalog

LINES = [("b.txt", 1, "One two. Two"), ("b.txt", 2, ""), ("a.txt", 1, "two ONE")]
OCT, NOV, DEC, JAN, MAR = "2018-10", "2018-11", "2018-12", "2019-01", "2019-03"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, value string")
    for name, table in [("purchases", fx.purchases(spark)), ("shoppers", fx.shoppers(spark)), ("articles", fx.articles(spark)), ("lyric_lines", lines)]:
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def _plain(value):
    """Dates as their month, decimals as floats."""
    if isinstance(value, dt.date):
        return f"{value:%Y-%m}"
    return round(float(value), 9) if isinstance(value, Decimal) else value


def test_lookup_and_preview(spark, folder):
    assert [r.id for r in profiling.customer_lookup(spark, folder).collect()] == [1, 2, 3]  # c1 buys most
    assert len({r.id for r in profiling.preview_rows(spark, folder).collect()}) == 10
    assert dict(profiling.infer_purchase_schema(spark, folder).dtypes)["t_dat"] == "date"
    assert dict(profiling.infer_purchase_schema(spark, folder).dtypes)["id"] == "int"  # stored as bigint


def test_estimates_stay_within_their_error(spark, workdir):
    rows = [(dt.date(2020, 5, 1 + i % 31), f"c{i % 4000}", 1, i / 10_000) for i in range(8000)]
    fx.purchases(spark, rows).write.parquet(f"{workdir}/purchases.parquet")
    (month,) = reports.approx_distinct_customers_by_month(spark, workdir).collect()
    assert abs(month.customers - 4000) <= 200
    (month,) = reports.approx_price_quartiles_by_month(spark, workdir).collect()
    for found, share in [(month.q25, 0.25), (month.q50, 0.5), (month.q75, 0.75)]:
        assert abs(float(found) * 10_000 - share * 8000) <= 80


def test_enriched_purchases(spark, folder):
    rows = {r.id: tuple(r)[5:] for r in drill_down.enriched_purchases(spark, folder).collect()}
    assert len(rows) == 15  # without unknown customers or articles and the undated row
    assert rows[5] == ("Tops", "S", 3) and rows[14] == (None, "A", 4) and rows[16] == ("Tops", "R", 1)


def test_late_purchases_give_the_mart_of_all_purchases(spark, workdir):
    bought, shoppers, articles = fx.purchases(spark), fx.shoppers(spark), fx.articles(spark)
    late = bought.where("id IN (3, 7, 16, 18)")  # c1 in December and January, c4, and an unknown customer
    earlier = bought.where("id NOT IN (3, 7, 16, 18)")
    late_purchases.add_purchases(earlier, articles, workdir, "first")
    for _ in range(2):  # a rerun changes nothing
        report = late_purchases.merge_late_purchases(late, shoppers, articles, workdir, "second").collect()
        assert sorted((tuple(map(_plain, r)) for r in report), key=repr) == [
            (DEC, "c1", 0.4, 0.7, 3, 4, 2, 3), (DEC, "c4", None, None, None, 1, None, 1), (JAN, "c1", None, 0.1, None, 1, None, 1)]
        whole = marts.mart_basic(bought, shoppers, articles)
        stored = late_purchases.stored_mart(spark, workdir, shoppers)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, whole.collect()))
    added = spark.read.parquet(f"{workdir}/delivery=second")  # only the customers it touches
    assert sorted(r.customer_id for r in added.collect()) == sorted(r.customer_id for r in late.collect())


def test_a_mart_from_many_deliveries_equals_one_from_all_purchases(spark, workdir):
    bought, shoppers, articles = fx.purchases(spark), fx.shoppers(spark), fx.articles(spark)
    for part in range(4):
        late_purchases.add_purchases(bought.where(F.abs(F.hash("id")) % 4 == part), articles, workdir, str(part))
    assert sorted(map(repr, late_purchases.stored_mart(spark, workdir, shoppers).collect())) == sorted(
        map(repr, marts.mart_basic(bought, shoppers, articles).collect()))


def test_late_purchases_change_the_loyalty_of_later_months(spark, workdir):
    bought, shoppers, articles = fx.purchases(spark, rates='{"byn": 2}'), fx.shoppers(spark), fx.articles(spark)
    late_purchases.add_converted_purchases(bought.where("id <> 2"), articles, workdir, "first", "BYN")  # c1 bought nothing in November
    for _ in range(2):  # a rerun changes nothing
        report = late_purchases.refresh_offers(bought.where("id = 2"), shoppers, articles, workdir, "second", "BYN").collect()
        assert sorted((tuple(map(_plain, r)) for r in report), key=repr) == sorted([
            (NOV, "c1", None, 0.2, None, 1, None, 2, None, 0, None, 0),
            (DEC, "c1", 1.4, 1.4, 4, 4, 2, 3, 0, 1, 0, 1), (JAN, "c1", 0.2, 0.2, 1, 1, 2, 3, 0, 1, 0, 1)], key=repr)
    stored = late_purchases.stored_offers_mart(spark, workdir, shoppers, "BYN")
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, marts.mart_offers(bought, shoppers, articles, "BYN").collect()))


def test_nothing_delivered_changes_nothing(spark, workdir):
    bought, shoppers, articles = fx.purchases(spark), fx.shoppers(spark), fx.articles(spark)
    late_purchases.add_purchases(bought, articles, workdir, "first")
    assert late_purchases.merge_late_purchases(bought.limit(0), shoppers, articles, workdir, "second").collect() == []
    assert late_purchases.stored_mart(spark, workdir, shoppers).count() == 11


def test_history_command_stores_all_months_and_exports_one(spark, folder, workdir):
    db = catalog.ensure_database(spark, f"history_{uuid.uuid4().hex[:8]}", f"{workdir}/db")
    cli.main(["mart-history", "--input", folder, "--table", f"{db}.marts", "--part-date", "2018-12-31", "--output", f"{workdir}/december"])
    assert spark.table(f"{db}.marts").count() == 11
    exported = spark.read.option("header", True).csv(f"{workdir}/december")
    assert [r.customer_id for r in exported.collect()] == ["c1", "c2", "c3", "c4", "c5"]
    cli.main(["mart-month-observed", "--input", folder, "--part-date", "2018-12-31", "--output", f"{workdir}/observed"])
    assert spark.read.option("header", True).csv(f"{workdir}/observed").count() == 4


def test_full_load_counts_every_relation_and_stores_the_history_mart(spark, workdir):
    inputs = fx.purchases(spark), fx.shoppers(spark), fx.articles(spark)
    db = catalog.ensure_database(spark, f"load_{uuid.uuid4().hex[:8]}", f"{workdir}/db")
    for _ in range(2):  # a second load replaces the first
        counts = {r.relation: r.rows for r in full_load.run_full_load(*inputs, db).collect()}
    months = {(t and (t.year, t.month), c) for t, c, *_ in fx.MART_ROWS}
    known = {(t and (t.year, t.month), c) for t, c, a, _ in fx.MART_ROWS if a != 99}
    assert counts == {
        "stg_transactions": len(fx.MART_ROWS), "v_transactions_part_date_full": len(fx.MART_ROWS), "stg_customers": inputs[1].count(),
        "stg_articles": inputs[2].count(), "mv_most_expensive_articles": len(months), "mv_most_active_month_decades": len(months),
        "mv_aggregated_transactions_by_month": len(known), "dm_transactions_by_month": 11}
    want = marts.mart_history(*inputs)
    assert sorted(map(repr, spark.table(f"{db}.dm_transactions_by_month").select(*want.columns).collect())) == sorted(map(repr, want.collect()))
    assert {t.name for t in spark.catalog.listTables(db)} == {"stg_transactions", "stg_customers", "stg_articles", "dm_transactions_by_month"}


def _plans_of_full_load(spark, workdir, monkeypatch):
    """Plans of the tables that a full load stores, where no table is small enough for a broadcast."""
    plans, create = {}, catalog.create_table_as

    def watched(df, table, *args, **named):
        name = table.split(".")[1].partition("__")[0]
        if name == "features":
            df.collect()  # how a join runs is decided meanwhile
        plans[name] = df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
        return create(df, table, *args, **named)

    monkeypatch.setattr(catalog, "create_table_as", watched)
    db = catalog.ensure_database(spark, f"load_{uuid.uuid4().hex[:8]}", f"{workdir}/db")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        full_load.run_full_load(fx.purchases(spark), fx.shoppers(spark), fx.articles(spark), db)
    return plans


def test_full_load_shuffles_only_shoppers_to_join_its_intermediate_results(spark, workdir, monkeypatch):
    mart = _plans_of_full_load(spark, workdir, monkeypatch)["dm_transactions_by_month"]
    # The plan lists its subquery, too: each holds three joins and one table of shoppers.
    assert mart.count("SortMergeJoin") == 3 * mart.count(".stg_customers[") > 0
    assert mart.count("Exchange hashpartitioning") == mart.count(".stg_customers[")


def test_full_load_does_not_sort_purchases_to_find_their_articles(spark, workdir, monkeypatch):
    features = _plans_of_full_load(spark, workdir, monkeypatch)["features"]
    assert "ShuffledHashJoin" in features and "SortMergeJoin" not in features


@pytest.mark.parametrize("price", ["decimal(38,16)", "double"])
def test_values_before_and_after_a_delivery_come_from_the_same_states(spark, workdir, price):
    rows = marts.kept_rows(fx.purchases(spark), fx.articles(spark)).withColumn("price", F.col("price").cast(price))
    for part in range(3):
        mart_state.store_delivery(mart_state.states(rows.where(F.abs(F.hash("t_dat", "article_id")) % 3 == part), price), workdir, str(part))
    stored = mart_state.read_store(spark, workdir, price)
    before, after = mart_state.before_and_after(stored, "1", price)
    listed = lambda df: sorted(map(repr, df.collect()))
    assert listed(before) == listed(mart_state.features(stored.where("delivery <> '1'"), price)) != listed(after)
    assert listed(after) == listed(mart_state.features(stored, price))
