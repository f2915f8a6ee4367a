"""Streams restarted part-way give the batch result: nothing lost, nothing counted twice."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests import fixtures as fx
from tillwise.operators import text_counts as tc
from tillwise.streaming import purchase_streams as ps
from tillwise.streaming import text_streams as ts


def _drop_files(df, folder, parts, start, stop):
    """Write each part as one Parquet file directly inside the watched folder."""
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        staged = os.path.join(os.path.dirname(folder), f"staged{i:02d}")
        parts[i].coalesce(1).write.mode("overwrite").parquet(staged)
        (name,) = [f for f in os.listdir(staged) if f.endswith(".parquet")]
        shutil.copy(os.path.join(staged, name), os.path.join(folder, f"batch{i:02d}.parquet"))


def _lines(spark):
    rows = []
    for f in range(6):
        for ln in range(1, 6):
            rows.append((f"f{f}.txt", ln, f"w{(f * 7 + ln) % 5} shared {'' if ln % 2 else 'x'}"))
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def _parts(df, n):
    # Later files arrive first: arrival order is not corpus order.
    with_key = df.withColumn("_k", (df.line_no + df.file_name.substr(2, 1).cast("int")) % n)
    return [with_key.where(with_key._k == i).drop("_k") for i in reversed(range(n))]


def test_word_and_bigram_streams_restart(spark, workdir):
    lines = _lines(spark)
    src = os.path.join(workdir, "src")
    parts = _parts(lines, 4)
    _drop_files(lines, src, parts, 0, 2)
    wc_args = (src, os.path.join(workdir, "wc_ckpt"), os.path.join(workdir, "wc_out"))
    bg_args = (src, os.path.join(workdir, "bg_ckpt"), os.path.join(workdir, "bg_state"),
               os.path.join(workdir, "bg_out"), 4)
    ts.run_stream_word_counts(spark, *wc_args, max_files_per_trigger=1)
    ts.run_stream_bigram_counts(spark, *bg_args, max_files_per_trigger=1)
    _drop_files(lines, src, parts, 2, 4)
    for _ in range(2):  # a second restart with nothing new changes nothing
        words = ts.run_stream_word_counts(spark, *wc_args, max_files_per_trigger=1)
        bigrams = ts.run_stream_bigram_counts(spark, *bg_args, max_files_per_trigger=1)
        assert sorted(words.collect()) == sorted(tc.word_counts(lines).collect())
        assert sorted(bigrams.collect()) == sorted(tc.bigram_counts(lines).collect())


def test_purchase_streams_restart(spark, workdir):
    p = fx.purchases(spark)
    src = os.path.join(workdir, "src")
    parts = _split_purchases(p)
    _drop_files(p, src, parts, 0, 1)
    ingest_args = (src, os.path.join(workdir, "in_ckpt"), os.path.join(workdir, "table"),
                   os.path.join(workdir, "quarantine"))
    spend_args = (src, os.path.join(workdir, "sp_ckpt"), os.path.join(workdir, "spend"))
    ps.run_stream_purchase_ingest(spark, *ingest_args)
    ps.run_stream_monthly_customer_spend(spark, *spend_args)
    _drop_files(p, src, parts, 1, 3)
    for _ in range(2):
        table = ps.run_stream_purchase_ingest(spark, *ingest_args)
        spend = ps.run_stream_monthly_customer_spend(spark, *spend_args)
        assert table.count() == p.where(p.t_dat.isNotNull()).count()
        assert spark.read.parquet(ingest_args[3]).count() == 1
        got = {(r["part_date"], r["customer_id"]): (r["number_of_articles"], r["transaction_amount"])
               for r in spend.collect()}
        assert got[(dt.date(2018, 12, 31), "c1")][0] == 4
        assert got[(dt.date(2018, 12, 31), "c4")] == (1, None)
        assert len(got) == p.where(p.t_dat.isNotNull()).select("customer_id", "t_dat").selectExpr(
            "customer_id", "last_day(t_dat)").distinct().count()


def _split_purchases(p):
    # The late part holds December rows that arrive after January and March rows.
    late = p.where("t_dat >= DATE'2018-12-01' AND t_dat < DATE'2019-01-01'")
    early = p.where("t_dat IS NULL OR t_dat < DATE'2018-12-01' OR t_dat >= DATE'2019-01-01'")
    return [early.where("id % 2 = 0"), early.where("id % 2 = 1"), late]


def test_late_line_splits_an_earlier_seam(spark, workdir):
    # Made-up lines: "b.txt" line 2 and all of "a2.txt" arrive after their neighbours.
    schema = "file_name string, line_no long, value string"
    first = spark.createDataFrame([("a1.txt", 1, "x y"), ("b.txt", 1, "p"), ("b.txt", 3, "r")], schema)
    second = spark.createDataFrame([("b.txt", 2, "q q"), ("a2.txt", 1, "m")], schema)
    src = os.path.join(workdir, "src")
    parts = [first, second]
    args = (src, os.path.join(workdir, "ckpt"), os.path.join(workdir, "state"), os.path.join(workdir, "out"), 4)
    _drop_files(None, src, parts, 0, 1)
    got = {r["word"]: r["count"] for r in ts.run_stream_bigram_counts(spark, *args).collect()}
    assert got == {"x y": 1, "y p": 1, "p r": 1}
    _drop_files(None, src, parts, 1, 2)
    got = {r["word"]: r["count"] for r in ts.run_stream_bigram_counts(spark, *args).collect()}
    expected = {r["word"]: r["count"] for r in tc.bigram_counts(first.unionByName(second)).collect()}
    assert got == expected == {"x y": 1, "y m": 1, "m p": 1, "p q": 1, "q q": 1, "q r": 1}


def _stop_once(monkeypatch, module, after):
    """Make the module's next store of a batch fail, before or after its rows are written."""
    store, calls = module.store_batch, []

    def failing(rows, batch_id, path):
        calls.append(path)
        if after or len(calls) > 1:
            store(rows, batch_id, path)
        if len(calls) == 1:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(module, "store_batch", failing)


@pytest.mark.parametrize("after", [False, True])
def test_spend_survives_a_stop_while_publishing(spark, workdir, monkeypatch, after):
    p = fx.purchases(spark)
    src, parts = os.path.join(workdir, "src"), _split_purchases(p)
    args = (src, os.path.join(workdir, "ckpt"), os.path.join(workdir, "out"))
    _drop_files(p, src, parts, 0, 2)
    ps.run_stream_monthly_customer_spend(spark, *args)
    _drop_files(p, src, parts, 2, 3)
    _stop_once(monkeypatch, ps, after)
    with pytest.raises(StreamingQueryException):
        ps.run_stream_monthly_customer_spend(spark, *args)
    got = {(r.part_date, r.customer_id): r.number_of_articles
           for r in ps.run_stream_monthly_customer_spend(spark, *args).collect()}
    assert sum(got.values()) == len(fx.MART_ROWS) - 1  # all but the undated row
    assert got[(dt.date(2018, 12, 31), "c1")] == 4 and got[(dt.date(2018, 11, 30), "c1")] == 1


@pytest.mark.parametrize("after", [False, True])
def test_bigrams_survive_a_stop_while_publishing(spark, workdir, monkeypatch, after):
    lines = _lines(spark)
    src, parts = os.path.join(workdir, "src"), _parts(lines, 2)
    args = (src, os.path.join(workdir, "ckpt"), os.path.join(workdir, "state"), os.path.join(workdir, "out"), 4)
    _drop_files(lines, src, parts, 0, 1)
    ts.run_stream_bigram_counts(spark, *args)
    _drop_files(lines, src, parts, 1, 2)
    _stop_once(monkeypatch, ts, after)
    with pytest.raises(StreamingQueryException):
        ts.run_stream_bigram_counts(spark, *args)
    assert sorted(ts.run_stream_bigram_counts(spark, *args).collect()) == sorted(tc.bigram_counts(lines).collect())


def test_late_purchases_extend_offers_to_following_months(spark, workdir):
    day = dt.date
    rows = [(day(2018, 10, 1), "c1", 1, 1), (day(2018, 12, 1), "c1", 1, 1), (day(2019, 1, 9), "c1", 2, 1),
            (day(2018, 12, 3), "c4", 1, 1), (day(2018, 11, 3), "c4", 1, 1), (day(2018, 10, 3), "c4", 99, 1),
            (day(2018, 11, 5), "c1", 3, 1)]  # the last row comes late and joins up the months of c1
    p = fx.purchases(spark, rows)
    src, parts = os.path.join(workdir, "src"), [p.where("id < 7"), p.where("id = 7")]
    args = (src, fx.shoppers(spark, [("c1", 30, "ACTIVE", "Regularly"), ("c4", 60, "ACTIVE", "Regularly")]),
            fx.articles(spark), os.path.join(workdir, "ckpt"), os.path.join(workdir, "out"))
    _drop_files(p, src, parts, 0, 1)
    assert ps.run_stream_offer_recipients(spark, *args).collect() == []
    _drop_files(p, src, parts, 1, 2)
    assert sorted(map(tuple, ps.run_stream_offer_recipients(spark, *args).collect())) == [
        (day(2018, 12, 31), "c1", "pc1"), (day(2019, 1, 31), "c1", "pc1")]
