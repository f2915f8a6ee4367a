"""CSV and table round trips, staging failures, backfill and refresh reruns."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tests import fixtures as fx
from tillwise import schemas
from tillwise.plans import customer_history, marts, staging
from tillwise.sources import catalog, files

CSV_SCHEMA = StructType([StructField("id", StringType()), StructField("note", StringType()),
                         StructField("price", DecimalType(22, 20))])


def _write_csv(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write(text)


def test_csv_quoting_and_misfits(spark, workdir):
    # Made-up rows: leading zero id, doubled quotes with a comma, an empty field, an oversized price.
    path = os.path.join(workdir, "in")
    _write_csv(path, 'id,note,price\n0007,"say ""hi, there""",0.5\n0008,,100.5\n')
    rows = files.read_csv_typed(spark, path, CSV_SCHEMA).collect()
    assert rows[0]["id"] == "0007" and rows[0]["note"] == 'say "hi, there"'
    assert rows[1]["note"] is None and rows[1]["price"] is None
    with pytest.raises(Exception):
        files.read_csv_typed(spark, path, CSV_SCHEMA, fail_fast=True).collect()
    out = os.path.join(workdir, "out")
    files.write_single_csv(files.read_csv_typed(spark, path, CSV_SCHEMA), out, sort_by=["id"])
    assert files.read_csv_typed(spark, out, CSV_SCHEMA).collect() == rows


def test_staging_failure_keeps_previous_table(spark, workdir):
    db = catalog.ensure_database(spark, "tillwise_test_stage", os.path.join(workdir, "wh"))
    table = f"{db}.stg_prices"
    schema = StructType([StructField("price", DecimalType(4, 2))])
    good = spark.createDataFrame([(Decimal("1.50"),)], "price decimal(10,2)")
    catalog.stage_table(good, schema, table)
    bad = spark.createDataFrame([(Decimal("123.45"),)], "price decimal(10,2)")
    with pytest.raises(catalog.SchemaViolation):
        catalog.stage_table(bad, schema, table)
    assert spark.table(table).collect()[0]["price"] == Decimal("1.50")


def test_a_load_that_stops_while_writing_keeps_the_previous_table(spark, workdir):
    db = catalog.ensure_database(spark, "tillwise_test_stop", os.path.join(workdir, "wh3"))
    table = f"{db}.numbers"
    catalog.create_table_as(spark.range(5), table)
    with pytest.raises(Exception, match="stopped"):
        catalog.create_table_as(spark.range(50).select(F.when(F.col("id") < 40, F.col("id")).otherwise(F.raise_error(F.lit("stopped")))), table)
    assert spark.table(table).count() == 5
    catalog.create_table_as(spark.table(table).selectExpr("id + 1 AS more", "'x' AS other"), table)  # from itself, with other columns
    assert sorted(map(tuple, spark.table(table).collect())) == [(i, "x") for i in range(1, 6)]


def test_inferring_from_the_first_rows_only(spark, workdir):
    path = os.path.join(workdir, "mixed.csv")
    with open(path, "w") as f:
        f.write("n,s\n" + "".join(f'{i},"a, ""{i}"""\n' for i in range(20)) + "late,text\n")
    head = files.read_csv_inferred(spark, path, rows=7)
    assert head.dtypes == [("n", "int"), ("s", "string")] and sorted(map(tuple, head.collect())) == [(i, f'a, "{i}"') for i in range(7)]
    assert files.read_csv_inferred(spark, path).dtypes[0] == ("n", "string")


def test_basic_typed_price_misfits_become_null(spark):
    p = fx.purchases(spark, [(dt.date(2018, 12, 1), "c1", 1, 100.0), (dt.date(2018, 12, 1), "c1", 1, 99.5)])
    got = [r["price"] for r in staging.as_basic_purchases(p).collect()]
    assert got == [None, Decimal("99.5")]


def test_insert_overwrite_by_position(spark, workdir):
    db = catalog.ensure_database(spark, "tillwise_test_ins", os.path.join(workdir, "wh2"))
    table = f"{db}.counts"
    catalog.declare_table(spark, table, StructType([StructField("customer_id", StringType()),
                                                    StructField("n", DecimalType(10, 0))]))
    df = spark.createDataFrame([("x", 3)], "a string, b long")
    catalog.insert_overwrite(df, table)
    catalog.insert_overwrite(df, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("x", Decimal(3))]


def _inputs(spark, workdir):
    folder = os.path.join(workdir, "inputs")
    fx.purchases(spark, currency="USD", rates='{"byn": 2}').write.parquet(f"{folder}/purchases.parquet")
    fx.shoppers(spark).write.parquet(f"{folder}/shoppers.parquet")
    fx.articles(spark).write.parquet(f"{folder}/articles.parquet")
    return folder


def test_a_month_meets_its_stored_history_without_a_shuffle(spark, workdir):
    db = catalog.ensure_database(spark, "tillwise_test_buckets", os.path.join(workdir, "wh4"))
    mart = marts.mart_history(fx.purchases(spark), fx.shoppers(spark), fx.articles(spark))
    for _ in range(2):  # storing it again replaces it
        stored = customer_history.store_by_customer(mart, f"{db}.mart", 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = customer_history.against_history(stored, "2018-12-31")
        rows = {r["customer_id"]: tuple(r)[2:] for r in df.collect()}
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert rows["c1"] == (Decimal("0.7"), 2, Decimal("0.2"), dt.date(2018, 11, 30))
    assert rows["c5"] == (Decimal("0.5"), 0, None, None) and set(rows) == {"c1", "c2", "c3", "c4", "c5"}


def test_csv_keeps_surrounding_spaces(spark, workdir):
    # Made-up values with leading and trailing spaces, as product groups can carry.
    df = spark.createDataFrame([(1, "Shoes "), (2, " Tops"), (3, ""), (4, None)], "k int, g string")
    out = os.path.join(workdir, "spaces")
    files.write_single_csv(df, out, sort_by=["k"])
    schema = StructType([StructField("k", StringType()), StructField("g", StringType())])
    back = files.read_csv_typed(spark, out, schema).collect()
    assert [r["g"] for r in back] == ["Shoes ", " Tops", "", None]


def test_basic_purchases_from_csv_by_header(spark, workdir):
    # Made-up raw rows; the price of 100.5 does not fit two integer digits.
    path = os.path.join(workdir, "purchases.csv")
    _write_csv(path, "id,t_dat,customer_id,article_id,price,sales_channel_id,currency,current_exchange_rate\n"
                     '1,2018-12-01,c1,7,0.25,2,USD,"{""byn"":2}"\n2,2018-12-02,c2,8,100.5,1,,\n')
    rows = staging.read_purchases_basic(spark, path).collect()
    assert [(r["customer_id"], r["article_id"], r["price"]) for r in rows] == [
        ("c1", 7, Decimal("0.25")), ("c2", 8, None)]
    assert rows[0]["t_dat"] == dt.date(2018, 12, 1)


def test_command_line_mart(spark, workdir):
    from tillwise import cli
    folder = _inputs(spark, workdir)
    out = os.path.join(workdir, "cli_mart")
    cli.main(["mart-basic-month", "--part-date", "2018-12-31", "--input", folder, "--output", out])
    rows = files.read_csv_typed(spark, out, schemas.MART_BASIC).collect()
    assert sorted(r["customer_id"] for r in rows) == ["c1", "c2", "c3", "c4", "c5"]


def test_preview_reads_without_a_shuffle(spark, data_root):
    from tillwise.plans import profiling
    plan = profiling.preview_rows(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" not in plan


def test_csv_columns_bind_by_header_and_misfits_fail(spark, workdir):
    from pyspark.sql.types import StructType

    from tillwise.sources import tables
    schema = StructType.fromDDL("customer_id string, age int")
    path = os.path.join(workdir, "members.csv")
    spark.createDataFrame([(31, "c1")], "age int, customer_id string").write.option("header", True).csv(path)
    assert [tuple(r) for r in tables.read_declared(spark, path, schema).collect()] == [("c1", 31)]
    with pytest.raises(Exception, match="postal"):
        tables.read_declared(spark, path, StructType.fromDDL("postal string")).collect()
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        tables.read_declared(spark, path, StructType.fromDDL("customer_id int")).collect()


def test_a_month_rebuilt_without_rows_is_empty_and_others_stay(spark, workdir):
    from tillwise.plans.mart_jobs import read_back
    from tillwise.sources import files
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL("customer_id string, part_date string, dm_currency string")
    rows = spark.createDataFrame([("a", "2020-01-31", "BYN"), ("b", "2020-02-29", "BYN")], schema)
    keys, out = ("part_date", "dm_currency"), os.path.join(workdir, "months")
    files.write_partitioned_csv(rows, out, keys)
    files.write_partitioned_csv(rows.limit(0), out, keys, replace=[("2020-01-31", "BYN")])
    assert [tuple(r) for r in read_back(spark, out, schema, partitioned=True).collect()] == [("b", "2020-02-29", "BYN")]


def test_two_loads_keep_their_own_rows(spark, workdir):
    from tillwise.plans import text_jobs
    loads = []
    for name in ("first", "second"):
        folder = os.path.join(workdir, name)
        spark.createDataFrame([("f", 1, name)], "file_name string, line_no long, value string").write.parquet(f"{folder}/lyric_lines.parquet")
        loads.append(text_jobs.load_lyric_table(spark, folder))
    assert [df.first()[0] for df in loads] == ["first", "second"]


def test_text_lines_keep_their_numbers_in_files_read_in_parts(spark, workdir):
    long = [f"line {i}" for i in range(1, 3001)]
    texts = {"a.txt": "\n".join(long) + "\n", "b.txt": "x\r\n\r\ny", "c.txt": "", "d.log": "not read"}
    for name, text in texts.items():
        with open(os.path.join(workdir, name), "w", newline="") as f:
            f.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = files.read_text_lines(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {}
    for r in sorted(rows, key=lambda r: r.line_no):
        got.setdefault(os.path.basename(r.file_name), []).append((r.line_no, r.value))
    assert got == {"a.txt": list(enumerate(long, 1)), "b.txt": [(1, "x"), (2, ""), (3, "y")]}


def test_text_lines_keep_their_numbers_when_files_are_split_anew(spark, workdir):
    with open(os.path.join(workdir, "a.txt"), "w") as f:
        f.write("\n".join(f"line {i}" for i in range(1, 5001)))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "9000")
        lines = files.read_text_lines(spark, workdir)
        spark.conf.set(key, "2500")  # as if more cores had joined before the lines are read
        rows = lines.collect()
    finally:
        spark.conf.set(key, before)
    assert sorted((r.line_no, r.value) for r in rows) == [(i, f"line {i}") for i in range(1, 5001)]


def test_single_csv_holds_rows_sorted_in_parallel(spark, workdir):
    out = os.path.join(workdir, "sorted")
    files.write_single_csv(spark.range(0, 5000, 1, 16).selectExpr("(id * 7919) % 5000 AS n"), out, sort_by=["n"])
    (name,) = [f for f in os.listdir(out) if f.endswith(".csv")]
    with open(os.path.join(out, name)) as f:
        assert f.read().split() == ["n", *map(str, range(5000))]
