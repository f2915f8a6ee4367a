"""Profiles against numpy brute force, and the guarantees of seeded sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from tillwise.operators import profile


@pytest.fixture(scope="module")
def table(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        rows.append((i, rnd.choice([1, 1, 1, 2, 5, None]), rnd.random() * 10 if i % 9 else None,
                     rnd.choice(["a", "b", "b", "c", None]), None))
    rows.append(rows[0])  # an exact repeat counts too
    return spark.createDataFrame(rows, "id int, k int, x double, s string, empty int")


def _quartiles(values):
    return [float(np.percentile(values, q, method="linear")) for q in (25, 50, 75)]


def test_describe_numeric_matches_numpy(table):
    rows = table.collect()
    got = {r["column_name"]: r for r in profile.describe_numeric(table, ["id", "k", "x", "empty"]).collect()}
    for col in ("id", "k", "x"):
        vals = [r[col] for r in rows if r[col] is not None]
        g = got[col]
        assert g["count"] == len(vals)
        assert g["mean"] == pytest.approx(float(np.mean(vals)))
        assert g["std"] == pytest.approx(float(np.std(vals, ddof=1)))
        assert (g["min"], g["max"]) == (pytest.approx(min(vals)), pytest.approx(max(vals)))
        assert [g["q25"], g["q50"], g["q75"]] == pytest.approx(_quartiles(vals))
    assert got["empty"]["count"] == 0 and got["empty"]["mean"] is None and got["empty"]["q50"] is None


def test_describe_categorical(table):
    rows = table.collect()
    got = profile.describe_categorical(table, ["s"]).first()
    vals = [r["s"] for r in rows if r["s"] is not None]
    top, freq = sorted(Counter(vals).items(), key=lambda kv: (-kv[1], kv[0]))[0]
    assert (got["count"], got["unique"], got["top"], got["freq"]) == (len(vals), len(set(vals)), top, freq)


def test_value_counts_skip_nulls(table):
    rows = table.collect()
    got = {r["k"]: r["count"] for r in profile.value_counts(table, "k").collect()}
    assert got == dict(Counter(r["k"] for r in rows if r["k"] is not None))


def test_sample_rows_exact_repeatable_and_without_replacement(table):
    first = profile.sample_rows(table, 25, seed=5).collect()
    again = profile.sample_rows(table.repartition(3), 25, seed=5).collect()
    other = profile.sample_rows(table, 25, seed=6).collect()
    assert len(first) == 25 and sorted(first) == sorted(again) and sorted(first) != sorted(other)
    pool = Counter(tuple(r) for r in table.collect())
    drawn = Counter(tuple(r) for r in first)
    assert all(n <= pool[row] for row, n in drawn.items())
    assert len(profile.sample_rows(table, 10_000, seed=1).collect()) == table.count()


def test_samples_agree_whatever_the_number_of_counting_passes(table, monkeypatch):
    every = {n: sorted(profile.sample_rows(table, n, seed=3).collect()) for n in (0, 1, 7, 200, 401, 402)}
    monkeypatch.setattr(profile, "DRAW_BITS", 4)
    monkeypatch.setattr(profile, "FEW_ROWS", 1)
    for n, want in every.items():
        assert sorted(profile.sample_rows(table, n, seed=3).collect()) == want
        assert len(want) == min(n, 401)


def test_a_sample_takes_one_of_many_equal_rows(spark):
    same = spark.createDataFrame([(1, None)] * 500, "a int, b string")
    assert profile.sample_rows(same, 3).collect() == [(1, None)] * 3


def test_quartiles_of_skewed_and_special_values(spark, monkeypatch):
    monkeypatch.setattr(profile, "BINS", 4)  # many passes
    rng = np.random.default_rng(2)
    columns = {"tail": np.exp(rng.normal(size=999) * 40), "wide": rng.choice([-1.7e308, 1.7e308, 5e-324, 0.0], 999), "same": np.full(999, -2.5),
               "few": np.where(rng.random(999) < 0.9, 7.0, rng.random(999))}
    df = spark.createDataFrame(list(zip(*(map(float, v) for v in columns.values()))), ", ".join(f"`{c}` double" for c in columns))
    for r in profile.describe_numeric(df, columns).collect():
        assert (r.q25, r.q50, r.q75) == pytest.approx(tuple(_quartiles(columns[r.column_name])), rel=1e-12)
    special = spark.createDataFrame([(float(x),) for x in ("-inf", "-inf", "1", "2", "inf", "nan", "nan", "nan", "nan")], "x double")
    r = profile.describe_numeric(special, ["x"]).first()
    assert (r["count"], r["min"], r["q25"], r["q50"]) == (9, -np.inf, 1.0, np.inf) and np.isnan(r["q75"])
