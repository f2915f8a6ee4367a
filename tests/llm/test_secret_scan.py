"""The secret scan against plain patterns, and on secrets of formats it doesn't know.

All texts and credentials here are made up for the tests.
"""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tillwise.llm import secret_scan
from tillwise.llm.common import stored

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdeiorstnml", k=rng.randint(2, 9))) for _ in range(400)]
KEYS = string.ascii_letters + string.digits


def prose(count):
    return " ".join(rng.choices(WORDS, k=count))


def drawn(alphabet, count):
    return "".join(rng.choices(alphabet, k=count))


def ordinary():
    return rng.choice([f"{rng.choice(WORDS)}.{rng.choice(WORDS)}{rng.randint(1, 99)}.example.com", drawn(string.digits, 16), f"{rng.choice(WORDS)}_{rng.choice(WORDS)}_{rng.randint(1, 9999)}.txt"])


@pytest.fixture(scope="module")
def found(spark):
    labelled = [(i, f'{prose(12)} token = "{drawn("0123456789abcdef", 40)}" {prose(9)}', "labelled") for i in range(300)]
    plain = [(1000 + i, f"{prose(12)} {ordinary()} {prose(9)}", "plain") for i in range(900)]
    new = [(3000 + i, f"{prose(12)} {value} {prose(9)}", "new") for i, value in enumerate(
        [f"ghp_{drawn(KEYS, 36)}" for _ in range(40)] + [drawn(KEYS + "+/", 40) for _ in range(40)])]
    odd = [(None, None, "odd"), (5000, "", "odd"), (5001, "é\U0001F600 PassWord : 'hunter2!' api_key=abc secret==abcdef AKIA" + "Z9" * 8, "odd"),
           (5002, "ſecret=abcdefg toKen:abcdefg " + "a1" * 12 + "x" * 100_000, "odd"), (5002, "AKIA12 token=abc:password=abcdef", "odd")]
    df = stored(spark.createDataFrame([(*r, 1) for r in labelled + plain + new + odd + odd[-1:]], "doc_id long, text string, part string, _candidates int").repartition(4), "texts")
    return df, stored(secret_scan.find_secrets(df), "found")


def test_known_formats_are_found_as_by_plain_patterns(found):
    df, spans = found
    assert sorted(spans.columns) == ["_candidates", "doc_id", "known", "part", "spans"]
    label = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word) for word in ("password", "passwd", "secret", "token", "api_?key"))
    plain = [("assign", re.compile(rf"""({label})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    want = sorted((str(r.doc_id), sorted((m.start(), order, m.end(), kind) for order, (kind, pattern, group, least) in enumerate(plain)
                                         for m in pattern.finditer(r.text or "") if len(m[group]) >= least)) for r in df.collect())
    assert sorted((str(r.doc_id), [tuple(s) for s in r.known]) for r in spans.collect()) == want


def test_secrets_of_unknown_formats_are_found_and_ordinary_values_left_alone(found):
    share = {r.part: r.share for r in found[1].groupBy("part").agg(F.avg(F.exists("spans", lambda s: s["kind"] == "secret").cast("int")).alias("share")).collect()}
    assert share["new"] >= 0.9 and share["plain"] <= 0.01 and share["labelled"] == 0


def test_texts_without_candidates(spark):
    df = spark.createDataFrame([(1, None), (2, "plain words"), (2, "plain words")], "doc_id long, text string")
    assert sorted((r.doc_id, r.known, r.spans) for r in secret_scan.find_secrets(df).collect()) == [(1, [], []), (2, [], []), (2, [], [])]
    assert secret_scan.find_secrets(df.limit(0)).collect() == []


def test_learns_from_every_candidate(spark, monkeypatch):
    texts = [(i, f"{prose(5)} {rng.choice(WORDS)}_{i:06d}.txt {prose(5)}") for i in range(4500)]
    learned = []
    monkeypatch.setattr(secret_scan, "train", lambda *given, **_: learned.append(given[0]))
    secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"))
    assert learned[0].where("not known").count() == 4500


def test_learners_agree_on_one_network(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "SHARE", 400)
    shown = lambda value: secret_scan.windows(text := f"{prose(12)} {value} {prose(9)}", at := text.index(value), at + len(value))[:secret_scan.WIDTH]
    rows = [(True, shown(drawn("0123456789abcdef", 40))) for _ in range(300)] + [(False, shown(ordinary())) for _ in range(900)]
    net = secret_scan.train(spark.createDataFrame(rows, "known boolean, window string"))
    share = lambda values: net.secrets(secret_scan.codes("".join(map(shown, values)))).mean()
    assert share([drawn(KEYS, 36) for _ in range(200)]) >= 0.9 and share([ordinary() for _ in range(200)]) <= 0.01
