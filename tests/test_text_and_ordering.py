"""Token counts, bigram seams and global-order helpers against brute force."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillwise.operators import ordering, text_counts as tc
from tillwise.plans import text_jobs
from tillwise.sources import files

# Made-up documents: one line each, in file order.
DOCS = ["Hello, WORLD...hello_again", "?!", "'Tis rock-n-roll don't U.S.A.", "café", "$5  R&B a..b"]


def _lines(spark, docs=DOCS):
    rows = [(f"doc{i}.txt", 1, text) for i, text in enumerate(docs)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_fixture_bigrams(spark):
    corpus = {r["word"]: r["count"] for r in tc.bigram_counts(_lines(spark), "corpus", buckets=3).collect()}
    assert sum(corpus.values()) == 12
    assert {"again tis", "u.s.a caf", "caf 5"} <= set(corpus)
    by_file = tc.bigram_counts(_lines(spark), "file", buckets=3).collect()
    assert sum(r["count"] for r in by_file) == 9


def _random_corpus(seed=7, files_n=40, hot_lines=300):
    rnd = random.Random(seed)
    vocab = ["a", "b", "c", "d", "e", "it's", "x-y", "Z"]
    rows = []
    for f in range(files_n):
        n = hot_lines if f == 3 else rnd.randint(0, 12)  # one file holds a third of the lines
        for ln in range(1, n + 1):
            k = rnd.choice([0, 0, 1, 2, 5])
            rows.append((f"f{f:03d}.txt", ln, "  ".join(rnd.choice(vocab) for _ in range(k))))
    rnd.shuffle(rows)
    return rows


def _brute_tokens(rows):
    import re
    split = re.compile(r"[ \t\n\x0B\f\r_]+|[^A-Za-z0-9_'`*:$&.\-]+|\.{2,}")
    trim = re.compile(r"^[^A-Za-z0-9_]+|[^A-Za-z0-9_]+$")
    out = []
    for f, ln, v in sorted(rows):
        toks = [trim.sub("", p).lower() for p in split.split(v)]
        out.extend((f, t) for t in toks if t)
    return out


@pytest.mark.parametrize("buckets", [1, 4, 16])
def test_bigrams_match_brute_force_for_any_bucket_count(spark, buckets):
    rows = _random_corpus()
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string").repartition(5)
    toks = _brute_tokens(rows)
    corpus = Counter(f"{a[1]} {b[1]}" for a, b in zip(toks, toks[1:]))
    by_file = Counter(f"{a[1]} {b[1]}" for a, b in zip(toks, toks[1:]) if a[0] == b[0])
    got = {r["word"]: r["count"] for r in tc.bigram_counts(lines, "corpus", buckets).collect()}
    assert got == dict(corpus)
    got = {r["word"]: r["count"] for r in tc.bigram_counts(lines, "file", buckets).collect()}
    assert got == dict(by_file)
    words = {r["word"]: r["count"] for r in tc.word_counts(lines).collect()}
    assert words == dict(Counter(t for _, t in toks))
    totals = tc.token_totals(lines).first()
    assert (totals["tokens"], totals["bigrams"]) == (len(toks), max(len(toks) - 1, 0))


def test_running_total_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}", rnd.randint(0, 50), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {r["id"]: r["running"] for r in ordering.running_total(
        df.withColumn("w", F.lit(1)), ["g"], ["v", "id"], "w", buckets=6).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for rank, (_, v, i) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            expected[i] = rank
    assert got == expected


def test_with_next_spans_buckets(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(0, 100, 3)], "k int, v string")
    got = {r["k"]: r["next_v"] for r in ordering.with_next(df, ["k"], ["v"], buckets=5).collect()}
    keys = sorted(got)
    assert all(got[a] == f"v{b}" for a, b in zip(keys, keys[1:]))
    assert got[keys[-1]] is None


def test_read_text_folder_and_entry_points(spark, workdir):
    src = os.path.join(workdir, "lyrics", "artist")
    os.makedirs(src)
    # Made-up lyric files: a trailing line break, an empty line, and a non-text file to skip.
    with open(os.path.join(src, "0001.txt"), "w") as fh:
        fh.write("Hello hello\n\nworld\n\n")
    with open(os.path.join(src, "0002.txt"), "w") as fh:
        fh.write("again")
    with open(os.path.join(src, "notes.md"), "w") as fh:
        fh.write("ignored words")
    lines = files.read_text_lines(spark, os.path.join(workdir, "lyrics"))
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["value"]) for r in lines.collect())
    assert got == [("0001.txt", 1, "Hello hello"), ("0001.txt", 2, ""), ("0001.txt", 3, "world"), ("0001.txt", 4, ""),
                   ("0002.txt", 1, "again")]
    out = text_jobs.run_word_counts(spark, os.path.join(workdir, "lyrics"), os.path.join(workdir, "wc"))
    assert [tuple(r) for r in out.collect()] == [("hello", 2), ("again", 1), ("world", 1)]
    parts = [p for p in os.listdir(os.path.join(workdir, "wc")) if p.endswith(".csv")]
    assert len(parts) == 1
    big = text_jobs.run_bigram_counts(spark, os.path.join(workdir, "lyrics"), os.path.join(workdir, "bc"))
    assert {r["word"]: r["count"] for r in big.collect()} == {"hello hello": 1, "hello world": 1, "world again": 1}


def test_raw_word_counts_keep_empty_pieces(spark):
    df = spark.createDataFrame([(" a  B",), ("",)], "value string")
    got = {r["word"]: r["count"] for r in tc.raw_word_counts(df).collect()}
    assert got == {"": 3, "a": 1, "B": 1}


def test_frequent_words_thresholds(spark):
    # Made-up corpus: "w" holds half the tokens, "rare" far below the support.
    values = ["w filler%d" % i for i in range(2000)] + ["rare"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r["word"]: r["count"] for r in tc.frequent_words(df, support=0.001, k=100).collect()}
    assert got == {"w": 2000}


def test_frequent_words_keep_their_bounds_over_a_large_vocabulary(spark):
    # 60 common words and a tail of 400,000 that occur once each, far more than a sketch tracks.
    common = {f"common{i}": 20_000 - 300 * i for i in range(60)}
    tail = spark.range(400_000).select(F.concat(F.lit("rare"), F.col("id")).alias("value"))
    often = spark.createDataFrame(list(common.items()), "w string, n int").select(F.explode(F.expr("array_repeat(w, n)")).alias("value"))
    lines = tail.union(often).repartition(12)
    total = 400_000 + sum(common.values())
    tracked, error = tc.sketch_size(100, 0.01)
    assert tracked < 100_000 and error < 0.0001
    found = {r["word"]: r["count"] for r in tc.frequent_words(lines).collect()}
    assert len(found) <= 100 and {w for w, n in common.items() if n > 0.01 * total} <= set(found) <= {w for w, n in common.items() if n >= 0.001 * total}
    assert all(common[w] - error * total <= n <= common[w] for w, n in found.items())


def test_frequent_words_of_few_or_no_lines(spark):
    assert {tuple(r) for r in tc.frequent_words(_lines(spark, ["b a a", "A"])).collect()} == {("a", 3), ("b", 1)}
    assert tc.frequent_words(_lines(spark, ["", None])).collect() == []
    with pytest.raises(ValueError):
        tc.sketch_size(100, 0.005)
