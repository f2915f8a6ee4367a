"""Quality rules with thresholds that follow the corpus.

Each document has a few measures. A language and source keep mergeable quantile sketches
of them, and a document is rejected where a measure lies far above what is usual there.
Thresholds are joined back to the documents. Everything is built from Spark's own
functions.

A threshold is the median plus ``SPREADS`` times the distance from the lower quartile to
it, with a least distance per measure, so that a uniform source rejects no ordinary
document. Bad text lies above the median, so it moves no threshold while it is less than
half of a source. Where it is more, the thresholds of the language and of all documents
bound that of the source: it may pass them by the least distance only.

Sketches of small groups say little: below ``MIN_DOCS`` documents the language's sketch
stands in, which is merged from those of its sources, as is that of all documents for
small languages.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import read_table, stored, unused

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WORDS_LEAST = 50
REPEATED_PERCENT = 50
SPREADS = 6.0
MIN_DOCS = 200
# Measures that are high in bad text, and the least distance of a threshold from the median.
MEASURES = {"symbol_share": 0.04, "repeat_share": 0.35, "duplicate_lines": 0.30, "word_length": 4.0}
# Measures that mean the same in every language, so that all documents may bound them.
COMPARABLE = {"symbol_share", "repeat_share"}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that a text has twice or more.

    Windows are sorted by hash, so equal ones lie side by side; the places found are then
    merged. Texts whose windows all differ skip this.
    """
    after = lambda array, n: F.slice(array, n + 1, F.size(array))
    pairs = F.zip_with(words, after(words, 1), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(F.zip_with(pairs, after(words, 2), lambda pair, c: F.xxhash64(pair, c)), 1, F.size(words) - 2)

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = let(placed, lambda p: F.zip_with(p, after(p, 1), lambda x, y: F.when(
            x["h"] == y["h"], F.array(x["i"], y["i"])).otherwise(F.array().cast("array<int>"))))
        return F.aggregate(
            F.sort_array(F.array_distinct(F.flatten(equal))), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

    return F.when(F.size(words) < 4, 0).otherwise(let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))))


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the counts of each whole text (``COUNTS``); null counts as empty.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` are lines with a word
    that equal an earlier line. Columns with these names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    flat = F.trim(F.translate(value, SPACE[1:], " " * (len(SPACE) - 1)))
    split, = unused(df, "words")
    df = df.drop(*COUNTS).withColumn(split, F.when(flat == "", F.array().cast("array<string>")).otherwise(F.split(flat, " +")))
    lines = F.filter(F.split(value, "\n"), lambda line: without(line, SPACE) != "")
    return df.withColumns({
        "n_words": F.size(split),
        "word_chars": F.length(without(value, SPACE)),
        "n_symbols": F.length(value) - F.length(without(value, SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(F.col(split)),
    }).withColumns({c: F.col(c).cast("long") for c in COUNTS}).drop(split)


def measures() -> dict[str, Column]:
    """The measures that thresholds apply to, from the counts."""
    words = F.greatest("n_words", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), "repeat_share": F.col("n_repeat_words") / words,
            "duplicate_lines": F.col("n_dup_lines") / words * 10, "word_length": F.col("word_chars") / words}


def fit_thresholds(counted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source with the highest value allowed for each measure.

    Each task sketches its own rows and only sketches are shuffled, so a source with many
    of the documents is no hot spot.
    """
    rows = counted.select(F.col(lang).alias("lang"), F.col(source).alias("source"), *(v.alias(k) for k, v in measures().items()))
    groups = stored(rows.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *(F.kll_sketch_agg_double(k).alias(k) for k in MEASURES)), "sketches")
    merged = [F.sum("docs").alias("docs"), *(F.kll_merge_agg_double(k).alias(k) for k in MEASURES)]
    by_lang, overall = groups.groupBy("lang").agg(*merged), groups.agg(*merged)
    quantile = lambda column, rank: F.kll_sketch_get_quantile_double(column, F.lit(rank))

    def usual(level: str, k: str, low: float = 0.25, middle: float = 0.5) -> Column:
        at = lambda rank: quantile(F.col(f"{level}.{k}"), rank)
        return at(middle) + F.greatest(SPREADS * (at(middle) - at(low)), F.lit(MEASURES[k]))

    def limit(level: str, k: str) -> Column:
        bounds = [usual("language", k)] if level == "own" else []
        if k in COMPARABLE:  # from low ranks, since one bad source may hold most documents
            bounds.append(usual("everything", k, 0.1, 0.25))
        return reduce(F.least, (b + MEASURES[k] for b in bounds), usual(level, k))

    limits = lambda level: F.struct(*(limit(level, k).alias(k) for k in MEASURES))
    chosen = F.when(F.col("own.docs") >= MIN_DOCS, limits("own")).when(
        F.col("language.docs") >= MIN_DOCS, limits("language")).otherwise(limits("everything"))
    return groups.alias("own").join(by_lang.alias("language"), F.col("own.lang").eqNullSafe(F.col("language.lang"))).join(
        F.broadcast(overall).alias("everything")).select("own.lang", "own.source", chosen.alias("limits"))


def judge(counted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``counted`` (stored, with ``COUNTS``) with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words repeat. ``kept`` is
    false for those and for documents above a threshold of their language and source.
    Null languages and sources form groups of their own.
    """
    base_failed = (F.col("n_words") < WORDS_LEAST) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    by_lang, by_source, most = unused(counted, "lang", "source", "limits")
    limits = stored(fit_thresholds(counted, lang, source).withColumnsRenamed(
        {"lang": by_lang, "source": by_source, "limits": most}), "thresholds")
    usual = reduce(and_, (value <= F.col(most)[name] for name, value in measures().items()))
    joined = counted.drop("base_failed", "kept").join(
        limits, F.col(lang).eqNullSafe(F.col(by_lang)) & F.col(source).eqNullSafe(F.col(by_source)), "left")
    return joined.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & usual).drop(most, by_lang, by_source)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document.

    One row per document: ``doc_id``, ``COUNTS``, ``base_failed``, ``kept``.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return judge(stored(measured(documents).drop("text"), "counts")).select("doc_id", *COUNTS, "base_failed", "kept")
