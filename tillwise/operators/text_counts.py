"""Token, word and bigram counts over a lines table (file_name, line_no, value).

Tokens come from native array expressions, so tokenizing stays in the JVM and is
pipelined with the scan. Counting is a grouped aggregation with map-side partial
counts, so frequent words never pile up in one task. Bigrams inside a line come from
the line's own token array; the pairs that join the last token of one line to the
first token of the next non-empty line (across files too) come from a distributed
"next row in global order" step over one row per non-empty line.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import adjacent_pairs, raw_pieces, tokens
from tillwise.operators.ordering import with_next

LINE_ORDER = ["file_name", "line_no"]


def line_tokens(lines: DataFrame) -> DataFrame:
    """file_name, line_no and the line's ordered token array ``tokens``."""
    return lines.select("file_name", "line_no", tokens(F.col("value")).alias("tokens"))


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: file_name, line_no, pos (0-based within the line) and word."""
    return (line_tokens(lines)
            .select("file_name", "line_no", F.posexplode("tokens").alias("pos", "word"))
            .select("file_name", "line_no", F.col("pos").cast("int").alias("pos"), "word"))


def words(lines: DataFrame) -> DataFrame:
    """One row per token occurrence, column ``word``."""
    return lines.select(F.explode(tokens(F.col("value"))).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each normalized word: word, count."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def line_seams(lines: DataFrame, scope: str = "corpus", buckets: int | None = None) -> DataFrame:
    """Bigrams joining each non-empty line's last token to the next non-empty line's first.

    ``scope='corpus'`` follows lines across files in (file_name, line_no) order;
    ``scope='file'`` keeps only pairs whose two lines belong to the same file.
    """
    return edge_seams(line_edges(lines), scope, buckets)


def line_edges(lines: DataFrame) -> DataFrame:
    """One row per non-empty line: file_name, line_no and its first and last token."""
    return (line_tokens(lines).where(F.size("tokens") > 0)
            .select("file_name", "line_no", F.col("tokens")[0].alias("first"),
                    F.element_at("tokens", -1).alias("last")))


def edge_seams(edges: DataFrame, scope: str = "corpus", buckets: int | None = None) -> DataFrame:
    """Pairs of each line edge's last token with the next edge's first token (see line_seams)."""
    edges = edges.select("file_name", "line_no", "first", "last")
    nxt = with_next(edges, LINE_ORDER, ["first", "file_name"], buckets)
    seams = nxt.where(F.col("next_first").isNotNull())
    if scope == "file":
        seams = seams.where(F.col("next_file_name") == F.col("file_name"))
    elif scope != "corpus":
        raise ValueError(f"scope must be corpus or file, not {scope!r}")
    return seams.select(F.concat("last", F.lit(" "), "next_first").alias("word"))


def bigram_counts(lines: DataFrame, scope: str = "corpus", buckets: int | None = None) -> DataFrame:
    """Counts of adjacent token pairs joined by one space: word, count.

    N tokens in scope give N - 1 pairs (per file with ``scope='file'``).
    """
    inside = line_tokens(lines).select(F.explode(adjacent_pairs(F.col("tokens"))).alias("word"))
    pairs = inside.unionByName(line_seams(lines, scope, buckets))
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_terms(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms, ties by the term ascending (a distributed top-k)."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def token_totals(lines: DataFrame) -> DataFrame:
    """One row: tokens, distinct_words and bigrams (tokens - 1, or 0 without tokens)."""
    w = words(lines)
    totals = w.agg(F.count(F.lit(1)).alias("tokens"), F.count_distinct("word").alias("distinct_words"))
    return totals.select("tokens", "distinct_words",
                         F.greatest(F.col("tokens") - 1, F.lit(0)).cast("long").alias("bigrams"))


def tokens_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines (empty ones included), tokens and distinct words, in one aggregation."""
    exploded = line_tokens(lines).select(
        "file_name", F.posexplode_outer("tokens").alias("pos", "word"))
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy("file_name").agg(
        F.count_if(first_of_line).alias("lines"),
        F.count("word").alias("tokens"),
        F.count_distinct("word").alias("distinct_words"))


def raw_word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Counts of the pieces between single spaces, exactly as written (empty pieces count)."""
    return (lines.select(F.explode(raw_pieces(F.col(column))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def sketch_size(k: int, share: float) -> tuple[int, float]:
    """Items that a frequent-items sketch must track, and its error as a share of all rows.

    The sketch's hash map has a power of two of slots, three quarters of them in use, and
    errs by at most 3.5 / slots. The error is chosen so small that no more than ``k`` words
    can look as frequent as one that holds over ``share`` of the tokens.
    """
    if share * (k + 1) <= 1:
        raise ValueError(f"{k} words can't hold all that have over {share} of the tokens")
    slots = 1 << ceil(log2(3.5 / (share - 1 / (k + 1))))
    return slots * 3 // 4, 3.5 / slots


def frequent_words(lines: DataFrame, support: float = 0.001, share: float = 0.01, k: int = 100) -> DataFrame:
    """The most frequent words, at most ``k``, from one pass with bounded memory: word, count.

    Each task keeps a frequent-items sketch of its tokens and only sketches are merged, so
    neither memory nor shuffle grows with the vocabulary. Of N tokens, every word with more
    than ``share * N`` is reported and none with fewer than ``support * N``. Counts never
    exceed the true ones and fall short by at most the sketch's error (see sketch_size).
    """
    tracked, error = sketch_size(k, share)
    sketched = words(lines).agg(F.count(F.lit(1)).alias("total"),
                                F.call_function("approx_top_k", "word", F.lit(k), F.lit(tracked)).alias("top"))
    found = sketched.select("total", F.inline("top").alias("word", "upper"))
    certain = F.greatest(F.col("upper") - F.floor(F.col("total") * F.lit(error)), F.lit(1)).cast("long")
    return found.select("word", certain.alias("count"), "total").where(F.col("count") >= F.col("total") * F.lit(support)).drop("total")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the vocabulary size."""
    return words(lines).agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
