"""Text statistics jobs over a lines table or a folder of ``.txt`` files.

The lines table has one row per line: ``file_name``, ``line_no`` (1-based) and
``value``. Folder entry points read every ``.txt`` file into that shape first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillwise.config import scratch_path
from tillwise.functions.text import TOKEN_SPLIT_PATTERN, TOKEN_TRIM_PATTERN
from tillwise.operators import text_counts as tc
from tillwise.sources import catalog, files, tables

COUNTS_SCHEMA = StructType([StructField("word", StringType(), True),
                            StructField("count", LongType(), True)])


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.lyric_lines(spark, folder)


def _write_counts(spark: SparkSession, counts: DataFrame, output_path: str) -> DataFrame:
    files.write_single_csv(counts, output_path, sort_by=[F.col("count").desc(), F.col("word").asc()])
    return files.read_csv_typed(spark, output_path, COUNTS_SCHEMA)


def run_word_counts(spark: SparkSession, input_folder: str, output_path: str) -> DataFrame:
    """Entry point: word counts of every .txt file under a folder, one CSV by count desc."""
    return _write_counts(spark, tc.word_counts(files.read_text_values(spark, input_folder)), output_path)


def run_bigram_counts(spark: SparkSession, input_folder: str, output_path: str,
                      scope: str = "corpus") -> DataFrame:
    """Entry point: bigram counts of every .txt file under a folder, one CSV by count desc."""
    counts = tc.bigram_counts(files.read_text_lines(spark, input_folder), scope)
    return _write_counts(spark, counts, output_path)


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its file, line and position."""
    return tc.tokenize(_lines(spark, folder))


def word_counts(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Normalized word counts over all lines, written as one CSV, most frequent first."""
    out = output_path or scratch_path(spark, "word_counts")
    return _write_counts(spark, tc.word_counts(_lines(spark, folder)), out)


def bigram_counts(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Corpus-wide bigram counts (pairs across lines and files), one CSV, most frequent first."""
    out = output_path or scratch_path(spark, "bigram_counts")
    return _write_counts(spark, tc.bigram_counts(_lines(spark, folder), "corpus"), out)


def bigram_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Bigram counts within each file only."""
    return tc.bigram_counts(_lines(spark, folder), "file")


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalized words."""
    return tc.top_terms(tc.word_counts(_lines(spark, folder)), k)


def top_bigrams(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent corpus-wide bigrams."""
    return tc.top_terms(tc.bigram_counts(_lines(spark, folder), "corpus"), k)


def total_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, distinct words and bigrams of the whole corpus."""
    return tc.token_totals(_lines(spark, folder))


def tokens_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, tokens and distinct words per file."""
    return tc.tokens_per_file(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 100 frequent words from a sketch: all with over 1% of the tokens, none below 0.1%."""
    return tc.frequent_words(_lines(spark, folder), support=0.001, share=0.01, k=100)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++, about 1% relative error)."""
    return tc.approx_distinct_words(_lines(spark, folder))


def load_lines_table(lines: DataFrame, table: str, column: str = "value") -> DataFrame:
    """Replace one-column table ``table`` (column ``line``) with the lines, unparsed."""
    return catalog.create_table_as(lines.select(F.col(column).alias("line")), table)


def load_lyric_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load all lyric lines into a one-column lines table, replacing its contents."""
    name = table or _scratch_table(spark, "lyric_lines_raw")
    return load_lines_table(_lines(spark, folder), name)


def word_counts_raw(spark: SparkSession, folder: str, lines_table: str | None = None,
                    counts_table: str | None = None) -> DataFrame:
    """Split on single spaces only, keep case and punctuation, store the counts as a table."""
    lines = load_lyric_table(spark, folder, lines_table or _scratch_table(spark, "raw_count_lines"))
    counts = tc.raw_word_counts(lines, "line")
    return catalog.create_table_as(counts, counts_table or _scratch_table(spark, "raw_word_counts"))


def _scratch_table(spark: SparkSession, name: str) -> str:
    """A table name for this run only, in a scratch database under the shared checkpoint folder."""
    db = catalog.ensure_database(spark, "tillwise_scratch", scratch_path(spark, "warehouse"))
    return f"{db}.{name}_{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named lyric_lines, using the same token rules.

_TOKENS_SQL = (
    "list_filter(list_transform(regexp_split_to_array(coalesce(value, ''), '"
    + TOKEN_SPLIT_PATTERN.replace("'", "''") + "'), lambda p: lower(regexp_replace(p, '"
    + TOKEN_TRIM_PATTERN.replace("'", "''") + "', '', 'g'))), lambda x: x <> '')")

TOKENS_SQL = f"""
SELECT file_name, line_no, CAST(pos - 1 AS INTEGER) AS pos, word FROM (
  SELECT file_name, line_no, generate_subscripts(t, 1) AS pos, unnest(t) AS word
  FROM (SELECT file_name, line_no, {_TOKENS_SQL} AS t FROM lyric_lines))"""

WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"

BIGRAM_COUNTS_SQL = f"""
SELECT word || ' ' || nxt AS word, count(*) AS count FROM (
  SELECT word, lead(word) OVER (ORDER BY file_name, line_no, pos) AS nxt FROM ({TOKENS_SQL}))
WHERE nxt IS NOT NULL GROUP BY 1"""

BIGRAM_COUNTS_BY_FILE_SQL = f"""
SELECT word || ' ' || nxt AS word, count(*) AS count FROM (
  SELECT word, lead(word) OVER (PARTITION BY file_name ORDER BY line_no, pos) AS nxt FROM ({TOKENS_SQL}))
WHERE nxt IS NOT NULL GROUP BY 1"""

TOP_WORDS_SQL = f"SELECT * FROM ({WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 10"
TOP_BIGRAMS_SQL = f"SELECT * FROM ({BIGRAM_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 10"

TOTAL_TOKEN_COUNT_SQL = f"""
SELECT count(*) AS tokens, count(DISTINCT word) AS distinct_words,
       CAST(greatest(count(*) - 1, 0) AS BIGINT) AS bigrams
FROM ({TOKENS_SQL})"""

TOKENS_PER_FILE_SQL = f"""
SELECT l.file_name, l.lines, coalesce(t.tokens, 0) AS tokens, coalesce(t.distinct_words, 0) AS distinct_words
FROM (SELECT file_name, count(*) AS lines FROM lyric_lines GROUP BY file_name) l
LEFT JOIN (SELECT file_name, count(*) AS tokens, count(DISTINCT word) AS distinct_words
           FROM ({TOKENS_SQL}) GROUP BY file_name) t ON t.file_name = l.file_name"""

WORD_COUNTS_RAW_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM lyric_lines)
GROUP BY word"""

LOAD_LYRIC_TABLE_SQL = "SELECT value AS line FROM lyric_lines"
