"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, from any store that Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused(df: DataFrame, *names: str) -> list[str]:
    """Names for helper columns that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    mark = "_"
    while any((mark + n).lower() in taken for n in names):
        mark += "_"
    return [mark + n for n in names]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and every
    reader sees the same rows. The files' known size also lets Spark decide whether the
    table may be broadcast.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_files(df: DataFrame) -> DataFrame:
    """``df`` if it reads rows straight from files, else a stored copy that does."""
    try:
        df.select("_metadata.row_index")
        return df
    except AnalysisException:
        return stored(df, "rows")


def row_key() -> Column:
    """A key for each row of a DataFrame that reads files: its file and its place there.

    It is the same in every scan, however Spark splits the files, so scans of one table can
    be joined while executors come and go.
    """
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled documents of each class, chosen by a hash of the id.

    Labels are sampled before they meet the documents, so only a bounded table is joined.
    Ids labelled twice count once, with the larger label, and so do
    copies of a text.
    """
    one = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    parts = [one.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    return documents.join(F.broadcast(parts[0].union(parts[1])), "doc_id").select("text", "label").dropDuplicates(["text"])


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the texts of ``column`` pass ``max_bytes``, to bound memory.

    A longer text forms a slice of its own; no text is cut.
    """
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        limit = (ends[start - 1] if start else 0) + max_bytes
        end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


class WordTable:
    """Numbers distinct words, so that costly work is done once for each of them.

    ``learn(words)`` is called with the words not met before and must append one row for
    each, in order, to whatever it keeps. Past ``limit`` words the table starts afresh
    (``forget()``), which bounds memory and changes no result.
    """

    def __init__(self, learn: Callable[[list], None], forget: Callable[[], None], limit: int = 300_000):
        self.index: dict = {}
        self.learn, self.forget, self.limit = learn, forget, limit

    def rows(self, words: list) -> np.ndarray:
        """The row number of every word."""
        if len(self.index) > self.limit:
            self.index.clear()
            self.forget()
        new = list(set(words).difference(self.index))
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.learn(new)
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))


class IdTable:
    """Token ids of distinct words, joined back by position.

    ``encode(words)`` gives the ids of all words in one array and how many each word has.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 300_000):
        self.encode = encode
        self.forget()
        self.words = WordTable(self.learn, self.forget, limit)

    def forget(self) -> None:
        self.ids = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def learn(self, words: list) -> None:
        ids, lengths = self.encode(words)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def join(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """All ids in the order of ``words``, and how many each word has."""
        rows = self.words.rows(words)
        lengths = self.lengths[rows]
        shift = self.starts[rows] - (np.cumsum(lengths) - lengths)
        return self.ids[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)], lengths


def flat(coded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of several lists in one array, and how many each list has."""
    return np.fromiter(chain.from_iterable(coded), np.int32), np.fromiter(map(len, coded), np.int64, len(coded))


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each of the consecutive groups of ``counts`` values; 0 for an empty group."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
