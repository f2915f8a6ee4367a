"""Packing documents into training sequences of a fixed number of tokens.

Bulk-synchronous best-fit: documents are range-sorted by length over the cluster, the
free room of open sequences (the gaps) is kept sorted too. Each step takes all documents
of the greatest length left, matches them with their successors among the gaps (the
smallest gap that holds them), settles by rank which document gets which sequence,
updates the gaps and goes on with the next length.

Documents of one length are interchangeable, and so are sequences with equal gaps. A step
therefore moves whole runs of them: the sweep works on one count per length, and every
document finds its own sequence from its rank. A visit leaves less than half of a gap and
a length splits two runs at most, so the plan has at most some
``3 * capacity * log2(capacity)`` rows, however large the corpus is.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tillwise.llm.common import read_table, slices, stored, unused
from tillwise.llm.word_tokens import word_encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
SLICE_BYTES = 16_000_000  # texts whose distinct words are encoded together


def cut_documents(df: DataFrame, tokenizer: str, text: str = "text", capacity: int = SEQUENCE_TOKENS,
                  end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity`` into pieces.

    ``tokenizer`` is the content of a tokenizers JSON file whose tokens never cross white
    space; each distinct word of a slice of texts is then encoded once. Every document ends with
    ``end_id``; a null or empty text has that id only. ``text`` is replaced by ``piece``
    (from 0), ``start`` (ids of the document before it), ``length`` and ``ids`` (binary,
    little-endian unsigned 32-bit). Columns with these names are replaced, others stay.
    """
    added = ("piece", "start", "length", "ids")
    df = df.select(*(F.col(f"`{c}`") for c in df.columns if c not in added or c == text))
    kept = [f for f in df.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                words = pc.ascii_split_whitespace(pc.fill_null(part.column(text), ""))
                distinct = words.flatten().dictionary_encode()
                coded = encoder.encode(distinct.dictionary.to_pylist()).take(distinct.indices)
                ends = coded.offsets.to_numpy()[words.offsets.to_numpy()[1:]]
                ids = np.insert(coded.flatten().to_numpy(), ends, end_id).astype("<u4")
                sizes = np.diff(ends, prepend=0) + 1
                many = -(-sizes // capacity)
                rows = np.repeat(np.arange(len(sizes)), many)
                pieces = np.arange(len(rows)) - np.repeat(np.cumsum(many) - many, many)
                starts = pieces * capacity
                lengths = np.minimum(sizes[rows] - starts, capacity)
                # The pieces follow each other in ``ids`` without a gap.
                places = np.append(0, np.cumsum(lengths) * ids.itemsize).astype(np.int32)
                chunks = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(places), pa.py_buffer(ids)])
                others = [part.column(f.name).take(pa.array(rows)) for f in kept]
                yield pa.RecordBatch.from_arrays(
                    [*others, pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), chunks],
                    [*(f.name for f in kept), *added])

    return df.mapInArrow(run, StructType([
        *kept, StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", BinaryType())]))


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where runs of documents go, given how many there are of each length.

    Documents are ranked from the longest to the shortest. A row (rank, length, sequence,
    each, offset) puts the documents from ``rank`` on, ``each`` at a time, into the
    sequences from ``sequence`` on, beginning at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []  # the gaps that occur, ascending
    plan: list[tuple[int, int, int, int, int]] = []
    rank = opened = 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(order, length)
            if at < len(order):
                gap = order[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[at]
            else:  # no gap holds it: open as many sequences as this length fills
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            full = min(many, left // each)
            if full:
                plan.append((rank, length, first, each, capacity - gap))
                leave(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < many:
                if left:  # fewer than a sequence takes: they end this length
                    plan.append((rank, length, first + full, left, capacity - gap))
                    leave(gap - left * length, first + full, 1)
                    rank, full, left = rank + left, full + 1, 0
                leave(gap, first + full, many - full)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """``pieces`` with the sequence that holds each row (``sequence_id``) and its ``offset``.

    Sequences hold ``capacity`` tokens at most and have no holes. Repeated rows are packed
    as often as they occur. Rows whose length is null or not between 1 and ``capacity``
    can't be packed: both columns are null. Columns with the two names are replaced.
    """
    added = ("sequence_id", "offset")
    pieces = stored(pieces.select(*(F.col(f"`{c}`") for c in pieces.columns if c not in added)), "pieces")
    size = F.coalesce(F.when(F.col(length).between(1, capacity), F.col(length)), F.lit(0)).cast("long")
    by, tie, row = unused(pieces, "size", "tie", "row")
    # One length may hold many of the rows: the second key splits it between partitions.
    ranked = stored(
        pieces.withColumns({by: size, tie: F.rand(7)}).repartitionByRange(F.desc(by), tie)
        .sortWithinPartitions(F.desc(by)).drop(tie).withColumn(row, F.monotonically_increasing_id()), "ranked")
    counts = {r[0]: r[1] for r in ranked.filter(F.col(by) > 0).groupBy(by).count().collect()}
    plan = best_fit_plan(counts, capacity)
    parts = sorted(ranked.groupBy(F.shiftright(row, 33).alias("part")).count().collect())
    before = dict(zip((p[0] for p in parts), np.cumsum([0, *(p[1] for p in parts)]).tolist()))
    names = pieces.columns
    schema = StructType([*pieces.schema.fields, StructField(added[0], LongType()), StructField(added[1], LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            number = batch.column(row).to_numpy()
            rank = np.array([before[p] for p in (number >> 33).tolist()]) + (number & ((1 << 33) - 1))
            fits = batch.column(by).to_numpy() > 0
            sequence, offset = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
            if fits.any():
                step = plan[np.searchsorted(plan[:, 0], rank[fits], side="right") - 1]
                nth = rank[fits] - step[:, 0]
                sequence[fits] = step[:, 2] + nth // step[:, 3]
                offset[fits] = step[:, 4] + nth % step[:, 3] * step[:, 1]
            new = [pa.array(x, pa.int64(), mask=~fits) for x in (sequence, offset)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *new], [*names, *added])

    return ranked.mapInArrow(place, schema)


def tokenizer_file(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the word-level one of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``.
    """
    pieces = cut_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
