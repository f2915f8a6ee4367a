"""Removal of word passages that occur elsewhere earlier.

Every document is laid out in reference blocks of ``BLOCK`` words that don't overlap, and
every rolling window of that many words is looked up among the blocks of all documents.
Any passage of ``WINDOW`` = 2 * ``BLOCK`` words holds a whole reference block, so each
repeat has a hit. Hits are extended: the windows of ``WINDOW`` words around them are
compared over the corpus, and runs of windows that occur earlier form maximal repeats.

Documents are handled in chunks of neighbouring rows, bounded in rows and in bytes. A chunk sends each of its distinct
window hashes once, packed, to the bucket for that hash, and gets back those that matter.
A passage in very many documents therefore costs a bucket one entry per chunk.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillwise.llm.common import in_files, read_table, row_key, unused

BLOCK = 10
WINDOW = 2 * BLOCK
CHUNK_BITS = 10  # rows of a chunk: 2 to this power, at most
CHUNK_BYTES = 1 << 24  # texts of a chunk, unless it is a single one
BUCKETS_PER_PARTITION = 4
BUCKET_BYTES = 1 << 27  # input for each bucket, at most
KEY_BITS = 39
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def pack(values: np.ndarray, width: int = 8) -> bytes:
    """The low ``width`` bytes of sorted 64-bit values, byte by byte, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes, width: int = 8, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view(kind).ravel()


class Words:
    """Hashes of the words of several texts, and of windows that lie inside one text."""

    def __init__(self, texts: list[str | None]):
        import xxhash

        words, counts = [], []
        for text in texts:
            own = (text or "").encode().split()
            words += own
            counts.append(len(own))
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.counts = np.array(counts, np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.text = np.repeat(np.arange(len(counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``size`` words start, and their hashes."""
        total = len(self.hashes) - size + 1
        if total <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        value = np.zeros(total, np.uint64)
        for i in range(size):
            value = value * BASE + self.hashes[i:i + total]
        value = (value ^ (value >> np.uint64(32))) * MIX
        value ^= value >> np.uint64(29)
        starts = np.flatnonzero(self.text[:total] == self.text[size - 1:])
        return starts, value[starts]


def groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts ``values``, where equal ones begin in it, and how many they are."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    begins = np.flatnonzero(np.concatenate([[len(values) > 0], ordered[1:] != ordered[:-1]])[:len(values)])
    return order, begins, np.diff(np.append(begins, len(values)))


def anchor_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and ``KEY_BITS`` bits of the hash in one number."""
    low = np.uint64(KEY_BITS)
    return ((hashes >> low) % np.uint64(buckets)) << low | hashes & np.uint64((1 << KEY_BITS) - 1)


def by_bucket(buckets: np.ndarray):
    """(bucket, slice) for each run of equal numbers in a sorted array."""
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(buckets)]):
        if end > start:
            yield int(buckets[start]), slice(start, end)


def chunk_of(text: str) -> Column:
    """The chunk of a row: neighbours in its file, the fewer the longer their texts are.

    Texts of one size class share chunks, which holds these to ``CHUNK_BYTES``. The chunk
    depends on the row alone, so every scan finds the same ones.
    """
    times = F.greatest(F.octet_length(text) / (CHUNK_BYTES >> CHUNK_BITS), F.lit(1.0))
    bits = F.greatest(F.lit(CHUNK_BITS) - F.ceil(F.log2(F.coalesce(times, F.lit(1.0)))), F.lit(0)).cast("int")
    key = row_key()
    return F.xxhash64(key["file"], bits, F.call_function("shiftright", key["row"], bits))


def bucket_count(df: DataFrame) -> int:
    """Buckets for the windows of ``df``, by the shuffle partitions and by Spark's estimate of its size."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without the words of repeated passages, with ``n_words`` and ``n_removed``.

    A word goes if a window of ``WINDOW`` words that covers it also starts earlier: in a
    document with a smaller id, or before it in the same text. All windows are those of
    the input. White space around words that stay is kept. Rows that share an id aren't
    earlier than each other; a null id comes first. Ids are whole numbers, else ValueError
    is raised. Null texts stay null and have no words. Columns named ``n_words`` and
    ``n_removed`` are replaced.
    """
    if df.schema[doc_id].dataType.typeName() not in ("byte", "short", "integer", "long"):
        raise ValueError(f"{doc_id} must hold whole numbers")
    df = in_files(df)
    names = [c for c in df.columns if c not in ("n_words", "n_removed")]
    buckets = bucket_count(df)
    group, = unused(df, "chunk")
    numbered = df.select(*(F.col(f"`{c}`") for c in names), chunk_of(text).alias(group))

    def look_up(batches):
        """The rolling windows of each chunk; bit 0 marks reference blocks and local repeats."""
        for batch in batches:
            chunks = batch.column(group).to_numpy()
            order = np.argsort(chunks, kind="stable")
            for chunk, rows in by_bucket(chunks[order]):
                words = Words(batch.column(text).take(pa.array(order[rows])).to_pylist())
                starts, hashes = words.windows(BLOCK)
                aligned = (starts - words.first[words.text[starts]]) % BLOCK == 0
                keys = anchor_keys(hashes, buckets)
                places, begins, counts = groups(keys)
                if not len(begins):
                    continue
                marked = np.logical_or.reduceat(aligned[places], begins) | (counts > 1)
                keys = keys[places[begins]]
                sent = (keys & np.uint64((1 << KEY_BITS) - 1)) << np.uint64(1) | marked
                parts = list(by_bucket((keys >> np.uint64(KEY_BITS)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in parts], pa.int32()), pa.array([chunk] * len(parts), pa.int64()),
                     pa.array([pack(sent[s], 5) for _, s in parts], pa.binary())], ["bucket", "chunk", "data"])

    def hits(table: pa.Table) -> pa.Table:
        """For each chunk, its windows in this bucket that other chunks have too."""
        own = [unpack(x, 5) for x in table["data"].to_pylist()]
        values = np.concatenate(own)
        order, begins, counts = groups(values >> np.uint64(1))
        hit = (counts > 1) & (np.bitwise_or.reduceat(values[order] & np.uint64(1), begins) > 0)
        wanted = np.zeros(len(values), bool)
        wanted[order] = np.repeat(hit, counts)
        ends = np.cumsum([len(x) for x in own])
        bucket = np.uint64(table["bucket"][0].as_py() << KEY_BITS)
        found = [pack(x[wanted[end - len(x):end]] >> np.uint64(1) | bucket) for x, end in zip(own, ends)]
        return pa.table({"chunk": table["chunk"], "data": pa.array(found, pa.binary())}).filter(
            pa.array([len(x) > 0 for x in found]))

    def identifiers(table: pa.Table) -> np.ndarray:
        return np.array([-(1 << 63) if x is None else x for x in table[doc_id].to_pylist()], np.int64)

    def extend(left: pa.Table, right: pa.Table) -> pa.Table:
        """The chunk's long windows around its hits, each with the smallest document id."""
        words = Words(left[text].to_pylist())
        starts, hashes = words.windows(BLOCK)
        keys = anchor_keys(hashes, buckets)
        order, _, counts = groups(keys)
        hit = np.zeros(len(keys), bool)
        hit[order] = np.repeat(counts > 1, counts)
        if right.num_rows:
            hit |= np.isin(keys, np.concatenate([unpack(x) for x in right["data"].to_pylist()]))
        near = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(near, np.maximum(starts[hit] - (WINDOW - BLOCK), 0), 1)
        np.add.at(near, starts[hit] + 1, -1)
        starts, hashes = words.windows(WINDOW)
        near = np.cumsum(near)[starts] > 0
        starts, hashes = starts[near], hashes[near]
        order, begins, _ = groups(hashes)
        if not len(begins):
            return pa.table({"bucket": pa.array([], pa.int32()), "chunk": pa.array([], pa.int64()), "data": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())})
        least = np.minimum.reduceat(identifiers(left)[words.text[starts]][order], begins)
        hashes = hashes[order[begins]]
        to = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        parts = list(by_bucket(to[order]))
        return pa.table({
            "bucket": pa.array([b for b, _ in parts], pa.int32()), "chunk": pa.array([left[group][0].as_py()] * len(parts), pa.int64()),
            "data": pa.array([pack(hashes[order[s]]) for _, s in parts], pa.binary()),
            "ids": pa.array([pack(least[order[s]]) for _, s in parts], pa.binary())})

    def earlier(table: pa.Table) -> pa.Table:
        """For each chunk, its windows in this bucket that a smaller document id has."""
        own = [unpack(x) for x in table["data"].to_pylist()]
        ids = [unpack(x, kind=np.int64) for x in table["ids"].to_pylist()]
        order, begins, counts = groups(np.concatenate(own))
        every = np.concatenate(ids)
        least = np.empty_like(every)
        least[order] = np.repeat(np.minimum.reduceat(every[order], begins), counts)
        ends = np.cumsum([len(x) for x in own])
        found = [pack(x[i > least[end - len(x):end]]) for x, i, end in zip(own, ids, ends)]
        return pa.table({"chunk": table["chunk"], "data": pa.array(found, pa.binary())}).filter(
            pa.array([len(x) > 0 for x in found]))

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        """The chunk's documents without the words of windows that start earlier elsewhere."""
        texts = left[text].to_pylist()
        words = Words(texts)
        starts, hashes = words.windows(WINDOW)
        order, begins, counts = groups(hashes)  # equal windows in the order of their starts
        gone = np.zeros(len(hashes), bool)
        if len(begins):
            own, ids = words.text[starts][order], identifiers(left)[words.text[starts]][order]
            again = np.concatenate([[False], own[1:] == own[:-1]])
            again[begins] = False
            gone[order] = again | (ids > np.repeat(np.minimum.reduceat(ids, begins), counts))
        if right.num_rows:
            gone |= np.isin(hashes, np.concatenate([unpack(x) for x in right["data"].to_pylist()]))
        change = np.zeros(len(words.hashes) + WINDOW + 1, np.int64)
        change[starts[gone]] += 1
        change[starts[gone] + WINDOW] -= 1
        covered = np.cumsum(change)[:len(words.hashes)] > 0
        removed = np.bincount(words.text[covered], minlength=len(texts))
        for i in np.flatnonzero(removed):
            data, own = texts[i].encode(), covered[words.first[i]:words.first[i] + words.counts[i]]
            begin = [m.start() for m in WORD.finditer(data)] + [len(data)]
            edges = np.flatnonzero(np.diff(np.concatenate([[True], own, [True]]).astype(np.int8)))
            texts[i] = (data[:begin[0]] + b"".join(data[begin[a]:begin[b]] for a, b in zip(edges[::2], edges[1::2]))).decode()
        columns = [pa.array(texts, pa.string()) if c == text else left[c] for c in names]
        return pa.table([*columns, pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"])

    chunks = numbered.groupBy(group)
    anchors = numbered.select(text, group).mapInArrow(look_up, "bucket int, chunk long, data binary").groupBy("bucket").applyInArrow(
        hits, "chunk long, data binary")
    repeated = chunks.cogroup(anchors.groupBy("chunk")).applyInArrow(
        extend, "bucket int, chunk long, data binary, ids binary").groupBy("bucket").applyInArrow(earlier, "chunk long, data binary")
    schema = StructType([*(f for f in numbered.schema.fields if f.name != group), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return chunks.cogroup(repeated.groupBy("chunk")).applyInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 20 words that occur earlier are gone.

    One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the
    digest of the words that stay, joined by one space.
    """
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
