"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Distinct fingerprints are split by their Hamming distance from vantage points. By the
triangle inequality two fingerprints within ``d`` bits differ by ``d`` at most in their
distance from any point, so only those just beyond a boundary are copied to the near side,
and every linked pair meets in some shard. A tree from a bounded sample deals fingerprints
out to shards; inside a shard the tree goes on, down to leaves that are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillwise.llm.common import read_table, slices, stored
from tillwise.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Every level of the tree copies fingerprints near its boundary, so there are few shards until
# these are as large as a task does at ease.
SHARDS, SHARD_ROWS = 16, 1 << 19
SAMPLE_ROWS = 20_000
LEAF_ROWS = 800


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, with repeats; 0 without any word.

    A-Z is lower-cased and words are runs of anything but ASCII white space. A bit is set
    if over half of the shingles' XXH64 hashes have it.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, text: str = "text", size: int = SHINGLE_WORDS, output: str = "fingerprint") -> DataFrame:
    """``df`` with the SimHash of each whole text in place of it, as a signed long."""
    kept = [f for f in df.schema.fields if f.name not in (text, output)]
    df = df.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = np.array([fingerprint(x, size) for x in part.column(text).to_pylist()], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(found)], [*(f.name for f in kept), output])

    return df.mapInArrow(run, StructType([*kept, StructField(output, LongType())]))


def distance(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def split(prints: np.ndarray, bits: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that part fingerprints with few copies.

    None where no point leaves both sides clearly smaller, as among near copies.
    """
    best, least, radii = None, 0.9 * len(prints), np.arange(64)
    for point in rng.choice(prints, 6):
        upto = np.cumsum(np.bincount(distance(prints, point), minlength=65 + bits))
        near, far = upto[np.minimum(radii + bits, 64)], len(prints) - upto[radii]
        cost = np.where(far > 0, np.maximum(near, far) + 0.5 * (near + far - len(prints)), np.inf)
        if cost.min() < least:
            best, least = (point, int(cost.argmin())), cost.min()
    return best


def tree(sample: np.ndarray, rows: float, most: int, bits: int, rng: np.random.Generator):
    """Nested (point, radius, near side, far side), until a shard has ``most`` rows or so."""
    cut = split(sample, bits, rng) if rows > most and len(sample) > 20 else None
    if cut is None:
        return None
    away = distance(sample, cut[0])
    sides = [sample[away <= cut[1] + bits], sample[away > cut[1]]]
    return *cut, *(tree(side, rows * len(side) / len(sample), most, bits, rng) for side in sides)


def deal(prints: np.ndarray, node, bits: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The shards of a tree and the fingerprints that each gets, copies near boundaries included."""
    if node is None or not len(prints):
        yield path, prints
        return
    away = distance(prints, node[0])
    yield from deal(prints[away <= node[1] + bits], node[2], bits, 2 * path)
    yield from deal(prints[away > node[1]], node[3], bits, 2 * path + 1)


def link(prints: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Edges that connect all fingerprints within ``bits`` bits of each other, not all pairs."""
    rng = np.random.default_rng(len(prints))
    pending = [prints]
    while pending:
        own = pending.pop()
        cut = split(own, bits, rng) if len(own) > LEAF_ROWS else None
        if cut is not None:
            away = distance(own, cut[0])
            pending += [own[away <= cut[1] + bits], own[away > cut[1]]]
            continue
        if len(own) <= LEAF_ROWS:
            a, b = np.nonzero(np.triu(np.bitwise_count(own[:, None] ^ own) <= bits, 1))
            if len(a) <= 2 * len(own):
                yield from zip(own[a].tolist(), own[b].tolist())
                continue
        while len(own):  # many are near each other: spread from one fingerprint to all that it reaches
            reached, own = [own[0]], own[1:]
            while reached and len(own):
                at = reached.pop()
                near = distance(own, at) <= bits
                if near.any():
                    for other in own[near]:
                        yield int(at), int(other)
                    reached += list(own[near])
                    own = own[~near]


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                    bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``df``: its id, ``fingerprint`` (long) and ``component_id``.

    Fingerprints link at ``bits`` or fewer differing bits; ``component_id`` is the smallest
    id that links reach. Texts without words share fingerprint 0. Rows without an id have
    a component, which is null where none of its rows has an id.
    """
    documents = stored(fingerprints(df.select(F.col(doc_id), F.col(text)), text, size), "fingerprints")
    distinct = stored(documents.groupBy("fingerprint").agg(F.min(doc_id).alias("first")), "distinct-fingerprints")
    total = distinct.count()
    # Some SAMPLE_ROWS rows in all, drawn where they lie: no task sends more than its share.
    drawn = distinct.select("fingerprint").sample(min(1.0, SAMPLE_ROWS / max(total, 1)), seed=1).collect()
    sample = np.array([r[0] for r in drawn], np.int64)
    top = tree(sample.view(np.uint64), total, min(max(total / SHARDS, LEAF_ROWS), SHARD_ROWS), bits, np.random.default_rng(1))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, own in deal(batch.column(0).to_numpy().view(np.uint64), top, bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), shard)), pa.array(own.view(np.int64))], ["shard", "fingerprint"])

    def connect(table: pa.Table) -> pa.Table:
        edges = np.array(list(link(table["fingerprint"].to_numpy().view(np.uint64), bits)), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    edges = distinct.select("fingerprint").mapInArrow(route, "shard long, fingerprint long").groupBy("shard").applyInArrow(connect, "a long, b long")
    roots = components(edges).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "labels")
    return documents.join(labels, "fingerprint").select(doc_id, "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id``.
    """
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
