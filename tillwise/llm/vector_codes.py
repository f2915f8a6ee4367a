"""Compression of vectors to short codes by product quantisation.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position. Codebooks are learned by Lloyd's rounds: assign every
part to its nearest entry, then move each entry to the mean of its parts.

Parts live with their entry: they are partitioned by (position, entry, salt), and these owners
add up their resident members. After an update they assign their members again, and only
parts whose entry changes migrate to another owner; all others stay in the files they
are in. The salt is the chunk of rows that a part comes from, so an entry that holds most
parts is spread over many owners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillwise.llm.common import read_table, stored, unused

CHUNK_BITS = 14  # a chunk has at most 2 to this power rows
SCALE = 256
LARGEST = 1 << 22  # components are held to this size, which keeps all sums exact
MEMBERS = "position int, entry int, salt long, places binary, parts binary, moved boolean"


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each run of equal values and where it lies."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(values)]):
        if end > start:
            yield int(values[start]), slice(start, end)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry for each part, the first of equally near ones, and its squared distance."""
    parts, book = parts.astype(float), book.astype(float)
    gaps = (book ** 2).sum(axis=1) - 2 * (parts @ book.T)
    best = gaps.argmin(axis=1)
    return best, (gaps[np.arange(len(parts)), best] + (parts ** 2).sum(axis=1)).astype(np.int64)


def members(position: int, salt: int, entries: np.ndarray, places: np.ndarray, parts: np.ndarray, moved: bool) -> list[tuple]:
    """One row of ``MEMBERS`` for each entry, with its parts in the smallest type that holds them."""
    kind = np.int16 if not parts.size or np.abs(parts).max() < 1 << 15 else np.int32
    order = np.argsort(entries, kind="stable")
    return [(position, entry, salt, places[order[s]].astype(np.uint16).tobytes(), parts[order[s]].astype(kind).tobytes(), moved)
            for entry, s in runs(entries[order])]


def batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def member_batch(rows: list[tuple]) -> pa.RecordBatch:
    return batch(rows, ["position", "entry", "salt", "places", "parts", "moved"],
                 [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()])


def residents(own: pa.RecordBatch, width: int) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Position, entry, salt, places and parts of each row of members."""
    for position, entry, salt, places, parts in zip(*(own.column(c).to_pylist() for c in ("position", "entry", "salt", "places", "parts"))):
        at = np.frombuffer(places, np.uint16)
        yield position, entry, salt, at, np.frombuffer(parts, f"i{len(parts) // (len(at) * width)}").reshape(-1, width)


def whole_components(embedding: Column) -> Column:
    """Components times 256, rounded down."""
    scaled = lambda x: F.least(F.greatest(x.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))
    return F.transform(embedding, lambda x: F.floor(scaled(x)).cast("int"))


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
             vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` and ``error`` in place of the embedding, and the codebooks.

    ``code`` has two hex digits for each part: the number of its entry. ``error`` is the
    squared distance between a vector and what its code stands for. Codebooks start as the
    parts of the vectors with the ``entries`` smallest ids (null ids come last, equal ids
    go by their vectors) and have the shape (parts, entries, components of a part).

    Components are integers, floor(256 * x), held to +-2**22. Rows whose vector is null or
    empty or has a null or non-finite component are dropped. All others, repeated rows
    too, get a code; they must have one length, a multiple of ``parts``, else ValueError is
    raised. Columns named ``code`` and ``error`` are replaced. No vectors give no rows and
    empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits for each part, so a codebook has 1 to 256 entries")
    e = F.col(embedding)
    usable = e.isNotNull() & (F.size(e) > 0) & ~F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    names = [c for c in vectors.columns if c not in (embedding, "code", "error")]
    salt, place, values = unused(vectors, "salt", "place", "values")
    row = F.monotonically_increasing_id()
    rows = stored(vectors.filter(usable).select(
        *(F.col(f"`{c}`") for c in names), whole_components(e).alias(values), F.shiftright(row, CHUNK_BITS).alias(salt),
        row.bitwiseAND((1 << CHUNK_BITS) - 1).cast("int").alias(place)), "vectors")
    least, size = rows.agg(F.min(F.size(values)), F.max(F.size(values))).first()
    if size and (least != size or size % parts):
        raise ValueError(f"vectors of {least} to {size} components can't be cut into {parts} equal parts")
    width = (size or 0) // parts
    first = rows.orderBy(F.col(f"`{vec_id}`").asc_nulls_last(), values).select(values).limit(entries).collect()
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    def deal(batches):
        for own in batches:
            vector = own.column(values).flatten().to_numpy().reshape(-1, parts, width)
            places = own.column(place).to_numpy()
            yield member_batch([member for chunk, s in runs(own.column(salt).to_numpy()) for k in range(parts)
                                for member in members(k, chunk, nearest(vector[s, k], books[k])[0], places[s], vector[s, k], True)])

    def total(batches):
        """Count and sums of an entry's resident members."""
        for own in batches:
            yield batch([(k, entry, len(at), part.sum(axis=0, dtype=np.int64).tolist()) for k, entry, _, at, part in residents(own, width)],
                        ["position", "entry", "members", "sums"], [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())])

    def updated(dealt: DataFrame, books: np.ndarray) -> np.ndarray:
        """Codebooks with each used entry at the mean of its members, rounded down."""
        books = books.copy()
        sums = dealt.mapInArrow(total, "position int, entry int, members long, sums array<long>").groupBy("position", "entry").agg(
            F.sum("members"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width))))
        for k, entry, count, added in sums.collect():  # one row for each entry of the codebooks
            books[k, entry] = np.array(added, np.int64) // count
        return books

    def assign_again(books: np.ndarray):
        def run(batches):
            for own in batches:
                out = []
                for k, entry, chunk, at, part in residents(own, width):
                    new, _ = nearest(part, books[k])
                    stays = new == entry
                    out += members(k, chunk, new[stays], at[stays], part[stays], False) + members(k, chunk, new[~stays], at[~stays], part[~stays], True)
                yield member_batch(out)
        return run

    def owned(moving: DataFrame) -> DataFrame:
        return stored(moving.repartition("position", "entry", "salt"), "members")

    dealt = owned(rows.select(values, salt, place).mapInArrow(deal, MEMBERS)) if size else None
    for left in reversed(range(rounds if size else 0)):
        books = updated(dealt, books)
        if left:
            again = stored(dealt.mapInArrow(assign_again(books), MEMBERS), "members")
            dealt = again.filter("not moved").union(owned(again.filter("moved")))

    def code(batches):
        """The last assignment of each member: its entry and squared distance."""
        for own in batches:
            out = []
            for k, _, chunk, at, part in residents(own, width):
                new, gaps = nearest(part, books[k])
                out.append((k, chunk, at.tobytes(), new.astype(np.uint8).tobytes(), gaps.tobytes()))
            yield batch(out, ["position", salt, "places", "entries", "gaps"], [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()])

    def assemble(left: pa.Table, right: pa.Table) -> pa.Table:
        """The codes of a chunk's rows."""
        codes, errors = np.zeros((1 << CHUNK_BITS, parts), np.uint8), np.zeros(1 << CHUNK_BITS, np.int64)
        for k, places, own, gaps in zip(*(right[c].to_pylist() for c in ("position", "places", "entries", "gaps"))):
            at = np.frombuffer(places, np.uint16)
            codes[at, k] = np.frombuffer(own, np.uint8)
            errors[at] += np.frombuffer(gaps, np.int64)
        at = left[place].to_numpy()
        text = codes[at].tobytes().hex()
        return pa.table([*(left[c] for c in names), pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)], pa.string()),
                         pa.array(errors[at])], [*names, "code", "error"])

    own = rows.drop(values)
    schema = StructType([*own.select(*(F.col(f"`{c}`") for c in names)).schema.fields, StructField("code", StringType()), StructField("error", LongType())])
    if not size:
        return vectors.sparkSession.createDataFrame([], schema), books
    coded = dealt.mapInArrow(code, f"position int, {salt} long, places binary, entries binary, gaps binary")
    return own.groupBy(salt).cogroup(coded.groupBy(salt)).applyInArrow(assemble, schema), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector as a code of 16 bytes.

    One row per vector: ``vec_id``, ``code``, ``error``, ``label_error`` (summed over all
    vectors with the same label, null where it passes a long) and ``codebooks_sha256``, the
    digest of all entries' components.
    """
    codes, books = compress(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    codes = stored(codes, "codes")
    labels = stored(codes.groupBy("label").agg(F.try_sum("error").alias("label_error")), "labels").withColumnRenamed("label", "_label")
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
