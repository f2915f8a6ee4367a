"""WARC archives compressed with a shared Zstandard dictionary.

A dictionary is built from a bounded sample of records and stands in a skippable frame at
the start of every archive file. Each record is a Zstandard frame of its own, so a reader
can begin at any record. Of records with equal payloads one is archived whole; the others
refer to it and carry their headers only.

Spark's text writer puts the frames into the archive folder, on any store. It ends each
row with a separator, for which an empty skippable frame serves: readers of the format
pass over it, and Spark can split large files there when it reads them back.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import scratch_path
from tillwise.llm.common import read_table, slices, stored

# Magic number of the dictionary frame in .warc.zst files, and an empty skippable frame.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SEPARATOR = b"\x50\x2a\x4d\x18\0\0\0\0"
DICTIONARY_BYTES = 64 * 1024
SAMPLE_RECORDS = 1000
LEVEL = 6
ID_PREFIX = "urn:record:"
ARROW_RECORD = pa.schema([(c, pa.string()) for c in ("record_id", "url", "record_type", "refers_to", "payload_digest")]
                         + [("payload_bytes", pa.int64()), ("payload", pa.binary())])


def http_head(size: int) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size


def record(record_id: int | None, url: str | None, date: str, sha1: str, size: int, payload: bytes = b"",
           refers_to: int | None = None) -> bytes:
    """One WARC record; a revisit (``refers_to``) has the HTTP headers of ``size`` bytes only."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    record_id = "null" if record_id is None else record_id
    block = http_head(size) + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{ID_PREFIX}{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary from records; empty where they are too few to learn from."""
    import zstandard

    try:
        found = zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()
        return b"" if SEPARATOR in found else found
    except (zstandard.ZstdError, ValueError):
        return b""


def frame(compressor, data: bytes) -> bytes:
    """``data`` as one Zstandard frame that doesn't hold the separator of the archive.

    Incompressible parts are stored as they are. Should they show the separator, a new
    block begins inside each of its places, which parts it.
    """
    packed = compressor.compress(data)
    if SEPARATOR not in packed:
        return packed
    from zstandard import COMPRESSOBJ_FLUSH_BLOCK

    stream, out, half = compressor.compressobj(size=len(data)), b"", len(SEPARATOR) // 2
    cuts = [0, *(m.start() + half for m in re.finditer(re.escape(SEPARATOR), data)), len(data)]
    for start, end in zip(cuts, cuts[1:]):
        out += stream.compress(data[start:end]) + stream.flush(COMPRESSOBJ_FLUSH_BLOCK)
    return out + stream.flush()


def write_archive(pages: DataFrame, path: str, record_id: str = "page_id", url: str = "url", payload: str = "html",
                  min_bytes: int = 0) -> None:
    """Write one record for every row of ``pages`` to archive files in folder ``path``.

    The payload is the UTF-8 text; null counts as empty. Of equal payloads of at least
    ``min_bytes`` the row with the largest id is the response and the others revisit it;
    rows that repeat that id are responses too. Rows without an id are archived under the
    id ``null``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(record_id).cast("long").alias("id"), F.col(url).cast("string").alias("url"), text.alias("payload"))
    # Some SAMPLE_RECORDS rows in all, drawn where they lie: no task sends more than its share.
    sample = rows.sample(min(1.0, SAMPLE_RECORDS / max(rows.count(), 1)), seed=1).withColumn("sha1", F.sha1("payload")).collect()
    rows = rows.withColumn("sha1", F.sha1("payload"))
    texts = [r.payload.encode() for r in sample]
    dictionary = build_dictionary([record(r.id, r.url, date, r.sha1, len(t), t) for r, t in zip(sample, texts)])

    def compressor():
        import zstandard

        return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every record as a response: what a revisit needs is known only after the shuffle."""
        pack = compressor()
        for batch in batches:
            for part in slices(batch, "payload"):
                columns = {c: part.column(c).to_pylist() for c in ("id", "url", "payload", "sha1")}
                data = [x.encode() for x in columns["payload"]]
                frames = [frame(pack, record(i, u, date, s, len(d), d))
                          for i, u, s, d in zip(columns["id"], columns["url"], columns["sha1"], data)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("url"), part.column("sha1"), pa.array(map(len, data), pa.int64()),
                     pa.array(frames, pa.binary())], ["id", "url", "sha1", "size", "frame"])

    # Only compressed records are shuffled. Groups come from a table of their own, so that
    # Spark can split the rows of a payload that very many pages share.
    groups = stored(rows.filter(F.length(F.encode("payload", "UTF-8")) >= min_bytes).groupBy("sha1").agg(
        F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null").drop("n"), "payload-groups")
    joined = rows.mapInArrow(compress, "id long, url string, sha1 string, size long, frame binary").join(groups, "sha1", "left")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, started = compressor(), not dictionary
        for batch in batches:
            out = []
            if not started and batch.num_rows:
                out.append(DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary)
                started = True
            for r in batch.to_pylist():
                if r["first"] is None or r["first"] == r["id"]:
                    out.append(r["frame"])
                else:
                    out.append(frame(pack, record(r["id"], r["url"], date, r["sha1"], r["size"], refers_to=r["first"])))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    joined.select("id", "url", "sha1", "size", "first", "frame").mapInArrow(finish, "value binary").select(
        F.col("value").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files in ``path``, read in parallel.

    Columns: ``record_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``
    (base32 SHA-1), ``payload_bytes`` (of the full payload) and ``payload`` (binary, null
    for revisits). Frames name the dictionary they need, so files of several writes may
    lie side by side.
    """
    import zstandard

    frames = spark.read.option("lineSep", SEPARATOR.decode()).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.col("frame").startswith(F.lit(DICTIONARY_MAGIC))
    found = [bytes(r[0])[8:] for r in frames.filter(is_dictionary).distinct().collect()]
    dictionaries = {zstandard.ZstdCompressionDict(d).dict_id(): d for d in found}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        readers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for k, d in dictionaries.items()}
        readers[0] = zstandard.ZstdDecompressor()
        for batch in batches:
            for part in slices(batch, "frame", 1_000_000):
                rows = []
                for data in part.column("frame").to_pylist():
                    head, _, rest = readers[zstandard.get_frame_parameters(data).dict_id].decompress(data).partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    kind = fields["WARC-Type"]
                    rows.append({
                        "record_id": fields["WARC-Record-ID"][1 + len(ID_PREFIX):-1], "url": fields.get("WARC-Target-URI"), "record_type": kind,
                        "refers_to": fields["WARC-Refers-To"][1 + len(ID_PREFIX):-1] if kind == "revisit" else None,
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if kind == "response" else None})
                yield pa.RecordBatch.from_pylist(rows, schema=ARROW_RECORD)

    return frames.filter(~is_dictionary).mapInArrow(
        parse, "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared scratch folder and list what the archives hold.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``. Payloads that are archived whole are measured and hashed again.
    """
    path = scratch_path(spark, "warc")
    write_archive(read_table(spark, folder, "pages"), path)
    number = lambda c: F.when(F.col(c) != "null", F.col(c)).cast("long")
    return read_archive(spark, path).select(
        number("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", number("refers_to").alias("refers_to"), F.sha1("payload").alias("payload_sha1"))
