"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes a space as the marker U+2581. Where no piece of a vocabulary has a
marker behind another character, no piece can reach from one marked word (a run of
markers and the characters up to the next run) into the next. Each distinct marked word
is then segmented once per task and its ids are joined back by position, which gives
exactly the ids of the whole text. Other vocabularies are segmented text by text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tillwise.llm.common import IdTable, flat, read_table, slices

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


class Encoder:
    """The library's ids for whole texts, with each distinct marked word segmented once."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.whole.id_to_piece, range(self.whole.get_piece_size()))
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece in pieces)
        # Words are cut from normalised text: the model that segments them changes nothing.
        plain = ModelProto.FromString(model)
        plain.normalizer_spec.CopyFrom(NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
        words = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())
        self.table = IdTable(lambda new: flat(words.encode(new, num_threads=1)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if not self.by_word:
            return flat(self.whole.encode(texts, num_threads=1))
        words, ends = [], [0]
        for text in texts:
            words += MARKED_WORD.findall(self.whole.normalize(text))
            ends.append(len(words))
        ids, lengths = self.table.join(words)
        total = np.concatenate([[0], np.cumsum(lengths)])[ends]
        return ids, np.diff(total)


def encode(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids", end: bool = True) -> DataFrame:
    """``df`` with a column ``ids`` (array of int): the ids of each whole text.

    ``model`` is the content of a SentencePiece model file. ``end`` adds the model's end
    id. A null or empty text has the end id only. A column named ``ids`` is replaced;
    all others, also repeated rows, stay as they are.
    """
    kept = [c for c in df.columns if c != ids]
    df = df.select(*(F.col(f"`{c}`") for c in kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        stop = [encoder.whole.eos_id()] if end else []
        for batch in batches:
            for part in slices(batch, text):
                found, counts = encoder.encode([t or "" for t in part.column(text).to_pylist()])
                ends = np.cumsum(counts)
                found = np.insert(found, ends, stop[0]) if stop else found
                offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1) * len(stop)])
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


def decode(df: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with a column ``text``: the text of each array of ids; empty for null."""
    kept = [c for c in df.columns if c != text]
    df = df.select(*(F.col(f"`{c}`") for c in kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [processor.decode(x) if x else "" for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(text, StringType())]))


def model_file(path: str | None = None) -> bytes:
    """Content of a model file; by default the 32,000-piece one of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.
    """
    model = model_file()
    coded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return decode(coded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
