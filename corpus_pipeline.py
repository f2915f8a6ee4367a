"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame, which is
stored and read again as the next stage's documents. All stages but the last return the
columns of their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import in_files, read_table, row_key, stored, unused
from tillwise.llm.packing import cut_documents, pack, tokenizer_file
from tillwise.llm.personal_data import find_personal_data, redact
from tillwise.llm.quality_rules import judge, measured
from tillwise.llm.repeats import remove_repeats
from tillwise.llm.simhash import near_duplicates


def with_text(docs: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The given columns of ``docs`` with another text, and ``n_chars`` (where it exists) counted again."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*(new.get(c, F.col(f"`{c}`")).alias(c) for c in columns))


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a key for each row, which is the same in every scan, and its column."""
    row, = unused(docs, "row")
    return in_files(docs).withColumn(row, row_key()), row


def without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """Documents but for the rows in ``dropped``, which are stored so that Spark knows their size."""
    return docs.join(stored(dropped.select(row), "dropped"), row, "left_anti").drop(row)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    docs, row = keyed(docs)
    counts = stored(measured(docs.select(row, "lang", "source", "text")).drop("text"), "counts")
    return without(docs, row, judge(counts).filter("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    docs, row = keyed(docs)
    return without(docs, row, near_duplicates(docs.select(row, "text"), row).filter(F.col(row) != F.col("component_id")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 20 words or more that occur earlier."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    left = remove_repeats(docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest")) if rest else docs.select("doc_id", "text"))
    whole = left.select("doc_id", "text", *(F.col(f"rest.`{c}`") for c in rest))
    return with_text(whole, docs.columns, F.col("text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in place of it."""
    columns = docs.columns
    docs, row = keyed(docs)
    found, = unused(docs, "found")
    spans = find_personal_data(docs.select(row, "text")).filter(F.size("spans") > 0).select(row, F.col("spans").alias(found))
    docs = docs.join(stored(spans, "spans"), row, "left")
    return with_text(docs, columns, F.when(F.col(found).isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col(found))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents and their places in training sequences."""
    return pack(cut_documents(docs.select("doc_id", "text"), tokenizer_file()))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
