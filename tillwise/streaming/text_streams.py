"""Running word and bigram counts over lines that arrive as files in a folder.

Both jobs can be stopped at any point without loss or double counting: Structured Streaming
keeps source offsets and state in the checkpoint folder, and a replayed micro-batch replaces
only what it stored itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import scratch_path
from tillwise.functions.text import adjacent_pairs, tokens
from tillwise.operators.ordering import with_next
from tillwise.operators.text_counts import edge_seams
from tillwise.sources.tables import stream_source, table_path
from tillwise.streaming.batches import latest_rows, process_available, store_batch, stored_batches


def read_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines (file_name, line_no, value) arriving as Parquet files under ``source``."""
    source, glob = stream_source(source)
    reader = spark.readStream.schema(schemas.LYRIC_LINES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


COUNTS = "word string, count long"
EDGES = "file_name string, line_no long, first string, last string"


def run_stream_word_counts(spark: SparkSession, source: str, checkpoint: str, output: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the words of every line that has arrived; returns the current counts.

    The counts are a stateful aggregation; a micro-batch stores the new counts of its words.
    """
    lines = read_lines_stream(spark, source, max_files_per_trigger)
    counts = lines.select(F.explode(tokens(F.col("value"))).alias("word")).groupBy("word").count()
    process_available(counts, lambda changed, n: store_batch(changed, n, output), checkpoint, "update")
    return latest_rows(stored_batches(spark, output, COUNTS), ["word"])


def file_seams(edges: DataFrame) -> DataFrame:
    """Pairs of the last word of each file with the first word of the next file."""
    files = edges.groupBy("file_name").agg(F.min_by("first", "line_no").alias("first"),
                                           F.max_by("last", "line_no").alias("last"))
    following = with_next(files, ["file_name"], ["first"])
    return following.where(F.col("next_first").isNotNull()).select(F.concat("last", F.lit(" "), "next_first").alias("word"))


def run_stream_bigram_counts(spark: SparkSession, source: str, checkpoint: str, state: str, output: str,
                             file_buckets: int, max_files_per_trigger: int | None = None) -> DataFrame:
    """Corpus-wide bigram counts kept up to date as lines arrive in any order.

    A micro-batch stores by how much it changes each pair's count: the pairs inside its
    lines, and the seams between lines and between files as they are now, less the seams as
    they were before (a late line splits an old seam). The counts are the sums of all changes.

    Seams are made from the first and last word of each line, stored in ``file_buckets``
    groups of files. A batch reads the groups of the files it touches, and the first and
    last lines of all files. Choose well above the number of files in a batch, and keep the
    number for as long as ``state`` is used.
    """
    lines = read_lines_stream(spark, source, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        words = batch.select("file_name", "line_no", tokens(F.col("value")).alias("t"))
        edges = words.where(F.size("t") > 0).select(
            "file_name", "line_no", F.col("t")[0].alias("first"), F.element_at("t", -1).alias("last"),
            F.pmod(F.xxhash64("file_name"), F.lit(file_buckets)).alias("bucket"), F.lit(batch_id).alias("batch_id"))
        (edges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(f"{state}/edges"))
        ends = edges.groupBy("file_name").agg(
            F.array_distinct(F.array(F.min(F.struct("line_no", "first", "last")),
                                     F.max(F.struct("line_no", "first", "last")))).alias("ends"))
        store_batch(ends.select("file_name", F.inline("ends")), batch_id, f"{state}/ends")

        stored = stored_batches(spark, f"{state}/edges", f"{EDGES}, bucket long").where(F.col("batch_id") <= batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).select("bucket", "file_name").distinct()
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]  # at most file_buckets
        near = stored.where(F.col("bucket").isin(buckets)).join(touched.select("file_name"), "file_name", "left_semi")
        outer = stored_batches(spark, f"{state}/ends", EDGES).where(F.col("batch_id") <= batch_id)
        earlier = F.col("batch_id") < batch_id
        changes = words.select(F.explode(adjacent_pairs(F.col("t"))).alias("word"), F.lit(1).alias("n"))
        for seams, n in [(edge_seams(near, "file"), 1), (edge_seams(near.where(earlier), "file"), -1),
                         (file_seams(outer), 1), (file_seams(outer.where(earlier)), -1)]:
            changes = changes.unionByName(seams.withColumn("n", F.lit(n)))
        store_batch(changes.groupBy("word").agg(F.sum("n").alias("count")).where("count != 0"), batch_id, output)

    process_available(lines, process, checkpoint)
    return (stored_batches(spark, output, COUNTS).groupBy("word").agg(F.sum("count").alias("count"))
            .where(F.col("count") > 0))


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over the lyric lines table read as a stream."""
    root = scratch_path(spark, "stream_word_counts")
    return run_stream_word_counts(spark, table_path(folder, "lyric_lines"), f"{root}/checkpoint",
                                  f"{root}/counts")


def stream_bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running corpus-wide bigram counts over the lyric lines table read as a stream."""
    root = scratch_path(spark, "stream_bigram_counts")
    return run_stream_bigram_counts(spark, table_path(folder, "lyric_lines"), f"{root}/checkpoint",
                                    f"{root}/state", f"{root}/counts", file_buckets=64)
