"""CSV and text files: typed reads, text folders, and the CSV sinks the marts use."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.config import checkpoint_root, scratch_path

# Header row, doubled-quote escaping, and values kept byte for byte: no trimming of
# leading or trailing white space on write or read.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
_CSV_OPTIONS = CSV_OPTIONS
# Files written here hold NULL as an empty unquoted field and the empty string as "".
# Reading with a null marker that never occurs keeps the two apart: an unquoted empty
# field maps to the marker and then to NULL, a quoted one stays the empty string.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_csv_typed(spark: SparkSession, path, schema: StructType,
                   fail_fast: bool = False) -> DataFrame:
    """Comma CSV with a header under a declared schema, bound by position.

    Permissive by default: a value that does not fit its type reads as NULL.
    With ``fail_fast`` such a value fails the read instead.
    """
    mode = "FAILFAST" if fail_fast else "PERMISSIVE"
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("mode", mode).csv(path)


def read_csv_columns(spark: SparkSession, path, types: dict[str, str]) -> DataFrame:
    """Only the named columns of a CSV with a header, each cast to its type.

    Columns are found by name, and a missing one fails. Quoted line breaks don't split a
    record, so a file is read by one task: meant for catalogues and the like.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", True).csv(path)
    return raw.select(*[F.col(name).try_cast(dtype).alias(name) for name, dtype in types.items()])


def read_csv_text(spark: SparkSession, paths) -> DataFrame:
    """Several CSV files with headers read as one table, every column as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(list(paths) if not isinstance(paths, str) else paths)


def read_delimited(spark: SparkSession, path, schema: StructType, sep: str = ",") -> DataFrame:
    """Plain delimited text bound by position: no header, no quoting, a row for every line.

    Text is kept as it is, an empty field being empty text. Missing fields and numbers that
    don't fit their type are NULL; surplus fields are dropped.
    """
    fields = F.split("value", re.escape(sep), -1)
    return spark.read.text(path).select(*[F.get(fields, F.lit(i)).try_cast(f.dataType).alias(f.name)
                                          for i, f in enumerate(schema.fields)])


def read_csv_inferred(spark: SparkSession, path, rows: int | None = None) -> DataFrame:
    """A CSV with a header, column types inferred from the values (a full extra pass).

    With ``rows`` it returns only that many and infers the types from them, for a look into a
    file too large to read twice. They are copied to the shared scratch folder first.
    """
    if rows is not None:
        head = scratch_path(spark, "csv-head")
        spark.read.options(**CSV_READ_OPTIONS).csv(path).limit(rows).write.options(**CSV_OPTIONS).csv(head)
        path = head
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", True).csv(path)


def _text_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Lines of every matching file under ``folder`` (recursively); large files are read in parts."""
    text = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
            .option("lineSep", "\n").text(folder))
    return text.select(F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("part"),
                       F.regexp_replace("value", r"\r\z", "").alias("value"))


def read_text_values(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """``file_name`` and ``value`` of every line, for work that needs no line order."""
    return _text_files(spark, folder, glob).select("file_name", "value")


def read_text_lines(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """One row per line of every matching file: ``file_name, line_no, value``, counted from 1.

    Row ids rise within each part of a file that a task reads. Lines are numbered within
    their part, then moved on by the lines of the file's earlier parts. Where files are
    cut into parts depends on the cores at hand, so one scan's rows are checkpointed
    (when this is called) and both steps read these.
    """
    checkpoint_root(spark)
    rows = _text_files(spark, folder, glob).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    in_part = Window.partitionBy("file_name", "part").orderBy("row")
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("file_name", "part").agg(F.count(F.lit(1)).alias("lines")).select(
        "file_name", "part", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return (rows.withColumn("n", F.row_number().over(in_part)).join(parts, ["file_name", "part"])
            .select("file_name", (F.col("before") + F.col("n")).alias("line_no"), "value"))


def write_single_csv(df: DataFrame, path: str, sort_by=None) -> None:
    """Write ``df`` as one CSV file with a header into folder ``path``, replacing it.

    Rows are sorted in parallel and stored; the one task that writes the file only reads the
    sorted parts one after the other.
    """
    if sort_by:
        checkpoint_root(df.sparkSession)
        out = df.orderBy(*sort_by).checkpoint().coalesce(1)
    else:
        out = df.repartition(1)
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def clustered_for_partitions(df: DataFrame, partition_cols, within=("customer_id",)) -> DataFrame:
    """Range-partition rows on the output partition columns plus a finer key.

    Each task then holds a contiguous slice of one or two output partitions: few files
    per task, and a large month is still split across many tasks.
    """
    keys = list(partition_cols) + [c for c in within if c in df.columns]
    return df.repartitionByRange(*keys)


def write_partitioned_csv(df: DataFrame, path: str, partition_cols=("part_date",), cluster: bool = True,
                          replace=()) -> None:
    """Write one CSV folder per partition value, replacing only the partitions written.

    ``replace`` lists partitions (tuples of values) that are replaced in any case: one
    without rows holds a header only afterwards.
    ``cluster`` range-partitions the rows first (for outputs spanning many months);
    an output of a single partition value is written as it is.
    """
    out = clustered_for_partitions(df, partition_cols) if cluster else df
    written = Observation()
    out = out.observe(written, F.collect_set(F.struct(*partition_cols)).alias("partitions"))
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**_CSV_OPTIONS)
     .partitionBy(*partition_cols).csv(path))
    filled = {tuple(map(str, r)) for r in written.get["partitions"]} if replace else set()
    for values in {tuple(map(str, v)) for v in replace} - filled:
        folder = "/".join(f"{c}={v}" for c, v in zip(partition_cols, values))
        empty = df.sparkSession.createDataFrame([], df.drop(*partition_cols).schema)
        empty.write.mode("overwrite").options(**_CSV_OPTIONS).csv(f"{path}/{folder}")


_PARTITION_RE = re.compile(r"([A-Za-z_]+)=([^/]+)")


def stored_partitions(spark: SparkSession, path: str) -> list[dict[str, str]]:
    """Partition values present under a partitioned output folder, from the file listing.

    Only file names are listed; no data file is read.
    """
    try:
        files = spark.read.options(**_CSV_OPTIONS).csv(path).inputFiles()
    except Exception as err:  # a missing folder means nothing is stored yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return []
        raise
    found = {tuple(_PARTITION_RE.findall(f)) for f in files}
    return [dict(pairs) for pairs in sorted(found)]
