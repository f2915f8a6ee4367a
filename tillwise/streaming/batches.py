"""Running a stream over what has arrived, and publishing its results batch by batch.

A micro-batch stores the rows it changed in a folder of its own and touches nothing stored
earlier. A stop at any point therefore loses nothing, a replayed batch replaces only its
own rows, and readers never meet a table that is being rewritten. A batch changes no more
totals than it has rows, so the folders together never outgrow the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def process_available(rows: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str,
                      mode: str = "append") -> None:
    """Call ``each_batch`` for everything that has arrived since the last run, then stop.

    Totals that never expire would fill the executors' memory, so the state lies in RocksDB.
    """
    conf = rows.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:  # a query takes over the session's settings when it starts
        query = (rows.writeStream.outputMode(mode).foreachBatch(each_batch)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


def store_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store the rows of one micro-batch, replacing those of an earlier attempt at it."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def stored_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The rows of all micro-batches (``columns`` as DDL) with their ``batch_id``; none before the first."""
    schema = f"{columns}, batch_id long"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_rows(stored: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, its row of the last micro-batch that changed it."""
    values = F.struct(*[c for c in stored.columns if c not in [*keys, "batch_id"]])
    return stored.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("latest")).select(*keys, "latest.*")
