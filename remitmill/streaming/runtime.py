"""Shared utilities for streaming jobs: sources, exactly-once output and query execution."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from remitmill.schemas import TABLES
from remitmill.session import configure, settings
from remitmill.sinks.increments import Increment, IncrementStore

# State is unbounded without watermarks, so use RocksDB to keep it on disk instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of ``table``."""
    reader = configure(spark).readStream.schema(TABLES[table].schema)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them before
    the shuffle. In a stream, ``current_timestamp`` is the micro-batch timestamp and is stable across replays.
    """
    timestamped = stream.withColumn("seen_at", F.current_timestamp())
    distinct_rows = timestamped.groupBy(*stream.columns).agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    )
    return distinct_rows.filter("is_new").drop("is_new")


def write_stream_to_store(
    stream: DataFrame,
    store: IncrementStore,
    write_batch: Callable[[DataFrame, Increment], object],
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``write_batch`` and commit its output exactly once."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            # The job stopped between the store's commit and Spark's. Replay the batch only to update streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        increment = store.begin(batch_id)
        write_batch(batch_df, increment)
        increment.commit()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )
    return writer.foreachBatch(commit_batch)


def read_latest_rows(
    store: IncrementStore, table: str, schema: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key from a changelog table, where each increment holds only the rows it changed."""
    changes = store.read(table, schema)
    value_cols = [
        name for name in changes.columns if name not in (*key_cols, "increment")
    ]
    return changes.groupBy(*key_cols).agg(
        *(F.max_by(name, "increment").alias(name) for name in value_cols)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query with RocksDB state unless the session overrides it. The session config is left unchanged.

    The number of state partitions is fixed when a query first starts, so choose it for the eventual size of the
    state. It defaults to the session's number of shuffle partitions.
    """
    overrides = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    with settings(spark, overrides):
        return writer.start()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Start or resume a query, process all available data, and stop."""
    # Cap file listing parallelism. By default, Spark launches one listing task per new file in a micro-batch.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with settings(spark, listing_conf):
        start(
            spark, writer.trigger(availableNow=True), state_partitions
        ).awaitTermination()
