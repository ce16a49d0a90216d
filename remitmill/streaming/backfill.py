"""Replay stored tables through a streaming job, for example to backfill a new job with historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from remitmill import filesystem
from remitmill.schemas import TABLES
from remitmill.session import run_concurrently
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table
from remitmill.streaming.runtime import run_available_now, read_stream

DEFAULT_DELIVERIES = 3


def backfill(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    folder: RunFolder,
    job: Callable[..., DataStreamWriter],
    num_batches: int = DEFAULT_DELIVERIES,
    together: Column | None = None,
    state_partitions: int | None = None,
) -> None:
    """Replay the tables in roughly equal batches through ``job``, which takes one stream per table.

    The job stops after each batch and resumes from its checkpoint for the next. Rows are hash-partitioned into
    batches by ``together`` (the table key by default), so they do not arrive in event-time order.
    ``state_partitions`` is forwarded to ``run_available_now``. Each backfill requires its own folder.
    """
    if filesystem.exists(spark, folder.path("inbox")):
        raise FileExistsError(
            f"{folder.root} already holds a backfill; delivering the rows again would double them."
        )
    input_dirs = {table: folder.path(f"inbox/{table}") for table in tables}
    for input_dir in input_dirs.values():
        filesystem.create_folder(spark, input_dir)
    writer = job(
        *(
            read_stream(spark, input_dir, table)
            for table, input_dir in input_dirs.items()
        )
    )

    def stage_batch(table: str, batch_no: int) -> None:
        hash_cols = TABLES[table].key if together is None else [together]
        in_batch = F.pmod(F.xxhash64(*hash_cols), F.lit(num_batches)) == batch_no
        read_table(spark, data_dir, table).filter(in_batch).write.mode(
            "append"
        ).parquet(input_dirs[table])

    for batch_no in range(num_batches):
        run_concurrently(
            spark, *(partial(stage_batch, table, batch_no) for table in tables)
        )
        run_available_now(spark, writer, state_partitions)
