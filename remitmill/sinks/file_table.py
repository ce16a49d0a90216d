"""A persisted table of final rows per file, where a newer file supersedes an older one with the same path."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.schemas import FINAL_FIELDS, FINAL_SCHEMA, ROW_KEY
from remitmill.session import iter_concurrent_results
from remitmill.sinks.increments import Increment, IncrementStore

FILES_SCHEMA = "doc_id bigint, path string, received_at timestamp_ntz"
ROWS_SCHEMA = f"doc_id bigint, row_no int, {FINAL_SCHEMA}"


class FileTable:
    """Tracks processed files and their output rows. Each increment commits to both tables atomically."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        process: Callable[[DataFrame], DataFrame],
        use_cache: bool = True,
    ):
        """``process`` transforms a DataFrame of files into their final rows."""
        self._store = IncrementStore(spark, root)
        self._process = process
        self._use_cache = use_cache

    def merge(self, increments: Sequence[DataFrame], max_concurrency: int = 3) -> None:
        """Process increments of files concurrently and commit them in the given order."""
        numbered_increments = enumerate(increments, start=self._store.next_number())
        prepare_tasks = [
            partial(self.prepare, files, increment_no)
            for increment_no, files in numbered_increments
        ]
        for increment in iter_concurrent_results(
            self._store.spark, prepare_tasks, max_concurrency
        ):
            increment.commit()

    def prepare(self, files: DataFrame, increment_no: int | None = None) -> Increment:
        """Stage the rows of pending files. The files count as processed once the returned increment is committed."""
        increment = self._store.begin(increment_no)
        staged_files = increment.write(
            "files", self.due(files).select("doc_id", "path", "received_at")
        )
        increment.write(
            "rows", self._process(staged_files).select(*ROW_KEY, *FINAL_FIELDS)
        )
        return increment

    def due(self, files: DataFrame) -> DataFrame:
        """Return the files that have not been processed yet, or all files if the cache is disabled."""
        return (
            files.join(self.finished_files(), "doc_id", "left_anti")
            if self._use_cache
            else files
        )

    def finished_files(self) -> DataFrame:
        """Return the processed files, with one row per file and increment that processed it."""
        return self._store.read("files", FILES_SCHEMA)

    def entries(self) -> DataFrame:
        """Return the rows of the latest file for each path. A path has no rows if its latest file produced none."""
        latest_version = F.max(F.struct("received_at", "doc_id", "increment")).alias(
            "newest"
        )
        latest_files = (
            self.finished_files()
            .groupBy("path")
            .agg(latest_version)
            .select("path", "newest.doc_id", "newest.increment")
        )
        rows = self._store.read("rows", ROWS_SCHEMA).join(
            latest_files, ["doc_id", "increment"]
        )
        return rows.select(*ROW_KEY, "path", *FINAL_FIELDS)
