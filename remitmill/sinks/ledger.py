"""A persisted ledger in which a resent or corrected advice fully supersedes its previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.operators.relational import (
    skew_safe_join,
    deduplicate_document_rows,
    in_range_of,
    union_by_name,
)
from remitmill.operators.versions import ADVICE_KEY, get_latest_versions, with_version
from remitmill.schemas import ROW_KEY, TABLES
from remitmill.session import run_concurrently
from remitmill.sinks.increments import Increment, IncrementStore

ROWS_SCHEMA = TABLES["settled_entries"].schema
VERSIONS_SCHEMA = "customer_name string, payment_advice_number string, version struct<processed_at timestamp_ntz, doc_id bigint>"


def _with_processed_date(df: DataFrame) -> DataFrame:
    return df.withColumn("processed_on", F.col("processed_at").cast("date"))


class Ledger:
    """Stores settled entries and a pointer to the current document of each advice.

    A merge appends a batch's new rows and updates the pointers for which it has a newer version, in one commit. Rows
    are append-only. Superseded rows are retained because a later batch may make their document current again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = IncrementStore(spark, root)

    def merge(self, *batches: DataFrame) -> None:
        """Merge batches of ``settled_entries`` rows, one commit per batch. Calls are idempotent and order-independent.

        Batches in the same call must cover disjoint periods, such as calendar months, so that they share no rows.
        """
        write_batch = (
            self._write_unless_stored
            if self._store.next_number()
            else self._write_whole
        )
        for batch_df in batches:
            increment = self._store.begin()
            write_batch(batch_df, increment)
            increment.commit()

    def entries(self) -> DataFrame:
        """Return the rows of each advice's current document, plus all rows that belong to no advice."""
        rows = skew_safe_join(
            self._store.read("rows", ROWS_SCHEMA),
            get_latest_versions(self._versions()),
            ADVICE_KEY,
            "left",
        )
        is_current = F.isnull("version") | (F.col("version.doc_id") == F.col("doc_id"))
        return rows.filter(is_current).drop("version", "increment")

    def _versions(self) -> DataFrame:
        return self._store.read("versions", VERSIONS_SCHEMA)

    def _write_whole(self, batch_df: DataFrame, increment: Increment) -> None:
        """Write a batch that cannot overlap with existing rows, scanning its source only once."""
        rows = increment.write(
            "rows",
            _with_processed_date(
                deduplicate_document_rows(batch_df, *batch_df.drop(*ROW_KEY).columns)
            ),
        )
        increment.write("versions", self._newer_versions(rows))

    def _write_unless_stored(self, batch_df: DataFrame, increment: Increment) -> None:
        run_concurrently(
            self._store.spark,
            lambda: increment.write(
                "rows", _with_processed_date(self._new_rows(batch_df))
            ),
            lambda: increment.write("versions", self._newer_versions(batch_df)),
        )

    def _new_rows(self, batch_df: DataFrame) -> DataFrame:
        # Duplicates share the original row's timestamp, so only the batch's time range needs to be scanned.
        existing_rows = self._store.read("rows", f"{ROWS_SCHEMA}, processed_on date")
        rows_in_range = existing_rows.filter(
            in_range_of(batch_df, "processed_at", day="processed_on")
        )
        return batch_df.join(
            rows_in_range.select(*ROW_KEY), list(ROW_KEY), "left_anti"
        ).distinct()

    def _newer_versions(self, batch_df: DataFrame) -> DataFrame:
        all_versions = union_by_name(
            [
                with_version(batch_df),
                self._versions().withColumnRenamed("version", "stored"),
            ]
        )
        latest_versions = get_latest_versions(
            all_versions, F.max("stored").alias("stored")
        )
        return latest_versions.filter(
            F.isnull("stored") | (F.col("version") > F.col("stored"))
        ).drop("stored")
