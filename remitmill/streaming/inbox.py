"""Parse a stream of advice texts into final rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from remitmill.operators.normalization import build_final_rows
from remitmill.operators.texts import texts_to_advices
from remitmill.schemas import FINAL_FIELDS, FINAL_SCHEMA
from remitmill.sinks.run_folder import RunFolder

STORED_SCHEMA = f"doc_id bigint, row_no int, received_date date, is_payment boolean, {FINAL_SCHEMA}, outcome string"


def _read_rows_by_outcome(folder: RunFolder, outcome: str) -> DataFrame:
    rows = folder.spark.read.schema(STORED_SCHEMA).parquet(folder.path("entries"))
    return rows.filter(F.col("outcome") == outcome).drop("outcome")


def settle_texts(texts: DataFrame, folder: RunFolder) -> DataStreamWriter:
    """Append the final rows of an ``advice_texts`` stream to the folder. The job is stateless.

    Both outcomes share one file sink, so each document is parsed and committed only once.
    """
    advices = texts_to_advices(
        texts.withColumn("received_date", F.col("received_at").cast("date"))
    )
    outcome = F.when(F.isnull("row_no"), "set_aside").otherwise("settled")
    rows = build_final_rows(advices, "received_date", keep_empty=True).withColumn(
        "outcome", outcome
    )
    writer = rows.writeStream.format("parquet").partitionBy("outcome")
    return writer.options(
        path=folder.path("entries"), checkpointLocation=folder.path("_checkpoint")
    )


def settled_entries(folder: RunFolder) -> DataFrame:
    """Return the final rows committed so far."""
    return _read_rows_by_outcome(folder, "settled")


def set_aside(folder: RunFolder) -> DataFrame:
    """Return the documents in which no entries were found."""
    return _read_rows_by_outcome(folder, "set_aside").drop(
        "row_no", "is_payment", *FINAL_FIELDS
    )
