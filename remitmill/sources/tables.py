"""Read the stored input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.schemas import TABLES
from remitmill.session import configure, spread

# Tables where each row holds an entire document or reply, so parsing costs much more than reading.
PARSE_HEAVY_TABLES = (
    "advice_texts",
    "saved_structures",
    "extraction_replies",
    "batch_replies",
    "pdf_files",
    "workbook_files",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder. Rows are not deduplicated."""
    df = (
        configure(spark)
        .read.schema(TABLES[name].schema)
        .parquet(f"{data_dir}/{name}.parquet")
    )
    return spread(df, *TABLES[name].key) if name in PARSE_HEAVY_TABLES else df


def split_by_month(df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    """Return one DataFrame per calendar month, oldest first. Each range filter is pushed down to the scan."""
    months = (
        df.select(F.trunc(F.col(timestamp_col).cast("date"), "month"))
        .distinct()
        .collect()
    )
    month_starts = (
        F.lit(first_day).cast("timestamp_ntz") for (first_day,) in sorted(months)
    )
    one_month = F.make_ym_interval(months=F.lit(1))
    return [
        df.filter(
            (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < start + one_month)
        )
        for start in month_starts
    ]
