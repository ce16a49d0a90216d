"""Export the final table's nine columns as Parquet, CSV or JSON, and read the exports back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.functions.amounts import AMOUNT_TYPE, format_plain_decimal
from remitmill.schemas import FINAL_FIELDS, HEADINGS, ROW_KEY
from remitmill.sinks.run_folder import RunFolder

EXPORT_SCHEMA = ", ".join(
    f"`{heading}` {AMOUNT_TYPE if field == 'amount_settled' else 'string'}"
    for field, heading in HEADINGS.items()
)

# Spreadsheet-compatible CSV: embedded quotes are doubled and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable on read, so cap each file at a size that a single task can handle.
CSV_ROWS_PER_FILE = 1_000_000


def select_export_columns(entries: DataFrame) -> DataFrame:
    """Select only the nine final fields, in order, and rename them to their export column names."""
    return entries.select(*FINAL_FIELDS).toDF(*HEADINGS.values())


def publish_entries(
    entries: DataFrame, folder: RunFolder, name: str = "entries"
) -> DataFrame:
    """Save final rows and their keys using the export column names, then read them back with the original names."""
    return folder.save(name, entries.withColumnsRenamed(HEADINGS)).toDF(
        *entries.columns
    )


def write_csv(
    entries: DataFrame,
    folder: RunFolder,
    name: str = "entries_csv",
    order: Sequence[str] = ROW_KEY,
) -> str:
    """Overwrite the CSV export and return its directory. Read in filename order, the rows are sorted by ``order``."""
    sorted_entries = entries.orderBy(*order).withColumn(
        "amount_settled", format_plain_decimal(F.col("amount_settled"))
    )
    writer = select_export_columns(sorted_entries).write
    return folder.write(
        name,
        writer.options(
            **CSV_DIALECT, emptyValue="", maxRecordsPerFile=CSV_ROWS_PER_FILE
        ).csv,
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the nine final fields from a CSV export. Empty fields become null."""
    return (
        spark.read.options(**CSV_DIALECT, multiLine=True)
        .csv(path, EXPORT_SCHEMA)
        .toDF(*FINAL_FIELDS)
    )


def write_json(
    entries: DataFrame, folder: RunFolder, name: str = "entries_json"
) -> str:
    """Overwrite the JSON Lines export and return its directory. Every record has all nine fields, including nulls."""
    return folder.write(
        name,
        select_export_columns(entries).write.option("ignoreNullFields", False).json,
    )


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the nine final fields from a JSON export, plus each record's number of keys as ``member_count``."""
    records = spark.read.text(path).select(
        F.from_json("value", EXPORT_SCHEMA).alias("record"),
        F.size(F.json_object_keys("value")).alias("members"),
    )
    return records.select("record.*", "members").toDF(*FINAL_FIELDS, "member_count")
