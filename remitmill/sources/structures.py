"""Read and write extracted structures as JSON, so that later validation needs no additional model calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill import filesystem
from remitmill.operators.relational import skew_safe_join, union_by_name
from remitmill.schemas import FINANCIAL_ENTRIES_TYPE, GLOBAL_METADATA_TYPE, HEADER_TYPE
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.files import MAX_FILE_BYTES, FileListing

STRUCTURE_FIELDS = (
    f"doc_id bigint, metadata {HEADER_TYPE},"
    f" table_data struct<global_metadata {GLOBAL_METADATA_TYPE}, financial_entries {FINANCIAL_ENTRIES_TYPE}>"
)
# JSON strings cannot contain raw newlines, so this only matches between two top-level objects.
OBJECT_BOUNDARY_PATTERN = r"\}[ \t\r]*\n\s*\{"


def write_structures(
    structures: DataFrame, folder: RunFolder, name: str = "structures_json"
) -> str:
    """Write one JSON line of ``doc_id``, ``metadata`` and ``table_data`` per document and return the output path."""
    records = structures.select(
        "doc_id",
        F.col("header").alias("metadata"),
        F.struct("global_metadata", "financial_entries").alias("table_data"),
    )
    return folder.write(name, records.write.option("ignoreNullFields", False).json)


def _read_json_lines(path: str, folder: RunFolder) -> DataFrame:
    """Read files of any size in splits and materialize one row per line. Corrupt records get a null ``doc_id``."""
    options = filesystem.SCAN_OPTIONS | {
        "pathGlobFilter": "*.json",
        "columnNameOfCorruptRecord": "bad_line",
    }
    lines = folder.spark.read.options(**options).json(
        filesystem.escape_glob(path), f"{STRUCTURE_FIELDS}, bad_line string"
    )
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    root = filesystem.qualify_path(folder.spark, path).rstrip("/")
    relative_path = F.substr(
        F.regexp_replace(file_path, "^([^:/]+):///", "$1:/"), F.lit(len(root) + 2)
    )
    lines_with_path = lines.withColumns(
        {
            "relative_path": relative_path,
            "doc_id": F.when(F.isnull("bad_line"), F.col("doc_id")),
        }
    )
    return folder.save("reloaded_lines", lines_with_path.drop("bad_line"))


def _parse_json_objects(content: Column) -> Column:
    text = F.regexp_replace(content.cast("string"), OBJECT_BOUNDARY_PATTERN, "},{")
    json_array = F.when(text.rlike(r"^\s*\["), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    return F.from_json(json_array, f"array<struct<{STRUCTURE_FIELDS}>>")


def read_structures(
    path: str, folder: RunFolder, max_multiline_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Read structures from the JSON files under a path, stored as JSON Lines, pretty-printed objects or arrays.

    All files are first read as JSON Lines. A file is retried as multiline JSON only if that yields no rows or several
    corrupt records, as objects that span lines do. Files that still have errors are listed in the ``unreadable_files``
    report, but their valid lines are returned.
    """
    lines = _read_json_lines(path, folder)
    bad_line_counts = lines.groupBy("relative_path").agg(
        F.count_if(F.isnull("doc_id")).alias("bad_lines")
    )
    listing = FileListing.of(path, ".json", folder)
    manifest = listing.manifest.drop("content").filter(
        ~F.col("size_bytes").eqNullSafe(0)
    )
    first_pass_failures = manifest.join(
        bad_line_counts, "relative_path", "left"
    ).filter(~F.col("bad_lines").eqNullSafe(0))
    may_be_multiline = ~F.col("bad_lines").eqNullSafe(1)
    failed_files, needs_multiline_retry = folder.save_and_check(
        "suspect_files", first_pass_failures, may_be_multiline
    )

    if needs_multiline_retry:
        files = listing.read(
            folder, max_multiline_bytes, only=failed_files.filter(may_be_multiline)
        )
        parsed_files = files.select(
            "relative_path", _parse_json_objects(F.col("content")).alias("objects")
        )
        recovered_files = folder.save("reloaded_files", parsed_files).filter(
            F.forall("objects", lambda record: record.doc_id.isNotNull())
        )
        failed_files = failed_files.join(recovered_files, "relative_path", "left_anti")
        lines = union_by_name(
            [
                skew_safe_join(lines, recovered_files, ["relative_path"], "left_anti"),
                recovered_files.select(F.inline("objects")),
            ]
        )

    default_error = F.when(F.isnull("bad_lines"), "The file can't be read.").otherwise(
        "Some lines are no structures."
    )
    folder.report(
        "unreadable_files",
        failed_files.withColumn("read_error", F.coalesce("read_error", default_error)),
    )
    return lines.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.col("metadata").alias("header"), "table_data.*"
    )
