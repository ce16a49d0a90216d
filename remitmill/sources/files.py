"""Recursively discover files and read each one in full, returning either its content or a read error.

Spark's reader loads file contents on the executors, but silently skips empty files, corrupt files and names that start
with a dot or an underscore. To account for these, the folders are also listed sequentially into a manifest through the
same Hadoop file system. Each file the reader skipped is then read individually or assigned an error.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from remitmill import filesystem
from remitmill.operators.relational import union_by_name
from remitmill.session import configure, settings
from remitmill.sinks.run_folder import RunFolder

MAX_FILE_BYTES = 256 << 20
# Rows built on the driver are flushed at this size. A fixed per-row overhead accounts for rows without content.
BYTES_PER_BATCH = 16 << 20
ROW_BYTES = 128
FILES_ARROW_SCHEMA = pa.schema(
    {
        "relative_path": pa.string(),
        "size_bytes": pa.int64(),
        "content": pa.binary(),
        "read_error": pa.string(),
    }
)
# Spark's default file open cost of 4 MB would produce one task and one output file for every 32 small files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "16k"}
# Folder names that Spark's readers skip unless the folder is passed as a scan root.
HIDDEN_FILE_PATTERN = re.compile(
    r"(?s)\..*|_(?!metadata|common_metadata)[^=]*|.*\._COPYING_"
)


def id_from_path() -> Column:
    """Hash the relative path into a document ID that is stable as long as that path does not change."""
    return F.xxhash64("relative_path")


def id_from_name() -> Column:
    """Parse the document ID from the file name, as in ``2026/05/1007.txt``."""
    return F.regexp_extract("relative_path", r"(?:^|/)(-?\d+)\.[^/]*\z", 1).try_cast(
        "bigint"
    )


def _materialize_files(
    files: Iterable[dict], folder: RunFolder, name: str
) -> DataFrame:
    """Materialize ``FILES_ARROW_SCHEMA`` records as a Parquet table, buffering only one batch at a time."""

    def write_batches(path: str) -> None:
        def append_batch(batch: list[dict]) -> None:
            folder.spark.createDataFrame(
                pa.Table.from_pylist(batch, FILES_ARROW_SCHEMA)
            ).write.mode("append").parquet(path)

        buffer, buffered_bytes = [], 0
        for file in files:
            buffer.append(file)
            buffered_bytes += ROW_BYTES + len(file.get("content") or b"")
            if buffered_bytes >= BYTES_PER_BATCH:
                append_batch(buffer)
                buffer, buffered_bytes = [], 0
        append_batch(buffer)

    return folder.spark.read.parquet(folder.write(name, write_batches))


def _find_scan_roots(listed_dirs: list[str], failed_dirs: list[str]) -> list[str]:
    """Return scan roots that let Spark's reader reach the listed folders while avoiding those that failed to list."""
    failed_ancestors = {
        "/".join(parent.parts)
        for path in failed_dirs
        for parent in PurePosixPath(path).parents
    }

    def needs_explicit_scan(path: str) -> bool:
        return (
            not path
            or posixpath.dirname(path) in failed_ancestors
            or bool(HIDDEN_FILE_PATTERN.fullmatch(posixpath.basename(path)))
        )

    return [
        path
        for path in listed_dirs
        if path not in failed_ancestors and needs_explicit_scan(path)
    ]


@dataclass(frozen=True)
class FileListing:
    """A persisted ``manifest`` of the files under a root with a given suffix, and the paths Spark scans for them."""

    root: str
    ending: str
    starts: list[str]
    manifest: DataFrame

    @classmethod
    def of(cls, path: str, suffix: str, folder: RunFolder) -> FileListing:
        """List a single file, or recursively list all files whose lowercased names end with ``suffix``.

        A folder that cannot be listed is recorded with a ``read_error``.
        """
        spark = configure(folder.spark)
        listed_dirs = []
        failed_dirs = []
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(path)
        root, size = filesystem.qualify_path(spark, path).rstrip(
            "/"
        ), filesystem.get_file_size(spark, path)
        if size is not None:
            root, _, name = root.rpartition("/")
            return cls(
                root,
                "",
                [name],
                _materialize_files(
                    [{"relative_path": name, "size_bytes": size}], folder, "manifest"
                ),
            )

        def walk(relative_dir: str) -> Iterator[dict]:
            try:
                entries = filesystem.list_entries(spark, f"{root}/{relative_dir}")
            except OSError as error:
                failed_dirs.append(relative_dir)
                yield {
                    "relative_path": relative_dir,
                    "read_error": f"The folder can't be listed: {error}",
                }
                return
            listed_dirs.append(relative_dir)
            for name, size_bytes in entries:
                if size_bytes is None:
                    yield from walk(posixpath.join(relative_dir, name))
                elif name.lower().endswith(suffix):
                    yield {
                        "relative_path": posixpath.join(relative_dir, name),
                        "size_bytes": size_bytes,
                    }

        manifest = _materialize_files(walk(""), folder, "manifest")
        return cls(root, suffix, _find_scan_roots(listed_dirs, failed_dirs), manifest)

    def read(
        self, folder: RunFolder, largest_bytes: int, only: DataFrame | None = None
    ) -> DataFrame:
        """Return materialized ``FILES_ARROW_SCHEMA`` rows with each file's ``content`` or ``read_error``.

        If given, ``only`` restricts the result to the relative paths it contains.
        """

        def filter_requested(files: DataFrame) -> DataFrame:
            return (
                files
                if only is None
                else files.join(only, "relative_path", "left_semi")
            )

        with settings(folder.spark, SMALL_FILE_SETTINGS):
            scanned_files = folder.save(
                "files", filter_requested(self._scanned(folder.spark, largest_bytes))
            )
        skipped_files = (
            filter_requested(self.manifest)
            .join(scanned_files, "relative_path", "left_anti")
            .toLocalIterator()
        )
        fallback_records = (
            file.asDict() | self._outcome(folder.spark, file, largest_bytes)
            for file in skipped_files
        )
        return union_by_name(
            [
                scanned_files,
                _materialize_files(fallback_records, folder, "skipped_files"),
            ]
        )

    def _scanned(self, spark: SparkSession, largest_bytes: int) -> DataFrame:
        if not self.starts:
            return self.manifest.limit(0)
        case_insensitive_glob = "*" + re.sub(
            "[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", self.ending
        )
        reader = spark.read.format("binaryFile").options(
            **filesystem.SCAN_OPTIONS, pathGlobFilter=case_insensitive_glob
        )
        files = reader.load(
            [
                filesystem.escape_glob(f"{self.root}/{scan_root}")
                for scan_root in self.starts
            ]
        )
        relative_path = F.substr("path", F.lit(len(self.root) + 2))
        valid_files = files.filter(F.col("length").between(1, largest_bytes))
        return valid_files.select(
            relative_path.alias("relative_path"),
            F.col("length").alias("size_bytes"),
            "content",
        )

    def _outcome(self, spark: SparkSession, file: Row, largest_bytes: int) -> dict:
        if file.read_error or not file.size_bytes:
            return {"read_error": file.read_error or "The file is empty."}
        if file.size_bytes > largest_bytes:
            return {"read_error": f"The file has more than {largest_bytes} bytes."}
        try:
            return {
                "content": filesystem.read_bytes(
                    spark, f"{self.root}/{file.relative_path}"
                )
            }
        except OSError as error:
            return {"read_error": f"The file can't be read: {error}"}


def scan_files(
    path: str,
    suffix: str,
    folder: RunFolder,
    doc_id: Column | None = None,
    largest_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Read a single file, or all files with ``suffix`` under a folder.

    Returns the columns ``doc_id, relative_path, size_bytes, content, read_error``.
    """
    files = FileListing.of(path, suffix, folder).read(folder, largest_bytes)
    return files.select(
        (id_from_path() if doc_id is None else doc_id).alias("doc_id"), "*"
    )


def filter_readable_files(files: DataFrame, folder: RunFolder) -> DataFrame:
    """Record files with a read error in the ``unreadable_files`` report and return the rest."""
    folder.report(
        "unreadable_files",
        files.filter(F.isnotnull("read_error")).select("relative_path", "read_error"),
    )
    return files.filter(F.isnull("read_error")).drop("read_error")


def read_texts(
    spark: SparkSession,
    path: str,
    doc_id: Column | None = None,
    folder: RunFolder | None = None,
    largest_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Load each readable ``*.txt`` file verbatim into a ``text`` column, replacing invalid UTF-8 with U+FFFD."""
    folder = folder or RunFolder(spark)
    files = filter_readable_files(
        scan_files(path, ".txt", folder, doc_id, largest_bytes), folder
    )
    return files.withColumn(
        "text", F.make_valid_utf8(F.col("content").cast("string"))
    ).drop("content")
