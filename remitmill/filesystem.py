"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Spark reader options to scan recursively and skip missing or corrupt files.
SCAN_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreMissingFiles": True,
    "ignoreCorruptFiles": True,
}
# Every Py4J call is a round trip, so larger listings are fetched by column instead of by entry.
SMALL_LISTING_THRESHOLD = 12


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def _resolve_for_reading(spark: SparkSession, path: str) -> Iterator[tuple]:
    """Wrap ``_resolve_path`` and re-raise Java exceptions as ``OSError``.

    Local checksums are disabled because they fail on some file names.
    """
    try:
        fs, hadoop_path = _resolve_path(spark, path)
        is_local = is_instance_of(
            spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.LocalFileSystem"
        )
        yield fs.getRawFileSystem() if is_local else fs, hadoop_path
    except Py4JJavaError as error:
        raise OSError(error.java_exception.getMessage()) from error
    except PySparkException as error:
        raise OSError(str(error)) from error


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports it for files under that path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None for a folder or a missing path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _to_java_list(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Convert a Java array to a Java list. Py4J only resolves ``asList`` for ``Object[]``."""
    object_array = spark.sparkContext._gateway.new_array(
        _get_java_class(spark, "java.lang.Object"), len(array)
    )
    _get_java_class(spark, "java.lang.System").arraycopy(
        array, 0, object_array, 0, len(array)
    )
    return _get_java_class(spark, "java.util.Arrays").asList(object_array)


def _map_java_getter(
    spark: SparkSession, items: JavaObject, owner: str, getter: str
) -> JavaObject:
    """Map a getter of the class ``owner`` over a Java list. The loop runs in the JVM."""
    method = _get_java_class(spark, owner)._java_lang_class.getMethod(getter, None)
    handle = (
        _get_java_class(spark, "java.lang.invoke.MethodHandles")
        .publicLookup()
        .unreflect(method)
    )
    operator = _get_java_class(
        spark, "java.util.function.UnaryOperator"
    )._java_lang_class
    values = _get_java_class(spark, "java.util.ArrayList")(items)
    values.replaceAll(
        _get_java_class(
            spark, "java.lang.invoke.MethodHandleProxies"
        ).asInterfaceInstance(operator, handle)
    )
    return values


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, int | None]]:
    """Return ``(name, size)`` for each direct child of a folder. The size is None for subfolders."""
    with _resolve_for_reading(spark, folder) as (fs, hadoop_path):
        statuses = fs.listStatus(hadoop_path)
        if len(statuses) <= SMALL_LISTING_THRESHOLD:
            return [
                (
                    status.getPath().getName(),
                    None if status.isDirectory() else status.getLen(),
                )
                for status in statuses
            ]
        status_list = _to_java_list(spark, statuses)
        paths, folder_flags, sizes = (
            _map_java_getter(
                spark, status_list, "org.apache.hadoop.fs.FileStatus", getter
            )
            for getter in ("getPath", "isDirectory", "getLen")
        )
        names = _map_java_getter(spark, paths, "org.apache.hadoop.fs.Path", "getName")
        columns = (
            _get_java_class(spark, "java.lang.String").join("/", names).split("/"),
            *(json.loads(values.toString()) for values in (folder_flags, sizes)),
        )
        return [
            (name, None if is_folder else size)
            for name, is_folder, size in zip(*columns, strict=True)
        ]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes."""
    with _resolve_for_reading(spark, path) as (fs, hadoop_path), closing(
        fs.open(hadoop_path)
    ) as file:
        return bytes(file.readAllBytes())


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so an interruption can't leave it partially written."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single short line to a file, overwriting any existing content."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(f"{line}\n".encode())
