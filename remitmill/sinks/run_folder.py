"""The output folder for a run's stage results and reports."""

from __future__ import annotations

import logging
import re
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from remitmill import filesystem

log = logging.getLogger(__name__)

VERSION_PATTERN = re.compile(r"v\d+")
SUCCESS_MARKER = "_SUCCESS"
POINTER_FILE = "_CURRENT"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="remitmill-"))
    return sc.getCheckpointDir()


class RunFolder:
    """Named, versioned outputs under one root, which defaults to a new folder in the cluster's shared folder.

    Rewriting an output creates its next version, such as ``<name>/v00002``, which becomes ``current`` once the write
    completes. Old versions are never deleted, and a failed write leaves the previous version current.
    External consumers can read the name of the current version from ``<name>/_CURRENT``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root.rstrip("/")
            if root
            else f"{get_shared_folder(spark)}/remitmill-{uuid.uuid4().hex}"
        )
        self.seconds: dict[str, float] = {}

    def path(self, name: str) -> str:
        """Return the unversioned path for ``name``, which is stable across runs."""
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> RunFolder:
        """Return a nested ``RunFolder`` for one part of the run."""
        return RunFolder(self.spark, self.path(name))

    def current(self, name: str) -> str | None:
        """Return the path of an output's latest complete version, or ``None`` if there is none."""
        version_paths = (
            f"{self.path(name)}/{version}" for version in reversed(self._versions(name))
        )
        return next(
            (
                path
                for path in version_paths
                if filesystem.exists(self.spark, f"{path}/{SUCCESS_MARKER}")
            ),
            None,
        )

    def write(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new version of an output by calling ``write_fn(path)``, record the duration, and return the path."""
        last_version = max(
            (int(version[1:]) for version in self._versions(name)), default=0
        )
        version = f"v{last_version + 1:05d}"
        path = f"{self.path(name)}/{version}"
        start_time = time.perf_counter()
        write_fn(path)
        filesystem.create_marker(self.spark, f"{path}/{SUCCESS_MARKER}")
        filesystem.write_line(self.spark, f"{self.path(name)}/{POINTER_FILE}", version)
        self.seconds[name] = time.perf_counter() - start_time
        log.info("Wrote %s in %.1f s", path, self.seconds[name])
        return path

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame backed by the written files.

        This truncates the lineage, so neither reuse nor executor loss triggers recomputation.
        """
        return self.spark.read.schema(df.schema).parquet(
            self.write(name, df.write.parquet)
        )

    def save_and_check(
        self, name: str, df: DataFrame, condition: Column
    ) -> tuple[DataFrame, bool]:
        """Like ``save``, but also return whether any row matches ``condition``, as observed during the write."""
        observation = Observation()
        saved_df = self.save(
            name, df.observe(observation, F.count_if(condition).alias("found"))
        )
        return saved_df, observation.get["found"] > 0

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a human-readable report as JSON Lines with explicit nulls, and return a DataFrame backed by it."""
        path = self.write(name, df.write.option("ignoreNullFields", False).json)
        return self.spark.read.schema(df.schema).json(path)

    def _versions(self, name: str) -> list[str]:
        return [
            entry
            for entry in filesystem.list_names(self.spark, self.path(name))
            if VERSION_PATTERN.fullmatch(entry)
        ]
