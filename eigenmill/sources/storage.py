"""Checkpoints and job output on any Hadoop-compatible file system.

Storage is append-only: nothing is deleted or overwritten. A job writes to a new numbered run under its output
directory and writes a completion marker last; readers use the latest complete run. A rerun therefore replaces
the result atomically, and a crash leaves the previous result intact.
"""

import json
import logging
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from eigenmill.session import run_concurrently

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
COMPLETE_MARKER = "_COMPLETE"

_RUN_NAME_PATTERN = re.compile(r"run-(\d+)")
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. In local mode it defaults to a path in the warehouse directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_eigenmill"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory so that a lazy result can reuse it without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and have Spark remove its shuffle files immediately instead of at a later garbage collection."""
    conf = df.sparkSession.conf
    # A DataFrame captures this setting at creation, so the session's value can be restored before execution.
    with _CONF_LOCK:
        original_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
    return checkpoint(cleanup_enabled_df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block, such as a multi-pass fit. Lost partitions are recomputed."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


@dataclass(frozen=True)
class Folder:
    """A directory of Parquet tables and small JSON documents."""

    spark: SparkSession
    path: str

    @classmethod
    def for_output(cls, spark: SparkSession, output_dir: str | None) -> Self:
        """Return the folder at `output_dir`, defaulting to a unique path under the shared directory."""
        return cls(
            spark,
            str(output_dir or f"{get_shared_dir(spark)}/eigenmill-{uuid.uuid4().hex}"),
        )

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def child(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new Parquet table and read it back. A small local DataFrame is coalesced into a single file."""
        path = self.child(name).path
        (df.coalesce(1) if df.isLocal() else df).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several new tables concurrently and read them back."""
        return run_concurrently(
            self.spark,
            *(partial(self.write_table, name, df) for name, df in tables.items()),
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.child(name).path)

    def write_document(self, name: str, content: Any) -> None:
        """Write a new JSON document, serializing NumPy arrays as lists."""
        text = json.dumps(content, indent=1, default=lambda value: value.tolist())
        self._write_file(f"{name}.json", text.encode())

    def read_document(self, name: str) -> Any:
        file_system, path = self._locate(f"{self.path}/{name}.json")
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def mark_complete(self) -> None:
        self._write_file(COMPLETE_MARKER, b"")

    def complete_children(self, pattern: str) -> list[Self]:
        """Return the subdirectories that match a glob pattern and have a completion marker, sorted by name."""
        markers = self._glob(f"{pattern}/{COMPLETE_MARKER}")
        return [
            self.child(name)
            for name in sorted(marker.split("/")[-2] for marker in markers)
        ]

    @contextmanager
    def new_run(self) -> Iterator[Self]:
        """Yield a new run directory, and commit it as the latest run if the block exits without an error."""
        matches = (
            _RUN_NAME_PATTERN.fullmatch(path.split("/")[-1])
            for path in self._glob("run-*")
        )
        last_run_number = max((int(match[1]) for match in matches if match), default=0)
        run = self.child(f"run-{last_run_number + 1:08d}")
        yield run
        run.mark_complete()
        log.info("stored %s", run.path)

    def report(self, name: str, content: Any) -> None:
        """Write a new run containing a single JSON document."""
        with self.new_run() as run:
            run.write_document(name, content)

    def runs(self) -> list[Self]:
        """Return all complete runs, oldest first."""
        return self.complete_children("run-*")

    def latest_run(self) -> Self:
        runs = self.runs()
        if not runs:
            raise FileNotFoundError(f"no complete run under {self.path}")
        return runs[-1]

    def _locate(self, location: str):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def _glob(self, pattern: str) -> list[str]:
        file_system, path = self._locate(f"{self.path}/{pattern}")
        return [
            status.getPath().toString() for status in file_system.globStatus(path) or []
        ]

    def _write_file(self, name: str, content: bytes) -> None:
        file_system, path = self._locate(f"{self.path}/{name}")
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
