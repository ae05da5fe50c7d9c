"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import is_local
from tillflow.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scratch: set["Scratch"] = set()
_transient_scratch: ContextVar[list["Scratch"]] = ContextVar("transient scratch")


class Scratch:
    """A temporary directory under ``spark.checkpoint.dir``, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"tillflow_{uuid.uuid4().hex}"
        self.root = f"{_get_checkpoint_dir(spark)}/{self.name}"
        self._has_database = False
        _active_scratch.add(self)
        _transient_scratch.get([]).append(self)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        if self._has_database:
            self.spark.sql(f"DROP DATABASE {self.name} CASCADE")
        HadoopFileSystem(self.spark, self.root).remove_own(self.root)
        _active_scratch.discard(self)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Return a qualified table name in this directory's scratch database, creating the database if needed."""
        location = self.path("tables").replace("'", r"\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION '{location}'"
        )
        self._has_database = True
        return f"{self.name}.{name}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` by writing them to this directory and reading them back.

        This computes them once, truncates their lineage, and gives Spark accurate size statistics for deciding
        whether to broadcast them in a join.
        """
        path = self.path(uuid.uuid4().hex)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with :meth:`Scratch.keep`, retaining the files for a returned DataFrame to read later."""
    return Scratch(rows.sparkSession).keep(rows)


@contextmanager
def transient_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block. Write any results before exiting."""
    created: list[Scratch] = []
    token = _transient_scratch.set(created)
    try:
        yield
    finally:
        _transient_scratch.reset(token)
        for scratch in _active_scratch.intersection(created):
            scratch.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, so that a long job only needs disk space for one at a time."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def clear_scratch() -> None:
    """Delete every scratch directory created by this process. DataFrames that read from them become unusable."""
    for scratch in list(_active_scratch):
        scratch.remove()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return spark.sparkContext.getCheckpointDir()
