"""Checkpoint the stages of a long job as tables, so a failed run can resume after the last completed stage."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.files import HadoopFileSystem
from tillflow.sources.scratch import releasing_shuffles, transient_scratch


class StoredRun:
    """The tables below ``folder``. A folder that was begun from another ``source`` is refused."""

    def __init__(self, spark: SparkSession, folder: str, source: str):
        self._spark = spark
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)
        metadata_path = f"{folder}/_source.json"
        if not self._files.exists(metadata_path):
            if self._files.names(folder):
                raise ValueError(f"{folder} holds files that no earlier run wrote")
            self._files.create_json(metadata_path, source)
        if (stored_source := self._files.read_json(metadata_path)) != source:
            raise ValueError(
                f"{folder} was begun from {stored_source}, not from {source}"
            )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read table ``name``, building it if missing. Output is staged and moved into place only once complete."""
        path = f"{self._folder}/{name}"
        if not self._files.exists(path):
            staging_path = f"{self._folder}/_draft_{uuid.uuid4().hex}"
            with releasing_shuffles(self._spark), transient_scratch():
                build().write.parquet(staging_path)
            self._files.move(staging_path, path)
        return self._spark.read.parquet(path)
