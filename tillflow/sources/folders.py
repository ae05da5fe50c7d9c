"""Parquet directories with idempotent writes, so a job can retry after a crash without duplicating or losing rows."""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, url_decode
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillflow.operators.columns import conform_to_schema, empty_dataframe
from tillflow.schemas import build_schema
from tillflow.sources.files import HadoopFileSystem

BATCH_BYTES_SETTING = "spark.tillflow.maxBytesPerBatch"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def file_stream_reader(spark: SparkSession, in_parts: bool) -> DataStreamReader:
    """Return a stream reader, limiting micro-batches to ``spark.tillflow.maxBytesPerBatch`` if ``in_parts`` is set.

    Without a limit, each batch reads all pending files. Limited batches follow file order, not row order, so only
    jobs whose result is independent of batch order may set ``in_parts``. Jobs that deduplicate by first occurrence
    or drop late rows must process their backlog in a single batch.
    """
    batch_bytes = in_parts and spark.conf.get(BATCH_BYTES_SETTING, None)
    return (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if batch_bytes
        else spark.readStream
    )


def fingerprint_files(files: Iterable[str]) -> str:
    """Hash a set of file paths. Files are immutable, so the hash also identifies their contents."""
    return hashlib.sha256(" ".join(sorted(files)).encode()).hexdigest()


class Folder:
    """A directory of Parquet or other files, optionally partitioned by one date, integer or boolean column.

    Spark first writes new rows to a hidden staging directory. Only then is a manifest recorded under the
    ``write_id`` and the files published. Retrying a write ID either finishes publishing or is a no-op, so a
    replayed micro-batch is written exactly once and streaming readers see each row in exactly one file.

    Replaced files are deleted only if this instance wrote them. All others are archived under ``_superseded``,
    which nothing depends on, until the storage owner expires them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self._own_files: set[str] = set()
        self._made_directory = False
        self._successor = f"{self.path}.tillflow-replacement"

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read all rows, or only the given partitions. With a declared schema, a missing directory reads as empty."""
        if partitions is not None:
            return self._read(
                [f"{self.path}/{name}" for name in self._partition_folders(partitions)]
            )
        return self._read([self.path] if self.schema is None or self._exists() else [])

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read ``files``, given as the relative paths returned by :meth:`file_sizes`."""
        return self._read([f"{self.path}/{file}" for file in files])

    def file_of_row(self) -> Column:
        """Return the source file of each row read directly from this directory, as a :meth:`file_sizes` path."""
        relative_path = substring_index(
            "_metadata.file_path", "/", -2 if self.partition_by else -1
        )
        return url_decode(F.replace(relative_path, lit("+"), lit("%2B")))

    def as_stored(self, files: Iterable[str]) -> "Folder":
        """Return this folder with the schema inferred from ``files``, so that rewriting them drops no columns."""
        file_schema = (
            Folder(self.spark, self.path, None, self.partition_by, self.file_format)
            .read_files(files)
            .schema
        )
        partition = (
            {self.partition_by: self.schema[self.partition_by].dataType}
            if self.partition_by
            else {}
        )
        return Folder(
            self.spark,
            self.path,
            build_schema(file_schema, **partition),
            self.partition_by,
            self.file_format,
        )

    def stream(self, in_parts: bool = False) -> DataFrame:
        """Stream rows from all existing and future files. See :func:`file_stream_reader` for batching."""
        reader = (
            file_stream_reader(self.spark, in_parts)
            .format(self.file_format)
            .schema(self.schema)
        )
        # File streams require a directory or a glob, so pass a single file as a glob that matches only that file.
        return reader.load(
            re.sub(r"(.)$", r"{\1}", self.path)
            if self._files.is_file(self.path)
            else self.path
        )

    def create(self) -> "Folder":
        """Create the directory if it is missing, so that a stream can start before any data arrives."""
        self._files.make_folder(self.path)
        return self

    def existing(self) -> "Folder":
        """Raise if the path does not exist, so that a mistyped input path is not read as an empty table."""
        if not self._files.exists(self.path):
            raise FileNotFoundError(self.path)
        return self

    def is_bare(self) -> bool:
        """Return True if no data file has been written yet, in which case no schema can be inferred."""
        return not self._files.names(self.path)

    def partitions(self) -> list[str | None]:
        """Return the partition values as strings, with None for the null partition."""
        values = [
            name.removeprefix(f"{self.partition_by}=")
            for name in self._files.names(self.path)
        ]
        return [None if value == _NULL_PARTITION else value for value in values]

    def file_sizes(self, partitions: Iterable | None = None) -> dict[str, int]:
        """Map each data file's relative path to its size in bytes, optionally for the given partitions only."""
        if partitions is None:
            return self._files.sizes(self.path)
        return {
            f"{partition_dir}/{file}": size
            for partition_dir in self._partition_folders(partitions)
            for file, size in self._files.sizes(f"{self.path}/{partition_dir}").items()
        }

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append ``df``, unless ``write_id`` has already been committed."""
        write_id = write_id or uuid.uuid4().hex
        if not self.has_write(write_id):
            self._write(self._clustered(df), [], write_id)

    def replace(self, df: DataFrame) -> None:
        """Overwrite all data with ``df`` by swapping in a new directory.

        Readers see either the old rows or the new ones, never a mix. The path is missing between the two renames.
        """
        self.finish_interrupted()
        staging_dir = self._stage(self._clustered(df))
        replaced = set(self.file_sizes())
        added = set(self._files.sizes(f"{self.path}/{staging_dir}"))
        if replaced - self._own_files:
            self._files.make_folder(self._note("rewrites", uuid.uuid4().hex))
        self._files.move(f"{self.path}/{staging_dir}", self._successor)
        old_dir = self._swap()
        if self._made_directory and replaced <= self._own_files:
            self._files.remove_own(
                *[f"{old_dir}/{file}" for file in (*replaced, "_SUCCESS")]
            )
            if not self._files.count(old_dir):
                self._files.remove_own(old_dir)
        self._own_files, self._made_directory = added, True

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable | None = None,
        write_id: str | None = None,
    ) -> None:
        """Rewrite the given partitions, or all data, by applying ``transform`` to the existing rows.

        Output rows that belong to other partitions are appended to them. New files are published before old ones
        are removed, so no row is ever missing. Only one job may rewrite a directory at a time.
        """
        self.finish_interrupted()
        write_id = write_id or uuid.uuid4().hex
        if self.has_write(write_id):
            return
        replaced = list(self.file_sizes(partitions))
        self._own_files |= self._write(
            self._clustered(transform(self.read_files(replaced))), replaced, write_id
        )

    def rewrite_files(
        self, files: list[str], transform: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        """Rewrite ``files`` like :meth:`rewrite`, keeping the task partitioning of ``transform``. Return the new files.

        Call :meth:`finish_interrupted` before selecting the files. Calls on disjoint files may run concurrently.
        """
        return self._write(
            self._shaped(transform(self.read_files(files))), files, uuid.uuid4().hex
        )

    def has_write(self, write_id: str) -> bool:
        """Return whether ``write_id`` has been committed, first completing the write if a crash interrupted it."""
        if self._files.exists(self._successor):
            self._swap()
        if self._files.exists(self._note("pending", write_id)):
            self._publish(write_id)
        return self._files.exists(self._note("done", write_id))

    def rewrites(self) -> list[str]:
        """Return the IDs of writes that replaced another job's files, whether or not those files still exist."""
        return self._files.names(f"{self.path}/_writes/rewrites")

    def superseded(self) -> list[str]:
        """Return the directories where replaced files are archived."""
        return [
            f"{self.path}/_superseded/{name}"
            for name in self._files.names(f"{self.path}/_superseded")
        ]

    def finish_interrupted(self) -> None:
        """Commit every write that was fully staged before its job stopped."""
        if self._files.exists(self._successor):
            self._swap()
        for write_id in self._files.names(f"{self.path}/_writes/pending"):
            self._publish(write_id)

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    def _exists(self) -> bool:
        """Return whether the directory or its replacement exists, so that it is not read as empty during a swap.

        The path is checked twice because the swap may complete between checks.
        """
        return any(map(self._files.exists, (self.path, self._successor, self.path)))

    def _note(self, status: str, write_id: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", write_id):
            raise ValueError(
                f"a write id consists of letters, digits, '.', '_' and '-', not {write_id!r}"
            )
        return f"{self.path}/_writes/{status}/{write_id}"

    def _partition_folders(self, values: Iterable) -> list[str]:
        requested_dirs = {
            f"{self.partition_by}={_NULL_PARTITION if v is None else str(v).lower()}"
            for v in values
        }
        return sorted(requested_dirs.intersection(self._files.names(self.path)))

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = (
            self.spark.read.schema(self.schema)
            if self.schema
            else self.spark.read.option("mergeSchema", "true")
        )
        return (
            reader if paths == [self.path] else reader.option("basePath", self.path)
        ).load(paths, self.file_format)

    def _shaped(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema) if self.schema else df

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Large partitions are still split across tasks."""
        df = self._shaped(df)
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _stage(self, df: DataFrame) -> str:
        staging_dir = f"_writes/staged/{uuid.uuid4().hex}"
        df.write.save(
            f"{self.path}/{staging_dir}",
            self.file_format,
            partitionBy=self.partition_by,
        )
        return staging_dir

    def _swap(self) -> str:
        """Swap in the replacement directory, resuming any interrupted swap. Return the old directory's archive path."""
        archive_dir = f"_superseded/{uuid.uuid4().hex}"
        if self._files.exists(self.path):
            internal_dirs = self._files.still_in(self.path, ["_writes", "_superseded"])
            self._files.move_all(internal_dirs, self.path, self._successor)
            self._files.make_folder(f"{self._successor}/_superseded")
            self._files.move(self.path, f"{self._successor}/{archive_dir}")
        self._files.move(self._successor, self.path)
        return f"{self.path}/{archive_dir}"

    def _write(self, df: DataFrame, replaced: list[str], write_id: str) -> set[str]:
        staging_dir = self._stage(df)
        self._files.create_json(
            self._note("pending", write_id),
            {"staged": staging_dir, "replaced": replaced},
        )
        added = self._publish(write_id)
        self._files.remove_own(f"{self.path}/{staging_dir}")
        self._files.rotate_own(self._note("done", write_id))
        return added

    def _publish(self, write_id: str) -> set[str]:
        manifest = self._files.read_json(self._note("pending", write_id))
        staging_dir = f"{self.path}/{manifest['staged']}"
        archive_dir = f"{self.path}/_superseded/{write_id}"
        added = set(self._files.sizes(staging_dir))
        replaced = self._files.still_in(self.path, manifest["replaced"])
        if replaced - self._own_files:
            # Record the rewrite first, so that streams can detect it before its files become visible.
            self._files.make_folder(self._note("rewrites", write_id))

        self._files.move_all(added, staging_dir, self.path)
        self._files.move_all(replaced - self._own_files, self.path, archive_dir)
        self._files.remove_own(
            *[f"{self.path}/{file}" for file in replaced & self._own_files]
        )
        self._own_files -= replaced

        self._files.move_all(
            [write_id], f"{self.path}/_writes/pending", f"{self.path}/_writes/done"
        )
        return added
