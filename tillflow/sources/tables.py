"""Named tables in the session's catalog."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillflow.operators.columns import empty_dataframe
from tillflow.schemas import build_schema
from tillflow.sources.files import HadoopFileSystem
from tillflow.sources.folders import Folder, file_stream_reader

_TABLE_NAME_PATTERN = re.compile(r"(?:((?:\w+\.)?\w+)\.)?(\w+)", re.ASCII)
_GENERATION_PATTERN = re.compile(r"v(\d+)")
# Self-describing file formats with no transaction log.
_FILE_FORMATS = ("parquet", "orc", "avro")


class Table:
    """A catalog table, named ``[[catalog.]database.]name``, with additive schema evolution.

    A table created by this class stores its files in ``<database location>/<name>/v<generation>``, and the stream
    that writes to it uses the same generation in its checkpoint path. Starting a new generation therefore resets
    both data and checkpoint atomically, without deleting anything. If the catalog entry is lost, the table is
    re-registered from its files.

    A table created elsewhere is read and appended to in its own format, but never dropped or rewritten.
    """

    def __init__(self, spark: SparkSession, name: str):
        name_match = _TABLE_NAME_PATTERN.fullmatch(name)
        if not name_match:
            raise ValueError(f"{name!r} is not a table name")
        database = spark.catalog.getDatabase(
            name_match[1] or spark.catalog.currentDatabase()
        )
        self.spark = spark
        self.name = f"{database.catalog}.{database.name}.{name_match[2]}".lower()
        self._resets = f"{database.locationUri.rstrip('/')}/_resets"
        self._root = f"{database.locationUri.rstrip('/')}/{name_match[2].lower()}"
        self._files = HadoopFileSystem(spark, self._root)
        generations = [
            int(m[1])
            for m in map(_GENERATION_PATTERN.fullmatch, self._files.names(self._root))
            if m
        ]
        reset_markers = [
            self._files.read_json(f"{self._resets}/{file}")
            for file in self._files.names(self._resets)
        ]
        self._generation = max(
            [1, *generations, *(marker.get(self.name, 1) for marker in reset_markers)]
        )

    @property
    def location(self) -> str:
        return f"{self._root}/v{self._generation}"

    def checkpoint(self, checkpoint_root: str) -> str:
        """Return the checkpoint location under ``checkpoint_root`` for the stream that writes to this table."""
        return f"{checkpoint_root.rstrip('/')}/{self.name}/v{self._generation}"

    def read(self) -> DataFrame:
        self._find()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def stream(self, in_parts: bool = False) -> DataFrame:
        self._find()
        return file_stream_reader(self.spark, in_parts).table(self.name)

    def folder(self) -> Folder | None:
        """Return the table's data folder, or None if it is partitioned, bucketed or has its own transaction log."""
        self._find()
        metadata = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        }
        file_format = metadata.get("Provider", "").lower()
        if file_format not in _FILE_FORMATS or metadata.keys() & {
            "# Partition Information",
            "Num Buckets",
        }:
            return None
        return Folder(self.spark, metadata["Location"], file_format=file_format)

    def rewrites(self) -> list[str]:
        """Return the IDs of writes that replaced existing rows."""
        return folder.rewrites() if (folder := self.folder()) else []

    def superseded(self, checkpoint_root: str | None = None) -> list[str]:
        """Return the directories of replaced files, old generations and their checkpoints under ``checkpoint_root``."""
        roots = [
            self._root,
            *(
                [self.checkpoint(checkpoint_root).rpartition("/")[0]]
                if checkpoint_root
                else []
            ),
        ]
        old_paths = [
            f"{root}/v{generation}"
            for root in roots
            for generation in range(1, self._generation)
        ]
        archive_dirs = Folder(self.spark, self.location).superseded()
        return [
            path
            for path in old_paths
            if HadoopFileSystem(self.spark, path).exists(path)
        ] + archive_dirs

    def accept(self, schema: StructType, file_format: str = "parquet") -> "Table":
        """Create the table in ``file_format``, or add any missing columns. New columns are null for existing rows."""
        if not self._find():
            self._register(schema, file_format)
            return self
        existing_types = {
            field.name.lower(): field.dataType
            for field in self.spark.table(self.name).schema
        }
        for field in schema:
            if field.name.lower() not in existing_types:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS (`{field.name}` {field.dataType.simpleString()})"
                )
            elif field.dataType != existing_types[field.name.lower()]:
                actual = existing_types[field.name.lower()].simpleString()
                expected = field.dataType.simpleString()
                raise TypeError(
                    f"{self.name}.{field.name} is {actual}, not {expected}; change its type first"
                )
        return self

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append ``df`` once per ``write_id``, matching columns by name.

        Tables without a :meth:`folder` use Spark's own writer, with the ID passed as Delta Lake's ``txnAppId``.
        Other formats ignore that option, so retrying such a write after a crash duplicates its rows.
        """
        if folder := self.accept(df.schema).folder():
            folder.append(df, write_id)
        else:
            aligned_df = empty_dataframe(self.spark, self.read().schema).unionByName(
                df, allowMissingColumns=True
            )
            aligned_df.write.options(
                txnAppId=write_id or uuid.uuid4().hex, txnVersion=0
            ).insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._insist_own()
        self.accept(df.schema)._own_folder().replace(df)
        self.spark.catalog.refreshTable(self.name)

    def change_type(self, column: str, data_type: str) -> None:
        """Cast ``column`` to ``data_type``. The data files embed their schema, so they are rewritten.

        If interrupted, rerun to complete the change.
        """

        def cast_column(df: DataFrame) -> DataFrame:
            return (
                df.withColumn(column, col(column).cast(data_type))
                if column in df.columns
                else df
            )

        Folder(self.spark, self.location).finish_interrupted()
        self._insist_own()
        folder = self._own_folder()
        table_schema = self.spark.table(self.name).schema
        if column not in table_schema.names:
            raise KeyError(f"{self.name} has no column {column!r}")
        if not folder.is_bare():
            folder.replace(cast_column(folder.read()))
        self.spark.sql(f"DROP TABLE {self.name}")
        self._register(
            cast_column(empty_dataframe(self.spark, table_schema)).schema,
            folder.file_format,
        )

    def reset(self, together_with: Sequence["Table"] = ()) -> None:
        """Drop the table and reset its checkpoint, whether or not they exist. Old generations remain in storage.

        A single marker file starts the next generation, so tables in the same database can be reset atomically.
        """
        tables = [self, *together_with]
        if any(table._resets != self._resets for table in tables):
            raise ValueError("only tables of one database can be reset together")
        for table in tables:
            table._insist_own()
        next_generations = {table.name: table._generation + 1 for table in tables}
        self._files.create_json(f"{self._resets}/{uuid.uuid4().hex}", next_generations)
        for table in tables:
            table._generation += 1
            table._find()

    def _find(self) -> bool:
        """Sync the catalog with the current generation and return whether the table exists."""
        if self.spark.catalog.tableExists(self.name):
            registered_generation = self._registered_generation()
            if (
                registered_generation is None
                or registered_generation >= self._generation
            ):
                return True
            self.spark.sql(f"DROP TABLE {self.name}")
        if not (files := self._files.names(self.location)):
            return False
        file_format = files[0].rpartition(".")[2]
        self._register(
            Folder(self.spark, self.location, file_format=file_format).read().schema,
            file_format,
        )
        return True

    def _register(self, schema: StructType, file_format: str) -> None:
        self._files.make_folder(self.location)
        self.spark.catalog.createTable(
            self.name,
            self.location,
            file_format,
            build_schema(schema),
            description=self.location,
        )

    def _registered_generation(self) -> int | None:
        """Return the generation recorded in the catalog, or None if the table was created elsewhere."""
        root, _, generation = (
            self.spark.catalog.getTable(self.name).description or ""
        ).rpartition("/v")
        return int(generation) if root == self._root else None

    def _insist_own(self) -> None:
        if self._find() and self._registered_generation() is None:
            raise ValueError(
                f"{self.name} exists but does not keep its files in {self.location}"
            )

    def _own_folder(self) -> Folder:
        if not (folder := self.folder()):
            raise ValueError(
                f"{self.name} has a format that must be rewritten with its own tools"
            )
        return folder


def open_dataset(
    spark: SparkSession, source: str, schema: StructType
) -> Folder | Table:
    """Open ``source`` as a Parquet file or directory if it contains a slash, otherwise as a catalog table."""
    return (
        Folder(spark, source, schema).existing()
        if "/" in source
        else Table(spark, source)
    )
