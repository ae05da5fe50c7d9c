"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections import deque
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import compress
from typing import Any

from pyspark.sql import SparkSession

# Number of per-batch metadata files to retain; matches Spark's default checkpoint retention.
KEPT_NOTES = 100
_MAX_THREADS = 32
_CALLS_PER_THREAD = 8


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_notes: deque[str] = deque()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def names(self, folder: str) -> list[str]:
        """List the entries in ``folder`` that Spark does not treat as hidden. A missing folder yields an empty list."""
        return list(self._visible(folder))

    def sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file under ``folder``, recursively, keyed by relative path."""
        entries = self._visible(folder)
        file_sizes = {
            name: status.getLen() for name, status in entries.items() if status.isFile()
        }
        subfolders = [name for name in entries if name not in file_sizes]
        for name, nested_sizes in zip(
            subfolders,
            _parallel_map(lambda name: self.sizes(f"{folder}/{name}"), subfolders),
        ):
            file_sizes |= {
                f"{name}/{file}": size for file, size in nested_sizes.items()
            }
        return file_sizes

    def count(self, folder: str) -> int:
        """Count the files under ``folder`` recursively, including hidden files."""
        return self._system.getContentSummary(self._path(folder)).getFileCount()

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def move_all(
        self, relative_paths: Collection[str], source: str, target: str
    ) -> None:
        """Move the files at ``relative_paths`` from ``source`` to ``target``, preserving the folder structure."""
        _parallel_map(
            self.make_folder,
            {f"{target}/{posixpath.dirname(file)}" for file in relative_paths},
        )
        _parallel_map(
            lambda file: self.move(f"{source}/{file}", f"{target}/{file}"),
            relative_paths,
        )

    def still_in(self, folder: str, relative_paths: Collection[str]) -> set[str]:
        """Return the subset of ``relative_paths`` that exist under ``folder``."""
        return set(
            compress(
                relative_paths,
                _parallel_map(
                    lambda file: self.exists(f"{folder}/{file}"), relative_paths
                ),
            )
        )

    def remove_own(self, *paths: str) -> None:
        """Recursively delete files or folders. Callers must only pass paths they created during this run."""
        _parallel_map(lambda path: self._system.delete(self._path(path), True), paths)

    def rotate_own(self, note: str) -> None:
        """Track a batch metadata file the caller just created, deleting the oldest once ``KEPT_NOTES`` is exceeded."""
        self._own_notes.append(note)
        if len(self._own_notes) > KEPT_NOTES:
            self.remove_own(self._own_notes.popleft())

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def create_json(self, path: str, value: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(bytearray(json.dumps(value).encode()))
        self.move(temp_path, path)

    def _visible(self, folder: str) -> dict[str, Any]:
        path = self._path(folder)
        if not self._system.exists(path):
            return {}
        entries = {
            status.getPath().getName(): status
            for status in self._system.listStatus(path)
        }
        return {
            name: status
            for name, status in entries.items()
            if not name.startswith(("_", "."))
        }


def _parallel_map(func: Callable[[str], Any], paths: Collection[str]) -> list:
    """Apply ``func`` to each path, using a thread pool for larger inputs because the calls are I/O-bound."""
    if len(paths) <= _CALLS_PER_THREAD:
        return [func(path) for path in paths]
    with ThreadPoolExecutor(
        min(_MAX_THREADS, 1 + len(paths) // _CALLS_PER_THREAD)
    ) as pool:
        return list(pool.map(func, paths))
