"""Metadata stored with a stream's checkpoint: the event-time high-water mark and the source rewrites at first start."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.files import HadoopFileSystem
from tillflow.sources.folders import Folder
from tillflow.sources.tables import Table
from tillflow.streaming.runner import Batch, BatchHandler


class HighWaterMark:
    """The maximum value seen so far, persisted per batch in the checkpoint directory so replays are deterministic."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._files = HadoopFileSystem(spark, checkpoint)
        self._folder = f"{checkpoint}/high_water"

    def before(self, batch: Batch) -> int | None:
        """Return the maximum value across all earlier batches."""
        for batch_number in reversed(range(batch.number)):
            if self._files.exists(f"{self._folder}/{batch_number}"):
                return self._files.read_json(f"{self._folder}/{batch_number}")
        return None

    def advance(self, batch: Batch, *values: int | None) -> int | None:
        """Update the high-water mark with this batch's ``values``, then persist and return it."""
        max_value = max(
            (value for value in (self.before(batch), *values) if value is not None),
            default=None,
        )
        if not self._files.exists(mark_path := f"{self._folder}/{batch.number}"):
            self._files.create_json(mark_path, max_value)
            self._files.rotate_own(mark_path)
        return max_value


def with_rewrite_check(
    source: Folder | Table, checkpoint: str, handle: BatchHandler
) -> BatchHandler:
    """Wrap ``handle`` to raise an error if ``source`` has been rewritten since the stream first started.

    A file stream treats every new file as new data, so it would double-count rows after a compaction or backfill.
    """
    fs = HadoopFileSystem(source.spark, checkpoint)
    baseline_path = f"{checkpoint}/earlier_rewrites.json"
    if not fs.exists(baseline_path):
        fs.create_json(baseline_path, source.rewrites())
    baseline_rewrites = set(fs.read_json(baseline_path))

    def check_and_handle(batch_df: DataFrame, batch: Batch) -> None:
        if not baseline_rewrites.issuperset(source.rewrites()):
            raise RuntimeError(
                f"the input was rewritten after {checkpoint} was made; rebuild under a new checkpoint"
            )
        handle(batch_df, batch)

    return check_and_handle
