"""Maintenance jobs for silver event folders.

Backfill and compaction rewrite existing rows to new files. The gold jobs then stop rather than double-count those
rows; restart them from fresh checkpoints.
"""

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, struct, when

from tillflow.feeds.events import (
    EVENT_KEY,
    deduplicate_events,
    parse_events,
    repair_events,
    silver_events,
    is_valid_event,
)
from tillflow.feeds.messages import MESSAGE_ID
from tillflow.functions.times import utc_date
from tillflow.layers import event_folder, repaired_events_folder, strict_event_routes
from tillflow.operators.columns import null_safe_anti_join
from tillflow.schemas import BRONZE, DATE, TEXT, build_schema
from tillflow.sources.files import HadoopFileSystem
from tillflow.sources.folders import Folder, fingerprint_files
from tillflow.sources.scratch import Scratch, materialize

FILE_BYTES = 128 * 1024 * 1024
_DATES_PER_BATCH = 8


def backfill_days(
    spark: SparkSession, bronze: str, silver: str, first: date, last: date
) -> None:
    """Rebuild the date partitions from ``first`` to ``last`` from bronze, leaving other partitions untouched.

    Events can arrive arbitrarily late, so an index table inside the silver folder maps bronze files to event dates.
    A backfill reads only the files for its date range and any files that have not been indexed yet.
    """
    days = _days_between(first, last)
    in_range = col("event_date").between(first, last)
    source = Folder(spark, bronze, BRONZE).existing()
    index = Folder(
        spark,
        f"{silver}/_bronze_dates/{fingerprint_files([source.path])}",
        build_schema(file=TEXT, event_date=DATE),
    )
    index.finish_interrupted()
    if unindexed := source.file_sizes().keys() - _collect_distinct(
        index.read().select("file")
    ):
        messages = source.read_files(unindexed).select(
            source.file_of_row().alias("file"), "raw_event"
        )
        index.append(parse_events(messages).select("file", "event_date").distinct())
    # Duplicates share the same event time, so other dates can be filtered out before the deduplication shuffle.
    events = parse_events(
        source.read_files(
            _collect_distinct(index.read().filter(in_range).select("file"))
        )
    ).filter(in_range)
    event_folder(spark, silver).rewrite(lambda _: silver_events(events), days)


def merge_bronze(spark: SparkSession, bronze: str, silver: str) -> None:
    """Insert the valid events from a bronze folder that are not yet in silver."""
    events = parse_events(Folder(spark, bronze, BRONZE).existing().read())
    insert_new_events(event_folder(spark, silver), silver_events(events))


def insert_new_events(silver: Folder, events: DataFrame) -> None:
    """Append the ``events`` whose id and time are not yet in ``silver``, scanning only the relevant partitions."""
    with Scratch(silver.spark) as scratch:
        events = scratch.keep(events)
        with _stored_keys(silver, _distinct_event_dates(events)) as existing_keys:
            silver.append(_filter_new_events(events, existing_keys))


def compact_silver(
    spark: SparkSession,
    silver: str,
    first: date | None = None,
    last: date | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Compact all date partitions, or those from ``first`` to ``last``, into files of about ``file_bytes``.

    Exact duplicate rows are dropped, and columns outside the silver schema are preserved. Each partition is
    committed independently and skipped if its files are unchanged since its last compaction.
    """
    if (first is None) != (last is None):
        raise ValueError("give both the first and the last date, or neither")
    folder = event_folder(spark, silver).existing()
    fs = HadoopFileSystem(spark, silver)
    folder.finish_interrupted()

    def get_marker_path(files: Iterable[str]) -> str:
        return f"{folder.path}/_compacted/{file_bytes}-{fingerprint_files(files)}"

    def compact_partition(day: date | str | None) -> None:
        sizes = folder.file_sizes([day])
        if sizes and not fs.exists(get_marker_path(sizes)):
            num_files = math.ceil(sum(sizes.values()) / file_bytes)
            files = folder.as_stored(sizes).rewrite_files(
                list(sizes), lambda df: df.distinct().repartition(num_files)
            )
            fs.make_folder(get_marker_path(files))

    with ThreadPoolExecutor(_DATES_PER_BATCH) as pool:
        list(
            pool.map(
                compact_partition,
                _days_between(first, last) if first else folder.partitions(),
            )
        )


def repair_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Repair quarantined events from a strict split and move them into its silver folder.

    Returns the inserted rows. Events already in silver are not inserted again, and only messages that cannot be
    repaired stay in quarantine.
    """
    silver, duplicates, quarantine = strict_event_routes(spark, target).values()
    quarantine.finish_interrupted()
    # The quarantine is rewritten last, so a retry after a crash sees the same files and derives the same write id.
    write_id = f"repair-{fingerprint_files(quarantine.file_sizes())}"
    with Scratch(spark) as scratch:
        repaired = scratch.keep(
            repair_events(parse_events(quarantine.read()))
            .filter(is_valid_event())
            .drop("raw_event")
        )
        days = _distinct_event_dates(repaired)
        with _stored_keys(silver, days) as existing_keys:
            new_events = materialize(
                _filter_new_events(deduplicate_events(repaired), existing_keys)
            )
        if days:
            duplicates.append(
                null_safe_anti_join(repaired, new_events, MESSAGE_ID), write_id
            )
            repaired_events_folder(spark, target).append(new_events, write_id)
            silver.append(new_events, write_id)
            quarantine.rewrite(
                lambda df: null_safe_anti_join(df, repaired, MESSAGE_ID),
                write_id=write_id,
            )
    return new_events


def _days_between(first: date, last: date) -> list[date]:
    if last < first:
        raise ValueError(f"the last date {last} is before the first, {first}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def _distinct_event_dates(events: DataFrame) -> set[str | None]:
    """Return the distinct dates of ``events`` as strings, with None for a null event time."""
    return _collect_distinct(events.select(utc_date("event_time").cast("string")))


def _filter_new_events(events: DataFrame, existing_keys: DataFrame) -> DataFrame:
    # Silver may hold any number of duplicates of a key, so deduplicate first to avoid a skewed join.
    return null_safe_anti_join(events, existing_keys.distinct(), EVENT_KEY)


@contextmanager
def _stored_keys(silver: Folder, days: set[str | None]) -> Iterator[DataFrame]:
    """Yield the keys from all partitions that may hold events for ``days``. The block must run one query on them.

    This includes partitions with misdated rows, whose event time does not match the partition date. This library
    never writes such rows, but an externally written folder may have them. The folder is scanned once, with ``days``
    checked as part of the block's query. Delete the cached result, ``_misdated.json``, after adding more such rows.
    """
    silver.finish_interrupted()
    fs = HadoopFileSystem(silver.spark, silver.path)
    cache_path = f"{silver.path}/_misdated.json"
    if fs.exists(cache_path):
        yield silver.read(days.union(fs.read_json(cache_path))).select(*EVENT_KEY)
        return
    misdated = _misdated_partitions(silver, set(silver.partitions()) - days)
    observation = Observation()
    # Wrap the date in a struct: null is also a partition value, and collect_set would drop it.
    misdated_metric = collect_set(
        when(_is_misdated(), struct(col("event_date").cast("string")))
    ).alias("found")
    yield silver.read(days | misdated).observe(observation, misdated_metric).select(
        *EVENT_KEY
    )
    try:
        misdated |= {day for (day,) in observation.get["found"]}
    except (KeyError, Py4JJavaError):
        # Spark prunes an empty join from the plan, which also removes the observation.
        misdated |= _misdated_partitions(silver, days)
    fs.create_json(cache_path, list(misdated))


def _misdated_partitions(
    silver: Folder, partitions: set[str | None]
) -> set[str | None]:
    """Return the ``partitions`` that contain rows whose event time does not match the partition date."""
    return _collect_distinct(
        silver.read(partitions)
        .filter(_is_misdated())
        .select(col("event_date").cast("string"))
    )


def _is_misdated() -> Column:
    return ~col("event_date").eqNullSafe(utc_date("event_time"))


def _collect_distinct(df: DataFrame) -> set:
    """Collect the distinct values of a single-column DataFrame of dates or file names."""
    return {value for (value,) in df.distinct().collect()}
