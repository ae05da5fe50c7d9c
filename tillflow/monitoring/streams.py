"""Streaming query status and progress metrics as a row that can be stored or charted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIMESTAMP, build_schema

_TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
PROGRESS_SCHEMA = build_schema(
    stream_id=TEXT,
    is_active=BOOLEAN,
    status=TEXT,
    data_waiting=BOOLEAN,
    error=TEXT,
    batch_no=LONG,
    batch_started_at=TIMESTAMP,
    input_rows=LONG,
    input_rows_per_second=DOUBLE,
    processed_rows_per_second=DOUBLE,
    batch_ms=LONG,
    planning_ms=LONG,
    writing_ms=LONG,
    state_rows=LONG,
    state_bytes=LONG,
    rows_dropped_as_late=LONG,
)


def progress_report(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """Report the status of ``query`` and the throughput, durations and state size of its last micro-batch, if any."""
    status, error = query.status, query.exception()
    metrics = {
        "stream_id": query.id,
        "is_active": query.isActive,
        "status": status["message"],
        "data_waiting": status["isDataAvailable"],
        "error": str(error) if error else None,
    }
    # Skip the progress updates that an idle stream emits without running a batch.
    batches = [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
    if batches:
        # Spark reports 0 state rows when row tracking is disabled, which must not be mistaken for empty state.
        latest = batches[-1]
        tracks_rows = spark.conf.get(_TRACK_STATE_ROWS_CONF, "true").lower() == "true"
        metrics |= {
            "batch_no": latest.batchId,
            "batch_started_at": latest.timestamp,
            "input_rows": latest.numInputRows,
            "input_rows_per_second": latest.inputRowsPerSecond,
            "processed_rows_per_second": latest.processedRowsPerSecond,
            "batch_ms": latest.batchDuration,
            "planning_ms": latest.durationMs.get("queryPlanning"),
            "writing_ms": latest.durationMs["addBatch"],
            "state_rows": (
                sum(state.numRowsTotal for state in latest.stateOperators)
                if tracks_rows
                else None
            ),
            "state_bytes": sum(
                state.memoryUsedBytes for state in latest.stateOperators
            ),
            "rows_dropped_as_late": sum(
                state.numRowsDroppedByWatermark for state in latest.stateOperators
            ),
        }
    return spark.range(0, 1, 1, 1).select(
        *[
            lit(metrics.get(f.name)).cast(f.dataType).alias(f.name)
            for f in PROGRESS_SCHEMA
        ]
    )
