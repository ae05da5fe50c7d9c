"""Streaming jobs that consume the payment topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.analytics.payments import (
    PAYMENT_WINDOW_SECONDS,
    update_failure_streaks,
    match_purchases,
)
from tillflow.feeds.events import PURCHASE, is_event_type
from tillflow.feeds.messages import SEND_ORDER, to_bronze
from tillflow.feeds.payments import (
    PAYMENT_KEY,
    parse_payments,
    rejection_reason,
    silver_payments,
)
from tillflow.functions.money import from_cents
from tillflow.functions.times import utc_date
from tillflow.layers import event_folder, payment_routes
from tillflow.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tillflow.sources.folders import Folder
from tillflow.sources.topics import open_topic
from tillflow.sources.upsert import collect_partition_dates, with_next_days
from tillflow.streaming.routing import start_lossless_split
from tillflow.streaming.runner import (
    DEFAULT_INTERVAL,
    DRAIN,
    LARGE_STATE_SETTINGS,
    Batch,
    on_whole_batch,
    start_stream,
)

MIN_STREAK = 3
_BATCHES_PER_CLEARING = 100

_PURCHASE = build_schema(
    event_id=TEXT, user_id=LONG, event_time=TIMESTAMP, amount=DOUBLE
)
_ATTEMPT = build_schema(
    payment_id=TEXT,
    payment_status=TEXT,
    user_id=LONG,
    event_time=TIMESTAMP,
    amount=DOUBLE,
)
VERDICT = build_schema(
    _PURCHASE,
    attempts=LONG,
    match_status=TEXT,
    payment_id=TEXT,
    paid_at=TIMESTAMP,
    day=DATE,
)
STREAK = build_schema(
    user_id=INT,
    first_payment_id=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    failures=LONG,
    failed_cents=DOUBLE,
    recovered=BOOLEAN,
)
_STREAK_VERSION = build_schema(build_schema(version=LONG), STREAK)


def start_silver_payments(
    spark: SparkSession,
    topic: str,
    target: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Route every payment to silver, duplicate or quarantine. Quarantined payments keep their payload."""
    payments = parse_payments(
        to_bronze(open_topic(spark, topic).stream()).drop("topic")
    )
    is_invalid = isnotnull("reason")
    flagged_df = payments.withColumn("reason", rejection_reason()).withColumns(
        {"faulty": is_invalid, "raw_event": when(is_invalid, col("raw_event"))}
    )
    return start_lossless_split(
        flagged_df,
        PAYMENT_KEY,
        SEND_ORDER,
        payment_routes(spark, target),
        checkpoint,
        interval,
    )


def start_purchase_match(
    spark: SparkSession,
    silver: str,
    topic: str,
    target: str,
    checkpoint: str,
    interval: str = DRAIN,
) -> StreamingQuery:
    """Maintain a table of each purchase's payment status: paid, failed or never attempted.

    Either side can arrive arbitrarily late, so no match result is final and a stream-stream join would need
    unbounded state. Instead, payments are stored partitioned by day, and each batch recomputes the daily
    purchase partitions that it can affect.
    """
    matches_table = Folder(spark, target, VERDICT, "day")
    attempts_table = Folder(
        spark, f"{checkpoint}/attempts", build_schema(_ATTEMPT, day=DATE), "day"
    )
    event_date = utc_date("event_time")

    @on_whole_batch
    def match_batch(batch_df: DataFrame, batch: Batch) -> None:
        affected_dates = collect_partition_dates(
            batch_df, event_time=[0, -PAYMENT_WINDOW_SECONDS]
        )
        attempts_table.append(
            batch_df.filter(isnotnull("payment_id")).withColumn("day", event_date),
            batch.write_id,
        )

        def recompute_matches(existing_df: DataFrame) -> DataFrame:
            new_purchases = batch_df.filter(isnull("payment_id")).select(
                *_PURCHASE.names
            )
            candidate_attempts = attempts_table.read(with_next_days(affected_dates))
            return match_purchases(
                existing_df.select(*_PURCHASE.names).union(new_purchases),
                candidate_attempts,
            ).withColumn("day", event_date)

        matches_table.rewrite(recompute_matches, affected_dates, batch.write_id)

    purchases = (
        event_folder(spark, silver)
        .stream()
        .filter(is_event_type(PURCHASE) & isnotnull("event_time"))
    )
    payments = silver_payments(open_topic(spark, topic).stream()).withColumnRenamed(
        "msg_timestamp", "event_time"
    )
    stream_df = purchases.select(*_PURCHASE.names).unionByName(
        payments.select(*_ATTEMPT.names), allowMissingColumns=True
    )
    return start_stream(
        stream_df, match_batch, checkpoint, interval, "update", LARGE_STATE_SETTINGS
    )


def read_verdicts(spark: SparkSession, target: str) -> DataFrame:
    """Return the current payment match result for each purchase."""
    return Folder(spark, target, VERDICT).read().drop("day")


def start_failure_streaks(
    spark: SparkSession,
    topic: str,
    target: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of consecutive payment failures per user. Batches must arrive in time order.

    Each batch updates the streaks of its users and appends, in a single write, the streaks closed by a success that
    meet the minimum length and a new version of each open streak. Superseded versions are removed periodically.
    """
    streaks_table = Folder(spark, target, _STREAK_VERSION, "recovered")
    should_retain = ~col("recovered") | (col("failures") >= MIN_STREAK)

    @on_whole_batch
    def write_streak_updates(payments: DataFrame, batch: Batch) -> None:
        if streaks_table.has_write(batch.write_id):
            return
        if batch.number % _BATCHES_PER_CLEARING == _BATCHES_PER_CLEARING - 1:
            streaks_table.rewrite(_get_open_streaks, [False])
        open_streaks = _get_open_streaks(
            streaks_table.read([False]).join(
                payments.select("user_id").distinct(), "user_id"
            )
        )
        updated_streaks = update_failure_streaks(
            open_streaks.drop("version"), payments
        ).filter(should_retain)
        tombstones = open_streaks.select(
            "user_id", lit(0).alias("failures"), "recovered"
        )
        changes = updated_streaks.unionByName(tombstones, allowMissingColumns=True)
        streaks_table.append(
            changes.withColumn("version", lit(batch.number)), batch.write_id
        )

    stream_df = silver_payments(open_topic(spark, topic).stream())
    return start_stream(
        stream_df,
        write_streak_updates,
        checkpoint,
        interval,
        "update",
        LARGE_STATE_SETTINGS,
    )


def read_failure_streaks(spark: SparkSession, target: str) -> DataFrame:
    """Return the open and closed streaks with three or more failures."""
    streaks_table = Folder(spark, target, _STREAK_VERSION, "recovered")
    streaks = (
        streaks_table.read([True])
        .unionByName(_get_open_streaks(streaks_table.read([False])))
        .drop("version")
    )
    streaks = streaks.filter(col("failures") >= MIN_STREAK).withColumnRenamed(
        "failed_cents", "failed_amount"
    )
    return streaks.withColumn("failed_amount", from_cents(col("failed_amount")))


def _get_open_streaks(versions: DataFrame) -> DataFrame:
    """Return each user's latest version, dropping tombstones (zero failures). Within a batch, an open streak takes precedence."""
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy(desc("version"), desc("failures"))
    )
    return (
        versions.withColumn("age", row_number)
        .filter("age = 1 AND failures > 0")
        .drop("age")
    )
