"""Micro-batch tests for the streaming event jobs. Payloads are synthetic, and some are intentionally malformed."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.building import (
    at,
    bronze_rows,
    event,
    write_bronze,
    send_messages,
    silver_row,
    write_rows,
)
from tests.comparing import assert_rows_equal, values
from tests.crashing import crash_after_move
from tillflow.feeds.events import EVENT_SCHEMA_V2
from tillflow.layers import event_folder, read_events, strict_event_routes
from tillflow.monitoring.streams import progress_report
from tillflow.schemas import BRONZE, SILVER_EVENT
from tillflow.sources.folders import BATCH_BYTES_SETTING, Folder
from tillflow.streaming import events, gold, shoppers
from tillflow.streaming.flows import run_event_flow
from tillflow.streaming.routing import OPEN_FILES_SETTING, read_routes
from tillflow.streaming.runner import NO_DELAY_INTERVAL, DRAIN, run_concurrently, wait

MONDAY = date(2025, 3, 3)
MINUTES_TO_MIDNIGHT = 12 * 60


@pytest.fixture
def start_silver(spark, path):
    def start(interval=DRAIN, **options):
        locations = map(path, ("bronze", "silver", "quarantine", "checkpoint"))
        return events.start_silver(spark, *locations, interval=interval, **options)

    return start


@pytest.fixture
def start_audited(spark, path):
    locations = list(
        map(path, ("topic", "silver", "quarantine", "audit", "checkpoint"))
    )
    return partial(events.start_audited_silver, spark, *locations, interval=DRAIN)


@pytest.fixture
def written(monkeypatch):
    """Capture the optimized plan of the latest write to each folder, keyed by folder name."""
    plans, original_stage = {}, Folder._stage

    def stage_spy(folder, df):
        plans[Path(folder.path).name] = (
            df._jdf.queryExecution().optimizedPlan().toString()
        )
        return original_stage(folder, df)

    monkeypatch.setattr(Folder, "_stage", stage_spy)
    return plans


def ids(spark, folder: str) -> list:
    return values(event_folder(spark, folder).read(), "event_id")


def test_silver_drops_duplicate_and_late_events_across_restarts(
    spark, path, start_silver
):
    epoch_event = event("reset", event_time="1970-01-01T00:00:00Z")
    batches = [
        [event("a"), event("a"), event("a", 1), event("untimed", None), epoch_event],
        [event("c", 20), event("a"), event("untimed", None)],
        [
            event("late", 5),
            event("on the edge", 18),
            event("d", 19),
            event("untimed", None),
            epoch_event,
        ],
    ]
    for batch in batches:
        write_bronze(path("bronze"), *batch)
        wait(start_silver())
    assert ids(spark, path("silver")) == ["a", "a", "c", "d", "reset", "untimed"]
    assert event_folder(spark, path("quarantine")).is_bare()


@pytest.mark.parametrize(("counting", "state_rows"), [(None, 2), ("false", None)])
def test_state_row_count_is_reported_or_null_when_tracking_is_disabled(
    spark, path, start_silver, counting, state_rows
):
    conf_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    write_bronze(path("bronze"), event("a"), event("a"), event("b"))
    if counting:
        spark.conf.set(conf_key, counting)
    try:
        wait(query := start_silver())
        assert progress_report(spark, query).first().state_rows == state_rows
    finally:
        spark.conf.unset(conf_key)


def test_silver_schema_evolution_preserves_dedup_state_and_files(
    spark, path, start_silver
):
    v2_fields = {
        "channel": "app",
        "gift": True,
        "coupons": ["A", "B"],
        "referrer": {"user_id": 9, "amount": 1.5},
    }
    write_bronze(path("bronze"), event("old", **v2_fields))
    wait(start_silver(lateness_seconds=None))
    old_files = event_folder(spark, path("silver")).file_sizes()
    second_batch = [
        event("old", **v2_fields),
        event("new", **v2_fields),
        event("plain"),
        event("mistyped", channel=7, gift="true", coupons=["A", 1], referrer=[9]),
        event("partly", coupons=[], referrer={"user_id": "9", "amount": 2}),
        event("quoted", coupons="A", referrer={"user_id": 9, "amount": "NaN"}),
    ]
    write_bronze(path("bronze"), *second_batch)
    wait(start_silver(lateness_seconds=None, schema=EVENT_SCHEMA_V2))
    expected = [
        ("old", 1, None, None, None, None),
        ("new", 2, *v2_fields.values()),
        ("plain", 2, None, None, None, None),
        ("mistyped", 2, "7", None, None, None),
        ("partly", 2, None, None, [], {"user_id": None, "amount": 2.0}),
        ("quoted", 2, None, None, None, {"user_id": 9, "amount": None}),
    ]
    silver_df = read_events(spark, path("silver"), EVENT_SCHEMA_V2)
    assert_rows_equal(
        silver_df.select("event_id", "schema_version", *v2_fields), expected
    )
    assert old_files.items() < event_folder(spark, path("silver")).file_sizes().items()


def test_deduplication_keeps_first_record_even_if_invalid(spark, path, start_silver):
    write_bronze(
        path("bronze"),
        event("a", amount=-1),
        event("a"),
        event("b", amount=None),
        event("b"),
        "{",
        None,
    )
    wait(start_silver())
    assert (ids(spark, path("silver")), ids(spark, path("quarantine"))) == (
        [],
        ["a", None],
    )


@pytest.mark.parametrize("last_write", ["quarantine", "silver"])
def test_batch_is_written_exactly_once_after_crash(
    spark, path, start_silver, last_write
):
    def inject_failure(outcome, *_):
        if outcome == last_write:
            raise RuntimeError("staged crash")

    write_bronze(path("bronze"), event("good"), event("bad", amount=-1))
    with pytest.raises(StreamingQueryException, match="staged crash"):
        wait(start_silver(on_written=inject_failure))
    write_bronze(path("bronze"), event("good"), event("next"))
    wait(start_silver())
    assert (ids(spark, path("silver")), ids(spark, path("quarantine"))) == (
        ["good", "next"],
        ["bad"],
    )


def test_batch_is_recomputed_consistently_after_cache_eviction(
    spark, path, start_silver
):
    for batch in ([event("a"), event("bad", amount=-1)], [event("a"), event("b")]):
        write_bronze(path("bronze"), *batch)
        wait(start_silver(on_written=lambda *_: spark.catalog.clearCache()))
    assert (ids(spark, path("silver")), ids(spark, path("quarantine"))) == (
        ["a", "b"],
        ["bad"],
    )


def test_task_failure_fails_stream_and_writes_nothing(spark, path, start_silver):
    write_bronze(path("bronze"), event())
    Path(path("bronze"), "damaged.parquet").write_text(
        "made up, and no Parquet on purpose"
    )
    with pytest.raises(StreamingQueryException, match="damaged.parquet"):
        wait(start_silver())
    assert event_folder(spark, path("silver")).is_bare()


def test_startup_failure_stops_all_streams(spark, path, start_silver):
    write_bronze(path("bronze"), event())
    start_failing_query = partial(
        gold.start_daily_revenue,
        spark,
        path("mistyped"),
        path("gold"),
        path("progress"),
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_concurrently(partial(start_silver, NO_DELAY_INTERVAL), start_failing_query)
    assert not spark.streams.active


def test_event_flow_resumes_from_checkpoint(spark, path):
    for batch in (
        [event("a"), event("v", event_type="view", amount=0.5)],
        [event("a"), event("b", 1, session_id=71)],
    ):
        send_messages(path("topic"), *batch)
        run_event_flow(spark, path("topic"), path("lake"), DRAIN)
    assert_rows_equal(
        spark.read.parquet(path("lake/gold/daily_revenue")), [(MONDAY, 2, 20.0)]
    )
    assert_rows_equal(
        spark.read.parquet(path("lake/gold/product_metrics")),
        [("P1", 3, 1, 0, 2, 20.5)],
    )
    assert_rows_equal(
        spark.read.parquet(path("lake/gold/user_metrics")), [(7, 3, 2, 20.5)]
    )


def test_streams_can_start_with_empty_input(spark, path, start_silver):
    Folder(spark, path("bronze")).create()
    queries = [start_silver(NO_DELAY_INTERVAL)]
    try:
        queries.append(
            gold.start_daily_revenue(
                spark, path("silver"), path("gold"), path("progress"), NO_DELAY_INTERVAL
            )
        )
        write_bronze(path("bronze"), event("a"), event("untimed", None))
        for query in queries:
            # The first call may return based on a file listing that started before the rows were written.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows_equal(
        spark.read.parquet(path("gold")), [(MONDAY, 1, 10.0), (None, 1, 10.0)]
    )


def test_batch_size_limit_splits_backlog(spark, path):
    for minute in range(3):
        write_rows(path("silver"), SILVER_EVENT, [silver_row("purchase", minute)])
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    try:
        wait(
            query := gold.start_daily_revenue(
                spark, path("silver"), path("gold"), path("checkpoint"), DRAIN
            )
        )
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    assert query.lastProgress.batchId == 2
    assert_rows_equal(spark.read.parquet(path("gold")), [(MONDAY, 3, 30.0)])


def test_audit_and_late_capture_are_consistent_across_restarts(spark, path):
    batches = [
        [
            event("a", 10, event_time="2025-03-03T12:10:00.000999Z"),
            event("b", 9),
            event("b", 9),
            "{",
        ],
        [],
        [
            event("edge", 8),
            event("b", 9),
            event("c", 8.001),
            event("no amount", 9, amount=None),
            "[]",
        ],
    ]
    for batch in batches:
        send_messages(path("topic"), *batch)
        locations = map(
            path, ("topic", "silver", "quarantine", "audit", "audit checkpoint")
        )
        wait(
            events.start_audited_silver(spark, *locations, interval=DRAIN),
            events.start_late_capture(
                spark,
                path("topic"),
                path("late"),
                path("late checkpoint"),
                interval=DRAIN,
            ),
        )
    count_columns = [
        "input_rows",
        *[f"{outcome}_rows" for outcome in events.AUDITED_OUTCOMES],
    ]
    assert_rows_equal(
        spark.read.parquet(path("audit")).select(count_columns),
        [(4, 0, 1, 2, 1, 0), (5, 1, 2, 1, 0, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(path("late")).select("raw_event", "cutoff_time"),
        [(event("edge", 8), at(8))],
    )
    assert ids(spark, path("silver")) == ["a", "b", "c"]


def test_audit_write_does_not_rescan_batch(spark, path, start_audited, written):
    send_messages(path("topic"), event("a"), event("a"))
    wait(start_audited())
    assert (
        "InMemoryRelation" in written["silver"]
        and "InMemoryRelation" not in written["audit"]
    )
    assert "quarantine" not in written
    assert_rows_equal(
        spark.read.parquet(path("audit")).select(
            "input_rows", "duplicate_rows", "silver_rows"
        ),
        [(2, 1, 1)],
    )


@pytest.mark.parametrize(
    "last_move", ["silver/_writes/done", "audit/_writes/pending", "audit/_writes/done"]
)
def test_replayed_batch_with_null_fields_is_audited_exactly_once(
    spark, path, start_audited, last_move
):
    null_time_event = event("untimed", None)
    tuesday = at(MINUTES_TO_MIDNIGHT)
    messages = [
        (null_time_event, 0, 1, at()),
        (None, 0, 2, at()),
        (null_time_event, 1, 1, at()),
        ("", 0, 3, tuesday),
    ]
    messages.append((event("b", None), None, None, None))
    write_rows(
        path("topic"),
        BRONZE,
        [(payload, "feed", *metadata) for payload, *metadata in messages],
    )
    with crash_after_move(last_move):
        wait(start_audited())
    wait(start_audited())
    expected = [
        (0, MONDAY, 0, 1, 2, 2, 0, 0, 1, 1, 0),
        (0, MONDAY, 1, 1, 1, 1, 0, 1, 0, 0, 0),
        (0, tuesday.date(), 0, 3, 3, 1, 0, 1, 0, 0, 0),
        (0, None, None, None, None, 1, 0, 0, 1, 0, 0),
    ]
    assert_rows_equal(spark.read.parquet(path("audit")), expected)
    assert len(Folder(spark, path("audit")).file_sizes()) == 1
    assert (ids(spark, path("silver")), ids(spark, path("quarantine"))) == (
        ["b", "untimed"],
        [None],
    )


def test_strict_routing_reads_each_message_once(spark, path):
    send_messages(path("topic"), event("a", amount=-1), event("a"), event("a"))
    wait(
        query := events.start_strict_events(
            spark, path("topic"), path("events"), path("checkpoint"), DRAIN
        )
    )
    assert query.lastProgress.numInputRows == 3
    assert ids(spark, path("events/silver")) == ["a"]


def test_strict_routing_shuffles_once_per_sink(spark, path, written):
    send_messages(
        path("topic"),
        *[event("a"), event("untimed", None), event(None), None] * 2,
        event("b", MINUTES_TO_MIDNIGHT),
        "",
    )
    wait(
        events.start_strict_events(
            spark, path("topic"), path("events"), path("checkpoint"), DRAIN
        )
    )
    routes = strict_event_routes(spark, path("events"))
    expected = [
        ("silver", "a", MONDAY),
        ("silver", "b", at(MINUTES_TO_MIDNIGHT).date()),
        *[("silver", "untimed", None)] * 2,
        ("duplicate", "a", None),
        *[("quarantine", None, None)] * 5,
    ]
    assert_rows_equal(
        read_routes(routes).select("outcome", "event_id", "event_date"), expected
    )
    assert len(routes["silver"].file_sizes()) == 3
    assert [written[outcome].count("RebalancePartitions") for outcome in routes] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(("chosen", "used"), [(None, "8"), ("0", "0")])
def test_multi_date_batch_writes_one_file_per_partition_and_restores_conf(
    spark, path, monkeypatch, chosen, used
):
    observed_settings = []
    original_stage = Folder._stage

    def stage_spy(folder, df):
        observed_settings.append(spark.conf.get(OPEN_FILES_SETTING))
        return original_stage(folder, df)

    monkeypatch.setattr(Folder, "_stage", stage_spy)
    send_messages(
        path("topic"), *[event(f"e{n}", n % 20 * 24 * 60) for n in range(100)]
    )
    if chosen:
        spark.conf.set(OPEN_FILES_SETTING, chosen)
    try:
        wait(
            events.start_strict_events(
                spark, path("topic"), path("events"), path("checkpoint"), DRAIN
            )
        )
        assert (observed_settings, spark.conf.get(OPEN_FILES_SETTING, None)) == (
            [used],
            chosen,
        )
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)
    silver = strict_event_routes(spark, path("events"))["silver"]
    assert (silver.read().count(), len(silver.file_sizes())) == (100, 20)


def test_small_batch_writes_one_file_per_sink(spark, path):
    send_messages(path("topic"), *[event(f"e{n % 20}") for n in range(40)], *["{"] * 20)
    wait(
        events.start_strict_events(
            spark, path("topic"), path("events"), path("checkpoint"), DRAIN
        )
    )
    assert [
        len(folder.file_sizes())
        for folder in strict_event_routes(spark, path("events")).values()
    ] == [1, 1, 1]


def test_bronze_replay_handles_messages_ingested_twice(spark, path):
    write_rows(path("bronze"), BRONZE, bronze_rows(event("a"), "{") * 2)
    wait(
        events.start_strict_events(
            spark, path("bronze"), path("events"), path("checkpoint"), DRAIN
        )
    )
    outcomes = values(
        read_routes(strict_event_routes(spark, path("events"))), "outcome"
    )
    assert outcomes == ["duplicate", "quarantine", "quarantine", "silver"]


def test_late_event_merges_sessions_across_midnight(spark, path):
    def ingest_and_read_sessions(*minutes):
        write_rows(
            path("silver"),
            SILVER_EVENT,
            [
                silver_row("purchase", MINUTES_TO_MIDNIGHT + minute)
                for minute in minutes
            ],
        )
        wait(
            shoppers.start_sessions(
                spark, path("silver"), path("sessions"), path("checkpoint")
            )
        )
        return shoppers.read_sessions(spark, path("sessions"))

    assert ingest_and_read_sessions(-30, 30).count() == 2
    assert_rows_equal(
        ingest_and_read_sessions(0),
        [(7, at(MINUTES_TO_MIDNIGHT - 30), at(MINUTES_TO_MIDNIGHT + 30), 3, 3, 30.0)],
    )


def test_sessions_extend_at_min_and_max_dates(spark, path):
    for minute in (0, 1):
        times = datetime(1, 1, 1, 0, minute), datetime(9999, 12, 31, 23, 58 + minute)
        write_rows(
            path("silver"),
            SILVER_EVENT,
            [("e", 7, 70, time, "view", "P1", 1.0, None) for time in times],
        )
        wait(
            shoppers.start_sessions(
                spark, path("silver"), path("sessions"), path("checkpoint")
            )
        )
    assert values(shoppers.read_sessions(spark, path("sessions")), "total_events") == [
        2,
        2,
    ]


def test_cart_is_abandoned_after_timeout_and_retracted_by_late_purchase(spark, path):
    def ingest_and_count_abandoned(event_type, minutes):
        write_rows(
            path("silver"),
            SILVER_EVENT,
            [silver_row(event_type, MINUTES_TO_MIDNIGHT + minutes)],
        )
        wait(
            shoppers.start_abandoned_carts(
                spark, path("silver"), path("carts"), path("checkpoint")
            )
        )
        return shoppers.read_abandoned_carts(spark, path("carts")).count()

    assert ingest_and_count_abandoned("add_to_cart", -10) == 0
    assert ingest_and_count_abandoned("view", 5000) == 1
    assert ingest_and_count_abandoned("purchase", 50) == 0
