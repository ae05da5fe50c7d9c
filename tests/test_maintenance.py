"""Idempotency and crash recovery tests for maintenance jobs. Payloads are synthetic, and some are intentionally malformed."""

import shutil
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.building import (
    event,
    create_df,
    write_bronze,
    order,
    payment_payload,
    raw_rows,
    send_messages,
    silver_row,
    write_rows,
)
from tests.comparing import assert_rows_equal, collect_rows, values
from tests.crashing import crash_after_move
from tillflow.layers import event_folder, strict_event_routes
from tillflow.maintenance.erasure import erase_users, erasure_leftovers
from tillflow.maintenance.raw_orders import repair_reloads
from tillflow.maintenance.revenue import refresh_daily_revenue
from tillflow.maintenance.silver import (
    backfill_days,
    compact_silver,
    merge_bronze,
    repair_quarantine,
)
from tillflow.maintenance.sketches import estimate_users, store_user_sketches
from tillflow.maintenance.users import (
    USER_TOTALS_SCHEMA,
    compact_user_totals,
    load_user_totals,
    read_user_totals,
)
from tillflow.schemas import INT, RAW_ORDER, SILVER_EVENT, build_schema
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch
from tillflow.sources.tables import Table
from tillflow.streaming import payments
from tillflow.streaming.events import start_strict_events
from tillflow.streaming.gold import start_daily_revenue
from tillflow.streaming.routing import read_routes
from tillflow.streaming.runner import DRAIN, wait
from tillflow.streaming.shoppers import read_sessions, start_sessions

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))
MINUTES_PER_DAY = 24 * 60
NULL_TIME_EVENT = ("untimed", 7, None, None, "view", None, 1.0, None)


@pytest.fixture
def silver(spark, path):
    return event_folder(spark, path("silver"))


def append_silver_rows(silver, *rows):
    silver.append(create_df(silver.spark, SILVER_EVENT, rows))


def test_backfill_overwrites_only_requested_partitions(spark, path, silver):
    append_silver_rows(
        silver,
        NULL_TIME_EVENT,
        *[silver_row("view", days * MINUTES_PER_DAY) for days in range(3)],
    )
    unaffected_files = silver.file_sizes([MONDAY, None])
    write_bronze(
        path("bronze"),
        event("monday"),
        event("tuesday", MINUTES_PER_DAY),
        event("tuesday", MINUTES_PER_DAY),
        event("no time", None),
    )
    for _ in range(2):
        backfill_days(spark, path("bronze"), silver.path, TUESDAY, WEDNESDAY)
        assert values(silver.read(), "event_id") == ["tuesday", "untimed", "view-7-0"]
    assert silver.file_sizes([MONDAY, None]) == unaffected_files


@pytest.fixture
def opened(monkeypatch):
    """Capture the paths passed to DataFrameReader.load."""
    paths, original_load = [], DataFrameReader.load

    def load_spy(reader, input_paths, *options):
        paths.extend(input_paths)
        return original_load(reader, input_paths, *options)

    monkeypatch.setattr(DataFrameReader, "load", load_spy)
    return paths


def test_backfill_reads_only_new_or_in_range_bronze_files(spark, path, silver, opened):
    def write_bronze_files(*payloads) -> set[str]:
        existing_files = set(Path(path("bronze")).glob("*"))
        write_bronze(path("bronze"), *payloads)
        return set(map(str, set(Path(path("bronze")).glob("*")) - existing_files))

    write_bronze_files(event("monday"))
    tuesday_files = write_bronze_files(
        event("late", MINUTES_PER_DAY), event("wednesday", 2 * MINUTES_PER_DAY)
    )
    backfill_days(spark, path("bronze"), silver.path, MONDAY, MONDAY)
    new_files = write_bronze_files(
        event("later", MINUTES_PER_DAY)
    ) | write_bronze_files(event("thursday", 3 * MINUTES_PER_DAY))
    opened.clear()
    backfill_days(spark, path("bronze"), silver.path, TUESDAY, TUESDAY)
    assert {
        file for file in opened if file.startswith(path("bronze"))
    } == tuesday_files | new_files
    assert values(silver.read(), "event_id") == ["late", "later", "monday"]


def test_merge_reads_only_partitions_with_source_dates_or_misdated_rows(
    spark, path, silver, opened
):
    misdated_row = (*silver_row("view", 5)[:-1], WEDNESDAY)
    append_silver_rows(
        silver,
        NULL_TIME_EVENT,
        silver_row("view", 0),
        silver_row("view", MINUTES_PER_DAY),
        misdated_row,
    )
    write_bronze(path("bronze"), event("view-7-5", 5), event("new"))
    merge_bronze(spark, path("bronze"), silver.path)
    opened.clear()
    merge_bronze(spark, path("bronze"), silver.path)
    scanned_partitions = {
        Path(folder).name for folder in opened if folder.startswith(silver.path)
    }
    assert scanned_partitions == {f"event_date={MONDAY}", f"event_date={WEDNESDAY}"}
    assert silver.read().count() == 5


@pytest.mark.parametrize(
    "also_new", [[], [event("new")]], ids=["nothing added", "one added"]
)
@pytest.mark.parametrize("wrong_date", [MONDAY, None])
def test_later_merge_matches_misdated_rows_in_previously_merged_partitions(
    spark, path, silver, wrong_date, also_new
):
    append_silver_rows(
        silver,
        NULL_TIME_EVENT,
        silver_row("view", 0),
        (*silver_row("view", MINUTES_PER_DAY)[:-1], wrong_date),
    )
    write_bronze(path("first"), event("untimed", None), event("view-7-0"), *also_new)
    merge_bronze(spark, path("first"), silver.path)
    write_bronze(path("second"), event(f"view-7-{MINUTES_PER_DAY}", MINUTES_PER_DAY))
    merge_bronze(spark, path("second"), silver.path)
    assert silver.read().count() == 3 + len(also_new)


def test_compaction_commits_per_partition_and_skips_unchanged_partitions(spark, silver):
    for _ in range(2):
        append_silver_rows(
            silver, silver_row("view", 0), silver_row("view", MINUTES_PER_DAY)
        )
    compact_silver(spark, silver.path)
    compacted_files = silver.file_sizes()
    compact_silver(spark, silver.path)
    assert (silver.file_sizes(), len(silver.rewrites())) == (compacted_files, 2)
    append_silver_rows(silver, silver_row("view", MINUTES_PER_DAY + 1))
    compact_silver(spark, silver.path)
    assert (
        silver.file_sizes().keys() & compacted_files.keys()
        == silver.file_sizes([MONDAY]).keys()
    )
    assert (len(silver.file_sizes()), silver.read().count()) == (2, 3)


def test_backfill_from_missing_path_fails_without_data_loss(spark, path, silver):
    append_silver_rows(silver, silver_row("view", 0))
    with pytest.raises(FileNotFoundError):
        backfill_days(spark, path("mistyped"), silver.path, MONDAY, MONDAY)
    assert silver.read().count() == 1


@pytest.mark.parametrize("scattered_days", [1, 40])
def test_merge_inserts_only_unmatched_events(spark, path, silver, scattered_days):
    append_silver_rows(
        silver, NULL_TIME_EVENT, silver_row("view", 0), silver_row("view", 0)
    )
    retries = [
        event("view-7-0", -2 * MINUTES_PER_DAY * (n + 1)) for n in range(scattered_days)
    ]
    write_bronze(path("bronze"), event("untimed", None), event("view-7-0"), *retries)
    for _ in range(2):
        merge_bronze(spark, path("bronze"), silver.path)
        assert silver.read().count() == 3 + scattered_days


def test_compaction_recovers_from_crash_and_is_idempotent(spark, silver):
    rows = [
        NULL_TIME_EVENT,
        silver_row("view", 0),
        silver_row("view", 0, amount=1.0),
        silver_row("view", MINUTES_PER_DAY),
    ]
    for _ in range(3):
        append_silver_rows(silver, *rows)
    with crash_after_move("_superseded"):
        compact_silver(spark, silver.path)
    assert_rows_equal(silver.read().distinct(), rows)
    for _ in range(2):
        compact_silver(spark, silver.path)
        assert_rows_equal(silver.read(), rows)
        assert len(silver.file_sizes()) == 3


def test_gold_fails_instead_of_double_counting_compacted_rows(spark, path, silver):
    def run_daily_revenue(checkpoint):
        wait(
            start_daily_revenue(
                spark, silver.path, path("gold"), path(checkpoint), DRAIN
            )
        )
        return spark.read.parquet(path("gold"))

    append_silver_rows(silver, silver_row("purchase", 0), silver_row("purchase", 0))
    assert_rows_equal(run_daily_revenue("old"), [(MONDAY, 2, 20.0)])
    compact_silver(spark, silver.path)
    (superseded_dir,) = silver.superseded()
    shutil.rmtree(superseded_dir)
    with pytest.raises(StreamingQueryException, match="input was rewritten"):
        run_daily_revenue("old")
    assert_rows_equal(spark.read.parquet(path("gold")), [(MONDAY, 2, 20.0)])
    assert_rows_equal(run_daily_revenue("new"), [(MONDAY, 1, 10.0)])
    append_silver_rows(silver, silver_row("purchase", 1))
    assert_rows_equal(run_daily_revenue("new"), [(MONDAY, 2, 20.0)])


def test_revenue_refresh_reads_only_rewritten_partitions(spark, path, silver, opened):
    null_time_purchase = (*NULL_TIME_EVENT[:4], "purchase", *NULL_TIME_EVENT[5:])
    append_silver_rows(
        silver,
        null_time_purchase,
        *[silver_row("purchase", 0)] * 2,
        silver_row("purchase", MINUTES_PER_DAY),
    )
    refresh_daily_revenue(spark, silver.path, path("gold"))
    compact_silver(spark, silver.path, MONDAY, MONDAY)
    opened.clear()
    refresh_daily_revenue(spark, silver.path, path("gold"))
    assert [folder for folder in opened if folder.startswith(silver.path)] == [
        f"{silver.path}/event_date={MONDAY}"
    ]
    expected = [(MONDAY, 1, 10.0), (TUESDAY, 1, 10.0), (None, 1, 1.0)]
    assert_rows_equal(spark.read.parquet(path("gold")).drop("silver_files"), expected)


def test_compaction_splits_large_partition_into_multiple_files(spark, silver):
    rows = [silver_row("view", minute) for minute in range(0, MINUTES_PER_DAY, 2)]
    append_silver_rows(silver, *rows)
    monday_bytes = sum(silver.file_sizes([MONDAY]).values())
    tuesday_files = silver.file_sizes([TUESDAY])
    compact_silver(spark, silver.path, MONDAY, MONDAY, file_bytes=monday_bytes // 4 + 1)
    assert (len(silver.file_sizes([MONDAY])), silver.file_sizes([TUESDAY])) == (
        4,
        tuesday_files,
    )
    assert_rows_equal(silver.read(), rows)


def test_repair_keeps_each_message_in_exactly_one_sink(spark, path):
    payloads = [
        event("a"),
        event("a", amount="10"),
        event("b", user_id="7"),
        event("b", event_type="VIEW"),
        "{",
    ]
    send_messages(path("topic"), *payloads)
    wait(
        start_strict_events(
            spark, path("topic"), path("events"), path("checkpoint"), DRAIN
        )
    )
    with crash_after_move("silver/_writes/done"):
        repair_quarantine(spark, path("events"))
    repair_quarantine(spark, path("events"))
    assert repair_quarantine(spark, path("events")).isEmpty()
    routed_df = read_routes(strict_event_routes(spark, path("events"))).select(
        "outcome", "event_id", "raw_event"
    )
    valid_rows = [
        (outcome, event_id, None)
        for outcome in ("silver", "duplicate")
        for event_id in "ab"
    ]
    assert_rows_equal(routed_df, [*valid_rows, ("quarantine", None, "{")])


def test_first_repair_reads_each_silver_partition_once(spark, path, opened):
    send_messages(
        path("topic"), event("a"), event("b", MINUTES_PER_DAY), event("c", user_id="7")
    )
    wait(
        start_strict_events(
            spark, path("topic"), path("events"), path("checkpoint"), DRAIN
        )
    )
    assert values(repair_quarantine(spark, path("events")), "event_id") == ["c"]
    scanned_partitions = sorted(
        Path(folder).name
        for folder in opened
        if folder.startswith(path("events/silver"))
    )
    assert scanned_partitions == [f"event_date={MONDAY}", f"event_date={TUESDAY}"]


@pytest.mark.parametrize(
    ("payloads", "added", "left"),
    [
        ([], [], 0),
        ([event("a"), None, "", event(None, user_id="7")], [], 3),
        ([*[event("a", None)] * 2, event("a", None, amount="1")], [], 0),
        ([event("a"), *[event("a", None, amount="1")] * 2], ["a"], 0),
    ],
    ids=["no messages", "nothing mendable", "untimed and stored", "untimed and new"],
)
def test_repair_handles_null_and_duplicate_keys(spark, path, payloads, added, left):
    send_messages(path("topic"), *payloads)
    wait(
        start_strict_events(
            spark, path("topic"), path("events"), path("checkpoint"), DRAIN
        )
    )
    assert values(repair_quarantine(spark, path("events")), "event_id") == added
    assert (
        strict_event_routes(spark, path("events"))["quarantine"].read().count() == left
    )


def test_valid_resend_of_repaired_event_is_routed_as_duplicate(spark, path):
    for payloads in ([event("a", user_id="7")], [event("a"), event("b")], [event("a")]):
        send_messages(path("topic"), *payloads)
        wait(
            start_strict_events(
                spark, path("topic"), path("events"), path("checkpoint"), DRAIN
            )
        )
        repair_quarantine(spark, path("events"))
    routed_df = read_routes(strict_event_routes(spark, path("events"))).select(
        "outcome", "event_id"
    )
    assert_rows_equal(
        routed_df,
        [("silver", "a"), ("silver", "b"), ("duplicate", "a"), ("duplicate", "a")],
    )


def test_incremental_load_is_idempotent(spark, path, silver):
    append_silver_rows(
        silver,
        silver_row("view", 0, user=1),
        silver_row("view", 0, user=2, amount=0.004),
    )
    append_silver_rows(
        silver,
        silver_row("view", MINUTES_PER_DAY, user=2, amount=0.004),
        silver_row("view", MINUTES_PER_DAY, user=3),
    )
    for day, load_no in ((MONDAY, 1), (TUESDAY, 2), (TUESDAY, 2)):
        load_user_totals(spark, silver.path, path("totals"), day, day, load_no)
    totals_df = read_user_totals(spark, path("totals"), since_load=2).drop(
        "first_seen", "last_seen"
    )
    assert_rows_equal(
        totals_df,
        [(1, 1, 10.0, "unchanged"), (2, 2, 0.01, "updated"), (3, 1, 10.0, "inserted")],
    )


def test_incremental_load_writes_only_affected_users_and_compaction_preserves_state(
    spark, path, silver
):
    table = Folder(spark, path("totals"), USER_TOTALS_SCHEMA)
    append_silver_rows(
        silver,
        *[silver_row("view", 0, user=user) for user in range(100)],
        silver_row("view", MINUTES_PER_DAY, user=5),
    )
    load_user_totals(spark, silver.path, table.path, MONDAY, MONDAY, 1)
    initial_files = table.file_sizes().keys()
    load_user_totals(spark, silver.path, table.path, TUESDAY, TUESDAY, 2)
    assert initial_files < table.file_sizes().keys()
    assert values(
        table.read_files(table.file_sizes().keys() - initial_files), "user_id"
    ) == [5]

    expected_totals = collect_rows(read_user_totals(spark, table.path, since_load=2))
    compact_user_totals(spark, table.path)
    load_user_totals(spark, silver.path, table.path, TUESDAY, TUESDAY, 2)
    assert table.read().count() == 100
    assert_rows_equal(
        read_user_totals(spark, table.path, since_load=2), expected_totals
    )


def test_outlier_timestamp_does_not_trigger_full_scan_of_sessions(
    spark, path, silver, opened
):
    append_silver_rows(
        silver, *[silver_row("view", days * MINUTES_PER_DAY) for days in range(5)]
    )
    wait(start_sessions(spark, silver.path, path("sessions"), path("checkpoint")))
    append_silver_rows(
        silver,
        silver_row("view", -2000 * MINUTES_PER_DAY),
        silver_row("view", 4 * MINUTES_PER_DAY + 1),
    )
    opened.clear()
    wait(start_sessions(spark, silver.path, path("sessions"), path("checkpoint")))
    scanned_prefixes = {
        file.removeprefix(path("sessions"))[:19]
        for file in opened
        if file.startswith(path("sessions"))
    }
    assert {prefix for prefix in scanned_prefixes if "_spans" not in prefix} == {
        "/end_day=2019-09-11",
        "/end_day=2025-03-07",
    }
    assert values(read_sessions(spark, path("sessions")), "total_events") == [1] * 5 + [
        2
    ]


def test_batch_writes_failure_streaks_only_for_affected_users(spark, path, monkeypatch):
    def ingest_and_get_written_users(*attempts: tuple[int, str]) -> set[int]:
        existing_files = table.file_sizes().keys()
        payloads = [
            payment_payload(uuid.uuid4().hex, user_id=user, payment_status=status)
            for user, status in attempts
        ]
        send_messages(path("topic"), *payloads)
        wait(
            payments.start_failure_streaks(
                spark, path("topic"), table.path, path("checkpoint"), DRAIN
            )
        )
        return set(
            values(
                table.read_files(table.file_sizes().keys() - existing_files), "user_id"
            )
        )

    monkeypatch.setattr(payments, "_BATCHES_PER_CLEARING", 3)
    table = Folder(spark, path("streaks"), payments.STREAK, "recovered")
    ingest_and_get_written_users(*[(user, "FAILED") for user in (1, 2, 3)] * 3)
    assert ingest_and_get_written_users(
        (1, "SUCCESS"), (2, "SUCCESS"), (2, "FAILED")
    ) == {1, 2}
    ingest_and_get_written_users((1, "FAILED"), (2, "FAILED"), (2, "FAILED"))
    streaks_df = payments.read_failure_streaks(spark, table.path).select(
        "user_id", "failures", "recovered"
    )
    assert_rows_equal(
        streaks_df, [(1, 3, True), (2, 3, True), (2, 3, False), (3, 3, False)]
    )


def test_sketch_refresh_recomputes_only_recent_dates(spark, path, silver):
    append_silver_rows(
        silver,
        silver_row("view", 0, user=1),
        silver_row("view", MINUTES_PER_DAY, user=1),
    )
    store_user_sketches(spark, silver.path, path("sketches"))
    append_silver_rows(
        silver,
        silver_row("view", 0, user=2),
        silver_row("view", MINUTES_PER_DAY, user=3),
        silver_row("view", 2 * MINUTES_PER_DAY, user=4),
    )
    store_user_sketches(spark, silver.path, path("sketches"), since=TUESDAY)
    assert_rows_equal(
        spark.read.parquet(path("sketches")).drop("users"),
        [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 1)],
    )
    assert_rows_equal(estimate_users(spark, path("sketches"), MONDAY, TUESDAY), [(2,)])


def test_raw_table_reloads_are_deduplicated_in_place(spark):
    original, resent = raw_rows(order(), order())
    reloaded = (*original[:-2], "2025-03-04 00:00:00", "raw-9")
    with Scratch(spark) as scratch:
        table = Table(spark, scratch.table("raw"))
        table.append(
            create_df(spark, RAW_ORDER, [reloaded, original, original, resent])
        )
        for counts in ([(3, 2), (1, 1)], [(1, 1), (1, 1)]):
            repair_reloads(spark, table.name, table.name)
            assert_rows_equal(
                table.read(), [(*original, *counts[0]), (*resent, *counts[1])]
            )


def test_erasure_rewrites_only_affected_files_and_reports_residual_data(
    spark, path, silver
):
    retained_payloads = [
        event(user_id=8, referrer={"user_id": 7}),
        event(user_id=7.5),
        event(user_id="seven"),
        "{",
    ]
    write_bronze(
        path("bronze"),
        event(),
        event(user_id="007"),
        event(user_id=7.0, amount=-1),
        *retained_payloads,
    )
    append_silver_rows(
        silver,
        NULL_TIME_EVENT,
        silver_row("view", 0),
        *[silver_row("view", 0, user=8)] * 2,
        silver_row("view", MINUTES_PER_DAY, user=8),
    )
    write_rows(path("users"), build_schema(user_id=INT), [(7,), (7,), (None,), (99,)])
    unaffected_files = silver.file_sizes([TUESDAY])
    layers = {"bronze": path("bronze"), "silver": silver.path}

    with crash_after_move("silver/event_date"):
        erase_users(spark, path("users"), silver=silver.path)
    report_df = erase_users(spark, path("users"), **layers).filter("layer = 'bronze'")
    assert_rows_equal(report_df, [("bronze", MONDAY, 7, 4, 1, 2)])
    assert (
        erase_users(spark, path("users"), **layers)
        .filter("rows_before > rows_after")
        .isEmpty()
    )
    assert_rows_equal(
        spark.read.parquet(path("bronze")).select("raw_event"),
        [(payload,) for payload in retained_payloads],
    )
    assert (values(silver.read(), "user_id"), silver.file_sizes([TUESDAY])) == (
        [8, 8, 8],
        unaffected_files,
    )
    residual_df = erasure_leftovers(spark, path("users"), **layers)
    assert_rows_equal(
        residual_df.drop("file"), [("bronze", 3), ("silver", 1), ("silver", 1)]
    )


def test_erasure_deletes_user_from_raw_catalog_table(spark, path):
    write_rows(path("users"), build_schema(user_id=INT), [(7,)])
    with Scratch(spark) as scratch:
        table = scratch.table("raw")
        create_df(
            spark, RAW_ORDER, raw_rows(order(), order(cust_id="8"))
        ).write.saveAsTable(table, "orc")
        erase_users(spark, path("users"), orders_raw=table)
        assert values(spark.table(table), "msg_value") == [order(cust_id="8")]
