"""Tests for reading from and publishing to topics. A Parquet folder mocks Kafka, so no broker is contacted."""

import json
import logging

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.building import at, event, create_df, send_messages, silver_row, write_rows
from tests.comparing import assert_rows_equal, values
from tillflow.maintenance.publish import publish_orders, republish_events
from tillflow.plans.orders import BROKER_SETTING, secured_broker_ingest
from tillflow.schemas import (
    BINARY,
    BRONZE,
    INT,
    LONG,
    ORDER_PAYLOAD,
    SILVER_EVENT,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tillflow.sources.folders import Folder
from tillflow.sources.secrets import SECRET_FOLDER_SETTING
from tillflow.sources.topics import FolderTopic, from_kafka, open_topic
from tillflow.streaming.bronze import TAILED_MESSAGE, start_bronze, start_tail
from tillflow.streaming.runner import DRAIN, wait

KAFKA_RECORD = build_schema(
    key=BINARY,
    value=BINARY,
    topic=TEXT,
    partition=INT,
    offset=LONG,
    timestamp=TIMESTAMP,
)


@pytest.fixture
def secrets(spark, tmp_path):
    # Dummy credentials for testing only.
    (tmp_path / "api-key").write_text("made-up-key\n")
    (tmp_path / "api-secret").write_text('made"up\\secret')
    spark.conf.set(SECRET_FOLDER_SETTING, str(tmp_path))
    yield
    spark.conf.unset(SECRET_FOLDER_SETTING)


@pytest.fixture
def connector(spark, path, monkeypatch):
    """Redirect the Kafka source and sink to the ``broker`` folder and return the captured connector options."""
    captured_options = {}

    def patch_format(builder_cls, configure):
        original_format = builder_cls.format
        original_options = builder_cls.options

        def mock_format(builder, format_name):
            if format_name != "kafka":
                return original_format(builder, format_name)
            builder.options = (
                lambda **options: captured_options.update(options) or builder
            )
            return configure(
                original_options(
                    original_format(builder, "parquet"), path=path("broker")
                )
            )

        monkeypatch.setattr(builder_cls, "format", mock_format)

    patch_format(DataStreamReader, lambda reader: reader.schema(KAFKA_RECORD))
    patch_format(DataFrameWriter, lambda writer: writer)
    return captured_options


def test_secured_ingest_reads_from_configured_broker(spark, path, secrets, connector):
    write_rows(
        path("broker"),
        KAFKA_RECORD,
        [(b"1", b"{}", "orders", 2, offset, at()) for offset in (5, 9)],
    )
    spark.conf.set(BROKER_SETTING, "broker.example:9093")
    try:
        assert_rows_equal(
            secured_broker_ingest(spark, path("no tables")),
            [("orders", 2, "SASL_SSL", 2, 5, 9)],
        )
    finally:
        spark.conf.unset(BROKER_SETTING)
    expected = {
        "kafka.bootstrap.servers": "broker.example:9093",
        "subscribe": "orders",
        "startingOffsets": "earliest",
    }
    assert (
        connector.items()
        >= (expected | {"kafka.security.protocol": "SASL_SSL"}).items()
    )
    assert "made-up-key" in connector["kafka.sasl.jaas.config"]


def test_publish_to_kafka_uses_acks_all(spark, path, connector):
    write_rows(path("outbox"), ORDER_PAYLOAD, [("1", "7", "US", "P001", "2", "9.90")])
    publish_orders(spark, path("outbox"), "kafka://broker.example:9092/orders")
    (record,) = spark.read.parquet(path("broker")).collect()
    assert (record.topic, record.key, json.loads(record.value)["amount"]) == (
        "orders",
        b"1",
        "9.90",
    )
    assert connector == {
        "kafka.acks": "all",
        "kafka.bootstrap.servers": "broker.example:9092",
    }


def test_tail_without_target_prints_untruncated_messages_from_latest_offsets(
    spark, path, connector
):
    write_rows(
        path("broker"), KAFKA_RECORD, [(None, event().encode(), "events", 0, 3, at())]
    )
    java = spark._jvm.java
    captured_out = java.io.ByteArrayOutputStream()
    console = spark._jvm.scala.Console
    console_module = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    original_out = console.out()
    console_module.setOutDirect(java.io.PrintStream(captured_out))
    try:
        wait(
            start_tail(
                spark,
                "kafka://broker.example:9092/events",
                path("checkpoint"),
                interval=DRAIN,
            )
        )
    finally:
        console_module.setOutDirect(original_out)
    assert (
        event() in captured_out.toString() and connector["startingOffsets"] == "latest"
    )


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark,
        "kafka://one.example:9092,two.example:9092/orders?maxOffsetsPerTrigger=500",
    )
    assert topic.stream_options("earliest") == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
        "maxOffsetsPerTrigger": "500",
    }


def test_sasl_authentication_uses_stored_secrets(spark, secrets):
    options = open_topic(
        spark, "kafka+sasl://broker.example:9092/orders"
    ).connection_options()
    assert (options["kafka.security.protocol"], options["kafka.sasl.mechanism"]) == (
        "SASL_SSL",
        "PLAIN",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        r'required username="made-up-key" password="made\"up\\secret";'
    )


def test_credentials_must_come_from_secret_store(spark):
    with pytest.raises(LookupError, match="api-key"):
        open_topic(
            spark, "kafka+sasl://broker.example:9092/orders"
        ).connection_options()
    with pytest.raises(ValueError, match="no credentials"):
        open_topic(spark, "kafka://someone@broker.example:9092/orders")


def test_from_kafka_maps_records_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, extra int"
    message = (None, b"{}", "orders", 2, 2**40, at())
    assert_rows_equal(from_kafka(create_df(spark, schema, [(*message, 0)])), [message])


def test_bronze_logs_batch_preview_and_skips_empty_batches(spark, path, caplog):
    caplog.set_level(logging.INFO, "tillflow")
    bronze = Folder(spark, path("bronze"), BRONZE)
    send_messages(path("topic"))
    wait(start_bronze(spark, path("topic"), bronze.path, path("checkpoint"), DRAIN))
    assert bronze.is_bare()

    send_messages(path("topic"), *[event()] * 25)
    wait(start_bronze(spark, path("topic"), bronze.path, path("checkpoint"), DRAIN))
    assert bronze.read().count() == 25
    assert caplog.text.count("user 7 at partition 0") == 20


def test_tail_resolves_starting_offsets_only_once(spark, path):
    for payload in ("backlog", "first", "second"):
        send_messages(path("topic"), payload)
        wait(
            start_tail(
                spark, path("topic"), path("checkpoint"), path("tail"), interval=DRAIN
            )
        )
    assert values(Folder(spark, path("tail"), TAILED_MESSAGE).read(), "message") == [
        "first",
        "second",
    ]


def test_published_orders_preserve_field_order_and_nulls(spark, path):
    write_rows(path("outbox"), ORDER_PAYLOAD, [("é1", None, "", "P001", " 2", "9.90")])
    for _ in range(2):
        publish_orders(spark, path("outbox"), path("orders"))
    first, second = (
        FolderTopic(spark, path("orders")).read().orderBy("msg_offset").collect()
    )
    assert (
        first.topic,
        first.msg_key.decode(),
        first.msg_offset,
        second.msg_offset,
    ) == ("orders", "é1", 0, 1)
    expected = {
        "order_id": "é1",
        "cust_id": None,
        "region": "",
        "product_id": "P001",
        "amount": "9.90",
        "quantity": " 2",
    }
    assert list(json.loads(first.msg_value).items()) == list(expected.items())


def test_republish_returns_skipped_row_count(spark, path):
    rows = [silver_row("view", 0), silver_row("view", 1, product=None)]
    write_rows(path("silver"), SILVER_EVENT, rows * 2)
    assert republish_events(spark, path("silver"), path("replay")) == 2
    (message,) = FolderTopic(spark, path("replay")).read().collect()
    assert (
        json.loads(message.msg_value)["event_time"]
        == "2025-03-03T12:00:00.000000+00:00"
    )
