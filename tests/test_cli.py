"""Test the command-line interface."""

from datetime import date, datetime, timezone

import pytest

from tests.building import event, write_bronze, send_messages
from tillflow.cli import build_parser, run


def parse(line: str, **paths: str):
    return build_parser().parse_args(
        [*line.split(), *[f"--{name}={value}" for name, value in paths.items()]]
    )


def test_options_use_job_types_and_defaults():
    options = parse(
        "silver --bronze b --silver s --quarantine q --checkpoint c --lateness-seconds none"
    )
    assert (options.interval, options.lateness_seconds) == ("20 seconds", None)
    assert parse(
        "compact --silver s --first 2025-03-06 --last 2025-03-07"
    ).last == date(2025, 3, 7)
    assert parse("tail --topic t --checkpoint c --as-of 2025-03-09").as_of == datetime(
        2025, 3, 9, tzinfo=timezone.utc
    )


@pytest.mark.parametrize(
    "line",
    ["", "bronze --topic t", "compact --silver s --first yesterday", "report unknown"],
)
def test_invalid_arguments_exit_with_usage_message(line, capsys):
    with pytest.raises(SystemExit):
        parse(line)
    assert "usage: tillflow" in capsys.readouterr().err


def test_drains_stream_and_describes_output_directory(spark, path, capsys):
    send_messages(path("topic"), event(), None)
    paths = {
        "topic": path("topic"),
        "target": path("bronze"),
        "checkpoint": path("progress"),
    }
    run(spark, parse("bronze --interval drain", **paths))
    assert "is_active" in capsys.readouterr().out
    run(spark, parse("describe", folder=path("bronze")))
    assert "|raw_event|string|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_report_writes_output_and_refuses_to_overwrite(spark, path, awkward_tables):
    options = parse(
        "report orders_feed_profile", output=path("profile"), tables=awkward_tables
    )
    run(spark, options)
    assert spark.read.parquet(path("profile")).count() == 6
    with pytest.raises(Exception, match="already exists"):
        run(spark, options)


def test_report_reads_from_data_lake_layers(spark, path, capsys):
    write_bronze(path("bronze"), event("a"), event("a", amount=11.0))
    run(
        spark,
        parse("report event_id_conflicts", tables=f"event_topic={path('bronze')}"),
    )
    assert "|a|2|2|amount|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(LookupError, match="event_history"):
        run(
            spark,
            parse("report weekly_retention", tables=f"event_topic={path('bronze')}"),
        )
    with pytest.raises(FileNotFoundError):
        run(spark, parse("report event_id_conflicts", tables=path("mistyped")))
