"""Command-line interface: ``python -m tillflow <job> --option value ...``.

Each job is a library function. Its parameters become CLI options and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds.events import EventSchema
from tillflow.layers import read_events
from tillflow.maintenance import (
    erasure,
    expiry,
    publish,
    raw_orders,
    release,
    revenue,
    silver,
    sketches,
    star,
    users,
)
from tillflow.monitoring import layers
from tillflow.monitoring.orders import list_valid_orders
from tillflow.monitoring.streams import progress_report
from tillflow.plans.catalog import PLANS
from tillflow.plans.inputs import TABLES, Tables
from tillflow.session import get_cluster_session, get_local_session
from tillflow.sources.scratch import clear_scratch
from tillflow.streaming import bronze, events, flows, gold, orders, payments, shoppers
from tillflow.streaming.runner import wait

JOBS = {
    "event-flow": flows.run_event_flow,
    "bronze": bronze.start_bronze,
    "tail": bronze.start_tail,
    "filter-resends": bronze.start_resend_filter,
    "silver": events.start_silver,
    "audited-silver": events.start_audited_silver,
    "strict-events": events.start_strict_events,
    "capture-late": events.start_late_capture,
    "daily-revenue": gold.start_daily_revenue,
    "product-metrics": gold.start_product_metrics,
    "user-metrics": gold.start_user_metrics,
    "revenue-windows": gold.start_revenue_windows,
    "reject-alerts": gold.start_reject_alerts,
    "sessions": shoppers.start_sessions,
    "abandoned-carts": shoppers.start_abandoned_carts,
    "silver-payments": payments.start_silver_payments,
    "payment-methods": gold.start_payment_methods,
    "match-purchases": payments.start_purchase_match,
    "failure-streaks": payments.start_failure_streaks,
    "order-flow": flows.run_order_flow,
    "publish-orders": publish.publish_orders,
    "raw-orders": orders.start_raw_orders,
    "valid-orders": orders.start_valid_orders,
    "invalid-orders": orders.start_invalid_orders,
    "rebuild-orders": flows.rebuild_silver_orders,
    "list-valid-orders": list_valid_orders,
    "reset-table": expiry.reset_table,
    "strict-orders": orders.start_strict_orders,
    "current-orders": orders.start_current_orders,
    "check-products": orders.start_product_check,
    "republish-events": publish.republish_events,
    "backfill": silver.backfill_days,
    "merge": silver.merge_bronze,
    "compact": silver.compact_silver,
    "repair-quarantine": silver.repair_quarantine,
    "release-orders": release.release_orders,
    "repair-reloads": raw_orders.repair_reloads,
    "change-type": raw_orders.change_column_type,
    "refresh-revenue": revenue.refresh_daily_revenue,
    "user-totals": users.load_user_totals,
    "compact-user-totals": users.compact_user_totals,
    "show-user-totals": users.read_user_totals,
    "sales-star": star.load_sales_star,
    "show-sales": star.read_sales,
    "user-sketches": sketches.store_user_sketches,
    "estimate-users": sketches.estimate_users,
    "erase-users": erasure.erase_users,
    "erasure-leftovers": erasure.erasure_leftovers,
    "list-expired": expiry.list_expired,
    "describe": layers.describe_layer,
    "show": layers.show_layer,
    "show-events": read_events,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    app_name = f"tillflow {args.job}"
    spark = (
        get_local_session(app_name, args.local_cores)
        if args.local_cores
        else get_cluster_session(app_name)
    )
    try:
        run(spark, args)
    finally:
        clear_scratch()
        spark.stop()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then await the streaming query or show or write the DataFrame it returns."""
    kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_cli_parameters(args.function)
    }
    result = args.function(spark, **kwargs)
    if isinstance(result, StreamingQuery):
        wait(result)
        progress_report(spark, result).show(truncate=False, vertical=True)
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Bronze, silver and gold layers for a web shop."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit says",
    )
    job_parsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, function in JOBS.items():
        _add_command(job_parsers, name, function)
    report = job_parsers.add_parser(
        "report",
        help="Run a ready-made plan; --tables is a folder, or name=location,...",
    )
    plan_parsers = report.add_subparsers(dest="plan", required=True, metavar="plan")
    for name, function in PLANS.items():
        _add_command(plan_parsers, name, function)
    return parser


def _add_command(subparsers: Any, name: str, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.partition("\n")[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    command.set_defaults(function=function)
    for parameter in _get_cli_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        converter = _get_converter(parameter.annotation)
        if parameter.default is parameter.empty:
            command.add_argument(flag, type=converter, required=True)
        else:
            command.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
    if inspect.signature(function).return_annotation is DataFrame:
        command.add_argument(
            "--output",
            help="write the rows to this new Parquet folder instead of showing them",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many rows to show; default: %(default)s",
        )


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters after the Spark session, except keyword-only ones, which are hooks for Python callers."""
    _, *parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _get_converter(annotation: Any) -> Callable[[str], Any]:
    """Return the argparse converter for a type annotation. Optional types also accept the string ``none``."""
    if annotation is Tables:
        return _parse_tables
    type_, *optional = get_args(annotation) or [annotation]
    convert = {
        date: date.fromisoformat,
        datetime: _parse_timestamp,
        EventSchema: EventSchema.parse,
    }.get(type_, type_)

    def option(text: str) -> Any:
        return None if optional and text == "none" else convert(text)

    return option


def _parse_timestamp(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_tables(text: str) -> Tables:
    if text.partition("=")[0] not in TABLES:
        return text
    return dict(pair.split("=", 1) for pair in text.split(","))
