"""Erase user data from the stored layers, including raw payloads.

Only files that contain rows for those users are rewritten. The superseded files are archived, not deleted, so an
erasure is complete only once the files listed by :func:`erasure_leftovers` are removed. Stop any streams that read
a layer first, or they would treat the rewritten files as new rows.

``users`` is a table or a Parquet location, of any size, with a ``user_id`` column. Every layer is optional.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    rint,
    when,
)

from tillflow.functions.numbers import to_double
from tillflow.functions.times import utc_date
from tillflow.layers import event_folder
from tillflow.operators.columns import empty_dataframe
from tillflow.operators.payloads import with_json_fields
from tillflow.schemas import BRONZE, LONG, RAW_ORDER, TEXT, USER_METRICS, build_schema
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch, materialize
from tillflow.sources.tables import Table, open_dataset


class _Layer(NamedTuple):
    folder: Folder
    with_owner: Callable[[DataFrame], DataFrame]
    row_date: Column


def erase_users(
    spark: SparkSession,
    users: str,
    bronze: str | None = None,
    payment_bronze: str | None = None,
    orders_raw: str | None = None,
    silver: str | None = None,
    gold_users: str | None = None,
) -> DataFrame:
    """Delete every row owned by ``users``, valid or not, and return an audit report per layer and date.

    A message's owner is its user or customer id, in any numeric format. Messages without one are retained and
    counted as ``ownerless_rows``. Each layer is re-read for verification, and any remaining match raises an error.
    """
    layers = _build_layers(
        spark, bronze, payment_bronze, orders_raw, silver, gold_users
    )
    user_ids = _snapshot_user_ids(spark, users)
    with ThreadPoolExecutor(len(layers)) as pool:
        results = pool.map(lambda layer: _erase(layer, user_ids), layers.values())
        reports = [
            report.select(lit(name).alias("layer"), "*")
            for name, report in zip(layers, results)
        ]
    if orders_raw and "/" not in orders_raw:
        spark.catalog.refreshTable(orders_raw)
    return reduce(DataFrame.union, reports)


def erasure_leftovers(
    spark: SparkSession,
    users: str,
    bronze: str | None = None,
    payment_bronze: str | None = None,
    orders_raw: str | None = None,
    silver: str | None = None,
    gold_users: str | None = None,
) -> DataFrame:
    """List the files superseded by an erasure or any earlier rewrite that still contain rows for ``users``."""
    user_ids = _snapshot_user_ids(spark, users)
    report = empty_dataframe(spark, build_schema(layer=TEXT, file=TEXT, rows=LONG))
    for name, layer in _build_layers(
        spark, bronze, payment_bronze, orders_raw, silver, gold_users
    ).items():
        if folders := layer.folder.superseded():
            reader = spark.read.schema(layer.folder.schema).option(
                "recursiveFileLookup", "true"
            )
            rows = reader.load(folders, layer.folder.file_format).withColumn(
                "file", col("_metadata.file_path")
            )
            matched_rows = layer.with_owner(rows).join(user_ids, "_owner", "left_semi")
            report = report.union(matched_rows.groupBy(lit(name), "file").count())
    return report


def _erase(layer: _Layer, user_ids: DataFrame) -> DataFrame:
    folder = layer.folder.existing()
    folder.finish_interrupted()

    def exclude_users(rows: DataFrame) -> DataFrame:
        return layer.with_owner(rows).join(user_ids, "_owner", "left_anti")

    with Scratch(folder.spark) as scratch:
        before = after = scratch.keep(_count_rows_for_erasure(layer, user_ids))
        if files := [
            row.file for row in before.select("file").dropna().distinct().collect()
        ]:
            folder.as_stored(files).rewrite_files(files, exclude_users)
            after = scratch.keep(_count_rows_for_erasure(layer, user_ids))
            if remaining := after.filter(isnotnull("file")).first():
                raise RuntimeError(
                    f"{folder.path}/{remaining.file} still holds rows to erase; is a job writing there?"
                )

        counts = before.withColumn("is_before", lit(True)).union(
            after.withColumn("is_before", lit(False))
        )
        row_count = col("count")
        is_before = col("is_before")
        report = counts.groupBy("row_date").agg(
            F.sum(when(is_before, row_count).otherwise(0)).alias("rows_before"),
            F.sum(when(is_before, 0).otherwise(row_count)).alias("rows_after"),
            count_distinct("erased").alias("users_erased"),
            F.sum(when(is_before & col("ownerless"), row_count).otherwise(0)).alias(
                "ownerless_rows"
            ),
        )
        return materialize(report)


def _count_rows_for_erasure(layer: _Layer, user_ids: DataFrame) -> DataFrame:
    """Count rows per date, further grouping the rows to erase by user and file."""
    rows = layer.folder.read().withColumns(
        {"file": layer.folder.file_of_row(), "row_date": layer.row_date}
    )
    flagged = layer.with_owner(rows).join(
        user_ids.withColumn("erased", col("_owner")), "_owner", "left"
    )
    file = when(isnotnull("erased"), col("file")).alias("file")
    return flagged.groupBy(
        "row_date", "erased", file, col("_ownerless").alias("ownerless")
    ).count()


def _build_layers(
    spark: SparkSession,
    bronze: str | None,
    payment_bronze: str | None,
    orders_raw: str | None,
    silver: str | None,
    gold_users: str | None,
) -> dict[str, _Layer]:
    layers, msg_date = {}, utc_date("msg_timestamp")
    for name, path in (("bronze", bronze), ("payment_bronze", payment_bronze)):
        if path:
            layers[name] = _Layer(
                Folder(spark, path, BRONZE),
                partial(_with_owner_from_payload, "raw_event", "user_id"),
                msg_date,
            )
    if orders_raw:
        with_customer = partial(_with_owner_from_payload, "msg_value", "cust_id")
        layers["orders_raw"] = _Layer(
            _raw_order_files(spark, orders_raw), with_customer, msg_date
        )
    if silver:
        layers["silver"] = _Layer(
            event_folder(spark, silver), _with_owner_from_user_id, col("event_date")
        )
    if gold_users:
        layers["gold_users"] = _Layer(
            Folder(spark, gold_users, USER_METRICS),
            _with_owner_from_user_id,
            lit(None).cast("date"),
        )
    if not layers:
        raise ValueError("name at least one layer")
    return layers


def _raw_order_files(spark: SparkSession, name_or_path: str) -> Folder:
    folder = (
        Folder(spark, name_or_path)
        if "/" in name_or_path
        else Table(spark, name_or_path).folder()
    )
    if folder is None:
        raise ValueError(
            f"{name_or_path} has a format that must be rewritten with its own tools"
        )
    return Folder(spark, folder.path, RAW_ORDER, file_format=folder.file_format)


def _snapshot_user_ids(spark: SparkSession, users: str) -> DataFrame:
    """Materialize the distinct user ids, since they may be derived from a layer that is about to be rewritten."""
    users_df = open_dataset(spark, users, build_schema(user_id=LONG)).read()
    return materialize(
        users_df.select(col("user_id").cast("long").alias("_owner")).dropna().distinct()
    )


def _with_owner_from_user_id(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"_owner": col("user_id").cast("long"), "_ownerless": lit(False)}
    )


def _with_owner_from_payload(
    payload: str, member: str, messages: DataFrame
) -> DataFrame:
    id_double = to_double(col(member))
    id_long = coalesce(col(member).try_cast("long"), id_double.try_cast("long"))
    owner_cols = {
        "_owner": when(id_double == rint(id_double), id_long),
        "_ownerless": id_double.isNull(),
    }
    return with_json_fields(
        messages, payload, build_schema(**{member: TEXT})
    ).withColumns(owner_cols)
