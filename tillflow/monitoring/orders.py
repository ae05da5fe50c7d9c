"""Listings, column profiling and data quality reports for the order feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from tillflow.feeds.orders import (
    LOAD_ORDER,
    PRODUCT_ID_FORMAT,
    validation_error_codes,
    passes_lenient_checks,
    fails_lenient_checks,
    parse_order_fields,
    parse_orders,
    with_validation_errors,
    with_numeric_columns,
)
from tillflow.functions.times import utc_date
from tillflow.operators.columns import with_computed_once
from tillflow.operators.running import total, with_preceding
from tillflow.schemas import ORDER_PAYLOAD, VALID_ORDER
from tillflow.sources.tables import open_dataset

_ID_BLOCK_BITS = 16


def latest_loaded(raw: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recently loaded raw messages, numbered newest first."""
    newest_first = [desc("load_time"), desc("msg_offset"), asc("msg_partition")]
    latest = raw.orderBy(*newest_first).limit(limit)
    return latest.select(
        row_number().over(Window.orderBy(*newest_first)).alias("row_no"), "*"
    )


def number_by_load_order(
    orders: DataFrame, load_time_col: str = "load_time"
) -> DataFrame:
    """Add a ``row_no`` to stored valid orders, ordered by load time and then by order id."""
    id_block = coalesce(shiftright("order_id", _ID_BLOCK_BITS), lit(-(2**31)))
    numbered = with_preceding(
        orders, [], [col(load_time_col), id_block], ["order_id"], earlier=total(lit(1))
    )
    return numbered.select((col("earlier") + 1).alias("row_no"), *orders.columns)


def list_valid_orders(spark: SparkSession, table: str = "orders_valid") -> DataFrame:
    """List the valid orders table, numbered by silver load time and then by order id."""
    return number_by_load_order(
        open_dataset(spark, table, VALID_ORDER).read(), "silver_load_time"
    ).orderBy("row_no")


def text_profile(df: DataFrame) -> DataFrame:
    """Profile nulls, empty strings, distinct values and duplicates in each column of an all-string DataFrame."""
    value_counts = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that every column is reported even when the input is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    count, value = col("count"), col("value")
    column_stats = (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_rows"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
        )
    )
    non_null_count = col("total_rows") - col("null_rows")
    repeat_rate = try_divide(non_null_count - col("distinct_values"), non_null_count)
    return column_stats.withColumns(
        {"null_rate": try_divide("null_rows", "total_rows"), "repeat_rate": repeat_rate}
    )


def defect_reasons(records: DataFrame, master: DataFrame) -> DataFrame:
    """Return every order record with its validation error codes and error count."""
    defect_count = coalesce(array_size(validation_error_codes()), lit(0)).alias(
        "defect_count"
    )
    return with_validation_errors(with_numeric_columns(records), master).select(
        *ORDER_PAYLOAD.names, "reasons", defect_count
    )


def daily_defects(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Return the daily count and rate of each validation error in the raw orders."""
    # Each day has few distinct error combinations, so aggregate by combination before exploding the codes.
    sent_date = utc_date("msg_timestamp").alias("sent_date")
    combinations = (
        with_validation_errors(parse_orders(raw), master)
        .groupBy(sent_date, "reasons")
        .count()
    )
    with_totals = combinations.withColumn(
        "day_rows", F.sum("count").over(Window.partitionBy("sent_date"))
    )
    by_reason = with_totals.withColumn(
        "reason", explode(validation_error_codes())
    ).groupBy("sent_date", "reason")
    counts = by_reason.agg(
        F.sum("count").alias("defect_rows"), F.max("day_rows").alias("day_rows")
    )
    return counts.withColumn("defect_rate", col("defect_rows") / col("day_rows"))


def reconcile_row_counts(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Count raw rows by lenient validation outcome: routed to the valid table, the invalid table, or dropped.

    Dropped rows are labelled ``repeat`` (duplicate order id), ``unknown_product`` (otherwise valid),
    ``faulty_with_known_product``, or ``incomplete`` (missing region or customer).
    """
    master_ids = master.select("product_id", lit(True).alias("listed")).distinct()
    orders = parse_orders(raw).join(master_ids, "product_id", "left")
    fail_outcome = when(col("listed"), "faulty_with_known_product").otherwise("invalid")
    pass_outcome = when(col("listed"), "valid").otherwise("unknown_product")
    reason = (
        when(passes_lenient_checks(), None)
        .when(fails_lenient_checks(), fail_outcome)
        .otherwise("incomplete")
    )
    validated = with_computed_once(orders, refusal=reason)
    order_id = when(isnull("refusal"), col("order_id_num"))
    groups = validated.groupBy("refusal", order_id).agg(
        F.count("*").alias("rows"),
        min_by(pass_outcome, struct(*LOAD_ORDER)).alias("first"),
    )
    first_row = struct(
        coalesce("refusal", "first").alias("outcome"), lit(1).alias("rows")
    )
    other_rows = struct(
        coalesce("refusal", lit("repeat")).alias("outcome"),
        (col("rows") - 1).alias("rows"),
    )
    outcomes = groups.select(inline(array(first_row, other_rows))).filter(
        col("rows") > 0
    )
    return outcomes.groupBy("outcome").agg(F.sum("rows").alias("row_count"))


def audit_product_master(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Return well-formed product ids with master data issues, and the number of raw orders that reference each.

    Orders for a ``missing`` product are dropped, and those for a ``repeated`` one are duplicated in the valid table.
    ``two_categories`` makes rollups ambiguous, and ``listed_late`` means an order predates the listing date.
    """
    orders = parse_order_fields(raw).select(
        "product_id", utc_date("msg_timestamp").alias("ordered_on")
    )
    combined = orders.unionByName(
        master.select("product_id", "category", "listed_on"), allowMissingColumns=True
    )
    by_product = combined.filter(col("product_id").rlike(PRODUCT_ID_FORMAT)).groupBy(
        "product_id"
    )
    listing_count = count_if(isnull("ordered_on"))
    checks = {
        "missing": listing_count == 0,
        "repeated": listing_count > 1,
        "two_categories": F.min("category") != F.max("category"),
        "listed_late": F.min("ordered_on") < F.min("listed_on"),
    }
    problems = concat_ws(
        ",", *[when(failed, name) for name, failed in checks.items()]
    ).alias("problems")
    report = by_product.agg(
        problems,
        listing_count.alias("listings"),
        F.count("ordered_on").alias("order_rows"),
    )
    return report.filter(col("problems") != "")
