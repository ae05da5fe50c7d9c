"""Metrics for typed, valid orders. Functions expect one row per order id unless documented otherwise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping,
    isnotnull,
    length,
    lit,
    lpad,
    ltrim,
    nullif,
    regexp_extract,
    struct,
    trim,
    when,
)

from tillflow.feeds.events import PURCHASE, VIEW, is_event_type
from tillflow.feeds.messages import MESSAGE_ID, SEND_ORDER
from tillflow.feeds.orders import build_product_catalogue
from tillflow.functions.money import cents, from_cents, money_sum
from tillflow.operators.dedup import first_per_key
from tillflow.operators.ranks import medians
from tillflow.operators.running import running_max, running_min, with_preceding_balanced
from tillflow.schemas import TYPED_ORDER
from tillflow.sources.scratch import materialize


def region_rollup(orders: DataFrame, product_master: DataFrame) -> DataFrame:
    """Roll up sales by region and category, by region, and overall. ``grain`` identifies the aggregation level."""
    categorised = orders.join(
        broadcast(build_product_catalogue(product_master)), "product_id"
    )
    # Pre-aggregate by customer, because rollup duplicates every input row once per grain.
    customer_totals = categorised.groupBy("region", "category", "customer_id").agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(cents(col("amount"))).alias("cents"),
    )
    grain = (
        when(grouping("region") == 1, "total")
        .when(grouping("category") == 1, "region")
        .otherwise("category")
    )
    totals = customer_totals.rollup("region", "category").agg(
        grain.alias("grain"),
        F.sum("orders").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.sum("units").alias("units"),
        from_cents(F.sum("cents")).alias("revenue"),
    )
    return totals.select(
        "grain", "region", "category", "orders", "customers", "units", "revenue"
    )


def product_key(product_id: Column) -> Column:
    """Normalise an event product id to the orders format (``' p7'``, ``'P00007'`` -> ``'P007'``); null if invalid."""
    digits = nullif(regexp_extract(trim(product_id), r"^[Pp](\d+)\z", 1), lit(""))
    number = ltrim(digits, lit("0"))
    return concat(lit("P"), lpad(number, greatest(length(number), lit(3)), "0"))


def compare_engagement_and_sales(
    events: DataFrame, orders: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Compare view and purchase event counts with order counts and revenue for each product key."""
    engagement = events.groupBy("product_id").agg(
        count_if(is_event_type(VIEW)).alias("views"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
    )
    engagement = engagement.withColumn("product_id", product_key(col("product_id")))
    sales = orders.groupBy("product_id").agg(
        count("*").alias("orders"), money_sum("amount").alias("order_revenue")
    )
    metric_cols = ("views", "purchases", "orders", "order_revenue")
    by_product = engagement.unionByName(sales, allowMissingColumns=True).groupBy(
        "product_id"
    )
    product_totals = by_product.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols]
    )
    master_ids = product_master.select(
        "product_id", lit(True).alias("listed")
    ).distinct()
    return product_totals.join(master_ids, "product_id", "left").select(
        col("product_id").alias("product_key"),
        isnotnull("listed").alias("in_master"),
        *metric_cols,
    )


def find_price_outliers(
    orders: DataFrame, factor: float = 5.0, min_orders: int = 3
) -> DataFrame:
    """Return orders with a unit price above ``median * factor`` or below ``median / factor``.

    The median is exact and computed per product.
    """
    unit_price = (col("amount") / col("quantity")).alias("unit_price")
    prices = materialize(orders.select("order_id", "product_id", unit_price))
    median_prices = medians(prices, ["product_id"], "unit_price").filter(
        col("size") >= min_orders
    )
    price = col("unit_price")
    median = col("median")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    # Safe to broadcast: valid orders reference at most 1,000 products.
    flagged = prices.join(broadcast(median_prices), "product_id").select(
        *prices.columns,
        median.alias("median_price"),
        col("size").alias("product_orders"),
        direction.alias("direction"),
    )
    return flagged.filter(isnotnull("direction"))


def build_order_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with ``valid_from`` and ``valid_to``, from all valid rows of each order.

    Messages with no changes do not create a new version. The current version has a null ``valid_to``.
    """
    tracked_cols = [name for name in TYPED_ORDER.names if name != "order_id"]
    messages = first_per_key(versions, ["order_id", *MESSAGE_ID], ["load_time"])

    state = struct(*SEND_ORDER, struct(*tracked_cols).alias("details"))
    with_previous = with_preceding_balanced(
        messages, ["order_id"], SEND_ORDER, previous=running_max(state)
    )
    changes = with_previous.filter(
        ~col("previous.details").eqNullSafe(struct(*tracked_cols))
    ).drop("previous")

    newest_first = [desc(name) for name in SEND_ORDER]
    history = with_preceding_balanced(
        changes, ["order_id"], newest_first, valid_to=running_min("msg_timestamp")
    )
    return history.select(
        *TYPED_ORDER.names, col("msg_timestamp").alias("valid_from"), "valid_to"
    )
