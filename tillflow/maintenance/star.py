"""Star schema of event and order sales for BI tools: one fact table and three dimensions.

A sale is a distinct purchase event or a valid order. The fact table is append-only. Dimensions are rebuilt on every
load with stable surrogate keys, and each has an unknown member (key 0) for sales with a null dimension value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    isnotnull,
    isnull,
    lit,
    month,
    struct,
    unix_date,
    weekday,
    xxhash64,
    year,
)

from tillflow.analytics.orders import product_key
from tillflow.feeds.events import PURCHASE, is_event_type
from tillflow.feeds.messages import SEND_ORDER
from tillflow.functions.times import utc_date
from tillflow.layers import STRICT_ORDER
from tillflow.operators.running import total, with_preceding_balanced
from tillflow.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    MESSAGE_POSITION,
    PRODUCT_MASTER,
    SILVER_EVENT,
    TEXT,
    build_schema,
)
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch
from tillflow.sources.tables import open_dataset

UNKNOWN_KEY = 0
STAR_SCHEMAS = {
    "product": build_schema(
        product_sk=LONG, product_id=TEXT, category=TEXT, in_master=BOOLEAN
    ),
    "customer": build_schema(
        customer_sk=LONG,
        customer_id=LONG,
        customer_region=TEXT,
        region_as_of=MESSAGE_POSITION,
    ),
    "date": build_schema(date_sk=LONG, sale_date=DATE, week_start=DATE),
    "sales": build_schema(
        source=TEXT,
        sale_id=TEXT,
        variant=LONG,
        amount=DOUBLE,
        product_sk=LONG,
        customer_sk=LONG,
        date_sk=LONG,
    ),
}
_DIMENSIONS = ("product", "customer", "date")
# A retried purchase reuses its event id, so the key includes a row hash to distinguish rows with the same id.
_SALE_KEY = ["source", "sale_id", "variant"]


def load_sales_star(
    spark: SparkSession, silver: str, orders: str, master: str, target: str
) -> None:
    """Load sales from silver events and strictly validated orders into the star schema under ``target``."""
    inputs = zip((silver, orders, master), (SILVER_EVENT, STRICT_ORDER, PRODUCT_MASTER))
    load_sales(
        *(open_dataset(spark, source, schema).read() for source, schema in inputs),
        target,
    )


def load_sales(
    events: DataFrame, orders: DataFrame, master: DataFrame, target: str
) -> None:
    """Load sales that are not yet in the fact table. Inputs may be incremental or overlap previous loads.

    Dimensions are written before the facts that reference them, so an interrupted load is safe to rerun.
    """
    tables = star_tables(events.sparkSession, target)
    for table in tables.values():
        table.finish_interrupted()
    with Scratch(events.sparkSession) as scratch:
        new_sales = scratch.keep(
            _union_sales(events, orders).join(
                tables["sales"].read(), _SALE_KEY, "left_anti"
            )
        )
        tables["product"].replace(
            _build_product_dimension(tables["product"].read(), new_sales, master)
        )
        tables["customer"].replace(
            _build_customer_dimension(tables["customer"].read(), new_sales)
        )
        tables["date"].replace(_build_date_dimension(tables["date"].read(), new_sales))

        keyed = new_sales.withColumn("date_sk", _date_key())
        for name in ("product", "customer"):
            keyed = keyed.join(
                tables[name].read().select(f"{name}_id", f"{name}_sk"),
                f"{name}_id",
                "left",
            )
        facts = scratch.keep(
            keyed.fillna(UNKNOWN_KEY, [f"{name}_sk" for name in _DIMENSIONS])
        )
        check_referential_integrity(facts, tables)
        if not facts.isEmpty():
            tables["sales"].append(facts)


def read_sales(spark: SparkSession, target: str) -> DataFrame:
    """Read the sales fact table joined to its dimensions."""
    tables = star_tables(spark, target)
    sales = tables["sales"].read()
    columns = ["source", "sale_id", "amount"]
    for name in _DIMENSIONS:
        dimension = tables[name].read().drop("region_as_of")
        sales = sales.join(dimension, f"{name}_sk")
        columns = columns + dimension.columns
    return sales.select(columns)


def check_referential_integrity(facts: DataFrame, tables: dict[str, Folder]) -> None:
    """Raise ``ValueError`` unless every fact matches exactly one row in each dimension."""
    for name in _DIMENSIONS:
        key = f"{name}_sk"
        matches = (
            facts.select(key)
            .distinct()
            .join(tables[name].read().groupBy(key).count(), key, "left")
        )
        if violation := matches.filter(~col("count").eqNullSafe(1)).first():
            raise ValueError(
                f"{key} {violation[key]} is in {tables[name].path} {violation['count'] or 0} times"
            )


def star_tables(spark: SparkSession, target: str) -> dict[str, Folder]:
    return {
        name: Folder(spark, f"{target}/{name}", schema)
        for name, schema in STAR_SCHEMAS.items()
    }


def _union_sales(events: DataFrame, orders: DataFrame) -> DataFrame:
    purchases = (
        events.filter(is_event_type(PURCHASE)).select(*SILVER_EVENT.names).distinct()
    )
    event_sales = purchases.select(
        lit("event").alias("source"),
        col("event_id").alias("sale_id"),
        xxhash64(*SILVER_EVENT.names, *map(isnull, SILVER_EVENT.names)).alias(
            "variant"
        ),
        "amount",
        product_key(col("product_id")).alias("product_id"),
        col("user_id").alias("customer_id"),
        col("event_date").alias("sale_date"),
    )
    order_sales = orders.select(
        lit("order").alias("source"),
        col("order_id").cast("string").alias("sale_id"),
        lit(0).alias("variant"),
        "amount",
        "product_id",
        "customer_id",
        utc_date("msg_timestamp").alias("sale_date"),
        col("region").alias("customer_region"),
        struct(*MESSAGE_POSITION.names).alias("region_as_of"),
    )
    return event_sales.unionByName(order_sales, allowMissingColumns=True)


def _build_product_dimension(
    existing: DataFrame, sales: DataFrame, master: DataFrame
) -> DataFrame:
    lookup = master.groupBy("product_id").agg(
        F.min("category").alias("category"), lit(True).alias("in_master")
    )
    return (
        _assign_surrogate_keys(existing, sales, "product")
        .join(lookup, "product_id", "left")
        .fillna(False, "in_master")
    )


def _build_customer_dimension(existing: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the customer dimension, taking each customer's region from their latest order across all loads."""
    columns = ["customer_id", "customer_region", "region_as_of"]
    region_versions = (
        existing.select(columns)
        .union(sales.select(columns))
        .filter(isnotnull("region_as_of"))
    )
    latest = F.max(
        struct(*[f"region_as_of.{name}" for name in SEND_ORDER], *columns[1:])
    ).alias("latest")
    regions = (
        region_versions.groupBy("customer_id")
        .agg(latest)
        .select("customer_id", "latest.*")
    )
    return _assign_surrogate_keys(existing, sales, "customer").join(
        regions, "customer_id", "left"
    )


def _build_date_dimension(existing: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day from the first to the last sale, plus the unknown member."""
    day = unix_date("sale_date")
    start, end = (
        existing.select("sale_date")
        .union(sales.select("sale_date"))
        .agg(F.min(day), F.max(day) + 1)
        .first()
    )
    days = sales.sparkSession.range(start or 0, end or 0).select(
        date_from_unix_date(col("id").cast("int"))
    )
    days = (
        days.union(sales.sparkSession.range(1).select(lit(None)))
        .toDF("sale_date")
        .repartition(1)
    )
    week_start = date_sub("sale_date", weekday("sale_date"))
    return days.withColumns(
        {"date_sk": coalesce(_date_key(), lit(UNKNOWN_KEY)), "week_start": week_start}
    )


def _assign_surrogate_keys(
    existing: DataFrame, sales: DataFrame, dimension_name: str
) -> DataFrame:
    """Return surrogate and natural keys for existing, new and unknown members. New keys continue from the maximum."""
    surrogate_key = f"{dimension_name}_sk"
    natural_key = f"{dimension_name}_id"
    existing_keys = existing.select(surrogate_key, natural_key).filter(
        col(surrogate_key) != UNKNOWN_KEY
    )
    max_key = existing_keys.agg(F.max(surrogate_key)).first()[0] or UNKNOWN_KEY
    new_ids = (
        sales.select(natural_key)
        .dropna()
        .distinct()
        .join(existing_keys, natural_key, "left_anti")
    )
    numbered = with_preceding_balanced(
        new_ids, [], [natural_key], earlier=total(lit(1))
    )
    unknown_member = sales.sparkSession.range(1).select(lit(UNKNOWN_KEY), lit(None))
    return existing_keys.union(
        numbered.select(max_key + 1 + col("earlier"), natural_key)
    ).union(unknown_member)


def _date_key() -> Column:
    return (
        year("sale_date").cast("long") * 10_000
        + month("sale_date") * 100
        + F.day("sale_date")
    )
