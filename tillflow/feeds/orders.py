"""Parsing and validation for orders, whose six fields all arrive as strings.

There are two rule sets. The *valid* and *invalid* tables use the lenient rules, under which some rows end up
in neither table. Under the strict rules, every row is either valid or has validation error codes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    explode,
    isnull,
    lit,
    sequence,
    split,
    when,
)

from tillflow.feeds.messages import SEND_ORDER
from tillflow.functions.numbers import is_finite, to_double, to_int
from tillflow.operators.columns import (
    conform_to_schema,
    all_not_null,
    with_computed_once,
)
from tillflow.operators.dedup import first_per_key
from tillflow.operators.payloads import with_json_fields
from tillflow.schemas import INVALID_ORDER, ORDER_PAYLOAD, TYPED_ORDER, VALID_ORDER

# Supported regions and the product id format, which allows at most 1,000 distinct ids.
REGIONS = ("US", "UK", "IN", "AU", "CA")
PRODUCT_ID_FORMAT = r"^P\d{3}\z"
ORDER_KEY = ("order_id",)
LOAD_ORDER = ("load_time", *SEND_ORDER)

_TYPED_COLUMN_NAMES = {
    "order_id_num": "order_id",
    "cust_id_num": "customer_id",
    "quantity_num": "quantity",
    "amount_num": "amount",
}


def parse_order_fields(raw: DataFrame) -> DataFrame:
    """Extract the six order fields from the JSON in ``msg_value`` as string columns."""
    return with_json_fields(raw, "msg_value", ORDER_PAYLOAD).drop("readable")


def with_numeric_columns(orders: DataFrame) -> DataFrame:
    """Add numeric ``*_num`` columns for the ids, quantity and amount. Unparseable values become null."""
    int_columns = {
        f"{name}_num": to_int(col(name)) for name in ("order_id", "cust_id", "quantity")
    }
    return with_computed_once(
        orders, **int_columns, amount_num=to_double(col("amount"))
    )


def parse_orders(raw: DataFrame) -> DataFrame:
    """Parse raw orders, adding the six string fields and the numeric ``*_num`` columns."""
    return with_numeric_columns(parse_order_fields(raw))


def to_typed_orders(orders: DataFrame) -> DataFrame:
    """Replace string columns with their numeric versions and rename ``cust_id`` to ``customer_id``."""
    return orders.drop("order_id", "cust_id", "quantity", "amount").withColumnsRenamed(
        _TYPED_COLUMN_NAMES
    )


def passes_lenient_checks() -> Column:
    """Return whether a parsed order passes the lenient checks for the valid table."""
    return all_not_null(*ORDER_PAYLOAD.names) & _within_limits()


def fails_lenient_checks() -> Column:
    """Return whether an order fails a lenient check. One missing only region or customer neither passes nor fails."""
    return ~(
        all_not_null("product_id", "order_id", "amount_num", "quantity_num")
        & _within_limits()
    )


def get_lenient_orders(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass the lenient checks as typed orders."""
    return to_typed_orders(parse_orders(raw).filter(passes_lenient_checks())).select(
        *TYPED_ORDER.names, "job_id", *LOAD_ORDER
    )


def deduplicate_lenient_orders(raw: DataFrame) -> DataFrame:
    """Keep the first row that passes the lenient checks for each order id. Unparseable ids share one null key."""
    return first_per_key(get_lenient_orders(raw), ORDER_KEY, LOAD_ORDER)


def to_valid(orders: DataFrame, master: DataFrame, job_id: str) -> DataFrame:
    """Build the valid table: one row per deduplicated order and matching product master row, with audit columns."""
    matched = orders.join(
        broadcast(build_product_catalogue(master).select("product_id", "listings")),
        "product_id",
    )
    per_listing = matched.withColumn("listing", explode(sequence(lit(1), "listings")))
    audit_cols = {
        "raw_job_id": col("job_id"),
        "silver_load_time": current_timestamp(),
        "silver_job_id": lit(job_id),
    }
    return conform_to_schema(per_listing.withColumns(audit_cols), VALID_ORDER)


def to_invalid(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Build the invalid table: raw orders that both fail a lenient check and have no match in the product master."""
    failed_orders = parse_orders(raw).filter(fails_lenient_checks())
    return conform_to_schema(
        failed_orders.join(master.select("product_id"), "product_id", "left_anti"),
        INVALID_ORDER,
    )


def build_product_catalogue(master: DataFrame) -> DataFrame:
    """Return one row per well-formed product id, with its ``listings`` count and minimum ``category``.

    The id format limits the result to 1,000 rows regardless of the master's size, so it is safe to broadcast.
    """
    products = master.filter(_is_valid_product_id()).groupBy("product_id")
    return products.agg(
        count("*").alias("listings"), F.min("category").alias("category")
    )


def with_validation_errors(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``reasons`` to parsed orders: the first error code per field, comma-separated, or an empty string."""
    product_id = col("product_id")
    amount = col("amount_num")
    quantity = col("quantity_num")
    checks_by_field = [
        {
            "null_product": product_id.isNull(),
            "empty_product": product_id == "",
            "bad_product_format": ~_is_valid_product_id(),
            "unknown_product": isnull("listings"),
        },
        {
            "null_amount": isnull("amount"),
            "invalid_amount": amount.isNull() | ~is_finite(amount),
            "nonpositive_amount": amount <= 0,
        },
        {
            "null_quantity": isnull("quantity"),
            "invalid_quantity": quantity.isNull(),
            "nonpositive_quantity": quantity <= 0,
        },
        {
            "null_region": isnull("region"),
            "unknown_region": ~col("region").isin(*REGIONS),
        },
        {
            "null_order_id": isnull("order_id"),
            "invalid_order_id": isnull("order_id_num"),
        },
        {"null_cust_id": isnull("cust_id"), "invalid_cust_id": isnull("cust_id_num")},
    ]
    codes = [
        coalesce(*[when(failed, code) for code, failed in checks.items()])
        for checks in checks_by_field
    ]
    joined = orders.join(
        broadcast(build_product_catalogue(master).select("product_id", "listings")),
        "product_id",
        "left",
    )
    return with_computed_once(joined, reasons=concat_ws(",", *codes)).drop("listings")


def has_validation_errors() -> Column:
    return col("reasons") != ""


def validation_error_codes() -> Column:
    """Return an order's ``reasons`` as an array, or null if the order is valid."""
    return when(has_validation_errors(), split("reasons", ","))


def get_strict_orders(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Return the raw rows that pass the strict checks as typed orders."""
    valid_orders = with_validation_errors(parse_orders(raw), master).filter(
        ~has_validation_errors()
    )
    return to_typed_orders(valid_orders).select(*TYPED_ORDER.names, *LOAD_ORDER)


def deduplicate_strict_orders(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Keep the first row that passes the strict checks for each order id."""
    return first_per_key(get_strict_orders(raw, master), ORDER_KEY, LOAD_ORDER)


def _is_valid_product_id() -> Column:
    return col("product_id").rlike(PRODUCT_ID_FORMAT)


def _within_limits() -> Column:
    """Check the value constraints. Evaluates to null, not false, if the only problem is a missing value."""
    is_positive = (col("amount_num") > 0) & (col("quantity_num") > 0)
    return is_positive & col("region").isin(*REGIONS) & _is_valid_product_id()
