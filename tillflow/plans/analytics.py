"""Batch reports on users, products and orders."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import baskets, orders, products, revenue, sketches, users
from tillflow.feeds.orders import get_strict_orders
from tillflow.maintenance.sketches import store_user_sketches
from tillflow.plans import inputs
from tillflow.plans.inputs import Tables
from tillflow.schemas import USER_SKETCHES
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch


def user_metrics_exact(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the event count, exact session count and spend per user."""
    return users.exact_user_metrics(inputs.history(spark, tables))


def weekly_retention(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute user retention by weekly cohort."""
    return users.retention(inputs.history(spark, tables))


def user_rfm_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return users.rfm_scores(inputs.history(spark, tables))


def active_users_approx(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate daily and rolling weekly active users from stored daily sketches."""
    sketch_path = Scratch(spark).path("user_sketches")
    store_user_sketches(spark, inputs.location(tables, "event_history"), sketch_path)
    return sketches.active_users(Folder(spark, sketch_path, USER_SKETCHES).read())


def heavy_hitter_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the users and products that each account for at least 1% of all events."""
    return sketches.heavy_hitters(inputs.history(spark, tables))


def daily_revenue_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute gap-filled daily revenue with a running total, weekly mean and week-on-week ratio."""
    return revenue.revenue_trend(inputs.history(spark, tables))


def top_products_daily(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the ten best-selling products per day."""
    return products.top_products(inputs.history(spark, tables))


def product_ordered_funnel(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count sessions per product through the ordered funnel of view, cart and purchase."""
    return products.ordered_funnel(inputs.history(spark, tables))


def product_navigation_rank(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each product's PageRank from transitions between product pages."""
    return products.compute_product_pagerank(inputs.history(spark, tables))


def products_bought_together(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find product pairs purchased in the same sessions and compute their lift."""
    return baskets.compute_product_pair_lift(inputs.history(spark, tables))


def product_bundle_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group products into the connected components of the co-purchase graph."""
    return baskets.find_bundle_groups(inputs.history(spark, tables))


def orders_region_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build a gold table of order sales by region and product category, with subtotals."""
    sales = orders.region_rollup(
        inputs.good_orders(spark, tables), inputs.master(spark, tables)
    )
    gold = Folder(spark, Scratch(spark).path("region_sales"), sales.schema)
    gold.replace(sales)
    return gold.read()


def product_cross_feed(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare event engagement with order sales, reconciling the two feeds' product ID formats."""
    history = inputs.history(spark, tables)
    master = inputs.master(spark, tables)
    return orders.compare_engagement_and_sales(
        history, inputs.good_orders(spark, tables), master
    )


def order_price_outliers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find valid orders whose unit price is an outlier for their product."""
    return orders.find_price_outliers(inputs.good_orders(spark, tables))


def orders_version_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every version of each order with its validity interval (SCD Type 2)."""
    versions = get_strict_orders(
        inputs.read(spark, tables, "orders_raw"), inputs.master(spark, tables)
    )
    return orders.build_order_history(versions)


def daily_revenue_overcount(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute how much daily gold revenue comes from purchase retries or duplicate writes."""
    return revenue.compute_duplicate_revenue(inputs.history(spark, tables))
