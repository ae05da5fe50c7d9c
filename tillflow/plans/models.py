"""Plans that train models on the earlier weeks of input data and apply them to the final week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds.payments import silver_payments
from tillflow.models.demand import forecast_demand
from tillflow.models.payment_failures import predict_failure_risk
from tillflow.models.purchases import predict_purchase_propensity
from tillflow.models.recommendations import recommend_products
from tillflow.models.segments import segment_users
from tillflow.plans import inputs
from tillflow.plans.inputs import Tables

LAST_EVENT_WEEK = date(2025, 2, 24)
LAST_PAYMENT_WEEK = date(2025, 3, 3)


def user_segments(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster users into four segments by activity and spend."""
    return segment_users(inputs.history(spark, tables))


def session_purchase_model(
    spark: SparkSession, tables: Tables, train_before: date = LAST_EVENT_WEEK
) -> DataFrame:
    """Predict each holdout session's purchase probability from its view and add-to-cart events."""
    return predict_purchase_propensity(inputs.history(spark, tables), train_before)


def product_recommendations(
    spark: SparkSession, tables: Tables, train_before: date = LAST_EVENT_WEEK
) -> DataFrame:
    """Recommend ten previously unseen products to each user."""
    return recommend_products(inputs.history(spark, tables), train_before)


def product_demand_forecast(
    spark: SparkSession, tables: Tables, first_day: date = LAST_EVENT_WEEK
) -> DataFrame:
    """Return forecast and actual purchases per product for the week starting on ``first_day``."""
    return forecast_demand(inputs.history(spark, tables), first_day)


def payment_failure_model(
    spark: SparkSession, tables: Tables, train_before: date = LAST_PAYMENT_WEEK
) -> DataFrame:
    """Predict each holdout payment attempt's failure probability from features available at the time of the attempt."""
    return predict_failure_risk(
        silver_payments(inputs.read(spark, tables, "payment_topic")), train_before
    )
