"""Run the models on a snapshot. Predictive models hold out the last week of the month."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickstar.functions.times import EPOCH
from clickstar.models.forecast import WEEK, forecast_week
from clickstar.models.propensity import predict_cart_adds
from clickstar.models.recommendations import recommend
from clickstar.models.segments import segment_visitors
from clickstar.schemas import DIM_PRODUCT, DIM_STORE, FACT
from clickstar.sources.snapshot import MONTH_END, table, tables

HOLDOUT_START = MONTH_END - WEEK


def product_recommendations(
    spark: SparkSession, snapshot_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Recommend ten unseen products per visitor, based on views before the cutoff."""
    return recommend(*tables(spark, snapshot_dir, FACT, DIM_PRODUCT), cutoff)


def cart_propensity(
    spark: SparkSession, snapshot_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the add-to-cart probability of each session starting at or after the cutoff."""
    return predict_cart_adds(
        table(spark, snapshot_dir, FACT), (cutoff - EPOCH) // timedelta(seconds=1)
    )


def visitor_segments(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Assign each visitor to one of five segments, from one-time visitors to heavy shoppers."""
    return segment_visitors(table(spark, snapshot_dir, FACT))


def traffic_forecast(
    spark: SparkSession, snapshot_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual views per store and hour for the week starting at the cutoff."""
    return forecast_week(*tables(spark, snapshot_dir, FACT, DIM_STORE), cutoff)
