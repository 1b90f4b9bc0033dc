"""Forecast each store's hourly views from its traffic level and daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.analytics.traffic import store_hours
from clickstar.functions.times import ntz_literal
from clickstar.sources.scratch import materialize

WEEK = timedelta(days=7)

# Prior strength: at this many views, a store's hourly profile and the global one have equal weight.
_PRIOR_VIEWS = 2_000
# The weight of a view before decay. Weights are integers, so their sums are exact in any order.
_WEIGHT_SCALE = 1_000


def forecast_week(
    fact: DataFrame, stores: DataFrame, start: datetime, half_life_days: float = 28
) -> DataFrame:
    """Return actual `views` and their `forecast` per store and hour for the week from `start`.

    The forecast is the weekday's weighted median total, times the store's share of all views,
    times the hour's share of the store's daily views. Hourly shares of small stores are smoothed
    towards the global profile.

    All rows before `start` are used for training. Weights halve every `half_life_days` but never
    reach zero, so timestamps from a clock that is years behind are handled safely.
    """
    event_ts = F.col("event_ts")
    weight_sum = F.sum("weight")
    age_days = F.date_diff(F.to_date(ntz_literal(start)), "day")
    history = (
        fact.filter(event_ts < ntz_literal(start))
        .groupBy(
            "store_key",
            F.to_date(event_ts).alias("day"),
            F.hour(event_ts).alias("hour"),
        )
        .count()
        .join(stores, "store_key")
        .withColumn("weight", F.col("count") * _decay_weight(age_days / half_life_days))
    )
    history = materialize(history, "store-hours")

    # A view-weighted median is robust to a one-off sale and to sparse days caused by clock skew.
    daily_totals = history.groupBy("day").agg(
        F.sum("count").alias("total"), weight_sum.alias("weight")
    )
    weighted_median = F.percentile("total", 0.5, F.col("weight"))
    weekday_levels = daily_totals.groupBy(F.weekday("day").alias("weekday")).agg(
        weighted_median.alias("level")
    )
    level = F.coalesce("level", daily_totals.select(weighted_median).scalar())

    global_hourly = history.groupBy("hour").agg(weight_sum.alias("all_at_hour"))
    store_hourly = history.groupBy("store_id", "hour").agg(
        weight_sum.alias("own_at_hour")
    )
    store_totals = history.groupBy("store_id").agg(weight_sum.alias("own"))
    global_total = history.select(weight_sum).scalar()
    prior_weight = _PRIOR_VIEWS * _WEIGHT_SCALE
    global_share = (F.col("all_at_hour") + prior_weight / 24) / (
        global_total + prior_weight
    )
    smoothed_share = (F.col("own_at_hour") + prior_weight * global_share) / (
        F.col("own") + prior_weight
    )
    forecast = F.coalesce(
        level * F.col("own") / global_total * smoothed_share, F.lit(0.0)
    )
    return (
        store_hours(fact, stores, start, start + WEEK)
        .withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})
        .join(F.broadcast(global_hourly), "hour", "left")
        .join(F.broadcast(weekday_levels), "weekday", "left")
        .join(store_hourly, ["store_id", "hour"], "left")
        .join(store_totals, "store_id", "left")
        .fillna(0, ["all_at_hour", "own_at_hour", "own"])
        .select("store_id", "hour_start", "views", forecast.alias("forecast"))
    )


def _decay_weight(half_lives: Column) -> Column:
    return F.floor(_WEIGHT_SCALE * F.pow(0.5, half_lives)) + 1
