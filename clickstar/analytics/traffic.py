"""Traffic analytics by country, store, referrer, device, hour and campaign."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.numbers import share_within
from clickstar.functions.times import TimeGrid, ntz_literal
from clickstar.functions.urls import extract_domain, is_external, query_parameter
from clickstar.operators.ranking import top_n_per_group
from clickstar.sources.scratch import materialize


def aggregate_by_country_and_device(
    fact: DataFrame, locations: DataFrame, devices: DataFrame
) -> DataFrame:
    """Count views, product views and visitors per store country and device type."""
    per_visitor = fact.groupBy("location_key", "device_key", "ip_address").agg(
        F.count("*").alias("views"), F.count("product_key").alias("product_views")
    )
    return (
        _join_dimensions(per_visitor, locations.drop("ip_address"), devices)
        .groupBy("country_code", "device_type")
        .agg(
            _total_views(),
            F.sum("product_views").alias("product_views"),
            _unique_visitors(),
        )
    )


def rank_stores(fact: DataFrame, stores: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank stores by views within each country, with traffic share. Ties get the same rank."""
    rank_window = Window.partitionBy("country_code").orderBy(F.desc("views"))
    return (
        _join_dimensions(
            _count_views_by(fact, "store_key", "location_key"), stores, locations
        )
        .dropna(subset=["country_code", "store_id"])
        .groupBy("country_code", "store_id")
        .agg(_total_views())
        .withColumn("share", share_within("views", "country_code"))
        .withColumn("place", F.rank().over(rank_window))
    )


def rank_top_referrers(
    fact: DataFrame, stores: DataFrame, referrers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each store's top external referrer domains, with their share of its referred views."""
    page_domain = extract_domain(F.col("current_url")).alias("page_domain")
    external_views = (
        _join_dimensions(
            _count_views_by(fact, "store_key", "referrer_key", page_domain),
            stores,
            referrers,
        )
        .dropna(subset="store_id")
        .filter(is_external(F.col("referrer_domain"), F.col("page_domain")))
        .groupBy("store_id", "referrer_domain")
        .agg(_total_views())
    )
    external_views = materialize(external_views, "referrers")
    totals = external_views.groupBy("store_id").agg(F.sum("views").alias("total"))
    share = (F.col("views") / F.col("total")).alias("share")
    return (
        top_n_per_group(
            external_views, ["store_id"], [F.desc("views"), "referrer_domain"], top_n
        )
        .join(totals, "store_id")
        .select("store_id", "place", "referrer_domain", "views", share)
    )


def compute_browser_shares(fact: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute daily views per browser and OS, with shares of the overall and per-OS daily totals."""
    view_day = F.to_date("event_ts").alias("view_day")
    return (
        _join_dimensions(
            _count_views_by(fact.dropna(subset="event_ts"), view_day, "device_key"),
            devices,
        )
        .groupBy("view_day", "browser", "os")
        .agg(_total_views())
        .withColumn("day_share", share_within("views", "view_day"))
        .withColumn("os_share", share_within("views", "view_day", "os"))
    )


def store_hours(
    fact: DataFrame, stores: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count `views` per store and `hour_start` in [`start`, `end`), zero-filling missing hours."""
    grid = TimeGrid(start, end)
    event_ts = F.col("event_ts")
    views_in_range = fact.filter(
        (event_ts >= ntz_literal(start)) & (event_ts < ntz_literal(end))
    )
    hourly_counts = _count_views_by(
        views_in_range, "store_key", grid.floor(event_ts).alias("tick")
    )
    hour_indices = F.explode(F.sequence(F.lit(0), F.lit(grid.size - 1)))
    return (
        hourly_counts.join(stores, "store_key")
        .select("store_id", "tick", "views")
        .union(stores.select("store_id", hour_indices, F.lit(0)))
        .groupBy("store_id", grid.time_of(F.col("tick")).alias("hour_start"))
        .agg(_total_views())
    )


def compute_rolling_hourly_views(
    fact: DataFrame, stores: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute hourly views per store, with a rolling 24-hour total and a 24-hour lag."""
    store_window = Window.partitionBy("store_id").orderBy("hour_start")
    return (
        store_hours(fact, stores, start - timedelta(days=1), end)
        .withColumn("views_24h", F.sum("views").over(store_window.rowsBetween(-23, 0)))
        .withColumn("views_day_before", F.lag("views", 24).over(store_window))
        .filter(F.col("hour_start") >= ntz_literal(start))
    )


def cube(
    fact: DataFrame,
    locations: DataFrame,
    stores: DataFrame,
    devices: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Count views and exact visitors for all 16 grouping sets of country, store, device type and hour.

    `rolled_up` is a bitmask of aggregated columns that distinguishes subtotals from null values.

    `DataFrame.cube` with a distinct count would shuffle every visitor 16 times. Instead, rows are
    repartitioned by visitor first, then exploded and aggregated within each partition.
    """
    bits = {"country_code": 8, "store_id": 4, "device_type": 2, "hour": 1}
    rolled_up = F.col("rolled_up")
    grouping_cols = (
        F.when(rolled_up.bitwiseAND(bits[name]) == 0, F.col(name)).alias(name)
        for name in bits
    )
    view_counts = _count_views_by(
        fact, "location_key", "store_key", "device_key", "date_key", "ip_address"
    )
    return (
        _join_dimensions(
            view_counts, locations.drop("ip_address"), stores, devices, dates
        )
        .groupBy(*bits, "ip_address")
        .agg(_total_views())
        .repartition("ip_address")
        .withColumn(
            "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(sum(bits.values()))))
        )
        .groupBy("ip_address", rolled_up, *grouping_cols)
        .agg(_total_views())
        .groupBy(rolled_up, *bits)
        .agg(_total_views(), F.count("ip_address").alias("visitors"))
    )


def aggregate_by_campaign(fact: DataFrame) -> DataFrame:
    """Count views, visitors and cart additions per UTM source and campaign in the page URL."""
    url = F.col("current_url")
    utm_params = {
        name: query_parameter(url, name) for name in ("utm_source", "utm_campaign")
    }
    return (
        fact.filter(url.contains("utm_source="))
        .withColumns(utm_params)
        .dropna(subset="utm_source")
        .groupBy(*utm_params)
        .agg(
            F.count("*").alias("views"),
            _unique_visitors(),
            F.count_if(F.col("collection") == "cart_add").alias("cart_adds"),
        )
    )


def _count_views_by(fact: DataFrame, *keys: Column | str) -> DataFrame:
    """Count views by `keys`. Pre-aggregating before a join reduces skew from hot keys."""
    return fact.groupBy(*keys).agg(F.count("*").alias("views"))


def _join_dimensions(df: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Left join each dimension on its first column.

    `df` is already aggregated, so Spark can choose each join strategy from runtime statistics.
    """
    for dimension in dimensions:
        df = df.join(dimension, dimension.columns[0], "left")
    return df


def _total_views() -> Column:
    return F.sum("views").alias("views")


def _unique_visitors() -> Column:
    return F.count_distinct("ip_address").alias("visitors")
