"""Analytics queries that run against a snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickstar.analytics import (
    journeys,
    products,
    sketches,
    summaries,
    traffic,
    visitors,
)
from clickstar.schemas import (
    DIM_DEVICE,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_REFERRER,
    DIM_STORE,
    FACT,
)
from clickstar.sources import snapshot
from clickstar.sources.snapshot import MONTH_END, MONTH_START, table, tables


def views_by_country_device(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count views and visitors per store country and device type."""
    return traffic.aggregate_by_country_and_device(
        *tables(spark, snapshot_dir, FACT, DIM_LOCATION, DIM_DEVICE)
    )


def store_ranking_by_country(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank stores by views within each country."""
    return traffic.rank_stores(
        *tables(spark, snapshot_dir, FACT, DIM_STORE, DIM_LOCATION)
    )


def top_referrers_by_store(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each store's top five external referrer domains by views."""
    return traffic.rank_top_referrers(
        *tables(spark, snapshot_dir, FACT, DIM_STORE, DIM_REFERRER)
    )


def browser_os_share(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute daily views and traffic share per browser and operating system."""
    return traffic.compute_browser_shares(
        *tables(spark, snapshot_dir, FACT, DIM_DEVICE)
    )


def hourly_traffic(
    spark: SparkSession,
    snapshot_dir: str,
    start: datetime = MONTH_START,
    end: datetime = MONTH_END,
) -> DataFrame:
    """Compute hourly views per store for the month, with a rolling 24-hour total."""
    return traffic.compute_rolling_hourly_views(
        *tables(spark, snapshot_dir, FACT, DIM_STORE), start, end
    )


def traffic_cube(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the traffic cube table for dashboards and return its contents."""
    warehouse = snapshot.warehouse(spark, snapshot_dir)
    return summaries.refresh_cube(warehouse, snapshot.empty_warehouse(spark)).read()


def campaign_traffic(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count views, visitors and cart additions per UTM source and campaign."""
    return traffic.aggregate_by_campaign(table(spark, snapshot_dir, FACT))


def top_products_daily(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ten most viewed products per day."""
    return products.rank_daily_top_products(
        *tables(spark, snapshot_dir, FACT, DIM_PRODUCT)
    )


def trending_products(
    spark: SparkSession, snapshot_dir: str, end: datetime = MONTH_END
) -> DataFrame:
    """Rank products by week-over-week gain in views, largest first."""
    return products.rank_trending_products(
        *tables(spark, snapshot_dir, FACT, DIM_PRODUCT), end
    )


def option_popularity(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count selections of each product's option values, such as sizes and finishes."""
    return products.count_option_selections(snapshot.messages(spark, snapshot_dir))


def co_viewed_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each product's top ten co-viewed products by shared visitors."""
    return products.find_co_viewed_products(
        *tables(spark, snapshot_dir, FACT, DIM_PRODUCT)
    )


def product_pagerank(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each product's PageRank in the product-to-product transition graph."""
    return products.compute_product_pagerank(
        *tables(spark, snapshot_dir, FACT, DIM_PRODUCT)
    )


def active_visitors(
    spark: SparkSession,
    snapshot_dir: str,
    start: datetime = MONTH_START,
    end: datetime = MONTH_END,
) -> DataFrame:
    """Count daily active, 7-day active and new visitors for each day of the month."""
    return visitors.compute_daily_activity(
        table(spark, snapshot_dir, FACT), start.date(), end.date()
    )


def retention_cohorts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return visitors.compute_cohort_retention(table(spark, snapshot_dir, FACT))


def crawler_bursts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find IP addresses with 20 or more views in a minute, which inflate reported traffic."""
    return visitors.detect_bursts(table(spark, snapshot_dir, FACT))


def identity_resolution(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Map each device to a shopper identity using shared email addresses."""
    return visitors.resolve_identities(snapshot.messages(spark, snapshot_dir))


def visitor_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sessionize each visitor's views with a 30-minute inactivity timeout."""
    return journeys.sessions(table(spark, snapshot_dir, FACT))


def purchase_funnel(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count sessions per store at each funnel step: product view, cart, checkout and purchase."""
    return journeys.compute_funnel(*tables(spark, snapshot_dir, FACT, DIM_STORE))


def page_transitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate transitions between event types, including session entries and exits."""
    return journeys.transitions(table(spark, snapshot_dir, FACT))


def referrer_attribution(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Attribute each purchase to the visitor's last external referrer within seven days."""
    return journeys.attribute_last_touch(
        *tables(spark, snapshot_dir, FACT, DIM_REFERRER)
    )


def navigation_entries(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each page view with its entry page and that page's referrer."""
    return journeys.entries(table(spark, snapshot_dir, FACT))


def approx_unique_visitors(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write a visitor sketch per store and day, then estimate all totals from the sketches alone."""
    warehouse = snapshot.warehouse(spark, snapshot_dir)
    sketch_table = summaries.refresh_visitor_sketches(
        warehouse, snapshot.empty_warehouse(spark)
    )
    return sketches.estimate_unique_visitors(sketch_table.read())


def approx_delay_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the daily p50, p95 and p99 ingestion delay."""
    return sketches.estimate_delay_quantiles(table(spark, snapshot_dir, FACT))


def approx_heavy_hitters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the IP addresses, pages and referrers that each account for at least 0.1% of traffic."""
    columns = ("ip_address", "current_url", "referrer_url")
    return sketches.find_heavy_hitters(table(spark, snapshot_dir, FACT), columns)
