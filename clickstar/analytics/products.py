"""Product analytics: popularity, trends, option selections, co-views and PageRank."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.events.parsing import get_deduplicated_events
from clickstar.functions.payloads import last_value
from clickstar.functions.times import ntz_literal
from clickstar.operators.cooccurrence import top_cooccurring_items
from clickstar.operators.graphs import pagerank
from clickstar.operators.joins import lookup_join
from clickstar.operators.ranking import with_rank, top_n_per_group
from clickstar.operators.sequences import BURST_SECONDS, neighbours
from clickstar.operators.sessions import SESSION_TIMEOUT_SECONDS
from clickstar.sources.scratch import materialize


def product_views(fact: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Return `product_id` and `columns` for fact rows that match the product dimension.

    An inner join to a plain table lets Spark broadcast based on size, or else split skewed
    partitions.
    """
    return fact.join(products, "product_key").select("product_id", *columns)


def rank_daily_top_products(
    fact: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most viewed products per day, breaking ties by lowest product ID."""
    daily_counts = (
        product_views(
            fact.dropna(subset="event_ts"), products, "event_ts", "ip_address"
        )
        .groupBy(F.to_date("event_ts").alias("view_day"), "product_id")
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("ip_address").alias("visitors"),
        )
    )
    top_products = top_n_per_group(
        daily_counts, ["view_day"], [F.desc("views"), "product_id"], top_n
    )
    return top_products.select("view_day", "place", "product_id", "views", "visitors")


def rank_trending_products(
    fact: DataFrame,
    products: DataFrame,
    end: datetime,
    period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Rank products by period-over-period gain in views, for the period ending at `end`."""
    event_ts = F.col("event_ts")
    views_in_range = fact.filter(
        (event_ts >= ntz_literal(end - 2 * period)) & (event_ts < ntz_literal(end))
    )
    is_recent = event_ts >= ntz_literal(end - period)
    changes = (
        product_views(views_in_range, products, "event_ts")
        .groupBy("product_id")
        .agg(
            F.count_if(is_recent).alias("recent_views"),
            F.count_if(~is_recent).alias("earlier_views"),
        )
        .withColumn("gain", F.col("recent_views") - F.col("earlier_views"))
        .withColumn("growth", F.try_divide("gain", "earlier_views"))
    )
    changes = materialize(changes, "changes")
    return with_rank(changes, [], F.col("gain")).select(*changes.columns, "place")


def count_option_selections(messages: DataFrame) -> DataFrame:
    """Count selections of each product option value, deduplicated within each event."""

    def parse_selection(option: Column) -> Column:
        label = last_value(option, "label")
        value = last_value(option, "value")
        return F.struct(label.alias("option_label"), value.alias("option_value"))

    option_keys = ["product_id", "option_label"]
    selections = F.inline(F.array_distinct(F.transform("option", parse_selection)))
    counts = (
        get_deduplicated_events(messages, ["product_id", "collection", "option"])
        .select("product_id", "collection", selections)
        .dropna(subset=[*option_keys, "option_value"])
        .groupBy(*option_keys, "option_value")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("collection") == "cart_add").alias("cart_adds"),
        )
    )
    # Avoid a window function: free-text options such as engravings can have one value per event.
    counts = materialize(counts, "option-counts")
    totals = counts.groupBy(*option_keys).agg(F.sum("events").alias("total"))
    share = (F.col("events") / F.col("total")).alias("share")
    return lookup_join(counts, totals, option_keys).select(*counts.columns, share)


def find_co_viewed_products(
    fact: DataFrame, products: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each product's top co-viewed products by shared visitors, with exact Jaccard similarity."""
    product_visitors = product_views(
        fact.dropna(subset="ip_address"), products, "ip_address"
    ).distinct()
    return top_cooccurring_items(
        product_visitors.toDF("item", "basket"), top_n, min_shared
    ).select(
        F.col("item").alias("product_id"),
        "place",
        F.col("partner").alias("other_product_id"),
        F.col("shared").alias("shared_visitors"),
        (F.col("shared") / F.col("either")).alias("similarity"),
    )


def compute_product_pagerank(
    fact: DataFrame, products: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the graph of product-to-product transitions within sessions."""
    views = (
        product_views(fact, products, "ip_address", "time_stamp").dropna().distinct()
    )
    pairs = neighbours(
        views, ["ip_address"], ["time_stamp", "product_id"], BURST_SECONDS
    )
    source = F.col("earlier.product_id")
    target = F.col("later.product_id")
    gap_seconds = F.try_subtract("later.time_stamp", "earlier.time_stamp")
    is_transition = (source != target) & (gap_seconds <= SESSION_TIMEOUT_SECONDS)
    # Every view is the target of one pair. Keep non-transitions so their products remain nodes.
    incoming_counts = materialize(
        pairs.filter(target.isNotNull())
        .groupBy(F.when(is_transition, source).alias("source"), target.alias("target"))
        .agg(F.count_if(is_transition).alias("weight")),
        "product-moves",
    )
    nodes = incoming_counts.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    scores = pagerank(
        nodes.select("node"), incoming_counts.dropna(), iterations, damping
    )
    return scores.join(nodes, "node").withColumnRenamed("node", "product_id")
