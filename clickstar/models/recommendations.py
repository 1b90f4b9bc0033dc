"""Recommend unseen products from the site sections that a visitor browses.

A visitor's next product is modelled as a mixture: each section is weighted by the number of
products the visitor viewed there, and the whole catalogue gets a small prior weight. Within each
component, products are drawn by popularity. A product's section is the most common first path
segment of its URLs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.analytics.products import product_views
from clickstar.functions.times import ntz_literal
from clickstar.functions.urls import site_section
from clickstar.operators.joins import lookup_join, union_all
from clickstar.operators.ranking import with_row_number, top_n_per_group
from clickstar.sources.scratch import materialize, materialize_and_count

# Prior weight of the whole catalogue, equivalent to this many viewed products in one section.
_CATALOGUE_WEIGHT = 3.0
# Sentinel for the whole catalogue. The path separator cannot collide with a section name.
_CATALOGUE = "/"


def recommend(
    fact: DataFrame, products: DataFrame, cutoff: datetime, top_k: int = 10
) -> DataFrame:
    """Return the `top_k` most likely unseen products per visitor, based on views before `cutoff`.

    Within a `shelf` (a section or the whole catalogue), scores follow popularity rank. If a visitor
    has viewed n of its products, only the top n + `top_k` are needed as candidates. This gives the
    exact top-k without a cross join of visitors and products.
    """
    train_df = fact.filter(
        F.col("ip_address").isNotNull() & (F.col("event_ts") < ntz_literal(cutoff))
    )
    interactions, num_interactions = materialize_and_count(
        product_views(train_df, products, "ip_address", "current_url")
        .groupBy("ip_address", "product_id")
        .agg(F.max(site_section(F.col("current_url"))).alias("section")),
        "seen-products",
    )
    rankings = materialize(_rank_by_popularity(interactions), "shelves")
    product_sections = rankings.filter(F.col("shelf") != _CATALOGUE).select(
        "product_id", "shelf"
    )

    shelf, num_viewed = F.col("shelf"), F.col("count")
    candidate_ranks = (
        lookup_join(interactions, product_sections, ["product_id"])
        .withColumn("shelf", F.explode(F.array(shelf, F.lit(_CATALOGUE))))
        .groupBy("ip_address", "shelf")
        .count()
        .withColumn("place", F.explode(F.sequence(F.lit(1), num_viewed + top_k)))
    )
    affinity = F.when(shelf == _CATALOGUE, 0).otherwise(
        num_viewed / F.col("shelf_visitors")
    )
    score = F.col("visitors") * (
        affinity + _CATALOGUE_WEIGHT / max(num_interactions, 1)
    )
    candidates = (
        lookup_join(candidate_ranks, rankings, ["shelf", "place"])
        .dropna(subset="product_id")
        .select("ip_address", "product_id", score.alias("score"))
    )
    unseen = (
        union_all([candidates, interactions])
        .groupBy("ip_address", "product_id")
        .agg(F.max("score").alias("score"), F.count("section").alias("times_seen"))
        .filter(F.col("times_seen") == 0)
    )
    top_products = top_n_per_group(
        unseen, ["ip_address"], [F.desc("score"), "product_id"], top_k
    )
    return top_products.select("ip_address", "place", "product_id", "score")


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Return each product's rank (`place`) by visitor count in its section and in the catalogue."""
    most_common_section = F.max(F.struct("count", "section"))["section"]
    popularity = (
        interactions.groupBy("product_id", "section")
        .count()
        .groupBy("product_id")
        .agg(F.sum("count").alias("visitors"), most_common_section.alias("section"))
        .withColumn("shelf", F.explode(F.array("section", F.lit(_CATALOGUE))))
        .drop("section")
    )
    totals = popularity.groupBy("shelf").agg(F.sum("visitors").alias("shelf_visitors"))
    ranked = with_row_number(popularity, ["shelf"], F.col("visitors"), "product_id")
    return lookup_join(ranked, totals, ["shelf"])
