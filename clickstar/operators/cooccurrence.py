"""Compute the exact top co-occurring items for each item, ranked by shared basket count.

Pair generation is quadratic in basket size, and a crawler's basket can contain the whole
catalogue. Three optimizations reduce the cost without changing the result:

* Items below the minimum support are pruned first.
* Wide baskets are never expanded into pairs. Each is encoded as one bit in a per-item bitmask, and
  their contribution to a pair's count is the number of common bits. Only observed masks are compared.
* Other baskets are split into tiles of bounded size, so a large basket is distributed across many
  tasks and partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.operators.joins import lookup_join, lookup_join_all, union_all
from clickstar.operators.ranking import with_row_number, top_n_per_group
from clickstar.sources.scratch import materialize, materialize_and_count

TILE_SIZE = 128
# Baskets with more than this fraction of all items are cheaper to encode as a mask bit than as pairs.
_WIDE_BASKET_FRACTION = 1 / 16


def top_cooccurring_items(
    basket_items: DataFrame, top_n: int, min_shared: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Rank each item's co-occurring items, given distinct, non-null (`basket`, `item`) rows.

    Returns `item`, `partner`, `shared` (baskets with both, at least `min_shared`), `either`
    (baskets with one or both) and `place` (rank from 1 to `top_n`, ties broken by lowest partner).
    """
    basket_items = materialize(basket_items, "entries")
    basket_bits, wide_count = _assign_wide_basket_bits(basket_items, tile_size)
    basket_items = lookup_join(basket_items, basket_bits, ["basket"])
    items = materialize(
        _build_item_bitmasks(basket_items, wide_count).filter(
            F.col("baskets") >= min_shared
        ),
        "items",
    )

    narrow_basket_items = lookup_join(
        basket_items.filter(F.col("bit").isNull()), items.drop("mask"), ["item"]
    )
    frequent_items = narrow_basket_items.filter(F.col("baskets").isNotNull()).select(
        "basket", "item"
    )
    candidate_dfs = [_pairs_in_baskets(frequent_items, tile_size)]
    if wide_count >= min_shared:
        candidate_dfs.append(_pairs_by_mask(items, top_n, min_shared, tile_size))
    candidates = (
        union_all(candidate_dfs)
        .groupBy("item", "partner")
        .agg(F.sum("shared").alias("shared"))
    )
    partners = items.toDF("partner", "partner_baskets", "partner_mask")
    shared = F.col("shared") + _count_common_bits(F.col("mask"), F.col("partner_mask"))
    reversed_pair = F.struct(
        F.col("partner").alias("item"), F.col("item").alias("partner")
    )
    pairs = (
        lookup_join_all(candidates, [(items, ["item"]), (partners, ["partner"])])
        .filter(shared >= min_shared)
        .select(
            F.inline(F.array(F.struct("item", "partner"), reversed_pair)),
            shared.alias("shared"),
            (F.col("baskets") + F.col("partner_baskets") - shared).alias("either"),
        )
    )
    return top_n_per_group(pairs, ["item"], [F.desc("shared"), "partner"], top_n)


def _assign_wide_basket_bits(
    basket_items: DataFrame, tile_size: int
) -> tuple[DataFrame, int]:
    """Return the wide baskets with a zero-based `bit` index, and the number of wide baskets."""
    catalogue_size = basket_items.select(F.count_distinct("item")).scalar()
    is_wide = F.col("count") > F.greatest(
        F.lit(tile_size), catalogue_size * _WIDE_BASKET_FRACTION
    )
    wide_baskets, wide_count = materialize_and_count(
        basket_items.groupBy("basket").count().filter(is_wide), "wide"
    )
    if wide_count <= 1:
        return wide_baskets.select("basket", F.lit(0).alias("bit")), wide_count
    numbered = with_row_number(wide_baskets, [], F.col("count"), "basket")
    return (
        materialize(
            numbered.select("basket", (F.col("place") - 1).alias("bit")), "bits"
        ),
        wide_count,
    )


def _build_item_bitmasks(basket_items: DataFrame, num_bits: int) -> DataFrame:
    """Return each item's basket count (`baskets`) and its `mask` as an array of 64-bit words."""
    words = basket_items.groupBy(
        "item", F.expr("int(coalesce(bit, 0) DIV 64) AS word")
    ).agg(
        F.count("*").alias("baskets"),
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"),
    )
    items = words.groupBy("item").agg(
        F.sum("baskets").alias("baskets"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"),
    )
    word_indices = F.sequence(F.lit(0), F.lit(max(num_bits - 1, 0) // 64))
    mask = F.transform(
        word_indices, lambda index: F.coalesce(F.col("words")[index], F.lit(0))
    )
    return items.select("item", "baskets", mask.alias("mask"))


def _count_common_bits(left_mask: Column, right_mask: Column) -> Column:
    counts = F.zip_with(
        left_mask, right_mask, lambda left, right: F.bit_count(left.bitwiseAND(right))
    )
    multi_word_count = F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)
    single_word_count = F.bit_count(left_mask[0].bitwiseAND(right_mask[0]))
    return F.when(F.size(left_mask) == 1, single_word_count).otherwise(multi_word_count)


def _build_tile_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Return each basket's unordered tile pairs, including self-pairs, as `items` and `partners`."""
    tile_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tile = F.col("tile")
    first_tile = F.lit(0).cast("bigint")
    tiles = (
        lookup_join(basket_items, tile_counts, ["basket"])
        .groupBy(
            "basket", "tiles", F.pmod(F.xxhash64("item"), F.col("tiles")).alias("tile")
        )
        .agg(F.collect_list("item").alias("items"))
    )
    left_tiles = tiles.select(
        "basket", tile, F.explode(F.sequence(tile, F.col("tiles") - 1)), "items"
    )
    right_tiles = tiles.select(
        "basket", F.explode(F.sequence(first_tile, tile)), tile, "items"
    )
    join_keys = ["basket", "tile", "other_tile"]
    # Tiles are small but compute-heavy, so fix the partition count to prevent size-based coalescing.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        left_tiles.toDF(*join_keys, "items")
        .repartition(num_partitions, *join_keys)
        .join(right_tiles.toDF(*join_keys, "partners"), join_keys)
        .select("items", "partners", (tile == F.col("other_tile")).alias("is_itself"))
    )


def _pairs_in_baskets(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Return one row with `shared` = 1 for each co-occurrence of two items in a basket."""
    pairs = (
        _build_tile_pairs(basket_items, tile_size)
        .withColumn("item", F.explode("items"))
        .withColumn("partner", F.explode("partners"))
        .filter(~F.col("is_itself") | (F.col("item") < F.col("partner")))
    )
    return _canonicalize_pairs(pairs, shared=1)


def _pairs_by_mask(
    items: DataFrame, top_n: int, min_shared: int, tile_size: int
) -> DataFrame:
    """Return candidate pairs, with `shared` = 0, that could reach the top N on wide baskets alone.

    Such a pair's count depends only on the two masks, so items with the same mask have the same
    top partners. Only the lowest `top_n` items per mask, excluding the item itself, can qualify.
    """
    eligible_items = items.filter(
        _count_common_bits(F.col("mask"), F.col("mask")) >= min_shared
    )
    items_by_mask = top_n_per_group(
        eligible_items, ["mask"], ["item"], top_n + 1
    ).groupBy("mask")
    items_by_mask = items_by_mask.agg(
        F.min("item").alias("least"), F.collect_list("item").alias("offered")
    )
    items_by_mask = materialize(items_by_mask, "masks")

    mask_basket = items_by_mask.select(
        F.lit(0).alias("basket"), F.struct("mask", "least").alias("item")
    )
    swapped = F.struct(
        F.col("partners").alias("items"), F.col("items").alias("partners")
    )
    directions = F.array(
        F.struct("items", "partners"), F.when(~F.col("is_itself"), swapped)
    )

    def build_sort_key(partner: Column) -> Column:
        negated_overlap = -_count_common_bits(F.col("own.mask"), partner["mask"])
        return F.struct(
            negated_overlap.alias("behind"), partner["least"].alias("least")
        )

    top_in_tile = F.slice(
        F.sort_array(F.transform("partners", build_sort_key)), 1, top_n + 1
    )
    candidate_masks = (
        _build_tile_pairs(mask_basket, 4 * tile_size)
        .select(F.inline(directions))
        .withColumn("own", F.explode("items"))
        .select("own.mask", F.inline(top_in_tile))
        .filter(-F.col("behind") >= min_shared)
    )
    top_masks = top_n_per_group(
        candidate_masks, ["mask"], ["behind", "least"], top_n + 1
    )
    candidate_partners = top_masks.join(items_by_mask.drop("mask"), "least")
    candidate_partners = candidate_partners.select(
        "mask", "behind", F.explode("offered").alias("partner")
    )
    top_partners = top_n_per_group(
        candidate_partners, ["mask"], ["behind", "partner"], top_n + 1
    )
    return _canonicalize_pairs(
        eligible_items.join(top_partners, "mask").filter("item != partner"), shared=0
    )


def _canonicalize_pairs(pairs: DataFrame, shared: int) -> DataFrame:
    sorted_pair = F.least("item", "partner"), F.greatest("item", "partner")
    return pairs.select(*sorted_pair, F.lit(shared)).toDF("item", "partner", "shared")
