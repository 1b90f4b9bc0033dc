"""Find edges missed by a bucket's star graph: members similar to each other but not to its centre.

An all-pairs comparison would be quadratic, so three lossless pruning steps run first:

1. Members whose verified edges lead to the same root (`hub`) are already connected.
2. Shingles unique to one hub bound a member's overlap, and therefore the size of any match.
3. Given those bounds, a few members form a vertex cover of the remaining candidate pairs.

Only those members become centres of additional stars, which are verified in tiles of bounded size.
Pages that fill the same template with unique text thus need no comparison, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.minhash import meets_jaccard_threshold
from clickstar.llm.sparse_joins import sparse_inner_join, split_by_key_filter
from clickstar.llm.words import flat, lengths_to_offsets
from clickstar.operators.graphs import find_tree_roots
from clickstar.operators.joins import lookup_join
from clickstar.sources.scratch import materialize


def find_remaining_edges(
    members: DataFrame,
    star_edges: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Return the additional (`source`, `target`) edges that connect each bucket's similar nodes.

    Args:
        members: Rows of (`bucket`, `member`, `centre`). The latter two are structs with `node` and
            `n_shingles` fields, and the centre is the maximum member of its bucket.
        star_edges: The verified star edges, as (`member`, `centre`).
        sets: The `shingles` of each `node`.
    """
    candidates = materialize(_find_unresolved_members(members, star_edges), "unsettled")
    hubs = candidates.select("node", "hub").distinct()
    sets = materialize(
        split_by_key_filter(sets, candidates, ["node"])[0].join(hubs, "node"),
        "unsettled-sets",
    )
    candidates = materialize(_with_size_limits(candidates, sets, threshold), "limits")
    candidates = materialize(_with_centres(candidates), "further-centres")
    compare = partial(_compare_tiles, threshold=threshold)
    return _tiles(candidates, sets, block_shingles).mapInArrow(
        compare, "source bigint, target bigint"
    )


def _find_unresolved_members(members: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Return the non-centre members of buckets that span multiple hubs, once per `home`.

    A node's `hub` is the root reached by repeatedly following the star edge to the greatest centre.
    A bucket's `home` is its greatest hub. Buckets of the same cluster therefore share a home, so
    their shingle sets are shuffled once instead of once per band.
    """
    parents = star_edges.groupBy("member").agg(F.max("centre")).toDF("node", "parent")
    hubs = find_tree_roots(parents).select(F.col("node").alias("member"), "root")
    non_centres = members.filter("member != centre").join(hubs, "member", "left")
    hub = F.coalesce("root", "member").alias("hub")
    non_centres = materialize(
        non_centres.select("bucket", "member.node", "member.n_shingles", hub), "hubs"
    )
    homes = (
        non_centres.groupBy("bucket")
        .agg(F.max("hub")["node"].alias("home"), F.min("hub")["node"].alias("weakest"))
        .filter("home != weakest")
    )
    return (
        lookup_join(non_centres, homes, ["bucket"])
        .dropna(subset=["home"])
        .groupBy("home", "node", "n_shingles", F.col("hub.node").alias("hub"))
        .agg(F.collect_list("bucket").alias("buckets"))
    )


def _with_size_limits(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add `limit`, the size of the largest shingle set from another hub that the node can match."""
    exploded = sets.select("node", "hub", F.explode("shingles").alias("shingle"))
    flagged = exploded.groupBy("shingle").agg(
        (F.min("hub") < F.max("hub")).alias("is_shared")
    )
    shared = materialize(
        flagged.filter("is_shared").select("shingle"), "shared-shingles"
    )
    overlaps = (
        sparse_inner_join(exploded.drop("hub"), shared, ["shingle"])
        .groupBy("node")
        .count()
    )
    numerator, denominator = threshold.as_integer_ratio()
    limit = F.expr(f"count * {numerator + denominator} DIV {numerator} - n_shingles")
    return candidates.join(overlaps, "node").withColumn("limit", limit).drop("count")


def _with_centres(candidates: DataFrame) -> DataFrame:
    """Add `is_centre`, true for at least one node of every similar pair with different hubs.

    A home node is one whose `hub` equals its `home`. If neither node of a pair is a home node, the
    smaller has a limit of at least its own size. If one is, then for any pivot, either its size is
    at most the pivot or the other node's limit exceeds the pivot. Each home uses the pivot that
    minimises the number of centres.
    """
    size = F.col("n_shingles")
    limit = F.col("limit")
    is_home = F.col("hub") == F.col("home")
    histogram = (
        candidates.filter(is_home | (limit < size))
        .groupBy("home", F.when(is_home, size).otherwise(limit).alias("pivot"))
        .agg(F.sum(F.when(is_home, 1).otherwise(-1)).alias("change"))
    )
    cost = F.sum("change").over(Window.partitionBy("home").orderBy("pivot"))
    savings = histogram.withColumn("cost", cost).filter("cost < 0")
    pivots = savings.groupBy("home").agg(
        F.min(F.struct("cost", "pivot"))["pivot"].alias("pivot")
    )
    pivot = F.coalesce("pivot", F.lit(0))
    is_centre = F.when(is_home, size <= pivot).otherwise(
        (limit >= size) | (limit > pivot)
    )
    return (
        lookup_join(candidates, pivots, ["home"])
        .withColumn("is_centre", is_centre)
        .drop("pivot")
    )


def _tiles(candidates: DataFrame, sets: DataFrame, block_shingles: int) -> DataFrame:
    """Build (`centres`, `members`) block pairs that pair each centre with every node in its home.

    Centres get negative block ids. The other nodes, which need not be compared with each other,
    get non-negative ids.
    """
    n_blocks = F.ceil(F.sum(F.col("n_shingles") + F.size("buckets")) / block_shingles)
    n_centre_blocks = F.sum(F.when(F.col("is_centre"), F.col("blocks"))).over(
        Window.partitionBy("home")
    )
    counts = candidates.groupBy("home", "is_centre").agg(n_blocks.alias("blocks"))
    block_idx = F.pmod(F.xxhash64("node"), "blocks")
    block = (
        F.when(F.col("is_centre"), -1 - block_idx).otherwise(block_idx).alias("block")
    )
    blocks = (
        lookup_join(
            candidates,
            counts.withColumn("centre_blocks", n_centre_blocks),
            ["home", "is_centre"],
        )
        .dropna(subset=["centre_blocks"])
        .join(sets.drop("hub"), "node")
        .groupBy("home", "centre_blocks", block)
        .agg(
            F.collect_list(F.struct("node", "hub", "buckets", "shingles")).alias(
                "members"
            )
        )
    )
    blocks = materialize(blocks, "blocks")
    # Replicate each block to every centre block up to its own id, to spread a large home over tasks.
    centre_block = F.explode(
        F.sequence(-F.col("centre_blocks"), F.least("block", F.lit(-1)))
    )
    replicated = blocks.select("home", "members", centre_block.alias("block"))
    centres = blocks.filter("block < 0").withColumnRenamed("members", "centres")
    return replicated.join(centres, ["home", "block"]).select("centres", "members")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for centres, members in zip(batch["centres"], batch["members"])
            for edge in _find_tile_edges(centres.values, members.values, threshold)
        ]
        sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"source": sources, "target": targets})


def _find_tile_edges(
    centres: pa.StructArray, members: pa.StructArray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield edges from each centre to similar, not yet connected members that share a bucket."""
    tile = pa.concat_arrays([centres, members])
    n_centres = len(centres)
    nodes = tile.field("node").to_numpy()
    labels = tile.field("hub").to_numpy().copy()
    buckets = _DenseSets(tile.field("buckets"))
    shingles = _DenseSets(tile.field("shingles"))
    for centre in range(n_centres):
        unconnected = n_centres + np.flatnonzero(labels[n_centres:] != labels[centre])
        candidates = unconnected[buckets.overlaps(centre, unconnected) > 0]
        total_sizes = shingles.sizes[candidates] + shingles.sizes[centre]
        for member in candidates[
            meets_jaccard_threshold(
                shingles.overlaps(centre, candidates), total_sizes, threshold
            )
        ]:
            if labels[member] != labels[centre]:
                labels[labels == labels[member]] = labels[centre]
                yield nodes[centre], nodes[member]


class _DenseSets:
    """Sets of 64-bit values, dictionary-encoded so that a membership test is an array lookup."""

    def __init__(self, sets: pa.ListArray):
        encoded = sets.flatten().dictionary_encode()
        self._elements = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._offsets = flat(sets)[1]
        self.sizes = np.diff(self._offsets)

    def overlaps(self, query: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of set `query` with each of `others` (all non-empty)."""
        query_elements = self._elements[self._offsets[query] : self._offsets[query + 1]]
        sizes = self.sizes[others]
        bounds = lengths_to_offsets(sizes)
        indices = np.arange(bounds[-1]) + np.repeat(
            self._offsets[others] - bounds[:-1], sizes
        )
        self._marks[query_elements] = True
        counts = np.add.reduceat(
            self._marks[self._elements[indices]], bounds[:-1], dtype=np.int64
        )
        self._marks[query_elements] = False
        return counts
