"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Collapse documents with identical sets into one node, so exact duplicates add no further work.
2. Assign each node to one LSH bucket per band of its MinHash signature.
3. Generate candidate edges as a star per bucket, from its most central member to every other
   member. This takes one edge per member, whereas all pairs would be quadratic. Verify the edges
   against the full shingle sets.
4. Two members can be similar even if neither is similar to the centre. `leftovers` finds the
   members for which this is possible and uses them as the centres of additional stars.
5. Compute the groups as the connected components of the verified edges.

Bucket sizes are not capped. Every intermediate table is materialized to the shared scratch folder.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.leftovers import find_remaining_edges
from clickstar.llm.minhash import SKETCH_FIELDS, MinHasher, meets_jaccard_threshold
from clickstar.llm.sparse_joins import (
    sparse_left_join,
    with_row_key,
    sparse_inner_join,
    row_key,
    split_by_key_filter,
    anti_join_keys,
)
from clickstar.llm.workers import make_arrow_udf, sanitize_text
from clickstar.operators.graphs import connected_components
from clickstar.operators.joins import lookup_join
from clickstar.sources.scratch import materialize, materialize_and_count

THRESHOLD = 0.8
SHINGLE_WORDS = 5
MISS_RATE = 1e-4
BLOCK_SHINGLES = 50_000


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the minimum id in the connected component, and that document is marked `kept`.

    Null or blank texts have no shingles and are never linked. Rows with a null id are also never
    linked; they get a null `component_id` and are kept. Duplicate input rows each produce an output
    row, and other columns are ignored.

    Args:
        miss_rate: Maximum probability that a pair exactly at the threshold shares no bucket. More
            similar pairs are missed far less often, and pairs below the threshold are never linked.
        block_shingles: Approximate number of shingles per side of a tile. Does not affect results.
    """
    hasher = MinHasher.for_threshold(threshold, shingle_words, miss_rate)
    assignments = _assign_components(
        docs, hasher, Fraction(str(threshold)), block_shingles
    )
    return assignments.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    hasher = MinHasher.for_threshold(threshold, shingle_words, MISS_RATE)
    assignments = _assign_components(
        docs, hasher, Fraction(str(threshold)), BLOCK_SHINGLES
    )
    duplicate_keys = (
        assignments.groupBy("key", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_keys, n_kept_keys = materialize_and_count(
        duplicate_keys, "surplus", where=F.col("kept")
    )
    unique_docs = anti_join_keys(docs, duplicate_keys)
    if not n_kept_keys:
        return unique_docs
    exact_duplicates = sparse_left_join(
        with_row_key(docs), duplicate_keys.filter("kept"), ["key"]
    ).filter("kept")
    return unique_docs.union(exact_duplicates.dropDuplicates(["key"]).select("row.*"))


def _assign_components(
    docs: DataFrame, hasher: MinHasher, threshold: Fraction, block_shingles: int
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(row_key(), sanitize_text("text").alias("text"))
    sketch = make_arrow_udf(spark, hasher.sketch, SKETCH_FIELDS)("text")
    sketches = texts.select("key", sketch.alias("sketch")).select("key", "sketch.*")
    sketches = materialize(sketches, "sketches")

    is_linkable = (F.col("n_shingles") > 0) & F.col("key.doc_id").isNotNull()
    nodes = sketches.filter(is_linkable).groupBy("digest", "n_shingles", "buckets")
    nodes = nodes.agg(F.min("key").alias("key")).withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes = materialize(nodes, "nodes")
    members = _bucket_members(nodes)

    # Shingle sets are larger than their source texts, so recompute them only for candidates.
    candidates = nodes.select("key", "node").join(
        members.select("member.node"), "node", "left_semi"
    )
    candidates = materialize(candidates, "candidates")
    shingles = make_arrow_udf(spark, hasher.shingles, "array<bigint>")("text").alias(
        "shingles"
    )
    shingle_sets = (
        split_by_key_filter(texts, candidates, ["key"])[0]
        .join(candidates, "key")
        .select("node", shingles)
    )
    shingle_sets = materialize(shingle_sets, "shingles")

    star_edges = materialize(
        _verify_star_edges(members, shingle_sets, threshold), "spokes"
    )
    remaining_edges = find_remaining_edges(
        members, star_edges, shingle_sets, threshold, block_shingles
    )
    components = connected_components(
        remaining_edges.union(star_edges.select("member.node", "centre.node"))
    )

    node_components = nodes.select("node", "digest", "key.doc_id").join(
        components, "node", "left"
    )
    node_components = materialize(node_components, "components")
    canonical_ids = (
        node_components.dropna()
        .groupBy("component")
        .agg(F.min("doc_id").alias("leader"))
    )
    singletons = node_components.filter(F.col("component").isNull()).select(
        "digest", "doc_id"
    )
    digest_to_id = (
        lookup_join(node_components.dropna(), canonical_ids, ["component"])
        .select("digest", "leader")
        .union(singletons)
    )
    joined = lookup_join(
        sketches.drop("buckets"), materialize(digest_to_id, "leaders"), ["digest"]
    )
    component_id = F.when(is_linkable, F.col("leader")).otherwise(F.col("key.doc_id"))
    return joined.withColumns(
        {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("key.doc_id")),
        }
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (`bucket`, `member`, `centre`) rows for buckets containing more than one node.

    A node's centrality (`pull`) is the total size of its buckets. The member with the highest
    centrality becomes the centre. In a group of edited copies this is the original document,
    which is the most similar to all the others.
    """
    node_buckets = nodes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("pull")
    member = F.struct(centrality, "node", "n_shingles").alias("member")
    members = materialize(
        sparse_inner_join(node_buckets, bucket_sizes, ["bucket"]).select(
            "bucket", member
        ),
        "pulls",
    )
    centres = members.groupBy("bucket").agg(F.max("member").alias("centre"))
    return materialize(lookup_join(members, centres, ["bucket"]), "members")


def _verify_star_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the star edges (`member`, `centre`) whose shingle sets meet the Jaccard threshold."""
    # Sets of very different sizes cannot meet the threshold, so prune them before the shuffle.
    sizes = F.col("member.n_shingles"), F.col("centre.n_shingles")
    candidates = members.filter(
        meets_jaccard_threshold(F.least(*sizes), sum(sizes), threshold)
    )
    edges = candidates.filter("member != centre").select("member", "centre").distinct()
    edges = edges.withColumns(
        {"node": F.col("member.node"), "hub": F.col("centre.node")}
    )
    edges = materialize(edges, "star-edges")
    centre_sets, _ = split_by_key_filter(
        shingle_sets.toDF("hub", "hub_shingles"), edges, ["hub"]
    )
    member_sets, _ = split_by_key_filter(shingle_sets, edges, ["node"])
    pairs = lookup_join(edges, centre_sets, ["hub"]).join(member_sets, "node")
    n_common = F.size(F.array_intersect("shingles", "hub_shingles")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("hub_shingles")
    return pairs.filter(
        meets_jaccard_threshold(n_common, total_size, threshold)
    ).select("member", "centre")
