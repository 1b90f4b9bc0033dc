"""Extract articles from web pages using wrappers inferred from all pages of each host.

Inference does not shuffle the pages. Each task pre-aggregates pages with identical structure, and
only the resulting patterns are aligned: first within each host's salt buckets (the `lane` column),
then across them. This avoids skew, even if one host has a third of all pages.

A host whose layouts do not fit in one wrapper gets several, and each page is extracted with the
wrapper that its structure was merged into.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.articles import find_article_blocks
from clickstar.llm.html_tokens import Text, tokenize
from clickstar.llm.shared_slots import fill_undecided_slots
from clickstar.llm.workers import (
    prepare_workers,
    iter_records,
    make_arrow_udf,
    sanitize_text,
)
from clickstar.llm.wrappers import Pattern, merge_patterns
from clickstar.operators.joins import lookup_join, semi_join
from clickstar.sources.scratch import materialize, materialize_and_count

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_SALT_BUCKETS = 16
# If merging a structure would exceed either limit, start a new wrapper for the host.
_MAX_WRAPPER_PARTS = 2_000
_MAX_WRAPPER_SHAPES = 100_000
_MAX_BUFFERED_PARTS = 100_000
_LAYOUT_SCHEMA = "host string, lane bigint, shape bigint, wrapper string, pages bigint, shapes array<bigint>"


class _Layout(NamedTuple):
    """A wrapper with its page count and the structure hashes of those pages."""

    pattern: Pattern
    pages: int
    shapes: list[int]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one or more wrappers per host, as (`host`, `layout`, `wrapper`, `pages`, `shapes`).

    Deserialise `wrapper` with `Pattern.from_json`. Each page with a host and any text is counted
    in `pages` of exactly one row, whose `shapes` include its structure hash. Layout 0 is the one
    with the most pages for its host.
    """
    prepare_workers(pages.sparkSession)
    host_pages = pages.select(
        _extract_host(), sanitize_text("html").alias("html")
    ).filter("host != ''")
    patterns = host_pages.mapInArrow(
        lambda batches: _to_batches(_merge_by_structure(iter_records(batches))),
        _LAYOUT_SCHEMA,
    )
    for _ in ("within lanes", "across lanes"):
        bucketed = patterns.repartition("host", "lane").sortWithinPartitions(
            "host", "lane", "shape"
        )
        patterns = bucketed.mapInArrow(
            lambda batches: _to_batches(_merge_into_wrappers(iter_records(batches))),
            _LAYOUT_SCHEMA,
        )
    layout = F.array_min("shapes").alias("layout")
    layouts = patterns.select("host", layout, "wrapper", "pages", "shapes")
    wrappers = materialize(layouts.hint("rebalance"), "wrappers")

    most_common = F.max_by("layout", F.struct("pages", "layout")).alias("commonest")
    hosts = wrappers.groupBy("host").agg(most_common, F.count("*").alias("layouts"))
    multi_layout_hosts, count = materialize_and_count(
        hosts.filter("layouts > 1").drop("layouts"), "hosts"
    )
    if not count:
        return wrappers.withColumn("layout", F.lit(0).cast("bigint"))
    multi_layout = fill_undecided_slots(
        wrappers.join(multi_layout_hosts, "host", "left_semi")
    )
    single_layout = wrappers.join(multi_layout_hosts, "host", "left_anti")
    combined = single_layout.unionByName(multi_layout).join(
        multi_layout_hosts, "host", "left"
    )
    layout = F.when(F.col("layout") != F.col("commonest"), F.col("layout")).otherwise(0)
    return materialize(
        combined.withColumn("layout", layout).drop("commonest"), "wrappers"
    )


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each (`page_id`, `url`, `html`) row.

    The text contains the article's blocks in page order, one per line. It is empty if the page is
    null, empty or has no article. A page with no host, or whose host has no wrapper, is extracted
    using only its own structure. Duplicate rows are each extracted, and other columns are ignored.

    Args:
        wrappers: Precomputed output of `infer_wrappers`, for example from an earlier crawl. A page
            with an unseen structure is aligned with its host's most common wrapper.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    rows = pages.select(
        "page_id", "url", _extract_host(), sanitize_text("html").alias("html")
    )
    extract_udf = make_arrow_udf(pages.sparkSession, _articles, "string")
    text = extract_udf(F.struct("html", "wrapper")).alias("text")
    join_keys = ["host", "layout"]
    joined = lookup_join(
        _with_layout(rows, wrappers), wrappers.select(*join_keys, "wrapper"), join_keys
    )
    return joined.select("page_id", "url", text)


def extract_article_text(html: str, wrapper: Pattern | None = None) -> str:
    """Extract the article text from a single page."""
    tokens = list(tokenize(html))
    page = Pattern.of_page(tokens, numbered=True)
    blocks = [token.content for token in tokens if isinstance(token, Text)]
    aligned = merge_patterns(page, wrapper) if wrapper else page
    return "\n".join(blocks[index] for index in find_article_blocks(aligned))


def _extract_host() -> Column:
    return F.regexp_extract(F.lower(sanitize_text("url")), _HOST_PATTERN, 1).alias(
        "host"
    )


def _with_layout(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add the `layout` of each page's wrapper, parsing only pages of multi-layout hosts."""
    secondary = wrappers.filter("layout != 0")
    if secondary.isEmpty():
        return rows.withColumn("layout", F.lit(0).cast("bigint"))
    shape = make_arrow_udf(rows.sparkSession, _shapes, "bigint")("html").alias("shape")
    hashed = rows.withColumn("digest", F.xxhash64("html"))
    page_shapes = semi_join(hashed, secondary.select("host")).select(
        "host", "digest", shape
    )
    layout_shapes = secondary.select(
        "host", "layout", F.explode("shapes").alias("shape")
    )
    lookup = (
        materialize(page_shapes.distinct(), "shapes")
        .join(layout_shapes, ["host", "shape"])
        .drop("shape")
    )
    joined = lookup_join(hashed, materialize(lookup, "layouts"), ["host", "digest"])
    return joined.drop("digest").withColumn("layout", F.coalesce("layout", F.lit(0)))


def _shapes(pages: pa.Array) -> pa.Array:
    patterns = (Pattern.of_page(list(tokenize(html))) for html in pages.to_pylist())
    return pa.array(map(_hash_structure, patterns), pa.int64())


def _hash_structure(pattern: Pattern) -> int:
    return xxhash.xxh3_64_intdigest(pattern.expression().encode()) >> 1


def _articles(rows: pa.StructArray) -> pa.Array:
    parse_wrapper = lru_cache(maxsize=None)(
        lambda text: text and Pattern.from_json(text)
    )
    texts = [
        extract_article_text(row["html"], parse_wrapper(row["wrapper"]))
        for row in rows.to_pylist()
    ]
    return pa.array(texts, pa.string())


def _merge_by_structure(pages: Iterable[dict]) -> Iterator[tuple]:
    """Pre-aggregate pages by host and structure. The merge is order-independent."""
    buffer: dict[tuple, _Layout] = {}
    buffered_parts = 0
    for page in pages:
        pattern = Pattern.of_page(list(tokenize(page["html"])))
        if not pattern.children:
            continue
        shape = _hash_structure(pattern)
        key, layout = (page["host"], shape % _SALT_BUCKETS, shape), _Layout(
            pattern, 1, [shape]
        )
        if key in buffer:
            buffer[key] = _merge_layouts(buffer[key], layout)
        else:
            buffer[key], buffered_parts = layout, buffered_parts + pattern.size()
        if buffered_parts > _MAX_BUFFERED_PARTS:
            yield from ((*key, *layout) for key, layout in buffer.items())
            buffer, buffered_parts = {}, 0
    yield from ((*key, *layout) for key, layout in buffer.items())


def _merge_into_wrappers(rows: Iterable[dict]) -> Iterator[tuple]:
    """Merge each salt bucket's structures, in deterministic order, into as many wrappers as needed.

    A full wrapper is assigned its own bucket. The last wrapper goes to bucket 0, with its previous
    bucket number as its `shape`.
    """
    for (host, salt), bucket_rows in groupby(rows, itemgetter("host", "lane")):
        by_shape = groupby(bucket_rows, itemgetter("shape"))
        layouts = (
            reduce(_merge_layouts, map(_read_layout, group)) for _, group in by_shape
        )
        wrapper, n_pages, shapes = next(layouts)
        for layout in layouts:
            merged = merge_patterns(wrapper, layout.pattern)
            if (
                merged.size() > _MAX_WRAPPER_PARTS
                or len(shapes) + len(layout.shapes) > _MAX_WRAPPER_SHAPES
            ):
                yield host, shapes[0], shapes[0], wrapper, n_pages, shapes
                wrapper, n_pages, shapes = layout
            else:
                wrapper, n_pages = merged, n_pages + layout.pages
                shapes += layout.shapes
        yield host, 0, salt, wrapper, n_pages, shapes


def _read_layout(row: dict) -> _Layout:
    return _Layout(Pattern.from_json(row["wrapper"]), row["pages"], row["shapes"])


def _merge_layouts(one: _Layout, other: _Layout) -> _Layout:
    return _Layout(
        merge_patterns(one.pattern, other.pattern), one.pages + other.pages, one.shapes
    )


def _to_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 100)):
        columns = dict(
            zip(("host", "lane", "shape", "wrapper", "pages", "shapes"), zip(*chunk))
        )
        columns["wrapper"] = [
            json.dumps(pattern, separators=",:") for pattern in columns["wrapper"]
        ]
        yield pa.record_batch(columns)
