"""Sentence-level deduplication of repeated passages across the corpus.

Each span in a sliding window over a text's sentences is hashed. A global aggregation finds the
first document for each hash, and the sentences covered by later occurrences are removed. Only
hashes, offsets and the texts that need editing are shuffled.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.ranges import merge_ranges
from clickstar.llm.sparse_joins import (
    with_row_key,
    sparse_inner_join,
    row_key,
    split_by_key_filter,
)
from clickstar.llm.words import to_list_array, lengths_to_offsets
from clickstar.llm.workers import make_arrow_udf, sanitize_text
from clickstar.sources.scratch import materialize

# A sentence ends at a newline, a full-width terminator, or whitespace after terminal punctuation.
# Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(
    r"[.!?…。！？\n](?:(?<=\n)|(?<=[。！？])[。！？」』”）]*|[^\w\s]{0,8}\s)\s*"
)
# Kana and Chinese characters are written without spaces, so each one counts as a word.
_CJK_RANGES = r"぀-ヿ㐀-鿿\U00020000-\U0003ffff"
_CJK_PATTERN = re.compile(f"[{_CJK_RANGES}]")
_WORD = re.compile(rf"([{_CJK_RANGES}]|[^\s{_CJK_RANGES}]+)\s*")
# Unpunctuated text would form one long sentence that never matches, so sentences longer than
# _MAX_SENTENCE_WORDS are split into clauses of at most _CLAUSE_WORDS words.
_MAX_SENTENCE_WORDS = 40
_CLAUSE_WORDS = 9
_RANGES_TYPE = "array<struct<start: int, end: int>>"
# With a 96-bit hash, no collisions are expected among a trillion distinct spans.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_SPANS_TYPE = "array<struct<hash_high: bigint, hash_low: int, start: int, end: int, echo: boolean>>"


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds that a span of consecutive sentences must meet to be deduplicated.

    Attributes:
        sentences: Target number of sentences per span.
        min_words: Spans are extended to this word count, since short sentences repeat by chance.
        enough_words: Word count at which a span qualifies even with fewer sentences.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 20

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "A span needs a sentence, and from 1 to `enough_words` words"
            )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's hashed spans. `echo` flags duplicates within the same text."""
        digests, occurrences, span_counts = [], [], []
        for text in texts.to_pylist():
            bounds, sentences = split_sentences(text)
            sentence_bytes = [" ".join(words).encode() for words in sentences]
            windows = self._runs(list(accumulate(map(len, sentences), initial=0)))
            seen = set()
            for first, end in windows:
                digest = xxhash.xxh3_128_digest(b" ".join(sentence_bytes[first:end]))
                digests.append(digest)
                occurrences.append((bounds[first], bounds[end], digest in seen))
                seen.add(digest)
            span_counts.append(len(windows))
        hash_high, hash_low = (
            np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        )
        start, end, is_duplicate = np.array(occurrences, np.int32).reshape(-1, 3).T
        fields = [
            hash_high,
            hash_low.astype(np.int32),
            start,
            end,
            is_duplicate.astype(bool),
        ]
        spans = pa.StructArray.from_arrays(
            fields, [*_HASH_COLUMNS, "start", "end", "echo"]
        )
        return to_list_array(spans, lengths_to_offsets(span_counts))

    def _runs(self, word_offsets: list[int]) -> list[tuple[int, int]]:
        """Return the shortest span starting at each sentence and the shortest ending at each.

        Together they cover every sentence of any sufficiently long passage. `word_offsets` holds
        the number of words before each sentence, followed by the total word count.
        """
        windows = set()
        for index, offset in enumerate(word_offsets):
            end = max(
                index + self.sentences,
                bisect_left(word_offsets, offset + self.min_words),
            )
            end = min(end, bisect_left(word_offsets, offset + self.enough_words))
            if end < len(word_offsets):
                windows.add((index, end))
            start = min(
                index - self.sentences,
                bisect_right(word_offsets, offset - self.min_words) - 1,
            )
            start = max(
                start, bisect_right(word_offsets, offset - self.enough_words) - 1
            )
            if start >= 0:
                windows.add((start, index))
        return sorted(windows)


def split_sentences(text: str) -> tuple[list[int], list[list[str]]]:
    """Return sentence boundary offsets and the words of each sentence. No sentence is empty."""
    tokenize = _WORD.findall if _CJK_PATTERN.search(text) else str.split
    bounds = [len(text) - len(text.lstrip())]
    sentences = []
    for end in [
        *(match.end() for match in _SENTENCE_END.finditer(text, bounds[0])),
        len(text),
    ]:
        words = tokenize(text[bounds[-1] : end])
        if len(words) > _MAX_SENTENCE_WORDS:
            word_ends = [word.end() for word in _WORD.finditer(text, bounds[-1], end)]
            for clause_start, clause_end in pairwise(_clause_bounds(words)):
                bounds.append(word_ends[clause_end - 1])
                sentences.append(words[clause_start:clause_end])
        elif words:
            bounds.append(end)
            sentences.append(words)
    return bounds, sentences


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from `text` and record their original code point ranges in `removed`.

    The earliest occurrence in the document with the lowest `doc_id` is kept. Spans are compared
    by their words, ignoring the whitespace between them.

    All rows and other columns are preserved, but an existing `removed` column is overwritten. Null
    text stays null, and a duplicate of an earlier document becomes empty. Rows tied for the lowest
    ID all keep the span. A row with a null ID is only deduplicated against itself.
    """
    spark = docs.sparkSession
    spans_col = make_arrow_udf(spark, rule.spans, _SPANS_TYPE)(sanitize_text("text"))
    # Computing the key in the same select as the generator would rehash the text for every span.
    # With a non-outer generator, Spark would evaluate the UDF twice to filter out empty arrays.
    doc_spans = docs.select(row_key(), spans_col.alias("spans"))
    spans = doc_spans.select("key", F.inline_outer("spans")).dropna(subset="echo")
    spans = materialize(spans, "spans")

    # Map-side partial aggregation prevents very common passages from causing skew.
    distinct_doc_spans = spans.filter("NOT echo")
    shared_spans = (
        distinct_doc_spans.groupBy(*_HASH_COLUMNS)
        .agg(F.min("key.doc_id").alias("first"), F.max("key.doc_id").alias("last"))
        .filter("first < last")
        .drop("last")
    )
    later_spans = sparse_inner_join(
        distinct_doc_spans, materialize(shared_spans, "shared-spans"), _HASH_COLUMNS
    ).filter("key.doc_id > first")
    duplicates = later_spans.drop("first").unionByName(spans.filter("echo"))
    removal_ranges = duplicates.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )
    removal_ranges = materialize(removal_ranges, "cuts")

    candidates, unmatched = split_by_key_filter(
        with_row_key(docs), removal_ranges, ["key"]
    )
    remove_ranges_udf = make_arrow_udf(
        spark, _cut_out, f"text string, removed {_RANGES_TYPE}"
    )
    result = remove_ranges_udf(
        F.struct(sanitize_text("row.text").alias("text"), "cuts")
    )
    text = F.when(F.col("cuts").isNotNull(), result["text"]).otherwise(
        F.col("row.text")
    )
    updated_row = (
        F.col("row").withField("text", text).withField("removed", result["removed"])
    )
    unchanged = unmatched.select("row.*").withColumn(
        "removed", F.array().cast(_RANGES_TYPE)
    )
    changed = (
        candidates.join(removal_ranges, "key", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )
    return changed.union(unchanged)


def _clause_bounds(words: list[str]) -> list[int]:
    """Split after the minimum-hash word in each window (winnowing; Schleimer et al., 2003).

    Any passage gets the same boundaries regardless of context, except within a window of each end.
    """
    windows = sliding_window_view(
        [zlib.crc32(word.encode()) for word in words], _CLAUSE_WORDS
    )
    split_points = np.arange(1, len(windows) + 1) + windows.argmin(axis=1)
    return sorted({0, *split_points.tolist(), len(words)})


def _cut_out(rows: pa.StructArray) -> pa.StructArray:
    ranges, results = rows.field("cuts"), []
    range_iter = zip(
        *(ranges.flatten().field(name).to_numpy().tolist() for name in ("start", "end"))
    )
    for text, count in zip(
        rows.field("text").to_pylist(), ranges.value_lengths().to_pylist()
    ):
        removed = []
        for start, end in merge_ranges(islice(range_iter, count or 0)):
            # If a range ends a line, remove the preceding space instead to preserve the line break.
            content_length = len(text[start:end].rstrip())
            if "\n" in text[start + content_length : end] and text[
                start - 1 : start
            ] not in ("", "\n"):
                start, end = start - 1, start + content_length
            removed.append((start, end))
        bounds = [0, *(offset for span in removed for offset in span), len(text)]
        cleaned_text = "".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        results.append((cleaned_text, removed))
    ranges_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return pa.array(results, pa.struct({"text": pa.string(), "removed": ranges_type}))
