"""Detect documents that contain exact or approximate matches of benchmark items.

An item of `m` words may differ from a passage by `k = floor(error_rate * m)` word insertions,
deletions or substitutions. If the item is split into `k + 1` segments, those edits leave at least
one intact. Texts are therefore searched for exact segment matches, and only the window around each
hit is verified, using the bit-parallel edit distance of Myers (1999). No match within `k` edits is
missed.

Words are runs of letters, marks and digits, compared after NFKC normalisation and case folding.
Each Chinese or Japanese character is treated as a separate word.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.ranges import merge_ranges
from clickstar.llm.sparse_joins import sparse_left_join, row_key, anti_join_keys
from clickstar.llm.words import TokenizedTexts, to_utf8_buffers, window_hashes
from clickstar.llm.workers import make_arrow_udf, sanitize_text
from clickstar.operators.joins import union_all
from clickstar.sources.scratch import materialize

ERROR_RATE = 0.2
MIN_WORDS = 5
BLOCK_BYTES = 8 * 2**20

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
_CJK_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_PREFILTER_BITS = 23


class ItemIndex:
    """An inverted index of benchmark item segments, keyed by length and hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        if not 0 <= error_rate < 1:
            raise ValueError("The error rate must be at least 0 and below 1")
        words = _split_words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._hashes = words.hashes()
        self._offsets = words.offsets
        rate = Fraction(str(error_rate))
        lengths = np.diff(words.offsets)
        self._budgets = (
            lengths * rate.numerator // rate.denominator * (lengths >= min_words)
        )
        self._min_words = min_words

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the matching items for each text, with their minimum edit distances."""
        words = _split_words(texts)
        hashes = words.hashes()
        matches = [[] for _ in texts]
        for (text_idx, item_idx), starts in self._candidates(
            hashes, words.offsets
        ).items():
            text_hashes = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            pattern = self._hashes[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            if len(pattern) < self._min_words and len(text_hashes) != len(pattern):
                continue
            max_edits = int(self._budgets[item_idx])
            windows = merge_ranges(
                (max(pos - max_edits, 0), pos + len(pattern) + max_edits)
                for pos in starts
            )
            distance = min(
                min_substring_distance(pattern, text_hashes[low:high].tolist())
                for low, high in windows
            )
            if distance <= max_edits:
                matches[text_idx].append((self._ids[item_idx], distance))
        return pa.array(
            matches,
            pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int64()})),
        )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, set[int]]:
        """Map each (text, item) pair sharing a segment to the item's candidate start positions."""
        starts = defaultdict(set)
        for length, segments in self._pieces.items():
            ngram_hashes = window_hashes(hashes, length)
            hits = np.flatnonzero(
                self._sieve[ngram_hashes >> np.uint64(64 - _PREFILTER_BITS)]
            )
            text_indices = np.searchsorted(offsets, hits, side="right") - 1
            columns = (ngram_hashes[hits], text_indices, hits - offsets[text_indices])
            for ngram_hash, text_idx, position in zip(
                *(column.tolist() for column in columns)
            ):
                for item_idx, offset in segments.get(ngram_hash, ()):
                    starts[text_idx, item_idx].add(position - offset)
        return starts

    @cached_property
    def _pieces(self) -> dict[int, dict[int, list[tuple[int, int]]]]:
        """The (item index, word offset) of each segment, keyed by segment length and hash."""
        locations_by_length = defaultdict(list)
        for item_idx, (length, max_edits) in enumerate(
            zip(np.diff(self._offsets), self._budgets)
        ):
            bounds = (np.arange(max_edits + 2) * length // (max_edits + 1)).tolist()
            for start, end in pairwise(bounds if length else ()):
                locations_by_length[end - start].append((item_idx, start))
        segments = {length: defaultdict(list) for length in locations_by_length}
        for length, locations in locations_by_length.items():
            hashes = window_hashes(self._hashes, length)
            for item_idx, start in locations:
                segments[length][int(hashes[self._offsets[item_idx] + start])].append(
                    (item_idx, start)
                )
        return segments

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the leading bits of segment hashes that rejects nearly all positions."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        for segments in self._pieces.values():
            prefilter[
                [segment_hash >> (64 - _PREFILTER_BITS) for segment_hash in segments]
            ] = True
        return prefilter


def min_substring_distance(pattern: Sequence, text: Iterable) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Bit `i` of `v_pos` or `v_neg` marks a vertical delta of +1 or -1 at row `i` of the distance
    matrix's current column.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and minimum `distance` for each row of `docs`.

    A clean document has no item ids and a null distance. Documents and items whose text is null or
    has no words never match. An item with a null id still flags a document, but is omitted from
    `item_ids`. Items are deduplicated, duplicate documents are each reported, and other columns
    are ignored.

    Args:
        benchmark: Benchmark items with columns (`item_id`, `text`).
        min_words: Shorter items often occur by chance, so they only match documents that
            consist of exactly the same words.
        block_bytes: Approximate amount of benchmark data to broadcast at a time. A larger
            benchmark is split into blocks, and each block is matched against all documents.
    """
    leaks = _match_benchmark_items(docs, benchmark, error_rate, min_words, block_bytes)
    return sparse_left_join(docs.select(row_key()), leaks, ["key"]).select(
        "key.doc_id",
        F.col("distance").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "distance",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated and return the rest unchanged."""
    return anti_join_keys(
        docs,
        _match_benchmark_items(docs, benchmark, error_rate, min_words, block_bytes),
    )


def _match_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    matches = []
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        )
        index = ItemIndex(block_items.toArrow(), error_rate, min_words)
        return_type = "array<struct<item_id: bigint, distance: bigint>>"
        hits = make_arrow_udf(docs.sparkSession, index.search, return_type)(
            sanitize_text("text")
        )
        matches.append(materialize(docs.select(row_key(), F.inline(hits)), "matches"))
    by_document = union_all(matches).groupBy("key")
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return materialize(
        by_document.agg(item_ids, F.min("distance").alias("distance")), "leaks"
    )


def _split_words(texts: pa.Array) -> TokenizedTexts:
    normalized = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    spaced = pc.replace_substring_regex(
        pa.array(normalized, pa.string()), _NON_ASCII_SEPARATOR, " "
    )
    data, offsets = to_utf8_buffers(
        pc.replace_substring_regex(spaced, _CJK_PATTERN, r" \0 ")
    )
    in_word = _IS_WORD_BYTE[data]
    return TokenizedTexts.cut(data, offsets, in_word[1:] != in_word[:-1], in_word)
