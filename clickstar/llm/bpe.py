"""Byte-level BPE encoding and decoding using an embedded DuckDB database in each task.

Words are exploded into (word, position, token) rows. A recursive query joins adjacent tokens to
the merge table and merges each word's leftmost lowest-rank pair until none remain. Each distinct
word is encoded once per worker. Decoding is an ordered aggregation. Neither needs a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import (
    WordCache,
    TokenizedTexts,
    flat,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_token_ids,
    find_punctuation_boundaries,
    to_utf8_buffers,
)
from clickstar.llm.workers import make_arrow_udf, sanitize_text

# Pre-tokenization pattern used by public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Two tokens can merge if their concatenation is also a token. `spelling` is hex-encoded bytes.
MERGE_TABLE = """
SELECT head.token, tail.token AS next_token, whole.token AS rank
FROM (SELECT *, unnest(range(2, length(spelling), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.spelling = substr(whole.spelling, 1, cut)
JOIN vocabulary AS tail ON tail.spelling = substr(whole.spelling, cut + 1)
"""

# Each row also stores the next token, which avoids a sort per iteration. A merge drops the
# pair's left row and assigns the merged token to the right row.
MERGE_PAIRS = """
WITH RECURSIVE state(word, position, token, next_token, settled) AS (
    SELECT word, position, token, next_token, false FROM symbols
    UNION ALL
    SELECT word,
           CASE WHEN position > chosen THEN position - 1 ELSE position END,
           CASE WHEN position = chosen + 1 THEN merged ELSE token END,
           CASE WHEN position = chosen - 1 THEN merged ELSE next_token END,
           chosen IS NULL
    FROM state
    LEFT JOIN (
        SELECT word,
               min(rank) AS merged,
               arg_min(position, rank * 4294967296 + position) AS chosen
        FROM state JOIN merges USING (token, next_token)
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND position IS DISTINCT FROM chosen
)
SELECT word, token FROM state WHERE settled ORDER BY word, position
"""

DECODE_TOKENS = """
SELECT text, count(*) AS tokens, unhex(string_agg(spelling, '' ORDER BY position)) AS content
FROM symbols JOIN vocabulary USING (token)
GROUP BY text
"""

_WORD = regex.compile(SPLIT_PATTERN)
# An n-byte word takes up to n iterations over n rows, so longer words are encoded in windows.
_WINDOW_SIZE = 64
# Batch size limits that bound DuckDB memory usage during encoding and decoding.
_BYTES_PER_QUERY = 150_000
_TOKENS_PER_QUERY = 150_000
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class BytePairCodec:
    """A byte-level BPE codec in which each token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self):
        return type(self), (self._ranks,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        return self._cache.expand(_split_into_chunks(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        tokens, offsets = flat(ids)
        if len(tokens) > _TOKENS_PER_QUERY and len(ids) > 1:
            mid = len(ids) // 2
            return pa.concat_arrays([self.decode(ids[:mid]), self.decode(ids[mid:])])
        decoded = self._query(
            DECODE_TOKENS,
            text=offsets_to_segment_ids(offsets),
            position=np.arange(len(tokens)),
            token=tokens,
        )
        if decoded["tokens"].to_numpy().sum() != len(tokens):
            raise ValueError("Some token ids are not in the vocabulary")
        row_indices = pc.index_in(
            np.arange(len(ids), dtype=np.int32), decoded["text"].combine_chunks()
        )
        return decoded["content"].combine_chunks().take(row_indices).fill_null(b"")

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        """Return the packed token IDs and decoded bytes for each text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [pack_token_ids(ids), self.decode(ids)], ["ids", "decoded"]
        )

    def encode_verified(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token IDs and whether they round-trip to the original text."""
        ids = self.encode(texts)
        is_lossless = pc.equal(self.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "intact"])

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_chunks)

    @cached_property
    def _lengths(self) -> dict[int, int]:
        return {rank: len(token) for token, rank in self._ranks.items()}

    @cached_property
    def _database(self):
        # Use one thread, as Spark runs one task per core. Batches are too small to need spilling.
        connection = duckdb.connect(config={"threads": "1", "temp_directory": ""})
        tokens = pa.array(self._ranks.values(), pa.int32())
        hex_tokens = [token.hex() for token in self._ranks]
        connection.register(
            "ranks", pa.table({"token": tokens, "spelling": hex_tokens})
        )
        connection.execute("CREATE TABLE vocabulary AS FROM ranks")
        connection.execute(f"CREATE TABLE merges AS {MERGE_TABLE}")
        return connection

    def _query(self, sql: str, **symbols: np.ndarray) -> pa.Table:
        columns = {
            name: pa.array(values, pa.int32()) for name, values in symbols.items()
        }
        self._database.register("symbols", pa.table(columns))
        return pa.table(self._database.sql(sql))

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        words_by_chunk = [
            [word.encode() for word in _WORD.findall(chunk)] for chunk in chunks
        ]
        words = {word for chunk in words_by_chunk for word in chunk}
        ids_by_word = {
            word: [self._ranks[word]] for word in words if word in self._ranks
        }
        oov_words = words - ids_by_word.keys()
        long_words = {word for word in oov_words if len(word) > _WINDOW_SIZE}
        windows = {
            word[start : start + _WINDOW_SIZE]
            for word in long_words
            for start in _window_starts(word)
        }
        encodings = self._contract(list(oov_words - long_words | windows))
        ids_by_word |= {
            word: self._join_windows(word, encodings) for word in long_words
        }
        ids_by_word = encodings | ids_by_word
        return [
            [token for word in chunk for token in ids_by_word[word]]
            for chunk in words_by_chunk
        ]

    def _contract(self, words: Sequence[bytes]) -> dict[bytes, list[int]]:
        """Apply BPE merges to each word until no mergeable pair remains."""
        data, offsets = to_utf8_buffers(pa.array(words, pa.binary()))
        if len(data) > _BYTES_PER_QUERY:
            mid = len(words) // 2
            return self._contract(words[:mid]) | self._contract(words[mid:])
        word_ids = offsets_to_segment_ids(offsets)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = np.arange(len(data)) - offsets[word_ids]
        rows = self._query(
            MERGE_PAIRS,
            word=word_ids,
            position=positions,
            token=tokens,
            next_token=next_tokens,
        )
        ids = rows["token"].to_numpy().tolist()
        spans = pairwise(
            lengths_to_offsets(np.bincount(rows["word"].to_numpy())).tolist()
        )
        return {
            word: ids[start:end]
            for word, (start, end) in zip(words, spans, strict=True)
        }

    def _join_windows(
        self, word: bytes, encodings: dict[bytes, list[int]]
    ) -> list[int]:
        """Encode a long word by splicing the encodings of its overlapping windows.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is one
        (Berglund and van der Merwe, 2023). Two encodings can therefore be spliced where they have
        the same token at the same offset. If there is none, restart the window at an earlier token.
        """

        def encode_with_offsets(start: int, end: int) -> list[tuple[int, int]]:
            window = word[start:end]
            if window not in encodings:
                encodings.update(self._contract([window]))
            ids = encodings[window]
            return list(
                zip(accumulate(map(self._lengths.get, ids), initial=start), ids)
            )

        tokens = encode_with_offsets(0, _WINDOW_SIZE)
        for start in _window_starts(word)[1:]:
            end, lookback = start + _WINDOW_SIZE, 1
            while True:
                window_tokens = encode_with_offsets(start, end)
                tail_indices = range(
                    max(len(tokens) - _WINDOW_SIZE - lookback, 0), len(tokens)
                )
                splice_index = next(
                    (i for i in reversed(tail_indices) if tokens[i] in window_tokens),
                    None,
                )
                if splice_index is not None:
                    tokens[splice_index:] = window_tokens[
                        window_tokens.index(tokens[splice_index]) :
                    ]
                    break
                if start == 0:
                    tokens = window_tokens
                    break
                lookback = min(2 * lookback, len(tokens))
                start = tokens[-lookback][0]
        return [token for _, token in tokens]


def encode(df: DataFrame, codec: BytePairCodec, text_col: str = "text") -> DataFrame:
    """Add or replace the `token_ids` column. No string is treated as a special token.

    Null or empty text yields an empty array. Rows are encoded independently and not deduplicated.
    """
    encode_udf = make_arrow_udf(df.sparkSession, codec.encode, "array<int>")
    return df.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs to bytes, adding or replacing the `decoded` column.

    Null arrays decode to empty bytes and null IDs are skipped. Unknown IDs raise an error.
    """
    decode_udf = make_arrow_udf(df.sparkSession, codec.decode, "binary")
    return df.withColumn("decoded", decode_udf(F.array_compact(ids_col)))


def encode_and_decode(
    df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding `packed_ids` (32-bit little-endian) and `decoded`."""
    round_trip_udf = make_arrow_udf(
        df.sparkSession, codec.encode_and_decode, "ids binary, decoded binary"
    )
    result = round_trip_udf(sanitize_text(text_col))
    return df.withColumns({"packed_ids": result["ids"], "decoded": result["decoded"]})


def encode_verified(
    df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Like `encode`, but also add `lossless`: whether the token IDs decode back to the text."""
    round_trip_udf = make_arrow_udf(
        df.sparkSession, codec.encode_verified, "ids array<int>, intact boolean"
    )
    result = round_trip_udf(sanitize_text(text_col))
    return df.withColumns({"token_ids": result["ids"], "lossless": result["intact"]})


def _split_into_chunks(texts: pa.Array) -> TokenizedTexts:
    """Split texts at boundaries that no `SPLIT_PATTERN` match or lookahead crosses.

    Boundaries are spaces and newlines after a character known not to be whitespace, and commas
    and full stops after a letter. Most resulting chunks are single words.
    """
    data, offsets = to_utf8_buffers(texts)
    is_boundary = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary & (data[:-1] >= 0x80))
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 1], _WIDE_SPACE_BYTES)]
    ] = False
    return TokenizedTexts.cut(
        data, offsets, is_boundary | find_punctuation_boundaries(data)
    )


def _window_starts(word: bytes) -> range:
    """Return the start offsets of windows that cover the whole word with 50% overlap."""
    return range(0, max(len(word) - _WINDOW_SIZE // 2, 1), _WINDOW_SIZE // 2)
