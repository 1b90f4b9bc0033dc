"""Store a corpus as one Huffman-coded stream of token IDs, sharded for parallel reads.

A token folder contains:

- `frames/`: one file per `doc_id` range. A frame holds the bitstream of a batch of complete
  documents, their IDs and lengths, and a checkpoint (bit offset) for each block of
  `block_tokens` tokens. Decoding can start at any checkpoint. Frames are stored as rows of
  uncompressed Parquet so that Spark can commit them safely on any file system.
- `manifest.json`: the Huffman code lengths and each shard's offset in the stream. It is written
  last, so a folder without it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from clickstar.llm.huffman import HuffmanCode
from clickstar.llm.words import (
    WordCache,
    TokenizedTexts,
    flat,
    to_list_array,
    lengths_to_offsets,
    pack_token_ids,
)
from clickstar.llm.workers import (
    prepare_workers,
    iter_slices,
    make_arrow_udf,
    sanitize_text,
)
from clickstar.sources.files import Folder
from clickstar.sources.literals import literal
from clickstar.sources.scratch import materialize

_WORDS_PER_CALL = 200
_MANIFEST_FILE = "manifest.json"
_FRAME_SCHEMA = (
    "shard int, start_in_shard bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, checkpoints array<bigint>, payload binary"
)


class FileTokenizer:
    """Tokenizer loaded from a `tokenizers` file that encodes without adding special tokens.

    Args:
        split: Pre-tokenizer whose words must encode identically in isolation and in context.
            Each distinct word is then encoded once, which is much faster. Use
            `TokenizedTexts.split` if the tokenizer drops whitespace, or
            `TokenizedTexts.split_uncased` if it also ignores case and splits off punctuation.
    """

    def __init__(
        self,
        path: str | Path,
        split: Callable[[pa.Array], TokenizedTexts] | None = None,
    ):
        self._definition = Path(path).read_bytes()
        self._split = split

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_split": self._split}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        if self._split:
            return self._cache.expand(self._split(texts))
        encodings = (self._encoder(text) for text in texts.to_pylist())
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _encoder(self) -> Callable[..., Encoding]:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return partial(tokenizer.encode, add_special_tokens=False)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._encoder(" ".join(chunk))
            ids += encoding.ids
            word_ends = np.cumsum(np.fromiter(map(len, chunk), int) + 1)
            cumulative_tokens = np.fromiter(
                map(itemgetter(0), encoding.offsets), int
            ).searchsorted(word_ends)
            lengths.append(np.diff(cumulative_tokens, prepend=0))
        return to_list_array(
            np.array(ids, np.int32), lengths_to_offsets(np.concatenate(lengths))
        )


def write_tokens(
    docs: DataFrame,
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
    path: str,
    max_bits: int = 18,
    block_tokens: int = 256,
) -> int:
    """Tokenize documents (`doc_id`, `text`) into a new folder and return the total token count.

    Documents are sorted by ascending `doc_id`, nulls first, with ties broken by content. Duplicate
    rows are preserved. Null or empty text produces only `end_id`, an empty DataFrame produces an
    empty stream, and other columns are ignored.

    Args:
        encode: The `encode` method of a `FileTokenizer` or a `BytePairCodec`.
        end_id: End-of-document token ID, appended to each document.
        max_bits: Maximum Huffman code length. The decoding table has up to `2**max_bits` entries.
    """
    spark = docs.sparkSession
    ids = make_arrow_udf(spark, _Tokenization(encode, end_id).stage, "binary")(
        sanitize_text("text")
    )
    staged = docs.select(F.col("doc_id").cast("bigint"), ids.alias("ids"))
    staged = materialize(staged, "token-ids", compression="zstd")
    huffman_code = HuffmanCode.from_counts(_count_ids(staged), max_bits)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in iter_slices(batches):
            ids, lengths = _unpack_staged_ids(batch["ids"])
            payload, checkpoints = huffman_code.encode(ids, block_tokens)
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start_in_shard": [tokens_written],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(
                        batch["doc_id"], np.array([0, len(batch)])
                    ),
                    "doc_lengths": [lengths],
                    "checkpoints": [checkpoints],
                    "payload": [payload],
                }
            )
            tokens_written += len(ids)

    sorted_docs = staged.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    writer = sorted_docs.mapInArrow(encode_frames, _FRAME_SCHEMA).write
    # Frames are large, so Parquet must not wait for the default 100 rows to check the page size.
    writer = writer.option("parquet.page.size.row.check.min", 1)
    writer.parquet(f"{path}/frames", compression="none")

    shard_sizes = dict(
        _read_frames(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    shards = range(max(shard_sizes, default=-1) + 1)
    *shard_starts, total_tokens = accumulate(
        (shard_sizes.get(shard, 0) for shard in shards), initial=0
    )
    manifest = {
        "n_tokens": total_tokens,
        "block_tokens": block_tokens,
        "shard_starts": shard_starts,
        "code_lengths": huffman_code.lengths.tolist(),
    }
    Folder(spark, path).write_text(_MANIFEST_FILE, json.dumps(manifest))
    return total_tokens


def read_tokens(spark: SparkSession, path: str, pack: bool = False) -> DataFrame:
    """Read the documents in a token folder as (`doc_id`, `start`, `n_tokens`, `token_ids`).

    `start` is the document's token offset in the stream. With `pack`, `token_ids` is a binary
    value of little-endian 32-bit integers instead of an array.
    """
    frames, huffman_code, block_tokens = _open_token_folder(spark, path)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            lengths = frame["doc_lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            checkpoints = frame["checkpoints"].values.to_numpy()
            ids = huffman_code.decode(
                frame["payload"].as_py(), checkpoints, block_tokens, offsets[-1]
            )
            doc_tokens = to_list_array(ids, offsets)
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "token_ids": pack_token_ids(doc_tokens) if pack else doc_tokens,
                }
            )

    ids_type = "binary" if pack else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}"
    return frames.mapInArrow(decode_documents, schema)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at offsets [`start`, `end`) as contiguous chunks (`start`, `token_ids`).

    Only blocks that overlap the range are decoded.
    """
    frames, huffman_code, block_tokens = _open_token_folder(spark, path)

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            frame_start = frame["start"].as_py()
            local_start = max(start - frame_start, 0)
            local_end = min(end - frame_start, frame["n_tokens"].as_py())
            first_block, offset_in_block = divmod(local_start, block_tokens)
            checkpoints = frame["checkpoints"].values.to_numpy()[
                first_block : (local_end - 1) // block_tokens + 1
            ]
            ids = huffman_code.decode(
                frame["payload"].as_py(),
                checkpoints,
                block_tokens,
                offset_in_block + local_end - local_start,
            )
            yield pa.record_batch(
                {
                    "start": [frame_start + local_start],
                    "token_ids": [ids[offset_in_block:]],
                }
            )

    frame_end = F.col("start") + F.col("n_tokens")
    overlapping_frames = frames.filter(
        F.greatest("start", F.lit(start)) < F.least(frame_end, F.lit(end))
    )
    return overlapping_frames.mapInArrow(
        decode_range, "start bigint, token_ids array<int>"
    )


@dataclass(frozen=True)
class _Tokenization:
    encode: Callable[[pa.Array], pa.ListArray]
    end_id: int

    def stage(self, texts: pa.Array) -> pa.Array:
        """Serialize each text's token IDs as uint16 (uint32 if needed) with a width byte prefix."""
        ids, offsets = flat(self.encode(texts))
        rows = []
        for start, end in pairwise(offsets):
            doc_tokens = np.append(ids[start:end], self.end_id)
            width = 2 if doc_tokens.max() < 2**16 else 4
            rows.append(bytes([width]) + doc_tokens.astype(f"<u{width}").tobytes())
        return pa.array(rows, pa.binary())


def _unpack_staged_ids(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of the staged documents and each one's token count."""
    documents = [
        np.frombuffer(row, f"<u{row[0]}", offset=1) for row in rows.to_pylist()
    ]
    return np.concatenate(documents, dtype=np.int64), np.array(
        [len(ids) for ids in documents]
    )


def _count_ids(staged: DataFrame) -> np.ndarray:
    """Count token frequencies. Each task emits one row per ID, bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in iter_slices(batches):
            counts = np.bincount(
                _unpack_staged_ids(batch["ids"])[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": seen_ids, "uses": totals[seen_ids]})

    partial_counts = staged.select("ids").mapInArrow(
        count_partition, "id bigint, uses bigint"
    )
    token_counts = dict(partial_counts.groupBy("id").sum("uses").collect())
    return np.array(
        [
            token_counts.get(token, 0)
            for token in range(max(token_counts, default=-1) + 1)
        ],
        np.int64,
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")


def _open_token_folder(
    spark: SparkSession, path: str
) -> tuple[DataFrame, HuffmanCode, int]:
    """Load a folder's frames (with global `start` offsets), Huffman code and block size."""
    prepare_workers(spark)
    manifest = json.loads(Folder(spark, path).read_text(_MANIFEST_FILE))
    shard_start = literal(manifest["shard_starts"], "array<bigint>")[F.col("shard")]
    frames = _read_frames(spark, path).withColumn(
        "start", shard_start + F.col("start_in_shard")
    )
    huffman_code = HuffmanCode(np.array(manifest["code_lengths"], np.uint8))
    return frames, huffman_code, manifest["block_tokens"]
