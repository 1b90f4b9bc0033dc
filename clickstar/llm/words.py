"""Vectorized word tokenization on flat arrays, so Python only processes distinct words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit multiplier, and the two multipliers of the SplitMix64 finalizer.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_CACHE_BYTES = 56 * 2**20
_PREFILTER_BITS = 22
# Words up to this many bytes use vectorized hashing; longer words are hashed individually.
_SHORT_WORD_LENGTH = 32
_CACHE_ENTRY_SCHEMA = pa.schema(
    {"tag": pa.int32(), "word": pa.binary(), "answer": pa.binary()}
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of concatenated texts, split into words.

    Attributes:
        data: The UTF-8 bytes of all texts. Text `i` is `data[bounds[i]:bounds[i + 1]]`.
        starts, ends: Byte offsets of each word in `data`.
        offsets: Text `i` contains the words from `offsets[i]` up to `offsets[i + 1]`.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace."""
        data, bounds = to_utf8_buffers(texts)
        is_word_byte = ~_is_space(data)
        return cls.cut(
            data, bounds, is_word_byte[1:] != is_word_byte[:-1], is_word_byte
        )

    @classmethod
    def split_uncased(cls, texts: pa.Array) -> TokenizedTexts:
        """Like `split`, but lowercase initial capitals and split off commas and periods."""
        data, bounds = to_utf8_buffers(texts)
        is_word_byte = ~_is_space(data)
        split_mask = is_word_byte[1:] != is_word_byte[:-1]
        # Skip capitals before a non-ASCII byte: a combining accent may compose with only one case.
        capital_indices = np.flatnonzero(
            split_mask[:-1] & _is_in_range(data[1:-1], "A", "Z") & (data[2:] < 0x80)
        )
        data = data.copy()
        data[capital_indices + 1] += ord("a") - ord("A")
        return cls.cut(
            data, bounds, split_mask | find_punctuation_boundaries(data), is_word_byte
        )

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        bounds: np.ndarray,
        split_mask: np.ndarray,
        keep_mask: np.ndarray | None = None,
    ) -> TokenizedTexts:
        """Split at text boundaries and where `split_mask` is set; `keep_mask` marks word bytes."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        starts, ends = split_points[:-1], split_points[1:]
        if keep_mask is not None:
            keep_indices = np.flatnonzero(keep_mask[starts])
            starts = starts[keep_indices]
            ends = ends[keep_indices]
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    def spelled(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        word_bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return to_binary_array(self.data, word_bounds).take(
            2 * np.arange(len(self.starts))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        padded = self.data.tobytes() + bytes(8)
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _GOLDEN_GAMMA
        pending = np.arange(len(lengths))
        for offset in range(0, _SHORT_WORD_LENGTH, 8):
            pending = pending[lengths[pending] > offset]
            excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0)
            chunks = uint64_view[self.starts[pending] + offset] << excess_bits.astype(
                np.uint64
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
        for index in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            hashes[index] = xxhash.xxh3_64_intdigest(
                padded[self.starts[index] : self.ends[index]]
            )
        return hashes

    def line_offsets(self) -> np.ndarray:
        """Return the word offsets of non-blank lines, in the same format as `offsets`."""
        line_starts = np.searchsorted(
            self.starts, np.flatnonzero(self.data == ord("\n"))
        )
        return np.union1d(line_starts, self.offsets)


class WordCache:
    """Size-bounded cache of the integer sequence computed for each word.

    Frequent words tend to appear early, so a full cache evicts its newer half.
    """

    def __init__(
        self, compute: Callable[[list[str]], Sequence[Sequence[int]] | pa.ListArray]
    ):
        self._compute = compute
        self._known: list[pa.RecordBatch] = []

    def expand(self, words: TokenizedTexts) -> pa.ListArray:
        """Concatenate the integer sequences of each text's words, in order."""
        encoded = words.spelled().dictionary_encode()
        data, bounds = to_utf8_buffers(
            self._answers(encoded.dictionary).take(encoded.indices)
        )
        return to_list_array(data.view("<i4"), bounds[words.offsets] // 4)

    def _answers(self, unique_words: pa.Array) -> pa.Array:
        if sum(batch.nbytes for batch in self._known) > _CACHE_BYTES:
            del self._known[len(self._known) // 2 :]
        # Prefilter by hash prefix to skip nearly all cached words before comparing bytes.
        data, bounds = to_utf8_buffers(unique_words)
        hashes = TokenizedTexts(
            data, bounds, bounds[:-1], bounds[1:], np.arange(len(bounds))
        ).hashes()
        tags = (hashes >> np.uint64(64 - _PREFILTER_BITS)).astype(np.int32)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[tags] = True
        candidate_batches = [
            batch.take(np.flatnonzero(prefilter.take(batch["tag"])))
            for batch in self._known
        ]
        candidates = pa.Table.from_batches(candidate_batches, _CACHE_ENTRY_SCHEMA)

        match_indices = pc.index_in(candidates["word"], unique_words)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_words)), hits)
        chunks = candidates["answer"].filter(match_indices.is_valid()).chunks
        if len(misses):
            new_words = unique_words.take(misses)
            computed = self._compute(
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            chunks.append(pack_token_ids(pa.array(computed, pa.list_(pa.int32()))))
            self._known.append(
                pa.record_batch(
                    [tags[misses], new_words, chunks[-1]], _CACHE_ENTRY_SCHEMA
                )
            )
        order = np.empty(len(unique_words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(unique_words))
        return pa.chunked_array(chunks, pa.binary()).combine_chunks().take(order)


def find_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of boundaries where a comma or period follows a lowercase ASCII letter."""
    return _is_in_range(data[:-1], "a", "z") & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and boundary offsets. Inverse of `to_utf8_buffers`."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten into values and offsets, treating null lists as empty. Inverse of `to_list_array`."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def pack_token_ids(ids: pa.ListArray) -> pa.Array:
    """Pack each list of token IDs as little-endian uint32, the format that trainers memory-map."""
    values, offsets = flat(ids)
    return to_binary_array(values.astype("<u4"), 4 * offsets)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a deterministic pseudorandom permutation of uint64."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on column order."""
    combined = np.ones(1, np.uint64)
    for column in columns:
        combined = combined * _GOLDEN_GAMMA + column
    return mix64(combined)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute one hash for each sliding window of `width` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    return combine_hashes(hashes[shift : shift + num_windows] for shift in range(width))


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | _is_in_range(data, "\t", "\r")


def _is_in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
