"""Shingle sets and MinHash signatures using one-permutation hashing with optimal densification.

Each shingle is hashed once and assigned to one bin, which stores its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence
(Shrivastava, 2017). The probability that two sets match in a bin equals their Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickstar.llm.words import (
    TokenizedTexts,
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
    window_hashes,
)

SKETCH_FIELDS = "n_shingles bigint, digest binary, buckets array<bigint>"

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHasher:
    """Computes signatures of `bands` * `rows` bins over shingles of `shingle_words` words.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than one
    shingle yields a single shingle of all its words. Shingles are stored as 64-bit hashes.
    """

    shingle_words: int
    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, shingle_words: int, miss_rate: float, bands: int = 32
    ) -> MinHasher:
        """Choose the most selective banding with a false negative rate <= `miss_rate` at `threshold`."""
        for rows in range(12, 0, -1):
            if (1 - threshold**rows) ** bands <= miss_rate:
                return cls(shingle_words, bands, rows)
        raise ValueError(
            f"{bands} bands cannot find pairs as unlike as {threshold} reliably"
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each text."""
        shingle_sets = self._sets(texts)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets(list(map(len, shingle_sets))),
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set digest and LSH bucket per band."""
        shingle_sets = self._sets(texts)
        bins = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self.bands, self.rows
        )
        band_ids = np.arange(self.bands, dtype=np.uint64)
        buckets = combine_hashes([band_ids, *np.moveaxis(bins, 2, 0)]).view(np.int64)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "buckets": to_list_array(
                buckets.ravel(), np.arange(len(shingle_sets) + 1) * self.bands
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one densified signature row per shingle set. Only empty sets have empty bins."""
        n_bins = self.bands * self.rows
        set_sizes = np.array(list(map(len, shingle_sets)))
        hashes = np.concatenate(shingle_sets)
        min_hashes = np.full(len(shingle_sets) * n_bins, _EMPTY_BIN)
        indices = offsets_to_segment_ids(lengths_to_offsets(set_sizes)) * n_bins + (
            hashes % np.uint64(n_bins)
        ).astype(np.int64)
        np.minimum.at(min_hashes, indices, hashes)

        dense = min_hashes.copy()
        empty_indices = np.flatnonzero(
            (min_hashes == _EMPTY_BIN) & np.repeat(set_sizes > 0, n_bins)
        )
        bin_ids = empty_indices % n_bins
        for probe_bins in self._lenders:
            if not len(empty_indices):
                break
            dense[empty_indices] = probed = min_hashes[
                empty_indices - bin_ids + probe_bins[bin_ids]
            ]
            empty_indices = empty_indices[probed == _EMPTY_BIN]
            bin_ids = bin_ids[probed == _EMPTY_BIN]
        return dense.reshape(len(shingle_sets), n_bins)

    @cached_property
    def _lenders(self) -> np.ndarray:
        """Densification probe table, indexed by [attempt, bin]. Each column is a permutation."""
        n_bins = self.bands * self.rows
        return (
            mix64(np.arange(n_bins * n_bins, dtype=np.uint64))
            .reshape(n_bins, n_bins)
            .argsort(axis=0)
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        hashes = words.hashes()
        windows = window_hashes(hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.offsets):
            if end - start >= self.shingle_words:
                shingles = np.sort(windows[start : end - self.shingle_words + 1])
                shingle_sets.append(
                    shingles[np.append(True, shingles[1:] != shingles[:-1])]
                )
            else:
                shingle_sets.append(
                    combine_hashes(hashes[start:end, None])[: end - start]
                )
        return shingle_sets


def meets_jaccard_threshold(n_common, total_size, threshold: Fraction):
    """Check Jaccard similarity >= `threshold` using integer arithmetic, on columns or arrays."""
    return (
        n_common * threshold.denominator
        >= (total_size - n_common) * threshold.numerator
    )
