"""Document-level features for text quality filtering in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from clickstar.llm.words import TokenizedTexts, offsets_to_segment_ids, window_hashes

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "separators": b"|/\\_=~",
    "symbols": b"#$%&*+<>@[]^`{}",
}
_CLASS_OF_BYTE = np.full(256, len(_BYTE_CLASSES))
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members)] = _number

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "words_per_line",
    "finished_lines",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "commonest_trigram",
    "repeated_lines",
    "commonest_line",
)


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text. Empty texts yield all zeros."""
    words = TokenizedTexts.split(texts)
    num_texts = len(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        offsets_to_segment_ids(words.bounds) * num_classes + _CLASS_OF_BYTE[words.data],
        minlength=num_texts * num_classes,
    ).reshape(num_texts, num_classes)
    byte_ratios = class_counts[:, :-1] / np.maximum(np.diff(words.bounds), 1)[:, None]

    def mean_by_text(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, num_texts) / np.bincount(
            text_ids, minlength=num_texts
        ).clip(1)

    word_text_ids = offsets_to_segment_ids(words.offsets)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    line_offsets = words.line_offsets()
    line_text_ids = word_text_ids[line_offsets[:-1]]
    line_end_bytes = words.data[words.ends[line_offsets[1:] - 1] - 1]
    trigram_mask = word_text_ids[:-2] == word_text_ids[2:]
    return np.column_stack(
        [
            byte_ratios,
            np.diff(words.offsets),
            mean_by_text(word_text_ids, lengths),
            mean_by_text(word_text_ids, lengths <= 3),
            mean_by_text(word_text_ids, lengths > 20),
            mean_by_text(line_text_ids, np.diff(line_offsets)),
            mean_by_text(line_text_ids, np.isin(line_end_bytes, list(b'.!?"'))),
            *_repetition_ratios(word_text_ids, hashes, num_texts),
            *_repetition_ratios(
                word_text_ids[:-2][trigram_mask],
                window_hashes(hashes, 3)[trigram_mask],
                num_texts,
            ),
            *_repetition_ratios(
                line_text_ids, np.add.reduceat(hashes, line_offsets[:-1]), num_texts
            ),
        ]
    )


def _repetition_ratios(
    text_ids: np.ndarray, hashes: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return per-text fractions of items that duplicate any item, and the most frequent item."""
    shift = np.uint64(64 - max(num_texts.bit_length(), 1))
    keys = text_ids.astype(np.uint64) << shift | hashes >> (np.uint64(64) - shift)
    unique_keys, counts = np.unique(keys, return_counts=True)
    repeat_text_ids = (unique_keys[counts > 1] >> shift).astype(np.int64)
    repeat_counts = counts[counts > 1] - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, repeat_text_ids, repeat_counts)
    item_counts = np.bincount(text_ids, minlength=num_texts).clip(1)
    return [
        np.bincount(repeat_text_ids, repeat_counts, num_texts) / item_counts,
        max_repeats / item_counts,
    ]
