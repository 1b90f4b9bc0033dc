"""Detect and redact personally identifiable information (PII).

Regex patterns detect fixed-format PII. A conditional random field (CRF) over word shapes detects
PII that depends on shape and context, such as names, street addresses, local phone numbers and
secrets. Each line of text is one sequence. Both detectors run in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.crf import ChainModel, Sequences
from clickstar.llm.pii_patterns import Span, find_pattern_spans
from clickstar.llm.word_shapes import PUNCTUATION, word_features
from clickstar.llm.words import WordCache, TokenizedTexts
from clickstar.llm.workers import make_arrow_udf, sanitize_text

MAX_EXAMPLES = 5_000

_OUTSIDE_TAG = ("", False)
_MAX_CLASSES = 100_000
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


class PiiTagger:
    """A trained CRF and its BIO tags. Each tag is a (kind, is_begin) pair."""

    def __init__(self, model: ChainModel, tags: Sequence[tuple[str, bool]]):
        self._model, self._tags = model, tags

    def __reduce__(self):
        return type(self), (self._model, self._tags)

    @classmethod
    def train(cls, examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiTagger:
        """Train on short texts with labelled spans, such as `pii_examples.create_synthetic_table`.

        Samples at most `max_examples` rows by hash. Null `spans` is treated as an empty list.
        """
        training_df = examples.select(sanitize_text("text").alias("text"), "spans")
        return cls.fit(
            training_df.orderBy(F.xxhash64("text", "spans"))
            .limit(max_examples)
            .collect()
        )

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Mapping] | None]]) -> PiiTagger:
        """Fit on in-memory examples. Words overlapping a span are labelled with that span's kind."""
        words = TokenizedTexts.split(
            pa.array([text for text, _ in examples], pa.string())
        )
        tag_to_id = {_OUTSIDE_TAG: 0}
        tag_ids = np.zeros(len(words.starts), np.int64)
        for text_offset, (text, spans) in zip(words.bounds, examples):
            for span in spans or ():
                start, end = (
                    text_offset + len(text[: span[key]].encode())
                    for key in ("start", "end")
                )
                first = int(np.searchsorted(words.ends, start, side="right"))
                for word_idx in range(first, np.searchsorted(words.starts, end)):
                    tag_ids[word_idx] = tag_to_id.setdefault(
                        (span["kind"], word_idx == first), len(tag_to_id)
                    )
        # An inside tag must follow a tag of the same kind, and each line starts in the outside state.
        allowed_transitions = [
            [is_begin or kind in ("", prev_kind) for kind, is_begin in tag_to_id]
            for prev_kind, _ in (*tag_to_id, _OUTSIDE_TAG)
        ]
        return cls(
            ChainModel.fit(
                _WordFeatureEncoder().of(words), tag_ids, np.array(allowed_transitions)
            ),
            list(tag_to_id),
        )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's spans sorted by start, omitting CRF spans covered by regex matches."""
        strings = texts.to_pylist()
        spans_by_row = [
            [(*span, True) for span in find_pattern_spans(text)] for text in strings
        ]
        pattern_masks = {}
        for row, span in self._tagged(texts):
            if row not in pattern_masks:
                pattern_masks[row] = np.zeros(len(strings[row]), bool)
                for _, start, end, _ in spans_by_row[row]:
                    pattern_masks[row][start:end] = True
            if not pattern_masks[row][span.start : span.end].all():
                spans_by_row[row].append((*span, False))
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Return each text with its spans replaced by `[KIND]`, or null if it has no spans."""
        results = []
        for text, spans in zip(texts.to_pylist(), self.spans(texts).to_pylist()):
            parts, cursor = [], 0
            for span in spans:
                if span["start"] >= cursor:
                    parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
                cursor = max(cursor, span["end"])
            results.append("".join([*parts, text[cursor:]]) if spans else None)
        return pa.array(results, pa.string())

    @cached_property
    def _shapes(self) -> _WordFeatureEncoder:
        return _WordFeatureEncoder()

    def _tagged(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield (row index, span) for each span predicted by the CRF, in order."""
        words = TokenizedTexts.split(texts)
        sequences = self._shapes.of(words)
        tag_ids = self._model.decode(sequences)
        line_starts = set(sequences.offsets.tolist())
        runs: list[list] = []
        for word_idx in np.flatnonzero(tag_ids).tolist():
            kind, is_begin = self._tags[tag_ids[word_idx]]
            if (
                is_begin
                or word_idx in line_starts
                or not runs
                or runs[-1][::2] != [kind, word_idx - 1]
            ):
                runs.append([kind, word_idx, word_idx])
            runs[-1][2] = word_idx

        def decode_range(start: int, end: int) -> str:
            return words.data[start:end].tobytes().decode()

        row = byte_offset = char_offset = -1
        for kind, first, last in runs:
            if first >= words.offsets[row + 1]:
                row = int(np.searchsorted(words.offsets, first, side="right")) - 1
                byte_offset, char_offset = words.bounds[row], 0
            byte_offset, char_offset = words.starts[first], char_offset + len(
                decode_range(byte_offset, words.starts[first])
            )
            span_text = decode_range(byte_offset, words.ends[last])
            if any(map(str.isalnum, span_text)):
                start, end = _trim_punctuation(span_text)
                yield row, Span(kind, char_offset + start, char_offset + end)


class _WordFeatureEncoder:
    """Encodes words as class ids, with one class per distinct feature tuple."""

    def __init__(self):
        self._numbers: dict[tuple[str, ...], int] = {}
        self._cache = WordCache(self._classify)

    def of(self, words: TokenizedTexts) -> Sequences:
        if len(self._numbers) > _MAX_CLASSES:
            self._numbers, self._cache = {}, WordCache(self._classify)
        encoded = self._cache.expand(words).flatten().dictionary_encode()
        all_classes = list(self._numbers)
        batch_classes = [
            all_classes[class_id] for class_id in encoded.dictionary.to_numpy()
        ]
        return Sequences(
            batch_classes, encoded.indices.to_numpy(), words.line_offsets()
        )

    def _classify(self, words: list[str]) -> list[list[int]]:
        class_to_id = self._numbers
        return [
            [class_to_id.setdefault(word_features(word), len(class_to_id))]
            for word in words
        ]


def find_personal_data(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add or replace `spans`, an array of (`kind`, `start`, `end`, `by_pattern`) structs.

    Offsets are in code points. Null or empty texts have no spans. Each row is processed
    independently, including duplicates.
    """
    spans_udf = make_arrow_udf(docs.sparkSession, tagger.spans, _SPANS_TYPE)
    return docs.withColumn("spans", spans_udf(sanitize_text("text")))


def redact(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace PII in `text` with `[KIND]`, merging overlapping spans under the first span's kind.

    All rows and other columns are preserved. Nulls and texts without PII are unchanged.
    """
    redact_udf = make_arrow_udf(docs.sparkSession, tagger.redacted, "string")
    return docs.withColumn(
        "text", F.coalesce(redact_udf(sanitize_text("text")), "text")
    )


def _trim_punctuation(text: str) -> tuple[int, int]:
    """Return the (start, end) offsets of `text` without leading and trailing punctuation.

    An opening parenthesis directly before the range is included if it is closed within the range.
    """
    start = len(text) - len(text.lstrip(PUNCTUATION))
    end = len(text.rstrip(PUNCTUATION))
    return start - (text[start - 1 : start] == "(" and ")" in text[start:end]), end
