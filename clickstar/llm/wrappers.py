"""Union-free regular expressions over HTML tokens (Crescenzi, Mecca and Merialdo, 2001).

Each page starts as a pattern that matches only that page. Aligning two patterns resolves each
mismatch with the smallest generalisation that covers both:

- differing texts become a text slot;
- consecutively repeated tags become a repeated group, `(...)+`;
- tags present on only one side become optional, `(...)?`.

Merging all pages of a host yields that host's wrapper. Each slot also tracks the amount of text
and link text observed across the pages.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial, reduce
from typing import NamedTuple

import xxhash

from clickstar.llm.html_tokens import BOILERPLATE_MARKER, Open, Text, Token

# Text counts as template text once it appears on this many distinct pages and never varies.
MAX_SAMPLES = 3

_TEXT_LABEL = "#text"
_MAX_GROUP_LENGTH = 4
_SIGNIFICANT_BLOCKS = 3
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 64


class SlotStats(NamedTuple):
    """Statistics for the text observed in one slot.

    Attributes:
        literal: The hash of the text, or None if the text has varied.
        witnesses: Fingerprints of up to `MAX_SAMPLES` pages, so duplicate pages count once.
        blocks: The indices of the blocks in this slot for the page being extracted.
    """

    pages: int
    chars: int
    link_chars: int
    literal: int | None
    witnesses: Sequence[int]
    blocks: Sequence[int]

    @property
    def is_template(self) -> bool:
        """Whether the text is constant and was seen on at least `MAX_SAMPLES` distinct pages."""
        return self.literal is not None and len(self.witnesses) >= MAX_SAMPLES


class Pattern(NamedTuple):
    """A pattern tree node: an element, a text slot, or a group with a parenthesised label."""

    label: str
    children: Sequence[Pattern] = ()
    slot: SlotStats | None = None
    optional: bool = False
    repeated: bool = False

    @classmethod
    def of_page(cls, tokens: Sequence[Token], numbered: bool = False) -> Pattern:
        """Build the pattern for one page. If `numbered`, slots record their block indices."""
        texts = [token.content for token in tokens if isinstance(token, Text)]
        # Fingerprint only the longest blocks, as ads and dates vary even between duplicate pages.
        fingerprints = [
            _hash("".join(heapq.nlargest(_SIGNIFICANT_BLOCKS, texts, key=len)))
        ]
        labels, stack, block_index = [], [[]], 0
        for token in tokens:
            if isinstance(token, Open):
                inherit_label = len(labels) >= _MAX_DEPTH and labels[-1].endswith(
                    BOILERPLATE_MARKER
                )
                labels.append(labels[-1] if inherit_label else token.label)
                if len(labels) <= _MAX_DEPTH:
                    stack.append([])
            elif isinstance(token, Text):
                size = len(token.content)
                blocks = [block_index] * numbered
                slot = SlotStats(
                    1,
                    size,
                    token.link_chars,
                    _hash(token.content),
                    fingerprints,
                    blocks,
                )
                text = cls(_TEXT_LABEL, (), slot)
                stack[-1].append(
                    text if len(labels) <= _MAX_DEPTH else cls(labels[-1], [text])
                )
                block_index += 1
            else:
                label = labels.pop()
                if len(labels) < _MAX_DEPTH and (children := stack.pop()):
                    stack[-1].append(cls(label, _collapse_repeats(children)))
        return cls("page", _collapse_repeats(stack[0]))

    @classmethod
    def from_json(cls, text: str) -> Pattern:
        """Deserialise a pattern written with `json.dumps`."""

        def build_node(label, children, slot, optional, repeated) -> Pattern:
            child_nodes = [build_node(*child) for child in children]
            return cls(
                label, child_nodes, slot and SlotStats(*slot), optional, repeated
            )

        return build_node(*json.loads(text))

    @property
    def is_group(self) -> bool:
        """Whether this node only groups sibling nodes."""
        return self.label.startswith("(")

    def size(self) -> int:
        """Return the number of nodes in the tree."""
        return 1 + sum(child.size() for child in self.children)

    def slots(self, path_hash: int = 0) -> Iterator[tuple[int, SlotStats]]:
        """Yield `(path_hash, slot)` pairs in order. Path hashes are stable across wrappers."""
        if self.slot:
            yield path_hash, self.slot
        counts: Counter[str] = Counter()
        for child in _flatten_groups(self.children):
            counts[child.label] += 1
            yield from child.slots(
                _hash(f"{path_hash} {child.label} {counts[child.label]}") >> 1
            )

    def with_slots(self, slots: Iterator[SlotStats]) -> Pattern:
        """Return a copy of the pattern with its slots replaced, in order, by `slots`."""
        slot = self.slot and next(slots)
        return self._replace(
            slot=slot, children=[child.with_slots(slots) for child in self.children]
        )

    def expression(self) -> str:
        """Render the pattern in regular expression notation, with `#fixed` for template text."""
        content = "".join(child.expression() for child in self.children)
        if self.slot:
            content = "#fixed" if self.slot.is_template else _TEXT_LABEL
        elif not self.is_group:
            content = f"<{self.label}>{content}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({content}){quantifier}" if quantifier else content


def merge_patterns(one: Pattern, other: Pattern, same_page: bool = False) -> Pattern:
    """Merge two patterns with the same label into one that matches anything either matches."""
    return Pattern(
        one.label,
        _align(one.children, other.children, same_page) if one.children else (),
        one.slot and _merge_slot_pair(one.slot, other.slot, same_page),
        one.optional or other.optional,
        one.repeated or other.repeated,
    )


def merge_slots(slots: Iterable[SlotStats]) -> SlotStats:
    """Aggregate the statistics of one slot across different pages."""
    return reduce(partial(_merge_slot_pair, same_page=False), slots)


def _align(
    left: Sequence[Pattern], right: Sequence[Pattern], same_page: bool
) -> list[Pattern]:
    if _labels(left) == _labels(right):
        return [merge_patterns(a, b, same_page) for a, b in zip(left, right)]
    # One side may have a single occurrence of a group the other already marks as repeated.
    groups = {node.label for node in (*left, *right) if node.is_group}
    left, right = _collapse_repeats(left, groups), _collapse_repeats(right, groups)
    matcher = SequenceMatcher(None, _labels(left), _labels(right), autojunk=False)
    aligned = []
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_span, right_span = left[left_start:left_end], right[right_start:right_end]
        if opcode == "equal":
            aligned += _align(left_span, right_span, same_page)
        else:
            aligned += (
                node._replace(optional=True) for node in (*left_span, *right_span)
            )
    return _collapse_repeats(aligned)


def _collapse_repeats(
    nodes: Sequence[Pattern], groups: Collection[str] = ()
) -> Sequence[Pattern]:
    """Collapse consecutive repeats, and single instances of known groups, into repeated nodes."""
    if len(nodes) > 1:
        nodes = _collapse_repeats_with_period(nodes, 1, groups)
        prev_len = len(nodes)
        for period in range(
            2, min(_MAX_GROUP_LENGTH, prev_len if groups else prev_len // 2) + 1
        ):
            nodes = _collapse_repeats_with_period(nodes, period, groups)
        if len(nodes) < prev_len:
            nodes = _collapse_repeats_with_period(nodes, 1, groups)
    return nodes


def _collapse_repeats_with_period(
    nodes: Sequence[Pattern], period: int, groups: Collection[str]
) -> list[Pattern]:
    labels, collapsed, start = _labels(nodes), [], 0
    while start < len(nodes):
        unit, end = labels[start : start + period], start + period
        while labels[end : end + period] == unit:
            end += period
        group_label = f"({' '.join(unit)})"
        if end == start + period and (group_label not in groups or len(unit) < period):
            collapsed.append(nodes[start])
            start += 1
            continue
        instances = nodes[start:end]
        if period > 1:
            instances = [
                Pattern(group_label, nodes[i : i + period])
                for i in range(start, end, period)
            ]
        collapsed.append(_merge_all_patterns(instances)._replace(repeated=True))
        start = end
    return collapsed


def _merge_all_patterns(patterns: Sequence[Pattern]) -> Pattern:
    if len(patterns) == 1:
        return patterns[0]
    mid = len(patterns) // 2
    return merge_patterns(
        _merge_all_patterns(patterns[:mid]), _merge_all_patterns(patterns[mid:]), True
    )


def _merge_slot_pair(one: SlotStats, other: SlotStats, same_page: bool) -> SlotStats:
    return SlotStats(
        max(one.pages, other.pages) if same_page else one.pages + other.pages,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.literal if one.literal == other.literal else None,
        sorted({*one.witnesses, *other.witnesses})[:MAX_SAMPLES],
        [*one.blocks, *other.blocks],
    )


def _flatten_groups(nodes: Iterable[Pattern]) -> Iterator[Pattern]:
    for node in nodes:
        yield from _flatten_groups(node.children) if node.is_group else [node]


def _labels(nodes: Iterable[Pattern]) -> list[str]:
    return [node.label for node in nodes]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())
