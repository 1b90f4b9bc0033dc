"""Tokenize possibly malformed HTML into a well-nested stream of block tags and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements. All others are treated as inline.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Elements whose content is not readable text, mapped to the regex for their end tag.
_SKIPPED_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "script style title textarea select noscript iframe template svg".split()
}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adsbygoogle sponsor sponsored promo banner cookie cookies consent "
    "gdpr notice alert popup modal newsletter subscribe signup login menu nav navbar navigation "
    "breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary "
    "widget related share sharing social comment comments reply replies disqus hidden".split()
)
# Prefixes of classes such as `has-sidebar`, which describe the page or its state, not the element.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
BOILERPLATE_MARKER = "!"

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"""
    r"""|(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class Open(NamedTuple):
    """The start of a block.

    The label is the tag, a `.word` per class, id or role word, and an optional boilerplate marker.
    """

    label: str


class Close(NamedTuple):
    """The end of the innermost open block."""


class Text(NamedTuple):
    """A text block with collapsed whitespace, and the number of its characters inside links."""

    content: str
    link_chars: int


Token = Open | Close | Text


def tokenize(html: str) -> Iterator[Token]:
    """Yield the tokens of a page, inserting missing end tags and ignoring unmatched ones."""
    stack: list[str] = []
    depths: Counter[str] = Counter()
    buffer = _TextBuffer()
    for text, name, is_closing, attributes in _tags(html):
        buffer.add(text)
        if name not in _BLOCK_TAGS and name not in _BREAK_TAGS:
            buffer.style(name, is_closing, attributes)
            continue
        yield from buffer.finish()
        if is_closing and depths[name]:
            depth = depths[name]
            while depths[name] == depth:
                depths[stack.pop()] -= 1
                yield Close()
        elif not is_closing and name in _BLOCK_TAGS:
            implied_ends = _IMPLIED_END_TAGS.get(name, ())
            while stack and (
                stack[-1] == "p" or stack[-1] in HEADINGS or stack[-1] in implied_ends
            ):
                depths[stack.pop()] -= 1
                yield Close()
            stack.append(name)
            depths[name] += 1
            yield Open(_build_label(name, attributes))
    yield from buffer.finish()
    yield from (Close() for _ in stack)


def extract_tag(label: str) -> str:
    """Return the tag name from a label."""
    return label.partition(".")[0].removesuffix(BOILERPLATE_MARKER)


class _TextBuffer:
    """Accumulates the text between two block boundaries."""

    def __init__(self):
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muted: list[str] = []

    def add(self, text: str) -> None:
        if text and not self._muted:
            self._pieces.append(_decode_entities(text))
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def style(self, name: str, is_closing: bool, attributes: str) -> None:
        if name == "a":
            self._in_link = not is_closing
        elif self._muted:
            if name == self._muted[-1]:
                self._muted[-1:] = [] if is_closing else [name, name]
        elif (
            name
            and not is_closing
            and name not in _VOID_TAGS
            and name not in ("html", "body")
        ):
            if _build_label(name, attributes).endswith(BOILERPLATE_MARKER):
                self._muted.append(name)

    def finish(self) -> Iterator[Text]:
        if self._pieces and (content := " ".join("".join(self._pieces).split())):
            yield Text(content, min(self._link_chars, len(content)))
        self._pieces, self._link_chars, self._muted = [], 0, []


def _tags(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, name, is_closing, attributes) for each tag."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        slash, name, attributes = match.groups("")
        text = html[pos : match.start()]
        pos = match.end()
        name = name.lower()
        if name in _SKIPPED_TAG_END_PATTERNS:
            if not slash and not attributes.endswith("/"):
                pos = _SKIPPED_TAG_END_PATTERNS[name].search(html, pos).end()
            name = ""
        yield text, name, bool(slash), attributes
    yield html[pos:], "", False, ""


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Truncate to nine digits: no valid code point is that long, and Python raises an error
        # when parsing an integer with thousands of digits.
        text = re.sub(r"&#0*([0-9]{1,9})[0-9]*", r"&#\1", text)
    return unescape(text)


@lru_cache(maxsize=4096)
def _build_label(name: str, attributes: str) -> str:
    attrs = {
        key: "".join(groups)
        for key, *groups in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore heading ids, which are anchors generated from the text, such as `related-work`.
    label_attrs = ("class", "role") if name in HEADINGS else ("class", "id", "role")
    names = " ".join(attrs.get(key, "") for key in label_attrs).split()
    element_names = " ".join(
        word for word in names if not word.startswith(_MODIFIER_PREFIXES)
    )
    words = sorted(set(re.findall("[a-z]+", element_names)))
    if attrs.get("role") in ("main", "article"):
        name = attrs["role"]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    return ".".join([name, *words]) + BOILERPLATE_MARKER * is_boilerplate
