"""Select the wrapper slots that contain a page's article.

The wrapper provides host-level statistics for each slot: whether it holds template text, links
or prose, and how much. The article is the element in which that prose is concentrated. Markup
that explicitly identifies an article or boilerplate takes precedence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from clickstar.llm.html_tokens import BOILERPLATE_MARKER, HEADINGS, extract_tag
from clickstar.llm.wrappers import Pattern, SlotStats

# Layout elements, as opposed to body text elements.
_CONTAINERS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_BODY_TEXT_TAGS = HEADINGS | {"p"}
_MENU_LINK_DENSITY = 0.8
# Minimum share of its parent's prose for a container to count as the article, with and without
# the headline, followed by the maximum share allowed outside the parent's child containers.
_TITLED_SHARE = 0.2
_UNTITLED_SHARE = 0.6
_LOOSE_SHARE = 0.1


class _Region(NamedTuple):
    """An element present on the page, with its average number of prose characters per page."""

    label: str
    children: list[_Region]
    slot: SlotStats | None
    prose: float
    titled: bool

    @property
    def tag(self) -> str:
        return extract_tag(self.label)

    def find(self, tag: str) -> list[_Region]:
        """Return the outermost regions with the given tag."""
        if self.tag == tag:
            return [self]
        return [found for child in self.children for found in child.find(tag)]


def find_article_blocks(aligned_page: Pattern) -> list[int]:
    """Return the article's block indices, given an indexed page aligned with its wrapper."""
    for page in _collect_regions(aligned_page):
        article = _find_article_region(page)
        blocks = sorted(_iter_content_blocks(article, running=True))
        if blocks and not article.titled:
            title_blocks = (
                min(_iter_content_blocks(title, True))
                for title in page.find("h1")
                if title.titled
            )
            blocks[:0] = sorted(block for block in title_blocks if block < blocks[0])[
                -1:
            ]
        return blocks
    return []


def _collect_regions(node: Pattern) -> list[_Region]:
    """Collect the regions of a pattern node that are present on the page, excluding boilerplate."""
    if slot := node.slot:
        prose_chars = (
            0 if slot.is_template else (slot.chars - slot.link_chars) / slot.pages
        )
        return (
            [_Region(node.label, [], slot, prose_chars, False)] if slot.blocks else []
        )
    children = [region for child in node.children for region in _collect_regions(child)]
    if not children or node.is_group:
        return children
    tag = extract_tag(node.label)
    prose_chars = sum(child.prose for child in children)
    is_title = tag == "h1" and any(child.slot and child.prose for child in children)
    has_title = is_title or (tag != "h1" and any(child.titled for child in children))
    region = _Region(node.label, children, None, prose_chars, has_title)
    if not node.label.endswith(BOILERPLATE_MARKER):
        return [region]
    if "header" in node.label:
        return [title for title in region.find("h1") if title.titled]
    # Some sites wrap the whole page in a form, or in a container named after its sidebar.
    wraps_page = tag in _CONTAINERS and (
        region.find("main") or has_title and region.find("p")
    )
    return [region] if wraps_page else []


def _find_article_region(page: _Region) -> _Region:
    def ranking_key(region: _Region) -> tuple[bool, float]:
        return region.titled, region.prose

    region = max(page.find("main") or [page], key=ranking_key)
    if article := max(region.find("article"), key=ranking_key, default=None):
        if article.titled or article.prose >= _TITLED_SHARE * region.prose:
            return article
    while inner := _find_inner_article(region):
        region = inner
    return region


def _find_inner_article(region: _Region) -> _Region | None:
    containers = [
        child for child in region.children if child.tag in _CONTAINERS and child.prose
    ]
    non_container_chars = sum(
        c.prose for c in region.children if c.tag not in _CONTAINERS and not c.titled
    )
    if non_container_chars > _LOOSE_SHARE * region.prose:
        return None
    for container in containers:
        body_chars = container.prose - sum(
            title.prose for title in container.find("h1")
        )
        if container.titled and body_chars >= _TITLED_SHARE * region.prose:
            return container
    return next(
        (
            container
            for container in containers
            if container.prose >= _UNTITLED_SHARE * region.prose
        ),
        None,
    )


def _iter_content_blocks(region: _Region, running: bool) -> Iterator[int]:
    """Yield block indices, skipping template and menu slots except in body text (`running`)."""
    for child in region.children:
        slot = child.slot
        if slot is None:
            yield from _iter_content_blocks(
                child, running and child.label in _BODY_TEXT_TAGS
            )
        elif running or not (
            slot.is_template or slot.link_chars > _MENU_LINK_DENSITY * slot.chars
        ):
            yield from slot.blocks
