"""Compute Merkle tree fingerprints of texts using only column expressions.

The root hashes the sections, each section hashes its paragraphs, and each paragraph (one line)
hashes its sentences. Root hashes match if and only if the texts match; otherwise the mismatched
branches locate the edit. A section ends at a blank line or after a paragraph whose hash is below a
cutoff. These boundaries are content-defined, so an insertion does not shift later sections.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches the space after sentence-ending punctuation.
_SENTENCE_SEPARATOR = r" (?<=[.!?] )"
# A paragraph hash below this cutoff ends a section, giving eight paragraphs per section on average.
_SECTION_END = "2"
_EMPTY_SENTENCE_HASH = hashlib.sha256(b"sentence").hexdigest()


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add `tree` and its root hash, `fingerprint`, replacing existing columns with those names.

    Null text is treated as an empty string. Each row is processed independently.
    """
    trees_df = docs.withColumn("tree", merkle_tree(F.col("text")))
    return trees_df.withColumn("fingerprint", F.col("tree.hash"))


def compare_versions(docs: DataFrame, *other_cols: str) -> DataFrame:
    """Compare each row's `text` with the texts in `other_cols`.

    Adds `fingerprint`, plus `<name>_fingerprint` and `near_<name>` (the `tree_similarity`) for each
    compared column. Existing columns with those names are replaced. Null text is treated as empty.
    """
    trees_col = "_" * max(map(len, docs.columns)) + "trees"
    trees_df = docs.withColumn(
        trees_col, F.transform(F.array("text", *other_cols), merkle_tree)
    )
    base, new_cols = F.col(trees_col)[0], {}
    for index, name in enumerate(other_cols, start=1):
        other = F.col(trees_col)[index]
        new_cols |= {
            f"{name}_fingerprint": other["hash"],
            f"near_{name}": tree_similarity(base, other),
        }
    return trees_df.withColumns({"fingerprint": base["hash"], **new_cols}).drop(
        trees_col
    )


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as a nested struct.

    The root is (`hash`, `sections`), a section is (`hash`, `paragraphs`), and a paragraph is
    (`hash`, `line`, `sentences`). Hashes are hex-encoded SHA-256, sentences are stored only as
    hashes, and line numbers are zero-based.
    """

    def build_paragraph(content: Column, line: Column) -> Column:
        hashes = F.transform(
            F.split(content, _SENTENCE_SEPARATOR), lambda s: _hash("sentence", s)
        )
        return _let(
            hashes,
            lambda sentences: F.struct(
                _hash("paragraph", F.array_join(sentences, "")),
                line.alias("line"),
                sentences.alias("sentences"),
            ),
        )

    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), build_paragraph
    )
    return _build_parent_node("text", "sections", _let(paragraphs, _build_sections))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct node hashes. Only equal texts score 1."""

    def dice(pair: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(pair[0], pair[1]))
            / (F.size(pair[0]) + F.size(pair[1]))
        )

    return _let(F.transform(F.array(tree, other), _distinct_node_hashes), dice)


def edited_lines(tree: Column, other: Column) -> Column:
    """Return the line numbers added or changed in `tree` versus `other`, skipping shared sections."""

    def get_unmatched_section_paragraphs(left: Column, right: Column) -> Column:
        sections = _unmatched_nodes(left["sections"], right["sections"])
        return F.flatten(sections["paragraphs"])

    return _let(
        F.array(
            get_unmatched_section_paragraphs(tree, other),
            get_unmatched_section_paragraphs(other, tree),
        ),
        lambda pair: _unmatched_nodes(pair[0], pair[1])["line"],
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_blank = paragraph["sentences"] == F.array(F.lit(_EMPTY_SENTENCE_HASH))
        is_last = paragraph["line"] == F.size(paragraphs) - 1
        return is_blank | is_last | (paragraph["hash"] < _SECTION_END)

    def split_sections(end_lines: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(end_lines, index - 1), F.lit(-1))
            return _build_parent_node(
                "section",
                "paragraphs",
                F.slice(paragraphs, prev_end + 2, end - prev_end),
            )

        return F.transform(end_lines, build_section)

    return _let(F.filter(paragraphs, is_section_end)["line"], split_sections)


def _build_parent_node(level: str, children_field: str, children: Column) -> Column:
    return _let(
        children,
        lambda nodes: F.struct(
            _hash(level, F.array_join(nodes["hash"], "")), nodes.alias(children_field)
        ),
    )


def _distinct_node_hashes(tree: Column) -> Column:
    sections = tree["sections"]
    paragraphs = F.flatten(sections["paragraphs"])
    level_hashes = (
        sections["hash"],
        paragraphs["hash"],
        F.flatten(paragraphs["sentences"]),
    )
    return F.array_distinct(F.concat(F.array(tree["hash"]), *level_hashes))


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    return _let(
        F.sort_array(other_nodes["hash"]),
        lambda other_hashes: F.filter(
            nodes, lambda node: ~_sorted_contains(other_hashes, node["hash"])
        ),
    )


def _sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check membership by binary search. `array_contains` would make text comparison quadratic."""

    def step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + stride) <= value, index + stride
        ).otherwise(index)

    strides = F.lit([2**power for power in reversed(range(30))])
    return F.get(sorted_array, F.aggregate(strides, F.lit(0), step)).eqNullSafe(value)


def _hash(level: str, content: Column) -> Column:
    """Hash `content`, prefixed with the level name to prevent collisions across tree levels."""
    return F.sha2(F.concat(F.lit(level), content), 256).alias("hash")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `func`.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), func)[0]
