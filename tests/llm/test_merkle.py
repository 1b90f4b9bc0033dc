import hashlib
import re

import pytest
from pyspark.sql import functions as F

from clickstar.llm.merkle import (
    compare_versions,
    edited_lines,
    merkle_tree,
    with_fingerprints,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, get_physical_plan


def reference_merkle_tree(text):
    """Compute the root hash and the set of all node hashes in plain Python."""
    nodes = set()

    def add_node(level, *content):
        nodes.add(
            digest := hashlib.sha256("".join([level, *content]).encode()).hexdigest()
        )
        return digest

    sections = [[]]
    for line in text.split("\n"):
        sentences = [
            add_node("sentence", part) for part in re.split(r"(?<=[.!?]) ", line)
        ]
        sections[-1].append(add_node("paragraph", *sentences))
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return (
        add_node(
            "text", *(add_node("section", *section) for section in sections if section)
        ),
        nodes,
    )


def versions(spark, pairs):
    return frame(spark, {"text": "string", "old": "string"}, pairs)


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    similar_texts = [
        "a. b",
        "a.  b",
        "a.\nb",
        "a.b",
        "a. b\n",
        "a. b\n\n",
        "\na. b",
        "a. ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *similar_texts,
        "\n".join(prose(line, 20) for line in range(5_000)),
    ]
    fingerprinted = with_fingerprints(
        with_conflicting_columns(documents(spark, texts * 2)).repartition(2)
    )
    roots = collect_by_id(fingerprinted.drop("tree"), "fingerprint")
    assert roots == {
        doc_id: reference_merkle_tree(text or "")[0]
        for doc_id, text in enumerate(texts * 2)
    }
    assert len(set(roots.values())) == len({text or "" for text in texts})
    assert "Python" not in get_physical_plan(fingerprinted)
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_similarity_is_dice_coefficient_of_node_sets(spark):
    text = "\n".join(prose(line, 24) for line in range(30))
    pairs = [(text, old) for old in (text, text[:4_000], text[:900], prose(99, 50), "")]
    node_sets = [
        [reference_merkle_tree(version)[1] for version in pair] for pair in pairs
    ]
    rows = compare_versions(versions(spark, pairs), "old").collect()
    assert [row.old_fingerprint for row in rows] == [
        reference_merkle_tree(old)[0] for _, old in pairs
    ]
    scores = [row.near_old for row in rows]
    assert scores == pytest.approx(
        [2 * len(a & b) / (len(a) + len(b)) for a, b in node_sets]
    )
    assert scores[0] == 1 > scores[1] > scores[2] > scores[3] == 0


def test_tree_diff_locates_edited_lines(spark):
    lines = [prose(line, 16) for line in range(200)]
    changed = [
        *lines[:20],
        "A new line.",
        *lines[20:150],
        lines[150] + " More.",
        *lines[160:],
    ]
    before = "\n".join(lines)
    after = "\n".join(changed)
    pairs = versions(spark, [(after, before), (before, after), (before, before)])
    trees = pairs.select(
        *(merkle_tree(F.col(name)).alias(name) for name in pairs.columns)
    )
    actual = [
        lines
        for (lines,) in trees.select(edited_lines(trees.text, trees.old)).collect()
    ]
    assert actual == [[20, 151], list(range(150, 160)), []]


def test_locates_scattered_edits_in_long_text(spark):
    lines = [f"line {number}" for number in range(60_000)]
    changed = [line + "!" * (number % 2) for number, line in enumerate(lines)]
    pairs = versions(spark, [("\n".join(changed), "\n".join(lines)), ("a", None)])
    trees = pairs.select(
        *(merkle_tree(F.col(name)).alias(name) for name in pairs.columns)
    )
    actual = [
        lines
        for (lines,) in trees.select(edited_lines(trees.text, trees.old)).collect()
    ]
    assert actual == [list(range(1, 60_000, 2)), [0]]
