import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from clickstar.llm import leftovers
from clickstar.llm.minhash import MinHasher
from clickstar.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from clickstar.llm.queries import near_duplicate_groups
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, to_multiset, frame


def shingles(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_near_duplicates(texts, threshold):
    """Compute expected rows from the exact Jaccard similarity of all pairs sharing a shingle."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (left, right), overlap in overlaps.items():
        if Fraction(
            overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ) >= Fraction(threshold):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["x"], [f"y{rng.random()}"]])
    return " ".join(words)


def test_corpus_groups_match_brute_force(spark, corpus_dir, corpus):
    assert_rows(
        near_duplicate_groups(spark, corpus_dir),
        brute_force_near_duplicates(corpus, "0.85"),
    )


def test_large_cluster_preserves_edges_between_outliers(shuffling_spark):
    rng, variants = random.Random(0), [prose(0, 150)]
    for _ in range(300):
        variants.append(
            apply_random_edits(rng.choice(variants[:40]), rng.randint(0, 4), rng)
        )
    texts = dict(
        zip(
            rng.sample(range(-500, 500), 400),
            variants + EDGE_CASE_TEXTS + ["ONE", "one two"],
        )
    )
    expected = brute_force_near_duplicates(texts, "0.85")
    assert len({component for _, _, component, _ in expected}) > 30

    docs = documents(shuffling_spark, texts.items())
    assert_rows(group_near_duplicates(docs, 0.85, block_shingles=3_000), expected)


def test_templated_documents_need_few_additional_centres(spark, monkeypatch):
    rng = random.Random(1)
    template = prose(4, 104).split()
    centres = set()

    def fill_template(variant_id, num_slots):
        positions = rng.sample(range(10, 95, 6), num_slots)
        return [
            f"own{variant_id}" if i in positions else word
            for i, word in enumerate(template)
        ]

    def tiles_spy(candidates, *args, original_tiles=leftovers._tiles):
        centres.update(row.node for row in candidates.filter("is_centre").collect())
        return original_tiles(candidates, *args)

    variants = [template, *(fill_template(i, 1 + i % 3) for i in range(240))]
    # Each extended text differs too much to match the template, but matches a truncated copy.
    for i, truncated in enumerate([template[:-8], template[8:]]):
        variants += [truncated, truncated + prose(50 + i, 12).split()]
    texts = dict(enumerate(map(" ".join, variants)))

    monkeypatch.setattr(leftovers, "_tiles", tiles_spy)
    groups = group_near_duplicates(documents(spark, texts.items()), 0.85)
    assert_rows(groups, brute_force_near_duplicates(texts, "0.85"))
    assert len(centres) <= 4


def test_every_candidate_pair_within_size_limits_includes_a_centre(spark):
    rng = random.Random(2)
    rows = [
        (home, node, rng.choice([home, -node]), rng.randint(8, 14), rng.randint(5, 13))
        for home in range(40)
        for node in range(1, 12)
    ]
    columns = dict.fromkeys(["home", "node", "hub", "n_shingles", "limit"], "bigint")
    candidates = leftovers._with_centres(frame(spark, columns, rows)).collect()
    assert any(row.is_centre and row.hub == row.home for row in candidates)
    for left, right in combinations(candidates, 2):
        within_limits = (
            left.n_shingles <= right.limit and right.n_shingles <= left.limit
        )
        if within_limits and left.home == right.home and left.hub != right.hub:
            assert left.is_centre or right.is_centre


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = prose(1, 104).split()
    texts = [" ".join(words[: size + 4]) for size in (100, 80, 64, 51)]
    groups = group_near_duplicates(documents(spark, texts))
    assert_rows(
        groups, [(100, 0), (80, 0), (64, 0), (51, 3)], "n_shingles", "component_id"
    )


def test_keeps_one_row_per_group_and_preserves_columns(any_spark):
    text, long_text = prose(2, 200), prose(3, 60_000)
    duplicates = [(7, text + " more"), (8, text), (3, text), (11, long_text + " x")]
    expected = [
        (3, text),
        (None, text),
        (4, None),
        (5, None),
        (6, ""),
        (8, "other"),
        (10, long_text),
    ]
    docs = with_conflicting_columns(documents(any_spark, duplicates + expected))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated) == to_multiset(
        with_conflicting_columns(documents(any_spark, expected))
    )


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [6, 60, 6_000])
def test_minhash_estimates_jaccard_similarity(size):
    hasher = MinHasher(5, 32, 8)
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(30):
        elements = rng.integers(0, 2**63, size, np.uint64)
        left, right = hasher.signatures(
            [elements[: size * 5 // 6], elements[size // 6 :]]
        )
        assert set(left) <= set(elements)
        estimates.append((left == right).mean())
    assert np.mean(estimates) == pytest.approx(2 / 3, abs=0.03)
