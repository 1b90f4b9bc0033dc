import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstar.llm.crf import ChainModel, Sequences
from clickstar.llm.pii import PiiTagger, find_personal_data, redact
from clickstar.llm.pii_examples import (
    generate_synthetic_examples,
    create_synthetic_table,
)
from clickstar.llm.pii_patterns import KINDS, find_pattern_spans
from clickstar.llm.queries import personal_data_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)

# All names, addresses, numbers and secrets in this file are synthetic test data.
TEXT_FRAGMENTS = [
    *"a_@.-+ ()é",
    "1",
    "25",
    "256",
    "007",
    "1.2.3.4",
    "b@c.d",
    "4111" + " 1111" * 3,
    "+1 55",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return PiiTagger.train(create_synthetic_table(spark))


def reference_pii_spans(text):
    def is_luhn_valid(digits):
        doubled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        return sum(map(int, "".join(map(str, doubled)))) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda s, d: max(map(int, s.split("."))) <= 255),
        (r"[0-9]([ -]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and is_luhn_valid(d)),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15),
    ]
    matches = [
        (match.start(), rank, match.end())
        for rank, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [(KINDS[rank], start, end) for start, rank, end in sorted(matches)]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_optimized_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_long_character_runs_avoid_quadratic_time():
    text = "a" * 500_000 + " @ " + "1" * 200_000 + " " + "0" * 5_000 + "1.2.3.4"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 4, 9, 11, 16])
    emissions = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(4, 3))
    model = ChainModel({}, None, transitions)
    sequences = Sequences([()], np.zeros(16), offsets)
    best_tags, marginals = [], np.zeros((16, 3))
    for start, end in pairwise(offsets):
        positions, paths = range(start, end), list(
            product(range(3), repeat=end - start)
        )
        scores = [
            emissions[positions, p].sum() + transitions[(3, *p[:-1]), p].sum()
            for p in paths
        ]
        best_tags += paths[np.argmax(scores)]
        for path, weight in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[positions, path] += weight
    assert model.viterbi(emissions, sequences).tolist() == best_tags
    assert model.expectations(emissions, sequences)[0] == pytest.approx(marginals)


def test_held_out_examples_are_tagged_accurately(tagger):
    texts, labels = zip(*generate_synthetic_examples(600, seed=1))
    expected, predicted = (
        {
            (i, span["start"], span["end"])
            for i, spans in enumerate(rows)
            for span in spans
        }
        for rows in (labels, tagger.spans(pa.array(texts)).to_pylist())
    )
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))


def test_redacts_only_pii_in_unseen_sentences(spark, tagger):
    cases = {
        "Señor 😀 wrote to Mrs. Ada Zorblax about it.": "Señor 😀 wrote to Mrs. [NAME] about it.",
        "She moved to 42 Quill Street last year": "She moved to [ADDRESS] last year",
        "é\nring (555) 010-0199 or +1 555 010 0199.": "é\nring [PHONE] or [PHONE].",
        "mail zoë.b@example.org from 192.0.2.7": "mail [EMAIL] from [IP]",
        f'set token = "{"0f1e2d3c" * 5}" first': 'set token = "[SECRET]" first',
        "paid by 4111-1111-1111-1111, ssn 000-12-3456": "paid by [CARD], ssn [ID_NUMBER]",
    }
    non_pii_texts = [
        "The United Nations met in New York on 12 March 2021, and 193 states came.",
        "Licensed under the Apache License, Version 2.0. See page 114.",
        "A Very Long Headline " * 100,
        prose(0, 30_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = with_conflicting_columns(documents(spark, [*cases, *non_pii_texts]))
    redacted = redact(docs, tagger)
    assert redacted.columns == docs.columns
    assert collect_by_id(redacted, "text") == dict(
        enumerate([*cases.values(), *non_pii_texts])
    )


def test_patterns_detect_pii_without_training_examples(spark):
    empty_tagger = PiiTagger.train(create_synthetic_table(spark, size=0))
    spans = collect_by_id(
        find_personal_data(documents(spark, ["Dr. No, a@b.c", None]), empty_tagger),
        "spans",
    )
    assert spans == {
        0: [{"kind": "email", "start": 8, "end": 13, "by_pattern": True}],
        1: [],
    }
    assert find_personal_data(documents(spark, []), empty_tagger).collect() == []


def test_corpus_spans_include_pattern_matches_and_exclude_plain_prose(
    spark, corpus_dir, corpus
):
    rows = personal_data_spans(spark, corpus_dir).collect()
    assert len(rows) == len(corpus)
    for row in rows:
        spans = reference_pii_spans(corpus[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        assert row.spans == "" or re.search("[0-9]", corpus[row.doc_id])
