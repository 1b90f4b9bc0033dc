import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstar.llm.queries import deduplicated_passages
from clickstar.llm.repeated_spans import (
    SpanRule,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


def brute_force_deduplicate_spans(texts, rule):
    """Return each document's words after deduplicating all sentence spans that meet the rule."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        sentences = list(map(tuple, split_sentences(text)[1]))
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                words = sum(sentences[start:end], ())
                meets_minimums = (
                    end - start >= rule.sentences and len(words) >= rule.min_words
                )
                if meets_minimums or len(words) >= rule.enough_words:
                    removed.update(range(start, end) if words in seen else ())
                    seen.add(words)
        results[doc_id] = [
            w
            for i, sentence in enumerate(sentences)
            if i not in removed
            for w in sentence
        ]
    return results


def test_span_removal_matches_brute_force(any_spark):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, min_words=6, enough_words=9)
    pool = [
        prose(seed, size) + "!"
        for seed, size in enumerate([1, 1, 1, 2, 2, 3, 3, 4, 5, 7] * 2)
    ]
    texts = {
        doc_id: "".join(
            rng.choice(pool) + rng.choice([" ", "\n", "  "]) for _ in range(12)
        )
        for doc_id in rng.sample(range(1_000), 150)
    }
    cleaned = collect_by_id(
        remove_repeated_spans(documents(any_spark, texts.items()), rule), "text"
    )
    assert {
        doc_id: text.split() for doc_id, text in cleaned.items()
    } == brute_force_deduplicate_spans(texts, rule)


def test_keeps_first_occurrence_and_preserves_line_breaks(spark):
    passage = prose(0, 56)
    fillers = [prose(seed, 16) for seed in range(1, 7)]
    texts = [
        (9, f"{fillers[0]} {passage}\n{fillers[1]}"),
        (2, f"{fillers[2]} {passage} {fillers[3]} {passage}"),
        (5, f"{fillers[4]}\n{passage.replace(' ', '  ')}\n{fillers[5]}"),
    ]
    cleaned = remove_repeated_spans(documents(spark, texts))
    assert collect_by_id(cleaned, "text") == {
        2: f"{fillers[2]} {passage} {fillers[3]} ",
        5: f"{fillers[4]}\n{fillers[5]}",
        9: f"{fillers[0]}\n{fillers[1]}",
    }
    start = len(fillers[0])
    assert collect_by_id(cleaned, "removed")[9] == [
        {"start": start, "end": start + 1 + len(passage)}
    ]


def test_removes_repeated_passage_in_text_without_punctuation(spark):
    passage, *fillers = (prose(seed, 60).replace(".", "") for seed in range(5))
    texts = [
        f"{fillers[0]} {passage} {fillers[1]}",
        f"{fillers[2]} {passage} {fillers[3]}",
    ]
    cleaned = collect_by_id(remove_repeated_spans(documents(spark, texts)), "text")
    assert cleaned[0] == texts[0]
    assert cleaned[1].startswith(fillers[2]) and cleaned[1].endswith(fillers[3])
    assert len(cleaned[1].split()) < 145


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=51, max_size=60), st.tuples(*[st.text("abcxyz")] * 4))
def test_long_unpunctuated_passage_always_yields_shared_span_hash(passage, context):
    texts = [
        " ".join(context[0] + passage + context[1]),
        "\t".join(context[2] + passage + context[3]),
    ]
    left, right = SpanRule().spans(pa.array(texts)).to_pylist()
    assert {span["hash_high"] for span in left} & {span["hash_high"] for span in right}


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*" \n\u3000.!”。」山a", "b " * 45, "川" * 45])).map(
        "".join
    )
)
def test_sentences_cover_text_and_stay_within_length_bounds(text):
    bounds, sentences = split_sentences(text)
    segments = ["".join(text[start:end].split()) for start, end in pairwise(bounds)]
    assert segments == list(map("".join, sentences))
    assert "".join(segments) == "".join(text.split())
    assert all(1 <= len(words) <= 40 for words in sentences)


def test_removes_repeated_passage_in_text_without_spaces(spark):
    passage = (
        "渡し船は夜明け前に出た。町はまだ眠っていた。「かもめが灯台までついてきた！」"
    )
    texts = [f"一つ目の話。{passage}終わり。", f"別の話です。{passage}続く。"]
    cleaned = collect_by_id(remove_repeated_spans(documents(spark, texts)), "text")
    assert cleaned == {0: texts[0], 1: "別の話です。続く。"}


def test_handles_edge_case_rows(any_spark):
    long_text = prose(1, 80_000)
    short_text = prose(2, 24)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (30, short_text),
        (30, short_text),
        (None, short_text),
    ]
    docs = with_conflicting_columns(
        documents(any_spark, [*unchanged, (21, long_text), (30, long_text)])
    )
    cleaned = remove_repeated_spans(docs)
    assert cleaned.columns == [*docs.columns, "removed"]
    assert_rows(cleaned, [*unchanged, (21, ""), (30, "")], "doc_id", "text")
    assert remove_repeated_spans(documents(any_spark, [])).collect() == []


def test_removes_corpus_duplicates_and_leaves_most_documents_unchanged(
    spark, corpus_dir, corpus
):
    rows = deduplicated_passages(spark, corpus_dir).collect()
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(corpus.items(), reverse=True)
    }
    for row in rows:
        text = corpus[row.doc_id]
        assert len(row.text) + row.removed_chars == len(text)
        assert (
            row.text == ""
            or first_id_by_text[text] == row.doc_id
            or len(text.split()) < 20
        )
    assert sum(row.removed_chars == 0 for row in rows) > 0.75 * len(corpus)


def test_span_rule_rejects_zero_min_words():
    with pytest.raises(ValueError, match="needs a sentence"):
        SpanRule(min_words=0)
