import random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstar.llm.decontamination import (
    min_substring_distance,
    drop_contaminated,
    find_leaks,
)
from clickstar.llm.queries import benchmark_leaks
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_finds_all_matches_within_edit_budget_regardless_of_block_size(spark):
    rng = random.Random(0)
    item_words = [rng.choices("abc", k=rng.randint(6, 16)) for _ in range(20)]
    texts = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(150)]
    expected = []
    for doc_id, text in enumerate(texts):
        distances = {
            item: reference_edit_distance(words, text)
            for item, words in enumerate(item_words)
        }
        matches = {
            item: d for item, d in distances.items() if d <= len(item_words[item]) // 5
        }
        expected.append(
            (
                doc_id,
                bool(matches),
                sorted(matches),
                min(matches.values(), default=None),
            )
        )

    docs = documents(spark, map(" ".join, texts))
    benchmark = items(spark, map(" ".join, item_words))
    for block_bytes in (10**6, 250):
        leaks = find_leaks(docs, benchmark, block_bytes=block_bytes)
        assert sorted(map(tuple, leaks.collect())) == expected


def test_drops_fuzzy_matches_and_keeps_edge_case_rows(any_spark):
    # Synthetic benchmark items.
    question = "Which Straße leads from the harbour to the old mill, and why?"
    item_rows = [(1, question), (1, question), (2, None), (3, "?!"), (4, "Yes, sir")]
    benchmark = items(any_spark, [*item_rows, (None, "富士山はどこにありますか")])
    leaked = [
        f"{prose(0, 70_000)} {question.upper()}",
        "“which”—strasse | leads\nfrom a harbour to the very old mill and why",
        "yes sir!",
        "質問：富士山はどこにありますか。",
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "Yes, sir, at once"),
        (51, question[:30]),
        (None, "x"),
    ] * 2
    docs = documents(any_spark, [*clean, *zip([0, 61, None, 63], leaked)])
    result = drop_contaminated(
        with_conflicting_columns(docs), with_conflicting_columns(benchmark)
    )
    assert to_multiset(result) == to_multiset(
        with_conflicting_columns(documents(any_spark, clean))
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_by_id(
        find_leaks(documents(spark, ["a"]), items(spark, [])), "item_ids"
    ) == {0: []}
    assert find_leaks(documents(spark, []), items(spark, ["a"])).collect() == []


def test_corpus_leaks_match_quoted_benchmark_items(spark, corpus_dir, corpus):
    benchmark = (
        pq.read_table(f"{corpus_dir}/benchmark.parquet").sort_by("item_id").to_pylist()
    )
    casefolded = {doc_id: text.casefold() for doc_id, text in corpus.items()}
    expected = {
        doc_id: [
            item["item_id"] for item in benchmark if item["text"].casefold() in text
        ]
        for doc_id, text in casefolded.items()
    }
    assert any(expected.values())
    assert collect_by_id(benchmark_leaks(spark, corpus_dir), "item_ids") == expected
