import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickstar.llm.additive_model import AdditiveModel, BoostingConfig
from clickstar.llm.quality import QualityClassifier
from clickstar.llm.queries import is_held_out, quality_scores, table
from clickstar.llm.text_features import FEATURES, measure
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import frame

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int"}


def test_pairwise_term_learns_interaction_that_main_effects_cannot():
    features = np.random.default_rng(0).uniform(-1, 1, (4_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    baseline, pairwise_model = (
        AdditiveModel.fit(features[::2], labels[::2], BoostingConfig(pairs=n))
        for n in (0, 1)
    )
    accuracy = [
        ((m.probability(features) >= 0.5) == labels)[1::2].mean()
        for m in (baseline, pairwise_model)
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.9
    assert pairwise_model.terms[-1].features == (1, 3)


def test_features_match_expected_values_regardless_of_batching():
    texts = ["Go go go.\nGo go go.\n#1", *(text or "" for text in EDGE_CASE_TEXTS)]
    batch_features = measure(pa.array(texts))
    assert batch_features.tolist() == [
        measure(pa.array([text]))[0].tolist() for text in texts
    ]
    actual = dict(zip(FEATURES, batch_features[0], strict=True))
    expected = {
        "words": 7,
        "upper_case": 2 / 22,
        "finished_lines": 2 / 3,
        "repeated_words": 3 / 7,
    }
    expected |= {"repeated_trigrams": 1 / 5, "repeated_lines": 1 / 3, "symbols": 1 / 22}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_held_out_documents_are_classified_accurately_without_leakage(
    spark, corpus_dir, tmp_path
):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    scores = {row.doc_id: row for row in quality_scores(spark, corpus_dir).collect()}
    assert all(
        r.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, r in scores.items()
    )
    held_out = [row for row in labels if scores[row["doc_id"]].held_out]
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.97
    )

    flipped_labels = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    blank_metadata = dict.fromkeys(("lang", "source"), F.lit(""))
    overrides = {"labels": {"quality": flipped_labels}, "documents": blank_metadata}
    for name, columns in overrides.items():
        modified_df = table(spark, corpus_dir, name).withColumns(columns).repartition(3)
        modified_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == scores


def test_handles_edge_case_documents_and_labels(any_spark):
    texts = [
        prose(seed, 60) if seed % 2 else "BUY NOW!!! " * (20 + seed)
        for seed in range(40)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(40)] * 2 + [
        (None, 1),
        (3, None),
        (0, 1),
        (999, 0),
    ]
    docs = with_conflicting_columns(documents(any_spark, [*texts, (1, texts[1])]))
    labels = with_conflicting_columns(frame(any_spark, LABEL_COLUMNS, label_rows))
    classifier = QualityClassifier.train(docs, labels, max_rows=30)

    filtered = classifier.keep_good(docs)
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [1, *range(1, 40, 2)]
    edge_case_docs = documents(any_spark, [*EDGE_CASE_TEXTS, prose(0, 1_000) * 400])
    scores = collect_by_id(classifier.score(edge_case_docs), "score")
    assert scores[0] == scores[1] and all(0 < score < 1 for score in scores.values())
    assert classifier.score(documents(any_spark, [])).collect() == []


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_insufficient_labels_yield_constant_score(spark, marks, score):
    docs = documents(spark, ["a", "b c"])
    scores = QualityClassifier.train(docs, frame(spark, LABEL_COLUMNS, marks)).score(
        docs
    )
    assert collect_by_id(scores, "score") == pytest.approx({0: score, 1: score})
