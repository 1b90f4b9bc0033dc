"""Train a text quality classifier on labelled documents and use it to score a corpus.

The model is an `AdditiveModel` over the features in `text_features`, so scores depend only on
the text. Scoring runs in a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.additive_model import AdditiveModel, BoostingConfig
from clickstar.llm.text_features import FEATURES, measure
from clickstar.llm.words import to_list_array
from clickstar.llm.workers import make_arrow_udf, sanitize_text

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier that scores each text with the predicted probability of label 1."""

    model: AdditiveModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
        config: BoostingConfig = BoostingConfig(),
    ) -> QualityClassifier:
        """Train on the documents whose `doc_id` has a label of 0 or 1 in `labels`.

        Samples at most `max_rows` documents by id hash. Null ids and labels are ignored, and
        conflicting labels resolve to the minimum. With no labels, every text scores 0.5. With
        only one class, every text scores the smoothed positive rate.
        """
        sampled_labels = (
            labels.filter(F.col(label_col).cast("int").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min(F.col(label_col).cast("int")).alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_rows)
        )
        features_udf = make_arrow_udf(
            docs.sparkSession, _feature_lists, "array<double>"
        )
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(
                "doc_id", "label", features_udf(sanitize_text("text")).alias("features")
            )
            .groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls(AdditiveModel.fit(features, examples["label"].to_numpy(), config))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column, replacing any existing column with that name.

        Each row is scored independently on its full text. Null text is treated as an empty string.
        """
        return docs.withColumn("score", self._score(docs.sparkSession))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving their columns unchanged."""
        return docs.filter(self._score(docs.sparkSession) >= threshold)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the predicted probability of label 1 for each text."""
        return pa.array(self.model.probability(measure(texts)))

    def _score(self, spark: SparkSession) -> Column:
        return make_arrow_udf(spark, self.probabilities, "double")(
            sanitize_text("text")
        )


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        measure(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )
