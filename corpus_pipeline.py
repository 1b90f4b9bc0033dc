"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

`TABLES` contains `documents`, `labels` and `benchmark` as `<name>.parquet`. Each stage's output
is materialized to shared storage, so losing an executor never recomputes an earlier stage.

All stages except the last preserve their input columns. Null text is treated as empty and stays
null, the second stage removes duplicate rows, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm import bpe, pii
from clickstar.llm.decontamination import drop_contaminated
from clickstar.llm.near_duplicates import drop_near_duplicates
from clickstar.llm.pii_examples import create_synthetic_table
from clickstar.llm.queries import BYTE_VOCABULARY, quality_classifier, table, vocabulary
from clickstar.session import build_session
from clickstar.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in `sf_dir`."""
    return quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with entity type placeholders and recompute `n_chars`."""
    redacted = pii.redact(docs, pii.PiiTagger.train(create_synthetic_table(spark)))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, their count `n_tokens`, and a flag for whether the text round-trips."""
    codec = bpe.BytePairCodec.from_file(vocabulary(BYTE_VOCABULARY))
    return bpe.encode_verified(docs, codec).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
