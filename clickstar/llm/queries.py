"""Queries that run the training-data operators on full exported tables with production settings.

The input folder contains `documents`, `labels`, `benchmark`, `pages` and `conversations`, each as
`<name>.parquet`. Vocabularies are read from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm import bpe, pii_patterns, token_files
from clickstar.llm.decontamination import find_leaks
from clickstar.llm.extraction import extract_articles
from clickstar.llm.near_duplicates import group_near_duplicates
from clickstar.llm.pii import PiiTagger, find_personal_data
from clickstar.llm.pii_examples import create_synthetic_table
from clickstar.llm.quality import THRESHOLD, QualityClassifier
from clickstar.llm.repeated_spans import remove_repeated_spans
from clickstar.llm.words import TokenizedTexts
from clickstar.sources.scratch import scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COPY_SIMILARITY = 0.85


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer's vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    """Train a quality classifier on the folder's labels, excluding the holdout set."""
    training_labels = table(spark, folder, "labels").filter(~is_held_out())
    return QualityClassifier.train(table(spark, folder, "documents"), training_labels)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts and comments."""
    articles = extract_articles(table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = quality_classifier(spark, folder).score(table(spark, folder, "documents"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return group_near_duplicates(table(spark, folder, "documents"), COPY_SIMILARITY)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    cleaned = remove_repeated_spans(
        table(spark, folder, "documents").select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.withColumn("removed_chars", removed_chars.cast("bigint"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact and fuzzy matches of benchmark items in each document."""
    return find_leaks(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the regex matches."""

    def serialize_spans(spans: Column) -> Column:
        fields = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(fields, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    tagger = PiiTagger.train(create_synthetic_table(spark))
    return find_personal_data(table(spark, folder, "documents"), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii_patterns.KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def byte_pair_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and hash both its token ids and the decoded bytes."""
    codec = bpe.BytePairCodec.from_file(vocabulary(BYTE_VOCABULARY, tokenizer_dir))
    return bpe.encode_and_decode(table(spark, folder, "documents"), codec).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token files and return an index of their contents."""
    vocabulary_path = vocabulary(WORD_VOCABULARY, tokenizer_dir)
    tokenizer = token_files.FileTokenizer(vocabulary_path, TokenizedTexts.split_uncased)
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(
        table(spark, folder, "documents"), tokenizer.encode, END_OF_DOCUMENT, path
    )
    return token_files.read_tokens(spark, path, pack=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
