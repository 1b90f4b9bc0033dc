import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstar.llm import bpe, words
from clickstar.llm.queries import BYTE_VOCABULARY, byte_pair_digests
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan


def build_tiktoken_encoding(ranks):
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return bpe.BytePairCodec.from_file(tokenizer_dir / BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = map(
        bytes.split, (tokenizer_dir / BYTE_VOCABULARY).read_bytes().splitlines()
    )
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    ).encode_ordinary


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.text(" \n\t\x85\xa0 　\x1c'stlaé…ꀀ日1².,!😀", max_size=30), min_size=1)
)
def test_mixed_whitespace_and_scripts_match_tiktoken(codec, expected_ids, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_long_words_match_tiktoken(codec, expected_ids):
    letters = "".join(random.Random(0).choices("abcdefgh", k=40_000))
    texts = [
        letters,
        "b" + "a" * 30_001,
        "=" * 3_001,
        "-" * 777,
        " " * 999 + "x",
        "日本語" * 900,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_merges_leftmost_first_with_shuffled_ranks():
    rng = random.Random(1)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(90)}
    )
    rng.shuffle(merged_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([n]) for n in range(256)] + merged_tokens)
    }
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(2, 140), 900]]
    actual = bpe.BytePairCodec(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))


def test_full_cache_does_not_affect_encoding(codec, expected_ids, monkeypatch):
    monkeypatch.setattr(words, "_CACHE_BYTES", 3_000)
    for seed in (0, 1, 2, 0, 3, 2):
        assert codec.encode(pa.array([prose(seed, 50)]))[0].as_py() == expected_ids(
            prose(seed, 50)
        )


def test_edge_case_texts_round_trip(spark, codec, expected_ids):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(0, 800) * 500]
    docs = with_conflicting_columns(documents(spark, texts))
    result = bpe.decode(bpe.encode(docs, codec), codec).toArrow().sort_by("doc_id")
    assert result.column_names == [*docs.columns, "decoded"]
    assert result["token_ids"].to_pylist() == [
        expected_ids(text or "") for text in texts
    ]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert bpe.encode_verified(documents(spark, []), codec).collect() == []


def test_invalid_utf8_decodes_to_replacement_characters(spark, codec):
    docs = spark.sql("SELECT 0 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    decoded = bpe.encode_and_decode(docs, codec).drop("text")
    assert collect_by_id(decoded, "decoded") == {0: "a�".encode()}


def test_rejects_unknown_ids_and_incomplete_vocabularies(codec):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[1, 10**6]]))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BytePairCodec({b"a": 0})


def test_computes_corpus_digests_in_one_pass(spark, corpus_dir, corpus, expected_ids):
    def compute_expected_digests(text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = byte_pair_digests(spark, corpus_dir)
    assert get_physical_plan(result).count("encode_and_decode(") == 1
    assert_rows(
        result,
        [(doc_id, *compute_expected_digests(text)) for doc_id, text in corpus.items()],
    )
