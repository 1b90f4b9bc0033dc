import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickstar.llm.bpe import BytePairCodec
from clickstar.llm.huffman import HuffmanCode
from clickstar.llm.queries import WORD_VOCABULARY, token_file_index
from clickstar.llm.token_files import (
    FileTokenizer,
    read_range,
    read_tokens,
    write_tokens,
)
from clickstar.llm.words import TokenizedTexts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / WORD_VOCABULARY))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**4), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    lengths = HuffmanCode.from_counts(np.array(counts), max_bits).lengths.astype(int)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_codes_are_canonical():
    code = HuffmanCode.from_counts(np.array([1, 0, 8, 1, 3]), max_bits=8)
    payload, checkpoints = code.encode(np.array([2, 4, 0, 3]), block_tokens=2)
    assert f"{int.from_bytes(payload):016b}" == "0" + "10" + "110" + "111" + "0" * 7
    assert checkpoints.tolist() == [0, 3]
    with pytest.raises(ValueError, match="never counted"):
        code.encode(np.array([1]), 2)
    with pytest.raises(ValueError, match="at most 1 bits"):
        HuffmanCode.from_counts(np.ones(3), 1)


@pytest.mark.parametrize("ids, limit", [(1, 8), (40, 6), (40, 25)])
def test_blocks_decode_independently(ids, limit):
    code = HuffmanCode.from_counts(2 ** np.arange(ids), limit)
    stream = np.random.default_rng(0).integers(0, ids, 1_003)
    payload, checkpoints = code.encode(stream, 50)
    assert (code.decode(payload, checkpoints, 50, len(stream)) == stream).all()
    assert (code.decode(payload, checkpoints[7:8], 50, 50) == stream[350:400]).all()


@pytest.mark.parametrize("split", [None, TokenizedTexts.split_uncased])
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, tokenizer_dir, expected_ids, split
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        (50, prose(0, 9_000)),
        (2**62, "x"),
    ]
    rows.append(rows[-1])
    tokenizer = FileTokenizer(tokenizer_dir / WORD_VOCABULARY, split)
    path = str(tmp_path / "out")
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    total = write_tokens(docs, tokenizer.encode, 2, path, block_tokens=16)

    ids = [expected_ids(text) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(rows, starts, ids)
    ]
    assert (
        list(map(tuple, read_tokens(spark, path).orderBy("start").collect()))
        == expected
    )
    for start, end in [(37, 20_001), (total - 3, total + 9), (5, 5)]:
        chunks = sorted(read_range(spark, path, start, end).collect())
        assert sum((chunk.token_ids for chunk in chunks), []) == sum(ids, [])[start:end]


@pytest.mark.parametrize("split", [TokenizedTexts.split, TokenizedTexts.split_uncased])
def test_per_word_encoding_matches_reference_tokenizer(
    tokenizer_dir, expected_ids, split
):
    rng = random.Random(0)
    fragments = [
        *"  \n\xa0.,'!sStaJIΣß1\u030c\u0307",
        "re",
        "<|endoftext|>",
        "<|Endoftext|>",
        "日",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    actual = FileTokenizer(tokenizer_dir / WORD_VOCABULARY, split).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == [expected_ids(text)[:-1] for text in texts]


def test_handles_large_token_ids_and_empty_tables(spark, tmp_path):
    codec = BytePairCodec({bytes([byte]): 70_000 + byte for byte in range(256)})
    write_tokens(documents(spark, ["\x01", ""]), codec.encode, 0, f"{tmp_path}/wide")
    rows = sorted(read_tokens(spark, f"{tmp_path}/wide").collect())
    assert [row.token_ids for row in rows] == [[70_001, 0], [0]]
    assert write_tokens(documents(spark, []), codec.encode, 0, f"{tmp_path}/empty") == 0
    assert read_tokens(spark, f"{tmp_path}/empty").collect() == []


def test_indexes_corpus_across_multiple_files(spark, corpus_dir, corpus, expected_ids):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected, start = [], 0
    for doc_id, text in sorted(corpus.items()):
        ids = np.array(expected_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(token_file_index(session, corpus_dir), expected)
