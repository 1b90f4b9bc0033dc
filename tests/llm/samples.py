"""Small synthetic test inputs for the training-data operators."""

import random
import string

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  we'll\n\n they'RE 3.14, 1,000!",
    "a  b  \n c\x85 d\x1c e é 　 f",
    "naïve ΣΟΦΟΣ Straße é ́x 日本語のテキスト。😀\x00",
    "<|endoftext|> x<|startoftext|>y",
    "trailing   ",
]
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = "key row cuts score spans sketch node count listed tree token_ids _bits _shard".split()


def prose(seed, num_words):
    """Generate `num_words` random words in eight-word sentences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


def documents(spark, texts):
    """Build a DataFrame from (id, text) pairs or from texts, using their index as the id."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    ids, contents = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(contents, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def collect_by_id(df, column, key="doc_id"):
    return {row[key]: row[column] for row in df.toArrow().to_pylist()}
