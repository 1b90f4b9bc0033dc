import pyarrow as pa
import pyarrow.parquet as pq

from clickstar.llm.queries import table
from clickstar.sources.scratch import materialize
from corpus_pipeline import STAGES, run


def snapshot(snapshot_dir, corpus_dir, documents):
    """Write `documents` with the sample corpus's labels and benchmark, and return the path."""
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet"),
            snapshot_dir / f"{name}.parquet",
        )
    pq.write_table(documents, snapshot_dir / "documents.parquet")
    return str(snapshot_dir)


def test_applies_each_stage_and_retains_clean_documents(spark, data_dir, tmp_path):
    corpus_dir = data_dir / "sf0.001"
    corpus = pq.read_table(corpus_dir / "documents.parquet")
    benchmark_item = pq.read_table(corpus_dir / "benchmark.parquet")["text"][0].as_py()
    # The texts and the email address are synthetic.
    clean_text = (
        "The ferry left before dawn, and most of the town was still asleep. A few gulls followed "
        "it past the lighthouse.\nBy noon the wind had dropped, so the crew sat down to eat."
    )
    texts = {
        -6: clean_text,
        -5: "WIN!! BIG!! NOW!! " * 60,
        -4: clean_text + " Quietly.",
        -3: f"Here is a question that somebody copied from a test. {benchmark_item}",
        -2: "Our garden club meets on the first day of each month, in the old mill by the river. "
        "New members are welcome, and can write to rose@example.org for the details of a visit.",
    }
    injected_docs = [*texts.items(), (-6, clean_text), (-1, None)]
    injected_rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs]
    documents = pa.concat_tables(
        [corpus, pa.Table.from_pylist(injected_rows, corpus.schema)]
    )
    snapshot_dir = snapshot(
        tmp_path, corpus_dir, documents.append_column("key", documents["lang"])
    )

    docs, ids_per_stage = table(spark, snapshot_dir, "documents"), []
    for name, stage in STAGES:
        assert docs.columns == [*corpus.column_names, "key"]
        docs = materialize(stage(spark, docs, snapshot_dir), name)
        ids_per_stage.append(
            sorted(row.doc_id for row in docs.filter("doc_id < -1").collect())
        )
    assert ids_per_stage == [
        [-6, -6, -4, -3, -2],
        [-6, -3, -2],
        [-6, -2],
        [-6, -2],
        [-6, -2],
    ]

    rows = {row.doc_id: row for row in docs.collect()}
    assert rows[-6].text == clean_text
    assert rows[-2].text == texts[-2].replace("rose@example.org", "[EMAIL]")
    assert rows[-2].n_chars == len(rows[-2].text)
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in rows.values()
    )
    assert len(rows) > 0.7 * len(corpus)


def test_empty_input_returns_no_rows(spark, corpus_dir, tmp_path):
    empty_table = pq.read_schema(f"{corpus_dir}/documents.parquet").empty_table()
    assert run(spark, snapshot(tmp_path, corpus_dir, empty_table)).collect() == []
