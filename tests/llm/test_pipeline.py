"""End-to-end pipeline test with injected documents, and per-stage tests on edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_with_conflicting_columns
from tests.support import read_records, rows


def test_pipeline_removes_injected_bad_documents_and_keeps_clean_document(
    spark, medium_folder, tmp_path
):
    tables = {
        name: read_records(medium_folder, name)
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {
        label["doc_id"] for label in tables["labels"] if label["quality"]
    }
    tokenized_docs = [
        doc["text"].split()
        for doc in tables["documents"]
        if doc["doc_id"] in high_quality_ids and doc["lang"] == "en"
    ]
    # Reverse the word order of high-quality text so the synthetic documents share no shingles with the corpus.
    clean_text, base_text = [
        " ".join(words[::-1]) for words in tokenized_docs if 300 < len(words) < 500
    ][:2]
    injected_docs = {
        -5: clean_text,
        -4: "$$$ ".join(base_text.split()),
        -3: clean_text.replace(" ", "  "),
        -2: f"{clean_text} and more",
        -1: f"{base_text} {max((item['text'] for item in tables['benchmark']), key=len)}",
    }
    tables["documents"] += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()
    ]
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(encoded_df.filter("doc_id < 0"), "doc_id") == [(-5,)]
    assert (
        0.6 * len(tables["documents"])
        < encoded_df.count()
        == encoded_df.select("ids_sha256").distinct().count()
    )
    assert encoded_df.filter(
        "n_tokens = 0 OR length(packed_ids) != 4 * n_tokens"
    ).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_folder, name, stage):
    docs_df = make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, small_folder)
    if name == "bpe_encoding":
        assert rows(result_df, "doc_id") == rows(docs_df, "doc_id")
    else:
        assert (
            result_df.columns == docs_df.columns
            and result_df.exceptAll(docs_df).isEmpty()
        )
    assert stage(spark, docs_df.limit(0), small_folder).collect() == []
