from collections import Counter

import pytest

import corpus_pipeline
from touchline.llm.corpus import read_documents
from touchline.storage.scratch import materialize
from tests.llm.support import documents, junk, labels, prose
from tests.support.compare import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path, vocabulary):
    clean_texts = {doc_id: prose(doc_id, 100) for doc_id in range(160)}
    clean_texts[7] = f"{prose(7, 99)} someone@mail.example"  # Synthetic email address.
    low_quality_texts = {doc_id: junk(doc_id, 100) for doc_id in range(200, 260)} | {
        300: "too short",
        301: None,
    }
    duplicate_texts = {400: clean_texts[1], 401: f"{clean_texts[2]} and more"}
    rows = [
        (doc_id, text, "ab"[doc_id >= 30])
        for doc_id, text in (clean_texts | low_quality_texts | duplicate_texts).items()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    label_rows = [
        (doc_id, int(doc_id in clean_texts))
        for doc_id in (*clean_texts, *low_quality_texts)
    ]
    labels(spark, label_rows).write.parquet(str(tmp_path / "labels.parquet"))

    docs, id_counts_by_stage = read_documents(spark, str(tmp_path)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.schema == read_documents(spark, str(tmp_path)).schema
        assert docs.where("n_chars != length(text)").isEmpty()
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
        )
    assert id_counts_by_stage["quality_rules"] == Counter(
        [*clean_texts, *duplicate_texts]
    )
    assert (
        id_counts_by_stage["near_duplicates"]
        == id_counts_by_stage["personal_data"]
        == Counter(list(clean_texts))
    )
    assert [id_counts_by_stage["source_mix"][doc_id] for doc_id in range(30)] == [
        3
    ] * 30
    assert id_counts_by_stage["source_mix"].total() == 160

    encoded = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
    decoded_texts = [
        content.decode()
        for content in vocabulary.decode(encoded["ids"].combine_chunks()).to_pylist()
    ]
    clean_texts[7] = f"{prose(7, 99)} [EMAIL]"
    assert decoded_texts == [
        clean_texts[doc_id] for doc_id in encoded["doc_id"].to_pylist()
    ]
    assert Counter(encoded["doc_id"].to_pylist()) == id_counts_by_stage["source_mix"]


@pytest.mark.parametrize(
    "name, rows", list(zip(STAGES, [7, 10, 12, 16, 12], strict=True))
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tables, odd_docs, no_docs, name, rows
):
    result_df = materialize(STAGES[name](spark, odd_docs, tables))
    assert result_df.columns == (
        ["doc_id", "ids", "n_tokens"]
        if name == "byte_pair_encoding"
        else odd_docs.columns
    )
    assert result_df.count() == rows
    assert materialize(STAGES[name](spark, no_docs, tables)).isEmpty()
