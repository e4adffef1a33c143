"""End-to-end tests of the five pipeline stages, on a corpus with injected cases for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm.tokens import read_tokenizer
from halfstar.operators.frames import create_small_df
from tests.llm.support import make_documents, text, to_sorted_tuples

BENCHMARK_ITEM = text(30, 900)


def write_corpus(docs, data_dir) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_df(
        docs.sparkSession, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_each_stage_and_reuses_outputs_on_restart(spark, tmp_path, monkeypatch):
    clean_texts = {doc_id: text(100, doc_id) for doc_id in range(60)}
    injected_texts = {
        100: "too short",
        101: "### ".join(text(100, 101).split()),
        102: clean_texts[3],
        103: clean_texts[4] + " and more",
        104: f"{text(80, 104)} {BENCHMARK_ITEM}",
        # Fake credential.
        105: f"{text(100, 105)} password: not.a.real.one",
    }
    docs = make_documents(spark, [*clean_texts.items(), *injected_texts.items()])
    data_dir = write_corpus(docs, tmp_path)
    output_dir = str(tmp_path / "out")
    pieces = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    remaining_ids = [
        {row.doc_id for row in df.collect()} - clean_texts.keys() for df in stage_dfs
    ]
    assert remaining_ids == [{102, 103, 104, 105}, {104, 105}, {105}, {105}, {105}]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    decoded = {
        piece.doc_id: tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces
    }
    assert decoded == {**clean_texts, 105: f"{text(100, 105)} password: [REDACTED]"}

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, data_dir, output_dir)
    ) == to_sorted_tuples(pieces)


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(odd_docs, tmp_path))
    assert to_sorted_tuples(
        pieces_df.filter("piece = 0").select("doc_id")
    ) == to_sorted_tuples(zip([5, 7, 8, 8, None, None]))


def test_empty_corpus_produces_no_pieces(spark, no_docs, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(no_docs, tmp_path)).collect() == []
