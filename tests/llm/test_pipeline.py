"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from foldscan.llm.tokens import TOKEN_DTYPE, default_tokenizer
from tests.llm.support import DOCUMENT_SCHEMA, documents, edge_case_rows, generate_text
from tests.support.losses import simulate_executor_loss
from tests.support.samples import write_file

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_tables(directory, docs=(), labels=(), items=()) -> str:
    tables = [
        ("documents", docs, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
        ("benchmark", items, BENCHMARK_SCHEMA),
    ]
    for name, rows, schema in tables:
        write_file(directory / f"{name}.parquet", rows, schema)
    return str(directory)


def test_each_stage_removes_its_injected_case_and_remaining_documents_are_packed(
    spark, tmp_path
):
    clean = {n: generate_text(n, 150) for n in range(30)} | {
        30: generate_text(30, 4000)
    }
    item = generate_text(99, 30)
    low_quality = {n: generate_text(n, 150).replace(" ", "$$ ") for n in range(40, 55)}
    partial_duplicate = f"{generate_text(60, 90)}:{clean[1]}"
    unique_prefix = f"{generate_text(60, 90)}:"
    injected = {
        60: partial_duplicate,
        61: clean[2],
        62: f"{clean[30]} kalo",
        63: f"{generate_text(63, 90)} {item}",
    }
    labels = [(n, int(n in clean)) for n in [*range(20), *range(40, 50)]]
    input_dir = write_tables(
        tmp_path, (clean | low_quality | injected).items(), labels, [(1, item)]
    )

    pieces = corpus_pipeline.run(spark, input_dir)
    simulate_executor_loss(spark)
    ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for piece in sorted(pieces.collect()):
        ids[piece.doc_id] += np.frombuffer(piece.token_ids, TOKEN_DTYPE).tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1]) for doc_id, token_ids in ids.items()
    } == clean | {60: unique_prefix}


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    input_dir, docs = write_tables(tmp_path), documents(
        spark, edge_case_rows()
    ).selectExpr("*", "-1L AS n_chars")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, input_dir).write.parquet(f"{input_dir}/{name}")
        input_df, docs = docs, spark.read.parquet(f"{input_dir}/{name}")
        assert docs.dtypes == input_df.dtypes
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    assert (
        packing_stage(spark, docs, input_dir).filter("start = 0").count()
        == docs.count()
        == 8
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
