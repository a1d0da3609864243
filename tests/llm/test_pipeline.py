"""Per-stage and end-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, inline, lit, raise_error

import corpus_pipeline
from lexharvest.llm.frames import save
from tests.llm.corpus import (
    assert_preserves_clashing_columns,
    documents,
    edge_case_rows,
    random_text,
    table,
    tokenizer,
    with_clashing_columns,
)


def write_data_folder(spark, path, doc_rows=(), labels=(), benchmark_items=()) -> str:
    documents(spark, doc_rows).write.parquet(f"{path}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def decode_sequences(sequences_df) -> dict[int, str]:
    pieces, tokens_by_doc = [], {}
    for row in sequences_df.collect():
        tokens = np.frombuffer(row.ids, "<u4").tolist()
        pieces += [
            (p.doc_id, p.start, tokens[p.offset :][: p.length]) for p in row.pieces
        ]
    for doc_id, _, tokens in sorted(pieces):
        tokens_by_doc.setdefault(doc_id, []).extend(tokens)
    return {
        doc_id: tokenizer().decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean_docs = {n: random_text(rng, 60) for n in range(100)} | {
        100: random_text(rng, 5000)
    }
    passage, benchmark_text, prefix, suffix = (random_text(rng, 50) for _ in range(4))
    dirty_docs = {
        201: "too short",
        202: random_text(rng, 60).replace(" ", "### "),
        203: clean_docs[0].replace(" ", "\n"),
        204: clean_docs[100] + " end",
        205: f"{prefix}({passage})",
        206: f"[{passage}]{suffix}",
        207: f"{random_text(rng, 30)} {benchmark_text.replace(' ', ' um ', 5)}",
    }
    labels = [*((n, 1) for n in clean_docs), (202, 0)]
    input_dir = write_data_folder(
        spark,
        tmp_path,
        (clean_docs | dirty_docs).items(),
        labels,
        [(1, benchmark_text)],
    )
    expected = clean_docs | {205: f"{prefix}()", 206: f"[]{suffix}"}
    assert decode_sequences(corpus_pipeline.run(spark, input_dir)) == expected


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_quality, 5),
        (corpus_pipeline.drop_near_duplicates, 4),
        (corpus_pipeline.strip_repeated_passages, 3),
        (corpus_pipeline.drop_contaminated, 0),
    ],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, stage, dropped):
    null_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": lit(None).cast("bigint"),
    }
    docs_df = with_clashing_columns(
        documents(spark, edge_case_rows()).withColumns(null_columns)
    )
    result_df = save(stage(spark, docs_df, write_data_folder(spark, tmp_path)))
    assert (
        result_df.dtypes == docs_df.dtypes
        and result_df.count() == len(edge_case_rows()) - dropped
    )
    assert_preserves_clashing_columns(result_df)


def test_pack_sequences_handles_edge_cases(spark, tmp_path):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).select(
        inline("pieces")
    )
    assert pieces_df.filter("start = 0").count() == len(edge_case_rows())


def test_restart_skips_completed_stages(spark, tmp_path, monkeypatch):
    input_dir = write_data_folder(
        spark, tmp_path, [(1, "uno"), (2, "dos"), (3, "tres")]
    )
    conditions = iter(
        [raise_error("a made-up outage").cast("boolean"), col("doc_id") < 3]
    )
    first_stage = Mock(side_effect=lambda _, df, __: df.filter("doc_id > 1"))
    second_stage = Mock(side_effect=lambda _, df, __: df.filter(next(conditions)))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(PySparkException, match="outage"):
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/work")
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/work")
        assert [row.text for row in result_df.collect()] == ["dos"]
    assert (first_stage.call_count, second_stage.call_count) == (1, 2)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(spark, tmp_path)).isEmpty()
