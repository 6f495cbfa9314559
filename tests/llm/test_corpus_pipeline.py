"""Corpus pipeline tests. The toxic word, the email address and all texts are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, [None, "en"][doc_id % 2], None, len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows + rows[:2]))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs_df


def test_pipeline_applies_all_stages_and_skips_completed_stages_on_rerun(
    spark, tmp_path, plain_ids, monkeypatch
):
    clean_texts = {doc_id: generate_text(60, doc_id) for doc_id in range(100)} | {
        100: None,
        101: generate_text(6_000, seed=101),
    }
    toxic_texts = {
        doc_id: f"{generate_text(30, doc_id)} grumpkin {generate_text(30, -doc_id - 999)}"
        for doc_id in range(200, 260)
    }
    duplicate_texts = {300: clean_texts[5], 301: clean_texts[101] + "ba", 302: ""}
    pii_texts = {400: "mail jo@example.com now"}
    labels = [
        (doc_id, int(doc_id in toxic_texts))
        for doc_id in [*range(80), *range(200, 245)]
    ]
    docs_df = write_corpus(
        spark, tmp_path, clean_texts | toxic_texts | duplicate_texts | pii_texts, labels
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])
    assert {row.doc_id for row in stage_dfs[0].collect()} == {
        *clean_texts,
        *duplicate_texts,
        *pii_texts,
    }
    expected_texts = clean_texts | {400: "mail [EMAIL] now"}
    assert_rows(
        stage_dfs[2].select("doc_id", "text", "n_chars"),
        [(doc_id, text, text and len(text)) for doc_id, text in expected_texts.items()],
    )
    token_ids_by_doc = {}
    for piece in packed_df.sort("piece").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert token_ids_by_doc == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in expected_texts.items()
    }

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert_rows(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"), packed_df)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
