"""Toxicity model tests. All toxic words and the texts containing them are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.text_cnn import NetworkSettings, TextNetwork, word_buckets
from holdfast.llm.toxicity import (
    SampleLimits,
    ToxicityModel,
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    classify_toxicity,
)
from holdfast.operators import skew
from holdfast.sources.tables import read_table
from tests.builders import physical_plan, make_df
from tests.comparison import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_with_phrase(phrase, seed):
    return (
        f"{generate_text(seed % 40, seed)} {phrase} {generate_text(30, -seed - 10**6)}"
    )


def scores(network, texts):
    return network(pa.array(texts)).to_numpy()


@pytest.fixture(scope="module")
def corpus(spark):
    toxic_words = random.Random(0).choices(["grumpkin", "snorfle", "blarg"], k=300)
    texts = [
        make_text_with_phrase(word * (doc_id % 3 == 0), doc_id)
        for doc_id, word in enumerate(toxic_words)
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (999, 1), (2, 7)]
    return documents(spark, texts), make_df(
        spark, LABEL_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def test_detects_single_toxic_word_at_either_end_of_long_text(model):
    network = model.network
    text = generate_text(50_000, seed=5_000)
    assert scores(network, [text + "Snorfle!", "BLARG, " + text]).min() > 0.7
    assert scores(network, [text, ""]).max() < 0.7


def test_save_and_load_preserves_predictions(spark, corpus, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    docs = corpus[0].withColumn("lang", F.lit("en"))
    labels = corpus[1]
    reloaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert_rows(
        classify_toxicity(docs, labels, reloaded),
        classify_toxicity(docs, labels, model),
    )


def test_memorized_labels_do_not_leak_into_calibration(spark):
    docs = documents(spark, [f"twin{i // 2} {generate_text(9, i)}" for i in range(200)])
    labels = docs.selectExpr("doc_id", "doc_id div 2 % 2 AS toxic")
    model = fit_toxicity(docs, labels)
    scored = (
        model.score(docs).join(labels, "doc_id").sort(F.xxhash64("doc_id")).toPandas()
    )
    train_acc, holdout_acc = (
        np.mean((probs > 0.5) == scored.toxic)
        for probs in (scored.score, model.unseen_scores)
    )
    assert train_acc > 0.95 and holdout_acc < 0.85


def test_wide_conv_filters_learn_word_order():
    texts = [
        make_text_with_phrase(["wug fep", "fep wug"][i % 2], i) for i in range(500)
    ]
    labels = np.arange(500) % 2
    network = TextNetwork.fit(
        list(map(word_buckets, texts[:400])), labels[:400], NetworkSettings()
    )
    assert np.mean((scores(network, texts[400:]) > 0.5) == labels[400:]) > 0.95


def test_fit_respects_sample_limits_regardless_of_partitioning(corpus, monkeypatch):
    (docs, labels), original_fit, fit_calls = corpus, TextNetwork.fit, []

    def spy_fit(texts, classes, _):
        fit_calls.append(([*map(len, texts)], classes))
        return original_fit(texts, classes, NetworkSettings(steps=0))

    monkeypatch.setattr(TextNetwork, "fit", spy_fit)
    sampled = fit_toxicity(docs, labels, SampleLimits(documents=10)).sampled
    assert np.bincount(fit_calls[-1][1]).tolist() == [10, 10]
    duplicated_docs = docs.union(docs).repartition(5)
    assert (
        fit_toxicity(duplicated_docs, labels, SampleLimits(documents=10)).sampled
        == sampled
    ).all()
    fit_toxicity(docs, labels, SampleLimits(words=500))
    assert all(
        400 < word_count <= 500
        for word_count in np.bincount(fit_calls[-1][1], fit_calls[-1][0])
    )


def test_calibrates_separating_threshold_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.305),
        "high": (0.855, 0.95),
        "wide": (0, 1),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, float(by_class[toxic]), toxic)
        for lang, by_class in scores_by_lang.items()
        for toxic in (0, 1)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows * 20 + [("rare", 0.1, 1)])]
    scored = make_df(spark, "doc_id long, lang string, score double, toxic int", rows)
    assert_rows(
        calibrate_thresholds(scored, scored),
        [("low", 0.3), ("high", 0.86), ("wide", 0.7)],
    )


def test_drops_toxic_documents_and_keeps_edge_cases(spark, model):
    docs = make_edge_case_documents(spark)[0].withColumn(
        "lang", F.when(F.col("doc_id") > 3, "en")
    )
    toxic_docs = documents(spark, ["you grumpkin"] * 2, [77, 77])
    all_docs = docs.unionByName(toxic_docs, allowMissingColumns=True)
    empty_labels = make_df(spark, LABEL_SCHEMA, [])
    classified = classify_toxicity(all_docs, empty_labels, model).collect()
    score_by_id = {row.doc_id: row.score for row in classified}
    assert (
        len(classified) == all_docs.count()
        and 0 <= score_by_id[0] == score_by_id[1] < 0.7
    )
    assert_rows(drop_toxic(all_docs, empty_labels, model), docs)


def test_keeps_clean_row_sharing_doc_id_with_toxic_row(spark, model):
    texts = [generate_text(20, seed=1), "you grumpkin"] * 2
    ids = [7, 7, None, None]
    docs = documents(spark, texts, ids).withColumn("lang", F.lit("en"))
    clean_docs = drop_toxic(docs, make_df(spark, LABEL_SCHEMA, []), model)
    assert_rows(clean_docs, [(7, texts[0], "en"), (None, texts[0], "en")])


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 200], ids=["few labels", "many labels"]
)
def test_drop_toxic_applies_calibrated_thresholds_without_shuffle(
    corpus, model, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    docs = corpus[0].withColumn("lang", F.when(F.col("doc_id") < 200, "en"))
    labels = corpus[1]
    # A default threshold of 0.0 drops every row whose language has no calibrated threshold.
    clean_docs = drop_toxic(docs, labels, model, default=0.0)
    plan = physical_plan(clean_docs)
    assert plan.count("Exchange") == plan.count("BroadcastExchange")
    assert plan.count("ArrowEvalPython") == 1
    accepted = classify_toxicity(docs, labels, model, default=0.0).where("NOT rejected")
    assert_rows(clean_docs.select("doc_id"), accepted.select("doc_id"))
    assert (
        100
        < clean_docs.count()
        == clean_docs.where("doc_id % 3 != 0 AND lang = 'en'").count()
    )


def test_empty_input_yields_neutral_model_and_empty_output(spark):
    docs = documents(spark, []).withColumn("lang", F.lit("en"))
    labels = make_df(spark, LABEL_SCHEMA, [])
    model = fit_toxicity(docs, labels)
    assert scores(model.network, ["anything", ""]).tolist() == [0.5, 0.5]
    assert drop_toxic(docs, labels, model).count() == 0


def test_job_ranks_holdout_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = read_table(spark, medium_data, "labels")
    scored = jobs.score_document_toxicity(spark, medium_data)
    holdout = scored.where("held_out").join(labels, "doc_id").toPandas()
    toxic_scores, clean_scores = (
        holdout.score[holdout.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85 and (
        holdout.predicted == holdout.toxic
    ).mean() > 0.9

    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    assert_rows(jobs.score_document_toxicity(spark, str(tmp_path)), scored)
