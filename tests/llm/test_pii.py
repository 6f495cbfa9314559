"""PII detection and redaction tests. All names, addresses, numbers and credentials are fake."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import crf, jobs
from holdfast.llm.crf import ChainModel, viterbi
from holdfast.llm.pii import Tagger, detect_pii, redact_pii
from holdfast.llm.pii_examples import (
    EXAMPLE_SCHEMA,
    generate_synthetic_examples,
    generate_synthetic_rows,
)
from holdfast.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tests.builders import physical_plan, make_df
from tests.comparison import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        weighted_digits = (
            str(digit * (1 + i % 2))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(map(int, "".join(weighted_digits))) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


@pytest.fixture(scope="module")
def tagger(spark):
    return Tagger.fit(generate_synthetic_examples(spark))


def make_random_chain_model(seed):
    """Return a random linear-chain CRF and one-hot features for three token types.

    The model has an outside label, a span of up to two words and a single-word span.
    """
    rng = np.random.default_rng(seed)
    positions = np.array([0, 0, 1, 0])
    allowed_transitions = (positions == 0) | np.eye(4, k=1, dtype=bool)
    transitions = np.where(allowed_transitions, rng.normal(size=(4, 4)), -1e4)
    weights = rng.normal(size=(5, 3, 4)) + [0.1 * seed, 0, 0, 0]
    return ChainModel(positions, weights, transitions), np.eye(3)


def path_scores(model, features, tokens):
    emission_scores = model.emissions(features, tokens)(np.arange(len(tokens)))
    paths = np.array(
        [(0, 0, *labels, 0, 0) for labels in product(range(4), repeat=len(tokens) - 4)]
    )
    transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    return (
        paths,
        emission_scores[np.arange(len(tokens)), paths].sum(axis=1) + transition_scores,
    )


FRAGMENTS = [
    *"@.+- ()\né٣a0",
    "x.y",
    "255",
    "256",
    "1.2",
    "4111 1111 ",
    "1111",
    "+1 ",
    "5550100",
]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_implementation(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


@pytest.mark.parametrize(
    "text", ["+(1) 202 555 0100", "+ 1 202 555 0100", "1.2.3.256", "+1 555"]
)
def test_patterns_reject_malformed_phone_numbers_and_ips(text):
    assert find_pattern_spans(text) == []


def test_long_character_runs_are_scanned_in_linear_time():
    text = "a" * 300_000 + "@ " + "1" * 300_000 + " " + "0" * 9_000 + "1.2.3.4"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


@pytest.mark.parametrize("seed", range(8))
def test_decode_finds_highest_scoring_path(seed, monkeypatch):
    monkeypatch.setattr(crf, "_TOKENS_AT_ONCE", 7)
    model, features = make_random_chain_model(seed)
    word_ids = np.random.default_rng(seed).integers(1, 3, 400)
    short_seq, long_seq = (np.pad(tokens, 2) for tokens in (word_ids[:5], word_ids))
    paths, total_scores = path_scores(model, features, short_seq)
    assert (
        model.decode(features, short_seq).tolist()
        == paths[total_scores.argmax()].tolist()
    )

    emission_scores = model.emissions(features, long_seq)(np.arange(len(long_seq)))
    pruned_score, full_score = (
        emission_scores[np.arange(len(long_seq)), path].sum()
        + model.transitions[path[:-1], path[1:]].sum()
        for path in (
            model.decode(features, long_seq),
            viterbi(emission_scores[None], model.transitions)[0],
        )
    )
    assert pruned_score == pytest.approx(full_score)


def test_loss_and_gradients_match_brute_force():
    (model, features), tokens = make_random_chain_model(3), np.array(
        [0, 0, 1, 2, 2, 1, 0, 0]
    )

    def compute_reference_loss():
        total_scores = path_scores(model, features, tokens)[1]
        return np.logaddexp.reduce(total_scores) - total_scores[27]

    labels = path_scores(model, features, tokens)[0][27]
    loss, weight_grads, transition_grads = model.loss(
        features, tokens[None], labels[None]
    )
    assert loss == pytest.approx(compute_reference_loss(), abs=1e-4)
    for params, grads in (
        (model.weights[1], weight_grads[1]),
        (model.transitions, transition_grads),
    ):
        baseline_loss = compute_reference_loss()
        params[1, 2] += 1e-2
        assert (compute_reference_loss() - baseline_loss) / 1e-2 == pytest.approx(
            grads[1, 2], abs=0.01
        )


def test_tagger_detects_spans_in_held_out_sentences(tagger):
    held_out = generate_synthetic_rows(repeats=10, seed=7)
    predictions = tagger.tag([text for text, _ in held_out])
    is_correct = [
        [span[:3] for span in predicted] == expected
        for predicted, (_, expected) in zip(predictions, held_out)
    ]
    assert np.mean(is_correct) > 0.98


def test_tagger_save_and_load_preserves_predictions(spark, tagger, tmp_path):
    tagger.save(spark, f"{tmp_path}/tagger")
    texts = [text for text, _ in generate_synthetic_rows(repeats=1, seed=8)]
    assert Tagger.load(spark, f"{tmp_path}/tagger").tag(texts) == tagger.tag(texts)


def test_redacts_pii_detected_by_patterns_and_tagger(spark, tagger):
    cases = {
        "😀 write to jo.doe@mail.example.com today": "😀 write to [EMAIL] today",
        "ask Dr. Jane Roe, at 12 Maple Street, soon": "ask Dr. [NAME], at [ADDRESS], soon",
        "call 202-555-0143 or +1 (202) 555-0143.": "call [PHONE_NUMBER] or [PHONE].",
        'set password = "9f86d081884c7d659a2f" first': 'set password = "[SECRET]" first',
        "paid by 4111 1111 1111 1111 from 192.0.2.1": "paid by [CARD] from [IP]",
        "so +1 (202) 555-0143 4111111111111111 now": "so [PHONE_NUMBER] [CARD_NUMBER] now",
        "use token = 9f86d4111111111111111c7d659a2f here": "use token = [SECRET] here",
        "both 192.0.2.1@example.org at once": "both [EMAIL] at once",
        "Apache License, Version 2.0. The End": "Apache License, Version 2.0. The End",
        "order 4111111111111112 "
        + "the " * 500: "order 4111111111111112 "
        + "the " * 500,
    }
    redacted_df = redact_pii(documents(spark, list(cases)), tagger)
    assert_rows(redacted_df, enumerate(cases.values()))
    assert "Exchange" not in physical_plan(redacted_df)


def test_edge_case_documents_without_pii_are_unchanged(spark, tagger):
    docs_df, rows = make_edge_case_documents(spark)
    assert_rows(redact_pii(docs_df, tagger), docs_df)
    spans_df = detect_pii(docs_df, tagger).select("doc_id", "spans")
    assert_rows(spans_df, [(doc_id, []) for doc_id, _ in rows])
    assert detect_pii(documents(spark, []), tagger).count() == 0
    assert detect_pii(documents(spark, [None]), tagger).first().spans == []


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", [(None, 0, 1), ("name", 2, None)])]]
)
def test_tagger_trained_without_valid_spans_predicts_no_spans(spark, rows):
    assert Tagger.fit(make_df(spark, EXAMPLE_SCHEMA, rows)).tag(["Dr. Jane Roe"]) == [
        []
    ]


def test_pii_job_reports_all_pattern_matches(spark, small_data, small_texts):
    rows = jobs.detect_document_pii(spark, small_data).collect()
    assert len(rows) == len(small_texts) and any(row.spans for row in rows)
    for doc_id, *counts, digest, spans in rows:
        matches = reference_spans(small_texts[doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert counts == [
            sum(span[0] == kind for span in matches) for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(spans.split(","))
