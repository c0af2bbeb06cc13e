"""Tests for the quality classifier, rules and training samples. Low-quality texts are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import length, lit

from kerbwatch.llm import quality_classifier as classifier
from kerbwatch.llm import quality_rules
from kerbwatch.llm.text_statistics import COUNT_COLUMNS, with_text_statistics
from kerbwatch.llm.training import (
    Calibration,
    collect_examples,
    sample_labelled_texts,
    sigmoid,
)
from kerbwatch.llm.words import make_text_udf
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    assert_edge_case_rows_preserved,
    make_documents,
    labels,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows, values

TRAIN_SIZE = 300
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(word for word in text.split()[:12] for _ in range(8)),
)


def make_labeled_corpus():
    rng = random.Random(14)
    targets = [int(rng.random() < 0.7) for _ in range(450)]
    texts = [generate_text(rng, rng.randint(60, 200)) for _ in targets]
    texts = [
        text if is_good else rng.choice(TEXT_CORRUPTIONS)(text)
        for text, is_good in zip(texts, targets)
    ]
    return texts, targets


def train_model(spark, train_fn):
    texts, targets = make_labeled_corpus()
    return train_fn(
        make_documents(spark, texts), labels(spark, enumerate(targets[:TRAIN_SIZE]))
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, classifier.train_quality_classifier)


@pytest.fixture(scope="module")
def rules(spark):
    return train_model(spark, quality_rules.learn_quality_rules)


def test_classifier_generalizes_to_held_out_texts(spark, model):
    texts, targets = make_labeled_corpus()
    scores = rows(model.score(make_documents(spark, texts)), "doc_id", "score")[
        TRAIN_SIZE:
    ]
    assert all(abs(score - targets[doc_id]) < 0.3 for doc_id, score in scores)


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(15)
    features = rng.random((200, 12)) < 0.4
    is_good = features[:, :3].sum(axis=1) + rng.normal(0, 0.6, 200) > 1
    feature_indices = [np.flatnonzero(row) for row in features]
    strict_settings = classifier.ClassifierSettings(tolerance=1e-4, max_epochs=3000)
    fitted = classifier.fit_linear_model(feature_indices, is_good, strict_settings)

    pos_counts = features[is_good].sum(axis=0) + 1
    neg_counts = features[~is_good].sum(axis=0) + 1
    scaled = features * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12)
    design_matrix = np.column_stack([scaled, np.ones(200)])
    coefficients = np.append(fitted.weights[:12], fitted.bias)

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - (2 * is_good - 1) * (design_matrix @ weights), 0).sum()
        )

    assert fitted.margins(feature_indices) == pytest.approx(
        design_matrix @ coefficients, abs=1e-5
    )
    perturbed = coefficients + rng.normal(0, 0.02, (2000, 13))
    assert objective(coefficients) <= min(map(objective, perturbed)) + 1e-3


def test_classifier_scores_edge_case_rows_using_only_text(spark, model):
    actual = model.score(
        make_edge_case_documents(spark).withColumn("score", lit("old"))
    ).collect()
    assert_edge_case_rows_preserved(actual)
    assert all(0 < row.score < 1 for row in actual)
    assert (
        len({row.score for row in actual if not brute_force.split_words(row.text)}) == 1
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(16)
    fragments = ["a", "b", "a b a", " ", " ", "\n", "\r\n", "\x0b", "\x1c"]
    fragments += ["\u00a0", "é#", "😀|", "\x85"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(500)]
    texts += [text for _, text, _ in EDGE_CASE_ROWS]
    actual = rows(
        with_text_statistics(make_documents(spark, texts)), "doc_id", *COUNT_COLUMNS[:5]
    )
    assert actual == [
        (doc_id, *brute_force.compute_text_counts(text))
        for doc_id, text in enumerate(texts)
    ]


def test_decision_list_recovers_known_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(17)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=list("wxyz"))
    is_bad = ((examples.w > 0.7) & (examples.x <= 0.4) | (examples.y > 0.9)).to_numpy()
    is_bad_noisy = is_bad ^ (rng.random(6000) < 0.02)
    decision_list = quality_rules.fit_decision_list(
        examples[:4000], ~is_bad_noisy[:4000]
    )
    is_rejected = np.any(
        [rule.covers(examples[4000:]) for rule in decision_list.rules], axis=0
    )
    assert decision_list.keep_by_default and len(decision_list.rules) <= 5
    assert np.mean(is_rejected == is_bad[4000:]) > 0.99


def test_rules_classify_held_out_texts_and_report_matching_rule(spark, rules):
    texts, targets = make_labeled_corpus()
    actual = rows(rules.judge(make_documents(spark, texts)), "doc_id", "kept", "rule")[
        TRAIN_SIZE:
    ]
    assert all(
        kept == targets[doc_id] == (rule is None) for doc_id, kept, rule in actual
    )
    assert {rule for *_, rule in actual} <= {None, "base", *map(str, rules.rules)}


def test_base_rule_takes_precedence_and_has_exact_thresholds(spark, rules):
    half_repeated = WORDS[:15] * 2 + WORDS[15:45]
    texts = [
        " ".join(words)
        for words in (WORDS[:49], WORDS[:50], half_repeated, half_repeated[:-1])
    ]
    actual = quality_rules.DecisionList().judge(make_documents(spark, texts)).collect()
    assert [row.base_failed for row in sorted(actual)] == [True, False, False, True]
    edge_case_rows = rules.judge(
        make_edge_case_documents(spark).withColumn("n_words", lit("old"))
    ).collect()
    assert_edge_case_rows_preserved(edge_case_rows)
    assert all(
        row.base_failed and not row.kept for row in edge_case_rows if row.n_words < 50
    )


@pytest.mark.parametrize(
    "marks", [[], [(0, 1), (1, 1)]], ids=["no labels", "one class"]
)
def test_models_default_to_keep_without_negative_examples(spark, marks):
    docs = make_documents(spark, ["some text", None])
    labels_df = labels(spark, marks)
    assert (
        quality_rules.learn_quality_rules(docs, labels_df)
        == quality_rules.DecisionList()
    )
    model = classifier.train_quality_classifier(docs, labels_df)
    assert min(values(model.score(docs), "score")) >= 0.5


def test_empty_input_returns_empty_results(spark, model, rules):
    assert model.score(make_documents(spark, [])).isEmpty()
    assert rules.judge(make_documents(spark, [])).isEmpty()


def test_sampling_resolves_duplicate_labels_by_vote_and_ignores_nulls(spark):
    label_rows = [
        (1, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (4, 0),
        (4, 1),
        (5, 0),
        (5, 1),
        (None, 1),
        (99, 1),
    ]
    sample_df = sample_labelled_texts(
        make_edge_case_documents(spark), labels(spark, label_rows), 100, seed=0
    )
    assert rows(sample_df, "doc_id", "label") == [
        (1, False),
        (4, False),
        (5, True),
        (5, True),
    ]


def test_sampling_respects_row_and_size_limits(spark):
    docs = make_documents(spark, [f"{n:04}" for n in range(1000)])
    sample_df = sample_labelled_texts(
        docs, labels(spark, [(n, 1) for n in range(1000)]), 40, seed=0
    )
    full, truncated = (
        collect_examples(sample_df, 50, length("text"), limit) for limit in (999, 43)
    )
    assert len(full) == 40 and truncated == full[:10]


def test_calibration_recovers_true_logistic_parameters():
    rng = np.random.default_rng(18)
    signals = rng.normal(0, 1, (20_000, 1))
    fitted = Calibration.fit(
        signals, rng.random(20_000) < sigmoid(2 * signals[:, 0] - 1)
    )
    assert (*fitted.slopes, fitted.intercept) == pytest.approx((2, -1), abs=0.1)


def test_text_udf_preserves_content_and_order_with_small_slices(spark):
    echo_col = make_text_udf(lambda texts: texts, "string", slice_bytes=10)("text")
    assert all(
        echoed == (text or "")
        for text, echoed in rows(make_edge_case_documents(spark), "text", echo_col)
    )
