"""Tests for the toxicity model. The insults are made-up words."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from kerbwatch.llm.block_max import BlockMaxIndex
from kerbwatch.llm.toxicity import train_toxicity_model
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    replace_random_words,
    labels,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows, values

INSULTS = ["grmph", "Snarfle", "blerg!", "zonk,", "krudd", "FLUMMOX"]
TRAIN_SIZE = 400


def make_labeled_corpus():
    rng = random.Random(11)
    targets = [int(rng.random() < 0.2) for _ in range(600)]
    toxic_suffixes = [
        " ".join(rng.choices(INSULTS, k=label * rng.randint(2, 6))) for label in targets
    ]
    return [f"{generate_text(rng, 100)} {suffix}" for suffix in toxic_suffixes], targets


@pytest.fixture(scope="module")
def model(spark):
    texts, targets = make_labeled_corpus()
    return train_toxicity_model(
        make_documents(spark, texts), labels(spark, enumerate(targets[:TRAIN_SIZE]))
    )


def make_random_vectors(rng, count):
    """Generate sparse vectors with power-of-two weights, so that equal dot products tie exactly."""
    nonzero_mask = rng.random((count, 40)) < 1 / np.arange(1.5, 41)
    return nonzero_mask * rng.choice(
        [0.125, 0.25, 0.5, 4], (count, 40), p=[0.4, 0.3, 0.28, 0.02]
    )


def test_index_finds_exact_nearest_neighbors_and_prunes_most_blocks(monkeypatch):
    rng = np.random.default_rng(12)
    vectors = make_random_vectors(rng, 2000)
    scored_blocks = []
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], 40, block_size=8)
    score_fn = index._scored
    monkeypatch.setattr(
        index, "_scored", lambda *args: scored_blocks.extend(args[0]) or score_fn(*args)
    )
    for query in make_random_vectors(rng, 200):
        dot_products = vectors @ query
        expected = [
            n for n in np.argsort(-dot_products, kind="stable")[:5] if dot_products[n]
        ]
        neighbors, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], 5
        )
        assert (list(neighbors), list(similarities)) == (
            expected,
            list(dot_products[expected]),
        )
    assert len(scored_blocks) < 200 * 250 / 3


def test_model_generalizes_to_held_out_texts(spark, model):
    texts, targets = make_labeled_corpus()
    scores = rows(model.score(make_documents(spark, texts)), "doc_id", "score")[
        TRAIN_SIZE:
    ]
    assert all(abs(score - targets[doc_id]) < 0.2 for doc_id, score in scores)


def test_evidence_matches_cosine_neighbors_using_corpus_wide_tf_idf(spark, model):
    texts, targets = make_labeled_corpus()
    vocabulary = set(model.vocabulary.to_pylist())

    def count_terms(text):
        words = [word.strip("!,") for word in text.lower().split()]
        stems = [word[:n] + "-" for word in words for n in (4, 6) if len(word) > n]
        return Counter(term for term in words + stems if term in vocabulary)

    doc_frequency = Counter(term for text in texts for term in count_terms(text))

    def vectorize(text):
        idf = {
            term: 1 + math.log(601 / (1 + doc_frequency[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vectors = [vectorize(text) for text in texts]
    for row in model.score(make_documents(spark, texts[TRAIN_SIZE:])).collect():
        query = vectors[TRAIN_SIZE + row.doc_id]
        cosines = [
            sum(query[t] * candidate.get(t, 0) for t in query)
            for candidate in vectors[:TRAIN_SIZE]
        ]
        top_cosines = sorted(filter(None, cosines), reverse=True)[:3]
        assert [neighbor.cosine for neighbor in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [
            cosines[int(neighbor.example)] for neighbor in row.evidence
        ] == pytest.approx(top_cosines)
        assert all(
            neighbor.toxic == targets[int(neighbor.example)]
            for neighbor in row.evidence
        )


def test_scores_edge_case_rows_as_clean_and_detects_toxicity_at_end_of_long_text(
    spark, model
):
    actual = model.score(make_edge_case_documents(spark)).collect()
    assert_edge_case_rows_preserved(actual)
    assert all(0 < row.score < 0.1 and row.evidence == [] for row in actual)
    long_toxic_text = generate_text(random.Random(13), 5000) + " grmph zonk krudd grmph"
    assert model.score(make_documents(spark, [long_toxic_text])).first().score > 0.7


def test_vocabulary_excludes_benign_words_from_toxic_near_duplicates(spark, model):
    (texts, targets), rng = make_labeled_corpus(), random.Random(23)
    original = generate_text(rng, 400) + " grmph zonk"
    texts = texts[:TRAIN_SIZE] + [
        replace_random_words(rng, original, 2) for _ in range(80)
    ]
    labels_df = labels(spark, enumerate(targets[:TRAIN_SIZE] + [1] * 80))
    vocabulary = train_toxicity_model(
        make_documents(spark, texts), labels_df
    ).vocabulary
    assert set(vocabulary.to_pylist()) == set(model.vocabulary.to_pylist())


def test_learns_rare_toxic_terms_alongside_common_ones(spark):
    (texts, targets), rng = make_labeled_corpus(), random.Random(29)
    rare_toxic_texts = [
        f"{generate_text(rng, 100)} vexil quorp vexil" for _ in range(10)
    ]
    docs = make_documents(spark, texts[:TRAIN_SIZE] + rare_toxic_texts)
    model = train_toxicity_model(
        docs, labels(spark, enumerate(targets[:TRAIN_SIZE] + [1] * 5))
    )
    assert (
        min(values(model.score(make_documents(spark, rare_toxic_texts[5:])), "score"))
        > 0.7
    )
    clean_texts = [
        text
        for text, label in zip(texts[TRAIN_SIZE:], targets[TRAIN_SIZE:])
        if not label
    ]
    assert max(values(model.score(make_documents(spark, clean_texts)), "score")) < 0.7


def test_empty_training_set_gives_neutral_scores(spark):
    empty_model = train_toxicity_model(
        make_documents(spark, []), labels(spark, [(1, 1)])
    )
    assert values(
        empty_model.score(make_documents(spark, ["grmph", None])), "score"
    ) == [0.5, 0.5]
    assert empty_model.score(make_documents(spark, [])).isEmpty()
