import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from kerbwatch.llm.components import connected_components
from kerbwatch.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from kerbwatch.llm.shingle_weights import inverse_frequency
from kerbwatch.llm.weighted_minhash import consistent_samples
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows


def make_near_duplicate_texts():
    """Generate copies above and below the similarity threshold, an edit chain, and templated texts."""
    rng = random.Random(8)
    original = generate_text(rng, 200)
    template = generate_text(rng, 100)
    texts = [replace_random_words(rng, original, rng.randint(0, 7)) for _ in range(60)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:25]]
    texts += [f"{template} {generate_text(rng, 12)}" for _ in range(30)]
    texts.append(generate_text(rng, 120))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 1))
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(100)]
    texts += ["Two words", "two\n WORDS", "two words more"] + [original] * 120
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("scale", [1.0, 0.8, 3.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(9)
    features = rng.integers(1 << 63, size=400, dtype=np.uint64)
    weights = rng.gamma(1, 5, 400)
    left = (features[:350], weights[:350])
    right = (features[50:], weights[50:] * scale)
    similarity = brute_force.weighted_jaccard(dict(zip(*left)), dict(zip(*right)))
    collision_rate = np.mean(
        consistent_samples(*left, 4000) == consistent_samples(*right, 4000)
    )
    assert collision_rate == pytest.approx(similarity, abs=0.025)


def test_clusters_match_brute_force_with_small_tiles(spark):
    texts = make_near_duplicate_texts()
    expected = brute_force.find_duplicate_clusters(texts)
    assert 130 < len(set(expected)) < len(set(texts)) - 40
    small_tile_settings = NearDuplicateSettings(lane_features=3000)
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), small_tile_settings
    )
    assert rows(clusters_df) == list(enumerate(expected))


def test_high_frequency_near_duplicates_form_one_cluster(spark):
    rng = random.Random(21)
    original = generate_text(rng, 80)
    duplicates = [
        original,
        *(replace_random_words(rng, original, 1) for _ in range(299)),
    ]
    unique_texts = [generate_text(rng, 80) for _ in range(600)]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, duplicates + unique_texts)
    )
    assert rows(clusters_df) == [
        (n, 0 if n < len(duplicates) else n) for n in range(900)
    ]


@pytest.mark.parametrize("texts", [10**3, 10**6, 10**11])
def test_relative_idf_weights_are_independent_of_corpus_size(texts):
    frequencies = np.float32([1, texts / 3, texts])
    weights = inverse_frequency(
        frequencies, texts, NearDuplicateSettings().idf_smoothing
    )
    assert weights / weights[0] == pytest.approx([1, 0.5, 0.25], abs=0.01)


def test_deduplication_keeps_one_full_row_per_cluster_despite_task_failures(spark):
    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.attemptNumber() == context.partitionId() == 0:
            raise OSError("executor lost")

    near_duplicate = (9, replace_random_words(random.Random(10), LONG_TEXT, 300), "c")
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*EDGE_CASE_ROWS, near_duplicate])
    )
    flaky_df = docs.select(*DOCUMENT_SCHEMA.names).mapInArrow(
        fail_first_attempt, docs.schema[:3]
    )
    deduped_df = drop_near_duplicates(with_conflicting_columns(flaky_df))
    assert deduped_df.columns == docs.columns
    expected = {near_duplicate, *EDGE_CASE_ROWS} - {
        (2, "", "a"),
        (None, None, None),
        EDGE_CASE_ROWS[-1],
    }
    assert sorted(map(repr, rows(deduped_df))) == sorted(
        repr((*row, *CONFLICTING_COLUMNS)) for row in expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert rows(cluster_near_duplicates(make_documents(spark, []))) == []


def test_connected_components_handles_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 400)]
        + [(7, 8), (9, 9)]
    )
    edges += [(500, 501), (600, 600)]
    schema = pa.schema({"a": pa.int64(), "b": pa.int64()})
    actual = dict(
        rows(connected_components(table(spark, schema, edges), last_links=15))
    )
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        n: {m for m in actual if actual[m] == actual[n]} for n in actual
    } == expected
