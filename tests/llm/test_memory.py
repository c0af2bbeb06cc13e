"""Tests for the per-task memory usage of the corpus operators."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from kerbwatch.llm.shingle_weights import Shingles, _answers, _build_frequency_requests
from tests.llm.corpus import make_documents, labels, generate_text


@pytest.fixture
def session(spark):
    """Return a new session whose Arrow batch size is unaffected by earlier jobs."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "2")
    return new_session


def measure_batch_bytes(session):
    """Return the text bytes in each Arrow batch sent to Python for a single 20 MB partition."""

    def measure(batches):
        for batch in batches:
            yield pa.record_batch(
                {"bytes": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) as text"
    )
    return [size for (size,) in texts_df.mapInArrow(measure, "bytes long").collect()]


@pytest.mark.parametrize("name", ["quality_classifier", "near_dedup", "pii", "packing"])
def test_stage_limits_arrow_batch_size(session, tmp_path, name):
    labels(session, []).toDF("doc_id", "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = make_documents(session, [generate_text(random.Random(30), 20)])
    dict(corpus_pipeline.STAGES)[name](session, docs, str(tmp_path))
    batch_sizes = measure_batch_bytes(session)
    assert sum(batch_sizes) == 20_000_000 and max(batch_sizes) <= 4 << 20


def test_preserves_configured_arrow_batch_size(session):
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1000000")
    corpus_pipeline.pack_sequences(session, make_documents(session, []), "")
    assert max(measure_batch_bytes(session)) <= 1 << 20


def test_bucket_aggregates_exact_shingle_frequencies_with_bounded_memory():
    rng = np.random.default_rng(31)
    hashes = np.unique(rng.integers(1 << 40, size=500_000, dtype=np.uint64))
    frequencies = np.zeros(len(hashes))
    requested_indices = []
    requests = []
    for chunk in range(20):
        indices = np.flatnonzero(rng.random(len(hashes)) < 0.1)
        counts = rng.integers(1, 4, len(indices))
        shingles = Shingles(
            hashes[indices], None, np.repeat(np.arange(len(indices)), counts), None
        )
        requests.append(
            _build_frequency_requests(pa.scalar(chunk), shingles, buckets=1)
        )
        frequencies[indices] += counts
        requested_indices.append(indices)
    expected = frequencies[np.concatenate(requested_indices)]

    tracemalloc.start()
    try:
        responses = _answers(pa.concat_tables(requests))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        pc.list_flatten(responses["frequencies"]).to_numpy(), expected
    )
    assert peak_bytes < 20 * len(expected)
