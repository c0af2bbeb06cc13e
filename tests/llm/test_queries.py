"""Integration tests for the built-in queries and the corpus pipeline on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from kerbwatch.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import make_documents, labels, make_edge_case_documents
from tests.support import get_query_plan, rows


@pytest.fixture(scope="module")
def stored(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(stored):
    return {row["doc_id"]: row["text"] for row in stored}


def read_labels(data_dir, column):
    return {
        r["doc_id"]: r[column]
        for r in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


def collect_without_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_query_plan(df))
    return df.collect()


def run_pipeline_stages(spark, docs, data_dir, output_dir):
    """Run the pipeline stages in order and return the output rows of each stage."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        output_df = spark.read.parquet(str(output_dir / name))
        assert name == "packing" or output_df.dtypes == docs.dtypes
        results.append((docs := output_df).collect())
    return results


def assert_valid_packing(chunks, docs, tokenizer_file):
    """Assert that ``chunks`` cover each token of ``docs`` exactly once and are packed without gaps."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text in docs:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for start in range(0, len(token_ids), 2048):
            chunk_tokens = token_ids[start : start + 2048]
            expected[
                doc_id,
                start,
                len(chunk_tokens),
                zlib.crc32(chunk_tokens),
                len(token_ids),
            ] += 1
    assert Counter(chunk[:5] for chunk in chunks) == expected
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id] <= 2048 - chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert len(sequence_lengths) <= 1.03 * sum(sequence_lengths.values()) / 2048 + 1


@pytest.mark.parametrize(
    ("query", "name", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path, query, name, folds, fold, threshold
):
    data_dir = data_dir.replace("sf0.001", "sf0.01")
    targets = read_labels(data_dir, name)
    actual = rows(query(spark, data_dir))
    for doc_id, held_out, score, predicted, *_ in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    held_out_preds = {row[0]: row[3] for row in actual if row[1] and row[0] in targets}
    assert (
        len(actual) == 1000
        and np.mean([held_out_preds[n] == targets[n] for n in held_out_preds]) > 0.92
    )

    flipped_df = labels(
        spark, [(n, label ^ (n in held_out_preds)) for n, label in targets.items()]
    )
    flipped_df.toDF("doc_id", name).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert rows(query(spark, str(tmp_path))) == actual


def test_document_shards(spark, data_dir, texts):
    actual = collect_without_python_udfs(queries.document_shards(spark, data_dir))
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in sorted(encoded.items())
    ]
    assert sorted(row[:4] for row in actual) == expected
    assert {row.shard for row in actual} == set(range(8))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {8}


def test_source_mix(spark, data_dir, stored):
    sizes, sampled_sizes = Counter(), Counter()
    for row in stored:
        sizes[row["source"]] += len(brute_force.split_words(row["text"]))
    targets = brute_force.compute_mix_targets(
        sizes, {s: 1 + n % 3 for n, s in enumerate(sorted(sizes))}
    )
    for row in collect_without_python_udfs(queries.source_mix(spark, data_dir)):
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=1)


def test_quality_rule_verdicts(spark, data_dir, texts):
    actual = rows(queries.quality_rule_verdicts(spark, data_dir))
    targets = read_labels(data_dir, "quality")
    expected = [
        (doc_id, *brute_force.compute_text_counts(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    assert [row[:6] for row in actual] == expected
    is_correct = [
        row[7] == targets[row[0]] for row in actual if row[0] in targets and not row[6]
    ]
    assert np.mean(is_correct) > 0.95 and not any(row[6] and row[7] for row in actual)


def test_url_verdicts(spark, data_dir):
    actual = collect_without_python_udfs(queries.url_verdicts(spark, data_dir))
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    urls = {page["page_id"]: page["url"] for page in pages}
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES} | {None: "allow"}
    assert sorted(row.page_id for row in actual) == sorted(urls)
    assert all(f"://{row.host}{row.path}" in urls[row.page_id] for row in actual)
    assert all(row.verdict == verdicts[row.rule] for row in actual)


def test_near_duplicates(spark, data_dir, texts):
    doc_ids = sorted(texts)
    cluster_roots = brute_force.find_duplicate_clusters(
        [texts[doc_id] for doc_id in doc_ids]
    )
    expected = [(doc_id, doc_ids[root]) for doc_id, root in zip(doc_ids, cluster_roots)]
    assert rows(queries.near_duplicates(spark, data_dir)) == expected


def test_pii_findings(spark, data_dir, texts):
    actual = rows(queries.pii_findings(spark, data_dir))
    assert [row[0] for row in actual] == sorted(texts) and any(
        row[-1] for row in actual
    )
    for doc_id, *counts, digest, spans in actual:
        strict_spans = brute_force.find_strict_spans(texts[doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in strict_spans]
        kind_counts = Counter(kind for kind, *_ in strict_spans)
        assert counts == [
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans


def test_packed_chunks(spark, data_dir, texts, tokenizer_file):
    assert_valid_packing(
        queries.packed_chunks(spark, data_dir).collect(), texts.items(), tokenizer_file
    )


def test_pipeline_applies_every_stage(spark, data_dir, tmp_path, tokenizer_file):
    docs = queries.read_table(spark, data_dir, "documents")
    filtered, deduped, redacted, mixed, chunks = run_pipeline_stages(
        spark, docs, data_dir, tmp_path
    )

    doc_ids, filtered_texts = zip(*sorted(row[:2] for row in filtered))
    assert (
        np.mean(
            [
                (n in doc_ids) == label
                for n, label in read_labels(data_dir, "quality").items()
            ]
        )
        > 0.95
    )
    canonical_ids = sorted(
        {doc_ids[root] for root in brute_force.find_duplicate_clusters(filtered_texts)}
    )
    assert sorted(row.doc_id for row in deduped) == canonical_ids != list(doc_ids)

    assert any(brute_force.find_strict_spans(row.text) for row in deduped)
    for before, after in zip(sorted(deduped), sorted(redacted), strict=True):
        assert not brute_force.find_strict_spans(after.text) and after.n_chars == len(
            after.text
        )
        assert after == before or re.search("[0-9@]", before.text)

    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert_valid_packing(chunks, [row[:2] for row in mixed], tokenizer_file)


def test_pipeline_handles_edge_case_rows(spark, tmp_path, tokenizer_file):
    labels(spark, [(4, None)]).toDF("doc_id", "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    output_columns = (
        "score",
        "spans",
        "redacted",
        "size",
        "shard",
        "document",
        "token_ids",
        "offset",
    )
    docs = make_edge_case_documents(spark).withColumns(
        {name: lit(name) for name in output_columns}
    )
    *_, mixed, chunks = run_pipeline_stages(spark, docs, str(tmp_path), tmp_path)
    assert mixed and all(row[name] == name for row in mixed for name in output_columns)
    assert_valid_packing(chunks, [row[:2] for row in mixed], tokenizer_file)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, []).toDF("doc_id", "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and packed_df.columns[-2:] == ["sequence_id", "offset"]
