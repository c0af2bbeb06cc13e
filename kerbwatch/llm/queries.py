"""Predefined corpus queries over a directory of ``documents``, ``labels`` and ``pages`` tables.

``documents`` has ``doc_id``, ``text`` and ``source``. ``labels`` has ``quality`` and ``toxic``
(0 or 1) for some documents, keyed by ``doc_id``. ``pages`` has ``page_id``, ``url`` and ``html``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from kerbwatch.llm.columns import text_or_empty, word_count
from kerbwatch.llm.mixing import plan_mix, assign_round_robin_weights
from kerbwatch.llm.near_duplicates import cluster_near_duplicates
from kerbwatch.llm.packing import split_into_chunks, pack_chunks
from kerbwatch.llm.pii import made_up_annotations, train_redactor
from kerbwatch.llm.pii.patterns import BASE_KINDS
from kerbwatch.llm.quality_classifier import train_quality_classifier
from kerbwatch.llm.quality_rules import learn_quality_rules
from kerbwatch.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
)
from kerbwatch.llm.tokenizing import with_token_ids
from kerbwatch.llm.toxicity import train_toxicity_model
from kerbwatch.llm.training import in_fold
from kerbwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_junk_pages,
)
from kerbwatch.runtime import checkpoint

# Per model: (number of folds, index of the fold held out from training).
TOXICITY_HOLD_OUT = (3, 1)
QUALITY_HOLD_OUT = (5, 0)
# Minimum scores for classifying a document as toxic and as high quality.
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048

NUM_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(
    spark: SparkSession,
    data_dir: str,
    label_col: str,
    hold_out: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from ``labels``, minus any held-out fold."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
    return labels.filter(~in_fold(*hold_out)) if hold_out else labels


def tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them into chunks for packing, with token ids and a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenized_df = with_token_ids(docs, path, EOS_TOKEN_ID).select(
        "doc_id", "token_ids"
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return split_into_chunks(tokenized_df, SEQUENCE_LENGTH).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with the nearest labelled examples as JSON evidence."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic", TOXICITY_HOLD_OUT)
    )
    evidence = to_json("evidence").alias("evidence")
    return model.score(docs).select(
        *_prediction_columns(TOXICITY_HOLD_OUT, TOXICITY_THRESHOLD), evidence
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_labels(spark, data_dir, "quality", QUALITY_HOLD_OUT)
    scored_df = train_quality_classifier(docs, labels).score(docs)
    return scored_df.select(*_prediction_columns(QUALITY_HOLD_OUT, QUALITY_THRESHOLD))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, keep or drop decision, and matching rule."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_labels(spark, data_dir, "quality"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rules.judge(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, without exposing the values.

    The counts and digest cover only strict pattern matches, while ``spans`` also includes model
    detections. No table has annotated spans, so the model is trained on synthetic data.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    redactor = train_redactor(made_up_annotations(spark))
    base_spans = F.filter("spans", lambda span: span.base)
    return redactor.find(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position."""
    chunks_df = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return pack_chunks(chunks_df.drop("token_ids"), SEQUENCE_LENGTH)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after adding a ninth.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Null texts count as empty.
    """
    text_bytes = text_or_empty("text").cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    new_shard = rendezvous_shard(col("doc_id"), uniform_shard_weights(NUM_SHARDS + 1))
    return assign_shards(
        checkpoint(manifest), uniform_shard_weights(NUM_SHARDS)
    ).select(
        *manifest.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, capped at three copies."""
    sizes_df = checkpoint(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    plan = plan_mix(
        sizes_df, assign_round_robin_weights(sizes_df, SOURCE_WEIGHTS), col("size")
    )
    copies = size("shards").alias("copies")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", copies
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's junk page rate."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages.select("page_id", "url"), label_junk_pages(pages), URL_RULES
    ).drop("url")


def _prediction_columns(
    hold_out: tuple[int, int], threshold: float
) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        in_fold(*hold_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
